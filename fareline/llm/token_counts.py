"""Counts word pieces without making them.

Greedy longest-match tokenization of a word takes the longest vocabulary entry at its start,
then at what is left. The automaton here does that in one pass over the characters: when no
entry goes on with the next character, a failure link leads to the state of what is left
after the pieces that are now certain, and the link carries how many those are.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.blocks import text_blocks
from fareline.llm.chunk_ids import ChunkIds, load_tokenizer


class PieceCounter:
    """Number of greedy longest-match pieces of a word, in time linear in its length.

    Entries that end in `word_end` match at a word's end only, and with such a mark the others
    match before it only.
    """

    def __init__(self, vocabulary: Iterable[str], word_end: str = ""):
        vocabulary = set(vocabulary)
        self._last = {piece.removesuffix(word_end) for piece in vocabulary if piece.endswith(word_end)}
        self._inner = {piece for piece in vocabulary if not (word_end and piece.endswith(word_end))}
        self._next: list[dict[str, int]] = [{}]
        entry, self._depth, self._ends = [False], [0], {"": 0}
        for piece in self._last | self._inner:
            state = 0
            for letter in piece:
                if letter not in self._next[state]:
                    self._next[state][letter] = len(self._next)
                    self._next.append({})
                    entry.append(False)
                    self._depth.append(self._depth[state] + 1)
                state = self._next[state][letter]
            entry[state] = state > 0 and piece in self._inner
        # Where to go on when a state has no next letter, and how many pieces that completes.
        self._fail, self._popped = [-1] * len(entry), [0] * len(entry)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for letter, state in self._next[parent].items():
                queue.append(state)
                if entry[state]:
                    self._fail[state], self._popped[state] = 0, 1
                    continue
                back, pieces = self._fail[parent], self._popped[parent]
                while back >= 0 and letter not in self._next[back]:
                    pieces += self._popped[back]
                    back = self._fail[back]
                if back >= 0:
                    self._fail[state], self._popped[state] = self._next[back][letter], pieces

    def count(self, word: str) -> int:
        """Pieces of the word; 1, the unknown piece, if the vocabulary cannot spell it."""
        state = pieces = 0
        for letter in word:
            while letter not in self._next[state]:
                pieces += self._popped[state]
                state = self._fail[state]
                if state < 0:
                    return 1
            state = self._next[state][letter]
        rest = self._end_pieces(word[len(word) - self._depth[state] :])
        return pieces + rest if rest is not None else 1

    def _end_pieces(self, rest: str) -> int | None:
        """Pieces of what is left at a word's end, each text worked out once; None if it has none."""
        if rest not in self._ends:
            count = 1 if rest in self._last else None
            if count is None:
                size = next((n for n in range(len(rest) - 1, 0, -1) if rest[:n] in self._inner), None)
                after = self._end_pieces(rest[size:]) if size else None
                count = None if after is None else after + 1
            self._ends[rest] = count
        return self._ends[rest]


@cache
def _size_coder(tokenizer: str, word_end: str) -> ChunkIds:
    """Gives the number of pieces of each word in place of ids."""
    with open(tokenizer, encoding="utf-8") as file:
        counter = PieceCounter(json.load(file)["model"]["vocab"], word_end)
    library = load_tokenizer(tokenizer)
    normal = library.normalizer.normalize_str if library.normalizer else str
    split = library.pre_tokenizer.pre_tokenize_str

    def sizes(pieces: list[str]) -> list[list[int]]:
        return [[counter.count(word) for word, _ in split(normal(piece))] for piece in pieces]

    return ChunkIds(sizes, 0)


def _count(batches: Iterator[pa.RecordBatch], tokenizer: str, word_end: str) -> Iterator[pa.RecordBatch]:
    coder = _size_coder(tokenizer, word_end)
    for batch in batches:
        n_words, n_tokens = [], []
        for _, data, bounds in text_blocks(batch.column("text")):
            counts, at = coder.encode(data, bounds)
            n_words.append(np.diff(at) - 1)
            n_tokens.append(np.add.reduceat(counts.astype(np.int64), at[:-1]))
        joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (n_words, n_tokens)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, joined)], ["doc_id", "n_words", "n_tokens"])


def count_tokens(documents: DataFrame, tokenizer: str, word_end: str = "</w>") -> DataFrame:
    """(doc_id, n_words, n_tokens) per document, under greedy longest-match word pieces.

    `tokenizer` is a tokenizer file whose vocabulary, normalizer and word splitting are used;
    `word_end` is the mark that its entries may carry at a word's end. Null, empty and blank
    texts count 0. Rows that repeat a doc_id are counted each for itself; other columns are
    ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_count, tokenizer=tokenizer, word_end=word_end), "doc_id long, n_words long, n_tokens long")
