"""Token ids of whole texts, with each distinct piece of text encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np

from fareline.llm.blocks import LOWER, SubstringHash, chunks, is_space

#: Distinct pieces that a Python worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def library_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Encodes a list of strings with the tokenizer in `path`, without special tokens added."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(path)
    return lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


class ChunkIds:
    """Looks up the ids of the pieces between white space, and encodes new ones.

    Natural text repeats its words, so the encoder sees a small part of it. The ids equal
    those of the whole text for every tokenizer that does not join text across white space.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], end_id: int, fold: bool = False, cut: Callable = chunks):
        """`fold` says that the encoder ignores white space and the case of letters, so that
        pieces that differ in these alone are one; but not those with the characters `<|`, which
        begin the special marks of a vocabulary. `cut` finds the pieces of a block."""
        self._encode, self._fold, self._cut = encode, fold, cut
        self._end = np.array([end_id], np.uint32)
        self._forget()

    def _forget(self) -> None:
        # The piece in slot 0 stands for the end of a text.
        self._ids, self._starts, self._counts = self._end, np.zeros(1, np.int64), np.ones(1, np.int64)
        self._known, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts, each followed by the end id, and the texts' bounds in them."""
        starts, ends, before = self._cut(data, bounds)
        if self._fold:
            special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))
            kept = np.zeros(len(starts), bool)
            kept[np.searchsorted(starts, special, "right") - 1] = True
            data = np.where(np.repeat(kept, ends - starts), data, LOWER[data]) if len(special) else LOWER[data]
            for _ in range(2):  # A longer run of white space keeps its rest.
                starts = starts + (is_space(data[starts]) & (starts + 1 < ends))
        slots = np.insert(self._find(SubstringHash(data).of(starts, ends), starts, ends, data), before[1:], 0)
        counts = self._counts[slots]
        ids_before = np.append(0, np.cumsum(counts))
        at = np.repeat(self._starts[slots] - ids_before[:-1], counts) + np.arange(ids_before[-1])
        return self._ids[at], ids_before[before + np.arange(len(before))]

    def _find(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
        if len(self._counts) > REMEMBERED:
            self._forget()
        slots, new = self._remembered(hashes)
        if new.any():
            distinct, first = np.unique(hashes[new], return_index=True)
            first = np.flatnonzero(new)[first]
            text = data.tobytes()
            ids = self._encode([text[s:e].decode() for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum())
            own = np.arange(len(ids)) + len(self._counts)
            self._starts = np.append(self._starts, len(self._ids) + np.cumsum(counts) - counts)
            self._counts, self._ids = np.append(self._counts, counts), np.append(self._ids, flat)
            place = np.searchsorted(self._known, distinct)
            self._known, self._slots = np.insert(self._known, place, distinct), np.insert(self._slots, place, own)
            slots, _ = self._remembered(hashes)
        return slots

    def _remembered(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each hash, and which hashes have none."""
        if not len(self._known):
            return np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
        return self._slots[at], self._known[at] != hashes


@cache
def library_coder(path: str, end_id: int, fold: bool = False) -> ChunkIds:
    """The ids of the tokenizer in `path`, remembered from task to task of a Python worker."""
    return ChunkIds(library_encoder(path), end_id, fold)
