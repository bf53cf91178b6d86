"""Encodes texts with a sentencepiece model, each distinct marked word once, and decodes ids.

The model writes a space as a mark that begins the next word. If none of its pieces goes on
past the end of a word into the next mark, the words do not influence each other: each
distinct one is segmented once, and the ids of a text are those of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.blocks import text_blocks
from fareline.llm.chunk_ids import ChunkIds

MARK = "▁"


def marked_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the marked words of a block, and how many lie before each bound.

    A word begins at each space that follows neither a space nor a mark written out in the
    text: a run of them can be one piece.
    """
    first = np.zeros(len(data), bool)
    first[1:] = (data[1:] == 32) & (data[:-1] != 32)
    first[3:] &= ~((data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81))
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(first)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds)


@cache
def load_model(path: str):
    """The model in `path`, if its words can be segmented one by one."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if any(MARK in piece.lstrip(MARK) for piece in pieces) or model.decode(model.encode(" a  b ")) != " a  b ":
        raise ValueError("the model joins words or changes the spaces between them")
    return model


@cache
def _word_coder(path: str) -> ChunkIds:
    """The table of distinct words met so far, kept from task to task of a Python worker."""
    model = load_model(path)
    mark = [model.piece_to_id(MARK)]

    def encode(words: list[str]) -> list[list[int]]:
        # The model itself puts a mark before what it gets, but not before nothing.
        return [ids or mark for ids in model.encode([word[1:] for word in words], num_threads=1)]

    return ChunkIds(encode, 0, cut=marked_words)


def _encode(batches: Iterator[pa.RecordBatch], model: str, decode: bool) -> Iterator[pa.RecordBatch]:
    coder = _word_coder(model)
    for batch in batches:
        text = batch.column("text").fill_null("")
        marked = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
        for row, data, bounds in text_blocks(marked):
            ids, at = coder.encode(data, bounds)
            # The coder ends each text with an id of its own.
            ids, at = np.delete(ids, at[1:] - 1).astype(np.int32), at - np.arange(len(at))
            lists = pa.ListArray.from_arrays(at.astype(np.int32), ids)
            columns = {"doc_id": batch.column("doc_id").slice(row, len(lists)), "ids": lists}
            if decode:
                columns["decoded"] = pa.array(load_model(model).decode(lists.to_pylist(), num_threads=1), pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def _decode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = load_model(model).decode([ids or [] for ids in batch.column("ids").to_pylist()], num_threads=1)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})


def encode_pieces(documents: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """(doc_id, ids) for every row of `documents` (doc_id, text), without begin or end ids.

    `model` is a sentencepiece model file that every executor can read. With `decode`, a column
    `decoded` holds the text that the ids stand for. Null and empty texts have no ids and decode
    to an empty text. Rows that repeat a doc_id are encoded each for itself; other columns are
    ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, ids array<int>" + ", decoded string" * decode
    return texts.mapInArrow(partial(_encode, model=model, decode=decode), schema)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) for every row of `encoded` (doc_id, ids). Null or no ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, model=model), "doc_id long, text string")
