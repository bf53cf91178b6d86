"""Packs documents into training sequences whose lengths are powers of two.

A document of n tokens is cut by the binary form of n: as many full sequences as fit, then
one piece for each power of two in the rest. Every piece is a sequence of its own, so none
mixes documents and none needs padding; sequences of equal length form a bucket, from which
a trainer draws batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.blocks import text_blocks
from fareline.llm.chunk_ids import library_coder

_FIELDS = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, largest first and none above `longest`, that add up to `tokens`."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, longest: int) -> Iterator[pa.RecordBatch]:
    coder = library_coder(tokenizer, end_id)
    for batch in batches:
        doc_ids = batch.column("doc_id")
        for first, data, bounds in text_blocks(batch.column("text")):
            ids, at = coder.encode(data, bounds)
            totals = np.diff(at)
            lengths = [piece_lengths(n, longest) for n in totals.tolist()]
            row = np.repeat(np.arange(len(totals)), [len(x) for x in lengths])
            length = np.array([n for x in lengths for n in x], np.int64)
            ends = np.cumsum(length)
            offsets = pa.array(np.append(0, ends) * 4, pa.int64())
            binary = pa.Array.from_buffers(pa.large_binary(), len(length), [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(row + first)), pa.array(ends - length - at[row]), pa.array(length), pa.array(totals[row]), binary.cast(pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, longest: int = 1024) -> DataFrame:
    """One row per sequence: doc_id, start (the document's tokens before it), length,
    doc_tokens (with the end id), ids (little-endian unsigned 32-bit), sequence_id, offset.

    `tokenizer` is a tokenizer file that every executor can read; `longest` is a power of two.
    Each text, a null one counting as empty, is encoded whole and closed with `end_id`, so an
    empty text gives one sequence of length 1. Rows that repeat a doc_id are packed each for
    itself. Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(partial(_pieces, tokenizer=tokenizer, end_id=end_id, longest=longest), _FIELDS)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Writes the sequences into one folder per length, `length=1024`, `length=512` and so on."""
    sequences.write.partitionBy("length").parquet(path)
