"""Token ids of a corpus as compact files.

Ids are renumbered by how often the corpus uses them, so frequent ones are small, and each is
stored in as many whole bytes as it needs, one to four. The lengths, two bits each, stand
apart in control bytes: a reader looks up four lengths per control byte in a table and then
knows where every number lies, without a loop over the numbers.

The files are Parquet: one row per document in ascending doc_id order, with its control and
data bytes, its number of ids and the ids before it in the same file. `ranks` beside them
turns the numbers back into ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.blocks import text_blocks
from fareline.llm.chunk_ids import library_coder
from fareline.sources import written

#: For each control byte, the lengths of the four numbers it describes, as the bytes of one number.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8).view("<u4").ravel()
#: For each length, which of a number's four bytes are stored.
_STORED = (np.arange(4) < np.arange(5)[:, None]).view("<u4").ravel()
#: Numbers handled together. A longer document is handled alone.
BLOCK_NUMBERS = 1 << 18


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Byte strings that lie end to end."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _bytes(strings: pa.Array) -> np.ndarray:
    """The bytes of all strings, end to end."""
    strings = strings.cast(pa.large_binary())
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(strings) + 1, strings.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]


def _bounds(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts))


def _places(counts: np.ndarray) -> np.ndarray:
    """Where each number's length stands if every list begins with a new control byte."""
    skipped = 4 * _bounds(-(-counts // 4)) - _bounds(counts)
    return np.arange(counts.sum()) + np.repeat(skipped[:-1], counts)


def encode_numbers(numbers: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of lists of unsigned 32-bit numbers, which lie end to end."""
    length = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control_bounds = _bounds(-(-counts // 4))
    codes = np.zeros(4 * control_bounds[-1], np.uint8)
    codes[_places(counts)] = length - 1
    four = codes.view("<u4")
    control = (four | four >> 6 | four >> 12 | four >> 18).astype(np.uint8)
    data = numbers.astype("<u4").view(np.uint8)[_STORED[length].view(bool)]
    return _binary(control, control_bounds), _binary(data, _bounds(length.astype(np.int64))[_bounds(counts)])


def decode_numbers(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The numbers that `encode_numbers` stored, end to end."""
    length = _LENGTHS[_bytes(control)].view(np.uint8)[_places(counts)]
    raw = np.zeros(4 * len(length), np.uint8)
    raw[_STORED[length].view(bool)] = _bytes(data)
    return raw.view("<u4")


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, fold: bool) -> Iterator[pa.RecordBatch]:
    coder = library_coder(tokenizer, end_id, fold)
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            ids, at = coder.encode(data, bounds)
            counts = np.diff(at)
            columns = [batch.column("doc_id").slice(first, len(counts)), pa.array(counts), *encode_numbers(ids, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "control", "data"])


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, with their counts and all their numbers end to end."""
    for batch in batches:
        bounds = _bounds(batch.column("n_tokens").to_numpy())
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_NUMBERS, "right")) - 1)
            rows, counts = batch.slice(row, end - row), np.diff(bounds[row : end + 1])
            yield rows, counts, decode_numbers(rows.column("control"), rows.column("data"), counts)
            row = end


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(0, np.int64)
    for _, _, ids in _numbers(batches):
        seen = np.bincount(ids, minlength=len(uses))
        seen[: len(uses)] += uses
        uses = seen
    ids = np.flatnonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(uses[ids])], ["id", "uses"])


def _renumber(batches: Iterator[pa.RecordBatch], rank_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of one file, with ranks for ids and a running count of the ids before each."""
    before = 0
    for rows, counts, ids in _numbers(batches):
        bounds = before + _bounds(counts)
        before = bounds[-1]
        file = np.full(len(rows), TaskContext.get().partitionId(), np.int32)
        columns = [pa.array(file), pa.array(bounds[:-1]), rows.column("doc_id"), pa.array(counts), *encode_numbers(rank_of[ids], counts)]
        yield pa.RecordBatch.from_arrays(columns, ["file", "start_in_file", "doc_id", "n_tokens", "control", "data"])


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str, fold: bool = False) -> None:
    """Encodes whole texts, each closed with `end_id`, and writes them under `path`.

    `fold` may be set for a tokenizer that ignores white space and the case of letters, and
    saves work. A null text counts as empty. Rows that repeat a doc_id stand next to each other, in the
    order of their encoded bytes; a null doc_id comes first. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = "doc_id long, n_tokens long, control binary, data binary"
    encoded = written(texts.mapInArrow(partial(_tokenize, tokenizer=tokenizer, end_id=end_id, fold=fold), fields), "token-ids")
    uses = encoded.select("n_tokens", "control", "data").mapInArrow(_uses, "id long, uses long")
    # At most one row per vocabulary entry, whatever the size of the corpus.
    ranked = [row.id for row in uses.groupBy("id").agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "id").collect()]
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "control", "data")
    files = ordered.mapInArrow(partial(_renumber, rank_of=rank_of), f"file int, start_in_file long, {fields}")
    files.write.option("compression", "zstd").parquet(f"{path}/tokens")
    spark = documents.sparkSession
    spark.createDataFrame([(ranked,)], "ids array<int>").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from files that `write_token_files` made.

    `start` counts the ids of all documents before it, `ids` holds little-endian unsigned
    32-bit numbers.
    """
    stored = spark.read.parquet(f"{path}/tokens")
    id_of = np.array(spark.read.parquet(f"{path}/ranks").first().ids, "<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts, ranks in _numbers(batches):
            ids = _binary(id_of[ranks].view(np.uint8), 4 * _bounds(counts))
            kept = ["file", "start_in_file", "doc_id", "n_tokens"]
            yield pa.RecordBatch.from_arrays([*map(rows.column, kept), ids], [*kept, "ids"])

    decoded = stored.mapInArrow(decode, "file int, start_in_file long, doc_id long, n_tokens long, ids binary")
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    # One row per file, so a single task can add them up.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return decoded.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )
