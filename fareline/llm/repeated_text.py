"""Removes passages that an earlier document already has.

Every window of `length` bytes is a suffix cut off at that length, and equal ones must be
found among all of them. They are sorted by their most significant digits first, and a window
leaves the sort as soon as its group holds a single document:

1. The first digit of a window is the least, by hash, of the short strings in it. Neighbouring
   windows mostly share it, so one row stands for a run of about fifteen windows. Most digits
   occur in one run only, and their windows are done. So are runs that equal a whole run of an
   earlier document: all their windows are repeated.
2. What remains are different runs with the same digit, such as those at the ends of a shared
   passage. They are grouped by that digit, together with their bytes. The other digits of the
   windows order them within the group; equal ones are exactly the repeated windows.
3. A digit with very many different runs, such as a common line in ever new surroundings, would
   make a group too large for one task. Its windows are spread by their own hash instead, and
   only the smallest doc_id that a block of texts has for a window is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.blocks import SubstringHash, mix, text_blocks
from fareline.sources import written

#: Bytes of a window's first digit. A longer one is rarer but changes more often.
DIGIT_BYTES = 20
#: Different runs with one digit that are compared as a group.
GROUP_RUNS = 10_000


def _least_in(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbours."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same first digit: the digit, a hash of the run's
    bytes, its text, and where its bytes start and end."""
    digit_bytes = min(DIGIT_BYTES, length)
    hashes = SubstringHash(data)
    digits = hashes.windows(digit_bytes)
    width = length - digit_bytes + 1
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) + np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), start, start, start
    # The hash in the upper half and the place in the lower: the minimum tells where it lies.
    placed = digits & np.uint64(0xFFFFFFFF00000000) | np.arange(len(digits), dtype=np.uint64)
    at = (_least_in(placed, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)[start]
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])))
    first, end = start[new], start[np.append(new[1:], len(at)) - 1] + length
    return digits[at[new]], hashes.of(first, end), text[new], first, end


def _least_of_equal(new: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For rows in order of doc_id within groups that begin where `new` is true, the group's first doc_id."""
    return doc_ids[new][np.cumsum(new) - 1]


def _all_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The distinct runs of each text, without their bytes.

    Where a block of texts holds the same run several times, all but the smallest doc_id are
    known to repeat it. They get a digit of their own, so a passage that very many documents
    share does not gather them all in one group.
    """
    for batch in batches:
        for row, data, bounds in text_blocks(batch.column("text")):
            digit, run, text, _, _ = _runs(data, bounds, length)
            doc_ids = batch.column("doc_id").take(pa.array(text + row)).to_numpy()
            order = np.lexsort((doc_ids, run))
            digit, run, doc_ids = digit[order], run[order], doc_ids[order]
            new = np.append(True, run[1:] != run[:-1])[: len(run)]
            repeated = doc_ids > _least_of_equal(new, doc_ids)
            digit = np.where(repeated, mix(run + doc_ids.view(np.uint64)), digit)
            distinct = new | np.append(True, doc_ids[1:] != doc_ids[:-1])[: len(run)]
            columns = digit.view(np.int64), run.view(np.int64), doc_ids, repeated
            yield pa.RecordBatch.from_arrays([pa.array(x[distinct]) for x in columns], ["digit", "run", "doc_id", "repeated"])


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs ordered by digit, run and doc_id, those that a smaller doc_id has too, and the
    first of each of several different runs with one digit, whose windows must be compared.

    Rows without a doc_id name, in place of a run, the digits with more than GROUP_RUNS runs."""
    held, held_runs = [np.zeros(0, np.int64)] * 3, 0
    for batch in batches:
        known = batch.column("repeated").to_numpy(zero_copy_only=False)
        rows = [batch.column(c).to_numpy() for c in ("digit", "run", "doc_id")]
        # The last first run of the batch before may equal what comes now, or share its digit.
        digit, run, doc_ids = (np.append(h, x[~known]) for h, x in zip(held, rows, strict=True))
        new = np.append(True, (digit[1:] != digit[:-1]) | (run[1:] != run[:-1]))[: len(run)]
        repeated = doc_ids > _least_of_equal(new, doc_ids)
        first = np.flatnonzero(new)
        same = digit[first][1:] == digit[first][:-1]
        told = repeated.copy()
        told[first] = (np.append(False, same) | np.append(same, False))[: len(first)]
        groups = np.flatnonzero(np.append(True, ~same))[: len(first)]
        runs = np.diff(np.append(groups, len(first)))
        # The run held from the batch before is among those counted there.
        runs[:1] += max(held_runs - 1, 0)
        held_runs = int(runs[-1]) if len(runs) else 0
        large = digit[first[groups]][runs > GROUP_RUNS]
        held = [x[first[-1:]] for x in (digit, run, doc_ids)]
        none = np.zeros(len(large), np.int64)
        owners = np.concatenate([rows[2][known], doc_ids[told], none])
        named = np.arange(len(owners)) >= len(owners) - len(large)
        columns = pa.array(owners, mask=named), np.concatenate([rows[1][known], run[told], large]), np.concatenate([known[known], repeated[told], none > 0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "run", "repeated"])


def _spans_and_strings(batches: Iterator[pa.RecordBatch], length: int, large: Broadcast[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated runs, without bytes and each with a digit of its own, and the runs
    whose windows must be compared, with their bytes. Of runs with a digit in `large` come the
    single windows, with their hash as digit and no byte."""
    for batch in batches:
        for row, data, bounds in text_blocks(batch.column("text")):
            digit, run, text, first, end = _runs(data, bounds, length)
            keys = mix(run) + text.astype(np.uint64)

            def listed(column: str) -> np.ndarray:
                lists = batch.column(column).slice(row, len(bounds) - 1)
                owner = np.repeat(np.arange(len(lists), dtype=np.uint64), np.diff(lists.offsets.to_numpy()))
                return np.flatnonzero(np.isin(keys, mix(lists.flatten().to_numpy().view(np.uint64)) + owner))

            def rows(texts: np.ndarray, starts: np.ndarray, ends: np.ndarray, digits: np.ndarray, strings: list) -> pa.RecordBatch:
                owners = pa.array(texts + row)
                return pa.RecordBatch.from_arrays(
                    [
                        pa.array(digits.view(np.int64)), batch.column("doc_id").take(owners), batch.column("row_id").take(owners),
                        pa.array(starts - bounds[texts]), pa.array(ends - bounds[texts]), pa.array(strings, pa.binary()),
                    ],
                    ["digit", "doc_id", "row_id", "start", "end", "bytes"],
                )

            def spans(texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
                """What repeated strings, in order, cover together."""
                new = np.append(True, (texts[1:] != texts[:-1]) | (starts[1:] > ends[:-1]))[: len(texts)]
                last = np.append(np.flatnonzero(new)[1:], len(texts))[: new.sum()] - 1
                own = mix(mix(starts[new].astype(np.uint64)) + batch.column("row_id").take(pa.array(texts[new] + row)).to_numpy().view(np.uint64))
                return rows(texts[new], starts[new], ends[last], own, [None] * len(last))

            at = listed("repeated")
            yield spans(text[at], first[at], end[at])
            at = listed("unsure")
            spread = np.isin(digit[at].view(np.int64), large.value)
            at, wide = at[~spread], at[spread]
            raw = data.tobytes()
            yield rows(text[at], first[at], end[at], digit[at], [raw[a:b] for a, b in zip(first[at].tolist(), end[at].tolist(), strict=True)])
            if len(wide):
                counts = end[wide] - first[wide] - length + 1
                texts = np.repeat(text[wide], counts)
                starts = np.arange(len(texts)) + np.repeat(first[wide] - np.cumsum(counts) + counts, counts)
                window = SubstringHash(data).of(starts, starts + length)
                doc_ids = batch.column("doc_id").take(pa.array(texts + row)).to_numpy()
                order = np.lexsort((doc_ids, window))
                new = np.append(True, window[order][1:] != window[order][:-1])
                repeated = np.zeros(len(order), bool)
                repeated[order] = doc_ids[order] > _least_of_equal(new, doc_ids[order])
                yield spans(texts[repeated], starts[repeated], starts[repeated] + length)
                texts, starts, window = (x[~repeated] for x in (texts, starts, window))
                yield rows(texts, starts, starts + length, window, [b""] * len(texts))


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From runs ordered by digit and doc_id, the parts that a smaller doc_id has too."""
    open_digit, known, known_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last_window = [np.zeros(0, np.int64)] * 2
    for batch in batches:
        if not len(batch):
            continue
        settled = batch.column("bytes").is_null().to_numpy(zero_copy_only=False)
        done = batch.filter(pa.array(settled))
        yield pa.RecordBatch.from_arrays([done.column(c) for c in ("row_id", "start", "end")], ["row_id", "start", "end"])
        batch = batch.filter(pa.array(~settled))
        single = pc.equal(pc.binary_length(batch.column("bytes")), 0)
        windows, batch = batch.filter(single), batch.filter(pc.invert(single))
        if len(windows):
            # The last window of the batch before, with its smallest doc_id, comes first.
            digit, doc_ids = (np.append(h, windows.column(c).to_numpy()) for h, c in zip(last_window, ("digit", "doc_id"), strict=True))
            least = _least_of_equal(np.append(True, digit[1:] != digit[:-1]), doc_ids)
            done = windows.filter(pa.array((doc_ids > least)[-len(windows) :]))
            last_window = [digit[-1:], least[-1:]]
            yield pa.RecordBatch.from_arrays([done.column(c) for c in ("row_id", "start", "end")], ["row_id", "start", "end"])
        if not len(batch):
            continue
        digit, doc_ids, start = (batch.column(c).to_numpy() for c in ("digit", "doc_id", "start"))
        text = batch.column("bytes").cast(pa.large_binary())
        bounds = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1, text.offset * 8)
        data = np.frombuffer(text.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        counts = np.diff(bounds) - length + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        window = mix(SubstringHash(data).windows(length)[bounds[owner] + place] + digit[owner].view(np.uint64))
        # What the last batch left of its last group comes first: its doc_ids are the smallest.
        if digit[0] != open_digit:
            known, known_ids = known[:0], known_ids[:0]
        every, ids = np.append(known, window), np.append(known_ids, doc_ids[owner])
        distinct, first, which = np.unique(every, return_index=True, return_inverse=True)
        repeated = (ids > ids[first][which])[len(known) :]
        open_digit = digit[-1]
        of_last = np.append(np.full(len(known), digit[0] == open_digit), digit[owner] == open_digit)[first]
        known, known_ids = distinct[of_last], ids[first][of_last]
        owner, place = owner[repeated], place[repeated]
        if len(owner):
            new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)))
            last = np.append(new[1:], len(owner)) - 1
            rows = owner[new]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id").take(pa.array(rows)), pa.array(start[rows] + place[new]), pa.array(start[rows] + place[last] + length)],
                ["row_id", "start", "end"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                parts = spans.values.flatten()
                np.add.at(edges, parts[0].to_numpy(), 1)
                np.add.at(edges, parts[1].to_numpy(), -1)
            removed = np.cumsum(edges)[:-1] > 0
            starts = removed & ~np.append(False, removed[:-1])[: len(removed)]
            for column, value in zip(columns, (len(data), int(removed.sum()), int(starts.sum()), data[~removed].tobytes()), strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of `documents` (doc_id, text).

    A byte goes if it lies in a string of `length` UTF-8 bytes that also starts in a document
    with a smaller doc_id; all strings are judged on the texts as given. `kept` holds the
    remaining bytes, which need not end at character borders; `n_spans` counts the gaps. A
    null text counts as empty. Rows that repeat a doc_id take nothing from each other, and a
    null doc_id neither gives nor takes. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row_id", F.xxhash64("doc_id", "text"))
    long_texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    runs = long_texts.mapInArrow(partial(_all_runs, length=length), "digit long, run long, doc_id long, repeated boolean")
    judged = runs.repartition("digit").sortWithinPartitions("digit", "run", "doc_id").mapInArrow(_judge_runs, "doc_id long, run long, repeated boolean")
    lists = {"repeated": F.col("repeated"), "unsure": ~F.col("repeated")}
    told = judged.groupBy("doc_id").agg(*(F.collect_set(F.when(which, F.col("run"))).alias(name) for name, which in lists.items()))
    told = written(told, "judged-runs")
    large = np.array([digit for row in told.where("doc_id is null").collect() for digit in row.unsure], np.int64)
    large = documents.sparkSession.sparkContext.broadcast(large)
    marked = long_texts.join(told, "doc_id").select("doc_id", "row_id", "text", *lists)
    strings = marked.mapInArrow(
        partial(_spans_and_strings, length=length, large=large), "digit long, doc_id long, row_id long, start long, end long, bytes binary"
    )
    grouped = strings.repartition("digit").sortWithinPartitions("digit", "doc_id")
    repeats = grouped.mapInArrow(partial(_repeats, length=length), "row_id long, start long, end long")
    spans = written(repeats.groupBy("row_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeats")
    return texts.join(spans, "row_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
