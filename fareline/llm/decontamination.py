"""Finds documents that contain benchmark items, word for word or rephrased.

Latent semantic retrieval proposes the places. Passages are weighted word counts, and a
randomised singular value decomposition, summed over the whole corpus in one distributed
pass, gives the directions in which they differ most. Items and passages are compared there
by cosine, so a passage may lack some of an item's words and still be found. Each item meets
passages of about its own length, in which its words are not lost among others. At each place
the longest common subsequence of words then decides, for looser matches together with the
item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.blocks import SubstringHash, text_blocks, words

#: Words are counted under so many hashed features, and compared in so many directions.
FEATURES, DIRECTIONS = 1 << 12, 128
#: The directions come from passages of so many words, whose counts fill a matrix of so many
#: rows at a time.
FIT_WORDS, ROWS = 64, 512
#: Least cosine of a place that is looked at closely.
LEAST_COSINE = 0.4
#: Least share of an item's words, in order, for a match, and for one that also has the answer.
LEAST_COMMON, LEAST_COMMON_WITH_ANSWER = 0.7, 0.5
#: Bytes of text handled together: few enough for their latent places to stay in a core's cache.
TEXT_BYTES = 1 << 17
#: Items compared in one pass over the corpus.
ITEMS_AT_ONCE = 10_000

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: the first row, the hash of each word, and the words before each bound."""
    for row, data, bounds in text_blocks(texts, TEXT_BYTES):
        starts, ends, before = words(data, bounds, _BETWEEN)
        yield row, SubstringHash(data).of(starts, ends), before


def _feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.int64)


def _steps(before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each `size` words of a text start, and the text."""
    counts = -(-np.diff(before) // size)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return before[text] + place * size, text


def _presence(hashes: np.ndarray, before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For passages, up to `ROWS` at a time: each feature that one has, once, and where each
    passage's features start. Both ascend, and no passage is without features."""
    starts, _ = _steps(before, FIT_WORDS)
    step = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
    feature = _feature(hashes)
    for first in range(0, len(starts), ROWS):
        own = slice(*np.searchsorted(step, [first, first + ROWS]))
        present = np.sort(((step[own] - first) * FEATURES + feature[own]).astype(np.int32))
        present = present[np.append(True, present[1:] != present[:-1])]
        yield present % FEATURES, np.searchsorted(present, np.arange(min(ROWS, len(starts) - first)) * FEATURES)


def _plus(a: np.ndarray | None, b: np.ndarray | None) -> np.ndarray | None:
    return b if a is None else a if b is None else a + b


def _summed(documents: DataFrame, part) -> np.ndarray | None:
    """The sum over all partitions of the array that `part` makes of the texts in each."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, hashes, before in _word_hashes(batch.column("text")):
                if len(hashes):
                    own = part(hashes, before)
                    total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = documents.select("text").mapInArrow(sums, "total binary").rdd.map(lambda row: np.frombuffer(row.total))
    return parts.treeAggregate(None, _plus, _plus, depth=3)


def fit_directions(documents: DataFrame) -> np.ndarray:
    """The weight of each feature in each latent direction, from all `documents` (text)."""

    def uses(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
        return sum(np.append(np.bincount(feature, minlength=FEATURES), len(first)).astype(np.float64) for feature, first in _presence(hashes, before))

    counted = _summed(documents, uses)
    if counted is None:
        return np.zeros((FEATURES, DIRECTIONS), np.float32)
    rarity = np.log((1 + counted[-1]) / (1 + counted[:-1])).astype(np.float32)
    probe = np.random.default_rng(0).standard_normal((FEATURES, DIRECTIONS)).astype(np.float32)
    weighted = probe * rarity[:, None]

    def product(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The matrix of passages and features, transposed, times itself times the probe."""
        total = np.zeros((FEATURES, DIRECTIONS), np.float32)
        for features, first in _presence(hashes, before):
            # A passage has few of the features, each once, so only those rows are touched.
            for own in np.split(features, first[1:]):
                total[own] += np.add.reduce(weighted.take(own, axis=0))
        return total.ravel().astype(np.float64)

    image = _summed(documents, product).reshape(FEATURES, DIRECTIONS) * rarity[:, None]
    # The matrix is symmetric and positive, so its image of the probe tells its main directions.
    core = probe.T.astype(np.float64) @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    half = image @ (vectors / np.sqrt(np.maximum(values, values.max() * 1e-12)))
    directions, size, _ = np.linalg.svd(half, full_matrices=False)
    return (directions / np.maximum(size, 1e-6 * size[0] + 1e-30) * rarity[:, None]).astype(np.float32)


def _passages(hashes: np.ndarray, before: np.ndarray, directions: np.ndarray, sizes: list[int]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of `sizes`, ascending powers of two: where passages of so many words start, a
    quarter of their length apart, their text, and their latent place, the sum of the words' weights."""
    padded = np.vstack([directions, np.zeros((1, DIRECTIONS), np.float32)])
    feature = np.append(_feature(hashes), FEATURES)
    step = max(1, sizes[0] // 4)
    starts, text = _steps(before, step)
    total = np.zeros((len(starts), DIRECTIONS), np.float32)
    for i in range(step):
        total += padded.take(feature[np.where(starts + i < before[text + 1], starts + i, len(hashes))], axis=0, mode="clip")
    for size in sizes:
        while step < size // 4:
            # Two neighbouring steps of a text make one of twice the length.
            place = np.arange(len(text)) - np.searchsorted(text, text)
            first = np.flatnonzero(place % 2 == 0)
            paired = np.append(text[1:] == text[:-1], False)[first]
            longer = total[first]
            longer[paired] += total[first[paired] + 1]
            starts, text, total, step = starts[first], text[first], longer, 2 * step
        passage = total.copy()
        for i in range(1, min(size // step, len(total))):
            # Whole arrays are added; the few passages that would reach into the next text stay.
            over = np.flatnonzero(text[i:] != text[:-i])
            ended = passage[over]
            passage[:-i] += total[i:]
            passage[over] = ended
        yield starts, text, passage


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-30)[:, None]


def common_words(masks: dict[int, int], length: int, passage: list[int]) -> int:
    """Length of the longest common subsequence of an item and a passage. Bit i of `masks[w]`
    tells whether the item's word i is w."""
    row = full = (1 << length) - 1
    for word in passage:
        match = row & masks.get(word, 0)
        row = (row + match | row - match) & full
    return length - row.bit_count()


def _search(batches: Iterator[pa.RecordBatch], directions: np.ndarray, items: list[tuple]) -> Iterator[pa.RecordBatch]:
    def hashes_of(texts: list[str]) -> list[np.ndarray]:
        return [h[a:b] for _, h, before in _word_hashes(pa.array(texts, pa.string())) for a, b in zip(before[:-1], before[1:], strict=True)]

    item_words, answers = hashes_of([x[1] for x in items]), hashes_of([x[2] for x in items])
    masks: list[dict[int, int]] = []
    for item in item_words:
        masks.append({})
        for i, word in enumerate(item.tolist()):
            masks[-1][word] = masks[-1].get(word, 0) | 1 << i
    sought = _unit(np.array([directions[_feature(w)].sum(0) for w in item_words]))
    # The power of two nearest to each item's length.
    item_sizes = np.array([1 << round(np.log2(len(w))) for w in item_words])
    sizes = sorted(set(item_sizes.tolist()))
    for batch in batches:
        found: dict[tuple[int, int], tuple[float, float]] = {}
        for row, hashes, before in _word_hashes(batch.column("text")):
            if not len(hashes):
                continue
            for size, (starts, text, passages) in zip(sizes, _passages(hashes, before, directions, sizes), strict=True):
                alike = np.flatnonzero(item_sizes == size)
                cosine = _unit(passages) @ sought[alike].T
                for step, column in zip(*(x.tolist() for x in np.nonzero(cosine >= LEAST_COSINE)), strict=True):
                    item = int(alike[column])
                    key, length = (row + int(text[step]), item), len(item_words[item])
                    if found.get(key, (0,))[0] == 1:
                        continue
                    first, last = before[text[step]], before[text[step] + 1]
                    # The item may begin before the passage or end after it.
                    near = hashes[max(first, starts[step] - length) : min(last, starts[step] + size + length)]
                    share = _best_share(masks[item], length, near)
                    answered = len(answers[item]) > 0 and np.isin(answers[item], near).all()
                    if share >= (LEAST_COMMON_WITH_ANSWER if answered else LEAST_COMMON):
                        found[key] = max(found.get(key, (0.0, 0.0)), (share, float(cosine[step, column])))
        rows = pa.array([r for r, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id").take(rows), pa.array([i for _, i in found], pa.int32()), *(pa.array([x[k] for x in found.values()], pa.float64()) for k in (0, 1))],
            ["row_id", "item", "common", "cosine"],
        )


def _best_share(masks: dict[int, int], length: int, near: np.ndarray) -> float:
    """The largest share of an item's words that a stretch of one and a half times its length has in order."""
    passage, width = near.tolist(), length + length // 2
    # Only stretches with enough of the item's words at all can have them in order.
    known = np.cumsum([0, *(word in masks for word in passage)])
    best, step = 0, max(1, length // 4)
    for start in range(0, max(1, len(passage) - width + step), step):
        end = min(len(passage), start + width)
        if known[end] - known[start] > max(best, LEAST_COMMON_WITH_ANSWER * length - 1):
            best = max(best, common_words(masks, length, passage[start:end]))
    return best / length


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, common, cosine) for each benchmark item found in a document.

    `documents` has doc_id and text; `benchmark`, the stated set of questions, has item_id,
    text and, if known, answer. `common` is the share of the item's words that the document
    has in order. Null and empty texts match nothing; rows that repeat a doc_id or item_id
    may repeat a pair, which is returned once, with its best values. Other columns are ignored.
    """
    spark = documents.sparkSession
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    questions = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.lower(F.col("text").cast("string")), F.lit("")).alias("text"), F.coalesce(F.lower(answer), F.lit("")).alias("answer"))
    items = [tuple(row) for row in questions.where(F.col("text").rlike(r"[\p{L}\p{N}]")).collect()]
    texts = documents.select(F.col("doc_id").cast("long").alias("row_id"), F.lower(F.col("text").cast("string")).alias("text"))
    directions = spark.sparkContext.broadcast(fit_directions(texts)) if items else None
    pairs = spark.createDataFrame([], "doc_id long, item_id long, common double, cosine double")
    for i in range(0, len(items), ITEMS_AT_ONCE):
        some = items[i : i + ITEMS_AT_ONCE]

        def search(batches: Iterator[pa.RecordBatch], some: list[tuple] = some) -> Iterator[pa.RecordBatch]:
            return _search(batches, directions.value, some)

        ids = F.element_at(F.lit([x[0] for x in some]), F.col("item") + 1)
        found = texts.mapInArrow(search, "row_id long, item int, common double, cosine double")
        pairs = pairs.union(found.select("row_id", ids, "common", "cosine"))
    return pairs.groupBy("doc_id", "item_id").agg(F.max("common").alias("common"), F.max("cosine").alias("cosine"))
