"""Groups the spellings of a word: each rare form points to a much more frequent one near it.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such
an edit touches at most one of two pairs of letters that do not overlap. So each word picks two
disjoint pivots among its three rarest pairs. Of two near words, the one whose rarest pairs are
the rarer finds a spared pivot among the rarest pairs of the other, at the same distance from
one end. The pivots also part a word in three, and the edit lies in one part only. So words meet
on a key of their length, the text up to a spared pivot, and what else the edit must have spared.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources import written

#: What counts as a word in a text.
WORD = "[A-Za-zÀ-ÿ]+"


def count_words(documents: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """(word, n) of the words in `documents`, with A-Z lower-cased."""
    text = F.translate(F.col("text").cast("string"), ascii_uppercase, ascii_lowercase)
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def rarest_pairs(word: str, counts: dict[str, int]) -> list[tuple[int, str, int]]:
    """(count, pair, position) of the word's three rarest pairs of letters, rarest first, and of
    up to four more places of the third.

    An edit can put two new places of a pair before an old one, so that the third place of a
    pair in one word may be its fifth in a near word.
    """
    pairs = sorted((counts[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))[:7]
    return [pair for pair in pairs if pair[:2] <= pairs[2][:2]]


def pivots(pairs: list[tuple[int, str, int]]) -> tuple[int, int]:
    """Positions of the two disjoint pairs of letters with the least total count.

    Goes through the pairs by position and keeps the cheapest one that ends before the current
    one, and the best choice of two so far.
    """
    one, two = (float("inf"), 0), (float("inf"), 0, 0)
    near = deque()
    for count, _, at in sorted(pairs, key=lambda pair: pair[2]):
        while near and near[0][1] + 2 <= at:
            one = min(one, near.popleft())
        two = min(two, (one[0] + count, one[1], at))
        near.append((count, at))
    return two[1:]


def _key(length: int, before: str, after: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{length}:{before}-{after}") - (1 << 63)


def _power(n: int) -> int:
    """The largest power of two up to n; 0 for 0."""
    return 1 << n.bit_length() >> 1


def asked_keys(word: str, first: int, second: int) -> set[int]:
    """Keys under which a near word can be found, by the part of the word that the edit lies in."""
    same = (
        ("", word[second - _power(second - first - 2) :]),  # up to the end of the first pivot
        (word[: first + 2], word[len(word) - _power(len(word) - second - 2) :]),  # up to the end of the second
        (word[: second + 2], ""),  # behind both
    )
    return {_key(length, *parts) for parts in same for length in range(len(word) - 1, len(word) + 2)}


def given_keys(word: str, places: list[int]) -> set[int]:
    """Keys of a word under which near words may ask for it, by the places of its rarest pairs.

    The asking word has its pivots elsewhere, so it rounds the lengths that depend on them down
    to a power of two, and this word gives keys for all of these.
    """
    keys = set()
    for at in places:
        sizes = [0, *(1 << i for i in range(len(word).bit_length()))]
        keys |= {_key(len(word), "", word[at - size :]) for size in sizes if size <= at}
        keys |= {_key(len(word), word[: at + 2], word[len(word) - size :]) for size in sizes if size <= len(word) - at - 2}
    return keys


def _keys(batches: Iterator[pa.RecordBatch], counts: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The keys that each word asks for and gives, with the rank of its third rarest pair."""
    rank = {pair: i for i, pair in enumerate(sorted(counts, key=lambda pair: (counts[pair], pair)))}
    for batch in batches:
        row, key, asks, third = [], [], [], []
        for i, word in enumerate(batch.column("word").to_pylist()):
            pairs = rarest_pairs(word, counts)
            asked, given = asked_keys(word, *pivots(pairs[:3])), given_keys(word, [at for _, _, at in pairs])
            n = len(asked) + len(given)
            row += [i] * n
            key += [*asked, *given]
            asks += [True] * len(asked) + [False] * len(given)
            third += [rank[pairs[2][1]]] * n
        words = batch.select(["word", "n"]).take(pa.array(row, pa.int64()))
        columns = [pa.array(key, pa.int64()), pa.array(asks, pa.bool_()), pa.array(third, pa.int32()), *words.columns]
        yield pa.RecordBatch.from_arrays(columns, ["key", "asks", "third", "word", "n"])


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for word in batch.column("word").to_pylist():
            counts.update(map("".join, zip(word, word[1:])))
    yield pa.RecordBatch.from_pydict({"pair": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every two of the distinct `words` (word, n) that one edit
    separates, in both orders. Words need four letters at least."""
    # One row for each two letters that follow each other: 90 * 90 at most.
    pairs = words.select("word").mapInArrow(_pair_counts, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    keys = words.mapInArrow(partial(_keys, counts=dict(map(tuple, pairs.collect()))), "key long, asks boolean, third int, word string, n long")
    keys = written(keys, "word-keys")
    asked = keys.where("asks").select("key", "third", "word", "n")
    given = keys.where("not asks").toDF(*(f"other_{c}" for c in keys.columns)).withColumnRenamed("other_word", "other")
    near = asked.join(given, (F.col("key") == F.col("other_key")) & (F.col("third") <= F.col("other_third")) & (F.levenshtein("word", "other", 1) == 1))
    near = near.select("word", "n", "other", "other_n")
    return near.union(near.select("other", "other_n", "word", "n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the path from each word of `forms` (word, form) ends."""
    paths = written(forms.toDF("word", "root"), "roots")
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = written(paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if paths.where("moved").isEmpty():
            return paths.select("word", "root")
        paths = paths.select("word", "root")


def group_spellings(documents: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word in the texts of `documents`.

    Words are runs of letters up to U+00FF with A-Z lower-cased, of at least `least_length` (four
    or more) letters and `least_count` occurrences. `n` counts the occurrences, `n_near` the
    words one edit away. `form` is the most frequent of these, of equal ones the first in
    code-point order, if it occurs at least `ratio` times as often, else null; `form_n` counts
    it. `root` is where following the forms ends: the word itself if it has none. Null texts hold
    no words; repeated rows count each; other columns are ignored.
    """
    if least_length < 4:
        raise ValueError("least_length must be 4 or more")
    words = written(count_words(documents, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    found = found.withColumn("form_n", F.when(F.col("form_n") >= ratio * F.col("n"), F.col("form_n")))
    found = found.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    found = written(found, "forms")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
