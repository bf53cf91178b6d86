"""Tells a text's language by how well a sample of each language helps to compress it.

Each language has a dictionary: raw text, from which the compressor may copy. A text shares
the most strings with its own language, so that dictionary gives the smallest output. Where
the two best are nearly equal the text is ambiguous, and callers may reject it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A language is learnt from at most so many texts, so many characters of each, and up to so
#: many bytes in all. The characters come from so many places, since texts may open alike.
SAMPLE_TEXTS, SAMPLE_CHARACTERS, DICTIONARY_BYTES, PLACES = 400, 300, 100_000, 5
#: A text is compressed in pieces, so that the dictionary and not the text's own beginning
#: stays the main source of matches.
PIECE_BYTES = 4_000
LEVEL = 6
#: Least relative saving of the best language over the second for a text to be accepted.
LEAST_MARGIN = 0.003


def _letters(text: Column) -> Column:
    """The words of a text in small letters; digits, signs and line ends say nothing about its language."""
    return F.regexp_replace(F.lower(text.cast("string")), r"[^\p{L}]+", " ")


def _spread_sample(text: Column) -> Column:
    """SAMPLE_CHARACTERS of a text, from the middle of each of PLACES equal parts; a shorter text as it is."""
    size = SAMPLE_CHARACTERS // PLACES
    pieces = [F.substring(text, F.floor(F.length(text) * (2 * i + 1) / (2 * PLACES) - size / 2).cast("int") + 1, F.lit(size)) for i in range(PLACES)]
    return F.when(F.length(text) <= SAMPLE_CHARACTERS, text).otherwise(F.concat_ws(" ", *pieces))


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per value of lang, from a bounded sample of `labelled` (doc_id, text, lang).

    Rows without a text or lang are skipped. The sample is the rows with the smallest hash,
    the same on every run.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = labelled.where("lang is not null and length(text) > 0")
    chosen = rows.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
    sample = rows.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"], "left_semi").select(
        "lang", _letters(_spread_sample(F.col("text").cast("string"))).alias("text"), F.xxhash64("doc_id").alias("at")
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect()):
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: " ".join(parts).encode()[-DICTIONARY_BYTES:] for lang, parts in texts.items()}


def identify_languages(documents: DataFrame, languages: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row of `documents` (doc_id, text).

    `languages` comes from `learn_languages`. `score` is 1 less the ratio of the smallest
    compressed size to the second smallest: 0 for a tie, which the name first in the alphabet
    wins. A null text, or one without a letter, is "und" with score 0 and not accepted; so is
    every text if no language was learnt. With a single language, each text with letters is
    accepted with score 1.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

        coders = {}
        for lang, sample in sorted(languages.items()):
            known = ZstdCompressionDict(sample, dict_type=DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            coders[lang] = ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)
        for batch in batches:
            names, scores = [], []
            for text in batch.column("letters"):
                data = memoryview(text.as_buffer() or b"")
                if not coders or data in (b"", b" "):
                    names.append("und")
                    scores.append(0.0)
                    continue
                pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = sorted((sum(len(coder.compress(x)) for x in pieces), lang) for lang, coder in coders.items())
                names.append(sizes[0][1])
                scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(_letters(F.col("text")), F.lit("")).alias("letters"))
    found = texts.mapInArrow(identify, "doc_id long, lang_pred string, score double")
    return found.withColumn("accepted", (F.col("lang_pred") != "und") & (F.col("score") >= LEAST_MARGIN))
