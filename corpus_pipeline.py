"""Turns raw documents into packed training sequences, one written stage at a time.

Each stage takes (spark, docs, tables_dir) and returns what the next one gets. All but the
last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.chunk_ids import tokenizer_path
from fareline.llm.decontamination import find_benchmark_items
from fareline.llm.languages import identify_languages, learn_languages
from fareline.llm.near_duplicates import near_duplicates
from fareline.llm.packing import pack_documents
from fareline.llm.personal_data import mask_personal_data
from fareline.sources import written

#: Benchmark items with fewer words remove no document.
LEAST_ITEM_WORDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose language is clear. Rows without a doc_id cannot be followed and go."""
    found = identify_languages(docs, learn_languages(docs))
    return docs.join(found.where("accepted").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id. Rows that
    repeat both doc_id and text become one."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that contain no benchmark item.

    An item of a few words, such as a bare answer, stands in too many clean texts to count.
    """
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    items = items.where(F.regexp_count("text", F.lit(r"\S+")) >= LEAST_ITEM_WORDS)
    leaks = find_benchmark_items(docs, items)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids, each from one document."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, longest=1024)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal-data", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stages applied in order to the documents table, each on what the last one wrote."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
