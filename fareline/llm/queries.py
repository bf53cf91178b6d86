"""The operators applied to whole tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.centroids import cluster_vectors
from fareline.llm.chunk_ids import tokenizer_path
from fareline.llm.decontamination import find_benchmark_items
from fareline.llm.languages import identify_languages, learn_languages
from fareline.llm.near_duplicates import near_duplicates
from fareline.llm.packing import pack_documents
from fareline.llm.personal_data import BASE_KINDS, find_personal_data
from fareline.llm.repeated_text import remove_repeats
from fareline.llm.sentence_pieces import encode_pieces
from fareline.llm.token_counts import count_tokens
from fareline.llm.token_files import read_token_files, write_token_files
from fareline.llm.url_rules import alias_links, judge_urls
from fareline.llm.vector_search import nearest_vectors
from fareline.sources import work_dir


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group by shared four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 1024 tokens, with id checksums."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    packed = pack_documents(documents, tokenizer_path("byte_bpe_50k.json"), end_id=0, longest=1024)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns what they hold for each document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "token-files")
    write_token_files(documents, tokenizer_path("word_bpe_49k.json"), end_id=1, path=folder, fold=True)
    return read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-piece counts of every document."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))


#: Hosts and paths whose pages may or may not be used.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by rules on its address and its aliases'."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, alias_links(pages))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a checksum of the base kinds."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = [kind.name for kind in BASE_KINDS]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kind(name)).cast("long").alias(f"n_{name}") for name in base),
        F.sha2(joined(of_kind(*base)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    languages = learn_languages(documents.where(~held_out))
    return identify_languages(documents, languages).withColumn("held_out", held_out)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), length=50)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    tables = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_items(*tables)


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sentence pieces each document has, with checksums of the ids and of what they decode to."""
    encoded = encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path("piece_bpe_32k.model"), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, with the spread of that cluster and of all."""
    members, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), k=16, rounds=3)
    # There are as many centroids as clusters: a handful.
    total = centroids.agg(F.sum("inertia")).first()[0]
    found = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"),
    )
    return members.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
