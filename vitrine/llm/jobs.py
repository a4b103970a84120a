"""Jobs that apply the text operators to the tables of a folder.

Each function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``benchmark.parquet``, and returns a
DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import boilerplate, decontamination, packing, quality, secret_scan, sharding, toxicity, url_filter, word_pieces
from vitrine.llm.common import fold
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.search import search

#: Scores from which a document counts as good, or as toxic.
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
#: The fold of documents whose labels no model may learn from.
HELD_OUT = 2
SHARDS = 8

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def learnable(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fold."""
    return labels.where(fold() != HELD_OUT)


def _judged(docs: DataFrame, score, threshold: float) -> DataFrame:
    return docs.select("doc_id", (fold() == HELD_OUT).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside one fold."""
    docs = read(spark, source, "documents")
    model = quality.train(docs, learnable(read(spark, source, "labels")))
    return _judged(docs, quality.quality(model), QUALITY_THRESHOLD)


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """The training sequences of all documents, with a checksum of each piece's tokens."""
    pieces = packing.pack(read(spark, source, "documents"), packing.default_ranks_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def find_contaminated(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the benchmark items it contains, and how much of each."""
    found = decontamination.contamination(read(spark, source, "benchmark"))
    return (
        read(spark, source, "documents")
        .select("doc_id", found.alias("items"))
        .select("doc_id", (F.size("items") > 0).alias("contaminated"), "items")
    )


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels outside one fold."""
    docs = read(spark, source, "documents")
    model = toxicity.train(docs, learnable(read(spark, source, "labels")))
    return _judged(docs, model.toxicity(), TOXICITY_THRESHOLD)


def drop_site_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages and the passages that an earlier one has."""
    docs = read(spark, source, "documents").select("doc_id", "source", "text", F.size(F.split("text", "\n")).alias("lines"))
    return boilerplate.drop_shared_passages(boilerplate.drop_boilerplate(docs)).select(
        "doc_id", "source", "text", (F.col("lines") - F.size(F.split("text", "\n"))).alias("dropped_lines")
    )


def search_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ten best documents for each query; every fiftieth document, by its ID, is a query with its whole text."""
    docs = read(spark, source, "documents")
    return search(docs, docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def scan_secrets(spark: SparkSession, source: str) -> DataFrame:
    """The secrets of every document: counts of the known forms, and where all of them are."""
    known = F.filter("found", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return (
        read(spark, source, "documents")
        .select("doc_id", secret_scan.secret_spans().alias("found"))
        .select(
            "doc_id",
            *map(count, ("assign", "access", "hex")),
            F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
            listed(F.col("found")).alias("spans"),
        )
    )


def judge_page_urls(spark: SparkSession, source: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return url_filter.judge_urls(read(spark, source, "pages"), URL_RULES)


def shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """The shard of every document by its ID, and its shard once there is one more."""
    docs = sharding.shard_records(read(spark, source, "documents"), [1.0] * SHARDS)
    return docs.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate group of every document; the document that names it is kept."""
    return near_duplicates(read(spark, source, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def encode_documents(spark: SparkSession, source: str) -> DataFrame:
    """How many tokens every document has, with digests of its token IDs and of the text they decode to."""
    codec = word_pieces.Codec(spark, word_pieces.default_vocabulary_file())
    return (
        read(spark, source, "documents")
        .select("doc_id", codec.encode("text").alias("ids"))
        .select(
            "doc_id",
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2(codec.decode("ids").cast("binary"), 256).alias("decoded_sha256"),
        )
    )
