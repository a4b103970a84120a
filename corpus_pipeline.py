"""From raw documents to training sequences, in five stages.

``STAGES`` lists the stages in order. Each is a function of (spark, docs, folder
of the source tables) over all that the stage before it kept; :func:`run` applies
them to the documents table, storing each stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import boilerplate, decontamination, near_duplicates, packing, quality
from vitrine.llm.jobs import learnable, read
from vitrine.session import scratch_path

#: Documents below this quality score are rejected.
LEAST_QUALITY = 0.5
#: Documents that share so many percent of their word runs are copies.
COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Reject documents that the quality model scores low."""
    model = quality.train(read(spark, source, "documents"), learnable(read(spark, source, "labels")))
    return docs.where(quality.quality(model) >= LEAST_QUALITY)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove the lines that a source repeats on many pages; every document stays."""
    cleaned = boilerplate.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_copy(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs, COPY_PERCENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove documents that contain a benchmark item, also an edited one."""
    found = decontamination.contamination(read(spark, source, "benchmark"))
    return docs.where(F.size(found) == 0)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep each long passage in one document, and cut the documents into training sequences.

    Passages go last: near-duplicates are told by their whole texts, and a passage
    must not be lost with a document that another stage removes.
    """
    return packing.pack(boilerplate.drop_shared_passages(docs), packing.default_ranks_file())


STAGES = [
    ("quality", keep_good),
    ("boilerplate lines", drop_boilerplate),
    ("near-duplicates", keep_one_copy),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """The training sequences of the documents in ``source``."""
    folder = scratch_path(spark, "corpus")
    docs = read(spark, source, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
