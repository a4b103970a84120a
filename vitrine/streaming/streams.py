"""Structured Streaming jobs over arriving sale lines and competitor quotes.

All jobs read Parquet files as they land in a folder (any file-stream source
works the same) and keep their progress in a checkpoint folder, so a stop at
any point followed by a restart neither loses nor repeats a row:

* re-delivered sale IDs are looked up in the stored sales of their day, so a
  copy is dropped however late it comes and the stream keeps no state;
* every job merges each micro-batch with ``foreachBatch`` into the
  versioned store, naming the stored batch after the stream and its batch id, so
  a replayed micro-batch takes the place of its first attempt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.rules import enforce
from vitrine.plans import hourly, incremental, silver
from vitrine.schemas import RAW_SCHEMAS
from vitrine.sources.raw import check_schema
from vitrine.sources.store import Staged, TableStore


def file_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw rows of ``table`` arriving as Parquet files, schema checked first.

    ``path`` is a landing folder whose files are read as they appear, or a
    single file, which is streamed as the only matching file of its folder.
    """
    check_schema(spark.read.parquet(path), table)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def sale_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sale lines arriving as Parquet files under ``path``."""
    return file_stream(spark, path, "vendas", max_files_per_trigger)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_sales(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append arriving raw lines, unchanged, to bronze.vendas of the store at ``store_root``."""
    stream = sale_stream(spark, source, max_files_per_trigger)
    store = TableStore(spark, store_root)

    def append(batch: DataFrame, batch_id: int) -> None:
        staged = Staged()
        name = _batch_name(batch, batch_id)
        store.write(staged, "bronze.vendas", batch, RAW_SCHEMAS["vendas"], append=True, batch=name)
        store.publish(staged)

    return _start(stream.writeStream.foreachBatch(append), checkpoint, once)


def _batch_name(batch: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that no other stream into the same store uses.

    The stream's ID is kept in its checkpoint, so a restart keeps its names.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{stream}-{batch_id:010d}"


def clean_sales(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    store_root: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
    with_time_mart: bool = False,
) -> StreamingQuery:
    """Maintain silver sales (and optionally the time mart) from arriving lines.

    ``products`` is silver.produtos, joined to each micro-batch.
    A micro-batch that breaks a fail rule stops the stream with the rule's
    name and publishes nothing; its batch is retried after a restart.
    """
    stream = sale_stream(spark, source, max_files_per_trigger)
    store = TableStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cleaned = silver.clean_sales(batch, products).persist()
        try:
            enforce(cleaned, silver.SALES_RULES, "vendas")
            staged = Staged()
            name = _batch_name(batch, batch_id)
            added = incremental.append_new_sales(store, staged, cleaned, batch=name)
            if with_time_mart:
                incremental.refresh_time_mart(store, staged, added, batch=name)
            store.publish(staged)
        finally:
            cleaned.unpersist()

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, once)


def latest_quotes(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    store_root: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the latest quote per (product, competitor) from arriving quote files."""
    stream = file_stream(spark, source, "preco_competidores", max_files_per_trigger)
    store = TableStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            staged = Staged()
            incremental.merge_quotes(store, staged, batch, products, batch=_batch_name(batch, batch_id))
            store.publish(staged)
        finally:
            batch.unpersist()

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, once)


def hourly_revenue(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    store_root: str,
    checkpoint: str,
    tolerance: dt.timedelta = dt.timedelta(hours=24),
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Publish each hour's revenue once a sale ``tolerance`` later has arrived, and keep later lines apart."""
    stream = sale_stream(spark, source, max_files_per_trigger)
    store = TableStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        hourly.add_lines(store, silver.clean_sales(batch, products), _batch_name(batch, batch_id), tolerance)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, once)
