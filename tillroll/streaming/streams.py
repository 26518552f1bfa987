"""Structured Streaming forms of the sales jobs.

Sources are Parquet file streams: every new file in a folder is read once,
and the streaming checkpoint records which files were taken, so a restarted
query takes none twice.  Stateful aggregates keep their running totals in the
RocksDB state store under the checkpoint.  No watermark is set: a sale dated
weeks back still updates its own day or week, as the reports require.

Aggregates run in update mode.  Each micro-batch's changed groups are written
by ``foreachBatch`` to their own ``batch=<id>`` partition of a change log,
overwriting it if the batch is replayed after a failure; the current table is
the newest change of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import columns as C
from tillroll.operators.joins import fits_broadcast, lookup_join
from tillroll.operators.silver import clean_sales
from tillroll.sources import landing
from tillroll.sources.merge import merge_batch
from tillroll.sources.tables import path_exists

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: The path of a Parquet table, up to the file or folder that carries its name.
DELIVERED_TABLE = r"^(.*?\.parquet)(/|$)"


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                files_per_trigger: int = 256) -> DataFrame:
    """Stream the Parquet tables of ``folder`` whose names match ``pattern``, each a
    file or a folder of part files.  The pattern needs a wildcard (such as
    ``sales.parque[t]``), so that Spark looks for files and folders alike."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{folder}/{pattern}"))


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _write_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def current_from_changes(spark: SparkSession, path: str, keys: list[str],
                         values: list[str]) -> DataFrame:
    """The newest change of every key: a grouped ``max_by`` over the log."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def sales_distinct(spark: SparkSession, sales_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Pass each distinct sales row on once; reload copies are dropped."""
    use_rocksdb_state(spark)
    writer = sales_stream.dropDuplicates().writeStream.format("parquet").outputMode("append")
    run_available(writer.option("path", out), checkpoint)


def daily_revenue(spark: SparkSession, sales_stream: DataFrame, dim_prod: DataFrame,
                  changes: str, checkpoint: str) -> None:
    """Running line count, units and net revenue per sale day."""
    use_rocksdb_state(spark)
    lines = _stream_priced(sales_stream, dim_prod)
    agg = lines.groupBy("SalesDay").agg(
        F.count(F.lit(1)).alias("Lines"), F.sum("Quantity").alias("Units"),
        F.sum("Net").alias("NetRevenue"))
    writer = agg.writeStream.outputMode("update").foreachBatch(_write_changes(changes))
    run_available(writer, checkpoint)


def weekly_customer_activity(spark: SparkSession, sales_stream: DataFrame, dim_prod: DataFrame,
                             changes: str, checkpoint: str) -> None:
    """Running lines, orders and spend per customer and Sunday-started week."""
    use_rocksdb_state(spark)
    lines = _stream_priced(sales_stream, dim_prod).where(F.col("CustomerID").isNotNull())
    agg = lines.groupBy("CustomerID", C.week_start("SalesDay").alias("WeekStart")).agg(
        F.count(F.lit(1)).alias("Lines"), F.count("TransactionNumber").alias("WeeklyOrders"),
        F.sum("Net").alias("WeeklySpend"))
    writer = agg.writeStream.outputMode("update").foreachBatch(_write_changes(changes))
    run_available(writer, checkpoint)


def _stream_priced(sales_stream: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Cleaned streaming lines left-joined to the static product dimension,
    broadcast when a bounded count proves it small."""
    lines = clean_sales(sales_stream)
    prices = dim_prod.select("ProductID", "Price")
    if fits_broadcast(prices):
        prices = F.broadcast(prices)
    return lines.join(prices, "ProductID", "left").withColumn(
        "Net", C.net_revenue("Quantity", "Price", "Discount"))


def landing_ingest(spark: SparkSession, lines_stream: DataFrame, target: str, quarantine: str,
                   work: str, checkpoint: str) -> None:
    """Parse arriving sales files; append valid rows and quarantine the rest.

    Micro-batches are first collected, then ingested together, so a file's lines may
    lie in any of them.  A line delivered again, known by its file and number, is taken
    once, as it first came.  What was ingested is recorded at the end; a run that
    stopped before that writes the same partition again."""
    arrived, ingested = f"{work}/arrived", f"{work}/ingested"
    run_available(lines_stream.writeStream.foreachBatch(_write_changes(arrived)), checkpoint)
    if not path_exists(spark, arrived):
        return
    lines = spark.read.schema(T.StructType([*lines_stream.schema.fields, T.StructField("batch", T.LongType())])).parquet(arrived)
    newest, first = lines.agg(F.max("batch")).first()[0], 0
    if path_exists(spark, ingested):
        first = spark.read.parquet(ingested).agg(F.max("batch")).first()[0] + 1
        if newest < first:
            return
    key = ["FileName", "LineNumber"]
    new = lines.where(F.col("batch") >= first)
    if first:
        new = new.join(lines.where(F.col("batch") < first).select(*key), key, "left_anti")
    new = new.groupBy(*key).agg(F.min(F.struct("batch", "Line"))["Line"].alias("Line"))
    parsed = landing.parse_typed(new, "sales", landing.SALES_FOLDER)
    landing.valid_rows(parsed, "sales").write.mode("overwrite").parquet(f"{target}/batch={first}")
    landing.rejected_lines(parsed).write.mode("overwrite").parquet(f"{quarantine}/batch={first}")
    if newest is not None:
        spark.createDataFrame([(newest,)], "batch long").write.mode("append").parquet(ingested)


def sales_upsert(spark: SparkSession, sales_stream: DataFrame, target: str, work: str,
                 checkpoint: str) -> None:
    """Keep the day-partitioned cleaned sales table current by merging what a
    ``file_stream`` delivers on SalesID.

    Each Parquet table, a file or a folder of part files, is one delivery.  Deliveries
    count in the order in which their first files were written, so a sale that is corrected twice ends with
    the second correction; two versions of a sale in one delivery are a conflict and change nothing.

    Micro-batches are first collected, then merged together, so the result does
    not depend on how files fall into them.  What was merged is recorded after the
    merge; a run that stopped before that merges the same rows again, which changes
    nothing."""
    arrived, merged = f"{work}/arrived", f"{work}/merged"
    table = F.regexp_extract("_metadata.file_path", DELIVERED_TABLE, 1)
    stream = sales_stream.select("*", table.alias("Table"), F.col("_metadata.file_modification_time").alias("WrittenAt"))
    run_available(stream.writeStream.foreachBatch(_write_changes(arrived)), checkpoint)
    if not path_exists(spark, arrived):
        return
    rows = spark.read.schema(T.StructType([*stream.schema.fields, T.StructField("batch", T.LongType())])).parquet(arrived)
    last = -1
    if path_exists(spark, merged):
        last = spark.read.parquet(merged).agg(F.max("batch")).first()[0]
    new = rows.where(F.col("batch") > last)
    newest = new.agg(F.max("batch")).first()[0]
    if newest is not None:
        first_written = new.groupBy("Table").agg(F.min("WrittenAt").alias("WrittenAt"))
        numbered = first_written.select("Table", F.struct("WrittenAt", "Table").alias("Delivery"))
        delta = lookup_join(new.drop("WrittenAt", "batch"), numbered, "Table").drop("Table")
        merge_batch(spark, target, delta, f"{work}/merge-{last + 1}-{newest}")
        spark.createDataFrame([(newest,)], "batch long").write.mode("append").parquet(merged)
