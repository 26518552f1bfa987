"""Table writes: append, overwrite, day-partitioned clustered write and
publishing as a view or table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def append_sink(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, batch: int | None = None) -> None:
    """Append rows, creating the dataset if it does not exist.

    With ``batch`` the rows form the partition ``Batch=<batch>`` of the dataset.
    Appending the same batch again replaces it, so a job that stopped can append once more."""
    w = df.write.mode("append" if batch is None else "overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path if batch is None else f"{path}/Batch={batch}")


def overwrite_sink(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the dataset's contents."""
    df.write.mode("overwrite").format(fmt).save(path)


def partitioned_write(df: DataFrame, path: str, partition_by: str = "SalesDay",
                      cluster_by=("CustomerID", "ProductID"), mode: str = "overwrite",
                      num_partitions: int | None = None,
                      max_records_per_file: int = 5_000_000, dynamic: bool = False) -> None:
    """Write partitioned by day, rows sorted by the clustering keys.

    With adaptive execution on, rows are shuffled by day under a
    ``rebalance`` hint: Spark splits a large day into tasks of the advisory
    size and merges small days, so files come out evenly sized without a
    sampling pass over the input.  Otherwise (or when ``num_partitions`` is
    given) rows are range-partitioned on (day, clustering keys).  Either way
    a hot customer's rows are spread over many tasks, and each file is sorted
    by the clustering keys so Parquet row-group statistics can skip data on
    key filters.  With ``dynamic`` an overwrite replaces only the days present
    in ``df``."""
    cluster = [c for c in cluster_by if c in df.columns]
    conf = df.sparkSession.conf
    if num_partitions is None and conf.get("spark.sql.adaptive.enabled", "true") == "true":
        spread = df.hint("rebalance", partition_by)
    else:
        n = num_partitions or int(conf.get("spark.sql.shuffle.partitions"))
        spread = df.repartitionByRange(n, partition_by, *cluster)
    laid_out = spread.sortWithinPartitions(partition_by, *cluster)
    w = laid_out.write.mode(mode).partitionBy(partition_by).option("maxRecordsPerFile", max_records_per_file)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     columns: list[str]) -> DataFrame:
    """Read a day-partitioned dataset with its declared schema and column
    order (the partition column comes back last otherwise)."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a result: a temporary view, or a table written to ``path``
    and registered as a view over the written files."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        overwrite_sink(df, path)
        written = spark.read.parquet(path)
        written.createOrReplaceTempView(name)
        return written
    raise ValueError(f"unknown kind {kind!r}")
