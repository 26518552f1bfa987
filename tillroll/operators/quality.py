"""Data-quality reports over the raw tables.

Duplicate detection is done in two grouped steps: identical rows are first
collapsed with their multiplicity (a shuffle on all columns, so no key is
hot), then the distinct rows are grouped by key.  Whether a column varies
within a key is a min/max comparison, which avoids one distinct count per
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join


def _varies(c: str):
    col = F.col(c)
    has_null = F.count(F.lit(1)) > F.count(col)
    two_values = F.min(col) != F.max(col)
    return F.coalesce(two_values, F.lit(False)) | (has_null & (F.count(col) > 0))


def key_versions(df: DataFrame, key: str, differing: bool = False) -> DataFrame:
    """Per key occurring more than once: copies, distinct versions, whether
    they conflict and (optionally) how many other columns vary."""
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("Copies"), F.count(F.lit(1)).alias("Versions")]
    others = [c for c in cols if c != key]
    if differing:
        aggs.append(sum(F.when(_varies(c), 1).otherwise(0) for c in others).alias("DifferingColumns"))
    g = distinct_rows.groupBy(key).agg(*aggs).where(F.col("Copies") > 1)
    out = [key, F.col("Copies").cast("bigint"), F.col("Versions").cast("bigint"),
           (F.col("Versions") > 1).alias("Conflicting")]
    if differing:
        out.append(F.col("DifferingColumns").cast("int"))
    return g.select(*out)


def customer_key_conflicts(customers: DataFrame) -> DataFrame:
    return key_versions(customers, "CustomerID")


def duplicate_sales_keys(sales: DataFrame) -> DataFrame:
    return key_versions(sales, "SalesID", differing=True)


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values per column of one table, as
    one aggregate unpivoted into one row per column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_null{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_dist{i}"))
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _null{i}, _dist{i}" for i, c in enumerate(cols))
    long = one.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (ColumnName, NullValues, DistinctValues)")
    return long.select(
        F.lit(table).alias("TableName"), "ColumnName", F.col("_rows").alias("Rows"),
        F.col("NullValues").cast("bigint"), F.col("DistinctValues").cast("bigint"),
        F.try_divide(F.col("NullValues"), F.col("_rows")).cast("double").alias("NullShare"))


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = null_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def orphan_keys(lines: DataFrame, key: str, raw_ids: DataFrame, dim_ids: DataFrame,
                **join_opts) -> DataFrame:
    """Classify each line's reference as NULL, unknown to the raw table,
    dropped by the dimension, or good."""
    ids = (raw_ids.select(F.col(raw_ids.columns[0]).alias("_id")).distinct()
           .withColumn("_in_raw", F.lit(True))
           .join(dim_ids.select(F.col(dim_ids.columns[0]).alias("_id")).distinct()
                 .withColumn("_in_dim", F.lit(True)), "_id", "full"))
    # One row per id, so an id with many lines weighs no more than any other.
    refs = lines.groupBy(F.col(key).alias("_id")).agg(F.count(F.lit(1)).alias("_lines"))
    tagged = lookup_join(refs, ids, "_id", how="left", **join_opts)
    is_null = F.col("_id").isNull()
    unknown = ~is_null & F.col("_in_raw").isNull()
    dropped = ~is_null & F.col("_in_raw").isNotNull() & F.col("_in_dim").isNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_lines"))), F.lit(0)).cast("bigint")

    return tagged.agg(
        total(is_null).alias("NullLines"),
        total(unknown).alias("UnknownLines"),
        F.count(F.when(unknown, 1)).alias("UnknownIds"),
        total(dropped).alias("DroppedLines"),
        total(~is_null & ~unknown & ~dropped).alias("GoodLines"),
    ).select(F.lit(key).alias("KeyName"), "*")


def orphan_keys_report(stg: DataFrame, raw: dict[str, DataFrame], dims: dict[str, DataFrame],
                       **join_opts) -> DataFrame:
    parts = [
        orphan_keys(stg, "CustomerID", raw["customers"].select("CustomerID"),
                    dims["customers"].select("CustomerID"), **join_opts),
        orphan_keys(stg, "SalesPersonID", raw["employees"].select("EmployeeID"),
                    dims["employees"].select("EmployeeID"), **join_opts),
        orphan_keys(stg, "ProductID", raw["products"].select("ProductID"),
                    dims["products"].select("ProductID"), **join_opts),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("KeyName", *[F.col(c).cast("bigint") for c in
                                   ["NullLines", "UnknownLines", "UnknownIds", "DroppedLines", "GoodLines"]])
