"""Keyed incremental merge of a sales batch into the day-partitioned cleaned
sales table.

Plain Parquet has no MERGE, and overwriting partitions dynamically would
leave the old copy of a key that moved to another day.  So the merge works
day by day:

1. Clean the batch, collapse identical rows, and set aside keys that still
   have more than one row (conflicts) in a quarantine.
2. The affected days are the days of the target's rows for accepted keys
   plus the days of the accepted batch rows.  Their new contents -- target
   rows of those days whose key is not accepted, plus the accepted batch rows
   -- are written once to a staging dataset, partitioned by day.
3. The affected days of the target are replaced by their staged contents a
   group of days at a time, with dynamic partition overwrite, and each
   finished group is recorded in a journal.  A day whose staged contents are
   empty is overwritten with an empty dataset, so it holds no rows.  If a
   run stops while a group is being committed, the staged copy still holds
   that group's rows and the restart writes the group again.

Several deliveries can be merged at once: with a ``Delivery`` column that numbers
them, conflicts are judged within each delivery and the latest accepted row of a key
wins, which is what merging them one after the other gives, but every day is rewritten once.

A restarted merge of the same batch reuses the staging dataset once it is
complete and replaces only the days the journal does not list.  Merging a
batch whose journal is complete changes nothing, and because
``(T - keys(B)) + B`` is idempotent, merging it again from scratch does not
change the table either.  The merge assumes a single writer.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast
from tillroll.operators.silver import STG_SALES_COLUMNS, clean_sales
from tillroll.session import run_dir, saved
from tillroll.sources.sinks import partitioned_write
from tillroll.sources.tables import path_exists


class MergeStopped(RuntimeError):
    """Raised when a merge is told to stop after a number of days."""


def clean_batch(delta: DataFrame) -> DataFrame:
    """The batch cleaned like the sales table, identical rows counted once (within
    each delivery, if it has a ``Delivery`` column)."""
    return clean_sales(delta, *(c for c in delta.columns if c == "Delivery")).distinct()


def split_conflicts(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows): a key is rejected when the cleaned
    batch still holds more than one distinct row for it.  With deliveries,
    each is judged alone; all accepted rows are given, see ``newest``."""
    own = [c for c in batch.columns if c == "Delivery"]
    keys = ["SalesID", *own]
    counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    accepted = batch.join(counts.where(F.col("_rows") == 1), keys, "left_semi")
    rejected = batch.join(counts.where(F.col("_rows") > 1), keys, "left_semi")
    return accepted.select(*STG_SALES_COLUMNS, *own), rejected.select(*STG_SALES_COLUMNS, *own)


def newest(rows: DataFrame) -> DataFrame:
    """Of every key the rows of its latest delivery."""
    if "Delivery" not in rows.columns:
        return rows
    last = rows.groupBy("SalesID").agg(F.max("Delivery").alias("Delivery"))
    return rows.join(last, ["SalesID", "Delivery"], "left_semi").select(*STG_SALES_COLUMNS)


def merged_rows(target: DataFrame, accepted: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The merge as rows: target rows whose key is not accepted (or not in
    ``keys``), plus the accepted batch rows."""
    keys = accepted.select("SalesID") if keys is None else keys
    return target.join(keys, "SalesID", "left_anti").select(*STG_SALES_COLUMNS).unionByName(accepted)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*STG_SALES_COLUMNS)
    return spark.read.schema(schema).parquet(path).select(*STG_SALES_COLUMNS)


def days_with_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """``SalesID`` and ``SalesDay`` of the rows of ``target`` that have one of the ``keys``."""
    if fits_broadcast(keys):
        keys = F.broadcast(keys)
    return saved(target.select("SalesID", "SalesDay").join(keys, "SalesID", "left_semi"), "days_with_keys")


def day_groups(found: DataFrame, days: list | None = None, most: int | None = None) -> Iterator[tuple[list, DataFrame]]:
    """Split ``days`` (or those of ``found``, see ``days_with_keys``) into groups that hold at
    most ``most`` found rows each, and give each group's keys.

    These few keys are broadcast, so the table is filtered where it lies, however many keys
    there are in all.  Only a single day with more than ``most`` is left to a shuffled join."""
    most = MAX_BROADCAST_ROWS if most is None else most
    counts = {r["SalesDay"]: r["count"] for r in found.groupBy("SalesDay").count().collect()}
    groups: list[list] = [[]]
    size = 0
    for day in sorted(counts) if days is None else days:
        size += counts.get(day, 0)
        if groups[-1] and size > most:
            groups.append([])
            size = counts.get(day, 0)
        groups[-1].append(day)
    for group in groups:
        keys = found.where(F.col("SalesDay").isin(group)).select("SalesID")
        yield group, F.broadcast(keys) if sum(counts.get(d, 0) for d in group) <= most else keys


def rows_with_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``target`` that have one of the ``keys``, written once."""
    if fits_broadcast(keys):
        return saved(target.join(F.broadcast(keys), "SalesID", "left_semi"), "rows_with_keys")
    path = run_dir(target.sparkSession, "rows_with_keys")
    for days, some in day_groups(days_with_keys(target, keys)):
        target.where(F.col("SalesDay").isin(days)).join(some, "SalesID", "left_semi").write.mode("append").parquet(path)
    return target.sparkSession.read.schema(target.schema).parquet(path)


def merge_batch(spark: SparkSession, target_path: str, delta: DataFrame, work_dir: str,
                stop_after_days: int | None = None, days_per_job: int = 32) -> dict:
    """Merge ``delta`` into the day-partitioned table at ``target_path``.

    ``work_dir`` is this batch's own folder (staging, journal, quarantine);
    running again with the same folder resumes an interrupted merge.
    ``stop_after_days`` stops the run after replacing that many days, to
    rehearse a restart.  Returns counts of what was done."""
    batch = clean_batch(delta)
    planned = path_exists(spark, f"{work_dir}/plan")
    accepted, rejected = split_conflicts(batch if planned else saved(batch, "batch"))
    accepted = newest(accepted)
    if not planned:
        rejected.write.mode("overwrite").parquet(f"{work_dir}/quarantine")
        if not path_exists(spark, target_path):
            # Nothing to replace yet: the accepted rows are the whole table.  A
            # rerun after a stop finds the partly written table and merges into
            # it, which gives the same rows.
            partitioned_write(accepted, target_path)
            return {"days": None, "replaced": None}
    return replace_keys(spark, target_path, accepted.select("SalesID"), accepted, work_dir,
                        stop_after_days, days_per_job)


def replace_keys(spark: SparkSession, target_path: str, keys: DataFrame, rows: DataFrame, work_dir: str,
                 stop_after_days: int | None = None, days_per_job: int = 32) -> dict:
    """Remove all rows with a SalesID of ``keys`` from the table at ``target_path`` and
    add ``rows``, rewriting only the days that either touches.  ``work_dir`` and the
    other parameters are those of ``merge_batch``."""
    schema = rows.schema
    staged_path, plan_path, done_path = (f"{work_dir}/{name}" for name in ("staged", "plan", "done"))
    if not path_exists(spark, plan_path):
        target = read_table(spark, target_path, schema)
        rows = saved(rows, "rows")
        found = days_with_keys(target, saved(keys.distinct(), "keys"))
        days = found.select("SalesDay").union(rows.select("SalesDay")).distinct()
        day_list = sorted(r["SalesDay"] for r in days.collect())
        mode = "overwrite"
        for group, some in day_groups(found, day_list):
            in_days = F.col("SalesDay").isin(group)
            partitioned_write(merged_rows(target.where(in_days), rows.where(in_days), some), staged_path, mode=mode)
            mode = "append"
        written = spark.read.schema(schema).parquet(staged_path)
        filled = {r["SalesDay"] for r in written.select("SalesDay").distinct().collect()}
        # The plan is written last: its presence means staging is complete.
        spark.createDataFrame([(d, d in filled) for d in day_list], "SalesDay date, HasRows boolean") \
            .coalesce(1).write.mode("overwrite").parquet(plan_path)
    plan = {r["SalesDay"]: r["HasRows"] for r in spark.read.parquet(plan_path).collect()}
    done = set()
    if path_exists(spark, done_path):
        done = {r["SalesDay"] for r in spark.read.parquet(done_path).collect()}
    pending = [d for d in sorted(plan) if d not in done]
    staged = spark.read.schema(schema).parquet(staged_path)
    replaced = 0
    while pending:
        if stop_after_days is not None and replaced >= stop_after_days:
            raise MergeStopped(f"stopped after {replaced} days")
        size = days_per_job if stop_after_days is None else min(days_per_job, stop_after_days - replaced)
        group, pending = pending[:size], pending[size:]
        filled = [d for d in group if plan[d]]
        if filled:
            # The staged files are already split by day and sorted by key, so
            # the copy needs no shuffle: each staged file becomes a file of
            # the same day in the target.
            (staged.where(F.col("SalesDay").isin(filled)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("SalesDay")
             .parquet(target_path))
        for day in group:
            if not plan[day]:
                empty = spark.createDataFrame([], schema).drop("SalesDay")
                empty.write.mode("overwrite").parquet(f"{target_path}/SalesDay={day.isoformat()}")
        spark.createDataFrame([(d,) for d in group], "SalesDay date").coalesce(1) \
            .write.mode("append").parquet(done_path)
        replaced += len(group)
    return {"days": len(plan), "replaced": replaced}


def changed_customers(target: DataFrame, delta: DataFrame) -> DataFrame:
    """The distinct CustomerIDs, NULL included, whose lines merging ``delta`` would change
    in any column or in how often a line occurs.  Only the sales of accepted keys are compared."""
    accepted = saved(newest(split_conflicts(clean_batch(delta))[0]), "accepted")
    replaced = rows_with_keys(target.select(*STG_SALES_COLUMNS), accepted.select("SalesID"))
    return (replaced.exceptAll(accepted).select("CustomerID")
            .unionByName(accepted.exceptAll(replaced).select("CustomerID")).distinct())


def merge_audit(target: DataFrame, delta: DataFrame) -> DataFrame:
    """What merging ``delta`` does with each of its dated keys."""
    batch = saved(clean_batch(delta), "batch")
    per_key = batch.groupBy("SalesID").agg(
        F.count(F.lit(1)).alias("BatchRows"), F.max("SalesDay").alias("_day"))
    single = batch.join(per_key.where(F.col("BatchRows") == 1).select("SalesID"), "SalesID", "left_semi")
    b = single.select(*[F.col(c).alias(f"_b_{c}") for c in STG_SALES_COLUMNS])
    t = rows_with_keys(target, batch.select("SalesID").distinct())
    same = None
    for c in STG_SALES_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        same = eq if same is None else same & eq
    t_stats = (t.join(b, t["SalesID"] == b["_b_SalesID"], "left")
               .groupBy("SalesID").agg(F.min("SalesDay").alias("OldDay"),
                                       F.count(F.lit(1)).alias("_t_rows"),
                                       F.count(F.when(same, 1)).alias("_t_same")))
    out = per_key.join(t_stats, "SalesID", "left")
    action = (F.when(F.col("BatchRows") > 1, "rejected")
              .when(F.col("_t_rows").isNull(), "insert")
              .when(F.col("_t_same") == F.col("_t_rows"), "unchanged")
              .otherwise("update"))
    return out.select("SalesID", F.col("BatchRows").cast("bigint"), action.alias("Action"),
                      "OldDay", F.when(F.col("BatchRows") == 1, F.col("_day")).alias("NewDay"))


def merge_rewrite_cost(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Per day partition that merging ``delta`` would rewrite: its rows
    before and after the merge.  Nothing is written; the affected days are a
    calendar-bounded set, so filtering the target by them is a broadcast
    semi-join."""
    accepted, _ = split_conflicts(clean_batch(delta))
    keys = accepted.select("SalesID").distinct()
    days = (target.join(keys, "SalesID", "left_semi").select("SalesDay")
            .union(accepted.select("SalesDay")).distinct())
    in_days = target.join(F.broadcast(days), "SalesDay", "left_semi")
    before = in_days.groupBy("SalesDay").agg(F.count(F.lit(1)).alias("RowsBefore"))
    after = merged_rows(in_days, accepted).groupBy("SalesDay").agg(F.count(F.lit(1)).alias("RowsAfter"))
    out = days.join(before, "SalesDay", "left").join(after, "SalesDay", "left")
    return out.select("SalesDay", F.coalesce("RowsBefore", F.lit(0)).alias("RowsBefore"),
                      F.coalesce("RowsAfter", F.lit(0)).alias("RowsAfter"))
