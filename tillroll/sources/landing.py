"""CSV files in the landing area, held as one row per text line.

Every function here works on the ``(FileName, LineNumber, Line)`` rows of the
landing area with column expressions only: lines are split into fields by a
regular expression that ignores commas inside double quotes, fields are
unquoted, and values are validated with patterns and safe casts.  Nothing is
parsed on Spark's driver, and files of any number or size are handled as
ordinary rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.joins import lookup_join
from tillroll.sources.schemas import LOAD_SCHEMAS
from tillroll.sources.sinks import append_sink
from tillroll.sources.tables import path_exists

# Stands for a separating comma while a line is cut; no text file holds it.
SEPARATOR = "\x00,\x00"
INTEGER_PATTERN = r"^-?[0-9]+$"
NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

REJECT_REASONS = ("field_count", "bad_integer", "bad_number", "bad_timestamp")

SALES_FOLDER = "raw/sales/"
CUSTOMERS_FOLDER = "raw/customers/"


def split_fields(line) -> Column:
    """Cut a line at its commas outside quotes: those that an even number of
    quotes follows.  The line is cut at its quotes once, and every second part,
    counted from the end, lies outside them."""
    line = F.col(line) if isinstance(line, str) else line
    from_end = F.reverse(F.split(line, '"', -1))
    cut = F.transform(from_end, lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(SEPARATOR)))
                      .otherwise(part))
    return F.split(F.array_join(F.reverse(cut), '"'), SEPARATOR, -1)


def _unquoted(arr: Column) -> Column:
    """Unquote every field: a field wholly inside double quotes loses them and
    its doubled quotes become single ones; an empty unquoted field is NULL."""
    return F.transform(arr, lambda f: F.when(f == "", F.lit(None).cast("string"))
                       .when(f.rlike('^".*"$') & (F.length(f) >= 2),
                             F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'))
                       .otherwise(f))


def data_lines(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Lines after each file's header, empty lines dropped."""
    out = lines.where((F.col("LineNumber") > 1) & (F.col("Line") != ""))
    if folder:
        out = out.where(F.col("FileName").startswith(folder))
    return out


def is_integer(v: Column) -> Column:
    return v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()


def is_number(v: Column) -> Column:
    return v.rlike(NUMBER_PATTERN) & v.try_cast("double").isNotNull()


def is_timestamp(v: Column) -> Column:
    return v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp_ntz").isNotNull()


_CHECKS = {T.LongType(): ("bad_integer", is_integer), T.DoubleType(): ("bad_number", is_number),
           T.TimestampNTZType(): ("bad_timestamp", is_timestamp)}


def parse_typed(lines: DataFrame, table: str, folder: str) -> DataFrame:
    """Split and validate the data lines of one table's files against its
    declared schema.  Adds the typed columns, ``Reason`` (NULL for a valid
    line, else the first failing check) and keeps ``Line``."""
    schema = LOAD_SCHEMAS[table]
    n = len(schema.fields)
    df = data_lines(lines, folder).withColumn("_f", _unquoted(split_fields("Line")))
    reason = F.when(F.size("_f") != n, F.lit("field_count"))
    by_reason: dict[str, list[Column]] = {}
    for i, field in enumerate(schema.fields):
        if field.dataType in _CHECKS:
            label, check = _CHECKS[field.dataType]
            v = F.get(F.col("_f"), i)
            by_reason.setdefault(label, []).append(v.isNull() | check(v))
    for label in REJECT_REASONS[1:]:
        if label in by_reason:
            ok = by_reason[label][0]
            for c in by_reason[label][1:]:
                ok = ok & c
            reason = reason.when(~ok, F.lit(label))
    typed = [F.get(F.col("_f"), i).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
             else F.get(F.col("_f"), i).alias(f.name) for i, f in enumerate(schema.fields)]
    return df.select("FileName", "LineNumber", "Line", reason.alias("Reason"), *typed)


def valid_rows(parsed: DataFrame, table: str) -> DataFrame:
    names = [f.name for f in LOAD_SCHEMAS[table].fields]
    return parsed.where(F.col("Reason").isNull()).select("FileName", "LineNumber", *names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("Reason").isNotNull()).select("FileName", "LineNumber", "Line", "Reason")


def reject_summary(parsed: DataFrame) -> DataFrame:
    return rejected_lines(parsed).groupBy("FileName", "Reason").agg(
        F.count(F.lit(1)).alias("RejectedLines"), F.min("LineNumber").alias("FirstLine"))


def infer_csv_schema(lines: DataFrame) -> DataFrame:
    """Column names from each file's header and, per position, the narrowest
    of bigint, double, timestamp or string that fits every non-empty value."""
    header = (lines.where(F.col("LineNumber") == 1)
              .select("FileName", F.posexplode(_unquoted(split_fields("Line"))).alias("_p", "ColumnName"))
              .select("FileName", (F.col("_p") + 1).cast("int").alias("Position"), "ColumnName"))
    data = data_lines(lines)
    counts = data.groupBy("FileName").agg(F.count(F.lit(1)).alias("_lines"))
    values = (data.select("FileName", F.posexplode(_unquoted(split_fields("Line"))).alias("_p", "v"))
              .where(F.col("v").isNotNull() & (F.col("v") != ""))
              .groupBy("FileName", (F.col("_p") + 1).cast("int").alias("Position"))
              .agg(F.count(F.lit(1)).alias("_filled"),
                   F.bool_and(is_integer(F.col("v"))).alias("_int"),
                   F.bool_and(is_number(F.col("v"))).alias("_num"),
                   F.bool_and(is_timestamp(F.col("v"))).alias("_ts")))
    out = (header.join(values, ["FileName", "Position"], "left")
           .join(counts, "FileName", "left"))
    filled = F.coalesce(F.col("_filled"), F.lit(0))
    kind = (F.when(filled == 0, "string").when(F.col("_int"), "bigint")
            .when(F.col("_num"), "double").when(F.col("_ts"), "timestamp").otherwise("string"))
    return out.select("FileName", "Position", "ColumnName", kind.alias("InferredType"),
                      (filled < F.coalesce(F.col("_lines"), F.lit(0))).alias("IsNullable"))


def landing_audit(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per announced or delivered file: promised rows, arrival and data rows."""
    announced = manifest.groupBy("FileName").agg(F.max("ExpectedRows").alias("ExpectedRows"))
    delivered = lines.groupBy("FileName").agg(
        F.count(F.when((F.col("LineNumber") > 1) & (F.col("Line") != ""), 1)).alias("DataRows"))
    out = announced.join(delivered.withColumn("Arrived", F.lit(True)), "FileName", "full")
    arrived = F.coalesce(F.col("Arrived"), F.lit(False))
    rows = F.coalesce(F.col("DataRows"), F.lit(0)).cast("bigint")
    return out.select("FileName", "ExpectedRows", arrived.alias("Arrived"), rows.alias("DataRows"),
                      (arrived & F.coalesce(rows == F.col("ExpectedRows"), F.lit(False))).alias("Complete"))


def ingest(parsed: DataFrame, table: str, target: str, quarantine: str) -> None:
    """Append a table's valid rows to ``target`` and its rejected lines to
    ``quarantine``.

    Both datasets are partitioned by source file and written with dynamic
    partition overwrite, so ingesting the same files again replaces their
    own partitions and adds nothing, even after a run that stopped half way.
    """
    valid = valid_rows(parsed, table)
    bad = rejected_lines(parsed)
    for df, path in ((valid, target), (bad, quarantine)):
        (df.repartition("FileName").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("FileName").parquet(path))


def append_landed(spark: SparkSession, lines: DataFrame, targets: dict[str, tuple[str, str]], work: str) -> bool:
    """Append the valid rows of files that were not taken before to raw tables, and
    their rejected lines to quarantine; False if there is no new file.

    ``targets`` names for each table its folder in the landing area and the path of the raw
    table, which is made if missing.  ``work`` holds the record: the files of each batch
    are written down before any row is appended, and a batch goes to a partition of its
    own.  So a run that stopped half way is done again with the same files and adds none twice."""
    files, done = f"{work}/files", f"{work}/done"
    number = 1
    if path_exists(spark, done):
        number += spark.read.parquet(done).agg(F.max("Batch")).first()[0]
    planned = f"{files}/Batch={number}"
    if not path_exists(spark, planned):
        new = lines.select("FileName").distinct()
        if number > 1:
            new = new.join(spark.read.parquet(files).select("FileName"), "FileName", "left_anti")
        if new.isEmpty():
            return False
        new.write.mode("overwrite").parquet(planned)
    lines = lookup_join(lines, spark.read.parquet(planned), "FileName")
    for table, (folder, path) in targets.items():
        parsed = parse_typed(lines, table, folder)
        append_sink(valid_rows(parsed, table).drop("FileName", "LineNumber"), path, batch=number)
        append_sink(rejected_lines(parsed), f"{work}/quarantine_{table}", batch=number)
    append_sink(spark.createDataFrame([(number,)], "Batch int"), done)
    return True
