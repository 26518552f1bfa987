"""Reading delivered files: CSV tables, lookup seeds, the list of landed
files, and the schema of JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.records import record_fields
from tillroll.sources.schemas import LOAD_SCHEMAS
from tillroll.sources.sinks import overwrite_sink


def csv_load(spark: SparkSession, path: str, table: str, mode: str = "FAILFAST") -> DataFrame:
    """Read CSV files by position against a table's declared schema,
    skipping the header.  A malformed row fails the read in ``FAILFAST``
    mode; ``PERMISSIVE`` turns its fields into NULLs instead."""
    return (spark.read.schema(LOAD_SCHEMAS[table]).option("header", True).option("escape", '"')
            .option("mode", mode).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path))


def seed_export(df: DataFrame, path: str, table: str) -> None:
    """Write a lookup as CSV that ``csv_load`` reads back, columns in the declared order,
    for people to keep and edit.  NULLs are empty fields and empty texts quoted."""
    (df.select(*LOAD_SCHEMAS[table].names).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def seed_load(spark: SparkSession, path: str, table: str, target: str) -> DataFrame:
    """Load a small lookup CSV with its declared column types, replacing any
    earlier copy at ``target``, and return the written table."""
    overwrite_sink(csv_load(spark, path, table), target)
    return spark.read.parquet(target)


def landed_files(spark: SparkSession, folder: str, contains: str = "") -> DataFrame:
    """Files under ``folder`` whose name contains ``contains``, with their
    size, listed by a distributed ``binaryFile`` scan that reads no content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select("path", "length"))
    name = F.element_at(F.split("path", "/"), -1)
    return files.where(name.contains(contains)).select(name.alias("FileName"), "path", "length")


def file_arrival(expected: DataFrame, files: DataFrame) -> DataFrame:
    """For each expected file name, whether it arrived and its size."""
    return expected.select("FileName").distinct().join(files, "FileName", "left").select(
        "FileName", F.col("path").isNotNull().alias("Arrived"), "length")


def infer_record_schema(records: DataFrame, column: str) -> DataFrame:
    """One row per field path of JSON records in ``column``: its type
    (INTEGER, FLOAT, BOOLEAN, STRING, RECORD) and mode (NULLABLE, or
    REPEATED for arrays)."""
    return record_fields(records, column).select("FieldPath", "FieldType", "Mode")
