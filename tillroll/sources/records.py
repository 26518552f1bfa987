"""The fields of JSON records, found by looking at all of them.

Texts are parsed to Spark's VARIANT type and unfolded one level at a time, as deep
as any record goes, with built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kind(value) -> F.Column:
    """The name of a variant's type, without parts and precision."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def parsed_objects(records: DataFrame, column: str) -> DataFrame:
    """``record`` and ``value`` of every text in ``column`` that is one valid JSON object
    without repeated names."""
    text = F.col(column)
    # The parser ignores what follows a complete value, so the text is parsed between brackets of both kinds.
    listed, named = (F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}")))
    return (records.select(F.monotonically_increasing_id().alias("record"),
                           F.when(named.isNotNull(), F.variant_get(listed, "$[0]", "variant")).alias("value"))
            .where(_kind("value") == "OBJECT"))


def record_fields(records: DataFrame, column: str) -> DataFrame:
    """One row per field path of the JSON objects in ``column``: ``FieldPath``, ``FieldType``,
    ``Mode`` and the number of ``Records`` that have it.

    Lists add nothing to a path; they make its mode REPEATED, and their elements count
    for the type.  NULLs say nothing about a type.  Other texts are left out."""
    spark = records.sparkSession
    level = parsed_objects(records, column).select(
        "record", F.lit(None).cast("string").alias("path"), "value", F.lit("OBJECT").alias("kind"), F.lit(False).alias("listed"))
    fields = None
    while fields is None or not level.isEmpty():
        inside = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).toDF("pos", "name", "part"))
        named = F.col("kind") == "OBJECT"
        found = inside.select(
            "record", F.when(named, F.concat_ws(".", "path", "name")).otherwise(F.col("path")).alias("path"),
            F.col("part").alias("value"), _kind("part").alias("kind"), (F.col("listed") | ~named).alias("listed"),
            named.alias("named"))
        fields = found.drop("value") if fields is None else fields.unionByName(found.drop("value"))
        level = found.where(F.col("kind").isin("OBJECT", "ARRAY")).drop("named")
    kind = F.col("kind")
    said = ~kind.isin("ARRAY", "VOID")
    # Only below a list can a record have a path more than once.
    g = fields.groupBy("path").agg(
        F.count_if(said).alias("said"), F.bool_or(kind == "ARRAY").alias("repeated"),
        *[F.count_if(kind.isin(*kinds)).alias(name) for name, kinds in TYPES.items()],
        F.count_if(F.col("named") & ~F.col("listed")).alias("plain"),
        F.count_distinct(F.when(F.col("named") & F.col("listed"), F.col("record"))).alias("below"))
    whole = F.lit("STRING")
    for name in reversed(TYPES):
        whole = F.when((F.col("said") > 0) & (F.col(name) == F.col("said")), name).otherwise(whole)
    return g.select(F.col("path").alias("FieldPath"), whole.alias("FieldType"),
                    F.when(F.col("repeated"), "REPEATED").otherwise("NULLABLE").alias("Mode"),
                    (F.col("plain") + F.col("below")).alias("Records"))


#: Field types, each before the wider one, with the variant types they take.
TYPES = {"RECORD": ("OBJECT",), "BOOLEAN": ("BOOLEAN",), "INTEGER": ("BIGINT",), "FLOAT": ("BIGINT", "DECIMAL", "DOUBLE")}
