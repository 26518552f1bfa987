"""How likely each customer is to buy again within four weeks.

A logistic regression learns from the four weeks before the period in question: what was
known of each customer before them, and whether the customer then came back.  It is applied
to what is known four weeks later.  Lines are first reduced to one row per customer and
shopping day, so the work after that grows with customers and not with lines.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed

PERIOD = 28
HABITS = ("rest", "days", "lately", "before", "known_for", "overdue")


def habits(ago: Column) -> Column:
    """Aggregate of a customer's shopping days, each ``ago`` days before a date; later days
    (0 or less) don't count.  NULL for customers who hadn't bought by then."""
    past = F.when(ago > 0, ago)
    last, first, days = F.min(past), F.max(past), F.count(past)
    gap = (first - last + 1) / days
    return F.when(last.isNotNull(), F.struct(
        F.log1p(last).alias("rest"), F.log1p(days).alias("days"),
        (F.count_if(past <= PERIOD) / PERIOD).alias("lately"),
        (F.count_if(past.between(PERIOD + 1, 3 * PERIOD)) / (2 * PERIOD)).alias("before"),
        F.log1p(first).alias("known_for"),
        F.log1p(last / gap).alias("overdue")))


def _chance(known: DataFrame) -> DataFrame:
    """Add ``chance``, fitted on the column ``then`` and its outcome ``came`` and applied to ``now``."""
    cases = known.where("then IS NOT NULL")
    total, came = cases.agg(F.count(F.lit(1)), F.count_if("came")).first()
    if came in (0, total):  # nothing tells customers apart
        return known.withColumn("chance", F.lit((came + 1) / (total + 2)))
    assemble = VectorAssembler(inputCols=list(HABITS), outputCol="features")
    examples = assemble.transform(cases.select("then.*", F.col("came").cast("double").alias("label")))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(examples)
    scored = model.transform(assemble.transform(known.select("*", "now.*")))
    return scored.withColumn("chance", vector_to_array("probability")[1])


def customer_return_forecast(stg: DataFrame) -> DataFrame:
    """Each customer's chance of returning in the last four weeks of the log, estimated from the
    time before them, beside what happened and whether the customer bought in the four weeks before."""
    days = checkpointed(stg.where("CustomerID IS NOT NULL").select("CustomerID", "SalesDay").distinct())
    start = F.lit(days.agg(F.date_sub(F.max("SalesDay"), PERIOD - 1)).first()[0]).cast("date")
    ago = F.datediff(start, "SalesDay")
    known = checkpointed(days.groupBy("CustomerID").agg(
        habits(ago).alias("now"), habits(ago - PERIOD).alias("then"),
        F.coalesce(F.bool_or(ago.between(1, PERIOD)), F.lit(False)).alias("came"),
        F.bool_or(ago <= 0).alias("returned")).where("now IS NOT NULL"))
    return _chance(known).select("CustomerID", F.round("chance", 6).alias("ReturnProbability"),
                                 F.col("returned").alias("Returned"), F.col("came").alias("BoughtLately"))
