"""Demand of the coming week per product category.

Sales are first summed per day and category, a table that grows with the calendar
only.  The week to come is the trend of up to eight past weeks, damped by half, and is dealt
to its days as those weeks were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.session import checkpointed

WEEKS, DAMPING = 8, 0.5


def daily_demand(stg: DataFrame, dim_prod: DataFrame, **join_opts) -> DataFrame:
    """Units per sale day and category."""
    lines = lookup_join(stg.select("ProductID", "Quantity", "SalesDay"), dim_prod.select("ProductID", "CategoryName"),
                        "ProductID", **join_opts)
    return lines.groupBy("SalesDay", "CategoryName").agg(F.sum("Quantity").alias("Units"))


def expected_week(history: DataFrame, categories: DataFrame, start) -> DataFrame:
    """``CategoryName``, ``SalesDay`` and ``ForecastUnits`` of the seven days from ``start``, from
    the days before it in ``history`` (see ``daily_demand``).

    Only full weeks since a category's first sale count, or its one unfinished week; a category
    without history is expected to sell nothing."""
    past = history.where(F.col("SalesDay") < F.lit(start))
    ago = F.datediff(F.lit(start), "SalesDay")
    known = past.groupBy("CategoryName").agg(
        F.greatest(F.lit(1), F.least(F.lit(WEEKS), F.floor(F.max(ago) / 7))).cast("int").alias("weeks"))
    days = (categories.join(known, "CategoryName")
            .select("CategoryName", F.explode(F.sequence(F.lit(1), F.col("weeks") * 7)).alias("ago")))
    units = past.select("CategoryName", ago.alias("ago"), "Units")
    dense = (days.join(units, ["CategoryName", "ago"], "left")
             .select("CategoryName", F.floor((F.col("ago") - 1) / 7).alias("week"), (F.lit(6) - (F.col("ago") - 1) % 7).alias("day"),
                     F.greatest(F.coalesce("Units", F.lit(0)), F.lit(0)).alias("units")))
    weekly = dense.groupBy("CategoryName", "week").agg(F.sum("units").alias("units"))
    trend = weekly.groupBy("CategoryName").agg(F.avg("units").alias("level"), F.avg("week").alias("middle"),
                                               F.coalesce(F.regr_slope("units", "week"), F.lit(0.0)).alias("slope"))
    shares = dense.groupBy("CategoryName", "day").agg(F.sum("units").alias("units"))
    total = shares.groupBy("CategoryName").agg(F.sum("units").alias("total"))
    # Weeks are counted backwards, and the week to come is number -1.
    week = F.col("level") - DAMPING * F.col("slope") * (F.col("middle") + 1)
    return shares.join(total, "CategoryName").join(trend, "CategoryName").select(
        "CategoryName", F.date_add(F.lit(start), F.col("day").cast("int")).alias("SalesDay"),
        F.greatest(F.coalesce(F.try_divide(week * F.col("units"), F.col("total")), F.lit(0.0)), F.lit(0.0)).alias("ForecastUnits"))


def category_demand_forecast(stg: DataFrame, dim_prod: DataFrame, categories: DataFrame, **join_opts) -> DataFrame:
    """The last week of the log as forecast from the time before it, as it was, and as the
    week before it was."""
    daily = checkpointed(daily_demand(stg, dim_prod, **join_opts))
    names = categories.select("CategoryName").distinct()
    last = daily.agg(F.max("SalesDay"), F.date_sub(F.max("SalesDay"), 6)).first()
    week = names.select("CategoryName", F.explode(F.sequence(F.lit(last[1]).cast("date"), F.lit(last[0]).cast("date"))).alias("SalesDay"))
    actual = daily.withColumnRenamed("Units", "ActualUnits")
    before = daily.select("CategoryName", F.date_add("SalesDay", 7).alias("SalesDay"), F.col("Units").alias("BaselineUnits"))
    out = week.join(expected_week(daily, names, last[1]), ["CategoryName", "SalesDay"], "left") if last[0] else \
        week.withColumn("ForecastUnits", F.lit(0.0))
    for units in (actual, before):
        out = out.join(units, ["CategoryName", "SalesDay"], "left")
    return out.select("SalesDay", "CategoryName", F.coalesce("ForecastUnits", F.lit(0.0)).alias("ForecastUnits"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("ActualUnits", "BaselineUnits")])


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Units by which the forecast and the week before missed the actual days, summed over
    days, per category."""
    def missed(c):
        return F.sum(F.abs(F.col(c) - F.col("ActualUnits"))).cast("double")

    return forecast.groupBy("CategoryName").agg(missed("ForecastUnits").alias("ForecastError"),
                                                missed("BaselineUnits").alias("BaselineError"))
