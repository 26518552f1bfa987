"""The batch jobs, as straight-line Spark calls.

``elt_daily_run`` loads a delivery into the warehouse folder and rebuilds the
marts, ``landed_files_to_marts`` first appends newly landed files to the raw tables; ``rfm_segmentation_job`` and ``recommendation_job`` are the weekly
machine-learning jobs.  Each writes its tables under the folder it is given,
replacing earlier contents, so running a job again on the same input leaves
the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import gold, recommend, segmentation, silver
from tillroll.operators.joins import fits_broadcast
from tillroll.operators.silver import STG_SALES_COLUMNS
from tillroll.plans.models import AS_OF, Models
from tillroll.sources import files, landing, merge
from tillroll.sources.sinks import append_sink, materialize, overwrite_sink, partitioned_write, read_partitioned
from tillroll.sources.tables import RAW_NAMES, RawTables, path_exists

LOOKUPS = ("categories", "cities", "countries")
ELT_TABLES = ("stg_sales", "dim_customers", "dim_employees", "dim_products",
              "fct_sales_summary", "fct_employee_performance", "fct_customer_behavior")
REVENUE_COLUMNS = {"fct_sales_summary": "NetRevenue", "fct_employee_performance": "TotalSaleRev",
                   "fct_customer_behavior": "TotalSpent"}


def elt_daily_run(spark: SparkSession, source_dir: str, warehouse: str,
                  as_of: dt.date = AS_OF, raw: RawTables | None = None) -> DataFrame:
    """Load lookups and raw tables, build silver and gold, and report the
    row count of each of the seven written tables."""
    raw = raw or RawTables(spark, source_dir)
    lookups = {}
    for name in LOOKUPS:
        lookups[name] = materialize(raw.read(name), f"grocery_{name}", "table",
                                    f"{warehouse}/lookups/grocery_{name}")
    stg = silver.stg_sales(raw.sales)
    partitioned_write(stg, f"{warehouse}/stg_sales")
    stg = read_partitioned(spark, f"{warehouse}/stg_sales", stg.schema, STG_SALES_COLUMNS)
    dims = {
        "dim_customers": silver.dim_customers(raw.customers, lookups["cities"], lookups["countries"]),
        "dim_employees": silver.dim_employees(raw.employees, lookups["cities"], lookups["countries"], as_of),
        "dim_products": silver.dim_products(raw.products, lookups["categories"]),
    }
    published = {name: materialize(df, name, "table", f"{warehouse}/{name}") for name, df in dims.items()}
    summary = gold.fct_sales_summary(stg, published["dim_customers"], published["dim_employees"],
                                     published["dim_products"])
    partitioned_write(summary, f"{warehouse}/fct_sales_summary", cluster_by=("Customer", "ProductName"))
    overwrite_sink(gold.fct_employee_performance(stg, published["dim_employees"], published["dim_products"]),
                   f"{warehouse}/fct_employee_performance")
    overwrite_sink(gold.fct_customer_behavior(stg, published["dim_products"], published["dim_customers"]),
                   f"{warehouse}/fct_customer_behavior")
    counts = None
    for name in ELT_TABLES:
        c = spark.read.parquet(f"{warehouse}/{name}").agg(F.count(F.lit(1)).alias("RowCount")) \
            .select(F.lit(name).alias("TableName"), "RowCount")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def lookup_seeds(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    """Export the lookup tables as CSV seeds, load them with their declared types, and report
    each table's rows and how many of them the seed lost or changed."""
    raw, report = RawTables(spark, source_dir), None
    for name in LOOKUPS:
        files.seed_export(raw.read(name), f"{out}/seeds/{name}.csv", name)
        loaded = files.seed_load(spark, f"{out}/seeds/{name}.csv", name, f"{out}/lookups/grocery_{name}")
        lost = raw.read(name).select(*loaded.columns).exceptAll(loaded).withColumn("lost", F.lit(1)).select("lost")
        row = loaded.select(F.lit(0).alias("lost"), F.lit(1).alias("held")).unionByName(lost, allowMissingColumns=True) \
            .agg(F.count("held").alias("RowCount"), F.coalesce(F.sum("lost"), F.lit(0)).alias("ChangedRows")) \
            .select(F.lit(name).alias("TableName"), "RowCount", "ChangedRows")
        report = row if report is None else report.unionByName(row)
    return report


def landed_files_to_marts(spark: SparkSession, source_dir: str, warehouse: str,
                          as_of: dt.date = AS_OF) -> DataFrame:
    """Append newly landed sales and customer files to the warehouse's raw tables and
    rebuild everything that hangs on them; files that were taken before add nothing.

    Returns the rows of the two raw and seven built tables, and for the marts the revenue
    they hold.  Raw tables missing from the warehouse start with the rows of ``source_dir``."""
    delivered = RawTables(spark, source_dir)
    paths = {name: f"{warehouse}/raw/{RAW_NAMES[name]}" for name in ("sales", "customers")}
    for name, path in paths.items():
        if not path_exists(spark, f"{path}/Batch=0"):
            append_sink(delivered.read(name), path, batch=0)
    landing.append_landed(spark, delivered.landing_lines, {
        "sales": (landing.SALES_FOLDER, paths["sales"]),
        "customers": (landing.CUSTOMERS_FOLDER, paths["customers"])}, f"{warehouse}/raw/landed")
    held = {name: spark.read.parquet(path).drop("Batch") for name, path in paths.items()}
    built = elt_daily_run(spark, source_dir, warehouse, as_of, RawTables(spark, source_dir, **held))
    revenue = None
    for name, column in REVENUE_COLUMNS.items():
        row = spark.read.parquet(f"{warehouse}/{name}").agg(F.sum(column).alias("Revenue")) \
            .select(F.lit(name).alias("TableName"), "Revenue")
        revenue = row if revenue is None else revenue.unionByName(row)
    for name, df in held.items():
        built = built.unionByName(df.agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(name).alias("TableName"), "RowCount"))
    return built.join(F.broadcast(revenue), "TableName", "left").select("TableName", "RowCount", "Revenue")


def refresh_customer_mart(models: Models, target: str, mart: str, delta: DataFrame, work_dir: str) -> DataFrame:
    """Merge ``delta`` into the cleaned sales table at ``target`` and bring the customer mart at
    ``mart`` up to date, computing only customers whose lines changed.

    The mart keeps the CustomerID, and in ``Refreshed`` whom the last run computed anew.  It is
    built in full where it is missing.  A run that stopped is repeated with the same ``work_dir``:
    whom the merge changes is written down before it starts."""
    spark, schema = models.spark, models.stg_sales.schema
    if not path_exists(spark, mart):
        lines = merge.read_table(spark, target, schema)
        overwrite_sink(gold.customer_measures(lines, models.dim_products, models.dim_customers)
                       .withColumn("Refreshed", F.lit(False)), mart)
    if not path_exists(spark, f"{work_dir}/changed"):
        overwrite_sink(merge.changed_customers(merge.read_table(spark, target, schema), delta), f"{work_dir}/changed")
    changed = spark.read.parquet(f"{work_dir}/changed").withColumnRenamed("CustomerID", "_changed")
    if fits_broadcast(changed):
        changed = F.broadcast(changed)
    merge.merge_batch(spark, target, delta, work_dir)
    lines = merge.read_table(spark, target, schema)
    is_changed = F.col("CustomerID").eqNullSafe(F.col("_changed"))
    anew = gold.customer_measures(lines.join(changed, is_changed, "left_semi"), models.dim_products, models.dim_customers)
    if not path_exists(spark, f"{work_dir}/mart"):
        same = spark.read.parquet(mart).join(changed, is_changed, "left_anti").withColumn("Refreshed", F.lit(False))
        overwrite_sink(same.unionByName(anew.withColumn("Refreshed", F.lit(True))), f"{work_dir}/mart")
    overwrite_sink(spark.read.parquet(f"{work_dir}/mart"), mart)
    return spark.read.parquet(mart)


def preview_run(models: Models, out: str, n: int = 100) -> DataFrame:
    """Write at most ``n`` rows of every model under ``out`` and report how many.

    The models read the full tables.  Rows are taken as they come, without a sort: Spark runs a few tasks
    first and more only while rows are missing, so a preview of a wide table ends after a glance at it.
    The ``n`` rows of a model pass through the driver."""
    counts = []
    for name in ELT_TABLES:
        model = getattr(models, name)
        model = model() if callable(model) else model
        rows = model.take(n)
        overwrite_sink(models.spark.createDataFrame(rows, model.schema).coalesce(1), f"{out}/{name}")
        counts.append((name, len(rows)))
    return models.spark.createDataFrame(counts, "TableName string, PreviewRows bigint")


def segment_customers(raw: RawTables, path: str, compat: bool = False) -> DataFrame:
    """Features once (checkpointed), then scaling, K-means and labels; written to
    ``path``, replacing its contents."""
    features = segmentation.rfm_features(raw.sales, raw.products, compat=compat)
    rows = segmentation.clusterable(features)
    overwrite_sink(segmentation.cluster_customers(rows, compat=compat), path)
    return raw.spark.read.parquet(path)


def rfm_segmentation_job(spark: SparkSession, source_dir: str, out: str,
                         compat: bool = False) -> DataFrame:
    """The weekly segmentation; writes ``fct_rfm_cluster``."""
    return segment_customers(RawTables(spark, source_dir), f"{out}/fct_rfm_cluster", compat)


def segmentation_history(spark: SparkSession, source_dir: str, out: str,
                         deliveries: list[list[str]]) -> DataFrame:
    """One segmentation after each group of ``deliveries`` (names of sales tables) was
    added to the log.  Every run keeps its segments as partition ``Run=1, 2, ...`` of
    ``fct_rfm_cluster``; returns them all."""
    raw = RawTables(spark, source_dir)
    sales = None
    for number, names in enumerate(deliveries, 1):
        for name in names:
            sales = raw.read(name) if sales is None else sales.unionByName(raw.read(name))
        segment_customers(RawTables(spark, source_dir, sales=sales), f"{out}/fct_rfm_cluster/Run={number}")
    return spark.read.parquet(f"{out}/fct_rfm_cluster")


def recommendation_job(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    """Purchase counts, implicit ALS, three products per customer; writes
    ``fct_recommend`` (ids) and ``mart_recommend`` (names)."""
    raw = RawTables(spark, source_dir)
    stg = silver.stg_sales(raw.sales)
    freq = recommend.purchase_frequency(stg)
    recs_path, mart_path = f"{out}/fct_recommend", f"{out}/mart_recommend"
    overwrite_sink(recommend.fct_recommend(freq), recs_path)
    recs = spark.read.parquet(recs_path)
    dim_prod = silver.dim_products(raw.products, raw.categories)
    dim_cust = silver.dim_customers(raw.customers, raw.cities, raw.countries)
    overwrite_sink(recommend.mart_recommend(recs, dim_prod, dim_cust), mart_path)
    return spark.read.parquet(mart_path)


def customer_campaign_list(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    """Both weekly jobs, and each segmented customer with segment, value and
    recommended products from the tables they wrote."""
    segments = rfm_segmentation_job(spark, source_dir, out)
    recommendation_job(spark, source_dir, out)
    models = Models(spark, source_dir)
    return recommend.campaign_list(segments, spark.read.parquet(f"{out}/fct_recommend"),
                                   models.dim_products, models.dim_customers)
