"""One runnable function per report and job.

Each takes ``(spark, source_dir)``, where ``source_dir`` holds the raw tables,
and returns a DataFrame.  Jobs whose purpose is to write a table write it
under a fresh folder of the session's shared folder and return what they read
back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, behaviour, companions, forecast, prices, quality, recommend, reports, returning, segmentation
from tillroll.operators.gold import SALES_SUMMARY_COLUMNS
from tillroll.operators.joins import lookup_join
from tillroll.operators.silver import STG_SALES_COLUMNS, latest_product_versions
from tillroll.plans import jobs
from tillroll.plans.models import Models
from tillroll.session import run_dir
from tillroll.sources import landing, merge
from tillroll.sources.ledger import SalesLedger
from tillroll.sources.records import record_fields
from tillroll.sources.schemas import LOAD_SCHEMAS, typed_schema
from tillroll.sources.sinks import overwrite_sink, partitioned_write, read_partitioned
from tillroll.sources.tables import RawTables
from tillroll.streaming import streams


# Silver and gold models -----------------------------------------------------

def stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales lines, written partitioned by SalesDay and read back."""
    df = Models(spark, source_dir).stg_sales
    out = f"{run_dir(spark, 'stg_sales')}/stg_sales"
    partitioned_write(df, out)
    return read_partitioned(spark, out, df.schema, STG_SALES_COLUMNS)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with a known city and country, one row per distinct version."""
    return Models(spark, source_dir).dim_customers


def dim_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salespeople with a known city and country, decoded gender and age as of 2025-01-01."""
    return Models(spark, source_dir).dim_employees


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of each product with a known category and cleaned price."""
    return Models(spark, source_dir).dim_products


def write_sales_summary(spark: SparkSession, models: Models, name: str) -> str:
    """Write the sales summary partitioned by day; returns its folder."""
    df = models.fct_sales_summary
    out = f"{run_dir(spark, name)}/fct_sales_summary"
    partitioned_write(df, out, cluster_by=("Customer", "ProductName"))
    return out


def fct_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide sales summary, written partitioned by SalesDay and read back."""
    models = Models(spark, source_dir)
    out = write_sales_summary(spark, models, "fct_sales_summary")
    return read_partitioned(spark, out, models.fct_sales_summary.schema, SALES_SUMMARY_COLUMNS)


def fct_employee_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, net revenue and first and last sale per salesperson name, city and country."""
    return Models(spark, source_dir).fct_employee_performance


def fct_customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve purchasing measures per customer, computed without multiplying lines."""
    return Models(spark, source_dir).fct_customer_behavior()


def fct_customer_behavior_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer mart with spend and discount rate scaled by categories x active weeks."""
    return Models(spark, source_dir).fct_customer_behavior(compat=True)


# Dashboard -----------------------------------------------------------------

def top_customers(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The ten customers with the most net revenue."""
    return reports.top_customers(Models(spark, source_dir).fct_sales_summary, start=start, end=end)


def top_employees(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The ten salespeople with the most net revenue."""
    return reports.top_employees(Models(spark, source_dir).fct_sales_summary, start=start, end=end)


def top_cities(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The ten customer cities with the most net revenue."""
    return reports.top_cities(Models(spark, source_dir).fct_sales_summary, start=start, end=end)


def hot_products(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The ten product names with the most units sold."""
    return reports.hot_products(Models(spark, source_dir).fct_sales_summary, start=start, end=end)


def revenue_trend_daily(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Net and gross revenue and sales per sale day."""
    return reports.revenue_trend(Models(spark, source_dir).fct_sales_summary, "day", start, end)


def revenue_trend_weekly(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Net revenue and sales per Sunday-started week."""
    return reports.revenue_trend(Models(spark, source_dir).fct_sales_summary, "week", start, end)


def revenue_trend_monthly(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Net revenue, sales and distinct customers per calendar month."""
    return reports.revenue_trend(Models(spark, source_dir).fct_sales_summary, "month", start, end)


def category_revenue_share(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Net revenue per category and its share of the total."""
    return reports.category_revenue(Models(spark, source_dir).fct_sales_summary, start, end)


def order_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers banded into quartiles of average order value."""
    return reports.order_value_segments(Models(spark, source_dir).fct_customer_behavior())


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, spend and share of repeat and one-time customers."""
    return reports.repeat_customers(Models(spark, source_dir).fct_customer_behavior())


def sales_in_date_range(spark: SparkSession, source_dir: str,
                        start: dt.date = dt.date(2018, 2, 1),
                        end: dt.date = dt.date(2018, 2, 28)) -> DataFrame:
    """Summary rows of an inclusive day range.  The days are filtered before the
    joins, and only they are written and read back."""
    df = reports.date_range_filter(Models(spark, source_dir).fct_sales_summary, start, end)
    out = f"{run_dir(spark, 'sales_in_date_range')}/fct_sales_summary"
    partitioned_write(df, out, cluster_by=("Customer", "ProductName"))
    table = read_partitioned(spark, out, df.schema, SALES_SUMMARY_COLUMNS)
    return reports.date_range_filter(table, start, end)


def category_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per month and category, with the category's share of the month."""
    return reports.category_monthly_trend(Models(spark, source_dir).fct_sales_summary)


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, revenue and active days per hour of day."""
    return reports.hourly_sales_profile(Models(spark, source_dir).fct_sales_summary)


def employee_monthly_top3(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three salespeople with the most net revenue in each month."""
    return reports.employee_monthly_top(Models(spark, source_dir).fct_sales_summary, 3)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals by month, place and category with all subtotals, written and read back."""
    out = f"{run_dir(spark, 'sales_cube')}/sales_cube"
    overwrite_sink(reports.sales_cube(Models(spark, source_dir).fct_sales_summary), out)
    return spark.read.parquet(out)


# Behaviour -----------------------------------------------------------------

def weekly_customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders and spend per customer and Sunday-started week."""
    return behaviour.weekly_customer_activity(Models(spark, source_dir).priced_lines)


def transaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per basket: lines, units, net value, time span and customers."""
    return behaviour.transaction_summary(Models(spark, source_dir).priced_lines)


def daily_basket_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets, lines, units and net revenue per day, with per-basket averages."""
    return behaviour.daily_basket_metrics(Models(spark, source_dir).priced_lines)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets per line count and their share of all baskets."""
    return behaviour.basket_size_distribution(Models(spark, source_dir).stg_sales)


def discount_effect_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounted lines and revenue given away per category."""
    m = Models(spark, source_dir)
    return behaviour.discount_effect_by_category(m.stg_sales, m.dim_products)


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the dimension who have no dated sale line."""
    m = Models(spark, source_dir)
    return behaviour.inactive_customers(m.stg_sales, m.dim_customers)


def new_customers_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active, first-time and returning customers per week."""
    return behaviour.new_customers_weekly(Models(spark, source_dir).stg_sales)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts and how many of their customers buy in each later month."""
    return behaviour.customer_cohort_retention(Models(spark, source_dir).stg_sales)


def purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days between a customer's consecutive purchase lines."""
    return behaviour.purchase_interval(Models(spark, source_dir).stg_sales)


def favourite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's category with the most lines."""
    return behaviour.favourite_category(Models(spark, source_dir).priced_lines)


def preview_sample(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` cleaned lines in a fixed order."""
    return behaviour.preview_sample(Models(spark, source_dir).stg_sales, n)


def revenue_at_sale_time_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product at the prices when its lines were sold and at the current one."""
    m = Models(spark, source_dir)
    return prices.revenue_at_sale_time_prices(m.stg_sales, m.raw.products)


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per category and day of the log's last week, as forecast and as sold."""
    m = Models(spark, source_dir)
    return forecast.category_demand_forecast(m.stg_sales, m.dim_products, m.raw.categories)


def customer_return_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance of buying again in the log's last four weeks, beside the outcome."""
    return returning.customer_return_forecast(Models(spark, source_dir).stg_sales)


def product_companions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three products most often found in one basket with each product."""
    return companions.product_companions(Models(spark, source_dir).stg_sales)


# Validation ----------------------------------------------------------------

def product_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collapsed catalogue with its version counts, written in place of
    any earlier copy and read back."""
    df = latest_product_versions(RawTables(spark, source_dir).products, count_versions=True)
    out = f"{run_dir(spark, 'product_latest_version')}/products_current"
    overwrite_sink(df, out)
    return spark.read.parquet(out)


def apply_decimal_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product catalogue under the alternative typed profile."""
    return typed_schema(RawTables(spark, source_dir).products, "products", "decimal")


def customer_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids held more than once: copies, versions, conflicts."""
    return quality.customer_key_conflicts(RawTables(spark, source_dir).customers)


def duplicate_sales_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids held more than once: copies, versions and differing columns."""
    return quality.duplicate_sales_keys(RawTables(spark, source_dir).sales)


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of the four raw tables."""
    raw = RawTables(spark, source_dir)
    return quality.raw_null_profile({f"grocery_{t}": raw.read(t) for t in
                                     ("sales", "customers", "employees", "products")})


def orphan_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines whose customer, salesperson or product reference is missing, unknown or dropped."""
    m = Models(spark, source_dir)
    raw = {t: m.raw.read(t) for t in ("customers", "employees", "products")}
    dims = {"customers": m.dim_customers, "employees": m.dim_employees, "products": m.dim_products}
    return quality.orphan_keys_report(m.stg_sales, raw, dims)


# Approximate aggregates ----------------------------------------------------

def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per day."""
    return approx.approx_distinct_customers_daily(Models(spark, source_dir).stg_sales)


def approx_customers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per product."""
    return approx.approx_customers_per_product(Models(spark, source_dir).stg_sales)


def approx_line_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of net revenue per line."""
    m = Models(spark, source_dir)
    lines = lookup_join(m.stg_sales, m.dim_products.select("ProductID", "Price"), "ProductID")
    return approx.approx_line_revenue_quantiles(lines)


# Segmentation ----------------------------------------------------------------

def rfm_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and net-revenue monetary value per customer."""
    raw = RawTables(spark, source_dir)
    return segmentation.rfm_features(raw.sales, raw.products)


def rfm_features_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value as the discount given."""
    raw = RawTables(spark, source_dir)
    return segmentation.rfm_features(raw.sales, raw.products, compat=True)


def rfm_robust_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three features divided by their interquartile ranges."""
    return segmentation.robust_scaled(segmentation.clusterable(rfm_features(spark, source_dir)))


def rfm_quintile_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """1-5 recency, frequency and monetary scores per customer."""
    return segmentation.quintile_scores(rfm_features(spark, source_dir))


def rfm_segmentation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly segmentation job; writes and returns the segment table."""
    return jobs.rfm_segmentation_job(spark, source_dir, run_dir(spark, "rfm_segmentation_job"))


def customer_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers moved between segments from one week's run to the next."""
    runs = jobs.segmentation_history(spark, source_dir, run_dir(spark, "customer_segment_migration"),
                                     [["sales", "sales_delta"], ["sales_delta_2"]])
    return segmentation.segment_migration(runs.where("Run = 1"), runs.where("Run = 2"))


def fct_rfm_cluster_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments on discount-based monetary value, named by cluster index."""
    return jobs.rfm_segmentation_job(spark, source_dir, run_dir(spark, "fct_rfm_cluster_compat"),
                                     compat=True)


def rfm_cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and mean features per segment."""
    return segmentation.cluster_profile(rfm_segmentation_job(spark, source_dir))


# Recommendations -------------------------------------------------------------

def purchase_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated lines per customer and product."""
    return recommend.purchase_frequency(Models(spark, source_dir).stg_sales)


def fct_recommend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three recommended product ids per customer from implicit ALS."""
    return recommend.fct_recommend(purchase_frequency(spark, source_dir))


def mart_recommend_from_top_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named recommendations fed with each customer's three most-bought products."""
    m = Models(spark, source_dir)
    stand_in = recommend.top_bought(recommend.purchase_frequency(m.stg_sales))
    return recommend.mart_recommend(stand_in, m.dim_products, m.dim_customers)


def recommendation_holdout_eval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hit rate of the model on each customer's held-out last day, against a popularity baseline."""
    return recommend.holdout_eval(Models(spark, source_dir).stg_sales)


def recommendation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly recommendation job; writes ids and names, returns the names."""
    return jobs.recommendation_job(spark, source_dir, run_dir(spark, "recommendation_job"))


def customer_campaign_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly marketing list: each customer's segment, value and recommended products."""
    return jobs.customer_campaign_list(spark, source_dir, run_dir(spark, "customer_campaign_list"))


# Loading, landing area and merges ---------------------------------------------

def elt_daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily load; returns the row count of each written table."""
    return jobs.elt_daily_run(spark, source_dir, run_dir(spark, "elt_daily_run"))


def lookup_seeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lookup tables after a round trip through CSV seed files, with the rows it changed."""
    return jobs.lookup_seeds(spark, source_dir, run_dir(spark, "lookup_seeds"))


def landed_files_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files appended to the raw tables, and what all tables built on them then hold."""
    return jobs.landed_files_to_marts(spark, source_dir, run_dir(spark, "landed_files_to_marts"))


def preview_run(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """At most ``n`` rows of each of the seven models, written apart from the real tables."""
    return jobs.preview_run(Models(spark, source_dir), run_dir(spark, "preview_run"), n)


def _ingest(spark: SparkSession, source_dir: str, table: str, folder: str, name: str) -> DataFrame:
    lines = RawTables(spark, source_dir).landing_lines
    parsed = landing.parse_typed(lines, table, folder)
    root = run_dir(spark, name)
    target, quarantine = f"{root}/raw_{table}", f"{root}/quarantine_{table}"
    landing.ingest(parsed, table, target, quarantine)
    # The declared schema also reads a table into which no valid line came.
    schema = landing.valid_rows(parsed, table).schema
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def raw_csv_ingest_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows of the landed sales files, appended to the raw sales table."""
    return _ingest(spark, source_dir, "sales", landing.SALES_FOLDER, "raw_csv_ingest_sales")


def raw_csv_ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows of the landed customer files, appended to the raw customer table."""
    return _ingest(spark, source_dir, "customers", landing.CUSTOMERS_FOLDER, "raw_csv_ingest_customers")


def landing_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected sales lines per file and reason."""
    lines = RawTables(spark, source_dir).landing_lines
    return landing.reject_summary(landing.parse_typed(lines, "sales", landing.SALES_FOLDER))


def infer_csv_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names, inferred types and nullability of each landed file."""
    return landing.infer_csv_schema(RawTables(spark, source_dir).landing_lines)


def infer_json_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of the events' JSON properties, with type, mode and number of records."""
    return record_fields(spark.read.parquet(f"{source_dir}/events.parquet"), "props")


def landing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Announced and delivered files, with promised and delivered data rows."""
    raw = RawTables(spark, source_dir)
    return landing.landing_audit(raw.landing_lines, raw.landing_manifest)


def _merge_setup(spark: SparkSession, source_dir: str, name: str):
    models = Models(spark, source_dir)
    root = run_dir(spark, name)
    target = f"{root}/stg_sales"
    partitioned_write(models.stg_sales, target)
    return models, root, target


def sales_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned sales table after merging the later batch by SalesID."""
    models, root, target = _merge_setup(spark, source_dir, "sales_incremental_merge")
    merge.merge_batch(spark, target, models.raw.sales_delta, f"{root}/_merge/grocery_sales_delta")
    return merge.read_table(spark, target, models.stg_sales.schema)


def sales_merge_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge, stop after half of the affected days, then run again with the
    same batch folder, which finishes only the remaining days."""
    models, root, target = _merge_setup(spark, source_dir, "sales_merge_restart")
    work = f"{root}/_merge/grocery_sales_delta"
    delta = models.raw.sales_delta
    try:
        merge.merge_batch(spark, target, delta, work, stop_after_days=0)
    except merge.MergeStopped:
        pass
    days = spark.read.parquet(f"{work}/plan").count()
    try:
        merge.merge_batch(spark, target, delta, work, stop_after_days=days // 2)
    except merge.MergeStopped:
        pass
    merge.merge_batch(spark, target, delta, work)
    return merge.read_table(spark, target, models.stg_sales.schema)


def sales_merge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the merge does with each key of the batch, written next to the
    merged table before the batch is merged."""
    models, root, target = _merge_setup(spark, source_dir, "sales_merge_audit")
    work = f"{root}/_merge/grocery_sales_delta"
    current = merge.read_table(spark, target, models.stg_sales.schema)
    overwrite_sink(merge.merge_audit(current, models.raw.sales_delta), f"{work}/audit")
    merge.merge_batch(spark, target, models.raw.sales_delta, work)
    return spark.read.parquet(f"{work}/audit")


def customer_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer mart, brought up to date after the later batch was merged."""
    models, root, target = _merge_setup(spark, source_dir, "customer_mart_refresh")
    return jobs.refresh_customer_mart(models, target, f"{root}/customer_mart", models.raw.sales_delta,
                                      f"{root}/_merge/grocery_sales_delta")


def sales_backlog_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned sales table after catching up with two waiting batches, the first of
    which is delivered once more at the end."""
    models, root, target = _merge_setup(spark, source_dir, "sales_backlog_merge")
    first, second = models.raw.sales_delta, models.raw.sales_delta_2
    ledger = SalesLedger(spark, target, f"{root}/_ledger")
    ledger.merge([("grocery_sales_delta", first), ("grocery_sales_delta_2", second)])
    ledger.merge([("grocery_sales_delta again", first)])
    return merge.read_table(spark, target, models.stg_sales.schema)


def sales_batch_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned sales table after two batches were merged and the first was taken back."""
    models, root, target = _merge_setup(spark, source_dir, "sales_batch_withdrawal")
    ledger = SalesLedger(spark, target, f"{root}/_ledger")
    ledger.merge([("grocery_sales_delta", models.raw.sales_delta)])
    ledger.merge([("grocery_sales_delta_2", models.raw.sales_delta_2)])
    ledger.withdraw(models.raw.sales_delta)
    return merge.read_table(spark, target, models.stg_sales.schema)


def merge_rewrite_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day partitions the later batch's merge rewrites, with rows before and after."""
    models = Models(spark, source_dir)
    return merge.merge_rewrite_cost(models.stg_sales, models.raw.sales_delta)


# Streams -------------------------------------------------------------------

def _sales_stream(spark: SparkSession, source_dir: str, table: str = "grocery_sales") -> DataFrame:
    return streams.file_stream(spark, source_dir, f"{table}.parque[t]", LOAD_SCHEMAS["sales"])


def stream_sales_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw sales rows, passed on once by a streaming dedup."""
    root = run_dir(spark, "stream_sales_distinct")
    streams.sales_distinct(spark, _sales_stream(spark, source_dir), f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(LOAD_SCHEMAS["sales"]).parquet(f"{root}/out")


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day lines, units and net revenue kept current by a stream."""
    root = run_dir(spark, "stream_daily_revenue")
    dim_prod = Models(spark, source_dir).dim_products
    streams.daily_revenue(spark, _sales_stream(spark, source_dir), dim_prod, f"{root}/changes",
                          f"{root}/checkpoint")
    out = streams.current_from_changes(spark, f"{root}/changes", ["SalesDay"],
                                       ["Lines", "Units", "NetRevenue"])
    return out.select("SalesDay", "Lines", F.col("Units").cast("bigint"),
                      F.col("NetRevenue").cast("double"))


def stream_weekly_customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly customer activity kept current by a stream."""
    root = run_dir(spark, "stream_weekly_customer_activity")
    dim_prod = Models(spark, source_dir).dim_products
    streams.weekly_customer_activity(spark, _sales_stream(spark, source_dir), dim_prod,
                                     f"{root}/changes", f"{root}/checkpoint")
    out = streams.current_from_changes(spark, f"{root}/changes", ["CustomerID", "WeekStart"],
                                       ["Lines", "WeeklyOrders", "WeeklySpend"])
    return out.select("CustomerID", "WeekStart", "Lines", "WeeklyOrders",
                      F.col("WeeklySpend").cast("double"))


def stream_landing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid landed sales rows ingested by a stream of arriving files."""
    root = run_dir(spark, "stream_landing_ingest")
    lines = streams.file_stream(spark, source_dir, "landing_lines.parque[t]",
                                RawTables(spark, source_dir).landing_lines.schema)
    streams.landing_ingest(spark, lines, f"{root}/raw_sales", f"{root}/quarantine",
                           f"{root}/_ingest", f"{root}/checkpoint")
    cols = ["FileName", "LineNumber"] + [f.name for f in LOAD_SCHEMAS["sales"].fields]
    return spark.read.parquet(f"{root}/raw_sales").select(*cols)


def stream_sales_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned sales table, kept up to date by a stream of later batches that
    are merged on SalesID."""
    models, root, target = _merge_setup(spark, source_dir, "stream_sales_upsert")
    streams.sales_upsert(spark, _sales_stream(spark, source_dir, "grocery_sales_delta"), target,
                         f"{root}/_merge/grocery_sales_delta", f"{root}/checkpoint")
    return merge.read_table(spark, target, models.stg_sales.schema)
