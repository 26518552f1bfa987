"""Reading the raw tables of a delivery folder.

A delivery folder holds one Parquet dataset per table, named
``grocery_<table>.parquet`` for the seven grocery tables plus the later sales
batches and the landing area's lines and manifest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RAW_NAMES = {
    "sales": "grocery_sales",
    "sales_delta": "grocery_sales_delta",
    "sales_delta_2": "grocery_sales_delta_2",
    "customers": "grocery_customers",
    "employees": "grocery_employees",
    "products": "grocery_products",
    "categories": "grocery_categories",
    "cities": "grocery_cities",
    "countries": "grocery_countries",
    "landing_lines": "landing_lines",
    "landing_manifest": "landing_manifest",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{RAW_NAMES.get(name, name)}.parquet"


def table_scan(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read a table by catalog name, or a dataset by path in the given format."""
    if "/" not in source and spark.catalog.tableExists(source):
        return spark.read.table(source)
    return spark.read.format(fmt).load(source)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet dataset."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class RawTables:
    """Lazy accessors for the tables of one delivery folder.  Tables given by name as
    ``own`` are used instead of the folder's."""

    def __init__(self, spark: SparkSession, source_dir: str, **own: DataFrame):
        self.spark = spark
        self.source_dir = source_dir
        self.own = own

    def read(self, name: str) -> DataFrame:
        if name in self.own:
            return self.own[name]
        return self.spark.read.parquet(table_path(self.source_dir, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_NAMES:
            return self.read(name)
        raise AttributeError(name)
