"""The silver and gold models of one delivery folder, built lazily."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import gold, silver
from tillroll.sources.tables import RawTables

AS_OF = dt.date(2025, 1, 1)


class Models:
    """Lazy DataFrames for the cleaned sales table, the dimensions and marts."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                 raw: RawTables | None = None, **join_opts):
        self.spark = spark
        self.raw = raw or RawTables(spark, source_dir)
        self.as_of = as_of
        self.join_opts = join_opts

    @cached_property
    def stg_sales(self) -> DataFrame:
        return silver.stg_sales(self.raw.sales)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return silver.dim_customers(self.raw.customers, self.raw.cities, self.raw.countries)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return silver.dim_employees(self.raw.employees, self.raw.cities, self.raw.countries,
                                    self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return silver.dim_products(self.raw.products, self.raw.categories)

    @cached_property
    def priced_lines(self) -> DataFrame:
        return gold.priced_lines(self.stg_sales, self.dim_products, **self.join_opts)

    @cached_property
    def fct_sales_summary(self) -> DataFrame:
        return gold.fct_sales_summary(self.stg_sales, self.dim_customers, self.dim_employees,
                                      self.dim_products, **self.join_opts)

    @cached_property
    def fct_employee_performance(self) -> DataFrame:
        return gold.fct_employee_performance(self.stg_sales, self.dim_employees,
                                             self.dim_products, **self.join_opts)

    def fct_customer_behavior(self, compat: bool = False) -> DataFrame:
        return gold.fct_customer_behavior(self.stg_sales, self.dim_products, self.dim_customers,
                                          compat=compat, **self.join_opts)
