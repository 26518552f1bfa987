"""Physical plans: pruning, pushdown, broadcasts of checked lookups, and no
Python UDFs."""

import contextlib
import io

import pytest

from tillroll.plans import runs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_range_reads_only_requested_days(spark, sf001):
    text = plan_text(runs.sales_in_date_range(spark, sf001))
    assert "PartitionFilters: [isnotnull(SalesDay" in text
    assert "SalesDay#" in text and "2018-02-01" in text and "2018-02-28" in text


def test_sales_scan_prunes_and_pushes_down(spark, sf001):
    text = plan_text(runs.top_cities(spark, sf001))
    assert "PushedFilters: [IsNotNull(SalesDate)" in text
    sales_scan = [line for line in text.splitlines()
                  if line.startswith("ReadSchema") and "SalesPersonID" in line][0]
    assert "TotalPrice" not in sales_scan and "TransactionNumber" not in sales_scan
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize("name", ["fct_sales_summary", "fct_customer_behavior", "transaction_summary",
                                  "favourite_category", "orphan_keys_report", "weekly_customer_activity",
                                  "raw_csv_ingest_sales", "infer_csv_schema", "purchase_interval"])
def test_no_python_udfs(spark, sf001, name):
    text = plan_text(getattr(runs, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in text


def test_top_one_per_group_uses_group_limit(spark, sf001):
    text = plan_text(runs.favourite_category(spark, sf001))
    assert "WindowGroupLimit" in text
