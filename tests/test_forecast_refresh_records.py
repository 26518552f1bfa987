"""Demand forecasts, the refreshed customer mart and the fields of JSON records."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.compare import rows_of
from tillroll.operators import forecast, gold
from tillroll.plans import jobs
from tillroll.plans.models import Models
from tillroll.sources import merge
from tillroll.sources.records import record_fields
from tillroll.sources.sinks import partitioned_write

END = dt.date(2018, 5, 10)


def test_forecast_keeps_a_steady_demand_and_sees_no_test_week(spark):
    days = [END - dt.timedelta(days=i) for i in range(70)]
    rows = [(1, 4, d) for d in days] + [(2, 9, d) for d in days[:7 + 28]] + [(3, 5, days[40])] + [(4, -3, days[20]), (1, 0, END)]
    schema = "ProductID bigint, Quantity bigint, SalesDay date"
    products = spark.createDataFrame([(i, f"c{i}") for i in range(1, 7)], "ProductID bigint, CategoryName string")

    def run(rows):
        out = forecast.category_demand_forecast(spark.createDataFrame(rows, schema), products, products).collect()
        assert len(out) == 6 * 7 and all(r.ForecastUnits >= 0 for r in out)
        return {(r.CategoryName, r.SalesDay): tuple(r[2:]) for r in out}

    got = run(rows)
    for i in range(7):
        day = END - dt.timedelta(days=i)
        assert abs(got["c1", day][0] - 4) < 1e-9 and got["c1", day][1:] == (4, 4)
        assert abs(got["c2", day][0] - 9) < 1e-9 and got["c5", day] == (0, 0, 0)
    changed = run([r for r in rows if r[2] <= END - dt.timedelta(days=7)] + [(5, 1000, END)])
    assert {k: v[0] for k, v in changed.items()} == {k: v[0] for k, v in got.items()}


def test_forecast_beats_the_week_before(spark, data_root):
    m = Models(spark, str(data_root / "sf0.1"))
    out = forecast.forecast_errors(forecast.category_demand_forecast(m.stg_sales, m.dim_products, m.raw.categories))
    ours, baseline = out.agg(F.sum("ForecastError"), F.sum("BaselineError")).first()
    assert 0 < ours < baseline


def test_refreshed_mart_equals_a_full_build(spark, sf0001, tmp_path):
    models, target, mart = Models(spark, sf0001), str(tmp_path / "sales"), str(tmp_path / "mart")
    partitioned_write(models.stg_sales, target)
    before = rows_of(gold.customer_measures(models.stg_sales, models.dim_products, models.dim_customers).collect())
    refreshed = jobs.refresh_customer_mart(models, target, mart, models.raw.sales_delta, str(tmp_path / "first")).collect()
    lines = merge.read_table(spark, target, models.stg_sales.schema)
    full = rows_of(gold.customer_measures(lines, models.dim_products, models.dim_customers).collect())
    assert rows_of(r[:-1] for r in refreshed) == full != before
    kept = rows_of(r[:-1] for r in refreshed if not r.Refreshed)
    assert kept and kept <= before
    again = jobs.refresh_customer_mart(models, target, mart, models.raw.sales_delta, str(tmp_path / "second")).collect()
    assert rows_of(r[:-1] for r in again) == full and not any(r.Refreshed for r in again)


def plain_fields(texts):
    """Field path to its kinds of values, whether it is a list anywhere, and its records."""
    found = {}

    def once(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    def walk(value, path, record):
        if isinstance(value, list):
            found[path][1].append(True)
            for part in value:
                walk(part, path, record)
        elif isinstance(value, dict):
            if path:
                found[path][0].add("RECORD")
            for name, part in value.items():
                at = f"{path}.{name}" if path else name
                found.setdefault(at, (set(), [], set()))[2].add(record)
                walk(part, at, record)
        elif value is not None:
            kind = {bool: "BOOLEAN", float: "FLOAT", str: "STRING"}.get(type(value))
            found[path][0].add(kind or ("INTEGER" if -2**63 <= value < 2**63 else "FLOAT"))

    for i, text in enumerate(texts):
        try:
            value = json.loads(text, object_pairs_hook=once)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            walk(value, "", i)
    return {(path, kinds.pop() if len(kinds) == 1 else "FLOAT" if kinds == {"INTEGER", "FLOAT"} else "STRING",
             "REPEATED" if lists else "NULLABLE", len(records)) for path, (kinds, lists, records) in found.items()}


def test_record_fields_match_a_plain_walk(spark):
    # Made-up records, some of them broken on purpose.
    texts = ['{"a": 1, "b": {"c": [1, 2.5], "d": null}}', '{"a": 12345678901234567890, "b": {"c": 3}}', '{"A": true, "e": []}',
             '{"f": [{"g": 1}, {"g": "x", "h": [[{"i": 1.0}]]}], "a": -0}', '{"f": [{"g": 1}, {"g": 2}]}', '{"j": 1, "k": {}}', '{"j": {}}',
             '{"a": 1, "a": 2}', '{"z": {"y": 1, "y": 2}}', "[1]", "7", "", None, '{"z": 1} x', '{"z": 1}, {"z": 1}', '{"z": 1}] []',
             '{"l": 9223372036854775807, "m": 1e2, "n": false}', '{"n": null}', "{}"]
    got = record_fields(spark.createDataFrame([(t,) for t in texts], "props string"), "props").collect()
    assert len(got) == len({r.FieldPath for r in got})
    assert {tuple(r) for r in got} == plain_fields(texts)
    assert record_fields(spark.createDataFrame([], "props string"), "props").count() == 0
