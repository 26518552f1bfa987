"""Streaming jobs: results equal the batch definitions, late sales update
their own day, and a restart counts nothing twice."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import rows_of
from tillroll.operators import silver
from tillroll.sources.schemas import LOAD_SCHEMAS
from tillroll.streaming import streams

T = dt.datetime
SCHEMA = LOAD_SCHEMAS["sales"]


def _file(spark, folder, name, rows):
    """Land one Parquet file directly in ``folder``, as a sender would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder.mkdir(parents=True, exist_ok=True)
    cols = list(zip(*rows))
    types = [pa.int64()] * 5 + [pa.float64(), pa.float64(), pa.timestamp("us"), pa.string()]
    table = pa.table({f.name: pa.array(c, t) for f, c, t in zip(SCHEMA.fields, cols, types)})
    pq.write_table(table, str(folder / f"{name}.parquet"))


def _products(spark):
    products = spark.createDataFrame(
        [(1, "Milk", 2.0, 1, None, T(2018, 1, 1), None, None, None)], LOAD_SCHEMAS["products"])
    categories = spark.createDataFrame([(1, "Dairy")], LOAD_SCHEMAS["categories"])
    return silver.dim_products(products, categories)


def test_distinct_stream_restart_emits_nothing_twice(spark, tmp_path):
    src = tmp_path / "src"
    rows = [(1, 1, 1, 1, 2, 0.0, 0.0, T(2018, 1, 1, 9), "A"), (1, 1, 1, 1, 2, 0.0, 0.0, T(2018, 1, 1, 9), "A"),
            (1, 1, 1, 1, 3, 0.0, 0.0, T(2018, 1, 1, 9), "A"), (2, None, None, None, None, None, None, None, None),
            (2, None, None, None, None, None, None, None, None)]
    _file(spark, src, "a", rows[:3])
    _file(spark, src, "b", rows[3:] + rows[:1])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = streams.file_stream(spark, str(src), "*.parquet", SCHEMA)
    streams.sales_distinct(spark, stream, out, ck)
    first = rows_of(spark.read.schema(SCHEMA).parquet(out).collect())
    assert sum(first.values()) == 3 and all(v == 1 for v in first.values())
    streams.sales_distinct(spark, streams.file_stream(spark, str(src), "*.parquet", SCHEMA), out, ck)
    assert rows_of(spark.read.schema(SCHEMA).parquet(out).collect()) == first


def test_daily_revenue_late_sale_and_resume(spark, tmp_path):
    src = tmp_path / "src"
    dim = _products(spark)
    _file(spark, src, "a", [(1, 1, 1, 1, 2, 0.0, 0.0, T(2018, 1, 1, 9), "A"),
                            (2, 1, 1, 1, 1, 0.5, 0.0, T(2018, 1, 9, 9), "B"),
                            (3, 1, 1, 7, 1, 0.0, 0.0, T(2018, 1, 9, 9), "B")])
    changes, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    streams.daily_revenue(spark, streams.file_stream(spark, str(src), "*.parquet", SCHEMA), dim, changes, ck)
    # A sale from weeks back arrives later and must update its own day.
    _file(spark, src, "b", [(4, 1, 2, 1, 3, 0.0, 0.0, T(2018, 1, 1, 18), "C"),
                            (5, 1, 2, 1, None, None, 0.0, None, "D")])
    streams.daily_revenue(spark, streams.file_stream(spark, str(src), "*.parquet", SCHEMA), dim, changes, ck)
    streams.daily_revenue(spark, streams.file_stream(spark, str(src), "*.parquet", SCHEMA), dim, changes, ck)
    got = {r["SalesDay"]: (r["Lines"], r["Units"], float(r["NetRevenue"]))
           for r in streams.current_from_changes(spark, changes, ["SalesDay"],
                                                 ["Lines", "Units", "NetRevenue"]).collect()}
    assert got == {dt.date(2018, 1, 1): (2, 5, 10.0), dt.date(2018, 1, 9): (2, 2, 1.0)}


def test_weekly_stream_equals_batch(spark, sf0001, tmp_path):
    from tillroll.plans import runs
    batch = runs.weekly_customer_activity(spark, sf0001)
    stream = runs.stream_weekly_customer_activity(spark, sf0001)
    assert rows_of(stream.collect()) == rows_of(batch.collect())


def test_landing_stream_equals_batch_ingest(spark, sf0001):
    from tillroll.plans import runs
    assert rows_of(runs.stream_landing_ingest(spark, sf0001).collect()) == \
        rows_of(runs.raw_csv_ingest_sales(spark, sf0001).collect())


def test_landed_file_spread_over_part_files_is_taken_whole(spark, tmp_path):
    # Made-up landing lines of one file; the second part comes in a later micro-batch, the third in a later run.
    schema = "FileName string, LineNumber bigint, Line string"
    good = "%d,2,3,4,5,0.1,0.0,2018-01-02 10:00:00,TXA"
    parts = [[(1, "header"), (2, good % 1)], [(3, good % 2), (4, "short"), (2, good % 1)], [(5, good % 3), (3, good % 2)]]

    def deliver(part):
        rows = [("raw/sales/s.csv", *row) for row in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "lines.parquet"))

    def ingest():
        stream = streams.file_stream(spark, str(tmp_path), "lines.parque[t]", spark.createDataFrame([], schema).schema, 1)
        streams.landing_ingest(spark, stream, *(str(tmp_path / x) for x in ("out", "bad", "work", "checkpoint")))
        return [sorted(r.LineNumber for r in spark.read.parquet(str(tmp_path / x)).collect()) for x in ("out", "bad")]

    deliver(parts[0])
    deliver(parts[1])
    assert ingest() == [[2, 3], [4]]
    deliver(parts[2])
    assert ingest() == ingest() == [[2, 3, 5], [4]]


def test_upsert_stream_equals_batch_merge(spark, sf0001):
    from tillroll.plans import runs
    assert rows_of(runs.stream_sales_upsert(spark, sf0001).collect()) == \
        rows_of(runs.sales_incremental_merge(spark, sf0001).collect())


def test_later_corrections_win_whatever_the_micro_batches(spark, tmp_path):
    from tillroll.sources import merge
    from tillroll.sources.sinks import partitioned_write

    day = T(2018, 1, 1, 9)
    log = silver.clean_sales(spark.createDataFrame([(i, 1, 1, 1, 1, 0.0, 0.0, day, "A") for i in (1, 2)], SCHEMA))
    # Made-up deliveries: sale 1 is corrected to 5, then to 9, by the table that sorts first.
    for at, (name, sale, quantity) in enumerate([("b", 1, 5), ("a", 1, 9), ("c", 2, 7)]):
        _file(spark, tmp_path / "src", name, [(sale, 1, 1, 1, quantity, 0.0, 0.0, day, "A")])
        os.utime(tmp_path / "src" / f"{name}.parquet", (1_600_000_000 + at, 1_600_000_000 + at))
    for per_trigger in (1, 10):
        target, work = str(tmp_path / f"t{per_trigger}"), str(tmp_path / f"w{per_trigger}")
        partitioned_write(log, target)
        streams.sales_upsert(spark, streams.file_stream(spark, str(tmp_path / "src"), "*.parquet", SCHEMA, per_trigger),
                             target, work, f"{work}/checkpoint")
        assert {(r.SalesID, r.Quantity) for r in merge.read_table(spark, target, log.schema).collect()} == {(1, 9), (2, 7)}


def test_upsert_does_not_depend_on_micro_batches(spark, tmp_path):
    from tillroll.sources import merge
    from tillroll.sources.sinks import partitioned_write

    src = tmp_path / "src" / "delivery.parquet"
    old = [(i, 1, 1, 1, 1, 0.0, 0.0, T(2018, 1, 1, 9), "A") for i in range(1, 5)]
    log = silver.clean_sales(spark.createDataFrame(old, SCHEMA))
    # Sale 2 comes in two versions, in different part files of one delivery: a conflict that changes nothing.
    _file(spark, src, "a", [(1, 1, 1, 1, 5, 0.0, 0.0, T(2018, 1, 2, 9), "A"), (2, 1, 1, 1, 6, 0.0, 0.0, T(2018, 1, 2, 9), "A")])
    _file(spark, src, "b", [(2, 1, 1, 1, 7, 0.0, 0.0, T(2018, 1, 3, 9), "A"), (9, 1, 1, 1, 8, 0.0, 0.0, T(2018, 1, 3, 9), "A")])
    for per_trigger in (1, 10):
        target, work = str(tmp_path / f"t{per_trigger}"), str(tmp_path / f"w{per_trigger}")
        partitioned_write(log, target)
        for _ in range(2):  # the second run finds nothing new
            stream = streams.file_stream(spark, str(src.parent), "*.parquet", SCHEMA, per_trigger)
            streams.sales_upsert(spark, stream, target, work, f"{work}/checkpoint")
        out = merge.read_table(spark, target, log.schema)
        assert {(r.SalesID, r.Quantity) for r in out.collect()} == {(1, 5), (2, 1), (3, 1), (4, 1), (9, 8)}


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/grocery_sales.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "grocery_sales.parquet"))
    for folder, name in ((sf0001, "one"), (str(tmp_path), "many")):
        stream = streams.file_stream(spark, folder, "grocery_sales.parque[t]", SCHEMA)
        streams.run_available(stream.writeStream.format("parquet").option("path", str(tmp_path / name)),
                              str(tmp_path / f"{name}-checkpoint"))
        assert spark.read.parquet(str(tmp_path / name)).count() == table.count()
