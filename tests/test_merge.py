"""Incremental merge: brute-force equality, moved keys, emptied days,
conflicts, replay and restart."""

import datetime as dt

import pytest

from tillroll.operators.silver import STG_SALES_COLUMNS, clean_sales
from tillroll.sources import merge
from tillroll.sources.schemas import LOAD_SCHEMAS
from tillroll.sources.sinks import partitioned_write

T = dt.datetime
RAW = [  # SalesID, SalesPersonID, CustomerID, ProductID, Quantity, Discount, TotalPrice, SalesDate, Tx
    (1, 1, 1, 1, 2, 0.0, 0.0, T(2018, 1, 1, 9), "A"),
    (2, 1, 1, 2, 1, 0.1, 0.0, T(2018, 1, 1, 10), "A"),
    (2, 1, 1, 2, 1, 0.1, 0.0, T(2018, 1, 1, 10), "A"),
    (3, 1, 2, 1, 5, None, 0.0, T(2018, 1, 2, 9), "B"),
    (4, 1, 2, 1, None, 0.0, 0.0, T(2018, 1, 3, 9), "C"),
    (5, 1, 3, 3, 1, 0.0, 0.0, T(2018, 1, 4, 9), "D"),
]
DELTA = [
    (2, 1, 1, 2, 3, 0.1, 0.0, T(2018, 1, 1, 10), "A"),      # changed quantity
    (2, 1, 1, 2, 3, 0.1, 0.0, T(2018, 1, 1, 10), "A"),      # replay of the same row
    (4, 1, 2, 1, 1, 0.0, 0.0, T(2018, 1, 5, 9), "C"),       # moves day, empties 2018-01-03
    (5, 1, 3, 3, 1, 0.0, 0.0, None, "D"),                   # undated: does not remove key 5
    (6, 1, 4, 1, 1, 0.0, 0.0, T(2018, 1, 1, 12), "E"),      # new, weeks late
    (7, 1, 4, 1, 1, 0.0, 0.0, T(2018, 1, 2, 12), "F"),      # new key twice, conflicting
    (7, 1, 4, 1, 2, 0.0, 0.0, T(2018, 1, 2, 12), "F"),
    (1, 1, 1, 1, 2, 0.0, 0.0, T(2018, 1, 1, 9), "A"),       # unchanged
]


def brute_force(target_rows, delta_rows):
    batch = {}
    for r in {tuple(r) for r in delta_rows}:
        batch.setdefault(r[0], []).append(r)
    accepted = {k: v[0] for k, v in batch.items() if len(v) == 1}
    kept = [r for r in target_rows if r[0] not in accepted]
    return sorted(kept + list(accepted.values()), key=repr)


@pytest.fixture()
def frames(spark):
    schema = LOAD_SCHEMAS["sales"]
    return spark.createDataFrame(RAW, schema), spark.createDataFrame(DELTA, schema)


def _setup(spark, raw, tmp_path):
    target = str(tmp_path / "stg_sales")
    partitioned_write(clean_sales(raw), target)
    return target


def _rows(spark, target, raw):
    return sorted((tuple(r) for r in merge.read_table(spark, target, clean_sales(raw).schema).collect()),
                  key=repr)


def test_merge_equals_brute_force(spark, frames, tmp_path):
    raw, delta = frames
    target = _setup(spark, raw, tmp_path)
    expect = brute_force([tuple(r) for r in clean_sales(raw).collect()],
                         [tuple(r) for r in clean_sales(delta).collect()])
    merge.merge_batch(spark, target, delta, str(tmp_path / "work"))
    got = _rows(spark, target, raw)
    assert got == expect
    ids = [r[0] for r in got]
    assert ids.count(2) == 1 and 7 not in ids and 5 in ids and 6 in ids
    days = {r[0]: r[7] for r in got}
    assert days[4] == dt.date(2018, 1, 5)
    on_old_day = spark.read.parquet(target).where("SalesDay = DATE'2018-01-03'").count()
    assert on_old_day == 0
    quarantined = spark.read.parquet(str(tmp_path / "work" / "quarantine")).collect()
    assert {r["SalesID"] for r in quarantined} == {7}


def test_merge_again_changes_nothing(spark, frames, tmp_path):
    raw, delta = frames
    target = _setup(spark, raw, tmp_path)
    merge.merge_batch(spark, target, delta, str(tmp_path / "work"))
    once = _rows(spark, target, raw)
    merge.merge_batch(spark, target, delta, str(tmp_path / "work"))
    assert _rows(spark, target, raw) == once
    merge.merge_batch(spark, target, delta, str(tmp_path / "work2"))
    assert _rows(spark, target, raw) == once


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_restart_equals_uninterrupted(spark, frames, tmp_path, stop_after):
    raw, delta = frames
    plain = _setup(spark, raw, tmp_path / "a")
    merge.merge_batch(spark, plain, delta, str(tmp_path / "a" / "work"))
    target = _setup(spark, raw, tmp_path / "b")
    work = str(tmp_path / "b" / "work")
    with pytest.raises(merge.MergeStopped):
        merge.merge_batch(spark, target, delta, work, stop_after_days=stop_after, days_per_job=1)
    result = merge.merge_batch(spark, target, delta, work, days_per_job=1)
    assert result["replaced"] == result["days"] - stop_after
    assert _rows(spark, target, raw) == _rows(spark, plain, raw)


def test_audit_actions(spark, frames):
    raw, delta = frames
    got = {r["SalesID"]: (r["BatchRows"], r["Action"], r["OldDay"], r["NewDay"])
           for r in merge.merge_audit(clean_sales(raw).select(*STG_SALES_COLUMNS), delta).collect()}
    d = dt.date
    assert got == {
        1: (1, "unchanged", d(2018, 1, 1), d(2018, 1, 1)),
        2: (1, "update", d(2018, 1, 1), d(2018, 1, 1)),
        4: (1, "update", d(2018, 1, 3), d(2018, 1, 5)),
        6: (1, "insert", None, d(2018, 1, 1)),
        7: (2, "rejected", None, None),
    }


def test_first_merge_into_missing_table(spark, frames, tmp_path):
    raw, delta = frames
    target = str(tmp_path / "new_table")
    merge.merge_batch(spark, target, delta, str(tmp_path / "work"))
    once = _rows(spark, target, raw)
    assert once == brute_force([], [tuple(r) for r in clean_sales(delta).collect()])
    merge.merge_batch(spark, target, delta, str(tmp_path / "work"))
    assert _rows(spark, target, raw) == once


def test_rewrite_cost_matches_the_merge(spark, frames, tmp_path):
    raw, delta = frames
    target = _setup(spark, raw, tmp_path)
    before = merge.read_table(spark, target, clean_sales(raw).schema)
    cost = {r["SalesDay"]: (r["RowsBefore"], r["RowsAfter"])
            for r in merge.merge_rewrite_cost(before, delta).collect()}
    counts_before = {r[0]: r[1] for r in before.groupBy("SalesDay").count().collect()}
    merge.merge_batch(spark, target, delta, str(tmp_path / "work"))
    after = merge.read_table(spark, target, clean_sales(raw).schema)
    counts_after = {r[0]: r[1] for r in after.groupBy("SalesDay").count().collect()}
    for day, (rows_before, rows_after) in cost.items():
        assert rows_before == counts_before.get(day, 0)
        assert rows_after == counts_after.get(day, 0)
    assert cost[dt.date(2018, 1, 3)] == (1, 0)


def test_many_keys_are_filtered_day_by_day(spark, frames, tmp_path, monkeypatch):
    raw, delta = frames
    clean = clean_sales(raw).select(*STG_SALES_COLUMNS)
    expect = brute_force([tuple(r) for r in clean.collect()], [tuple(r) for r in clean_sales(delta).collect()])
    audit = sorted(map(tuple, merge.merge_audit(clean, delta).collect()))
    target = _setup(spark, raw, tmp_path)
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(merge, "fits_broadcast", lambda df: False)
    found = merge.days_with_keys(clean, clean_sales(delta).select("SalesID"))
    groups = [(days, keys.count()) for days, keys in merge.day_groups(found)]
    assert groups == [([dt.date(2018, 1, 1)], 3), ([dt.date(2018, 1, 3)], 1)]
    assert sorted(map(tuple, merge.merge_audit(clean, delta).collect())) == audit
    merge.merge_batch(spark, target, delta, str(tmp_path / "work"))
    assert _rows(spark, target, raw) == expect
