"""Deliveries of sales: recognised by content, merged in order, resumed and taken back."""

import datetime as dt

import pytest

from tillroll.operators.silver import clean_sales
from tillroll.sources import merge
from tillroll.sources.ledger import SalesLedger, content_digest
from tillroll.sources.schemas import LOAD_SCHEMAS
from tillroll.sources.sinks import partitioned_write

DAY = dt.datetime(2018, 1, 1, 9)


def sale(key, quantity, day=0):
    return key, 1, 1, 1, quantity, 0.0, 0.0, DAY + dt.timedelta(days=day), "A"


# Made-up deliveries.  Sale 1 is held twice, 2 moves, 3 is corrected by both, 5 conflicts in the first and 6 in the second.
LOG = [sale(1, 1), sale(1, 2), sale(2, 1), sale(3, 1, 1), sale(4, 1, 2), sale(5, 1)]
FIRST = [sale(1, 7), sale(2, 7, 3), sale(3, 7, 1), sale(5, 7), sale(5, 8), sale(6, 7), sale(8, 7, 4)]
SECOND = [sale(3, 9, 2), sale(5, 9), sale(6, 9), sale(6, 10), sale(7, 9, 5)]


@pytest.fixture()
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, LOAD_SCHEMAS["sales"])


def held(spark, target, frame):
    rows = merge.read_table(spark, target, clean_sales(frame(LOG)).schema).collect()
    return sorted((r.SalesID, r.Quantity, (r.SalesDay - DAY.date()).days) for r in rows)


BASE = [(1, 1, 0), (1, 2, 0), (2, 1, 0), (3, 1, 1), (4, 1, 2), (5, 1, 0)]
BOTH = [(1, 7, 0), (2, 7, 3), (3, 9, 2), (4, 1, 2), (5, 9, 0), (6, 7, 0), (7, 9, 5), (8, 7, 4)]
SECOND_ONLY = [(1, 1, 0), (1, 2, 0), (2, 1, 0), (3, 9, 2), (4, 1, 2), (5, 9, 0), (7, 9, 5)]


def test_digest_ignores_order_but_no_value(frame):
    assert content_digest(frame(FIRST)) == content_digest(frame(FIRST[::-1]).repartition(5))
    digests = {content_digest(frame(rows)) for rows in (FIRST, FIRST[1:], FIRST + FIRST[:1], SECOND, [])}
    assert len(digests) == 5


@pytest.mark.parametrize("together", [True, False])
def test_backlog_in_order_and_deliveries_again(spark, frame, tmp_path, together):
    target = str(tmp_path / "sales")
    partitioned_write(clean_sales(frame(LOG)), target)
    ledger = SalesLedger(spark, target, str(tmp_path / "ledger"))
    waiting = [("first", frame(FIRST)), ("second", frame(SECOND)), ("copy", frame(FIRST[::-1]))]
    # A stop before any day, then half way through the days.
    for days in (0, 3):
        with pytest.raises(merge.MergeStopped):
            ledger.merge(waiting if together else waiting[:1], stop_after_days=days)
    if together:
        assert ledger.merge(waiting) == ["first", "second"]
    else:
        assert [ledger.merge([one]) for one in waiting] == [["first"], ["second"], []]
    assert held(spark, target, frame) == BOTH
    assert ledger.merge([("later", frame(FIRST))]) == []
    assert held(spark, target, frame) == BOTH

    assert ledger.withdraw(frame(FIRST))
    assert held(spark, target, frame) == SECOND_ONLY
    assert not ledger.withdraw(frame(FIRST))
    assert ledger.withdraw(frame(SECOND))
    assert held(spark, target, frame) == BASE
    # A delivery that was taken back can come again.
    assert ledger.merge([("mended", frame(SECOND))]) == ["mended"]
    assert held(spark, target, frame) == SECOND_ONLY
    assert [r.Action for r in ledger.entries().orderBy("Entry").collect()] == ["merged"] * 2 + ["withdrawn"] * 2 + ["merged"]
