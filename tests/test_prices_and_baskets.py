"""Prices in force when lines were sold, and products bought together, on small hand-made tables."""

import datetime as dt
import random
from itertools import permutations

import pytest

from tillroll.operators.companions import product_companions
from tillroll.operators.prices import revenue_at_sale_time_prices
from tillroll.operators.silver import clean_sales
from tillroll.sources.schemas import LOAD_SCHEMAS


def day(n):
    return dt.datetime(2018, 1, n)


def version(product, price, modified):
    return product, "x", price, 1, None, modified, None, None, None


@pytest.mark.parametrize("join_opts", [{}, {"max_broadcast_rows": 0, "hot_share": 0.2}])
def test_each_line_gets_the_price_of_its_time(spark, join_opts):
    products = spark.createDataFrame([
        version(1, 1.0, day(5)), version(1, 2.0, day(10)), version(1, 3.0, day(10)), version(1, None, day(10)),
        version(2, 10.0, None), version(2, 20.0, day(5)), version(2, 20.0, day(5)), version(3, None, day(1)),
        version(4, 5.0, day(1))], LOAD_SCHEMAS["products"])
    # Before the first version, at a change to the hour, after it; product 9 is unknown.
    sold = [(1, 2), (1, 5), (1, 9), (1, 10), (1, 11), (2, 1), (2, 5), (2, 5), (3, 3), (9, 1), (None, 1)]
    sales = spark.createDataFrame([(i, 1, 1, p, 1, 0.5, 0.0, day(d), "A") for i, (p, d) in enumerate(sold)], LOAD_SCHEMAS["sales"])
    rows = revenue_at_sale_time_prices(clean_sales(sales), products, **join_opts).collect()
    assert {tuple(r) for r in rows} == {(1, 5, 4.5, 7.5), (2, 3, 25.0, 30.0), (3, 1, 0.0, 0.0)}


@pytest.mark.parametrize("block", [1, 3, 256])
def test_companions_match_all_pairs(spark, block):
    rng = random.Random(7)
    lines = [(f"T{rng.randint(0, 25)}", rng.randint(1, 12)) for _ in range(120)] + [("huge", p) for p in range(1, 30)] * 2
    lines += [(None, 1), ("T1", None), ("alone", 99)]
    sales = spark.createDataFrame([(i, 1, 1, p, 0, 0.0, 0.0, day(1), t) for i, (t, p) in enumerate(lines)], LOAD_SCHEMAS["sales"])
    held = {}
    for basket, product in lines:
        if basket and product:
            held.setdefault(basket, set()).add(product)
    together, alone = {}, {}
    for products in held.values():
        for a in products:
            alone[a] = alone.get(a, 0) + 1
        for a, b in permutations(products, 2):
            together.setdefault(a, {}).setdefault(b, 0)
            together[a][b] += 1
    want = set()
    for a, others in together.items():
        for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:3], 1):
            want.add((a, rank, b, n, round(n / alone[a], 9), round(n / alone[a] / (alone[b] / len(held)), 9)))
    got = product_companions(clean_sales(sales), block=block).collect()
    assert {(*r[:4], round(r.Confidence, 9), round(r.Lift, 9)) for r in got} == want and len(got) == len(want)
