"""Scalar column functions.

Money is computed in decimals so that sums and roundings are exact and do not
depend on the order in which Spark adds partial sums; results are cast to
double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

QTY = T.DecimalType(18, 0)
PRICE = T.DecimalType(18, 4)
RATE = T.DecimalType(8, 2)
RAW_PRICE = T.DecimalType(20, 6)
RAW_RATE = T.DecimalType(12, 8)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(first, last, id_col=None) -> Column:
    """``First Last`` or ``First Last-ID``; NULL when any part is NULL."""
    parts = [_c(first), F.lit(" "), _c(last)]
    if id_col is not None:
        parts += [F.lit("-"), _c(id_col).cast("string")]
    return F.concat(*parts)


def case_decode(c, mapping: dict, default=None) -> Column:
    """Map exact values to labels; anything else becomes ``default``."""
    c = _c(c)
    out = None
    for k, v in mapping.items():
        out = F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v))
    return out.otherwise(F.lit(default))


def fill_zero(c) -> Column:
    return F.coalesce(_c(c), F.lit(0))


def round_value(c, scale: int) -> Column:
    """Round half away from zero.  Doubles go through a decimal first, so the
    value rounded is the shortest decimal that prints as the double."""
    c = _c(c)
    return F.round(c.try_cast(T.DecimalType(38, 12)), scale)


def gross_revenue(qty, price) -> Column:
    return _c(qty).cast(QTY) * _c(price).cast(PRICE)


def net_revenue(qty, price, discount) -> Column:
    """Quantity x price x (1 - discount), exact for cleaned prices (4 places)
    and discounts (2 places)."""
    return gross_revenue(qty, price) * (F.lit(1).cast(RATE) - _c(discount).cast(RATE))


def raw_net_revenue(qty, price, discount) -> Column:
    """Net revenue on unrounded raw prices and discounts."""
    return (_c(qty).cast(QTY) * _c(price).cast(RAW_PRICE)
            * (F.lit(1).cast(RAW_RATE) - _c(discount).cast(RAW_RATE)))


def raw_discount_given(qty, price, discount) -> Column:
    """Quantity x price x discount on raw values."""
    return _c(qty).cast(QTY) * _c(price).cast(RAW_PRICE) * _c(discount).cast(RAW_RATE)


def cast_date(c) -> Column:
    return _c(c).cast("date")


def date_parts(ts) -> dict[str, Column]:
    ts = _c(ts)
    return {"SalesYear": F.year(ts), "SalesMonth": F.month(ts), "SalesTime": F.hour(ts)}


def week_start(day) -> Column:
    """The Sunday on or before the day."""
    day = _c(day)
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day) -> Column:
    return F.trunc(_c(day), "month")


def age_years(birth, as_of) -> Column:
    """Calendar-year difference: counts year boundaries, not birthdays."""
    return (F.year(_c(as_of)) - F.year(_c(birth))).cast("int")


def flatten_top_n(arr, field: str, n: int, prefix: str) -> list[Column]:
    """Spread an array of structs into ``prefix1..prefixN``; missing slots are
    NULL rather than an out-of-range error."""
    arr = _c(arr)
    return [F.get(arr, i)[field].alias(f"{prefix}{i + 1}") for i in range(n)]


def mean_2dp(total, count) -> Column:
    """``round(total / count, 2)`` half away from zero, NULL for a zero count.

    The quotient keeps 18 decimal places, enough that rounding it to 2 places
    gives the exact rational result for any count below 10^12."""
    return F.round(F.try_divide(_c(total).cast(T.DecimalType(38, 18)),
                                _c(count).cast(T.DecimalType(20, 0))), 2)


def ratio_2dp(num, den) -> Column:
    """``round(num / den, 2)`` for two money sums, NULL when ``den`` is 0."""
    return F.round(F.try_divide(_c(num).cast(T.DecimalType(38, 18)),
                                _c(den).cast(T.DecimalType(38, 6))), 2)


def to_double(c) -> Column:
    return _c(c).cast("double")
