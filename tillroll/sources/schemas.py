"""Declared schemas of the seven grocery tables.

Two profiles exist.  ``load`` is the one in effect: 64-bit integers, doubles
for money, timestamps without time zone.  ``decimal`` is the alternative typed
profile: 32-bit ids, small whole-number decimals and dates.  Its
``decimal(4,0)`` price drops the cents, so it must never feed revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOAD_SCHEMAS: dict[str, T.StructType] = {
    "sales": _struct([
        ("SalesID", L), ("SalesPersonID", L), ("CustomerID", L), ("ProductID", L),
        ("Quantity", L), ("Discount", D), ("TotalPrice", D), ("SalesDate", TS),
        ("TransactionNumber", S),
    ]),
    "customers": _struct([
        ("CustomerID", L), ("FirstName", S), ("MiddleInitial", S), ("LastName", S),
        ("CityID", L), ("Address", S),
    ]),
    "employees": _struct([
        ("EmployeeID", L), ("FirstName", S), ("MiddleInitial", S), ("LastName", S),
        ("BirthDate", TS), ("Gender", S), ("CityID", L), ("HireDate", TS),
    ]),
    "products": _struct([
        ("ProductID", L), ("ProductName", S), ("Price", D), ("CategoryID", L),
        ("Class", S), ("ModifyDate", TS), ("Resistant", S), ("IsAllergic", S),
        ("VitalityDays", D),
    ]),
    "categories": _struct([("CategoryID", L), ("CategoryName", S)]),
    "cities": _struct([("CityID", L), ("CityName", S), ("Zipcode", S), ("CountryID", L)]),
    "countries": _struct([("CountryID", L), ("CountryName", S), ("CountryCode", S)]),
}

I32, DT = T.IntegerType(), T.DateType()

# The alternative profile: 32-bit ids, dates, and whole-number decimals for
# price (4,0), shelf life (3,0) and zip (5,0); 2-place decimals for money.
DECIMAL_SCHEMAS: dict[str, T.StructType] = {
    "sales": _struct([
        ("SalesID", I32), ("SalesPersonID", I32), ("CustomerID", I32), ("ProductID", I32),
        ("Quantity", I32), ("Discount", T.DecimalType(10, 2)),
        ("TotalPrice", T.DecimalType(10, 2)), ("SalesDate", TS), ("TransactionNumber", S),
    ]),
    "customers": _struct([
        ("CustomerID", I32), ("FirstName", S), ("MiddleInitial", S), ("LastName", S),
        ("CityID", I32), ("Address", S),
    ]),
    "employees": _struct([
        ("EmployeeID", I32), ("FirstName", S), ("MiddleInitial", S), ("LastName", S),
        ("BirthDate", DT), ("Gender", S), ("CityID", I32), ("HireDate", DT),
    ]),
    "products": _struct([
        ("ProductID", I32), ("ProductName", S), ("Price", T.DecimalType(4, 0)),
        ("CategoryID", I32), ("Class", S), ("ModifyDate", DT), ("Resistant", S),
        ("IsAllergic", S), ("VitalityDays", T.DecimalType(3, 0)),
    ]),
    "categories": _struct([("CategoryID", I32), ("CategoryName", S)]),
    "cities": _struct([
        ("CityID", I32), ("CityName", S), ("Zipcode", T.DecimalType(5, 0)), ("CountryID", I32),
    ]),
    "countries": _struct([("CountryID", I32), ("CountryName", S), ("CountryCode", S)]),
}

PROFILES = {"load": LOAD_SCHEMAS, "decimal": DECIMAL_SCHEMAS}


def _convert(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert one column without ever failing: a value that does not fit
    becomes NULL.  Decimals round half away from zero; timestamps to dates
    keep the calendar day."""
    if source == target:
        return c
    if isinstance(target, T.DecimalType) and isinstance(source, (T.DoubleType, T.FloatType)):
        rounded = F.round(c.try_cast(T.DecimalType(38, 10)), target.scale)
        return rounded.try_cast(target)
    if isinstance(target, T.DateType):
        return F.to_date(c)
    return c.try_cast(target)


def typed_schema(df: DataFrame, table: str, profile: str = "load") -> DataFrame:
    """Apply a declared schema to one of the seven tables.

    Columns are matched by name regardless of case, put in declared order and
    converted to the declared types.
    """
    schema = PROFILES[profile][table]
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = by_lower[field.name.lower()]
        cols.append(_convert(F.col(src.name), src.dataType, field.dataType).alias(field.name))
    return df.select(*cols)
