"""CSV landing lines: splitting, validation, reject reasons, type inference,
audit and idempotent ingest, on small made-up files."""

import datetime as dt

import pytest

from tillroll.sources import landing

HEADER = "SalesID,SalesPersonID,CustomerID,ProductID,Quantity,Discount,TotalPrice,SalesDate,TransactionNumber"

# Made-up landing files for the test: good rows, a quoted basket id with a
# doubled quote and a comma, and one line for each way a line can be bad.
SALES_LINES = [
    (1, HEADER),
    (2, "1,2,3,4,5,0.15,0.0,2018-01-02 10:00:00,TXA"),
    (3, '2,2,3,4,-1,0,,2018-01-02 10:00:00.123456,"TX ""B"", 7"'),
    (4, "3,2,3,4,12x,0.1,0.0,2018-01-02 10:00:00,TXC"),
    (5, "4,2,3,4,5,0.1,0.0,2018-02-30 10:00:00,TXD"),
    (6, "5,2,3,4,5,0.1,0.0,2018-01-02 10:00:00,TXE,extra"),
    (7, "6,2,3,4,5,abc,0.0,2018-01-02 10:00:00,TXF"),
    (8, "7,,,,,,,,"),
    (9, ""),
    (10, "8,2,3,4,1234.0,0.1,0.0,2018-01-02,TXG"),
]
CUSTOMER_LINES = [
    (1, "CustomerID,FirstName,MiddleInitial,LastName,CityID,Address"),
    (2, '10," Ann  ",,Lee,1,"1 Main St, Apt 2"'),
    (3, '11.0,Bo,X,Fox,1,"2 ""Side"" St"'),
    (4, '12,Cy,,Ray,1'),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("raw/sales/s1.csv", n, line) for n, line in SALES_LINES]
    rows += [("raw/customers/c1.csv", n, line) for n, line in CUSTOMER_LINES]
    return spark.createDataFrame(rows, "FileName string, LineNumber bigint, Line string")


def test_sales_parse_and_reasons(lines):
    parsed = landing.parse_typed(lines, "sales", landing.SALES_FOLDER)
    got = {r["LineNumber"]: r for r in parsed.collect()}
    assert set(got) == {2, 3, 4, 5, 6, 7, 8, 10}
    assert got[2]["Reason"] is None and got[2]["Quantity"] == 5
    assert got[3]["Reason"] is None
    assert got[3]["TransactionNumber"] == 'TX "B", 7'
    assert got[3]["Quantity"] == -1 and got[3]["TotalPrice"] is None
    assert got[3]["SalesDate"] == dt.datetime(2018, 1, 2, 10, 0, 0, 123456)
    assert got[4]["Reason"] == "bad_integer"
    assert got[5]["Reason"] == "bad_timestamp"
    assert got[6]["Reason"] == "field_count"
    assert got[7]["Reason"] == "bad_number"
    assert got[8]["Reason"] is None and got[8]["CustomerID"] is None
    assert got[10]["Reason"] == "bad_integer"
    summary = {(r["Reason"]): (r["RejectedLines"], r["FirstLine"])
               for r in landing.reject_summary(parsed).collect()}
    assert summary == {"bad_integer": (2, 4), "bad_timestamp": (1, 5), "field_count": (1, 6),
                       "bad_number": (1, 7)}


def test_customer_parse(lines):
    parsed = landing.parse_typed(lines, "customers", landing.CUSTOMERS_FOLDER)
    got = {r["LineNumber"]: r for r in parsed.collect()}
    assert got[2]["Reason"] is None
    assert got[2]["FirstName"] == " Ann  " and got[2]["MiddleInitial"] is None
    assert got[2]["Address"] == "1 Main St, Apt 2"
    assert got[3]["Reason"] == "bad_integer"
    assert got[4]["Reason"] == "field_count"


def test_infer_schema(lines):
    out = {(r["FileName"], r["Position"]): r for r in landing.infer_csv_schema(lines).collect()}
    sales = {p: (r["ColumnName"], r["InferredType"], r["IsNullable"])
             for (f, p), r in out.items() if f == "raw/sales/s1.csv"}
    assert sales[1] == ("SalesID", "bigint", False)
    assert sales[3] == ("CustomerID", "bigint", True)
    assert sales[5][1] == "string"
    assert sales[6][1] == "string"
    assert sales[7] == ("TotalPrice", "double", True)
    assert sales[8][1] == "string"
    assert len(sales) == 9
    cust = {p: r["InferredType"] for (f, p), r in out.items() if f == "raw/customers/c1.csv"}
    assert cust[1] == "double" and cust[3] == "string" and cust[5] == "bigint"


def test_audit(spark, lines):
    manifest = spark.createDataFrame(
        [("raw/sales/s1.csv", "sales", 8, dt.datetime(2018, 1, 3)),
         ("raw/sales/s1.csv", "sales", 8, dt.datetime(2018, 1, 3)),
         ("raw/sales/missing.csv", "sales", 0, dt.datetime(2018, 1, 3)),
         ("raw/customers/c1.csv", "customers", 5, dt.datetime(2018, 1, 3))],
        "FileName string, TargetTable string, ExpectedRows bigint, DueAt timestamp_ntz")
    got = {r["FileName"]: tuple(r)[1:] for r in landing.landing_audit(lines, manifest).collect()}
    assert got["raw/sales/s1.csv"] == (8, True, 8, True)
    assert got["raw/sales/missing.csv"] == (0, False, 0, False)
    assert got["raw/customers/c1.csv"] == (5, True, 3, False)


def test_ingest_twice_adds_nothing(spark, lines, tmp_path):
    parsed = landing.parse_typed(lines, "sales", landing.SALES_FOLDER)
    target, quarantine = str(tmp_path / "raw_sales"), str(tmp_path / "quarantine")
    landing.ingest(parsed, "sales", target, quarantine)
    first = sorted(spark.read.parquet(target).collect())
    landing.ingest(parsed, "sales", target, quarantine)
    assert sorted(spark.read.parquet(target).collect()) == first
    assert len(first) == 3
    assert spark.read.parquet(quarantine).count() == 5


def test_line_of_many_quoted_fields_is_rejected_not_fatal(spark):
    # A deliberately corrupted line, made up for this test.
    line = ",".join(['"x,y"'] * 50_000)
    lines = spark.createDataFrame([("raw/sales/a.csv", 1, "SalesID"), ("raw/sales/a.csv", 2, line)],
                                  "FileName string, LineNumber long, Line string")
    parsed = landing.parse_typed(lines, "sales", landing.SALES_FOLDER)
    assert [r.Reason for r in parsed.collect()] == ["field_count"]
    assert lines.where("LineNumber = 2").select(landing.split_fields("Line").alias("f")).first().f[0] == '"x,y"'
