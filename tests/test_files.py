"""CSV files, seeds, landed-file listing and JSON record schema inference."""

import datetime as dt

import pytest
from tillroll.sources import files


def test_csv_load_handles_quotes_and_fractions(spark, tmp_path):
    # Made-up customer and sales files for the test.
    (tmp_path / "c.csv").write_text(
        'CustomerID,FirstName,MiddleInitial,LastName,CityID,Address\n'
        '1,Ann,,Lee,7,"1 Main St, Apt ""B"""\n2,Bo,X,Fox,,\n')
    rows = files.csv_load(spark, str(tmp_path / "c.csv"), "customers").collect()
    assert rows[0]["Address"] == '1 Main St, Apt "B"' and rows[0]["MiddleInitial"] is None
    assert rows[1]["CityID"] is None
    (tmp_path / "s.csv").write_text(
        "SalesID,SalesPersonID,CustomerID,ProductID,Quantity,Discount,TotalPrice,SalesDate,TransactionNumber\n"
        "1,2,3,4,5,0.1,0,2018-01-02 10:00:00.5,T1\n2,2,3,4,5,0.1,0,2018-01-02 10:00:00,T2\n")
    sales = files.csv_load(spark, str(tmp_path / "s.csv"), "sales").collect()
    assert sales[0]["SalesDate"] == dt.datetime(2018, 1, 2, 10, 0, 0, 500000)
    (tmp_path / "bad.csv").write_text("CategoryID,CategoryName\n12x,Dairy\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        files.csv_load(spark, str(tmp_path / "bad.csv"), "categories").collect()


def test_seed_load_replaces(spark, tmp_path):
    (tmp_path / "cat.csv").write_text("CategoryID,CategoryName\n1,Dairy\n2,Grain & Rice\n")
    target = str(tmp_path / "seed")
    files.seed_load(spark, str(tmp_path / "cat.csv"), "categories", target)
    again = files.seed_load(spark, str(tmp_path / "cat.csv"), "categories", target)
    assert sorted(tuple(r) for r in again.collect()) == [(1, "Dairy"), (2, "Grain & Rice")]


def test_landed_files_and_arrival(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "sales_1.csv").write_text("a\n1\n")
    (tmp_path / "raw" / "notes.txt").write_text("x")
    listed = files.landed_files(spark, str(tmp_path / "raw"), "sales")
    assert [r["FileName"] for r in listed.collect()] == ["sales_1.csv"]
    expected = spark.createDataFrame([("sales_1.csv",), ("sales_2.csv",)], "FileName string")
    got = {r["FileName"]: r["Arrived"] for r in files.file_arrival(expected, listed).collect()}
    assert got == {"sales_1.csv": True, "sales_2.csv": False}


def test_infer_record_schema(spark):
    recs = spark.createDataFrame([('{"k": 9, "tags": ["a"], "loc": {"lat": 1.5}}',),
                                  ('{"k": 2, "ok": true}',), (None,)], "props string")
    got = {r["FieldPath"]: (r["FieldType"], r["Mode"])
           for r in files.infer_record_schema(recs, "props").collect()}
    assert got == {"k": ("INTEGER", "NULLABLE"), "tags": ("STRING", "REPEATED"),
                   "loc": ("RECORD", "NULLABLE"), "loc.lat": ("FLOAT", "NULLABLE"),
                   "ok": ("BOOLEAN", "NULLABLE")}


def test_lookups_survive_their_seed_files(spark, sf0001):
    from tillroll.plans import runs

    assert {tuple(r) for r in runs.lookup_seeds(spark, sf0001).collect()} == {
        ("categories", 12, 0), ("cities", 120, 0), ("countries", 40, 0)}
