"""Headed CSV extracts built here (made-up rows): names by header, rejects, tokens, line numbers."""

import datetime as dt
import os

import pytest

from tillroll.plans.runs import load_sales_files
from tillroll.sources import csv_extract
from tillroll.sources.csv_extract import MissingExtractError, read_extract, read_extracts, with_fields


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_reads_by_header_name_and_rejects_long_lines(spark, tmp_path):
    folder = str(tmp_path / "customers")
    _write(folder, "dt=2024-01-01/customers-000.csv",
           'customer_id,first_name,email\n1,"Smith, ""Jo""",a@x.com\n2,NA,\n3,Al,b@x.com,EXTRA\n4\n')
    _write(folder, "dt=2024-01-02/customers-000.csv",
           'email,customer_id,first_name\n" c@x.com ",5,Bea\n"d@x.com\r",6,Cy\r\n')
    ex = read_extract(spark, "customers", folder)
    rows = {(r.source_file, r.line_no): r.col_values for r in ex.rows.collect()}
    assert rows[("dt=2024-01-01/customers-000.csv", 2)] == {"customer_id": "1", "first_name": 'Smith, "Jo"', "email": "a@x.com"}
    assert rows[("dt=2024-01-01/customers-000.csv", 3)] == {"customer_id": "2", "first_name": None, "email": None}
    assert rows[("dt=2024-01-01/customers-000.csv", 5)] == {"customer_id": "4", "first_name": None, "email": None}
    assert rows[("dt=2024-01-02/customers-000.csv", 2)] == {"customer_id": "5", "first_name": "Bea", "email": " c@x.com "}
    assert rows[("dt=2024-01-02/customers-000.csv", 3)]["email"] == "d@x.com\r"
    rejects = [(r.source_file, r.line_no, r.reason) for r in ex.rejects.collect()]
    assert rejects == [("dt=2024-01-01/customers-000.csv", 4, "extra_fields")]
    assert len(rows) == 5


def test_line_numbers_across_splits(spark, tmp_path):
    folder = str(tmp_path / "big")
    lines = "".join(f"{i},name{i}\n" for i in range(2, 40002))
    _write(folder, "f.csv", "id,name\n" + lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_extract(spark, "t", folder).rows.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 40000
    assert all(int(r.col_values["id"]) == r.line_no for r in rows)


def test_missing_inputs_are_all_named(spark, tmp_path):
    present = str(tmp_path / "products")
    _write(present, "p.csv", "product_id\n1\n")
    with pytest.raises(MissingExtractError) as err:
        read_extracts(spark, {"customers": str(tmp_path / "nope1"), "products": present, "transactions": str(tmp_path / "nope2")})
    assert "customers" in str(err.value) and "transactions" in str(err.value) and "products (" not in str(err.value)


def _quoted(value):
    return '"' + value.replace('"', '""') + '"'


@pytest.mark.parametrize("split_bytes", ["134217728", "300"])
def test_quoted_line_breaks_stay_in_their_field(spark, tmp_path, split_bytes):
    """Also where a record, or its quoted field, reaches over several file splits."""
    folder = str(tmp_path / "notes")
    odd = ["plain", "two\nlines", 'a "quoted"\nword, and more\r\n', "\n\n\n", "x" * 900 + "\n" + "y" * 900, "ends in a return\r", '"', "", "é\n,\n漢"]
    values = [odd[i % len(odd)] for i in range(90)]
    text, line, want = "id,note,more\r\n", 2, {}
    for i, value in enumerate(values):
        record = f"{i},{_quoted(value)},{i % 7}"
        want[line] = {"id": str(i), "note": value or None, "more": str(i % 7)}
        text += record + ("\r\n" if i % 5 == 0 else "\n")
        line += 1 + value.count("\n")
    text += '90,"too\nmany",1,2\n'
    _write(folder, "a.csv", text)
    _write(folder, "b.csv", 'note,id\n"b\nc",1\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        extract = read_extract(spark, "notes", folder)
        got = {(r.source_file, r.line_no): r.col_values for r in extract.rows.collect()}
        rejects = [(r.source_file, r.line_no, r.raw_line) for r in extract.rejects.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {k[1]: v for k, v in got.items() if k[0] == "a.csv"} == want
    assert got[("b.csv", 2)] == {"note": "b\nc", "id": "1"}
    assert rejects == [("a.csv", line, '90,"too\nmany",1,2')]
    assert extract.columns == {"notes": ["id", "note", "more"]}


def test_record_with_an_open_quote_is_rejected_alone(spark, tmp_path):
    folder = str(tmp_path / "t")
    _write(folder, "a.csv", 'id,"na\nme"\n1,a\n2,"b\n3,c\n')
    _write(folder, "b.csv", "id,name\n4,d\n")
    extract = read_extract(spark, "t", folder)
    rows = {(r.source_file, r.line_no): r.col_values for r in extract.rows.collect()}
    assert rows == {("a.csv", 3): {"id": "1", "na\nme": "a"}, ("a.csv", 5): {"id": "3", "na\nme": "c"}, ("b.csv", 2): {"id": "4", "name": "d"}}
    assert [(r.line_no, r.reason, r.raw_line) for r in extract.rejects.collect()] == [(4, "unclosed_quote", '2,"b')]


def test_columns_of_any_header_reach_the_stored_table_and_stay(spark, tmp_path):
    """A new column may be named like one that cleaning works with."""
    folder, table = str(tmp_path / "sales"), str(tmp_path / "table")
    head, lines = "transaction_id,customer_id,product_id,transaction_date,quantity,amount", ["1,1,100,2024-01-09,1,3.00", "2,1,100,2024-01-09,1,4.00"]
    _write(folder, "dt=2024-01-10/a.csv", f"{head}\n{lines[0]}\n")
    _write(folder, "dt=2024-01-11/a.csv", f"reason,{head}\ngift,{lines[1]}\nlate copy,{lines[0]}\n")
    load = lambda source: {r.transaction_id: r.reason for r in load_sales_files(spark, source, table, dt.datetime(2024, 2, 1)).collect()}
    assert load(folder) == {1: None, 2: "gift"}
    _write(str(tmp_path / "next"), "a.csv", f"{head}\n{lines[1]}\n")
    assert load(str(tmp_path / "next")) == {2: None}


def test_each_record_is_parsed_once(spark):
    records = csv_extract.with_fields(spark.range(3).selectExpr("concat(id, ',b,\"c,d\"') as text"), 4)
    assert [r.fields for r in records.collect()] == [[str(i), "b", "c,d", None] for i in range(3)]
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1


def test_records_with_and_without_quotes_give_the_same_fields(spark):
    plain = ["1,a b, c ", "2,,NA", "3", "4,x,y,too many", ",\\,#"]
    quoted = [",".join(f'"{field}"' if field else field for field in text.split(",")) for text in plain]
    fields = [[r.fields for r in with_fields(spark.createDataFrame([(t,) for t in texts], "text string"), 3, ["NA"]).collect()] for texts in (plain, quoted)]
    assert fields[0] == fields[1] == [["1", "a b", " c "], ["2", None, None], ["3", None, None], ["4", "x", "y"], [None, "\\", "#"]]
