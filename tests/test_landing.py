"""CSV drops parsed from their raw lines. Every line below is made up for
the tests, including the deliberately malformed ones."""

from __future__ import annotations

import itertools

from churnlens.sources import landing

CUSTOMER_LINES = [
    "﻿Customer ID,Signup,Channel,First Sub,Cancel",
    "1,2024-01-05, ppc ,,\r",
    '2,2024-01-06,"Sales, Enterprise",2024-02-01,',
    '3,2024-01-07,"Partner ""Gold""",,',
    "",
    "4,2024-01-08,Direct,2024-01-09,NA",
]
BAD_CUSTOMER_LINES = [
    "customerid,signup_date,channel,first_subscription_date,cancel_date",
    "5,2024-02-30,SEO,,",
    "6,2024-01-01,SEO,,03/15/2024",
    " 7,2024-01-01,SEO,,",
    "8,2024-01-01,SEO",
    "9,NA,PPC,2024-01-01,",
]
USAGE_LINES = ["action_type_id,CUSTOMERID,total_usage", "3,1,49", "6,2,NA", "1,3,-4\r"]
BAD_USAGE_LINES = ["CUSTOMERID,action_type_id,total_usage", "1,2,12.0", "1,2,1e3", "C-1,2,3", "1,2,3,4",
                   "1,2,99999999999999999999"]


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return landing.checked_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))


def test_split_fields(spark):
    df = spark.createDataFrame([('a,"b,c",,"d ""e""",f ',)], "t string")
    assert df.select(landing.split_fields(df.t)).first()[0] == ["a", "b,c", None, 'd "e"', "f "]


def test_status_and_audit(spark):
    lines = lines_df(spark, {"d/customers_a.csv": CUSTOMER_LINES, "d/customers_b.csv": BAD_CUSTOMER_LINES,
                             "d/usage_a.csv": BAD_USAGE_LINES})
    status = {r.file_name: r for r in landing.file_status(lines).collect()}
    assert status["d/customers_a.csv"].status == "rejected"  # 'NA' is not a date in the strict load
    assert status["d/customers_a.csv"].first_bad_line == 6
    assert status["d/customers_a.csv"].data_lines == 4
    assert status["d/customers_b.csv"].first_bad_line == 2
    audit = {(r.file_name, r.line_no): (r.reason, r.column_name) for r in landing.line_audit(lines).collect()}
    assert audit[("d/customers_b.csv", 2)] == ("bad_date", "signup_date")
    assert audit[("d/customers_b.csv", 3)] == ("bad_date", "cancel_date")
    assert audit[("d/customers_b.csv", 4)] == ("bad_integer", "customerid")
    assert audit[("d/customers_b.csv", 5)] == ("field_count", None)
    assert audit[("d/usage_a.csv", 2)] == ("bad_integer", "total_usage")
    assert audit[("d/usage_a.csv", 4)] == ("bad_integer", "CUSTOMERID")
    assert audit[("d/usage_a.csv", 5)] == ("field_count", None)
    assert audit[("d/usage_a.csv", 6)] == ("bad_integer", "total_usage")


def test_accepted_rows_only_from_clean_files(spark):
    good = CUSTOMER_LINES[:4]
    lines = lines_df(spark, {"d/customers_a.csv": good, "d/customers_b.csv": BAD_CUSTOMER_LINES})
    rows = landing.accepted_rows(lines, "customers").collect()
    assert {r.file_name for r in rows} == {"d/customers_a.csv"}
    by_id = {r.customerid: r for r in rows}
    assert by_id[1].channel == " ppc " and by_id[2].channel == "Sales, Enterprise"
    assert by_id[3].channel == 'Partner "Gold"'


def test_lenient_customers(spark):
    lines = lines_df(spark, {"d/customers_a.csv": CUSTOMER_LINES, "d/customers_b.csv": BAD_CUSTOMER_LINES})
    rows = {r.line_no: r for r in landing.customers_lenient(lines).collect()}
    assert set(rows) == {2, 3, 4, 6}  # file b is rejected (impossible signup date)
    assert rows[6].cancel_date is None and rows[6].first_subscription_date is not None


def test_usage_by_header_ignores_column_order(spark):
    header, *data = ["CUSTOMERID,action_type_id,total_usage", "1,3,49", "2,6,NA", "3,1,-4"]
    base = {(r.customerid, r.action_type_id, r.total_usage)
            for r in landing.usage_by_header(lines_df(spark, {"d/usage_x.csv": [header] + data})).collect()}
    assert base == {(1, 3, 49), (2, 6, None), (3, 1, -4)}
    cols = [line.split(",") for line in [header] + data]
    for perm in itertools.permutations(range(3)):
        permuted = [",".join(row[i] for i in perm) for row in cols]
        got = {(r.customerid, r.action_type_id, r.total_usage)
               for r in landing.usage_by_header(lines_df(spark, {"d/usage_x.csv": permuted})).collect()}
        assert got == base


def test_usage_by_header_rejects_bad_files(spark):
    lines = lines_df(spark, {"d/usage_bad.csv": BAD_USAGE_LINES, "d/usage_ok.csv": USAGE_LINES,
                             "d/usage_noname.csv": ["a,b,c", "1,2,3"]})
    rows = landing.usage_by_header(lines).collect()
    assert {r.file_name for r in rows} == {"d/usage_ok.csv"}


def test_long_and_odd_quoted_fields(spark):
    long = "x," * 100_000
    texts = [f'a,"{long}",b', 'ab"c,d"e,f', '"' + '""' * 3_000 + '",z', "p\u0001q,r\u0002a", '"a"b",c', ","]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[1] for r in df.select("i", landing.split_fields(df.t)).orderBy("i").collect()]
    assert got == [["a", long, "b"], ['ab"c,d"e', "f"], ['"' * 3_000, "z"], ["p\u0001q", "r\u0002a"], ['"a"b",c'],
                   [None, None]]


def test_carriage_returns(spark):
    """One at the end of a line is dropped; any other belongs to its field."""
    header = "CUSTOMERID,action_type_id,total_usage"
    files = {"d/usage_one.csv": [header, "12,1,3\r"], "d/usage_inside.csv": [header, "12\r,1,3"],
             "d/usage_two.csv": [header, "12,1,3\r\r"], "d/usage_quoted.csv": [header, '"12\r",1,3'],
             "d/usage_newline.csv": [header, '"12\n",1,3'],
             "d/customers_date.csv": ["a,b,c,d,e", "1,2024-01-05\r,PPC,,"],
             "d/customers_id.csv": ["a,b,c,d,e", "1\r,2024-01-05,PPC,,"]}
    lines = lines_df(spark, files)
    assert [r.file_name for r in landing.file_status(lines).where("status = 'loaded'").collect()] == ["d/usage_one.csv"]
    assert {r.file_name for r in landing.usage_by_header(lines).collect()} == {"d/usage_one.csv"}
    assert landing.customers_lenient(lines).count() == 0
    assert landing.line_audit(lines).where("line_no = 2").count() == len(files) - 1


def test_files_without_data_lines_are_loaded(spark):
    status = landing.file_status(lines_df(spark, {"d/usage_a.csv": ["a,b,c"], "d/usage_b.csv": ["a,b,c", "", "\r"]}))
    assert sorted(map(tuple, status.collect())) == [("d/usage_a.csv", "usage", 0, "loaded", None),
                                                    ("d/usage_b.csv", "usage", 0, "loaded", None)]
