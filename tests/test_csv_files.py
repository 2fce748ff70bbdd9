"""CSV file readers: round trip, strictness and lenient parsing. The file
contents are made up for the tests."""

from __future__ import annotations

import pytest

from churnlens.plans import jobs
from churnlens.sources import csv_files
from tests.fixtures import EDGE_CUSTOMERS, EDGE_USAGE, edge_tables


def write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_round_trip(spark, scratch):
    cr, ur = edge_tables(spark)
    cr.coalesce(1).write.option("header", True).csv(f"{scratch}/c")
    ur.coalesce(1).write.option("header", True).csv(f"{scratch}/u")
    back_c = csv_files.load_customers_csv(spark, f"{scratch}/c")
    back_u = csv_files.load_usage_csv(spark, f"{scratch}/u")
    # A blank channel is read back as NULL (CSV has no empty-versus-NULL distinction).
    want = sorted((r[0], r[1], (r[2] or "").strip() or None, r[3], r[4]) for r in EDGE_CUSTOMERS)
    got = sorted((r[0], r[1], (r[2] or "").strip() or None, r[3], r[4]) for r in back_c.collect())
    assert got == want
    assert sorted(map(tuple, back_u.collect()), key=str) == sorted(EDGE_USAGE, key=str)


def test_strict_load_fails_on_a_bad_date(spark, scratch):
    path = write(f"{scratch}/c.csv", "id,signup,channel,sub,cancel\n1,2024-01-01,PPC,,2024-02-30\n")
    df = csv_files.load_customers_csv(spark, path)
    with pytest.raises(Exception):
        csv_files.require_valid(df)


@pytest.mark.parametrize("value", ["+7", " 7", "7.0", "٧", "99999999999999999999"])
def test_an_integer_is_a_minus_sign_and_digits(spark, scratch, value):
    path = write(f"{scratch}/u.csv", f"CUSTOMERID,action_type_id,total_usage\n-5,1,2\n{value},1,2\n")
    for load in (csv_files.load_usage_csv, csv_files.load_usage_by_header):
        with pytest.raises(Exception):
            load(spark, path).collect()


def test_lenient_customers(spark, scratch):
    path = write(f"{scratch}/c.csv", "a,b,c,d,e\n1,2024-01-01,,2024-01-02,03/15/2024\n2,2024-01-03,SEO,NA,NA\n")
    rows = {r.customerid: r for r in csv_files.load_customers_lenient(spark, path).collect()}
    assert rows[1].channel == "Unknown" and rows[1].cancel_date is None
    assert rows[2].first_subscription_date is None


def test_usage_by_header_in_any_order(spark, scratch):
    path = write(f"{scratch}/u.csv", "total_usage, action_type_id ,CUSTOMERID\n5,3,10\nNA,1,11\n")
    assert sorted(map(tuple, csv_files.load_usage_by_header(spark, path).collect()), key=str) == \
        sorted([(10, 3, 5), (11, 1, None)], key=str)


def test_refresh_from_files_is_repeatable(spark, scratch):
    cr, ur = edge_tables(spark)
    cr.coalesce(1).write.option("header", True).csv(f"{scratch}/c")
    ur.coalesce(1).write.option("header", True).csv(f"{scratch}/u")
    runs = [sorted(map(tuple, jobs.refresh_from_files(spark, f"{scratch}/c", f"{scratch}/u", "files_refresh",
                                                      f"{scratch}/db").collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    assert ("row_counts", "customers_raw_rows", 9.0) in runs[0]
