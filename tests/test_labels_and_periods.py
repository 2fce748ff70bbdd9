"""Label normalisation rules and the signup-period split law. The label
texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.functions.text import normalize_channel, product_key
from churnlens.operators import cleaning
from churnlens.sources import tables

CHANNEL_CASES = [(" ppc ", "Ppc"), ("SEO", "Seo"), ("paid-search", "Paid-Search"),
                 ("PARTNER_referral", "Partner_Referral"), ("\tDirect", "Direct"), (" Sales　", "Sales"),
                 ("Diréct", "Diréct"), ("a=b'c d", "A=b'c D"), ("", "Unknown"), ("   ", "Unknown"), (None, "Unknown"),
                 ("x(y)z/w", "X(Y)Z/W")]


def test_channel_labels(spark):
    df = spark.createDataFrame(CHANNEL_CASES, "raw string, want string")
    got = df.select("want", normalize_channel("raw").alias("got")).collect()
    assert [(r.want, r.got) for r in got] == [(w, w) for _, w in CHANNEL_CASES]


def test_channel_label_ignores_case_and_padding(spark):
    raw = ["paid-search", "PAID-SEARCH", " Paid-Search\t", " pAID-sEARCH "]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    assert {r[0] for r in df.select(normalize_channel("raw")).collect()} == {"Paid-Search"}


def test_product_key(spark):
    raw = ["Ledgerwick  Books", " ledgerwick books ", "LEDGERWICK BOOKS\t", None, "  "]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    assert [r[0] for r in df.select(product_key("raw")).collect()] == \
        ["ledgerwick books"] * 3 + ["unknown", "unknown"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_signup_period_split_law(spark, data_root, folder):
    dim = cleaning.dim_customers_clean(tables.customers_raw(spark, f"{data_root}/{folder}"))
    whole = cleaning.filter_signup_period(dim, "2022-01-01", "2025-01-01")
    parts = cleaning.filter_signup_period(dim, "2022-01-01", "2023-07-15").unionByName(
        cleaning.filter_signup_period(dim, "2023-07-15", "2025-01-01"))
    key = [F.col(c) for c in whole.columns]
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
    assert whole.where(F.col("signup_date").isNull()).count() == 0
    assert whole.select(*key).count() == parts.count()
