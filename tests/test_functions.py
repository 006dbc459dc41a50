"""Strict parsing and rounding helpers on awkward inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from annuitas.functions import numeric as N
from annuitas.functions import text as TX


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value,expected", [
    ("2020-02-29", dt.date(2020, 2, 29)), ("2019-02-29", None), ("2020-02-30", None), ("2019-13-01", None),
    ("2020-2-01", None), ("2020/05/01", None), ("2012-6-5", None), ("", None), (" 2020-01-01", None),
    ("2020-01-01\n", None), ("２０２０-01-01", None), (None, None),
])
def test_iso_date(spark, value, expected):
    assert _one(spark, TX.iso_date, value) == expected
    assert _one(spark, TX.is_iso_date, value) is (expected is not None)


@pytest.mark.parametrize("value,expected", [
    ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648), ("-0", 0), ("007", 7),
    ("+5", None), (" 5", None), ("5 ", None), ("62.5", None), ("sixty", None), ("６２", None), ("1,000", None),
])
def test_int32_text(spark, value, expected):
    assert _one(spark, TX.int32_text, value) == expected


@pytest.mark.parametrize("value,ok", [
    ("50000", True), ("50000.5", True), ("50000.55", True), ("50000.555", False), ("-1", True),
    ("1234567890123", True), ("12345678901234", False), ("$98000", False), ("1,250,000", False),
    ("1e5", False), ("NaN", False), (".5", False), ("5.", False),
])
def test_value_notation(spark, value, ok):
    pattern = TX.decimal_text_pattern(13, 2)
    assert _one(spark, lambda c: c.rlike(pattern), value) is ok


@pytest.mark.parametrize("value,ok", [
    ("0", True), ("0.012536438327504437", True), ("1.25", True), ("12.5", False), ("-0.001", True),
    ("0,0125", False), ("n/a", False), ("", False),
])
def test_fee_notation(spark, value, ok):
    pattern = TX.decimal_text_pattern(1, None)
    assert _one(spark, lambda c: c.rlike(pattern), value) is ok


def test_policy_numbers_sort_by_value_at_any_length(spark):
    ids = ["P00000", "P7", "P010", "P100000", "P" + "9" * 44, "P1" + "0" * 44]
    keys = [_one(spark, TX.policy_number, i) for i in ids]
    assert keys == sorted(keys) and len(set(keys)) == len(ids)
    assert _one(spark, TX.policy_number, "P0007") == keys[1]


@pytest.mark.parametrize("value", ["P", "p1", "P1a", "L00000001", ""])
def test_ids_of_another_form_have_no_number(spark, value):
    assert _one(spark, TX.policy_number, value) is None


def test_business_date_from_file_name(spark):
    assert _one(spark, TX.file_business_date, "annuity_policies_20240229_0001.csv") == dt.date(2024, 2, 29)
    assert _one(spark, TX.file_business_date, "annuity_policies_20230229_0001.csv") is None
    assert _one(spark, TX.file_business_date, "notes.csv") is None


def test_flexible_dates(spark):
    assert _one(spark, TX.flexible_date, "12/31/2019") == dt.date(2019, 12, 31)
    assert _one(spark, TX.flexible_date, "20190101") == dt.date(2019, 1, 1)
    assert _one(spark, TX.flexible_date, "31/12/2019") is None
    assert _one(spark, TX.flexible_date, "2019-1-1") is None


@pytest.mark.parametrize("n,d,expected", [
    (1, 8, 0.12), (3, 8, 0.38), (5, 8, 0.62), (23, 40, 0.58), (1, 3, 0.33), (2, 3, 0.67), (0, 5, 0.0),
    (5, 5, 1.0), (1, 0, None),
])
def test_half_even_ratio_on_exact_values(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(N.half_even_ratio(F.col("n"), F.col("d")).alias("r")).first().r == expected
