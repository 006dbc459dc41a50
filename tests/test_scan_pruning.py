"""Filters and column selection reach the Parquet scan."""

import re

from annuitas.plans import dashboard as D


def _plan(df):
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_kpis_read_only_the_columns_they_use(spark, sf001):
    schema = re.search(r"ReadSchema: struct<(.*?)>\s*$", _plan(D.portfolio_kpis(spark, sf001)), re.M).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == ["age", "initial_value", "status"]


def test_detail_filter_is_pushed_to_the_scan(spark, sf001):
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", _plan(D.policy_details(spark, sf001))).group(1)
    assert "EqualTo(status,deferred)" in pushed
    assert "In(rider_type" in pushed
    assert "GreaterThanOrEqual(age,55)" in pushed and "LessThanOrEqual(age,62)" in pushed
