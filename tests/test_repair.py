"""The repaired book on hand-made rows, and the accounting of all its rows; and clauses of loads and mappings."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from annuitas.llm import joins
from annuitas.operators import legacy, portfolio, repair
from annuitas.plans import feed as feed_jobs
from annuitas.plans import loads
from annuitas.schema import POLICY_COLUMNS, POLICY_SCHEMA
from annuitas.sources.tables import create_database, read_table
from tests.helpers import assert_same_rows

AS_OF = dt.date(2025, 1, 1)
GOOD = {"policy_id": "P00001", "age": 60, "gender": "F", "start_date": "2015-02-03", "deferral_years": 5,
        "initial_value": Decimal(100000), "rider_type": "GMWB", "has_death_benefit": True, "death_benefit_type": "AccountValue",
        "has_beneficiary": True, "me_fees": Decimal("0.0130"), "admin_fees": Decimal("0.0020"), "rider_fees": Decimal("0.0080"),
        "death_benefit_fees": Decimal("0.0000"), "total_fees": Decimal("0.0230"), "status": "payout"}


def _clean(spark, *changes):
    rows = [tuple((GOOD | change)[c] for c in POLICY_COLUMNS) for change in changes]
    clean, apart = repair.clean_and_set_apart(repair.repair_policies(spark.createDataFrame(rows, POLICY_SCHEMA), AS_OF))
    return [row.asDict() for row in clean.collect()], [row.asDict() for row in apart.collect()]


@pytest.mark.parametrize("change", [
    {"gender": " f "}, {"rider_type": "gmwb "}, {"death_benefit_type": "\taccountvalue "}, {"start_date": "2015/2/3"},
    {"start_date": " 2015-2-03"}, {"total_fees": Decimal("0.9000")}, {"status": "Deferred"}, {"status": "deferred"}, {}])
def test_rows_that_can_be_repaired(spark, change):
    assert _clean(spark, change, change, {}) == ([GOOD], [])


@pytest.mark.parametrize("change, reasons", [
    ({"start_date": "2019-02-29"}, ["start_date_invalid"]), ({"gender": "U", "age": 44}, ["gender_domain", "age_range"]),
    ({"death_benefit_type": ""}, ["benefit_type_domain"]), ({"start_date": "02/03/2015"}, ["start_date_invalid"]),
    ({"me_fees": Decimal("9.9990")}, ["total_fees_too_large"])])
def test_rows_set_apart_as_they_were(spark, change, reasons):
    assert _clean(spark, change) == ([], [GOOD | change | {"reasons": reasons}])
    assert _clean(spark, change, {})[0] == [GOOD]


def test_contracts_with_different_rows_are_set_apart(spark):
    clean, apart = _clean(spark, {}, {"age": 61, "status": "deferred"}, {"policy_id": "P2"})
    assert clean == [GOOD | {"policy_id": "P2"}]
    assert sorted((row["age"], row["status"], *row["reasons"]) for row in apart) == [
        (60, "payout", "conflicting_rows"), (61, "deferred", "conflicting_rows")]


def test_rows_without_an_id_are_one_contract(spark):
    nameless = {"policy_id": None}
    assert _clean(spark, nameless, nameless, {"age": 44}) == ([GOOD | nameless], [GOOD | {"age": 44, "reasons": ["age_range"]}])
    assert _clean(spark, nameless, nameless | {"age": 61}, {}) == ([GOOD], [])
    assert _clean(spark) == ([], [])


def test_rows_are_the_same_when_too_many_ids_repeat_to_send_them_to_every_task(spark, monkeypatch):
    changes = [{"policy_id": name, "age": 60 + n % 2 * (name == "P2")} for name in ("P1", "P2", None) for n in range(4)]
    changes += [{}, {"policy_id": "P1", "gender": "U"}]
    few = _clean(spark, *changes)
    monkeypatch.setattr(joins, "SMALL_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = _clean(spark, *changes)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [sorted(map(str, rows)) for rows in many] == [sorted(map(str, rows)) for rows in few]
    assert [len(rows) for rows in few] == [3, 5]


def test_only_rows_of_repeated_ids_are_shuffled(spark):
    rows = [tuple((GOOD | {"policy_id": name})[c] for c in POLICY_COLUMNS) for name in ("P1", "P1", "P2")]
    repaired = repair.repair_policies(spark.createDataFrame(rows, POLICY_SCHEMA), AS_OF)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plans = [part._jdf.queryExecution().executedPlan().toString() for part in repair.clean_and_set_apart(repaired)]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for plan in plans:
        below = re.findall(r"Exchange hashpartitioning.*?(ExistingRDD|LocalTableScan|FileScan.*?)\n", plan + "\n", re.DOTALL)
        assert below and all("/other-policies/" in scan for scan in below)


def test_every_row_is_kept_repeated_or_set_apart_and_cleaning_again_changes_nothing(spark, odd):
    repaired = repair.repair_policies(read_table(spark, odd, "policies"), AS_OF)
    clean, apart = repair.clean_and_set_apart(repaired)
    kept = repaired.where("size(reasons) = 0").join(clean.select("policy_id"), "policy_id", "left_semi").count()
    assert kept + apart.count() == repaired.count()
    again, rest = repair.clean_and_set_apart(repair.repair_policies(clean, AS_OF))
    assert rest.count() == 0 and sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monthly_figures_equal_those_of_merging_anew_each_month(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(feed_jobs.book_kpis_by_month(spark, base), feed_jobs.BOOK_KPIS_BY_MONTH_SQL, base)


def test_csv_folder_loads(spark, tmp_path):
    (tmp_path / "in").mkdir()
    table = f"{create_database(spark, str(tmp_path / 'db'))}.policies"
    header, line = ",".join(POLICY_COLUMNS), ",".join(str(GOOD[c]) for c in POLICY_COLUMNS)
    (tmp_path / "in" / "a.csv").write_text(f"{header}\n{line}\n{line},more\n")
    (tmp_path / "in" / "b.csv").write_text(f"{header}\n{line}\n")

    def load(folder, **options):
        return loads.load_csv_folder(spark, str(tmp_path / folder), table, str(tmp_path / "out"), **options)

    assert load("in") == load("in") == loads.LoadReport(3, 2, 1, 2)
    assert load("in", mode="append") == loads.LoadReport(3, 2, 1, 4)
    assert spark.table(f"{table}_rejects").count() == 2
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "_SUCCESS").write_text("")
    for folder in ("empty", "missing"):
        with pytest.raises(FileNotFoundError):
            load(folder)
    assert [tuple(row) for row in spark.table(table).collect()] == [tuple(GOOD[c] for c in POLICY_COLUMNS)] * 4


def test_legacy_fees_above_a_tenth_are_percents(spark):
    row = {"policy_id": "L00000001", "issue_age": 60, "issue_date": "2010-01-02", "premium": 100000, "has_gmwb": False,
           "has_gmib": False, "gmwb_rider_fee": None, "gmib_rider_fee": None, "death_benefit_type": "AV",
           "death_benefit_fee": 0.0, "me_fees": 0.5, "admin_fees": 0.2, "rider_fees": 0.0, "total_fees": 0.7,
           "has_beneficiary": True}
    types = {str: "string", int: "bigint", bool: "boolean", float: "double", type(None): "double"}
    block = spark.createDataFrame([tuple(row.values())], ", ".join(f"{k} {types[type(v)]}" for k, v in row.items()))
    (got,) = legacy.harmonize(block, spark.createDataFrame([], POLICY_SCHEMA)).collect()
    assert (got["me_fees"], got["admin_fees"], got["total_fees"]) == (Decimal("0.0050"), Decimal("0.0020"), Decimal("0.0070"))


def test_filter_options_tie_on_the_number_of_a_policy(spark):
    rows = spark.createDataFrame([("P1", "b"), ("P00001", "a"), ("x", "c")], "policy_id string, status string")
    got = portfolio.filter_options(rows, ["status"]).collect()
    assert [(row["value"], row["position"]) for row in got] == [("a", 1), ("b", 2), ("c", 3)]
