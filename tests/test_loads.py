import pytest

from annuitas.plans import loads as L
from tests.helpers import assert_same_rows

CASES = [
    (L.load_rejects, L.FEED_REJECTS_SQL),
    (L.load_policy_feed_full_refresh, L.LOADED_POLICIES_SQL),
    (L.copy_policy_feed_append, L.COPY_APPEND_SQL),
    (L.load_audit, L.LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_loads_match_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql, base, check_names=False)


def test_empty_feed_loads_an_empty_table_and_reports_zeros(spark, tmp_path):
    from annuitas.schema import FEED_SCHEMA
    from annuitas.sources.tables import create_database
    db = create_database(spark, str(tmp_path))
    report = L.load_full_refresh(spark, spark.createDataFrame([], FEED_SCHEMA), f"{db}.policies",
                                 f"{db}.rejects", str(tmp_path / "tables"))
    assert (report.rows_read, report.rows_accepted, report.rows_rejected, report.target_rows) == (0, 0, 0, 0)
    assert spark.table(f"{db}.policies").schema.fieldNames()[:2] == ["policy_id", "age"]


def test_full_refresh_rerun_gives_the_same_table(spark, sf001, tmp_path):
    from annuitas.sources.tables import create_database, read_table
    db = create_database(spark, str(tmp_path))
    feed = read_table(spark, sf001, "policy_feed")
    first = L.load_full_refresh(spark, feed, f"{db}.policies", f"{db}.rejects", str(tmp_path / "t"))
    rows_first = sorted(map(tuple, spark.table(f"{db}.policies").collect()), key=repr)
    second = L.load_full_refresh(spark, feed, f"{db}.policies", f"{db}.rejects", str(tmp_path / "t"))
    assert first == second
    assert sorted(map(tuple, spark.table(f"{db}.policies").collect()), key=repr) == rows_first


def test_csv_folder_loads_into_a_named_table(spark, tmp_path):
    """Made-up lines: two valid ones in two files, an empty field, a bad age, and a short and a long line."""
    from annuitas.schema import POLICY_COLUMNS
    from annuitas.sources.tables import create_database
    good = "P00001,61,F,2020-05-01,10,150000.00,GMWB,True,Return of Premium,True,0.0125,0.0015,0.0100,0.0050,0.0290,deferred"
    folder = tmp_path / "deliveries"
    folder.mkdir()
    header = ",".join(POLICY_COLUMNS)
    (folder / "a.csv").write_text("\n".join([header, good, good.replace("P00001,61,F", "P00002,61,"),
                                             good.replace("P00001,61", "P00003,old"), good + ",more", "P00005,61"]) + "\n")
    (folder / "b.csv").write_text("\n".join([header, good.replace("P00001", '"P0,6"')]) + "\n")
    db = create_database(spark, str(tmp_path))
    report = L.load_csv_folder(spark, str(folder), f"{db}.book", str(tmp_path / "tables"))
    assert (report.rows_read, report.rows_accepted, report.rows_rejected, report.target_rows) == (6, 2, 4, 2)
    assert sorted(r.policy_id for r in spark.table(f"{db}.book").collect()) == ["P0,6", "P00001"]
    rejected = spark.table(f"{db}.book_rejects").collect()
    assert sorted((r.policy_id, r.file_name, r.column_name or "", r.reason) for r in rejected) == [
        ("P00001", "a.csv", "", "field_count"), ("P00002", "a.csv", "gender", "missing_value"),
        ("P00003", "a.csv", "age", "invalid_value"), ("P00005", "a.csv", "", "field_count")]


def test_long_fees_are_rounded_once(spark):
    from annuitas.operators.validation import typed_fields
    from annuitas.schema import POLICY_COLUMNS
    fees = {"me_fees": "0.00004" + "9" * 40, "admin_fees": "0.00005", "rider_fees": "-0.00005", "total_fees": "1"}
    line = spark.createDataFrame([tuple(fees.get(c, "0") for c in POLICY_COLUMNS)], POLICY_COLUMNS)
    row = line.select(*typed_fields()).first()
    assert [str(row[c]) for c in fees] == ["0.0000", "0.0001", "-0.0001", "1.0000"]
