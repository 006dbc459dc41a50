import duckdb
import pytest
from pyspark.sql import functions as F

from annuitas.operators import inference
from annuitas.plans import files as FL
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_policies_csv_round_trip(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(FL.write_policies_csv(spark, base), FL.WRITE_POLICIES_CSV_SQL, base)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staged_files_read_back(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(FL.stage_policy_files(spark, base), FL.STAGE_POLICY_FILES_SQL, base)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staged_files_load_like_the_feed(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(FL.load_staged_policy_files(spark, base), FL.LOAD_STAGED_POLICY_FILES_SQL, base)


def test_staging_fails_before_writing_without_target(spark, sf001, tmp_path):
    from annuitas.sources.staging import stage_files
    with pytest.raises(FileNotFoundError):
        stage_files(spark, f"{sf001}/policy_feed.parquet", str(tmp_path / "missing"))
    assert not (tmp_path / "missing").exists()


def test_staged_parts_keep_gaps_in_line_numbers_and_replace_earlier_copies(spark, sf001, tmp_path):
    from annuitas.sources.staging import read_staged, stage_files
    feed = spark.read.parquet(f"{sf001}/policy_feed.parquet").where("extra_fields is null").limit(40)
    first = feed.withColumns({"line_number": F.monotonically_increasing_id() * 3 + 2, "file_name": F.lit("a b=1.csv"),
                              "received_at": F.lit("2024-01-02").cast("timestamp")})
    second = first.where("line_number < 50")
    for name, lines in (("first", first), ("other", first.withColumn("file_name", F.lit("other.csv"))), ("second", second)):
        lines.write.parquet(str(tmp_path / name))
        (tmp_path / "to").mkdir(exist_ok=True)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or such small parts are put together
        stage_files(spark, str(tmp_path / name), str(tmp_path / "to"), part_lines=20)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        if name == "first":
            assert len(list((tmp_path / "to" / "data").glob("*/part-*.csv"))) > 2
    got = read_staged(spark, str(tmp_path / "to")).groupBy("file_name").agg(F.sort_array(F.collect_list("line_number")))
    assert dict(map(tuple, got.collect())) == {"a b=1.csv": list(range(2, 50, 3)), "other.csv": list(range(2, 121, 3))}


def test_choosing_deliveries_does_not_move_the_lines(spark, sf001):
    from annuitas.sources.staging import latest_deliveries
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the feed were large
    try:
        plan = latest_deliveries(spark.read.parquet(f"{sf001}/policy_feed.parquet"))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_inferred_types_of_staged_lines(spark, sf001):
    scanned = FL.csv_scan_inferred(spark, sf001)
    types = dict(scanned.dtypes)
    assert {c: types[c] for c in ("policy_id", "line_number", "age", "initial_value", "me_fees", "has_beneficiary", "start_date",
                                  "status")} == {
        "policy_id": "string", "line_number": "int", "age": "int", "initial_value": "int", "me_fees": "double",
        "has_beneficiary": "boolean", "start_date": "date", "status": "string"}
    _, rows = duck_rows(f"SELECT count(*) FROM ({FL.STAGE_POLICY_FILES_SQL}) WHERE policy_id <> 'policy_id'", sf001)
    assert scanned.count() == rows[0][0]


def test_types_are_the_narrowest_that_fit_nearly_all_values(spark):
    rows = [("7", "1", "x", "", None, "2020-01-02")] * 150 + [("sixty", "1.5", "1", "", None, "2020-02-30"), ("a", "b", "c", "d", "e", "f")]
    lines = inference.without_header_lines(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string"),
                                           list("abcdef"))
    types = inference.infer_types(lines, list("abcdef"))
    assert types == {"a": "int", "b": "int", "c": "string", "d": "string", "e": "string", "f": "date"}
    odd = inference.typed(lines, types).where("size(misfits) > 0").collect()
    assert [(row["a"], row["misfits"]) for row in odd] == [(None, {"a": "sixty", "b": "1.5", "f": "2020-02-30"})]
    assert inference.infer_types(lines, ["a"], misfit_share=0) == {"a": "string"}


def test_only_texts_that_no_cast_takes_are_ruled_out(spark):
    texts = ["1", "-15", "+2", " 7 ", "1.5", "+2e3", ".5", "1f", "2D", "NaN", "inf", "-Infinity", "0x1p3", "1e-5", "T", "yes", "No", "0",
             "FALSE", "None", "income", "GMWB", "2020-01-31", "12:30", "P-17", "7up", "true", "99999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for kind, pattern in inference.RULED_OUT.items():
        ruled_out = rows.where(rows["text"].rlike(pattern))
        assert ruled_out.where(rows["text"].try_cast(kind).isNotNull()).count() == 0
        assert {"GMWB", "2020-01-31", "P-17"} <= {r["text"] for r in ruled_out.collect()}
