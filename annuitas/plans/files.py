"""File jobs: CSV export of the book, staging of delivered files, and the inferred-schema CSV scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annuitas.operators import inference
from annuitas.schema import POLICY_COLUMNS, POLICY_SCHEMA
from annuitas.session import new_work_dir
from annuitas.sources.csv_files import WRITE_OPTIONS, read_csv_typed, write_csv
from annuitas.sources.paths import make_dirs
from annuitas.plans.loads import LOADED_POLICIES_SQL, load_full_refresh
from annuitas.sources.staging import read_staged, read_staged_as_feed, stage_files, staged_data
from annuitas.sources.tables import create_database
from annuitas.sources.tables import read_table


def export_policies_csv(policies: DataFrame, target: str) -> None:
    """Write the policy table as a CSV folder with a header and no index column, replacing its content."""
    write_csv(policies.select(*POLICY_COLUMNS), target, mode="overwrite")


def write_policies_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the book as CSV into a new folder and read it back with the policy schema."""
    target = new_work_dir(spark, "policies-csv")
    export_policies_csv(read_table(spark, base_dir, "policies"), target)
    return read_csv_typed(spark, target, POLICY_SCHEMA)


def _staged_target(spark: SparkSession, base_dir: str) -> str:
    target = new_work_dir(spark, "staging")
    make_dirs(spark, target)
    stage_files(spark, f"{base_dir.rstrip('/')}/policy_feed.parquet", target)
    return target


def stage_policy_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every delivered file (latest delivery) as CSV text and read the staged lines back."""
    return read_staged(spark, _staged_target(spark, base_dir))


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, and give each column the narrowest type that fits nearly all its values.

    Repeated header lines are dropped. Values that don't fit are kept as text in the map ``misfits``.
    """
    text = spark.read.options(**WRITE_OPTIONS).csv(path)
    columns = [c for c, kind in text.dtypes if kind == "string" and c != "file_name"]
    lines = inference.without_header_lines(text, [c for c in columns if c != "line_number"])
    return inference.typed(lines, inference.infer_types(lines, columns))


def csv_scan_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged policy files read with a header and inferred column types."""
    return scan_csv_inferred(spark, staged_data(_staged_target(spark, base_dir)))


def load_staged_policy_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the delivered files, then load the staged CSV files into a fresh policy table.

    This is the file route of the load: CSV files in a staging location, read with an explicit
    all-text schema, validated, and loaded as a full refresh with a rejects table beside it.
    """
    target = _staged_target(spark, base_dir)
    db = create_database(spark, target)
    feed = read_staged_as_feed(spark, target)
    load_full_refresh(spark, feed, f"{db}.policies", f"{db}.policy_load_rejects", f"{target}/tables")
    return spark.table(f"{db}.policies")


WRITE_POLICIES_CSV_SQL = "SELECT * FROM policies"

STAGE_POLICY_FILES_SQL = """
WITH last AS (SELECT file_name, max(received_at) AS received_at FROM policy_feed GROUP BY 1)
SELECT file_name, line_number, policy_id, age, gender, start_date, deferral_years, initial_value, rider_type,
       has_death_benefit, death_benefit_type, has_beneficiary, me_fees, admin_fees, rider_fees,
       death_benefit_fees, total_fees, status, extra_fields
FROM policy_feed JOIN last USING (file_name, received_at)
"""

_LATEST_DELIVERIES_SQL = """
SELECT f.* FROM policy_feed f
JOIN (SELECT file_name, max(received_at) AS received_at FROM policy_feed GROUP BY 1) l USING (file_name, received_at)
"""

LOAD_STAGED_POLICY_FILES_SQL = (f"WITH staged_feed AS ({_LATEST_DELIVERIES_SQL}) "
                                + LOADED_POLICIES_SQL.replace("policy_feed", "staged_feed"))
