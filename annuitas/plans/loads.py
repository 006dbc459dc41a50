"""Loading the delivered feed into the typed policy table.

Full refresh: validate every line, write the rejects and the accepted rows as new, complete version
folders, and only then drop and recreate both catalog tables over them. Append: validate, then add
the accepted rows to the existing table and the failures to the rejects table, as a bulk copy does.
Counts come from ``observe`` on the writes themselves, so the source is not scanned again to count it.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from annuitas.operators import validation as V
from annuitas.schema import POLICY_SCHEMA, REJECT_SCHEMA
from annuitas.session import new_work_dir
from annuitas.sources.csv_files import read_delivered_csv
from annuitas.sources.paths import holds_files
from annuitas.sources.tables import (append_to_table, create_database, read_table, recreate_table,
                                     write_version)


@dataclass
class LoadReport:
    rows_read: int
    rows_accepted: int
    rows_rejected: int
    target_rows: int


def _write_lines(spark: SparkSession, feed: DataFrame, folder: str) -> tuple[str, DataFrame, dict[str, int]]:
    """Validate and write the feed once, accepted lines apart from the others.

    Gives the folder of the accepted lines, which holds the typed policy columns, the failed fields of the others, and
    the numbers of lines read and accepted.
    """
    seen, accepted = Observation("lines"), V.is_accepted()
    details = [F.when(~accepted, F.col(c)).alias(c) for c in ("record_id", "file_name", "line_number", V.FAILURES)]
    lines = (V.check_lines(feed)
             .observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(accepted).alias("accepted"))
             .select(*V.typed_fields(), *details, accepted.alias("accepted")))
    path = write_version(lines, folder, partition_by=["accepted"])
    failures = V.rejects(spark.read.schema(lines.schema).parquet(path).where("not accepted"))
    return f"{path}/accepted=true", failures, {name: int(seen.get[name]) for name in ("read", "accepted")}


def load_full_refresh(spark: SparkSession, feed: DataFrame, table: str, rejects_table: str,
                      location: str) -> LoadReport:
    """Replace ``table`` with every accepted feed line and ``rejects_table`` with every failed field.

    The table stands on the accepted part of the written lines, and the failed fields are expanded from the other,
    small one.
    """
    target_path, failures, lines = _write_lines(spark, feed, f"{location}/{table.split('.')[-1]}")
    rejects_path = write_version(failures, f"{location}/{rejects_table.split('.')[-1]}")
    # Both outputs are complete; only now is the target replaced.
    recreate_table(spark, rejects_table, REJECT_SCHEMA, rejects_path)
    recreate_table(spark, table, POLICY_SCHEMA, target_path)
    report = LoadReport(lines["read"], lines["accepted"], lines["read"] - lines["accepted"], spark.table(table).count())
    if report.rows_accepted != report.target_rows:
        raise RuntimeError(f"load counts disagree: {report}")
    return report


def append_feed(spark: SparkSession, feed: DataFrame, table: str, rejects_table: str, location: str) -> LoadReport:
    """Append accepted feed lines to the existing ``table``; existing rows are not touched."""
    path, failures, lines = _write_lines(spark, feed, f"{location}/appended")
    if lines["accepted"]:
        append_to_table(spark.read.parquet(path).select(*POLICY_SCHEMA.fieldNames()), table)
    if spark.catalog.tableExists(rejects_table):
        append_to_table(failures, rejects_table)
    else:
        recreate_table(spark, rejects_table, REJECT_SCHEMA,
                       write_version(failures, f"{location}/{rejects_table.split('.')[-1]}"))
    return LoadReport(lines["read"], lines["accepted"], lines["read"] - lines["accepted"], spark.table(table).count())


def load_csv_folder(spark: SparkSession, path: str, table: str, location: str, mode: str = "replace") -> LoadReport:
    """Load the valid lines of the policy CSV files at ``path``, a file or a folder, into ``table``.

    ``mode`` is ``replace`` or ``append``; a table that doesn't exist is made. Failed fields go to ``<table>_rejects``.
    The data of both tables is written below ``location``. If there is no file at ``path``, that is an error, and the
    tables stay as they are.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be replace or append, not {mode!r}")
    if not holds_files(spark, path):
        raise FileNotFoundError(f"no policy files at {path}")
    load = append_feed if mode == "append" and spark.catalog.tableExists(table) else load_full_refresh
    return load(spark, read_delivered_csv(spark, path), table, f"{table}_rejects", location)


def _full_refresh_run(spark: SparkSession, base_dir: str) -> tuple[str, LoadReport]:
    location = new_work_dir(spark, "feed-load")
    db = create_database(spark, location)
    report = load_full_refresh(spark, read_table(spark, base_dir, "policy_feed"), f"{db}.policies",
                               f"{db}.policy_load_rejects", location)
    return db, report


def load_policy_feed_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the policy table with every accepted feed line; returns the table after the load."""
    db, _ = _full_refresh_run(spark, base_dir)
    return spark.table(f"{db}.policies")


def load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failed field of the feed, written as a table next to the loaded one."""
    db, _ = _full_refresh_run(spark, base_dir)
    return spark.table(f"{db}.policy_load_rejects")


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, accepted and rejected by a full refresh, and the target's rows after the write."""
    _, report = _full_refresh_run(spark, base_dir)
    return spark.createDataFrame([asdict(report)],
                                 "rows_read bigint, rows_accepted bigint, rows_rejected bigint, target_rows bigint")


def copy_policy_feed_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start from the current book as the existing table, bulk-append the accepted feed lines."""
    location = new_work_dir(spark, "feed-append")
    db = create_database(spark, location)
    table = f"{db}.policies"
    book = read_table(spark, base_dir, "policies").select(*POLICY_SCHEMA.fieldNames())
    recreate_table(spark, table, POLICY_SCHEMA, write_version(book, f"{location}/policies"))
    append_feed(spark, read_table(spark, base_dir, "policy_feed"), table, f"{db}.policy_load_rejects", location)
    return spark.table(table)


# Reference SQL: the failed fields of every feed line.
_TEXT_LIMITS = {"policy_id": 50, "gender": 1, "rider_type": 20, "death_benefit_type": 20, "status": 20}


def _reason_sql(name: str) -> str:
    checks = [f"WHEN {name} = '' THEN 'missing_value'"]
    if name in _TEXT_LIMITS:
        checks.append(f"WHEN length({name}) > {_TEXT_LIMITS[name]} THEN 'too_long'")
    if name in ("age", "deferral_years"):
        checks.append(f"WHEN NOT (regexp_full_match({name}, '-?[0-9]+') AND TRY_CAST({name} AS INTEGER) IS NOT NULL)"
                      " THEN 'invalid_value'")
    elif name == "start_date":
        checks.append("WHEN NOT coalesce(regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
                      " AND TRY_STRPTIME(start_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'invalid_value'")
    elif name == "initial_value":
        checks.append(r"WHEN NOT regexp_full_match(initial_value, '-?[0-9]{1,13}(\.[0-9]{1,2})?')"
                      " THEN 'invalid_value'")
    elif name.endswith("_fees"):
        checks.append(rf"WHEN NOT regexp_full_match({name}, '-?[0-9](\.[0-9]+)?') THEN 'invalid_value'")
    elif name.startswith("has_"):
        checks.append(f"WHEN lower({name}) NOT IN ('true', 'false') THEN 'invalid_value'")
    return "CASE " + " ".join(checks) + " END"


_FIELDS = ["policy_id", "age", "gender", "start_date", "deferral_years", "initial_value", "rider_type",
           "has_death_benefit", "death_benefit_type", "has_beneficiary", "me_fees", "admin_fees", "rider_fees",
           "death_benefit_fees", "total_fees", "status"]
_SHORT_OR_LONG = " OR ".join(f"{c} IS NULL" for c in _FIELDS) + " OR extra_fields IS NOT NULL"

FEED_REJECTS_SQL = (
    f"WITH fc AS (SELECT *, ({_SHORT_OR_LONG}) AS bad_count FROM policy_feed)\n"
    "SELECT * FROM (\n"
    "  SELECT record_id, file_name, line_number, policy_id, NULL::VARCHAR AS column_name,"
    " NULL::VARCHAR AS raw_value, 'field_count' AS reason FROM fc WHERE bad_count\n"
    + "".join(
        f"  UNION ALL SELECT record_id, file_name, line_number, policy_id, '{c}', {c}, {_reason_sql(c)}"
        f" FROM fc WHERE NOT bad_count\n" for c in _FIELDS)
    + ") WHERE reason IS NOT NULL"
)


def _typed_sql(name: str) -> str:
    if name in ("age", "deferral_years"):
        return f"CAST({name} AS INTEGER) AS {name}"
    if name == "initial_value":
        return "CAST(initial_value AS DECIMAL(15,2)) AS initial_value"
    if name.endswith("_fees"):
        return f"CAST(round(CAST({name} AS DECIMAL(38,30)), 4) AS DECIMAL(5,4)) AS {name}"
    if name.startswith("has_"):
        return f"lower({name}) = 'true' AS {name}"
    return name


# Reference SQL: accepted feed lines typed per the canonical schema, with their metadata.
ACCEPTED_FEED_RECORDS_SQL = (
    "SELECT record_id, file_name, line_number, received_at,"
    " CAST(strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS business_date, "
    + ", ".join(_typed_sql(c) for c in _FIELDS)
    + f" FROM policy_feed WHERE record_id NOT IN (SELECT record_id FROM ({FEED_REJECTS_SQL}))"
)

LOADED_POLICIES_SQL = f"SELECT {', '.join(_FIELDS)} FROM ({ACCEPTED_FEED_RECORDS_SQL})"

COPY_APPEND_SQL = f"SELECT * FROM policies UNION ALL {LOADED_POLICIES_SQL}"

LOAD_AUDIT_SQL = f"""
WITH r AS (SELECT count(DISTINCT record_id) AS n FROM ({FEED_REJECTS_SQL}))
SELECT count(*)::BIGINT AS rows_read, (count(*) - (SELECT n FROM r))::BIGINT AS rows_accepted,
       (SELECT n FROM r)::BIGINT AS rows_rejected, (count(*) - (SELECT n FROM r))::BIGINT AS target_rows
FROM policy_feed
"""
