"""Feed jobs: current state, merge into the book, delivery monitoring, history and reconciliation."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuitas.operators import development as D
from annuitas.operators import feed as FD
from annuitas.operators import validation as V
from annuitas.plans.loads import ACCEPTED_FEED_RECORDS_SQL, FEED_REJECTS_SQL
from annuitas.schema import POLICY_COLUMNS
from annuitas.session import new_work_dir
from annuitas.sources.policy_book import PolicyBook
from annuitas.sources.tables import create_database, read_table, repoint_table, write_version


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "policy_feed")


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.accepted_records(_feed(spark, base_dir))


def start_book(spark: SparkSession, base_dir: str, job: str) -> PolicyBook:
    """A new policy book that starts from a copy of the current policy table."""
    book = PolicyBook(spark, new_work_dir(spark, job))
    book.create(read_table(spark, base_dir, "policies"))
    return book


def merge_policy_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The book after upserting the whole feed into a copy of it."""
    book = start_book(spark, base_dir, "feed-merge")
    book.merge(_feed(spark, base_dir), "policy feed", count=False)
    return book.rows()


def merge_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts inserted and replaced, and rows kept, by merging the whole feed into a copy of the book."""
    report = start_book(spark, base_dir, "feed-merge").merge(_feed(spark, base_dir), "policy feed")
    return spark.createDataFrame([asdict(report)], "inserted bigint, replaced bigint, kept bigint")


def restore_policy_table(spark: SparkSession, base_dir: str, version: int = -1) -> DataFrame:
    """Merge the feed month by month, then undo the latest load; ``version`` names another version to return to."""
    book = start_book(spark, base_dir, "restore")
    book.merge_each(_feed(spark, base_dir), F.date_format(FD.file_business_date("file_name"), "yyyy-MM"))
    book.restore(None if version < 0 else version)
    return book.rows()


def book_kpis_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the merged book at the end of each month that the feed covers."""
    return D.book_kpis_by_month(read_table(spark, base_dir, "policies"), _feed(spark, base_dir))


def feed_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contract's latest accepted feed record with its business date, file and line."""
    return FD.latest_versions(_records(spark, base_dir))


def feed_file_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files delivered more than once and whether the deliveries agree."""
    return FD.file_redeliveries(_feed(spark, base_dir))


def feed_late_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files first delivered one or more days after the morning after their business date."""
    return FD.late_files(_feed(spark, base_dir), 1)


def feed_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, deliveries, lines, accepted and rejected lines and contracts per business date."""
    return FD.daily_summary(_feed(spark, base_dir))


def policy_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of every contract, written as a table and read back."""
    location = new_work_dir(spark, "version-history")
    db = create_database(spark, location)
    history = FD.version_history(_records(spark, base_dir))
    table = f"{db}.policy_version_history"
    repoint_table(spark, table, history.schema, write_version(history, f"{location}/policy_version_history"))
    return spark.table(table)


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts that moved from deferred to payout, with the dates around the move."""
    return FD.status_transitions(_records(spark, base_dir))


def book_feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract: only in the book, only in the feed, conflicting, same or changed."""
    return FD.reconcile(read_table(spark, base_dir, "policies"), FD.latest_versions(_records(spark, base_dir)))


def new_business_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts new to the book by month of first appearance, with their premium."""
    return FD.new_business_by_month(read_table(spark, base_dir, "policies"), _records(spark, base_dir))


def feed_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absent, empty, distinct and rejected values and the longest value per raw field."""
    return FD.field_profile(_feed(spark, base_dir))


_VALUES = ", ".join(POLICY_COLUMNS[1:])
_ROW = "(" + _VALUES + ")"

FEED_LATEST_VERSIONS_SQL = f"""
SELECT {', '.join(POLICY_COLUMNS)}, business_date, file_name, line_number FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY business_date DESC, line_number DESC,
                               received_at DESC, file_name DESC, record_id DESC) AS rn
  FROM ({ACCEPTED_FEED_RECORDS_SQL})
) WHERE rn = 1
"""

MERGE_POLICY_FEED_SQL = f"""
WITH latest AS ({FEED_LATEST_VERSIONS_SQL})
SELECT * FROM policies WHERE policy_id NOT IN (SELECT policy_id FROM latest)
UNION ALL SELECT {', '.join(POLICY_COLUMNS)} FROM latest
"""

# The merge of all months but the last that has feed lines.
_EARLIER_FEED_SQL = """
SELECT * FROM policy_feed WHERE regexp_extract(file_name, '_([0-9]{6})', 1)
  < (SELECT max(regexp_extract(file_name, '_([0-9]{6})', 1)) FROM policy_feed)
"""
RESTORE_POLICY_TABLE_SQL = (f"WITH earlier_feed AS ({_EARLIER_FEED_SQL}), merged AS ("
                            + MERGE_POLICY_FEED_SQL.replace("policy_feed", "earlier_feed") + ") SELECT * FROM merged")

# The book is merged anew for every month end.
BOOK_KPIS_BY_MONTH_SQL = f"""
WITH records AS ({ACCEPTED_FEED_RECORDS_SQL}),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM (
  SELECT strptime(regexp_extract(file_name, '_([0-9]{{6}})', 1) || '01', '%Y%m%d') AS d FROM policy_feed)),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM span WHERE lo IS NOT NULL),
latest AS (
  SELECT * FROM months JOIN records ON date_trunc('month', business_date) <= m
  QUALIFY row_number() OVER (PARTITION BY m, policy_id ORDER BY business_date DESC, line_number DESC, received_at DESC,
                             file_name DESC, record_id DESC) = 1),
book AS (
  SELECT m, age, initial_value, status FROM latest
  UNION ALL SELECT m, age, initial_value, status FROM months, policies
  WHERE (m, policy_id) NOT IN (SELECT (m, policy_id) FROM latest))
SELECT last_day(m) AS month_end, count(*)::BIGINT AS policy_count, sum(initial_value)::DECIMAL(25,2) AS total_initial_value,
       sum(age)::DOUBLE / count(age) AS avg_age, sum(initial_value)::DOUBLE / count(initial_value) AS avg_initial_value,
       count_if(status = 'deferred') * 100.0::DOUBLE / count(*) AS deferred_pct
FROM book GROUP BY m
"""

FEED_FILE_REDELIVERIES_SQL = """
WITH d AS (SELECT file_name, received_at, count(*) AS lines FROM policy_feed GROUP BY 1, 2),
f AS (SELECT file_name, count(*)::BIGINT AS deliveries, min(received_at) AS first_received_at,
             max(received_at) AS last_received_at, max(lines)::BIGINT AS max_lines
      FROM d GROUP BY 1 HAVING count(*) >= 2),
c AS (SELECT file_name, received_at, line_number, policy_id, age, gender, start_date, deferral_years,
             initial_value, rider_type, has_death_benefit, death_benefit_type, has_beneficiary, me_fees,
             admin_fees, rider_fees, death_benefit_fees, total_fees, status, extra_fields, count(*) AS n
      FROM policy_feed WHERE file_name IN (SELECT file_name FROM f) GROUP BY ALL),
k AS (SELECT file_name, count(*) AS in_deliveries, min(n) AS lo, max(n) AS hi
      FROM c GROUP BY file_name, line_number, policy_id, age, gender, start_date, deferral_years,
             initial_value, rider_type, has_death_benefit, death_benefit_type, has_beneficiary, me_fees,
             admin_fees, rider_fees, death_benefit_fees, total_fees, status, extra_fields),
a AS (SELECT file_name, min(in_deliveries) AS min_in, bool_and(lo = hi) AS same_counts FROM k GROUP BY 1)
SELECT f.*, (a.min_in = f.deliveries AND a.same_counts) AS same_content
FROM f LEFT JOIN a USING (file_name)
"""

FEED_LATE_FILES_SQL = """
WITH d AS (SELECT file_name, received_at, count(*)::BIGINT AS lines FROM policy_feed GROUP BY 1, 2),
f AS (SELECT file_name, min((received_at, lines)) AS r FROM d GROUP BY 1),
x AS (SELECT file_name,
             CAST(strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS business_date,
             r[1] AS first_received_at, r[2] AS lines FROM f)
SELECT file_name, business_date, first_received_at,
       (CAST(timezone('UTC', first_received_at) AS DATE) - business_date - 1)::INTEGER AS days_late, lines
FROM x WHERE CAST(timezone('UTC', first_received_at) AS DATE) - business_date - 1 >= 1
"""

FEED_DAILY_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT record_id FROM ({FEED_REJECTS_SQL})),
x AS (SELECT f.*, r.record_id IS NULL AS ok,
             CAST(strptime(regexp_extract(file_name, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE) AS business_date
      FROM policy_feed f LEFT JOIN r USING (record_id))
SELECT business_date, count(DISTINCT file_name)::BIGINT AS files,
       count(DISTINCT (file_name, received_at))::BIGINT AS deliveries, count(*)::BIGINT AS lines,
       count_if(ok)::BIGINT AS accepted_lines, count_if(NOT ok)::BIGINT AS rejected_lines,
       count(DISTINCT CASE WHEN ok THEN policy_id END)::BIGINT AS distinct_policies
FROM x GROUP BY 1
"""

_DAILY_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id, business_date ORDER BY line_number DESC,
                               received_at DESC, file_name DESC, record_id DESC) AS rn
  FROM ({ACCEPTED_FEED_RECORDS_SQL})
) WHERE rn = 1
"""

POLICY_VERSION_HISTORY_SQL = f"""
WITH d AS ({_DAILY_SQL}),
c AS (SELECT *, lag({_ROW}) OVER (PARTITION BY policy_id ORDER BY business_date) AS prev FROM d),
v AS (SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM {_ROW})
SELECT policy_id, business_date AS valid_from,
       lead(business_date) OVER (PARTITION BY policy_id ORDER BY business_date) AS valid_to,
       (lead(business_date) OVER (PARTITION BY policy_id ORDER BY business_date)) IS NULL AS is_current,
       {_VALUES}
FROM v
"""

STATUS_TRANSITIONS_SQL = f"""
WITH d AS ({_DAILY_SQL}),
s AS (SELECT policy_id, business_date, status,
             lag(status) OVER (PARTITION BY policy_id ORDER BY business_date) AS prev_status,
             lag(business_date) OVER (PARTITION BY policy_id ORDER BY business_date) AS prev_date FROM d)
SELECT policy_id, min(prev_date ORDER BY business_date) AS deferred_until, min(business_date) AS payout_from
FROM s WHERE prev_status = 'deferred' AND status = 'payout' GROUP BY 1
"""

BOOK_FEED_RECONCILIATION_SQL = f"""
WITH b AS (SELECT policy_id, count(*) AS versions, max({_ROW}) AS row
           FROM (SELECT DISTINCT * FROM policies) GROUP BY 1),
f AS (SELECT policy_id, {_ROW} AS row FROM ({FEED_LATEST_VERSIONS_SQL})),
j AS (SELECT coalesce(b.policy_id, f.policy_id) AS policy_id, b.versions, b.row AS br, f.row AS fr
      FROM b FULL OUTER JOIN f ON b.policy_id = f.policy_id),
d AS (SELECT *, list_filter([{', '.join(
    f"CASE WHEN br[{i + 1}] IS DISTINCT FROM fr[{i + 1}] THEN '{c}' END" for i, c in enumerate(POLICY_COLUMNS[1:]))}],
    lambda x: x IS NOT NULL) AS diffs FROM j)
SELECT policy_id,
       CASE WHEN br IS NULL THEN 'feed_only' WHEN fr IS NULL THEN 'book_only'
            WHEN versions >= 2 THEN 'book_conflict' WHEN len(diffs) = 0 THEN 'same' ELSE 'changed' END
         AS category,
       CASE WHEN br IS NOT NULL AND fr IS NOT NULL AND versions = 1 THEN diffs END AS changed_columns
FROM d
"""

NEW_BUSINESS_BY_MONTH_SQL = f"""
WITH a AS ({ACCEPTED_FEED_RECORDS_SQL}),
f AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY business_date, line_number, received_at,
                                     file_name, record_id) AS rn FROM a) WHERE rn = 1)
SELECT date_trunc('month', business_date)::DATE AS month_start, count(*)::BIGINT AS new_policies,
       sum(initial_value)::DECIMAL(25,2) AS new_premium
FROM f WHERE policy_id NOT IN (SELECT policy_id FROM policies) GROUP BY 1
"""

FEED_FIELD_PROFILE_SQL = f"""
WITH r AS (SELECT column_name, count(*) AS n FROM ({FEED_REJECTS_SQL})
           WHERE reason IN ('invalid_value', 'too_long', 'missing_value') GROUP BY 1),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM policy_feed"
                          for c in POLICY_COLUMNS + ["extra_fields"])}),
p AS (SELECT column_name, count(*)::BIGINT AS lines, count_if(value IS NULL)::BIGINT AS null_count,
             count_if(value = '')::BIGINT AS empty_count, count(DISTINCT value)::BIGINT AS distinct_values,
             max(length(value))::INTEGER AS max_length FROM v GROUP BY 1)
SELECT p.*, coalesce(r.n, 0)::BIGINT AS rejected_count FROM p LEFT JOIN r USING (column_name)
"""

MERGE_REPORT_SQL = f"""
WITH latest AS ({FEED_LATEST_VERSIONS_SQL})
SELECT count(*) FILTER (WHERE policy_id NOT IN (SELECT policy_id FROM policies))::BIGINT AS inserted,
       count(*) FILTER (WHERE policy_id IN (SELECT policy_id FROM policies))::BIGINT AS replaced,
       (SELECT count(*) FROM policies WHERE policy_id NOT IN (SELECT policy_id FROM latest))::BIGINT AS kept
FROM latest
"""
