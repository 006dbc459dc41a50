"""The policy book as a base table and the batches merged into it since.

A merge writes the lines of its own batch and nothing else: validated, typed, and split by whether they were
accepted. Reading the book gives every contract the latest of its accepted lines, and all other contracts their base
rows. ``fold`` writes the merged rows as a new base when reading has become dear.

A log entry names the parts that make up each version. It is written last, so readers see the book before or after a
merge, never a mix, and a merge that stops halfway leaves the book as it was. Each batch has a name. One that is merged
again takes the place of its first try, with its rejects, so a rerun changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from annuitas.functions.text import file_business_date
from annuitas.operators import validation as V
from annuitas.operators.feed import RECORD_ORDER, book_with_feed_key, upsert_batch
from annuitas.schema import FEED_META_COLUMNS, POLICY_COLUMNS, POLICY_SCHEMA, REJECT_SCHEMA
from annuitas.sources.paths import holds_files, list_files, path_exists, read_text, write_new_text


@dataclass
class Batch:
    """A merged batch: its lines, and whether the base holds them already."""

    name: str
    folder: str
    lines_read: int
    lines_accepted: int
    lines_rejected: int
    folded: bool = False


@dataclass
class Version:
    """One state of the book."""

    number: int
    made_at: str
    base: str
    batches: list[Batch] = field(default_factory=list)
    rows: int | None = None


@dataclass
class MergeReport:
    """Contracts inserted and replaced by a merge, and rows that stayed as they were."""

    inserted: int
    replaced: int
    kept: int


class PolicyBook:
    """A versioned policy book below ``location``, which every executor must reach.

    The last ``keep`` versions can be returned to. Files of dropped versions stay on disk: ``folders_in_use`` tells
    which are still needed.
    """

    def __init__(self, spark: SparkSession, location: str, keep: int = 10) -> None:
        self.spark, self.location, self.keep = spark, location.rstrip("/"), keep

    def create(self, book: DataFrame) -> None:
        """Start the book from existing policy rows, repeats included, as version 0."""
        if path_exists(self.spark, f"{self.location}/log"):
            raise ValueError(f"{self.location} already holds a policy book")
        self._commit(-1, 0, {0: Version(0, _now(), self._write_base(book_with_feed_key(book)), rows=book.count())})

    def merge(self, feed: DataFrame, name: str, count: bool = True) -> MergeReport | None:
        """Merge raw feed lines as the batch ``name``; the latest accepted line of a contract replaces its rows.

        The latest is that of the last business date, then line, whenever it arrived. With ``count`` the changes
        are counted, which reads all contract ids of the book.
        """
        entry, in_use, versions = self._log()
        now = versions[in_use]
        folder, seen = self._new_folder("batches"), Observation("lines")
        checked = V.check_lines(feed).observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(V.is_accepted()).alias("accepted"))
        checked.select(*_stored_columns()).write.partitionBy("accepted").parquet(folder)
        read, good = seen.get["read"], seen.get["accepted"]
        others = [batch for batch in now.batches if batch.name != name]
        new = Version(max(versions) + 1, _now(), now.base, [*others, Batch(name, folder, read, good, read - good)])
        report = self._count_changes(now, new.batches[-1]) if count else None
        new.rows = report and report.inserted + report.replaced + report.kept
        self._commit(entry, new.number, versions | {new.number: new})
        return report

    def merge_each(self, feed: DataFrame, name: Column) -> None:
        """Merge raw feed lines as several batches, one after another in the order of their names, in one pass.

        Every batch makes the version that merging it alone would make, with its time and row count. ``name`` gives a
        line's batch; lines without one are left out. Names must be new to the book and fit for folder names.
        """
        entry, in_use, versions = self._log()
        now, folder = versions[in_use], self._new_folder("batches")
        (V.check_lines(feed.withColumn("batch", name).where("batch IS NOT NULL")).select("batch", *_stored_columns())
         .write.partitionBy("batch", "accepted").parquet(folder))
        if not holds_files(self.spark, folder):
            return
        lines = self.spark.read.schema("policy_id string, batch string, accepted boolean").parquet(folder)
        counts = lines.groupBy("batch").agg(F.count("*").alias("read"), F.count_if("accepted").alias("good")).orderBy("batch").collect()
        again = {batch.name for batch in now.batches} & {row["batch"] for row in counts}
        if again:
            raise ValueError(f"merged already: {sorted(again)}")
        more = self._rows_added(now, lines.where("accepted").select("policy_id", "batch"))
        rows = self.spark.read.parquet(now.base).count() + more.get("", 0)
        for name, read, good in counts:  # a row per batch
            rows += more.get(name, 0)
            batch = Batch(name, f"{folder}/batch={name}", read, good, read - good)
            now = Version(max(versions) + 1, _now(), now.base, [*now.batches, batch], rows)
            versions[now.number] = now
            self._commit(entry, now.number, versions)
            entry += 1

    def fold(self) -> None:
        """Write the merged rows as a new base. The book, its version and its batches' rejects stay the same."""
        entry, in_use, versions = self._log()
        now = versions[in_use]
        folded = [Batch(**asdict(batch) | {"folded": True}) for batch in now.batches]
        new = Version(now.number, now.made_at, self._write_base(self._keyed_rows(now)), folded, now.rows)
        self._commit(entry, in_use, versions | {in_use: new})

    def restore(self, number: int | None = None) -> int:
        """Return to version ``number``, by default the one before the version in use; gives the version's number."""
        entry, in_use, versions = self._log()
        if number is None:
            number = max((n for n in versions if n < in_use), default=in_use)
        if number not in versions:
            raise ValueError(f"version {number} is not kept; kept are {sorted(versions)}")
        if number != in_use:
            self._commit(entry, number, versions)
        return number

    def rows(self, number: int | None = None) -> DataFrame:
        """The book's rows, of the version in use unless another is given."""
        return self._keyed_rows(self._version(number)).select(*POLICY_COLUMNS)

    def rejects(self) -> DataFrame:
        """Every failed field of the batches in the version in use."""
        folders = [f"{batch.folder}/accepted=false" for batch in self._version().batches if batch.lines_rejected]
        if not folders:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        lines = self.spark.read.parquet(*folders)
        return (lines.withColumn("policy_id", F.col("raw_policy_id"))
                .select("record_id", "file_name", "line_number", "policy_id", F.inline(V.FAILURES)))

    def versions(self) -> list[Version]:
        """The kept versions, oldest first."""
        return [version for _, version in sorted(self._log()[2].items())]

    def batches(self) -> list[Batch]:
        """The batches in the version in use, with their line counts."""
        return self._version().batches

    def folders_in_use(self) -> set[str]:
        """Folders that some kept version needs; others below the location can be removed."""
        return {folder for version in self.versions() for folder in (version.base, *(b.folder for b in version.batches))}

    def _version(self, number: int | None = None) -> Version:
        _, in_use, versions = self._log()
        return versions[in_use if number is None else number]

    def _records(self, batches: list[Batch]) -> DataFrame | None:
        folders = [f"{batch.folder}/accepted=true" for batch in batches if batch.lines_accepted and not batch.folded]
        return self.spark.read.parquet(*folders) if folders else None

    def _keyed_rows(self, version: Version) -> DataFrame:
        base, records = self.spark.read.parquet(version.base), self._records(version.batches)
        return base if records is None else upsert_batch(base, records)

    def _count_changes(self, before: Version, batch: Batch) -> MergeReport:
        base, earlier = self.spark.read.parquet(before.base).select("policy_id"), self._records(before.batches)
        if earlier is not None:
            earlier = earlier.select("policy_id").distinct()
            base = base.join(earlier, "policy_id", "left_anti").union(earlier)
        rows = base.select("policy_id", F.lit(1).alias("old"), F.lit(0).alias("new"))
        own = self._records([batch])
        if own is not None:
            rows = rows.union(own.select("policy_id", F.lit(0), F.lit(1)))
        contracts = rows.groupBy("policy_id").agg(F.sum("old").alias("old"), F.max("new").alias("new"))
        counts = contracts.agg(F.count_if(F.expr("new = 1 and old = 0")), F.count_if(F.expr("new = 1 and old > 0")),
                               F.coalesce(F.sum(F.when(F.col("new") == 0, F.col("old"))), F.lit(0))).first()
        return MergeReport(*counts)

    def _rows_added(self, before: Version, records: DataFrame) -> dict[str, int]:
        """By how many rows each batch of (policy_id, batch) changes the book; "" stands for the batches before them.

        A contract's rows in the base give way to one row with the first batch that holds it.
        """
        base, earlier = self.spark.read.parquet(before.base), self._records(before.batches)
        rows = records.select("policy_id", "batch", F.lit(0).alias("old")).union(base.select("policy_id", F.lit(None), F.lit(1)))
        if earlier is not None:
            rows = rows.union(earlier.select("policy_id", F.lit(""), F.lit(0)))
        contracts = rows.groupBy("policy_id").agg(F.min("batch").alias("first"), F.sum("old").alias("old"))
        added = contracts.where("first IS NOT NULL").groupBy("first").agg(F.sum(1 - F.col("old")))
        return dict(map(tuple, added.collect()))  # a row per batch

    def _new_folder(self, kind: str) -> str:
        return f"{self.location}/{kind}/{uuid.uuid4().hex}"

    def _write_base(self, rows: DataFrame) -> str:
        folder = self._new_folder("base")
        rows.write.parquet(folder)
        return folder

    def _log(self) -> tuple[int, int, dict[int, Version]]:
        """The last log entry: its number, the version in use, and the kept versions."""
        for path in sorted(list_files(self.spark, f"{self.location}/log", ".json"), reverse=True):
            try:
                said = json.loads(read_text(self.spark, path))
            except json.JSONDecodeError:  # its writer stopped, so the entry before holds
                continue
            versions = {v["number"]: Version(**v | {"batches": [Batch(**b) for b in v["batches"]]}) for v in said["versions"]}
            return int(path.rpartition("/")[2][:-5]), said["in_use"], versions
        raise ValueError(f"{self.location} holds no policy book")

    def _commit(self, last_entry: int, in_use: int, versions: dict[int, Version]) -> None:
        """Write the next log entry; fails if another writer has been faster."""
        kept = sorted(versions)[-self.keep:]
        said = {"in_use": in_use, "versions": [asdict(v) for n, v in sorted(versions.items()) if n in kept or n == in_use]}
        write_new_text(self.spark, f"{self.location}/log/{last_entry + 1:012d}.json", json.dumps(said))


def _stored_columns() -> list[Column]:
    """What a batch keeps of its checked lines."""
    accepted = V.is_accepted()
    return [*map(F.col, FEED_META_COLUMNS), F.when(~accepted, F.col("policy_id")).alias("raw_policy_id"), F.col(V.FAILURES),
            file_business_date("file_name").alias("business_date"), *V.typed_fields(), accepted.alias("accepted")]


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
