"""URL filter by rules, looked up in cascades of Bloom filters.

A cascade answers membership exactly for every key that the corpus can ask for. Its first filter holds the
listed keys. The second holds those other keys of the corpus that the first one lets through, the third
those listed keys that the second lets through, and so on until nothing is let through wrongly. A key is
listed if the first filter that rejects it is an even one. So the URLs are never joined with the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annuitas.llm.words import mix
from annuitas.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY, HASHES = 10, 5
#: Largest filter that is sent to every task.
MAX_FILTER_BYTES = 256_000_000


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and all paths that start with the given one."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def _positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    """Bits of every key (a row per key) in a filter of ``n_words`` 64-bit words."""
    salts = np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(level * HASHES)
    return mix(keys[:, None] ^ mix(salts)) % np.uint64(n_words * 64)


def _passes(keys: np.ndarray, level: int, words: np.ndarray) -> np.ndarray:
    bits = _positions(keys, level, len(words))
    return ((words[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1)).all(axis=1)


class Cascade:
    """Filters of alternating meaning, from the listed keys on."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys (64-bit hashes) are listed."""
        listed = np.full(len(keys), len(self.levels) % 2 == 1)
        open_ = np.arange(len(keys))
        for level, words in enumerate(self.levels):
            passed = _passes(keys[open_], level, words)
            listed[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        return listed


def _filter_of(keys: DataFrame, level: int) -> np.ndarray:
    """A Bloom filter of the keys, put together from the tasks' parts."""
    n_words = max(1, -(-keys.count() * BITS_PER_KEY // 64))
    if n_words * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {n_words * 8} bytes is too large to be sent to every task")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(_positions(batch.column(0).to_numpy().view(np.uint64), level, n_words))
            if len(bits):
                place, first = np.unique(bits >> np.uint64(6), return_index=True)
                words = np.bitwise_or.reduceat(np.uint64(1) << (bits & np.uint64(63)), first)
                yield pa.RecordBatch.from_arrays([pa.array(place.view(np.int64)), pa.array(words.view(np.int64))],
                                                 names=["place", "bits"])

    parts = keys.mapInArrow(fill, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_words, dtype=np.uint64)
    words[parts.column("place").to_numpy()] = parts.column("bits").to_numpy().view(np.uint64)
    return words


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for all keys of ``universe``; both have one column of 64-bit hashes."""
    ensure_checkpoint_dir(listed.sparkSession)
    listed, universe = listed.toDF("key").distinct(), universe.toDF("key").distinct()
    held, others = listed, universe.join(listed, "key", "left_anti")
    levels: list[np.ndarray] = []
    while not held.isEmpty():
        words = _filter_of(held, len(levels))

        def let_through(batches: Iterator[pa.RecordBatch], words=words, level=len(levels)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(_passes(batch.column(0).to_numpy().view(np.uint64), level, words)))

        levels.append(words)
        held, others = others.mapInArrow(let_through, "key long").checkpoint(), held
    return Cascade(levels)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit a URL, as text, longest first: host and its parents, with starts of the path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path)),
                         lambda n: F.substr(path, F.lit(1), n))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    by_length = F.transform(keys, lambda k: F.struct((-F.length(k)).alias("order"), k.alias("key")))
    return F.when(host == "", F.expr("cast(array() as array<string>)")).otherwise(
        F.transform(F.sort_array(by_length), lambda x: x["key"]))


def _hash_list(spark: SparkSession, keys: list[str]) -> DataFrame:
    return spark.createDataFrame([(k,) for k in keys], "text string").select(F.xxhash64("text").alias("key"))


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: tuple[Rule, ...] = RULES, default: str = "allow") -> DataFrame:
    """One row per page: the id, host, path, the longest rule that fits (null if none does) and the verdict.

    A rule fits its host and all subdomains if the path starts with the rule's. Where no rule fits, as for a
    null URL or one without ``://``, the verdict is ``default``. Repeated rows are judged one by one; other
    columns are not read.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_column))
    lengths = sorted({len(r.path) for r in rules})
    split = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    keyed = split.withColumn("keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode("keys").alias("text")).select(F.xxhash64("text").alias("key"))
    verdicts = sorted({r.verdict for r in rules})
    cascades = [build_cascade(_hash_list(spark, [r.host + r.path for r in rules if r.verdict == v]), universe)
                for v in verdicts]
    shared = spark.sparkContext.broadcast(cascades)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            first = hashes.offsets.to_numpy().astype(np.int64)
            keys = hashes.values.to_numpy(zero_copy_only=False).view(np.uint64)[first[0]:first[-1]]
            verdict = np.full(len(keys), -1)
            for k, cascade in enumerate(shared.value):
                verdict[cascade.holds(keys)] = k
            found = np.flatnonzero(verdict >= 0)
            first -= first[0]
            next_found = np.append(found, len(keys))[np.searchsorted(found, first[:-1])]
            fits = next_found < first[1:]
            place = np.where(fits, next_found - first[:-1], -1)
            code = np.where(fits, np.append(verdict, -1)[np.minimum(next_found, len(keys))], -1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != "hashes"),
                                              pa.array(place.astype(np.int32)), pa.array(code.astype(np.int32))],
                                             names=[*(c for c in batch.schema.names if c != "hashes"), "at", "code"])

    hashed = keyed.withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k)))
    schema = keyed.withColumn("at", F.lit(0)).withColumn("code", F.lit(0)).schema
    names = F.array(*map(F.lit, verdicts))
    return hashed.mapInArrow(look_up, schema).select(
        id_column, "host", "path", F.when(F.col("at") >= 0, F.get("keys", F.col("at"))).alias("rule"),
        F.when(F.col("code") >= 0, F.get(names, F.col("code"))).otherwise(default).alias("verdict"))
