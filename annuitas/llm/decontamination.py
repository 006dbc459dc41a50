"""Benchmark decontamination with suffix arrays over the training texts.

A benchmark item contaminates a text where thirteen of its consecutive words stand in it verbatim; a
shorter item must stand in it whole. Every task sorts the suffixes of its own texts (a shard) and
searches each benchmark suffix in them by bisection. Stretches of text are left out of the array only
where they can't take part in a match: a word pair that no item holds ends every match.

The benchmark is the small side. It is sent to the tasks in blocks of bounded size; with more than one
block the texts are scanned once for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annuitas.llm.joins import counted_side
from annuitas.llm.words import ALPHANUMERIC, mix, scan, slices
from annuitas.session import ensure_checkpoint_dir

WINDOW_WORDS = 13
#: A document is contaminated when at least this percentage of its words is hit.
HIT_PERCENT = 5
#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 2_000_000

_PAIR_BITS = 22
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(mix(words[:-1]) + words[1:])


@dataclass
class TestSuffixes:
    """Distinct benchmark windows, padded to thirteen words, with the items that hold each."""

    words: np.ndarray     #: one row per window, zero beyond its length
    length: np.ndarray
    items: list[list[str]]
    pairs: np.ndarray     #: sorted hashes of all word pairs inside windows
    singles: np.ndarray   #: sorted first words of the windows
    seen: np.ndarray      #: quick test for ``pairs``

    @classmethod
    def of(cls, ids: list[str], texts: pa.Array) -> TestSuffixes | None:
        """All windows of the items; None when no item has a word."""
        found = scan(texts, ALPHANUMERIC)
        holders: dict[bytes, set[str]] = {}
        pairs = []
        for item, first, last in zip(ids, found.first[:-1], found.first[1:]):
            own = found.hash[first:last]
            if not len(own):
                continue
            pairs.append(_pairs(own))
            for k in range(max(1, len(own) - WINDOW_WORDS + 1)):
                holders.setdefault(own[k:k + WINDOW_WORDS].tobytes(), set()).add(item)
        if not holders:
            return None
        length = np.array([len(k) // 8 for k in holders])
        words = np.zeros((len(holders), WINDOW_WORDS), dtype=np.uint64)
        for row, key in zip(words, holders):
            row[:len(key) // 8] = np.frombuffer(key, dtype=np.uint64)
        pairs = np.unique(np.concatenate(pairs))
        seen = np.zeros(1 << _PAIR_BITS, dtype=bool)
        seen[pairs >> np.uint64(64 - _PAIR_BITS)] = True
        return cls(words, length, [sorted(x) for x in holders.values()], pairs, np.unique(words[:, 0]), seen)


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values


def suffix_array(words: np.ndarray, text: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes (first word's position, next thirteen words) that can start a match."""
    n = len(words)
    if not n:
        return np.empty(0, dtype=np.int64), np.empty((0, WINDOW_WORDS), dtype=np.uint64)
    pairs = _pairs(words)
    goes_on = np.zeros(n, dtype=bool)
    likely = np.flatnonzero(tests.seen[pairs >> np.uint64(64 - _PAIR_BITS)] & (text[:-1] == text[1:]))
    goes_on[likely] = _member(pairs[likely], tests.pairs)
    stops = np.flatnonzero(~goes_on)
    reach = stops[np.searchsorted(stops, np.arange(n))] - np.arange(n) + 1  # words up to the next break
    at = np.flatnonzero(reach >= tests.length.min())
    at = at[_member(words[at], tests.singles)]
    depth = np.arange(WINDOW_WORDS)
    suffixes = np.where(depth < reach[at, None], words[np.minimum(at[:, None] + depth, n - 1)], np.uint64(0))
    order = np.lexsort(suffixes.T[::-1])
    return at[order], suffixes[order]


def _bisect(suffixes: np.ndarray, wanted: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
    """First suffix not below (or, with ``after``, above) each wanted window, by its own length."""
    low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(suffixes), dtype=np.int64)
    beyond = np.arange(WINDOW_WORDS) >= length[:, None]
    rows = np.arange(len(wanted))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(suffixes) - 1)
        differs = (suffixes[middle] != wanted) & ~beyond
        column = differs.argmax(axis=1)
        below = suffixes[middle, column] < wanted[rows, column]
        right = open_ & np.where(differs[rows, column], below, after)
        high = np.where(open_ & ~right, middle, high)
        low = np.where(right, middle + 1, low)
    return low


def verbatim_matches(words: np.ndarray, text: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a benchmark window stands: (word position, window), by position."""
    at, suffixes = suffix_array(words, text, tests)
    if not len(at):
        return at, at
    asked = np.flatnonzero(_member(tests.words[:, 0], np.unique(suffixes[:, 0])))
    wanted, length = tests.words[asked], tests.length[asked]
    low, high = (_bisect(suffixes, wanted, length, after) for after in (False, True))
    count = high - low
    place = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
    position, window = at[place], np.repeat(asked, count)
    order = np.argsort(position, kind="stable")
    return position[order], window[order]


def _longest_spans(position: np.ndarray, length: np.ndarray) -> list[tuple[int, int]]:
    """Join overlapping matches into maximal spans (first word, last word)."""
    spans: list[list[int]] = []
    for first, last in zip(position.tolist(), (position + length - 1).tolist()):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last)
        else:
            spans.append([first, last])
    return [(a, b) for a, b in spans]


def _searcher(block, last_block: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = TestSuffixes.of(*block.value)
        for batch in batches:
            for rows in slices(batch, "text"):
                found = scan(rows.column("text"), ALPHANUMERIC)
                spans = rows.column("spans").to_pylist()
                items = rows.column("items").to_pylist()
                position, window = (verbatim_matches(found.hash, found.text, tests) if tests
                                    else (np.empty(0, dtype=np.int64),) * 2)
                hit, first = np.unique(found.text[position], return_index=True)
                for row, a, b in zip(hit.tolist(), first, [*first[1:], len(position)]):
                    own = position[a:b] - found.first[row]
                    earlier = [(s["first"], s["last"]) for s in spans[row]]
                    new = _longest_spans(own, tests.length[window[a:b]])
                    if earlier:
                        both = np.array(sorted(earlier + new))
                        new = _longest_spans(both[:, 0], both[:, 1] - both[:, 0] + 1)
                    spans[row] = [{"first": x, "last": y} for x, y in new]
                    held = {item for k in np.unique(window[a:b]).tolist() for item in tests.items[k]}
                    items[row] = sorted(held.union(items[row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(rows), pa.string()) if last_block else rows.column("text"), rows.column("id"),
                     pa.array(found.counts), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))],
                    names=["text", "id", "n_words", "spans", "items"])
    return search


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text", hit_percent: int = HIT_PERCENT,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with the benchmark passages that stand in it verbatim.

    Columns: the id, n_words, n_hit (words inside a match), spans (first and last word of each longest
    match, counted from 0), items (ids of the benchmark items found, sorted as strings), and
    contaminated (some word is hit, and hit words make up ``hit_percent`` of all or more).

    A null or wordless text has no words and isn't contaminated; null or wordless items match nothing,
    and with an empty benchmark every document is clean. Repeated rows are judged one by one, repeated
    items count once per id. Other columns are not read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"),
                             F.col(item_text_column).alias("text")).where("text is not null and item is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    found = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for k in range(n_blocks):
        if k:
            ensure_checkpoint_dir(spark)
            found = found.checkpoint()
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).toArrow()
        block = spark.sparkContext.broadcast((own.column("item").to_pylist(), own.column("text").combine_chunks()))
        found = found.mapInArrow(_searcher(block, last_block=k == n_blocks - 1), found.schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    found = found.withColumn("n_hit", n_hit)
    return found.select(
        F.col("id").alias(id_column), "n_words", "n_hit", "spans", "items",
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= hit_percent * F.col("n_words"))).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                        **options) -> DataFrame:
    """The documents without those that are contaminated; rows without an id stay."""
    bad = find_contamination(docs, benchmark, id_column, **options).where("contaminated")
    return docs.join(counted_side(bad.select(id_column)), id_column, "left_anti").select(*docs.columns)
