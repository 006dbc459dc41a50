"""Jaccard join of documents on word shingles, as a prefix join.

Shingles have one global order, rare ones first. Sets that are similar enough must share a shingle among the first
of each, their prefixes, must have similar sizes, and must have enough shingles left from the shared one on. Pairs
that pass are verified on their full sets, so the links found are exactly those of comparing all pairs.

Only a third of all shingles, chosen by their hash, is ever counted. These come first in the order and usually
fill the prefix. A set that has more of them to itself than a similar set may lack is similar to none and is done
with after the count; in most corpora that is nearly every document.

What is asked for is which documents are connected. So each shingle's sets are first compared with one of them, then with
a few, and after that only sets that aren't connected yet are, by how they differ from one that they share shingles
with. A large group of near copies is thus joined by about one comparison for each copy. Copies with equal sets are one
set from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annuitas.llm.components import connected_components
from annuitas.llm.joins import counted_side
from annuitas.llm.near_duplicates import shingle_sets
from annuitas.llm.pivots import pairs_apart
from annuitas.llm.words import mix, slices
from annuitas.session import ensure_checkpoint_dir

#: Shingles with hashes up to this, a third of all, are counted.
COUNTED = 2**64 // 3
#: Sets are compared with so many of each list in turn, before those that aren't connected by then are.
HUBS = (1, 16)


def _set_maker(shingle_words: int, percent: int | None = None):
    """Rows (id, set, size, shingles): the set's hash, its size, and its shingles.

    With ``percent`` only the shingles that can be in the prefix are given: those counted, and as many of the next by
    hash as a short text needs to fill its prefix.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                shingles, first = shingle_sets(rows.column("text"), shingle_words)
                total = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x2545F4914F6CDD1D)))))
                size = np.diff(first)
                of_set = mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)).view(np.int64)
                if percent is not None:
                    place = np.arange(len(shingles)) - np.repeat(first[:-1], size)
                    kept = (shingles <= np.uint64(COUNTED)) | (place < np.repeat(size + -size * percent // 100 + 1, size))
                    first = np.concatenate(([0], np.cumsum(kept)))[first]
                    shingles = shingles[kept]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(of_set), pa.array(size),
                     pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))],
                    names=["id", "set", "size", "shingles"])
    return make


def _may_lack(percent: int) -> Column:
    """How many of its shingles a set can lack in one that is similar."""
    return F.col("size") - F.ceil(F.col("size") * percent / 100)


def _alone(each: DataFrame) -> tuple[Column, DataFrame]:
    """Rows (shingle, low, high, n) of (set, shingle) rows, and whether only one set holds the shingle."""
    counts = each.groupBy("shingle").agg(F.min("set").alias("low"), F.max("set").alias("high"), F.count("*").alias("n"))
    return F.col("low") == F.col("high"), counts


def _prefixes(heads: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Sets that may be similar to another: id, set, size and prefix.

    The prefix leaves out the set's own shingles, which no other set holds: ``own`` of those counted, which come first
    in the order, and ``hidden`` of the others.
    """
    counted = F.col("shingle").between(0, COUNTED)
    alone, counts = _alone(heads.select("set", F.explode("shingles").alias("shingle")).where(counted))
    counts = (counts.groupBy(F.when(alone, F.col("low")).alias("set"), F.when(~alone, F.col("shingle")).alias("shingle"),
                             F.when(~alone, F.col("n")).alias("n")).agg(F.count("*").alias("own")).checkpoint())
    own = counts.where("shingle is null").select("set", "own")
    open_sets = counted_side(heads.where("size > 0").groupBy("set", "size").agg(F.min("id").alias("id")).join(own, "set", "left")
                             .withColumn("own", F.coalesce("own", F.lit(0))).where(F.col("own") <= _may_lack(percent)))

    full = _full_sets(texts, open_sets, shingle_words).select("set", F.explode("shingles").alias("shingle"))
    alone, others = _alone(full.where(~counted))
    hidden = others.where(alone).groupBy(F.col("low").alias("set")).agg(F.count("*").alias("hidden"))
    open_sets = counted_side(open_sets.join(hidden, "set", "left").withColumn("hidden", F.coalesce("hidden", F.lit(0)))
                             .where(F.col("own") + F.col("hidden") <= _may_lack(percent)))

    details = ["id", "set", "size", "own", "hidden"]
    left = heads.select("id", "set", "shingles").join(open_sets, ["id", "set"]).dropDuplicates(["set"])
    shared = counts.where("shingle is not null").select("shingle", "n")
    ordered = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(2**62)).alias("n"), "shingle")))
    return (left.select(*details, F.explode("shingles").alias("shingle")).join(shared, "shingle", "left")
            .where(F.col("n").isNotNull() | ~counted).groupBy(*details).agg(ordered.alias("prefix"))
            .withColumn("prefix", F.slice("prefix", 1, (_may_lack(percent) + 1 - F.col("own")).cast("int"))["shingle"]))


def _full_sets(texts: DataFrame, asked: DataFrame, shingle_words: int) -> DataFrame:
    """The sets (set, shingles) of the texts with the ids asked for."""
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.join(asked.select("id"), "id", "left_semi")
            .mapInArrow(_set_maker(shingle_words), f"id {id_type}, set long, size long, shingles array<long>")
            .select("set", "shingles"))


def _listed(groups: DataFrame) -> DataFrame:
    """The sets' or groups' places in the list of each prefix shingle; left counts what others can share from there on."""
    hidden = F.when(F.col("shingle").between(0, COUNTED), F.col("hidden")).otherwise(0)
    return (groups.select("*", F.posexplode("prefix").alias("at", "shingle"))
            .withColumn("left", F.col("size") - F.col("own") - F.col("at") - hidden).drop("prefix", "own", "hidden", "at"))


def _can_be_similar(a: str, b: str, percent: int) -> Column:
    """Length and positional filters: enough shingles are left, from the shared one on, for the joint size."""
    left = F.least(F.col(f"{a}.left"), F.col(f"{b}.left"))
    return (100 + percent) * left >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _sets_of(texts: DataFrame, asked: DataFrame, shingle_words: int) -> DataFrame:
    """The full sets (set, shingles) of the sets (id, set) asked for."""
    asked = counted_side(asked)
    return _full_sets(texts, asked, shingle_words).join(asked.select("set"), "set", "left_semi").checkpoint()


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the pairs of sets (a, b) whose full sets reach the threshold."""
    pairs = pairs.checkpoint()
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", "id"), "set")
    full = _sets_of(texts, asked, shingle_words)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
            .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b").checkpoint())


def _lists_apart(sets: DataFrame) -> DataFrame:
    """Lists with sets that aren't all connected yet; ties tells, below zero, how many others a set shares lists with."""
    lists = _listed(sets)
    apart = (lists.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("shingle", "n"))
    lists = lists.join(apart, "shingle").checkpoint()
    return lists.join(lists.groupBy("set").agg((-F.sum("n")).alias("ties")), "set").checkpoint()


def _chosen(lists: DataFrame, hubs: int) -> DataFrame:
    """Up to ``hubs`` sets of each list, those that share lists with the most others, as a text amid its copies does."""
    return (lists.groupBy("shingle", F.pmod("set", F.lit(hubs)))
            .agg(F.min(F.struct("ties", "set", "component", "size", "left")).alias("hub")).select("shingle", "hub.*"))


def _hub_pairs(sets: DataFrame, hubs: int, percent: int) -> DataFrame:
    """Every set with up to ``hubs`` of each list it is in, if they aren't connected yet."""
    lists = _lists_apart(sets)
    return (lists.alias("x").join(_chosen(lists, hubs).alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                  & (F.col("x.component") != F.col("y.component")) & _can_be_similar("x", "y", percent))
            .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct())


def _other_pairs(sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs of sets in different components, among them all that are similar.

    A list's pivot is the set with the most shingles that others hold, which leaves the fewest outside it.
    """
    lists = _lists_apart(sets)
    common = sets.select("set", (F.col("size") - F.col("own") - F.col("hidden")).alias("common"))
    pivots = lists.join(common, "set").groupBy("shingle").agg(F.max(F.struct("common", "set"))["set"].alias("pivot"))
    full = _sets_of(texts, lists.select("id", "set").distinct(), shingle_words)
    members = lists.join(pivots, "shingle")
    return pairs_apart(members.withColumnRenamed("set", "node"), full.toDF("node", "elements"), percent)


def join_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                 percent: int = 80) -> DataFrame:
    """One row per document: the id, n_shingles, and component_id, the smallest id reachable over links.

    Documents are linked when the Jaccard similarity of their sets of shingles is ``percent`` or more. A shingle is a
    run of ``shingle_words`` words without A-Z case; white space separates words. A shorter text is one shingle of all
    its words. Null and wordless texts have none, and are linked with nothing. Rows that repeat an id are compared one
    by one, and each has its own row. Rows without an id are left out; other columns are not read.

    Shingles and sets are told apart by 64-bit hashes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    id_type = docs.schema[id_column].dataType.simpleString()
    heads = texts.mapInArrow(_set_maker(shingle_words, percent),
                             f"id {id_type}, set long, size long, shingles array<long>").checkpoint()
    sets = _prefixes(heads, texts, shingle_words, percent).checkpoint()
    links, apart = None, sets.withColumn("component", F.col("set"))
    for pairs in (*(partial(_hub_pairs, hubs=n) for n in HUBS), partial(_other_pairs, texts=texts, shingle_words=shingle_words)):
        more = _verified(pairs(apart, percent=percent), sets, texts, shingle_words, percent)
        links = more if links is None else links.union(more)
        found = connected_components(links).withColumnRenamed("node", "set")
        apart = sets.join(found, "set", "left").withColumn("component", F.coalesce("component", "set")).checkpoint()

    labelled = (heads.select("id", "set", "size").join(found, "set", "left")
                .withColumn("component", F.when(F.col("size") > 0, F.coalesce("component", "set"))).checkpoint())
    smallest = labelled.groupBy("component").agg(F.min("id").alias("first"))
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("first", "id").alias("component_id"))
