"""Ranked lexical search over a length-stratified index.

Every task indexes the documents it reads. Documents with the same length normaliser form a stratum, so that a
term's impact depends on its frequency alone there and is computed once for each. The largest impacts of a
stratum's terms bound what any of its documents can score. Strata are visited by falling bound, and one that can't
reach a query's best documents so far is passed over for that query. No document is left out unseen otherwise: the
result is that of scoring all of them.

Scores are whole numbers. A term weighs w = floor(1000 ln((2N + 2) / (2df + 1))), with N documents that have terms
and df that hold this one. A document with n of the corpus's L terms has the normaliser m = 25 + floor(75 n N / L).
Its score sums w floor(10^9 tf / (1000 tf + 8 m)) over the query's terms, repeats included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annuitas.llm.words import ALPHANUMERIC, scan, slices

#: Queries of about this many bytes are answered in one pass over the documents.
BLOCK_BYTES = 16_000_000
#: Numbers in one matrix of a task, 8 bytes each.
CELLS = 4_000_000
#: Documents that are indexed together in a task.
SEGMENT_DOCUMENTS = 4096
#: No impact is larger.
MOST_IMPACT = 1_000_000


class QueryGroup(NamedTuple):
    """Queries that are scored together."""

    items: np.ndarray    #: numbers of the queries
    terms: np.ndarray    #: numbers of their terms, ascending
    weights: np.ndarray  #: weight of each term (row) in each query (column)


class Corpus(NamedTuple):
    """Counts over all documents."""

    documents: int         #: that have a term
    words: int             #: terms, with repeats
    holders: dict[int, int]  #: per number of a query term, the documents that hold it


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per document; and for each query term in a document: the document, the term's number, its frequency."""
    found = scan(texts, ALPHANUMERIC)
    place = np.minimum(np.searchsorted(terms, found.hash), len(terms) - 1)
    known = terms[place] == found.hash
    pairs, frequency = np.unique(found.text[known] * len(terms) + place[known], return_counts=True)
    return found.counts, pairs // len(terms), pairs % len(terms), frequency


def _counter(terms: np.ndarray):
    """Counts a task's documents and words (keys -2 and -1) and the holders of each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, holders = np.zeros(2, dtype=np.int64), np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                n, _, term, _ = _postings(rows.column("text"), terms)
                totals += np.count_nonzero(n), n.sum()
                holders += np.bincount(term, minlength=len(terms))
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(([-2, -1], held))),
                                          pa.array(np.concatenate((totals, holders[held])))], names=["key", "n"])
    return count


def _count(texts: DataFrame, terms: np.ndarray) -> Corpus:
    rows = texts.mapInArrow(_counter(terms), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    counts = {row["key"]: row["n"] for row in rows}  # at most a row per term of the queries
    return Corpus(counts.pop(-2, 0), counts.pop(-1, 0), counts)


def _query_groups(item: np.ndarray, term: np.ndarray, corpus: Corpus) -> list[QueryGroup]:
    """Split queries, given as (item, term) pairs by item, so that each group's matrix of weights stays small."""
    weight = np.zeros(int(term.max()) + 1, dtype=np.int64)
    for key, holders in corpus.holders.items():
        weight[key] = math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * holders + 1)))
    starts = np.concatenate((np.flatnonzero(np.diff(item, prepend=-1)), [len(item)]))
    groups, first = [], 0
    while first < len(starts) - 1:
        cells = (starts[first + 1:] - starts[first]) * np.arange(1, len(starts) - first)
        last = first + max(1, int(np.searchsorted(cells, CELLS, side="right")))
        own = slice(starts[first], starts[last])
        items, column = np.unique(item[own], return_inverse=True)
        terms, row = np.unique(term[own], return_inverse=True)
        weights = np.zeros((len(terms), len(items)), dtype=np.int64)
        np.add.at(weights, (row, column), weight[term[own]])
        if int(weights.sum(axis=0).max()) * MOST_IMPACT < 2**53:  # sums are exact, and floats multiply much faster
            weights = weights.astype(np.float64)
        groups.append(QueryGroup(items, terms, weights))
        first = last
    return groups


class Segment:
    """An index of some documents: their postings by stratum."""

    def __init__(self, n: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, corpus: Corpus) -> None:
        normaliser, stratum_of = np.unique(25 + 75 * n * corpus.documents // max(corpus.words, 1), return_inverse=True)
        stratum, width = stratum_of[doc], int(tf.max(initial=0)) + 1
        kinds, kind = np.unique(stratum * width + tf, return_inverse=True)
        tf, m = kinds % width, normaliser[kinds // width]
        impact = (10**9 * tf // (1000 * tf + 8 * m))[kind]
        order = np.lexsort((impact, stratum))
        self.doc, self.term, self.impact, self.stratum = doc[order], term[order], impact[order], stratum[order]

    def search(self, group: QueryGroup, best: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scores (query, document, score) that may be among the best; ``best`` holds each query's highest so far."""
        place = np.minimum(np.searchsorted(group.terms, self.term), len(group.terms) - 1)
        own = group.terms[place] == self.term
        doc, term, impact = self.doc[own], place[own], self.impact[own]
        strata, stratum = np.unique(self.stratum[own], return_inverse=True)
        starts = np.searchsorted(stratum, np.arange(len(strata) + 1))
        step = max(1, CELLS // len(group.terms))
        bounds = np.empty((len(strata), len(group.items)), dtype=group.weights.dtype)
        for first in range(0, len(strata), step):
            run = slice(starts[first], starts[min(first + step, len(strata))])
            most = np.zeros((min(step, len(strata) - first), len(group.terms)), dtype=group.weights.dtype)
            most[stratum[run] - first, term[run]] = impact[run]  # impacts ascend, so the largest stays
            bounds[first:first + step] = most @ group.weights
        for s in np.argsort(-bounds.max(axis=1, initial=0)):
            asked = np.flatnonzero(bounds[s] >= np.maximum(best[group.items, 0], 1))
            if len(asked):
                run = slice(starts[s], starts[s + 1])
                docs, row = np.unique(doc[run], return_inverse=True)
                terms, column = np.unique(term[run], return_inverse=True)
                weights = group.weights[np.ix_(terms, asked)]
                order = np.argsort(row, kind="stable")
                row, column, value = row[order], column[order], impact[run][order]
                step = max(1, CELLS // max(len(terms), len(asked)))
                for first in range(0, len(docs), step):
                    part = slice(*np.searchsorted(row, (first, first + step)))
                    impacts = np.zeros((min(step, len(docs) - first), len(terms)), dtype=weights.dtype)
                    impacts[row[part] - first, column[part]] = value[part]
                    scores = (impacts @ weights).T.astype(np.int64)
                    yield from self._keep(group.items[asked], docs[first:first + step], scores, best)

    @staticmethod
    def _keep(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, best: np.ndarray):
        top = best.shape[1]
        best[items] = np.sort(np.concatenate((best[items], scores), axis=1), axis=1)[:, -top:]
        query, column = np.nonzero(scores >= np.maximum(best[items, :1], 1))
        yield items[query], docs[column], scores[query, column]


def _searcher(terms: np.ndarray, groups, corpus: Corpus, n_items: int, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((n_items, top), dtype=np.int64)
        found = None
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT_DOCUMENTS):
                docs = batch.slice(at, SEGMENT_DOCUMENTS)
                parts, row = [], 0
                for rows in slices(docs, "text"):
                    n, doc, term, tf = _postings(rows.column("text"), terms)
                    parts.append((n, doc + row, term, tf))
                    row += rows.num_rows
                segment = Segment(*map(np.concatenate, zip(*parts)), corpus)
                hits = [hit for group in groups.value for hit in segment.search(group, best)]
                if hits:
                    item, doc, score = map(np.concatenate, zip(*hits))
                    new = pa.table({"item": item, "score": score, "id": docs.column("id").take(pa.array(doc))})
                    found = _highest(new if found is None else pa.concat_tables([found, new]), top)
        if found is not None:
            yield from found.to_batches()
    return search


def _highest(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each item by score, then by id."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = found.column("item").to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top)).combine_chunks()


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` highest-scoring documents of every query: the query's id, rank (from 1), the document's id, score.

    Terms are runs of letters, digits and non-ASCII characters without A-Z case. Equal scores rank by ascending
    document id; documents that share no term with a query are not listed, so a query may have fewer rows or none.
    Null, empty and termless texts count as no document; rows without an id are left out on both sides. Query rows
    that repeat an id are one query with all their terms. Documents that repeat an id are ranked one by one. Other
    columns are not read.
    """
    spark = docs.sparkSession
    types = [docs.schema[id_column].dataType.simpleString(), queries.schema[item_column].dataType.simpleString()]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    asked = queries.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).dropna()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    ranked = spark.createDataFrame([], f"item {types[1]}, rank int, id {types[0]}, score long")
    for k in range(n_blocks):
        block = asked.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == k).toArrow()
        names = block.column("item").combine_chunks().dictionary_encode()
        words = scan(block.column("text").combine_chunks(), ALPHANUMERIC)
        if not len(words.hash):
            continue
        terms, term = np.unique(words.hash, return_inverse=True)
        item = names.indices.to_numpy().astype(np.int64)[words.text]
        order = np.argsort(item, kind="stable")
        corpus = _count(texts, terms)
        groups = spark.sparkContext.broadcast(_query_groups(item[order], term[order], corpus))
        labels = spark.createDataFrame(pa.table({"number": np.arange(len(names.dictionary)), "item": names.dictionary}))
        found = texts.mapInArrow(_searcher(terms, groups, corpus, len(names.dictionary), top),
                                 f"number long, score long, id {types[0]}")
        place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
        ranked = ranked.union(found.withColumn("rank", place).where(F.col("rank") <= top)
                              .join(F.broadcast(labels), "number").select("item", "rank", "id", "score"))
    return ranked.toDF(item_column, "rank", id_column, "score")
