"""Near-duplicate documents by SetSketch registers over word shingles.

Each document's shingle set becomes a sketch: every register keeps the smallest of exponentially
distributed hash values, truncated to an exponential scale. Registers of two sets are equal about as
often as the sets overlap, so documents that agree on a whole band of registers become candidates.
Candidates are compared by the joint likelihood of their registers, and those that may reach the
threshold are confirmed on their full shingle sets.

Sets whose sizes alone rule out a link aren't compared.
A band shared by many documents doesn't lead to all their pairs: its members are first compared with a hub, the one that
shares bands with the most other documents. Of those that aren't linked by then, only pairs are compared that can be
similar by how both differ from the hub. So every two documents that share a band are compared, linked through others,
or known to be apart. Identical sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annuitas.llm.components import connected_components
from annuitas.llm.joins import counted_side
from annuitas.llm.pivots import pairs_apart
from annuitas.llm.words import NON_SPACE, mix, scan, slices
from annuitas.session import ensure_checkpoint_dir

#: Bands and registers in each. Sets at a similarity of 0.8 share no band once in 20 million pairs.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Base and rate of the registers' scale: steps this fine lose little, and values fit in 16 bits.
BASE, RATE = 1.001, 20.0
#: A candidate is dropped unconfirmed if its estimate is this many standard errors below the threshold.
SLACK = 4.5

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, size=REGISTERS, dtype=np.uint64) | np.uint64(1)
_MASKS = _random.integers(1, 2**63, size=REGISTERS, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted, and per text the first of its own (one entry more).

    A text with fewer words than a shingle has one shingle of all its words.
    """
    found = scan(texts, NON_SPACE)
    at, shingles = found.windows(size)
    text = found.text[at]
    counts = found.counts
    for row in np.flatnonzero((counts > 0) & (counts < size)).tolist():
        words = found.hash[found.first[row]:found.first[row + 1]]
        value = words[:1]
        for word in words[1:]:
            value = mix(value) + word
        text, shingles = np.append(text, row), np.append(shingles, mix(value + np.uint64(len(words))))
    # one key for text and shingle sorts several times faster; equal shingles of a text still end up adjacent
    order = np.argsort((text.astype(np.uint64) << np.uint64(44)) | (shingles >> np.uint64(20)))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def registers(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers, a row per text: floor(1 - log_BASE(smallest exponential / RATE))."""
    filled = np.flatnonzero(np.diff(first))
    smallest = np.empty((len(filled), REGISTERS), dtype=np.uint64)
    step = 1 << 15  # keeps the working set in the processor's cache
    starts = first[filled]
    row = 0
    while row < len(filled):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + step)))
        last = first[filled[end - 1] + 1]
        own, cuts = shingles[starts[row]:last], starts[row:end] - starts[row]
        for k in range(REGISTERS):
            smallest[row:end, k] = np.minimum.reduceat((own ^ _MASKS[k]) * _FACTORS[k], cuts)
        row = end
    exponential = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64) / RATE
    values = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)
    out = np.zeros((len(first) - 1, REGISTERS), dtype=np.uint16)
    out[filled] = values
    return out


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that makes the observed order of two sketches' registers most likely.

    With u and v the sets' shares of their joint size, one register is larger in ``a`` with probability
    p(u - v J), larger in ``b`` with p(v - u J), else equal, where p(x) = -log_b(1 - x (b - 1) / b).
    """
    share_a = size_a / (size_a + size_b)
    share_b = 1 - share_a
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - less

    def p(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    low = np.zeros(len(a))
    high = np.minimum(share_a / share_b, share_b / share_a)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = (np.maximum(p(np.maximum(x, 0)), 1e-12) for x in (share_a - share_b * j, share_b - share_a * j))
        return more * np.log(up) + less * np.log(down) + same * np.log(np.maximum(1 - up - down, 1e-12))

    ratio = (5**0.5 - 1) / 2
    for _ in range(25):  # golden-section search: the likelihood has one peak
        left, right = high - ratio * (high - low), low + ratio * (high - low)
        better = likelihood(left) > likelihood(right)
        low, high = np.where(better, low, left), np.where(better, right, high)
    return (low + high) / 2


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                shingles, first = shingle_sets(rows.column("text"), size)
                total = [np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(salt)))))
                         for salt in (0, 0x5DEECE66D)]
                sketches = registers(shingles, first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(first)),
                     *(pa.array((x[first[1:]] - x[first[:-1]]).view(np.int64)) for x in total),
                     pa.array([x.tobytes() for x in sketches], pa.binary())],
                    names=["id", "n_shingles", "set_a", "set_b", "sketch"])
    return sketch


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([np.frombuffer(x, dtype=np.uint16) for x in batch.column("sketch").to_pylist()])
        values = values.reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
        key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
        for k in range(BAND_REGISTERS):
            key = mix(key) + values[:, :, k]
        yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(np.repeat(np.arange(len(key)), BANDS))),
                                          pa.array(mix(key).ravel().view(np.int64))], names=["node", "band"])


def _shingler(size: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                shingles, first = shingle_sets(rows.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)),
                                                                   pa.array(shingles.view(np.int64)))],
                    names=["node", "shingles"])
    return shingle


def _plausible(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.stack([np.frombuffer(x, dtype=np.uint16) for x in batch.column(c).to_pylist()])
                    for c in ("sketch_a", "sketch_b"))
            estimate = estimate_similarity(a, b, *(batch.column(c).to_numpy() for c in ("size_a", "size_b")))
            least = percent / 100
            good = estimate >= least - SLACK * (least * (1 - least) / REGISTERS) ** 0.5
            yield batch.select(["a", "b"]).filter(pa.array(good))
    return keep


def _full_sets(texts: DataFrame, asked: DataFrame, size: int) -> DataFrame:
    """The shingles of the nodes asked for: node, shingles. Wordless texts have no row."""
    node_type = texts.schema["node"].dataType.simpleString()
    return (texts.join(counted_side(asked), "node", "left_semi")
            .mapInArrow(_shingler(size), f"node {node_type}, shingles array<long>").where(F.size("shingles") > 0))


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets reach the threshold."""
    node_type = nodes.schema["node"].dataType.simpleString()
    sketches = nodes.select("node", "sketch", "n_shingles")
    likely = (pairs.join(sketches.toDF("a", "sketch_a", "size_a"), "a").join(sketches.toDF("b", "sketch_b", "size_b"), "b")
              .mapInArrow(_plausible(percent), f"a {node_type}, b {node_type}").checkpoint())
    sets = _full_sets(texts, likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), size)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _shared_bands(nodes: DataFrame) -> DataFrame:
    """Members of the bands that more than one node falls in, with the node's set size and number of band mates."""
    node_type = nodes.schema["node"].dataType.simpleString()
    members = nodes.mapInArrow(_band_keys, f"node {node_type}, band long")
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(sizes, "band").checkpoint()
    ties = members.groupBy("node").agg(F.sum("size").alias("ties"))
    return members.join(ties.join(nodes.select("node", "n_shingles"), "node"), "node")


def _hubs(members: DataFrame) -> DataFrame:
    """Per band the member with the most band mates, and its set size."""
    return members.groupBy("band").agg(F.min(F.struct(-F.col("ties"), "node", "n_shingles")).alias("best")).select(
        "band", F.col("best.node").alias("hub"), F.col("best.n_shingles").alias("hub_shingles"))


def _hub_pairs(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Every hub with the members of its band whose sets are of a similar size."""
    sizes = "n_shingles", "hub_shingles"
    return (members.join(hubs, "band").where("node != hub")
            .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def _still_apart(members: DataFrame, hubs: DataFrame, found: DataFrame) -> DataFrame:
    """Members (node, component, pivot) of the bands where components still differ; the pivot is the band's hub."""
    members = (members.select("band", "node").join(found, "node", "left")
               .withColumn("component", F.coalesce("component", "node")).checkpoint())
    apart = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("band"))
    return (members.join(apart, "band").join(hubs.select("band", F.col("hub").alias("pivot")), "band")
            .select("node", "component", "pivot").distinct().checkpoint())


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: n_shingles, component_id and kept.

    Documents are linked when the Jaccard similarity of their shingle sets is ``percent`` or more.
    component_id is the smallest id reachable over links, and kept marks the document with that id. A
    shingle is a run of ``shingle_words`` words without A-Z case; a shorter text is one shingle. Null and
    wordless texts have none and are linked with nothing. Rows that repeat an id count as one document
    holding each row's text. Rows without an id are left out; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    sketches = texts.mapInArrow(_sketcher(shingle_words),
                                f"id {id_type}, n_shingles long, set_a long, set_b long, sketch binary").checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    nodes = (sketches.where("n_shingles > 0").groupBy(*same_set)
             .agg(F.min("id").alias("node"), F.first("sketch").alias("sketch")).checkpoint())
    members = _shared_bands(nodes).checkpoint()
    node_texts = texts.withColumnRenamed("id", "node")

    hubs = _hubs(members).checkpoint()
    links = _confirmed(_hub_pairs(members, hubs, percent), nodes, node_texts, shingle_words, percent).checkpoint()
    apart = _still_apart(members, hubs, connected_components(links))
    sets = _full_sets(node_texts, apart.select("node").distinct(), shingle_words).toDF("node", "elements").checkpoint()
    others = pairs_apart(apart, sets, percent)
    found = connected_components(links.union(_confirmed(others, nodes, node_texts, shingle_words, percent)))

    labelled = (sketches.join(nodes.select(*same_set, "node"), same_set, "left")
                .join(found, "node", "left")
                .select(F.col("id").alias(id_column), "n_shingles",
                        F.coalesce("component", "node", "id").alias("component_id")))
    return labelled.withColumn("kept", F.col(id_column) == F.col("component_id"))
