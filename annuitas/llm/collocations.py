"""Phrase collocations: words that follow each other more often than their own counts explain.

Only the longest windows are counted. Every word leads one window of three words, padded where its piece of text
ends, and Spark's ROLLUP sums the windows to counts of ever shorter phrases: the first two words, the first word,
and all words of a language. Each task counts equal windows of what it has read before any of them are shuffled.

Words travel as 64-bit hashes; those of the best phrases are looked up in the texts at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annuitas.llm.joins import counted_side
from annuitas.llm.words import scan, slices
from annuitas.session import ensure_checkpoint_dir

#: Characters that end a piece of text: punctuation and line ends.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD = ~PIECE_ENDS & ~np.isin(np.arange(256), list(b" \t"))
#: The hash that stands for no word.
PADDING = 0
#: A task counts about this many windows at a time.
WINDOWS = 3_000_000
#: Phrases of one language are ranked in this many parts first.
RANK_PARTS = 64
WORDS = ["w1", "w2", "w3"]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _lead_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text of every word, and its window of three words, padded where the piece ends."""
    found = scan(texts, WORD)
    n = len(found.hash)
    piece = np.cumsum(PIECE_ENDS[found.data], dtype=np.int64)[found.start]
    hashes = np.where(found.hash == PADDING, 1, found.hash)
    windows = np.full((3, n), PADDING, dtype=np.uint64)
    windows[0] = hashes
    inside = np.ones(n, dtype=bool)
    for k in (1, 2):
        inside = inside[:n - k] if n > k else inside[:0]
        inside = inside & (piece[k:] == piece[:n - k]) & (found.text[k:] == found.text[:n - k])
        windows[k, :len(inside)][inside] = hashes[k:][inside]
    return found.text, windows


def _count(lang: np.ndarray, windows: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """Distinct windows with their number, ordered by first word, which keeps the shuffled data small."""
    rest = (windows[1] * np.uint64(0x9E3779B97F4A7C15)) ^ (windows[2] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ lang.astype(np.uint64)
    order = np.argsort((windows[0] & np.uint64(0xFFFFFFFF00000000)) | (rest >> np.uint64(32)))
    lang, windows = lang[order], windows[:, order]
    new = np.ones(len(lang), dtype=bool)
    new[1:] = (lang[1:] != lang[:-1]) | (windows[:, 1:] != windows[:, :-1]).any(axis=0)
    at = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()).take(pa.array(lang[at])), *(pa.array(w[at].view(np.int64)) for w in windows),
         pa.array(np.diff(at, append=len(lang)))], names=["lang", *WORDS, "n"])


def _counted_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: dict[str, int] = {}
    langs, windows, held = [], [], 0
    for batch in batches:
        for rows in slices(batch, "text"):
            text, found = _lead_windows(rows.column("text"))
            own = np.array([names.setdefault(x, len(names)) for x in rows.column("lang").to_pylist()], dtype=np.int64)
            langs.append(own[text])
            windows.append(found)
            held += len(text)
            if held >= WINDOWS:
                yield _count(np.concatenate(langs), np.concatenate(windows, axis=1), list(names))
                langs, windows, held = [], [], 0
    if held:
        yield _count(np.concatenate(langs), np.concatenate(windows, axis=1), list(names))


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with their hashes."""
    for batch in batches:
        for rows in slices(batch, "text"):
            found = scan(rows.column("text"), WORD)
            hashes, at = np.unique(found.hash, return_index=True)
            start, size = found.start[at], found.end[at] - found.start[at]
            ends = np.cumsum(size)
            letters = _LOWER[found.data[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(at) else 0)]]
            words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.concatenate(([0], ends)).astype(np.int64)),
                                                     pa.py_buffer(letters.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(hashes == PADDING, 1, hashes).astype(np.uint64).view(np.int64)), words.cast(pa.string())],
                names=["hash", "word"])


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Occurrences n of phrases (lang, w1, w2, w3) of (lang, text) rows.

    There is a row per language for all its words, per word, and per pair and triple that stands ``least`` times or
    more. Words are hashes, with ``PADDING`` behind the end of a phrase.
    """
    windows = texts.mapInArrow(_counted_windows, "lang string, w1 long, w2 long, w3 long, n long")
    # the rows of a pair of words are in one partition, so that rare endings can be cut off before the sums
    counts = windows.repartition("lang", "w1", "w2").groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    counts = (counts.withColumn("pair", F.sum("n").over(Window.partitionBy("lang", "w1", "w2")))
              .withColumn("w3", F.when(F.col("n") >= least, F.col("w3")).otherwise(PADDING))
              .withColumn("w2", F.when(F.col("pair") >= least, F.col("w2")).otherwise(PADDING)))
    sums = counts.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    # the sum over a word that is only padding repeats that of the shorter phrase
    last = F.when(F.col("rolled") == 0, F.col("w3")).when(F.col("rolled") == 1, F.col("w2")).otherwise(1)
    return (sums.where((F.col("rolled") <= 7) & (last != PADDING) & ((F.col("n") >= least) | (F.col("rolled") == 7)))
            .select("lang", *(F.coalesce(w, F.lit(PADDING)).alias(w) for w in WORDS), "n"))


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases with the score, l and r of their lowest-scoring cut; of equal cuts the first counts."""
    def cut(at: int, left: list, right: list) -> Column:
        sides = dict(zip(("l1", "l2", "r1", "r2"), (*left, *right)))
        return F.struct(F.lit(at).alias("k"), *(F.lit(w).cast("long").alias(side) if w == PADDING else F.col(w).alias(side)
                                                for side, w in sides.items()))

    both = F.array(cut(1, ["w1", PADDING], ["w2", "w3"]), cut(2, ["w1", "w2"], ["w3", PADDING]))
    cuts = phrases.select("lang", *WORDS, "a", F.inline(F.when(F.col("w3") == PADDING, F.slice(both, 1, 1)).otherwise(both)))
    # products of counts pass 64 bits, decimals hold them exactly
    score = F.expr("""(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * cast(1000000 as decimal(7,0)))
                      div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))""")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (cuts.join(parts.toDF("lang", "l1", "l2", "l"), ["lang", "l1", "l2"])
            .join(parts.toDF("lang", "r1", "r2", "r"), ["lang", "r1", "r2"])
            .groupBy("lang", *WORDS, "a").agg(lowest).select("lang", *WORDS, "a", "cut.l", "cut.r", "cut.score"))


def _first(phrases: DataFrame, most: int, ranking: Column, *order) -> DataFrame:
    """Phrases of each language that rank up to ``most``; parts of a language are ranked alone before they meet."""
    for group in (["lang", F.pmod(F.xxhash64(*WORDS), F.lit(RANK_PARTS))], ["lang"]):
        rank = ranking.over(Window.partitionBy(*group).orderBy(*order)).alias("rank")
        phrases = phrases.withColumn("rank", rank).where(F.col("rank") <= most)
    return phrases


def mine_collocations(docs: DataFrame, least: int = 10, most: int = 2000, inside_percent: int = 50,
                      lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``most`` best phrases of two or three words in every language: lang, rank, phrase, a, l, r, n, score.

    A phrase stands a times, ``least`` or more, within pieces of text that punctuation or a line end closes; overlaps
    count. Cut in two, its parts stand l and r times, and the cut scores floor(1000000 a a / (l r)); the
    lowest-scoring cut counts. n is the number of words in the language. A pair of words is left out if a triple that
    holds it stands at least ``inside_percent`` percent as often. Equal scores rank by a, then by the phrase's bytes.

    Words are separated by spaces and tabs, without A-Z case. Null and empty texts have no words, texts without a
    language count as ``und``, repeated rows count each time, and other columns are not read. A language without any
    phrase has no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counts = count_phrases(texts, least).checkpoint()
    phrases = counts.where(F.col("w2") != PADDING).withColumnRenamed("n", "a")
    triples = phrases.where(F.col("w3") != PADDING)
    longer = (triples.select("lang", "a", F.inline(F.array(*(F.struct(F.col(x).alias("w1"), F.col(y).alias("w2"))
                                                             for x, y in (WORDS[:2], WORDS[1:])))))
              .groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer")).withColumn("w3", F.lit(PADDING).cast("long")))
    free = (phrases.join(longer, ["lang", *WORDS], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))).drop("longer"))
    parts = counts.where((F.col("w1") != PADDING) & (F.col("w3") == PADDING)).select("lang", "w1", "w2", "n")
    best = _first(_scored(free, parts), most, F.rank(), F.desc("score"), F.desc("a")).drop("rank").checkpoint()

    asked = counted_side(best.select(F.explode(F.array(*WORDS)).alias("hash")).distinct())
    words = counted_side(texts.mapInArrow(_spellings, "hash long, word string").join(asked, "hash")
                         .groupBy("hash").agg(F.min("word").alias("word")))
    for k, column in enumerate(WORDS):
        best = best.join(words.toDF(column, f"word{k}"), column, "left")
    best = best.withColumn("phrase", F.concat_ws(" ", "word0", "word1", "word2"))
    totals = counts.where(F.col("w1") == PADDING).select("lang", "n")
    return (_first(best, most, F.row_number(), F.desc("score"), F.desc("a"), "phrase").join(counted_side(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
