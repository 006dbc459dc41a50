"""Secret scans: known credential patterns, and strings that a Markov model finds random.

Two character models are trained from labelled samples, one on random strings and one on ordinary
identifiers. Both give the probability of each character after the one before. A long token counts as a
secret if the random model explains it better, by a margin of log-likelihood for each character. All of it
runs on built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annuitas.llm.quality import bind


class Pattern(NamedTuple):
    """A kind of credential; the given group of a match must have at least ``least`` characters."""

    kind: str
    regex: str
    group: int
    least: int


PATTERNS = (
    Pattern("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2, 8),
    Pattern("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Pattern("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
#: Tokens that the character models judge, and the kind of those they find random.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
RANDOM = "random"
#: Least mean log-likelihood ratio for each character of a random token.
MARGIN = 0.5
#: Ordinary identifiers are learned from about this many documents, chosen by a hash of the text.
SAMPLE_DOCUMENTS = 20_000

_MARK, _OTHER = "\ue000", "\ue001"
_FAR = 2**31 - 1
_BLOCK = 128
_ASCII = 128
_ALPHABET = 66


def _running(values: Column, join: Callable[[Column, Column], Column], zero: Column) -> Column:
    """For each value, all values up to it joined, such as running sums.

    Arrays are copied when they grow, so they grow in blocks only; long ones then take no more time a value.
    """
    def within(value: Column, block: Column) -> Column:
        places = F.sequence(block * _BLOCK, F.least(F.size(value), (block + 1) * _BLOCK) - 1)
        return F.aggregate(places, F.expr("cast(array() as array<int>)"), lambda done, at: F.concat(
            done, F.array(join(F.coalesce(F.get(done, F.size(done) - 1), zero), F.get(value, at)))))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(zero).cast("array<int>"), lambda done, block: F.concat(
            done, F.array(join(F.element_at(done, -1), F.element_at(block, -1)))))
        return bind(before, lambda b: F.flatten(F.transform(blocks, lambda block, at: F.transform(
            block, lambda value: join(F.get(b, at), value)))))

    return bind(values, lambda v: F.when(F.size(v) > 0, bind(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(v) - 1) / _BLOCK).cast("int")), lambda block: within(v, block)), joined))
        .otherwise(F.expr("cast(array() as array<int>)")))


def matches(text: Column, regex: str) -> Column:
    """All leftmost matches that don't overlap: start, end (exclusive, in characters) and found."""
    def locate(parts: Column) -> Column:
        ends = _running(F.transform(parts, F.length), lambda a, b: a + b, F.lit(0))
        spans = bind(ends, lambda end: F.transform(parts, lambda part, at: F.struct(
            (F.get(end, at) - F.length(part)).alias("start"), F.get(end, at).alias("end"), part.alias("found"))))
        return F.filter(spans, lambda _, at: at % 2 == 1)  # every second part stands between two marks

    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_OTHER)), f"(?:{regex})", f"{_MARK}$0{_MARK}")
    return F.when(text.rlike(regex), bind(F.split(marked, _MARK), locate)).otherwise(
        F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)"))


def _apart(tokens: Column, spans: Column) -> Column:
    """The tokens that overlap none of the spans."""
    def place(x: Column, token: bool) -> Column:
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(token).alias("token"), x["found"].alias("found"))

    def sweep(both: Column) -> Column:
        ends = F.transform(both, lambda x: F.when(x["token"], 0).otherwise(x["end"]))
        starts = F.transform(F.reverse(both), lambda x: F.when(x["token"], _FAR).otherwise(x["start"]))
        last_end = _running(ends, F.greatest, F.lit(0))
        next_start = F.reverse(_running(starts, F.least, F.lit(_FAR)))
        return bind(F.struct(last_end.alias("last_end"), next_start.alias("next_start")), lambda known: F.filter(
            both, lambda x, at: x["token"] & (F.get(known["last_end"], at) <= x["start"])
            & (F.get(known["next_start"], at) >= x["end"])))

    both = F.sort_array(F.concat(F.transform(spans, lambda x: place(x, False)), F.transform(tokens, lambda x: place(x, True))))
    free = F.transform(bind(both, sweep), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["found"].alias("found")))
    return F.when((F.size(spans) == 0) | (F.size(tokens) == 0), tokens).otherwise(free)


def known_secrets(text: Column, pattern: Pattern) -> Column:
    """Matches of a credential pattern that are long enough."""
    return F.filter(matches(text, pattern.regex), lambda m: (
        F.length(F.regexp_extract(m["found"], pattern.regex, pattern.group)) >= pattern.least))


def _steps(value: Column) -> Column:
    """Codes of each character with the one before."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c) % _ASCII)
    return bind(codes, lambda c: F.transform(F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))),
                                             lambda x, i: F.get(c, i) * _ASCII + x))


def labelled_samples(docs: DataFrame, text_column: str = "text",
                     sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples (value, random) from a corpus: credentials that patterns find, and words of eight letters or more."""
    texts = docs.select(F.col(text_column).alias("text")).where("text is not null")
    share = min(1.0, sample_documents / max(1, texts.count()))
    # a share of the whole range of hashes, as a coarser one would be empty for very many documents
    sample = texts.where(F.xxhash64("text") <= F.lit(max(int(share * 2**64) - 1, 0) - 2**63))
    found = [sample.select(F.explode(known_secrets(F.col("text"), p)).alias("m"))
             .select(F.regexp_extract("m.found", p.regex, p.group).alias("value"), F.lit(True).alias("random"))
             for p in PATTERNS]
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z_]{8,}"), F.lit(0))).alias("value"))
    return found[0].union(found[1]).union(found[2]).union(words.withColumn("random", F.lit(False)))


def train(samples: DataFrame) -> Column:
    """Log-likelihood ratio (random to ordinary) of every step from one character to the next, as an array.

    Random strings keep an even chance for every step, as samples of one kind, such as hexadecimal keys,
    don't show all of them.
    """
    counts = (samples.select("random", F.explode(_steps(F.col("value"))).alias("step"))
              .groupBy("random", "step").count().collect())  # at most a row per pair of characters and label
    steps = {True: {}, False: {}}
    totals = {True: {}, False: {}}
    for row in counts:
        steps[row["random"]][row["step"]] = row["count"]
        before = row["step"] // _ASCII
        totals[row["random"]][before] = totals[row["random"]].get(before, 0) + row["count"]

    def ratio(step: int) -> float:
        random, ordinary = ((steps[label].get(step, 0) + 1) / (totals[label].get(step // _ASCII, 0) + _ALPHABET)
                            for label in (True, False))
        return math.log((random + 1 / _ALPHABET) / 2 / ordinary)

    return F.split(F.lit(",".join(f"{ratio(s):.4f}" for s in range(_ASCII**2))), ",").cast("array<double>")


def find_secrets(docs: DataFrame, ratios: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, and for every kind of secret an array of its spans.

    Spans have start and end (exclusive) in characters, and the text found. The kind ``random`` has tokens of
    20 characters or more that the models of ``train`` find random and that no pattern covers. Null and
    empty texts have no spans. Repeated rows are scanned one by one; other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = docs.select(F.col(id_column), *(known_secrets(text, p).alias(p.kind) for p in PATTERNS),
                        matches(text, TOKEN).alias("tokens"))

    def is_random(token: Column) -> Column:
        steps = _steps(token["found"])
        score = F.aggregate(steps, F.lit(0.0), lambda total, s: total + F.coalesce(F.get(ratios, s), F.lit(0.0)))
        return score > MARGIN * (F.length(token["found"]) - 1)

    free = _apart(F.col("tokens"), F.concat(*(p.kind for p in PATTERNS)))
    return known.select(id_column, *(p.kind for p in PATTERNS), F.filter(free, is_random).alias(RANDOM))


def span_list(*kinds: str) -> Column:
    """Spans of the given kinds as text, kind:start:end by start and then in the order of the kinds."""
    def placed(order: int, kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"),
                                                    m["end"].alias("end")))

    spans = F.concat(*(placed(order, kind) for order, kind in enumerate(kinds)))
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
