"""Rule-based quality filter: a table of thresholds compiled into one projection of built-in functions.

Each rule bounds one measure of the text: its length, or the share of symbols, stop words, repeated
lines or repeated word windows. A text is kept when every measure is within its bounds.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 3

#: Frequent function words of languages in Latin script: English, German, French, Spanish, Italian, Portuguese,
#: Dutch, Swedish, Polish, Czech, Turkish and Indonesian.
STOP_WORDS = (
    "the of and to in a is that for it as was with on are by this be at or from "
    "der die das und zu den von mit ist des im nicht ein eine auf für "
    "le la les de et un une en que qui est du dans pour au "
    "el los las y del se por con una no su al es "
    "il lo gli di che è per non sono della nel "
    "o os as e do da em um uma não com para "
    "het een van en dat niet op zijn met voor "
    "och att det som på är av för inte med "
    "w i z na się nie jest do że od "
    "a v je že se na ve pro jsou "
    "ve bir bu için ile da de çok "
    "yang dan di dari untuk dengan ini itu"
).split()
#: Words in Latin script take fewer bytes a character in UTF-8. No stop words are known for other scripts.
LATIN_BYTES = 1.5


class Rule(NamedTuple):
    """A measure must be at least ``low`` and at most ``high``; None leaves that side open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Texts outside any of these bounds are poor in every corpus.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_word_share", high=0.5))
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", high=0.3),
    Rule("stop_word_share", low=0.04),
    Rule("dup_line_share", high=0.5),
)

#: Measures as functions of the counted columns; empty texts and unknown scripts have no such shares, which fails no rule.
MEASURES: dict[str, Callable[[], Column]] = {
    "n_words": lambda: F.col("n_words"),
    "mean_word_chars": lambda: F.try_divide("word_chars", "n_words"),
    "symbol_ratio": lambda: F.try_divide("n_symbols", "n_words"),
    "stop_word_share": lambda: F.when(F.col("word_bytes") <= LATIN_BYTES * F.col("word_chars"),
                                      F.try_divide("n_stop_words", "n_words")),
    "dup_line_share": lambda: F.try_divide("n_dup_lines", "n_lines"),
    "repeat_word_share": lambda: F.try_divide("n_repeat_words", "n_words"),
}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use the result in ``body``, within a single expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def broken(rules: tuple[Rule, ...]) -> Column:
    """True when some measure is out of its bounds."""
    failed = F.lit(False)
    for rule in rules:
        measure = MEASURES[rule.measure]()
        if rule.low is not None:
            failed = failed | F.coalesce(measure < rule.low, F.lit(False))
        if rule.high is not None:
            failed = failed | F.coalesce(measure > rule.high, F.lit(False))
    return failed


def _covered(starts: Column) -> Column:
    """Words inside windows that begin at the given ascending places."""
    step = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("free")),
        lambda done, at: F.struct((done["n"] + at + WINDOW - F.greatest(done["free"], at)).alias("n"),
                                  (at + WINDOW).alias("free")))
    return step["n"]


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of three consecutive words that stand twice or more in the text."""
    def repeats(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda p: F.filter(p, lambda x, i: (
            F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(p, i - 1)["h"], F.lit(False)))))
        return _covered(F.sort_array(F.transform(twice, lambda x: x["i"])))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    counted = bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeats(w)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(counted)


def word_counts(text: Column) -> Column:
    """What the rules count in the words of a text, as a struct."""
    return bind(F.array_remove(F.split(text, SPACES), ""), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        F.octet_length(F.array_join(words, "")).alias("word_bytes"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        repeated_words(words).alias("n_repeat_words")))


def line_counts(text: Column) -> Column:
    """Lines that have a word, and how many of them equal an earlier one, as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                          (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """One row per document: its counts, base_failed (a base rule is broken) and kept (no rule is).

    Words are runs of non-space characters; a line counts if it has a word, and as a repeat if it equals
    an earlier one. A null or empty text has no words and fails for its length. Repeated rows are judged
    one by one; other columns are not read.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words", "word_bytes")
    text = F.coalesce(F.col(text_column), F.lit(""))
    n_symbols = F.size(F.split(text, r"[#*$%&|<>]")) - 1
    counted = (docs.select(F.col(id_column).alias("id"), word_counts(text).alias("of_words"),
                           line_counts(text).alias("of_lines"), n_symbols.alias("n_symbols"))
               .select(F.col("id").alias(id_column), "of_words.*", "of_lines.*", "n_symbols")
               .select(id_column, *(F.col(c).cast("long").alias(c) for c in counts)))
    failed = broken(base_rules)
    return counted.select("*", failed.alias("base_failed"), (~failed & ~broken(rules)).alias("kept"))
