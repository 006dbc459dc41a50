"""Language identification as inference of each document's mixture of languages.

A model holds, for every language, the probability of byte trigrams inside words, learned from labelled
documents. A word's likelihood under a language is the product of its trigrams' probabilities.
Expectation-maximisation over the words of a document finds the languages' shares in it. The set of
languages grows from the most likely one, largest share first, as long as the likelihood gains more than
the penalty for one more language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annuitas.llm.words import ALPHANUMERIC, Words, scan, slices

#: Trigrams are hashed to this many cells, which bounds the model's size for each language.
_CELL_BITS = 14
CELLS = 1 << _CELL_BITS
#: Added to every count, so that unseen trigrams keep a small probability.
SMOOTHING = 0.5
#: Penalty for a further language: this much log-likelihood for each doubling of the words.
PENALTY = 3.0
STEPS = 8
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_TRIGRAM_CODES = np.where(ALPHANUMERIC, np.arange(256), 32).astype(np.uint32)
_TRIGRAM_CODES[ord("A"):ord("Z") + 1] += 32
_TRIGRAM_CODES[ord("0"):ord("9") + 1] = ord("0")
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[ord("A"):ord("Z") + 1] = _ASCII_LETTER[ord("a"):ord("z") + 1] = True


def trigram_cells(found: Words) -> np.ndarray:
    """Cell of the trigram around each byte of the texts, in the order of the bytes.

    Bytes outside words and beyond the text's ends count as one blank, all digits as one, and ASCII letters as lower case.
    """
    middle = _TRIGRAM_CODES[found.data]
    left, right = np.empty_like(middle), np.empty_like(middle)
    left[1:], right[:-1] = middle[:-1], middle[1:]
    filled = np.flatnonzero(np.diff(found.offsets))
    left[found.offsets[filled]] = right[found.offsets[filled + 1] - 1] = _TRIGRAM_CODES[32]
    cells = left * np.uint32(0x9E3779B1) + middle * np.uint32(0x85EBCA77) + right * np.uint32(0xC2B2AE3D)
    return ((cells ^ (cells >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - _CELL_BITS)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn a model from all rows with a language; counts are summed before they reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in slices(batch, "text"):
                languages, code = np.unique(np.array(rows.column("lang").to_pylist(), dtype=str), return_inverse=True)
                found = scan(rows.column("text"), ALPHANUMERIC)
                place = np.repeat(code.astype(np.uint32) * np.uint32(CELLS), np.diff(found.offsets))
                inside = ALPHANUMERIC[found.data]
                counts = np.bincount((place + trigram_cells(found))[inside], minlength=len(languages) * CELLS)
                for language, own in zip(languages.tolist(), counts.reshape(-1, CELLS)):
                    totals[language] = totals.get(language, 0) + own
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used),
                                              pa.array(counts[used])], names=["lang", "cell", "n"])

    rows = (labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
            .where("text is not null and lang is not null")
            .mapInArrow(count, "lang string, cell long, n long")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow())
    languages, place = np.unique(np.array(rows.column("lang").to_pylist(), dtype=str), return_inverse=True)
    counts = np.full((len(languages), CELLS), SMOOTHING)
    counts[place, rows.column("cell").to_numpy()] += rows.column("n").to_numpy()
    return LanguageModel(languages.tolist(), np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


class LanguageModel:
    """Log-probabilities of trigram cells for each language; languages are in alphabetical order."""

    def __init__(self, languages: list[str], log_probability: np.ndarray) -> None:
        self.languages, self.log_probability = languages, log_probability

    def word_likelihoods(self, found: Words) -> np.ndarray:
        """Log-likelihood of every word (columns) under every language (rows)."""
        cells = trigram_cells(found)
        out = np.empty((len(self.languages), len(found.start)), dtype=np.float32)
        total = np.zeros(len(cells) + 1)
        for k, table in enumerate(self.log_probability):
            np.cumsum(table[cells], out=total[1:])
            out[k] = total[found.end] - total[found.start]
        return out

    def shares(self, found: Words) -> np.ndarray:
        """Every text's shares of languages (a row per text); zero where it has no words."""
        shares = np.zeros((len(found.counts), len(self.languages)))
        open_ = np.flatnonzero(found.counts)
        if not len(open_) or not self.languages:
            return shares
        likelihood = self.word_likelihoods(found)
        top = likelihood.max(axis=0)
        relative = np.exp(likelihood - top)
        counts = found.counts[open_]
        score = np.add.reduceat(likelihood, found.first[open_], axis=1, dtype=np.float64)
        single = score.argmax(axis=0)
        shares[open_, single] = 1
        score = score.max(axis=0) - np.add.reduceat(top, found.first[open_], dtype=np.float64)
        # further languages in the order of their shares after one step; the single best one comes first
        order, _ = _fit(relative, counts, steps=1)
        order[single, np.arange(len(open_))] = 2
        order = np.argsort(-order, axis=0, kind="stable")
        for size in range(2, len(self.languages) + 1):
            chosen = np.repeat(order[:size], counts, axis=1)
            fitted, gained = _fit(np.take_along_axis(relative, chosen, axis=0), counts, STEPS)
            gained -= PENALTY * (size - 1) * np.log2(counts + 1)
            better = gained > score
            if not better.any():
                break
            relative = relative[:, np.repeat(better, counts)]
            open_, counts, score, order = open_[better], counts[better], gained[better], order[:, better]
            shares[open_] = 0
            shares[open_, order[:size]] = fitted[:, better]
        return shares


def _fit(relative: np.ndarray, counts: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages (rows) in each text by expectation-maximisation, and their log-likelihood.

    ``relative`` holds the words' likelihoods and ``counts`` the words of each text.
    """
    cuts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    share = np.full((len(relative), len(counts)), 1 / len(relative), dtype=np.float32)
    for _ in range(steps):
        weight = relative * np.repeat(share, counts, axis=1)
        weight /= np.maximum(weight.sum(axis=0), 1e-30)
        share = np.add.reduceat(weight, cuts, axis=1) / counts.astype(np.float32)
    mixed = np.maximum((relative * np.repeat(share, counts, axis=1)).sum(axis=0), 1e-30)
    return share, np.add.reduceat(np.log(mixed), cuts, dtype=np.float64)


def _has_letter(found: Words, texts: pa.Array) -> np.ndarray:
    ascii_letters = np.concatenate(([0], np.cumsum(_ASCII_LETTER[found.data])))
    has = ascii_letters[found.offsets[1:]] > ascii_letters[found.offsets[:-1]]
    for row in np.flatnonzero(~has & (found.counts > 0)).tolist():
        has[row] = _LETTER.search(texts[row].as_py() or "") is not None
    return has


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: the id, lang_pred, score and languages (the set found, with shares).

    lang_pred has the largest share (ties: first in the alphabet), and score is that share. A text that
    is null or has no letter is ``und`` with a score of 0, as is every text if the model has no language.
    Repeated rows are judged one by one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # CELLS numbers for each language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for rows in slices(batch, "text"):
                found = scan(rows.column("text"), ALPHANUMERIC)
                shares = known.shares(found)
                shares[~_has_letter(found, rows.column("text"))] = 0
                names, scores, sets = [], [], []
                for own in shares:
                    present = np.flatnonzero(own > 0)
                    names.append(known.languages[int(own.argmax())] if len(present) else UNKNOWN)
                    scores.append(min(1.0, float(own.max())) if len(present) else 0.0)
                    sets.append([(known.languages[k], float(own[k])) for k in present.tolist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(sets, pa.map_(pa.string(), pa.float64()))],
                    names=["id", "lang_pred", "score", "languages"])

    schema = (f"id {docs.schema[id_column].dataType.simpleString()}, lang_pred string, score double, "
              "languages map<string,double>")
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(identify, schema).withColumnRenamed("id", id_column))
