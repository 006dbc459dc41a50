"""License scans as an exact set-similarity join between text blocks and license templates.

Both sides are sets of words in one global order, rarest in the corpus first. A block can reach a
template's containment threshold only if it holds one of the template's rarest words (prefix filter),
enough template words at all (length filter), and enough of them still ahead at each step of the merge
(positional filter). Blocks are a little longer than their template and overlap, so every stretch as long as
the template lies in one. Words that tell licenses apart must also stand together, such as version numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annuitas.llm.words import ALPHANUMERIC, Words, hash_words, scan, slices


@dataclass(frozen=True)
class Template:
    """A license wording. With ``verbatim`` its words must also stand consecutively, else only each of ``together``."""

    label: str
    text: str
    containment: float = 0.8
    verbatim: bool = False
    together: tuple[str, ...] = ()


#: Short notices that name a license, and opening or defining passages of common public licenses.
TEMPLATES = (
    Template("mit", "under the mit license", 1.0, verbatim=True),
    Template("apache-2", "apache license version 2", 1.0, verbatim=True),
    Template("cc-by-nc", "cc by nc", 1.0, verbatim=True),
    Template("gpl-2", "licensed under the gnu general public license version 2", 0.85,
             together=("gnu general public license", "version 2")),
    Template("gpl-3", "licensed under the gnu general public license version 3", 0.85,
             together=("gnu general public license", "version 3")),
    Template("lgpl", "licensed under the gnu lesser general public license", 0.85,
             together=("gnu lesser general public license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files to deal in the software without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of "
                         "the license at http www apache org licenses license 2 0"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
                    "gnu general public license as published by the free software foundation",
             together=("gnu general public license",)),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the "
                     "gnu lesser general public license as published by the free software foundation",
             together=("gnu lesser general public license",)),
)


@dataclass
class _Wanted:
    """A template over word ranks (position in the global order)."""

    template: Template
    ranks: np.ndarray     #: its distinct words, rarest first
    need: int             #: words that a block must share
    prefix: np.ndarray    #: one of these is in every block that shares enough
    phrase: np.ndarray    #: word hashes in text order
    together: list[np.ndarray]  #: word hashes of the runs that must stand in the block
    stride: int           #: words from the start of one block to the next


class _Index:
    """Templates over words ranked by corpus frequency."""

    def __init__(self, templates: tuple[Template, ...], counts: dict[int, int]) -> None:
        hashes = [hash_words(t.text.split()) for t in templates]
        vocabulary = np.unique(np.concatenate(hashes))
        order = sorted(range(len(vocabulary)), key=lambda i: (counts.get(i, 0), i))
        self.vocabulary = vocabulary
        self.rank = np.empty(len(vocabulary), dtype=np.int64)
        self.rank[order] = np.arange(len(vocabulary))
        self.wanted = []
        for template, phrase in zip(templates, hashes):
            ranks = np.unique(self.rank[np.searchsorted(vocabulary, phrase)])
            need = max(1, math.ceil(template.containment * len(ranks) - 1e-9))
            self.wanted.append(_Wanted(template, ranks, need, ranks[:len(ranks) - need + 1], phrase,
                                       [hash_words(t.split()) for t in template.together], -(-len(phrase) // 4)))


def vocabulary_hits(found: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that are in a small sorted vocabulary, and their places in it."""
    likely = np.zeros(1 << 16, dtype=bool)
    likely[vocabulary >> np.uint64(48)] = True
    at = np.flatnonzero(likely[found.hash >> np.uint64(48)])
    place = np.minimum(np.searchsorted(vocabulary, found.hash[at]), len(vocabulary) - 1)
    hit = vocabulary[place] == found.hash[at]
    return at[hit], place[hit]


def shared_words(block: np.ndarray, template: np.ndarray, need: int) -> int:
    """Size of the intersection of two sorted rank sets, or 0 as soon as ``need`` is out of reach."""
    i = j = shared = 0
    while i < len(block) and j < len(template):
        if shared + min(len(block) - i, len(template) - j) < need:
            return 0
        if block[i] == template[j]:
            shared, i, j = shared + 1, i + 1, j + 1
        elif block[i] < template[j]:
            i += 1
        else:
            j += 1
    return shared if shared >= need else 0


def _places(found: Words, phrase: np.ndarray, first: int, end: int) -> np.ndarray:
    """Words from ``first`` on where the phrase stands, before ``end``."""
    stands = np.ones(max(0, end - first - len(phrase) + 1), dtype=bool)
    for k, word in enumerate(phrase):
        stands &= found.hash[first + k:first + k + len(stands)] == word
    return first + np.flatnonzero(stands)


def _blocks(found: Words, wanted: _Wanted, at: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Blocks with one of the template's rarest words and enough of its words: (text, first word, end word) each."""
    own = at[np.isin(ranks, wanted.ranks)]
    rare = at[np.isin(ranks, wanted.prefix)]
    size = len(wanted.phrase) + wanted.stride
    text = found.text[rare]
    last = (rare - found.first[text]) // wanted.stride
    block = np.maximum(last[:, None] - np.arange(-(-size // wanted.stride)), 0)
    first = found.first[text][:, None] + block * wanted.stride
    end = np.minimum(first + size, found.first[text + 1][:, None])
    enough = np.searchsorted(own, end) - np.searchsorted(own, first) >= wanted.need
    text = np.broadcast_to(text[:, None], first.shape)
    return np.unique(np.stack([text[enough], first[enough], end[enough]], axis=1), axis=0)


def _block_matches(found: Words, index: _Index) -> Iterator[tuple[int, _Wanted, float, int, int]]:
    """Blocks that reach a template's threshold: (text, template, containment, first word, end word).

    Of blocks that overlap only the first best one is given, but all of them for verbatim templates.
    """
    at, place = vocabulary_hits(found, index.vocabulary)
    ranks = index.rank[place]
    for wanted in index.wanted:
        best = None
        for row, first, end in _blocks(found, wanted, at, ranks).tolist():
            own = np.unique(ranks[np.searchsorted(at, first):np.searchsorted(at, end)])
            shared = shared_words(own.tolist(), wanted.ranks.tolist(), wanted.need)
            if not shared or not all(len(_places(found, run, first, end)) for run in wanted.together):
                continue
            match = row, wanted, shared / len(wanted.ranks), first, end
            if best and (wanted.template.verbatim or first >= best[4]):
                yield best
                best = None
            if not best or match[2] > best[2]:
                best = match
        if best:
            yield best


def _scanner(index: _Index):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = scan(rows.column("text"), ALPHANUMERIC)
                notices = [{} for _ in range(len(rows))]
                blocks = [[] for _ in range(len(rows))]
                for row, wanted, score, first, end in _block_matches(found, index):
                    label = wanted.template.label
                    if not wanted.template.verbatim:
                        start = int(found.first[row])
                        blocks[row].append({"label": label, "first": first - start, "last": end - 1 - start,
                                            "containment": score})
                        continue
                    for at in _places(found, wanted.phrase, first, end).tolist():
                        notices[row][(at - int(found.first[row]), label)] = True
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(found.counts),
                     pa.array([[{"label": label, "first": at} for at, label in sorted(x)] for x in notices],
                              pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
                     pa.array(blocks, pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()),
                                                          ("last", pa.int64()), ("containment", pa.float64())])))],
                    names=["id", "n_words", "notices", "blocks"])
    return find


def word_counts(texts: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each vocabulary word stands in the corpus, by its place in the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                total += np.bincount(vocabulary_hits(scan(rows.column("text"), ALPHANUMERIC), vocabulary)[1],
                                     minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], names=["word", "n"])

    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"]: row["n"] for row in counted.collect()}  # a row per template word


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per document with the license wordings found in it.

    Columns: the id, n_words, notices (label and first word, counted from 0, of each place where a
    verbatim template stands) and blocks (label, first and last word and containment of each text block
    that reaches another template's threshold).

    A null or wordless text has no words and no matches. Repeated rows are scanned one by one; other
    columns are not read.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    vocabulary = np.unique(np.concatenate([hash_words(t.text.split()) for t in templates]))
    index = _Index(templates, word_counts(texts, vocabulary))
    schema = (f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, "
              "notices array<struct<label:string,first:long>>, "
              "blocks array<struct<label:string,first:long,last:long,containment:double>>")
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_scanner(index), schema).withColumnRenamed("id", id_column))
