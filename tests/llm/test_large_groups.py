"""Large groups of texts that are near to one of them, but mostly not similar to each other."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from annuitas.llm import near_duplicates, prefix_join
from annuitas.llm.near_duplicates import group_near_duplicates
from annuitas.llm.pivots import pairs_apart
from annuitas.llm.prefix_join import join_similar

N = 80


def _variants():
    """A made-up text, and others with six of its words replaced, each by one of five words."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words)]
    for _ in range(N):
        own = list(words)
        for place in draw.sample(range(4, 120, 5), 6):
            own[place] = f"x{place}_{draw.randrange(5)}"
        texts.append(" ".join(own))
    return list(enumerate(texts))


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def _components(rows, size=5):
    sets = {i: {tuple(t.split()[k:k + size]) for k in range(len(t.split()) - size + 1)} for i, t in rows}
    found = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if _jaccard(sets[a], sets[b]) >= 0.8 and found[a] != found[b]:
            low, high = sorted((found[a], found[b]))
            found = {i: low if c == high else c for i, c in found.items()}
    return found


@pytest.mark.parametrize("module, step, group", [(near_duplicates, "_confirmed", group_near_duplicates),
                                                 (prefix_join, "_verified", join_similar)])
def test_few_pairs_are_left_to_compare_in_a_large_group(make_docs, monkeypatch, module, step, group):
    compared, original = [], getattr(module, step)

    def counted(pairs, *rest):
        pairs = pairs.checkpoint()
        compared.append(pairs.count())
        return original(pairs, *rest)

    monkeypatch.setattr(module, step, counted)
    rows = _variants()
    assert {r.doc_id: r.component_id for r in group(make_docs(*rows)).collect()} == _components(rows)
    assert compared[-1] < N * N / 6, compared


def test_pivots_lose_no_similar_pair(spark):
    draw = random.Random(3)
    sets = [set(range(40))]
    for _ in range(150):  # some larger, some smaller than the pivot, and some similar only by what it lacks
        start = set(draw.choice(sets[:20]))
        sets.append(start - set(draw.sample(sorted(start), draw.randrange(8))) | set(draw.sample(range(40, 70), draw.randrange(8))))
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "node long, elements array<long>")
    for pivot in (0, 7, 100):
        members = rows.select("node", F.col("node").alias("component"), F.lit(pivot).cast("long").alias("pivot"))
        found = {tuple(r) for r in pairs_apart(members, rows, 80).collect()}
        similar = {(a, b) for a, b in combinations(range(len(sets)), 2) if _jaccard(sets[a], sets[b]) >= 0.8}
        assert similar and similar <= found
