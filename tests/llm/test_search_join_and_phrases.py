"""Lexical search, the prefix join and phrase mining against brute-force versions, on texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from annuitas.llm import collocations, lexical_search, prefix_join

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
VOCABULARY = "the of a Cat dog sat mat on and red über naïve x9 漢字 tree runs far home blue sky rain".split()
ODD = ["", None, " \n\t ", "...", "one", "One", "the cat"]


def random_texts(seed, n, longest, words=VOCABULARY, marks=(" ",)):
    chance = random.Random(seed)
    return ["".join(w + chance.choice(marks) for w in chance.choices(words, k=chance.randint(1, longest))) for _ in range(n)]


def best_documents(docs, items, top):
    terms = {doc: Counter(TERM.findall((text or "").translate(LOWER))) for doc, text in docs}
    length = {doc: sum(found.values()) for doc, found in terms.items()}
    n_docs, n_terms = sum(n > 0 for n in length.values()), sum(length.values())
    holders = Counter(term for found in terms.values() for term in found)
    asked = defaultdict(list)
    for item, text in items:
        asked[item] += TERM.findall((text or "").translate(LOWER))
    rows = []
    for item, words in asked.items():
        scores = []
        for doc, found in terms.items():
            m = 25 + 75 * length[doc] * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (10**9 * found[w] // (1000 * found[w] + 8 * m)) for w in words if w in found)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 300])
def test_search_gives_the_best_of_all_documents(spark, make_docs, block_bytes):
    docs = list(enumerate(random_texts(1, 150, 40) + ODD + ["sky rain home"] * 15))
    items = list(enumerate(random_texts(2, 12, 10) + ODD + ["sky sky rain", "unheard"])) + [(3, "blue blue x9")]
    got = lexical_search.rank_documents(make_docs(*docs).repartition(5), spark.createDataFrame(items, "item_id long, text string"),
                                        top=4, block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == best_documents(docs, items, 4)


def test_small_matrices_and_whole_numbers_give_the_same_scores(monkeypatch):
    import numpy as np
    import pyarrow as pa
    docs, items = random_texts(3, 80, 30), random_texts(4, 9, 8)
    words = lexical_search.scan(pa.array(items), lexical_search.ALPHANUMERIC)
    terms, term = np.unique(words.hash, return_inverse=True)
    n, doc, held, tf = lexical_search._postings(pa.array(docs), terms)
    corpus = lexical_search.Corpus(len(docs), int(n.sum()), dict(enumerate(np.bincount(held, minlength=len(terms)).tolist())))

    def best():
        kept = np.zeros((len(items), 3), dtype=np.int64)
        for group in lexical_search._query_groups(words.text, term, corpus):
            for _ in lexical_search.Segment(n, doc, held, tf, corpus).search(group, kept):
                pass
        return kept.tolist()

    usual = best()
    monkeypatch.setattr(lexical_search, "CELLS", 40)
    monkeypatch.setattr(lexical_search, "MOST_IMPACT", 2**60)  # sums that floats can't hold
    assert best() == usual


def test_search_of_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert lexical_search.rank_documents(make_docs((1, "cat")).limit(0), items).collect() == []
    assert lexical_search.rank_documents(make_docs((1, "cat")), items.limit(0)).collect() == []
    assert lexical_search.rank_documents(make_docs((None, "cat"), (2, "dog")), items).collect() == []


def linked_groups(docs, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets, group = [shingles(text) for _, text in docs], list(range(len(docs)))

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in range(len(docs)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                group[find(a)] = find(b)
    smallest = {}
    for k, (doc, _) in enumerate(docs):
        smallest[find(k)] = min(doc, smallest.get(find(k), doc))
    return sorted((doc, len(sets[k]), smallest[find(k)]) for k, (doc, _) in enumerate(docs))


def near_copies(seed, n_words, copies, changes):
    """A text and copies of it in which some words differ."""
    chance = random.Random(seed)
    text = [f"w{chance.randint(0, 3000)}" for _ in range(n_words)]
    made = [" ".join(text)]
    for _ in range(copies):
        words = list(text)
        for _ in range(chance.randint(0, changes)):
            words[chance.randrange(n_words)] = chance.choice(["X", "y", f"z{chance.randint(0, 999)}"])
        made.append(" ".join(words[chance.randint(0, 6):]))
    return made


@pytest.mark.parametrize("size, percent", [(5, 80), (2, 60)])
def test_joined_groups_are_those_of_comparing_all_pairs(make_docs, size, percent):
    texts = ODD + random_texts(5, 40, 9) + near_copies(6, 120, 60, 6) + near_copies(7, 40, 40, 3) + near_copies(8, 9, 20, 1)
    docs = list(enumerate(texts + texts[:12]))
    random.Random(9).shuffle(docs)
    got = prefix_join.join_similar(make_docs(*docs), shingle_words=size, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == linked_groups(docs, size, percent)


def test_join_of_repeated_ids_and_empty_tables(make_docs):
    long = near_copies(1, 30, 0, 0)[0]
    got = prefix_join.join_similar(make_docs((7, long), (7, "else"), (3, "else"), (5, long), (None, long)))
    assert sorted(map(tuple, got.collect())) == [(3, 1, 3), (5, 26, 5), (7, 1, 3), (7, 26, 5)]
    assert prefix_join.join_similar(make_docs((1, "x")).limit(0)).collect() == []


def best_phrases(rows, least, most, inside):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        longer = Counter()
        for phrase, a in found.items():
            for pair in (phrase[:2], phrase[1:]) if len(phrase) == 3 and a >= least else ():
                longer[pair] = max(longer[pair], a)
        scored = []
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= least and not (longer[phrase] and 100 * longer[phrase] >= inside * a):
                score, _, left, right = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]],
                                             found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_phrases_are_those_of_counting_every_n_gram(spark, monkeypatch):
    marks = (" ", " ", " ", "  ", "\t", ", ", ".", "\n")
    langs = ["en", "de", None]
    rows = [(langs[k % 3], text) for k, text in enumerate(random_texts(10, 250, 50, VOCABULARY[:9], marks) + ODD)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, word string").repartition(3)
    got = collocations.mine_collocations(docs, least=4, most=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == best_phrases(rows, 4, 60, 50)
    assert collocations.mine_collocations(docs.limit(0)).collect() == []
