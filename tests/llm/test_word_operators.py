"""Operators on words against plain restatements of their rules, on small texts made up for the tests."""

import random
import re
import resource
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from annuitas.llm import decontamination, jobs, language, licenses, line_dedup, near_duplicates, quality, words

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NON_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = "the of a cat dog sat mat on and red über naïve x9 漢字 Tree runs far home blue sky rain".split()


def texts(seed, n, longest=60):
    chance = random.Random(seed)
    made = [" ".join(chance.choices(VOCABULARY, k=chance.randint(1, longest))) for _ in range(n)]
    made += [made[0], made[1].upper(), made[2] + " end", made[3].replace(" ", "\n", 3), "", None, " \n ", "One."]
    return list(enumerate(made))


@pytest.mark.parametrize("kind, pattern", [(words.ALPHANUMERIC, ALNUM), (words.NON_SPACE, NON_SPACE)])
def test_scanned_words_are_those_of_the_pattern(kind, pattern):
    rows = [t for _, t in texts(1, 50)] + ["a", "b", "É,é", "tab\there"]
    found = words.scan(pa.array(rows), kind)
    want = [w for t in rows for w in pattern.findall((t or "").translate(LOWER))]
    assert [bytes(found.data[a:b]).decode().translate(LOWER) for a, b in zip(found.start, found.end)] == want
    assert found.counts.tolist() == [len(pattern.findall((t or "").translate(LOWER))) for t in rows]
    assert len(set(zip(want, found.hash.tolist()))) == len(set(want)) == len(set(found.hash.tolist()))


def test_contamination_matches_a_search_of_every_window(make_docs, spark):
    docs = texts(2, 60, 80)
    items = [(k, " ".join(ALNUM.findall(docs[k][1])[3:22])) for k in range(8)]
    items += [(50, "red dog"), (51, None), (52, "..."), (50, "red dog")]
    got = {r["doc_id"]: r for r in decontamination.find_contamination(
        make_docs(*docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    in_blocks = {r["doc_id"]: r for r in decontamination.find_contamination(
        make_docs(*docs), spark.createDataFrame(items, "item_id long, text string"), block_bytes=300).collect()}
    for doc, text in docs:
        own = ALNUM.findall((text or "").translate(LOWER))
        hit, held = set(), set()
        for item, item_text in items:
            wanted = ALNUM.findall((item_text or "").translate(LOWER))
            for k in range(max(1, len(wanted) - 12)) if wanted else ():
                window = wanted[k:k + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        held.add(str(item))
        want = (len(own), len(hit), sorted(held), bool(hit) and 20 * len(hit) >= len(own))
        for rows in (got, in_blocks):
            assert (rows[doc]["n_words"], rows[doc]["n_hit"], rows[doc]["items"], rows[doc]["contaminated"]) == want


def test_clean_documents_stay_and_contaminated_ones_go(make_docs, spark):
    passage = " ".join(f"w{k}" for k in range(20))
    kept = decontamination.remove_contaminated(
        make_docs((1, f"so {passage} then"), (2, "quite another text"), (3, None)),
        spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


def test_license_notices_and_wordings(make_docs):
    permission = next(t.text for t in licenses.TEMPLATES if t.text.startswith("permission is hereby"))
    rows = [(1, "Released under the\nMIT License. Again: under the MIT license!"), (2, "x " * 70 + permission.upper()),
            (3, "the license under mit"), (4, None), (5, ""), (6, "CC BY-NC 4.0"),
            (7, "Licensed under the GNU General Public License, version 3.")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(make_docs(*rows)).collect()}
    assert [(n["label"], n["first"]) for n in found[1]["notices"]] == [("mit", 1), ("mit", 6)]
    assert {b["label"] for b in found[2]["blocks"]} == {"mit"} and not found[2]["notices"]
    assert not found[3]["notices"] and found[4]["n_words"] == found[5]["n_words"] == 0
    assert [n["label"] for n in found[6]["notices"]] == ["cc-by-nc"]
    assert {b["label"] for b in found[7]["blocks"]} == {"gpl-3"}


def test_licenses_that_differ_in_a_word_are_told_apart(make_docs):
    gpl = "This file is licensed under the GNU General Public License, version {}. " + "More text follows here. " * 9
    scattered = " and quite some other words come here ".join("licensed under the gnu general public license version 3".split())
    notice = next(t.text for t in licenses.TEMPLATES if t.text.startswith("this library"))
    rows = [(1, gpl.format(2)), (2, gpl.format(3)), (3, gpl.format(3).replace("General", "Lesser General")), (4, scattered),
            (5, "so " * 500 + notice), (6, "Version 3 of the GNU General Public License; licensed under the same")]
    found = {r["doc_id"]: [b["label"] for b in r["blocks"]] for r in licenses.scan_licenses(make_docs(*rows)).collect()}
    assert found == {1: ["gpl-2"], 2: ["gpl-3"], 3: ["lgpl"], 4: [], 5: ["lgpl"], 6: ["gpl-3"]}


def test_every_wording_is_found_wherever_a_stretch_of_its_length_holds_enough(make_docs):
    chance = random.Random(12)
    rows, want = [], {}
    for template in licenses.TEMPLATES:
        for at in range(0, 90, 7):
            own = template.text.split()
            spare = [w for w in dict.fromkeys(own) if not any(w in run.split() for run in template.together)]
            allowed = len(set(own)) - -(-len(set(own)) * template.containment // 1)
            gone = chance.sample(spare, int(allowed))
            text = chance.choices(["sky", "blue", "rain"], k=at) + ["x" if w in gone else w for w in own] + ["end"] * (at % 50)
            want[len(rows)] = template.label
            rows.append((len(rows), " ".join(text)))
    for r in licenses.scan_licenses(make_docs(*rows)).collect():
        assert want[r["doc_id"]] in {x["label"] for x in (*r["blocks"], *r["notices"])}, rows[r["doc_id"]]


def test_other_scripts_need_no_stop_words(make_docs):
    letters = "абвгдежзиклмнопрст"
    words = [f"{a}{b}{c}" for a in letters for b in letters[:4] for c in letters[4:7]]
    latin = [f"{a}{b}zqx" for a in "bcdfghjklm" for b in "npqrstvwxz"]
    got = {r["doc_id"]: r["kept"] for r in quality.judge_quality(make_docs((1, " ".join(words)), (2, " ".join(latin)))).collect()}
    assert got == {1: True, 2: False}


def test_quality_counts(make_docs):
    rows = texts(3, 40) + [(90, "a b c a b c a b # $|\nx y\n x y\nx y"), (91, "z " * 40)]
    for r in quality.judge_quality(make_docs(*rows)).collect():
        text = dict(rows)[r["doc_id"]] or ""
        own = NON_SPACE.findall(text)
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {k + j for k, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if NON_SPACE.search(x)]
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert not (r["kept"] and r["base_failed"])


def components(sets, ids):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def test_near_duplicate_groups(make_docs):
    chance = random.Random(4)
    rows = texts(4, 20, 200)
    for k in range(20):  # copies of copies, with a few words changed
        own = (rows[k][1] or "").split() or ["x"]
        for _ in range(3):
            own[chance.randrange(len(own))] = f"new{chance.random()}"
            rows.append((len(rows), " ".join(own)))
    sets = {}
    for doc, text in rows:
        own = NON_SPACE.findall((text or "").translate(LOWER))
        if own:
            sets[doc] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))}
    want = components(sets, [doc for doc, _ in rows])
    got = near_duplicates.group_near_duplicates(make_docs(*rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert all(r["n_shingles"] == len(sets.get(r["doc_id"], ())) and r["kept"] == (r["doc_id"] == want[r["doc_id"]])
               for r in got)


def test_all_groups_that_share_a_band_are_found(make_docs, monkeypatch):
    def one_band(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([1] * batch.num_rows, pa.int64())], names=["node", "band"])

    monkeypatch.setattr(near_duplicates, "_band_keys", one_band)
    rows = []
    for group in range(5):
        own = [f"group{group}word{k}" for k in range(60)]
        rows += [(len(rows), " ".join(own)), (len(rows) + 1, " ".join([*own, "end"]))]
    got = near_duplicates.group_near_duplicates(make_docs(*rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k - k % 2 for k in range(10)}


def test_repeated_lines_go_and_first_ones_stay(make_docs):
    line = "this notice stands at the foot of every page of the site and says very little about its own text at all"
    near = line.replace("this notice", "that notice")
    rows = [(1, f"first text\n{line}"), (2, f"{line}\nsecond text\n{near}"), (3, "first text"), (4, None), (5, ""), (6, line)]
    out = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(make_docs(*rows)).collect()}
    assert {k: r["text"] for k, r in out.items()} == {
        1: f"first text\n{line}", 2: "second text", 3: "", 4: None, 5: "", 6: ""}
    assert out[2]["n_removed_lines"] == 2 and out[1]["line"] == "y"


def test_lines_are_compared_with_all_that_share_a_rare_passage(make_docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP", 2)  # so that few lines take several rounds
    chance = random.Random(9)
    notice = [f"notice{k}" for k in range(30)]
    long = [" ".join([*notice, *chance.choices(VOCABULARY, k=200 + 100 * n)]) for n in range(4)]
    rows = list(enumerate([*long, " ".join(notice), " ".join([*notice[:-1], "changed"])]))
    out = line_dedup.remove_repeated_lines(make_docs(*rows)).collect()
    assert {r["doc_id"] for r in out if r["n_removed_lines"]} == {5}


def repeated_lines(docs):
    """Places of the lines that equal an earlier one or share enough of its shingles, by comparing all pairs."""
    seen, repeated = [], set()
    for doc, text in sorted(docs):
        for at, line in enumerate((text or "").split("\n")):
            own = line.lower().split()
            shingles = {tuple(own[k:k + 5]) for k in range(len(own) - 4)}
            if any(own == other or (shingles and 100 * len(shingles & held) >= 80 * len(shingles | held)) for other, held in seen):
                repeated.add((doc, at))
            if own:
                seen.append((own, shingles))
    return repeated


def test_repeated_lines_are_those_of_comparing_all_pairs(spark, make_docs):
    chance = random.Random(11)
    lines = [chance.choices(VOCABULARY, k=chance.randint(1, 60)) for _ in range(60)]
    for _ in range(240):  # copies of copies, with a word or two changed
        own = list(chance.choice(lines))
        for _ in range(chance.randint(0, 2)):
            own[chance.randrange(len(own))] = chance.choice(["new", "other", "Cat"])
        lines.append(own)
    chance.shuffle(lines)
    rows = [(k, "\n".join(" ".join(x) for x in lines[3 * k:3 * k + 3])) for k in range(100)]
    docs = make_docs(*rows).withColumnsRenamed({"id": "asked", "line": "doc"})
    got = line_dedup.find_repeated_lines(docs).collect()
    assert sorted(map(tuple, got)) == sorted(repeated_lines(rows))
    assert line_dedup.remove_repeated_lines(docs).agg({"n_removed_lines": "sum"}).first()[0] == len(got)


def test_lines_that_repeat_their_own_passages_are_compared_in_full(make_docs):
    chance = random.Random(5)
    rows = []
    for k in range(40):  # made-up lines that say a passage several times, and near copies of them
        passage = chance.choices(VOCABULARY, k=chance.randint(5, 12))
        own = passage * chance.randint(2, 4) + chance.choices(VOCABULARY, k=chance.randint(0, 20))
        near = own[:-1] + ["changed"] if k % 2 else own + passage
        rows += [(2 * k, " ".join(own)), (2 * k + 1, " ".join(near))]
    assert sorted(map(tuple, line_dedup.find_repeated_lines(make_docs(*rows)).collect())) == sorted(repeated_lines(rows))


def test_few_word_pairs_stand_for_the_rarest_shingles(spark):
    docs = spark.createDataFrame([(1, " ".join(f"word{k}" for k in range(104)))], "doc bigint, text string")
    ranks = line_dedup._rarity_ranks(line_dedup._words(docs))
    line = line_dedup._prefixes(line_dedup._lines(docs), ranks, 5, 80).first()
    assert line["size"] == 100 and line["repeats"] == 0
    assert len(line["prefix"]) <= 12  # 21 shingles
    assert line["prefix"][0]["at"] == 0


def test_only_shingles_that_several_lines_share_are_kept_for_lines_left_over(spark):
    sets = spark.createDataFrame([(1, [*range(10)]), (2, [8, 9, *range(20, 28)]), (3, [*range(7), 30, 31, 32])], "key bigint, set array<bigint>")
    got = {(r["key"], r["at"], r["shingle"]) for r in line_dedup._by_own_frequency(sets, 80).collect()}
    assert got == {(1, 1, 0), (1, 2, 1)}  # 7 is the first of the rarest three; the others' rarest stand in one line only


def test_short_lines_and_lines_without_spaces_are_compared(make_docs):
    rows = [(1, "Contents\n\n漢字の行\na\tb\tc\td\te\tf"), (2, "contents \n\n漢字の行\na b\u3000c d e f\nContents page")]
    out = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(make_docs(*rows)).collect()}
    assert out[1]["text"] == rows[0][1] and out[2]["text"] == "\nContents page" and out[2]["n_removed_lines"] == 3


def test_line_job_returns_the_cleaned_texts(spark, make_docs, tmp_path):
    line = "one line of more than five words that stands in two documents"
    make_docs((1, line), (2, f"{line}\nand then some other words of its own")).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.deduplicated_lines(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(1, line, 0), (2, "and then some other words of its own", 1)]


def test_languages_of_unseen_texts(spark, make_docs):
    sample = {"en": "the cat and the dog sat on the mat with a hat", "de": "der hund und die katze sind nicht im haus",
              "fr": "le chat et le chien sont dans la maison avec nous"}
    labelled = spark.createDataFrame([(t, k) for k, t in sample.items()] + [("x", None), (None, "en")], "text string, lang string")
    model = language.train(labelled)
    rows = [(1, "the hat and the cat"), (2, "die katze und der hund"), (3, "123 456"), (4, None), (5, ""),
            (6, (sample["en"] + " ") * 6 + (sample["de"] + " ") * 3)]
    got = {r["doc_id"]: r for r in language.identify_languages(make_docs(*rows), model).collect()}
    assert [got[k]["lang_pred"] for k in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert set(got[6]["languages"]) == {"en", "de"} and 0.5 < got[6]["score"] < 0.8


@pytest.mark.parametrize("job", [
    licenses.scan_licenses, quality.judge_quality, near_duplicates.group_near_duplicates, line_dedup.remove_repeated_lines])
def test_empty_tables_give_no_rows(make_docs, job):
    assert job(make_docs((1, "x")).limit(0)).count() == 0


def test_workers_give_back_what_earlier_batches_took():
    def resident_mb():
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * resource.getpagesize() / 1e6

    parts = [pa.array(np.ones(125_000)) for _ in range(5)]
    copies = [pc.add(part, 1.0) for part in parts for _ in range(40)]  # 200 MB of Arrow's own memory
    full = resident_mb()
    del copies
    batch = pa.RecordBatch.from_pydict({"text": ["a b", None, "c"]})
    assert sum(rows.num_rows for rows in words.slices(batch, "text")) == 3
    assert resident_mb() < full - 150
