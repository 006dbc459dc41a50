"""Removal of repeated lines as an exact set-similarity join, with built-in functions only.

A line is the set of its word shingles, ordered by the rarest three neighbouring words in each, by
their first word. Two lines can
reach the similarity threshold only if they share one of their rarest shingles (prefix filter), are of similar
length (length filter), and have enough shingles left from the shared one on (positional filter). Shingles that
overlap often have the same rarest three, so a line is known by these triples, which are fewer. Lines that pass
are compared on their full sets, and the later one is removed.

Equal lines are one from the start. Where few lines share a rare shingle, all of them are compared. Where many
do, each is first compared with the earliest. Those lines are then ordered anew, by how many of them share each
shingle, which breaks up groups around a common passage. Lines for which no similar one is found yet are compared
with ever more of the others until none is left, so very many variants of a line don't lead to all their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annuitas.llm.joins import counted_side
from annuitas.session import ensure_checkpoint_dir, new_work_dir

#: Word frequencies are counted in this many cells, which bounds the table that orders the shingles.
CELLS = 1 << 16
SHINGLE_WORDS = 5
PERCENT = 80
#: Up to so many lines that share a rare shingle are all compared at once; each round takes this many times more.
GROUP = 16
#: White space of any script, other than spaces and line ends.
OTHER_SPACE = r"(?U)[\s&&[^ \n]]"


def _spaced(text: Column) -> Column:
    """The text with spaces as the only white space in its lines."""
    return F.when(text.rlike(OTHER_SPACE), F.regexp_replace(text, OTHER_SPACE, " ")).otherwise(text)


def _lines(docs: DataFrame, only: str | None = None) -> DataFrame:
    """Lines of (doc, text) that aren't blank with the words' hashes: doc, line (from 0), words. White space separates words.

    ``only`` names a column with the places of the lines to return; by default all are.
    """
    words = F.transform(F.split(F.lower("text"), " "), lambda w: F.xxhash64(w))
    asked = [F.col(only).alias("asked")] if only else []
    lines = (docs.where("doc IS NOT NULL")
             .select("doc", F.posexplode(F.split(_spaced(F.col("text")), "\n")).alias("line", "text"), *asked))
    if only:
        lines = lines.where(F.array_contains("asked", F.col("line")))
    return (lines.where(F.col("text").rlike("[^ ]"))
            .select("doc", "line", F.array_remove(words, F.xxhash64(F.lit(""))).alias("words")))


def _words(docs: DataFrame) -> DataFrame:
    """Hashes of all words of (doc, text), a row each."""
    text = F.replace(F.lower(_spaced(F.col("text"))), F.lit("\n"), F.lit(" "))
    return docs.select(F.explode(F.split(text, " ")).alias("word")).where("word != ''").select(F.xxhash64("word").alias("word"))


def _rarity_ranks(words: DataFrame) -> Column:
    """For each cell of words, its place when cells are ordered by how often their words stand in the texts.

    64 neighbours share a place, which keeps the table short.
    """
    counts = words.groupBy(_cell(F.col("word")).alias("cell")).count().collect()  # a row per cell
    order = {row["cell"]: rank for rank, row in enumerate(sorted(counts, key=lambda r: (r["count"], r["cell"])), 1)}
    ranks = ",".join(str(order.get(cell, 0) // 64) for cell in range(CELLS))
    return F.split(F.lit(ranks), ",").cast("array<bigint>")  # folded to a constant when the query is planned


def _cell(word: Column) -> Column:
    return word.bitwiseAND(F.lit(CELLS - 1)).cast("int")


def _windows(items: str, size: int, joined) -> Column:
    """``joined`` of every ``size`` neighbours in an array column; none if it has fewer."""
    starts = F.slice(items, 1, F.greatest(F.size(items) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda first, at: joined(first, *(F.get(items, at + k) for k in range(1, size))))


def _least(*values: Column) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _shingles(size: int) -> Column:
    """Hashes of the distinct shingles of a line's words. A line with fewer words than a shingle has none."""
    return F.array_distinct(_windows("words", size, F.xxhash64))


def _prefixes(lines: DataFrame, ranks: Column, shingle_words: int, percent: int) -> DataFrame:
    """Each line's key, place, size, repeats and the rarest triples of words that stand for its rarest shingles.

    The size counts a shingle at every place where it stands, and at most ``repeats`` of these places repeat one.
    """
    few = min(3, shingle_words)
    # columns of their own, so that Spark makes each array once
    triples = lines.select(F.xxhash64("words").alias("key"), F.struct("doc", "line").alias("place"), _windows(
        "words", few, lambda *words: F.get(ranks, _cell(words[0])) * (1 << 32) + F.hash(*words)).alias("triples"))
    codes = triples.select("key", "place", (F.size("triples") - F.size(F.array_distinct("triples"))).alias("repeats"),
                         F.sort_array(_windows("triples", shingle_words - few + 1, _least)).alias("codes"))
    rarest = codes.select("key", "place", F.size("codes").alias("size"), "repeats",
                          F.slice("codes", 1, _n_rarest(F.size("codes"), percent, F.col("repeats"))).alias("rarest"))
    return rarest.select("key", "place", "size", "repeats", F.transform(F.array_distinct("rarest"), lambda code: F.struct(
        (F.array_position("rarest", code) - 1).cast("int").alias("at"), code.alias("shingle"))).alias("prefix"))


def _postings(heads: DataFrame, shared: DataFrame) -> DataFrame:
    """A row for each line and each of its rare shingles that is shared: shingle, key, place, size, repeats, at."""
    each = heads.select("key", "place", "size", "repeats", F.inline("prefix")).join(shared, "shingle")
    others = [F.first(c).alias(c) for c in ("size", "repeats", "at")]
    return each.groupBy("shingle", "key").agg(F.min("place").alias("place"), *others)


def _full_sets(lines: DataFrame, shingle_words: int) -> DataFrame:
    """The shingles of each line, and a quarter of them in short: key, set, quarter."""
    sets = lines.select(F.xxhash64("words").alias("key"), _shingles(shingle_words).alias("set"))
    quarter = F.transform(F.filter("set", lambda h: h.bitwiseAND(F.lit(3)) == 0), lambda h: F.shiftright(h, 32).cast("int"))
    return sets.select("key", "set", F.array_distinct(quarter).alias("quarter")).checkpoint()


def _unsettled(members: DataFrame) -> DataFrame:
    """Members of the shingles where a line without a similar earlier one follows another, and their number n."""
    open_place = F.when(~F.col("similar"), F.col("place"))
    groups = (members.groupBy("shingle").agg(F.count("*").alias("n"), F.min("place").alias("low"), F.max(open_place).alias("high"))
              .where("low < high").select("shingle", "n"))
    return members.join(groups, "shingle").checkpoint()


def _hubs(members: DataFrame, most: int) -> DataFrame:
    """Lines to compare the others of a shingle with: all if they are few, else the earliest of each of ``most`` parts."""
    part = F.when(F.col("n") <= GROUP * most, F.col("key")).otherwise(F.pmod("key", F.lit(most)))
    return (members.groupBy("shingle", part.alias("part"))
            .agg(F.min(F.struct("place", "key", "size", "repeats", "at", "similar")).alias("hub")).select("shingle", "hub"))


def _candidates(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs (later, earlier) of a member and a hub that can be similar, if none similar to the later is known."""
    left = F.least(F.col("size") - F.col("at"), F.col("hub.size") - F.col("hub.at"))
    distinct, hub_distinct = F.col("size") - F.col("repeats"), F.col("hub.size") - F.col("hub.repeats")  # at least so many
    known = F.when(F.col("place") > F.col("hub.place"), F.col("similar")).otherwise(F.col("hub.similar"))
    ends = [F.struct("place", "key"), F.struct(F.col("hub.place").alias("place"), F.col("hub.key").alias("key"))]
    return (members.join(hubs, "shingle").where((F.col("key") != F.col("hub.key")) & ~known)
            .where((100 * F.col("size") >= percent * hub_distinct) & (100 * F.col("hub.size") >= percent * distinct))
            .where((100 + percent) * left >= percent * (distinct + hub_distinct))
            .select(F.greatest(*ends).alias("later"), F.least(*ends).alias("earlier")).distinct())


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keys of the later lines of those pairs whose full sets reach the threshold.

    Similar sets differ in few shingles, so they differ in no more of a quarter of them. Full sets follow only for pairs
    that pass this test.
    """
    quarters = sets.select("key", F.size("set").alias("n"), "quarter")
    apart = F.size("quarter") + F.size("earlier_quarter") - 2 * F.size(F.array_intersect("quarter", "earlier_quarter"))
    close = (pairs.select(F.col("later.key").alias("key"), F.col("earlier.key").alias("earlier"))
             .join(quarters, "key").join(quarters.toDF("earlier", "earlier_n", "earlier_quarter"), "earlier")
             .where((100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("earlier_n")))
             .select("key", "earlier").checkpoint())
    needed = counted_side(close.select("key").union(close.select("earlier")).distinct())
    sets = sets.join(needed, "key", "left_semi").select("key", "set")
    both = F.size(F.array_intersect("set", "earlier_set"))
    return (close.join(sets, "key").join(sets.toDF("earlier", "earlier_set"), "earlier")
            .where(100 * both >= percent * (F.size("set") + F.size("earlier_set") - both))
            .select("key").distinct().withColumn("similar", F.lit(True)).checkpoint())


def _left_over(members: DataFrame, hubs: DataFrame, found: DataFrame, most: int) -> DataFrame:
    """Members of large groups that weren't hubs, where a comparison is still due."""
    rest = (members.where(F.col("n") > GROUP * most).drop("n").withColumnRenamed("similar", "before")
            .join(hubs.select("shingle", "hub.key"), ["shingle", "key"], "left_anti").join(found, "key", "left"))
    return _unsettled(rest.withColumn("similar", F.col("before") | F.col("similar").isNotNull()).drop("before"))


def _n_rarest(size: Column, percent: int, repeats: Column) -> Column:
    """How many of a line's rarest codes a similar line can't miss altogether, if at most ``repeats`` repeat a shingle."""
    return size - F.ceil((size - repeats) * percent / 100).cast("int") + 1


def _by_own_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of every set, ordered by how many of the sets hold them: key, size, repeats, at, shingle.

    Shingles that stand in one set only come first in this order. They lead to no other line, so they are counted but left out.
    """
    each = sets.select("key", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    shared = counted_side(each.groupBy("shingle").count().where("count > 1"))
    codes = F.sort_array(F.collect_set(F.struct("count", "shingle"))).alias("codes")  # a set, as a line may be given twice
    alone, repeats = F.col("size") - F.size("codes"), F.lit(0).alias("repeats")
    n_shared = F.greatest(_n_rarest(F.col("size"), percent, F.lit(0)) - alone, F.lit(0))
    return (each.join(shared, "shingle").groupBy("key").agg(F.first("size").alias("size"), codes)
            .select("key", "size", repeats, alone.alias("alone"), F.posexplode(F.slice("codes", 1, n_shared)).alias("at", "code"))
            .select("key", "size", "repeats", (F.col("alone") + F.col("at")).alias("at"), "code.shingle"))


def find_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Places (doc, line) of all lines that repeat an earlier one; see ``remove_repeated_lines``."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    # a table takes less room than a checkpoint, and steps that need no prefixes don't read them
    table = new_work_dir(docs.sparkSession, "line-prefixes")
    _prefixes(_lines(docs), _rarity_ranks(_words(docs)), shingle_words, percent).write.parquet(table)
    heads = docs.sparkSession.read.parquet(table)

    # the lines' details follow only for shingles that different lines share, which are few
    shared = counted_side(heads.select(F.explode("prefix.shingle").alias("shingle"), F.col("key").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("k"))
                          .groupBy("shingle").agg(F.min("k").alias("low"), F.max("k").alias("high")).where("low != high").select("shingle"))
    postings = _postings(heads, shared).checkpoint()

    def asked_lines(places: DataFrame) -> DataFrame:
        """Words are made again for the lines to compare only, each at its first place."""
        asked = counted_side(places.groupBy("doc").agg(F.collect_set("line").alias("asked")))
        return _lines(docs.join(asked, "doc"), "asked")

    members = _unsettled(postings.withColumn("similar", F.lit(False)))
    hubs = _hubs(members, 1).checkpoint()
    pairs = _candidates(members, hubs, percent).checkpoint()
    compared = asked_lines(pairs.select("later.place.*").union(pairs.select("earlier.place.*")))
    similar = _similar(pairs, _full_sets(compared, shingle_words), percent)
    members = _left_over(members, hubs, similar, 1)
    if not members.isEmpty():
        lines_left = members.select("key", "place", "similar").dropDuplicates(["key"]).checkpoint()
        sets = _full_sets(asked_lines(lines_left.select("place.*")), shingle_words)
        members = _unsettled(_by_own_frequency(sets, percent).join(lines_left, "key"))
    most = 1
    while not members.isEmpty():
        hubs = _hubs(members, most).checkpoint()
        found = _similar(_candidates(members, hubs, percent).checkpoint(), sets, percent)
        similar = similar.union(found)
        members = _left_over(members, hubs, found, most)
        most *= GROUP
    # lines that stand once and have no similar one take no part in the last join
    copied = (heads.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last"))
              .join(similar, "key", "left").where(F.col("similar") | (F.col("first") != F.col("last"))))
    return (heads.select("key", "place").join(counted_side(copied), "key")
            .where(F.col("similar") | (F.col("place") != F.col("first"))).select("place.*"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          **options) -> DataFrame:
    """The documents without the lines that repeat an earlier one, and n_removed_lines.

    Lines come in the order of ids, then of places in the text. A line repeats an earlier one if the Jaccard
    similarity of their five-word shingles is 0.8 or more. A shorter line, such as a heading, repeats an earlier one if their words are the same. Words are compared
    without case, white space of any kind separates them, and blank lines stay. A text that loses all its lines becomes empty. Null and empty texts, and rows
    without an id, are returned as they are. Of rows that repeat an id, each loses the lines at all places
    found for that id. All other columns are kept.
    """
    repeated = find_repeated_lines(docs, id_column, text_column, **options)
    by_document = repeated.groupBy("doc").agg(F.collect_set("line").alias("__repeated"))
    text = F.col(text_column)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("__repeated", i)), "\n")
    by_document = counted_side(by_document)
    return (docs.join(by_document, docs[id_column] == by_document["doc"], "left")
            .select(*(F.when(F.col("__repeated").isNull(), text).otherwise(kept).alias(c) if c == text_column
                      else docs[c] for c in docs.columns),
                    F.coalesce(F.size("__repeated"), F.lit(0)).alias("n_removed_lines")))
