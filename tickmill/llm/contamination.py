"""Benchmark passages in training documents, by a positional inverted index.

The index stores a posting (term, document, position) for every document word that occurs in the
benchmark.  Each benchmark window of consecutive words is looked up by its rarest terms: their
posting lists, shifted by the terms' places in the benchmark item, must meet at the same offset of
the same document.  Documents where they meet are compared word by word at that offset, which
gives exact phrase matches.  For proximity matches the lists may meet a few words apart, and the
window's words are then looked for in order around that place.  Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.common import materialise

#: What separates words once A-Z are lower-cased: ASCII characters other than a-z and 0-9.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A vocabulary of at most so many terms (some tens of MB) is broadcast; a larger one is shuffled.
BROADCAST_TERMS = 1_000_000


def split_words(text: str | Column) -> Column:
    """The words of a text in order, before lower-casing; a null text has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(column, F.lit("")), _GAPS), "")


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, _UPPER, _LOWER)).otherwise(word)


def benchmark_terms(items: DataFrame) -> DataFrame:
    """item, item_id, place (from 0), term and n_terms of every word of every item.

    `item` numbers the distinct rows, since ids may be null or repeat with another text.
    """
    words = (items.select("item_id", "text").distinct()
             .select("item_id", F.monotonically_increasing_id().alias("item"),
                     F.transform(split_words("text"), lower_ascii).alias("terms")))
    return materialise(words.select("item", "item_id", F.size("terms").alias("n_terms"),
                                    F.posexplode("terms").alias("place", "term")), "benchmark-terms")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of the documents' words that occur among `terms`.

    Every written part of the index is sorted by term, so a lookup skips the blocks of others.
    """
    vocabulary = terms.select("term").distinct()
    if vocabulary.count() <= BROADCAST_TERMS:
        vocabulary = F.broadcast(vocabulary)
    words = docs.select("doc_id", F.posexplode(split_words("text")).alias("position", "word"))
    postings = words.select("doc_id", "position", lower_ascii(F.col("word")).alias("term"))
    return materialise(postings.join(vocabulary, "term").sortWithinPartitions("term"), "postings")


def rare_pairs(terms: DataFrame, index: DataFrame, window_words: int) -> DataFrame:
    """item and the places (first, second) of the two rarest terms of each window.

    Neighbouring windows mostly share their rarest terms, so an item needs few pairs.  A window of
    one word has the same place twice.  An item shorter than a window is one window.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    ahead = (Window.partitionBy("item").orderBy("place")
             .rowsBetween(Window.currentRow, window_words - 1))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "place")).over(ahead)), 1, 2)
    return (terms.join(counts, "term", "left").fillna(0, ["n"])
            .withColumn("rare", rarest)
            .where(F.col("place") <= F.greatest(F.lit(0), F.col("n_terms") - window_words))
            .where(F.col("rare")[0]["n"] > 0)
            .select("item", F.col("rare")[0]["place"].alias("first"),
                    F.element_at("rare", -1)["place"].alias("second"))
            .distinct())


def shifted_postings(terms: DataFrame, index: DataFrame, pairs: DataFrame) -> DataFrame:
    """doc_id, item, place and offset of every occurrence of a term that some pair looks up.

    The offset is the document position of the item's first word; it may be negative when a
    document starts inside the item.
    """
    places = pairs.select("item", F.explode(F.array("first", "second")).alias("place")).distinct()
    wanted = terms.join(places, ["item", "place"]).select("term", "item", "place")
    return index.join(wanted, "term").select(
        "doc_id", "item", "place", (F.col("position") - F.col("place")).alias("offset"))


def meetings(postings: DataFrame, pairs: DataFrame, at: str) -> DataFrame:
    """doc_id, item and `at` where both terms of some pair have postings with that value of `at`."""
    met = postings.groupBy("doc_id", "item", at).agg(F.collect_set("place").alias("places"))
    by_item = pairs.groupBy("item").agg(F.collect_list(F.struct("first", "second")).alias("pairs"))
    found = F.exists("pairs", lambda p: F.array_contains("places", p["first"])
                     & F.array_contains("places", p["second"]))
    return met.join(by_item, "item").where(found).select("doc_id", "item", at)


def _covered(words: Column, terms: Column, offset: Column, window_words: int) -> Column:
    """Document positions inside occurrences of windows of `terms` laid at `offset`.

    Walks the item once, keeping the length of the current run of equal words.  Runs of a window's
    length and more are covered; each becomes its positions when it ends.
    """
    need = F.least(F.lit(window_words), F.size(terms))
    start = F.struct(F.lit(0).alias("run"), F.array().cast("array<array<int>>").alias("hit"))

    def ended(state: Column, at: Column) -> Column:
        return F.when(state["run"] >= need, F.concat(
            state["hit"], F.array(F.sequence(at - state["run"], at - 1)))).otherwise(state["hit"])

    def step(state: Column, place: Column) -> Column:
        at = offset + place
        equal = (at >= 0) & (at < F.size(words)) & (F.get(words, at) == F.get(terms, place))
        return F.struct(F.when(equal, state["run"] + 1).otherwise(0).alias("run"),
                        F.when(equal, state["hit"]).otherwise(ended(state, at)).alias("hit"))

    return F.flatten(F.aggregate(F.sequence(F.lit(0), F.size(terms) - 1), start, step,
                                 lambda s: ended(s, offset + F.size(terms))))


def _stands_near(words: Column, terms: Column, cell: Column, window_words: int, slop: int) -> Column:
    """Whether a window of `terms` stands in order in `words` around a cell of offsets.

    Up to `slop` other words may stand among those of a whole window, and in proportion fewer among
    those of an item that is shorter than a window.
    """
    need = F.least(F.lit(window_words), F.size(terms))
    length = need + F.floor(need * slop / window_words).cast("int")
    # Postings of the cell lie up to `slop` words behind the window's start, and in two steps.
    low, high = (cell - 1) * (slop + 1) - slop, (cell + 1) * (slop + 1) - 1

    def follows(start: Column, at: Column) -> Column:
        matched = F.aggregate(F.slice(words, at + 1, length), F.lit(0), lambda n, word: n + F.when(
            (n < need) & (word == F.get(terms, start + n)), 1).otherwise(0))
        return F.when(F.get(words, at) == F.get(terms, start), matched == need).otherwise(False)

    return F.exists(F.sequence(F.lit(0), F.size(terms) - need), lambda start: F.exists(
        F.sequence(F.greatest(F.lit(0), low + start), F.greatest(F.lit(0), high + start)),
        lambda at: follows(start, at)))


def contaminated_words(docs: DataFrame, items: DataFrame, window_words: int = 10,
                       slop: int | None = None) -> DataFrame:
    """Adds n_words, hit_words, hit_items and, with a `slop`, near_items to documents (doc_id, text).

    n_words counts the words, hit_words lists the positions inside any occurrence of a window of
    `window_words` consecutive benchmark words, hit_items the items with such windows.  near_items
    lists the items with a window whose words stand in the document in order with at most `slop`
    other words among them; exact windows are included.  An item of fewer words is one window; items
    and documents without words match nothing.  Documents are joined by doc_id and then compared with
    their own text, so repeated and null ids are safe.  Other columns stay as they are, but those of
    the added names are replaced.
    """
    terms = benchmark_terms(items)
    index = build_index(docs, terms)
    pairs = materialise(rare_pairs(terms, index, window_words), "rare-terms")
    postings = shifted_postings(terms, index, pairs)
    if slop is None:
        met = meetings(postings, pairs, "offset").withColumn("cell", F.lit(None).cast("int"))
    else:
        postings = materialise(postings, "shifted-postings")
        # Offsets up to `slop` apart share one of two neighbouring cells.
        cell = F.floor(F.col("offset") / (slop + 1)).cast("int")
        near = meetings(postings.withColumn("cell", F.explode(F.array(cell, cell + 1))), pairs, "cell")
        met = meetings(postings, pairs, "offset").unionByName(near, allowMissingColumns=True)
    whole = terms.groupBy("item", "item_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "term"))), lambda t: t["term"])
        .alias("terms"))
    # An item's words travel once to each document, however often it is found there.
    places = (met.groupBy("doc_id", "item").agg(F.collect_list("offset").alias("offsets"),
                                                F.collect_list("cell").alias("cells"))
              .join(whole, "item").groupBy(F.col("doc_id").alias("found_id"))
              .agg(F.collect_list(F.struct("item_id", "offsets", "cells", "terms")).alias("places")))
    added = ["n_words", "hit_words", "hit_items"] + ["near_items"] * (slop is not None)
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("doc"))
    text = F.col("doc.text")

    def compared(place: Column) -> Column:
        hit = F.array_distinct(F.flatten(F.transform(place["offsets"], lambda offset: _covered(
            F.col("words"), place["terms"], offset, window_words))))
        near = F.lit(False) if slop is None else F.exists(place["cells"], lambda cell: _stands_near(
            F.col("words"), place["terms"], cell, window_words, slop))
        return F.struct(place["item_id"].alias("item"), hit.alias("hit"), near.alias("near"))

    found = F.coalesce(F.transform("places", compared), F.array().cast(
        f"array<struct<item:{items.schema['item_id'].dataType.simpleString()},hit:array<int>,near:boolean>>"))
    hits = F.filter("found.found", lambda f: F.size(f["hit"]) > 0)
    near_items = F.transform(F.filter("found.found", lambda f: f["near"] | (F.size(f["hit"]) > 0)),
                             lambda f: f["item"])
    return (rows.join(places, F.col("doc.doc_id").eqNullSafe(F.col("found_id")), "left")
            .withColumn("n_words", F.size(split_words(text)).cast("long"))
            .withColumn("words", F.when(F.col("places").isNotNull(),
                                        F.transform(split_words(text), lower_ascii)))
            # Generated, so that a filter on the result doesn't compare the words once more.
            .select("*", F.explode(F.array(F.struct(found.alias("found")))).alias("found"))
            .select("doc.*", "n_words",
                    F.array_distinct(F.flatten(F.transform(hits, lambda f: f["hit"]))).alias("hit_words"),
                    F.array_distinct(F.transform(hits, lambda f: f["item"])).alias("hit_items"),
                    *[F.array_distinct(near_items).alias("near_items")] * (slop is not None)))
