"""Benchmark passages in training documents, by a positional inverted index.

The index is a written table of postings (document, term, position) of the
terms that the test items have. A phrase is looked up from its rarest terms:
in every window of an item, the two that the corpus has least often. Their
postings, shifted by the term's place in the item, meet where the item would
begin; only there are the item's words compared with the document's. Postings
also show where an item's rarest terms stand near each other in any order.
All steps are DataFrame operations.

A-Z count as a-z; words are runs of digits, letters and characters beyond
ASCII. An item that is shorter than a window is one window.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canasta.session import materialize

WINDOW = 10
ANCHORS = 2  # rarest terms of a window that must meet
NEAR_TERMS, NEAR_WORDS = 3, 20  # rarest terms of an item that stand together, and how far from the rarest at most
BROADCAST_ROWS = 200_000  # of terms, places or documents that are sent to every task; longer lists are joined by key

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Array of a text's words (null text: none)."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(plain, _GAPS), lambda w: w != "")


def small(table: DataFrame, rows: int) -> DataFrame:
    """Mark a written table for broadcast if it has no more than ``rows``."""
    return F.broadcast(table) if table.count() <= rows else table


class Index(NamedTuple):
    """Postings of the terms that items have, and what they were built for.

    ``postings`` (doc_id, doc, term, position) also has the empty term at each
    text's end, so its position there is the number of words. ``doc`` is a hash
    of doc_id and text: equal rows are one document and get equal results."""

    postings: DataFrame
    items: DataFrame  # item, item_id, words
    counts: DataFrame  # term, n: how often the corpus has it


def build_index(documents: DataFrame, items: DataFrame) -> Index:
    """Split each text once and write the postings of all terms of the items."""
    tests = materialize(items.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
                        .where("size(words) > 0").distinct()
                        .select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words"), "test-items")
    end = documents.sparkSession.range(1).select(F.lit("").alias("term"))
    terms = materialize(tests.select(F.explode("words").alias("term")).distinct().unionByName(end), "test-terms")
    # The hash is taken before the words are spread, once a text and not once a word.
    docs = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.concat(words("text"), F.array(F.lit(""))).alias("words"))
    # No text is without a posting. With posexplode, Spark would test that first and split each text twice.
    placed = docs.select("doc_id", "doc", F.posexplode_outer("words").alias("position", "term"))
    postings = materialize(placed.join(small(terms, BROADCAST_ROWS), "term"), "postings")
    return Index(postings, tests, materialize(postings.groupBy("term").agg(F.count("*").alias("n")), "term-counts"))


def rarest_terms(items: DataFrame, counts: DataFrame, window: int, n: int) -> DataFrame:
    """Places of the ``n`` rarest terms of each window of an item: item,
    n_words, term, offset, needed (how many must meet)."""
    placed = items.select("item", F.size("words").alias("n_words"), F.posexplode("words").alias("offset", "term"))
    ranked = placed.join(counts, "term", "left").groupBy("item", "n_words").agg(
        F.array_sort(F.collect_list(F.struct("offset", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("places"))
    span = F.least(F.lit(window), F.col("n_words"))
    by_rarity = F.transform(F.col("places"), lambda p: F.struct(p["n"].alias("n"), p["offset"].alias("offset"), p["term"].alias("term")))
    chosen = F.transform(F.sequence(F.lit(1), F.col("n_words") - span + 1),
                         lambda start: F.slice(F.array_sort(F.slice(by_rarity, start, span)), 1, n))
    return ranked.select("item", "n_words", F.least(F.lit(n), span).alias("needed"),
                         F.explode(F.array_distinct(F.flatten(chosen))).alias("a")).select(
        "item", "n_words", "needed", "a.term", "a.offset")


def _covered(window: int) -> Column:
    """Places of an item (from 0) inside a window that matches entirely."""
    span = F.least(F.lit(window), F.size("item_words"))
    same = F.array_join(F.zip_with("item_words", "found", lambda a, b: F.when(a.eqNullSafe(b), "1").otherwise("0")), "")
    return F.array_distinct(F.flatten(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("item_words") - span),
                 lambda at: F.substring(F.col("same"), at + 1, span) == F.repeat(F.lit("1"), span)),
        lambda at: F.sequence(at, at + span - 1)))), same


def phrase_matches(index: Index, documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places where ``window`` consecutive words of an item stand in one of
    the indexed documents: doc, item_id, positions."""
    anchors = materialize(rarest_terms(index.items, index.counts, window, ANCHORS), "anchors")
    begins = index.postings.join(small(anchors, BROADCAST_ROWS), "term").groupBy(
        "doc", "item", (F.col("position") - F.col("offset")).alias("begin")).agg(
        F.count_distinct("offset").alias("met"), F.max("needed").alias("needed"), F.max("n_words").alias("n_words"))
    begins = materialize(begins.where("met >= needed").select("doc", "item", "begin", "n_words"), "candidates")
    wanted = begins.groupBy("doc").agg(F.collect_list(F.struct("item", "begin", "n_words")).alias("wanted"))
    wanted = F.broadcast(wanted) if begins.count() <= BROADCAST_ROWS else wanted
    texts = documents.select(F.xxhash64("doc_id", "text").alias("doc"), "text").join(wanted, "doc")
    # An item may begin before the document does; nulls stand for words that are not there.
    pieces = texts.withColumn("words", words("text")).select("doc", F.explode(F.transform("wanted", lambda w: F.struct(
        w["item"].alias("item"), w["begin"].alias("begin"),
        F.concat(F.array_repeat(F.lit(None).cast("string"), F.greatest(-w["begin"], F.lit(0))),
                 F.slice("words", F.greatest(w["begin"], F.lit(0)) + 1,
                         w["n_words"] + F.least(w["begin"], F.lit(0)))).alias("found")))).alias("w")).select("doc", "w.*")
    compared = pieces.join(index.items.withColumnRenamed("words", "item_words"), "item")
    covered, same = _covered(window)
    return compared.withColumn("same", same).withColumn("covered", covered).where("size(covered) > 0").select(
        "doc", "item_id", F.transform("covered", lambda p: p + F.col("begin")).alias("positions"))


def proximity_matches(index: Index, within: int = NEAR_WORDS, terms: int = NEAR_TERMS) -> DataFrame:
    """Documents that have the ``terms`` rarest terms of an item within
    ``within`` words of the rarest one, in any order: doc, item_id."""
    ranked = index.items.select("item", F.explode(F.array_distinct("words")).alias("term")).join(
        index.counts, "term", "left").groupBy("item").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term"))), 1, terms).alias("rarest"))
    keys = materialize(ranked.select("item", F.size("rarest").alias("needed"), F.posexplode("rarest").alias("place", "t")).select(
        "item", "t.term", F.expr("shiftleft(1, place)").alias("bit"), F.expr("shiftleft(1, needed) - 1").alias("all")), "rarest-terms")
    # A posting has one row for each item, so a frame has no more rows than positions.
    found = index.postings.join(small(keys, BROADCAST_ROWS), "term").groupBy("doc", "item", "position").agg(
        F.max("bit").alias("bit"), F.max("all").alias("all"))
    around = Window.partitionBy("doc", "item").orderBy("position").rangeBetween(-within, within)
    return found.withColumn("met", F.bit_or("bit").over(around)).where("bit = 1 and met = all").select(
        "doc", "item").distinct().join(index.items, "item").select("doc", "item_id")


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in benchmark items.

    Takes doc_id and text, and item_id and text. Returns for each document
    doc_id, n_words, n_hit (words inside a matching window), n_items (items
    with a matching window), items_sha256 (of their sorted, comma-joined
    ids), contaminated (n_hit > 0) and near_items (sorted ids of items whose
    rarest terms stand near each other, see ``proximity_matches``). Null texts
    have no words; items without an id count but are not listed."""
    index = build_index(documents, items)
    matches = materialize(phrase_matches(index, documents, window), "matches")
    hits = matches.select("doc", F.explode("positions").alias("p")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    names = matches.groupBy("doc").agg(F.collect_set("item_id").alias("ids"), F.count_distinct(
        F.coalesce("item_id", F.lit(""))).alias("n_items"))
    near = proximity_matches(index).groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("near"))
    found = hits.join(names, "doc").join(near, "doc", "full")
    sized = index.postings.where("term = ''").select("doc_id", "doc", F.col("position").cast("long").alias("n_words"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return sized.join(found, "doc", "left").select(
        "doc_id", "n_words", count("n_hit").alias("n_hit"), count("n_items").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(F.array_sort("ids"), ","), F.lit("")), 256).alias("items_sha256"),
        (count("n_hit") > 0).alias("contaminated"),
        F.coalesce("near", F.array().cast("array<string>")).alias("near_items"))


def without_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window of words with a benchmark item."""
    found = materialize(phrase_matches(build_index(documents, items), documents).select(F.col("doc").alias("__matched")).distinct(), "matched")
    return documents.join(small(found, BROADCAST_ROWS), F.xxhash64(documents["doc_id"], documents["text"]) == F.col("__matched"), "left_anti")
