"""Near-duplicate documents by one-permutation MinHash.

A document is its set of five-word shingles. One hash function deals the
shingles into bins; the smallest hash of each bin is the signature, and
empty bins borrow from a bin that a fixed random order names (optimal
densification), so short texts keep as many usable bins as long ones.
Bands of bins are buckets. In a bucket, edges from one centre to the other
members are checked, so the number of pairs follows the number of documents
and not the square of a group's size. Where some members do not link to the
centre (pages of one template, say), links between the others are found by
their rarest shingles: two sets that are similar enough must share one of
them, while what all members have in common tells nothing and is left out.
Every edge is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta.llm.components import connected_components
from canasta.llm.text_arrays import mix, row_chunks, run_hashes, split_words
from canasta.session import materialize

SHINGLE_WORDS = 5
BANDS, BAND_BINS = 32, 8
BINS = BANDS * BAND_BINS  # a power of two

# For each bin, the order in which an empty one asks the others.
_ASK = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_BAND_FACTORS = np.random.default_rng(8).integers(0, 2**63, BAND_BINS, dtype=np.uint64) | np.uint64(1)
_BIN_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


def shingle_sets(hashes: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer words
    than a shingle has its whole word sequence as the only one."""
    runs = run_hashes(hashes, SHINGLE_WORDS)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            yield run_hashes(hashes[a:b], int(b - a))
        else:
            yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """64-bit digest of a shingle set."""
    if not len(shingles):
        return 0
    parts = np.array([len(shingles), np.bitwise_xor.reduce(mix(shingles)), np.add.reduce(shingles)], np.uint64)
    return int(mix(parts.sum(keepdims=True)).view(np.int64)[0])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a sorted, non-empty shingle set, one for each band."""
    at = np.searchsorted(shingles, _BIN_EDGES)
    ends = np.append(at[1:], len(shingles))
    full = ends > at
    low = shingles[np.minimum(at, len(shingles) - 1)]
    if not full.all():
        empty = np.flatnonzero(~full)
        donor = _ASK[empty, full[_ASK[empty]].argmax(1)]
        low[empty] = low[donor]
    rows = (mix(low).reshape(BANDS, BAND_BINS) * _BAND_FACTORS).sum(1, dtype=np.uint64)
    return mix(rows + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in row_chunks(batches, "text"):
        words = split_words(data, offsets)
        ids, sizes, bands = [], [], []
        for shingles in shingle_sets(words.hashes, words.first):
            ids.append(set_id(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            bands.append(band_keys(shingles) if len(shingles) else None)
        yield pa.record_batch([rows.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                               pa.array(bands, pa.list_(pa.int64()))],
                              ["doc_id", "set_id", "n_shingles", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in row_chunks(batches, "text"):
        words = split_words(data, offsets)
        sets = [s for s in shingle_sets(words.hashes, words.first) if len(s)]
        yield pa.record_batch([pa.array([set_id(s) for s in sets], pa.int64()),
                               pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                              ["set_id", "shingles"])


def _confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) whose sets share at least ``percent`` of their union."""
    both = (edges.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb")), "b")
            .withColumn("shared", F.size(F.array_intersect("sa", "sb"))))
    return both.where(100 * F.col("shared") >= percent * (F.size("sa") + F.size("sb") - F.col("shared"))
                      ).select("a", "b")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as it takes for any two sets
    with ``percent`` of their union in common to share one:
    (shingle, set_id, n, place, short).

    Shingles are ordered by the number of sets that have them. Two sets share
    one within the first n - s + 1 places of both, where s is the least number
    they must have in common. ``short`` marks the places that are enough in the
    smaller set. Shingles of a single set link nothing and only take up places."""
    shingles = sets.select("set_id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("k")).where("k > 1")
    order = Window.partitionBy("set_id").orderBy("k", "shingle")
    shared = F.count("*").over(Window.partitionBy("set_id"))
    placed = shingles.join(common, "shingle").select(
        "shingle", "set_id", "n", (F.col("n") - shared + F.row_number().over(order) - 1).alias("place"))
    return placed.where(f"place <= n - ({percent} * n + 99) div 100").withColumn(
        "short", F.expr(f"place <= n - ({2 * percent} * n + {99 + percent}) div {100 + percent}"))


def _can_link(percent: int) -> str:
    """Condition on two rows a and b of one shingle: what follows it in both sets is enough for a link."""
    return (f"{100 + percent} * least(a.n - a.place, b.n - b.place) >= {percent} * (a.n + b.n) "
            "and if(a.n < b.n, a.short, if(b.n < a.n, b.short, a.short or b.short))")


def _links_by_rare_shingles(sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different groups, and the groups' own links.

    ``known`` has the links found so far. Sets that share a rare shingle are
    compared with the one among them that has most such company, then all that
    are still in different groups with each other."""
    rare = materialize(_rare_shingles(sets, percent), "rare-shingles")
    company = rare.join(rare.groupBy("shingle").agg(F.count("*").alias("k")), "shingle").groupBy("set_id").agg(
        F.sum("k").alias("company"))
    centre = rare.join(company, "set_id").groupBy("shingle").agg(
        F.max(F.struct("company", "set_id", "n", "place", "short")).alias("c")).select("shingle", "c.*")
    edges = rare.alias("a").join(centre.alias("b"), "shingle").where("a.set_id <> b.set_id").where(_can_link(percent))
    links = materialize(_confirmed(_pairs(edges), sets, percent), "links")
    groups = materialize(connected_components(known.union(links)), "groups")

    grouped = rare.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    largest = grouped.groupBy("shingle", "component").agg(F.count("*").alias("k")).groupBy("shingle").agg(
        F.count("*").alias("groups"), F.max(F.struct("k", "component"))["component"].alias("largest")).where("groups > 1")
    grouped = materialize(grouped.join(largest, "shingle"), "rare-shingles-by-group")
    edges = grouped.where("component <> largest").alias("a").join(grouped.alias("b"), "shingle").where(
        "a.component <> b.component").where(_can_link(percent))
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
        _confirmed(_pairs(edges), sets, percent))


def _pairs(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()


def _links(documents: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that join all groups of shingle sets, as set ids (a, b).

    In each bucket the member that meets most others over all its buckets
    is the centre: in a group of edited copies that is the original, which
    all of them resemble more than each other.
    """
    sets = signatures.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    members = sets.select("set_id", F.explode("bands").alias("bucket")).distinct()
    members = materialize(members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"),
                          "buckets")
    wanted = sets.join(members.select("set_id").distinct(), "set_id", "left_semi").select("doc_id").distinct()
    texts = documents.select("doc_id", "text").join(wanted.withColumnRenamed("doc_id", "wanted"),
                                                    F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    full = materialize(texts.select("text").mapInArrow(_sets, "set_id long, shingles array<long>")
                       .groupBy("set_id").agg(F.any_value("shingles").alias("shingles")), "shingle-sets")
    met = members.groupBy("set_id").agg(F.sum("n").alias("met"))
    centre = members.join(met, "set_id").groupBy("bucket").agg(F.max(F.struct("met", "set_id"))["set_id"].alias("centre"))
    stars = materialize(members.join(centre, "bucket").where("set_id <> centre"), "stars")
    links = materialize(_confirmed(stars.select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct(),
                                   full, percent), "links")
    loose = stars.join(links, (F.col("centre") == F.col("a")) & (F.col("set_id") == F.col("b")), "left_anti")
    # Two others and more: they may link with each other.
    unsettled = stars.where("n > 2").join(loose.select("bucket").distinct(), "bucket", "left_semi").select("set_id").distinct()
    unsettled = materialize(full.join(unsettled, "set_id", "left_semi"), "unsettled-sets")
    return links if unsettled.isEmpty() else _links_by_rare_shingles(unsettled, links, percent)


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that share at least ``percent`` of their shingles.

    Takes columns doc_id and text (others are ignored) and returns, for
    each row, doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept (it is the group's smallest). Texts that are
    null or have no word link with nothing and are kept. Rows that repeat
    a doc_id and its text get equal results.
    """
    signatures = materialize(documents.select("doc_id", "text").mapInArrow(
        _signatures, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, set_id long, "
                     "n_shingles long, bands array<long>"), "signatures")
    firsts = signatures.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    groups = materialize(connected_components(_links(documents, signatures, percent)), "components")
    linked = groups.join(firsts, groups.node == firsts.set_id).select("set_id", "component", "first_id")
    linked = linked.join(linked.groupBy("component").agg(F.min("first_id").alias("low")), "component")
    firsts = firsts.join(linked.select("set_id", "low"), "set_id", "left").select(
        "set_id", F.coalesce("low", "first_id").alias("first_id"))
    rows = signatures.drop("bands").join(firsts, "set_id", "left").withColumn(
        "component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("first_id")))
    return rows.select("doc_id", "n_shingles", "component_id",
                       F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id.

    Of rows that repeat an id and its text one stays; an id with several
    texts stays with all of them if one is kept."""
    kept = materialize(near_duplicates(documents, percent).groupBy(F.col("doc_id").alias("__id")).agg(
        F.bool_or("kept").alias("__kept"), F.count("*").alias("__rows")).where("__kept"), "kept")
    same = documents["doc_id"].eqNullSafe(F.col("__id"))
    once = documents.join(kept.where("__rows = 1"), same, "left_semi")
    repeated = kept.where("__rows > 1")
    if repeated.isEmpty():
        return once
    return once.union(documents.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
