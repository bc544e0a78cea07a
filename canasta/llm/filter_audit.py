"""How quality filters interact: what each removes, in every order.

A document is a mask of the filters it fails. Where filters are applied one
after the other, a mask fixes what happens at each step of each order. All
these outcomes stand side by side in one big integer per mask, each in a
field of its own, so adding up the integers of a group of documents counts
every step of every order at once. Fields are 64 bits wide and can't
overflow into each other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta.llm.text_arrays import row_chunks

# Short texts, repetitive texts, capital letters, symbols, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
OUTCOMES = ("kept", "removed", "redundant")  # at a step: still there after it, removed by it, gone before but failing

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                "good_lost long, toxic_lost long, shapley long")


def text_failures(text: bytes) -> int:
    """Mask of the filters that a UTF-8 text fails by itself. Words are runs
    of anything but ASCII white space."""
    words = text.split()
    n_chars = len(text.decode())
    fails = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
             100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * n_chars,
             SYMBOLS.search(text) is not None)
    return sum(fail << k for k, fail in enumerate(fails))


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in row_chunks(batches, "text"):
        texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.record_batch([rows.column("doc_id"), rows.column("part"), pa.array(map(text_failures, texts), pa.int32()),
                               pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
                              ["doc_id", "part", "fails", "digest"])


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (their lang; null: empty), mask of failed filters,
    and whether they are labelled good or toxic: part, fails, good, toxic, n.

    A copy is a text that some smaller doc_id has too, in any part; null and
    empty texts are equal, and a document without an id is never a copy. Of
    several labels for one doc_id, any that says good (toxic) counts."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    failures = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(
        _failures, f"doc_id {id_type}, part string, fails int, digest binary")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = failures.join(known, "doc_id", "left").select(
        "doc_id", "part", "fails", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    # Copies are first counted by what they have in common, so a text that very many documents share is a few rows.
    kind = ["part", "fails", "good", "toxic"]
    alike = (labelled.groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n"))
             .groupBy("digest", *kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("low")))
    first = F.min("low.doc_id").over(Window.partitionBy("digest"))
    originals = alike.select(*kind, "n", F.when(F.col("low.doc_id").eqNullSafe(first), F.when(
        F.col("digest").isNull(), F.col("n")).otherwise(F.col("low.n"))).otherwise(0).alias("originals"))
    split = originals.select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", F.col("originals").alias("n")),
        F.struct(F.col("fails").bitwiseOR(F.lit(COPY)).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))).alias("one"))
    return split.groupBy("part", F.col("one.fails").alias("fails"), "good", "toxic").agg(
        F.sum("one.n").alias("n")).where("n > 0")


@cache
def packed_outcomes(fails: int) -> int:
    """What happens to a document with this mask at every step of every
    order: one field for each order, step and outcome, 1 where it applies."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(OUTCOMES)), "<u8")
    for i, order in enumerate(ORDERS):
        gone = False
        for step, name in enumerate(order):
            failed = bool(fails >> FILTERS.index(name) & 1)
            fields[i, step] = not gone and not failed, failed and not gone, failed and gone
            gone |= failed
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of packed outcomes, by order, step and outcome."""
    shape = (len(ORDERS), len(FILTERS), len(OUTCOMES))
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<u8").astype(np.int64).reshape(shape)


def _audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    packed = [packed_outcomes(fails) * n for fails, n in zip(counts["fails"].tolist(), counts["n"].tolist())]
    everything = unpacked(sum(packed))
    good, toxic = (unpacked(sum(p for p, chosen in zip(packed, counts[name]) if chosen)) for name in ("good", "toxic"))
    removed = everything[:, :, OUTCOMES.index("removed")]
    names = np.array([list(order) for order in ORDERS])
    shapley = {f: int(removed[names == f].sum()) for f in FILTERS}
    # What a filter still removes when it comes last fails no other.
    unique = {f: int(removed[names[:, -1] == f, -1][0]) for f in FILTERS}
    return pd.DataFrame({
        "part": counts["part"].iloc[0], "filter_order": np.repeat(ORDERS, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
        **{name: everything[:, :, k].ravel() for k, name in enumerate(OUTCOMES)},
        "unique_fails": [unique[f] for f in names.ravel()],
        "good_lost": good[:, :, OUTCOMES.index("removed")].ravel(),
        "toxic_lost": toxic[:, :, OUTCOMES.index("removed")].ravel(),
        "shapley": [shapley[f] for f in names.ravel()]})


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for every part.

    Takes documents (doc_id, text, lang) and labels (doc_id, quality, toxic);
    other columns are ignored. A row is a part (a lang; null: empty), an order
    of FILTERS and a step in it (from 1), with counts of the part's documents:
    kept after the step, removed at it, redundant (failing its filter, but
    removed before), unique_fails (failing no other filter), good_lost and
    toxic_lost (of those removed at it) and shapley (all that the step's filter
    removes, over all orders). Without documents there are no parts and no rows."""
    return failure_counts(documents, labels).groupBy("part").applyInPandas(_audit_part, AUDIT_SCHEMA)
