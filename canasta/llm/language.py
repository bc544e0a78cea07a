"""Language identification by nearest centroid.

A text is a TF-IDF vector of its byte 1- to 4-grams, hashed to DIMENSIONS
places and scaled to unit length. Each language has a few centroids (its
clustered training vectors); a text gets the language of the centroid with
the largest cosine, and counts as rejected where that cosine is far below
what the centroid's own texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.text_arrays import LOWER, row_chunks

DIMENSIONS = 4096  # a power of two
GRAMS = (1, 2, 3, 4)
CENTROIDS = 3
SAMPLE_ROWS = 600  # labelled texts per language that a model is fitted on, about
UNKNOWN = "und"
REJECT_SHARE = 0.5  # of the cosine that all but one in a hundred training texts reach
_BLOCK_ROWS = 512

# Letters stay; digits, marks and white space become one separator.
_SYMBOL = np.where(((LOWER >= 97) & (LOWER <= 122)) | (np.arange(256) >= 128), LOWER, 32).astype(np.uint32)


class LanguageModel(NamedTuple):
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # unit vectors, one for each row
    weights: np.ndarray  # inverse document frequencies
    least: np.ndarray  # cosine below which a centroid rejects


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed byte n-grams, a row for each text."""
    n = len(offsets) - 1
    symbols = _SYMBOL[data]
    text = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    total = np.zeros(n * DIMENSIONS, np.int64)
    code = np.zeros(len(symbols), np.uint32)
    for size in range(1, max(GRAMS) + 1):
        code = (code[:len(symbols) - size + 1] << np.uint32(8)) | symbols[size - 1:]
        if size in GRAMS and len(code):
            place = ((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
            whole = text[:len(code)] == text[size - 1:]
            total += np.bincount((text[:len(code)] * DIMENSIONS + place)[whole], minlength=len(total))
    return total.reshape(n, DIMENSIONS)


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts).astype(np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for rows, data, offsets in row_chunks(batches, "text"):
        for at in range(0, rows.num_rows, _BLOCK_ROWS):
            part = offsets[at:at + _BLOCK_ROWS + 1]
            yield rows.slice(at, _BLOCK_ROWS), gram_counts(data[part[0]:part[-1]], part - part[0])


def _sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, counts in _blocks(batches):
        small = np.minimum(counts, 65535).astype(np.uint16)
        yield pa.record_batch([rows.column("lang"), pa.array([x.tobytes() for x in small], pa.binary())],
                              ["lang", "counts"])


def cluster(vectors: np.ndarray, k: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit-length centroids of unit vectors and each vector's own; starts
    from vectors that are far from each other, so it has no random part."""
    mean = vectors.mean(0)
    chosen = [int((vectors @ mean).argmax())]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(1).argmin()))
    centroids = vectors[chosen]
    for _ in range(steps):
        own = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[own == j].sum(0) if (own == j).any() else centroids[j] for j in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids, (vectors @ centroids.T).argmax(1)


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit centroids on columns text and lang.

    Takes about ``sample_rows`` different texts of each language, chosen by
    a hash of the text and used in full; however often a text is repeated,
    it counts once, which bounds what reaches the driver. Rows without text
    or language are left out; no rows give an empty model.
    """
    usable = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.xxhash64("text", F.lit(1)).alias("text_id"))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("text_id").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / n))])
    sample = usable.where(F.pmod("text_id", F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    sample = sample.dropDuplicates(["lang", "text_id"]).select("text", "lang")
    got = sample.mapInArrow(_sample_vectors, "lang string, counts binary").toArrow()
    counts = np.frombuffer(b"".join(got["counts"].to_pylist()), np.uint16).reshape(-1, DIMENSIONS)
    langs = np.array(got["lang"].to_pylist(), dtype=object)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    names, centroids, least = [], [], []
    for lang in sorted(set(langs)):
        vectors = unit_vectors(counts[langs == lang], weights)
        found, own = cluster(vectors, CENTROIDS)
        near = (vectors * found[own]).sum(1)
        names += [lang] * len(found)
        centroids.append(found)
        least += [REJECT_SHARE * float(np.quantile(near, 0.01))] * len(found)
    return LanguageModel(names, np.concatenate(centroids), weights, np.array(least))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``documents`` with lang_pred, score and rejected.

    Only the column text is read. A text that is null or has no letter, and
    any text under an empty model, gets `und`, 0.0 and true. score is the
    cosine to the nearest centroid; rejected marks texts too far from it.
    """
    schema = documents.drop("lang_pred", "score", "rejected", "has_letter")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centroids, weights, least = shared.value
        languages = np.array([*languages, UNKNOWN], dtype=object)
        for rows, counts in _blocks(batches):
            known = rows.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & (len(centroids) > 0)
            cosine = unit_vectors(counts, weights) @ centroids.T if len(centroids) else np.zeros((len(known), 1))
            best = cosine.argmax(1)
            score = np.where(known, np.clip(cosine.max(1), 0, 1), 0.0).astype(np.float64)
            far = ~known if not len(centroids) else ~known | (score < least[best])
            names = [n for n in rows.schema.names if n != "has_letter"]
            yield pa.record_batch([*(rows.column(n) for n in names),
                                   pa.array(languages[np.where(known, best, -1)], pa.string()),
                                   pa.array(score), pa.array(far)], [*names, "lang_pred", "score", "rejected"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.schema)
    return schema.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(
        predict, f"{fields}, lang_pred string, score double, rejected boolean")


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """The documents without those in no language that their labels know."""
    found = identify_languages(documents.select("doc_id", "text"), learn_languages(documents))
    known = found.where("not rejected").select(F.col("doc_id").alias("__known")).distinct()
    return documents.join(known, documents["doc_id"].eqNullSafe(F.col("__known")), "left_semi")
