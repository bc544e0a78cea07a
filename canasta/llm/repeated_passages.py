"""Passages that repeat across documents, found with sparse suffix arrays.

Of all suffixes of a text only those at minimiser positions are kept: in
each window of positions, the one whose next ANCHOR_WORDS words hash
lowest. Any passage of MIN_WORDS words holds a whole window, so two texts
that share one keep the same suffix inside it. Sorted by those words, equal
suffixes are neighbours. Around them, matches are extended to the left and
to the right: each passage of MIN_WORDS words that has the suffix as its
minimiser is compared with its neighbours in sorted order, and passages that
overlap are joined. A passage is found however many variants of it there are.

Words are as in text_arrays. Repeats inside a single text are left alone.
The text whose document has the smallest id keeps a passage; equal texts
are compared once, so large groups of copies cost no more than one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta.llm.text_arrays import row_chunks, run_hashes, split_words
from canasta.session import materialize

MIN_WORDS = 50
ANCHOR_WORDS = 25
WINDOW = MIN_WORDS - ANCHOR_WORDS + 1  # at most 32, see minimisers()

# Names no input column is likely to have.
_SPANS, _OWNER = "__repeated_spans", "__spans_of"
_SPACE = " \t\n\v\f\r"


def minimisers(anchors: np.ndarray, first: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each passage of MIN_WORDS words inside one text starts, and the
    position in its window with the lowest anchor hash."""
    if len(anchors) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(anchors), dtype=np.uint64)
    low, length = (anchors & ~np.uint64(31)) | (at & np.uint64(31)), 1
    while 2 * length <= WINDOW:
        low, length = np.minimum(low[:-length], low[length:]), 2 * length
    low = np.minimum(low[:len(anchors) - WINDOW + 1], low[WINDOW - length:])
    text = np.repeat(np.arange(len(n_words)), n_words)[:len(low)]
    starts = np.flatnonzero(np.arange(len(low)) + MIN_WORDS <= first[1:][text])
    return starts, starts + (((low[starts] & np.uint64(31)).astype(np.int64) - starts) & 31)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept suffixes, and one row with a null anchor for each text's length."""
    for rows, data, offsets in row_chunks(batches, "text"):
        words = split_words(data, offsets)
        n_words = np.diff(words.first)
        anchors = run_hashes(words.hashes, ANCHOR_WORDS)
        at = np.unique(minimisers(anchors, words.first, n_words)[1])
        text = np.searchsorted(words.first, at, "right") - 1
        ids = rows.column("text_id").to_numpy(zero_copy_only=False)
        yield pa.record_batch([
            pa.concat_arrays([pa.array(anchors[at].view(np.int64)), pa.nulls(len(ids), pa.int64())]),
            pa.array(np.concatenate([ids[text], ids])),
            pa.array(np.concatenate([at - words.first[text], n_words]).astype(np.int32))],
            ["anchor", "text_id", "at"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all passages of MIN_WORDS words whose minimiser is a listed suffix."""
    for rows, data, offsets in row_chunks(batches, "text"):
        words = split_words(data, offsets)
        lists = rows.column("at")
        counts = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)
        listed = np.zeros(len(words.hashes) + 1, bool)
        listed[lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)] = True
        starts, at = minimisers(run_hashes(words.hashes, ANCHOR_WORDS), words.first, np.diff(words.first))
        starts = starts[listed[at]]
        text = np.searchsorted(words.first, starts, "right") - 1
        yield pa.record_batch(
            [pa.array(run_hashes(words.hashes, MIN_WORDS)[starts].view(np.int64)), rows.column("doc_id").take(pa.array(text)),
             rows.column("text_id").take(pa.array(text)), pa.array((starts - words.first[text]).astype(np.int32))],
            ["passage", "doc_id", "text_id", "start"])


def _text_spans(texts: DataFrame, firsts: DataFrame, suffixes: DataFrame, id_type: str) -> DataFrame:
    """Merged spans (text_id, start, end, first_id) that an earlier text holds too."""
    place = F.struct("text_id", "at")
    kept = suffixes.where("anchor is not null")
    # Written first, so that both sides of the join come from plain scans and hot anchors can be split.
    repeated = materialize(kept.groupBy("anchor").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                           .where("low <> high").select("anchor"), "repeated-anchors")
    wanted = (kept.join(repeated, "anchor", "left_semi")
              .groupBy("text_id").agg(F.collect_set("at").alias("at"))
              .join(firsts.select("text_id", F.col("first_id").alias("owner")), "text_id"))
    # One document of each text is enough; null ids count as ids here.
    passages = materialize(
        texts.join(wanted, "text_id").where(F.col("doc_id").eqNullSafe(F.col("owner")))
        .select("doc_id", "text_id", "text", "at")
        .mapInArrow(_passages, f"passage long, doc_id {id_type}, text_id long, start int"), "passages")
    # Equal passages are neighbours when sorted; the first of them stays. Written for the same reason.
    holder = F.struct("doc_id", "text_id")
    first = materialize(passages.groupBy("passage").agg(F.min(holder).alias("f"), F.max(holder).alias("last"))
                        .where("f <> last").select("passage", "f"), "first-passages")
    return passages.join(first, "passage").where("text_id <> f.text_id").select(
        "text_id", "start", (F.col("start") + MIN_WORDS).alias("end"), F.col("f.doc_id").alias("first_id")).transform(_merged)


def _merged(spans: DataFrame) -> DataFrame:
    """Join overlapping and touching spans of each text."""
    order = Window.partitionBy("text_id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.groupBy("text_id", "start", "end").agg(F.min("first_id").alias("first_id"))
    return (spans.withColumn("opens", (F.coalesce(before, F.lit(-1)) < F.col("start")).cast("int"))
            .withColumn("part", F.sum("opens").over(order))
            .groupBy("text_id", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                            F.min("first_id").alias("first_id")).drop("part"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Spans of at least MIN_WORDS words that another document holds too.

    Takes columns doc_id and text and returns one row for each span:
    doc_id, start_word, n_words and first_id, a document with a smaller id
    that has the passage (its smallest, if the texts are equal). The
    document that keeps a passage has no row for it. Null, empty and short
    texts have none; rows that repeat a doc_id and its text share theirs.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_id")).where("text is not null")
    suffixes = materialize(texts.select("text_id", "text").mapInArrow(
        _suffixes, "anchor long, text_id long, at int"), "anchors")
    ids = texts.select("doc_id", "text_id")
    firsts = ids.groupBy("text_id").agg(F.min("doc_id").alias("first_id"))
    spans = _text_spans(texts, firsts, suffixes, id_type)
    lengths = suffixes.where(f"anchor is null and at >= {MIN_WORDS}").select("text_id", F.col("at").alias("n_words")).distinct()
    owned = ids.distinct().join(firsts, "text_id")
    copies = (owned.where("not doc_id <=> first_id").join(lengths, "text_id")
              .select("doc_id", F.lit(0).alias("start_word"), "n_words", "first_id"))
    parts = owned.where("doc_id <=> first_id").drop("first_id").join(spans, "text_id").select(
        "doc_id", F.col("start").alias("start_word"), (F.col("end") - F.col("start")).alias("n_words"), "first_id")
    return copies.union(parts)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text of rows with spans by what is left of it."""
    for rows, data, offsets in row_chunks(batches, "text"):
        columns = {n: rows.column(n) for n in rows.schema.names if n != _SPANS}
        listed = rows.column(_SPANS).to_pylist()
        stays = np.ones(len(listed), bool)
        changed = {i: spans for i, spans in enumerate(listed) if spans}
        if changed:
            texts = rows.column("text").to_pylist()
            for i, spans in changed.items():
                raw = data[offsets[i]:offsets[i + 1]]
                words = split_words(raw, np.array([0, len(raw)]))
                keep = np.ones(len(raw), bool)
                for start, n_words in ((s["start_word"], s["n_words"]) for s in spans):
                    end = start + n_words
                    keep[words.starts[start]:words.starts[end] if end < len(words.starts) else len(raw)] = False
                texts[i] = raw[keep].tobytes().decode()
                stays[i] = bool(texts[i].strip(_SPACE))
            columns["text"] = pa.array(texts, columns["text"].type)
            if "n_chars" in columns:
                counts = columns["n_chars"].to_pylist()
                for i in changed:
                    counts[i] = len(texts[i])
                columns["n_chars"] = pa.array(counts, columns["n_chars"].type)
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns)).filter(pa.array(stays))


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents without passages that an earlier document holds.

    All columns stay; n_chars, if there is one, counts the new text. A
    document goes only if the cut leaves nothing but white space."""
    spans = repeated_passages(documents).groupBy(F.col("doc_id").alias(_OWNER)).agg(
        F.collect_list(F.struct("start_word", "n_words")).alias(_SPANS))
    joined = documents.join(spans, documents["doc_id"].eqNullSafe(F.col(_OWNER)), "left").drop(_OWNER)
    return joined.mapInArrow(_cut, documents.schema)
