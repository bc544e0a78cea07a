"""Packing documents into few training sequences of fixed length.

How documents share sequences depends on their lengths alone, and there
are only as many lengths as a sequence has tokens. So the plan is made on
the number of pieces of each length: pieces longer than a third of a
sequence come first, at most two to a sequence, each with the longest
partner that fits; shorter ones then go, longest first, where the
smallest gap holds them. A plan is a short list of ranges ("the next 500
pieces of 300 tokens go to sequences 7000 to 7499, behind 700 tokens"),
and pieces find their places by their number among those of their length.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.numbering import numbered
from canasta.session import materialize

CAPACITY = 1024
END_ID = 2
LONG_SPACE = 10_000  # characters
# How the tokenizer's vocabulary cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Placement(NamedTuple):
    """Pieces ``first_piece`` on, of one length, in sequences ``first_sequence`` on."""

    length: int
    first_piece: int
    n: int
    first_sequence: int
    offset: int


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Place ``lengths[n]`` pieces of n tokens each."""
    left = {n: c for n, c in lengths.items() if c}
    placed = dict.fromkeys(left, 0)
    gaps: dict[int, list[list[int]]] = {}  # by free tokens: ranges of sequences [first, count]
    plan: list[Placement] = []
    sequences = 0

    def place(length: int, first: int, n: int, offset: int) -> None:
        plan.append(Placement(length, placed[length], n, first, offset))
        placed[length] += n
        left[length] -= n

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= capacity - length and left[n] > (n == length)), None)
            n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, sequences, n, 0)
            if partner:
                place(partner, sequences, n, length)
            gaps.setdefault(capacity - length - (partner or 0), []).append([sequences, n])
            sequences += n
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            free = min((g for g, ranges in gaps.items() if g >= length and ranges), default=None)
            if free is None:
                free, opened = capacity, -(-left[length] // (capacity // length))
                gaps[free] = [[sequences, opened]]
                sequences += opened
            ranges = gaps[free]
            first, count = ranges[-1]
            n = min(count, left[length])
            place(length, first, n, capacity - free)
            gaps.setdefault(free - length, []).append([first, n])
            if n == count:
                ranges.pop()
            else:
                ranges[-1] = [first + n, count - n]
    return plan


def text_encoder(folder: str) -> Callable[[str], list[int]]:
    """Function from a text to its token ids; names of the tokenizer's
    special tokens count as these tokens. Texts with very long white space
    overrun the fast encoder's stack and go to a slower one."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @cache
    def slow() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return slow().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def token_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize each text, close it with END_ID and cut those longer than
    a sequence from their end: the first piece takes what is left over.
    Returns doc_id, piece, start, length and ids, the tokens as bytes of
    little-endian unsigned 32-bit numbers."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_dir)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                doc, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(rows.column("text").to_pylist()):
                    tokens = np.array([*encode(text or ""), END_ID], "<u4")
                    first = (len(tokens) - 1) % capacity + 1
                    edges = [0, *range(first, len(tokens) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        doc.append(i), piece.append(k), start.append(a), length.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                yield pa.record_batch(
                    [rows.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to a written table of pieces with
    columns doc_id, piece, start and length."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = spark.createDataFrame(
        pa.table({name: pa.array(column, pa.int64()) for name, column in
                  zip(("_length", "_first", "_n", "_sequence", "offset"), zip(*plan_sequences(counts, capacity)))}
                 if counts else {n: pa.array([], pa.int64()) for n in ("_length", "_first", "_n", "_sequence", "offset")}))
    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    rows = numbered(pieces, ["length"], order, "_number")
    # The plan has a few ranges for each length a sequence can hold.
    return rows.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_first"))
                     & (F.col("_number") < F.col("_first") + F.col("_n"))).withColumn(
        "sequence_id", F.col("_sequence") + F.col("_number") - F.col("_first")).drop(
        "_length", "_first", "_n", "_sequence", "_number")


def pack_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all texts (null: empty) into sequences of ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece, start (tokens of the
    document before it), length, ids_crc32, sequence_id and offset.
    Repeated rows are packed each on their own."""
    pieces = materialize(token_pieces(documents, tokenizer_dir, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
                         "token-pieces")
    return assign_sequences(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id and ids, the pieces'
    tokens in order. ``pieces`` comes from token_pieces()."""
    placed = pieces.join(packed.select("doc_id", "piece", "sequence_id", "offset").distinct(), ["doc_id", "piece"])
    return placed.groupBy("sequence_id").agg(
        F.expr("array_join(transform(array_sort(collect_list(struct(offset, hex(ids)))), x -> x.col2), '')").alias("hex")
    ).select("sequence_id", F.unhex("hex").alias("ids"))
