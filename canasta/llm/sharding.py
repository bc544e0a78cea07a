"""Resharding a corpus while moving as few bytes as possible.

Old shard sizes and new capacities make a minimum-cost flow problem: what
stays in its shard is free, what moves costs its bytes. The flow says how
many bytes go from each old shard to each new one. Inside an old shard,
documents stand in blocks of similar size, the largest first; each flow
takes the next stretch of them, so a shard's total is off by no more than
the small documents at its stretches' ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canasta.llm.numbering import numbered
from canasta.session import materialize

ROW_BYTES = 16  # what a document takes besides its text
ROWS_PER_FILE = 100_000  # of a shard that is written again


def cheapest_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Units to send from each source to each target at the least total
    cost. Capacities must hold the supply. Sends along the cheapest path
    that is left, undoing earlier choices where that is cheaper."""
    left, room = supply.astype(np.int64), capacity.astype(np.int64)
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        source = np.where(left > 0, 0.0, np.inf)  # cost to reach each source and target
        target = np.full(len(room), np.inf)
        via, came = np.full(len(source), -1), np.full(len(room), -1)
        while True:  # only strictly cheaper ways replace one, so paths have no circles
            reach = source[:, None] + cost
            better = reach.min(0) < target - 1e-9
            came = np.where(better, reach.argmin(0), came)
            target = np.where(better, reach.min(0), target)
            back = np.where(flow > 0, target - cost, np.inf)
            shorter = back.min(1) < source - 1e-9
            if not shorter.any():
                break
            via = np.where(shorter, back.argmin(1), via)
            source = np.where(shorter, back.min(1), source)
        end = int(np.where(room > 0, target, np.inf).argmin())
        path, at, most = [], end, room[end]
        while True:
            i = int(came[at])
            path.append((i, at, 1))
            if via[i] < 0:
                break
            at = int(via[i])
            path.append((i, at, -1))
            most = min(most, flow[i, at])
        n = int(min(most, left[i]))
        for a, b, sign in path:
            flow[a, b] += sign * n
        left[i] -= n
        room[end] -= n
    return flow


def equal_capacities(total: int, n_shards: int) -> np.ndarray:
    return np.full(n_shards, total // n_shards) + (np.arange(n_shards) < total % n_shards)


def reshard(rows: DataFrame, n_shards: int, order: list[str]) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1, near equal bytes) and ``slot`` (from 0 in each
    shard) to a written table with columns size and old_shard (int).

    ``order`` names columns that tell rows apart; rows they do not tell
    apart are interchangeable. Only one total for each old shard reaches
    the driver."""
    spark = rows.sparkSession
    sizes = {r["old_shard"]: r["bytes"] for r in rows.groupBy("old_shard").agg(F.sum("size").alias("bytes")).collect()}
    old = sorted(sizes)
    supply = np.array([sizes[s] for s in old], np.int64)
    cost = np.array([[float(s != t) for t in range(n_shards)] for s in old]).reshape(len(old), n_shards)
    flow = cheapest_flow(supply, equal_capacities(int(supply.sum()), n_shards), cost)
    moves = []
    for i, shard in enumerate(old):
        at = 0
        for target in sorted(np.flatnonzero(flow[i]), key=lambda t: t != shard):  # what stays takes the large documents
            moves.append((shard, at, at + int(flow[i, target]), int(target)))
            at += int(flow[i, target])
    plan = spark.createDataFrame(pa.table(
        {n: pa.array([m[k] for m in moves], pa.int64()) for k, n in enumerate(("_old", "_from", "_to", "shard"))}))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_class", -F.floor(F.log2(F.greatest("size", F.lit(1))))).withColumn(
        "_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    block = ["old_shard", "_class", "_part"]
    blocks = dealt.groupBy(*block).agg(F.sum("size").alias("_bytes"))
    blocks = blocks.withColumn("_begin", F.sum("_bytes").over(
        Window.partitionBy("old_shard").orderBy("_class", "_part")) - F.col("_bytes")).drop("_bytes")
    end = F.sum("size").over(Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    # The middle of a document decides, so that errors at both ends of a stretch cancel out.
    middle = dealt.withColumn("_end", end).join(blocks, block).withColumn(
        "_at", F.col("_begin") + F.col("_end") - F.ceil(F.col("size") / 2))
    placed = middle.join(F.broadcast(plan), (F.col("old_shard") == F.col("_old")) & (F.col("_at") >= F.col("_from"))
                         & (F.col("_at") < F.col("_to"))).select(*rows.columns, F.col("shard").cast("int").alias("shard"))
    return numbered(materialize(placed, "placed"), ["shard"], order, "slot")


def write_changed_shards(documents: DataFrame, placed: DataFrame, folder: str, key: Sequence[str] = ("doc_id",)) -> list[int]:
    """Write the shards that gain or lose documents, as shard=N folders of
    a new ``folder``, and return the shards whose files can stay as they are.

    ``placed`` has the key, old_shard, shard and slot of each document. The
    key's columns tell all rows apart; they may be null. Columns of
    ``documents`` called shard or slot are replaced."""
    moved = placed.where("shard <> old_shard")
    changed = {r[0] for r in moved.select("shard").union(moved.select("old_shard")).distinct().collect()}
    where = placed.where(F.col("shard").isin(*changed)).select(*[F.col(c).alias(f"_at_{c}") for c in key], "shard", "slot")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in key))
    rows = documents.drop("shard", "slot").join(where, same).drop(*[f"_at_{c}" for c in key])
    rows.repartition("shard", F.floor(F.col("slot") / ROWS_PER_FILE)).write.partitionBy("shard").parquet(
        folder, compression="zstd")
    return sorted({r[0] for r in placed.select("shard").distinct().collect()} - changed)


def _described(documents: DataFrame, old_shards: int, others: Sequence[str]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(old_shards)).cast("int").alias("old_shard"), *others)


def shard_documents(documents: DataFrame, n_shards: int = 40, old_shards: int = 32, key: Sequence[str] = ()) -> DataFrame:
    """Spread documents now sharded by source over ``n_shards`` equal shards.

    Takes doc_id, text and source (null: a source of its own). Returns
    doc_id, size (UTF-8 bytes and ROW_BYTES), text_crc32, old_shard, the
    columns of ``key``, shard and slot; a null text has no bytes."""
    rows = _described(documents, old_shards, key)
    return reshard(materialize(rows, "documents"), n_shards, [*(key or ("doc_id", "text_crc32"))])


def rewrite_shards(documents: DataFrame, folder: str, key: Sequence[str], n_shards: int = 40, old_shards: int = 32) -> DataFrame:
    """Spread documents over equal shards, write the changed ones into a new
    ``folder`` and return what shard_documents() does, for these shards as
    read back from the files.

    The columns of ``key`` tell all rows apart, ids that are null or repeat
    included: for a table in files, their ``_metadata`` (path and row index)."""
    placed = materialize(shard_documents(documents, n_shards, old_shards, key), "placed-documents")
    kept = write_changed_shards(documents, placed, folder, key)
    fields = [f for f in documents.schema if f.name not in ("shard", "slot")]
    written = documents.sparkSession.read.schema(T.StructType(
        [*fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])).parquet(folder)
    return _described(written, old_shards, [*key, "shard", "slot"]).unionByName(
        placed.where(F.col("shard").isin(*kept)))
