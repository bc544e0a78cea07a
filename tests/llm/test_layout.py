import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from canasta.llm.packing import CAPACITY, END_ID, pack_documents, plan_sequences, token_pieces, token_sequences
from canasta.llm.sharding import cheapest_flow, equal_capacities, rewrite_shards, shard_documents, write_changed_shards
from canasta.session import materialize, scratch_path
from tests.llm.common import ODD, documents, prose


@pytest.mark.parametrize("seed", range(5))
def test_plans_place_every_piece_once_and_leave_few_gaps(seed):
    rng = random.Random(seed)
    lengths = Counter(min(100, int(rng.paretovariate(1.1) * 5)) for _ in range(3000))
    used, placed = defaultdict(list), Counter()
    for p in plan_sequences(lengths, 100):
        assert p.first_piece == placed[p.length]
        placed[p.length] += p.n
        for s in range(p.first_sequence, p.first_sequence + p.n):
            used[s].append((p.offset, p.length))
    assert placed == lengths
    for parts in used.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    total = sum(n * c for n, c in lengths.items())
    assert len(used) <= 1.02 * total / 100 + 1


def test_pieces_make_up_the_tokenized_texts(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [(i, prose(i, 5 + 40 * i)) for i in range(30)] + [(70, "<|endoftext|> it's 12  a\n\n b"),
                                                             (71, "a <|endoftext|>" + " " * 1_200_000 + "b")] + ODD
    frame = documents(spark, texts)
    packed = pack_documents(frame, folder)
    found = defaultdict(Counter)
    for r in packed.collect():
        found[r.doc_id][(r.start, r.length, r.ids_crc32)] += 1
    for i, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        first = (len(ids) - 1) % CAPACITY + 1
        edges = [0, *range(first, len(ids) + 1, CAPACITY)]
        want = {(a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b]))) for a, b in zip(edges, edges[1:])}
        assert set(found[i]) == want
    once = frame.dropDuplicates(["doc_id"]).where("doc_id is not null")
    sequences = token_sequences(token_pieces(once, folder), pack_documents(once, folder))
    assert sequences.selectExpr("max(length(ids)) <= 4096").first()[0]
    assert pack_documents(frame.limit(0), folder).count() == 0


def test_flow_moves_the_least(spark):
    supply, capacity = np.array([10, 0, 5]), np.array([5, 4, 6])
    cost = 1.0 - np.eye(3)
    flow = cheapest_flow(supply, capacity, cost)
    assert flow.sum(1).tolist() == supply.tolist() and (flow.sum(0) <= capacity).all() and (flow * cost).sum() == 5
    cost = np.array([[1.0, 2.0], [1.0, 9.0]])  # the second source needs the first target
    assert cheapest_flow(np.array([3, 3]), np.array([3, 3]), cost).tolist() == [[0, 3], [3, 0]]


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(3)
    texts = [(i, "é" * rng.randrange(200)) for i in range(1000, 5000)] + ODD
    frame = documents(spark, texts)
    rows = shard_documents(frame, n_shards=10).collect()
    sizes, slots, by_id = Counter(), defaultdict(list), dict(texts)
    for r in rows:
        text = (by_id[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and set(sizes) == set(range(10))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows if r.doc_id != 905) + 15016
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert equal_capacities(11, 3).tolist() == [4, 4, 3]
    assert shard_documents(frame.limit(0)).count() == 0


def test_only_changed_shards_are_written(spark):
    frame = documents(spark, [(i, "x" * 10) for i in range(30)])
    placed = spark.createDataFrame([(i, i % 3, 3 if i % 3 == 2 and i > 20 else i % 3, i) for i in range(30)],
                                   "doc_id long, old_shard int, shard int, slot long")
    folder = scratch_path(spark, "shards")
    assert write_changed_shards(frame, materialize(placed, "placed"), folder) == [0, 1]
    written = spark.read.parquet(folder)
    assert {r.shard: r["count"] for r in written.groupBy("shard").count().collect()} == {2: 7, 3: 3}


def test_rewritten_shards_hold_every_row_once(spark):
    texts = [(i, "y " * (10 * (i % 90))) for i in range(300)] + [(None, "no id"), (None, "no id"), (None, None), (7, "other text")] + ODD
    table = materialize(documents(spark, texts).withColumn("slot", F.lit("clash")), "texts").select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    folder = scratch_path(spark, "shards")
    rows = rewrite_shards(table, folder, ["file", "row"], n_shards=5, old_shards=3).collect()
    assert Counter((r.doc_id, r.text_crc32) for r in rows) == Counter((i, zlib.crc32((t or "").encode())) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 5 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    written = spark.read.parquet(folder)
    assert Counter((r.doc_id, r.text) for r in written.collect()) == Counter(texts)
    assert rewrite_shards(table.limit(0), scratch_path(spark, "shards"), ["file", "row"]).count() == 0
