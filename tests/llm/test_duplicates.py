import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from canasta.llm.components import connected_components
from canasta.llm.near_duplicates import keep_one_of_each, near_duplicates
from canasta.llm.repeated_passages import MIN_WORDS, repeated_passages, without_repeated_passages
from canasta.llm.text_arrays import run_hashes, split_words
from tests.llm.common import ODD, documents, prose, words


def edited(text, n, seed):
    rng, parts = random.Random(seed), text.split()
    for i in rng.sample(range(len(parts)), n):
        parts[i] = f"edit{seed}x{i}"
    return " ".join(parts)


def test_words_are_hashed_by_value_and_stay_inside_their_text():
    texts = ["Ab cd", "ef", "", "  AB\tcd ", "cdef"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = split_words(data, np.cumsum([0] + [len(t) for t in texts]))
    assert np.diff(found.first).tolist() == [2, 1, 0, 2, 1]
    assert (found.hashes[:2] == found.hashes[3:5]).all() and len(set(found.hashes.tolist())) == 4
    runs = run_hashes(np.tile(found.hashes[:3], 4), 7)
    assert len(runs) == 6 and runs[0] == runs[3] != runs[1]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10)] + [(50, 40 + i) for i in range(9)] + [(70, 71), (71, 70), (80, 80)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(11), 0), **dict.fromkeys([*range(40, 49), 50], 40), 70: 70, 71: 70}


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 150)
    texts = [(i, prose(i + 10, 60)) for i in range(20)]
    texts += [(100 + i, edited(base, i % 4, i)) for i in range(40)] + [(99, base), (200, base.upper()), (201, "one two"), (202, "One  two")]
    rows = near_duplicates(documents(spark, texts + ODD)).collect()
    sets = {i: frozenset(tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))) if (w := words(t)) else frozenset()
            for i, t in texts + ODD}
    group = {i: i for i in sets if i is not None}
    for _ in range(len(texts)):  # the smallest id moves along links
        for a, b in combinations(group, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    assert len(rows) == len(texts + ODD)
    for r in rows:
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == (None if r.doc_id is None else group[r.doc_id])
        assert r.kept == (r.doc_id == r.component_id)
    kept = keep_one_of_each(documents(spark, texts + ODD))
    assert kept.columns == documents(spark, []).columns
    assert kept.where("doc_id between 99 and 200").count() == len({group[i] for i in group if 99 <= i <= 200})


def test_links_between_pages_of_one_template(spark):
    """Any two pages share a little less than it takes, but for some pairs and chains."""
    template = prose(3, 500, 10**6)
    own = {i: prose(1000 + i, 50, 10**6) for i in range(200)}
    links = [(i, i + 100) for i in range(20)] + [(30, 31), (31, 32), (32, 33)]
    for a, b in links:  # b's own part is a's but for a few words
        own[b] = own[a] + f" more{b}"
    texts = [(i, f"{template} {t}") for i, t in own.items()]
    sets = {i: set(zip(*(words(t)[k:] for k in range(5)))) for i, t in texts}
    similar = {(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert set(links) <= similar and len(similar) < 30
    want = {i: i for i in own} | {b: a for a, b in links[:20]} | dict.fromkeys((31, 32, 33), 30)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()} == want


def test_one_of_repeated_rows_is_kept(spark):
    texts = [(1, prose(1, 30))] * 5 + [(2, prose(1, 30)), (3, "a b"), (3, "c d")] + [(None, "x y")] * 2 + [(4, None)] * 2
    kept = keep_one_of_each(documents(spark, texts)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([
        (1, prose(1, 30)), (3, "a b"), (3, "c d"), (0, "x y"), (4, "")])


def test_repeated_passages_equal_shared_windows(spark):
    shared, short = prose(5, 51, 10**6), prose(6, MIN_WORDS - 1, 10**6)
    texts = [(i, f"{prose(20 + i, 40 + i)} {shared if i % 3 == 0 else short} {prose(60 + i, 30)}") for i in range(12)]
    texts += [(50, prose(99, 300)), (51, prose(99, 300)), (52, prose(7, 80) + " " + prose(7, 80))]
    got = defaultdict(set)
    for r in repeated_passages(documents(spark, texts + ODD)).collect():
        got[r.doc_id] |= set(range(r.start_word, r.start_word + r.n_words))
    want = shared_words(texts)
    assert got == want and set(want) == {3, 6, 9, 51}


def shared_words(texts):
    """Word places of each text inside a passage that a text with a smaller id has too."""
    first, found = {}, defaultdict(set)
    for i, t in sorted(texts):
        w = words(t)
        for j in range(len(w) - MIN_WORDS + 1):
            if first.setdefault(tuple(w[j:j + MIN_WORDS]), i) < i:
                found[i] |= set(range(j, j + MIN_WORDS))
    return found


def test_variants_of_a_passage_hide_no_repeat(spark):
    """In each group one text has part of a passage, two have all of it, and others vary its ends."""
    texts = []
    for g in range(60):
        passage, rng = prose(500 + g, 52, 10**6).split(), random.Random(g)
        parts = [passage[:45], passage, passage, passage[7:], passage[rng.randrange(20):], passage[:rng.randrange(30, 52)]]
        texts += [(10 * g + k, " ".join([prose(10**4 + 10 * g + k, 20, 10**6), *part, prose(2 * 10**4 + 10 * g + k, 20, 10**6)]))
                  for k, part in enumerate(parts)]
    got = defaultdict(set)
    for r in repeated_passages(documents(spark, texts)).collect():
        got[r.doc_id] |= set(range(r.start_word, r.start_word + r.n_words))
    assert got == shared_words(texts) and len(got) >= 60


def test_cutting_keeps_one_copy_and_every_other_word(spark):
    shared = prose(5, 60, 10**6)
    texts = [(1, f"a b {shared} c"), (2, f"d\n{shared} e é"), (3, shared)] + ODD
    frame = documents(spark, texts)
    out = without_repeated_passages(frame)
    got = {(r.doc_id, r.text): r for r in out.collect()}
    assert out.schema == frame.schema
    assert {k[1] for k in got if k[0] in (1, 2, 3)} == {f"a b {shared} c", "d\ne é"}
    assert got[(2, "d\ne é")].n_chars == 5
    assert out.count() == len(texts) - 1  # only the text that was nothing but a repeat goes


def test_empty_tables(spark):
    none = documents(spark, [])
    for run in (near_duplicates, keep_one_of_each, repeated_passages, without_repeated_passages):
        assert run(none).count() == 0
