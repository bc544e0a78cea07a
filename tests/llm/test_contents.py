import base64
import hashlib
import re
import time
from collections import Counter, defaultdict

import pytest

from canasta.llm.contamination import build_index, find_contamination, proximity_matches, without_contaminated
from canasta.llm.fingerprints import changed_paragraphs, fingerprint_versions
from canasta.llm.main_text import extract_main_text, main_text
from canasta.llm.warc_bundles import read_bundles, read_record, write_bundles
from canasta.session import scratch_path
from tests.llm.common import ODD, documents, prose

PAGES = "page_id long, url string, html string"


def test_contamination_equals_window_lookup(spark):
    item = prose(1, 25)
    items = [("a", item), ("b", "Short one"), ("c", None), ("d", "!!"), (None, prose(2, 12)), ("e", "rare"), ("f", item[:90])]
    texts = [(1, f"x {item} y"), (2, " ".join(item.split()[3:13]).upper()), (3, " ".join(item.split()[3:12])),
             (4, "a short, ONE; short one"), (5, prose(2, 12)), (6, "rare rare"), (7, item.split()[-1]), (8, item * 2)]
    tests = spark.createDataFrame(items, "item_id string, text string")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for name, text in items:
        w = plain(text)
        for j in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[j:j + 10])].add(name)
    frame = documents(spark, texts + ODD)
    by_id = dict(texts + ODD)
    for r in find_contamination(frame, tests).collect():
        w, hit, names = plain(by_id[r.doc_id]), set(), set()
        for size in {len(k) for k in windows}:
            for j in range(len(w) - size + 1):
                if found := windows.get(tuple(w[j:j + size])):
                    hit |= set(range(j, j + size))
                    names |= found
        digest = hashlib.sha256(",".join(sorted(n for n in names if n)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(w), len(hit), len(names), digest, bool(hit))
    clean = without_contaminated(frame, tests)
    assert clean.columns == frame.columns and clean.where("doc_id < 10").count() == 2
    assert find_contamination(frame, tests.limit(0)).where("contaminated").count() == 0
    assert find_contamination(frame.limit(0), tests).count() == 0


def test_terms_near_each_other(spark):
    texts = [(1, "alpha x beta y gamma"), (2, "alpha " + "x " * 50 + "beta gamma"), (3, "gamma alpha q beta"), (4, "beta gamma"),
             (5, "solo"), (6, "alpha " * 300 + "beta gamma"), (6, "alpha " * 300 + "beta gamma")]
    texts += [(100 + i, prose(i, 60, 12)) for i in range(40)]
    items = [("i", "alpha beta gamma alpha"), ("one", "solo solo"), ("none", "absent alpha"), ("p", prose(3, 8, 12)), ("q", prose(4, 8, 12))]
    frame, tests = documents(spark, texts + ODD), spark.createDataFrame(items, "item_id string, text string")
    counts = Counter(w for _, t in texts + ODD for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()))

    def near(text, item, within):
        terms = sorted(set(item.split()), key=lambda w: (counts[w], w))[:3]
        w = text.split()
        return any(set(terms) <= set(w[max(0, i - within):i + within + 1]) for i, x in enumerate(w) if x == terms[0])

    want = {(i, name) for i, t in texts for name, item in items if near(t, item, 10)}
    index = build_index(frame, tests)
    ids = index.postings.select("doc", "doc_id").distinct()
    found = [tuple(r) for r in proximity_matches(index, within=10).join(ids, "doc").select("doc_id", "item_id").collect()]
    assert len(found) == len(set(found)) and set(found) == want and {(1, "i"), (3, "i"), (5, "one"), (6, "i")} <= want
    assert (2, "i") not in want and 0 < sum(name in "pq" for _, name in want) < 80
    listed = {(r.doc_id, name) for r in find_contamination(frame, tests).collect() for name in r.near_items}
    assert listed == {(i, name) for i, t in texts for name, item in items if near(t, item, 20)}


def test_fingerprints_of_edited_versions(spark):
    texts = [(i, ". ".join(prose(1000 * i + j, 6, 10**6) for j in range(3 + 7 * i))) for i in range(20)] + [(80, "a. b"), (81, "a. b")]
    texts += [r for r in ODD if r[0] not in (None, 904)]
    rows = {r.doc_id: r for r in fingerprint_versions(documents(spark, texts)).collect()}
    order = sorted(((i, t or "") for i, t in texts), reverse=True)
    paragraphs = lambda t: {p.strip(" ") for p in re.split(r"[\n.!?,;:|]+", t)} - {""}

    def common(a, b):
        a, b = paragraphs(a), paragraphs(b)
        return 1.0 if a == b else len(a & b) / len(a | b)

    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        version = text[:len(text) - third] + after[:third]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(version.encode()).hexdigest())
        assert rows[i].near_next == pytest.approx(common(text, after)) and rows[i].near_edited == pytest.approx(common(text, version))
    assert rows[80].fingerprint == rows[81].fingerprint and rows[81].near_next == 1
    assert all(rows[i].near_edited > rows[i].near_next for i in range(1, 20))
    frame = documents(spark, ODD)
    assert fingerprint_versions(frame).count() == len(ODD) and fingerprint_versions(frame.limit(0)).count() == 0
    alone = fingerprint_versions(documents(spark, [(1, "abcdef")])).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()


def test_fingerprints_cover_every_paragraph_of_long_texts(spark):
    old = [f"line {i}" for i in range(1000)]
    new = [f"other {i}" if i % 100 == 7 else line for i, line in enumerate(old)]
    texts = [(2, "\n".join(old)), (1, "\n".join(new)), (0, "\n".join(f"third {i}" for i in range(90)))]
    rows = {r.doc_id: r for r in fingerprint_versions(documents(spark, texts)).collect()}
    assert rows[2].fingerprint != rows[1].fingerprint
    assert rows[2].near_next == 990 / 1010 and rows[1].near_next == 0


def test_changed_paragraphs_are_recovered_from_larger_tables(spark):
    old = [f"line {i}" for i in range(400)]
    new = old[:100] + [f"other {i}" for i in range(150)] + old[250:]
    versions = spark.createDataFrame([(1, "\n".join(old), "\n".join(new)), (2, "a\nb", "a\nc"), (3, None, "")],
                                     "id long, old string, new string")
    got = {r.id: (len(r.removed), len(r.added)) for r in changed_paragraphs(versions).collect()}
    assert got == {1: (150, 150), 2: (1, 1), 3: (0, 0)}


def test_archives_give_back_every_page(spark):
    pages = [(5, "http://a/", "<p>é"), (3, "http://b/ x\n", "<p>é"), (4, None, None), (9, "u", ""), (7, "v", "y" * 3_000_000),
             (None, "w", "no id"), (8, "w", "twice"), (8, "w", "twice"), (6, "z", "a\r\n\r\nb")]
    frame = spark.createDataFrame(pages, PAGES)
    index = write_bundles(frame, scratch_path(spark, "warc"))
    first = {}
    for i, _, html in sorted(p for p in pages if p[0] is not None):
        first.setdefault(html or "", i)
    rows = read_bundles(index).collect()
    assert len(rows) == len(pages)
    by_id = {i: (html or "").encode() for i, _, html in pages}
    for r in rows:
        payload = by_id[r.page_id]
        source = first.get(payload.decode())
        assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if source in (r.page_id, None) else ("revisit", source))
    place = index.where("page_id = 6").first()
    assert read_record(place.path, place.frame, place.offset, place.length)[2] == b"a\r\n\r\nb"
    assert read_bundles(write_bundles(frame.limit(0), scratch_path(spark, "warc"))).count() == 0


def test_malformed_pages_take_linear_time():
    for page in ("<a " * 350_000, "<a \">\" " * 150_000, "<div>" * 100_000 + "x" + "</section></div>" * 100_000, "<!-" * 350_000,
                 "</p " * 300_000, "<ul><li>x" * 100_000):
        started = time.monotonic()
        main_text(page, {1})
        assert time.monotonic() - started < 10, page[:20]


def test_main_text_of_a_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
      <nav><ul><li>Menu</ul></nav><div class="ad-box">Buy</div><!-- <p>hidden --><article><header><h1>Head&amp;line</h1></header>
      <p>One <b>bold</b>ly<br>two<p>a &lt; b<script>var t="</p>";</script><form><p>Name</form>
      <section id="comments"><p>Nice</section></article><footer>&copy;</footer>"""
    assert main_text(page, set()) == "Head&line\nOne boldly two\na < b"
    assert main_text("plain < text", set()) == "plain < text" and main_text('<p title="open>x', set()) == "x"


def test_parts_that_a_site_repeats_are_removed(spark):
    body = lambda i: f"<body><div><p>Welcome back<p>Call us</div><div class=story><p>{prose(i, 9)}<p>{prose(i + 50, 9)}</div>"
    pages = [(i, "http://site/x", body(i)) for i in range(12)] + [(20, "http://alone/", body(20)), (21, None, None), (21, None, None)]
    frame = spark.createDataFrame(pages, PAGES)
    got = {r.page_id: r for r in extract_main_text(frame).collect()}
    assert all(got[i].text == f"{prose(i, 9)}\n{prose(i + 50, 9)}" for i in range(12))
    assert got[20].text.startswith("Welcome back\nCall us\n") and (got[21].text, got[21].n_chars) == ("", 0)
    assert extract_main_text(frame.limit(0)).count() == 0


def test_repeated_parts_inside_articles_are_removed(spark):
    body = lambda i: (f"<body><main><p>Stories<div class=x><p>Call us today<p>Offers end soon</div><article><p>{prose(i, 9)}"
                      f"<div><p>More from here</div><p>{prose(i + 50, 9)}</article></main>")
    pages = [(i, "http://site/x", body(i)) for i in range(12)]
    pages += [(i, "http://copies/x", "<article><p>One story") for i in range(20, 30)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {i: f"Stories\n{prose(i, 9)}\n{prose(i + 50, 9)}" for i in range(12)} | dict.fromkeys(range(20, 30), "One story")
