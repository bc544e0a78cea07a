"""Main text of web pages, with the help of a site style tree.

Pages of one host are laid over each other: the same path of containers is
one node of the host's tree. A node's contents (its texts, and the order
of its elements) that return on most of the host's pages have a high
entropy over the pages, and a node full of them is of low importance: a
menu, a footer, a notice. Branches of low importance are removed from each
page, inside its article too; a node stays if a part below it is important.
Elements that say what they are (nav, footer, class="ad", article, main) are
a further hint, and the only one for pages alone on their host.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.session import materialize

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 5  # of a host that have a node, before its importance counts
BROADCAST_ROWS = 100_000  # unimportant nodes that are sent to every task; more are joined by host

# Elements that hold others and make up the tree.
CONTAINERS = set("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section "
                 "table tbody ul".split())
# Elements that end a block of text; all others run on in the line.
BREAKS = CONTAINERS | set("address blockquote caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend li "
                          "optgroup option p pre summary td tfoot th thead tr".split())
NOISE_ELEMENTS = set("aside button dialog footer form menu nav select".split())
NOISE_ROLES = set("banner complementary contentinfo dialog navigation search".split())
# Parts of class and id names of menus, notices, adverts, sidebars and reader comments.
NOISE_NAMES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
                  "pagination popup promo promoted related replies respond share sharing sidebar signup social sponsor "
                  "sponsored subscribe toolbar widget widgets".split())

# A tag that is never closed goes on to the end of the page, so no part of a page is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Block(NamedTuple):
    node: int  # the innermost container around it
    text: str
    noise: bool
    article: bool


class Container(NamedTuple):
    element: str
    node: int
    noise: bool
    article: bool


def _node_id(parent: int, name: str) -> int:
    """Number of a node: the same for the same path of containers, however deep."""
    return int.from_bytes(blake2b(f"{parent}/{name}".encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def page_blocks(source: str) -> tuple[list[Block], dict[int, int]]:
    """Blocks of text of a page, in order, and the parent of each node.
    Scripts, styles and comments of the source are skipped, character
    references decoded, and white space inside a block is one space."""
    stack = [Container("", 0, False, False)]
    is_open: Counter[str] = Counter()  # elements on the stack
    blocks: list[Block] = []
    parents: dict[int, int] = {}
    line: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append(Block(stack[-1].node, text, stack[-1].noise, stack[-1].article))

    for token in TOKEN.finditer(source):
        if token.start() > at:
            line.append(source[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            line.append(" ")
        if name not in BREAKS:
            continue
        end_block()
        if name not in CONTAINERS:
            continue
        if token[2]:
            while is_open[name]:
                closed = stack.pop().element
                is_open[closed] -= 1
                if closed == name:
                    break
            continue
        _, parent, noise, article = stack[-1]
        said = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(token[4])} if token[4] else {}
        names = re.findall("[a-z]+", f"{said.get('class', '')} {said.get('id', '')}")
        noise = (noise or name in NOISE_ELEMENTS or said.get("role") in NOISE_ROLES or not NOISE_NAMES.isdisjoint(names)
                 and name not in ("body", "main", "article") or name == "header" and not article)
        article = article or name in ("article", "main")
        node = _node_id(parent, ".".join([name, *names]))
        parents[node] = parent
        stack.append(Container(name, node, noise, article))
        is_open[name] += 1
    line.append(source[at:])
    end_block()
    return blocks, parents


def _site_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the site's tree needs of each page: the contents of all nodes that
    are not noise by name. A null feature stands for the node itself."""
    for batch in batches:
        out: list[tuple] = []
        for site, page, source in zip(*(batch.column(n).to_pylist() for n in ("site", "page", "html"))):
            blocks, parents = page_blocks(source)
            texts = {(b.node, b.text) for b in blocks if not b.noise}
            nodes = dict.fromkeys(b.node for b in blocks if not b.noise)
            children: dict[int, list[str]] = {}
            for n in nodes:
                if parents.get(n) in nodes:
                    children.setdefault(parents[n], []).append(str(n))
            out += [(site, page, n, t) for n, t in texts] + [(site, page, n, None) for n in nodes]
            out += [(site, page, n, f"<{'>'.join(c)}") for n, c in children.items()]
        site, page, node, feature = zip(*out) if out else ((), (), (), ())
        yield pa.record_batch([pa.array(site, pa.string()), pa.array(page, pa.int64()), pa.array(node, pa.int64()),
                               pa.array(feature, pa.string())], ["site", "page", "node", "feature"])


def node_importance(pages: DataFrame) -> DataFrame:
    """Importance (0 to 1) of each node of each site's tree, by the pages
    that have it: site, node, n_pages, importance. Copies of a page count once.

    A content on k of n pages has the entropy log k / log n; importance is
    what is left of 1 after the mean entropy of the node's contents."""
    contents = pages.select("site", "html", F.xxhash64("html").alias("page")).mapInArrow(
        _site_nodes, "site string, page long, node long, feature string")
    seen = contents.select("site", "node", F.xxhash64("feature").alias("feature"), F.col("feature").isNull().alias("whole"),
                           "page").distinct().groupBy("site", "node", "feature", "whole").agg(F.count("*").alias("k"))
    return seen.groupBy("site", "node").agg(
        F.max(F.when(F.col("whole"), F.col("k"))).alias("n_pages"),
        F.avg(F.when(~F.col("whole"), F.log("k"))).alias("spread")).select(
        "site", "node", "n_pages",
        F.when(F.col("n_pages") > 1, 1 - F.least(F.lit(1.0), F.col("spread") / F.log("n_pages"))).otherwise(1.0)
        .alias("importance"))


def main_text(source: str, unimportant: set[int]) -> str:
    """Text of a page's article (without one, of all that is left), a line for each block."""
    blocks, parents = page_blocks(source)
    blocks = [b for b in blocks if not b.noise]
    if unimportant:
        needed = set()  # nodes around important ones
        for node in {b.node for b in blocks} - unimportant:
            while node and node not in needed:
                needed.add(node)
                node = parents[node]
        blocks = [b for b in blocks if b.node not in unimportant or b.node in needed]
    return "\n".join(b.text for b in [b for b in blocks if b.article] or blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text and n_chars.

    Takes page_id, url and html. Null or empty html gives an empty text; a
    page without a host in its url is a site of its own."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-zA-Z]+://([^/?#]+)", 1)).alias("site"))
    low = materialize(node_importance(rows.where("site <> ''").select("site", "html")).where(
        (F.col("importance") < LEAST_IMPORTANCE) & (F.col("n_pages") >= LEAST_PAGES)), "unimportant-nodes")
    by_site = low.groupBy("site").agg(F.collect_list("node").alias("unimportant"))
    by_site = F.broadcast(by_site) if low.count() <= BROADCAST_ROWS else by_site

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(source, set(nodes or ())) for source, nodes in
                         zip(part.column("html").to_pylist(), part.column("unimportant").to_pylist())]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                       pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return rows.join(by_site, "site", "left").select("page_id", "url", "html", "unimportant").mapInArrow(
        extract, f"page_id {id_type}, url string, text string, n_chars long")
