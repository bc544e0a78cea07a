"""Document fingerprints that show what changed between two versions.

A text is cut into paragraphs: its lines, sentences and clauses. Each
paragraph's digest is added to three cells of a table (an invertible Bloom
lookup table; a cell is a sum whose high bits count). The tables of two versions
are subtracted cell by cell, so that common paragraphs cancel out. Cells
with a single digest left give it away; taking it out of its other cells
frees more, until all differing digests are known.

A table grows with the text: it has 2^level parts of CELLS cells, and a
digest's last ``level`` bits name its part, so every digest is in it. Parts
that cannot be resolved are tried again in a larger table. All steps are
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canasta.session import materialize

CELLS = 15  # of a part: a multiple of three, and each is a bit of a long
PART = 3  # digests of a text in a part, on average at most
GROWTH_BITS = 2  # a part that could not be resolved is dealt into 2^GROWTH_BITS parts
KEY_BITS = 32
ONE = 1 << 50  # part of each digest, so that a cell's sum also counts
_ROUNDS = 14
_BREAK = r"[\n.!?,;:|]+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(key: Column) -> Column:
    return F.lit(ONE) + key * 4096 + F.pmod(F.xxhash64(key), F.lit(4096))


def digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs: ONE, 32 bits of a key and 12 that check it."""
    key = lambda p: F.shiftrightunsigned(F.xxhash64(p), 32)
    pieces = F.filter(F.transform(F.split(text, _BREAK), lambda p: F.trim(p)), lambda p: p != "")
    return F.array_distinct(F.transform(F.transform(pieces, key), _digest))


def _placed(digest: Column) -> Column:
    """A digest and its cells as bits: one of each third of a part."""
    third = CELLS // 3
    at = lambda h, k: F.call_function("shiftleft", F.lit(1).cast("long"), (
        F.pmod(F.shiftright(h, 20 * k), F.lit(third)) + k * third).cast("int"))
    return F.struct(digest.alias("d"), _bound(F.xxhash64(F.abs(digest)), lambda h: at(h, 0).bitwiseOR(at(h, 1)).bitwiseOR(
        at(h, 2))).alias("cells"))


def _added(cells: Column, values: Column) -> Column:
    """Cells with more digests in them; negative digests are taken out."""
    return _bound(F.transform(values, _placed), lambda placed: F.transform(cells, lambda c, i: F.aggregate(
        placed, c, lambda total, p: total + p["d"] * F.getbit(p["cells"], i))))


def _part(values: Column) -> Column:
    """The cells of one part that holds these digests."""
    return _added(F.array_repeat(F.lit(0).cast("long"), CELLS), values)


def _level(count: Column) -> Column:
    return F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(count, F.lit(1)) / F.lit(PART)))).cast("int")


def _halved(parts: Column, bit: Column) -> Column:
    """Deal each list of digests into two, by one bit."""
    side = lambda p, b: F.filter(p, lambda d: F.getbit(F.abs(d), bit + 12) == b)
    return F.flatten(F.transform(parts, lambda p: F.array(side(p, 0), side(p, 1))))


def _parts(values: Column, level: Column) -> Column:
    bits = F.slice(F.array(*map(F.lit, range(KEY_BITS))), F.lit(1), level)
    return F.aggregate(bits, F.array(values), _halved)


def peeled(cells: Column) -> Column:
    """Peel a part: a struct of ``cells`` (what could not be resolved) and
    ``found`` (its digests with their signs)."""
    def single(c: Column) -> Column:
        return (F.shiftright(F.abs(c), 50) == 1) & (F.abs(c) == _digest(F.shiftright(F.abs(c) - ONE, 12)))

    def step(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.filter(state["cells"], single))
        take = lambda pure: F.struct(
            F.when(F.size(pure) == 0, state["cells"]).otherwise(
                _added(state["cells"], F.transform(pure, lambda d: -d))).alias("cells"),
            F.concat(state["found"], pure).alias("found"), (F.size(pure) > 0).alias("more"))
        return F.when(state["more"], _bound(pure, take)).otherwise(state)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("more"))
    # A cell can look like one digest by chance; what was taken out wrongly comes back with the other sign.
    kept = lambda found: F.filter(found, lambda d: ~F.array_contains(found, -d))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, step, lambda state: F.struct(
        state["cells"].alias("cells"), kept(state["found"]).alias("found")))


def table(values: Column) -> Column:
    """The table of a text's digests: a struct of ``digests``, ``level`` and
    ``parts`` (lists of cells)."""
    level = _level(F.size(values))
    return F.struct(values.alias("digests"), level.alias("level"), F.transform(_parts(values, level), _part).alias("parts"))


def _resized(t: Column, level: Column) -> Column:
    return F.when(t["level"] == level, t["parts"]).otherwise(F.transform(_parts(t["digests"], level), _part))


def _solved(tried: Column) -> Column:
    return F.forall(tried["cells"], lambda c: c == 0)


def _retried(both: Column, level: Column, failed: Column) -> Column:
    """Digests of the parts where ``failed`` is true, each part dealt into more
    until all are resolved, at last one for each key."""
    def attempt(state: Column, bit: Column) -> Column:
        def smaller(rest: Column) -> Column:
            for k in range(GROWTH_BITS):
                rest = _halved(rest, bit + k)
            return F.transform(rest, lambda p: F.struct(p.alias("part"), peeled(_part(p)).alias("r")))

        sort_out = lambda tried: F.struct(
            F.transform(F.filter(tried, lambda t: ~_solved(t["r"])), lambda t: t["part"]).alias("parts"),
            F.concat(state["found"], F.flatten(F.transform(
                F.filter(tried, lambda t: _solved(t["r"])), lambda t: t["r"]["found"]))).alias("found"))
        return F.when(F.size(state["parts"]) == 0, state).otherwise(_bound(smaller(state["parts"]), sort_out))

    rest = F.transform(F.filter(F.arrays_zip(_parts(both, level).alias("part"), failed.alias("failed")),
                                lambda p: p["failed"]), lambda p: p["part"])
    start = F.struct(rest.alias("parts"), F.array().cast("array<bigint>").alias("found"))
    # Bits past the key's are zero for all.
    return F.aggregate(F.sequence(level, F.lit(KEY_BITS + GROWTH_BITS), F.lit(GROWTH_BITS)), start, attempt)["found"]


def difference(a: Column, b: Column) -> Column:
    """Digests that only one of two tables has, negative if it is the second.

    The smaller table is made again in the size of the larger one, then they
    are subtracted. Parts that stay unresolved are retried in larger tables,
    so no digest is left out."""
    level = F.greatest(a["level"], b["level"])
    cells = F.zip_with(_resized(a, level), _resized(b, level), lambda x, y: F.zip_with(x, y, lambda c, d: c - d))
    both = F.concat(a["digests"], F.transform(b["digests"], lambda d: -d))

    def sort_out(tried: Column) -> Column:
        found = F.flatten(F.transform(F.filter(tried, _solved), lambda t: t["found"]))
        return F.when(F.forall(tried, _solved), found).otherwise(
            F.concat(found, _retried(both, level, F.transform(tried, lambda t: ~_solved(t)))))
    return _bound(F.transform(cells, peeled), sort_out)


def fingerprint(t: Column) -> Column:
    """A table as a string: level, number of digests, then each cell in hex."""
    cells = F.transform(F.flatten(t["parts"]), lambda c: F.when(c == 0, "").otherwise(F.lower(F.hex(c))))
    return F.concat_ws(":", t["level"].cast("string"), F.size(t["digests"]).cast("string"), F.array_join(cells, ","))


def likeness(a: Column, b: Column) -> Column:
    """Share of common digests among all of two tables, 0 to 1."""
    total = F.size(a["digests"]) + F.size(b["digests"])
    return F.when(a["digests"] == b["digests"], 1.0).otherwise(
        _bound(F.size(difference(a, b)), lambda differ: (total - differ) / (total + differ))).cast("double")


def changed_paragraphs(versions: DataFrame) -> DataFrame:
    """Digests of paragraphs that only one of two versions has.

    Takes id, old and new (null: empty); returns id, removed and added, as
    digests() gives them."""
    pairs = versions.select("id", *(table(digests(F.coalesce(c, F.lit("")))).alias(c) for c in ("old", "new")))
    found = pairs.select("id", difference(F.col("old"), F.col("new")).alias("found"))
    return found.select("id", F.filter("found", lambda d: d > 0).alias("removed"),
                        F.transform(F.filter("found", lambda d: d < 0), lambda d: -d).alias("added"))


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add the table of each text, and text and table of the document
    with the next smaller doc_id (for the smallest: the largest).

    Documents are dealt into ranges of doc_id; the first one of a range is
    also sent to the range before it. No task sorts more than a range, and
    texts are shuffled once. A document alone follows itself."""
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [2 ** k for k in reversed(range(ranges.bit_length()))]
    # Equal ids stand next to each other, by text; a null id is the smallest.
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    splits = rows.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0] or []
    cuts = F.array(*map(F.lit, sorted(set(splits)))) if splits else F.array().cast("array<bigint>")
    number = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(cuts, at + step - 1) <= F.col("doc_id"), F.lit(False)), at + step).otherwise(at))
    rows = rows.withColumn("range", number)
    place = F.struct("doc_id", F.xxhash64("text").alias("text_id"))
    tops = rows.groupBy("range").agg(F.max(place).alias("top"))  # one row for each range
    above = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    tops = materialize(tops.withColumn("to", above), "range-tops").select(
        F.col("top.doc_id").alias("_id"), F.col("top.text_id").alias("_text"), "to")
    extra = rows.join(F.broadcast(tops), rows["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text")))
    # Rows that repeat the top one would be sent more than once; any one will do.
    extra = extra.groupBy("to").agg(F.max(F.struct("doc_id", "text")).alias("t")).select(
        "t.doc_id", "t.text", F.col("to").alias("range"), F.lit(True).alias("guest"))
    dealt = rows.withColumn("guest", F.lit(False)).unionByName(extra).repartition("range")
    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"), F.desc(F.xxhash64("text")))
    tabled = dealt.withColumn("digests", digests(F.col("text"))).withColumn("table", table(F.col("digests"))).drop("digests")
    return tabled.withColumn("next", F.lead(F.struct("text", "table")).over(order)).where("not guest").select(
        "doc_id", "text", "table", F.col("next.text").alias("next_text"), F.col("next.table").alias("next_table"))


def fingerprint_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version, whose last third is
    replaced by the beginning of the next document.

    Takes doc_id and text (null: empty). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, and the text's likeness
    to the edited version (near_edited) and to the next document (near_next)."""
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - third), F.substring(F.col("next_text"), F.lit(1), third))
    rows = with_next_text(documents).withColumn("edited", edited).withColumn(
        "edited_digests", digests(F.col("edited"))).withColumn("edited_table", table(F.col("edited_digests")))
    return rows.select(
        "doc_id", length.cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint(F.col("table")).alias("fingerprint"), fingerprint(F.col("edited_table")).alias("edited_fingerprint"),
        likeness(F.col("table"), F.col("edited_table")).alias("near_edited"),
        likeness(F.col("table"), F.col("next_table")).alias("near_next"))
