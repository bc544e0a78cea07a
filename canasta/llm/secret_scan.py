"""Secrets in texts: known patterns, and values that are hard to guess.

Keys and tokens of known form are found by pattern. Passwords have no form:
they stand where a credential is expected (``pwd: ...``, ``--password ...``,
``https://user:...@host``), but so do placeholders and plain words. How many
guesses a value would take tells them apart. Dynamic programming finds the
cheapest way to write the value as words, dates, repeats, keyboard walks and
characters tried one by one. Words are ranked by how often the corpus has
them, credential values left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.text_arrays import row_chunks
from canasta.session import materialize

KINDS = ("assign", "access", "hex", "guess")
LEAST_GUESSES = 8.0  # log10, from which on a value counts as a secret
RANKED_WORDS = 30_000  # words that a guesser would try, at most
WORD_LETTERS = (3, 24)

# Patterns of known secrets; letters count in either case in the first only.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGNED_CHARS = 8

# Where a credential is expected, and its value. References to one ($X, {x}, <x>) are no values.
_NAME = (r"(?:pass(?:word|wd|phrase|code|wort)|pwd|secret|token|(?:api|access)[_-]?key|credentials?|kennwort|contraseña|clave"
         r"|mot de passe)")
_VALUE = r"""(?:"([^"\s$<{%*\[(][^"\n]*)"|'([^'\s$<{%*\[(][^'\n]*)'|([^\s"'$<{%*\[(][^\s"'<>,;]*))"""
CONTEXT = re.compile(rf"""{_NAME}["']?\x20*(?:=>|:=|[:=])\x20*{_VALUE}|--{_NAME}\x20{_VALUE}|://[^\s:/@]+:([^\s/@]+)@""", re.I)
# Each text with a credential's name has one of these in lower case.
HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "kennwort", "contraseña", "clave", "://")

_LETTERS = re.compile(r"[^\W\d_]+")
_DATES = [re.compile(p) for p in (
    r"(?=((?:19|20)\d\d))",
    r"(?=((?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01])))",
    r"(?=((?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|[12]\d|3[01])\2(?:19|20)?\d\d))")]
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_KEY_AT = {key: (row, column + row / 2) for row, keys in enumerate(_KEY_ROWS) for column, key in enumerate(keys)}

# Guesses, as log10.
_NEXT_PART = log10(5)  # which of the five kinds of part comes next
_ONE_OF = {"digit": 1.0, "letter": log10(26), "other": log10(33)}
_YEAR, _DAY_OF_YEAR = log10(120), log10(366)
_WALK, _TURN = log10(len(_KEY_AT)), log10(6)
LONGEST_BLOCK = 16  # characters that a repeat repeats


def _character(c: str) -> float:
    return _ONE_OF["digit" if c.isdigit() else "letter" if c.isalpha() else "other"]


def _step(a: str, b: str) -> tuple[float, float] | None:
    """Direction from one key to a neighbouring one."""
    if a not in _KEY_AT or b not in _KEY_AT or a == b:
        return None
    (row, column), (to_row, to_column) = _KEY_AT[a], _KEY_AT[b]
    way = (to_row - row, to_column - column)
    return way if max(map(abs, way)) <= 1 else None


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses that the cheapest description of a value takes.

    ``ranks`` has the place of each word among the most frequent ones, from 1.
    Time grows with the value's length, not with its square."""
    n = len(value)
    low = [c.lower() if len(c.lower()) == 1 else c for c in value]
    joined = "".join(low)
    dates: dict[int, list[tuple[int, float]]] = {}
    for k, pattern in enumerate(_DATES):
        for match in pattern.finditer(value):
            dates.setdefault(match.end(1), []).append((match.start(1), _YEAR + (_DAY_OF_YEAR if k else 0)))
    best = [0.0] * (n + 1)
    walk, turns, way = 0, 0, None  # where the keyboard walk up to here began, and its turns
    same = [0] * (LONGEST_BLOCK + 1)  # characters up to here that equal those one block before
    for end in range(1, n + 1):
        at = end - 1
        # Characters tried one by one; a new such part is as cheap as going on with one.
        cost = best[at] + _character(value[at])
        if low[at].isalpha():
            for start in range(at - WORD_LETTERS[0] + 1, max(-1, end - WORD_LETTERS[1] - 1), -1):
                if start < 0 or not low[start].isalpha():
                    break
                rank = ranks.get(joined[start:end])
                if rank:
                    written = value[start:end]
                    capitals = 0 if written.islower() else log10(2) if written[1:].islower() or written.isupper() else (
                        log10(2) * (end - start))
                    cost = min(cost, best[start] + _NEXT_PART + log10(rank) + capitals)
        for start, guesses in dates.get(end, ()):
            cost = min(cost, best[start] + _NEXT_PART + guesses)
        step = _step(low[at - 1], low[at]) if at else None
        if step is None:
            walk, turns, way = at, 0, None
        else:
            turns, way = turns + (step != way), step
            if end - walk > 2:
                cost = min(cost, best[walk] + _NEXT_PART + _WALK + turns * _TURN + log10(end - walk))
        for block in range(1, min(LONGEST_BLOCK, at) + 1):
            same[block] = same[block] + 1 if low[at] == low[at - block] else 0
            if same[block] >= max(2, block):
                cost = min(cost, best[end - same[block]] + _NEXT_PART + log10(block * same[block]))
        best[end] = cost
    return best[n]


def _has_hint(text: str) -> bool:
    lowered = text.lower()
    return any(hint in lowered for hint in HINTS)


def credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Where the values stand that a credential's name or a URL announces."""
    for match in CONTEXT.finditer(text) if _has_hint(text) else ():
        start, end = max(match.regs[1:])
        while end > start and text[end - 1] in ".)]}":
            end -= 1
        yield start, end


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in row_chunks(batches, "text"):
        counts: Counter[str] = Counter()
        for text in rows.column("text").drop_null().to_pylist():
            at = 0
            for start, end in [*credential_values(text), (len(text), len(text))]:
                counts.update(_LETTERS.findall(text[at:start].lower()))
                at = end
        short, long = WORD_LETTERS
        words = [w for w in counts if short <= len(w) <= long]
        yield pa.record_batch([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])


def word_ranks(documents: DataFrame, n: int = RANKED_WORDS) -> dict[str, int]:
    """The most frequent words of all texts and their places, from 1; ties by
    word. Values in credential contexts are not counted.

    Words of similar frequency are taken together, as long as there are no
    more than ``n``, so no more than these reach the driver."""
    counts = materialize(documents.select("text").mapInArrow(_word_counts, "word string, n long")
                         .groupBy("word").agg(F.sum("n").alias("n"))
                         .withColumn("frequency", F.floor(8 * F.log2("n")).cast("int")), "word-counts")
    least, taken = None, 0
    for row in counts.groupBy("frequency").count().orderBy(F.desc("frequency")).collect():  # at most 8 for each doubling
        taken += row["count"]
        if taken > n:
            break
        least = row["frequency"]
    if least is None:
        return {}
    frequent = counts.where(F.col("frequency") >= least).select("word", "n").collect()
    return {r["word"]: place for place, r in enumerate(sorted(frequent, key=lambda r: (-r["n"], r["word"])), 1)}


def text_secrets(text: str, ranks: dict[str, int]) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of a text's secrets, in order, in code points.
    Values that are hard to guess are added where no pattern has found one."""
    found = [(m.start(), m.end(), "assign") for m in (ASSIGNED.finditer(text) if _has_hint(text) else ())
             if len(m[2]) >= ASSIGNED_CHARS]
    found += [(*m.span(), kind) for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX)) for m in pattern.finditer(text)]
    for start, end in credential_values(text):
        if (not any(a < end and start < b for a, b, _ in found)
                and guess_cost(text[start:end], ranks) >= LEAST_GUESSES):
            found.append((start, end, "guess"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in each text: doc_id and secrets, a list of (kind, start, end).

    Takes columns doc_id and text; others are ignored. Kinds are ``assign``
    (a value assigned to a credential's name), ``access`` (access keys), ``hex``
    (long hexadecimal numbers) and ``guess`` (other values in a credential's
    place that take LEAST_GUESSES or more to guess). Places count code points,
    the end excluded. Null and empty texts have none; rows that repeat a text
    have the same."""
    ranks = word_ranks(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in row_chunks(batches, "text"):
            found = [[{"kind": kind, "start": a, "end": b} for a, b, kind in text_secrets(text or "", ranks)]
                     for text in rows.column("text").to_pylist()]
            spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.record_batch([rows.column("doc_id"), spans], ["doc_id", "secrets"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, secrets array<struct<kind:string,start:bigint,end:bigint>>")
