"""Fill-in-middle examples: the middle of a text moved to its end.

A text is a row of units (code points, unless another pattern is given).
One match of the repeated unit over the whole text keeps where every
repetition ended; how many there are and both places to cut are read from
that list. What is cut where follows from the document's id alone, so
every run makes the same examples.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canasta.llm.text_arrays import row_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A match takes about 100 bytes for each repetition; longer texts are matched in runs of so many units.
RUN_UNITS = 500_000


@cache
def _patterns(unit: str) -> tuple[regex.Pattern, regex.Pattern]:
    return regex.compile(f"({unit})*+", regex.S), regex.compile(f"({unit}){{1,{RUN_UNITS}}}+", regex.S)


def unit_ends(text: str, unit: str = ".") -> Sequence[int]:
    """Where each unit of a text ends, from left to right. ``unit`` is a
    pattern without groups; a text that is not made of units is an error."""
    whole, run = _patterns(unit)
    if len(text) <= RUN_UNITS:
        match = whole.fullmatch(text)
        if match is None:
            raise ValueError(f"text is not a row of {unit!r}")
        return match.ends(1)
    ends, at = array("i"), 0
    while at < len(text):
        match = run.match(text, at)
        if match is None or match.end() == at:
            raise ValueError(f"text is not a row of {unit!r} from {at} on")
        ends.extend(match.ends(1))
        at = match.end()
    return ends


def _draws(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2**32 that a document's id (null: the empty string) fixes."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digits, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str = ".") -> DataFrame:
    """Turn texts into examples for filling in their middle.

    Takes columns doc_id and text (others are ignored) and returns, for each
    row, doc_id, n (its units), form, prefix_units, middle_units and output.
    ``psm`` texts are written prefix, suffix, middle and ``spm`` texts suffix,
    prefix, middle, each part behind its mark. ``plain_percent`` of the texts
    stay as they are (``plain``, without part lengths), as do empty and null
    ones and those that contain a mark. Rows that repeat an id and its text
    give equal results."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in row_chunks(batches, "text"):
            n, form, prefix, middle, output = [], [], [], [], []
            for text, (a, b, stay, order) in zip(rows.column("text").to_pylist(), rows.column("draws").to_pylist()):
                text = text or ""
                ends = unit_ends(text, unit)
                n.append(len(ends))
                if not text or stay % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    form.append("plain"), prefix.append(None), middle.append(None), output.append(text)
                    continue
                first, last = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
                i, j = (ends[k - 1] if k else 0 for k in (first, last))
                prefix.append(first), middle.append(last - first)
                form.append("spm" if order % 100 < suffix_first_percent else "psm")
                start, end = PREFIX + text[:i], SUFFIX + text[j:]
                output.append((end + start if form[-1] == "spm" else start + end) + MIDDLE + text[i:j])
            yield pa.record_batch([rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                                   pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                                  ["doc_id", "n", "form", "prefix_units", "middle_units", "output"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", _draws(F.col("doc_id"), seed).alias("draws")).mapInArrow(
        cut, f"doc_id {id_type}, n long, form string, prefix_units long, middle_units long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from. Texts that contain a mark
    are never cut, so each mark in the others is one of the three."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
