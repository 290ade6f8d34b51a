"""Secrets in texts: known forms by pattern, and random-looking strings by their entropy.

A window slides over every long string of key characters; the Shannon entropy of its characters is
kept up by adding the one that enters and taking away the one that leaves. Which entropy counts as
random depends on the characters of the string. Listed harmless forms are passed over, but not what
stands beside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
"""Kinds of spans. Those found by pattern come first; spans with one start are listed in this order."""

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_WORTH_A_LOOK = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|[A-Za-z0-9+/_=-]{20}"""

WINDOW = 20
LEAST_ENTROPY = (
    (re.compile(r"[0-9]+"), None),
    (re.compile(r"[0-9a-fA-F]+"), 2.8),
    (re.compile(r"[A-Za-z_/=+-]+"), 3.95),
    (re.compile(r"[A-Za-z0-9]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8),
)
"""Bits per character from which a window looks random, for the first class that has all its
characters; None: never, as for numbers. Letters alone need the most, as words and paths have many
different ones too."""

HARMLESS = (
    r"(?<![0-9A-Za-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9A-Za-z])",  # UUIDs
    *(  # checksums that say so, in hexadecimal or base64
        rf"(?<![0-9A-Za-z]){name}[-_=/](?:[0-9a-fA-F]{{{2 * size}}}|[A-Za-z0-9+/_-]{{{-(-size * 4 // 3)}}}={{0,2}})(?![0-9A-Za-z])"
        for name, size in (("md5", 16), ("sha1", 20), ("sha256", 32), ("sha384", 48), ("sha512", 64))
    ),
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",  # the key printed in public manuals
    r"(?i:example|placeholder|x{4,}|0123456789|abcdefgh(?:ijklmnopqrstuvwxyz)?)",
)
"""Each covers only the part of a string that it matches; the rest is judged on its own."""


def random_parts(text: str, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Parts of a string covered by windows whose characters look random."""
    least = next((bits for form, bits in LEAST_ENTROPY if form.fullmatch(text)), None)
    if least is None or len(text) < window:
        return
    logs = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    counts, weight, begin, end = dict.fromkeys(text, 0), 0.0, 0, 0
    for i, entering in enumerate(text):
        counts[entering] += 1
        weight += logs[counts[entering]] - logs[counts[entering] - 1]
        if i >= window:
            leaving = text[i - window]
            counts[leaving] -= 1
            weight += logs[counts[leaving]] - logs[counts[leaving] + 1]
        if i + 1 >= window and log2(window) - weight / window >= least:
            if i + 1 - window > end:
                if end:
                    yield begin, end
                begin = i + 1 - window
            elif not end:
                begin = i + 1 - window
            end = i + 1
    if end:
        yield begin, end


def _uncovered(begin: int, end: int, covers: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the ``covers`` leave of a span."""
    for first, last in sorted(covers):
        if first > begin:
            yield begin, first
        begin = max(begin, last)
    if begin < end:
        yield begin, end


def find_secrets(text: str, harmless: re.Pattern) -> list[tuple[int, str, int]]:
    """Spans of one text as (start, kind, end) in code points, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    for m in _CANDIDATE.finditer(text):
        covers = [(start, end) for start, end in known if start < m.end() and m.start() < end]
        covers += [(m.start() + part.start(), m.start() + part.end()) for part in harmless.finditer(m[0])]
        for first, last in _uncovered(*m.span(), covers):
            found += [(first + begin, 3, first + end) for begin, end in random_parts(text[first:last])]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def secret_spans(text: Column, harmless: tuple[str, ...] = HARMLESS) -> Column:
    """The spans of secrets in a text: an array of ``kind``, ``start``, ``end`` (code points, end exclusive).

    Kinds: ``assign`` (a value given to a password, secret, token or API key), ``access`` (an access
    key id), ``hex`` (24 or more hexadecimal digits) and ``entropy`` (strings that look random,
    but for the parts that a ``harmless`` form or another kind covers). An empty or null text has none.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        allowed = re.compile("|".join(harmless) or r"(?!)")
        looks = pc.fill_null(pc.match_substring_regex(texts, _WORTH_A_LOOK), False).to_numpy(zero_copy_only=False)
        starts, kinds, ends, counts = [], [], [], np.zeros(len(texts) + 1, np.int32)
        for i in np.flatnonzero(looks).tolist():
            found = find_secrets(texts[i].as_py(), allowed)
            counts[i + 1] = len(found)
            starts += [start for start, _, _ in found]
            kinds += [kind for _, kind, _ in found]
            ends += [end for _, _, end in found]
        columns = [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
        return pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))

    return spans(text)


def redact(docs: DataFrame, text: str = "text", mark: str = "<SECRET>") -> DataFrame:
    """Put ``mark`` in place of every secret of ``text``; other columns and clean texts stay as they are."""

    def masked(text: Column, spans: Column) -> Column:
        start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))

        def step(done: Column, span: Column) -> Column:
            gap = F.when(span["start"] >= done["end"], F.concat(F.substring(text, done["end"] + 1, span["start"] - done["end"]), F.lit(mark)))
            return F.struct(F.concat(done["text"], F.coalesce(gap, F.lit(""))).alias("text"), F.greatest(done["end"], span["end"]).alias("end"))

        return F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))

    whole = F.col(f"`{text}`")
    found = docs.withColumn("_spans", secret_spans(whole))
    return found.withColumn(text, F.when(F.size("_spans") > 0, masked(whole, F.col("_spans"))).otherwise(whole)).drop("_spans")
