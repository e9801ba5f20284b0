"""Secrets in texts: a keyword automaton finds where to look, anchored patterns match there, checksums confirm.

One Aho-Corasick pass over a text finds every keyword that can begin a secret. Patterns run only at those positions.
Kinds of token that embed a checksum count only if it holds. Long hexadecimal runs have no keyword and are matched
directly. Positions are code points; an end is exclusive.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CHECKED = {"github": re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
           "npm": re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")}
KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
            "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "npm": ("npm_",)}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def checksum(body: str) -> str:
    """The six base-62 digits of a body's CRC-32 that such tokens end with."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


@cache
def _automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            out.add_word(word, (kind, len(word)))
    out.make_automaton()
    return out


def _match(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """Where the match that begins at ``start`` ends, and whether it is long or sound enough to count."""
    if kind in CHECKED:
        m = CHECKED[kind].match(text, start)
        return m and (m.end(), checksum(m[1]) == m[2])
    m = (ASSIGN if kind == "assign" else ACCESS).match(text, start)
    return m and (m.end(), len(m[2]) >= 8 if kind == "assign" else m.end() - start >= 16)


def spans_of(text: str | None) -> list[tuple[str, int, int]]:
    """Secrets by start, then kind. Within a kind they are leftmost and do not overlap."""
    if not text:
        return []
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    past = dict.fromkeys(KEYWORDS, 0)
    # lower-casing the bytes changes A to Z alone, so positions stay the same
    for last, (kind, size) in _automaton().iter(text.encode().lower().decode()):
        start = last - size + 1
        if start >= past[kind] and (m := _match(kind, text, start)):
            past[kind] = m[0]
            if m[1]:
                found.append((kind, start, m[0]))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


@F.arrow_udf(SPANS)
def secret_spans(text: pa.Array) -> pa.Array:
    """Every secret of each text; none for null and empty texts."""
    return pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in spans_of(t.as_py())] for t in text],
                    _ARROW_SPANS)


@F.arrow_udf(T.StringType())
def without_secrets(text: pa.Array) -> pa.Array:
    """Each text with its secrets replaced by ``[secret]``; overlapping ones by a single mark. Null stays null."""
    out = []
    for value in text:
        value, parts, at = value.as_py(), [], 0
        for _, start, end in spans_of(value):
            if start >= at:
                parts += [value[at:start], "[secret]"]
            at = max(at, end)
        out.append("".join(parts) + value[at:] if parts else value)
    return pa.array(out, pa.string())


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of the basic kinds, a digest of their places, and the places of all kinds."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("found", lambda s: s["kind"].isin(*KINDS[:3]))
    return docs.select("doc_id", *map(count, KINDS[:3]), F.sha2(_listed(basic), 256).alias("base_sha256"),
                       _listed(F.col("found")).alias("spans"))
