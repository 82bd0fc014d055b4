"""Secrets in texts: keyword prefilter, anchored patterns, checksums.

An Aho-Corasick automaton finds the keywords that secrets begin with. Only at
those places are the patterns tried. Tokens that embed a checksum count only if
it is right. Long runs of hex digits have no keyword and are searched directly.
"""

from __future__ import annotations

import functools
import re
import string
import zlib

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.llm.texts import SPANS, ascii_lower, count_kind, redacted, span_text, text_column
from eventlayers.sources.tables import read_table, spread

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "checked"]
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Prefixes of published token formats that end in a checksum of their own.
CHECKED = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    rest, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        out = BASE62[digit] + out
    return out


@functools.lru_cache(maxsize=1)
def keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGNED), ("access", ("akia",)), ("checked", CHECKED)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str) -> list[dict]:
    """Spans of secrets by start, leftmost and non-overlapping within a kind.

    ``assign`` is a named value of six characters or more, ``access`` an access
    key id of twenty or more, ``hex`` a run of 24 or more hex digits and
    ``checked`` a token whose embedded checksum is right. A match that fails
    such a test still takes up its characters.
    """
    found, free = [], {}
    hits = sorted({(end - size + 1, kind) for end, (kind, size) in keywords().iter(ascii_lower(text))})
    for start, kind in hits:
        if start < free.get(kind, 0):
            continue
        if match := {"assign": ASSIGN, "access": ACCESS, "checked": TOKEN}[kind].match(text, start):
            free[kind] = match.end()
            if (kind == "assign" and len(match[2]) >= 6 or kind == "access" and len(match[0]) >= 20
                    or kind == "checked" and checksum(match[1]) == match[2]):
                found.append((start, KINDS.index(kind), match.end()))
    found += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


def with_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array of secret spans (code points, end exclusive) in
    column ``name``; a null text has none."""
    return docs.withColumn(name, text_column(secret_spans, SPANS)(F.col(text)))


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by the name of its kind.
    Every row and column stays; texts without secrets stay as they are."""
    # Found and replaced in one pass, so that a task needs one Python worker.
    clean = text_column(lambda t: redacted(t, secret_spans(t)), "string")(F.col(text))
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), clean))


def secret_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))
    return with_secrets(docs).select(
        "doc_id", *[count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_text(base, KINDS), 256).alias("base_sha256"),
        span_text(F.col("secrets"), KINDS).alias("spans"))
