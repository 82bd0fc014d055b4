"""Personal data, and the terms that give it away.

Patterns find emails, IP addresses, card and phone numbers. Removing those is
not enough when the words beside them point to the same person. Corpus
co-occurrence tells how much: a term's disclosure of an entity is their
pointwise mutual information as a share of the entity's own information
content. It is 1 when the term occurs only with the entity, and 0 when it says
nothing about it. Terms above one threshold are generalised, above another
removed, wherever they occur: a name gives its owner away in every text.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.llm.texts import SPANS, WORD, ascii_lower, count_kind, redact, span_text, text_struct
from eventlayers.operators.joins import join_small
from eventlayers.sources.tables import read_table, spread

BASE_KINDS = ["email", "ip", "card", "phone"]
# Spans of revealing terms: to be replaced by a general word, or taken out.
TERM_KINDS = ["general", "removed"]
KINDS = [*BASE_KINDS, *TERM_KINDS]

GENERALISE_AT = 0.75
REMOVE_AT = 0.9
# A term counts only with this many different surroundings of one entity, so
# that copies of one text prove nothing, or as a part of an email address itself.
MIN_CONTEXTS = 3
CONTEXT_WORDS = 8

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
NOT_NAMES = re.compile(r"[^a-z]+")
WORDS = re.compile(WORD)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost email addresses, found from their ``@`` so that long runs of
    letters are read once."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def identifiers(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of personal identifiers, by start."""
    found = [(start, end, "email") for start, end in emails(text)]
    for match in IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = "".join(DIGITS.findall(match[0]))
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*match.span(), "card"))
    for match in PHONE.finditer(text):
        if 10 <= len(DIGITS.findall(match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda f: (f[0], BASE_KINDS.index(f[2])))


def read_text(text: str) -> tuple:
    """Identifier spans of a text, and the words near each identifier. Words
    inside an identifier are left out."""
    found = identifiers(text)
    spans = [{"kind": kind, "start": start, "end": end} for start, end, kind in found]
    near = []
    if found:
        lowered = ascii_lower(text)
        words = [m.span() for m in WORDS.finditer(lowered)]
        at = 0
        for start, end, kind in found:
            names = NOT_NAMES.split(lowered[start:end].partition("@")[0]) if kind == "email" else ()
            while at < len(words) and words[at][1] <= start:
                at += 1
            after = at
            while after < len(words) and words[after][0] < end:
                after += 1
            context = words[max(0, at - CONTEXT_WORDS):at] + words[after:after + CONTEXT_WORDS]
            context = [w for w in context if not any(s < w[1] and w[0] < e for s, e, _ in found)]
            near += [{"entity": lowered[start:end], "around": " ".join(lowered[a:b] for a, b in context),
                      "term": lowered[a:b], "named": lowered[a:b] in names} for a, b in context]
    return spans, near


NEAR = "array<struct<entity:string,around:string,term:string,named:boolean>>"


def term_places(text: str, kinds: dict[str, str]) -> list[dict]:
    """Spans of every occurrence of the terms in ``kinds``, which gives the kind
    of each. Words inside an identifier are left out."""
    found, places = identifiers(text), []
    at = taken = 0
    for word in WORDS.finditer(ascii_lower(text)):
        while at < len(found) and found[at][0] < word.end():
            taken = max(taken, found[at][1])
            at += 1
        if word.start() >= taken and word[0] in kinds:
            places.append({"kind": kinds[word[0]], "start": word.start(), "end": word.end()})
    return places


def term_spans(text: Column | str, terms: Column | str) -> Column:
    """:func:`term_places` of each text, for its array of ``term`` and ``kind``."""
    @F.pandas_udf(SPANS)
    def places(texts: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([term_places(text, {t["term"]: t["kind"] for t in known})
                          for text, known in zip(texts, terms)], dtype=object)

    return places(text, terms)


def distinct_words(text: str) -> Column:
    lowered = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def revealing_terms(docs: DataFrame, near: DataFrame, text: str) -> DataFrame:
    """``entity``, ``term`` and ``disclosure`` of the terms that reveal an
    entity, from how often both occur over all documents.

    ``near`` has a row for each word near an entity: ``row_key``, ``entity``,
    ``around``, ``term``, and ``named`` if the entity's own text has the term.
    Counts are of documents.
    """
    together = (near.groupBy("entity", "term")
                .agg(F.count_distinct("row_key").alias("together"), F.count_distinct(F.xxhash64("around")).alias("contexts"),
                     F.max("named").alias("named"))
                .where((F.col("contexts") >= MIN_CONTEXTS) | F.col("named")))
    entities = (near.select("entity", "row_key").distinct()
                .groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")))
    terms = docs.select(F.explode(distinct_words(text)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    documents = docs.agg(F.count(F.lit(1)).alias("documents"))
    content = F.log2(F.col("documents") / F.col("with_entity"))
    mutual = F.log2(F.col("together") * F.col("documents") / (F.col("with_term") * F.col("with_entity")))
    return (together.join(entities, "entity").join(terms, "term").join(F.broadcast(documents))
            .select("entity", "term", F.when(content > 0, mutual / content).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISE_AT))


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` and ``spans``: identifiers, and identifiers with all
    occurrences of revealing terms, as arrays of ``kind``, ``start``, ``end``
    (code points, end exclusive). One row for each row of ``docs``; a null text
    counts as empty. Rows with equal key and text get equal results.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    read = texts.select("key", "text_hash", text_struct(read_text, f"spans {SPANS}, near {NEAR}")("text").alias("found"))
    read = read.select("key", "text_hash", "found.spans", "found.near").checkpoint()
    near = read.select(F.xxhash64("key", "text_hash").alias("row_key"), F.inline("near"))
    kind = F.when(F.max("disclosure") >= REMOVE_AT, "removed").otherwise("general")
    terms = revealing_terms(texts, near, "text").groupBy("term").agg(kind.alias("kind")).checkpoint()
    # The texts that hold revealing terms are found by their words, then searched for the places.
    words = texts.select("key", "text_hash", F.explode(distinct_words("text")).alias("term"))
    held = (join_small(words, terms, "term").groupBy(F.col("key").alias("k"), F.col("text_hash").alias("h"))
            .agg(F.collect_set(F.struct("term", "kind")).alias("terms")).checkpoint())
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h"))
    added = (join_small(texts, held, same).select("k", "h", term_spans("text", "terms").alias("added"))
             .dropDuplicates(["k", "h"]).checkpoint())
    return join_small(read, added, same, "left").select(
        F.col("key").alias(key), F.col("spans").alias("base"),
        F.concat("spans", F.coalesce("added", F.array().cast(SPANS))).alias("spans"))


def sanitised(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with identifiers and revealing terms in ``text`` replaced by
    the name of their kind. Keys must be unique."""
    found = personal_spans(docs, key, text).select(F.col(key).alias("key"), "spans")
    # Named by frame, for documents may have columns of any name.
    clean = {text: redact(docs[text], found["spans"])}
    return docs.join(found, docs[key] == found["key"], "left").select(
        *[clean.get(name, docs[name]).alias(name) for name in docs.columns])


def personal_data_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return personal_spans(docs).select(
        "doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_text(F.col("base"), KINDS), 256).alias("base_sha256"),
        span_text(F.col("spans"), KINDS).alias("spans"))
