"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds the tags, another the notice phrases, over the
words of a text. The expression behind a tag is turned into postfix order by a
shunting-yard parser and evaluated against the licences that a corpus accepts.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.llm.texts import WORD, ascii_lower, text_struct
from eventlayers.sources.tables import read_table, spread

WORDS = re.compile(WORD)
# Names of licences, and the label each gives.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Wording of further notices, each with a label and the trust it earns alone.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "lesser general public license": ("lgpl", 0.9),
    "affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.9),
    "eclipse public license": ("epl", 0.9),
    "bsd license": ("bsd", 0.8),
    "isc license": ("isc", 0.8),
    "cc by nc": ("cc-by-nc", 0.8),
    "cc by sa": ("cc-by-sa", 0.8),
    "cc by 4 0": ("cc-by", 0.8),
    "cc0 1 0": ("cc0", 0.8),
    "all rights reserved": ("reserved", 0.5),
}
BASE_TRUST = 0.8
TAG = "spdx-license-identifier:"
EXPRESSION = re.compile(r"[ \t]*([A-Za-z0-9.+()\t :-]+)")
ITEM = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
# SPDX identifiers of the licences in wide use; a tag that names another gives no label.
LICENCES = frozenset("""
0bsd afl-3.0 agpl-1.0 agpl-3.0 agpl-3.0-only agpl-3.0-or-later apache-1.0 apache-1.1 apache-2.0 apsl-2.0 artistic-1.0
artistic-2.0 beerware blueoak-1.0.0 bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-3-clause bsd-3-clause-clear
bsd-4-clause bsl-1.0 busl-1.1 cc0-1.0 cc-by-1.0 cc-by-2.0 cc-by-2.5 cc-by-3.0 cc-by-4.0 cc-by-nc-2.0 cc-by-nc-3.0
cc-by-nc-4.0 cc-by-nc-nd-3.0 cc-by-nc-nd-4.0 cc-by-nc-sa-3.0 cc-by-nc-sa-4.0 cc-by-nd-3.0 cc-by-nd-4.0 cc-by-sa-2.0
cc-by-sa-2.5 cc-by-sa-3.0 cc-by-sa-4.0 cddl-1.0 cddl-1.1 cecill-2.1 cecill-b cecill-c cpl-1.0 curl ecl-2.0 elastic-2.0
epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 ftl gfdl-1.2 gfdl-1.3 gpl-1.0 gpl-1.0-only gpl-1.0-or-later gpl-2.0 gpl-2.0-only
gpl-2.0-or-later gpl-3.0 gpl-3.0-only gpl-3.0-or-later hpnd icu ijg ipl-1.0 isc lgpl-2.0 lgpl-2.0-only
lgpl-2.0-or-later lgpl-2.1 lgpl-2.1-only lgpl-2.1-or-later lgpl-3.0 lgpl-3.0-only lgpl-3.0-or-later libpng libpng-2.0
lppl-1.3c mit mit-0 mit-modern-variant mpl-1.0 mpl-1.1 mpl-2.0 ms-pl ms-rl mulanpsl-2.0 ncsa odbl-1.0 ofl-1.0 ofl-1.1
openssl osl-3.0 pddl-1.0 php-3.01 postgresql psf-2.0 python-2.0 qpl-1.0 ruby sspl-1.0 unicode-3.0 unicode-dfs-2016
unlicense upl-1.0 vim w3c wtfpl x11 zlib zpl-2.1
""".split())
# SPDX identifiers of the exceptions that may follow ``with``.
EXCEPTIONS = frozenset("""
autoconf-exception-2.0 autoconf-exception-3.0 bison-exception-2.2 classpath-exception-2.0 fltk-exception font-exception-2.0
gcc-exception-2.0 gcc-exception-3.1 gpl-3.0-linking-exception gpl-cc-1.0 libtool-exception linux-syscall-note
llvm-exception lgpl-3.0-linking-exception ocaml-lgpl-linking-exception openjdk-assembly-exception-1.0
openvpn-openssl-exception qt-gpl-exception-1.0 qt-lgpl-exception-1.1 swift-exception u-boot-exception-2.0
universal-foss-exception-1.0 wxwindows-exception-3.1
""".split())
ACCEPTED = frozenset({"mit", "apache", "bsd", "isc", "cc0", "cc-by", "unlicense", "zlib"})
# Licences that an exception makes acceptable, as pairs of family and exception.
ACCEPTED_WITH = frozenset({("gpl", "classpath-exception-2.0"), ("gpl", "gcc-exception-3.1"), ("gpl", "linux-syscall-note")})
BINDS = {"or": 1, "and": 2, "with": 3}
FAMILIES = re.compile(r"(mit|apache|lgpl|agpl|gpl|bsd|isc|mpl|epl|cc-by-nc|cc-by-sa|cc-by|cc0)\b")


@functools.lru_cache(maxsize=1)
def phrases() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    known = {p: (label, BASE_TRUST, True) for p, label in BASE_PHRASES.items()}
    known |= {p: (label, trust, False) for p, (label, trust) in NOTICES.items()}
    for phrase, what in known.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, *what))
    automaton.make_automaton()
    return automaton


@functools.lru_cache(maxsize=1)
def tags() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word(TAG, TAG)
    automaton.make_automaton()
    return automaton


def postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order, operators in lower case;
    ``with`` binds closer than ``and``, ``and`` closer than ``or``. Other words
    may follow the expression. None if it is not well formed."""
    out, stack, operand_next = [], [], True
    for item in ITEM.findall(expression):
        name = item.lower()
        follows = name in BINDS or name == ")"
        if not operand_next and not follows:
            break
        if operand_next and follows:
            return None
        if name == "(":
            stack.append(name)
        elif name == ")":
            while stack and stack[-1] != "(":
                out.append(stack.pop())
            if not stack:
                return None
            stack.pop()
        elif name in BINDS:
            while stack and BINDS.get(stack[-1], 0) >= BINDS[name]:
                out.append(stack.pop())
            stack.append(name)
            operand_next = True
        else:
            out.append(item)
            operand_next = False
    if operand_next or "(" in stack:
        return None
    return out + stack[::-1]


def family(identifier: str) -> str:
    """The label of a licence identifier: its family, or its own text."""
    name = identifier.lower().rstrip("+")
    found = FAMILIES.match(name)
    return found[1] if found else name


def evaluate(steps: list[str], accepted: frozenset[str] = ACCEPTED,
             accepted_with: frozenset[tuple[str, str]] = ACCEPTED_WITH) -> tuple[set[str], bool] | None:
    """The labels named in a postfix expression, and whether its terms can be
    met with accepted licences only. ``with`` makes a pair of one licence and one
    exception, accepted like the licence or as a pair. None if a name is not that
    of a known licence or exception."""
    stack: list[tuple[set[str], bool]] = []
    exception = None
    for at, step in enumerate(steps):
        if step == "with":
            labels, met = stack.pop()
            stack.append((labels, met or (min(labels), exception) in accepted_with))
        elif step in BINDS:
            (more, right), (labels, left) = stack.pop(), stack.pop()
            stack.append((labels | more, left and right if step == "and" else left or right))
        elif at and steps[at + 1:at + 2] == ["with"]:
            # The licence must stand alone right before its exception.
            exception = step.lower()
            if exception not in EXCEPTIONS or steps[at - 1] in BINDS:
                return None
        elif step.lower().rstrip("+") in LICENCES:
            stack.append(({family(step)}, family(step) in accepted))
        else:
            return None
    return stack[0]


def licence_report(text: str) -> tuple:
    """Word count, places of the named licences, labels, trust and acceptance.

    Trust is 1 with a well-formed tag; else notices add up as independent
    evidence. ``accepted`` is null without a well-formed tag, and true only if
    every tag's expression can be met.
    """
    lowered = ascii_lower(text)
    words = WORDS.findall(lowered)
    joined = f" {' '.join(words)} "
    places, base, labels, doubt = [], set(), set(), {}
    counted = word = 0
    for end, (size, label, trust, named) in phrases().iter(joined):
        labels.add(label)
        doubt[label] = min(1 - trust, doubt.get(label, 1.0))
        if named:
            base.add(label)
            # Words are counted on from the last place, as a phrase never begins far before it.
            start = end - size + 1
            word += joined.count(" ", counted, start) if start >= counted else -joined.count(" ", start, counted)
            counted = start
            places.append(word)
    accepted = None
    for end, _ in tags().iter(lowered):
        if ((found := EXPRESSION.match(text, end + 1)) and (steps := postfix(found[1]))
                and (answer := evaluate(steps))):
            tagged, allowed = answer
            labels |= tagged
            accepted = allowed and accepted is not False
    score = 1.0
    for value in doubt.values():
        score *= value
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            sorted(base), sorted(labels), 1.0 if accepted is not None else 1.0 - score, accepted)


REPORT = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
          "labels array<string>, score double, accepted boolean")


def with_licences(docs: DataFrame, text: str = "text", name: str = "licence") -> DataFrame:
    """``docs`` with what :func:`licence_report` finds in each whole text, as a
    struct in column ``name``; a null text counts as empty."""
    return docs.withColumn(name, text_struct(licence_report, REPORT)(F.col(text)))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the named licences."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return with_licences(docs).select(
        "doc_id", "licence.n_words", "licence.n_base", "licence.first_word", "licence.last_word",
        F.array_join("licence.base_labels", ",").alias("base_labels"),
        F.array_join("licence.labels", ",").alias("labels"), "licence.score", "licence.accepted")
