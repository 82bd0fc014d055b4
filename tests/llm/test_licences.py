import re
import time

import pytest

from eventlayers.llm import licences


def value(expression):
    steps = licences.postfix(expression)
    return steps and licences.evaluate(steps)


def test_expressions():
    assert value("MIT") == ({"mit"}, True)
    assert value("GPL-2.0-only OR MIT") == ({"gpl", "mit"}, True)
    assert value("GPL-2.0-only AND MIT") == ({"gpl", "mit"}, False)
    assert value("GPL-3.0 AND MIT OR Apache-2.0") == ({"gpl", "mit", "apache"}, True)
    assert value("GPL-3.0 AND (MIT OR Apache-2.0)") == ({"gpl", "mit", "apache"}, False)
    assert value("Apache-2.0 WITH LLVM-exception AND MIT") == ({"apache", "mit"}, True)
    assert value("MIT this file is part of a set") == ({"mit"}, True)
    for broken in ("", "OR MIT", "MIT AND", "(MIT", "MIT)", "()"):
        assert value(broken) is None


def test_only_known_names_are_licences():
    for text in ("see below", "MIT and other files", "none", "MIT WITH fries", "LLVM-exception"):
        assert value(text) is None
    assert value("(MIT OR Apache-2.0) WITH LLVM-exception") is None
    assert value("GPL-2.0-only WITH Classpath-exception-2.0") == ({"gpl"}, True)
    assert value("GPL-2.0-only WITH Bison-exception-2.2") == ({"gpl"}, False)


def plain(text):
    """Word count and places of the named licences, looked for at every word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    found = {i: label for i in range(len(words)) for phrase, label in licences.BASE_PHRASES.items()
             if words[i:i + len(phrase.split())] == phrase.split()}
    return len(words), len(found), min(found, default=None), max(found, default=None), ",".join(sorted(set(found.values())))


def test_given_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = licences.licence_labels(spark, small).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {key: plain(text) for key, text in texts.items()}


def test_many_notices_take_linear_time():
    text = "under the mit license or the general public license, " * 40_000
    began = time.process_time()
    assert licences.licence_report(text)[1:4] == (80_000, 2, 9 * 40_000 - 3)
    assert time.process_time() - began < 10


def test_reports():
    report = licences.licence_report("Under the MIT-License, or the  apache\nlicense. Mit license!")
    assert report[:6] == (10, 3, 2, 8, ["apache", "mit"], ["apache", "mit"])
    assert 0.9 < report[6] < 1 and report[7] is None
    assert licences.licence_report("permit license")[1:6] == (0, None, None, [], [])
    tagged = licences.licence_report("# SPDX-License-Identifier: GPL-2.0 OR MIT\ncode")
    assert tagged[5:] == (["gpl", "mit"], 1.0, True)
    assert licences.licence_report("mit license license mit license")[1:4] == (2, 0, 3)


@pytest.mark.parametrize("column", ["text", "body"])
def test_odd_texts(docs, odd_texts, column):
    frame = docs(*odd_texts).withColumnRenamed("text", column)
    rows = {r.doc_id: r.licence for r in licences.with_licences(frame, column).collect()}
    assert len(rows) == len(odd_texts)
    assert rows[0].n_words == 0 and rows[0].first_word is None and rows[0].score == 0
    assert rows[8].n_words == 30_000
    assert licences.with_licences(frame.where("false"), column).count() == 0
