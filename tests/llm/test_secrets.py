import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlayers.llm import secrets

# All credentials here are made up for the tests.
BODY = "A1b2C3d4E5" * 3
GOOD = "ghp_" + BODY + secrets.checksum(BODY)


def plain(text):
    """Every base kind by scanning the whole text with its pattern."""
    found = [("assign", m.start(), m.end()) for m in re.finditer(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["password", "Token", "api_key", "apikey", "APIKEY", "secret", "toKen", "=", ": ", "'", '"',
                                 "abc", "abcdef123456", "AKIA", "AKIA" + "Q" * 16, "0af3" * 6, " ", "é", "İ", "\n"]),
                max_size=14).map("".join))
def test_prefilter_loses_nothing(text):
    found = [(s["kind"], s["start"], s["end"]) for s in secrets.secret_spans(text) if s["kind"] != "checked"]
    assert sorted(found) == sorted(plain(text))


def test_checksum_decides():
    assert [s["kind"] for s in secrets.secret_spans(f"x {GOOD} y")] == ["checked"]
    wrong = GOOD[:-1] + ("0" if GOOD[-1] != "0" else "1")
    assert secrets.secret_spans(f"x {wrong} y") == []


def test_redaction_keeps_clean_rows(docs, odd_texts):
    texts = [*odd_texts, f"é {GOOD}, password = hunter22 end", "token economy"]
    rows = {r.doc_id: r.text for r in secrets.without_secrets(docs(*texts)).collect()}
    assert [rows[i] for i in range(len(odd_texts))] == odd_texts
    assert rows[len(odd_texts)] == "é [CHECKED], [ASSIGN] end"
    assert rows[len(odd_texts) + 1] == "token economy"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_document_has_its_row(spark, data_root, name):
    rows = secrets.secret_digests(spark, f"{data_root}/{name}")
    assert rows.count() == spark.read.parquet(f"{data_root}/{name}/documents.parquet").count()
    assert rows.where("n_assign > 0 AND spans LIKE '%assign:%'").count() > 0
