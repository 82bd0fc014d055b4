import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlayers.llm import pii

# All names, numbers and addresses here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "phone" and 10 <= len(digits) <= 15 \
                    or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) \
                    or kind == "card" and 14 <= len(digits) <= 19 and pii.luhn(digits):
                out.append((m.start(), m.end(), kind))
    return sorted(out)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "_", "-", "+", " ", "1", "25", "300", "001", "4111 1111 1111 1111",
                                 "1.2.3.4", "a@b.c", "(0) ", "55512345678", "é"]), max_size=16).map("".join))
def test_identifiers_equal_plain_patterns(text):
    assert sorted(pii.identifiers(text)) == plain(text)


def test_long_runs_of_digits():
    assert pii.identifiers("0" * 5000 + ".1.2.3") == [(0, 5006, "ip")]
    assert pii.identifiers("1" * 5000 + ".1.2.3") == []


def test_a_document_counts_once(docs):
    # One text names the address three times in other words; that proves nothing about "contact".
    mail = "contact kim@example.org"
    texts = [f"quiet rain fell {mail} before dawn. nobody knew {mail} seven boats. harbour town {mail} left"]
    texts += [f"contact {i}" for i in range(9)] + ["plain"] * 990
    rows = {r.doc_id: r for r in pii.personal_spans(docs(*texts)).collect()}
    assert all(rows[i].spans == [] for i in range(1, 10))


def test_columns_of_any_name_stay(docs):
    frame = docs("to kim@example.org").selectExpr("*", "1 AS key", "2 AS _key", "3 AS spans")
    assert [tuple(r) for r in pii.sanitised(frame).collect()] == [(0, "to [EMAIL]", 1, 2, 3)]


def test_luhn():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_revealing_terms_are_removed(docs):
    other = ["quiet rain fell over harbour town", "nobody knew what market would bring", "seven boats left before dawn"]
    texts = [f"{a} Zorblatt kim@example.org {b}" for a, b in zip(other, other[1:] + other[:1])] + other * 9
    rows = pii.sanitised(docs(*texts, None)).collect()
    out = {r.doc_id: r.text for r in rows}
    assert len(out) == len(texts) + 1 and out[len(texts)] is None
    for i, (a, b) in enumerate(zip(other, other[1:] + other[:1])):
        assert out[i] == f"{a} [REMOVED] [EMAIL] {b}"
    assert [out[i] for i in range(3, len(texts))] == texts[3:]


def test_revealing_terms_are_removed_wherever_they_occur(docs):
    other = ["quiet rain fell over harbour town", "nobody knew what market would bring", "seven boats left before dawn"]
    far = " ".join(f"word{i}" for i in range(40))
    texts = [f"{a} Zorblatt kim@example.org {b}" for a, b in zip(other, other[1:] + other[:1])]
    texts[0] += f" {far} zorblatt, zorblatt@example.org"
    texts += ["Then ZORBLATT went home"] + other * 40
    out = {r.doc_id: r.text for r in pii.sanitised(docs(*texts)).collect()}
    assert out[0] == f"{other[0]} [REMOVED] [EMAIL] {other[1]} {far} [REMOVED], [EMAIL]"
    assert out[3] == "Then [REMOVED] went home"
    assert [out[i] for i in range(4, len(texts))] == texts[4:]


def test_short_names_are_removed_and_common_short_words_stay(docs):
    other = ["quiet rain fell over a harbour", "nobody knew of a market", "seven boats left at a dawn"]
    texts = [f"{a}, {name} {mail} {a}" for name, mail in [("Bo", "bo.k@example.org"), ("李", "li@example.org")]
             for a in other] + other * 60
    out = {r.doc_id: r.text for r in pii.sanitised(docs(*texts)).collect()}
    assert [out[i] for i in range(6)] == [f"{a}, [REMOVED] [EMAIL] {a}" for a in other] * 2
    assert [out[i] for i in range(6, len(texts))] == texts[6:]


def test_copies_prove_nothing(docs):
    rows = pii.personal_spans(docs(*["meet Zorblatt kim@example.org today"] * 9, *["plain"] * 20)).collect()
    assert all(r.spans == r.base for r in rows) and len(rows) == 29


def test_odd_texts(docs, odd_texts):
    assert all(r.spans == [] for r in pii.personal_spans(docs(*odd_texts)).collect())
    assert pii.personal_spans(docs("a").where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_document_has_its_row(spark, data_root, name):
    rows = pii.personal_data_digests(spark, f"{data_root}/{name}")
    assert rows.count() == spark.read.parquet(f"{data_root}/{name}/documents.parquet").count()


def test_a_name_in_its_own_address_needs_no_further_evidence(docs):
    # Made-up names. The address occurs once, as do the words around it.
    texts = ["Ask Zorblatt today, zorblatt.info7@example.org, about info boats", "Zorblatt left"]
    texts += ["info"] * 200 + ["plain"] * 800
    out = {r.doc_id: r.text for r in pii.sanitised(docs(*texts)).collect()}
    # Two of 1,002 texts have the name: log2(501) / log2(1002) is just below the limit for removal.
    assert out[0] == "Ask [GENERAL] today, [EMAIL], about info boats" and out[1] == "[GENERAL] left"
    assert [out[i] for i in range(2, len(texts))] == texts[2:]
