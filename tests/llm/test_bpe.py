import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlayers.llm import bpe


@pytest.fixture(scope="module")
def coder():
    return bpe.ByteBpe(bpe.ranks_path(), leaf_chars=3)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(list("ab'sdlv 1²é\n\t\x1c\x85　.!-漢字ñ́🙂")), max_size=60))
def test_tree_equals_the_library(coder, text):
    ids = coder.encode(text)
    assert ids.tolist() == coder.coder.encode_ordinary(text)
    assert coder.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=80))
def test_any_text_survives_the_round_trip(coder, text):
    ids = coder.encode(text)
    assert ids.tolist() == coder.coder.encode_ordinary(text)
    assert coder.decode(ids).decode() == text


def test_table_of_odd_texts(spark, docs, odd_texts, coder):
    rows = bpe.tokenized(docs(*odd_texts), bpe.ranks_path()).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        ids = np.frombuffer(row.token_ids, dtype="<u4")
        assert ids.tolist() == coder.coder.encode_ordinary(row.text or "")
        assert row.n_tokens == len(ids) and bytes(row.decoded).decode() == (row.text or "")
    assert bpe.tokenized(docs("a").where("false"), bpe.ranks_path()).count() == 0
