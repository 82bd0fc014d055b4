import os
import random

import pytest
from tokenizers import Tokenizer

from eventlayers.llm.token_counts import TokenCounter, document_token_counts, ranks_path, with_token_counts


@pytest.fixture(scope="module")
def library():
    """The same vocabulary in another library, which reads a text as a whole."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokens(library, text):
    return len(library.encode(text or "", add_special_tokens=False))


def test_spliced_chunks_count_like_whole_texts(library):
    # Texts made up of pieces that meet at awkward places.
    pieces = ["<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n", "a", "the", "'s", "!", "?!", "12", "é", "語", "😀",
              "\x1c", " ", " ", "　", "…", "\t", " world", "́", "​"]
    rng, small = random.Random(1), TokenCounter(ranks_path(), chunk=20, overlap=13)
    for _ in range(1500):
        chosen = rng.sample(pieces, rng.choice([1, 2, 5, len(pieces)]))
        text = "".join(rng.choice(chosen) for _ in range(rng.randint(0, 120)))
        assert small.count(text) == tokens(library, text), repr(text)


def test_odd_texts(docs, odd_texts, library):
    frame = docs(*odd_texts, "a" * 5000 + "<|endoftext|>").withColumnRenamed("doc_id", "n_bytes")
    rows = with_token_counts(frame, ranks_path()).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(tokens(library, r.text) for r in rows)
    assert all(r.n_bytes == len((r.text or "").encode()) and r.over_limit == (r.n_tokens > 1024) for r in rows)
    assert with_token_counts(docs("a").where("false"), ranks_path()).count() == 0


def test_given_documents(spark, small, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = {r.doc_id: r.n_tokens for r in document_token_counts(spark, small).collect()}
    assert found == {key: tokens(library, text) for key, text in texts.items()}
