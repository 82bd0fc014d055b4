"""Token counts of whole texts by overlap resynchronisation.

A long text is encoded in chunks that overlap. Two neighbours are spliced at a
place in their overlap where both have a token border and where the split
pattern breaks the text whatever stands around it: the tokens before that place
are those of the first chunk, the others those of the second. If an overlap has
no such place, as within a long run of one character, it is widened. So a
text of any length is counted exactly, and no more than a chunk of its tokens is
held at a time.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.llm.bpe import SPLIT, splits
from eventlayers.sources.tables import read_table, spread

RANKS = "byte_bpe_50k.tiktoken"
# Strings that the vocabulary turns into one token wherever they stand, and its id.
SPECIAL = {"<|endoftext|>": 50256}
CHUNK_CHARS = 1024
# More characters than any special string has, so that one of two chunks sees it whole.
OVERLAP_CHARS = 32
TOKEN_LIMIT = 1024


def ranks_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


class TokenCounter:
    """Counts the tokens of texts under one byte-level BPE vocabulary."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.chunk, self.overlap = chunk, max(overlap, *map(len, SPECIAL))
        self.coder = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        sizes = {rank: len(token) for token, rank in ranks.items()}
        sizes |= {rank: len(token.encode()) for token, rank in SPECIAL.items()}
        self.sizes = np.zeros(max(sizes) + 1, dtype=np.int64)
        self.sizes[list(sizes)] = list(sizes.values())

    def borders(self, text: str) -> np.ndarray:
        """Where the tokens of ``text`` end, in bytes, after a leading 0."""
        ids = self.coder.encode_to_numpy(text, allowed_special="all")
        return np.concatenate([[0], np.cumsum(self.sizes[ids])])

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        start, end = 0, self.chunk + self.overlap
        if len(text) <= end:
            return len(self.coder.encode(text, allowed_special="all"))
        own, passed, total = self.borders(text[:end]), 0, 0
        while end < len(text):
            # The next chunk begins where the overlap does.
            after = end - self.overlap
            following = self.borders(text[after:end + self.chunk])
            place, width = self.common_border(text, start, own, after, end, following), self.overlap
            while place is None and end < len(text):
                width *= 2
                end = min(after + width, len(text))
                own = self.borders(text[start:end])
                following = self.borders(text[after:end + self.chunk])
                place = self.common_border(text, start, own, after, end, following)
            if place is None:
                break
            total += place[0] - passed
            own, passed = following, place[1]
            start, end = after, min(end + self.chunk, len(text))
        return total + len(own) - 1 - passed

    def common_border(self, text: str, start: int, own: np.ndarray, after: int, end: int,
                      following: np.ndarray) -> tuple[int, int] | None:
        """Tokens that the chunk from ``start`` and the one from ``after`` have
        before the first safe border that both share up to ``end``."""
        base = len(text[start:after].encode())
        for at in range(after, end):
            if splits(text[at - 1], text[at]):
                ahead = len(text[after:at].encode())
                first, second = np.searchsorted(own, base + ahead), np.searchsorted(following, ahead)
                if own[first] == base + ahead and following[second] == ahead:
                    return int(first), int(second)
        return None


@functools.lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    """One vocabulary for each Python worker."""
    return TokenCounter(path)


def token_count(text: Column | str, path: str) -> Column:
    """The number of tokens of each whole text under the ranks at ``path``; none
    for a null or empty text. Special strings count as one token."""
    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array((counter(path).count(t.as_py() or "") for t in texts), pa.int64())

    return counts(text)


def with_token_counts(docs: DataFrame, path: str, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of each text; columns of those names are replaced. Repeated
    rows are counted each, and an empty table stays empty."""
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": token_count(F.col(text), path),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    ``TOKEN_LIMIT`` tokens."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return with_token_counts(docs, ranks_path()).drop("text")
