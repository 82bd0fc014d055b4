"""Byte-level BPE encoding and decoding by tree reduction.

A long text is encoded in halves, down to leaves of bounded length. Two encoded
neighbours are joined by encoding a window around their border anew. The window
grows on either side until it ends at a place that no match of the split
pattern can span; there both sides encode independently, so the tokens outside
the window are those of the whole text. Joining is associative and the empty
text is its unit, so any tree over the pieces gives the same ids.

Token ids are kept packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.sources.tables import read_table, spread

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 1 << 10


def ranks_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def white(char: str) -> bool:
    """Unicode white space, which leaves out the four separator controls."""
    return char.isspace() and not "\x1c" <= char <= "\x1f"


def splits(before: str, after: str) -> bool:
    """Whether the pattern always splits between two neighbouring characters:
    no match goes on after white space begins, nor from a letter or a digit to
    another class."""
    if white(after):
        return not white(before)
    kind = unicodedata.category(before)[0]
    return kind in "LN" and unicodedata.category(after)[0] not in (kind, "C")


class ByteBpe:
    """A vocabulary of byte sequences with ranks, as a ``.tiktoken`` file has it."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf_chars = leaf_chars
        self.coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, dtype=np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``, without special tokens."""
        if len(text) <= self.leaf_chars:
            return np.array(self.coder.encode_ordinary(text), dtype="<u4")
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Ids of ``left + right`` from the ids of both."""
        start, end = len(left) - 1, 1
        while start > 0 and not splits(left[start - 1], left[start]):
            start -= 1
        while end < len(right) and not splits(right[end - 1], right[end]):
            end += 1
        start = max(start, 0)
        window = np.array(self.coder.encode_ordinary(left[start:] + right[:end]), dtype="<u4")
        kept = self.tokens_within(left_ids[::-1], len(left[start:].encode()))
        dropped = self.tokens_within(right_ids, len(right[:end].encode()))
        return np.concatenate([left_ids[:len(left_ids) - kept], window, right_ids[dropped:]])

    def tokens_within(self, ids: np.ndarray, size: int) -> int:
        """How many leading ids make up ``size`` bytes; windows are short, so
        few ids are looked at."""
        total, n, step = 0, 0, 64
        while total < size:
            ends = total + np.cumsum(self.lengths[ids[n:n + step]])
            if ends[-1] >= size:
                return n + int(np.searchsorted(ends, size)) + 1
            total, n, step = int(ends[-1]), n + step, step * 2
        return n

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the ids: those of the halves, one after the other."""
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def coded(text: Column | str, path: str, leaf_chars: int = LEAF_CHARS) -> Column:
    """``token_ids`` (packed) of each whole text and ``decoded``, the bytes that
    they stand for. A null text counts as empty. Texts are taken one by one from
    their Arrow batch, so that a task holds little besides it, and the vocabulary
    is let go at its end, so that idle Python workers hold none."""
    @F.arrow_udf("token_ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(path, leaf_chars)
        for texts in batches:
            ids = pa.array((bpe.encode(t.as_py() or "").tobytes() for t in texts), pa.binary())
            decoded = pa.array((bpe.decode(np.frombuffer(i.as_py(), dtype="<u4")) for i in ids), pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], names=["token_ids", "decoded"])

    return both(text)


def tokenized(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed), ``n_tokens`` and ``decoded`` (the
    ids turned back into bytes). Columns of those names are replaced."""
    return (docs.withColumn("_coded", coded(F.col(text), path))
            .withColumn("token_ids", F.col("_coded.token_ids"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
            .withColumn("decoded", F.col("_coded.decoded")).drop("_coded"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes, for every
    document."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return tokenized(docs, ranks_path()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
