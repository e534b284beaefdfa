"""Byte-level byte-pair encoding and decoding with a public rank file.

Texts are cut into pieces by the vocabulary's split pattern. The distinct
pieces of a batch are encoded together: pieces of similar length lie in one
padded matrix of token ids, and in every round each row merges its leftmost
pair of lowest rank, which shortens all rows of the matrix by one column.
The rank of a pair is looked up in an open-addressing hash table.

Token ids are held as little-endian unsigned 32-bit integers in a binary
column (``token_ids``), four bytes a token.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files of this family cut a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_MERGE = np.iinfo(np.int32).max
#: Pieces above this many bytes are merged one by one with a heap, whose cost
#: grows with n log n instead of the square of the length.
MATRIX_BYTES = 192
CACHED_PIECES = 150_000
SLICE_CHARS = 1_000_000


class PairTable:
    """Hash table from a pair of token ids to the id of their merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(merged) * 2).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_MERGE, np.int32)
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        waiting = np.arange(len(keys))
        while len(waiting):
            free = self.keys[slots[waiting]] == -1
            _, first = np.unique(slots[waiting], return_index=True)
            placed = waiting[first][free[first]]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], merged[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slots[waiting] = (slots[waiting] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token's id, which is its rank; NO_MERGE where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.values[slots], NO_MERGE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return ranks


def read_ranks(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of every token id."""
    return {int(rank): base64.b64decode(token)
            for token, rank in (line.split() for line in rank_file.splitlines() if line)}


class BytePairEncoder:
    """Encodes with one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ids = {token: rank for rank, token in read_ranks(rank_file).items()}
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = np.array([(self.ids[token[:k]], self.ids[token[k:]], rank)
                          for token, rank in self.ids.items() for k in range(1, len(token))
                          if token[:k] in self.ids and token[k:] in self.ids],
                         np.int64).reshape(-1, 3)
        self.pairs = PairTable(*pairs.T)
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[list[bytes]]:
        """Packed token ids of each text, by slices of about a megabyte of text."""
        for group in _slices(texts):
            cut = [self.split(text) for text in group]
            fresh = set(chain.from_iterable(cut)).difference(self.cache)
            if len(self.cache) + len(fresh) > CACHED_PIECES:
                self.cache = {}
                fresh = set(chain.from_iterable(cut))
            self._learn(list(fresh))
            yield [b"".join(map(self.cache.__getitem__, pieces)) for pieces in cut]

    def _learn(self, pieces: list[str]) -> None:
        encoded = [piece.encode("utf-8") for piece in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        low = 0
        for width in (2, 4, 6, 8, 10, 12, 16, 24, 32, 48, 64, 96, MATRIX_BYTES):
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            for part in np.array_split(rows, max(1, len(rows) * width // 1_000_000)):
                if len(part):
                    self._merge_rows(pieces, encoded, part, lengths[part], width)
        for row in np.flatnonzero(lengths > MATRIX_BYTES):
            self.cache[pieces[row]] = self._merge_long(encoded[row])

    def _merge_rows(self, pieces, encoded, rows, lengths, width) -> None:
        raw = np.frombuffer(b"".join(encoded[r].ljust(width, b"\0") for r in rows), np.uint8)
        ids = self.byte_ids[raw].reshape(len(rows), width)
        ranks = self.pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), -1)
        ranks[np.arange(1, width) >= lengths[:, None]] = NO_MERGE
        while len(rows):
            at = (ranks.argmin(axis=1) if ranks.shape[1]
                  else np.zeros(len(rows), np.int64))
            best = (ranks[np.arange(len(rows)), at] if ranks.shape[1]
                    else np.full(len(rows), NO_MERGE, np.int32))
            done = best == NO_MERGE
            if done.any():
                packed, size = ids[done].astype("<u4"), lengths[done]
                for row, values, n in zip(rows[done], packed, size):
                    self.cache[pieces[row]] = values[:n].tobytes()
                rows, ids, ranks = rows[~done], ids[~done], ranks[~done]
                lengths, at, best = lengths[~done], at[~done], best[~done]
                if not len(rows):
                    return
            n, here = len(rows), np.arange(len(rows))
            ids[here, at] = best
            ids = ids[np.arange(ids.shape[1]) != at[:, None] + 1].reshape(n, -1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(n, -1)
            lengths = lengths - 1
            for left in (at - 1, at):  # the pairs on both sides of the new token
                touched = np.flatnonzero((left >= 0) & (left + 1 < lengths))
                column = left[touched]
                ranks[touched, column] = self.pairs.rank(
                    ids[touched, column], ids[touched, column + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, lowest rank and leftmost first."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                joined = parts[i] + parts[after[i]]
                if joined in self.ids:
                    heapq.heappush(queue, (self.ids[joined], i, joined))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, joined = heapq.heappop(queue)
            if not parts[i] or after[i] >= len(parts) or parts[i] + parts[after[i]] != joined:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = joined, b"", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ids[part] for part in parts if part], "<u4").tobytes()


def _slices(texts: Iterable[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(rank_file, pattern)


def _rank_file(spark: SparkSession, path: str):
    """The rank file's bytes for every task; a vocabulary is about a megabyte."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, rank_path: str, text: str = "text", into: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the packed token ids of each text as binary column ``into``.

    A null text counts as empty and has no tokens. No special tokens are
    recognised or added. A column already named ``into`` is replaced; all
    other columns and rows pass through.
    """
    ranks = _rank_file(docs.sparkSession, rank_path)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks.value, pattern)
        for batch in batches:
            for part in encoder.encode(batch):
                yield pd.Series(part, dtype=object)
        pa.default_memory_pool().release_unused()  # later steps run in the same worker

    return docs.withColumn(into, encoded(F.coalesce(F.col(f"`{text}`"), F.lit(""))))


def decode(tokens: DataFrame, rank_path: str, ids: str = "token_ids",
           into: str = "decoded") -> DataFrame:
    """Add the bytes that the packed token ids stand for as binary column
    ``into``; null ids give no bytes. An id outside the vocabulary is an error."""
    ranks = _rank_file(tokens.sparkSession, rank_path)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = read_ranks(ranks.value).__getitem__
        for batch in batches:
            for begin in range(0, len(batch), 500):
                yield pd.Series([b"".join(map(token, np.frombuffer(packed, "<u4").tolist()))
                                 for packed in batch.iloc[begin:begin + 500]], dtype=object)
        pa.default_memory_pool().release_unused()

    return tokens.withColumn(into, decoded(F.coalesce(F.col(f"`{ids}`"), F.lit(b""))))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document: its token count and the SHA-256 of its packed ids and of
    the bytes decoded from them, to compare two encoders without their output."""
    tokens = encode(docs.select("doc_id", "text"), rank_path).drop("text")
    return decode(tokens, rank_path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary_path())
