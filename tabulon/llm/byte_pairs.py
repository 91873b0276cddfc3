"""Byte-level BPE encoding and decoding by a tree reduction.

A long text is halved until the parts are short, and the parts are encoded.
Neighbours are then joined: only a window around the seam is encoded again.
The window grows on both sides until it reaches a place where a word
character is followed by a space or a line break. No match of the split
pattern runs across such a place, and none looks across it, so the tokens
outside the window are those of the whole text. Decoding joins the bytes of
both halves up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

#: How a text is split before the bytes of each match are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where no match runs on, whatever stands before or after.
BREAK = re.compile(r"(?<=[0-9A-Za-zÀ-ɏ.,])(?=[ \n])")
#: Texts of up to so many characters, and ids of up to so many, are done in one go.
LEAF = 16_384
#: How far a window reaches at first, in characters.
WINDOW = 64


class BytePairs:
    """Encodes and decodes with the merge ranks of a vocabulary."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.codec = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def plain(self, text: str) -> np.ndarray:
        return np.array(self.codec.encode_ordinary(text), np.uint32)

    def encode(self, text: str, leaf: int = LEAF) -> np.ndarray:
        """The ids of ``text``, the same for every ``leaf`` size."""
        if len(text) <= max(leaf, 1):
            return self.plain(text)
        seam = len(text) // 2
        left, right = self.encode(text[:seam], leaf), self.encode(text[seam:], leaf)
        start, stop = last_break(text, seam), first_break(text, seam)
        replaced = len(self.plain(text[start:seam])), len(self.plain(text[seam:stop]))
        return np.concatenate([left[: len(left) - replaced[0]], self.plain(text[start:stop]), right[replaced[1] :]])

    def decode(self, ids: np.ndarray, leaf: int = LEAF) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= max(leaf, 1):
            return self.codec.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half], leaf) + self.decode(ids[half:], leaf)


def last_break(text: str, seam: int) -> int:
    """The last break before ``seam``, else the start of the text."""
    width = WINDOW
    while width < 2 * seam:
        low = max(0, seam - width)
        found = [m.start() for m in BREAK.finditer(text, low, seam) if m.start() > low]
        if found:
            return found[-1]
        width *= 2
    return 0


def first_break(text: str, seam: int) -> int:
    """The first break after ``seam``, else the end of the text."""
    found = BREAK.search(text, seam + 1)
    return found.start() if found else len(text)


@lru_cache(maxsize=4)
def byte_pairs(ranks: bytes) -> BytePairs:
    """One codec for each vocabulary in a Python process."""
    return BytePairs(ranks)


def read_ranks(path: str) -> bytes:
    """The vocabulary file at ``path``, which only the driver needs to see."""
    with open(os.path.expanduser(path), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of every document: little-endian unsigned 32-bit
    integers, in one binary value. A null text counts as empty and has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = byte_pairs(shared.value)
        for batch in batches:
            ids = [codec.encode(x or "").astype("<u4").tobytes() for x in batch[text]]
            yield pd.DataFrame({key: batch[key], "ids": ids})

    return docs.select(key, text).mapInPandas(encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(tokens: DataFrame, ranks: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``tokens`` with their ``ids`` and ``bytes``, the UTF-8 text that they
    stand for. Null ids stand for no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = byte_pairs(shared.value)
        for batch in batches:
            texts = [codec.decode(np.frombuffer(x or b"", "<u4")) for x in batch[ids]]
            yield pd.DataFrame({key: batch[key], "ids": batch[ids], "bytes": texts})

    kind = tokens.schema[key].dataType.simpleString()
    return tokens.select(key, ids).mapInPandas(decode, f"`{key}` {kind}, ids binary, bytes binary")
