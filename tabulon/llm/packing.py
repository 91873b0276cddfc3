"""Packing token sequences by first-fit decreasing.

Documents are dealt at random into groups of bounded size, and each group is
packed on its own, the longest pieces first. A tournament tree over the free
room of the group's sequences finds the first one with room for a piece in a
number of steps that grows with the logarithm of their count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.byte_pairs import byte_pairs
from tabulon.llm.memory import tidy
from tabulon.llm.workspace import Workspace

#: Documents whose pieces are handed over at a time.
DOCUMENTS = 1_000
#: Pieces packed together, about; more leave a little less padding.
GROUP_PIECES = 50_000


def first_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece; ``sizes`` fall, up to ``room``.

    ``tree[1]`` has the most free room of all sequences, and the children of
    node n are 2n and 2n + 1.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    tree = [room] * (2 * leaves)
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        sequence[i], offset[i] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
    return sequence, offset


def token_pieces(docs: DataFrame, ranks: bytes, length: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids and then ``end_id``, cut into pieces of at most
    ``length`` ids: ``key``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens`` and the ``ids`` themselves, little-endian 32-bit."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = byte_pairs(shared.value)
        for batch in (b.iloc[at : at + DOCUMENTS] for b in batches for at in range(0, len(b), DOCUMENTS)):
            pieces = []
            for name, content in zip(batch[key], batch[text], strict=True):
                ids = np.append(codec.plain(content or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), length):
                    part = ids[start : start + length].tobytes()
                    pieces.append((name, start, len(part) // 4, zlib.crc32(part), len(ids), part))
            out = pd.DataFrame(pieces, columns=[key, "start", "length", "ids_crc32", "doc_tokens", "ids"])
            yield out.astype({key: batch[key].dtype})

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    return docs.select(key, text).mapInPandas(tidy(cut), schema)


def pack_pieces(pieces: DataFrame, room: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences
    of ``room`` ids. ``pieces`` must be a finished table with a column
    ``length``, from 1 to ``room``; all its columns stay.

    The group of a piece is drawn by its place in the table, so neither
    repeated rows nor copies of a text can crowd a group.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("length", ascending=False, kind="stable")
        sequence, offset = first_fit(group["length"].to_numpy(), room)
        return group.assign(sequence_id=(group["_group"].to_numpy() << 32) + sequence, offset=offset).drop(columns="_group")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.withColumn("_group", drawn).groupBy("_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every id of every document lies, one row per piece: ``key``,
    ``start`` and ``length`` of the piece in its document, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset``, and the ``ids`` themselves,
    little-endian 32-bit.

    A null text counts as empty and is packed as its end id alone. Repeated
    rows are packed each; an empty table gives no pieces.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = token_pieces(docs, ranks, length, end_id, key, text).withColumn("_piece", F.monotonically_increasing_id())
    pieces = work.stage(pieces)
    # A group is packed by its lengths alone, so that it fits in memory.
    return pack_pieces(pieces.drop("ids"), length).join(pieces.select("_piece", "ids"), "_piece").drop("_piece")
