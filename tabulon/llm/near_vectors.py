"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors of cosine c are 2 - 2c apart, squared. After a rotation that
spreads every vector evenly over its coordinates, these are split into blocks
of few dimensions. If every block were further apart than its share of that
distance, the sum would be too large; so a similar pair is close in one block
at least. Each block is joined by range on its own, and pairs close there are
confirmed on the full vectors.

The range join cuts a block's space into cells, by intervals in each of its
dimensions. A vector belongs to one cell, and is a guest in others that its range
reaches, of two cells in one only. Those that belong to a cell are compared with
each other and with its guests. Crowded cells are cut into tiles that meet in
pairs. Pairs are counted where they are found, never written out, and a pair that
is close in several blocks counts in the first.

Every block has its own copy of each vector, and more for guests. Many blocks
have short ranges and so fewer guests, which pays only once there are many cells.
So the number of blocks follows from that of the cells. These copies hold only the
block's coordinates. Full vectors follow just to where they have a close one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.components import components
from tabulon.llm.workspace import Workspace

#: Numbers of blocks to choose from, powers of two.
BLOCKS = (2, 4, 8)
#: Vectors or guests of a cell that are compared with as many others at once.
TILE = 16_384
#: A block is cut further until about so many vectors belong to each of its cells.
CELL = 8192
#: Pairs whose distances are held at once.
PAIRS = 2_000_000
#: Allowance for rounding in single precision, where pairs are only looked for.
COARSE = 1e-4
#: Allowance for rounding, on squared distances of unit vectors.
SLACK = 1e-9


def turned_width(size: int) -> int:
    """The width of rotated vectors: a power of two that all ``BLOCKS`` divide."""
    return max(*BLOCKS, 1 << (size - 1).bit_length())


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors after fixed random signs and a Hadamard transform.

    Sums are taken in one fixed order, so a vector's result does not depend on
    those beside it.
    """
    width = turned_width(vectors.shape[1])
    signs = np.where(np.random.default_rng(7).random(vectors.shape[1]) < 0.5, -1.0, 1.0)
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors * signs / np.sqrt(squares(vectors))[:, None]
    step = 1
    while step < width:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
        step *= 2
    return out / np.sqrt(width)


def squares(rows: np.ndarray) -> np.ndarray:
    """Sums of squares by row, added column by column."""
    total = np.zeros(len(rows))
    for column in rows.T:
        total += column * column
    return total


def split(turned: np.ndarray, blocks: int) -> list[np.ndarray]:
    """The blocks of rotated vectors."""
    return np.split(turned, blocks, axis=1)


def cells(block: np.ndarray, cuts: int, budget: float, spread: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, cells, and whether a row belongs there: each row in its own cell, and
    as a guest in those of the next half, counted in a ring, within the budget.

    There are ``2 ** cuts`` cells. Each dimension is halved in turn, at quantiles
    of the normal distribution with deviation ``spread`` that rotated coordinates
    come close to. The ring shares guests out, so no cell has those of all others.
    """
    width = block.shape[1]
    rows, cell, own, cost = np.arange(len(block)), np.zeros(len(block), np.int64), np.zeros(len(block), np.int64), np.zeros(len(block))
    for axis in range(min(cuts, width)):
        count = 1 << (cuts // width + (axis < cuts % width))
        normal = NormalDist(0, spread)
        edges = np.array([-np.inf, *(normal.inv_cdf(k / count) for k in range(1, count)), np.inf])
        at = block[rows, axis]
        gaps = np.maximum(np.maximum(edges[:-1] - at[:, None], at[:, None] - edges[1:]), 0)
        costs = cost[:, None] + gaps * gaps
        which, interval = np.nonzero(costs <= budget + SLACK)
        own = (own * count + np.searchsorted(edges[1:-1], at, side="right"))[which]
        rows, cell, cost = rows[which], cell[which] * count + interval, costs[which, interval]
    ahead, half = (cell - own) % (1 << cuts), (1 << cuts) / 2
    kept = (ahead < half) | ((ahead == half) & (cell > own))
    return rows[kept], cell[kept], (cell == own)[kept]


@cache
def block_count(width: int, cuts: int, least: float) -> int:
    """The number of blocks with the fewest copies of rotated vectors of ``width``.

    They are counted on normal coordinates, which those of any vectors come close to.
    """
    spread = width**-0.5
    drawn = np.random.default_rng(7).normal(0, spread, (500, width))
    copies = {n: sum(len(cells(block, cuts, (2 - 2 * least) / n, spread)[0]) for block in split(drawn, n)) for n in BLOCKS}
    return min(BLOCKS, key=copies.__getitem__)


def roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``count`` rows reaches by the given pairs."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def close_pairs(block: np.ndarray, tile: np.ndarray, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group that may be within the budget. In a group of two
    tiles, only pairs across them count."""
    rows, low = np.arange(len(block)), tile == tile.min()
    left, right = (rows, rows) if low.all() else (rows[low], rows[~low])
    size, one = squares(block)[:, None], np.ones((len(block), 1))
    # The product of these two is the squared distance.
    a, b = np.hstack([-2 * block, size, one]).astype(np.float32), np.hstack([block, one, size]).astype(np.float32)[right].T
    step = max(1, PAIRS // max(len(right), 1))
    for start in range(0, len(left), step):
        some = left[start : start + step]
        near = np.flatnonzero((a[some] @ b <= budget + COARSE).ravel())
        c, d = some[near // len(right)], right[near % len(right)]
        if left is right:
            c, d = c[c < d], d[c < d]
        if len(c):
            yield c, d


def linked_pairs(vectors: np.ndarray, tile: np.ndarray, number: int, cuts: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group with a cosine of ``least`` or more that are
    close in block ``number`` and in none before. ``cuts`` are those of the cells."""
    turned = rotated(vectors)
    blocks = block_count(turned.shape[1], cuts, least)
    budget = (2 - 2 * least) / blocks
    lengths = squares(vectors)
    for a, b in close_pairs(split(turned, blocks)[number], tile, budget):
        for begin in range(0, len(a), 200_000):
            c, d = a[begin : begin + 200_000], b[begin : begin + 200_000]
            near = (vectors[c] * vectors[d]).sum(axis=1) / np.sqrt(lengths[c] * lengths[d]) >= least
            c, d = c[near], d[near]
            close = np.stack([squares(gaps) <= budget + SLACK for gaps in split(turned[c] - turned[d], blocks)], axis=1)
            first = close.argmax(axis=1) == number
            if first.any():
                yield c[first], d[first]


def find_near_vectors(vectors: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors with a cosine of
    ``least`` or more), ``component_id`` (the smallest key that it reaches by
    links, itself included) and ``kept``, whether that is its own.

    Cosines are taken in double precision. A vector that is null, empty or
    zero, or has a null or non-finite component, is linked with nothing.
    Vectors of different lengths are not comparable, and not linked. Rows that
    repeat a key are separate vectors. Rows without a key are not linked.
    """
    work = Workspace(vectors.sparkSession, "near-vectors")
    given = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(given, lambda x: x != 0) & F.col(key).isNotNull()
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, given).alias("vector"))
    # Equal vectors are one node that counts for all of them.
    nodes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    nodes = work.stage(nodes.withColumn("row", F.monotonically_increasing_id()))
    cuts = max(0, int(np.ceil(np.log2(max(nodes.count(), 1) / CELL))))
    node_type = vectors.schema[key].dataType.simpleString()

    def placed_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                turned = rotated(np.stack(same["vector"].to_numpy()))
                width = turned.shape[1]
                blocks = block_count(width, cuts, least)
                for number, block in enumerate(split(turned, blocks)):
                    at, cell, home = cells(block, cuts, (2 - 2 * least) / blocks, width**-0.5)
                    part = pd.Series([one.tobytes() for one in block.astype(np.float32)], dtype=object)
                    yield pd.DataFrame({"row": same["row"].to_numpy()[at], "part": part.to_numpy()[at], "size": size, "block": number, "cell": cell, "home": home})

    def crowd_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in placed_rows(batches):
            yield part.groupby(["size", "block", "cell", "home"]).size().reset_index(name="count")

    numbered = nodes.select("row", "vector")
    placed = numbered.mapInPandas(placed_rows, "row long, part binary, size int, block int, cell long, home boolean")
    sizes = numbered.mapInPandas(crowd_sizes, "size int, block int, cell long, home boolean, count long")
    # Guests have tiles of their own, after those of the cell's vectors, and meet only these.
    tiles = [F.ceil(F.coalesce(F.sum(F.when(whose, F.col("count"))), F.lit(0)) / TILE).cast("int") for whose in (F.col("home"), ~F.col("home"))]
    crowds = sizes.groupBy("size", "block", "cell").agg(tiles[0].alias("tiles"), tiles[1].alias("guest_tiles")).where("tiles > 0")
    place = F.xxhash64("row")
    tile = F.when(F.col("home"), F.pmod(place, "tiles")).otherwise(F.col("tiles") + F.pmod(place, "guest_tiles")).cast("int")
    meets = F.col("tiles") + F.when(F.col("home"), F.col("guest_tiles")).otherwise(0)
    met = (
        placed.join(crowds, ["size", "block", "cell"])
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1)))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
    )

    keys = ["size", "block", "cell", "low", "high"]

    def with_close_ones(group: pd.DataFrame) -> pd.DataFrame:
        first, tiles, close = group.iloc[0], group["tile"].to_numpy(), np.zeros(len(group), bool)
        if first["low"] == first["high"] or tiles.min() != tiles.max():
            parts = np.frombuffer(b"".join(group["part"]), np.float32).reshape(len(group), -1)
            budget = (2 - 2 * least) / block_count(turned_width(int(first["size"])), cuts, least)
            for a, b in close_pairs(parts, tiles, budget):
                close[a] = close[b] = True
        return group.loc[close, [*keys, "row", "tile"]]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        node, weight = group["node"].to_numpy(), group["weight"].to_numpy()
        links, label = np.zeros(len(group), np.int64), np.arange(len(group))
        for a, b in linked_pairs(np.stack(group["vector"].to_numpy()), group["tile"].to_numpy(), int(group["block"].iloc[0]), cuts, least):
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            label = roots(len(group), np.concatenate([a, np.arange(len(group))]), np.concatenate([b, label]))
        found = links > 0
        return pd.DataFrame({"node": node[found], "links": links[found], "reached": node[label[found]]})

    close = met.select(*keys, "part", "row", "tile").groupBy(*keys)
    close = work.stage(close.applyInPandas(with_close_ones, "size int, block int, cell long, low int, high int, row long, tile int"))
    partial = close.join(nodes, "row").groupBy(*keys).applyInPandas(compare, f"node {node_type}, links long, reached {node_type}")
    partial = work.stage(partial)
    groups = components(partial.select(F.col("node").alias("a"), F.col("reached").alias("b")), work)
    links = partial.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(links, "node", "left").join(groups, "node", "left")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
