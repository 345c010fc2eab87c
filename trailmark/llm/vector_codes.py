"""Compressing embeddings to one code per part of the vector, with nearest entries found in a split-point tree."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Split points of a tree node. A node with no more entries than twice that has no subtrees.
SPLIT_POINTS = 12
# Distances are compared with this relative slack, so that rounding never rules out an entry.
SLACK = 1e-12
# Vectors searched at a time in a task.
VECTORS_AT_ONCE = 4_096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the integer rows of `a` and of `b`."""
    reach = int(np.abs(a).max(initial=0)) + int(np.abs(b).max(initial=0))
    largest = a.shape[1] * reach**2
    if largest >= 1 << 62:
        raise ValueError("vector components are too large for exact distances in 64 bits")
    # Below 2^53 doubles hold every intermediate value exactly, and their products are much faster.
    kind = np.float64 if largest < 1 << 52 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


@dataclass
class Node:
    """Split points, and for each of them the subtree of the entries nearest to it.

    `low[i, j]` and `high[i, j]` are the least and greatest distance between
    split point i and the entries below split point j.
    """

    splits: np.ndarray
    children: list[Node | None]
    low: np.ndarray
    high: np.ndarray


class SplitPointTree:
    """Finds the nearest of a set of integer vectors (a geometric near-neighbour access tree)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = self._grow(np.arange(len(entries)))

    def _grow(self, members: np.ndarray) -> Node:
        if len(members) <= 2 * SPLIT_POINTS:
            return Node(members, [], np.empty((0, 0)), np.empty((0, 0)))
        # Each split point is the entry farthest from those chosen before it.
        chosen = [0]
        distances = squared_distances(self.entries[members], self.entries[members[:1]])
        while len(chosen) < SPLIT_POINTS:
            chosen.append(int(distances.min(1).argmax()))
            new = squared_distances(self.entries[members], self.entries[members[chosen[-1:]]])
            distances = np.hstack([distances, new])
        order = np.argsort(members[chosen])
        chosen, distances = np.array(chosen)[order], distances[:, order]
        rest = np.setdiff1d(np.arange(len(members)), chosen)
        splits = np.unique(members[chosen])
        if len(splits) < SPLIT_POINTS:  # fewer different entries than split points
            return Node(members, [], np.empty((0, 0)), np.empty((0, 0)))
        group, exact = distances[rest].argmin(1), np.sqrt(distances[rest])
        low, high = np.full((2, SPLIT_POINTS, SPLIT_POINTS), np.inf)
        children: list[Node | None] = []
        for j in range(SPLIT_POINTS):
            inside = group == j
            if inside.any():
                low[:, j] = exact[inside].min(0) * (1 - SLACK)
                high[:, j] = exact[inside].max(0) * (1 + SLACK)
            children.append(self._grow(members[rest[inside]]) if inside.any() else None)
        return Node(splits, children, low, high)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the number of its nearest entry, the lowest of equally near ones, and the squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        entry = np.full(len(queries), len(self.entries))
        self._search(self.root, queries, np.arange(len(queries)), best, entry)
        return entry, best

    def _search(self, node: Node, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        distances = squared_distances(queries[rows], self.entries[node.splits])
        at = distances.argmin(1)
        found, number = distances[np.arange(len(rows)), at], node.splits[at]
        nearer = (found < best[rows]) | ((found == best[rows]) & (number < entry[rows]))
        best[rows[nearer]], entry[rows[nearer]] = found[nearer], number[nearer]
        # The subtree of the nearest split point comes first: what it finds rules out most of the others.
        for j, child in enumerate(node.children):
            if child and (at == j).any():
                self._search(child, queries, rows[at == j], best, entry)
        exact = np.sqrt(distances) if node.children else None
        for j, child in enumerate(node.children):
            if not child:
                continue
            radius = np.sqrt(best[rows])[:, None] * (1 + SLACK)
            reachable = (exact - radius <= node.high[:, j]) & (exact + radius >= node.low[:, j])
            left = rows[reachable.all(1) & (at != j)]
            if len(left):
                self._search(child, queries, left, best, entry)


def _integer_parts(vectors: pa.Array, scale: int, parts: int, length: int | None = None) -> np.ndarray:
    """floor(scale * x) of every component, as (vector, part, place)."""
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(lengths) != 1 or lengths[0] % parts or lengths[0] != (length or lengths[0]):
        raise ValueError(f"vectors must have one length that {parts} divides, not {lengths}")
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) >= 1 << 31:
        raise ValueError("vector components are too large for exact distances in 64 bits")
    return scaled.astype(np.int64).reshape(len(vectors), parts, lengths[0] // parts)


def _assigned(batches, codebooks: np.ndarray, scale: int, column: int):
    """Each slice of the batches with its integer parts, their entries and their squared distances."""
    parts, _, width = codebooks.shape
    trees = [SplitPointTree(book) for book in codebooks]
    for batch in (b.slice(i, VECTORS_AT_ONCE) for b in batches for i in range(0, b.num_rows, VECTORS_AT_ONCE)):
        pieces = _integer_parts(batch.column(column), scale, parts, parts * width)
        found = [tree.nearest(pieces[:, part]) for part, tree in enumerate(trees)]
        yield batch, pieces, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _refined(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with each entry replaced by the mean, rounded down, of the parts nearest to it.

    A task sends one row of sums for each entry that it used, so what is
    shuffled and returned depends on the codebooks' size, not on the table's.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches):
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for _, pieces, codes, _ in _assigned(batches, codebooks, scale, 0):
            cells = (codes + np.arange(parts) * entries).ravel()
            order = np.argsort(cells, kind="stable")
            used, first = np.unique(cells[order], return_index=True)
            sums[used, :width] += np.add.reduceat(pieces.reshape(-1, width)[order], first)
            sums[used, width] += np.diff(np.append(first, len(cells)))
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["entry", "sums"])

    rows = vectors.mapInArrow(add_up, "entry long, sums array<long>").select("entry", F.posexplode("sums"))
    totals = np.zeros((parts * entries, width + 1), np.int64)
    for entry, place, total in rows.groupBy("entry", "pos").agg(F.sum("col")).collect():
        totals[entry, place] = total
    used = totals[:, width] > 0
    new = codebooks.reshape(-1, width).copy()
    new[used] = totals[used, :width] // totals[used, width:]
    return new.reshape(codebooks.shape)


def compress_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks it refers to.

    Components are scaled and rounded down to integers, and vectors are cut
    into equal parts. The codebook of a part starts with that part of the
    `entries` vectors with the smallest keys; each round moves its entries to
    the means of what is nearest to them. Returns rows of the key, the `keep`
    columns, `codes` (the entry of each part) and `error` (the squared distance
    to these entries), and the codebooks as integers by part, entry and place.

    Vectors that are missing or hold a missing, infinite or undefined component
    are left out. Equally near entries give the lower number. Repeated rows each
    get their code and count each time; missing keys come after all others.
    With fewer vectors than `entries` the codebooks are as short as that, and
    an empty table gives no rows and empty codebooks. All vectors must have one
    length; other tables are refused, as are components of 2^31 and more after
    scaling. Other columns are ignored, whatever their names.

    The table is read once for each round, the key and the vector alone. Only
    codebooks pass through the driver.
    """
    quoted = [f"`{c}`" for c in (key, vector, *keep)]
    finite = F.forall(quoted[1], lambda x: F.abs(x) < F.lit(float("inf")))
    kept = vectors.where(finite)
    first = kept.select(F.col(quoted[0]).alias("k"), F.col(quoted[1]).alias("v"))
    start = first.orderBy(F.asc_nulls_last("k"), "v").limit(entries).toArrow()["v"].combine_chunks()
    fields = [f for name in (key, *keep) for f in vectors.schema.fields if f.name == name]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", codes array<int>, error long"
    if not len(start):
        return spark.createDataFrame([], schema), np.empty((parts, 0, 0), np.int64)
    codebooks = _integer_parts(start, scale, parts).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = _refined(kept.select(quoted[1]), codebooks, scale)

    def encode(batches):
        for batch, _, codes, errors in _assigned(batches, codebooks, scale, 0):
            new = [pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())), pa.array(errors.sum(1))]
            names = [*batch.schema.names[1:], "codes", "error"]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names=names)

    return kept.select(quoted[1], quoted[0], *quoted[2:]).mapInArrow(encode, schema), codebooks
