"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt by Lloyd's algorithm over cover trees.  Vectors are cut
into chunks, and for each chunk and part a tree groups points around points,
each with the distance to its farthest member.  If the nearest entry of such a
centre is so much nearer than the next one that no member can disagree, the
whole group is assigned at once and adds its sum, a difference of two
cumulative sums.  Only the points of groups that this leaves open are compared
with every entry.  Trees are grown once and serve all rounds.

All arithmetic is on integers and exact, so results depend neither on how
rows are dealt to tasks nor on the order in which sums arrive.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.tables import map_arrow, written

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
CHUNK_VECTORS = 1024
LEAF = 8

# Columns of a tree's nodes: centre, range of members, bound of their distance from it, range of child nodes.
_CENTRE, _FROM, _TO, _RADIUS, _FIRST, _LAST = range(6)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    largest = max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))
    kind = np.float64 if 4 * largest * largest * a.shape[1] < 1 << 53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def grow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cover tree of some points: their order, in which each node's members are neighbours, and the nodes.

    Children halve the radius of their parent: every member is within half of
    it from the child's centre, and centres are farther apart than that.
    """
    between = squared_distances(points, points)
    order = np.arange(len(points))
    nodes = [[0, 0, len(points), between[0].max(), 0, 0]]
    at = 0
    while at < len(nodes):
        centre, start, end, radius, _, _ = nodes[at]
        if end - start > LEAF and radius > 0:
            nodes[at][_FIRST] = len(nodes)
            rest = order[start:end].copy()
            while len(rest):
                far = between[centre, rest]
                near = 4 * far <= radius
                own = rest[near]
                order[start : start + len(own)] = own
                nodes.append([centre, start, start + len(own), far[near].max(), 0, 0])
                start += len(own)
                rest = rest[~near]
                centre = rest[0] if len(rest) else 0
            nodes[at][_LAST] = len(nodes)
        at += 1
    table = np.array(nodes, np.float64)
    table[:, _RADIUS] = np.where(table[:, _RADIUS] > 0, np.floor(np.sqrt(table[:, _RADIUS])) + 1, 0)
    return order, table.astype(np.int64)


def assign(points: np.ndarray, order: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point, the first of equals: ranges of ``order`` (start, end) and the entry of each."""
    found = []
    open_nodes = np.zeros(1, np.int64)
    while len(open_nodes):
        own = nodes[open_nodes]
        far = squared_distances(points[own[:, _CENTRE]], entries)
        nearest = far.argmin(axis=1)
        if len(entries) > 1:
            two = np.sqrt(np.partition(far, 1, axis=1)[:, :2])
            whole = (own[:, _RADIUS] == 0) | (two[:, 1] - two[:, 0] >= 2 * own[:, _RADIUS] + 1)
        else:
            whole = np.ones(len(own), bool)
        found.append((own[whole, _FROM], own[whole, _TO], nearest[whole]))
        own = own[~whole]
        leaves = own[own[:, _LAST] == 0]
        if len(leaves):
            at = _ranges(leaves[:, _FROM], leaves[:, _TO])
            found.append((at, at + 1, squared_distances(points[order[at]], entries).argmin(axis=1)))
        own = own[own[:, _LAST] > 0]
        open_nodes = _ranges(own[:, _FIRST], own[:, _LAST])
    return tuple(np.concatenate(x) for x in zip(*found))


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``start`` to before ``end``, one after the other."""
    size = end - start
    return np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())


def _chunks(parts: int):
    """Vectors in chunks, with a tree for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, CHUNK_VECTORS):
                own = batch.slice(row, CHUNK_VECTORS)
                vectors = own["vector"].flatten().to_numpy().reshape(own.num_rows, -1)
                trees = [grow(part) for part in np.split(vectors, parts, axis=1)]
                yield pa.record_batch({
                    "vec_id": pa.array([own["vec_id"].to_pylist()], pa.list_(pa.int64())), "label": pa.array([own["label"].to_pylist()], pa.list_(pa.string())),
                    "vectors": pa.array([vectors.ravel()], pa.list_(pa.int64())),
                    "orders": pa.array([[order for order, _ in trees]], pa.list_(pa.list_(pa.int64()))),
                    "nodes": pa.array([[nodes.ravel() for _, nodes in trees]], pa.list_(pa.list_(pa.int64())))})

    return run


_CHUNKS = "vec_id array<long>, label array<string>, vectors array<long>, orders array<array<long>>, nodes array<array<long>>"


def _read(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """The row of each chunk, and for each part its points, their order and the nodes of their tree."""
    for i in range(batch.num_rows):
        n = len(batch["vec_id"][i])
        points = np.split(batch["vectors"][i].values.to_numpy().reshape(n, -1), parts, axis=1)
        orders, nodes = ([x.values.to_numpy() for x in batch[c][i]] for c in ("orders", "nodes"))
        yield i, [(p, order, own.reshape(-1, 6)) for p, order, own in zip(points, orders, nodes)]


def _sums(codebooks: np.ndarray):
    """Count and component sums of the points assigned to each entry, one row for each number that isn't 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, trees in _read(batch, parts):
                for part, (points, order, nodes) in enumerate(trees):
                    start, end, entry = assign(points, order, nodes, codebooks[part])
                    running = np.zeros((len(points) + 1, width + 1), np.int64)
                    running[1:, 0] = 1
                    running[1:, 1:] = points[order]
                    running = running.cumsum(axis=0)
                    np.add.at(total[part], entry, running[end] - running[start])
        flat = total.ravel()
        at = np.flatnonzero(flat)
        yield pa.record_batch({"at": pa.array(at, pa.int64()), "sum": pa.array(flat[at], pa.int64())})

    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in _read(batch, len(codebooks)):
                n = len(trees[0][0])
                codes, error = np.zeros((n, len(trees)), np.uint8), np.zeros(n, np.int64)
                for part, (points, order, nodes) in enumerate(trees):
                    start, end, entry = assign(points, order, nodes, codebooks[part])
                    codes[order[_ranges(start, end)], part] = np.repeat(entry, end - start)
                    error += ((points - codebooks[part][codes[:, part]]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                width = 2 * len(trees)
                yield pa.record_batch({
                    "vec_id": batch["vec_id"][i].values, "label": batch["label"][i].values,
                    "code": pa.array([text[at : at + width] for at in range(0, len(text), width)], pa.string()), "error": error})

    return run


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks for (vec_id, embedding, label) and encode every vector.

    Components become the integers ``floor(scale * x)``.  Codebooks start from
    the ``entries`` (256 at most) smallest vec_ids; in each round entries move
    to the floor of the mean of their points, and stay where they have none.

    Returns a table of vec_id, label (as text), code (two hex digits a part) and
    error (squared distance to the coded vector), and the codebooks: part,
    entry, component.  Their size depends on the parameters alone.

    Left out are vectors that are null or empty, hold a null, infinite or
    NaN component or one too large for exact 64-bit sums, can't be cut into equal
    parts, or are of another length than the first.  Rows without a vec_id are
    encoded if others have one, but start no entry; rows that repeat one are vectors of their own.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code has two hex digits a part, so entries must be 1 to 256, not {entries}")
    number = lambda limit: lambda x: F.coalesce(F.abs(x.cast("double")) * scale < limit, F.lit(False))
    usable = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label")).filter(
        (F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & F.forall("embedding", number(float("inf"))))
    first = usable.filter("vec_id is not null").select("vec_id", F.size("embedding").alias("n")).orderBy("vec_id", "n").first()
    size = first["n"] if first else parts
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    limit = float(isqrt((1 << 60) // size))  # then the squares of all differences sum to less than 2**63
    kept = usable.filter((F.size("embedding") == size) & F.forall("embedding", number(limit))).select("vec_id", "label", whole.alias("vector"))
    start = kept.filter("vec_id is not null").orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    codebooks = np.array([r["vector"] for r in start], np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2).copy()
    if not start:
        return map_arrow(kept.limit(0), _none, "vec_id long, label string, code string, error long"), codebooks

    chunks = written(map_arrow(kept, _chunks(parts), _CHUNKS), "chunks")
    for _ in range(rounds):
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        sums = map_arrow(chunks, _sums(codebooks), "at long, sum long").groupBy("at").agg(F.sum("sum").alias("sum")).toPandas()
        total.ravel()[sums["at"].to_numpy()] = sums["sum"].to_numpy()
        n = total[:, :, :1]
        codebooks = np.where(n > 0, total[:, :, 1:] // np.maximum(n, 1), codebooks)
    return map_arrow(chunks, _codes(codebooks), "vec_id long, label string, code string, error long"), codebooks


def _none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from ()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error, the error summed over all vectors of the same label (null ones are alike; null if beyond 64 bits)."""
    codes = written(codes, "codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
