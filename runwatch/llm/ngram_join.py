"""Jaccard self-join of documents on their word shingles, by vertical partitioning.

The hash order of all shingles is cut into fragments.  Two sets that are
similar enough differ in at most ``d`` shingles, so of ``d + 1`` fragments at
least one is the same in both: documents that share a whole fragment are the
candidates, and no pair is missed.  A passage that many documents share does
not make them candidates, as the rest of their fragments' shingles differ.
The overlap of a candidate pair is then counted per cut of the order and
summed per pair.

Copies are one class with one set.  In large groups of near copies pairs are
not spelled out: every member is compared with one central one.  Members that
this leaves unconnected are then compared with those that share one of their
rarest shingles, as any similar set must.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.graph import components
from runwatch.llm.tables import broadcast_if_small, map_arrow, written
from runwatch.llm.words import chunks, mix, shingles, words

CUTS = 4
CROWD = 8


@lru_cache(maxsize=8)
def size_levels(percent: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Levels of set size up to ``most``: where each begins, and how many shingles a similar pair may differ in.

    A set's partners are in its own level or one next to it; the difference
    holds for pairs whose smaller set is in the level.
    """
    growth = (100 / percent) ** 2
    starts = [1]
    while starts[-1] <= most:
        starts.append(max(-(-starts[-1] * 100 // percent), int(starts[-1] * growth), starts[-1] + 1))
    differ = []
    for end in starts[1:]:
        small = end - 1
        differ.append((100 - percent) * (small + small * 100 // percent) // (100 + percent))
    return np.array(starts[:-1], np.int64), np.array(differ, np.int64)


def fragment_keys(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the fragments of each set, the set each key belongs to, and how many fragments that set fills.

    ``hashes`` holds the sorted shingles of all sets, set ``i`` from
    ``offsets[i]``.  Each set is cut for its own size level, and for the one
    below if that can hold a partner; there the number is negative.
    """
    n = np.diff(offsets)
    starts, differ = size_levels(percent, 1 << int(max(n, default=1)).bit_length())
    level = np.searchsorted(starts, np.maximum(n, 1), side="right") - 1
    keys, owners, fills = [], [], []
    for down in (0, 1):
        at = level - down
        wanted = (n > 0) & (at >= 0) & (differ[at] > 0)
        if down:
            wanted &= n * percent <= (starts[level] - 1) * 100
        if not wanted.any():
            continue
        cuts = np.where(wanted, differ[at] + 1 + differ[at] // 12 + 1, 0)
        taken = np.repeat(wanted, n)
        owner = np.repeat(np.arange(len(n)), n)[taken]
        own = hashes[taken]
        part = ((own >> np.uint64(32)) * cuts[owner].astype(np.uint64)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))))
        place = part[first] + (at[owner[first]].astype(np.uint64) << np.uint64(40))
        keys.append(mix(np.add.reduceat(mix(own + np.uint64(1)), first) + mix(place)))
        owners.append(owner[first])
        # Empty fragments can be the only ones that a pair shares if few others are left.
        filled = np.bincount(owner[first], minlength=len(n))
        fills.append(filled[owner[first]] * (1 - 2 * down))
        for i in np.flatnonzero(wanted & (filled <= differ[at])).tolist():
            empty = np.setdiff1d(np.arange(cuts[i]), part[first][owner[first] == i].astype(np.int64))
            keys.append(mix(mix(empty.astype(np.uint64) + (np.uint64(at[i]) << np.uint64(40)))))
            owners.append(np.full(len(empty), i))
            fills.append(np.full(len(empty), filled[i] * (1 - 2 * down)))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(fills)


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, sorted shingles, where each row begins, and a hash of each whole set."""
    for chunk in chunks(column):
        hashes, offsets = shingles(words(chunk), size)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
        yield chunk.row, hashes, offsets, mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _classes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, offsets, whole in _sets(batch["text"], size):
                n = np.diff(offsets)
                ids = batch["doc_id"].slice(row, len(n))
                unlinked = (n == 0) | ids.is_null().to_numpy(zero_copy_only=False)
                yield pa.record_batch({"doc_id": ids, "n_shingles": pa.array(n),
                                       "same": pa.array(whole.view(np.int64), mask=unlinked)})

    return run


def _fragments(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, offsets, whole in _sets(batch["text"], size):
                keys, owner, filled = fragment_keys(hashes, offsets, percent)
                _, once = np.unique(whole, return_index=True)  # copies have the same fragments
                first = np.zeros(len(whole), bool)
                first[once] = True
                kept = first[owner]
                yield pa.record_batch({"key": _signed(keys[kept]), "same": _signed(whole[owner[kept]]), "filled": pa.array(filled[kept].astype(np.int32))})

    return run


def _slices(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, offsets, whole in _sets(batch["text"], size):
                n = len(offsets) - 1
                place = np.repeat(np.arange(n), np.diff(offsets)) * CUTS + (hashes >> np.uint64(62)).astype(np.int64)
                bounds = np.searchsorted(place, np.arange(n * CUTS + 1))
                yield pa.record_batch({
                    "doc": _signed(np.repeat(whole, CUTS)), "cut": pa.array(np.tile(np.arange(CUTS, dtype=np.int32), n)),
                    "shingles": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), _signed(hashes))})

    return run


def _overlaps(pairs: DataFrame, slices: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b, n_a, n_b), those whose sets are similar enough."""
    left = slices.select(F.col("doc").alias("a"), "cut", F.col("shingles").alias("of_a")).join(broadcast_if_small(pairs), "a")
    right = slices.select(F.col("doc").alias("b"), "cut", F.col("shingles").alias("of_b")).join(
        broadcast_if_small(pairs.select("b")), "b", "left_semi")
    partial = (
        left.join(right, ["b", "cut"])
        .select("a", "b", "n_a", "n_b", "cut", F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("shared"))
        .groupBy("a", "b", "n_a", "n_b", "cut").agg(F.first("shared").alias("shared"))  # a repeated row has its slices again
    )
    return (
        partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
        .filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))
        .select("a", "b")
    )


def _rarest(slices: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of ``docs`` (doc, n, ...), as many as a similar set can lack and one more, with their places."""
    docs = broadcast_if_small(written(docs, "docs"))
    own = slices.join(docs, "doc", "left_semi").dropDuplicates(["doc", "cut"]).select("doc", F.explode("shingles").alias("shingle"))
    frequency = own.groupBy("shingle").agg(F.count("*").alias("docs")).filter("docs > 1")
    # Shingles of one document come first in its order: they take up places, but need no row.
    group = Window.partitionBy("doc")
    ranked = own.join(frequency, "shingle").join(docs, "doc").withColumn(
        "place", F.col("n") - F.count("*").over(group) + F.row_number().over(group.orderBy("docs", "shingle")))
    return ranked.filter(F.col("place") <= F.col("n") - F.ceil(percent * F.col("n") / 100) + 1).drop("docs")


def _links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between classes that connect every pair of similar sets, directly or through others."""
    fragments = map_arrow(
        docs.filter("doc_id is not null and text is not null").select("text"), _fragments(size, percent), "key long, same long, filled int")
    group = Window.partitionBy("key")
    shared = (
        fragments.withColumn("low", F.min("same").over(group)).withColumn("high", F.max("same").over(group))
        .filter("low < high").select("key", "same", "filled").distinct()
    )
    members = written(
        written(shared, "shared").join(classes, "same").select("key", F.col("same").alias("doc"), "first_id", "filled", F.col("n_shingles").alias("n")),
        "members")
    sizes = members.groupBy("key").agg(F.count("*").alias("members"))
    crowded = written(members.join(sizes.filter(F.col("members") > CROWD), "key").select("key", "doc", "n"), "crowded")
    few = members.join(sizes.filter(F.col("members") <= CROWD), "key").select("key", "doc", "n", "filled")

    a = few.select("key", F.col("doc").alias("a"), F.col("n").alias("n_a"), F.col("filled").alias("filled_a"))
    b = few.select("key", F.col("doc").alias("b"), F.col("n").alias("n_b"), F.col("filled").alias("filled_b"))
    # Each shingle that two sets differ in spoils one fragment at most; a pair that also shares a crowd is compared there.
    differ = F.floor((100 - percent) * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    pairs = (
        a.join(b, "key").filter("a < b and (filled_a > 0 or filled_b > 0)")
        .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .groupBy("a", "b", "n_a", "n_b", "filled_a").agg(F.count("*").alias("alike"))
        .filter(F.col("alike") >= F.abs("filled_a") - differ).select("a", "b", "n_a", "n_b").distinct()
    )
    pairs = written(pairs, "pairs")
    # Only the sets that are to be compared are written.
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc")).unionByName(crowded.select("doc")).distinct()
    wanted = members.join(compared, "doc", "left_semi").select(F.col("first_id").alias("doc_id")).distinct()
    slices = written(
        map_arrow(docs.join(broadcast_if_small(written(wanted, "wanted")), "doc_id", "left_semi").select("text"),
                  _slices(size), "doc long, cut int, shingles array<long>"), "slices")
    if crowded.isEmpty():
        return written(_overlaps(pairs, slices, percent), "links")

    # The centre of a group is the member with most company over all its fragments: it differs least from the others.
    company = crowded.join(sizes, "key").groupBy("doc").agg(F.sum("members").alias("company"))
    centre = crowded.join(company, "doc").groupBy("key").agg(F.max(F.struct("company", "doc", "n")).alias("centre"))
    crowded = written(crowded.join(centre, "key").select("key", "doc", "n", "centre"), "centred")
    first = F.col("doc") < F.col("centre.doc")
    best = crowded.groupBy("doc", "n").agg(F.max("centre").alias("centre"))
    stars = best.filter("doc != centre.doc").select(
        F.least("doc", "centre.doc").alias("a"), F.greatest("doc", "centre.doc").alias("b"),
        F.when(first, F.col("n")).otherwise(F.col("centre.n")).alias("n_a"), F.when(first, F.col("centre.n")).otherwise(F.col("n")).alias("n_b"))
    links = written(_overlaps(written(pairs.unionByName(stars).distinct(), "all_pairs"), slices, percent), "links")

    # Members that did not end up with their centre may still be similar to others.
    part = components(links).withColumnRenamed("node", "doc")
    placed = crowded.join(part, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    centres = placed.filter("doc = centre.doc").select("key", F.col("component").alias("main"))
    apart = written(placed.join(centres, "key").filter("component != main").select("key", "doc"), "apart")
    outside = apart.select("doc").distinct()
    # Groups that hang together need no second look.
    open_groups = placed.join(apart.select("key").distinct(), "key", "left_semi")
    rare = written(
        _rarest(slices, open_groups.select("doc", "n", "component").distinct(), percent).join(outside.withColumn("outside", F.lit(True)), "doc", "left"), "rare")
    side = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("doc", "n", "component", "place")]
    # Of two similar sets, the rarest shingles up to this place have one in common.
    least = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    rest = (
        rare.filter("outside").select("shingle", *side("a")).join(rare.select("shingle", *side("b")), "shingle")
        .filter("component_a != component_b")
        .filter((F.col("place_a") <= F.col("n_a") - least + 1) & (F.col("place_b") <= F.col("n_b") - least + 1))
        .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "n_a", "n_b").distinct()
    )
    return links.unionByName(written(_overlaps(written(rest, "rest"), slices, percent), "links"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Takes ``doc_id`` and ``text`` of ``docs`` and returns one row per row of
    it: doc_id, n_shingles (distinct shingles of ``size`` words; A-Z in lower
    case) and component_id, the smallest doc_id that links lead to, itself
    included.  A text of fewer words is one shingle; a null text or one
    without words has none and no links.  Rows without a doc_id have no links and
    no component.
    """
    docs = docs.select("doc_id", "text")
    sets = written(map_arrow(docs, _classes(size), "doc_id long, n_shingles long, same long"), "sets")
    classes = written(
        sets.filter("same is not null").groupBy("same")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles")), "classes")
    part = written(
        components(_links(docs, classes, size, percent)).join(classes, F.col("node") == F.col("same"))
        .select("same", "component", "first_id"), "parts")
    linked = part.join(part.groupBy("component").agg(F.min("first_id").alias("linked_id")), "component").select("same", "linked_id")
    roots = classes.join(linked, "same", "left").select("same", F.coalesce("linked_id", "first_id").alias("root"))
    return sets.join(roots, "same", "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
