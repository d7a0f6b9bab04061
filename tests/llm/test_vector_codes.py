"""Vector codes against Lloyd's algorithm that compares every vector with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from runwatch.llm import vector_codes
from runwatch.llm.vector_codes import assign, encode, grow, squared_distances, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long, vector string"


def compared_with_all(rows, parts, entries, rounds, scale=1024):
    rows = sorted(rows)
    whole = np.array([[int(np.floor(np.float64(np.float32(x)) * scale)) for x in v] for _, v in rows], np.int64)
    codes, error, books = [], np.zeros(len(rows), np.int64), []
    for own in np.split(whole, parts, axis=1):
        book = own[:entries].copy()
        near = lambda: ((own[:, None] - book[None]) ** 2).sum(axis=2)
        for _ in range(rounds):
            at = near().argmin(axis=1)
            book = np.array([own[at == i].sum(axis=0) // (at == i).sum() if (at == i).any() else book[i] for i in range(len(book))])
        far = near()
        codes.append(far.argmin(axis=1))
        error += far.min(axis=1)
        books.append(book)
    text = ["".join(f"{c:02x}" for c in code) for code in zip(*codes)]
    return {i: (c, e) for (i, _), c, e in zip(rows, text, error.tolist())}, np.array(books)


@pytest.mark.parametrize("entries", [1, 7, 40])
def test_codes_equal_plain_lloyd(spark, entries):
    random = np.random.default_rng(entries)
    near = random.normal(size=(5, 8))[random.integers(0, 5, 300)] + random.normal(size=(300, 8)) * 0.01
    spread = np.round(random.normal(size=(200, 8)), 1)  # many ties
    copies = np.repeat(random.normal(size=(1, 8)), 200, axis=0)
    rows = [(int(i), v.tolist()) for i, v in zip(random.permutation(700), np.concatenate([near, spread, copies]).astype(np.float32))]
    table = spark.createDataFrame([(i, v, None, "", 0, "") for i, v in rows], SCHEMA).repartition(5)
    codes, books = encode(table, parts=4, entries=entries, rounds=3)
    expected, expected_books = compared_with_all(rows, 4, entries, 3)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    assert (books == expected_books).all()


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, []), (7, [1.0]), (8, [1.0, 2.0, 3.0, 4.0]),
            (9, [3e38, 0.0]), (None, [0.5, 0.25]), (1, [0.5, -0.5])]
    table = spark.createDataFrame([(i, v, 3 if i == 1 else None, "", 0, "") for i, v in rows], SCHEMA)
    codes, books = encode(table, parts=2, entries=4, rounds=2)
    found = [(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in with_label_errors(codes).collect()]
    assert sorted(found, key=str) == [(1, "0001", 0, 0), (1, "0001", 0, 0), (None, "0000", 0, 0)]
    assert books.tolist() == [[[512], [512]], [[256], [-512]]]


def test_errors_are_summed_by_label(spark):
    codes = spark.createDataFrame([(1, "a", "00", 2), (2, None, "00", 3), (3, "a", "00", 4), (4, None, "00", 5)], "vec_id long, label string, code string, error long")
    assert {r["vec_id"]: r["label_error"] for r in with_label_errors(codes).collect()} == {1: 6, 2: 8, 3: 6, 4: 8}


def test_empty_tables_have_no_codes(spark):
    codes, books = encode(spark.createDataFrame([], SCHEMA))
    assert with_label_errors(codes).collect() == [] and books.size == 0


def test_groups_are_assigned_whole_where_the_triangle_inequality_allows():
    random = np.random.default_rng(0)
    centres = random.integers(-50_000, 50_000, (8, 4))
    points = centres[random.integers(0, 8, 1000)] + random.integers(-20, 20, (1000, 4))
    order, nodes = grow(points)
    start, end, entry = assign(points, order, nodes, centres)
    assert len(start) < 100 and sorted(np.concatenate([order[a:b] for a, b in zip(start, end)]).tolist()) == list(range(1000))
    nearest = squared_distances(points, centres).argmin(axis=1)
    assert all((nearest[order[a:b]] == e).all() for a, b, e in zip(start, end, entry))


def test_distances_are_exact_for_large_components():
    a = np.array([[1 << 26, -(1 << 26)]])
    assert squared_distances(a, -a).tolist() == [[2 << 54]] and vector_codes.ENTRIES == 256
