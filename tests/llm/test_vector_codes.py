"""Codes, errors and codebooks equal those of a plain search through all entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from parcelscope.llm import vector_codes
from parcelscope.llm.queries import vector_code_table

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, parts=8, entries=16, rounds=6):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    vectors = [[math.floor(4096 * float(np.float32(x))) for x in v] for _, v, _ in kept]
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]
    books = [[list(v) for v in c[:entries]] for c in cut]

    def nearest(book, v):
        return min((sum((a - b) ** 2 for a, b in zip(e, v)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            found = [nearest(books[p], v)[1] for v in cut[p]]
            for e in set(found):
                mine = [v for v, f in zip(cut[p], found) if f == e]
                books[p][e] = [sum(column) // len(mine) for column in zip(*mine)]
    result, totals = {}, {}
    for n, (key, _, label) in enumerate(kept):
        found = [nearest(books[p], cut[p][n]) for p in range(parts)]
        result[key] = ["".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), label]
        totals[label] = totals.get(label, 0) + result[key][1]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {k: (code, error, totals[label], digest) for k, (code, error, label) in result.items()}


def check(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_code_table(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain(rows)


def test_codes_equal_a_plain_search(spark, tmp_path):
    """Clusters, repeated vectors, ties, null labels, and vectors that can't be coded."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 16))
    rows = [(i, (centres[i % 5] + rng.normal(size=16) / 9).astype(np.float32).tolist(), None if i % 7 == 0 else i % 3) for i in range(300)]
    rows += [(1000 + i, [0.5] * 16, 1) for i in range(40)] + [(2000 + i, [i / 4096] * 16, 2) for i in range(9)]
    rows += [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] * 16, 1), (-4, [math.inf] + [0.0] * 15, 1)]
    check(spark, rows, tmp_path)


def test_fewer_rows_than_entries(spark, tmp_path):
    check(spark, [(i, [float(i)] * 8, 0) for i in range(3)], tmp_path)


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_code_table(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 16, 200])
def test_tree_search_equals_a_full_search(size):
    """Small integers make many exact ties and equal entries."""
    rng = np.random.default_rng(size)
    for spread in (2, 50, 2**26):
        entries, points = rng.integers(-spread, spread, (size, 8)), rng.integers(-spread, spread, (500, 8))
        index, distance = vector_codes.EntryTree(entries).nearest(points)
        away = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (index == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_other_columns_and_uneven_length(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0], "x", 5), (1, [1.0, 2.0, 3.0], "y", 6), (2, [1.0], "z", 7)], "vec_id int, embedding array<double>, code string, other int")
    coded, books = vector_codes.compress(rows, parts=2)
    assert sorted(coded.select("vec_id", "other", "code", "error").collect()) == [(1, 5, "0000", 0), (1, 6, "0000", 0)]
    assert books.entries.shape == (2, 2, 2)
