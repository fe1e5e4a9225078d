"""Removed passages equal those found by looking every window up in a dictionary."""

from __future__ import annotations

import hashlib
import random

import pytest

from parcelscope.llm import suffix_dedup
from parcelscope.llm.queries import without_repeats
from parcelscope.llm.shared import read_table
from tests.conftest import data_dir

SIZE = suffix_dedup.LENGTH


def plain(rows) -> list[tuple]:
    """The same by brute force, for rows (doc_id, text)."""
    lowest = lambda i: -(2**63) if i is None else i
    texts = [(lowest(i), i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, int] = {}
    for key, _, raw in texts:
        for at in range(len(raw) - SIZE + 1):
            window = raw[at : at + SIZE]
            first[window] = min(first.get(window, key), key)
    result = []
    for key, doc, raw in texts:
        gone = bytearray(len(raw))
        for at in range(len(raw) - SIZE + 1):
            if first[raw[at : at + SIZE]] < key:
                gone[at : at + SIZE] = b"\1" * SIZE
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        result.append((doc, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def made_up(seed: int) -> list[tuple]:
    """Random words with shared passages, copies, near copies, long runs of one letter, and texts shorter than a window."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß ", k=rng.randint(2, 7))) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passages = [text(rng.randint(5, 40)) for _ in range(8)] + ["a" * 120, "ab" * 70, "x" * SIZE, "y" * (SIZE - 1)]
    rows = [(i, text(rng.randint(0, 80)) + rng.choice(passages) + text(rng.randint(0, 30)) + rng.choice(passages)) for i in range(150)]
    rows += [(200 + i, rows[i % 5][1]) for i in range(40)]
    rows += [(300 + i, rows[7][1][:i] + "#" + rows[7][1][i:]) for i in range(60)]
    rows += [(-3, None), (-2, ""), (-1, "y" * (SIZE - 1)), (None, rows[3][1]), (3, rows[3][1]), (4, rows[9][1]), (4, rows[9][1][:200])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("run, piece, merged", [(1 << 24, 1 << 21, 1 << 23), (5_000, 300, 9_000)])
def test_equals_brute_force(spark, tmp_path, monkeypatch, run, piece, merged):
    """In one run and merge, and in many small ones with texts cut into pieces."""
    monkeypatch.setattr(suffix_dedup, "MERGED", merged)
    rows = made_up(1)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    docs = read_table(spark, str(tmp_path), "documents")
    assert sorted((tuple(r) for r in without_repeats(spark, str(tmp_path)).collect()), key=str) == plain(rows)
    spans = suffix_dedup.repeated_spans(docs.selectExpr("coalesce(doc_id, 0) id", "hash(text) mark", "coalesce(text, '') text"), 3, run, piece)
    whole = suffix_dedup.repeated_spans(docs.selectExpr("coalesce(doc_id, 0) id", "hash(text) mark", "coalesce(text, '') text"), 1)

    def covered(df):
        return {(r.id, r.mark, i) for r in df.collect() for i in range(r.start, r.stop)}

    assert covered(spans) == covered(whole)


def test_given_documents(spark):
    folder = data_dir("odd")
    rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").limit(250).collect()]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in found.collect()) == sorted((d, g, n) for d, _, g, n, _ in plain(rows))


def test_no_rows(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string, id int, mark int")).collect() == []
