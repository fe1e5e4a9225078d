"""The manifest's digests and proofs equal those of a plain recursive version."""

from __future__ import annotations

import hashlib
import zlib
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from parcelscope.llm import merkle
from parcelscope.llm.queries import manifest_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"]]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top over ``nodes`` and, for each of them, what stands left and right of its path at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for n, place in enumerate(at):
            run, digit = runs[place // 16], place % 16
            paths[n].append(("".join(run[:digit]), "".join(run[digit + 1 :])))
            at[n] = place // 16
        nodes = [sha(*run) for run in runs]
    return nodes[0], paths


def expected(rows) -> dict:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r["source"] == s), key=lambda r: r["doc_id"]) for s in sources]
    tops = [tree([leaf(r) for r in m]) for m in members]
    root, upper = tree([top for top, _ in tops])
    result = {}
    for m, (top, paths), above in zip(members, tops, upper):
        for r, path in zip(m, paths):
            path, text = path + above, r["text"]
            if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf({**r, "text": text})
            for left, right in path:
                folded = sha(left, folded, right)
            result[r["doc_id"]] = (leaf(r), top, root, sha(*(x for pair in path for x in pair)), folded, folded == root)
    return result


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    # Every fifth row or so counts as changed after the manifest was made.
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    docs = docs.withColumn("text_now", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lower).otherwise(F.col("text")))
    found = {r[0]: tuple(r)[1:] for r in manifest_proofs(docs).collect()}
    assert found == expected([dict(zip(("doc_id", "source", "lang", "n_chars", "text"), r)) for r in rows])


def test_proofs_equal_a_plain_tree(spark):
    """A source of three levels, sources of one row, a run of a single node, nulls and texts in several scripts."""
    rows = [(i, "a", None, i, f"Text {i} ÄÖ") for i in range(273)]
    rows += [(1000 + i, f"s{i}", "en", None, None if i % 3 else "") for i in range(18)]
    rows += [(2000 + i, None, "de", 1, "Same TEXT") for i in range(17)] + [(-5, "", "de", 1, "x" * 100_000)]
    check(spark, rows)


def test_one_row(spark):
    check(spark, [(7, "a", "en", 3, "abc")])


def test_no_rows(spark):
    assert manifest_proofs(spark.createDataFrame([], SCHEMA + ", text_now string")).collect() == []


def test_some_leaves_of_repeated_rows_and_other_columns(spark):
    """Rows that repeat exactly have proofs of their own, and columns named like internal ones do no harm."""
    rows = spark.range(40).select(
        F.lit(1).alias("doc_id"), F.lit("a").alias("source"), F.lit("x").alias("leaf"), F.col("id").alias("rank"), F.lit(1).alias("tree")
    )
    built = merkle.build(rows)
    some = merkle.proofs(built, built.leaves.where("rank IN (0, 17, 39)"))
    assert [r[0] for r in some.select(merkle.fold("leaf")).collect()] == [built.root] * 3
