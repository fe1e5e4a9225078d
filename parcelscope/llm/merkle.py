"""A content-addressed manifest of a dataset: a Merkle tree over its rows, and proofs that single rows belong to it.

Every row is a leaf, named by the digest of its fields.  Rows of one source form a tree, in the order of their keys: each
run of 16 nodes becomes the node above it, named by the digest of its children's names, until one is left.  The tops of
all sources form the upper tree in the same way, and its top names the whole dataset.  The manifest stores, for every
inner node, which children its digest stands for.

A proof is found by descending from the top.  The base-16 digits of a row's rank say which child to follow; the other
children are its proof for that level.  Rows below one node share the descent down to it, so each node is looked up once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.shared import stored

FANOUT = 16
LEVELS = 15  # 16 ** 15 rows a source


@dataclass(frozen=True)
class Manifest:
    """``root`` names the dataset (None without rows).  ``records`` holds (digest, children) of every inner node,
    ``leaves`` the rows with their ``tree``, ``rank`` and ``size`` (rows of the same tree), and ``tops`` the top of
    each source's tree with the proof that leads to it."""

    root: str | None
    records: DataFrame
    leaves: DataFrame
    tops: DataFrame


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 over the fields in order: ``-`` for null, otherwise length in bytes, ``:`` and value, so that no two
    different rows are written alike."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``rank`` (from 0, by ``order`` within ``group``) and ``size`` (rows of the group).

    All rows are sorted by range over all tasks, so a group of any size is spread; its rank is the number of its rows in
    earlier tasks plus the place within the task."""
    rows = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = stored(rows.withColumn("__at", F.monotonically_increasing_id()), "sorted").withColumn("__task", F.shiftright("__at", 33))
    pieces = rows.groupBy("__task", F.col(group).alias("__group")).agg(F.count("*").alias("__rows"), F.min("__at").alias("__first"))
    tasks = Window.partitionBy("__group")
    earlier = F.sum("__rows").over(tasks.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        F.col("__task").alias("__piece"), "__group", F.sum("__rows").over(tasks).alias("size"),
        (F.coalesce(earlier, F.lit(0)) - F.col("__first")).alias("__shift"),
    )
    joined = rows.join(pieces, (F.col("__task") == F.col("__piece")) & F.col(group).eqNullSafe(F.col("__group")))
    return joined.withColumn("rank", F.col("__at") + F.col("__shift")).drop("__at", "__task", "__piece", "__group", "__shift")


def _levels(size: Column) -> Column:
    """Levels above the leaves of a tree with ``size`` leaves."""
    return reduce(lambda a, b: a + b, [(size > FANOUT**level).cast("int") for level in range(LEVELS)])


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over nodes (tree, rank, size, digest), level by level.  Returns the (digest, children) records of
    every level and the tops (tree, height, digest)."""
    records, tops, height = [], [], 0
    widest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(height).alias("height"), "digest"))
        if widest <= 1:
            return records, reduce(DataFrame.unionByName, tops)
        run = F.floor(F.col("rank") / FANOUT).alias("rank")
        children = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        runs = nodes.where("size > 1").groupBy("tree", run).agg(F.ceil(F.first("size") / FANOUT).alias("size"), children.alias("children"))
        nodes = stored(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "nodes")
        records.append(nodes.select("digest", "children"))
        widest, height = -(-widest // FANOUT), height + 1


def _descend(tops: DataFrame, records: DataFrame, leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, rank, size and more) with ``path``: from the top down, the digests left and right of the child
    taken at each level.  ``tops`` are (tree, height, digest, path)."""
    leaves = leaves.withColumn("__height", _levels(F.col("size")))
    wanted = [leaves]
    highest = leaves.agg(F.max("__height")).first()[0] or 0
    for height in range(1, highest):
        above = wanted[-1].where(F.col("__height") > height)
        wanted.append(stored(above.select("tree", F.floor(F.col("rank") / FANOUT).alias("rank"), "__height").distinct(), "requests"))
    found = leaves.where("__height = 0").join(tops.where("height = 0").select("tree", "path"), "tree")
    reached = None
    for height in reversed(range(highest)):
        nodes = tops.where(F.col("height") == height + 1).select("tree", F.lit(0).cast("long").alias("__above"), "digest", "path")
        nodes = nodes if reached is None else nodes.unionByName(reached)
        nodes = nodes.join(records, "digest").drop("digest")
        asked = wanted[height].where(F.col("__height") > height).withColumn("__above", F.floor(F.col("rank") / FANOUT))
        digit = (F.col("rank") % FANOUT).cast("int")
        others = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
            F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("right"),
        )
        step = asked.join(nodes, ["tree", "__above"]).withColumn("path", F.array_append("path", others))
        if height:
            step = step.select("tree", F.col("rank").alias("__above"), F.get("children", digit).alias("digest"), "path")
            reached = stored(step, "reached")
        else:
            found = found.unionByName(step.drop("__above", "children"))
    return found.drop("__height")


def build(rows: DataFrame, source: str = "source", key: str = "doc_id", digest: str = "leaf") -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` names each row (see :func:`row_digest`).

    Rows of a source go by ``key``, nulls first, then by digest; sources go by their bytes, null first and as a source of
    its own.  Rows that repeat exactly are leaves of their own with equal digests.  Without rows the root is None.
    Columns of ``rows`` other than ``tree``, ``rank``, ``size`` and ``path``, which are replaced, stay on the leaves."""
    leaves = stored(_ranked(rows.drop("tree", "rank", "size", "path"), source, [key, digest]), "leaves")
    leaves = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), source), F.lit("-")))
    records, tops = _grow(leaves.select("tree", "rank", "size", F.col(digest).alias("digest")))
    tops = tops.withColumn("__all", F.lit(0))
    subroots = stored(_ranked(tops.withColumnRenamed("tree", "__source"), "__all", ["__source"]), "subroots")
    subroots = subroots.withColumn("tree", F.lit("all"))
    upper, top = _grow(subroots.select("tree", "rank", "size", "digest"))
    empty = rows.sparkSession.createDataFrame([], "digest string, children array<string>")
    records = stored(reduce(DataFrame.unionByName, records + upper, empty).dropDuplicates(["digest"]), "records")
    top = top.withColumn("path", F.array().cast("array<struct<left:string,right:string>>"))
    placed = _descend(top, records, subroots.withColumnsRenamed({"height": "__levels", "digest": "__subroot"}))
    placed = placed.select(F.col("__source").alias("tree"), F.col("__levels").alias("height"), F.col("__subroot").alias("digest"), "path")
    root = top.select("digest").first()
    return Manifest(root and root[0], records, leaves, stored(placed, "tops"))


def proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The requested leaves (rows of ``manifest.leaves``; all by default) with ``subroot``, the top of their source's
    tree, and ``path``: from the leaf up, the digests left and right of the path at each level, joined."""
    found = _descend(manifest.tops, manifest.records, manifest.leaves if requests is None else requests)
    found = found.join(manifest.tops.select("tree", F.col("digest").alias("subroot")), "tree")
    return found.withColumn("path", F.reverse("path")).drop("tree", "rank", "size")


def fold(leaf: Column | str, path: str = "path") -> Column:
    """The root that a leaf's digest and its path lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, others: F.sha2(F.concat(others["left"], digest, others["right"]), 256))


def path_digest(path: str = "path") -> Column:
    """One digest for all the digests of a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda others: F.concat(others["left"], others["right"])), ""), 256)
