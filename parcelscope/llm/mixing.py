"""Mixing sources to target weights by the cube method.

Every source gets a target size.  A row is taken as often as its source's target goes into the source's size; the
remaining fraction is the probability of taking it once more.  The cube method turns these probabilities into yes or no:
it moves them, a few rows at a time, along directions that change neither the expected size nor the expected number of
rows, until each is 0 or 1.  Blocks of rows do this side by side; the two rows that a block cannot settle go on to the
next level, until one small landing problem per source remains.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.shared import stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_ROWS = 5000
LANDING_ROWS = 14


def source_targets(df: DataFrame, size: str, source: str, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target), one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share the total size; no target exceeds
    ``MAX_REPEATS`` times its source's size, and the excess goes to the others by weight.  With every source limited
    to min(limit, level x weight), the level is the highest that any number of limited sources, lowest limit per
    weight first, leads to.  The windows run over one row per source."""
    sources = df.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", MAX_REPEATS * F.col("source_size"))
    every = Window.partitionBy(F.lit(1))
    rest = Window.partitionBy(F.lit(1)).orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = rest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.sum("limit").over(every) + F.sum("limit").over(rest)
    sources = sources.withColumn("level", left / F.sum("weight").over(rest))
    target = F.least(F.col("limit").cast("double"), F.max("level").over(every) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def mix(df: DataFrame, size: str, source: str = "source", key: str = "doc_id", seed: int = 11) -> DataFrame:
    """``df`` with ``source_size``, ``target`` (of the row's source) and ``copies``, how often the mix takes the row;
    columns of these names are replaced.

    Depends on keys, sources, sizes and the seed only, so reruns agree.  Rows alike in all three are decided together.
    Rows of size 0 may be taken or not; a source whose rows all have size 0 is not taken."""
    df = df.drop("source_size", "target", "copies")
    units = df.groupBy(F.col(source).alias("source"), F.col(key).alias("key"), F.col(size).alias("size")).count()
    units = stored(units.withColumn("order", F.xxhash64(F.lit(seed), "key", "size")), "mix-units")
    targets = stored(source_targets(df, size, source), "mix-targets")
    counts = stored(units.groupBy("source").count().withColumnRenamed("count", "units"), "mix-counts")
    times = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    blocks = F.ceil(F.col("units") / BLOCK_ROWS)
    plan = targets.alias("t").join(counts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source"))).select(
        F.col("t.source").alias("of"), "source_size", "target", times.alias("times"), blocks.alias("blocks")
    )
    plan = stored(plan, "mix-plan")
    rows = units.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "key", "size", "order", "count", F.floor("times").alias("base"), "blocks",
        (F.col("times") - F.floor("times")).alias("chance"), F.pmod("order", "blocks").alias("block"),
    )
    left, settled = int(plan.agg(F.max("blocks")).first()[0] or 1), []
    while True:
        last = left <= 1
        moved = rows.groupBy("source", "block").applyInPandas(land if last else move, rows.schema)
        moved = stored(moved, "mix-level")
        settled.append(moved if last else moved.where("chance IN (0, 1)"))
        if last:
            break
        # Each block leaves two rows at most, so this many blocks of the last level fill one of the next.
        merged = BLOCK_ROWS // 2
        left = -(-left // merged)
        rows = moved.where("chance NOT IN (0, 1)").withColumn("block", F.floor(F.col("block") / merged))
    decided = settled[0]
    for more in settled[1:]:
        decided = decided.unionByName(more)
    decided = stored(
        decided.select(
            F.col("source").alias("__of_source"), F.col("key").alias("__of_key"), F.col("size").alias("__of_size"),
            (F.col("base") + F.col("chance")).cast("long").alias("copies"),
        ),
        "mix-copies",
    )
    same = F.col(key).eqNullSafe(F.col("__of_key")) & F.col(size).eqNullSafe(F.col("__of_size"))
    # There are about as many decisions as rows, so they are never worth a broadcast.
    out = df.join(decided.hint("merge"), same & F.col(source).eqNullSafe(F.col("__of_source"))).drop("__of_source", "__of_key", "__of_size")
    return out.join(F.broadcast(plan.select("of", "source_size", "target")), F.col(source).eqNullSafe(F.col("of"))).drop("of")


def ordered(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.random.Generator]:
    rows = rows.sort_values(["order", "size", "key"], kind="stable", ignore_index=True)
    sizes = (rows["size"] * rows["count"]).to_numpy(float)
    return rows, sizes, rows["chance"].to_numpy(float).copy(), np.random.default_rng(abs(int(rows["order"].iloc[0])))


def move(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's flight; at most two rows keep a chance between 0 and 1."""
    rows, sizes, chance, rng = ordered(rows)
    fly(sizes, chance, range(len(rows)), rng)
    return rows.assign(chance=chance)


def land(rows: pd.DataFrame) -> pd.DataFrame:
    """The last level of a source: a few rows, spread over the sizes, wait until the others are settled; then all that
    is open is settled at once in the way that comes nearest to the expected size."""
    rows, sizes, chance, rng = ordered(rows)
    by_size = np.argsort(sizes, kind="stable")
    wait = by_size[np.unique(np.linspace(0, max(0, len(rows) * 3 // 4 - 1), LANDING_ROWS).astype(int))]
    due = float(sizes @ chance)
    # A row larger than all that wait could not be balanced at the end.  It is settled first, and the others make up.
    for i in np.flatnonzero((chance > 0) & (chance < 1) & (sizes > sizes[wait].sum())):
        chance[i] = float(rng.random() < chance[i])
        rest = (chance > 0) & (chance < 1)
        if rest.any():
            chance[rest] = np.clip(chance[rest] + (due - sizes @ chance) / max(sizes[rest].sum(), 1), 0, 1)
    fly(sizes, chance, [i for i in range(len(rows)) if i not in set(wait.tolist())], rng)
    open_rows = np.flatnonzero((chance > 0) & (chance < 1))
    ways = (np.arange(1 << len(open_rows))[:, None] >> np.arange(len(open_rows))) & 1
    chance[open_rows] = 0
    gaps = np.abs(ways @ sizes[open_rows] + sizes @ chance - due)
    chance[open_rows] = ways[int(gaps.argmin())]
    return rows.assign(chance=chance)


def fly(sizes: np.ndarray, chance: np.ndarray, order: range | list[int], rng: np.random.Generator) -> None:
    """Settle chances three rows at a time: (b - c, c - a, a - b) for sizes a, b, c changes neither the sum of the
    chances nor that of chance times size."""
    held: list[int] = []
    for i in order:
        if not 0 < chance[i] < 1:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = sizes[held]
        way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        ahead = min((1 - chance[j]) / w if w > 0 else chance[j] / -w for j, w in zip(held, way, strict=True) if w)
        back = min(chance[j] / w if w > 0 else (1 - chance[j]) / -w for j, w in zip(held, way, strict=True) if w)
        step = ahead if rng.random() * (ahead + back) < back else -back
        for j, w in zip(held, way, strict=True):
            moved = chance[j] + step * w
            chance[j] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        held = [j for j in held if 0 < chance[j] < 1]
