"""Repeatable exact-size splits and samples keyed on a hash of the row key.

Membership is a fixed function of (salt, seed, key): it does not depend on
partitioning or row order.  The hash is the first 15 hex digits of
``md5('<salt><seed>:<key>')`` read as a long, which other engines can repeat.
Exact sizes come from a threshold on the hash.  Hashes are evenly spread, so
counting them by their leading bits shows which small range holds the threshold,
and only the rows of that range are ranked.  Membership is then one comparison a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60
LEADING_BITS = 14


def key_hash(key: Column | str, seed: int, salt: str = "") -> Column:
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def split_quotas(n0: int, n1: int, test_share: float) -> tuple[int, int]:
    """Test rows per class: ceil(share x n) in total, shared by largest remainder of share x class count,
    ties to the positive class."""
    total = math.ceil(round(test_share * (n0 + n1), 9))
    q0, q1 = test_share * n0, test_share * n1
    t0, t1 = math.floor(q0), math.floor(q1)
    left = total - t0 - t1
    order = sorted([(q1 - t1, 1), (q0 - t0, 0)], key=lambda r: (-r[0], -r[1]))
    for _, cls in order[:left]:
        if cls == 1:
            t1 += 1
        else:
            t0 += 1
    return t0, t1


def hash_cuts(df: DataFrame, value: str, quotas: Callable[[dict], dict], group: str | None = None) -> dict:
    """For each group, the ``quotas[group]``-th smallest hash (-1 for none), so that the hashes up to it meet the quota.

    ``quotas`` gets the groups' row counts.  At most 2**LEADING_BITS counts for each group reach the driver."""
    key = F.col(group) if group else F.lit(0)
    rows = df.select(key.alias("_g"), F.shiftright(value, HASH_BITS - LEADING_BITS).alias("_range"), F.col(value).alias("_h"))
    sizes: dict = {}
    for r in rows.groupBy("_g", "_range").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes.setdefault(r["_g"], {})[r["_range"]] = r["n"]
    cuts, wanted = {}, []
    for g, k in quotas({g: sum(ranges.values()) for g, ranges in sizes.items()}).items():
        cuts[g] = -1
        for at in sorted(sizes.get(g, {})) if k > 0 else ():
            if k <= sizes[g][at]:
                wanted.append((g, at, k))
                break
            k -= sizes[g][at]
    if wanted:
        near = rows.where(reduce(or_, [(F.col("_g") == g) & (F.col("_range") == at) for g, at, _ in wanted]))
        places = near.withColumn("_place", F.row_number().over(Window.partitionBy("_g").orderBy("_h")))
        hits = places.where(reduce(or_, [(F.col("_g") == g) & (F.col("_place") == k) for g, _, k in wanted]))
        cuts |= {r["_g"]: r["_h"] for r in hits.collect()}
    return cuts


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'test').  The test part holds exactly ceil(share x n) rows, shared between
    label 0 and 1 by largest remainder; within a class the rows with the smallest key hashes are test."""
    h = df.withColumn("_h", key_hash(key, seed))
    cuts = hash_cuts(h, "_h", lambda n: dict(enumerate(split_quotas(n.get(0, 0), n.get(1, 0), test_share))), label)
    is_test = reduce(or_, [(F.col(label) == g) & (F.col("_h") <= cut) for g, cut in cuts.items()])
    return h.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h")


def sample_rows(df: DataFrame, key: str, n: int = 5000, seed: int = 42, salt: str = "sample:") -> DataFrame:
    """Exactly min(n, rows) rows without replacement: those with the smallest salted key hashes.  The salt
    differs from the split's, so a sample is not a slice of the test part."""
    h = df.withColumn("_h", key_hash(key, seed, salt))
    cut = hash_cuts(h, "_h", lambda rows: {0: min(n, rows.get(0, 0))})[0]
    return h.where(F.col("_h") <= cut).drop("_h")
