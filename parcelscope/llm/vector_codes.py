"""Compress vectors to short codes: cut each into parts and name every part by the nearest entry of a learned codebook.

All arithmetic that decides anything is on integers, so codes and codebooks don't depend on how rows are spread.  The
nearest entry is found in a tree over the entries (a geometric near-neighbour access tree).  Each node picks split points,
gives every other entry to its nearest one, and stores how near and how far each split point is from the entries of every
group.  The distance from a query to one split point then rules out whole groups that can't hold anything as near as the
best entry so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from parcelscope.llm.shared import stored

SCALE = 4096
# Components from here on would give squared distances beyond 64 bits.
TOO_LARGE = 2.0**15
SPLITS = 4


class EntryTree:
    """A search tree over the rows of an integer matrix ``entries``."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.top = self._node(np.arange(len(entries)))

    def _distances(self, points: np.ndarray, entry: int) -> np.ndarray:
        away = points - self.entries[entry]
        return (away * away).sum(axis=1)

    def _node(self, members: np.ndarray):
        """(split points, nearest and farthest distance from each split point to each group, subtrees of the groups)."""
        if not len(members):
            return None
        splits, nearest = [], np.full(len(members), np.iinfo(np.int64).max)
        away = []
        for _ in range(min(SPLITS, len(members))):
            # The next split point is the entry farthest from those chosen; chosen ones are never taken again.
            free = np.where(np.isin(members, splits), -1, nearest)
            splits.append(int(members[free.argmax()]))
            away.append(self._distances(self.entries[members], splits[-1]))
            nearest = np.minimum(nearest, away[-1])
        away = np.array(away)
        group = away.argmin(axis=0)
        for place, split in enumerate(splits):
            group[members == split] = place
        reach = np.sqrt(away.astype(float))
        low = np.array([[r[group == g].min() for g in range(len(splits))] for r in reach])
        high = np.array([[r[group == g].max() for g in range(len(splits))] for r in reach])
        rest = ~np.isin(members, splits)
        return splits, low, high, [self._node(members[(group == g) & rest]) for g in range(len(splits))]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``points``, the nearest entry (the lower index on a tie) and its squared distance."""
        best = np.full(len(points), len(self.entries)), np.full(len(points), np.iinfo(np.int64).max)
        self._visit(self.top, points, np.arange(len(points)), *best)
        return best

    def _visit(self, node, points: np.ndarray, rows: np.ndarray, index: np.ndarray, distance: np.ndarray) -> None:
        if node is None or not len(rows):
            return
        splits, low, high, below = node
        open_ = np.ones((len(splits), len(rows)), bool)
        for place, split in enumerate(splits):
            here = np.flatnonzero(open_[place])
            asked = rows[here]
            away = self._distances(points[asked], split)
            better = (away < distance[asked]) | ((away == distance[asked]) & (split < index[asked]))
            index[asked[better]], distance[asked[better]] = split, away[better]
            reach, radius = np.sqrt(away.astype(float)), np.sqrt(distance[asked].astype(float))
            # Square roots are rounded, so a group goes only when it is out of reach by more than their error.
            margin = 1e-6 + 1e-9 * (reach + radius)
            for group in range(len(splits)):
                gone = (reach - radius > high[place, group] + margin) | (reach + radius + margin < low[place, group])
                open_[group, here[gone]] = False
        for group, subtree in enumerate(below):
            self._visit(subtree, points, rows[open_[group]], index, distance)


@dataclass(frozen=True)
class Codebooks:
    """``entries`` has one matrix (entry, position within the part) for each part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' integers by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def quantised(df: DataFrame, key: str, vector: str, parts: int) -> tuple[DataFrame, int]:
    """``df`` with each vector as integers (4096 times the component, rounded down), padded with zeros to a multiple of
    ``parts``, and its length.  See :func:`compress` for the rows that are left out."""
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < TOO_LARGE))
    kept = df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & fits)
    first = kept.orderBy(F.col(key).asc_nulls_last(), vector).select(F.size(vector)).first()
    size = first[0] if first else parts
    padding = -size % parts
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = kept.where(F.size(vector) == size)
    return stored(rows.withColumn(vector, F.concat(whole, F.array_repeat(F.lit(0), padding))), "integer-vectors"), size + padding


def _points(batch: pa.RecordBatch, vector: str, parts: int) -> np.ndarray:
    """The vectors of a batch as an array (part, row, position)."""
    flat = batch.column(vector).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def fit(rows: DataFrame, key: str, vector: str, parts: int, entries: int, rounds: int) -> Codebooks:
    """Codebooks for integer vectors.  They start as the parts of the rows with the smallest keys.  In each round every
    part goes to its nearest entry, which then becomes the mean of its parts, rounded down.

    Tasks send one sum for each entry and position, so what reaches the driver is bounded by the codebooks' size."""
    first = rows.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 1), np.int64))
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            trees = [EntryTree(book) for book in books]
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for part, points in enumerate(_points(batch, vector, parts)):
                    index, _ = trees[part].nearest(points)
                    np.add.at(total[part], index, points)
                    count[part] += np.bincount(index, minlength=books.shape[1])
            cell = np.arange(total.size)
            yield pa.record_batch({"cell": cell, "total": total.ravel(), "count": np.repeat(count.ravel(), books.shape[2])})

        moved = rows.select(vector).mapInArrow(sums, "cell long, total long, count long").groupBy("cell")
        moved = moved.agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("count").alias("count"))
        flat = books.copy().ravel()
        for cell, total, count in moved.where("count > 0").collect():
            flat[cell] = int(total) // count
        books = flat.reshape(books.shape)
    return Codebooks(books)


def encode(rows: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    """``rows`` with the integer vector replaced by ``code`` (the entries' indexes in part order, two hex digits each)
    and ``error`` (squared distance to the entries, summed over the parts)."""
    others = StructType([f for f in rows.schema if f.name not in (vector, "code", "error")])
    names, parts = others.names, len(books.entries)
    if books.entries.shape[1] > 256:
        raise ValueError("a code holds two hex digits for each part, so a codebook has at most 256 entries")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books.entries]
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [tree.nearest(points) for tree, points in zip(trees, _points(batch, vector, parts))]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            texts = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            error = sum(distance for _, distance in found)
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array(texts), pa.array(error)], [*names, "code", "error"])

    schema = StructType([*others.fields]).add("code", StringType()).add("error", LongType())
    return rows.mapInArrow(codes, schema)


def compress(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, Codebooks]:
    """``df`` with ``vector`` replaced by its ``code`` and ``error``, and the codebooks.

    Rows are left out whose vector is null or empty, holds a null, NaN, infinity or a component of 2**15 or more either
    way (its squared distances would not fit 64 bits), or differs in length from that of the smallest key.  A length that
    can't be cut evenly is padded with zeros.  Repeated keys are coded like others; of equal keys the smaller vector counts
    as first.  Columns named ``code`` or ``error`` are replaced.  Without rows the codebooks are empty."""
    rows, _ = quantised(df, key, vector, parts)
    books = fit(rows, key, vector, parts, entries, rounds)
    return encode(rows, vector, books), books
