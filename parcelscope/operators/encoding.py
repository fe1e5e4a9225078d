"""One-hot vocabulary for the two state columns.

Levels are sorted in code-point order and the first level of each column is
dropped, so the indicators are linearly independent; a NULL or unseen value
encodes as all zeros.  The vocabulary is small (one row per state) and is
what a fitted model carries; it is fitted on executors and only its rows
reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_COLUMNS: tuple[str, ...] = ("customer_state", "seller_state")


@dataclass(frozen=True)
class Vocabulary:
    """Kept levels per column, in slot order."""

    levels: tuple[tuple[str, tuple[str, ...]], ...]
    dropped: tuple[tuple[str, str | None], ...]

    @property
    def feature_names(self) -> list[str]:
        return [f"{col}_{lv}" for col, lvls in self.levels for lv in lvls]

    def indicator_columns(self) -> list[F.Column]:
        return [
            F.when(F.col(col) == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{col}_{lv}")
            for col, lvls in self.levels
            for lv in lvls
        ]

    def to_json(self) -> dict:
        return {"levels": [[c, list(l)] for c, l in self.levels], "dropped": [[c, d] for c, d in self.dropped]}

    @staticmethod
    def from_json(d: dict) -> "Vocabulary":
        return Vocabulary(tuple((c, tuple(l)) for c, l in d["levels"]), tuple((c, x) for c, x in d["dropped"]))


def fit_vocabulary(df: DataFrame, columns: Sequence[str] = STATE_COLUMNS) -> Vocabulary:
    """Distinct non-NULL levels of each column, sorted; the first of each column is dropped."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns
    ])).alias("_s")).select("_s.*").where(F.col("level").isNotNull()).distinct()
    found: dict[str, list[str]] = {c: [] for c in columns}
    for r in stacked.collect():
        found[r["column_name"]].append(r["level"])
    levels, dropped = [], []
    for c in columns:
        lv = sorted(found[c], key=lambda s: [ord(ch) for ch in s])
        dropped.append((c, lv[0] if lv else None))
        levels.append((c, tuple(lv[1:])))
    return Vocabulary(tuple(levels), tuple(dropped))


def vocabulary_table(spark: SparkSession, vocab: Vocabulary) -> DataFrame:
    """(column_name, level, is_dropped, slot, feature_name) rows of a vocabulary."""
    rows, slot = [], 0
    for (col, kept), (_, first) in zip(vocab.levels, vocab.dropped):
        if first is not None:
            rows.append((col, first, True, None, f"{col}_{first}"))
        for lv in kept:
            rows.append((col, lv, False, slot, f"{col}_{lv}"))
            slot += 1
    return spark.createDataFrame(rows, "column_name string, level string, is_dropped boolean, slot int, feature_name string")
