"""Quality rules: fixed rules on words and repeats, then a linear model over hashed word and character n-grams.

The rules turn away texts that are too short or mostly repeat themselves.  The rest is judged by a logistic
regression trained on labelled rows: its features are the shares of hashed word n-grams (one and two words) and
character n-grams (three and four characters) of the whole text.  A second, held-out part of the labelled rows
calibrates its output to a probability (Platt's method), which is compared with a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parcelscope.llm.shared import as_text, labelled_sample, shingle_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts at least this likely to be good stay.
KEEP_FROM = 0.3
BITS = 16
# Odd multipliers that spread neighbouring n-grams over the table.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def repeated_words(words: np.ndarray) -> int:
    """Number of words, given by their hashes, that lie in a three-word window found twice or more in the text."""
    windows = shingle_hashes(words, 3)
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    hit = np.zeros(len(windows), bool)
    hit[order[1:]] |= same
    hit[order[:-1]] |= same
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(hit)] |= hit
    return int(covered.sum())


def rule_counts(text: str, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a whole text with the given word hashes."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def hashed_ngrams(text: str, words: np.ndarray) -> list[np.ndarray]:
    """Feature numbers of a text's word n-grams and of its character n-grams, each kind in its half of the table."""
    word = (words >> np.uint64(32)).astype(np.uint32)
    char = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = []
    for unit, sizes in ((word, (1, 2)), (char, (3, 4))):
        grams = [
            sum(unit[i : len(unit) - n + 1 + i] * MIX[i] for i in range(n)) * MIX[n - 1] >> np.uint32(33 - BITS)
            for n in sizes
            if len(unit) >= n
        ]
        kinds.append(np.concatenate([np.array([], np.uint32), *grams]) + np.uint32(len(kinds) << (BITS - 1)))
    return kinds


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the slope and offset that turn their mean into a calibrated logit."""

    weights: np.ndarray
    slope: float
    offset: float

    def raw(self, text: str, words: np.ndarray) -> float:
        return float(sum(self.weights[kind].mean() for kind in hashed_ngrams(text, words) if len(kind)))

    def probability(self, text: str, words: np.ndarray) -> float:
        return float(sigmoid(self.slope * self.raw(text, words) + self.offset))


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str], labels: list[int], steps: int = 60, rate: float = 0.5, decay: float = 1e-4) -> QualityModel:
    """Logistic regression on two thirds of the texts by Adam; the other third calibrates it.

    Without both classes in both parts, every text gets a fixed verdict: bad only if all labels are bad."""
    y = np.array(labels, dtype=float)
    fitted = np.arange(len(y)) % 3 > 0
    if any(len(set(part.tolist())) < 2 for part in (y[fitted], y[~fitted])):
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0, -4.0 if len(y) and not y.any() else 4.0)
    rows = []
    for text in (t for t, used in zip(texts, fitted, strict=True) if used):
        for kind in hashed_ngrams(text, word_hashes(text.encode())):
            feature, times = np.unique(kind, return_counts=True)
            rows.append((feature, (times / max(1, len(kind))).astype(np.float32)))
    column, value = (np.concatenate(part) for part in zip(*rows, strict=True))
    row = np.repeat(np.arange(len(rows)) // 2, [len(feature) for feature, _ in rows])
    target = y[fitted]
    weight = (0.5 / np.bincount(target.astype(int)))[target.astype(int)]
    w, m, v = (np.zeros(1 << BITS) for _ in range(3))
    bias = 0.0
    for step in range(1, steps + 1):
        error = (sigmoid(np.bincount(row, w[column] * value, len(target)) + bias) - target) * weight
        slope = np.bincount(column, error[row] * value, 1 << BITS) + decay * w / len(target)
        bias -= rate * error.sum()
        m += 0.1 * (slope - m)
        v += 0.01 * (slope * slope - v)
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    model = QualityModel(w.astype(np.float32), 1.0, 0.0)
    held = np.array([model.raw(t, word_hashes(t.encode())) for t, used in zip(texts, fitted, strict=True) if not used])
    return QualityModel(model.weights, *calibrate(held, y[~fitted]))


def calibrate(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logit by Newton's method, with targets pulled in as Platt proposed."""
    good, bad = y.sum(), len(y) - y.sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = max(float(raw.std()), 1e-9)
    x = np.stack([(raw - raw.mean()) / spread, np.ones(len(raw))], 1)
    at = np.zeros(2)
    for _ in range(30):
        p = sigmoid(x @ at)
        at -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * at)
    return float(at[0] / spread), float(at[1] - at[0] * raw.mean() / spread)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class."""
    rows = labelled_sample(docs, labels, "quality", per_class).orderBy(F.xxhash64("doc_id")).toArrow()
    return fit(list(as_text(rows["text"].combine_chunks())), rows["label"].to_pylist())


VERDICT = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("quality", pa.float64()), ("kept", pa.bool_())]
)


def quality(text: Column | str, model: QualityModel, keep_from: float = KEEP_FROM) -> Column:
    """A struct of the rule counts, whether the rules turn the text away, its probability of being good (null where
    the rules decide) and whether it is kept.  A null text counts as empty, which the rules turn away."""

    @F.arrow_udf(from_arrow_type(VERDICT))
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for value in as_text(texts):
            words = word_hashes(value.encode())
            counts = rule_counts(value, words)
            failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
            good = None if failed else model.probability(value, words)
            row = (*counts, failed, good, not failed and good >= keep_from)
            out.append(dict(zip(VERDICT.names, row, strict=True)))
        return pa.array(out, VERDICT)

    return judge(text)
