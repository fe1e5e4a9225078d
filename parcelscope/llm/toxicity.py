"""Toxicity scores from subword-bag embeddings.

Every word is a bag of hashed subwords: its character n-grams, ends marked.  A passage's vector is the
average of its subwords' embeddings, and a linear softmax turns it into the probability of the toxic class.
Embeddings and softmax are trained together in numpy.  Unseen misspellings share most n-grams with the words they
garble, and so most of their vectors.

A few insults in a long text vanish in the text's average, so the unit of averaging is a passage of ``WINDOW`` words
(passages overlap by half) and a text is as toxic as its most toxic passage.  In training, a toxic text is stood for
by the passage that the model so far finds most toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.shared import as_text, labelled_sample

BUCKETS = 1 << 16
DIMENSIONS = 4
WINDOW = 16
FIRST_STRETCH = 128
GRAMS = (3, 4, 5)
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)
# Averages of many subwords are small numbers; this factor brings them to the scale of the logits.
SCALE = 10.0
DECAY = 1e-4


def subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(word number, hashed subword) for every character n-gram of every word; a blank marks a word's either end."""
    chars = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), np.uint32)
    blanks = np.cumsum(chars == 32)
    words, grams = [], []
    for n in GRAMS:
        last = len(chars) - n + 1
        if last < 1:
            continue
        inside = blanks[n - 2 : n - 2 + last] == blanks[:last]  # no blank but at the ends
        hashed = sum(chars[i : i + last] * MIX[i] for i in range(n)) * MIX[n - 3] >> np.uint32(16)
        words.append(blanks[:last][inside] - 1)
        grams.append(hashed[inside])
    return np.concatenate([np.array([], int), *words]), np.concatenate([np.array([], np.uint32), *grams])


def passage_means(text: str, weights: np.ndarray) -> np.ndarray:
    """Mean subword weight of each passage of a text; none for a text without words."""
    word, gram = subwords(text)
    if not len(word):
        return np.array([])
    count = int(word.max()) + 1
    sums = [np.concatenate([[0], np.cumsum(np.bincount(word, w, count))]) for w in (weights[gram], None)]
    starts = np.arange(0, max(1, count - WINDOW // 2), WINDOW // 2)
    ends = np.minimum(starts + WINDOW, count)
    return (sums[0][ends] - sums[0][starts]) / np.maximum(sums[1][ends] - sums[1][starts], 1)


def passage(text: str, start: int, words: int = WINDOW) -> str:
    return " ".join(text.split()[start : start + words])


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: each subword embedding's share of the logit, and the softmax's bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        logit = passage_means(text, self.weights).max(initial=-np.inf) if text.strip() else 0.0
        return float(1 / (1 + np.exp(-np.clip(logit + self.bias, -30, 30))))


def fit(texts: list[str], labels: list[int], rounds: int = 8, steps: int = 20, rate: float = 4.0, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together by gradient descent with momentum, both classes weighing the same.

    Texts without words are skipped.  Without both classes, every text gets the one class's bounded share."""
    pairs = [(t, y) for t, y in zip(texts, labels, strict=True) if t.strip()]
    y = np.array([label for _, label in pairs], dtype=int)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 4.0 if y.any() else -4.0)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    soft = rng.choice([-1.0, 1.0], DIMENSIONS).astype(np.float32)[:, None] * np.array([[-1.0, 1.0]], np.float32)
    bias = np.zeros(2, np.float32)
    weight = (0.5 / np.bincount(y))[y].astype(np.float32)[:, None]
    parameters = [(p, np.zeros_like(p), r) for p, r in ((embed, rate), (soft, 0.1), (bias, 0.1))]
    # At first a random stretch stands for each text.
    stand_ins = [passage(t, rng.integers(0, max(1, len(t.split()) - FIRST_STRETCH)), FIRST_STRETCH) for t, _ in pairs]
    for turn in range(rounds):
        grams = [subwords(t)[1] for t in stand_ins]
        row = np.repeat(np.arange(len(y)), [len(g) for g in grams])
        keys, times = np.unique(row * BUCKETS + np.concatenate(grams), return_counts=True)
        row, column = keys // BUCKETS, keys % BUCKETS
        value = (times / np.bincount(row, times)[row]).astype(np.float32)
        for _ in range(steps):
            mean = np.stack([np.bincount(row, embed[column, d] * value, len(y)) for d in range(DIMENSIONS)], 1) * SCALE
            logits = mean @ soft + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - np.eye(2, dtype=np.float32)[y]) * weight
            back = error @ soft.T * SCALE
            slopes = np.stack([np.bincount(column, back[row, d] * value, BUCKETS) for d in range(DIMENSIONS)], 1)
            slopes = (slopes + DECAY * embed, mean.T @ error, error.sum(0))
            for (p, speed, r), slope in zip(parameters, slopes, strict=True):
                speed *= 0.9
                speed -= ((1 - turn / rounds) * r * slope).astype(np.float32)
                p += speed
        weights = embed @ (soft[:, 1] - soft[:, 0])
        stand_ins = [passage(t, int(passage_means(t, weights).argmax()) * (WINDOW // 2)) for t, _ in pairs]
    return ToxicityModel((weights * SCALE).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class."""
    rows = labelled_sample(docs, labels, "toxic", per_class).orderBy("doc_id").toArrow()
    return fit(list(as_text(rows["text"].combine_chunks())), rows["label"].to_pylist())


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a text is toxic; a text without words (or null) gets the model's prior."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in as_text(texts)], pa.float64())

    return score(text)
