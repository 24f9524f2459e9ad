"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a few numbers (lengths, character shares, repetition).  Each number is cut into
bins, and the model is one lookup table per number plus a small two-way table for the most
useful pairs.  Tables are learned by cyclic boosting: round after round, every table in turn gets
a shallow tree fitted to what the others leave unexplained.  A score is the logistic of the summed
table entries, looked up for whole batches of texts at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What `text_features` measures, in order.
FEATURES = ("bytes", "words", "word_length", "longest_word", "letters", "digits", "capitals",
            "sentence_marks", "symbols", "spaces", "distinct_words", "commonest_word", "lines",
            "distinct_lines", "entropy", "symbol_words")
_SENTENCE = np.frombuffer(b".,;:!?'\"()-", np.uint8)
_SYMBOL = np.array([c for c in range(33, 127) if not chr(c).isalnum() and c not in _SENTENCE])


def text_features(text: str | None) -> list[float]:
    """The numbers named in FEATURES, over the whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    size, words, lines = max(1, len(data)), data.split(), data.split(b"\n")
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = counts[counts > 0] / size
    tally = Counter(words)
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    return [np.log1p(len(data)), np.log1p(len(words)), sum(map(len, words)) / n,
            np.log1p(max(map(len, tally), default=0)), letters / size, counts[48:58].sum() / size,
            counts[65:91].sum() / size, counts[_SENTENCE].sum() / size, counts[_SYMBOL].sum() / size,
            counts[[9, 10, 13, 32]].sum() / size, len(tally) / n,
            max(tally.values(), default=0) / n, len(lines) / n, len(set(lines)) / len(lines),
            float(-(share * np.log2(share)).sum()), counts[_SYMBOL].sum() / n]


@dataclass
class AdditiveModel:
    """Bin edges per feature, a lookup table per feature, and two-way tables for some pairs."""

    edges: list[np.ndarray]
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right")
                         for j, e in enumerate(self.edges)], axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.single):
            total += table[bins[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] // 4, bins[:, j] // 4]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over ordered bins: the value of each bin's leaf."""
    value = np.full(len(grad), grad.sum() / (hess.sum() + 1.0))
    if depth and len(grad) > 1:
        g, h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
        gain = g ** 2 / (h + 1.0) + (grad.sum() - g) ** 2 / (hess.sum() - h + 1.0)
        cut = int(np.argmax(gain)) + 1
        value[:cut] = _tree(grad[:cut], hess[:cut], depth - 1)
        value[cut:] = _tree(grad[cut:], hess[cut:], depth - 1)
    return value


def _cross_tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """One cut along each side of a two-way table: the value of each cell's quadrant."""
    best, found = -1.0, np.zeros_like(grad)
    g, h = grad.cumsum(0).cumsum(1), hess.cumsum(0).cumsum(1)
    for a in range(1, grad.shape[0]):
        for b in range(1, grad.shape[1]):
            gs = np.array([[g[a - 1, b - 1], g[a - 1, -1] - g[a - 1, b - 1]],
                           [g[-1, b - 1] - g[a - 1, b - 1],
                            g[-1, -1] - g[a - 1, -1] - g[-1, b - 1] + g[a - 1, b - 1]]])
            hs = np.array([[h[a - 1, b - 1], h[a - 1, -1] - h[a - 1, b - 1]],
                           [h[-1, b - 1] - h[a - 1, b - 1],
                            h[-1, -1] - h[a - 1, -1] - h[-1, b - 1] + h[a - 1, b - 1]]])
            gain = (gs ** 2 / (hs + 1.0)).sum()
            if gain > best:
                best, leaf = gain, gs / (hs + 1.0)
                found = np.repeat(np.repeat(leaf, [a, len(grad) - a], 0),
                                  [b, grad.shape[1] - b], 1)
    return found


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 30, pairs: int = 6,
        rate: float = 0.15, bins: int = 32) -> AdditiveModel:
    """Learn an AdditiveModel from features and 0/1 labels.

    Without rows, or with one label only, the model gives that label's smoothed share to all.
    """
    width = x.shape[1]
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x[:, j], steps)) if len(x) else np.zeros(0)
                           for j in range(width)])
    share = (y.sum() + 1) / (len(y) + 2)
    model.base = float(np.log(share / (1 - share)))
    model.single = [np.zeros(bins) for _ in range(width)]
    if len(np.unique(y)) < 2:
        return model
    cells, total = model.bins(x), np.full(len(x), model.base)

    def gradient() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(width):
            g, h = gradient()
            step = rate * _tree(np.bincount(cells[:, j], g, bins), np.bincount(cells[:, j], h, bins), 2)
            model.single[j] += step
            total += step[cells[:, j]]
    side = -(-bins // 4)
    flat = {(i, j): cells[:, i] // 4 * side + cells[:, j] // 4
            for i, j in combinations(range(width), 2)}

    def grid(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.bincount(at, values, side * side).reshape(side, side)

    g, h = gradient()
    gains = {p: (grid(g, at) ** 2 / (grid(h, at) + 1.0)).sum() for p, at in flat.items()}
    for p in sorted(gains, key=lambda p: (-gains[p], p))[:pairs]:
        model.pairs[p] = np.zeros((side, side))
    for _ in range(pair_rounds):
        for p, table in model.pairs.items():
            g, h = gradient()
            step = rate * _cross_tree(grid(g, flat[p]), grid(h, flat[p]))
            table += step
            total += step.reshape(-1)[flat[p]]
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on labelled documents: `labels` has doc_id and label (0 or 1).

    At most `max_rows` labels are used, those whose ids hash lowest, so the model's size and the
    rows sent to the driver stay fixed however many documents are labelled.
    """
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(features("text").alias("x"), "label", "doc_id")
            .orderBy(F.xxhash64("doc_id")).limit(max_rows).toPandas())
    x = np.array(rows.x.tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(x, rows.label.to_numpy(float))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """A text column's probability of being good text; null counts as the empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))
        return pd.Series(model.scores(x))

    return score(F.col(text))
