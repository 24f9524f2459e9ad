"""Toxicity by a linear classifier over character n-grams, scaled by naive Bayes ratios.

Insults are spelt in many ways and languages, but share stretches of characters.  Every n-gram gets
the logarithm of how much more often it occurs in toxic than in clean labelled texts.  The n-grams
with the clearest difference become the features of a text: present ones have the value of their
ratio, absent ones zero.  A logistic regression then learns how much each of them counts.

The model learns from a bounded number of labelled texts.  Their n-grams are counted in Spark; for the
regression, each text is a fixed number of bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.llm.common import materialise

#: Characters per n-gram.
LENGTHS = (4, 5, 6, 7)
_BETWEEN_WORDS = re.compile(r"[\W_]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Characters hashed at once; long texts are read block by block.
_BLOCK = 1 << 18
# n-grams a task holds before it passes their counts on.
_HELD = 1 << 21
_SIEVE = np.uint64((1 << 20) - 1)


def gram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """64-bit hashes of a lower-cased text's n-grams, block by block; null counts as empty."""
    text = f" {_BETWEEN_WORDS.sub(' ', (text or '').lower())} "
    for start in range(0, len(text), _BLOCK):
        part = text[start:start + _BLOCK + max(LENGTHS) - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        grams = chars
        for n in range(2, min(max(LENGTHS), len(chars)) + 1):
            grams = grams[:-1] * _MULTIPLIER + chars[n - 1:]
            if n in LENGTHS:
                # Multiplying again spreads the last characters over all bits.
                yield (grams + np.uint64(n)) * _MULTIPLIER >> np.uint64(1)


def distinct_grams(text: str | None) -> np.ndarray:
    """The different n-grams of a text."""
    kept = np.zeros(0, np.uint64)
    for block in gram_hashes(text):
        grams = np.sort(np.concatenate([kept, block]))
        kept = grams[np.append(True, grams[1:] != grams[:-1])] if len(grams) else grams
    return kept


def gram_counts(texts: DataFrame) -> DataFrame:
    """gram, toxic and clean: how many texts with label 1 and 0 contain each n-gram.

    `texts` has text and label.  Tasks add up their own texts before anything is shuffled.
    """
    def summed(held: dict[int, list[np.ndarray]]) -> pd.DataFrame:
        parts = [pd.Series(1, index=pd.Index(np.concatenate(grams).view(np.int64)), name=name)
                 .groupby(level=0).sum() if (grams := held[label]) else pd.Series(name=name, dtype=int)
                 for label, name in ((1, "toxic"), (0, "clean"))]
        both = pd.concat(parts, axis=1).fillna(0).astype("int64")
        return both.rename_axis("gram").reset_index().astype("int64")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[np.ndarray]] = {0: [], 1: []}
        size = 0
        for batch in batches:
            for text, label in zip(batch.text, batch.label):
                held[label].append(distinct_grams(text))
                size += len(held[label][-1])
                if size > _HELD:
                    yield summed(held)
                    held, size = {0: [], 1: []}, 0
        yield summed(held)

    return (texts.select("text", "label")
            .mapInPandas(count, "gram long, toxic long, clean long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


@dataclass
class ToxicityModel:
    """Hashes of the n-grams that count, in order, the weight of each, and the base score."""

    grams: np.ndarray
    weights: np.ndarray
    base: float = 0.0

    def __post_init__(self) -> None:
        self._sieve = np.zeros(int(_SIEVE) + 1, bool)
        self._sieve[self.grams & _SIEVE] = True

    def present(self, text: str | None) -> np.ndarray:
        """Which of the model's n-grams a text contains."""
        found = np.zeros(len(self.grams), bool)
        for hashes in gram_hashes(text):
            hashes = hashes[self._sieve[hashes & _SIEVE]]
            at = np.searchsorted(self.grams, hashes)
            at[at == len(self.grams)] = 0
            found[at[self.grams[at] == hashes] if len(self.grams) else at[:0]] = True
        return found

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        total = self.base + float(self.weights[self.present(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_weights(bits: np.ndarray, labels: np.ndarray, ratios: np.ndarray, epochs: int = 20,
                batch: int = 256, rate: float = 0.1, shrink: float = 1e-2) -> tuple[np.ndarray, float]:
    """Logistic regression over packed rows of present n-grams, each scaled by its ratio.

    Gives the weight of every n-gram (its ratio included) and the base.  Both labels count
    alike however rare one of them is.
    """
    ratios = ratios.astype(np.float32)
    w, base = np.zeros(len(ratios), np.float32), 0.0
    seen, seen_base = np.full(len(ratios), 1e-8, np.float32), 1e-8
    share = np.clip(labels.mean(), 1e-9, 1 - 1e-9)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled = order.permutation(len(labels))
        for start in range(0, len(labels), batch):
            rows = shuffled[start:start + batch]
            x = np.unpackbits(bits[rows], axis=1, count=len(ratios)) * ratios
            p = 1 / (1 + np.exp(-np.clip(x @ w + base, -30, 30)))
            error = ((p - labels[rows]) * importance[rows]).astype(np.float32)
            step, step_base = error @ x / len(rows) + shrink * w, error.mean()
            seen += step ** 2
            seen_base += step_base ** 2
            w -= rate * step / np.sqrt(seen)
            base -= rate * step_base / np.sqrt(seen_base)
    return w * ratios, float(base)


def train(docs: DataFrame, labels: DataFrame, features: int = 4096,
          max_rows: int = 16_000, least_evidence: float = 15.0) -> ToxicityModel:
    """Learn from labelled documents: `labels` has doc_id and label (1 for toxic, else 0).

    At most `max_rows` labels are used, those whose ids hash lowest, so learning takes as long for any
    number of labelled documents.  `least_evidence` is the chi-squared value below which a difference
    between toxic and clean texts counts as chance.  Other labels and null ids are left out; a document
    labelled twice counts with its higher label, and one that occurs twice counts twice.
    With one label only, or none, every text gets that label's smoothed share.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
             .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = materialise(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled")
    of_label = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = of_label.get(1, 0), of_label.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 1) / (toxic + clean + 2)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))

    # How far the shares of toxic and clean texts with an n-gram are apart, against pure chance.
    overall = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    chance = overall * (1 - overall) * (1 / toxic + 1 / clean) + 1e-12
    evidence = (F.col("toxic") / toxic - F.col("clean") / clean) ** 2 / chance
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    best = (gram_counts(texts)
            .select("gram", ratio.alias("ratio"), evidence.alias("evidence"))
            .where(F.col("evidence") >= least_evidence).orderBy(F.desc("evidence"), "gram").limit(features).toPandas().sort_values("gram"))
    model = ToxicityModel(best.gram.to_numpy(np.uint64), np.zeros(len(best)))

    @F.pandas_udf("binary")
    def present_bits(batch: pd.Series) -> pd.Series:
        return batch.map(lambda text: np.packbits(model.present(text)).tobytes())

    rows = (texts.select("doc_id", present_bits("text").alias("bits"), "label")
            .orderBy(F.xxhash64("doc_id"), "bits").limit(max_rows).toPandas())
    bits = np.frombuffer(b"".join(rows.bits), np.uint8).reshape(len(rows), -1)
    model.weights, model.base = fit_weights(bits, rows.label.to_numpy(float), best.ratio.to_numpy())
    return model


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """A text column's probability of being toxic, over whole texts; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return score(F.col(text))
