"""Secrets in texts: known key formats, plus strings that look random to character Markov models.

First-order character models are trained from labelled samples: one on ordinary words, names and
numbers, and one on random strings of each alphabet that keys are written in.  A long run of key-like
characters is a secret when a random model explains it much better than the ordinary one: their
log-likelihood ratio is the evidence, in nats.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known formats, in the order in which equal starts are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: A match needs one of these words; looking for them first spares most texts the pattern.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: What the models learn from and judge; shorter runs hold too little evidence to tell.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
#: What keys are written in; samples of the first are labelled 1, of the second 2 and so on.
KEY_ALPHABETS = (ALPHABET, "0123456789abcdef", "0123456789ABCDEF",
                 "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Character pairs that one text can add to the ordinary model, so that a blob of base64 can't make
#: random strings ordinary.
TEXT_PAIRS = 256
_CODES = np.full(128, -1)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))

Span = tuple[int, int, str]


def known_secrets(text: str) -> list[Span]:
    """(start, end, kind) of the known formats, leftmost and non-overlapping within a kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return ordered(spans)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _codes(token: str) -> np.ndarray:
    return _CODES[np.frombuffer(token.encode("ascii"), np.uint8)]


def transition_counts(samples: DataFrame) -> np.ndarray:
    """Character pairs counted per label over labelled samples: an array [label, from, to].

    `samples` has a text column, a label column (0 ordinary, from 1 random in the alphabets of
    KEY_ALPHABETS) and maybe a weight column, what each of the sample's pairs counts.  Each task adds up its own pairs, so what reaches the driver has a fixed size.
    Characters outside the alphabet and null samples are skipped.
    """
    n, labels = len(ALPHABET), len(KEY_ALPHABETS) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(labels * n * n)
        for batch in batches:
            for text, label, weight in zip(batch.text, batch.label, batch.weight):
                if text and 0 <= label < labels:
                    codes = _codes(text.encode("ascii", "ignore").decode())
                    codes = codes[codes >= 0]
                    total += weight * np.bincount(int(label) * n * n + codes[:-1] * n + codes[1:],
                                                  minlength=labels * n * n)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    out = np.zeros(labels * n * n)
    weight = F.col("weight") if "weight" in samples.columns else F.lit(1.0)
    for row in (samples.select("text", "label", weight.alias("weight")).mapInPandas(count, "at long, n double")
                .groupBy("at").agg(F.sum("n").alias("n")).collect()):
        out[row["at"]] = row["n"]
    return out.reshape(labels, n, n)


def likelihood_ratios(counts: np.ndarray, odd: float = 0.05) -> np.ndarray:
    """log P(next | current, random) - log P(next | current, ordinary), for each random label.

    Pairs seen rarely fall back on how common the next character is in the label's samples.  A share
    `odd` of an ordinary string's characters may be any, since names are joined by hyphens, slashes
    and digits in more ways than samples show; so a single pair is never strong evidence.
    Without samples all models are uniform and every ratio is zero, so nothing is reported.
    """
    n = counts.shape[1]
    single = counts.sum(axis=1, keepdims=True) + 1.0
    single /= single.sum(axis=2, keepdims=True)
    found = (counts + n * single) / (counts.sum(axis=2, keepdims=True) + n)
    return np.log(found[1:]) - np.log((1 - odd) * found[0] + odd / n)


def made_strings() -> list[tuple[str, int, float]]:
    """Labelled samples that don't depend on the texts, the same in every run.

    Random strings are labelled by their alphabet.  Numbers are label 0, as few texts hold enough
    long ones to show that any digit may follow another.
    """
    chance = random.Random(0)
    return ([("".join(chance.choices(alphabet, k=64)), label, 1.0)
             for label, alphabet in enumerate(KEY_ALPHABETS, start=1) for _ in range(2000)]
            + [("".join(chance.choices("0123456789", k=16)), 0, 1.0) for _ in range(200)])


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Random strings, and what is ordinary in the texts themselves.

    Runs of 12 and more key-like characters that no known secret touches are label 0.  All runs of a text
    together count for at most TEXT_PAIRS pairs.  Known secrets
    are no samples of random strings: most are hex digests, and other keys look different.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, weights = [], []
            for text in batch.text:
                if not text:
                    continue
                at, before = 0, len(texts)
                for start, end, _ in [*known_secrets(text), (len(text), len(text), "")]:
                    if start > at:
                        texts += RUN.findall(text, at, start)
                    at = max(at, end)
                pairs = sum(len(run) - 1 for run in texts[before:])
                weights += [min(1.0, TEXT_PAIRS / max(1, pairs))] * (len(texts) - before)
            yield pd.DataFrame({"text": pd.Series(texts, dtype="object"), "label": 0, "weight": weights})

    schema = "text string, label int, weight double"
    return (docs.select("text").mapInPandas(find, schema)
            .union(docs.sparkSession.createDataFrame(made_strings(), schema)))


def evidence_of(run: str, ratios: np.ndarray) -> float:
    """Nats by which the best random model explains a run better.

    Counted over all pairs of characters and over the different ones, and the lower of both holds:
    a ruler of many hyphens repeats one pair, which is no sign of chance.
    """
    codes = _codes(run)
    pairs = codes[:-1] * len(ALPHABET) + codes[1:]
    table = ratios.reshape(-1, len(ALPHABET) ** 2)
    return np.minimum(table[:, pairs].sum(axis=1), table[:, np.unique(pairs)].sum(axis=1)).max()


def find_secrets(text: str | None, ratios: np.ndarray, evidence: float) -> list[Span]:
    """All spans of a text: the known formats, and runs with at least `evidence` nats."""
    if not text:
        return []
    spans = known_secrets(text)
    starts = [start for start, _, _ in spans]
    reach = list(accumulate((end for _, end, _ in spans), max))
    for m in RUN.finditer(text):
        before = bisect_left(starts, m.end())
        if before and reach[before - 1] > m.start():  # touches a known secret
            continue
        if evidence_of(m[0], ratios) >= evidence:
            spans.append((*m.span(), "random"))
    return ordered(spans)


def secret_spans(ratios: np.ndarray, text: str = "text", evidence: float = 15.0) -> Column:
    """A text column's secrets as an array of (start, end, kind), in code points, end exclusive.

    Sorted by start, then by the order of KINDS.  Null and empty texts have no secrets.
    """
    @F.pandas_udf("array<struct<start:long,end:long,kind:string>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("start", "end", "kind"), s))
                                    for s in find_secrets(t, ratios, evidence)])

    return find(F.col(text))
