"""Personal data in texts: known formats, kept consistent by a skip-chain random field.

Known formats (mail addresses, IP addresses, payment cards, phone numbers) are found by pattern.
The same number or address often appears again in a form no pattern accepts: without its plus
sign, with other separators, or cut short.  So the tokens of a document that carry digits or an @
form a conditional random field with two labels, personal or not.  Neighbouring tokens share a
potential, and so do distant tokens that repeat each other or have the same digits; loopy message
passing then settles one label per entity over the whole document.  Tokens inside known formats
are fixed as personal, and every other token whose belief is high enough is reported as `linked`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns start only where a run of their first characters starts, so that a text's time grows with
# its length also when it is one long run.
MAILBOX = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone", "linked")

#: A token with a digit or an @.
TOKEN = re.compile(r"(?<![^\s,;:!?\"'<>|])[^\s,;:!?\"'<>|0-9@]*+[0-9@][^\s,;:!?\"'<>|]*")
_EVIDENCE = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
FEATURES = 7

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def mail_addresses(text: str) -> Iterator[Span]:
    """Leftmost, non-overlapping addresses; one may start inside a run where another ended."""
    free = 0
    for m in MAILBOX.finditer(text):
        start, host = max(free, m.start()), MAIL_HOST.match(text, m.end())
        if host and start < m.end() - 1:
            free = host.end()
            yield start, free, "email"


def known_formats(text: str) -> list[Span]:
    """(start, end, kind) of the known formats, leftmost and non-overlapping within a kind."""
    spans = []
    if "@" in text:
        spans += mail_addresses(text)
    if text.count(".") > 2:
        spans += [(*m.span(), "ip") for m in IP.finditer(text)
                  if all(len(n := p.lstrip("0")) < 4 and int(n or "0") < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
    if "+" in text:
        spans += [(*m.span(), "phone") for m in PHONE.finditer(text)
                  if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return ordered(spans)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass
class Field:
    """The random field of one document: token spans, features, fixed labels and edges."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    known: np.ndarray
    near: np.ndarray
    skip: np.ndarray


def _features(token: str, digits: str) -> list[float]:
    n = len(digits)
    return [1.0, "@" in token, n < 7, 7 <= n < 14, 14 <= n < 20, 14 <= n < 20 and luhn(digits),
            token.count(".") == 3]


def _keys(token: str, digits: str) -> list[str]:
    """What similar tokens have in common: the token itself, and its last digits."""
    keys = [token.strip(".()").lower()] if len(token) > 5 else []
    return keys + ([f"#{digits[-7:]}"] if len(digits) >= 7 else [])


def build_field(text: str, known: list[Span], anchored: bool = True) -> Field:
    """Entities are the known spans and the remaining tokens with digits or an @.

    Each key links its consecutive occurrences, and if `anchored` also every occurrence to the first
    in a known format, so that what is known reaches all repeats.  A document has at most two edges
    per token and key however often something is repeated.
    """
    pieces = [(start, end, True) for start, end, _ in known]
    at, reach = 0, []
    for start, end, _ in known:
        reach.append((at, start))
        at = max(at, end)
    for start, end in [*reach, (at, len(text))]:
        if start < end:
            pieces += [(start + m.start(), start + m.end(), False)
                       for m in TOKEN.finditer(text[start:end])]
    pieces.sort()
    features, near, skip, last = [], [], [], {}
    anchors, keyed = {}, []
    for i, (start, end, fixed) in enumerate(pieces):
        token = text[start:end]
        digits = _NOT_DIGIT.sub("", token)
        features.append(_features(token, digits))
        if i and start - pieces[i - 1][1] <= 3:
            near.append((i - 1, i))
        for key in _keys(token, digits):
            if key in last and last[key] != i:
                skip.append((last[key], i))
            keyed.append((key, i, last.get(key)))
            last[key] = i
            if fixed:
                anchors.setdefault(key, i)
    if anchored:
        # The neighbours of an anchor are linked to it already.
        after = {(key, before): i for key, i, before in keyed}
        skip += [(anchors[key], i) for key, i, before in keyed
                 if key in anchors and not pieces[i][2]
                 and anchors[key] not in (before, after.get((key, i)))]
    return Field([p[:2] for p in pieces], np.array(features, float).reshape(-1, FEATURES),
                 np.array([p[2] for p in pieces], bool), np.array(near, int).reshape(-1, 2),
                 np.array(skip, int).reshape(-1, 2))


@dataclass
class Weights:
    """Feature weights for the label personal, and how strongly linked tokens agree."""

    token: np.ndarray
    near: float
    skip: float


def fit(fields: list[Field], steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Weights:
    """Pseudo-likelihood: each token's label given its features and its neighbours' labels.

    Without tokens all weights are zero except for a prior against personal data.
    """
    rows, labels = [], []
    for f in fields:
        sign = np.where(f.known, 1.0, -1.0)
        around = np.zeros((len(sign), 2))
        for column, edges in enumerate((f.near, f.skip)):
            np.add.at(around[:, column], edges[:, 0], sign[edges[:, 1]])
            np.add.at(around[:, column], edges[:, 1], sign[edges[:, 0]])
        rows.append(np.hstack([f.features, around]))
        labels.append(f.known)
    x = np.vstack(rows) if rows else np.zeros((0, FEATURES + 2))
    if not len(x):
        return Weights(np.array([-3.0] + [0.0] * (FEATURES - 1)), 0.0, 0.0)
    y, w = np.concatenate(labels), np.zeros(FEATURES + 2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += rate * (x.T @ (y - p) / len(x) - decay * w)
    return Weights(w[:FEATURES], max(0.0, float(w[-2])), max(0.0, float(w[-1])))


def beliefs(f: Field, weights: Weights, rounds: int = 10) -> np.ndarray:
    """Probability of the label personal per token, by loopy belief propagation.

    Messages are log-odds.  An edge of strength s passes on 2 atanh(tanh(s) tanh(x / 2)) of the
    sender's log-odds x without the receiver's own message.
    """
    own = np.where(f.known, 30.0, f.features @ weights.token)
    edges = np.vstack([f.near, f.skip])
    if not len(edges):
        return 1 / (1 + np.exp(-np.clip(own, -30, 30)))
    strength = np.tanh(np.repeat([weights.near, weights.skip], [len(f.near), len(f.skip)]))
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    strength, back = np.tile(strength, 2), np.roll(np.arange(2 * len(edges)), len(edges))
    message = np.zeros(2 * len(edges))
    for _ in range(rounds):
        total = own + np.bincount(target, message, len(own))
        inside = np.tanh(np.clip(total[source] - message[back], -30, 30) / 2)
        message = 2 * np.arctanh(np.clip(strength * inside, -1 + 1e-12, 1 - 1e-12))
    return 1 / (1 + np.exp(-np.clip(own + np.bincount(target, message, len(own)), -30, 30)))


def find_personal(text: str | None, weights: Weights, belief: float) -> list[Span]:
    """All spans of a text: the known formats, and tokens linked to personal data."""
    if not text or not _EVIDENCE.search(text):
        return []
    known = known_formats(text)
    field = build_field(text, known)
    if len(field.skip) and known:
        likely = np.flatnonzero((beliefs(field, weights) >= belief) & ~field.known)
        linked = set(field.skip.ravel().tolist())
        known = known + [(*field.spans[i], "linked") for i in likely if i in linked]
    return ordered(known)


def train(docs: DataFrame, max_docs: int = 4000) -> Weights:
    """Learn the field's weights from documents, with the known formats as labels.

    At most `max_docs` different texts with digits or an @ are used, those that hash lowest, so many
    copies of one text count once.  Each sends only its token features and edges to the driver.
    """
    @F.pandas_udf("struct<features:array<double>,known:array<boolean>,near:array<int>,skip:array<int>>")
    def fields(texts: pd.Series) -> pd.DataFrame:
        # Without anchors: repeats in other forms are labelled not personal here, and many links to
        # them would teach the field that repeats disagree.
        made = [build_field(t, known_formats(t), anchored=False) for t in texts]
        return pd.DataFrame({"features": [f.features.ravel() for f in made],
                             "known": [f.known for f in made],
                             "near": [f.near.ravel() for f in made],
                             "skip": [f.skip.ravel() for f in made]})

    texts = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("hash"))
    # The hashes are told apart first, so that only the sample's texts are shuffled.
    highest = (texts.select("hash").distinct().orderBy("hash").limit(max_docs)
               .agg(F.max("hash")).first()[0])
    sample = texts.where(F.col("hash") <= F.lit(highest)).distinct()
    rows = (sample.select("hash", fields("text").alias("f")).select("hash", "f.*").toPandas()
            .sort_values("hash"))
    return fit([Field([], np.array(r.features, float).reshape(-1, FEATURES),
                      np.array(r.known, bool), np.array(r.near, int).reshape(-1, 2),
                      np.array(r.skip, int).reshape(-1, 2)) for r in rows.itertuples()])


def personal_spans(weights: Weights, text: str = "text", belief: float = 0.9) -> Column:
    """A text column's personal data as an array of (start, end, kind), in code points.

    Ends are exclusive; spans are sorted by start, then by the order of KINDS.  Null and empty
    texts have none.
    """
    @F.pandas_udf("array<struct<start:long,end:long,kind:string>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("start", "end", "kind"), s))
                                    for s in find_personal(t, weights, belief)])

    return find(F.col(text))


def masked_text(weights: Weights, text: str = "text", belief: float = 0.9) -> Column:
    """The text with every personal span replaced by its kind in angle brackets; null stays null.

    Overlapping spans become one replacement, named after the first.
    """
    def mask(text: str | None) -> str | None:
        spans = find_personal(text, weights, belief)
        if not spans:
            return text
        parts, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return masked(F.col(text))
