"""Passages that repeat across documents, found by a distributed, sparse suffix array.

A passage of `length` bytes counts as repeated when the same bytes also start earlier: in a
document with a smaller id, or earlier in the same one.  Every position starts a suffix, but only
suffixes that share their leading bytes with another can repeat, so the others are left out early:

1. Each passage is named by the smallest hash among its short byte strings.  Equal passages get
   equal names, and neighbouring passages mostly share one, so a document has few runs of names.
   A fixed-size bitmap keeps the names that occur more than once.
2. Runs with such names are range-partitioned by name with sampled splitters, in document order.
3. Each partition sorts its suffixes by multikey quicksort, eight bytes at a time, going on only
   with suffixes that are still tied.  All but the first of equal passages are repeated.
4. A name may continue in the next partition.  Passages of each partition's outermost names are
   therefore compared once more across the boundaries, by an aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmill.llm.common import materialise

#: Bytes per short string (a power of two); passages are longer.
GRAM = 32
#: Bits of the bitmap of repeated names, 16 MB; a fuller bitmap only lets more suffixes through.
BITMAP_BITS = 1 << 27
_MIX = (0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD, 0xBF58476D1CE4E5B9)


def _hashes(data: bytes) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    hashes = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(_MIX[1])
    step, factor = 1, _MIX[0]
    while step < GRAM:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        step, factor = 2 * step, factor * factor % 2 ** 64
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_MIX[2])
    return hashes ^ (hashes >> np.uint64(32))


def name_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, start, count) of the runs of consecutive passages with the same name."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, step, width = _hashes(data), 1, length - GRAM + 1
    while 2 * step <= width:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if step < width:
        least = np.minimum(least[:step - width], least[width - step:])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[starts].view(np.int64), starts, np.diff(np.append(starts, len(least)))


def named_places(data: bytes, length: int) -> np.ndarray:
    """The names of a text's passages, twice if the named bytes stand in more than one place."""
    names = np.unique(name_runs(data, length)[0])
    if not len(names):
        return names
    hashes, low = _hashes(data).view(np.int64), np.zeros(1 << 16, bool)
    low[names & 0xFFFF] = True
    places = hashes[low[hashes & 0xFFFF]]
    found, counts = np.unique(places[np.isin(places, names)], return_counts=True)
    return np.repeat(found, np.minimum(counts, 2))


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def repeated_names(docs: DataFrame, length: int) -> np.ndarray:
    """The bitmap (as bytes) of the names that stand in more than one place.

    Names are counted in Spark; what reaches the driver is the bitmap, whose size is fixed.
    """
    @F.pandas_udf("array<long>")
    def names(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: named_places(_encoded(t), length))

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    repeated = (texts.select(F.explode(names("text")).alias("name")).groupBy("name")
                .agg(F.count("*").alias("n")).where("n > 1"))
    # Positions count from 1 here; a row of the result holds the bits of one bucket.
    bit = F.pmod("name", F.lit(BITMAP_BITS)) + 1
    buckets = (repeated.select(F.bitmap_bucket_number(bit).alias("bucket"),
                               F.bitmap_bit_position(bit).alias("bit"))
               .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in buckets.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        bitmap[(row["bucket"] - 1) * len(bits): row["bucket"] * len(bits)] = bits
    return bitmap


def candidate_runs(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, text_hash, name, start and bytes of the runs whose names occur more than once."""
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_names(docs, length))

    def cut(text: str) -> list[dict]:
        data = _encoded(text)
        names, starts, counts = name_runs(data, length)
        at = names % BITMAP_BITS
        hit = np.flatnonzero(bitmap.value[at >> 3] >> (at & 7) & 1)
        return [{"name": n, "start": s, "bytes": data[s: s + c + length - 1]}
                for n, s, c in zip(names[hit].tolist(), starts[hit].tolist(), counts[hit].tolist())]

    @F.pandas_udf("array<struct<name:long,start:long,bytes:binary>>")
    def runs(texts: pd.Series) -> pd.Series:
        return pd.Series([cut(t) for t in texts], dtype=object)

    return materialise(docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.inline(runs("text"))), "suffix-runs")


def sort_passages(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """For each passage (a place in `data`) the first equal one of its group, or itself.

    Multikey quicksort with eight bytes as a digit: every pass sorts the tied passages by their
    next digit within the ties, and passages that are alone drop out.
    """
    digits = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    first, live, tie = np.arange(len(at)), np.arange(len(at)), group
    for offset in [*range(0, length - 8, 8), length - 8]:
        digit = digits[at[live] + offset]
        order = np.lexsort((digit, tie))
        live, digit, tie = live[order], digit[order], tie[order]
        new = np.append(True, (digit[1:] != digit[:-1]) | (tie[1:] != tie[:-1]))[: len(live)]
        tie = np.cumsum(new)
        shared = ~(new & np.append(new[1:], True)[: len(live)])
        live, tie = live[shared], tie[shared]
        if not len(live):
            return first
    heads = np.flatnonzero(np.append(True, tie[1:] != tie[:-1]))
    sizes = np.diff(np.append(heads, len(tie)))
    first[live] = np.repeat(np.minimum.reduceat(live, heads), sizes)
    return first


def _spans(rows: pd.DataFrame, outermost: list[int], length: int) -> pd.DataFrame:
    """Repeated bytes of the runs of whole names (in name and document order).

    Rows with a passage are those of the partition's outermost names that were first here; they
    may still be repeated from an earlier partition.
    """
    names, starts = rows.name.to_numpy(), rows.start.to_numpy()
    docs = pd.factorize(rows.doc_id, use_na_sentinel=False)[0]
    earliest: dict[tuple[int, bytes], int] = {}
    head = np.array([earliest.setdefault(key, i) for i, key in enumerate(zip(names, rows.bytes))])
    here = np.arange(len(rows))
    copied = head != here
    whole = copied & ((docs != docs[head]) | (starts != starts[head]))
    sizes = rows.bytes.map(len).to_numpy()

    distinct = here[~copied]
    counts = sizes[distinct] - length + 1
    data = np.frombuffer(b"".join(rows.bytes.to_numpy()[distinct]), np.uint8)
    run = np.repeat(distinct, counts)
    shift = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(sizes[distinct]) - sizes[distinct], counts) + shift
    first = sort_passages(data, at, np.unique(names[run], return_inverse=True)[1], length)
    place = starts[run] + shift
    repeated = (first != np.arange(len(run))) & ((docs[run] != docs[run[first]])
                                                 | (place != place[first]))
    # Neighbouring repeated passages of a run are one span.
    begins = np.flatnonzero(repeated & ~(np.append(False, repeated[:-1]) & (shift > 0)))
    goes_on = np.append(repeated[1:] & (shift[1:] > 0), False)[: len(run)]
    ends = np.flatnonzero(repeated & ~goes_on)
    outer = np.flatnonzero(np.isin(names[run], outermost) & ~repeated)

    source = np.concatenate([here[whole], run[begins], run[outer]])
    out = rows.iloc[source][["doc_id", "text_hash"]].reset_index(drop=True)
    out["start"] = np.concatenate([starts[whole], place[begins], place[outer]])
    out["end"] = np.concatenate([starts[whole] + sizes[whole], place[ends] + length,
                                 place[outer] + length])
    out["passage"] = [None] * (len(source) - len(outer)) + [
        data[a: a + length].tobytes() for a in at[outer].tolist()]
    return out


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, text_hash, start and end of repeated bytes; spans may overlap and touch."""
    order = [F.col("doc_id").isNull(), F.col("doc_id"), F.col("start")]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, held = None, None
        for batch in batches:
            if len(batch):
                rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
                first = rows.name.iloc[0] if first is None else first
                last = (rows.name == rows.name.iloc[-1]).to_numpy()  # may go on in the next batch
                if not last.all():
                    yield _spans(rows[~last], [first], length)
                held = rows[last]
        if held is not None:
            yield _spans(held, [first, held.name.iloc[0]], length)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = materialise(
        candidate_runs(docs, length).repartitionByRange("name", *order)
        .sortWithinPartitions("name", *order)
        .mapInPandas(find, f"doc_id {kind}, text_hash long, start long, end long, passage binary"),
        "suffix-spans")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start")
    outer = found.where(F.col("passage").isNotNull()).withColumn("place", place)
    first = outer.groupBy("passage").agg(F.min("place").alias("first"))
    across = outer.join(first, "passage").where(F.col("place") > F.col("first"))
    columns = ["doc_id", "text_hash", "start", "end"]
    return found.where(F.col("passage").isNull()).select(*columns).union(across.select(*columns))


def merged(spans: list | np.ndarray | None) -> list[tuple[int, int]]:
    """Overlapping and touching (start, end) spans joined into the maximal ones."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def remove_repeated(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document.

    Removed is each byte of a passage of `length` bytes that also starts earlier; the first
    occurrence stays, and what is removed still counts as an occurrence.  Null texts are empty.
    Rows with the same doc_id are the same document, rows without one are the last document.
    """
    spans = (repeated_spans(docs, length).distinct()
             .groupBy(F.col("doc_id").alias("span_id"), "text_hash")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    @F.pandas_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data, at, digest, runs = _encoded(text), 0, hashlib.sha256(), merged(found)
            for start, end in runs:
                digest.update(data[at:start])
                at = end
            digest.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in runs), len(runs), digest.hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    return (texts.join(spans, F.col("doc_id").eqNullSafe(F.col("span_id"))
                       & (F.col("hash") == F.col("text_hash")), "left")
            .select("doc_id", cut("text", "spans").alias("kept")).select("doc_id", "kept.*"))
