"""Training sequences with a controlled mixture of sources, packed without padding.

Documents queue up by source.  Deficit round-robin serves the queues: every turn a queue may send
its share of a window's tokens.  It saves this allowance up until it is worth a whole stretch of tokens,
so small sources send documents and not crumbs, and what is left carries over to the next turn.  So
windows hold the target proportions, give or take a stretch per source, over all partitions.  The
stream of turns is then cut into sequences.

The service of a queue after any number of turns is a product rounded down, so every document
knows its place from its position in its queue alone: tasks need only the queues' lengths and
where their own part of each queue begins.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.common import materialise

END_OF_DOCUMENT = 1
#: Allowances are whole numbers of 1/SCALE tokens.
SCALE = 1 << 16
#: Sources without a target share hash into so many queues at most, which bounds the schedule that
#: every task gets.  Sources with one have queues of their own, numbered from here.
QUEUES = 1 << 16
_SPECIAL = "<|endoftext|>"
#: The fast encoder's pattern runs out of stack in white space of about a million characters.
SPACE_BLOCK = 1 << 14
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def _encoders(folder: str):
    """The byte-pair vocabulary of a tokenizer folder, as ranks (fast) and as a full tokenizer."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return fast, Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def _needs_full(text: str) -> bool:
    """Whether a text spells out the special token, or has a whole block of white space."""
    return _SPECIAL in text or any(
        text[i: i + SPACE_BLOCK].isspace()
        for i in range(0, len(text) - SPACE_BLOCK + 1, SPACE_BLOCK))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """Ids of a text and the end-of-document id; null counts as empty.

    Both encoders hold the same vocabulary.  Only the full tokenizer gives the special token its own
    id and reads very long white space.
    """
    fast, full = _encoders(folder)
    text = text or ""
    ids = (full.encode(text, add_special_tokens=False).ids if _needs_full(text)
           else fast.encode_ordinary(text))
    return np.array([*ids, END_OF_DOCUMENT], np.uint16)


def encode_queues(docs: DataFrame, source: str, folder: str, named: Sequence[str] = ()) -> DataFrame:
    """doc_id, ids (16-bit, little-endian), n, and the document's place in its queue.

    Sources in `named` have queues of their own, from QUEUES on in the order given.

    `part` is the task that encoded the document and `at` counts the tokens which that task had
    put into the same queue before.
    """
    @F.pandas_udf("struct<part:int,at:long,n:long,ids:binary>")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        sent, part = defaultdict(int), TaskContext.get().partitionId()
        for texts, queues in batches:
            ids = [token_ids(text, folder) for text in texts]
            at = []
            for queue, tokens in zip(queues, ids):
                at.append(sent[queue])
                sent[queue] += len(tokens)
            yield pd.DataFrame({"part": part, "at": at, "n": [len(x) for x in ids],
                                "ids": [x.tobytes() for x in ids]})

    own = [F.when(F.col(source).eqNullSafe(F.lit(name)), F.lit(i)) for i, name in enumerate(named, QUEUES)]
    queue = F.coalesce(*own, F.pmod(F.xxhash64(source), F.lit(QUEUES)).cast("int"))
    encoded = docs.select("doc_id", "text", queue.alias("queue")).select(
        "doc_id", "queue", encode("text", "queue").alias("e"))
    return materialise(encoded.select("doc_id", "queue", "e.*"), "token-ids")


@dataclass
class Schedule:
    """Deficit round-robin over queues with known lengths, in closed form."""

    queues: np.ndarray
    lengths: np.ndarray
    allowance: np.ndarray
    stretch: int = 1

    def __post_init__(self) -> None:
        # Queues start with different savings, which spreads what small ones send over all turns.
        chance = self.queues * 0x9E3779B1 % (1 << 32)
        self.saved = self.stretch - 1 - (chance * np.minimum(self.stretch, self.lengths) >> 32)
        self.full = -(-self.lengths * SCALE // self.allowance)

    @classmethod
    def plan(cls, lengths: Mapping[int, int], shares: Mapping[int, float], window: int,
             stretch: int = 1) -> Schedule:
        """`shares` are target proportions; queues without one are served by their length."""
        queues = np.array(sorted(lengths), np.int64)
        size = np.array([lengths[q] for q in queues.tolist()], np.int64)
        share = size / max(1, size.sum())
        if shares:
            given = np.array([q in shares for q in queues.tolist()], bool)
            wanted = np.array([shares.get(q, 0.0) for q in queues.tolist()])
            rest = max(0.0, 1 - wanted.sum())
            share = np.where(given, wanted, share * rest / max(share[~given].sum(), 1e-12))
        return cls(queues, size, np.maximum(1, np.round(share * window * SCALE)).astype(np.int64), stretch)

    def served(self, turns: np.ndarray) -> np.ndarray:
        """Tokens each queue has sent before each turn: an array [turn, queue]."""
        turns = turns[:, None]
        allowed = np.minimum(turns, self.full) * self.allowance // SCALE + self.saved
        return np.where(turns >= self.full, self.lengths,
                        np.minimum(self.lengths, allowed // self.stretch * self.stretch))

    def pieces(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int]]:
        """(first token, tokens, place in the stream) of a stretch of a queue, turn by turn."""
        q = int(np.searchsorted(self.queues, queue))
        at = start
        while at < start + length:
            # The turn in which the allowance reaches the end of this token's stretch.
            enough = (at // self.stretch + 1) * self.stretch - int(self.saved[q])
            turn = min(-(-enough * SCALE // int(self.allowance[q])), int(self.full[q])) - 1
            before, after = self.served(np.array([turn, turn + 1]))
            place = int(before.sum() + (after - before)[:q].sum()) + at - int(before[q])
            end = min(int(after[q]), start + length)
            yield at - start, end - at, place
            at = end


def sequence_cuts(place: int, length: int, total: int, size: int) -> Iterator[tuple[int, int, int]]:
    """(tokens, sequence, offset) of a stretch of the stream, cut where sequences end.

    All sequences are full but the last tokens, which fill sequences of falling powers of two.
    """
    full, end = total // size, place + length
    while place < end:
        sequence, offset = divmod(place, size)
        room = size - offset
        if sequence >= full:
            rest, offset, room = total - full * size, place - full * size, 1 << (size.bit_length() - 1)
            while True:
                if rest & room:
                    if offset < room:
                        break
                    offset, sequence = offset - room, sequence + 1
                room >>= 1
            room -= offset
        n = min(room, end - place)
        yield n, sequence, offset
        place += n


PIECES = ("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long,sequence_id:long,"
          "offset:long>>")


def pack(docs: DataFrame, folder: str, size: int = 2048, window_sequences: int = 32,
         shares: Mapping[str, float] | None = None, source: str = "source") -> DataFrame:
    """Pieces of all documents in sequences of at most `size` tokens (a power of two).

    One row per piece: doc_id, start and length (in the document's ids), ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset.  Every token lies in one
    piece.  Windows of `window_sequences` sequences hold the target `shares` of the sources; sources
    without one share the rest by their length, so by default the mixture is the corpus's own.
    Sources send at least a sequence's worth of tokens at a time.  Once a queue is empty the others go on in their proportions.  Null texts are just the
    end-of-document id, a null source is a source of its own, repeated rows are packed again.
    """
    shares = shares or {}
    encoded = encode_queues(docs, source, folder, list(shares))
    parts = encoded.groupBy("queue", "part").agg(F.sum("n").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("queue").orderBy("part")
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Written, so that its size is known: a small table is broadcast and no ids are shuffled.
    starts = materialise(parts.select("queue", "part", (before - F.col("tokens"))
                                      .alias("part_start")), "queue-starts")
    lengths = {r["queue"]: r["tokens"]
               for r in encoded.groupBy("queue").agg(F.sum("n").alias("tokens")).collect()}
    targets = dict(enumerate(map(float, shares.values()), QUEUES))
    schedule = Schedule.plan(lengths, targets, size * window_sequences, size)
    total = sum(lengths.values())

    def cut(queue: int, start: int, ids: bytes) -> list[dict[str, int]]:
        tokens, out = np.frombuffer(ids, "<u2").astype("<u4"), []
        for first, length, place in schedule.pieces(queue, start, len(tokens)):
            for n, sequence, offset in sequence_cuts(place, length, total, size):
                out.append({"start": first, "length": n,
                            "ids_crc32": zlib.crc32(tokens[first: first + n].tobytes()),
                            "doc_tokens": len(tokens), "sequence_id": sequence, "offset": offset})
                first += n
        return out

    @F.pandas_udf(PIECES)
    def pieces(queues: pd.Series, starts: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([cut(*row) for row in zip(queues, starts, ids)], dtype=object)

    placed = encoded.join(starts, ["queue", "part"])
    return placed.select("doc_id", F.inline(pieces("queue", F.col("part_start") + F.col("at"), "ids")))
