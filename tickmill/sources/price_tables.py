"""Append-only price tables with serial ids and writes that are safe to replay.

A table lives in a folder as Parquet *segments*, one per write, plus small side folders:

* `<table>.commits/`: one row per committed write (segment, folder, rows, id range, kind,
  sequence).  A write is part of the table only once its commit row exists.
* `<table>.loaded/`: which messages a write loaded, as ranges of offsets, so that a later batch
  replay or a restarted stream skips messages already in the table.
* `<table>.<output>/`: extra outputs committed together with the rows (a quarantine).

Every attempt at a write goes to its own folder `<segment>.<attempt>`, and the commit row names
the folder that counts.  A write that crashed half-way is never read, and nothing is deleted:
a replay of the same segment writes a new folder (with the same ids, because ids start after
the ids of the *other* committed writes) or is skipped when the segment is already committed.

Existing rows can sit in a read-only `base` location (an existing Parquet table).  Ids continue
after the highest id committed so far; the commit log keeps that number, so no write scans the
table for it.  One writer per table is assumed, like a database serial column.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickmill.feeds import Feed
from tickmill.operators.ids import MESSAGE_BLOCK, assign_serial_ids
from tickmill.operators.offset_ranges import merged_ranges

COMMIT_SCHEMA = StructType([
    StructField("segment", StringType()),
    StructField("folder", StringType()),  # the attempt folder holding the committed files
    StructField("kind", StringType()),  # "base", "append" or "snapshot"
    StructField("seq", LongType()),
    StructField("rows", LongType()),
    StructField("first_id", LongType()),
    StructField("last_id", LongType()),
    StructField("max_id", LongType()),  # highest id in the table once this write is in
    StructField("outputs", StringType()),  # side outputs written, comma-separated
    StructField("replaces", StringType()),  # segments a compaction rewrote, comma-separated
])
# Loaded messages: topic (or another source name), partition, and a range of offsets.
LEDGER_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("part", LongType()),
    StructField("first", LongType()),
    StructField("last", LongType()),
])
BASE_SEGMENT = "base"


def _exists(path: str) -> bool:
    """Whether a local folder exists; remote folders are assumed present and read defensively."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local:
        return True
    return os.path.exists(local)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None when nothing is there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _attempt(segment: str) -> str:
    return f"{segment}.{uuid.uuid4().hex[:12]}"


class PriceTable:
    def __init__(self, spark: SparkSession, feed: Feed, root: str, base: str | None = None):
        self.spark = spark
        self.feed = feed
        self.root = root.rstrip("/")
        self.base = base
        self.data = f"{self.root}/{feed.table}"
        self.commit_dir = f"{self.root}/{feed.table}.commits"
        self.ledger_dir = f"{self.root}/{feed.table}.loaded"
        self._commit_cache: list | None = None

    def _side(self, name: str, folder: str) -> str:
        return f"{self.root}/{self.feed.table}.{name}/{folder}"

    # -- commit log ----------------------------------------------------------------------------
    def commits(self) -> list:
        """Committed writes in commit order (a small table: one row per write).

        The log is read once per table object and kept up to date by this object's own writes;
        the table has a single writer.
        """
        if self._commit_cache is None:
            self._commit_cache = self._read_commits()
        return list(self._commit_cache)

    def _read_commits(self) -> list:
        if not _exists(self.commit_dir):
            return []
        try:
            rows = (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(self.commit_dir).collect())
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        first = {}
        for r in sorted(rows, key=lambda r: r["seq"]):
            first.setdefault(r["segment"], r)
        return sorted(first.values(), key=lambda r: r["seq"])

    def _live(self, commits: list) -> list:
        """Commits whose files make up the table: the latest snapshot (or base) onwards, less
        the segments a later compaction rewrote."""
        start = 0
        for i, c in enumerate(commits):
            if c["kind"] == "snapshot":
                start = i
        live = commits[start:]
        replaced = {seg for c in live for seg in (c["replaces"] or "").split(",") if seg}
        return [c for c in live if c["segment"] not in replaced]

    def _commit(self, segment: str, folder: str, kind: str, rows: int, first_id, last_id,
                max_id, outputs: list[str] = (), replaces: list[str] = ()) -> None:
        known = self.commits()
        seq = max([c["seq"] for c in known], default=-1) + 1
        row = [(segment, folder, kind, seq, rows, first_id, last_id, max_id, ",".join(outputs),
                ",".join(replaces))]
        df = self.spark.createDataFrame(row, COMMIT_SCHEMA)
        df.coalesce(1).write.parquet(f"{self.commit_dir}/{folder}")
        self._commit_cache = known + df.collect()

    def _committed(self, segment: str):
        return next((c for c in self.commits() if c["segment"] == segment), None)

    def is_committed(self, segment: str) -> bool:
        return self._committed(segment) is not None

    def max_id(self, commits: list | None = None) -> int:
        commits = self.commits() if commits is None else commits
        return max([c["max_id"] for c in commits if c["max_id"] is not None], default=0)

    # -- table lifecycle -----------------------------------------------------------------------
    def ensure(self) -> None:
        """Create the table when absent; an existing table, rows included, is left as it is."""
        if self.commits():
            return
        folder = _attempt(BASE_SEGMENT)
        stored = read_if_present(self.spark, self.base) if self.base is not None else None
        if stored is not None:
            stats = stored.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
            self._commit(BASE_SEGMENT, folder, "base", stats["n"], None, None, stats["m"])
        else:
            (self.spark.createDataFrame([], self.feed.table_schema())
             .write.parquet(f"{self.data}/{folder}"))
            self._commit(BASE_SEGMENT, folder, "created", 0, None, None, None)

    def read(self) -> DataFrame:
        """The committed rows, with the declared schema."""
        schema = self.feed.table_schema()
        frames, paths = [], []
        for c in self._live(self.commits()):
            if c["kind"] == "base":
                if self.base is not None:
                    frames.append(self.spark.read.parquet(self.base).select(
                        *[F.col(f.name).cast(f.dataType) for f in schema.fields]))
            elif c["rows"]:
                paths.append(f"{self.data}/{c['folder']}")
        if paths:
            frames.append(self.spark.read.schema(schema).parquet(*paths))
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def row_count(self) -> int:
        return sum(c["rows"] or 0 for c in self._live(self.commits()))

    def read_segment(self, segment: str) -> DataFrame:
        """Rows one committed write added (empty when it added none)."""
        schema = self.feed.table_schema()
        c = self._committed(segment)
        if c is not None and c["rows"]:
            return self.spark.read.schema(schema).parquet(f"{self.data}/{c['folder']}")
        return self.spark.createDataFrame([], schema)

    def _with_output(self, name: str, exclude: str | None = None) -> list[str]:
        return [c["folder"] for c in self.commits()
                if c["segment"] != exclude and name in (c["outputs"] or "").split(",")]

    def read_output(self, name: str) -> DataFrame | None:
        """Rows of an extra output committed with the table's writes."""
        folders = [self._side(name, f) for f in self._with_output(name)]
        if not folders:
            return None
        return self.spark.read.parquet(*folders)

    def read_segment_output(self, name: str, segment: str) -> DataFrame | None:
        """One committed write's extra output, or None when that write has none."""
        c = self._committed(segment)
        if c is None or name not in (c["outputs"] or "").split(","):
            return None
        return self.spark.read.parquet(self._side(name, c["folder"]))

    def _ledger_entries(self) -> list[tuple[str, str]]:
        """(segment, ledger folder) of committed writes, less the segments a compaction folded
        into its own ledger."""
        commits = self.commits()
        folded = {seg for c in commits if "loaded" in (c["outputs"] or "").split(",")
                  for seg in (c["replaces"] or "").split(",") if seg}
        return [(c["segment"], f"{self.ledger_dir}/{c['folder']}") for c in commits
                if c["segment"] not in folded
                and "loaded" in (c["outputs"] or "").split(",")]

    def loaded(self, between: tuple[int | None, int | None] | None = None) -> DataFrame:
        """Ranges of messages loaded by committed writes.

        `between` (lowest and highest offset) restricts the read; the filter reaches the Parquet
        scan, whose statistics skip files outside it.
        """
        folders = [folder for _, folder in self._ledger_entries()]
        if not folders:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(*folders)
        return ledger if between is None else ledger.where(
            (F.col("last") >= between[0]) & (F.col("first") <= between[1]))

    def live_appends(self) -> int:
        """Live segments written by appends (not yet compacted)."""
        return sum(1 for c in self._live(self.commits()) if c["kind"] == "append")

    # -- writes --------------------------------------------------------------------------------
    def append(self, rows: DataFrame, segment: str, ledger=None,
               outputs: dict[str, DataFrame] | None = None, order=("partition", "offset", "pos"),
               origin: tuple[str, ...] = (), block: int = MESSAGE_BLOCK) -> int:
        """Append typed rows under new serial ids as one atomic, replayable write.

        `rows` carries the table columns except `id`, plus the three ordering columns that fix
        the id order.  The rows are first staged as Parquet under the table folder, so whatever
        produced them (parsing, scraping) runs once, however many passes numbering takes.
        `ledger` is a DataFrame of loaded messages (source, part and seq), or a function building it
        from the staged rows.  A segment that is already committed is skipped (a replayed batch is written
        at most once); otherwise this attempt writes its own folders and commits them.  With
        `origin`, the new ids and those input columns go to the `origin` output.  `block` is the
        span of the second ordering column whose rows one task numbers.  Returns the number of
        rows written.
        """
        commits = self.commits()
        if any(c["segment"] == segment for c in commits):
            return 0
        base = self.max_id([c for c in commits if c["segment"] != segment])
        folder = _attempt(segment)
        rows.write.parquet(self._side("staging", folder))
        staged = self.spark.read.parquet(self._side("staging", folder))
        p, o, s = order
        with_ids = assign_serial_ids(staged, base, p, o, s, block)
        cols = ["id", self.feed.name_field, *self.feed.value_columns, "date"]
        written = []
        if origin:
            with_ids.select(*cols, *origin).write.parquet(self._side("origin", folder))
            written.append("origin")
            with_ids = self.spark.read.parquet(self._side("origin", folder))
        path = f"{self.data}/{folder}"
        with_ids.select(*cols).write.parquet(path)
        if ledger is not None:
            loaded = ledger(staged) if callable(ledger) else ledger
            seq = F.col("seq").cast("long")
            merged_ranges(loaded.select("source", F.col("part").cast("long").alias("part"),
                                        seq.alias("first"), seq.alias("last")), ["source", "part"]) \
                .write.parquet(f"{self.ledger_dir}/{folder}")
            written.append("loaded")
        for name, df in (outputs or {}).items():
            df.write.parquet(self._side(name, folder))
            written.append(name)
        stats = (self.spark.read.parquet(path)
                 .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"),
                      F.max("id").alias("hi")).first())
        n = int(stats["n"])
        self._commit(segment, folder, "append", n, stats["lo"], stats["hi"],
                     max(base, stats["hi"] or 0) if (n or base) else None, written)
        return n

    def compact(self, max_segments: int = 256, files: int | None = None,
                kinds: tuple[str, ...] = ("append", "compact")) -> str | None:
        """Rewrite up to `max_segments` of the oldest live segments of `kinds` as one segment.

        Streams leave one small folder per micro-batch, for rows and for the ledger of loaded
        messages; compaction keeps reads and the per-batch ledger lookup from listing and
        opening thousands of them.  Rows and ids are unchanged; the ledgers of the rewritten
        segments are merged into one ledger sorted by (source, part, first), so range lookups skip
        most of its files.  Side outputs (quarantine, origin) stay where they are.  The old
        folders stay on disk but are no longer read.  Returns the new segment, or None when
        fewer than two segments qualify.
        """
        live = [c for c in self._live(self.commits()) if c["kind"] in kinds]
        chosen = live[:max_segments]
        if len(chosen) < 2:
            return None
        schema = self.feed.table_schema()
        with_rows = [f"{self.data}/{c['folder']}" for c in chosen if c["rows"]]
        rows = (self.spark.read.schema(schema).parquet(*with_rows) if with_rows
                else self.spark.createDataFrame([], schema))
        if files:
            rows = rows.repartition(files)
        segment = f"compact-{uuid.uuid4().hex[:12]}"
        folder = _attempt(segment)
        path = f"{self.data}/{folder}"
        rows.write.parquet(path)
        stats = (self.spark.read.parquet(path)
                 .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"),
                      F.max("id").alias("hi")).first())
        if int(stats["n"]) != sum(c["rows"] or 0 for c in chosen):
            raise RuntimeError(f"compaction of {len(chosen)} segments lost rows; not committed")
        replaced = [c["segment"] for c in chosen]
        for c in chosen:
            replaced += [seg for seg in (c["replaces"] or "").split(",") if seg]
        # Every ledger still read on its own whose segment this write replaces moves into it.
        ledgers = [folder for seg, folder in self._ledger_entries() if seg in set(replaced)]
        outputs = []
        if ledgers:
            (merged_ranges(self.spark.read.schema(LEDGER_SCHEMA).parquet(*ledgers), ["source", "part"])
             .orderBy("source", "part", "first")
             .write.parquet(f"{self.ledger_dir}/{folder}"))
            outputs.append("loaded")
        self._commit(segment, folder, "compact", int(stats["n"]), stats["lo"], stats["hi"],
                     self.max_id(), outputs, replaces=replaced)
        return segment

    def replace(self, rows: DataFrame) -> str:
        """Replace the table's contents with `rows` (ids kept) as one committed snapshot.

        Earlier segments stay on disk but are no longer part of the table.
        """
        segment = f"snapshot-{uuid.uuid4().hex[:12]}"
        folder = _attempt(segment)
        cols = ["id", self.feed.name_field, *self.feed.value_columns, "date"]
        path = f"{self.data}/{folder}"
        rows.select(*cols).write.parquet(path)
        stats = (self.spark.read.parquet(path)
                 .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"),
                      F.max("id").alias("hi")).first())
        keep_max = max(self.max_id(), stats["hi"] or 0)
        self._commit(segment, folder, "snapshot", int(stats["n"]), stats["lo"], stats["hi"],
                     keep_max)
        return segment


def jdbc_credentials(user_env: str = "TICKMILL_DB_USER",
                     password_env: str = "TICKMILL_DB_PASSWORD") -> dict[str, str]:
    """Database credentials from the environment, never from arguments or code."""
    props = {}
    if os.environ.get(user_env):
        props["user"] = os.environ[user_env]
    if os.environ.get(password_env):
        props["password"] = os.environ[password_env]
    return props


def ensure_jdbc_table(spark: SparkSession, feed: Feed, url: str, table: str | None = None,
                      properties: dict[str, str] | None = None) -> None:
    """Create the feed's table in a database when absent, leaving an existing one untouched."""
    empty = spark.createDataFrame([], feed.table_schema())
    (empty.write.format("jdbc").mode("ignore")
     .options(url=url, dbtable=table or feed.table, **(properties or jdbc_credentials()))
     .save())


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, partitions: int | None = None) -> None:
    """Append rows to a database table (at-least-once: a retried task may insert again)."""
    out = rows.repartition(partitions) if partitions else rows
    (out.write.format("jdbc").mode("append")
     .options(url=url, dbtable=table, batchsize=str(batch_size),
              **(properties or jdbc_credentials()))
     .save())
