"""Queries over the stored price tables: lookups, bars, returns, quality and movers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickmill.feeds import feeds_from
from tickmill.functions.calendar import floor_ntz_to_minutes
from tickmill.operators.sequence import running_sum
from tickmill.operators.series import coin_series, ewma, hour_block, log_return, with_previous
from tickmill.plans.table_jobs import as_unified
from tickmill.session import shared_dir, use_utc
from tickmill.sources.catalog import TableFolder

# A price jump beyond this ratio (or below its inverse) is flagged as a spike.
SPIKE_RATIO = 1.2
# Runs of at least this many equal consecutive prices are reported as stale.
STALE_RUN = 6
# Movers reported per day.
TOP_MOVERS = 5
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Grid step for gap filling and return correlation, in minutes.
GRID_MINUTES = 5
# Pairs need this many common five-minute returns to be correlated.
MIN_PAIRED_RETURNS = 30
# Coins are linked into one group when their return correlation reaches this.
GROUP_CORRELATION = 0.8
# Smoothing factor of the moving average.
EWMA_ALPHA = 0.2


def _coins(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return TableFolder(spark, tables).read("coin_records")


def _stocks(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return TableFolder(spark, tables).read("stock_records")


def latest_price(spark: SparkSession, tables: str) -> DataFrame:
    """The most recent stored price of every coin (greatest date, then highest id)."""
    rows = _coins(spark, tables).where(F.col("coin").isNotNull() & F.col("price").isNotNull())
    return (rows.groupBy("coin")
            .agg(F.max_by(F.struct("price", "date", "id"), F.struct("date", "id")).alias("r"))
            .select("coin", "r.price", "r.date", "r.id"))


def hourly_ohlc(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly open, high, low and close per coin; rows equal in coin, price and date count once."""
    rows = (_coins(spark, tables).where(F.col("coin").isNotNull() & F.col("price").isNotNull())
            .groupBy("coin", "price", "date").agg(F.min("id").alias("id")))
    order = F.struct("date", "id")
    return (rows.groupBy("coin", F.date_trunc("hour", "date").cast("timestamp_ntz").alias("hour"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.count(F.lit(1)).alias("n")))


def stock_daily_bars(spark: SparkSession, tables: str) -> DataFrame:
    """One session bar per stock and UTC day, with the scraped previous close of its first row."""
    rows = (_stocks(spark, tables).where(F.col("stock").isNotNull() & F.col("price").isNotNull())
            .groupBy("stock", "price", "previous_close", "date").agg(F.min("id").alias("id")))
    order = F.struct("date", "id")
    return (rows.groupBy("stock", F.to_date("date").alias("day"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.min_by("previous_close", order).alias("previous_close"),
                 F.count(F.lit(1)).alias("n"))
            .select("stock", "day", "open", "high", "low", "close", "previous_close", "n"))


def stock_change_vs_close(spark: SparkSession, tables: str) -> DataFrame:
    """Each stock quote's change against its scraped previous close, exact and in percent."""
    rows = _stocks(spark, tables).where(F.col("price").isNotNull() &
                                        F.col("previous_close").isNotNull() &
                                        (F.col("previous_close") != 0))
    change = F.col("price") - F.col("previous_close")
    return rows.select("id", "stock", "date", change.alias("change"),
                       (F.lit(100.0) * change.cast("double") /
                        F.col("previous_close").cast("double")).alias("pct"))


def previous_close_check(spark: SparkSession, tables: str) -> DataFrame:
    """Scraped previous close of each day against the last stored price of the prior trading day."""
    rows = _stocks(spark, tables).where(F.col("stock").isNotNull())
    first_close = F.min(F.when(F.col("previous_close").isNotNull(),
                               F.struct("date", "id", "previous_close")))
    last_price = F.max(F.when(F.col("price").isNotNull(), F.struct("date", "id", "price")))
    days = (rows.groupBy("stock", F.to_date("date").alias("day"))
            .agg(first_close.alias("fc"), last_price.alias("lp")))
    # One row per stock and day: small enough for a per-stock window.
    w = Window.partitionBy("stock").orderBy("day")
    linked = days.select("stock", "day", F.col("fc.previous_close").alias("scraped_close"),
                         F.lag("day").over(w).alias("prior_day"),
                         F.lag(F.col("lp.price")).over(w).alias("last_price"))
    diff = F.col("scraped_close") - F.col("last_price")
    return (linked.where(F.col("prior_day").isNotNull())
            .select("stock", "day", "prior_day", "scraped_close", "last_price",
                    diff.alias("diff"), (F.abs(diff) <= F.lit(0.01)).alias("matches")))


def _returns(spark: SparkSession, tables: str) -> DataFrame:
    series = coin_series(_coins(spark, tables))
    linked = with_previous(series, ["date", "price"])
    return linked.where(F.col("prev_date").isNotNull()).select(
        "coin", "date", "price", "prev_date", "prev_price",
        ((F.unix_micros(F.col("date").cast("timestamp")) -
          F.unix_micros(F.col("prev_date").cast("timestamp"))) / 1e6).alias("seconds"),
        log_return(F.col("price"), F.col("prev_price")).alias("ret"))


def price_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Log return between consecutive stored prices of each coin."""
    return _returns(spark, tables).select("coin", "date", "prev_date", "seconds", "ret")


def price_spike_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Stored coin prices more than 20 percent away from the previous price."""
    r = _returns(spark, tables).where((F.col("price") > 0) & (F.col("prev_price") > 0))
    ratio = F.col("price").cast("double") / F.col("prev_price").cast("double")
    return (r.select("coin", "date", "price", "prev_date", "prev_price", ratio.alias("ratio"))
            .where((F.col("ratio") > SPIKE_RATIO) | (F.col("ratio") < 1 / SPIKE_RATIO)))


def rolling_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing 24-hour sample standard deviation of each coin's log returns, at every return.

    The window (t - 24h, t] is split by UTC hour: the 23 whole hours before the row's hour come
    from a small per-(coin, hour) table of counts and sums, the row's own hour from a running
    window, and the part of the hour 24 hours back from an as-of lookup inside that hour.  No
    window ever holds more than one hour of one coin.  The returns feed four branches, so they
    are computed once and checkpointed to the shared folder instead of being recomputed from
    the table by each branch.
    """
    hour = 3600 * 1_000_000
    shared_dir(spark)
    r = _returns(spark, tables)
    t = F.unix_micros(F.col("date").cast("timestamp"))
    has = F.col("ret").isNotNull()
    rows = r.select("coin", "date", t.alias("t"), F.floor(t / hour).alias("hb"),
                    F.when(has, 1).otherwise(0).alias("x"),
                    F.coalesce(F.col("ret"), F.lit(0.0)).alias("s"),
                    F.coalesce(F.col("ret") * F.col("ret"), F.lit(0.0)).alias("q")).checkpoint()
    sums = [F.sum(c) for c in ("x", "s", "q")]
    blocks = rows.groupBy("coin", "hb").agg(*[a.alias(f"b{c}") for a, c in zip(sums, "xsq")])
    # Per coin, one row per hour with rows: the sums of the 23 hours before it.
    before = Window.partitionBy("coin").orderBy("hb").rangeBetween(-23, -1)
    full = blocks.select("coin", "hb", *[F.coalesce(F.sum(f"b{c}").over(before), F.lit(0))
                                         .alias(f"f{c}") for c in "xsq"])
    upto = (Window.partitionBy("coin", "hb").orderBy("t")
            .rangeBetween(Window.unboundedPreceding, 0))
    current = rows.select("coin", "date", "t", "hb",
                          *[F.sum(c).over(upto).alias(f"c{c}") for c in "xsq"])
    # The hour 24 hours back: its total minus what lies at or before t - 24h.
    data = rows.select("coin", F.col("hb").alias("kb"), F.col("t").alias("pt"),
                       F.lit(0).alias("kind"), F.lit(None).cast("long").alias("t"), "x", "s", "q")
    probes = rows.select("coin", (F.col("hb") - 24).alias("kb"),
                         (F.col("t") - 24 * hour).alias("pt"), F.lit(1).alias("kind"), "t",
                         F.lit(0).alias("x"), F.lit(0.0).alias("s"), F.lit(0.0).alias("q"))
    asof = (Window.partitionBy("coin", "kb").orderBy("pt", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (data.unionByName(probes)
           .select("coin", "kb", "kind", "t", *[F.sum(c).over(asof).alias(f"u{c}") for c in "xsq"])
           .where(F.col("kind") == 1))
    edge = (cum.join(blocks.withColumnRenamed("hb", "kb"), ["coin", "kb"], "left")
            .select("coin", "t", *[(F.coalesce(F.col(f"b{c}"), F.lit(0)) - F.col(f"u{c}"))
                                   .alias(f"e{c}") for c in "xsq"]))
    # The series holds one row per (coin, date), so (coin, t) identifies a row.
    joined = current.join(full, ["coin", "hb"]).join(edge, ["coin", "t"])
    n = F.col("cx") + F.col("fx") + F.col("ex")
    total = F.col("cs") + F.col("fs") + F.col("es")
    squares = F.col("cq") + F.col("fq") + F.col("eq")
    var = (squares - total * total / n) / (n - 1)
    vol = F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
    return joined.select("coin", "date", n.cast("long").alias("n"), vol.alias("vol"))


def gap_fill_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Every coin's prices on a five-minute grid, carrying the last price into empty ticks."""
    rows = _coins(spark, tables).where(F.col("coin").isNotNull() & F.col("price").isNotNull())
    tick = floor_ntz_to_minutes("date", GRID_MINUTES)
    buckets = (rows.groupBy("coin", tick.alias("tick"))
               .agg(F.max_by("price", F.struct("date", "id")).alias("last_price")))
    step = F.expr(f"INTERVAL {GRID_MINUTES} MINUTES")
    spans = buckets.groupBy("coin").agg(F.min("tick").alias("lo"), F.max("tick").alias("hi"))
    grid = spans.select("coin", F.explode(F.sequence("lo", "hi", step)).alias("tick"))
    # One row per coin and tick (not per stored row), so a coin's grid is bounded by its span.
    w = (Window.partitionBy("coin").orderBy("tick")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = grid.join(buckets, ["coin", "tick"], "left")
    return joined.select("coin", "tick",
                         F.last("last_price", ignorenulls=True).over(w).alias("price"),
                         F.col("last_price").isNull().alias("filled"))


def ewma_price(spark: SparkSession, tables: str) -> DataFrame:
    """Exponentially weighted moving average (factor 0.2) of each coin's series."""
    return ewma(coin_series(_coins(spark, tables)), EWMA_ALPHA)


def top_movers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Each UTC day's five coins with the largest rise from first to last series price."""
    series = coin_series(_coins(spark, tables))
    daily = (series.groupBy("coin", F.to_date("date").alias("day"))
             .agg(F.min_by("price", "date").alias("first_price"),
                  F.max_by("price", "date").alias("last_price"),
                  F.count(F.lit(1)).alias("n"))
             .where((F.col("n") >= 2) & (F.col("first_price") > 0)))
    pct = (F.lit(100.0) * (F.col("last_price") - F.col("first_price")).cast("double") /
           F.col("first_price").cast("double"))
    ranked = daily.withColumn("pct", pct).withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("pct"), "coin")))
    return (ranked.where(F.col("rank") <= TOP_MOVERS)
            .select("day", F.col("rank").cast("int"), "coin", "first_price", "last_price", "pct"))


def unified_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Both stored price tables as one quote table with a feed column."""
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    folder = TableFolder(spark, tables)
    out = None
    for feed in feeds.values():
        part = as_unified(folder.read(feed.table), feed)
        out = part if out is None else out.unionByName(part)
    return out


def ticker_in(name: Column) -> Column:
    """The text between the last `(` and the closing `)` of a display name, or null."""
    after = F.substring_index(name, "(", -1)
    return F.when(name.endswith(")") & name.contains("(") & (F.length(after) > 1),
                  after.substr(F.lit(1), F.length(after) - 1))


def stock_name_ticker(spark: SparkSession, tables: str) -> DataFrame:
    """The ticker inside each stored stock display name, e.g. `Name Corp. (TICK)`, with usage."""
    rows = _stocks(spark, tables).where(F.col("stock").isNotNull())
    return (rows.groupBy("stock")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"))
            .select("stock", ticker_in(F.col("stock")).alias("ticker"), "rows", "first_date", "last_date"))


def symbol_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored coin (null as its own group): rows, null prices, copies, first/last date, days."""
    pairs = (_coins(spark, tables).groupBy("coin", "price", "date")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("coin")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("n"))), F.lit(0))
                 .cast("long").alias("null_prices"),
                 (F.sum("n") - F.count(F.lit(1))).cast("long").alias("copies"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_distinct(F.to_date("date")).alias("days")))


def stale_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of six or more consecutive series rows of a coin with an unchanged price."""
    series = coin_series(_coins(spark, tables))
    linked = with_previous(series, ["price"])
    # The running sum reads its input twice; checkpoint the linked series so that the table
    # and the neighbour walk are not computed twice.
    shared_dir(spark)
    starts = linked.withColumn(
        "start", F.when(F.col("prev_price").isNull() | (F.col("prev_price") != F.col("price")), 1)
        .otherwise(0)).checkpoint()
    runs = running_sum(starts, ["coin"], ["date"], hour_block(), "start", "run")
    return (runs.groupBy("coin", "run")
            .agg(F.min("date").alias("run_start"), F.max("date").alias("run_end"),
                 F.count(F.lit(1)).alias("length"), F.first("price").alias("price"))
            .where(F.col("length") >= STALE_RUN)
            .select("coin", "run_start", "run_end", "length", "price"))


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate daily median and 95th percentile price per coin, rank error at most n/10,000."""
    rows = _coins(spark, tables).where(F.col("coin").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.95], QUANTILE_ACCURACY)
    return (rows.groupBy("coin", F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("coin", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))
