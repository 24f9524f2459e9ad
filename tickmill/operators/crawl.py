"""The crawl archive: choosing fetches, reading fields from pages, scraping whole polls.

A request is one watchlist position at one scheduled poll, `(list_id, pos, poll_ts)`.  The
archive can hold several fetches per request (retries after errors, repeated fetches) and exact
copies of a fetch (same `fetch_id`).  A fetch is usable when it returned status 200 with a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickmill.feeds import Feed
from tickmill.functions.calendar import feed_session
from tickmill.functions.html_text import class_texts
from tickmill.functions.numbers import clean_field

REQUEST = ["list_id", "pos", "poll_ts"]


def usable() -> Column:
    """Status 200 with a page; false (never null) for time-outs."""
    return F.coalesce((F.col("http_status") == 200) & F.col("html").isNotNull(), F.lit(False))


def feed_of_url(url: Column, feeds: dict[str, Feed]) -> Column:
    """Name of the feed whose base URL starts the URL (null when none does)."""
    out = None
    for feed in feeds.values():
        cond = url.startswith(feed.base_url)
        out = F.when(cond, F.lit(feed.name)) if out is None else out.when(cond, F.lit(feed.name))
    return out


def selectors_of(feed_name: Column, feeds: dict[str, Feed]) -> Column:
    """The feed's field classes as an array, in the feed's field order."""
    out = None
    for feed in feeds.values():
        arr = F.array(*[F.lit(f.css_class) for f in feed.fields])
        cond = feed_name == feed.name
        out = F.when(cond, arr) if out is None else out.when(cond, arr)
    return out


def field_specs_of(feed_name: Column, feeds: dict[str, Feed]) -> Column:
    """The feed's fields as an array of (field, cleaner) structs, in the feed's field order."""
    out = None
    for feed in feeds.values():
        arr = F.array(*[F.struct(F.lit(f.name).alias("field"), F.lit(f.cleaner).alias("cleaner"))
                        for f in feed.fields])
        cond = feed_name == feed.name
        out = F.when(cond, arr) if out is None else out.when(cond, arr)
    return out


def explode_fields(parsed: DataFrame, feeds: dict[str, Feed], keep: list[str]) -> DataFrame:
    """One row per parsed page and field: `keep`, feed, field, cleaner and raw text.

    A single generator over the zipped (field, text) arrays, so every page is parsed once even
    when several feeds and fields are reported together.
    """
    zipped = F.arrays_zip(field_specs_of(F.col("feed"), feeds).alias("spec"),
                          F.col("texts").alias("text"))
    return (parsed.select(*keep, "feed", F.explode(zipped).alias("z"))
            .select(*keep, "feed", F.col("z.spec.field").alias("field"),
                    F.col("z.spec.cleaner").alias("cleaner"), F.col("z.text").alias("text")))


def with_field_texts(pages: DataFrame, feeds: dict[str, Feed], html: str = "html",
                     scripts: bool = True) -> DataFrame:
    """Add `feed` and `texts`: raw text of each of the feed's fields, one parse per page.

    The parse runs where the pages are read, and `html` is dropped right after it, so page
    bodies never travel through a shuffle.
    """
    with_feed = pages.withColumn("feed", feed_of_url(F.col("url"), feeds))
    texts = class_texts(F.col(html), selectors_of(F.col("feed"), feeds), scripts)
    return (with_feed.where(F.col("feed").isNotNull()).withColumn("texts", texts).drop(html))


def field_text(feed: Feed, name: str) -> Column:
    """The raw text of one named field from the `texts` array of a page of `feed`."""
    idx = [f.name for f in feed.fields].index(name)
    return F.col("texts")[idx]


def cleaned_fields(feed: Feed) -> list[Column]:
    """Each field's text through its cleaner, named after the field."""
    return [clean_field(field_text(feed, f.name), f.cleaner).alias(f.name) for f in feed.fields]


def latest_fetch(pages: DataFrame) -> DataFrame:
    """One row per request: the fetch the scrape uses, whether it is usable, and the attempts.

    The usable fetch with the latest `fetched_at` (ties to the highest `fetch_id`) wins; a request
    with none falls back to its latest fetch of any status.
    """
    rank = F.struct("ok", "fetched_at", "fetch_id")
    pick = F.struct("fetch_id", "url", "fetched_at", "http_status")
    return (pages.select(*REQUEST, "fetch_id", "url", "fetched_at", "http_status",
                         usable().alias("ok"))
            .groupBy(*REQUEST)
            .agg(F.max_by(pick, rank).alias("f"), F.max("ok").alias("usable"),
                 F.count_distinct("fetch_id").alias("attempts"))
            .select(*REQUEST, "f.*", "usable", "attempts"))


def parsed_usable_pages(pages: DataFrame, feeds: dict[str, Feed],
                        scripts: bool = True) -> DataFrame:
    """The usable page each request uses, with its field texts: REQUEST, fetch_id, url, feed, texts.

    Every usable fetch is parsed where it is read; the choice (latest `fetched_at`, ties to the
    highest `fetch_id`) is then made on the small parsed rows, so page bodies are never shuffled.
    Retried or repeated fetches of a request cost one extra parse each.
    """
    fetched = pages.where(usable()).select(*REQUEST, "fetch_id", "url", "fetched_at", "html")
    parsed = with_field_texts(fetched, feeds, scripts=scripts)
    rank = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    return (parsed.groupBy(*REQUEST)
            .agg(F.max_by(F.struct("fetch_id", "url", "feed", "texts"), rank).alias("p"))
            .select(*REQUEST, "p.*"))


def scrape_records(watchlists: DataFrame, pages: DataFrame, feed: Feed,
                   feeds: dict[str, Feed]) -> DataFrame:
    """Records of every complete poll of the feed's watchlists found in the crawl archive.

    A poll is complete when every position of its list has a usable page whose fields all clean
    to a value; one failed position suppresses the whole poll.  Script code is not read.  Returns list_id, poll_ts, pos,
    the record name and the numeric fields as double, as read from the pages.
    """
    lists = (watchlists.where(F.col("feed") == feed.name)
             .select("list_id", "symbols", F.size("symbols").alias("n_symbols"))
             .where(F.col("n_symbols") > 0))
    feed_pages = pages
    if feed.in_session_hours():
        feed_pages = feed_pages.where(feed_session("poll_ts", feed))
    parsed = parsed_usable_pages(feed_pages, {feed.name: feed}, scripts=False)
    values = parsed.select(*REQUEST, *cleaned_fields(feed))
    name_key = feed.record_name_key
    valid = F.lit(True)
    for f in feed.fields:
        valid = valid & F.col(f.name).isNotNull()
    joined = values.join(lists, "list_id").where((F.col("pos") >= 0) &
                                                   (F.col("pos") < F.col("n_symbols")))
    if feed.name_is_scraped:
        name = F.col(name_key)
    else:
        name = F.element_at("symbols", F.col("pos") + 1)
    rows = joined.select(*REQUEST, "n_symbols", valid.alias("valid"), name.alias(name_key),
                         *[F.col(n).alias(n) for n in feed.number_fields])
    # A poll is one watchlist's positions at one tick, so this window is bounded by list length.
    poll = Window.partitionBy("list_id", "poll_ts")
    return (rows.withColumn("n_valid", F.count_if("valid").over(poll))
            .where(F.col("n_valid") == F.col("n_symbols"))
            .select("list_id", "poll_ts", "pos", name_key, *feed.number_fields))


def pack_polls(records: DataFrame, feed: Feed, stamp: str = "poll_ts") -> DataFrame:
    """One message per poll: the records as a JSON array in list order, with a poll's latest `stamp`.

    A poll holds one record per watchlist position, so each group is bounded by the list length.
    """
    from tickmill.functions.json_messages import encode_records

    record = F.struct(*[F.col(k) for k in feed.record_keys])
    packed = (records.groupBy("list_id", "poll_ts")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("pos"), record.alias("r"))))
                   .alias("items"), F.max(stamp).alias("timestamp")))
    return packed.select("list_id", "poll_ts",
                         encode_records(F.transform("items", lambda x: x["r"])).alias("value"),
                         "timestamp")
