"""Feed definitions.

A feed is one kind of instrument (coin, stock) with its own watchlists, quote pages, topic and
price table.  One definition drives the scraper, the message schema, the ingest and the table
schema, so the three can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DecimalType, FloatType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

# Stored prices: decimal with 16 fractional digits and 31 digits in all.
PRICE_TYPE = DecimalType(31, 16)
# The price field every feed records; it becomes the table's `price` column.
PRICE_FIELD = "current_price"


@dataclass(frozen=True)
class PageField:
    """One value scraped from a quote page: the class to look for and how to clean its text."""

    name: str
    css_class: str
    cleaner: str  # "currency", "plain" or "text"
    value_type: str  # "float" or "string"


@dataclass(frozen=True)
class Feed:
    name: str
    topic: str
    table: str
    base_url: str
    poll_minutes: int = 5
    weekdays: tuple[int, ...] | None = None  # cron numbering, 1 = Monday
    first_hour: int | None = None
    last_hour: int | None = None
    name_field: str = "name"
    fields: tuple[PageField, ...] = field(default_factory=tuple)

    @property
    def record_name_key(self) -> str:
        """Key of the instrument name inside a message record, e.g. `coin_name`."""
        return f"{self.name_field}_name"

    @property
    def name_is_scraped(self) -> bool:
        """Stock names come from the page; coin names are the watchlist symbol itself."""
        return any(f.name == self.record_name_key for f in self.fields)

    @property
    def number_fields(self) -> list[str]:
        """Numeric record keys in message order: the price first, then the others."""
        nums = [f.name for f in self.fields if f.value_type != "string"]
        return sorted(nums, key=lambda n: (n != PRICE_FIELD, nums.index(n)))

    @property
    def record_keys(self) -> list[str]:
        return [self.record_name_key] + self.number_fields

    def record_schema(self) -> StructType:
        """Schema of one message record, every field nullable, numbers as 32-bit floats."""
        return StructType([StructField(self.record_name_key, StringType())] +
                          [StructField(n, FloatType()) for n in self.number_fields])

    def column_for(self, key: str) -> str:
        """Table column of a record key: name, `price`, or the key itself."""
        if key == self.record_name_key:
            return self.name_field
        if key == PRICE_FIELD:
            return "price"
        return key

    @property
    def value_columns(self) -> list[str]:
        return [self.column_for(k) for k in self.number_fields]

    def table_schema(self) -> StructType:
        """Declared schema of the feed's price table."""
        return StructType([StructField("id", LongType(), False),
                           StructField(self.name_field, StringType())] +
                          [StructField(c, PRICE_TYPE) for c in self.value_columns] +
                          [StructField("date", TimestampNTZType(), False)])

    def in_session_hours(self) -> bool:
        return self.weekdays is not None or self.first_hour is not None


def _feed_from_row(row) -> Feed:
    return Feed(
        name=row["feed"], topic=row["topic"], table=row["target_table"], base_url=row["base_url"],
        poll_minutes=int(row["poll_minutes"]),
        weekdays=tuple(row["weekdays"]) if row["weekdays"] is not None else None,
        first_hour=row["first_hour"], last_hour=row["last_hour"], name_field=row["name_field"],
        fields=tuple(PageField(f["field"], f["css_class"], f["cleaner"], f["value_type"])
                     for f in row["fields"]))


def load_feeds(feed_config: DataFrame) -> dict[str, Feed]:
    """Read the feed configuration table (one row per feed) into feed definitions."""
    return {r["feed"]: _feed_from_row(r) for r in feed_config.collect()}


def feeds_from(spark: SparkSession, tables: str) -> dict[str, Feed]:
    """Feed definitions of a table folder."""
    return load_feeds(spark.read.parquet(f"{tables.rstrip('/')}/feed_config.parquet"))
