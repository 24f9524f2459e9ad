"""Poll messages to typed price rows, the work of the streaming ingest job.

`ingest` is a chain of narrow projections and one generator (decode the payload, split it into
elements, explode with positions, parse each element, flatten, rename), so it runs on batches
and streams alike and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.feeds import Feed
from tickmill.functions.json_messages import parse_record, payload_text, split_elements
from tickmill.functions.numbers import float_price_to_decimal


def decode_payload(envelopes: DataFrame, keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Payload bytes as text (`value`) beside the kept envelope columns."""
    return envelopes.select(payload_text("value").alias("value"), *keep)


def explode_elements(df: DataFrame, text_col: str = "value",
                     keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """One row per array element with its 0-based `pos`; unreadable or empty payloads give none."""
    return df.select(*keep, F.posexplode(split_elements(text_col)).alias("pos", "element"))


def flatten_record(df: DataFrame, record_col: str, keep: list[str]) -> DataFrame:
    """Promote the fields of a struct column to top-level columns beside `keep`."""
    return df.select(*keep, f"{record_col}.*")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def ingest(envelopes: DataFrame, feed: Feed,
           keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed rows of a feed's messages: `keep`, pos, name, numbers (as double) and `date`.

    Names keep case, white space and Unicode.  Prices are the numbers rounded to 32-bit floats
    and widened to double; NaN stays NaN.  `date` is the message timestamp.
    """
    schema = feed.record_schema()
    kept = tuple(keep) + ("timestamp",)
    rows = explode_elements(decode_payload(envelopes, kept), keep=kept)
    parsed = rows.select(*kept, "pos", parse_record("element", schema).alias("record"))
    flat = flatten_record(parsed, "record", [*kept, "pos"])
    out = [*keep, "pos", F.col(feed.record_name_key).alias(feed.name_field)]
    out += [F.col(k).cast("double").alias(feed.column_for(k)) for k in feed.number_fields]
    out.append(F.col("timestamp").alias("date"))
    return flat.select(*out)


def conform_to_table(rows: DataFrame, feed: Feed, extra: tuple[str, ...] = ()) -> DataFrame:
    """Apply the declared table schema: decimal prices from their shortest float text, UTC dates.

    `date` is required by the table; a row without one fails the write instead of being stored.
    """
    values = [float_price_to_decimal(c).alias(c) for c in feed.value_columns]
    date = F.col("date").cast("timestamp_ntz")
    checked = F.when(date.isNull(), F.raise_error(F.lit(f"{feed.table}.date must not be null"))) \
        .otherwise(date)
    return rows.select(*extra, feed.name_field, *values, checked.alias("date"))


def table_row_columns(feed: Feed) -> list[str]:
    return ["id", feed.name_field, *feed.value_columns, "date"]


def name_col(feed: Feed) -> Column:
    return F.col(feed.name_field)
