"""Cleaning scraped number text and storing 32-bit prices as decimals.

All functions return Columns built from Spark's own expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmill.feeds import PRICE_TYPE

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading or trailing white space: Unicode white space and the ASCII separator controls.
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"
# Dollar signs at either end of a price text.
EDGE_DOLLARS = r"^\$+|\$+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_decimal_number(text: Column | str) -> Column:
    """Text that is exactly a decimal number, as a double; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def strip_text(text: Column | str) -> Column:
    """Remove leading and trailing white space, including no-break spaces, tabs and newlines."""
    return F.regexp_replace(_col(text), EDGE_SPACE, "")


def currency_to_number(text: Column | str) -> Column:
    """Currency cleaner: strip `$` at both ends (not white space), delete commas, read a number.

    `$22,470.52` gives 22470.52, `$$1,2$` gives 12 and `$-5` gives -5; `-$5`, ` $1`, `N/A` and
    the empty string give null.
    """
    no_dollars = F.regexp_replace(_col(text), EDGE_DOLLARS, "")
    return read_decimal_number(F.regexp_replace(no_dollars, ",", ""))


def plain_number(text: Column | str) -> Column:
    """Plain cleaner: strip white space, then read a number; commas and currency signs are invalid."""
    return read_decimal_number(strip_text(text))


def clean_field(text: Column | str, cleaner: str) -> Column:
    """Apply a feed field's cleaner by name."""
    if cleaner == "currency":
        return currency_to_number(text)
    if cleaner == "plain":
        return plain_number(text)
    if cleaner == "text":
        return strip_text(text)
    raise ValueError(f"unknown cleaner {cleaner!r}")


def shortest_float_text(value: Column | str) -> Column:
    """The shortest decimal text that reads back as the same 32-bit float.

    Tries 1 to 9 significant digits and keeps the first that round-trips; nine digits always do.
    The Java string form is the fallback for values no precision reaches (infinities).
    """
    f = _col(value).cast("float")
    tries = []
    for digits in range(1, 10):
        text = F.format_string(f"%.{digits}g", f)
        tries.append(F.when(text.try_cast("float") == f, text))
    return F.when(f.isNotNull(), F.coalesce(*tries, f.cast("string")))


def float_price_to_decimal(value: Column | str) -> Column:
    """Store a 32-bit price as decimal(31,16) of its shortest text: 22470.52 stays 22470.52.

    A direct cast would keep the binary residue (22470.51953125).  NaN, infinities and values
    beyond the decimal's range become null.
    """
    f = _col(value).cast("float")
    return F.when(~F.isnan(f), shortest_float_text(f).try_cast(PRICE_TYPE))


def repair_decimal_price(price: Column | str) -> Column:
    """Round a stored decimal price to the nearest 32-bit float, then store its shortest text."""
    return float_price_to_decimal(_col(price).cast("float"))
