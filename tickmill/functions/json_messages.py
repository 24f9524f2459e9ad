"""Poll messages: JSON arrays of quote records.

Reading keeps two stages.  The payload is first split into the raw text of its elements, then
each element is parsed against the feed's record schema.  A single parse into
`array<struct>` would throw away a whole message for one bad element; two stages keep the good
records and turn the bad element into a row of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Key used to wrap a payload in an object, so that text after the array makes the parse fail.
_WRAP_KEY = "m"
# Words that stand for numbers in payloads.  Spark's parser quotes them when it copies JSON text, and
# reads quoted ones as numbers, so words that were quoted from the start get a mark while it works.
_NOT_FINITE = r"([+-]?(?:NaN|INF|Infinity))"
_MARK = "\ufdd0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid bytes become replacement characters, never errors."""
    return _col(value).cast("string")


def _has_words(text: Column) -> Column:
    return text.contains("NaN") | text.contains("INF") | text.contains("Infinity")


def _marked(text: Column) -> Column:
    """The text with a mark in front of every quoted NaN or infinity."""
    marked = F.regexp_replace(text, rf'"{_NOT_FINITE}(\\*")', f'"{_MARK}$1$2')
    return F.when(_has_words(text), marked).otherwise(text)


def _restored(json: Column) -> Column:
    """JSON text copied by the parser with the words as they were: bare, or quoted if marked."""
    return F.translate(F.regexp_replace(json, f'"{_NOT_FINITE}"', "$1"), _MARK, "")


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit('{"%s":' % _WRAP_KEY), text, F.lit("}"))


def _one_value(text: Column) -> Column:
    """Whether text that parses inside an object is one JSON value, and doesn't leave that object.

    Only text where something follows a closed array can do so; it must also parse as the single
    element of an array.
    """
    inside = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return ~text.rlike(r"\]\s*[,}]") | F.coalesce(F.size(inside) == 1, F.lit(False))


def split_elements(text: Column | str) -> Column:
    """Raw text of each element when the text is one JSON array; null otherwise.

    Objects and arrays keep their JSON text, strings give their content, `null` gives null.
    A bare object, truncated text, or anything after the closing bracket gives null.
    """
    text = _col(text)
    parsed = F.from_json(_wrapped(_marked(text)), f"struct<{_WRAP_KEY}:array<string>>")[_WRAP_KEY]
    return F.when(_one_value(text), F.when(_has_words(text), F.transform(parsed, _restored))
                  .otherwise(parsed))


def split_variants(text: Column | str) -> Column:
    """The elements of one JSON array as variants, which keep each element's JSON type.

    `element_text` gives their text.  Objects with a repeated key need a session that allows them.
    """
    parsed = F.from_json(_wrapped(_marked(_col(text))), f"struct<{_WRAP_KEY}:array<variant>>")
    return F.when(_one_value(_col(text)), parsed.getField(_WRAP_KEY))


def element_kind(variant: Column | str) -> Column:
    """JSON type of a variant element: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(_col(variant))
    return (F.when(_col(variant).isNull() | (schema == "VOID"), F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def element_text(variant: Column | str) -> Column:
    """Element as text: a string's content, null for JSON null, else its JSON text."""
    v = _col(variant)
    kind = element_kind(v)
    return (F.when(kind == "null", F.lit(None).cast("string"))
            .when(kind == "string", F.translate(v.cast("string"), _MARK, ""))
            .otherwise(_restored(F.to_json(v))))


def holds_one_object(element: Column | str) -> Column:
    """Whether an element's text is a single JSON object, with nothing after it."""
    e = _col(element)
    # Without inner braces nothing can follow the object; other texts must be one array element.
    flat = e.rlike(r"^\s*\{[^{}]*\}\s*$")
    alone = F.size(split_elements(F.concat(F.lit("["), e, F.lit("]")))) == 1
    return F.coalesce(flat | (e.rlike(r"^\s*\{") & alone), F.lit(False))


def object_keys(element: Column | str) -> Column:
    """Keys of an element that is one JSON object, repeated ones included; else null."""
    e = _col(element)
    return F.when(holds_one_object(e), F.map_keys(F.from_json(e, "map<string,string>")))


def record_variant(element: Column | str) -> Column:
    """An element that is one JSON object, or a string holding one, as a variant; else null.

    `element_kind` tells the types of its values, bare NaN and infinities being numbers.  Repeated keys need a
    session that keeps the last.
    """
    e = _col(element)
    return F.from_json(F.when(holds_one_object(e), _marked(e)), "variant")


def parse_record(element: Column | str, schema: StructType) -> Column:
    """Parse one element against a record schema, permissively.

    Only objects (or strings holding one) are read.  Keys match case-sensitively, other keys
    are ignored, a missing key or a wrongly typed value gives null, and a non-string name gives
    its JSON text.  Numbers, nulls and arrays give a struct of nulls.
    """
    e = _col(element)
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    def unmarked(record: Column) -> Column:
        return F.struct(*[(_restored(record[f.name]) if f.dataType == StringType()
                           else record[f.name]).alias(f.name) for f in schema.fields])

    strict = F.transform(F.array(F.from_json(_marked(e), schema)), unmarked)[0]
    return (F.when(~holds_one_object(e), nulls).when(_has_words(e), strict)
            .otherwise(F.from_json(e, schema)))


def encode_records(records: Column | str) -> Column:
    """Serialise an array of records to JSON bytes; null fields are written as JSON null."""
    return F.to_json(_col(records), {"ignoreNullFields": "false"}).cast("binary")
