"""Scans over landed feed responses.

A landed response is one fetch of the price feed: ``seq`` (landing order),
``observed_at`` (fetch time), ``endpoint``, HTTP ``status`` and the raw JSON
``body``. A list body is ``{"data": [asset, ...]}`` and a single-asset body
is ``{"data": asset}``.

Numbers in the feed must keep their literal text: a price sent as the JSON
number ``120400000.0`` must read as that text, not as ``1.204E8``. Spark's
JSON reader turns numbers into doubles before handing them to a string
field, so every number literal is first wrapped in quotes on the JVM, after an
escaped control character, then the body parses with a fixed all-string
schema. The character tells numbers from strings, so that a field holding an
object gets its numbers back without quotes. The pattern matches a whole JSON string (escapes included) or a
number; only numbers get marked, so text inside strings is never touched,
and everything else is left as it was, so a body is valid exactly when the
original is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas

# A JSON string (possessive, so long strings need no backtracking) or a number
# literal, including the non-finite words Spark's reader accepts.
STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*+|-?Infinity|NaN)'
# Control characters that valid JSON text never holds unescaped; they mark
# where a number begins and ends.
BEGIN, END = "\u0001", "\u0002"

_DATA_TEXT = T.StructType([T.StructField("data", T.StringType())])
_DATA_ARRAY = T.ArrayType(schemas.FEED_ASSET_TEXT)


def quote_numbers(body: Column) -> Column:
    """The body with every number literal turned into a JSON string: ``BEGIN`` and its text.

    The first replace appends both marks to a string match (its number group is
    empty) and wraps a number match in them; the second drops adjacent marks, the
    others turn the remaining ones into quotes.
    """
    out = F.regexp_replace(body, STRING_OR_NUMBER, "$1" + BEGIN + "$2" + END)
    for old, new in ((BEGIN + END, ""), (BEGIN, '"\\u0001'), (END, '"')):
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def as_sent(field: Column) -> Column:
    """The text of a field whose numbers ``quote_numbers`` has turned into strings."""
    return (F.when(field.startswith(BEGIN), F.substring(field, 2, 1 << 30))
            .when(field.contains('"\\u0001'), F.regexp_replace(field, r'"\\u0001([^"]*)"', "$1"))
            .otherwise(field))


def successful(responses: DataFrame) -> DataFrame:
    """Responses with HTTP status 200 and a body, with ``data`` as JSON text.

    ``data_text`` is NULL when the body does not parse or has no ``data``.
    """
    ok = responses.where((F.col("status") == 200) & F.col("body").isNotNull()) \
        .select("seq", "observed_at", "body")
    parsed = F.from_json(quote_numbers(F.col("body")), _DATA_TEXT)
    return ok.select("seq", "observed_at", parsed.getField("data").alias("data_text"))


def _first_char(text: Column) -> Column:
    return F.substring(F.ltrim(text), 1, 1)


def raw_elements(responses: DataFrame, *, arrays: bool = True, objects: bool = True) -> DataFrame:
    """One row per asset element of ``data``, every field as its literal text.

    Array bodies give one row per object element with its 0-based ``pos``;
    object bodies give one row with ``pos`` 0. Failed, unparsable and
    data-less responses give nothing. Both shapes go through one
    ``posexplode`` (an object becomes a one-element array), so each body is
    parsed in a single pass. Rows are not yet de-duplicated by ``seq``.
    """
    base = successful(responses)  # a NULL data_text explodes to no rows
    first = _first_char(F.col("data_text"))
    as_array = F.from_json("data_text", _DATA_ARRAY)
    as_object = F.array(F.from_json("data_text", schemas.FEED_ASSET_TEXT))
    shapes = None
    if arrays:
        shapes = F.when(first == "[", as_array)
    if objects:
        shapes = F.when(first == "{", as_object) if shapes is None else \
            shapes.when(first == "{", as_object)
    out = base.select("seq", "observed_at", F.posexplode(shapes).alias("pos", "a")) \
        .where(F.col("a").isNotNull())
    return out.select("seq", "observed_at", F.col("pos").cast("int").alias("pos"),
                      *[as_sent(F.col("a").getField(f)).alias(f) for f in schemas.FEED_NAMES])


def dedupe_ticks(elements: DataFrame) -> DataFrame:
    """Read a response landed twice once: keep one row per (seq, pos).

    Rows that share a ``seq`` are identical copies, so any survivor is right.
    The shuffle is on (seq, pos) after parsing, with a map-side partial
    de-duplication.
    """
    return elements.dropDuplicates(["seq", "pos"])


def scan_asset_list(responses: DataFrame, limit: int | None = 10) -> DataFrame:
    """Explode list responses into raw asset records, first ``limit`` per response.

    Fields are text exactly as sent; a JSON number is its literal text, a
    missing key or JSON null is NULL, and ``""`` stays ``""``.
    """
    out = raw_elements(responses, objects=False)
    if limit is not None:
        out = out.where(F.col("pos") < limit)
    return dedupe_ticks(out)


def scan_asset_by_id(responses: DataFrame, asset_id: str) -> DataFrame:
    """The single asset object of single-asset responses for one id (exact match)."""
    out = raw_elements(responses, arrays=False).where(F.col("id") == F.lit(asset_id))
    return dedupe_ticks(out).drop("pos")
