"""Event JSON functions (column expressions over JSON-encoded values).

``flatten_json`` is the one Python step: an Arrow UDF that walks
each event object in document order (Spark's VARIANT sorts object keys and
``from_json`` to a string map cannot tell the string ``"[1]"`` from an array,
so neither can express it). Everything after it is built-in expressions over
the resulting ``map<string,string>`` of name -> JSON text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martops.functions import json_walk
from martops.functions.long_texts import text_udf


FLAT_TYPE = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("names", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)
FLAT_KIND = pa.struct([("is_object", pa.bool_()), ("names", pa.list_(pa.string())), ("values", pa.list_(pa.string()))])


def _flatten_udf(precedence: str):
    flatten = text_udf(lambda text: json_walk.flatten_text(text, precedence), FLAT_TYPE, FLAT_KIND)
    # Marked nondeterministic only so the optimizer never copies the call into
    # a pushed-down filter: each document is parsed exactly once.
    return flatten.asNondeterministic()


_FLATTEN = {"last": _flatten_udf("last"), "top": _flatten_udf("top")}


def flatten_json(json_col: Column | str, precedence: str = "last") -> Column:
    """Struct(is_object, flat): ``flat`` maps every key at any depth (outside
    arrays) to its value as JSON text; NULL when the text is no JSON object."""
    if precedence not in _FLATTEN:
        raise ValueError("precedence must be 'last' or 'top'")
    col = F.col(json_col) if isinstance(json_col, str) else json_col
    s = _FLATTEN[precedence](col)
    return F.struct(
        s["is_object"].alias("is_object"),
        F.when(s["is_object"], F.map_from_arrays(s["names"], s["values"])).alias("flat"),
    )


def json_string_value(value: Column) -> Column:
    """The string a JSON text holds when it is a JSON string, else NULL."""
    return F.when(
        value.startswith('"'),
        F.get_json_object(F.concat(F.lit('{"v":'), value, F.lit("}")), "$.v"),
    )


def json_as_text(value: Column) -> Column:
    """A JSON value as text: strings unquoted, JSON null as NULL, others as JSON."""
    return F.when(value == "null", F.lit(None).cast("string")).when(
        value.startswith('"'), json_string_value(value)
    ).otherwise(value)


def json_list_joined(value: Column) -> Column:
    """Items of a JSON list joined with '|'; NULL when the value is no list."""
    return F.when(
        value.startswith("["),
        F.array_join(F.from_json(value, T.ArrayType(T.StringType())), "|"),
    )


def join_recipients(*values: Column) -> Column:
    """Pipe-join recipient fields: all string values first, then each list's
    items. Other types and missing values add nothing; an empty list still adds
    an empty piece; nothing at all gives ''."""
    strings = [json_string_value(v) for v in values]
    lists = [json_list_joined(v) for v in values]
    return F.concat_ws("|", *strings, *lists)


def event_time(epoch: Column) -> Column:
    """Epoch seconds (possibly fractional) -> UTC wall time, rounded to the
    microsecond and then cut to the whole second. Independent of the session
    time zone."""
    secs = F.floor(F.round(epoch.try_cast("double"), 6))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # Seconds outside years 1..9999 have no timestamp; they give NULL.
    in_range = (secs > F.lit(-62135596800)) & (secs < F.lit(253402300800))
    return F.when(in_range, start + F.make_dt_interval(secs=secs.try_cast("decimal(18,6)")))


def rfc2822(ts: Column) -> Column:
    """UTC wall time as the event API's begin text, e.g. 'Sat, 21 Nov 2026 06:00:00 -0000'."""
    return F.concat(F.date_format(ts, "EEE, dd MMM yyyy HH:mm:ss"), F.lit(" -0000"))


def subdocument_json(flat: Column, key: str) -> Column:
    """A field's JSON text: '{}' when missing, 'null' when null, quoted strings."""
    return F.coalesce(F.try_element_at(flat, F.lit(key)), F.lit("{}"))


def null_to_empty(col: Column) -> Column:
    """NULL -> empty text, otherwise the value as text."""
    return F.coalesce(col.cast("string"), F.lit(""))


def field(flat: Column, key: str) -> Column:
    """The JSON text of a flattened field, NULL when absent."""
    return F.try_element_at(flat, F.lit(key))


def with_flat(df: DataFrame, json_col: str, precedence: str = "last") -> DataFrame:
    """Add ``is_object`` and ``flat`` columns from a JSON text column."""
    return df.withColumn("_fj", flatten_json(json_col, precedence)).select(
        "*", F.col("_fj.is_object").alias("is_object"), F.col("_fj.flat").alias("flat")
    ).drop("_fj")
