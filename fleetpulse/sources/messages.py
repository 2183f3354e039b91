"""Decode and validate topic messages: pings and alerts as UTF-8 JSON text.

A message is parsed once into Spark's VARIANT type (``try_parse_json``) and each
field's JSON type is read with ``schema_of_variant``, so the checks stay
JVM-side built-in expressions:

* ``empty``: the value is empty or only white space;
* ``not_json``: not exactly one complete JSON object;
* ``missing_field`` / ``null_field``: a required field absent or JSON null;
* ``bad_type``: a field of the wrong JSON type, an integer field whose value
  is not integral or out of range, or a non-finite number.

Nearly all pings are written alike: the 15 fields in order, none of them odd.
One regular expression recognises such a message and takes it apart, so only the
others are parsed and checked field by field.

Rows whose value is null are skipped by the callers, as a topic consumer skips
tombstones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.schemas import ALERT_COLUMNS, PING_FIELDS
from pyspark.sql import types as T

VARIANT = "_v"
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
_LONG_LIMIT = 9.223372036854775807e18


def _path(name: str) -> str:
    return f"'$.{name}'"


def field_type(name: str) -> Column:
    """JSON type of a top-level field: null when absent, ``VOID`` when JSON null."""
    return F.expr(f"schema_of_variant(variant_get({VARIANT}, {_path(name)}))")


def _get(name: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get({VARIANT}, {_path(name)}, '{sql_type}')")


def _is_int_type(t: Column) -> Column:
    return t.isin(*_INT_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)"))


def _is_number_type(t: Column) -> Column:
    return t.isin(*_INT_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL(")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def integer_field(name: str, sql_type: str, allow_text: bool) -> Column:
    """Integral value of a field (number or, with ``allow_text``, numeric string), else null."""
    t = field_type(name)
    as_double = _get(name, "double")
    integral_double = _finite(as_double) & (as_double == F.floor(as_double)) & (F.abs(as_double) < _LONG_LIMIT)
    value = F.when(_is_int_type(t), _get(name, sql_type)).when(
        (t == "DOUBLE") & integral_double, as_double.cast(sql_type)
    )
    if allow_text:
        text = _get(name, "string")
        value = value.when((t == "STRING") & text.rlike(INTEGER_TEXT), F.expr(f"try_cast({_text_sql(name)} as {sql_type})"))
    return value


def _text_sql(name: str) -> str:
    return f"try_variant_get({VARIANT}, {_path(name)}, 'string')"


def double_field(name: str, allow_text: bool) -> Column:
    """Finite double value of a field (number or, with ``allow_text``, numeric string), else null."""
    t = field_type(name)
    value = F.when(_is_number_type(t), _get(name, "double"))
    if allow_text:
        text = _get(name, "string")
        value = value.when((t == "STRING") & text.rlike(NUMBER_TEXT), F.expr(f"try_cast({_text_sql(name)} as double)"))
    return F.when(_finite(value), value)


def text_field(name: str, allow_numbers: bool) -> Column:
    """String value of a field (a JSON string or, with ``allow_numbers``, a number's text).

    A parsed number no longer has its text (``46.0``, ``1e3``, ids of many
    digits), so that comes from the message itself, if it is the same number
    there: a nested object may have a field of the same name.
    """
    t = field_type(name)
    found = F.when(t == "STRING", _get(name, "string"))
    if not allow_numbers:
        return found
    written = F.regexp_extract("value", rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    text = F.when(written.try_cast("double") == _get(name, "double"), written)
    return found.when(_is_number_type(t), F.coalesce(text, _get(name, "string")))


def _structure_reason(value: Column, fields: list[str]) -> Column:
    """Reason from the message shape: empty, not_json, missing_field, null_field; else null."""
    types = [field_type(f) for f in fields]
    one_object = F.coalesce(
        F.col(VARIANT).isNotNull()
        & F.expr(f"schema_of_variant({VARIANT})").startswith("OBJECT")
        & (F.expr("json_array_length('[' || value || ']')") == 1),
        F.lit(False),
    )
    return (
        F.when(value.rlike(r"^\s*$"), F.lit("empty"))
        .when(~one_object, F.lit("not_json"))
        .when(F.exists(F.array(*[t.isNull() for t in types]), lambda x: x), F.lit("missing_field"))
        .when(F.exists(F.array(*[t == "VOID" for t in types]), lambda x: x), F.lit("null_field"))
    )


def _with_variant(df: DataFrame) -> DataFrame:
    return df.withColumn(VARIANT, F.expr("try_parse_json(value)"))


# What the fields of an ordinary ping look like in JSON.  Its time may be in quotation marks.
_USUAL = {
    T.StringType: r'"([^"\\\x00-\x1f]*+)"',
    T.LongType: r"(-?(?:0|[1-9][0-9]{0,17}))",
    T.IntegerType: r"(-?(?:0|[1-9][0-9]{0,8}))",
    T.DoubleType: r"(-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,17})?)",
}


def _usual_parts() -> Column:
    """The texts of all fields of an ordinary ping message, null for any other message."""
    space = r"[ \t\r\n]*+"
    forms = {name: _USUAL[type(dtype)] for name, dtype in PING_FIELDS}
    forms["timestamp"] = rf'(?<time>"?){forms["timestamp"]}\k<time>'
    fields = [f'"{name}"{space}:{space}{form}{space}' for name, form in forms.items()]
    pattern = rf"^{space}\{{{space}" + f",{space}".join(fields) + rf"\}}{space}\z"
    # A control character can't be part of a field.
    taken_apart = F.regexp_replace("value", pattern, "\x01".join(f"${i}" for i in range(2, len(fields) + 2)))
    return F.when(taken_apart != F.col("value"), F.split(taken_apart, "\x01"))


def _typed_pings(messages: DataFrame) -> DataFrame:
    """Non-null messages with ``valid``, ``reason`` and each ping field that is valid by itself (as ``_f_<name>``)."""
    df = messages.where(F.col("value").isNotNull()).withColumn("_parts", _usual_parts())
    usual = F.col("_parts").isNotNull()
    df = df.withColumn(VARIANT, F.when(~usual, F.expr("try_parse_json(value)")))
    names = [n for n, _ in PING_FIELDS]
    typed: dict[str, Column] = {}
    for name, dtype in PING_FIELDS:
        if isinstance(dtype, T.LongType):
            typed[name] = integer_field(name, "bigint", allow_text=True)
        elif isinstance(dtype, T.IntegerType):
            typed[name] = integer_field(name, "int", allow_text=True)
        elif isinstance(dtype, T.DoubleType):
            typed[name] = double_field(name, allow_text=True)
        else:
            typed[name] = text_field(name, allow_numbers=True)
    found = [F.when(usual, F.get("_parts", F.lit(i)).cast(dtype)).otherwise(typed[n]).alias(f"_f_{n}") for i, (n, dtype) in enumerate(PING_FIELDS)]
    df = df.select("*", *found)
    structure = _structure_reason(F.col("value"), names)
    all_typed = F.array(*[F.col(f"_f_{n}").isNotNull() for n in names])
    reason = F.coalesce(structure, F.when(~F.forall(all_typed, lambda x: x), F.lit("bad_type")))
    return df.withColumn("reason", F.when(~usual, reason)).withColumn("valid", F.col("reason").isNull())


def decode_pings(messages: DataFrame) -> DataFrame:
    """Decode non-null ping messages: ``valid``, ``reason`` and the 15 typed ping fields.

    All 15 fields are required and non-null; unknown fields are ignored.
    ``timestamp`` and ``at_stop`` must be integral, the four doubles finite;
    each of these may be a JSON number or a string holding one.  Text fields
    must be JSON strings or numbers (taken as their text).  Fields are null
    on a row that is not valid.
    """
    return _typed_pings(messages).select(
        *[c for c in messages.columns],
        "valid",
        "reason",
        *[F.when(F.col("valid"), F.col(f"_f_{n}")).cast(dtype).alias(n) for n, dtype in PING_FIELDS],
    )


# The fields that the speed monitor computes with.
MONITORED = ["timestamp", "vehicle_id", "lat", "lon"]


def salvage_pings(messages: DataFrame) -> DataFrame:
    """Malformed ping messages with those of their fields that are valid, the others null.

    ``usable`` tells whether the message is one JSON object in which all
    :data:`MONITORED` fields are valid.
    """
    needed = F.array(*[F.col(f"_f_{n}").isNotNull() for n in MONITORED])
    return _typed_pings(messages).where(~F.col("valid")).select(
        *[c for c in messages.columns],
        "reason",
        (~F.col("reason").isin("empty", "not_json") & F.forall(needed, lambda x: x)).alias("usable"),
        *[F.col(f"_f_{n}").cast(dtype).alias(n) for n, dtype in PING_FIELDS],
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode non-null alert messages: ``valid``, ``reason`` and the five alert fields.

    ``timestampStart``, ``timestampFinish`` and ``eventTimestamp`` must be JSON
    integers, ``vehicleId`` a JSON string and ``cumAvgSpeed`` a finite JSON
    number; white space between tokens and unknown fields do not matter.
    """
    df = _with_variant(messages.where(F.col("value").isNotNull()))
    typed = {
        "timestampStart": integer_field("timestampStart", "bigint", allow_text=False),
        "timestampFinish": integer_field("timestampFinish", "bigint", allow_text=False),
        "vehicleId": text_field("vehicleId", allow_numbers=False),
        "eventTimestamp": integer_field("eventTimestamp", "bigint", allow_text=False),
        "cumAvgSpeed": double_field("cumAvgSpeed", allow_text=False),
    }
    df = df.select("*", *[c.alias(f"_f_{n}") for n, c in typed.items()])
    structure = _structure_reason(F.col("value"), ALERT_COLUMNS)
    all_typed = F.array(*[F.col(f"_f_{n}").isNotNull() for n in ALERT_COLUMNS])
    reason = F.coalesce(structure, F.when(~F.forall(all_typed, lambda x: x), F.lit("bad_type")))
    df = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return df.select(
        *[c for c in messages.columns],
        "valid",
        "reason",
        *[F.when(F.col("valid"), F.col(f"_f_{n}")).alias(n) for n in ALERT_COLUMNS],
    )


def encode_json(fields: list[tuple[str, Column]], keep_nulls: bool = True) -> Column:
    """One compact single-line JSON object from named columns (text escaped by Spark)."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields]), options)


def encode_ping_value(df: DataFrame) -> Column:
    """The JSON message of a ping row: ``timestamp`` as a string of digits, nulls kept."""
    fields = [
        (n, F.col(n).cast("string") if n == "timestamp" else F.col(n)) for n, _ in PING_FIELDS
    ]
    return encode_json(fields)


def encode_alert_value() -> Column:
    """The compact JSON message of an alert row, fields in alert order."""
    return encode_json([(n, F.col(n)) for n in ALERT_COLUMNS], keep_nulls=False)
