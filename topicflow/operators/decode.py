"""Decode JSON payloads into typed columns and classify bad records.

The payload schema is declared (``topicflow.schemas``); nothing is inferred. Parsing runs
once per record: ``from_json`` sits inside a one-element ``inline`` generator, so filters
on decoded fields cannot be pushed below it and re-run the parser in each predicate.

A record is *bad* when its payload is null, empty or blank, is not valid JSON (malformed
or truncated), or is a JSON value other than an object (array, string, number, ``null``).
``{}`` is a good record with every field null.

Policies for bad records (``on_bad``):

- ``"fail"`` (the default): stop the job with an error naming the first bad record a
  task meets, as a job that cannot decode a message would.
- ``"flag"``: keep every row and add a boolean ``bad`` column.
- ``"drop"``: keep only good rows.
- ``"quarantine"``: same rows as ``"flag"``; callers route them with :func:`split_bad`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow import schemas
from topicflow.operators.columns import add_columns_once

# Strict JSON: no single-quoted strings, no NaN or Infinity.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end"

POLICIES = ("flag", "drop", "fail", "quarantine")

_ASCII_WS = "[ \\t\\n\\x0B\\f\\r]*"
# \z is the absolute end of the text ($ would also match before a final line separator).
_INT_TEXT = f"^{_ASCII_WS}([+-]?[0-9]+){_ASCII_WS}\\z"


def parse_payload(df: DataFrame, schema, value: str = "value", alias: str = "_payload") -> DataFrame:
    """Add struct column ``alias`` holding ``from_json(value)`` under ``schema``.

    The struct is null unless the text is exactly one JSON object. The parser alone would
    stop after the first object and ignore what follows, so the text is parsed as the
    first element of an array that ends with a marker object: anything else in the text
    moves or breaks the marker. The parser output goes through a generator so that it is
    evaluated exactly once.
    """
    element = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    framed = F.concat(F.lit("["), F.col(value), F.lit(',{"' + _END + '":"1"}]'))
    parsed = add_columns_once(df, {"_parsed": F.from_json(framed, T.ArrayType(element), JSON_OPTIONS)})
    items = F.col("_parsed")
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1))[_END] == "1")
    return parsed.withColumn(alias, F.when(whole, F.get(items, F.lit(0)))).drop("_parsed")


def payload_is_bad(alias: str = "_payload") -> Column:
    """True when the payload is not one JSON object."""
    return F.col(alias).isNull()


def strict_int(text) -> Column:
    """Integer value of text that is an optional sign and ASCII digits, after trimming
    ASCII white space, within the 32-bit range; null otherwise."""
    # No match extracts '', which does not cast; an out-of-range number casts to null.
    return F.regexp_extract(text, _INT_TEXT, 1).try_cast("int")


def _apply_policy(df: DataFrame, on_bad: str, describe: Column) -> DataFrame:
    if on_bad not in POLICIES:
        raise ValueError(f"on_bad must be one of {POLICIES}, got {on_bad!r}")
    if on_bad == "drop":
        return df.where(~F.col("bad")).drop("bad")
    if on_bad == "fail":
        guard = F.when(F.col("bad"), F.raise_error(F.concat(F.lit("undecodable record: "), describe)))
        return df.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
    return df


def _position_text() -> Column:
    return F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def decode_logs(df: DataFrame, on_bad: str = "fail", value: str = "value",
                keep=("topic", "partition", "offset")) -> DataFrame:
    """Decode log payloads into ``hostname, namespace, log_type, message, at_timestamp``.

    Every field is text: a JSON string gives its decoded text, any other JSON value its
    JSON text (``12`` gives ``'12'``), and a missing field or JSON null gives null. Field
    names match exactly; other fields are ignored. Bad records have null fields.

    ``keep`` lists input columns carried through (the topic position by default; add
    ``"value"`` to keep the raw payload for a quarantine).
    """
    parsed = parse_payload(df.select(*dict.fromkeys([*keep, value])), schemas.LOG_PAYLOAD, value)
    bad = payload_is_bad()
    fields = [
        F.when(~bad, F.col("_payload")[f]).alias("at_timestamp" if f == "@timestamp" else f)
        for f in schemas.LOG_FIELDS
    ]
    out = parsed.select(*keep, *fields, bad.alias("bad"))
    return _apply_policy(out, on_bad, _position_text())


def decode_users(df: DataFrame, on_bad: str = "fail", value: str = "value",
                 keep=("topic", "partition", "offset")) -> DataFrame:
    """Decode user payloads into typed ``name, age, gender, address``.

    ``name`` and ``address`` are text. ``age`` and ``gender`` accept a JSON integer or a
    string holding one (``28`` and ``"28"`` both give 28; see :func:`strict_int`). A
    record is bad when the payload is bad or when a present, non-null ``age`` or
    ``gender`` is not such an integer; its fields are then null. ``reason`` names the
    first failure found: ``payload``, ``age`` or ``gender`` (null for good records).
    """
    parsed = parse_payload(df.select(*dict.fromkeys([*keep, value])), schemas.USER_PAYLOAD, value)
    p = F.col("_payload")
    # The integer checks feed the flag, the reason and the fields; compute them once.
    checked = add_columns_once(parsed, {"_age": strict_int(p["age"]), "_gender": strict_int(p["gender"])})
    staged = checked.select(
        *keep,
        payload_is_bad().alias("_bad_payload"),
        p["name"].alias("_name"),
        p["address"].alias("_address"),
        "_age",
        "_gender",
        (p["age"].isNotNull() & F.col("_age").isNull()).alias("_bad_age"),
        (p["gender"].isNotNull() & F.col("_gender").isNull()).alias("_bad_gender"),
    )
    reason = (
        F.when(F.col("_bad_payload"), F.lit("payload"))
        .when(F.col("_bad_age"), F.lit("age"))
        .when(F.col("_bad_gender"), F.lit("gender"))
    )
    good = reason.isNull()
    out = staged.select(
        *keep,
        F.when(good, F.col("_name")).alias("name"),
        F.when(good, F.col("_age")).alias("age"),
        F.when(good, F.col("_gender")).alias("gender"),
        F.when(good, F.col("_address")).alias("address"),
        (~good).alias("bad"),
        reason.alias("reason"),
    )
    return _apply_policy(out, on_bad, _position_text())


def split_bad(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a flagged DataFrame into ``(good, bad)``; ``bad`` is dropped from ``good``."""
    return decoded.where(~F.col("bad")).drop("bad"), decoded.where(F.col("bad"))
