"""Decoding topic payloads into events, encoding events back, and validation.

Payloads are UTF-8 JSON objects ``{"ip", "action", "port", "ts"}``. Decoding
never drops a record: anything that is not a JSON object gives NULL fields,
and a field of the wrong JSON type gives NULL for that field only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.functions.columns import event_time
from authwatch.functions.schema import (
    ACTION_MAX,
    ALERT_IP_MAX,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    MAX_AHEAD_SECONDS,
)

# Raw control characters inside strings (a tab-padded address) are read as
# part of the string: such a payload is a dirty record, not a broken one.
JSON_OPTIONS = {"allowUnquotedControlChars": "true", "allowSingleQuotes": "false"}

# The number an "ip" field holds, as written.
_IP_NUMBER = r'"ip"\s*:\s*(-?[0-9][0-9.eE+-]*)'
_END = '{"end":true}'


def _payload_text(value: str | Column) -> Column:
    """The payload as text; NULL if it cannot be exactly one JSON object.

    The reader stops at the end of the first object, but text after it makes the payload invalid.
    A payload with one closing brace, at its end, has none. Any other must be a list's only item before the end mark.
    """
    c = F.col(value) if isinstance(value, str) else value
    text = c.cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f",{_END}]")), "array<struct<end: boolean>>", JSON_OPTIONS)
    single = (F.size(items) == 2) & F.get(items, F.lit(1))["end"]
    return F.when(text.rlike(r"^[^}]*+\}\s*$"), text).when(text.rlike(r"\}\s*$") & single, text)


def decode(raw: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """Decode ``value`` into ``ip, action, port, ts, event_time``.

    ``keep`` names transport columns to carry along (for example ``record_id``
    or ``broker_time``); the payload itself is dropped. Works on batch and
    streaming input alike.

    Each payload is parsed exactly once. The parse runs inside a generator
    (``inline`` of a one-element array), which the optimizer cannot see
    through: reading the fields straight off ``from_json`` would let it split
    the parse into one per field, and a later filter on a decoded field would
    be pushed below the projection and parse the payload a second time.
    """
    keep = keep or []
    text = _payload_text(value)
    parsed = raw.select(*keep, text.alias("_payload"), F.inline(F.array(F.from_json(text, EVENT_SCHEMA, JSON_OPTIONS))))
    ts = F.col("ts")
    non_finite = F.isnan(ts) | ts.isin(float("inf"), float("-inf"))
    # The reader turns the strings "NaN" and "Infinity" into numbers too, but only a JSON number is a valid time.
    # Read as text, the number keeps quotes that a string loses.
    as_text = F.from_json("_payload", "ts string", JSON_OPTIONS)["ts"]
    ts = F.when(non_finite & ~as_text.startswith('"'), F.lit(None).cast("double")).otherwise(ts)
    # The reader rewrites a fraction or an exponent (12.50 as 12.5); the payload has its digits.
    digits = F.filter(F.regexp_extract_all("_payload", F.lit(_IP_NUMBER)), lambda d: d.try_cast("double") == F.col("ip").try_cast("double"))
    rewritten = F.col("ip").rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$")
    ip = F.when(rewritten, F.coalesce(F.get(digits, F.lit(0)), "ip")).otherwise(F.col("ip"))
    fields = [ip.alias("ip"), F.col("action"), F.col("port"), ts.alias("ts")]
    return parsed.select(*keep, *fields).withColumn("event_time", event_time("ts"))


_CHECKED_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("_bad", T.StringType())])
_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS] + [T.StructField("_bad", T.StringType())])


def undecodable(value: str | Column = "value") -> Column:
    """True when the payload cannot be read as a JSON object at all.

    Spark's reader marks a record it could not fully convert in a corrupt-record
    field. When no event field survived, the payload is parsed once more with
    every field as text, which accepts any JSON value: if that fails too, the
    payload was not a well-formed object (bad syntax, a top-level array or
    scalar). Only rows with no decoded field reach the second parse.
    """
    text = _payload_text(value)
    opts = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_bad"}
    checked = F.from_json(text, _CHECKED_SCHEMA, opts)
    as_text = F.from_json(text, _TEXT_SCHEMA, opts)
    no_field = checked["ip"].isNull() & checked["action"].isNull() & checked["port"].isNull() & checked["ts"].isNull()
    text_failed = as_text.isNull() | (
        as_text["_bad"].isNotNull()
        & as_text["ip"].isNull()
        & as_text["action"].isNull()
        & as_text["port"].isNull()
        & as_text["ts"].isNull()
    )
    return text.isNull() | checked.isNull() | (no_field & checked["_bad"].isNotNull() & text_failed)


def may_hold_text(value: str | Column, text: str) -> Column:
    """Cheap pre-filter: False only for payloads whose decoded fields cannot equal ``text``.

    A JSON string equals ``text`` after decoding only if the raw payload holds
    ``text`` itself or writes some character as a ``\\u`` escape, so every
    other payload can skip the JSON parse. Use it before ``decode`` when a
    detector needs one exact field value.
    """
    raw = _payload_text(value)
    return raw.contains(text) | raw.contains("\\u")


def timed(events: DataFrame, broker_time: str | None = "broker_time", max_ahead_seconds: int = MAX_AHEAD_SECONDS) -> DataFrame:
    """Events the detectors count: a known event time not far ahead of the broker.

    Without ``broker_time`` only the NULL check applies.
    """
    cond = F.col("event_time").isNotNull()
    if broker_time is not None:
        cond = cond & (F.col("event_time") <= F.col(broker_time) + F.expr(f"INTERVAL {int(max_ahead_seconds)} SECONDS"))
    return events.where(cond)


def encode(events: DataFrame, skip_empty: bool = True) -> DataFrame:
    """Events as UTF-8 JSON payload bytes in the topic's wire format.

    NULL fields are left out of the object; with ``skip_empty`` rows whose four
    fields are all NULL produce no record.
    """
    if skip_empty:
        any_field = F.col(EVENT_FIELDS[0]).isNotNull()
        for name in EVENT_FIELDS[1:]:
            any_field = any_field | F.col(name).isNotNull()
        events = events.where(any_field)
    return events.select(F.to_json(F.struct(*EVENT_FIELDS)).cast("binary").alias("value"))


# Quarantine reasons in the order they are checked.
QUARANTINE_REASONS = [
    "undecodable",
    "no_ip",
    "no_action",
    "bad_time",
    "future_time",
    "long_ip",
    "long_action",
]


def quarantine(raw: DataFrame, max_ahead_seconds: int = MAX_AHEAD_SECONDS) -> DataFrame:
    """Decode topic records and give each the first failing check as ``reason``.

    Returns ``record_id, ip, action, event_time, quarantined, reason, value``
    (the raw payload is kept for the quarantine folder). Case and padding are
    not checked; lengths count characters.
    """
    events = decode(raw, keep=["record_id", "broker_time", "value"])
    all_null = F.col("ip").isNull() & F.col("action").isNull() & F.col("port").isNull() & F.col("ts").isNull()
    ahead = F.col("event_time") > F.col("broker_time") + F.expr(f"INTERVAL {int(max_ahead_seconds)} SECONDS")
    reason = (
        F.when(all_null & undecodable("value"), F.lit("undecodable"))
        .when(F.col("ip").isNull() | (F.col("ip") == ""), F.lit("no_ip"))
        .when(F.col("action").isNull(), F.lit("no_action"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(ahead, F.lit("future_time"))
        .when(F.length("ip") > ALERT_IP_MAX, F.lit("long_ip"))
        .when(F.length("action") > ACTION_MAX, F.lit("long_action"))
    )
    return events.select(
        "record_id",
        "ip",
        "action",
        "event_time",
        reason.isNotNull().alias("quarantined"),
        reason.alias("reason"),
        "value",
    )
