"""Decoding event payloads: strict JSON, one object per file, an item required.

A payload is a valid event when its whole text, with JSON white space around
it, is exactly one standard JSON object whose ``event_id`` is a string or a
number. Decoding is built from Spark's variant functions, so it runs in the
JVM with no Python in the plan.

``try_parse_json`` is strict about the value it reads (no single quotes, NaN,
byte-order mark, raw control characters or truncation) but ignores anything
after the first complete value. Two wrapped parses close that gap:

* ``[`` + payload + ``]`` must be an array of exactly one element. Text after
  the value that starts with anything but ``]`` either breaks the parse or
  adds elements.
* ``{"k":`` + payload + ``}`` must parse as well, which rules out text after
  the value that starts with ``]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inclusive range of epoch seconds accepted as an event time (1970-01-01 to 2099-12-31 UTC).
MIN_EVENT_SECOND = 0
MAX_EVENT_SECOND = 4102444799

# Validation outcomes; a file gets the first reason that applies, in this order.
REASON_UNPARSABLE = "unparsable"
REASON_NOT_OBJECT = "not_object"
REASON_NO_ITEM = "no_item"
REASON_BAD_ITEM = "bad_item"
OUTCOME_VALID = "valid"

DECODED_COLUMNS = ("parsed", "item", "message_id", "event_type", "event_ts", "reason")

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_JSON_WHITESPACE = " \t\r\n"


def _string_or_null(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def _pin(df: DataFrame, keep: list[str], **named: Column) -> DataFrame:
    """Evaluate ``named`` once per row and expose them as columns.

    The expressions are produced by a one-row generator, which Catalyst does
    not inline into later filters or projections, so an expensive parse is
    evaluated once however many columns and predicates use its result.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in named.items()]))))


def decode_events(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the decoded event columns to a DataFrame holding a payload column.

    Added: ``parsed`` (exactly one JSON value), ``item``, ``message_id``,
    ``event_type``, ``event_ts`` (timestamp), ``event_ts_seconds`` (bigint) and
    ``reason`` (null for a valid event, else the first failed rule). An
    ``event_id`` that is a number becomes its JSON text, in which a fraction keeps
    its point: 7 gives "7", 7.0 gives "7.0" and 100.00 gives "100.0". Fractions are read
    in double precision; one too large for it gives "Infinity". Of a repeated key the last value counts, for which
    the session's ``spark.sql.variant.allowDuplicateKeys`` is turned on.
    Values are never trimmed or case-folded.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    p = F.col(payload)
    cols = df.columns
    staged = _pin(df, cols, __wrapped=F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))))
    elements = F.try_variant_get("__wrapped", "$", "array<variant>")
    single = F.col("__wrapped").isNotNull() & (F.size(elements) == 1)
    closed = F.try_parse_json(F.concat(F.lit('{"k":'), p, F.lit("}"))).isNotNull()
    parsed = F.when(single, closed).otherwise(F.lit(False))
    first_char = F.substring(F.ltrim(p, F.lit(_JSON_WHITESPACE)), 1, 1)
    staged = _pin(
        staged, cols,
        parsed=parsed,
        __obj=F.when(parsed & (first_char == F.lit("{")), elements.getItem(0)),
    )
    staged = _pin(
        staged, cols + ["parsed"],
        __is_object=F.col("__obj").isNotNull(),
        __eid=F.try_variant_get("__obj", "$.event_id", "variant"),
        __mid=F.try_variant_get("__obj", "$.message_id", "variant"),
        __etype=F.try_variant_get("__obj", "$.event_type", "variant"),
        __ts=F.try_variant_get("__obj", "$.timestamp", "variant"),
    )
    eid_kind = F.schema_of_variant("__eid")
    is_number = eid_kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | eid_kind.startswith("DECIMAL")
    item = F.when(eid_kind == F.lit("STRING"), F.try_variant_get("__eid", "$", "string")).when(
        is_number, F.replace(F.from_json(p, "event_id string").getField("event_id"), F.lit('"'))
    )
    ts_num = F.when(F.schema_of_variant("__ts").isin(*_INTEGER_KINDS), F.try_variant_get("__ts", "$", "bigint"))
    ts_seconds = F.when(ts_num.between(MIN_EVENT_SECOND, MAX_EVENT_SECOND), ts_num)
    reason = (
        F.when(~F.col("parsed"), F.lit(REASON_UNPARSABLE))
        .when(~F.col("__is_object"), F.lit(REASON_NOT_OBJECT))
        .when(eid_kind.isNull() | (eid_kind == F.lit("VOID")), F.lit(REASON_NO_ITEM))
        .when(item.isNull(), F.lit(REASON_BAD_ITEM))
    )
    decoded = _pin(
        staged, cols + ["parsed"],
        item=item,
        message_id=_string_or_null(F.col("__mid")),
        event_type=_string_or_null(F.col("__etype")),
        event_ts_seconds=ts_seconds,
        reason=reason,
    )
    return decoded.select(
        *cols, "parsed", "item", "message_id", "event_type",
        F.timestamp_seconds("event_ts_seconds").alias("event_ts"), "event_ts_seconds", "reason",
    )


def outcome(reason: Column) -> Column:
    """``valid`` for an accepted event, else its reject reason."""
    return F.coalesce(reason, F.lit(OUTCOME_VALID))


def parse_single_json(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one standard JSON value, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    closed = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return F.when((F.size(elements) == 1) & closed, elements.getItem(0))
