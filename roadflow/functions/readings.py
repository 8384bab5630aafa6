"""Decoding and encoding of feed messages.

A message value is JSON text, normally ``{"monitor_id":"0042","speed":"057"}``. A value
is a valid reading when it is a JSON object whose ``monitor_id`` is a JSON string and
whose ``speed`` is a JSON string or JSON integer that, after trimming ASCII white space,
is one or more ASCII digits in 0..2147483647. Key order, spacing and extra keys do not
matter. Everything else is rejected with the first reason that applies:

``malformed``      null, empty, unparsable, or not a JSON object
``missing_id``     monitor_id absent, null or not a JSON string
``missing_speed``  speed absent or null
``bad_speed``      any other speed (decimal, sign, empty, non-ASCII digit, overflow, other type)

The parsing uses Spark's VARIANT type (``try_parse_json``), which keeps each field's JSON
type, so a numeric id or a boolean speed is told apart from a string without regexes over
the raw text. It all runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REASONS = ("malformed", "missing_id", "missing_speed", "bad_speed")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_ASCII_SPACE_EDGES = r"^[ \t\r\n]+|[ \t\r\n]+\z"


# The canonical encoding, decoded without a JSON parser: ids of ASCII digits and speeds of
# at most nine digits (so they always fit an int).
_CANONICAL = r'^\{"monitor_id":"[0-9]{1,64}","speed":"[0-9]{1,9}"\}\z'


# The same fields in other order or spacing, or with the speed as a number or between spaces: read by patterns.
_ID = r'"monitor_id" *: *"[0-9]+"'
_SPEED = r'"speed" *: *(?:" *[0-9]{1,9} *"|0|[1-9][0-9]{0,8})'
_PLAIN = rf'^\{{ *(?:{_ID} *, *{_SPEED}|{_SPEED} *, *{_ID}) *\}}\z'


def is_canonical(value: Column) -> Column:
    return value.rlike(_CANONICAL)


def canonical_monitor_id(value: Column) -> Column:
    return F.substring_index(F.substring(value, 16, 1 << 30), '"', 1)


def canonical_speed(value: Column) -> Column:
    return F.substring_index(F.substring_index(value, '"speed":"', -1), '"', 1).cast("int")


def is_plain(value: Column) -> Column:
    """Whether the value is an object of just a digit id and a speed, which needs no JSON parser."""
    return value.rlike(_PLAIN)


def plain_monitor_id(value: Column) -> Column:
    return F.regexp_extract(value, '"monitor_id" *: *"([0-9]+)', 1)


def plain_speed(value: Column) -> Column:
    return F.regexp_extract(value, '"speed" *: *"? *([0-9]+)', 1).cast("int")


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def parse(value: Column) -> Column:
    """The value as VARIANT (null when it is not one JSON value as a whole).

    The parser ignores what follows a value. Text after it breaks at least one of the two
    wrappings, or makes a second array element.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"r":'), value, F.lit("}")))
    single = computed_once(alone, lambda a: a.isNotNull() & F.try_variant_get(a, "$[1]", "variant").isNull())
    return F.when(single, F.try_variant_get(named, "$.r", "variant"))


def variant_fields(value: Column, v: Column) -> Column:
    """A struct of ``monitor_id``, ``speed`` and ``reason_code`` from a raw value and its parsed VARIANT.

    ``reason_code`` is 0 for a valid reading and ``1 + REASONS.index(reason)`` otherwise;
    ``monitor_id`` and ``speed`` are only meaningful for valid readings. The code is an
    integer so it can ride through hash aggregates as a fixed-width value.
    """
    stripped = F.trim(value, F.lit(" \t\r\n"))
    object_shaped = stripped.startswith("{") & stripped.endswith("}")
    trimmed = F.regexp_replace(F.try_variant_get(v, "$.speed", "string"), _ASCII_SPACE_EDGES, "")
    string_speed = computed_once(trimmed, lambda text: F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int")))
    int_speed = computed_once(F.try_variant_get(v, "$.speed", "bigint"), lambda number: F.when(
        (number >= 0) & (number <= 2147483647) & ~((number == 0) & _minus_zero(value)), number.cast("int")))

    def read(speed_type: Column) -> Column:
        speed = F.when(speed_type == "STRING", string_speed).when(speed_type.isin(*_INTEGER_TYPES), int_speed)
        id_type = F.schema_of_variant(F.try_variant_get(v, "$.monitor_id", "variant"))
        return F.struct(id_type.alias("id_type"), speed_type.alias("speed_type"), speed.alias("speed"))

    def judged(field: Column) -> Column:
        code = (F.when(value.isNull() | v.isNull() | ~object_shaped, F.lit(1))
                .when(field["id_type"].isNull() | (field["id_type"] != "STRING"), F.lit(2))
                .when(field["speed_type"].isNull() | (field["speed_type"] == "VOID"), F.lit(3))
                .when(field["speed"].isNull(), F.lit(4))
                .otherwise(F.lit(0)))
        return F.struct(F.try_variant_get(v, "$.monitor_id", "string").alias("monitor_id"),
                        field["speed"].alias("speed"), code.alias("reason_code"))

    speed_type = F.schema_of_variant(F.try_variant_get(v, "$.speed", "variant"))
    return computed_once(computed_once(speed_type, read), judged)


def _minus_zero(value: Column) -> Column:
    """Whether the message's own speed, which parsed to the number 0, was written as -0.

    Parsing loses the sign, so the few texts with a number -0 anywhere are parsed again with -1 in its place.
    """
    zero = r"(:\s*)-0(?=\s*[,}])"
    changed = F.try_variant_get(F.try_parse_json(F.regexp_replace(value, zero, "$1-1")), "$.speed", "bigint")
    return F.when(value.rlike(zero), F.coalesce(changed < 0, F.lit(False))).otherwise(F.lit(False))


def decoded_fields(value: Column) -> Column:
    """The fields of :func:`variant_fields` for a raw value, which is parsed once."""
    return computed_once(F.struct(value.alias("text"), parse(value).alias("parsed")),
                         lambda message: variant_fields(message["text"], message["parsed"]))


def reason_name(code) -> Column:
    """The reason text of a reason code (null for 0, a valid reading)."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c > 0, F.element_at(F.array(*[F.lit(r) for r in REASONS]), c))


def encode_reading(monitor_id, speed) -> Column:
    """Canonical feed text: ``{"monitor_id":"<id>","speed":"<speed, 3+ digits>"}``.

    The speed is zero-padded to at least three digits (57 gives "057", 1234 gives "1234").
    ``to_json`` escapes the id as JSON requires; ids of ASCII digits need no escapes and go without it.
    """
    mid = F.col(monitor_id) if isinstance(monitor_id, str) else monitor_id
    spd = F.col(speed) if isinstance(speed, str) else speed
    plain = F.concat(F.lit('{"monitor_id":"'), mid, F.lit('","speed":"'), F.lpad(spd.cast("string"), 3, "0"), F.lit('"}'))
    return (F.when(mid.rlike(r"^[0-9]+\z") & spd.between(0, 999), plain)
            .otherwise(F.to_json(F.struct(mid.alias("monitor_id"), pad_digits(spd, 3).alias("speed")))))


def pad_digits(value, digits: int) -> Column:
    """Zero-pad an integer to at least ``digits`` digits; longer values are kept whole."""
    col = F.col(value) if isinstance(value, str) else value
    return F.format_string(f"%0{digits}d", col)
