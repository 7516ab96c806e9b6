"""Column expressions that validate and decode sensor JSON payloads.

Every check runs in the JVM on built-in functions: ``try_parse_json`` keeps
the JSON type of each field (number, string, boolean, null, ...), which the
two parsing profiles need; ``json_object_keys`` lists top-level field names,
repeats included; and wrapping the text in brackets and asking for the array
length, alone and with another element after it, rejects trailing content.

A payload decodes to ``id int, event_time timestamp, temperature double,
humidity double`` plus ``reason``: null for an accepted payload, else the
first rejection reason that applies, in this order:

``not_utf8``, ``not_json``, ``not_object``, ``unknown_field`` (strict only),
``bad_event_time``, ``bad_id``, ``bad_number``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timefmt import parse_wire_time

# The four payload fields a sensor sends.
PAYLOAD_FIELDS = ("id", "event_time", "temperature", "humidity")

# Rejection reasons, in the order they are tested.
REASONS = (
    "not_utf8",
    "not_json",
    "not_object",
    "unknown_field",
    "bad_event_time",
    "bad_id",
    "bad_number",
)

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer written as text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

_DAY = r"((0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8])|(0[13-9]|1[0-2])-(29|30)|(0[13578]|1[02])-31)"
_TIME = rf'"[12][0-9]{{3}}-{_DAY} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"'
_WHOLE = r"-?(0|[1-9][0-9]{0,8})"
_FIELD = rf' *("id" *: *({_WHOLE}|null)|"event_time" *: *{_TIME}|"(temperature|humidity)" *: *({_WHOLE}(\.[0-9]{{1,9}})?|null)) *'
# Four payload fields with ordinary values and nothing else.
ORDINARY_TEXT = rf"\A\{{{_FIELD}(,{_FIELD}){{3}}\}}\z"


@dataclass(frozen=True)
class PayloadRules:
    """How strictly a payload is read.

    strict:  only the four fields are allowed; whole-second times; absent or
             null numbers become 0; an id given as text must be an integer.
    lenient: other fields are ignored; times may carry 1-3 fraction digits;
             absent or null values stay null; an id given as text may be any
             decimal number and is truncated.
    """

    name: str
    strict: bool

    @property
    def allow_millis(self) -> bool:
        return not self.strict


STRICT = PayloadRules("strict", strict=True)
LENIENT = PayloadRules("lenient", strict=False)


def _field_json(var: Column, name: str) -> Column:
    """JSON text of one top-level field (``null`` for a JSON null), or SQL
    null when the field is absent. Its first character tells the JSON type."""
    return F.to_json(F.try_variant_get(var, f"$.{name}", "variant"))


def _one_value(text: Column) -> Column:
    """Whether ``text`` is a single JSON value with nothing after it.

    As the only element of an array it gives one element, and two when another
    follows; text that closes the array early fails one of the two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def _known_fields(text: Column, var: Column) -> Column:
    """The payload fields of an object that does not parse as a whole.

    A name repeated inside an ignored field makes the variant parser give up;
    here only the payload's own fields are parsed. ``bad`` is set for text that
    is not JSON.
    """
    schema = ", ".join(f"{name} variant" for name in PAYLOAD_FIELDS) + ", bad string"
    options = {"columnNameOfCorruptRecord": "bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.when(var.isNull(), F.from_json(text, schema, options))


def _id_in_range(d: Column) -> Column:
    return (d > F.lit(-2147483649.0)) & (d < F.lit(2147483648.0))


def decode_payload(df: DataFrame, rules: PayloadRules, value_col: str = "msg_value", keep: Sequence[str] = ()) -> DataFrame:
    """Decode a binary payload column of ``df`` into reading columns.

    Returns ``keep`` columns plus ``id``, ``event_time``, ``temperature``,
    ``humidity`` and ``reason``; values are set only when ``reason`` is null.
    The work is split into successive projections so each JSON parse runs
    once per row and the generated code stays small.
    """
    c = F.col
    msg = c(value_col)
    text = msg.cast("string")
    kept = [c(k) for k in keep]
    parsed = df.select(
        *kept,
        msg.isNull().alias("_null"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("_utf8"),
        F.try_parse_json(text).alias("_var"),
        F.json_object_keys(text).alias("_keys"),
        _known_fields(text, F.try_parse_json(text)).alias("_own"),
        _one_value(text).alias("_single"),
    )
    var, keys = c("_var"), c("_keys")
    fields = parsed.select(
        *kept,
        "_null",
        "_utf8",
        "_single",
        (var.isNotNull() | (keys.isNotNull() & c("_own").isNotNull() & c("_own.bad").isNull())).alias("_parsed"),
        keys.isNotNull().alias("_object"),
        F.coalesce(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(False)).alias("_repeated"),
        F.coalesce(
            F.size(F.array_except(keys, F.array(*[F.lit(k) for k in PAYLOAD_FIELDS]))) > F.lit(0), F.lit(False)
        ).alias("_unknown"),
        *[
            F.when(var.isNotNull(), _field_json(var, name)).otherwise(F.to_json(c(f"_own.{name}"))).alias(f"_j_{name}")
            for name in PAYLOAD_FIELDS
        ],
    )

    # A JSON string's text starts with a quote, a JSON number's with a digit
    # or minus. Digits, signs, dots, colons and spaces are never escaped, so
    # a string that holds a number or a time is its text without the quotes.
    def text_body(name: str) -> Column:
        j = c(f"_j_{name}")
        return F.when(j.startswith('"'), F.expr(f"substring(_j_{name}, 2, length(_j_{name}) - 2)"))

    def is_number(name: str) -> Column:
        return c(f"_j_{name}").rlike(r"^-?[0-9]")

    def absent(name: str) -> Column:
        return c(f"_j_{name}").isNull() | (c(f"_j_{name}") == F.lit("null"))

    def number(name: str, text_rule: str) -> Column:
        body = text_body(name)
        return F.when(is_number(name), c(f"_j_{name}").try_cast("double")).when(
            body.rlike(text_rule), body.try_cast("double")
        )

    id_rule = INTEGER_TEXT if rules.strict else DECIMAL_TEXT
    values = fields.select(
        *kept,
        "_null",
        "_utf8",
        "_single",
        "_parsed",
        "_object",
        "_repeated",
        "_unknown",
        parse_wire_time(text_body("event_time"), allow_millis=rules.allow_millis).alias("_time"),
        number("id", id_rule).alias("_n_id"),
        number("temperature", DECIMAL_TEXT).alias("_n_temperature"),
        number("humidity", DECIMAL_TEXT).alias("_n_humidity"),
        absent("id").alias("_absent_id"),
        absent("temperature").alias("_absent_temperature"),
        absent("humidity").alias("_absent_humidity"),
    )

    id_ok = c("_absent_id") | (c("_n_id").isNotNull() & _id_in_range(c("_n_id")))
    temp_ok = c("_absent_temperature") | c("_n_temperature").isNotNull()
    hum_ok = c("_absent_humidity") | c("_n_humidity").isNotNull()
    is_json = c("_single") & (c("_parsed") | c("_repeated"))
    reason = (
        F.when(~c("_null") & ~c("_utf8"), F.lit("not_utf8"))
        .when(c("_null") | ~is_json, F.lit("not_json"))
        .when(~c("_object") | c("_repeated"), F.lit("not_object"))
    )
    if rules.strict:
        reason = reason.when(c("_unknown"), F.lit("unknown_field"))
    reason = (
        reason.when(c("_time").isNull(), F.lit("bad_event_time"))
        .when(~id_ok, F.lit("bad_id"))
        .when(~(temp_ok & hum_ok), F.lit("bad_number"))
    )
    judged = values.withColumn("reason", reason)
    ok = c("reason").isNull()

    def value(name: str, zero) -> Column:
        v = c(f"_n_{name}")
        if rules.strict:
            v = F.when(c(f"_absent_{name}"), F.lit(zero)).otherwise(v)
        return F.when(ok, v)

    return judged.select(
        *kept,
        value("id", 0).cast("int").alias("id"),
        F.when(ok, c("_time")).alias("event_time"),
        value("temperature", 0.0).cast("double").alias("temperature"),
        value("humidity", 0.0).cast("double").alias("humidity"),
        "reason",
    )


def ordinary(msg_value: Column) -> Column:
    """Whether a payload is plainly one that all rules accept, told without parsing it as JSON.

    True only for the four fields in any order, each once, with usual values.
    Others, some of which are accepted too, need ``decode_payload``.
    """
    text = msg_value.cast("string")
    every = text.rlike(ORDINARY_TEXT)
    for name in PAYLOAD_FIELDS:
        every = every & text.contains(f'"{name}"')
    return F.coalesce(every, F.lit(False))


def field_names(msg_value: Column) -> Column:
    """Sorted, comma-joined top-level field names of a UTF-8 JSON object.

    Repeated names are listed once; the empty object gives ``""``. Null for
    anything that is not valid UTF-8 text holding one JSON object.
    """
    text = msg_value.cast("string")
    utf8_ok = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    var = F.try_parse_json(text)
    keys = F.json_object_keys(text)
    own = _known_fields(text, var)
    repeated_key = F.coalesce(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(False))
    is_json = var.isNotNull() | repeated_key | (own.isNotNull() & own["bad"].isNull())
    is_object = _one_value(text) & keys.isNotNull() & is_json
    return F.when(
        msg_value.isNotNull() & utf8_ok & is_object,
        F.array_join(F.array_sort(F.array_distinct(keys)), ","),
    )
