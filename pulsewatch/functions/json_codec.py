"""Strict JSON decoding of topic values, as JVM-side column expressions.

Values on the topics are untrusted text. A value *decodes* only if the whole
text is one JSON value (RFC 8259, blanks around it allowed) and, for the
tables, an object whose fields have the declared types. Spark's
``try_parse_json`` rejects malformed JSON but stops after the first complete
value, so ``{"a":1} x`` would pass. We therefore parse the text wrapped as an
array element and as an object member: trailing text after a complete value
can make at most one of the two wrappings valid (an array needs ``,``
or ``]`` next, a member list needs ``,`` or ``}``, and after a ``,`` an array
needs a value where a member list needs a quoted name followed by ``:``).

All checks use the variant type, so no Python runs per row. The builders
take the parsed variant as a column: materialize :func:`strict_json` once
per row (see :mod:`pulsewatch.operators.records`) so it is not re-parsed for
every test.
Call :func:`pulsewatch.session.prepare` first so repeated names are accepted
(last one wins).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch.functions.util import as_col

# Decoding outcomes of a raw value, in the order they are tested.
OUTCOME_NULL = "null"
OUTCOME_NOT_JSON = "not_json"
OUTCOME_NOT_OBJECT = "not_object"
OUTCOME_BAD_FIELD = "bad_field"
OUTCOME_DECODED = "decoded"


def strict_json(value) -> Column:
    """Variant of the value if the whole text is exactly one JSON value, else NULL.

    Two parses: the text as an array element and as an object member; the
    value is read back from the member. The result is wrapped in an
    always-true condition on ``spark_partition_id()``, which is
    non-deterministic to the optimizer: that keeps it from copying the
    parse into every filter and expression that uses the result, so each
    value is parsed once per row.
    """
    v = as_col(value)
    as_element = F.try_parse_json(F.concat(F.lit("["), v, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"_":'), v, F.lit("}")))
    parsed = F.when(as_element.isNotNull(), F.try_variant_get(as_member, "$._", "variant"))
    return F.when(F.spark_partition_id() >= 0, parsed)


def variant_type(variant: Column) -> Column:
    """Spark type name of a variant value ('OBJECT<...>', 'STRING', 'BIGINT', 'VOID' for null)."""
    return F.schema_of_variant(variant)


def is_object(variant: Column) -> Column:
    return F.coalesce(variant_type(variant).startswith("OBJECT"), F.lit(False))


def field(variant: Column, name: str) -> Column:
    """Raw variant of a top-level field; SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def _field_is_string_or_null(variant: Column, name: str) -> Column:
    t = variant_type(field(variant, name))
    return t.isNull() | t.isin("STRING", "VOID")


def _field_is_int64_or_null(variant: Column, name: str) -> Column:
    # Integer literals within 64 bits are stored as integers; fractions and
    # exponents become DECIMAL or DOUBLE, larger integers DECIMAL.
    t = variant_type(field(variant, name))
    return t.isNull() | t.isin("BIGINT", "VOID")


def outcome_of(value, parsed: Column, string_fields: tuple[str, ...], int_fields: tuple[str, ...]) -> Column:
    """Decoding outcome of a raw value, given its :func:`strict_json` variant."""
    v = as_col(value)
    fields_ok = F.lit(True)
    for name in string_fields:
        fields_ok = fields_ok & _field_is_string_or_null(parsed, name)
    for name in int_fields:
        fields_ok = fields_ok & _field_is_int64_or_null(parsed, name)
    return (
        F.when(v.isNull(), F.lit(OUTCOME_NULL))
        .when(parsed.isNull(), F.lit(OUTCOME_NOT_JSON))
        .when(~is_object(parsed), F.lit(OUTCOME_NOT_OBJECT))
        .when(~fields_ok, F.lit(OUTCOME_BAD_FIELD))
        .otherwise(F.lit(OUTCOME_DECODED))
    )


# Event records: {"type": str, "message": str, "timestamp": epoch ms}.
EVENT_STRING_FIELDS = ("type", "message")
EVENT_INT_FIELDS = ("timestamp",)
# Declared defaults of the events table for absent or null fields.
EVENT_DEFAULTS = {"type": "", "message": "", "timestamp": -1}

# Alert records: {"key": str, "alert": str, "timestamp": epoch ms}; no defaults.
ALERT_STRING_FIELDS = ("key", "alert")
ALERT_INT_FIELDS = ("timestamp",)


def string_field(value, name: str) -> Column:
    """A string field of a JSON object text (NULL if absent, null or the text does not decode)."""
    return F.try_variant_get(F.try_parse_json(as_col(value)), f"$.{name}", "string")


def long_field(value, name: str) -> Column:
    return F.try_variant_get(F.try_parse_json(as_col(value)), f"$.{name}", "bigint")


def may_contain_text(value, word: str) -> Column:
    """Cheap pre-filter: can a string inside this JSON text equal ``word`` ignoring case?

    Only if the raw text contains the word in some case, or uses a ``\\u``
    escape (the one JSON escape that can spell letters). No non-ASCII letter
    lower-cases to an ASCII one, so the test never drops a match; it lets
    rules that look for one event type skip parsing every other record.
    ``word`` must be lower-case ASCII letters.
    """
    v = as_col(value)
    return F.lower(v).contains(word) | v.contains("\\u")


_INT_TEXT = r"^[\s]*([+-]?[0-9]+)[\s]*$"


def int_like(variant_value: Column) -> Column:
    """A JSON value converted the way Python's ``int()`` converts a parsed value.

    Integers as they are (within 64 bits); numbers with a fraction or exponent
    truncated toward zero; ``true``/``false`` as 1/0; a string of optional
    blanks, an optional sign and decimal digits. NULL for anything else.
    """
    t = variant_type(variant_value)
    as_text = F.try_variant_get(variant_value, "$", "string")
    digits = F.regexp_extract(as_text, _INT_TEXT, 1)
    number = F.try_variant_get(variant_value, "$", "double")
    return (
        F.when(t == "BIGINT", F.try_variant_get(variant_value, "$", "bigint"))
        .when(t.startswith("DECIMAL"), F.try_variant_get(variant_value, "$", "decimal(38,18)").try_cast("bigint"))
        .when((t == "DOUBLE") | (t == "FLOAT"), F.when(F.abs(number) < 2.0**63, number.try_cast("bigint")))
        .when(t == "BOOLEAN", F.try_variant_get(variant_value, "$", "boolean").cast("bigint"))
        .when((t == "STRING") & (digits != ""), digits.try_cast("bigint"))
    )


def object_field_int(parsed: Column, field_name: str) -> Column:
    """``int(obj[field])`` of a parsed value, NULL when it is not an object or the conversion fails.

    ``parsed`` should be a column holding :func:`strict_json` (materialize it
    once with ``withColumn``; the expression references it several times).
    """
    obj = F.when(is_object(parsed), parsed)
    return int_like(field(obj, field_name))
