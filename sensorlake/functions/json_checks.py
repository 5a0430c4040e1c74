"""Checks on message text: UTF-8 and JSON well-formedness, evaluated by Spark's JSON parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.util import as_col

# Strict JSON: only double-quoted strings; NaN, Infinity and -Infinity are numbers.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}

# An end marker placed after the document inside a wrapping object. Spark's
# parser stops after the first complete value, so a document followed by
# anything never reaches the marker. It starts with U+0000, which no document
# of this project carries.
_END_MARK = "\u0000sensorlake-end"
_END_JSON = '"\\u0000sensorlake-end"'
_END_FIELD = "_sl_end"
_QUOTED = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def message_text(value) -> Column:
    """Message bytes as text, or null when the bytes are not valid UTF-8."""
    text = as_col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _common_numbers(text: Column) -> Column:
    """``text``, or null when it holds an infinity as only Spark's parser reads it: ``+INF``, ``-INF`` or ``+Infinity``."""
    outside = F.regexp_replace(text, _QUOTED, "")
    return F.when(~((text.contains("INF") | text.contains("+Inf")) & outside.rlike(r"[+-]INF|\+Infinity")), text)


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit('{"m":'), _common_numbers(text), F.lit(',"e":' + _END_JSON + "}"))


def is_json_document(text) -> Column:
    """True when ``text`` is exactly one complete JSON value, white space around it allowed.

    Any JSON type counts (object, array, string, number, true, false, null);
    NaN, Infinity and -Infinity count as numbers. Empty text, bare words, truncated or
    trailing text are false, and so is a null. The text is read as the first of
    two array elements, so text that holds more than one value gives more.
    """
    probe = F.from_json(F.concat(F.lit("["), _common_numbers(as_col(text)), F.lit("," + _END_JSON + "]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(probe) == 2) & (F.get(probe, 1) == F.lit(_END_MARK)), F.lit(False))


def is_json_object(text) -> Column:
    """True when ``text`` is exactly one complete JSON object.

    A complete JSON document whose first non-blank character is ``{`` is an
    object, so one parse suffices.
    """
    text = as_col(text)
    return is_json_document(text) & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def parse_wrapped_document(text, schema: str, options: dict | None = None) -> Column:
    """Parse ``text`` with ``schema`` inside the end-marker wrapper: a struct of ``m`` and ``e``.

    Select this once as a column, then take ``document_value`` of it: Spark
    does not share one parse between several conditional expressions.
    ``options`` add JSON reader options such as ``timeZone``.
    """
    return F.from_json(
        _wrapped(as_col(text)), f"struct<m: {schema}, e: string>", {**STRICT_JSON, **(options or {})}
    )


def document_value(parsed) -> Column:
    """The parsed document of ``parse_wrapped_document`` when it was exactly one complete document; else null."""
    parsed = as_col(parsed)
    return F.when(parsed["e"] == F.lit(_END_MARK), parsed["m"])


def parse_single_object(text, schema: T.StructType, options: dict | None = None) -> Column:
    """Parse ``text`` with ``schema`` as the first of two array elements; the second holds the end marker.

    Text that holds more or less than one value gives more elements, or none.
    Select this once as a column, then take ``single_object`` of it.
    """
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END_FIELD, T.StringType())]))
    listed = F.concat(F.lit("["), _common_numbers(as_col(text)), F.lit(f',{{"{_END_FIELD}":{_END_JSON}}}]'))
    return F.from_json(listed, elements, {**STRICT_JSON, **(options or {})})


def single_object(parsed) -> Column:
    """The object of ``parse_single_object`` when the text was exactly one complete JSON object; else null."""
    parsed = as_col(parsed)
    ended = F.get(parsed, 1)[_END_FIELD] == F.lit(_END_MARK)
    return F.when((F.size(parsed) == 2) & ended, F.get(parsed, 0))
