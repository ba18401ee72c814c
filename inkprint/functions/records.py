"""Strict parsing of the JSON records that producers write to the detector's input directory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_SCHEMA = "text string, label int, source_model string, generation_method string"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(payload: Column) -> Column:
    """Check whether the payload is exactly one valid JSON object.

    Spark's parsers stop after the first value, so they accept trailing garbage. To detect it, the
    payload is wrapped in an array, where it must be followed directly by a sentinel element.
    The payload cannot forge the sentinel, because the sentinel contains the payload's own hash.
    """
    checksum = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["), payload, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )
    elements = F.from_json(
        wrapped, "array<struct<_seal: bigint>>", _STRICT_JSON_OPTIONS
    )
    return F.get(elements, 1)["_seal"].eqNullSafe(checksum) & payload.rlike(r"\A\s*\{")


def parse_record_fields(payload: Column) -> Column:
    """Parse a valid payload into a ``RECORD_SCHEMA`` struct.

    Missing fields and labels that are not 32-bit integers become null. A non-string value in a
    string field is returned as its JSON text.
    """
    return F.from_json(payload, RECORD_SCHEMA, _STRICT_JSON_OPTIONS)


def has_string_text(payload: Column, text: Column) -> Column:
    """Check whether the parsed ``text`` field was a JSON string in the payload.

    The payload only needs to be parsed again if the text starts like a non-string JSON value.
    """
    dtype = F.schema_of_variant(
        F.from_json(payload, "text variant", _STRICT_JSON_OPTIONS)["text"]
    )
    return text.isNotNull() & (
        ~text.rlike(r"\A(?:[\[{\d-]|true|false)") | dtype.eqNullSafe("STRING")
    )
