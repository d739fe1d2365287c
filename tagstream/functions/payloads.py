"""Column expressions that read message payloads and JSON text.

A payload is valid JSON text for our purposes only when it is one JSON object
and nothing else.  Spark's JSON readers stop after the first value, so
:func:`parse_fields` puts the text into an array before a closing mark that
depends on the text: only one object on its own leaves exactly the two of them.
Top-level fields are parsed as VARIANT so that an absent key (SQL NULL) can be
told apart from a JSON null (a variant null) and a string from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON's own white space, allowed around a top-level value.
_JSON_WS = r"[ \t\n\r]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_string(value: Column | str) -> Column:
    """Payload bytes as a string, without validation (see :func:`is_utf8`)."""
    return _col(value).cast("string")


def is_utf8(text: Column) -> Column:
    """True when the string's bytes are well-formed UTF-8."""
    return F.is_valid_utf8(text)


def readable_text(value: Column | str) -> Column:
    """Payload bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(payload_string(value))


def is_longer_than(value: Column | str, longer_than: int) -> Column:
    """True when the payload has strictly more than ``longer_than`` bytes; null payloads give false."""
    return F.coalesce(F.octet_length(_col(value)) > F.lit(longer_than), F.lit(False))


# Field of the closing mark behind a parsed text.
_MARK = "__end"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON reader keep the last value of a repeated key, as common JSON libraries do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _mark(text: Column) -> Column:
    return F.xxhash64(text)


def parse_fields(text: Column, fields: list[str]) -> Column:
    """Parse JSON text once, its listed top-level fields as variants; read it with :func:`single_object`.

    The parser follows standard JSON: single-quoted strings and raw control
    characters inside strings are rejected (NaN and Infinity, which common
    JSON libraries accept, are read as numbers).  Each value is read whole
    before its fields are taken: read field by field, a malformed field would
    count as absent and the text around it as valid.
    """

    def listed(value: Column) -> Column:
        found = [F.try_variant_get(value, f"$.{f}", "variant").alias(f) for f in fields]
        return F.struct(*found, F.try_variant_get(value, f"$.{_MARK}", "bigint").alias(_MARK))

    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":'), _mark(text).cast("string"), F.lit("}]"))
    return F.transform(F.from_json(marked, "array<variant>", {"allowSingleQuotes": "false"}), listed)


def single_object(text: Column, parsed: Column) -> Column:
    """The fields of a text that is one JSON object with only white space around it, else null.

    ``parsed`` is :func:`parse_fields` of the same text.
    """
    alone = (F.size(parsed) == F.lit(2)) & (F.get(parsed, F.lit(1)).getField(_MARK) == _mark(text))
    return F.when(alone & text.rlike("^" + _JSON_WS + r"\{"), F.get(parsed, F.lit(0)))


def variant_type(v: Column) -> Column:
    """Type name of a variant value: 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID' for JSON null."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    """True when a parsed field is a JSON string (false for absent, null or other types)."""
    return F.coalesce(variant_type(v) == F.lit("STRING"), F.lit(False))


def is_json_object(v: Column) -> Column:
    """True when a parsed field is a JSON object."""
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def is_json_integer(v: Column) -> Column:
    """True when a parsed field is an integral JSON number that fits 64 bits."""
    return F.coalesce(variant_type(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit(False))


def leaf(v: Column, path: str, type_name: str = "string") -> Column:
    """A leaf of a parsed field as ``type_name``; null when absent or not convertible."""
    return F.try_variant_get(v, path, type_name)
