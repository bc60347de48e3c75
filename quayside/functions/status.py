"""Expressions over raw message payloads: sizes, validity, JSON status fields.

A payload is UTF-8 JSON bytes, normally ending in one newline.  Parsing uses
``try_parse_json`` (a VARIANT), which validates the whole text and keeps the
JSON types, so "is a number" and "is a string" can be told apart, and
nothing falls back to Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def newline() -> Column:
    """A one-byte binary newline literal."""
    return F.expr("X'0A'")


# Reasons a payload cannot be archived as a status, in the order they are tested.
REASONS = ("null", "empty", "encoding", "not_json", "no_status")

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def ends_with_newline(value: Column) -> Column:
    return (F.octet_length(value) > 0) & (F.substring(value, -1, 1) == newline())


def strip_one_newline(value: Column) -> Column:
    """The payload without one trailing newline (bytes or text)."""
    return F.when(
        ends_with_newline(value), F.substring(value, F.lit(1), F.octet_length(value) - 1)
    ).otherwise(value)


def record_size(value: Column) -> Column:
    """Bytes the record takes in a line-oriented file: its bytes plus a newline if it lacks one."""
    return F.octet_length(value).cast("bigint") + F.when(ends_with_newline(value), 0).otherwise(1)


def payload_text(value: Column) -> Column:
    """The payload as text, trailing newline removed; bytes are not re-encoded."""
    return strip_one_newline(value).cast("string")


def parse_object(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON object, else NULL.

    The parser stops at the end of the first value and ignores what follows, so
    the text is parsed as the first of two array elements: anything after the
    object then breaks the array or adds elements to it.  The second element is
    a hash of the text, so no text can hold it and close the array itself.
    """
    check = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    alone = F.try_variant_get(pair, "$[1]", "bigint").eqNullSafe(check) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(text.rlike(r"\A[ \t\r\n]*\{") & alone, F.try_variant_get(pair, "$[0]", "variant"))


def parse_payload(value: Column) -> Column:
    """VARIANT of the payload when it is valid UTF-8 and exactly one JSON object, else NULL."""
    return F.when(F.is_valid_utf8(value), parse_object(payload_text(value)))


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """``df`` plus a parsed column that is worked out once a row, however often later steps use it.

    Filters and projections are moved through ordinary columns and would repeat
    the parse for each use; they stop at a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def json_type(v: Column, path: str | None = None) -> Column:
    """JSON type name of ``v`` (or of the field at ``path``), e.g. OBJECT<...>, STRING, BIGINT."""
    target = F.variant_get(v, path, "variant") if path else v
    return F.schema_of_variant(target)


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path).rlike(_NUMERIC_TYPE), F.lit(False))


def string_field(v: Column, path: str) -> Column:
    """A string field, NULL when absent or of another JSON type."""
    return F.when(is_string(v, path), F.try_variant_get(v, path, "string"))


def long_field(v: Column, path: str) -> Column:
    """A numeric field as a 64-bit integer, NULL when absent or not a number."""
    return F.when(is_number(v, path), F.try_variant_get(v, path, "bigint"))


def integer_field(v: Column, path: str) -> Column:
    """A field written as a 64-bit whole number, NULL when absent or anything else."""
    return F.when(F.coalesce(json_type(v, path) == F.lit("BIGINT"), F.lit(False)), F.try_variant_get(v, path, "bigint"))


def utc_wall_clock(instant: Column) -> Column:
    """An instant as UTC wall-clock time without a zone, whatever the session's zone is."""
    epoch, zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.lit(0)
    return epoch + F.make_dt_interval(zero, zero, zero, (F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))


def status_created_at(v: Column, path: str = "$.created_at") -> Column:
    """``created_at`` text such as "Sun Mar 01 00:00:01 +0000 2026" as a UTC instant.

    The leading day-of-week name is dropped (it is redundant and Spark's
    parser does not read day names).
    """
    text = string_field(v, path)
    return F.try_to_timestamp(F.substring(text, F.lit(5), F.char_length(text)), F.lit("MMM dd HH:mm:ss Z yyyy"))


def quarantine_reason(value: Column, v: Column) -> Column:
    """First reason that applies, or NULL when the payload is an archivable status.

    ``v`` must be ``parse_payload(value)``.
    """
    return (
        F.when(value.isNull(), F.lit("null"))
        .when((F.octet_length(value) == 0) | (value == newline()), F.lit("empty"))
        .when(~F.is_valid_utf8(value), F.lit("encoding"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~(is_number(v, "$.id") & is_string(v, "$.text")), F.lit("no_status"))
    )


def java_quote(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


WORD_CHAR = r"[\p{L}\p{N}_]"


def keyword_pattern(keywords: Sequence[str]) -> str:
    """Java regex for any keyword as a whole word in lower-cased text.

    A match must be bounded on each side by the text's start or end or by a
    character that is not a letter, a digit or an underscore.
    """
    if not keywords:
        raise ValueError("at least one keyword is needed")
    alternatives = "|".join(java_quote(k.lower()) for k in keywords)
    return f"(?<!{WORD_CHAR})(?:{alternatives})(?!{WORD_CHAR})"


def contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """True when ``text``, Unicode lower-cased, holds a keyword as a whole word."""
    return F.coalesce(F.lower(text).rlike(keyword_pattern(keywords)), F.lit(False))


def python_keyword_pattern(keywords: Sequence[str]) -> re.Pattern:
    """The same rule as :func:`keyword_pattern`, for checking results in Python."""
    alternatives = "|".join(re.escape(k.lower()) for k in keywords)
    return re.compile(rf"(?<!\w)(?:{alternatives})(?!\w)")
