"""Strict decoding of JSON topic values, quarantine, and JSON encoding.

A value decodes when it is one JSON object whose names are all fields of the
topic (exact case) and whose values are strings, numbers, booleans or null.
Numbers and booleans keep their JSON text (non-integers in shortest form), a
repeated name keeps its last value, text after the object is ignored and a
missing field is null. A null value or the JSON text ``null`` is a tombstone.
Everything else is malformed and goes to a quarantine table with a reason.

All checks are built-in expressions: one typed ``from_json`` pass, a
``json_object_keys`` pass for unknown names and, only for the rare values
that look nested, a VARIANT parse that tells nested values from strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schemas import ENVELOPE_COLUMNS

_CORRUPT = "_corrupt_record"

# Parser options that match a strict JSON reader: no single quotes, no NaN,
# no leading zeros, no unquoted names; broken text lands in _corrupt_record.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

REASON_EMPTY = "empty value"
REASON_NOT_OBJECT = "not a JSON object"
REASON_UNKNOWN_FIELD = "unknown field"
REASON_NESTED = "nested value"


def _string_struct(fields: Sequence[str], extra: str = "") -> str:
    cols = ", ".join(f"`{f}` STRING" for f in fields)
    return cols + (f", `{extra}` STRING" if extra else "")


def tombstone(value: Column) -> Column:
    """A null value, or the JSON text null, deletes the key in a changelog."""
    return value.isNull() | (value == F.lit("null"))


def _reason(value: Column, parsed: Column, names: Column, fields: Sequence[str]) -> Column:
    """Why a raw value is malformed, or null when it decodes (tombstones too)."""
    unknown = F.array_except(names, F.array(*[F.lit(f) for f in fields]))
    # Only values whose decoded text starts like JSON structure are parsed
    # again, as VARIANT, to tell a nested value from a string that starts
    # with a brace. VARIANT refuses some nested values, such as objects that
    # repeat a name, and never a string; so a null there is a nested value.
    as_variant = F.from_json(value, ", ".join(f"`{f}` VARIANT" for f in fields), STRICT_JSON)
    nested = F.lit(False)
    for f in fields:
        kind = F.coalesce(F.schema_of_variant(as_variant[f]), F.lit("OBJECT"))
        structure = kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == F.lit("VOID"))
        nested = nested | ((parsed[f].startswith("{") | parsed[f].startswith("[")) & structure)
    return (
        F.when(tombstone(value), F.lit(None).cast("string"))
        .when(value == F.lit(""), F.lit(REASON_EMPTY))
        .when(parsed.isNull() | parsed[_CORRUPT].isNotNull() | names.isNull(), F.lit(REASON_NOT_OBJECT))
        .when(F.size(unknown) > 0, F.concat(F.lit(REASON_UNKNOWN_FIELD + " "), F.element_at(unknown, 1)))
        .when(F.coalesce(nested, F.lit(False)), F.lit(REASON_NESTED))
    )


def decode_with_reason(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every row with ``deleted``, the decoded fields and ``reason``.

    ``reason`` is null for a row that decodes (tombstones included). Fields
    are null for tombstones. Envelope columns other than ``value`` are kept
    as stored. The value is parsed once per row into a struct column, and
    the fields and checks read that column.
    """
    keep = [c for c in df.columns if c != "value"]
    # The parse is the output of a generator (one element per row). Filters
    # on decoded fields then stay above it: the optimizer does not push a
    # predicate on generator output below the generator, so it can neither
    # repeat the parse in a pushed-down filter nor move it into the scan.
    parse = F.struct(
        F.from_json(F.col("value"), _string_struct(fields, _CORRUPT), STRICT_JSON).alias("_parsed"),
        F.json_object_keys(F.col("value")).alias("_names"),
    )
    parsed = df.select(*keep, F.col("value"), F.inline(F.array(parse)))
    p = F.col("_parsed")
    return parsed.select(
        *keep,
        F.col("value"),
        tombstone(F.col("value")).alias("deleted"),
        *[p[f].alias(f) for f in fields],
        _reason(F.col("value"), p, F.col("_names"), fields).alias("reason"),
    )


def decoded_records(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per record (copies collapsed) with ``deleted``, fields and ``reason``.

    The raw value is kept only on malformed rows, for the quarantine. Copies
    are collapsed right after the single parse, on the narrow decoded rows.
    """
    d = decode_with_reason(df, fields)
    keep = [c for c in d.columns if c != "value"]
    d = d.select(*keep, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
    # Copies of a record are whole-row equal, so their decoded rows are too:
    # a distinct over the row collapses them with hash aggregation (no sort,
    # map-side partial step) instead of a sort-based first() per column.
    return d.distinct()


def _fail_on(bad: Column, message: Column) -> Column:
    return F.when(bad, F.raise_error(message)).otherwise(F.lit(True)).cast("boolean")


def split_records(records: DataFrame, topic: str, on_error: str = "quarantine"):
    """(decoded rows, quarantine rows) from ``decoded_records`` output.

    With ``on_error="fail"`` the decoded-row plan raises on the first
    malformed record instead, with no extra pass over the data.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    bad = records.where(F.col("reason").isNotNull()).select(
        F.lit(topic).alias("topic"), *ENVELOPE_COLUMNS, "reason"
    )
    if on_error == "fail":
        msg = F.concat(
            F.lit(f"malformed record in {topic} at partition "), F.col("partition").cast("string"),
            F.lit(" seq "), F.col("seq").cast("string"), F.lit(": "), F.col("reason"),
        )
        good = records.where(_fail_on(F.col("reason").isNotNull(), msg))
    else:
        good = records.where(F.col("reason").isNull())
    return good.drop("reason", "value"), bad


def split_decoded(df: DataFrame, fields: Sequence[str], topic: str, on_error: str = "quarantine"):
    """(decoded rows, quarantine rows) of a raw topic, copies collapsed in both."""
    return split_records(decoded_records(df, fields), topic, on_error)


def decode(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Records whose value decodes: envelope (without value), ``deleted`` and fields."""
    return split_decoded(df, fields, "topic")[0]


def rejected(df: DataFrame, fields: Sequence[str], topic: str) -> DataFrame:
    """Quarantine rows: topic, the stored envelope and the reason."""
    return split_decoded(df, fields, topic)[1]


def encode(df: DataFrame, fields: Sequence[str], deleted_col: str | None = "deleted") -> Column:
    """JSON text of the given fields in order; nulls are written, deleted rows give null."""
    body = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    if deleted_col and deleted_col in df.columns:
        return F.when(~F.col(deleted_col), body)
    return body
