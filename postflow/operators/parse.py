"""Decoding, parsing and validating topic payloads.

Every payload is parsed exactly once: ``inline`` puts the parsed object next to
the record's other columns in one generator, which stops Catalyst from copying
the ``from_json`` call into each later filter or projection that reads a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from postflow import schemas
from postflow.functions.payload import decode_utf8, json_objects, only_one, payload_kind, string_value

# Reasons a record is not a valid deep post, in the order they are tested.
INVALID_REASONS = ["empty", "malformed", "notice", "no_id", "no_text", "no_user_id", "no_hashtags"]


def decode_value(df: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """The payload as a UTF-8 string column ``doc`` (null when not UTF-8),
    next to the columns in ``keep``."""
    keep = list(keep or [])
    return df.select(*keep, decode_utf8(F.col(value)).alias("doc"))


def _as_read(kind: T.DataType) -> T.DataType:
    """The type to read a field as: VARIANT for strings, which keeps the JSON
    type that a read as STRING would lose."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, f.dataType if f.name in schemas.SCALAR_TEXT else _as_read(f.dataType))
                             for f in kind.fields])
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return T.ArrayType(_as_read(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _typed(value: Column, kind: T.DataType) -> Column:
    """A value read as ``_as_read(kind)`` in type ``kind``, null where the JSON
    type is another."""
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*_typed_fields(value, kind)))
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return F.transform(value, lambda each: _typed(each, kind.elementType))
    return string_value(value) if isinstance(kind, T.StringType) else value


def _typed_fields(value: Column, kind: T.StructType) -> list[Column]:
    fields = []
    for f in kind.fields:
        field = value[f.name]
        if f.name in schemas.SCALAR_TEXT and isinstance(f.dataType, T.StringType):
            field = F.when(~field.rlike(r"^[\[{]"), field)
        else:
            field = _typed(field, f.dataType)
        fields.append(field.alias(f.name))
    return fields


def parse_json(df: DataFrame, schema: T.StructType, doc: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """Parse ``doc`` against ``schema`` and expand its fields to columns.

    Keys match case-sensitively, undeclared keys are ignored, a field of the
    wrong JSON type is null, and a null, empty or malformed document gives a
    row of nulls. One row out per row in.
    """
    keep = list(keep or [])
    found = json_objects(F.col(doc), _as_read(schema)).alias("__found")
    parsed = df.select(*keep, F.inline(F.array(F.struct(found))))
    return parsed.select(*keep, *_typed_fields(only_one(F.col("__found")), schema))


def required_present(required: list[str]) -> Column:
    """True when every field in ``required`` (dotted for nested) is non-null."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def conform(df: DataFrame, schema: T.StructType, required: list[str], on_invalid: str = "drop") -> DataFrame:
    """Bind columns to ``schema`` by name and enforce its required fields.

    Missing columns are an error (never silently filled). Invalid rows are
    dropped by default; ``on_invalid='fail'`` makes the job fail on the first
    one instead.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for {schema.simpleString()}: {missing}")
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    ok = required_present(required)
    if on_invalid == "fail":
        checked = df.withColumn("__ok", F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit("invalid record: a required field is null"))))
        return checked.where("__ok").select(*[f.name for f in schema.fields], *extra)
    if on_invalid != "drop":
        raise ValueError("on_invalid must be 'drop' or 'fail'")
    return df.where(ok).select(*[f.name for f in schema.fields], *extra)


def parse_basic(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to BASIC posts (unvalidated)."""
    keep = list(keep or [])
    return parse_json(decode_value(df, keep), schemas.BASIC, keep=keep)


def parse_deep(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to DEEP posts (unvalidated)."""
    keep = list(keep or [])
    return parse_json(decode_value(df, keep), schemas.DEEP, keep=keep)


def parse_flat_json(df: DataFrame, doc: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """JSON documents already in the FLAT shape to FLAT rows (unvalidated)."""
    return parse_json(df, schemas.FLAT, doc=doc, keep=keep)


def classify(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Label each record 'post', a notice kind, 'malformed' or 'other'."""
    keep = list(keep or [])
    return decode_value(df, keep).select(*keep, payload_kind(F.col("doc")).alias("kind"))


def deep_with_reason(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Deep parse of every record with ``reason``: null for a valid deep post,
    else the first reason in INVALID_REASONS that applies. ``doc`` is kept."""
    keep = list(keep or [])
    decoded = df.select(*keep, (F.col("value").isNull() | (F.length(F.col("value")) == 0)).alias("__empty"),
                        decode_utf8(F.col("value")).alias("doc"))
    decoded = decoded.withColumn("kind", payload_kind(F.col("doc")))
    parsed = parse_json(decoded, schemas.DEEP, keep=keep + ["__empty", "doc", "kind"])
    reason = (F.when(F.col("__empty"), "empty")
              .when(F.col("kind") == "malformed", "malformed")
              .when(F.col("kind").isin(*schemas.NOTICE_KINDS), "notice")
              .when(F.col("id").isNull(), "no_id")
              .when(F.col("text").isNull(), "no_text")
              .when(F.col("user.id").isNull(), "no_user_id")
              .when(F.col("entities.hashtags").isNull(), "no_hashtags"))
    return parsed.withColumn("reason", reason).drop("__empty")
