"""Decoding and classifying raw payloads."""

from collections.abc import Callable

from pyspark.sql import Column, functions as F, types as T

from postflow.schemas import NOTICE_KINDS

# Spark's JSON reader takes these by default, but they aren't JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_objects(doc: Column, kind: T.DataType) -> Column:
    """The JSON objects in ``doc``, read as ``kind``: null when it is malformed.

    As an element of an array, an object with other text after it is malformed,
    where the reader alone ignores the rest.
    """
    return F.from_json(F.concat(F.lit("["), doc, F.lit("]")), T.ArrayType(kind), STRICT_JSON)


def only_one(objects: Column) -> Column:
    """The element of an array that has just one, else null."""
    return F.get(objects, F.when(F.size(objects) == 1, F.lit(0)))


def string_value(value: Column) -> Column:
    """A VARIANT as a string, or null when it isn't a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def decode_utf8(value: Column) -> Column:
    """Payload bytes as a string, or null when the bytes are not valid UTF-8.

    ``cast`` never fails on bad bytes, so validity is checked explicitly:
    a payload that is not UTF-8 counts as malformed everywhere.
    """
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def object_keys(doc: Column) -> Column:
    """Top-level keys of a JSON object, or null when ``doc`` is not a complete
    JSON object (empty, truncated, not JSON, a scalar or an array)."""
    return once(json_objects(doc, T.MapType(T.StringType(), T.StringType())), lambda found: F.map_keys(only_one(found)))


def payload_kind(doc: Column) -> Column:
    """'malformed', 'post', one of the notice kinds, or 'other'.

    A post is an object with a top-level ``id`` key, whatever its value. Keys
    compare case-sensitively.
    """
    def kind_by(keys: Column) -> Column:
        kind = F.when(keys.isNull(), F.lit("malformed")).when(F.array_contains(keys, "id"), F.lit("post"))
        for name in NOTICE_KINDS:
            kind = kind.when(F.array_contains(keys, name), F.lit(name))
        return kind.otherwise(F.lit("other"))

    return once(object_keys(doc), kind_by)


def id_json_text(doc: Column) -> Column:
    """The top-level ``id`` value as JSON text without quotes ('null' for a
    JSON null), used for stable sampling."""
    return F.coalesce(F.get_json_object(doc, "$.id"), F.lit("null"))


def strip_line(line: Column) -> Column:
    """A landing-file line without one leading byte-order mark and one
    trailing carriage return."""
    no_bom = F.regexp_replace(line, "^\uFEFF", "")
    return F.regexp_replace(no_bom, "\r$", "")
