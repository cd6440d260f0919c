"""Which fields JSON payloads hold, whatever their shape.

A schema only shows the fields it declares. Here every payload is walked in
full, once, and each task sends on one row per field and type it met, not per
record, so the shuffle stays small however large the feed is.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from postflow.functions.shipping import ship_by_value
from postflow.operators.parse import decode_value

ship_by_value(__name__)

# Counters a task holds before it sends them on: keys can be data, such as ids.
HELD_FIELDS = 100_000
_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def payload_fields(doc: str) -> Counter:
    """How often each (path, type) occurs in a JSON object; nothing for other
    texts, or for one nested too deeply to be read."""
    try:
        # Only the type of a number matters, so its digits aren't converted.
        found = json.loads(doc, parse_constant=_not_json, parse_int=lambda digits: 0, parse_float=lambda digits: 0.0)
    except (ValueError, RecursionError):
        return Counter()
    fields, open_values = Counter(), [(None, found)] if isinstance(found, dict) else []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for at, v in inner:
            fields[at, _NAMES[type(v)]] += 1
            if isinstance(v, (dict, list)):
                open_values.append((at, v))
    return fields


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, values = Counter(), Counter()

    def sums() -> pa.RecordBatch:
        keys = list(records)
        columns = [[k[0] for k in keys], [k[1] for k in keys], [records[k] for k in keys], [values[k] for k in keys]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                                          ["path", "type", "n_records", "n_values"])

    for batch in batches:
        for doc in batch.column(0):
            fields = payload_fields(doc.as_py())
            records.update(fields.keys())
            values.update(fields)
            if len(records) > HELD_FIELDS:
                yield sums()
                records.clear()
                values.clear()
    yield sums()


def declared_fields(kind: T.DataType, path: str = "") -> dict[str, str]:
    """The JSON type of every path that a schema declares."""
    if isinstance(kind, T.StructType):
        found = {path: "object"} if path else {}
        for f in kind.fields:
            found |= declared_fields(f.dataType, f"{path}.{f.name}" if path else f.name)
        return found
    if isinstance(kind, T.ArrayType):
        return {path: "array"} | declared_fields(kind.elementType, f"{path}[]")
    return {path: "integer" if isinstance(kind, T.LongType) else "string"}


def field_inventory(topic: DataFrame, schema: T.StructType) -> DataFrame:
    """Every path and type in the payloads of ``topic``: the records that hold
    it, its values in all, and the type that ``schema`` declares for the path.

    Keys are joined by dots, and ``[]`` stands for the elements of an array.
    Records that the topic holds several times count once. Payloads that are
    null or not a JSON object in UTF-8 have no fields.
    """
    key = ["topic", "partition", "offset"]
    repeated = topic.groupBy(*key).count().where("count > 1").select(*key)
    # Only repeated records are shuffled with their payload.
    single = topic.join(repeated, key, "left_anti").select(*key, "value")
    once = topic.join(repeated, key, "left_semi").select(*key, "value").dropDuplicates(key)
    docs = decode_value(single.unionByName(once)).where("doc IS NOT NULL")
    counts = docs.mapInArrow(_count_fields, "path string, type string, n_records bigint, n_values bigint")
    declared = F.create_map(*[F.lit(x) for pair in declared_fields(schema).items() for x in pair])
    return counts.groupBy("path", "type").agg(F.sum("n_records").alias("n_records"), F.sum("n_values").alias("n_values")) \
        .withColumn("declared", F.try_element_at(declared, F.col("path")))
