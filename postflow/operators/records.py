"""Record-level pipelines shared by batch jobs and streams: from topic
records or landing lines to valid basic, deep and flat posts, and the
ingest, quarantine and sampling rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F, types as T

from postflow import schemas
from postflow.functions.hashing import keep_at_rate
from postflow.functions.payload import id_json_text, object_keys, strip_line
from postflow.operators import parse as P
from postflow.operators import transforms as X

KEYWORD = X.DEFAULT_KEYWORD
HASHTAG = X.DEFAULT_HASHTAG


def basic_rows(topic: DataFrame, keyword: str = KEYWORD, keep: list[str] | None = None,
               on_invalid: str = "drop") -> DataFrame:
    """Valid BASIC posts of the topic whose text mentions ``keyword``."""
    keep = list(keep or [])
    parsed = P.parse_basic(topic, keep)
    valid = P.conform(parsed, schemas.BASIC, schemas.BASIC_REQUIRED, on_invalid)
    return X.filter_keyword(valid, keyword).select(*schemas.BASIC_COLUMNS, *keep)


def valid_deep_rows(topic: DataFrame, keep: list[str] | None = None, on_invalid: str = "drop") -> DataFrame:
    """Valid DEEP posts of the topic (nested, unfiltered)."""
    keep = list(keep or [])
    parsed = P.parse_deep(topic, keep)
    return P.conform(parsed, schemas.DEEP, schemas.DEEP_REQUIRED, on_invalid)


def valid_deep_docs(docs: DataFrame, keep: list[str] | None = None, doc: str = "doc") -> DataFrame:
    """Valid DEEP posts from a column of JSON text (such as landing lines)."""
    keep = list(keep or [])
    parsed = P.parse_json(docs, schemas.DEEP, doc=doc, keep=keep)
    return P.conform(parsed, schemas.DEEP, schemas.DEEP_REQUIRED)


def landing_docs(lines: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """Landing lines as JSON text: one leading BOM and one trailing CR
    removed."""
    keep = list(keep or [])
    return lines.select(*keep, strip_line(F.col(value)).alias("doc"))


def flat_rows(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every valid deep post of the topic as a FLAT row, unfiltered."""
    return X.flatten_deep(valid_deep_rows(topic, keep), keep)


def deep_rows(topic: DataFrame, keyword: str = KEYWORD, hashtag: str = HASHTAG,
              mapper: Callable[[DataFrame], DataFrame] | None = None,
              keep: list[str] | None = None, on_invalid: str = "drop") -> DataFrame:
    """What the deep load emits: valid deep posts, mapped to FLAT rows (by
    ``mapper`` when given), keeping those with the keyword and the hashtag."""
    keep = list(keep or [])
    return X.deep_transform(valid_deep_rows(topic, keep, on_invalid), keyword, hashtag, mapper, keep)


def forward_lines(lines: DataFrame, lang: str = "en", rate: float = 1.0, value: str = "value",
                  keep: list[str] | None = None) -> DataFrame:
    """Landing-file lines to forward to the topic: posts (objects with a
    top-level ``id``) in language ``lang``, optionally sampled by id hash.

    Control notices, blank and malformed lines and other languages are
    dropped. The value is the line without BOM and trailing CR.
    """
    keep = list(keep or [])
    cleaned = lines.select(*keep, strip_line(F.col(value)).alias("doc"))
    cleaned = cleaned.where(F.col("doc") != "")
    is_post = F.array_contains(object_keys(F.col("doc")), "id")
    lang_ok = F.get_json_object(F.col("doc"), "$.lang") == F.lit(lang)
    kept = cleaned.where(is_post & lang_ok & keep_at_rate(id_json_text(F.col("doc")), rate))
    return kept.select(*keep, F.col("doc").alias("value"))


def undelivered_lines(lines: DataFrame, topic: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """``id`` and ``value`` of the lines to forward whose post the ``topic``
    lacks, one for each id, without the ids in ``withdrawn``. A topic payload
    has a post only if its id is a number, as the loads need it."""
    only_id = T.StructType([T.StructField("id", T.LongType())])
    place = ["file_name", "line_no", "value"]
    found = P.parse_json(forward_lines(lines, keep=place[:2]), only_id, doc="value", keep=place).where("id IS NOT NULL")
    first = found.groupBy("id").agg(F.min(F.struct(*place))["value"].alias("value"))
    there = P.parse_json(P.decode_value(topic), only_id).where("id IS NOT NULL")
    return first.join(there, "id", "left_anti").join(withdrawn, "id", "left_anti")


def topic_records(values: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Rows ready for the Kafka sink: no key, the payload as bytes."""
    return values.select(F.lit(None).cast("binary").alias("key"),
                         F.col(value).cast("binary").alias("value"),
                         F.lit(topic).alias("topic"))


def export_flat_json(table: DataFrame) -> DataFrame:
    """FLAT rows as one JSON document each, nulls written as JSON null."""
    return table.select(F.to_json(F.struct(*schemas.FLAT_COLUMNS), {"ignoreNullFields": "false"}).alias("doc"))


def parse_flat_docs(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """JSON documents in the FLAT shape to valid FLAT rows."""
    parsed = P.parse_flat_json(docs, doc)
    return P.conform(parsed, schemas.FLAT, schemas.FLAT_REQUIRED)


def quarantine(topic: DataFrame) -> DataFrame:
    """Every record that is not a valid deep post, with the first reason it
    fails and its payload as text."""
    r = P.deep_with_reason(topic, keep=["partition", "offset"])
    return r.where(F.col("reason").isNotNull()).select("partition", "offset", F.col("doc").alias("value"), "reason")


def sample_posts(topic: DataFrame, rate: float = 0.1) -> DataFrame:
    """A stable sample of the post records: a record is kept when the MD5
    bucket of its id's JSON text is below floor(rate x 65536), so the same id
    is always in or out."""
    k = P.classify(topic, keep=["partition", "offset", "value"])
    doc = F.col("value").cast("string")
    return k.where((F.col("kind") == "post") & keep_at_rate(id_json_text(doc), rate)) \
        .select("partition", "offset", doc.alias("value"))
