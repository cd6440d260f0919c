"""Flattening, filters, caller-supplied mappers and set differences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from postflow import schemas
from postflow.functions.shipping import ship_by_value
from postflow.functions.hashtags import concat_hashtags
from postflow.functions.text import contains_keyword

ship_by_value(__name__)

DEFAULT_KEYWORD = "twitter"
DEFAULT_HASHTAG = "elonmusk"


def flatten_deep(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """DEEP rows to FLAT rows, one out per one in: author id and location are
    lifted to ``userId``/``userLocation`` and hashtags are joined with no
    separator."""
    keep = list(keep or [])
    return df.select(
        "id", "text", "timestamp_ms",
        F.col("user.id").alias("userId"),
        F.col("user.location").alias("userLocation"),
        concat_hashtags(F.col("entities.hashtags")).alias("hashtags"),
        *keep,
    )


def filter_keyword(df: DataFrame, keyword: str = DEFAULT_KEYWORD, text: str = "text") -> DataFrame:
    """Rows whose text contains ``keyword``, case-insensitively."""
    return df.where(contains_keyword(F.col(text), keyword))


def filter_hashtag(df: DataFrame, hashtag: str = DEFAULT_HASHTAG, column: str = "hashtags") -> DataFrame:
    """Rows whose joined hashtag string contains ``hashtag``, case-sensitively.
    Matching the joined string (not the elements) is deliberate: 'elon'
    followed by 'musk' matches across the boundary."""
    return df.where(F.col(column).contains(hashtag))


def filter_keyword_and_hashtag(df: DataFrame, keyword: str = DEFAULT_KEYWORD,
                               hashtag: str = DEFAULT_HASHTAG) -> DataFrame:
    """FLAT rows matching both the keyword and the hashtag."""
    return df.where(contains_keyword(F.col("text"), keyword) & F.col("hashtags").contains(hashtag))


def deep_transform(df: DataFrame, keyword: str = DEFAULT_KEYWORD, hashtag: str = DEFAULT_HASHTAG,
                   mapper: Callable[[DataFrame], DataFrame] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """Valid DEEP rows to matching FLAT rows: map first (``mapper`` or the
    standard flattening), then filter on the mapped values."""
    if mapper is None:
        flat = flatten_deep(df, keep)
    else:
        flat = apply_mapper(df, mapper, keep)
    return filter_keyword_and_hashtag(flat, keyword, hashtag)


def apply_mapper(df: DataFrame, mapper: Callable[[DataFrame], DataFrame],
                 keep: list[str] | None = None) -> DataFrame:
    """Run a caller-supplied DEEP -> FLAT mapping and check its output.

    The mapped frame must have exactly the FLAT columns (plus ``keep``) with
    the FLAT types; anything else is rejected before the job runs.
    """
    keep = list(keep or [])
    out = mapper(df)
    got = {f.name: f.dataType for f in out.schema.fields}
    want = {f.name: f.dataType for f in schemas.FLAT.fields}
    for k in keep:
        want[k] = df.schema[k].dataType
    if set(got) != set(want) or any(got[k] != want[k] for k in want):
        raise ValueError(f"mapper output {out.schema.simpleString()} does not match "
                         f"{schemas.FLAT.simpleString()}")
    return out.select(*schemas.FLAT_COLUMNS, *keep)


def pandas_mapper(fn: Callable) -> Callable[[DataFrame], DataFrame]:
    """Turn a Python function on pandas batches into a DEEP -> FLAT mapper.

    ``fn`` receives a pandas DataFrame with columns id, text, timestamp_ms,
    user_id, user_location and hashtags (a list per row) and returns one with
    the FLAT columns. Batches travel through Arrow with ``mapInPandas``; use
    this only for logic the column functions cannot express.
    """
    flat_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FLAT.fields)

    def run(batches):
        for b in batches:
            yield fn(b)[schemas.FLAT_COLUMNS]

    def mapper(df: DataFrame) -> DataFrame:
        inputs = df.select("id", "text", "timestamp_ms", F.col("user.id").alias("user_id"),
                           F.col("user.location").alias("user_location"),
                           F.col("entities.hashtags").alias("hashtags"))
        return inputs.mapInPandas(run, flat_ddl)

    return mapper


def lowercase_hashtags_mapper(df: DataFrame) -> DataFrame:
    """A mapper that lower-cases each hashtag element before joining; it is
    otherwise the standard flattening."""
    lowered = F.transform(F.col("entities.hashtags"), lambda h: F.lower(h))
    return df.select(
        "id", "text", "timestamp_ms",
        F.col("user.id").alias("userId"),
        F.col("user.location").alias("userLocation"),
        concat_hashtags(lowered).alias("hashtags"),
    )


def missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Distinct rows of ``expected`` equal to no row of ``actual`` (EXCEPT
    DISTINCT; nulls compare equal)."""
    return expected.subtract(actual)


def has_missing_rows(expected: DataFrame, actual: DataFrame) -> bool:
    return not missing_rows(expected, actual).isEmpty()


def two_way_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Distinct rows in exactly one of the two frames, labelled 'missing'
    (only expected) or 'extra' (only actual).

    One shuffle: both sides are tagged, grouped on every column with null-safe
    grouping, and kept when only one side is present.
    """
    cols = expected.columns
    both = (expected.select(*cols, F.lit(1).alias("__e"), F.lit(0).alias("__a"))
            .unionByName(actual.select(*cols, F.lit(0).alias("__e"), F.lit(1).alias("__a"))))
    g = both.groupBy(*cols).agg(F.max("__e").alias("__e"), F.max("__a").alias("__a"))
    g = g.where(F.col("__e") != F.col("__a"))
    return g.select(F.when(F.col("__e") == 1, "missing").otherwise("extra").alias("side"), *cols)
