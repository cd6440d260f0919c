"""Text normalisation helpers."""

from pyspark.sql import Column, functions as F


def contains_keyword(text: Column, keyword) -> Column:
    """Case-insensitive substring match: lower-cased text contains the
    lower-cased keyword. No word boundary ('Twitterverse' matches 'twitter')."""
    kw = keyword if isinstance(keyword, Column) else F.lit(keyword)
    return F.lower(text).contains(F.lower(kw))


def normalize_space(c: Column) -> Column:
    """Trim Unicode white space at both ends and collapse inner runs to one
    space."""
    collapsed = F.regexp_replace(c, r"[\p{IsWhite_Space}]+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def normalize_location(c: Column) -> Column:
    """Author location normalised for grouping: white space trimmed and
    collapsed, lower-cased; empty results become null. Accents are kept."""
    n = F.lower(normalize_space(c))
    return F.when(n != "", n)


def code_point_length(c: Column) -> Column:
    """Number of Unicode code points (Spark's ``char_length``)."""
    return F.char_length(c)


def words(c: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, marks or digits."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)
