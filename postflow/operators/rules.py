"""Matching posts against the tracking-rules table.

Posts and rules are joined on the first characters of a pattern, which a
matching text must contain, so any number of rules works. A post's text is
copied only for the keys in it that a rule has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from postflow.functions.payload import once
from postflow.functions.text import normalize_space

#: Characters of a pattern that posts are joined on; a shorter pattern is its own key.
KEY_LENGTH = 3
#: So many keys are looked for one by one; for more, a text is cut into runs of characters.
FEW_KEYS = 200


def active_rules(rules: DataFrame) -> DataFrame:
    """Active rules with ``kind`` trimmed and lower-cased and ``pattern``
    trimmed of white space (and lower-cased for keywords); rules whose pattern
    is null or empty are dropped."""
    kind = F.lower(normalize_space(F.col("rule_kind")))
    pattern = F.regexp_replace(F.col("pattern"), r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "")
    r = rules.where(F.col("active")).select(F.col("rule_id").cast("long"), kind.alias("kind"), pattern.alias("pattern"))
    r = r.where(F.col("pattern").isNotNull() & (F.col("pattern") != ""))
    return r.withColumn("pattern", F.when(F.col("kind") == "keyword", F.lower("pattern")).otherwise(F.col("pattern")))


def character_runs(text: Column) -> Column:
    """The distinct runs of 1 to ``KEY_LENGTH`` characters in ``text``."""
    def runs(characters: Column) -> Column:
        found, longest = [characters], characters
        for length in range(1, KEY_LENGTH):
            longest = F.zip_with(longest, F.slice(characters, length + 1, F.greatest(F.size(characters), F.lit(1))),
                                 lambda run, character: F.concat(run, character))
            found.append(longest)
        return F.array_distinct(F.filter(F.concat(*found), lambda run: run.isNotNull()))
    return once(F.split(text, ""), runs)


def keys_in(text: Column, keys: list[str]) -> Column:
    """Which of the distinct ``keys`` are in ``text``."""
    if len(keys) <= FEW_KEYS:
        return F.filter(F.array(*map(F.lit, keys)).cast("array<string>"), lambda key: text.contains(key))
    return F.filter(character_runs(text), lambda run: run.isin(keys))


def match_rules(df: DataFrame, rules: DataFrame, keep: list[str],
                text: str = "text", joined_hashtags: str = "hashtags", lang: str = "lang") -> DataFrame:
    """One row per (row, matched rule): ``keep`` columns plus ``rule_id``.

    A keyword matches as part of the text in any case, a hashtag as part of
    the joined hashtags, a language when it is the same.
    """
    key = F.when(F.col("kind") == "lang", F.col("pattern")).otherwise(F.substring("pattern", 1, KEY_LENGTH))
    keyed = active_rules(rules).withColumn("key", key)
    # At most as many as there are runs of three characters, however many rules.
    used = keyed.select("kind", "key").distinct().collect()
    places = {"keyword": F.lower(F.col(text)), "hashtag": F.col(joined_hashtags)}
    held = {kind: keys_in(place, [r["key"] for r in used if r["kind"] == kind]) for kind, place in places.items()}
    held["lang"] = F.array(F.col(lang))
    keys = [F.arrays_zip(F.array_repeat(F.lit(kind), F.size(found)).alias("kind"), found.alias("key")) for kind, found in held.items()]
    empty = F.array().cast("array<struct<kind: string, key: string>>")
    posts = df.select(*[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)],
                      *[place.alias(kind) for kind, place in places.items()],
                      F.inline(F.concat(*[F.coalesce(k, empty) for k in keys])))
    found = posts.join(keyed, ["kind", "key"])
    matches = F.when(F.col("kind") == "keyword", F.col("keyword").contains(F.col("pattern"))) \
        .when(F.col("kind") == "hashtag", F.col("hashtag").contains(F.col("pattern"))).otherwise(F.lit(True))
    return found.where(matches).select(*[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)], "rule_id")
