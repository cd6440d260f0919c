"""Hashtag helpers."""

from pyspark.sql import Column, functions as F

from postflow.functions.payload import once, string_value


def concat_hashtags(hashtags: Column) -> Column:
    """Join hashtag elements in order with no separator; a null element is
    written as the four letters 'null' and an empty array gives ''."""
    return F.array_join(hashtags, "", "null")


def tag_names(hashtags: Column, doc: Column) -> Column:
    """Hashtag names in order: an object element gives its 'text', a string
    element itself; nulls are dropped and case is kept.

    Elements are read as text, so a string that looks like an object can be
    told from one only in ``doc``, the post's JSON. That is read again only
    when one of its strings starts with a brace.
    """
    raw = F.when(doc.rlike(r'"(\{|\\u007[bB])'), F.from_json(doc, "entities STRUCT<hashtags: ARRAY<VARIANT>>"))

    def names(elements: Column) -> Column:
        def name(element, i):
            is_string = F.coalesce(F.schema_of_variant(F.get(elements, i)) == "STRING", F.lit(False))
            return F.when(~element.startswith("{") | is_string, element) \
                .when(element.startswith('{"text":"'), F.get_json_object(element, "$.text")) \
                .otherwise(once(F.from_json(element, "text VARIANT")["text"], string_value))
        return F.filter(F.transform(hashtags, name), lambda found: found.isNotNull())

    return once(raw["entities"]["hashtags"], names)


def lower_tags(tags: Column) -> Column:
    """Tags lower-cased, empty ones dropped."""
    return F.filter(F.transform(tags, lambda t: F.lower(t)), lambda t: t != "")
