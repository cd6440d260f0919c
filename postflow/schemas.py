"""Record shapes used across the library.

BASIC, DEEP and FLAT are the three post shapes the loaders work with:

* BASIC: the three scalar fields every post has.
* DEEP: BASIC plus the author and the hashtag entities, as nested structs.
* FLAT: DEEP flattened to six scalar columns, the layout of the deep table.

POSTS_PARSE is DEEP widened with the extra fields the analytic posts table
needs. Spark's JSON reader keeps partial results, so a wrongly typed extra
field is null on its own and never changes whether a record is a valid deep
post (the tests check this field by field).
"""

from pyspark.sql import types as T

# Fields that may come as another scalar than a string; its JSON text is kept.
SCALAR_TEXT = {"timestamp_ms"}

BASIC = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
])

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("location", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

DEEP = T.StructType(BASIC.fields + [
    T.StructField("user", USER),
    T.StructField("entities", ENTITIES),
])

FLAT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("userId", T.LongType()),
    T.StructField("userLocation", T.StringType()),
    T.StructField("hashtags", T.StringType()),
])

FLAT_COLUMNS = [f.name for f in FLAT.fields]
BASIC_COLUMNS = [f.name for f in BASIC.fields]

# Fields that must be non-null for a record to be processed.
BASIC_REQUIRED = ["id", "text"]
DEEP_REQUIRED = ["id", "text", "user.id", "entities.hashtags"]
FLAT_REQUIRED = ["id", "text", "userId", "hashtags"]

POSTS_PARSE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("timestamp_ms", T.VariantType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("retweeted_status", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("user", T.StructType(USER.fields + [
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("entities", T.StructType(ENTITIES.fields + [
        T.StructField("user_mentions", T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))),
        T.StructField("urls", T.ArrayType(T.StructType([T.StructField("expanded_url", T.StringType())]))),
    ])),
])

# DEEP with the copy of the original that a reshare carries.
RESHARES = T.StructType(DEEP.fields + [
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("screen_name", T.StringType()),
        ])),
    ])),
])

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("post_time", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("mention_ids", T.ArrayType(T.LongType())),
    T.StructField("reply_to_id", T.LongType()),
    T.StructField("retweet_of_id", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

# Columns of a topic record as the Kafka source exposes them.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The four kinds of control notice the feed sends besides posts, in the order
# a payload is tested for them.
NOTICE_KINDS = ["delete", "limit", "scrub_geo", "warning"]
