"""Sentiment labels: cleaning annotations and a text classifier.

The classifier is a Spark ML pipeline (word tokens, hashed word-presence
features, multinomial logistic regression). Training and
scoring both run as distributed Spark jobs, and the fitted pipeline is saved
so streaming jobs can load it and score each micro-batch the same way.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, Window, functions as F, types as T

from postflow.functions.text import normalize_space, words

LABELS = ["negative", "neutral", "positive"]
ROWS_PER_TRAINING_PARTITION = 200_000


def normalized_labels(labels: DataFrame) -> DataFrame:
    """Annotations with the label trimmed and lower-cased, only the three
    known values kept, identical rows once."""
    d = labels.distinct()
    norm = F.lower(normalize_space(F.col("label")))
    return d.select("post_id", norm.alias("label"), "annotator", "labeled_at").where(F.col("label").isin(*LABELS))


def consensus(labels: DataFrame) -> DataFrame:
    """One agreed label per post: the value most annotations give; posts with
    a tie for most are left out."""
    n = normalized_labels(labels)
    per = n.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("c"))
    g = per.groupBy("post_id").agg(
        F.max(F.struct("c", "label")).alias("top"), F.sum("c").alias("n_labels"),
        F.collect_list("c").alias("cs"))
    ties = F.size(F.filter("cs", lambda c: c == F.col("top.c")))
    return g.where(ties == 1).select("post_id", F.col("top.label").alias("label"), "n_labels")


def conflicts(labels: DataFrame) -> DataFrame:
    n = normalized_labels(labels)
    g = n.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.count_distinct("annotator").alias("annotators"))
    return g.where(F.size("labels") >= 2)


def marker_words(texts: DataFrame, labels: DataFrame, k: int = 20, least_posts: int = 5) -> DataFrame:
    """Per label, the ``k`` words that most set its posts apart from those of
    other labels.

    ``lift`` compares the shares of posts that have the word, with one post
    with and one without it added to both sides. Words in fewer than
    ``least_posts`` posts are left out.
    """
    posts = texts.join(labels.select(F.col("post_id").alias("id"), "label"), "id").select("label", "text")
    sizes = {r["label"]: r["count"] for r in posts.groupBy("label").count().collect()}
    all_posts = sum(sizes.values())
    found = posts.select("label", F.explode(F.array_distinct(words(F.col("text")))).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("label") == name).alias(name) for name in sizes]) \
        .where(F.col("n") >= least_posts)
    if not sizes:
        return texts.sparkSession.createDataFrame([], "label string, word_rank int, word string, n_label bigint, n_other bigint, lift double")

    def of(name: str):
        own, other = F.col(name), F.col("n") - F.col(name)
        lift = ((own + 1) / F.lit(sizes[name] + 2)) / ((other + 1) / F.lit(all_posts - sizes[name] + 2))
        # Equal fractions give equal quotients here, which they may not in the lift.
        return F.struct(F.lit(name).alias("label"), own.alias("n_label"), other.alias("n_other"), lift.alias("lift"),
                        ((own + 1) / (other + 1)).alias("ratio"))

    rows = found.select("word", F.inline(F.array(*map(of, sizes))))
    best = Window.partitionBy("label").orderBy(F.desc("ratio"), "word")
    return rows.withColumn("word_rank", F.row_number().over(best)).where(F.col("word_rank") <= k) \
        .select("label", "word_rank", "word", "n_label", "n_other", "lift")


def is_held_out(post_id) -> F.Column:
    return F.pmod(post_id, F.lit(5)) == 0


def build_pipeline() -> Pipeline:
    """Word presence features and a sparse (elastic-net) multinomial logistic
    regression, which keeps the few words that carry sentiment and ignores
    the common vocabulary every class shares."""
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{Nd}]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 15, binary=True)
    idx = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial",
                            maxIter=100, regParam=0.02, elasticNetParam=0.5)
    return Pipeline(stages=[tok, tf, idx, lr])


def training_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``label`` of the labelled posts that are not held out. The
    join is a shuffle, as a broadcast side would fill the driver's memory."""
    data = texts.hint("merge").join(labels.withColumnRenamed("post_id", "id"), "id").where(~is_held_out(F.col("id")))
    return data.select("text", "label")


def train(texts: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fit on posts whose id is not held out (id mod 5 != 0). ``texts`` has
    (id, text); ``labels`` has (post_id, label)."""
    data = training_texts(texts, labels).persist()
    # Each optimiser step is a Spark job over the training set; partitions
    # sized to the row count keep small label sets from paying per-task
    # overhead on every step.
    n = data.count()
    data = data.coalesce(max(1, math.ceil(n / ROWS_PER_TRAINING_PARTITION)))
    model = build_pipeline().fit(data)
    data.unpersist()
    return model


def score(model: PipelineModel, texts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Predicted label and its probability for each row of ``texts``."""
    keep = list(keep or ["id"])
    names = model.stages[-2].labels
    to_label = IndexToString(inputCol="prediction", outputCol="label_out", labels=names)
    out = to_label.transform(model.transform(texts.select(*keep, "text")))
    prob = F.get(vector_to_array(F.col("probability")), F.col("prediction").cast("int"))
    return out.select(*keep, F.col("label_out").alias("label"), prob.cast(T.DoubleType()).alias("confidence"))


def evaluate(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """Per true label: support, precision (null when never predicted) and
    recall. ``predicted`` has (id, label); ``truth`` has (post_id, label)."""
    j = truth.select(F.col("post_id").alias("id"), F.col("label").alias("truth")).join(
        predicted.select("id", F.col("label").alias("pred")), "id")
    support = j.groupBy(F.col("truth").alias("label")).agg(
        F.count(F.lit(1)).alias("support"),
        F.sum((F.col("truth") == F.col("pred")).cast("long")).alias("hit"))
    predicted_n = j.groupBy(F.col("pred").alias("label")).agg(
        F.count(F.lit(1)).alias("npred"),
        F.sum((F.col("truth") == F.col("pred")).cast("long")).alias("hitp"))
    out = support.join(predicted_n, "label", "left")
    return out.select("label", "support",
                      F.when(F.col("npred") > 0, F.col("hitp") / F.col("npred")).alias("precision"),
                      (F.col("hit") / F.col("support")).alias("recall"))


def daily_trend(shares: DataFrame) -> DataFrame:
    """The change of each tag's daily shares from the calendar day before."""
    negative = F.col("negative_share") > F.col("positive_share")
    before = F.lag(F.struct("day", "positive_share", "negative_share", negative.alias("negative"))) \
        .over(Window.partitionBy("tag").orderBy("day"))
    return shares.withColumn("before", before).where(F.col("before.day") == F.date_sub("day", 1)).select(
        "tag", "day", "n_posts", "positive_share", "negative_share",
        (F.col("positive_share") - F.col("before.positive_share")).alias("positive_change"),
        (F.col("negative_share") - F.col("before.negative_share")).alias("negative_change"),
        (negative & ~F.col("before.negative")).alias("turned_negative"))
