"""Learned labels with Spark ML: role from title, spam score from company, title and text.

Features are character n-grams of the lowered title (roles are decided by substrings inside
words, such as 'ops' in 'DevOps') and word tokens of company and snippet, hashed into a fixed
feature space so no vocabulary is collected. Training is distributed logistic regression on at most
`max_rows` labelled postings, chosen by a hash of their id; every posting is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import NOT_ANALYST
from ..session import checkpoint_dir, scratch_path
from ..tables import Tables
from .postings import quality_flags

ROLE_LABELS = ["MIS Analyst", "Business Analyst", "Operations Analyst", "Reporting Analyst",
               "Data Analyst", "Data/Analytics Analyst", "Other Analyst", NOT_ANALYST]


def _char_grams(df: DataFrame, text: str, out: str, sizes=(2, 3, 4, 5)) -> tuple[DataFrame, list]:
    """Columns of character n-grams of `text` (with word-edge markers)."""
    chars = F.split(F.concat(F.lit("^"), F.regexp_replace(F.lower(F.col(text)), r"\s+", "_"),
                             F.lit("$")), "")
    df = df.withColumn(f"{out}_chars", chars)
    stages, cols = [], []
    for n in sizes:
        stages.append(NGram(n=n, inputCol=f"{out}_chars", outputCol=f"{out}_g{n}"))
        cols.append(f"{out}_g{n}")
    return df, stages + [_concat_arrays(cols, out)]


def _concat_arrays(cols, out):
    joined = "concat(" + ", ".join(cols) + ")"
    return SQLTransformer(statement=f"SELECT *, {joined} AS {out} FROM __THIS__")


def _features(df: DataFrame, stages: list, keep: list[str]) -> DataFrame:
    """`keep` and the features of each row."""
    return Pipeline(stages=stages).fit(df).transform(df).select(*keep, "features")


def _training_rows(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most `max_rows` rows, checkpointed in few partitions.

    Fitting reads them on every pass, and each partition sends a gradient of the whole feature space.
    Rows are chosen by id alone, so that features are made, and moved, for the chosen ones only.
    """
    checkpoint_dir(labelled.sparkSession)
    chosen = labelled.select("job_id").orderBy(F.xxhash64("job_id"), "job_id").limit(max_rows)
    rows = labelled.join(F.broadcast(chosen), "job_id", "left_semi")
    return rows.repartition(max(1, max_rows // 10_000)).checkpoint()


def _reloaded(model: LogisticRegressionModel, spark: SparkSession) -> LogisticRegressionModel:
    """The model as it is read back from the shared checkpoint folder, without its training summary.

    A binary model's summary holds the session, which can't be sent to tasks once any query of the
    session has observed metrics.
    """
    path = scratch_path(spark, "model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def role_classifier_of(postings: DataFrame, num_features: int = 1 << 15, max_rows: int = 50_000,
                       penalty: float = 0.1) -> DataFrame:
    df, stages = _char_grams(postings.select("job_id", "title", "title_normalized"), "title",
                             "grams")
    tf = HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features, binary=True)
    feats = _features(df, [*stages, tf], ["job_id", "title_normalized"])
    labels = F.array(*map(F.lit, ROLE_LABELS))
    labelled = feats.filter(F.col("title_normalized").isin(ROLE_LABELS)).withColumn(
        "label", (F.array_position(labels, F.col("title_normalized")) - 1).cast("double"))
    train = _training_rows(labelled, max_rows)
    # Part of the stored labels are stale; the penalty keeps the model from learning those by heart.
    model = LogisticRegression(maxIter=30, regParam=penalty, family="multinomial").fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted_role", labels=ROLE_LABELS)
    return back.transform(model.transform(feats)).select("job_id", "predicted_role")


def role_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Role label predicted from the title by a model trained on the stored labels."""
    return role_classifier_of(Tables(spark, folder).postings)


def spam_classifier_of(postings: DataFrame, as_of: str = "2024-03-31",
                       num_features: int = 1 << 15, max_rows: int = 50_000) -> DataFrame:
    """Probability that a posting is spam, learned from the rule flags as weak labels.

    The model sees company and title character n-grams and snippet words, so it can score
    postings that resemble spam without tripping a fixed rule.
    """
    flagged = quality_flags(postings.select("job_id", "company", "title", "description_raw",
                                            "date_posted", "data_quality_flag"), as_of)
    base = flagged.select("job_id", F.coalesce("description_raw", F.lit("")).alias("text"),
                          (F.col("data_quality_flag") == "likely_spam").cast("double")
                          .alias("label"),
                          F.concat_ws(" ", F.coalesce("company", F.lit("")), F.col("title"))
                          .alias("head"))
    df, stages = _char_grams(base, "head", "grams", sizes=(3, 4))
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", minTokenLength=2)
    tf_head = HashingTF(inputCol="grams", outputCol="f_head", numFeatures=num_features,
                        binary=True)
    tf_words = HashingTF(inputCol="words", outputCol="f_words", numFeatures=num_features,
                         binary=True)
    assemble = VectorAssembler(inputCols=["f_head", "f_words"], outputCol="features")
    feats = _features(df, [*stages, words, tf_head, tf_words, assemble], ["job_id", "label"])
    train = _training_rows(feats, max_rows)
    model = LogisticRegression(maxIter=20, regParam=1e-3).fit(train)
    scored = _reloaded(model, postings.sparkSession).transform(feats)
    prob = F.get(vector_to_array("probability"), 1)
    return scored.select("job_id", prob.alias("spam_score"),
                         (F.col("label") == 1.0).alias("rule_spam"))


def spam_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learned spam score of every posting, beside the rule-based spam flag."""
    return spam_classifier_of(Tables(spark, folder).postings)
