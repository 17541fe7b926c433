"""Which skill to learn next: each step adds the one that opens the most further postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import analyst_cohort, cohort_tags
from ..session import checkpoint_dir
from ..tables import Tables

KNOWN_SKILLS = ("SQL", "Power BI", "Python")


def learning_path_of(postings: DataFrame, posting_tags: DataFrame,
                     known: tuple[str, ...] = KNOWN_SKILLS) -> DataFrame:
    """(step, skill, opened, open_postings, share), from step 0 with the known skills alone.

    A posting is open when all its tags are known. Ties go to the skill on more postings, then to
    the first in binary order. There is one step, and one small job, per skill of the taxonomy;
    postings are first reduced to their distinct sets of missing skills.
    """
    spark = postings.sparkSession
    checkpoint_dir(spark)
    tags = cohort_tags(analyst_cohort(postings), posting_tags)
    missing = F.array_sort(F.array_except(F.collect_set("skill"), F.array(*map(F.lit, known)).cast("array<string>")))
    gaps = (tags.groupBy("job_id").agg(missing.alias("missing"))
            .groupBy("missing").agg(F.count("*").alias("postings"))).checkpoint()
    wanted = {r.skill: r.n for r in gaps.select(F.explode("missing").alias("skill"), "postings")
              .groupBy("skill").agg(F.sum("postings").alias("n")).collect()}
    start = gaps.agg(F.coalesce(F.sum("postings"), F.lit(0)).alias("tagged"), F.coalesce(
        F.sum(F.when(F.size("missing") == 0, F.col("postings"))), F.lit(0)).alias("open")).first()
    rows, learned, total = [(0, None, start.open, start.open)], [], start.open
    while wanted:
        left = F.array_except("missing", F.array(*map(F.lit, learned)).cast("array<string>"))
        opens = {r.skill: r.n for r in gaps.select(left.alias("left"), "postings").filter(F.size("left") == 1)
                 .groupBy(F.col("left")[0].alias("skill")).agg(F.sum("postings").alias("n")).collect()}
        best = min(wanted, key=lambda s: (-opens.get(s, 0), -wanted[s], s.encode()))
        total += opens.get(best, 0)
        rows.append((len(rows), best, opens.get(best, 0), total))
        learned.append(best)
        del wanted[best]
    path = spark.createDataFrame(rows, "step int, skill string, opened bigint, open_postings bigint")
    tagged = start.tagged or None
    return path.withColumn("share", F.lit(100.0) * F.col("open_postings") / F.lit(tagged).cast("double"))


def learning_path(spark: SparkSession, folder: str) -> DataFrame:
    """Skills in the order that opens the most analyst postings to someone with three basic ones."""
    t = Tables(spark, folder)
    return learning_path_of(t.postings, t.posting_tags)
