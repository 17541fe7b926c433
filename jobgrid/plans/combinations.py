"""Skill combinations of any size that employers ask for together, against what chance would give."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import analyst_cohort, cohort_tags
from ..session import saved
from ..tables import Tables

MIN_SHARE = 0.5  # percent of the cohort


def skill_combinations_of(postings: DataFrame, posting_tags: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(skills, size, postings, share, expected_share) of each set of two or more skills.

    A set counts if at least `min_share` percent of the cohort, untagged postings included, carry all
    of it. `expected_share` is the product of the single skills' shares. Without tags there are no rows.
    """
    cohort = analyst_cohort(postings)
    tags = cohort_tags(cohort, posting_tags)
    baskets = saved(tags.groupBy("job_id").agg(F.collect_set("skill").alias("items")).select("items"), "baskets")
    whole, tagged = cohort.count(), baskets.count()
    if not tagged:
        return baskets.select(F.lit("").alias("skills"), F.lit(0).alias("size"), F.lit(0).cast("bigint").alias("postings"),
                              F.lit(0.0).alias("share"), F.lit(0.0).alias("expected_share"))
    # The search counts against the tagged postings; a hair below the limit, so that rounding loses no set.
    support = min(1.0, min_share / 100 * whole / tagged * (1 - 1e-9))
    found = saved(FPGrowth(minSupport=support).fit(baskets).freqItemsets, "frequent-sets")
    found = found.filter(F.lit(100.0) * F.col("freq") >= F.lit(min_share) * F.lit(float(whole)))
    # Every skill of a frequent set is frequent itself, so the join finds them all.
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("skill"), (F.col("freq") / whole).alias("chance"))
    sets = found.filter(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    return (sets.select("items", "freq", F.explode("items").alias("skill")).join(single, "skill")
            .groupBy("items", "freq").agg(F.product("chance").alias("chance"))
            .select(F.array_join("items", " | ").alias("skills"), F.size("items").alias("size"), F.col("freq").alias("postings"),
                    (100.0 * F.col("freq") / whole).alias("share"), (100.0 * F.col("chance")).alias("expected_share")))


def skill_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Every set of skills that at least half a percent of the analyst postings ask for together."""
    t = Tables(spark, folder)
    return skill_combinations_of(t.postings, t.posting_tags)
