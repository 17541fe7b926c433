"""The analyst cohort and its skill tags.

Every market report counts the same population: clean postings with an analyst role. Tags are
kept in long form (job_id, skill) and deduplicated after the join to the cohort, so the join
and the de-duplication share one hash partitioning on job_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import NOT_ANALYST

CLEAN = "clean"


def is_clean():
    return F.col("data_quality_flag") == F.lit(CLEAN)


def analyst_cohort(postings: DataFrame) -> DataFrame:
    """Clean postings whose role is set and is not the non-analyst label."""
    role = F.col("title_normalized")
    return postings.filter(is_clean() & role.isNotNull() & (role != F.lit(NOT_ANALYST)))


def cohort_tags(cohort: DataFrame, posting_tags: DataFrame, *carry: str) -> DataFrame:
    """Distinct (job_id, skill) of cohort postings, with optional cohort columns carried along.

    Tags of job_ids outside the cohort are dropped by the inner join; repeated tag rows count
    once.
    """
    keep = ["job_id", *carry]
    tags = posting_tags.select("job_id", "skill")
    joined = tags.join(cohort.select(*keep), "job_id", "inner")
    return joined.dropDuplicates(["job_id", "skill"])


def tag_counts(cohort: DataFrame, posting_tags: DataFrame, *carry: str) -> DataFrame:
    """One row per tagged cohort posting: job_id, carried columns and skill_count."""
    tags = cohort_tags(cohort, posting_tags, *carry)
    return tags.groupBy("job_id", *carry).agg(F.count("*").alias("skill_count"))


def cohort_size(cohort: DataFrame, name: str = "cohort") -> DataFrame:
    """One-row frame with the cohort row count."""
    return cohort.agg(F.count("*").alias(name))
