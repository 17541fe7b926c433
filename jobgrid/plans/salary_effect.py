"""What each skill adds to the advertised salary, role, experience and the other skills held equal.

A ridge regression of the logarithm of the lower salary bound on the posting's skills, role and years
of experience. Spark reduces the postings to the sums the solution needs, one per pair of traits that
occur together; the driver solves one small linear system.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import analyst_cohort
from ..session import saved
from ..tables import Tables


def _trait(kind: str, value) -> F.Column:
    return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))


def skill_salary_effect_of(postings: DataFrame, posting_tags: DataFrame, penalty: float = 1.0) -> DataFrame:
    """(skill, postings, factor) of each skill on a cohort posting with a salary.

    A factor of 1.1 means ten percent more pay. `penalty` weighs the squared coefficients against the
    squared errors; the constant is free. An unknown role or experience is a trait of its own. The
    system has one row per skill, role and year count, so its size follows from the taxonomy, not from
    the number of postings.
    """
    salary = F.col("salary_min")
    paid = analyst_cohort(postings).filter((salary > 0) & ~F.isnan(salary) & (salary < float("inf")))
    tags = posting_tags.join(paid.select("job_id"), "job_id", "left_semi").groupBy("job_id").agg(
        F.collect_set(_trait("skill", F.col("skill"))).alias("skills"))
    traits = F.concat(F.array(_trait("all", F.lit("")), _trait("role", F.col("title_normalized")),
                              _trait("years", F.col("experience_min"))),
                      F.coalesce(F.array_sort("skills"), F.array().cast(tags.schema["skills"].dataType)))
    # Postings with equal traits are one row from here on.
    profiles = saved(paid.join(tags, "job_id", "left").select(traits.alias("traits"), F.log(salary).alias("pay"))
                     .groupBy("traits").agg(F.count("*").alias("n"), F.sum("pay").alias("pay")), "salary-profiles")
    one = profiles.select(F.explode("traits").alias("a"), "traits", "n", "pay")
    totals = [(r.a, r.n, r.pay) for r in one.groupBy("a").agg(F.sum("n").alias("n"), F.sum("pay").alias("pay")).collect()]
    together = one.select("a", F.explode("traits").alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()

    at = {trait: i for i, (trait, _, _) in enumerate(totals)}
    gram = np.diag([0.0 if trait.kind == "all" else penalty for trait, _, _ in totals]).reshape(len(at), len(at))
    for a, b, n in together:
        gram[at[a], at[b]] += n
    effects = np.linalg.solve(gram, np.array([pay for _, _, pay in totals]))
    rows = [(trait.value, n, float(np.exp(effects[at[trait]]))) for trait, n, _ in totals if trait.kind == "skill"]
    return postings.sparkSession.createDataFrame(rows, "skill string, postings bigint, factor double")


def skill_salary_effect(spark: SparkSession, folder: str) -> DataFrame:
    """The pay factor of each skill among analyst postings that disclose a salary."""
    t = Tables(spark, folder)
    return skill_salary_effect_of(t.postings, t.posting_tags)
