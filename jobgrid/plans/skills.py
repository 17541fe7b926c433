"""Skill-level analyses: co-occurrence centrality and drift between stored and current tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.taxonomy import load_taxonomy, skills_in
from ..operators.cohort import analyst_cohort, cohort_tags
from ..operators.pagerank import weighted_pagerank
from ..tables import Tables
from .curate import _SQL_BEST, _SQL_RULES
from .market import skill_pair_postings_of


def skill_graph_rank_of(postings: DataFrame, posting_tags: DataFrame,
                        damping: float = 0.85) -> DataFrame:
    c = analyst_cohort(postings)
    nodes = cohort_tags(c, posting_tags).select(F.col("skill").alias("node")).distinct()
    pairs = skill_pair_postings_of(c, posting_tags)
    edges = (pairs.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"),
                          F.col("postings").cast("double").alias("w"))
             .unionByName(pairs.select(F.col("skill_b").alias("src"), F.col("skill_a").alias("dst"),
                                       F.col("postings").cast("double").alias("w"))))
    edges = edges.checkpoint()
    scores = weighted_pagerank(nodes, edges, damping=damping)
    partners = edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("partners"))
    return (scores.join(partners, "node", "left")
            .select(F.col("node").alias("skill"), "score",
                    F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners")))


def skill_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of each skill in the cohort's co-occurrence graph."""
    t = Tables(spark, folder)
    return skill_graph_rank_of(t.postings, t.posting_tags)


def tag_drift_of(postings: DataFrame, posting_tags: DataFrame, taxonomy) -> DataFrame:
    """Per skill: postings tagged in the stored table vs. by the current taxonomy.

    Both sides are long (job_id, skill) rows; a union and one aggregate per (job_id, skill)
    replaces a full outer join.
    """
    full = F.col("description_full")
    best = F.when(full.isNotNull() & (full != ""), full).otherwise(
        F.coalesce(F.col("description_raw"), F.lit("")))
    current = (postings.select("job_id", skills_in(best, taxonomy).alias("skills"))
               .select("job_id", F.explode_outer("skills").alias("skill"))
               .filter(F.col("skill").isNotNull())
               .select("job_id", "skill", F.lit(False).alias("s"), F.lit(True).alias("c")))
    stored = (posting_tags.join(postings.select("job_id"), "job_id", "left_semi")
              .select("job_id", "skill", F.lit(True).alias("s"), F.lit(False).alias("c")))
    both = (stored.unionByName(current).groupBy("job_id", "skill")
            .agg(F.max("s").alias("s"), F.max("c").alias("c")))
    return both.groupBy("skill").agg(
        F.count_if("s").alias("stored_postings"), F.count_if("c").alias("current_postings"),
        F.count_if(F.col("c") & ~F.col("s")).alias("added"),
        F.count_if(F.col("s") & ~F.col("c")).alias("removed"))


def tag_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How stored tags differ from what the current taxonomy finds in each best description."""
    t = Tables(spark, folder)
    return tag_drift_of(t.postings, t.posting_tags, load_taxonomy(t.skill_rules))


# SQL statement of tag_drift (DuckDB): stored and current tag sets joined in full.
TAG_DRIFT_SQL = f"""
WITH {_SQL_RULES},
cur AS (SELECT DISTINCT p.job_id, r.skill FROM postings p, rules r
        WHERE regexp_matches(lower({_SQL_BEST}), r.rx)),
sto AS (SELECT DISTINCT t.job_id, t.skill FROM posting_tags t JOIN postings p USING (job_id)),
both_ AS (SELECT coalesce(s.job_id, c.job_id) AS job_id, coalesce(s.skill, c.skill) AS skill,
                 s.job_id IS NOT NULL AS in_s, c.job_id IS NOT NULL AS in_c
          FROM sto s FULL OUTER JOIN cur c ON s.job_id = c.job_id AND s.skill = c.skill)
SELECT skill, count_if(in_s)::BIGINT AS stored_postings, count_if(in_c)::BIGINT AS current_postings,
       count_if(in_c AND NOT in_s)::BIGINT AS added, count_if(in_s AND NOT in_c)::BIGINT AS removed
FROM both_ GROUP BY skill
"""
