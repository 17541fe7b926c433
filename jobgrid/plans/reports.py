"""Composite reports: the five market findings, the data health report and the dashboard export.

The findings and health reports are long tables (section, measure, item, value) so that every
figure of every sub-report lands in one DataFrame that a notebook or BI tool can filter; each
section is one of the individual jobs, unioned by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import is_entry_level
from ..functions.taxonomy import domain_skills, load_taxonomy
from ..operators.cohort import analyst_cohort
from ..session import checkpoint_dir
from ..tables import Tables
from . import market as M
from . import postings as P


def _melt(df: DataFrame, section: str, item: str | None, measures: list[str]) -> DataFrame:
    """Long rows (section, item, measure, value) from a frame of numeric measure columns."""
    item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
    pairs = [x for m in measures for x in (F.lit(m), F.col(m).cast("double"))]
    return df.select(F.lit(section).alias("section"), item_col.alias("item"),
                     F.stack(F.lit(len(measures)), *pairs).alias("measure", "value"))


# Posting columns any cohort section of the composite reports reads.
_COHORT_COLUMNS = ["job_id", "title", "title_normalized", "company", "work_mode", "source",
                   "date_posted", "salary_min", "salary_max", "experience_min", "experience_max",
                   "data_quality_flag"]


def shared_cohort(postings: DataFrame, posting_tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The narrow cohort and its distinct tags, written once to the shared checkpoint folder.

    Every section of a composite report starts from these two tables instead of scanning and
    joining the full postings and tag tables again; the section functions re-apply the cohort
    filter, which is then a no-op on already-filtered rows.
    """
    checkpoint_dir(postings.sparkSession)
    cohort = analyst_cohort(postings).select(*_COHORT_COLUMNS).checkpoint()
    tags = (posting_tags.select("job_id", "skill").join(cohort.select("job_id"), "job_id",
                                                        "left_semi")
            .dropDuplicates(["job_id", "skill"]).checkpoint())
    return cohort, tags


def findings_report_of(postings: DataFrame, posting_tags: DataFrame,
                       skill_rules: DataFrame) -> DataFrame:
    domains = domain_skills(load_taxonomy(skill_rules))
    postings, posting_tags = shared_cohort(postings, posting_tags)
    sections = [
        _melt(M.entry_level_share_of(postings), "entry_level", None,
              ["cohort", "entry_level", "share"]),
        _melt(M.entry_vs_market_of(postings, posting_tags), "entry_vs_market", None,
              ["entry_tagged", "rest_tagged", "entry_mean", "rest_mean"]),
        _melt(M.demanding_entry_share_of(postings, posting_tags), "demanding_entry", None,
              ["tagged_entry", "demanding", "share"]),
        _melt(M.top_entry_postings_of(postings, posting_tags)
              .withColumn("posting", F.concat_ws(" | ", "title", "company", "job_id")),
              "top_entry_postings", "posting", ["rank", "skill_count"]),
        _melt(M.top_skills_of(postings, posting_tags), "top_skills", "skill",
              ["rank", "postings", "share"]),
        _melt(M.skill_pairs_of(postings, posting_tags)
              .withColumn("pair", F.concat_ws(" + ", "skill_a", "skill_b")), "skill_pairs",
              "pair", ["rank", "postings", "share"]),
        _melt(M.top_bundle_share_of(postings, posting_tags)
              .withColumn("bundle", F.concat_ws(" + ", "skill_1", "skill_2", "skill_3")),
              "top_bundle", "bundle", ["postings", "cohort", "share"]),
        _melt(M.role_demand_of(postings), "role_demand", "role", ["postings", "share"]),
        _melt(M.domain_demand_of(postings, posting_tags, domains), "domain_demand", "skill",
              ["postings", "share"]),
        _melt(M.domain_by_role_of(postings, posting_tags), "bfsi_by_role", "role",
              ["postings", "bfsi", "share"]),
        _melt(M.company_spread_of(postings), "company_spread", None,
              ["cohort", "companies", "per_company"]),
        _melt(M.top_companies_of(postings), "top_companies", "company",
              ["rank", "postings", "share"]),
        _melt(M.company_concentration_of(postings), "concentration", "label",
              ["top10", "cohort", "share"]),
        _melt(M.company_skill_bar_of(postings, posting_tags), "company_skill_bar", "company",
              ["rank", "tagged_postings", "mean_skills"]),
        _melt(M.role_profiles_of(postings, posting_tags), "role_profiles", "role",
              ["postings", "tagged", "mean_skills"]),
        _melt(M.role_top_skills_of(postings, posting_tags)
              .withColumn("role_skill", F.concat_ws(": ", "role", "skill")), "role_top_skills",
              "role_skill", ["rank", "postings", "share"]),
        _melt(M.role_leading_skill_of(postings, posting_tags)
              .withColumn("role_skill", F.concat_ws(": ", "role", "skill")), "role_leading_skill",
              "role_skill", ["postings"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def findings_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five market findings in one long table (section, item, measure, value)."""
    t = Tables(spark, folder)
    return findings_report_of(t.postings, t.posting_tags, t.skill_rules)


def health_report_of(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    cohort, tags = shared_cohort(postings, posting_tags)
    entry = cohort.agg(F.count_if(is_entry_level("title")).alias("entry_level"))
    sections = [
        _melt(P.dataset_funnel_of(postings), "funnel", None,
              ["all_rows", "clean_rows", "clean_share", "cohort_rows", "cohort_share"]),
        _melt(P.field_coverage_of(cohort), "field_coverage", "measure", ["postings", "share"]),
        _melt(P.skill_coverage_of(cohort, tags), "skill_coverage", None,
              ["cohort", "tagged", "untagged", "tagged_share", "untagged_share", "mean_skills"]),
        _melt(entry, "entry_level", None, ["entry_level"]),
        _melt(M.top_companies_of(cohort, 10), "top_companies", "company",
              ["rank", "postings", "share"]),
        _melt(P.role_spread_of(postings).withColumn("excluded", F.col("excluded").cast("int")),
              "role_spread", "role", ["postings", "share", "excluded"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data health: funnel, field and skill coverage, entry level, top companies, role spread."""
    t = Tables(spark, folder)
    return health_report_of(t.postings, t.posting_tags)


def dashboard_postings_of(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    """Cohort postings with their sorted distinct tags, tag count and entry-level flag."""
    c = analyst_cohort(postings)
    tags = (posting_tags.select("job_id", "skill").join(c.select("job_id"), "job_id", "left_semi")
            .groupBy("job_id").agg(F.array_sort(F.collect_set("skill")).alias("skills")))
    out = c.join(tags, "job_id", "left")
    skills = F.coalesce(F.col("skills"), F.array().cast("array<string>"))
    return out.select("job_id", "title", "title_normalized", "company", "location", "work_mode",
                      "experience_min", "experience_max", "salary_min", "salary_max",
                      "date_posted", skills.alias("skills"),
                      F.size(skills).cast("int").alias("skill_count"),
                      is_entry_level("title").alias("entry_level"))


def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort postings with tags, flat for a BI dashboard (see `write_dashboard`)."""
    t = Tables(spark, folder)
    return dashboard_postings_of(t.postings, t.posting_tags)


def write_dashboard(spark: SparkSession, folder: str, out: str) -> dict:
    """Write the dashboard tables under `out` (which must not exist yet): the cohort postings
    and a long table with one row per cohort posting and tag."""
    postings_path = f"{out}/dashboard_postings"
    tags_path = f"{out}/dashboard_posting_skills"
    dashboard_export(spark, folder).write.mode("errorifexists").parquet(postings_path)
    wide = spark.read.parquet(postings_path)
    (wide.select("job_id", "title_normalized", "company", F.explode("skills").alias("skill"))
     .write.mode("errorifexists").parquet(tags_path))
    return {"postings": postings_path, "posting_skills": tags_path}


# SQL statement of dashboard_export (DuckDB).
DASHBOARD_EXPORT_SQL = M.COHORT_SQL + f""",
t AS (SELECT job_id, list_sort(list(skill)) AS skills FROM ctags GROUP BY job_id)
SELECT c.job_id, c.title, c.title_normalized, c.company, c.location, c.work_mode,
       c.experience_min, c.experience_max, c.salary_min, c.salary_max, c.date_posted,
       coalesce(t.skills, []::VARCHAR[]) AS skills,
       len(coalesce(t.skills, []::VARCHAR[]))::INT AS skill_count,
       {M._ENTRY_SQL} AS entry_level
FROM cohort c LEFT JOIN t USING (job_id)
"""
