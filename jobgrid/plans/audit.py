"""Stored rows that break a rule of the schema, found before reports are built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import Tables
from .learn import ROLE_LABELS
from .postings import posting_ids_of

FLAGS = ["clean", "vague", "likely_spam", "stale"]
WORK_MODES = ["onsite", "remote", "hybrid"]


def _broken(rows: DataFrame, table: str, key: str, rules: dict[str, Column]) -> DataFrame:
    """One row for each of `rows` and each rule whose condition holds."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return rows.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_id"), F.explode(names).alias("rule"))


def _not_in(column: str, allowed: list[str]) -> Column:
    return ~F.coalesce(F.col(column).isin(allowed), F.lit(False))


def audit_of(postings: DataFrame, posting_tags: DataFrame, run_log: DataFrame, skill_rules: DataFrame) -> DataFrame:
    """(table_name, row_id, rule) for every stored row and rule it breaks; none for a sound store."""
    wrong_ids = posting_ids_of(postings).select(F.lit("postings").alias("table_name"), F.col("job_id").alias("row_id"), F.lit("id").alias("rule"))
    values = _broken(postings, "postings", "job_id", {
        "role": _not_in("title_normalized", ROLE_LABELS), "flag": _not_in("data_quality_flag", FLAGS),
        "work_mode": _not_in("work_mode", WORK_MODES)})
    jobs = postings.select("job_id").distinct().withColumn("_job", F.lit(True))
    skills = skill_rules.select("skill").distinct().withColumn("_skill", F.lit(True))
    # A tag repeats an earlier one of its posting and skill; a posting has few tags.
    first = F.min("tag_id").over(Window.partitionBy("job_id", "skill"))
    tags = posting_tags.withColumn("_first", first).join(jobs, "job_id", "left").join(skills, "skill", "left")
    tag_rules = _broken(tags, "posting_tags", "tag_id", {
        "orphan": F.col("_job").isNull(), "skill": F.col("_skill").isNull(), "repeat": F.col("tag_id") > F.col("_first")})
    balanced = F.col("total_found") == F.col("new_added") + F.col("duplicates") + F.col("errors")
    runs = _broken(run_log, "run_log", "run_id", {"counts": ~F.coalesce(balanced, F.lit(False))})
    return wrong_ids.unionByName(values).unionByName(tag_rules).unionByName(runs)


def audit_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of a folder that breaks a rule of the schema."""
    t = Tables(spark, folder)
    return audit_of(t.postings, t.posting_tags, t.run_log, t.skill_rules)


AUDIT_STORE_SQL = """
SELECT 'postings' AS table_name, job_id AS row_id, 'id' AS rule FROM ({posting_ids})
UNION ALL SELECT 'postings', job_id, 'role' FROM postings WHERE coalesce(title_normalized, '') NOT IN ({roles})
UNION ALL SELECT 'postings', job_id, 'flag' FROM postings
  WHERE coalesce(data_quality_flag, '') NOT IN ('clean', 'vague', 'likely_spam', 'stale')
UNION ALL SELECT 'postings', job_id, 'work_mode' FROM postings
  WHERE coalesce(work_mode, '') NOT IN ('onsite', 'remote', 'hybrid')
UNION ALL SELECT 'posting_tags', tag_id::VARCHAR, 'orphan' FROM posting_tags t
  WHERE NOT EXISTS (SELECT 1 FROM postings p WHERE p.job_id = t.job_id)
UNION ALL SELECT 'posting_tags', tag_id::VARCHAR, 'skill' FROM posting_tags t
  WHERE NOT EXISTS (SELECT 1 FROM skill_rules r WHERE r.skill = t.skill)
UNION ALL SELECT 'posting_tags', tag_id::VARCHAR, 'repeat' FROM posting_tags t
  WHERE EXISTS (SELECT 1 FROM posting_tags u WHERE u.job_id = t.job_id AND u.skill = t.skill AND u.tag_id < t.tag_id)
UNION ALL SELECT 'run_log', run_id::VARCHAR, 'counts' FROM run_log
  WHERE (total_found = new_added + duplicates + errors) IS NOT TRUE
"""


def _audit_sql() -> str:
    from .postings import POSTING_IDS_SQL

    return AUDIT_STORE_SQL.format(posting_ids=POSTING_IDS_SQL, roles=", ".join(f"'{r}'" for r in ROLE_LABELS))


AUDIT_STORE_SQL = _audit_sql()
