"""Curation jobs over the stored tables: validation, full-text recovery, re-tagging, roles.

Each job has a query form returning the changed column per posting, and a `run_*` form that is a
run over the stored tables. Validation, recovery and role recomputation restate the postings table
(Parquet has no UPDATE); re-tagging restates the tag table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import role_category
from ..functions.taxonomy import load_taxonomy, skills_in
from ..functions.text import ascii_lower, share
from ..operators.cohort import is_clean
from ..operators.ids import next_id, unique_ids
from ..sources.detail_pages import fetch_outcomes_of, gate_full_text_of
from ..tables import Tables
from . import postings as P
from .stored import StoredTables

DEFAULT_AS_OF = P.DEFAULT_AS_OF


# ---------------------------------------------------------------- full-text recovery


def clear_contaminated(postings: DataFrame) -> DataFrame:
    """Full texts still carrying aggregator navigation text become NULL."""
    full = F.col("description_full")
    dirty = F.coalesce(ascii_lower(full).contains("back to last search"), F.lit(False))
    return postings.withColumn("description_full", F.when(dirty, F.lit(None)).otherwise(full))


def latest_accepted(detail: DataFrame) -> DataFrame:
    """Per job_id, the text of its latest accepted fetch (greatest fetched_at, then fetch_id)."""
    gated = gate_full_text_of(detail).filter(F.col("accepted"))
    best = F.max(F.struct("fetched_at", "fetch_id", "text")).alias("_best")
    return gated.groupBy("job_id").agg(best).select("job_id", F.col("_best.text").alias("_fetched"))


def recovered_postings(postings: DataFrame, detail: DataFrame) -> DataFrame:
    """Postings with description_full after clearing and merging accepted fetches."""
    cleared = clear_contaminated(postings)
    full, url = F.col("description_full"), F.col("url")
    queued = is_clean() & (full.isNull() | (full == "")) & url.isNotNull() & (url != "")
    # Only pages of queued postings are parsed.
    wanted = detail.join(cleared.filter(queued).select("job_id"), "job_id", "left_semi")
    merged = cleared.join(latest_accepted(wanted), "job_id", "left")
    new_full = F.when(queued & F.col("_fetched").isNotNull(), F.col("_fetched")).otherwise(full)
    cols = [new_full.alias(c) if c == "description_full" else F.col(c) for c in postings.columns]
    return merged.select(*cols)


def recover_full_text_of(postings: DataFrame, detail: DataFrame) -> DataFrame:
    return recovered_postings(postings, detail).select("job_id", "description_full")


def recover_full_text(spark: SparkSession, folder: str) -> DataFrame:
    """New description_full of every posting after clearing and merging landed pages."""
    t = Tables(spark, folder)
    return recover_full_text_of(t.postings, t.detail_pages)


def run_recover_full_text(spark: SparkSession, store: StoredTables, pages_folder: str) -> dict:
    """Clear, queue and merge; reports cleared count, queue and fetch outcomes."""
    run, stored = store.start("recover full text"), store.read("postings")
    detail = Tables(spark, pages_folder).detail_pages
    cleared = stored.agg(F.count_if(F.coalesce(
        ascii_lower("description_full").contains("back to last search"), F.lit(False)))
        .alias("cleared")).first()["cleared"]
    queue = run.write("fetch_queue", P.fetch_queue_of(clear_contaminated(stored)), restate=True)
    run.write("postings", recovered_postings(stored, detail), restate=True)
    run.finish()
    queued = detail.join(queue.select("job_id"), "job_id", "left_semi")
    return {"cleared": cleared, "queue": queue, "outcomes": fetch_outcomes_of(queued)}


# ---------------------------------------------------------------- validation and roles


def run_validate(spark: SparkSession, store: StoredTables, as_of: str = DEFAULT_AS_OF) -> dict:
    """Recompute every quality flag; reports rows per flag and repeat posters."""
    run = store.start("validate")
    flagged = run.write("postings", P.quality_flags(store.read("postings"), as_of), restate=True)
    run.finish()
    flags = flagged.groupBy("data_quality_flag").agg(F.count("*").alias("postings"))
    return {"flags": flags, "repeat_posters": P.repeat_posters_of(flagged).count()}


def run_recompute_roles(spark: SparkSession, store: StoredTables) -> dict:
    """Overwrite every stored role with the current title rule; reports clean postings per role."""
    run = store.start("recompute roles")
    redone = run.write("postings", store.read("postings").withColumn("title_normalized", role_category("title")),
                       restate=True)
    run.finish()
    roles = redone.filter(is_clean()).groupBy(F.col("title_normalized").alias("role")).agg(
        F.count("*").alias("postings"))
    return {"roles": roles}


# ---------------------------------------------------------------- re-tagging


def retagged(postings: DataFrame, posting_tags: DataFrame, taxonomy) -> DataFrame:
    """The new tag table in long form (job_id, skill).

    Clean postings get the skills found in their best description; every tag row of any other
    job_id is kept as it is (repeats and unknown names included).
    """
    clean = postings.filter(is_clean())
    full = F.col("description_full")
    best = F.when(full.isNotNull() & (full != ""), full).otherwise(
        F.coalesce(F.col("description_raw"), F.lit("")))
    found = clean.select("job_id", skills_in(best, taxonomy).alias("skills"))
    fresh = (found.select("job_id", F.explode_outer("skills").alias("skill"))
             .filter(F.col("skill").isNotNull()))
    return kept_tags(postings, posting_tags).select("job_id", "skill").unionByName(fresh)


def kept_tags(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    """Tag rows that re-tagging leaves as they are: those of postings that are not clean."""
    return posting_tags.join(postings.filter(is_clean()).select("job_id"), "job_id", "left_anti")


def retag_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The tag table after re-tagging clean postings from their best description."""
    t = Tables(spark, folder)
    return retagged(t.postings, t.posting_tags, load_taxonomy(t.skill_rules))


def retag_summary_of(postings: DataFrame, taxonomy) -> DataFrame:
    clean = postings.filter(is_clean())
    full = F.col("description_full")
    use_full = full.isNotNull() & (full != "")
    best = F.when(use_full, full).otherwise(F.coalesce(F.col("description_raw"), F.lit("")))
    scored = clean.select(use_full.alias("full"), F.size(skills_in(best, taxonomy)).alias("n"))
    agg = scored.agg(F.count("*").alias("clean_rows"), F.count_if("full").alias("full_text_rows"),
                     F.count_if(~F.col("full")).alias("snippet_rows"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tags_written"),
                     F.count_if(F.col("n") > 0).alias("tagged_rows"))
    return agg.select("*", share("tagged_rows", "clean_rows").alias("tagged_share"))


def retag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Over clean postings: full-text and snippet rows, tags written and tagged share."""
    t = Tables(spark, folder)
    return retag_summary_of(t.postings, load_taxonomy(t.skill_rules))


def run_retag(spark: SparkSession, store: StoredTables, rules_folder: str, partitions: int | None = None) -> dict:
    """Replace the tags of clean postings; reports the re-tagging summary.

    Other tag rows keep their tag_id; new ones get ids above every id in use.
    """
    run = store.start("re-tag")
    taxonomy = load_taxonomy(Tables(spark, rules_folder).skill_rules)
    postings, tags = store.read("postings"), store.read("posting_tags")
    columns = ["tag_id", "job_id", "skill"]
    fresh = unique_ids(retagged(postings, tags.limit(0), taxonomy), ["job_id", "skill"],
                       next_id(tags, "tag_id"), "tag_id", partitions)
    run.write("posting_tags", kept_tags(postings, tags).select(*columns).unionByName(fresh.select(*columns)), restate=True)
    run.finish()
    return {"summary": retag_summary_of(postings, taxonomy)}


# SQL statements (DuckDB) of the re-tagging results: the taxonomy applied through a join with
# the rules table, whole-word patterns bounded by non-word characters.
_SQL_RULES = r"""
rules AS (
  SELECT skill, CASE WHEN whole_word THEN '(^|[^\p{L}\p{N}_])(' || pattern || ')($|[^\p{L}\p{N}_])'
                     ELSE pattern END AS rx
  FROM skill_rules)"""

_SQL_BEST = ("CASE WHEN description_full IS NOT NULL AND description_full <> '' "
             "THEN description_full ELSE coalesce(description_raw, '') END")

RETAG_POSTINGS_SQL = f"""
WITH {_SQL_RULES},
clean AS (SELECT job_id, lower({_SQL_BEST}) AS t FROM postings
          WHERE data_quality_flag = 'clean'),
fresh AS (SELECT DISTINCT c.job_id, r.skill FROM clean c, rules r WHERE regexp_matches(c.t, r.rx))
SELECT job_id, skill FROM posting_tags WHERE job_id NOT IN (SELECT job_id FROM clean)
UNION ALL
SELECT job_id, skill FROM fresh
"""

RETAG_SUMMARY_SQL = f"""
WITH {_SQL_RULES},
clean AS (SELECT job_id, description_full IS NOT NULL AND description_full <> '' AS is_full,
                 lower({_SQL_BEST}) AS t FROM postings WHERE data_quality_flag = 'clean'),
hits AS (SELECT c.job_id, count(DISTINCT r.skill) AS n FROM clean c, rules r
         WHERE regexp_matches(c.t, r.rx) GROUP BY c.job_id)
SELECT count(*)::BIGINT AS clean_rows, count_if(is_full)::BIGINT AS full_text_rows,
       count_if(NOT is_full)::BIGINT AS snippet_rows, coalesce(sum(h.n), 0)::BIGINT AS tags_written,
       count(h.job_id)::BIGINT AS tagged_rows,
       CASE WHEN count(*) <> 0 THEN 100.0::DOUBLE * count(h.job_id) / count(*) END AS tagged_share
FROM clean c LEFT JOIN hits h USING (job_id)
"""
