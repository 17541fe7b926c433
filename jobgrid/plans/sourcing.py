"""What landed pages say about the searches behind them and about stored postings.

`keyword_yield` shows which search keywords are worth their API calls; `refresh_active_flags` keeps
the active flag of stored postings in step with what the pages still show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rules import NOT_ANALYST, posting_id, role_category
from ..sources import listing_pages as lp
from ..sources import search_pages as sp
from ..session import saved
from ..tables import Tables
from .postings import sql_role
from .stored import StoredTables

DEFAULT_AS_OF = sp.DEFAULT_AS_OF


# ---------------------------------------------------------------- search keywords


def keyword_yield_of(pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    # The keyword travels inside page_id, so the parsed results need no join back to their pages.
    keyed = pages.withColumn("page_id", F.struct("page_id", "keyword"))
    results = sp.arrivals(keyed, as_of).select(
        "job_id", F.col("page_id.keyword").alias("keyword"),
        F.struct("fetched_at", "page_id.page_id", "position").alias("arrival"),
        (role_category("title") != NOT_ANALYST).alias("analyst"))
    found = results.groupBy("job_id", "keyword").agg(
        F.min("arrival").alias("arrival"), F.count("*").alias("results"), F.max("analyst").alias("analyst"))
    # One row per keyword and posting is left, so a posting's group is no larger than the keywords.
    posting = Window.partitionBy("job_id")
    known = F.col("job_id").isNotNull()
    ranked = found.select(
        "keyword", F.lit(0).alias("pages"), "results", known.alias("posting"),
        (known & (F.row_number().over(posting.orderBy("arrival", "keyword")) == 1)).alias("first"),
        (known & (F.count("*").over(posting) == 1)).alias("only"), (known & F.col("analyst")).alias("analyst"))
    searched = pages.select("keyword", F.lit(1).alias("pages"), F.lit(0).alias("results"),
                            *[F.lit(False).alias(c) for c in ("posting", "first", "only", "analyst")])
    return searched.unionByName(ranked).groupBy("keyword").agg(
        F.sum("pages").alias("pages"), F.sum("results").alias("results"),
        F.count_if("posting").alias("postings"), F.count_if("first").alias("first_here"),
        F.count_if("only").alias("only_here"), F.count_if("analyst").alias("analyst_postings"))


def keyword_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per search keyword: pages, results, postings, and the postings it found first or alone."""
    return keyword_yield_of(Tables(spark, folder).search_pages)


KEYWORD_YIELD_SQL = f"""
WITH f AS ({sp.FLATTEN_SEARCH_PAGES_SQL}),
a AS (
  SELECT s.keyword, s.fetched_at, f.page_id, f.position,
         {sql_role('lower(f.title)')} <> '{NOT_ANALYST}' AS analyst,
         md5({sp._sql_strip('lower(f.title)')} || {sp._sql_strip('lower(f.company)')}
             || {sp._sql_strip('f.url')}) AS job_id
  FROM f JOIN search_pages s USING (page_id) WHERE f.status = 'ok' AND f.url IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, page_id, position) AS k FROM a),
o AS (SELECT job_id FROM a GROUP BY job_id HAVING count(DISTINCT coalesce('=' || keyword, '')) = 1),
y AS (
  SELECT keyword, count(*) AS results, count(DISTINCT job_id) AS postings,
         count_if(k = 1 AND job_id IS NOT NULL) AS first_here,
         count(DISTINCT CASE WHEN job_id IN (SELECT job_id FROM o WHERE job_id IS NOT NULL) THEN job_id END) AS only_here,
         count(DISTINCT CASE WHEN analyst THEN job_id END) AS analyst_postings
  FROM r GROUP BY keyword),
p AS (SELECT keyword, count(*) AS pages FROM search_pages GROUP BY keyword)
SELECT p.keyword, pages::BIGINT AS pages, coalesce(results, 0)::BIGINT AS results,
       coalesce(postings, 0)::BIGINT AS postings, coalesce(first_here, 0)::BIGINT AS first_here,
       coalesce(only_here, 0)::BIGINT AS only_here, coalesce(analyst_postings, 0)::BIGINT AS analyst_postings
FROM p LEFT JOIN y ON p.keyword IS NOT DISTINCT FROM y.keyword
"""


# ---------------------------------------------------------------- active flags


def sightings(search_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """(job_id, day) of every accepted result and card of the landed pages."""
    found = sp.flatten_pages(search_pages).select("status", "title", "company", "url", "fetched_at")
    cards = lp.cards_of(listing_pages).select("status", "title", "company", "url", "fetched_at")
    days = [df.filter(F.col("status") == "ok").select(
        posting_id("title", "company", "url").alias("job_id"), F.to_date("fetched_at").alias("day"))
        for df in (found, cards)]
    return days[0].unionByName(days[1]).filter(F.col("job_id").isNotNull())


def active_flags(postings: DataFrame, seen: DataFrame, as_of: str = DEFAULT_AS_OF,
                 days: int = 30) -> DataFrame:
    """`postings` with `last_seen`, and `is_active` true when that is at most `days` before as_of.

    `seen` has (job_id, day). Days after as_of are ignored. A posting without any known day keeps
    its flag.
    """
    today = F.lit(as_of).cast("date")
    latest = seen.filter(F.col("day") <= today).groupBy("job_id").agg(F.max("day").alias("_day"))
    scraped = F.when(F.col("date_scraped") <= today, F.col("date_scraped"))
    dated = postings.join(latest, "job_id", "left").withColumn("last_seen", F.greatest(scraped, "_day"))
    active = F.when(F.col("last_seen").isNull(), F.col("is_active")).otherwise(
        F.date_diff(today, F.col("last_seen")) <= days)
    return dated.withColumn("is_active", active).select(*postings.columns, "last_seen")


def refresh_active_flags(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The day each stored posting was last seen, and whether it is still active."""
    t = Tables(spark, folder)
    flagged = active_flags(t.postings.select("job_id", "date_scraped", "is_active"),
                           sightings(t.search_pages, t.listing_pages), as_of)
    return flagged.select("job_id", "last_seen", "is_active")


def run_refresh_active_flags(spark: SparkSession, store: StoredTables, pages_folder: str,
                             as_of: str = DEFAULT_AS_OF) -> dict:
    """Restate postings with fresh active flags; reports how many changed either way."""
    run, stored, t = store.start("refresh active flags"), store.read("postings"), Tables(spark, pages_folder)
    flagged = active_flags(stored.withColumn("_before", F.col("is_active")),
                           sightings(t.search_pages, t.listing_pages), as_of)
    staged = saved(flagged, "active-flags")
    run.write("postings", staged.select(*stored.columns), restate=True)
    run.finish()
    before, now = F.coalesce("_before", F.lit(False)), F.coalesce("is_active", F.lit(False))
    changed = staged.agg(F.count_if(before & ~now).alias("inactive"), F.count_if(~before & now).alias("active")).first()
    return {"became_inactive": changed.inactive, "active_again": changed.active}
