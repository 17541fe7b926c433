"""Ingest: landed pages become new stored postings, their tags and one run-log row.

A run takes every landed page as one batch. Results are flattened, defaulted and hashed to a
posting id; the first arrival of each id (by fetch time, page, position) is kept with a
combinable min-aggregate; ids already stored are removed with a left anti-join on job_id; the
new rows are derived with JVM expressions and tagged from the taxonomy. Nothing passes through
the driver except the one-row run counts inside the plan.

Writing (`run_*`) puts new postings, tags, rejects and the run-log row in the run's own partitions
of the stored tables, which show together when the run is finished. The log's counts are observed
while the rows are written, without another scan. A rerun over the same pages adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.taxonomy import load_taxonomy, skills_in
from ..operators.ids import next_id, unique_ids
from ..sources import listing_pages as lp
from ..sources import search_pages as sp
from ..session import saved
from ..tables import Tables, conform_postings
from .stored import REJECTS, TAKEN_PAGES, StoredTables

DEFAULT_AS_OF = sp.DEFAULT_AS_OF
KEYWORD = "all keywords"

NEW_POSTING_COLUMNS = ["job_id", "title", "title_normalized", "company", "location", "work_mode",
                       "experience_min", "experience_max", "salary_min", "salary_max",
                       "salary_raw", "description_raw", "url", "date_posted", "date_scraped",
                       "source"]


def _unseen(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose job_id is not stored yet.

    The stored ids are first narrowed to those of the batch with a left-semi join whose small
    side (the batch ids) adaptive execution can broadcast, so the stored table is scanned but
    not shuffled; the anti-join then runs against that small set.
    """
    batch_ids = rows.select("job_id")
    known = stored.select("job_id").join(batch_ids, "job_id", "left_semi")
    return rows.join(known, "job_id", "left_anti")


# ---------------------------------------------------------------- search API


def search_batch(pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(first arrivals of accepted results with derived columns, all flattened results)."""
    flat = sp.flatten_pages(pages, as_of)
    return search_firsts(flat, as_of), flat


def search_firsts(flat: DataFrame, as_of: str) -> DataFrame:
    """First arrival of each accepted result with a url, with derived columns."""
    results = (flat.filter((F.col("status") == "ok") & F.col("url").isNotNull())
               .withColumn("job_id", sp.posting_id("title", "company", "url")))
    firsts = sp.first_arrivals(results.select(
        "job_id", "fetched_at", "page_id", "position", "title", "company", "location",
        "description", "url", "date_posted", "salary_min_annual", "salary_max_annual"))
    return sp.api_postings(firsts, as_of)


def new_search_postings(pages: DataFrame, stored: DataFrame,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    firsts, _ = search_batch(pages, as_of)
    return _unseen(firsts, stored).select(*NEW_POSTING_COLUMNS)


def ingest_search_pages(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """New postings an ingest of all landed search pages would add (ids not yet stored)."""
    t = Tables(spark, folder)
    return new_search_postings(t.search_pages, t.postings, as_of)


def search_counts() -> list[Column]:
    """found and errors over flattened results.

    Rejected results are not found at all; an accepted result without a url is an error.
    """
    ok = F.col("status") == "ok"
    return [F.count_if(ok).alias("found"), F.count_if(ok & F.col("url").isNull()).alias("errors")]


# ---------------------------------------------------------------- listing site


def listing_batch(pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(first arrivals of accepted cards with derived columns, all derived cards)."""
    derived = lp.listing_postings(lp.cards_of(pages), as_of)
    return listing_firsts(derived), derived


def _accepted_card():
    return (F.col("status") == "ok") & F.col("salary_valid")


def listing_firsts(derived: DataFrame) -> DataFrame:
    """First arrival of each accepted card."""
    payload = [c for c in derived.columns if c not in ("job_id", "status", "salary_valid")]
    firsts = sp.first_arrivals(derived.filter(_accepted_card()).select("job_id", *payload))
    return firsts.drop("arrivals")


def new_listing_postings(pages: DataFrame, stored: DataFrame,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    firsts, _ = listing_batch(pages, as_of)
    return _unseen(firsts, stored).select(*NEW_POSTING_COLUMNS, "experience_raw", "skills_raw")


def ingest_listing_pages(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """New postings an ingest of all landed listing pages would add (ids not yet stored)."""
    t = Tables(spark, folder)
    return new_listing_postings(t.listing_pages, t.postings, as_of)


def listing_counts() -> list[Column]:
    """found and errors over derived cards: accepted cards are found, never errors."""
    return [F.count_if(_accepted_card()).alias("found"), F.lit(0).cast("bigint").alias("errors")]


def listing_card_rejects(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Listing cards of a folder that give no posting, with the reason."""
    cards = lp.cards_of(Tables(spark, folder).listing_pages)
    return listing_rejects(lp.listing_postings(cards, as_of))


def listing_rejects(derived: DataFrame) -> DataFrame:
    """Derived cards that give no posting, with the reason."""
    reason = (F.when(F.col("status") != "ok", F.lit("empty title or company"))
              .when(~F.col("salary_valid"), F.lit("unreadable salary label")))
    return derived.select("page_id", "position", "title", "company", "salary_raw",
                          reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- shared run machinery


def tags_for(new_rows: DataFrame, text, taxonomy) -> DataFrame:
    """(job_id, skill, position) tags of new rows; explode_outer keeps the regexes evaluated once."""
    tagged = new_rows.select("job_id", skills_in(text, taxonomy).alias("skills"))
    return (tagged.select("job_id", F.posexplode_outer("skills").alias("pos", "skill"))
            .filter(F.col("skill").isNotNull()))


def tagged_text(source: str) -> Column:
    """The text of a new posting that its ingest tags."""
    return F.col("description_raw") if source == "adzuna" else F.concat_ws(" ", "skills_raw", "description_raw", "title")


def stored_posting_rows(new_rows: DataFrame, source: str) -> DataFrame:
    """New rows widened to the stored schema with column defaults."""
    defaults = {"is_active": F.lit(True), "data_quality_flag": F.lit("clean")}
    if source == "adzuna":
        defaults.update({"experience_raw": F.lit(""), "skills_raw": F.lit("")})
    df = new_rows
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, value)
    return conform_postings(df)


def run_rejects(kind: str, pages: DataFrame, flat: DataFrame) -> DataFrame:
    """(page_id, position, reason) of everything a run leaves out; position NULL for a page.

    `flat` holds the parsed results or derived cards of `pages`.
    """
    if kind == "adzuna":
        results = flat.filter(F.col("status") == "rejected").select(
            "page_id", "position", F.lit("rejected result").alias("reason"))
        no_url = flat.filter((F.col("status") == "ok") & F.col("url").isNull()).select(
            "page_id", "position", F.lit("null url").alias("reason"))
        whole = sp.page_rejects(pages).select(
            "page_id", F.lit(None).cast("int").alias("position"), "reason")
        return results.unionByName(no_url).unionByName(whole)
    return listing_rejects(flat).select("page_id", "position", "reason")


def ingest_job(kind: str, folder: str, as_of: str) -> str:
    """The name that all ingests of one landing folder as of one date share."""
    return f"{kind} ingest of {folder} as of {as_of}"


def run_log_rows(counts: DataFrame, first_id: int) -> DataFrame:
    """Run-log rows from (position, run_date, source, found, added, errors), numbered from first_id."""
    return counts.select(
        (F.col("position") + first_id).cast("bigint").alias("run_id"), F.col("run_date").cast("date"), "source",
        F.lit(KEYWORD).alias("keyword"), F.col("found").alias("total_found"), F.col("added").alias("new_added"),
        (F.col("found") - F.col("added") - F.col("errors")).alias("duplicates"), "errors",
        F.lit(None).cast("string").alias("notes"))


def _run(spark: SparkSession, store: StoredTables, kind: str, pages_folder: str, as_of: str,
         partitions: int | None) -> dict:
    """Ingest the landed pages of a folder that no earlier run has taken.

    The ids of ingested pages are a stored table: pages that land later make the next run, and a
    page is never taken twice.
    """
    run = store.start(ingest_job(kind, pages_folder, as_of))
    t = Tables(spark, pages_folder)
    landed = t.search_pages if kind == "adzuna" else t.listing_pages
    taken = store.read(TAKEN_PAGES).filter(F.col("source") == kind)
    # The run works on exactly the pages it records, also when more land meanwhile.
    batch = run.write(TAKEN_PAGES, landed.join(taken, "page_id", "left_anti").select(
        F.lit(kind).alias("source"), "page_id").distinct())
    if batch.isEmpty():
        return {"committed": False, "reason": "no new pages"}
    pages = landed.join(batch, "page_id", "left_semi")
    # Pages are parsed once; new rows, counts and rejects all read the parsed results.
    found, added = Observation(), Observation()
    stored = store.read("postings")
    if kind == "adzuna":
        flat = saved(sp.flatten_pages(pages, as_of).observe(found, *search_counts()), "parsed-pages")
        new_rows = _unseen(search_firsts(flat, as_of), stored).select(*NEW_POSTING_COLUMNS)
    else:
        derived = lp.listing_postings(lp.cards_of(pages), as_of)
        flat = saved(derived.observe(found, *listing_counts()), "parsed-pages")
        new_rows = _unseen(listing_firsts(flat), stored).select(*NEW_POSTING_COLUMNS, "experience_raw", "skills_raw")
    new_stored = run.write("postings", stored_posting_rows(new_rows, kind), observe=added)
    tags = tags_for(new_stored, tagged_text(kind), load_taxonomy(t.skill_rules))
    run.write("posting_tags", unique_ids(tags, ["job_id", "pos"], next_id(store.read("posting_tags"), "tag_id"),
                                         "tag_id", partitions).select("tag_id", "job_id", "skill"))
    counts = spark.createDataFrame([(0, as_of, kind, found.get["found"], added.get["rows"], found.get["errors"])],
                                   "position int, run_date string, source string, found bigint, added bigint, errors bigint")
    run.write("run_log", run_log_rows(counts, next_id(store.read("run_log"), "run_id").first()[0]).coalesce(1))
    run.write(REJECTS, run_rejects(kind, pages, flat).select(F.lit(kind).alias("source"), "*"))
    return {"committed": True, "run": run.finish()}


def run_search_ingest(spark: SparkSession, pages_folder: str, store: StoredTables,
                      as_of: str = DEFAULT_AS_OF, partitions: int | None = None) -> dict:
    """Ingest all landed search pages of `pages_folder` into `store` as one run."""
    return _run(spark, store, "adzuna", pages_folder, as_of, partitions)


def run_listing_ingest(spark: SparkSession, pages_folder: str, store: StoredTables,
                       as_of: str = DEFAULT_AS_OF, partitions: int | None = None) -> dict:
    """Ingest all landed listing pages of `pages_folder` into `store` as one run."""
    return _run(spark, store, "naukri", pages_folder, as_of, partitions)


def _ingest_sql() -> str:
    from ..sources.search_pages import FLATTEN_SEARCH_PAGES_SQL, _sql_strip
    from .postings import sql_experience, sql_role

    lo, hi = sql_experience("ld")
    text = "lower(coalesce(title, '') || ' ' || coalesce(description, ''))"
    return f"""
WITH f AS ({FLATTEN_SEARCH_PAGES_SQL}),
a AS (
  SELECT f.*, s.fetched_at,
         md5({_sql_strip('lower(f.title)')} || {_sql_strip('lower(f.company)')}
             || {_sql_strip('f.url')}) AS job_id
  FROM f JOIN search_pages s USING (page_id)
  WHERE f.status = 'ok' AND f.url IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, page_id, position) AS k
      FROM a),
n AS (SELECT *, lower(title) AS lt, lower(description) AS ld,
             floor(salary_min_annual / 1000.0 + 0.5) / 100.0 AS smin,
             floor(salary_max_annual / 1000.0 + 0.5) / 100.0 AS smax
      FROM r WHERE k = 1 AND job_id NOT IN (SELECT job_id FROM postings))
SELECT job_id, title, {sql_role('lt')} AS title_normalized, company, location,
  CASE WHEN contains({text}, 'remote') OR contains({text}, 'work from home') THEN 'remote'
       WHEN contains({text}, 'hybrid') THEN 'hybrid' ELSE 'onsite' END AS work_mode,
  {lo} AS experience_min, {hi} AS experience_max, smin AS salary_min, smax AS salary_max,
  CASE WHEN smin IS NULL OR smin = 0 THEN 'Not Disclosed'
       ELSE smin::VARCHAR || '-' || coalesce(smax::VARCHAR, 'None') || ' LPA' END AS salary_raw,
  description AS description_raw, url, date_posted, DATE '2024-03-31' AS date_scraped,
  'adzuna' AS source
FROM n
"""


# SQL statement of ingest_search_pages (DuckDB), built from the same rule fragments.
INGEST_SEARCH_PAGES_SQL = _ingest_sql()
