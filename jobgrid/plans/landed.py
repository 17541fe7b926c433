"""Jobs over all that ever landed: one table of every result, and the stored tables made anew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.taxonomy import load_taxonomy
from ..operators.ids import next_id, unique_ids
from ..session import saved, scratch_path
from ..sources import listing_pages as lp
from ..sources import search_pages as sp
from ..tables import Tables
from . import ingest
from .stored import REJECTS, STREAMED, TAKEN_PAGES, StoredTables

# ---------------------------------------------------------------- every result, in arrival order


def union_batches_of(search_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Every accepted result of both sources with its keyword and its place in that keyword's batch.

    Nothing is merged away. Results are numbered by day, page and position: days and pages carry
    running totals, so no task ever sorts more than one keyword's results of one day.
    """
    found = sp.flatten_pages(search_pages, carry=("keyword",)).select(
        F.lit("adzuna").alias("source"), "page_id", "position", "keyword", "fetched_at", "status", "title", "company",
        "url", F.col("description").alias("description_raw"))
    cards = lp.cards_of(listing_pages, carry=("keyword",)).select(F.lit("naukri").alias("source"), *found.columns[1:])
    results = saved(found.unionByName(cards).filter(F.col("status") == "ok")
                    .withColumn("day", F.to_date("fetched_at")), "landed-results")
    batch = ["source", "keyword"]
    days = results.groupBy(*batch, "day").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*batch).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*(F.col(c).alias(f"_{c}") for c in [*batch, "day"]), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*batch, "day").orderBy("fetched_at", "page_id", "position")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*batch, "day"]]
    return results.withColumn("place", F.row_number().over(within)).join(days, same).select(
        "source", "page_id", "position", "keyword", (F.col("before") + F.col("place")).alias("arrival"),
        "title", "company", "url", "description_raw")


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every result that landed in a folder, with its source, keyword and arrival order."""
    t = Tables(spark, folder)
    return union_batches_of(t.search_pages, t.listing_pages)


# ---------------------------------------------------------------- rebuilding the stored tables


def rebuild(store: StoredTables, search_pages: DataFrame, listing_pages: DataFrame, skill_rules: DataFrame,
            since: str | None = None) -> DataFrame:
    """Restate every stored table from the landed pages; returns the postings stored then.

    The tables become what daily ingests would have left, had each day's search pages and then its
    listing pages been taken in one run each. No day is replayed: a posting belongs to the first run
    that found it, which one aggregation tells for all postings. Readers see the old tables until
    the new ones are complete.

    With `since`, a date, what runs before that day stored stays and only later pages are read: this
    repairs the tables after pages of that day landed late. Postings that are made anew start without
    flags and full texts from curation, so validate and recover afterwards.
    """
    run, day = store.start("rebuild"), F.to_date("fetched_at")
    postings, tags, run_log, rejects, taken = (store.read(t) for t in ("postings", "posting_tags", "run_log", REJECTS, TAKEN_PAGES))

    def earlier(rows: DataFrame, column: str) -> DataFrame:
        return rows.filter(F.col(column) < F.lit(since).cast("date")) if since else rows.limit(0)

    if since:
        search_pages, listing_pages = (p.filter(day >= F.lit(since).cast("date")) for p in (search_pages, listing_pages))
    kept = earlier(postings, "date_scraped")
    kept_tags, kept_runs = tags.join(kept.select("job_id"), "job_id", "left_semi"), earlier(run_log, "run_date")
    flat = saved(sp.flatten_pages(search_pages, day), "parsed-search-pages")
    cards = saved(lp.listing_postings(lp.cards_of(listing_pages), day), "parsed-listing-pages")
    columns = [*ingest.NEW_POSTING_COLUMNS, "experience_raw", "skills_raw"]
    found = ingest.search_firsts(flat, day).withColumns({"experience_raw": F.lit(""), "skills_raw": F.lit("")})
    both = found.select(*columns).unionByName(ingest.listing_firsts(cards).select(*columns))
    # Each source gives a posting once; of one day's runs the search pages come first.
    first = F.min(F.struct("date_scraped", "source", *[c for c in columns if c not in ("job_id", "date_scraped", "source")]))
    firsts = both.groupBy("job_id").agg(first.alias("first")).select("job_id", "first.*")
    new = saved(ingest.stored_posting_rows(firsts.join(kept.select("job_id"), "job_id", "left_anti"), "naukri"), "new-postings")
    result = run.write("postings", kept.unionByName(new), restate=True)

    text = F.when(F.col("source") == "adzuna", ingest.tagged_text("adzuna")).otherwise(ingest.tagged_text("naukri"))
    numbered = unique_ids(ingest.tags_for(new, text, load_taxonomy(skill_rules)), ["job_id", "pos"], next_id(kept_tags, "tag_id"), "tag_id")
    run.write("posting_tags", kept_tags.select("tag_id", "job_id", "skill").unionByName(numbered.select("tag_id", "job_id", "skill")), restate=True)

    def counted(pages: DataFrame, parsed: DataFrame, source: str, counts: list) -> DataFrame:
        """Counts of each day's run, also of days whose pages held nothing."""
        days = pages.select(day.alias("run_date")).distinct()
        return days.join(parsed.groupBy(day.alias("run_date")).agg(*counts), "run_date", "left").withColumn(
            "source", F.lit(source))

    runs = counted(search_pages, flat, "adzuna", ingest.search_counts()).unionByName(
        counted(listing_pages, cards, "naukri", ingest.listing_counts()))
    added = new.groupBy(F.col("date_scraped").alias("run_date"), "source").agg(F.count("*").alias("added"))
    # One row per run, so one task can number them.
    position = F.row_number().over(Window.orderBy("run_date", "source")) - 1
    counts = runs.join(added, ["run_date", "source"], "left").na.fill(0).withColumn("position", position)
    first_id = next_id(kept_runs, "run_id").first()[0]
    run.write("run_log", kept_runs.unionByName(ingest.run_log_rows(counts, first_id)), restate=True)

    pages = {"adzuna": search_pages, "naukri": listing_pages}
    read = reduce(DataFrame.unionByName, [p.select(F.lit(source).alias("source"), "page_id") for source, p in pages.items()])
    rejected = [ingest.run_rejects(source, p, parsed).select(F.lit(source).alias("source"), "*")
                for (source, p), parsed in zip(pages.items(), (flat, cards))]
    others = [t.join(read, ["source", "page_id"], "left_anti") if since else t.limit(0) for t in (rejects, taken)]
    run.write(REJECTS, reduce(DataFrame.unionByName, rejected, others[0]), restate=True)
    # Later ingests take only pages that land from now on.
    run.write(TAKEN_PAGES, others[1].unionByName(read.distinct()), restate=True)
    run.write(STREAMED, store.read(STREAMED).limit(0), restate=True)
    run.finish()
    return result.select(*columns)


def rebuild_store(spark: SparkSession, folder: str) -> DataFrame:
    """New stored tables from all landed pages of a folder; returns their postings."""
    t = Tables(spark, folder)
    store = StoredTables.create(spark, scratch_path(spark, "stored"))
    return rebuild(store, t.search_pages, t.listing_pages, t.skill_rules)
