"""The full refresh in the project's order, and a restartable search ingest.

refresh: ingest search pages, ingest listing pages, validate, recover full text, re-tag,
then report. Every step is a run over the stored tables, so the refresh can stop anywhere and be
run again: ingested pages are not taken again, and the curation steps recompute from the
current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..tables import Tables
from . import curate, ingest
from .reports import findings_report_of, health_report_of
from .stored import StoredTables

DEFAULT_AS_OF = ingest.DEFAULT_AS_OF


def refresh(spark: SparkSession, data_folder: str, store: StoredTables, as_of: str = DEFAULT_AS_OF,
            partitions: int | None = None) -> list[dict]:
    """Run every step against `store`; returns one status dict per step."""
    steps = [
        ("ingest_search", lambda: ingest.run_search_ingest(spark, data_folder, store, as_of,
                                                           partitions)),
        ("ingest_listing", lambda: ingest.run_listing_ingest(spark, data_folder, store, as_of,
                                                             partitions)),
        ("validate", lambda: curate.run_validate(spark, store, as_of)),
        ("recover_full_text", lambda: curate.run_recover_full_text(spark, store, data_folder)),
        ("retag", lambda: curate.run_retag(spark, store, data_folder, partitions)),
    ]
    out = []
    for name, step in steps:
        out.append({"step": name, **step()})
    return out


def refresh_all(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh new stored tables (under the shared checkpoint folder) from `folder`, then report on it.

    Returns the market findings and the data health in one long table (report, section, item,
    measure, value).
    """
    store = StoredTables.create(spark, scratch_path(spark, "store"), folder)
    refresh(spark, folder, store, as_of)
    postings, tags = store.read("postings"), store.read("posting_tags")
    findings = findings_report_of(postings, tags, Tables(spark, folder).skill_rules)
    health = health_report_of(postings, tags)
    return findings.select(F.lit("findings").alias("report"), "*").unionByName(
        health.select(F.lit("health").alias("report"), "*"))


def resume_search_ingest(spark: SparkSession, data_folder: str, store: StoredTables,
                         as_of: str = DEFAULT_AS_OF, partitions: int | None = None) -> DataFrame:
    """Finish (or redo) the search-page run of `data_folder` and return the rows it added.

    A stopped attempt leaves only partitions that no reader sees, so the run is simply redone;
    pages already ingested are not taken again. Either way the stored tables end up as after one
    uninterrupted run, with exactly one run-log row.
    """
    ingest.run_search_ingest(spark, data_folder, store, as_of, partitions)
    job = ingest.ingest_job("adzuna", data_folder, as_of)
    return store.read("postings", job).select(*ingest.NEW_POSTING_COLUMNS)


def resume_ingest(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Search-page ingest into new stored tables, run so that it can resume; returns added rows."""
    store = StoredTables.create(spark, scratch_path(spark, "store"), folder)
    return resume_search_ingest(spark, folder, store, as_of)
