"""Typed access to the stored and landed tables of one data folder.

Each table is one Parquet dataset `<folder>/<name>.parquet`. Reads are lazy; Catalyst prunes
columns and pushes filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTINGS = "postings"
POSTING_TAGS = "posting_tags"
SEARCH_PAGES = "search_pages"
LISTING_PAGES = "listing_pages"
DETAIL_PAGES = "detail_pages"
RUN_LOG = "run_log"
SKILL_RULES = "skill_rules"

# Column order of a stored postings snapshot.
POSTING_COLUMNS = [
    "job_id", "title", "title_normalized", "company", "company_size", "sector", "location",
    "work_mode", "experience_min", "experience_max", "experience_raw", "salary_min",
    "salary_max", "salary_raw", "skills_raw", "description_raw", "description_full", "source",
    "url", "date_posted", "date_scraped", "is_active", "data_quality_flag",
]

POSTING_TYPES = {
    "job_id": "string", "title": "string", "title_normalized": "string", "company": "string",
    "company_size": "string", "sector": "string", "location": "string", "work_mode": "string",
    "experience_min": "int", "experience_max": "int", "experience_raw": "string",
    "salary_min": "double", "salary_max": "double", "salary_raw": "string",
    "skills_raw": "string", "description_raw": "string", "description_full": "string",
    "source": "string", "url": "string", "date_posted": "string", "date_scraped": "date",
    "is_active": "boolean", "data_quality_flag": "string",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One table over Parquet files or folders, with every column that any of them has."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The postings table, widened to the full schema.

    Older snapshots may lack `description_full` (added by full-text recovery); a missing column
    reads as NULL so every job sees one schema.
    """
    df = read_table(spark, folder, POSTINGS)
    return conform_postings(df)


def conform_postings(df: DataFrame) -> DataFrame:
    """Add missing posting columns as typed NULLs and fix the column order."""
    cols = []
    for name in POSTING_COLUMNS:
        if name in df.columns:
            cols.append(F.col(name).cast(POSTING_TYPES[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(POSTING_TYPES[name]).alias(name))
    extra = [c for c in df.columns if c not in POSTING_TYPES]
    return df.select(*cols, *extra)


class Tables:
    """Lazy handles on the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def postings(self) -> DataFrame:
        return read_postings(self.spark, self.folder)

    @property
    def posting_tags(self) -> DataFrame:
        return read_table(self.spark, self.folder, POSTING_TAGS)

    @property
    def search_pages(self) -> DataFrame:
        return read_table(self.spark, self.folder, SEARCH_PAGES)

    @property
    def listing_pages(self) -> DataFrame:
        return read_table(self.spark, self.folder, LISTING_PAGES)

    @property
    def detail_pages(self) -> DataFrame:
        return read_table(self.spark, self.folder, DETAIL_PAGES)

    @property
    def run_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, RUN_LOG)

    @property
    def skill_rules(self) -> DataFrame:
        return read_table(self.spark, self.folder, SKILL_RULES)
