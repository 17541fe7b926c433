"""Listing-site pages: job cards extracted from landed HTML.

HTML has no JVM-side parser in Spark, so each partition of pages is parsed in Python with the
standard library (`mapInPandas`, Arrow batches). Everything after extraction (ids, roles,
salary and experience rules) is back in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import (experience_from_label, listing_role_category, listing_work_mode,
                               posting_id, salary_from_label)
from ..tables import Tables
from . import html_text

from .._ship import ship_by_value

ship_by_value()

CARD_SCHEMA = ("page_id bigint, fetched_at timestamp_ntz, position int, status string, "
               "title string, url string, company string, experience_raw string, "
               "salary_raw string, skills_raw string, description_raw string")

CARD_COLUMNS = ["page_id", "position", "status", "title", "url", "company", "experience_raw",
                "salary_raw", "skills_raw", "description_raw"]


def cards_of(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """All cards of all pages, with fetched_at for arrival ordering and the text columns in `carry`."""
    columns = [c.split()[0] for c in CARD_SCHEMA.split(", ")]

    def extract(batches):
        import pandas as pd

        for pdf in batches:
            rows = [{**page, **card} for html, page in zip(pdf.pop("html"), pdf.to_dict("records"))
                    for card in html_text.page_cards(html)]
            yield pd.DataFrame(rows, columns=[*columns, *carry])

    src = pages.select("page_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "html", *carry)
    return src.mapInPandas(extract, ", ".join([CARD_SCHEMA, *(f"{c} string" for c in carry)]))


def parse_listing_cards_of(pages: DataFrame) -> DataFrame:
    return cards_of(pages).select(*CARD_COLUMNS)


def parse_listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per job card of the landed listing pages, with status ok or rejected."""
    return parse_listing_cards_of(Tables(spark, folder).listing_pages)


def listing_postings(cards: DataFrame, as_of: str | Column) -> DataFrame:
    """Derived posting columns for cards, plus `status` and `salary_valid` for rejecting some."""
    exp = experience_from_label("experience_raw")
    sal = salary_from_label("salary_raw")
    return cards.select(
        posting_id("title", "company", "url").alias("job_id"), "fetched_at", "page_id",
        "position", "status", "title", listing_role_category("title").alias("title_normalized"),
        "company", F.lit("Bangalore").alias("location"),
        listing_work_mode("title", "description_raw").alias("work_mode"),
        exp.experience_min.alias("experience_min"), exp.experience_max.alias("experience_max"),
        sal.salary_min.alias("salary_min"), sal.salary_max.alias("salary_max"),
        sal.valid.alias("salary_valid"), "salary_raw", "description_raw", "url",
        F.date_format(F.lit(as_of).cast("date"), "yyyy-MM-dd").alias("date_posted"),
        F.lit(as_of).cast("date").alias("date_scraped"), F.lit("naukri").alias("source"),
        "experience_raw", "skills_raw")
