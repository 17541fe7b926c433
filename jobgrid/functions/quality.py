"""Quality rules: agency names, templated titles, vague snippets and stale dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rules import parse_posted_date
from .text import col, contains_any, count_contained, ustrip, word_count

# Company-name markers of recruitment agencies.
AGENCY_MARKERS = [
    "consultancy", "consultants", "talent", "hr solutions", "hr services", "manpower",
    "staffing", "recruitment", "placement", "hiring solutions", "career",
    "workforce solutions",
]

# Stock phrases of low-effort snippets; each counts once.
STOCK_PHRASES = [
    "good communication skills required", "freshers can apply", "immediate joiner",
    "walk-in interview", "multiple openings",
]

# Bulk-listing title templates, anchored at the start of the stripped lowered title.
TITLE_TEMPLATES = [
    r"require[\s\x1c-\x1f]+an?[\s\x1c-\x1f]+",
    r"urgent[\s\x1c-\x1f]+requirement",
    r"urgently[\s\x1c-\x1f]+hiring",
    r"hiring[\s\x1c-\x1f]+for[\s\x1c-\x1f]+",
]

VAGUE_WORDS = 40
VAGUE_WORDS_WITH_PHRASES = 80
VAGUE_MIN_PHRASES = 2
STALE_DAYS = 60
REPEAT_MIN_POSTINGS = 8


def is_agency(company) -> Column:
    return F.coalesce(contains_any(F.lower(col(company)), AGENCY_MARKERS), F.lit(False))


def is_templated(title) -> Column:
    pattern = "(?U)^(?:" + "|".join(TITLE_TEMPLATES) + ")"
    return F.coalesce(ustrip(F.lower(col(title))).rlike(pattern), F.lit(False))


def stock_phrases(description) -> Column:
    return count_contained(F.lower(F.coalesce(col(description), F.lit(""))), STOCK_PHRASES)


def is_vague(words: Column, phrases: Column) -> Column:
    return (words < VAGUE_WORDS) | ((words < VAGUE_WORDS_WITH_PHRASES)
                                     & (phrases >= VAGUE_MIN_PHRASES))


def snippet_words(description) -> Column:
    return word_count(description)


def age_days(date_posted, as_of) -> Column:
    """Days between a readable posting date and `as_of`; NULL when unreadable."""
    return F.datediff(F.lit(as_of).cast("date"), parse_posted_date(date_posted))


def title_key(title) -> Column:
    return F.lower(ustrip(col(title)))
