"""Detail pages: visible text of landed posting pages, boilerplate removal and the full-text gate.

The visible text is extracted in Python (`mapInPandas`, standard-library HTML parser); the
interstitial clean-up and the accept/reject gate are JVM regex and string expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .._ship import ship_by_value
from ..functions.text import ustrip
from ..tables import Tables
from . import html_text

ship_by_value()

# Host of the aggregator whose interstitial pages wrap some posting urls.
AGGREGATOR_HOST = "searchhub.example"
BACK_LINK = "back to last search"
MIN_CHARS = 300
MAX_CHARS = 5000

_WS = r"[\s\x1c-\x1f]"
# Interstitial chrome, removed in this order, ignoring case.
CHROME_PATTERNS = [
    r"searchhub\.example" + _WS + "*",
    rf"What\?{_WS}*Where\?{_WS}*Search{_WS}*Advanced{_WS}*",
    rf"‹?{_WS}*back to last search{_WS}*",
    rf"^.*?Apply for this job{_WS}*",
]

INTERSTITIAL_REASON = "Interstitial with no real content after stripping chrome"


def _texts(batches):
    """Visible text per row; rows without a 200 status and HTML get NULL text."""
    for pdf in batches:
        out = pdf.drop(columns=["html"])
        out["text"] = [html_text.visible_text(h) if (s == 200 and h is not None) else None
                       for s, h in zip(pdf["status"], pdf["html"])]
        yield out


_TEXT_SCHEMA = ("fetch_id bigint, job_id string, status int, error string, "
                "fetched_at timestamp_ntz, has_html boolean, text string")


def page_texts(detail: DataFrame) -> DataFrame:
    """Every detail row with its visible text (NULL unless status 200 with HTML).

    One narrow pass: the HTML column is read once and never shuffled.
    """
    src = detail.select("fetch_id", "job_id", F.col("status").cast("int").alias("status"),
                        "error", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                        F.col("html").isNotNull().alias("has_html"), "html")
    return src.mapInPandas(_texts, _TEXT_SCHEMA)


def detail_page_text_of(detail: DataFrame) -> DataFrame:
    ok = detail.filter((F.col("status") == 200) & F.col("html").isNotNull())
    return page_texts(ok).select("fetch_id", "job_id", "text")


def detail_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of each successfully landed detail page."""
    return detail_page_text_of(Tables(spark, folder).detail_pages)


def is_interstitial(text) -> Column:
    low = F.lower(text if isinstance(text, Column) else F.col(text))
    return low.contains(AGGREGATOR_HOST) & low.contains(BACK_LINK)


def strip_chrome(text: Column) -> Column:
    out = text
    for pattern in CHROME_PATTERNS:
        out = F.regexp_replace(out, "(?idU)" + pattern, "")
    return ustrip(out)


def strip_boilerplate_of(texts: DataFrame) -> DataFrame:
    inter = is_interstitial("text")
    return texts.select("fetch_id", "job_id", inter.alias("interstitial"),
                        F.when(inter, strip_chrome(F.col("text"))).otherwise(F.col("text"))
                        .alias("text"))


def strip_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of detail pages with aggregator navigation text removed."""
    return strip_boilerplate_of(detail_page_text(spark, folder))


def gate_texts(texts: DataFrame) -> DataFrame:
    """Accept or reject rows of `page_texts` (one row per fetch)."""
    inter = F.coalesce(is_interstitial("text"), F.lit(False))
    text = F.when(inter, strip_chrome(F.col("text"))).otherwise(F.col("text"))
    staged = texts.select("fetch_id", "job_id", "status", "error", "has_html", "fetched_at",
                          inter.alias("interstitial"), text.alias("text"))
    n = F.length("text")
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("status").isNotNull() & (F.col("status") != 200),
                    F.concat(F.lit("HTTP "), F.col("status").cast("string")))
              .when(F.col("status").isNull() | ~F.col("has_html"), F.lit("Error: no response"))
              .when(F.col("interstitial") & (n < MIN_CHARS), F.lit(INTERSTITIAL_REASON))
              .when(n < MIN_CHARS, F.concat(F.lit("Too short ("), n.cast("string"),
                                            F.lit(" chars) — likely blocked/JS-rendered"))))
    accepted = reason.isNull()
    return staged.select("fetch_id", "job_id", accepted.alias("accepted"),
                         F.when(accepted, F.substring("text", 1, MAX_CHARS)).alias("text"),
                         reason.alias("reason"), "fetched_at")


def gate_full_text_of(detail: DataFrame) -> DataFrame:
    return gate_texts(page_texts(detail))


def gate_full_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed detail response accepted as a full description, or its failure reason."""
    return gate_full_text_of(Tables(spark, folder).detail_pages).drop("fetched_at")


def fetch_outcomes_of(detail: DataFrame) -> DataFrame:
    gated = gate_full_text_of(detail)
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reason"))
    per = gated.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("fetches"))
    total = detail.agg(F.count("*").alias("_all"))
    out = per.crossJoin(F.broadcast(total))
    return out.select("outcome", "fetches",
                      (F.lit(100.0) * F.col("fetches") / F.col("_all")).alias("share"))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed detail fetches per outcome (accepted or failure reason) and their share."""
    return fetch_outcomes_of(Tables(spark, folder).detail_pages)
