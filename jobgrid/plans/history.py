"""What landed pages tell over time: how postings changed, and how long they stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rules import parse_posted_date
from ..operators.cohort import analyst_cohort
from ..sources import search_pages as sp
from ..tables import Tables
from .sourcing import active_flags, sightings

DEFAULT_AS_OF = sp.DEFAULT_AS_OF
_VALUES = ["location", "description", "date_posted", "salary_min_annual", "salary_max_annual"]


def posting_history_of(search_pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per version of a posting: its values, arrivals and the time it was valid.

    A version is a run of successive arrivals with the same values; values that return make a new one.
    """
    arrivals = sp.arrivals(search_pages, as_of)
    order = Window.partitionBy("job_id").orderBy("fetched_at", "page_id", "position")
    values = F.struct(*_VALUES)
    changed = ~values.eqNullSafe(F.lag(values).over(order))  # true for the first arrival
    numbered = arrivals.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order))
    versions = numbered.groupBy("job_id", F.col("version").cast("int").alias("version")).agg(
        *[F.first(c).alias(c) for c in _VALUES], F.count("*").alias("arrivals"), F.min("fetched_at").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy("job_id").orderBy("version"))
    return versions.withColumn("valid_to", following)


def posting_history(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How each posting of the landed search pages changed."""
    return posting_history_of(Tables(spark, folder).search_pages, as_of)


def posting_lifetimes_of(postings: DataFrame, seen: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per role and number of days, the share of cohort postings that stay open longer (Kaplan-Meier).

    A posting that is still active counts as open for its days so far, and not at all afterwards, so
    young postings neither shorten nor lengthen the estimate. `seen` has (job_id, day) of landed pages.
    """
    days = F.date_diff("last_seen", parse_posted_date("date_posted"))
    lives = active_flags(analyst_cohort(postings), seen, as_of).select(
        F.col("title_normalized").alias("role"), days.alias("days"), "is_active").filter(F.col("days") >= 0)
    # From here on there is one row per role and number of days.
    ends = lives.groupBy("role", "days").agg(F.count("*").alias("n"), F.count_if(~F.col("is_active")).alias("closed"))
    later = Window.partitionBy("role").orderBy(F.desc("days"))
    at_risk = ends.withColumn("at_risk", F.sum("n").over(later)).filter(F.col("closed") > 0)
    so_far = Window.partitionBy("role").orderBy("days")
    stay = F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far)
    return at_risk.select("role", "days", "at_risk", "closed", (100 * stay).alias("share_open"))


def posting_lifetimes(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How long the postings of each role stay open."""
    t = Tables(spark, folder)
    return posting_lifetimes_of(t.postings, sightings(t.search_pages, t.listing_pages), as_of)
