"""One name for every spelling of a company that differs only in case or outer white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ustrip
from ..session import saved
from ..tables import Tables
from .postings import _sql_strip
from .stored import StoredTables


def unify_company_names_of(postings: DataFrame) -> DataFrame:
    """(company, unified, postings) for each stored name.

    The spelling most postings have wins; equal ones go to the first in binary order.
    """
    stored = (postings.filter(F.col("company").isNotNull()).groupBy("company")
              .agg(F.count("*").alias("postings")).withColumn("_spelling", ustrip("company")))
    spelled = stored.groupBy("_spelling").agg(F.sum("postings").alias("n"))
    chosen = spelled.groupBy(F.lower("_spelling").alias("_key")).agg(
        F.min(F.struct(-F.col("n"), F.col("_spelling").alias("name"))).alias("best"))
    return (stored.withColumn("_key", F.lower("_spelling")).join(chosen, "_key")
            .select("company", F.col("best.name").alias("unified"), "postings"))


def unify_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored company name with the one spelling that should replace it."""
    return unify_company_names_of(Tables(spark, folder).postings)


def run_unify_company_names(spark: SparkSession, store: StoredTables) -> dict:
    """Restate postings with unified company names; reports distinct names before and after."""
    run, stored = store.start("unify company names"), store.read("postings")
    names = saved(unify_company_names_of(stored), "company-names")
    renamed = stored.join(names.select("company", "unified"), "company", "left").withColumn(
        "company", F.col("unified"))
    run.write("postings", renamed.select(*stored.columns), restate=True)
    run.finish()
    counts = names.agg(F.count("*").alias("before"), F.count_distinct("unified").alias("after")).first()
    return {"names_before": counts.before, "names_after": counts.after}


UNIFY_COMPANY_NAMES_SQL = f"""
WITH s AS (SELECT company, {_sql_strip('company')} AS spelling, count(*) AS postings
           FROM postings WHERE company IS NOT NULL GROUP BY company),
n AS (SELECT spelling, sum(postings) AS n FROM s GROUP BY spelling),
b AS (SELECT spelling, row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) AS k FROM n)
SELECT s.company, b.spelling AS unified, s.postings::BIGINT AS postings
FROM s JOIN b ON lower(s.spelling) = lower(b.spelling) AND b.k = 1
"""
