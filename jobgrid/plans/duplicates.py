"""Duplicate detection over stored postings: linked groups and near-copy descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quality import title_key
from ..functions.text import ustrip, word_count
from ..operators.components import components_by_keys
from ..operators.minhash import near_duplicate_pairs
from ..tables import Tables
from .postings import best_description_of

MIN_COPY_WORDS = 40


def posting_link_keys(postings: DataFrame) -> DataFrame:
    """(node=job_id, key) memberships: shared url, copied snippet, same title and company."""
    url = ustrip("url")
    desc = F.col("description_raw")
    company_key = F.lower(ustrip("company"))
    keys = F.array(
        F.when(url != "", F.concat(F.lit("u:"), F.sha2(url, 256))),
        F.when(word_count(desc) >= MIN_COPY_WORDS, F.concat(F.lit("d:"), F.sha2(desc, 256))),
        F.when(F.col("company").isNotNull(),
               F.concat(F.lit("t:"), F.sha2(F.concat_ws("\u0001", title_key("title"), company_key),
                                            256))))
    return (postings.select(F.col("job_id").alias("node"), F.explode(keys).alias("key"))
            .filter(F.col("key").isNotNull()))


def duplicate_posting_groups_of(postings: DataFrame) -> DataFrame:
    comp = components_by_keys(posting_link_keys(postings))
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("job_id"), F.col("component").alias("group_id"),
                    "group_size"))


def duplicate_posting_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Postings in groups of the same job, linked through url, copied snippet or title+company."""
    return duplicate_posting_groups_of(Tables(spark, folder).postings)


def near_duplicate_descriptions_of(postings: DataFrame, threshold: float = 0.8) -> DataFrame:
    docs = best_description_of(postings).select(F.col("job_id").alias("doc"),
                                                F.lower("text").alias("text"))
    pairs = near_duplicate_pairs(docs, threshold=threshold)
    return pairs.select(F.col("doc_a").alias("job_id_a"), F.col("doc_b").alias("job_id_b"),
                        "similarity")


def near_duplicate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of postings whose best descriptions are near copies (5-word shingle Jaccard)."""
    return near_duplicate_descriptions_of(Tables(spark, folder).postings)
