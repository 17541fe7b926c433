"""A rehearsal of the refresh: how each step would move the published figures, with nothing stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import is_entry_level
from ..functions.taxonomy import load_taxonomy
from ..operators.cohort import analyst_cohort, tag_counts
from ..session import saved
from ..tables import Tables
from . import curate, ingest
from .postings import has_full_text, quality_flags

DEFAULT_AS_OF = ingest.DEFAULT_AS_OF


def _figures(stage: str, postings: DataFrame, tags: DataFrame) -> DataFrame:
    cohort = analyst_cohort(postings)
    tagged = tag_counts(cohort, tags).agg(F.count("*").alias("tagged"), F.avg("skill_count").alias("mean_skills"))
    counts = cohort.agg(F.count("*").alias("cohort"), F.count_if(is_entry_level("title")).alias("entry_level"),
                        F.count_if(has_full_text()).alias("full_texts"))
    # One row each.
    return (postings.agg(F.count("*").alias("postings")).crossJoin(counts).crossJoin(tagged)
            .select(F.lit(stage).alias("stage"), "*"))


def refresh_effect_of(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The figures of the tables as they are and after each step of a refresh."""
    taxonomy = load_taxonomy(t.skill_rules)
    new = saved(ingest.stored_posting_rows(ingest.new_search_postings(t.search_pages, t.postings, as_of), "adzuna"), "new-postings")
    collected = t.postings.unionByName(new)
    tags = t.posting_tags.select("job_id", "skill")
    collected_tags = tags.unionByName(ingest.tags_for(new, ingest.tagged_text("adzuna"), taxonomy).select("job_id", "skill"))
    validated = saved(quality_flags(collected, as_of), "validated")
    recovered = saved(curate.recovered_postings(validated, t.detail_pages), "recovered")
    stages = [("stored", t.postings, tags), ("collected", collected, collected_tags), ("validated", validated, collected_tags),
              ("recovered", recovered, collected_tags), ("retagged", recovered, curate.retagged(recovered, collected_tags, taxonomy))]
    return reduce(DataFrame.unionByName, [_figures(*stage) for stage in stages])


def refresh_effect(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What a refresh from the landed pages of a folder would change."""
    return refresh_effect_of(Tables(spark, folder), as_of)
