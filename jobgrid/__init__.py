"""jobgrid: job-posting analytics on Spark.

Turns landed search-API JSON and listing/detail HTML into a deduplicated postings table,
derives role, experience, salary and work mode, flags spam, vague and stale listings,
recovers full descriptions, tags skills from a configurable taxonomy, and reports on skill
demand, co-occurrence, entry-level requirements, role profiles, employer concentration and
data coverage. Every job is a composition of DataFrame operations that Catalyst plans.
"""

__version__ = "0.1.0"
