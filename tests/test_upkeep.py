"""Active flags, company spellings and the learning path, on rows made up for the tests."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from jobgrid.operators.cohort import analyst_cohort, cohort_tags
from jobgrid.plans import companies, skill_path, sourcing
from jobgrid.plans.stored import StoredTables
from jobgrid.tables import Tables

from .conftest import rows_of


def day(text):
    return datetime.date.fromisoformat(text) if text else None


def test_active_flags_turn_after_thirty_days(spark):
    rows = [("seen30", "2024-01-01", False), ("seen31", "2024-01-01", True), ("later", "2024-01-01", True),
            ("unknown", None, True), ("scraped", "2024-03-20", None), (None, None, False)]
    postings = spark.createDataFrame([(j, day(d), a) for j, d, a in rows], "job_id string, date_scraped date, is_active boolean")
    seen = [("seen30", "2024-03-01"), ("seen30", "2024-02-01"), ("seen31", "2024-02-29"), ("later", "2024-04-01"), ("new", "2024-03-01")]
    found = spark.createDataFrame([(j, day(d)) for j, d in seen], "job_id string, day date")
    got = {r.job_id: (r.last_seen, r.is_active) for r in sourcing.active_flags(postings, found).collect()}
    assert got == {"seen30": (day("2024-03-01"), True), "seen31": (day("2024-02-29"), False),
                   "later": (day("2024-01-01"), False), "unknown": (None, True),
                   "scraped": (day("2024-03-20"), True), None: (None, False)}


def test_upkeep_jobs_settle(spark, tiny):
    store = StoredTables.create(spark, os.path.join(tempfile.mkdtemp(prefix="run-upkeep-"), "store"), tiny)
    before = store.read("postings")
    sourcing.run_refresh_active_flags(spark, store, tiny)
    flagged = store.read("postings")
    assert rows_of(flagged.select("job_id", "is_active")) == rows_of(
        sourcing.refresh_active_flags(spark, tiny).select("job_id", "is_active"))
    again = sourcing.run_refresh_active_flags(spark, store, tiny)
    assert (again["became_inactive"], again["active_again"]) == (0, 0)
    renamed = companies.run_unify_company_names(spark, store)
    assert renamed["names_after"] <= renamed["names_before"]
    after = store.read("postings")
    assert rows_of(after.drop("is_active", "company")) == rows_of(before.drop("is_active", "company"))
    assert companies.unify_company_names_of(after).filter("company <> unified").isEmpty()


def test_the_most_frequent_spelling_wins(spark):
    names = ["Acme"] * 3 + ["Acme "] * 2 + ["acme"] * 4 + ["b", "B", None]
    got = companies.unify_company_names_of(spark.createDataFrame([(n,) for n in names], "company string"))
    assert {r.company: (r.unified, r.postings) for r in got.collect()} == {
        "Acme": ("Acme", 3), "Acme ": ("Acme", 2), "acme": ("Acme", 4), "b": ("B", 1), "B": ("B", 1)}


def test_learning_path_matches_a_plain_search(spark, tiny):
    t = Tables(spark, tiny)
    tags = cohort_tags(analyst_cohort(t.postings), t.posting_tags).groupBy("job_id").agg(F.collect_set("skill").alias("s"))
    sets = [set(r.s) for r in tags.collect()]
    known, left = set(skill_path.KNOWN_SKILLS), set().union(*sets)
    left -= known

    def is_open(skills):
        return sum(s <= skills for s in sets)

    expected = [(0, None, is_open(known), is_open(known))]
    while left:
        best = min(left, key=lambda x: (-is_open(known | {x}), -sum(x in s for s in sets), x.encode()))
        expected.append((len(expected), best, is_open(known | {best}) - is_open(known), is_open(known | {best})))
        known.add(best)
        left.remove(best)
    got = skill_path.learning_path(spark, tiny).orderBy("step").collect()
    assert [tuple(r)[:4] for r in got] == expected and got[-1].share == 100.0


def test_learning_path_without_tags(spark, tiny):
    t = Tables(spark, tiny)
    assert [tuple(r) for r in skill_path.learning_path_of(t.postings, t.posting_tags.limit(0)).collect()] == [(0, None, 0, 0, None)]
