"""Posting versions, lifetimes, the audit and the refresh rehearsal, against plain loops, SQL and a real refresh."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobgrid.functions.rules import parse_posted_date
from jobgrid.operators.cohort import analyst_cohort, cohort_tags
from jobgrid.plans import audit, curate, history, ingest, rehearsal, sourcing
from jobgrid.plans.stored import StoredTables
from jobgrid.sources import search_pages
from jobgrid.tables import Tables

from .conftest import duck, norm, rows_of, sql_rows


def test_versions_match_a_replay_of_arrivals(spark, small):
    pages = Tables(spark, small).search_pages
    # Made up: one page comes again with another place, and then as it was.
    moved = pages.limit(5).withColumns({"page_id": F.col("page_id") + 10**9, "fetched_at": F.col("fetched_at") + F.expr("interval 1 day"),
                                        "body": F.regexp_replace("body", "Bangalore|Bengaluru", "Elsewhere")})
    again = pages.limit(5).withColumns({"page_id": F.col("page_id") + 2 * 10**9, "fetched_at": F.col("fetched_at") + F.expr("interval 2 days")})
    pages = pages.unionByName(moved).unionByName(again)
    values = ["location", "description", "date_posted", "salary_min_annual", "salary_max_annual"]
    arrivals = defaultdict(list)
    for r in search_pages.arrivals(pages).collect():
        arrivals[r.job_id].append((r.fetched_at, r.page_id, r.position, tuple(r[v] for v in values)))
    expected = []
    for job, rows in arrivals.items():
        versions = []
        for at, _, _, now in sorted(rows, key=lambda r: r[:3]):
            if versions and versions[-1][0] == now:
                versions[-1][1] += 1
            else:
                versions.append([now, 1, at])
        ends = [v[2] for v in versions[1:]] + [None]
        expected += [(job, i + 1, *now, n, at, end) for i, ((now, n, at), end) in enumerate(zip(versions, ends))]
    got = history.posting_history_of(pages)
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, expected))
    assert max(r[1] for r in expected) >= 3


def test_lifetimes_match_a_plain_product(spark, small):
    t = Tables(spark, small)
    seen = sourcing.sightings(t.search_pages, t.listing_pages)
    lives = defaultdict(list)
    for r in sourcing.active_flags(analyst_cohort(t.postings), seen).withColumn(
            "days", F.date_diff("last_seen", parse_posted_date("date_posted"))).collect():
        if r.days is not None and r.days >= 0:
            lives[r.title_normalized].append((r.days, r.is_active))
    expected = []
    for role, rows in lives.items():
        share = 100.0
        for day in sorted({d for d, active in rows if not active}):
            risk, closed = sum(d >= day for d, _ in rows), sum(d == day and not active for d, active in rows)
            share *= 1 - closed / risk
            expected.append((role, day, risk, closed, share))
    got = sorted(tuple(r) for r in history.posting_lifetimes(spark, small).collect())
    assert [r[:4] for r in got] == [r[:4] for r in sorted(expected)] and got
    assert [r[4] for r in got] == pytest.approx([r[4] for r in sorted(expected)], abs=1e-9)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_audit_agrees_with_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert rows_of(audit.audit_store(spark, folder)) == sql_rows(duck(folder), audit.AUDIT_STORE_SQL)


def test_the_rehearsal_tells_what_a_refresh_does(spark, tiny):
    before = rows_of(Tables(spark, tiny).postings)
    store = StoredTables.create(spark, os.path.join(tempfile.mkdtemp(prefix="run-effect-"), "stored"), tiny)
    steps = {"stored": lambda: None, "collected": lambda: ingest.run_search_ingest(spark, tiny, store),
             "validated": lambda: curate.run_validate(spark, store), "recovered": lambda: curate.run_recover_full_text(spark, store, tiny),
             "retagged": lambda: curate.run_retag(spark, store, tiny)}
    expected = []
    for stage, step in steps.items():
        step()
        cohort = analyst_cohort(store.read("postings"))
        tags = Counter(r.job_id for r in cohort_tags(cohort, store.read("posting_tags")).collect())
        rows = cohort.collect()
        expected.append((stage, store.read("postings").count(), len(rows), cohort.filter(ingest_entry()).count(),
                         sum(bool(r.description_full) for r in rows), len(tags), sum(tags.values()) / len(tags)))
    got = [tuple(map(norm, r)) for r in rehearsal.refresh_effect(spark, tiny).collect()]
    assert sorted(got) == sorted(tuple(map(norm, r)) for r in expected)
    assert rows_of(Tables(spark, tiny).postings) == before


def ingest_entry():
    from jobgrid.functions.rules import is_entry_level

    return is_entry_level("title")
