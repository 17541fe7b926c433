"""Jobs checked against brute force, round trips and invariants on the small tables."""

from __future__ import annotations

import itertools
import os
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobgrid.functions.taxonomy import load_taxonomy
from jobgrid.functions.text import ustrip
from jobgrid.plans import curate, duplicates, ingest, learn, pipeline, postings, skills
from jobgrid.plans.stored import StoredTables
from jobgrid.streaming import jobs as streams
from jobgrid.tables import Tables
from tests.conftest import rows_of


def new_root() -> str:
    return tempfile.mkdtemp(prefix="run-")


# ---------------------------------------------------------------- ingest, resume, stream


def test_ingest_twice_adds_nothing_and_counts_sum(spark, small):
    store = StoredTables.create(spark, os.path.join(new_root(), "store"), small)
    before = store.read("postings").count()
    expected = ingest.ingest_search_pages(spark, small).count()
    first = ingest.run_search_ingest(spark, small, store, partitions=4)
    second = ingest.run_search_ingest(spark, small, store, partitions=4)
    assert first["committed"] and not second["committed"]
    assert store.read("postings").count() == before + expected
    log = store.read("run_log").filter("run_date = date'2024-03-31'").collect()
    assert len(log) == 1
    r = log[0]
    assert r["total_found"] == r["new_added"] + r["duplicates"] + r["errors"]
    assert r["new_added"] == expected
    tags = store.read("posting_tags")
    assert tags.select("tag_id").distinct().count() == tags.count()
    rejects = store.read("rejects").filter("source = 'adzuna'")
    flat = ingest.sp.flatten_search_pages(spark, small)
    assert rejects.filter("reason = 'rejected result'").count() == flat.filter(
        "status = 'rejected'").count()
    assert rejects.filter("reason = 'null url'").count() == r["errors"]
    listing = ingest.run_listing_ingest(spark, small, store, partitions=4)
    assert listing["committed"]
    assert store.read("rejects").filter("source = 'naukri'").count() == ingest.listing_card_rejects(spark, small).count()
    assert ingest.run_listing_ingest(spark, small, store, partitions=4)["committed"] is False
    ids = store.read("postings").select("job_id")
    assert ids.distinct().count() == ids.count()


def test_resume_after_stop_equals_clean_run(spark, small):
    clean = StoredTables.create(spark, os.path.join(new_root(), "store"), small)
    ingest.run_search_ingest(spark, small, clean, partitions=4)
    stopped = StoredTables.create(spark, os.path.join(new_root(), "store"), small)
    # A stopped attempt: rows are written, but the run isn't finished.
    stopped.start("search ingest").write("postings", ingest.ingest_search_pages(spark, small))
    assert stopped.read("postings").count() == clean.read("postings").count() - \
        ingest.ingest_search_pages(spark, small).count()
    added = pipeline.resume_search_ingest(spark, small, stopped, partitions=4)
    assert rows_of(added) == rows_of(ingest.ingest_search_pages(spark, small))
    for table in ("postings", "run_log"):
        assert rows_of(stopped.read(table).drop("run_id")) == rows_of(clean.read(table).drop("run_id"))
    a = stopped.read("posting_tags").select("job_id", "skill")
    b = clean.read("posting_tags").select("job_id", "skill")
    assert rows_of(a) == rows_of(b)
    again = pipeline.resume_search_ingest(spark, small, stopped, partitions=4)
    assert again.count() == added.count()
    assert stopped.read("run_log").count() == clean.read("run_log").count()


def test_stream_ingest_any_split_and_restart(spark, small):
    pages = Tables(spark, small).search_pages
    landing = os.path.join(new_root(), "landing")
    ordered = pages.orderBy(F.col("fetched_at").desc()).collect()
    # Land the pages in three files, latest first, so earlier arrivals come later.
    chunks = [ordered[i::3] for i in range(3)]
    schema = pages.schema
    changes = os.path.join(new_root(), "changes")
    store = StoredTables.create(spark, os.path.join(new_root(), "store"), small)
    taxonomy = load_taxonomy(Tables(spark, small).skill_rules)
    ckpt = os.path.join(new_root(), "ckpt")
    os.makedirs(landing)
    for i, chunk in enumerate(chunks):
        # Each landed file is one Parquet file, as a fetcher would drop it.
        spark.createDataFrame(chunk, schema).toPandas().to_parquet(
            os.path.join(landing, f"search_pages-{i}.parquet"), index=False,
            coerce_timestamps="us")
        stream = streams.landing_stream(spark, landing, "search_pages-*", schema, max_files=1)
        streams.start_search_ingest_stream(stream, changes, ckpt).awaitTermination()
        # The stored tables follow: postings that turn out to have arrived earlier are corrected.
        streams.append_streamed(store, changes, taxonomy)
    stored = Tables(spark, small).postings
    got = streams.streamed_postings(spark, changes, stored)
    expected = rows_of(ingest.ingest_search_pages(spark, small))
    assert rows_of(got) == expected
    added = store.read("postings").join(stored, "job_id", "left_anti")
    assert rows_of(added.select(*ingest.NEW_POSTING_COLUMNS)) == expected
    assert store.read("stream_batches").agg(F.sum("new_added")).first()[0] == len(expected)
    tags = store.read("posting_tags").join(added, "job_id", "left_semi").select("job_id", "skill")
    once = StoredTables.create(spark, os.path.join(new_root(), "store"), small)
    ingest.run_search_ingest(spark, small, once)
    assert rows_of(tags) == rows_of(once.read("posting_tags").join(added, "job_id", "left_semi").select("job_id", "skill"))


def test_stream_outcomes_and_skills_match_batch(spark, small):
    from jobgrid.sources.detail_pages import fetch_outcomes
    assert rows_of(streams.stream_fetch_outcomes(spark, small)) == rows_of(
        fetch_outcomes(spark, small))
    counts = {r["skill"]: r["postings"] for r in streams.stream_top_skills(spark, small).collect()}
    firsts = ingest.search_batch(Tables(spark, small).search_pages)[0]
    from jobgrid.functions.taxonomy import load_taxonomy, skills_in
    tax = load_taxonomy(Tables(spark, small).skill_rules)
    exploded = firsts.select(F.explode(skills_in("description_raw", tax)).alias("s"))
    expect = {r["s"]: r["count"] for r in exploded.groupBy("s").count().collect()}
    assert counts == expect


# ---------------------------------------------------------------- curation


def test_recover_full_text_rules(spark, small):
    t = Tables(spark, small)
    out = {r["job_id"]: r["description_full"] for r in curate.recover_full_text(spark, small).collect()}
    stored = {r["job_id"]: r for r in t.postings.collect()}
    assert not any(v and "back to last search" in v.lower() for v in out.values())
    changed = [j for j, v in out.items() if v != stored[j]["description_full"]]
    for j in changed:
        s = stored[j]
        full = s["description_full"]
        if full and "back to last search" not in full.lower():
            raise AssertionError(f"{j}: a non-empty clean full text was replaced")
    assert changed


def test_retag_keeps_other_rows(spark, small):
    t = Tables(spark, small)
    new = curate.retag_postings(spark, small)
    clean = t.postings.filter("data_quality_flag = 'clean'").select("job_id")
    kept_old = t.posting_tags.join(clean, "job_id", "left_anti").select("job_id", "skill")
    kept_new = new.join(clean, "job_id", "left_anti")
    assert rows_of(kept_old) == rows_of(kept_new)
    summary = curate.retag_summary(spark, small).first()
    assert summary["tags_written"] == new.join(clean, "job_id", "left_semi").count()


def test_tag_drift_law(spark, small):
    for r in skills.tag_drift(spark, small).collect():
        assert r["current_postings"] - r["stored_postings"] == r["added"] - r["removed"]


# ---------------------------------------------------------------- duplicates and graphs


def test_duplicate_groups_match_union_find(spark, small):
    rows = Tables(spark, small).postings.select(
        "job_id", ustrip("url").alias("u"), "description_raw",
        F.lower(ustrip("title")).alias("tk"), F.lower(ustrip("company")).alias("ck"),
        F.regexp_count(F.coalesce("description_raw", F.lit("")),
                       F.lit(r"(?U)[^\s\x1c-\x1f]+")).alias("wc")).collect()
    parent = {r["job_id"]: r["job_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_of = {}
    for r in rows:
        keys = []
        if r["u"]:
            keys.append(("u", r["u"]))
        if r["description_raw"] is not None and r["wc"] >= 40:
            keys.append(("d", r["description_raw"]))
        if r["ck"] is not None:
            keys.append(("t", r["tk"], r["ck"]))
        for k in keys:
            if k in first_of:
                union(first_of[k], r["job_id"])
            else:
                first_of[k] = r["job_id"]
    groups = {}
    for j in parent:
        groups.setdefault(find(j), []).append(j)
    expect = sorted((j, min(g), len(g)) for g in groups.values() if len(g) >= 2 for j in g)
    got = sorted(tuple(r) for r in duplicates.duplicate_posting_groups(spark, small).collect())
    assert got == expect


def test_near_duplicates_against_brute_force(spark, small):
    from jobgrid.plans.postings import best_description
    texts = {r["job_id"]: r["text"].lower() for r in best_description(spark, small).collect()}
    word = re.compile(r"[^\s\x1c-\x1f]+")
    shingles = {}
    for j, t in texts.items():
        w = word.findall(t)
        if len(w) >= 50:
            shingles[j] = {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}
    truth = {}
    for a, b in itertools.combinations(sorted(shingles), 2):
        sa, sb = shingles[a], shingles[b]
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.7:
            truth[(a, b)] = j
    got = {(r["job_id_a"], r["job_id_b"]): r["similarity"]
           for r in duplicates.near_duplicate_descriptions(spark, small).collect()}
    for pair, j in truth.items():
        if j == 1.0:
            assert pair in got
    high = [p for p, j in truth.items() if j >= 0.9]
    assert sum(p in got for p in high) >= 0.95 * len(high)
    for pair, sim in got.items():
        assert pair in truth, "a reported pair has similarity under 0.7"
        assert abs(sim - truth[pair]) <= 0.1


def test_skill_graph_rank_matches_numpy(spark, small):
    from jobgrid.plans.market import posting_skills
    tags = posting_skills(spark, small).select("job_id", "skill").collect()
    by_post = {}
    for r in tags:
        by_post.setdefault(r["job_id"], set()).add(r["skill"])
    nodes = sorted({s for v in by_post.values() for s in v})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for v in by_post.values():
        for a, b in itertools.permutations(v, 2):
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                flow += score[a] * w[a] / out[a]
            else:
                flow += score[a] / n
        score = 0.15 / n + 0.85 * flow
    got = {r["skill"]: r for r in skills.skill_graph_rank(spark, small).collect()}
    assert set(got) == set(nodes)
    for s in nodes:
        assert abs(got[s]["score"] - score[idx[s]]) <= 1e-6 * score[idx[s]]
        assert got[s]["partners"] == int((w[idx[s]] > 0).sum())


# ---------------------------------------------------------------- sketches and models


@pytest.mark.parametrize("size", ["tiny", "small"])
def test_role_classifier_agrees_with_rule(spark, request, size):
    folder = request.getfixturevalue(size)
    pred = learn.role_classifier(spark, folder)
    rule = postings.role_categories(spark, folder)
    j = pred.join(rule, "job_id")
    total = j.count()
    assert total == Tables(spark, folder).postings.count()
    assert j.filter("predicted_role = role").count() >= 0.9 * total
    for r in j.groupBy("role").agg(F.count("*").alias("n"), F.avg(
            (F.col("predicted_role") == F.col("role")).cast("double")).alias("acc")).collect():
        if r["n"] >= 0.01 * total:
            assert r["acc"] >= 0.8, r


def test_spam_classifier_scores_every_posting(spark, tiny):
    out = learn.spam_classifier(spark, tiny)
    assert out.count() == Tables(spark, tiny).postings.count()
    assert out.filter("spam_score < 0 or spam_score > 1").count() == 0


def test_spam_score_ranks_postings_it_never_saw(spark, small):
    rows = Tables(spark, small).postings
    seen = rows.select("job_id").orderBy(F.xxhash64("job_id"), "job_id").limit(700)
    scored = learn.spam_classifier_of(rows, max_rows=700).join(seen, "job_id", "left_anti").collect()
    spam = [r.spam_score for r in scored if r.rule_spam]
    rest = [r.spam_score for r in scored if not r.rule_spam]
    assert len(spam) >= 10 and len(rest) >= 100
    assert sum(a > b for a in spam for b in rest) >= 0.9 * len(spam) * len(rest)


def test_spam_is_scored_after_a_query_with_observed_metrics(spark):
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).collect()
    rows = [(f"{i:02}", f"Firm {i}", "Urgent requirement clerk" if i % 2 else "Data Analyst", "Reports on sales", None, None)
            for i in range(20)]
    found = learn.spam_classifier_of(spark.createDataFrame(
        rows, "job_id string, company string, title string, description_raw string, date_posted string, data_quality_flag string"),
        num_features=64)
    assert {r.job_id: r.spam_score > 0.5 for r in found.collect()} == {r[0]: int(r[0]) % 2 == 1 for r in rows}
