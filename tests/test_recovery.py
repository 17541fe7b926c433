"""Late pages, several streams, odd markup and near copies, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from jobgrid.functions.taxonomy import load_taxonomy
from jobgrid.operators import components
from jobgrid.operators.minhash import candidate_pairs, near_duplicate_pairs
from jobgrid.operators.pagerank import weighted_pagerank
from jobgrid.plans import curate, ingest, pipeline
from jobgrid.plans.stored import StoredTables
from jobgrid.sources import html_text, search_pages
from jobgrid.streaming import jobs as streams
from jobgrid.tables import Tables

from .conftest import rows_of


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-recovery-")


def landed(spark, folder, tiny, pages):
    """A data folder whose search pages are a folder of files."""
    pages.write.mode("append").parquet(os.path.join(folder, "search_pages.parquet"))
    for name in ("postings", "posting_tags", "run_log", "skill_rules"):
        if not os.path.exists(os.path.join(folder, f"{name}.parquet")):
            os.symlink(os.path.join(tiny, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_pages_that_land_later_are_ingested(spark, small, root):
    pages = Tables(spark, small).search_pages
    cut = pages.agg(F.expr("percentile_approx(page_id, 0.5)")).first()[0]
    folder = landed(spark, root, small, pages.filter(F.col("page_id") <= cut))
    store = StoredTables.create(spark, os.path.join(root, "store"), small)
    assert ingest.run_search_ingest(spark, folder, store)["committed"]
    landed(spark, root, small, pages.filter(F.col("page_id") > cut))
    assert ingest.run_search_ingest(spark, folder, store)["committed"]
    assert not ingest.run_search_ingest(spark, folder, store)["committed"]
    once = StoredTables.create(spark, os.path.join(root, "once"), small)
    ingest.run_search_ingest(spark, small, once)
    ids = [sorted(r.job_id for r in s.read("postings").select("job_id").collect()) for s in (store, once)]
    assert ids[0] == ids[1]
    assert store.runs().filter("job LIKE 'adzuna ingest%'").count() == 2


def test_a_listing_run_parses_its_pages_once(spark, tiny, root, monkeypatch):
    parsed = []
    cards_of = ingest.lp.cards_of
    monkeypatch.setattr(ingest.lp, "cards_of", lambda pages: parsed.append(1) or cards_of(pages))
    store = StoredTables.create(spark, os.path.join(root, "store"), tiny)
    assert ingest.run_listing_ingest(spark, tiny, store)["committed"] and len(parsed) == 1
    rejects = store.read("rejects").select("page_id", "position", "reason")
    assert rows_of(rejects) == rows_of(ingest.listing_card_rejects(spark, tiny).select("page_id", "position", "reason"))


def test_two_streams_share_stored_tables(spark, small, root):
    t = Tables(spark, small)
    store = StoredTables.create(spark, os.path.join(root, "store"), small)
    taxonomy, changes = load_taxonomy(t.skill_rules), os.path.join(root, "changes")
    for i in range(2):
        landing = os.path.join(root, f"land{i}")
        os.makedirs(landing)
        part = landed(spark, landing, small, t.search_pages.filter(F.col("page_id") % 2 == i))
        stream = streams._table_stream(spark, part, "search_pages")
        streams.start_search_ingest_stream(stream, changes, os.path.join(root, f"ckpt{i}")).awaitTermination()
        streams.append_streamed(store, changes, taxonomy)
    streams.append_streamed(store, changes, taxonomy)  # nothing is left to append
    new = store.read("postings").join(t.postings, "job_id", "left_anti")
    assert rows_of(new.select(*ingest.NEW_POSTING_COLUMNS)) == rows_of(ingest.ingest_search_pages(spark, small))
    tags = store.read("posting_tags")
    assert tags.select("tag_id").distinct().count() == tags.count()
    added = tags.join(new, "job_id", "left_semi").select("job_id", "skill")
    assert added.count() == added.distinct().count() > 0


def test_a_run_shows_when_it_is_finished_and_can_be_replaced(spark, root):
    store = StoredTables.create(spark, os.path.join(root, "store"))

    def run(names, replaces=None, restate=False, finish=True):
        this = store.start("load", replaces)
        this.write("posting_tags", spark.createDataFrame([(1, n, "SQL") for n in names], "tag_id bigint, job_id string, skill string"), restate)
        return this.finish() if finish else None

    def stored():
        return sorted(r.job_id for r in store.read("posting_tags").collect())

    first = run("ab")
    run("xyz", finish=False)
    assert stored() == ["a", "b"]
    before = store.read("posting_tags")
    run("c")
    run("d", replaces=first)
    assert stored() == ["c", "d"] and before.count() == 2
    run("e", restate=True)
    run("f")
    assert stored() == ["e", "f"]
    assert sorted(r.job_id for r in store.read("posting_tags", "load").collect()) == ["c", "d", "e", "f"]


def test_daily_postings_count_every_dated_posting(spark, tiny):
    firsts = ingest.search_batch(Tables(spark, tiny).search_pages)[0]
    expected = firsts.select(F.try_to_date("date_posted", "yyyy-MM-dd").alias("day")).filter("day IS NOT NULL")
    assert rows_of(streams.stream_daily_postings(spark, tiny)) == rows_of(
        expected.groupBy("day").agg(F.count("*").alias("postings")))


def test_deeply_nested_pages():
    page = "<div class='jobTuple'><a class='title'>T</a><a class='comp-name'>C</a>" + "<div>" * 5000 + "deep"
    assert html_text.visible_text(page).endswith("deep")
    assert html_text.page_cards(page)[0]["title"] == "T"


def test_salaries_that_are_not_numbers(spark):
    body = '{"results": [{"title": "a", "salary_min": true, "salary_max": "7.5"}, {"title": "b", "salary_min": 3}]}'
    pages = spark.createDataFrame([(1, body)], "page_id bigint, body string").withColumn("fetched_at", F.current_timestamp())
    got = search_pages.flatten_pages(pages).select("salary_min_annual", "salary_max_annual").collect()
    assert sorted(map(tuple, got), key=str) == [(3.0, None), (None, 7.5)]


def test_near_copies_at_nine_tenths(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        words = [f"w{rng.randrange(5000)}" for _ in range(104)]  # 100 shingles, 5 of which one word changes
        for k, other in enumerate((words, [*words[:50], "x", *words[51:]])):
            rows.append((f"{i:03}-{k}", " ".join(other)))
    found = near_duplicate_pairs(spark.createDataFrame(rows, "doc string, text string")).collect()
    assert all(r.doc_a[:3] == r.doc_b[:3] and r.similarity == pytest.approx(95 / 105) for r in found)
    assert len(found) >= 0.95 * 400


def test_texts_that_share_stock_phrases_are_not_compared(spark):
    """Sets of 100 shingles, 34 of them the same in all: a similarity of 0.2."""
    rows = [(f"{i:03}", [*range(34), *range(1000 * (i + 1), 1000 * (i + 1) + 66)]) for i in range(200)]
    sets = spark.createDataFrame(rows, "set_id string, shingles array<bigint>")
    assert candidate_pairs(sets).count() <= 0.01 * 200 * 199 / 2


def test_repeated_steps_move_only_links_between_groups(spark, monkeypatch):
    moved, step = [], components._round

    def counted(members, labels):
        moved.append(members.count())
        return step(members, labels)

    monkeypatch.setattr(components, "_round", counted)
    groups = {"a": range(100), "b": range(100, 200), "c": range(200, 300), "d": [299, 100], "e": [300]}
    rows = [(f"{i:03}", key) for key, members in groups.items() for i in members]
    found = components.components_by_keys(spark.createDataFrame(rows, "node string, key string")).collect()
    assert {r.node: r.component for r in found} == {f"{i:03}": "000" if i < 100 else "100" for i in range(300)}
    assert len(found) == 300 and max(moved) <= 10


def test_pagerank_with_unlinked_nodes(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcde"], "node string")
    none = spark.createDataFrame([], "src string, dst string, w double")
    assert {round(r.score, 9) for r in weighted_pagerank(nodes, none).collect()} == {0.2}
    weights = {("a", "b"): 2.0, ("b", "c"): 1.0}
    both = weights | {(b, a): w for (a, b), w in weights.items()}
    got = {r.node: r.score for r in weighted_pagerank(nodes, spark.createDataFrame(
        [(*k, w) for k, w in both.items()], "src string, dst string, w double")).collect()}
    out = {a: sum(w for (s, _), w in both.items() if s == a) for a in "abc"}
    score = dict.fromkeys("abcde", 0.2)
    for _ in range(300):
        score = {v: 0.03 + 0.85 * (sum(score[s] * w / out[s] for (s, d), w in both.items() if d == v)
                                   + (score["d"] + score["e"]) / 5) for v in "abcde"}
    assert got == pytest.approx(score, rel=1e-6)


def test_refresh_reports_and_second_run(spark, tiny, root):
    store = StoredTables.create(spark, os.path.join(root, "store"), tiny)
    steps = {s["step"]: s for s in pipeline.refresh(spark, tiny, store)}
    postings, tags = store.read("postings"), store.read("posting_tags")
    assert sum(r.postings for r in steps["validate"]["flags"].collect()) == postings.count()
    assert steps["recover_full_text"]["outcomes"].columns == ["outcome", "fetches", "share"]
    assert steps["retag"]["summary"].first().clean_rows == postings.filter("data_quality_flag = 'clean'").count()
    assert tags.select("tag_id").distinct().count() == tags.count()
    kept = {(r.tag_id, r.job_id) for r in curate.kept_tags(postings, tags).collect()}
    again = {s["step"]: s for s in pipeline.refresh(spark, tiny, store)}
    assert not again["ingest_search"]["committed"] and not again["ingest_listing"]["committed"]
    assert rows_of(store.read("postings")) == rows_of(postings)
    assert kept <= {(r.tag_id, r.job_id) for r in store.read("posting_tags").collect()}
    roles = curate.run_recompute_roles(spark, store)["roles"]
    assert sum(r.postings for r in roles.collect()) == postings.filter("data_quality_flag = 'clean'").count()
