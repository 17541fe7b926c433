"""Jobs over everything that landed, against plain replays, loops and restatements."""

from __future__ import annotations

import os
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from jobgrid.plans import ingest, landed, postings, schema, terms
from jobgrid.plans.stored import StoredTables
from jobgrid.sources import listing_pages, search_pages
from jobgrid.tables import Tables

from .conftest import rows_of


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-landed-")


def test_rebuilt_tables_equal_a_replay_of_all_runs(spark, tiny, root):
    t = Tables(spark, tiny)
    # A posting of a search page also lands on listing pages, earlier and later: made up for this test.
    card = spark.sql("""SELECT -1L AS page_id, 'x' AS keyword, 1 AS page, timestamp_ntz'2023-01-05 10:00:00' AS fetched_at,
        '<article class="jobTuple"><a class="title" href="u">Data Analyst</a><a class="comp-name">Acme</a></article>' AS html""")
    body = '{"results": [{"title": "data analyst ", "company": {"display_name": "ACME"}, "redirect_url": "u", "description": "SQL"}]}'
    page = spark.createDataFrame([(-1, "x", 1, 200, body), (-2, "x", 1, 500, "{}")], "page_id bigint, keyword string, page int, status int, body string")
    searches = t.search_pages.unionByName(page.withColumn("fetched_at", F.expr("timestamp_ntz'2023-01-05 12:00:00'")).select(*t.search_pages.columns))
    searches = searches.unionByName(page.filter("page_id = -2").withColumns(
        {"page_id": F.lit(-3).cast("bigint"), "fetched_at": F.expr("timestamp_ntz'2023-01-09 12:00:00'")}).select(*t.search_pages.columns))
    listings = t.listing_pages.unionByName(card.select(*t.listing_pages.columns))
    store = StoredTables.create(spark, os.path.join(root, "stored"))
    got = landed.rebuild(store, searches, listings, t.skill_rules)

    expected, log = {}, []
    columns = [*ingest.NEW_POSTING_COLUMNS, "experience_raw", "skills_raw"]
    days = sorted({(r.day, kind) for kind, pages in enumerate((searches, listings))
                   for r in pages.select(F.to_date("fetched_at").alias("day")).distinct().collect()})
    none = spark.createDataFrame([], "job_id string")
    for day, kind in days:
        pages = (searches, listings)[kind].filter(F.to_date("fetched_at") == F.lit(day))
        new = (ingest.new_search_postings, ingest.new_listing_postings)[kind](pages, none, str(day))
        new = new if kind else new.withColumns({"experience_raw": F.lit(""), "skills_raw": F.lit("")})
        rows = [r for r in new.select(*columns).collect() if r.job_id not in expected]
        expected |= {r.job_id: r for r in rows}
        log.append((day, ("adzuna", "naukri")[kind], len(rows)))
    assert rows_of(got) == rows_of(spark.createDataFrame(list(expected.values()), got.schema))
    runs = store.read("run_log").orderBy("run_id").collect()
    assert [(r.run_date, r.source, r.new_added) for r in runs] == log and [r.run_id for r in runs] == list(range(1, len(log) + 1))
    assert all(r.total_found == r.new_added + r.duplicates + r.errors for r in runs)
    assert store.read("postings").filter("title = 'data analyst '").first().source == "adzuna"
    assert not store.read("posting_tags").isEmpty() and not store.read("rejects").isEmpty()


def test_late_pages_are_repaired_as_if_they_had_come_in_time(spark, small, root):
    t = Tables(spark, small)
    day = t.search_pages.groupBy(F.to_date("fetched_at").alias("day")).count().orderBy(F.desc("count"), "day").first().day
    late = (F.to_date("fetched_at") == F.lit(day)) & (F.col("page_id") % 2 == 0)
    whole, store = (StoredTables.create(spark, os.path.join(root, n)) for n in ("whole", "stored"))
    landed.rebuild(whole, t.search_pages, t.listing_pages, t.skill_rules)
    landed.rebuild(store, t.search_pages.filter(~late), t.listing_pages, t.skill_rules)
    assert rows_of(store.read("postings")) != rows_of(whole.read("postings"))
    for _ in range(2):  # the second repair changes nothing
        landed.rebuild(store, t.search_pages, t.listing_pages, t.skill_rules, since=str(day))
        for table in ("postings", "run_log", "rejects", "taken_pages"):
            assert rows_of(store.read(table)) == rows_of(whole.read(table)), table
        assert rows_of(store.read("posting_tags").drop("tag_id")) == rows_of(whole.read("posting_tags").drop("tag_id"))
        assert store.read("posting_tags").groupBy("tag_id").count().filter("count > 1").isEmpty()


def test_a_rebuild_shows_only_when_complete(spark, tiny, root, monkeypatch):
    t = Tables(spark, tiny)
    store = StoredTables.create(spark, os.path.join(root, "stored"), tiny)
    monkeypatch.setattr(landed.ingest, "run_rejects", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        landed.rebuild(store, t.search_pages, t.listing_pages, t.skill_rules)
    assert rows_of(store.read("postings")) == rows_of(t.postings)


def test_union_keeps_every_result_in_arrival_order(spark, odd):
    t = Tables(spark, odd)
    results = [(s, r) for s, df in (("adzuna", search_pages.flatten_pages(t.search_pages, carry=("keyword",)).withColumnRenamed("description", "description_raw")),
                                    ("naukri", listing_pages.cards_of(t.listing_pages, carry=("keyword",))))
               for r in df.collect() if r.status == "ok"]
    batches = defaultdict(list)
    for source, r in results:
        batches[source, r.keyword].append((r.fetched_at, r.page_id, r.position, r.title, r.company, r.url, r.description_raw))
    got = defaultdict(list)
    for r in landed.union_batches(spark, odd).collect():
        got[r.source, r.keyword].append((r.arrival, r.page_id, r.position, r.title, r.company, r.url, r.description_raw))
    assert set(got) == set(batches)
    for key, rows in got.items():
        assert [r[0] for r in sorted(rows)] == list(range(1, len(rows) + 1))
        wanted = sorted(batches[key], key=lambda r: r[:3])
        assert [r[1:3] for r in sorted(rows)] == [r[1:3] for r in wanted]
        assert Counter(r[1:] for r in rows) == Counter(r[1:] for r in wanted)


def test_postings_of_two_ages_become_one_table(spark, tiny, root):
    stored = Tables(spark, tiny).postings
    old, new, once, twice, alone = (os.path.join(root, n) for n in ("old", "new", "once", "twice", "alone"))
    is_old = F.coalesce(F.col("date_scraped") < F.lit("2024-01-01").cast("date"), F.lit(False))
    stored.filter(is_old).drop("description_full").write.parquet(old)
    stored.filter(~is_old).withColumn("note", F.lit("kept")).write.parquet(new)
    got = schema.upgrade_postings(spark, [old, new], once)
    expected = stored.withColumn("description_full", F.when(~is_old, F.col("description_full")))
    assert rows_of(got.drop("note")) == rows_of(expected) and got.filter("note = 'kept'").count() == stored.filter(~is_old).count()
    assert rows_of(schema.upgrade_postings(spark, [once], twice)) == rows_of(got)
    assert schema.upgrade_postings(spark, [old], alone).filter("description_full IS NOT NULL").isEmpty()


def plain_terms(text):
    def is_part(c):
        return unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" or c in "+#"

    words = []
    for word in text.lower().split():
        while word and not is_part(word[0]):
            word = word[1:]
        while word and not is_part(word[-1]):
            word = word[:-1]
        words.append(word)
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1) if all(words[i:i + n])}


def test_untracked_terms_match_a_plain_count(spark, small):
    t = Tables(spark, small)
    rows = t.postings.select("title_normalized", "data_quality_flag", postings.best_text().alias("text")).collect()
    clean = [r for r in rows if r.data_quality_flag == "clean" and r.title_normalized is not None]
    counts, sizes = (Counter(), Counter()), Counter()
    for r in clean:
        other = r.title_normalized == "Not Analyst Role"
        sizes[other] += 1
        counts[other].update(plain_terms(r.text))
    rules = [re.compile(rf"(?<!\w)(?:{r.pattern})(?!\w)" if r.whole_word else r.pattern) for r in t.skill_rules.collect()]
    expected = {term: (n, 100 * n / sizes[False], 100 * counts[True][term] / sizes[True]) for term, n in counts[False].items()
                if 100 * n >= sizes[False] and not any(r.search(term) for r in rules)}
    got = {r.term: tuple(r)[1:] for r in terms.untracked_terms(spark, small).collect()}
    assert got.keys() == expected.keys() and got
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_terms_do_not_reach_across_punctuation(spark):
    text = spark.createDataFrame([("C++, VBA",), ("a - b",), ("",), (None,)], "text string")
    got = text.select("text", terms.terms_of(terms.bare_words(F.coalesce("text", F.lit("")))).alias("t")).collect()
    assert {r.text: sorted(r.t) for r in got} == {"C++, VBA": ["c++", "c++ vba", "vba"], "a - b": ["a", "b"], "": [], None: []}
