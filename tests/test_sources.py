"""Landed sources: JSON flattening, listing cards, detail page text and the full-text gate.

The pages here are made up for the tests.
"""

from __future__ import annotations

import json

from jobgrid.sources import detail_pages as dp
from jobgrid.sources import html_text
from jobgrid.sources import search_pages as sp


def page_frame(spark, bodies, status=200):
    rows = [(i, "kw", 1, f"2024-03-0{i + 1} 10:00:00", status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, keyword string, page int, fetched_at string, "
                                       "status int, body string").selectExpr(
        "page_id", "keyword", "page", "cast(fetched_at as timestamp_ntz) as fetched_at", "status",
        "body")


def test_flatten_defaults_and_rejects(spark):
    results = [
        {"title": "A", "company": {"display_name": "Acme"}, "location": {"display_name": "X"},
         "created": "2024-01-05T10:00:00Z", "redirect_url": "u1", "description": "d",
         "salary_min": "600000", "salary_max": 950000},
        {"title": "B"},                                           # every default
        {"title": "C", "company": None},                          # explicit null company
        {"title": "", "company": {"display_name": "Acme"}},       # empty title
        {"title": "E", "company": {"display_name": ""}},          # empty company name
        {"title": "F", "company": {}, "location": {"display_name": None}, "redirect_url": None,
         "description": None, "created": ""},
        {"title": "G", "created": None},
        {"title": "H", "location": None},
    ]
    body = json.dumps({"results": results})
    flat = sp.flatten_search_pages_of(page_frame(spark, [body, "{bad", "[1]", '{"results": []}']))
    rows = {r["position"]: r for r in flat.collect()}
    assert len(rows) == 8
    a = rows[0]
    assert (a["status"], a["company"], a["location"], a["date_posted"], a["url"],
            a["salary_min_annual"], a["salary_max_annual"]) == (
        "ok", "Acme", "X", "2024-01-05", "u1", 600000.0, 950000.0)
    b = rows[1]
    assert (b["company"], b["location"], b["description"], b["url"], b["date_posted"]) == (
        "Unknown", "Bangalore", "", "", "2024-03-31")
    assert [rows[i]["status"] for i in (2, 3, 4, 6, 7)] == ["rejected"] * 5
    assert rows[2]["title"] is None
    f = rows[5]
    assert (f["status"], f["company"], f["location"], f["url"], f["description"],
            f["date_posted"]) == ("ok", "Unknown", None, None, None, "2024-03-31")
    rejects = {r["page_id"]: r["reason"] for r in sp.page_rejects(
        page_frame(spark, [body, "{bad", "[1]", '{"results": []}'])).collect()}
    assert rejects == {1: "unparsable body", 2: "no results array", 3: "empty results"}


def test_first_arrival_wins(spark):
    one = {"title": "A", "company": {"display_name": "Acme"}, "redirect_url": "u1",
           "description": "first"}
    two = dict(one, description="second")
    pages = page_frame(spark, [json.dumps({"results": [one, one]}),
                               json.dumps({"results": [two]})])
    out = sp.dedupe_search_results_of(pages).collect()
    assert len(out) == 1 and out[0]["arrivals"] == 3 and out[0]["page_id"] == 0
    assert out[0]["position"] == 0


LISTING = """<html><head><script>var s = "</p><article class='jobTuple'>";</script></head><body>
<article class="jobTuple x"><a class="title" href="/j1" title="T1">Data &amp; Analyst</a>
<a class="comp-name">Acme</a><span class="expwdth">2-5 Yrs</span>
<span class="sal"><i>3-6 Lacs P.A.</i></span><ul class="tags"><li>SQL</li><li> Excel </li></ul>
<span class="job-desc">Use SQL &middot; daily</span></article>
<article class="jobTuple"><a title="T2" href="/j2">Second</a><div class="job-desc">x</div>
<p>unclosed <b>bold</article>
<article class="jobTuple"><a class="title">No company link</a><span class="comp-name"></span></article>
</body></html>"""


def test_listing_cards():
    cards = html_text.page_cards(LISTING)
    assert len(cards) == 3
    c0, c1, c2 = cards
    assert (c0["title"], c0["url"], c0["company"], c0["experience_raw"], c0["salary_raw"],
            c0["skills_raw"], c0["description_raw"], c0["status"]) == (
        "Data & Analyst", "/j1", "Acme", "2-5 Yrs", "3-6 Lacs P.A.", "SQL, Excel", "Use SQL · daily",
        "ok")
    assert (c1["title"], c1["url"], c1["company"], c1["salary_raw"], c1["status"]) == (
        "Second", "/j2", "Unknown", "Not Disclosed", "ok")
    assert (c2["company"], c2["status"]) == ("", "rejected")


def test_card_markup_fallbacks():
    divs = '<div class="jobTuple"><a class="title" href="h">T</a><a class="Company">C</a></div>'
    data = '<div data-job-id="1"><a class="title" href="h">T</a><span class="comp-name">S</span></div>'
    assert [c["company"] for c in html_text.page_cards(divs)] == ["C"]
    assert [c["company"] for c in html_text.page_cards(data)] == ["S"]
    assert html_text.page_cards("<p>nothing</p>") == []


DETAIL = ("<html><head><title>Role X</title><style>p{}</style><script>if(a<b){x='</p>'}</script>"
          "</head><body><header><nav>Home</nav></header><div>searchhub.example</div>"
          "<div>What? Where? Search Advanced</div><a>&lsaquo; back to last search</a>"
          "<h2>Role X</h2><a>Apply for this job</a><article><p>" + "Real text. " * 40 +
          "</p><p>line one\nline two</p></article><footer>&copy; 2024</footer></body></html>")


def test_visible_text_and_gate(spark):
    text = html_text.visible_text(DETAIL)
    assert text.startswith("Role X searchhub.example What? Where? Search Advanced ‹ back to last")
    assert "Home" not in text and "©" not in text and "p{}" not in text
    assert "line one\nline two" in text
    rows = [(1, "j1", 200, None, DETAIL), (2, "j2", 403, None, "<p>x</p>"),
            (3, "j3", None, "Timeout", None), (4, "j4", 200, None, "<p>" + "y" * 299 + "</p>"),
            (5, "j5", 200, None, "<p>" + "z" * 300 + "</p>"),
            (6, "j6", 200, None, "<p>" + "w" * 5001 + "</p>"), (7, "j7", None, None, None)]
    detail = spark.createDataFrame(rows, "fetch_id bigint, job_id string, status int, error string, "
                                         "html string").selectExpr(
        "*", "cast('2024-03-01 00:00:00' as timestamp_ntz) as fetched_at", "'u' as url")
    gated = {r["fetch_id"]: r for r in dp.gate_full_text_of(detail).collect()}
    assert gated[1]["accepted"] and gated[1]["text"].startswith("Real text.")
    assert gated[2]["reason"] == "HTTP 403" and gated[3]["reason"] == "Timeout"
    assert gated[4]["reason"] == "Too short (299 chars) — likely blocked/JS-rendered"
    assert gated[5]["accepted"] and len(gated[6]["text"]) == 5000
    assert gated[7]["reason"] == "Error: no response"
    stripped = {r["fetch_id"]: r for r in dp.strip_boilerplate_of(
        dp.detail_page_text_of(detail)).collect()}
    assert stripped[1]["interstitial"] and not stripped[5]["interstitial"]
    short = DETAIL.replace("Real text. " * 40, "Sign in.")
    detail2 = spark.createDataFrame([(9, "j9", 200, None, short)],
                                    "fetch_id bigint, job_id string, status int, error string, "
                                    "html string").selectExpr(
        "*", "cast('2024-03-01 00:00:00' as timestamp_ntz) as fetched_at")
    g = dp.gate_full_text_of(detail2).first()
    assert g["reason"] == dp.INTERSTITIAL_REASON


def test_sources_on_tables(spark, small):
    flat = sp.flatten_search_pages(spark, small)
    assert flat.count() > 0
    cards = spark.read.parquet(f"{small}/listing_pages.parquet").count()
    assert cards > 0
    from jobgrid.sources import listing_pages as lp
    assert lp.parse_listing_cards(spark, small).filter("status = 'ok'").count() > 0


def test_comment_separates_text_nodes():
    assert html_text.visible_text("<p>a<!-- note -->b</p><br>c &amp; d") == "a b c & d"
