"""Rule tables: every branch and boundary of the per-row rules, on rows built here.

All postings, pages and company names below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobgrid.functions.rules import (experience_from_label, experience_from_text,
                                     listing_role_category, listing_work_mode, lpa_from_annual,
                                     posting_id, role_category, salary_from_label, salary_label,
                                     work_mode)
from jobgrid.functions.taxonomy import load_taxonomy, skills_in
from jobgrid.functions.text import ustrip, word_count
from jobgrid.plans import market as M
from jobgrid.plans import postings as P
from jobgrid.tables import POSTING_COLUMNS, POSTING_TYPES, conform_postings


def one_col(spark, values, name="v", typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {typ}")


def apply(spark, values, expr, typ="string"):
    df = one_col(spark, values, typ=typ)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_posting_id_normalises_case_and_outer_space(spark):
    df = spark.createDataFrame(
        [("Data Analyst", "Acme", "http://x/1"), ("  data ANALYST\t", "ACME ", " http://x/1\n"),
         ("Data Analyst", "Acme", "http://X/1"), ("Data Analyst", None, "http://x/1")],
        "title string, company string, url string")
    ids = [r[0] for r in df.select(posting_id("title", "company", "url")).collect()]
    assert ids[0] == ids[1]
    assert ids[0] != ids[2]
    assert ids[3] is None
    import hashlib
    assert ids[0] == hashlib.md5("data analystacmehttp://x/1".encode()).hexdigest()


@pytest.mark.parametrize("title,role", [
    ("Senior Data Engineer", "Not Analyst Role"), ("Product Manager", "Not Analyst Role"),
    ("DevOps Engineer", "Not Analyst Role"), ("Commission Analyst", "MIS Analyst"),
    ("Chemist", "MIS Analyst"), ("DevOps Analyst", "Operations Analyst"),
    ("Reporting Data Analyst", "Reporting Analyst"), ("Analytics Manager", "Data/Analytics Analyst"),
    ("Data Quality Analyst", "Data/Analytics Analyst"), ("Analysis Manager", "Other Analyst"),
    ("data  analyst", "Data/Analytics Analyst"), ("Business Analyst", "Business Analyst"),
    ("Data Analyst", "Data Analyst"), ("Analytics Engineer", "Data/Analytics Analyst"),
    ("Clerk", "Other Analyst"),
])
def test_role_rules(spark, title, role):
    assert apply(spark, [title], role_category) == [role]


def test_listing_role_rules(spark):
    out = apply(spark, ["Senior Data Engineer", "Chemist", "Analytics Manager", "Ops Lead"],
                listing_role_category)
    assert out == ["Other Analyst", "MIS Analyst", "Other Analyst", "Operations Analyst"]


@pytest.mark.parametrize("text,expected", [
    ("2 to 5 years", (2, 5)), ("3+ years", (3, 5)), ("minimum 4 years", (4, 4)),
    ("not for freshers, 5-8 years", (0, 0)), ("0-2 yrs", (None, None)),
    ("entry-level", (None, None)), ("minimum of 4 years", (None, None)), ("", (None, None)),
    (None, (None, None)), ("8-3 years", (8, 3)), ("5 – 8 years", (5, 8)),
    ("99999999999-2 years", (None, None)), ("Entry Level role", (0, 0)),
])
def test_experience_from_text(spark, text, expected):
    out = one_col(spark, [text]).select(experience_from_text("v").alias("e")).first()["e"]
    assert (out["experience_min"], out["experience_max"]) == expected


@pytest.mark.parametrize("label,expected", [
    ("5-10 Yrs", (5, 10)), ("5-10 years", (0, 0)), ("4 Yrs", (4, 4)), ("", (0, 3)),
    (None, (0, 3)), ("Fresher", (0, 0)), ("  2-6 years ", (2, 6)), ("n/a", (0, 3)),
])
def test_experience_from_label(spark, label, expected):
    out = one_col(spark, [label]).select(experience_from_label("v").alias("e")).first()["e"]
    assert (out["experience_min"], out["experience_max"]) == expected


def test_salary_from_annual(spark):
    df = spark.createDataFrame([(600000.0, 950000.0), (600000.0, None), (0.0, 500000.0),
                                (1234567.0, 2500000.0), (None, None)], "lo double, hi double")
    out = df.select(lpa_from_annual("lo").alias("a"), lpa_from_annual("hi").alias("b"))
    rows = out.select("a", "b", salary_label("a", "b").alias("l")).collect()
    assert [r["l"] for r in rows] == ["6.0-9.5 LPA", "6.0-None LPA", "Not Disclosed",
                                      "12.35-25.0 LPA", "Not Disclosed"]
    assert rows[2]["a"] == 0.0 and rows[3]["a"] == 12.35


@pytest.mark.parametrize("label,expected", [
    ("3-6 Lacs P.A.", (3.0, 6.0, True)), ("5 Lacs PA", (5.0, 5.0, True)),
    ("Not disclosed", (None, None, True)), ("5 Lacs P.A.", (None, None, False)),
    ("3,00,000 - 7,00,000 P.A.", (300000.0, 700000.0, True)), ("", (None, None, True)),
    (None, (None, None, True)), ("Competitive", (None, None, True)),
    ("1.2.3 Lacs", (None, None, False)),
])
def test_salary_from_label(spark, label, expected):
    s = one_col(spark, [label]).select(salary_from_label("v").alias("s")).first()["s"]
    assert (s["salary_min"], s["salary_max"], s["valid"]) == expected


def test_work_modes(spark):
    df = spark.createDataFrame([("Analyst", "hybrid, no remote work"), ("Analyst", "work from home"),
                                ("Hybrid Analyst", None), ("Analyst", "office")],
                               "t string, d string")
    api = [r[0] for r in df.select(work_mode("t", "d")).collect()]
    listing = [r[0] for r in df.select(listing_work_mode("t", "d")).collect()]
    assert api == ["remote", "remote", "hybrid", "onsite"]
    assert listing == ["remote", "onsite", "hybrid", "onsite"]


@pytest.fixture(scope="module")
def taxonomy(spark, small):
    from jobgrid.tables import Tables
    return load_taxonomy(Tables(spark, small).skill_rules)


@pytest.mark.parametrize("text,skills", [
    ("MySQL", ["MySQL"]), ("SQL Server", ["SQL", "SQL Server"]), ("KPIs", []), ("R", []),
    ("", []), (None, []), ("CSS3", ["AWS"]), ("regression testing", ["Statistics"]),
    ("you excel at sales", ["Advanced Excel"]), ("build a dashboard", ["Dashboard Development"]),
    ("build\na dashboard", []), ("build\ra dashboard", ["Dashboard Development"]),
    ("Python, pandas and SQL", ["SQL", "Python", "Pandas"]), ("_sql", []), ("sql_", []),
    ("ésql", []), ("r programming", ["R"]), ("P&L ownership", ["Finance Domain"]),
    ("scikit-learn", ["Scikit-learn"]), ("POWER BI", ["Power BI"]),
])
def test_skill_tags(spark, taxonomy, text, skills):
    assert apply(spark, [text], lambda c: skills_in(c, taxonomy)) == [skills]


def test_word_count_and_strip(spark):
    vals = ["a b", "  a b c  ", "", None, "a\x1cb", "x​y"]
    assert apply(spark, vals, word_count) == [2, 3, 0, 0, 2, 1]
    assert apply(spark, ["\t x \n", "　y "], ustrip) == ["x", "y"]


def posting_rows(spark, rows):
    """Postings with the given fields; every other column NULL."""
    cols = sorted({k for r in rows for k in r})
    schema = ", ".join(f"{c} {POSTING_TYPES[c]}" for c in cols)
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
    return conform_postings(df).select(*POSTING_COLUMNS)


def words(n, extra=""):
    return " ".join(["word"] * n) + extra


def test_vague_boundaries(spark):
    ph = " freshers can apply immediate joiner"  # two stock phrases, five words
    rows = [{"job_id": "a", "title": "t", "description_raw": words(39)},
            {"job_id": "b", "title": "t", "description_raw": words(40)},
            {"job_id": "c", "title": "t", "description_raw": words(74, ph)},
            {"job_id": "d", "title": "t", "description_raw": words(75, ph)},
            {"job_id": "e", "title": "t", "description_raw": None}]
    out = {r["job_id"]: (r["word_count"], r["phrases"])
           for r in P.vague_postings_of(posting_rows(spark, rows)).collect()}
    assert out == {"a": (39, 0), "c": (79, 2), "e": (0, 0)}


def test_agency_and_templates(spark):
    rows = [{"job_id": "a", "title": "Require an Analyst", "company": "Acme Consultancy Services"},
            {"job_id": "b", "title": "Required Analyst", "company": "Acme Consulting"},
            {"job_id": "c", "title": "  Hiring for Data Analyst", "company": None},
            {"job_id": "d", "title": "URGENT   REQUIREMENT analyst", "company": ""}]
    df = posting_rows(spark, rows)
    assert sorted(r[0] for r in P.agency_postings_of(df).collect()) == ["a"]
    assert sorted(r[0] for r in P.templated_titles_of(df).collect()) == ["a", "c", "d"]


def test_stale_dates(spark):
    rows = [{"job_id": "a", "title": "t", "date_posted": "2024-01-31"},  # 60 days
            {"job_id": "b", "title": "t", "date_posted": "2024-01-30"},  # 61 days
            {"job_id": "c", "title": "t", "date_posted": "2024-02-30"},
            {"job_id": "d", "title": "t", "date_posted": "2024-1-5"},
            {"job_id": "e", "title": "t", "date_posted": ""},
            {"job_id": "f", "title": "t", "date_posted": " 2023-01-01"}]
    out = {r["job_id"]: r["age_days"] for r in P.stale_postings_of(posting_rows(spark, rows)).collect()}
    assert out == {"b": 61, "d": 86}


def test_repeat_posters_and_flag_precedence(spark):
    long_desc = words(45)
    rows = []
    for i in range(8):
        rows.append({"job_id": f"r{i}", "title": " Data Analyst ", "company": "Repeat Co",
                     "description_raw": long_desc, "date_posted": "2024-03-30"})
    rows.append({"job_id": "r8", "title": "Other Title", "company": "Repeat Co",
                 "description_raw": long_desc, "date_posted": "2024-03-30"})
    for i in range(7):
        rows.append({"job_id": f"s{i}", "title": "Data Analyst", "company": "Seven Co",
                     "description_raw": long_desc, "date_posted": "2024-03-30"})
    for i in range(8):
        rows.append({"job_id": f"n{i}", "title": "Analyst", "company": None,
                     "description_raw": long_desc, "date_posted": "2024-03-30"})
    rows.append({"job_id": "x1", "title": "Analyst", "company": "Acme Staffing",
                 "description_raw": "short", "date_posted": "2023-01-01"})
    rows.append({"job_id": "x2", "title": "Analyst", "company": "Acme",
                 "description_raw": "short", "date_posted": "2023-01-01"})
    rows.append({"job_id": "x3", "title": "Analyst", "company": "Acme",
                 "description_raw": long_desc, "date_posted": "2023-01-01"})
    rows.append({"job_id": "x4", "title": "Analyst", "company": "Acme",
                 "description_raw": long_desc, "date_posted": "2024-03-01"})
    df = posting_rows(spark, rows)
    flags = {r[0]: r[1] for r in P.validate_postings_of(df).collect()}
    assert all(flags[f"r{i}"] == "likely_spam" for i in range(9))
    assert all(flags[f"s{i}"] == "clean" for i in range(7))
    assert all(flags[f"n{i}"] == "likely_spam" for i in range(8))
    assert (flags["x1"], flags["x2"], flags["x3"], flags["x4"]) == (
        "likely_spam", "vague", "stale", "clean")
    summary = {r["flag"]: r for r in P.quality_summary_of(df).collect()}
    assert summary["likely_spam"]["repeat_posters"] == 2
    # Validation is idempotent on its own output.
    again = P.quality_flags(P.quality_flags(df))
    assert {r[0]: r[1] for r in again.select("job_id", "data_quality_flag").collect()} == flags


@pytest.fixture(scope="module")
def denominator_case(spark):
    """Four cohort postings of one role and company (P1, P2 entry level) plus a non-cohort row."""
    rows = [
        {"job_id": "p1", "title": "Junior Analyst", "title_normalized": "Data Analyst",
         "company": "Acme", "data_quality_flag": "clean"},
        {"job_id": "p2", "title": "Graduate Analyst", "title_normalized": "Data Analyst",
         "company": "Acme", "data_quality_flag": "clean"},
        {"job_id": "p3", "title": "Analyst", "title_normalized": "Data Analyst",
         "company": "Acme", "data_quality_flag": "clean"},
        {"job_id": "p4", "title": "Analyst", "title_normalized": "Data Analyst",
         "company": "Acme", "data_quality_flag": "clean"},
        {"job_id": "p5", "title": "Analyst", "title_normalized": "Data Analyst",
         "company": "Acme", "data_quality_flag": "Clean"},
    ]
    postings = posting_rows(spark, rows)
    tags = spark.createDataFrame(
        [(1, "p1", "SQL"), (2, "p1", "Advanced Excel"), (3, "p1", "BFSI Domain"),
         (4, "p1", "SQL"), (5, "p3", "SQL"), (6, "p3", "Advanced Excel"), (7, "p4", "SQL"),
         (8, "p5", "SQL"), (9, "zz", "SQL")], "tag_id bigint, job_id string, skill string")
    return postings, tags


def test_denominators(spark, denominator_case):
    p, t = denominator_case
    assert tuple(M.entry_level_share_of(p).first()) == (4, 2, 50.0)
    e = M.entry_vs_market_of(p, t).first()
    assert (e["entry_tagged"], e["rest_tagged"], e["entry_mean"], e["rest_mean"]) == (1, 2, 3.0, 1.5)
    top = [(r["skill"], r["postings"], r["share"]) for r in M.top_skills_of(p, t).collect()]
    assert top == [("SQL", 3, 75.0), ("Advanced Excel", 2, 50.0), ("BFSI Domain", 1, 25.0)]
    pairs = [(r["skill_a"], r["skill_b"], r["postings"]) for r in M.skill_pairs_of(p, t).collect()]
    assert pairs == [("Advanced Excel", "SQL", 2), ("Advanced Excel", "BFSI Domain", 1),
                     ("BFSI Domain", "SQL", 1)]
    b = M.skill_bundle_share_of(p, t).first()
    assert (b["bundle_size"], b["postings"], b["cohort"], b["share"]) == (3, 1, 4, 25.0)
    tb = M.top_bundle_share_of(p, t).first()
    assert (tb["skill_1"], tb["skill_2"], tb["skill_3"], tb["postings"]) == (
        "SQL", "Advanced Excel", "BFSI Domain", 1)
    d = M.domain_by_role_of(p, t).first()
    assert (d["postings"], d["bfsi"], d["share"]) == (4, 1, 25.0)
    cov = P.skill_coverage_of(p, t).first()
    assert (cov["tagged"], cov["untagged"], cov["mean_skills"]) == (3, 1, 2.0)
    bar = M.company_skill_bar_of(p, t).first()
    assert (bar["tagged_postings"], bar["mean_skills"]) == (3, 2.0)
    assert M.role_profiles_of(p, t).count() == 0
    assert M.role_profiles_of(p, t, min_postings=4).first()["mean_skills"] == 2.0


def test_empty_inputs(spark, denominator_case):
    p, t = denominator_case
    none = p.limit(0)
    assert tuple(M.entry_level_share_of(none).first()) == (0, 0, None)
    assert M.top_skills_of(none, t).count() == 0
    c = M.company_concentration_of(none).first()
    assert (c["top10"], c["cohort"], c["share"], c["label"]) == (0, 0, None, "Broad-based")
    tb = M.top_bundle_share_of(none, t).first()
    assert (tb["skill_1"], tb["postings"], tb["cohort"], tb["share"]) == (None, 0, 0, None)
    e = M.entry_vs_market_of(none, t).first()
    assert (e["entry_mean"], e["rest_mean"]) == (None, 0.0)


def test_concentration_at_exactly_thirty_percent(spark):
    # C0 has 3 postings and 37 companies one each: the top ten hold 3 + 9 = 12 of 40 = 30%.
    rows = [{"job_id": f"a{i}", "title": "Analyst", "title_normalized": "Data Analyst",
             "company": "C0", "data_quality_flag": "clean"} for i in range(3)]
    rows += [{"job_id": f"b{i}", "title": "Analyst", "title_normalized": "Data Analyst",
              "company": f"D{i:02d}", "data_quality_flag": "clean"} for i in range(37)]
    c = M.company_concentration_of(posting_rows(spark, rows)).first()
    assert (c["top10"], c["cohort"], c["share"], c["label"]) == (12, 40, 30.0, "Broad-based")
    few = posting_rows(spark, rows[:3] + rows[3:8])
    assert M.company_concentration_of(few).first()["label"] == "Highly concentrated"
