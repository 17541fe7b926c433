"""Invariants: partition-independence, empty inputs and untagged cohorts for every report."""

from __future__ import annotations

import inspect

import pytest

from jobgrid.plans import market as M
from jobgrid.plans import postings as P
from jobgrid.tables import Tables
from tests.conftest import rows_of

TAG_REPORTS = [M.posting_skills_of, M.entry_vs_market_of, M.demanding_entry_share_of,
               M.top_entry_postings_of, M.top_skills_of, M.skill_pairs_of,
               M.skill_bundle_share_of, M.top_bundle_share_of, M.domain_by_role_of,
               M.company_skill_bar_of, M.role_profiles_of, M.role_top_skills_of,
               M.role_leading_skill_of, M.skill_demand_by_source_of, M.skill_share_by_month_of,
               M.entry_skill_contrast_of, P.skill_coverage_of]
PLAIN_REPORTS = [M.analyst_cohort_of, M.entry_level_postings_of, M.entry_level_share_of,
                 M.role_demand_of, M.company_spread_of, M.top_companies_of,
                 M.company_concentration_of, M.salary_by_role_of, M.experience_by_role_of,
                 M.work_mode_by_role_of, M.company_name_audit_of, P.dataset_funnel_of,
                 P.field_coverage_of, P.role_spread_of, P.quality_summary_of,
                 P.validate_postings_of, P.repost_groups_of, P.vague_postings_of]


def call(fn, postings, tags):
    return fn(postings, tags) if len(inspect.signature(fn).parameters) > 1 and \
        "posting_tags" in inspect.signature(fn).parameters else fn(postings)


@pytest.mark.parametrize("fn", TAG_REPORTS + PLAIN_REPORTS,
                         ids=[f.__name__ for f in TAG_REPORTS + PLAIN_REPORTS])
def test_empty_and_untagged(spark, small, fn):
    t = Tables(spark, small)
    empty_postings, empty_tags = t.postings.limit(0), t.posting_tags.limit(0)
    call(fn, empty_postings, empty_tags).collect()
    untagged = call(fn, t.postings, empty_tags).collect()
    if fn in TAG_REPORTS and fn not in (M.top_bundle_share_of, M.skill_bundle_share_of,
                                        M.entry_vs_market_of, M.demanding_entry_share_of,
                                        M.role_profiles_of, P.skill_coverage_of,
                                        M.domain_by_role_of):
        assert untagged == []


@pytest.mark.parametrize("fn", [M.top_skills, M.skill_pairs, M.role_top_skills,
                                M.company_concentration, P.validate_postings,
                                P.quality_summary])
def test_results_do_not_depend_on_partitioning(spark, small, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(fn(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows_of(fn(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_composite_reports_match_their_parts(spark, small):
    from jobgrid.plans import reports as R
    findings = R.findings_report(spark, small)
    got = {r["item"]: r["value"] for r in findings.filter(
        "section = 'top_skills' AND measure = 'postings'").collect()}
    assert got == {r["skill"]: float(r["postings"]) for r in M.top_skills(spark, small).collect()}
    roles = {r["item"]: r["value"] for r in findings.filter(
        "section = 'role_demand' AND measure = 'share'").collect()}
    assert roles == {r["role"]: r["share"] for r in M.role_demand(spark, small).collect()}
    domains = {r["item"]: r["value"] for r in findings.filter(
        "section = 'domain_demand' AND measure = 'postings'").collect()}
    assert domains == {r["skill"]: float(r["postings"]) for r in M.domain_demand(spark, small).collect()}
    leading = {r["item"] for r in findings.filter("section = 'role_leading_skill'").collect()}
    assert leading == {f"{r['role']}: {r['skill']}" for r in M.role_leading_skill(spark, small).collect()}
    assert findings.filter("section = 'top_entry_postings'").count() == 2 * M.top_entry_postings(spark, small).count()
    health = R.health_report(spark, small)
    funnel = {r["measure"]: r["value"] for r in health.filter("section = 'funnel'").collect()}
    expect = P.dataset_funnel(spark, small).first().asDict()
    assert funnel == {k: float(v) for k, v in expect.items()}
