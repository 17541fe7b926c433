"""Every query with a SQL statement of its result agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from jobgrid.plans import companies
from jobgrid.plans import curate as C
from jobgrid.plans import ingest as I
from jobgrid.plans import market as M
from jobgrid.plans import postings as P
from jobgrid.plans import reports as R
from jobgrid.plans import skills as K
from jobgrid.plans import sourcing
from jobgrid.sources import search_pages as S
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (M.cohort_postings, M.ANALYST_COHORT_SQL),
    (M.entry_level_postings, M.ENTRY_LEVEL_POSTINGS_SQL),
    (M.posting_skills, M.POSTING_SKILLS_SQL),
    (M.entry_level_share, M.ENTRY_LEVEL_SHARE_SQL),
    (M.entry_vs_market, M.ENTRY_VS_MARKET_SQL),
    (M.demanding_entry_share, M.DEMANDING_ENTRY_SHARE_SQL),
    (M.top_entry_postings, M.TOP_ENTRY_POSTINGS_SQL),
    (M.top_skills, M.TOP_SKILLS_SQL),
    (M.skill_pairs, M.SKILL_PAIRS_SQL),
    (M.skill_bundle_share, M.SKILL_BUNDLE_SHARE_SQL),
    (M.top_bundle_share, M.TOP_BUNDLE_SHARE_SQL),
    (M.role_demand, M.ROLE_DEMAND_SQL),
    (M.domain_demand, M.DOMAIN_DEMAND_SQL),
    (M.domain_by_role, M.DOMAIN_BY_ROLE_SQL),
    (M.company_spread, M.COMPANY_SPREAD_SQL),
    (M.top_companies, M.TOP_COMPANIES_SQL),
    (M.company_concentration, M.COMPANY_CONCENTRATION_SQL),
    (M.company_skill_bar, M.COMPANY_SKILL_BAR_SQL),
    (M.role_profiles, M.ROLE_PROFILES_SQL),
    (M.role_top_skills, M.ROLE_TOP_SKILLS_SQL),
    (M.role_leading_skill, M.ROLE_LEADING_SKILL_SQL),
    (M.skill_demand_by_source, M.SKILL_DEMAND_BY_SOURCE_SQL),
    (M.entry_skill_contrast, M.ENTRY_SKILL_CONTRAST_SQL),
    (M.salary_by_role, M.SALARY_BY_ROLE_SQL),
    (M.salary_bands_by_role, M.SALARY_BANDS_BY_ROLE_SQL),
    (P.company_repost_rate, P.COMPANY_REPOST_RATE_SQL),
    (M.experience_by_role, M.EXPERIENCE_BY_ROLE_SQL),
    (M.work_mode_by_role, M.WORK_MODE_BY_ROLE_SQL),
    (P.work_modes, P.WORK_MODES_SQL),
    (P.best_description, P.BEST_DESCRIPTION_SQL),
    (P.agency_postings, P.AGENCY_POSTINGS_SQL),
    (P.contaminated_full_text, P.CONTAMINATED_FULL_TEXT_SQL),
    (P.fetch_queue, P.FETCH_QUEUE_SQL),
    (P.role_spread, P.ROLE_SPREAD_SQL),
    (P.dataset_funnel, P.DATASET_FUNNEL_SQL),
    (P.run_log_check, P.RUN_LOG_CHECK_SQL),
    (P.skill_tags, P.SKILL_TAGS_SQL),
    (P.skill_counts, P.SKILL_COUNTS_SQL),
    (P.role_categories, P.ROLE_CATEGORIES_SQL),
    (P.vague_postings, P.VAGUE_POSTINGS_SQL),
    (P.stale_postings, P.STALE_POSTINGS_SQL),
    (P.posting_ids, P.POSTING_IDS_SQL),
    (P.validate_postings, P.VALIDATE_POSTINGS_SQL),
    (P.repeat_posters, P.REPEAT_POSTERS_SQL),
    (M.company_name_audit, P.COMPANY_NAME_AUDIT_SQL),
    (P.field_coverage, P.FIELD_COVERAGE_SQL),
    (P.skill_coverage, P.SKILL_COVERAGE_SQL),
    (P.quality_summary, P.QUALITY_SUMMARY_SQL),
    (P.repost_groups, P.REPOST_GROUPS_SQL),
    (P.templated_titles, P.TEMPLATED_TITLES_SQL),
    (P.listing_role_categories, P.LISTING_ROLE_CATEGORIES_SQL),
    (P.recompute_roles, P.RECOMPUTE_ROLES_SQL),
    (P.experience_from_text_job, P.EXPERIENCE_FROM_TEXT_SQL),
    (M.skill_share_by_month, M.SKILL_SHARE_BY_MONTH_SQL),
    (S.flatten_search_pages, S.FLATTEN_SEARCH_PAGES_SQL),
    (S.dedupe_search_results, S.DEDUPE_SEARCH_RESULTS_SQL),
    (S.salary_from_annual, S.SALARY_FROM_ANNUAL_SQL),
    (P.salary_from_label_job, P.SALARY_FROM_LABEL_SQL),
    (P.experience_from_label_job, P.EXPERIENCE_FROM_LABEL_SQL),
    (I.ingest_search_pages, I.INGEST_SEARCH_PAGES_SQL),
    (C.retag_postings, C.RETAG_POSTINGS_SQL),
    (C.retag_summary, C.RETAG_SUMMARY_SQL),
    (K.tag_drift, K.TAG_DRIFT_SQL),
    (R.dashboard_export, R.DASHBOARD_EXPORT_SQL),
    (companies.unify_company_names, companies.UNIFY_COMPANY_NAMES_SQL),
    (sourcing.keyword_yield, sourcing.KEYWORD_YIELD_SQL),
]


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, request, folder_name, query, sql):
    folder = request.getfixturevalue(folder_name)
    assert rows_of(query(spark, folder)) == sql_rows(duck(folder), sql)
