"""Physical plan checks: pushdown, pruning, no Python in the report path, bounded top-k."""

from __future__ import annotations

import pytest

from jobgrid.plans import market as M
from jobgrid.plans import postings as P
from jobgrid.plans import terms

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [M.top_skills, M.skill_pairs, M.role_top_skills, M.company_concentration,
           M.company_skill_bar, M.entry_vs_market, M.domain_by_role, P.validate_postings,
           P.skill_tags, P.dataset_funnel]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_reports_stay_on_the_jvm(spark, small, query):
    plan = plan_of(query(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cohort_filter_reaches_the_scan(spark, small):
    plan = plan_of(M.top_skills(spark, small))
    assert "EqualTo(data_quality_flag,clean)" in plan
    assert "IsNotNull(title_normalized)" in plan
    # Only the three columns the report needs are read from postings.
    assert "ReadSchema: struct<job_id:string,title_normalized:string,data_quality_flag:string>" in plan


def test_top_k_is_not_a_global_sort(spark, small):
    plan = plan_of(M.top_companies(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_tagging_runs_in_codegen(spark, small):
    df = P.skill_tags(spark, small)
    text = df._jdf.queryExecution().executedPlan().treeString()
    project_lines = [ln for ln in text.splitlines() if "Project" in ln and "array_except" in ln]
    assert project_lines and all(ln.lstrip(" +-:").startswith("*(") for ln in project_lines)


def test_skill_patterns_see_common_terms_only(spark):
    """The patterns are tried on the counted terms, not on each term of each text."""
    texts = spark.createDataFrame([("Analyst", "clean", "knows gurobi", None)],
                                  "title_normalized string, data_quality_flag string, description_raw string, description_full string")
    rules = spark.createDataFrame([(1, "SQL", 1, "db", "sql", True, False)],
                                  "rule_id int, skill string, position int, category string, pattern string, whole_word boolean, is_domain boolean")
    found = terms.untracked_terms_of(texts, rules)
    plan = plan_of(found)
    assert "Contains" in plan and "explode" not in plan, plan
    assert {r.term for r in found.collect()} == {"knows", "gurobi", "knows gurobi"}
