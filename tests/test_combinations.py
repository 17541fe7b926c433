"""Skill combinations and salary effects against plain searches and solutions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobgrid.operators.cohort import analyst_cohort
from jobgrid.plans import combinations, salary_effect
from jobgrid.tables import Tables


def cohort_rows(tables):
    tags = {}
    for job_id, skill in tables.posting_tags.select("job_id", "skill").collect():
        tags.setdefault(job_id, set()).add(skill)
    columns = ("job_id", "title_normalized", "experience_min", "salary_min")
    return [(r, tags.get(r.job_id, set())) for r in analyst_cohort(tables.postings).select(*columns).collect()]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_combinations_match_a_plain_search(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    baskets = [skills for _, skills in cohort_rows(t)]
    share = {s: sum(s in b for b in baskets) / len(baskets) for s in set().union(*baskets)}
    expected, level = {}, [frozenset([s]) for s in share]
    while level:
        counts = {s: sum(s <= b for b in baskets) for s in level}
        kept = {s: n for s, n in counts.items() if 100 * n >= 3 * len(baskets)}
        expected.update({s: n for s, n in kept.items() if len(s) > 1})
        level = {a | {x} for a in kept for x in share if x not in a}
    got = combinations.skill_combinations_of(t.postings, t.posting_tags, min_share=3).collect()
    assert {r.skills: r.postings for r in got} == {" | ".join(sorted(s)): n for s, n in expected.items()} and got
    for r in got:
        names = r.skills.split(" | ")
        assert r.size == len(names) and math.isclose(r.share, 100 * r.postings / len(baskets))
        assert math.isclose(r.expected_share, 100 * math.prod(share[s] for s in names))


def test_a_share_exactly_at_the_limit_counts(spark):
    postings = spark.createDataFrame([(str(i), "clean", "Data Analyst") for i in range(30)],
                                     "job_id string, data_quality_flag string, title_normalized string")
    tags = spark.createDataFrame([(str(i), s) for i in range(3) for s in ("b", "a", "a")] + [("1", "c"), ("2", "c")],
                                 "job_id string, skill string")
    got = combinations.skill_combinations_of(postings, tags, min_share=10).collect()
    assert [(r.skills, r.size, r.postings) for r in got] == [("a | b", 2, 3)]
    for empty in (tags.limit(0), tags.withColumn("job_id", F.lit("elsewhere"))):
        assert combinations.skill_combinations_of(postings, empty).collect() == []
    assert combinations.skill_combinations_of(postings.limit(0), tags).collect() == []


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_salary_effects_are_the_least_squares_solution(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    used = [(r, s) for r, s in cohort_rows(t) if r.salary_min and 0 < r.salary_min < math.inf]
    traits = [{("role", r.title_normalized), ("years", r.experience_min)} | {("skill", x) for x in s} for r, s in used]
    names = sorted(set().union(*traits), key=str)
    x = np.array([[1.0] + [float(n in row) for n in names] for row in traits])
    y = np.log([r.salary_min for r, _ in used])
    # The penalty written as further observations of zero, one for each coefficient but the constant.
    ridge = np.eye(len(names) + 1)[1:]
    solution = np.linalg.lstsq(np.vstack([x, ridge]), np.concatenate([y, np.zeros(len(names))]), rcond=None)[0][1:]
    expected = {n[1]: math.exp(c) for n, c in zip(names, solution) if n[0] == "skill"}
    got = {r.skill: r for r in salary_effect.skill_salary_effect_of(t.postings, t.posting_tags).collect()}
    assert got.keys() == expected.keys() and got
    for skill, r in got.items():
        assert math.isclose(r.factor, expected[skill], rel_tol=1e-7)
        assert r.postings == sum(("skill", skill) in row for row in traits)
    raised = t.postings.withColumn("salary_min", F.col("salary_min") * 3)
    for r in salary_effect.skill_salary_effect_of(raised, t.posting_tags).collect():
        assert math.isclose(r.factor, got[r.skill].factor, rel_tol=1e-7)


def test_no_salaries_give_no_effects(spark, tiny):
    t = Tables(spark, tiny)
    for postings in (t.postings.limit(0), t.postings.withColumn("salary_min", F.lit(float("nan")))):
        assert salary_effect.skill_salary_effect_of(postings, t.posting_tags).collect() == []
