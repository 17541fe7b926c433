"""Market findings over the clean analyst cohort.

Each finding has a DataFrame-level form (`*_of`, taking postings and tag frames) and a job form
taking `(spark, folder)`. Totals such as the cohort size are one-row aggregates joined back with
an explicit broadcast: their size is one row by construction. Everything else is a shuffle on
job_id (tags to cohort) followed by partial/final aggregation, so a hot company or skill only
adds partial-aggregate rows, never a skewed task.

`*_SQL` constants state the same results in plain SQL over the stored tables; tests run them in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import is_entry_level
from ..functions.taxonomy import domain_skills, load_taxonomy
from ..functions.text import ratio, share
from ..operators.cohort import analyst_cohort, cohort_size, cohort_tags, tag_counts
from ..operators.ranking import top_k, top_k_per_group
from ..tables import Tables

# Shared SQL prelude: the cohort and its distinct tags.
COHORT_SQL = """
WITH cohort AS (
  SELECT * FROM postings
  WHERE data_quality_flag = 'clean' AND title_normalized IS NOT NULL
    AND title_normalized <> 'Not Analyst Role'),
ctags AS (
  SELECT DISTINCT t.job_id, t.skill FROM posting_tags t JOIN cohort c ON c.job_id = t.job_id),
ccounts AS (SELECT job_id, count(*) AS n FROM ctags GROUP BY job_id)
"""

_ENTRY_SQL = ("(contains(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
              "'abcdefghijklmnopqrstuvwxyz'), 'trainee') OR contains(translate(title, "
              "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'junior') OR "
              "contains(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
              "'abcdefghijklmnopqrstuvwxyz'), 'fresher') OR contains(translate(title, "
              "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'graduate') OR "
              "contains(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
              "'abcdefghijklmnopqrstuvwxyz'), 'entry level') OR contains(translate(title, "
              "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'associate'))")


def _one(df: DataFrame) -> DataFrame:
    """Mark a one-row aggregate for broadcast (its size is fixed at one row)."""
    return F.broadcast(df)


# ---------------------------------------------------------------- cohort listings

def analyst_cohort_of(postings: DataFrame) -> DataFrame:
    return analyst_cohort(postings).select("job_id", "title", "title_normalized", "company",
                                           "work_mode")


def cohort_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The clean analyst cohort: clean postings with an analyst role."""
    return analyst_cohort_of(Tables(spark, folder).postings)


ANALYST_COHORT_SQL = COHORT_SQL + """
SELECT job_id, title, title_normalized, company, work_mode FROM cohort
"""


def entry_level_postings_of(postings: DataFrame) -> DataFrame:
    c = analyst_cohort(postings)
    return c.filter(is_entry_level("title")).select("job_id", "title")


def entry_level_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort postings whose title signals an entry-level role."""
    return entry_level_postings_of(Tables(spark, folder).postings)


ENTRY_LEVEL_POSTINGS_SQL = COHORT_SQL + f"""
SELECT job_id, title FROM cohort WHERE {_ENTRY_SQL}
"""


def posting_skills_of(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    c = analyst_cohort(postings)
    return cohort_tags(c, posting_tags, "title_normalized", "company").select(
        "job_id", "skill", "title_normalized", "company")


def posting_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort postings joined to their distinct skill tags, one row per posting and tag."""
    t = Tables(spark, folder)
    return posting_skills_of(t.postings, t.posting_tags)


POSTING_SKILLS_SQL = COHORT_SQL + """
SELECT t.job_id, t.skill, c.title_normalized, c.company
FROM ctags t JOIN cohort c USING (job_id)
"""

# ---------------------------------------------------------------- finding 1: entry level


def entry_level_share_of(postings: DataFrame) -> DataFrame:
    c = analyst_cohort(postings)
    agg = c.agg(F.count("*").alias("cohort"),
                F.count_if(is_entry_level("title")).alias("entry_level"))
    return agg.select("cohort", "entry_level", share("entry_level", "cohort").alias("share"))


def entry_level_share(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort size, entry-level cohort postings and their share."""
    return entry_level_share_of(Tables(spark, folder).postings)


ENTRY_LEVEL_SHARE_SQL = COHORT_SQL + f"""
SELECT count(*)::BIGINT AS cohort, count_if({_ENTRY_SQL})::BIGINT AS entry_level,
       CASE WHEN count(*) <> 0 THEN 100.0::DOUBLE * count_if({_ENTRY_SQL}) / count(*) END AS share
FROM cohort
"""


def _entry_counts(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    """Tagged cohort postings with their tag count and entry-level flag."""
    c = analyst_cohort(postings).withColumn("entry", is_entry_level("title"))
    return tag_counts(c, posting_tags, "entry")


def entry_vs_market_of(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    counts = _entry_counts(postings, posting_tags)
    agg = counts.agg(
        F.count_if(F.col("entry")).alias("entry_tagged"),
        F.count_if(~F.col("entry")).alias("rest_tagged"),
        F.avg(F.when(F.col("entry"), F.col("skill_count"))).alias("entry_mean"),
        F.avg(F.when(~F.col("entry"), F.col("skill_count"))).alias("rest_mean"))
    return agg.select("entry_tagged", "rest_tagged", F.col("entry_mean").cast("double"),
                      F.coalesce(F.col("rest_mean"), F.lit(0.0)).alias("rest_mean"))


def entry_vs_market(spark: SparkSession, folder: str) -> DataFrame:
    """Mean skills per tagged posting, entry-level cohort postings against the rest."""
    t = Tables(spark, folder)
    return entry_vs_market_of(t.postings, t.posting_tags)


ENTRY_VS_MARKET_SQL = COHORT_SQL + f"""
SELECT count_if(e)::BIGINT AS entry_tagged, count_if(NOT e)::BIGINT AS rest_tagged,
       avg(CASE WHEN e THEN n END)::DOUBLE AS entry_mean,
       coalesce(avg(CASE WHEN NOT e THEN n END), 0.0)::DOUBLE AS rest_mean
FROM (SELECT {_ENTRY_SQL} AS e, k.n FROM cohort c JOIN ccounts k USING (job_id))
"""


def demanding_entry_share_of(postings: DataFrame, posting_tags: DataFrame,
                             min_skills: int = 5) -> DataFrame:
    counts = _entry_counts(postings, posting_tags).filter(F.col("entry"))
    agg = counts.agg(F.count("*").alias("tagged_entry"),
                     F.count_if(F.col("skill_count") >= min_skills).alias("demanding"))
    return agg.select("tagged_entry", "demanding", share("demanding", "tagged_entry").alias("share"))


def demanding_entry_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of tagged entry-level cohort postings asking for five or more skills."""
    t = Tables(spark, folder)
    return demanding_entry_share_of(t.postings, t.posting_tags)


DEMANDING_ENTRY_SHARE_SQL = COHORT_SQL + f"""
SELECT count(*)::BIGINT AS tagged_entry, count_if(n >= 5)::BIGINT AS demanding,
       CASE WHEN count(*) <> 0 THEN 100.0::DOUBLE * count_if(n >= 5) / count(*) END AS share
FROM cohort c JOIN ccounts k USING (job_id) WHERE {_ENTRY_SQL}
"""


def top_entry_postings_of(postings: DataFrame, posting_tags: DataFrame, k: int = 5) -> DataFrame:
    c = analyst_cohort(postings).filter(is_entry_level("title"))
    counts = tag_counts(c, posting_tags, "title", "company")
    ranked = top_k(counts, [F.col("skill_count").desc(), F.col("job_id").asc()], k)
    return ranked.select("rank", "job_id", "title", "company", "skill_count")


def top_entry_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The five tagged entry-level cohort postings asking for the most skills."""
    t = Tables(spark, folder)
    return top_entry_postings_of(t.postings, t.posting_tags)


TOP_ENTRY_POSTINGS_SQL = COHORT_SQL + f"""
SELECT (row_number() OVER (ORDER BY n DESC, job_id))::INT AS rank, job_id, title, company,
       n::BIGINT AS skill_count
FROM cohort c JOIN ccounts k USING (job_id) WHERE {_ENTRY_SQL}
ORDER BY n DESC, job_id LIMIT 5
"""

# ---------------------------------------------------------------- finding 2: skills


def skill_postings_of(cohort: DataFrame, posting_tags: DataFrame) -> DataFrame:
    """Cohort postings per skill."""
    return cohort_tags(cohort, posting_tags).groupBy("skill").agg(F.count("*").alias("postings"))


def top_skills_of(postings: DataFrame, posting_tags: DataFrame, k: int = 15) -> DataFrame:
    c = analyst_cohort(postings)
    per_skill = skill_postings_of(c, posting_tags)
    ranked = top_k(per_skill, [F.col("postings").desc(), F.col("skill").asc()], k)
    return (ranked.crossJoin(_one(cohort_size(c)))
            .select("rank", "skill", "postings", share("postings", "cohort").alias("share")))


def top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen skills found in the most cohort postings, with their share of the cohort."""
    t = Tables(spark, folder)
    return top_skills_of(t.postings, t.posting_tags)


TOP_SKILLS_SQL = COHORT_SQL + """
SELECT (row_number() OVER (ORDER BY postings DESC, skill))::INT AS rank, skill, postings,
       CASE WHEN total <> 0 THEN 100.0::DOUBLE * postings / total END AS share
FROM (SELECT skill, count(*)::BIGINT AS postings FROM ctags GROUP BY skill),
     (SELECT count(*) AS total FROM cohort)
ORDER BY postings DESC, skill LIMIT 15
"""


def skill_pair_postings_of(cohort: DataFrame, posting_tags: DataFrame) -> DataFrame:
    """Cohort postings per unordered skill pair (skill_a < skill_b).

    A self-join of the distinct tags on job_id: both sides share the job_id partitioning, and
    a posting with k tags yields k(k-1)/2 rows, bounded by the taxonomy size.
    """
    tags = cohort_tags(cohort, posting_tags)
    a = tags.select("job_id", F.col("skill").alias("skill_a"))
    b = tags.select("job_id", F.col("skill").alias("skill_b"))
    pairs = a.join(b, "job_id").filter(F.col("skill_a") < F.col("skill_b"))
    return pairs.groupBy("skill_a", "skill_b").agg(F.count("*").alias("postings"))


def skill_pairs_of(postings: DataFrame, posting_tags: DataFrame, k: int = 10) -> DataFrame:
    c = analyst_cohort(postings)
    per_pair = skill_pair_postings_of(c, posting_tags)
    ranked = top_k(per_pair, [F.col("postings").desc(), F.col("skill_a").asc(),
                              F.col("skill_b").asc()], k)
    return (ranked.crossJoin(_one(cohort_size(c)))
            .select("rank", "skill_a", "skill_b", "postings",
                    share("postings", "cohort").alias("share")))


def skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten skill pairs occurring together in the most cohort postings."""
    t = Tables(spark, folder)
    return skill_pairs_of(t.postings, t.posting_tags)


SKILL_PAIRS_SQL = COHORT_SQL + """
SELECT (row_number() OVER (ORDER BY postings DESC, skill_a, skill_b))::INT AS rank,
       skill_a, skill_b, postings,
       CASE WHEN total <> 0 THEN 100.0::DOUBLE * postings / total END AS share
FROM (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*)::BIGINT AS postings
      FROM ctags a JOIN ctags b ON a.job_id = b.job_id AND a.skill < b.skill
      GROUP BY 1, 2),
     (SELECT count(*) AS total FROM cohort)
ORDER BY postings DESC, skill_a, skill_b LIMIT 10
"""

DEFAULT_BUNDLE = ("SQL", "Advanced Excel", "BFSI Domain")


def _bundle_holders(cohort: DataFrame, posting_tags: DataFrame, bundle: DataFrame) -> DataFrame:
    """Count of cohort postings tagged with every skill of a small `bundle(skill)` frame."""
    size = bundle.agg(F.count("*").alias("bundle_size"))
    tags = cohort_tags(cohort, posting_tags).join(F.broadcast(bundle), "skill", "left_semi")
    per_posting = tags.groupBy("job_id").agg(F.count("*").alias("held"))
    full = per_posting.crossJoin(_one(size)).filter(F.col("held") == F.col("bundle_size"))
    return full.agg(F.count("*").alias("postings"))


def skill_bundle_share_of(postings: DataFrame, posting_tags: DataFrame,
                          bundle=DEFAULT_BUNDLE) -> DataFrame:
    c = analyst_cohort(postings)
    names = sorted(set(bundle))
    total = cohort_size(c)
    if names:
        tags = cohort_tags(c, posting_tags).filter(F.col("skill").isin(names))
        per_posting = tags.groupBy("job_id").agg(F.count("*").alias("held"))
        held = per_posting.filter(F.col("held") == len(names)).agg(F.count("*").alias("postings"))
    else:
        held = total.select(F.col("cohort").alias("postings"))
    return (held.crossJoin(_one(total))
            .select(F.lit(len(names)).cast("int").alias("bundle_size"), "postings", "cohort",
                    share("postings", "cohort").alias("share")))


def skill_bundle_share(spark: SparkSession, folder: str, bundle=DEFAULT_BUNDLE) -> DataFrame:
    """Cohort postings carrying every skill of a bundle, and their share of the cohort."""
    t = Tables(spark, folder)
    return skill_bundle_share_of(t.postings, t.posting_tags, bundle)


SKILL_BUNDLE_SHARE_SQL = COHORT_SQL + """
SELECT 3 AS bundle_size, postings, total::BIGINT AS cohort,
       CASE WHEN total <> 0 THEN 100.0::DOUBLE * postings / total END AS share
FROM (SELECT count(*)::BIGINT AS postings FROM (
        SELECT job_id FROM ctags WHERE skill IN ('SQL', 'Advanced Excel', 'BFSI Domain')
        GROUP BY job_id HAVING count(*) = 3)),
     (SELECT count(*) AS total FROM cohort)
"""


def top_bundle_share_of(postings: DataFrame, posting_tags: DataFrame, k: int = 3) -> DataFrame:
    c = analyst_cohort(postings)
    top = top_k(skill_postings_of(c, posting_tags),
                [F.col("postings").desc(), F.col("skill").asc()], k)
    bundle = top.select("skill")
    total = cohort_size(c)
    held = _bundle_holders(c, posting_tags, bundle)
    # With no skill at all, every cohort posting trivially holds the empty bundle.
    names = top.agg(*[F.max(F.when(F.col("rank") == i + 1, F.col("skill"))).alias(f"skill_{i + 1}")
                      for i in range(k)], F.count("*").alias("bundle_size"))
    out = names.crossJoin(held).crossJoin(_one(total))
    postings_col = F.when(F.col("bundle_size") == 0, F.col("cohort")).otherwise(F.col("postings"))
    return out.select(*[f"skill_{i + 1}" for i in range(k)], postings_col.alias("postings"),
                      "cohort", share(postings_col, F.col("cohort")).alias("share"))


def top_bundle_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cohort postings carrying all three of the most frequent single skills."""
    t = Tables(spark, folder)
    return top_bundle_share_of(t.postings, t.posting_tags)


TOP_BUNDLE_SHARE_SQL = COHORT_SQL + """,
top AS (SELECT skill, row_number() OVER (ORDER BY count(*) DESC, skill) AS r
        FROM ctags GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 3),
held AS (SELECT job_id FROM ctags JOIN top USING (skill) GROUP BY job_id
         HAVING count(*) = (SELECT count(*) FROM top))
SELECT (SELECT skill FROM top WHERE r = 1) AS skill_1, (SELECT skill FROM top WHERE r = 2) AS skill_2,
       (SELECT skill FROM top WHERE r = 3) AS skill_3,
       (CASE WHEN (SELECT count(*) FROM top) = 0 THEN (SELECT count(*) FROM cohort)
             ELSE (SELECT count(*) FROM held) END)::BIGINT AS postings,
       (SELECT count(*) FROM cohort)::BIGINT AS cohort,
       CASE WHEN (SELECT count(*) FROM cohort) <> 0 THEN 100.0::DOUBLE *
         (CASE WHEN (SELECT count(*) FROM top) = 0 THEN (SELECT count(*) FROM cohort)
               ELSE (SELECT count(*) FROM held) END) / (SELECT count(*) FROM cohort) END AS share
"""

# ---------------------------------------------------------------- finding 3: roles, domains


def role_sizes(cohort: DataFrame) -> DataFrame:
    return cohort.groupBy(F.col("title_normalized").alias("role")).agg(
        F.count("*").alias("postings"))


def role_demand_of(postings: DataFrame) -> DataFrame:
    c = analyst_cohort(postings)
    return (role_sizes(c).crossJoin(_one(cohort_size(c)))
            .select("role", "postings", share("postings", "cohort").alias("share")))


def role_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort postings per role and each role's share of the cohort."""
    return role_demand_of(Tables(spark, folder).postings)


ROLE_DEMAND_SQL = COHORT_SQL + """
SELECT title_normalized AS role, count(*)::BIGINT AS postings,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM cohort) AS share
FROM cohort GROUP BY 1
"""


def domain_demand_of(postings: DataFrame, posting_tags: DataFrame,
                     domains: list[str]) -> DataFrame:
    c = analyst_cohort(postings)
    tags = cohort_tags(c, posting_tags).filter(F.col("skill").isin(domains))
    per = tags.groupBy("skill").agg(F.count("*").alias("postings"))
    return (per.crossJoin(_one(cohort_size(c)))
            .select("skill", "postings", share("postings", "cohort").alias("share")))


def domain_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort postings per domain skill of the taxonomy, as a share of the cohort."""
    t = Tables(spark, folder)
    domains = domain_skills(load_taxonomy(t.skill_rules))
    return domain_demand_of(t.postings, t.posting_tags, domains)


DOMAIN_DEMAND_SQL = COHORT_SQL + """
SELECT skill, count(*)::BIGINT AS postings,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM cohort) AS share
FROM ctags WHERE skill IN (SELECT skill FROM skill_rules WHERE is_domain)
GROUP BY skill
"""


def domain_by_role_of(postings: DataFrame, posting_tags: DataFrame,
                      domain: str = "BFSI Domain") -> DataFrame:
    c = analyst_cohort(postings)
    tagged = (cohort_tags(c, posting_tags, "title_normalized")
              .filter(F.col("skill") == F.lit(domain))
              .groupBy(F.col("title_normalized").alias("role")).agg(F.count("*").alias("bfsi")))
    sizes = role_sizes(c)
    out = sizes.join(tagged, "role", "left")
    bfsi = F.coalesce(F.col("bfsi"), F.lit(0)).cast("bigint")
    return out.select("role", "postings", bfsi.alias("bfsi"), share(bfsi, "postings").alias("share"))


def domain_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Per role: all cohort postings, those tagged BFSI Domain, and that share."""
    t = Tables(spark, folder)
    return domain_by_role_of(t.postings, t.posting_tags)


DOMAIN_BY_ROLE_SQL = COHORT_SQL + """
SELECT c.title_normalized AS role, count(*)::BIGINT AS postings,
       count(b.job_id)::BIGINT AS bfsi, 100.0::DOUBLE * count(b.job_id) / count(*) AS share
FROM cohort c LEFT JOIN (SELECT job_id FROM ctags WHERE skill = 'BFSI Domain') b USING (job_id)
GROUP BY 1
"""

# ---------------------------------------------------------------- finding 4: companies


def company_sizes(cohort: DataFrame) -> DataFrame:
    """Cohort postings per exact company value (NULL is one group)."""
    return cohort.groupBy("company").agg(F.count("*").alias("postings"))


def company_spread_of(postings: DataFrame) -> DataFrame:
    c = analyst_cohort(postings)
    agg = c.agg(F.count("*").alias("cohort"), F.count_distinct("company").alias("companies"))
    return agg.select("cohort", "companies", ratio("cohort", "companies").alias("per_company"))


def company_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort size, distinct hiring companies and mean postings per company."""
    return company_spread_of(Tables(spark, folder).postings)


COMPANY_SPREAD_SQL = COHORT_SQL + """
SELECT count(*)::BIGINT AS cohort, count(DISTINCT company)::BIGINT AS companies,
       CASE WHEN count(DISTINCT company) <> 0
            THEN count(*)::DOUBLE / count(DISTINCT company) END AS per_company
FROM cohort
"""

def _company_order() -> list:
    return [F.col("postings").desc(), F.col("company").asc_nulls_last()]


def top_companies_of(postings: DataFrame, k: int = 15) -> DataFrame:
    c = analyst_cohort(postings)
    ranked = top_k(company_sizes(c), _company_order(), k)
    return (ranked.crossJoin(_one(cohort_size(c)))
            .select("rank", "company", "postings", share("postings", "cohort").alias("share")))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen companies with the most cohort postings and their cohort share."""
    return top_companies_of(Tables(spark, folder).postings)


TOP_COMPANIES_SQL = COHORT_SQL + """
SELECT (row_number() OVER (ORDER BY postings DESC, company ASC NULLS LAST))::INT AS rank,
       company, postings, 100.0::DOUBLE * postings / (SELECT count(*) FROM cohort) AS share
FROM (SELECT company, count(*)::BIGINT AS postings FROM cohort GROUP BY company)
ORDER BY postings DESC, company ASC NULLS LAST LIMIT 15
"""


def company_concentration_of(postings: DataFrame, k: int = 10,
                             threshold: float = 30.0) -> DataFrame:
    c = analyst_cohort(postings)
    head = top_k(company_sizes(c), _company_order(), k)
    top = head.agg(F.coalesce(F.sum("postings"), F.lit(0)).cast("bigint").alias("top10"))
    out = top.crossJoin(_one(cohort_size(c)))
    s = share("top10", "cohort")
    label = F.when(s > threshold, F.lit("Highly concentrated")).otherwise(F.lit("Broad-based"))
    return out.select("top10", "cohort", s.alias("share"), label.alias("label"))


def company_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the cohort held by its ten largest companies, with a concentration label."""
    return company_concentration_of(Tables(spark, folder).postings)


COMPANY_CONCENTRATION_SQL = COHORT_SQL + """
SELECT top10, total::BIGINT AS cohort,
       CASE WHEN total <> 0 THEN 100.0::DOUBLE * top10 / total END AS share,
       CASE WHEN total <> 0 AND 100.0::DOUBLE * top10 / total > 30 THEN 'Highly concentrated'
            ELSE 'Broad-based' END AS label
FROM (SELECT coalesce(sum(postings), 0)::BIGINT AS top10 FROM (
        SELECT count(*) AS postings FROM cohort GROUP BY company
        ORDER BY count(*) DESC, company ASC NULLS LAST LIMIT 10)),
     (SELECT count(*) AS total FROM cohort)
"""


def company_skill_bar_of(postings: DataFrame, posting_tags: DataFrame, k: int = 10,
                         min_tagged: int = 3) -> DataFrame:
    c = analyst_cohort(postings)
    counts = tag_counts(c, posting_tags, "company")
    per = (counts.groupBy("company")
           .agg(F.count("*").alias("tagged_postings"),
                F.avg("skill_count").cast("double").alias("mean_skills"))
           .filter(F.col("tagged_postings") >= min_tagged))
    ranked = top_k(per, [F.col("mean_skills").desc(), F.col("company").asc_nulls_last()], k)
    return ranked.select("rank", "company", "tagged_postings", "mean_skills")


def company_skill_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten companies by mean skills per tagged cohort posting (at least three tagged)."""
    t = Tables(spark, folder)
    return company_skill_bar_of(t.postings, t.posting_tags)


COMPANY_SKILL_BAR_SQL = COHORT_SQL + """
SELECT (row_number() OVER (ORDER BY mean_skills DESC, company ASC NULLS LAST))::INT AS rank,
       company, tagged_postings, mean_skills
FROM (SELECT c.company, count(*)::BIGINT AS tagged_postings, avg(k.n)::DOUBLE AS mean_skills
      FROM cohort c JOIN ccounts k USING (job_id) GROUP BY c.company HAVING count(*) >= 3)
ORDER BY mean_skills DESC, company ASC NULLS LAST LIMIT 10
"""

# ---------------------------------------------------------------- finding 5: role comparison


def role_profiles_of(postings: DataFrame, posting_tags: DataFrame,
                     min_postings: int = 20) -> DataFrame:
    c = analyst_cohort(postings)
    counts = tag_counts(c, posting_tags, "title_normalized")
    tagged = counts.groupBy(F.col("title_normalized").alias("role")).agg(
        F.count("*").alias("tagged"), F.avg("skill_count").alias("mean_skills"))
    sizes = role_sizes(c).filter(F.col("postings") >= min_postings)
    out = sizes.join(tagged, "role", "left")
    return out.select("role", "postings",
                      F.coalesce(F.col("tagged"), F.lit(0)).cast("bigint").alias("tagged"),
                      F.coalesce(F.col("mean_skills"), F.lit(0.0)).cast("double")
                      .alias("mean_skills"))


def role_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Roles with at least twenty cohort postings: size and mean skills per tagged posting."""
    t = Tables(spark, folder)
    return role_profiles_of(t.postings, t.posting_tags)


ROLE_PROFILES_SQL = COHORT_SQL + """
SELECT c.title_normalized AS role, count(*)::BIGINT AS postings,
       count(k.job_id)::BIGINT AS tagged, coalesce(avg(k.n), 0.0)::DOUBLE AS mean_skills
FROM cohort c LEFT JOIN ccounts k USING (job_id)
GROUP BY 1 HAVING count(*) >= 20
"""


def _role_skill_counts(postings: DataFrame, posting_tags: DataFrame,
                       min_postings: int) -> DataFrame:
    c = analyst_cohort(postings)
    sizes = role_sizes(c).filter(F.col("postings") >= min_postings).select(
        "role", F.col("postings").alias("role_postings"))
    per = (cohort_tags(c, posting_tags, "title_normalized")
           .groupBy(F.col("title_normalized").alias("role"), "skill")
           .agg(F.count("*").alias("postings")))
    return per.join(sizes, "role")


def role_top_skills_of(postings: DataFrame, posting_tags: DataFrame, k: int = 5,
                       min_postings: int = 20) -> DataFrame:
    per = _role_skill_counts(postings, posting_tags, min_postings)
    ranked = top_k_per_group(per, "role", [F.col("postings").desc(), F.col("skill").asc()], k)
    return ranked.select("role", "rank", "skill", "postings",
                         share("postings", "role_postings").alias("share"))


def role_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent skills of each profiled role, as a share of its postings."""
    t = Tables(spark, folder)
    return role_top_skills_of(t.postings, t.posting_tags)


ROLE_TOP_SKILLS_SQL = COHORT_SQL + """,
sizes AS (SELECT title_normalized AS role, count(*) AS n FROM cohort GROUP BY 1 HAVING count(*) >= 20),
per AS (SELECT c.title_normalized AS role, t.skill, count(*)::BIGINT AS postings
        FROM ctags t JOIN cohort c USING (job_id) GROUP BY 1, 2)
SELECT role, rank, skill, postings, share FROM (
  SELECT p.role, (row_number() OVER (PARTITION BY p.role ORDER BY p.postings DESC, p.skill))::INT AS rank,
         p.skill, p.postings, 100.0::DOUBLE * p.postings / s.n AS share
  FROM per p JOIN sizes s USING (role)) WHERE rank <= 5
"""


def role_leading_skill_of(postings: DataFrame, posting_tags: DataFrame,
                          min_postings: int = 20) -> DataFrame:
    per = _role_skill_counts(postings, posting_tags, min_postings)
    ranked = top_k_per_group(per, "role", [F.col("postings").desc(), F.col("skill").asc()], 1)
    return ranked.select("role", "skill", "postings")


def role_leading_skill(spark: SparkSession, folder: str) -> DataFrame:
    """The single most frequent skill of each profiled role."""
    t = Tables(spark, folder)
    return role_leading_skill_of(t.postings, t.posting_tags)


ROLE_LEADING_SKILL_SQL = COHORT_SQL + """,
sizes AS (SELECT title_normalized AS role FROM cohort GROUP BY 1 HAVING count(*) >= 20),
per AS (SELECT c.title_normalized AS role, t.skill, count(*)::BIGINT AS postings
        FROM ctags t JOIN cohort c USING (job_id) GROUP BY 1, 2)
SELECT role, skill, postings FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.role ORDER BY p.postings DESC, p.skill) AS r
  FROM per p JOIN sizes s USING (role)) WHERE r = 1
"""

# ---------------------------------------------------------------- further market cuts


def skill_demand_by_source_of(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    c = analyst_cohort(postings)
    sizes = c.groupBy("source").agg(F.count("*").alias("source_postings"))
    per = (cohort_tags(c, posting_tags, "source").groupBy("source", "skill")
           .agg(F.count("*").alias("postings")))
    out = per.join(sizes, per["source"].eqNullSafe(sizes["source"])).drop(sizes["source"])
    return out.select("source", "skill", "postings", "source_postings",
                      share("postings", "source_postings").alias("share"))


def skill_demand_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Skill demand per collection source, as a share of that source's cohort postings."""
    t = Tables(spark, folder)
    return skill_demand_by_source_of(t.postings, t.posting_tags)


SKILL_DEMAND_BY_SOURCE_SQL = COHORT_SQL + """
SELECT p.source, p.skill, p.postings, s.n::BIGINT AS source_postings,
       100.0::DOUBLE * p.postings / s.n AS share
FROM (SELECT c.source, t.skill, count(*)::BIGINT AS postings
      FROM ctags t JOIN cohort c USING (job_id) GROUP BY 1, 2) p
JOIN (SELECT source, count(*) AS n FROM cohort GROUP BY 1) s
  ON p.source IS NOT DISTINCT FROM s.source
"""


def skill_share_by_month_of(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    from ..functions.rules import parse_posted_date
    c = (analyst_cohort(postings)
         .withColumn("month", F.trunc(parse_posted_date("date_posted"), "month"))
         .filter(F.col("month").isNotNull()))
    sizes = c.groupBy("month").agg(F.count("*").alias("month_postings"))
    per = (cohort_tags(c, posting_tags, "month").groupBy("month", "skill")
           .agg(F.count("*").alias("postings")))
    return (per.join(sizes, "month")
            .select("month", "skill", "postings", "month_postings",
                    share("postings", "month_postings").alias("share")))


def skill_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """For each posting month, the share of cohort postings tagged with each skill."""
    t = Tables(spark, folder)
    return skill_share_by_month_of(t.postings, t.posting_tags)


SKILL_SHARE_BY_MONTH_SQL = COHORT_SQL + """,
m AS (SELECT job_id, date_trunc('month', posted)::DATE AS month FROM (
        SELECT job_id, CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                            THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END AS posted
        FROM cohort) WHERE posted IS NOT NULL)
SELECT p.month, p.skill, p.postings, s.n::BIGINT AS month_postings,
       100.0::DOUBLE * p.postings / s.n AS share
FROM (SELECT m.month, t.skill, count(*)::BIGINT AS postings FROM ctags t JOIN m USING (job_id)
      GROUP BY 1, 2) p
JOIN (SELECT month, count(*) AS n FROM m GROUP BY 1) s USING (month)
"""


def entry_skill_contrast_of(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    c = analyst_cohort(postings).withColumn("entry", is_entry_level("title"))
    totals = c.agg(F.count_if(F.col("entry")).alias("entry_total"),
                   F.count_if(~F.col("entry")).alias("rest_total"))
    per = (cohort_tags(c, posting_tags, "entry").groupBy("skill")
           .agg(F.count_if(F.col("entry")).alias("entry_postings"),
                F.count_if(~F.col("entry")).alias("rest_postings")))
    out = per.crossJoin(_one(totals))
    e = share("entry_postings", "entry_total")
    r = share("rest_postings", "rest_total")
    return out.select("skill", "entry_postings", "rest_postings", e.alias("entry_share"),
                      r.alias("rest_share"), (e - r).alias("gap"))


def entry_skill_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Skills entry-level cohort postings ask for more or less often than the rest."""
    t = Tables(spark, folder)
    return entry_skill_contrast_of(t.postings, t.posting_tags)


ENTRY_SKILL_CONTRAST_SQL = COHORT_SQL + f""",
flagged AS (SELECT job_id, {_ENTRY_SQL} AS e FROM cohort),
tot AS (SELECT count_if(e) AS et, count_if(NOT e) AS rt FROM flagged)
SELECT skill, entry_postings, rest_postings,
       CASE WHEN et <> 0 THEN 100.0::DOUBLE * entry_postings / et END AS entry_share,
       CASE WHEN rt <> 0 THEN 100.0::DOUBLE * rest_postings / rt END AS rest_share,
       CASE WHEN et <> 0 THEN 100.0::DOUBLE * entry_postings / et END
         - CASE WHEN rt <> 0 THEN 100.0::DOUBLE * rest_postings / rt END AS gap
FROM (SELECT t.skill, count_if(f.e)::BIGINT AS entry_postings,
             count_if(NOT f.e)::BIGINT AS rest_postings
      FROM ctags t JOIN flagged f USING (job_id) GROUP BY 1), tot
"""


def salary_by_role_of(postings: DataFrame) -> DataFrame:
    c = analyst_cohort(postings)
    return c.groupBy(F.col("title_normalized").alias("role")).agg(
        F.count("*").alias("postings"),
        F.count("salary_min").alias("disclosed"),
        F.avg("salary_min").cast("double").alias("mean_min"),
        F.avg("salary_max").cast("double").alias("mean_max"),
        F.min("salary_min").alias("lowest_min"),
        F.max("salary_max").alias("highest_max"))


def salary_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Disclosed salary ranges per cohort role."""
    return salary_by_role_of(Tables(spark, folder).postings)


SALARY_BY_ROLE_SQL = COHORT_SQL + """
SELECT title_normalized AS role, count(*)::BIGINT AS postings,
       count(salary_min)::BIGINT AS disclosed, avg(salary_min)::DOUBLE AS mean_min,
       avg(salary_max)::DOUBLE AS mean_max, min(salary_min) AS lowest_min,
       max(salary_max) AS highest_max
FROM cohort GROUP BY 1
"""


def salary_bands_by_role_of(postings: DataFrame) -> DataFrame:
    points = (10, 25, 50, 75, 90)
    bands = [F.percentile(f"salary_{end}", F.lit(p / 100)).alias(f"{end}_p{p}")
             for end in ("min", "max") for p in points]
    return analyst_cohort(postings).groupBy(F.col("title_normalized").alias("role")).agg(
        F.count("salary_min").alias("disclosed"), *bands)


def salary_bands_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Exact salary percentiles per cohort role, to show the spread that means hide."""
    return salary_bands_by_role_of(Tables(spark, folder).postings)


SALARY_BANDS_BY_ROLE_SQL = COHORT_SQL + """
SELECT title_normalized AS role, count(salary_min)::BIGINT AS disclosed,
  quantile_cont(salary_min, 0.1) AS min_p10, quantile_cont(salary_min, 0.25) AS min_p25,
  quantile_cont(salary_min, 0.5) AS min_p50, quantile_cont(salary_min, 0.75) AS min_p75,
  quantile_cont(salary_min, 0.9) AS min_p90, quantile_cont(salary_max, 0.1) AS max_p10,
  quantile_cont(salary_max, 0.25) AS max_p25, quantile_cont(salary_max, 0.5) AS max_p50,
  quantile_cont(salary_max, 0.75) AS max_p75, quantile_cont(salary_max, 0.9) AS max_p90
FROM cohort GROUP BY 1
"""


def experience_by_role_of(postings: DataFrame) -> DataFrame:
    c = analyst_cohort(postings)
    return c.groupBy(F.col("title_normalized").alias("role")).agg(
        F.count("*").alias("postings"),
        F.count("experience_min").alias("known"),
        F.avg("experience_min").cast("double").alias("mean_min"),
        F.avg("experience_max").cast("double").alias("mean_max"),
        F.count_if(F.col("experience_min") == 0).alias("zero_min"))


def experience_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Experience asked per cohort role: coverage, mean bounds, fresher-friendly count."""
    return experience_by_role_of(Tables(spark, folder).postings)


EXPERIENCE_BY_ROLE_SQL = COHORT_SQL + """
SELECT title_normalized AS role, count(*)::BIGINT AS postings,
       count(experience_min)::BIGINT AS known, avg(experience_min)::DOUBLE AS mean_min,
       avg(experience_max)::DOUBLE AS mean_max, count_if(experience_min = 0)::BIGINT AS zero_min
FROM cohort GROUP BY 1
"""


def work_mode_by_role_of(postings: DataFrame) -> DataFrame:
    c = analyst_cohort(postings)
    per = c.groupBy(F.col("title_normalized").alias("role"), "work_mode").agg(
        F.count("*").alias("postings"))
    sizes = role_sizes(c).withColumnRenamed("postings", "role_postings")
    return (per.join(sizes, "role")
            .select("role", "work_mode", "postings",
                    share("postings", "role_postings").alias("share")))


def work_mode_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Split of each cohort role's postings across the stored work modes."""
    return work_mode_by_role_of(Tables(spark, folder).postings)


WORK_MODE_BY_ROLE_SQL = COHORT_SQL + """
SELECT title_normalized AS role, work_mode, count(*)::BIGINT AS postings,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY title_normalized) AS share
FROM cohort GROUP BY 1, 2
"""


def company_name_audit_of(postings: DataFrame) -> DataFrame:
    from ..functions.text import ustrip
    c = analyst_cohort(postings)
    per = company_sizes(c)
    return per.select("company", "postings",
                      (F.col("company") != ustrip("company")).alias("outer_space"))


def company_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort postings per company name as stored, marking names with outer white space."""
    return company_name_audit_of(Tables(spark, folder).postings)
