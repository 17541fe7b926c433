"""Per-posting derivations and quality rules over the stored postings table.

All of these are narrow projections or filters (no shuffle) except the repeat-poster count,
which is one partial/final aggregation on (company, title_key), and the flag join, which AQE
turns into a broadcast when the repeat-poster set is small and splits when a company is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import quality as q
from ..functions.rules import (experience_from_label, experience_from_text,
                               listing_role_category, parse_posted_date, posting_id,
                               role_category, salary_from_label, work_mode)
from ..functions.taxonomy import load_taxonomy, skills_in
from ..functions.text import ascii_lower, share, ustrip
from ..operators.cohort import is_clean
from ..tables import Tables

DEFAULT_AS_OF = "2024-03-31"

# ---------------------------------------------------------------- field rules


def role_categories_of(postings: DataFrame) -> DataFrame:
    return postings.select("job_id", role_category("title").alias("role"))


def role_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-way role label of every stored posting from its title."""
    return role_categories_of(Tables(spark, folder).postings)


def listing_role_categories_of(postings: DataFrame) -> DataFrame:
    return postings.select("job_id", listing_role_category("title").alias("role"))


def listing_role_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Role label by the listing collector's shorter rule list."""
    return listing_role_categories_of(Tables(spark, folder).postings)


def experience_from_text_of(postings: DataFrame) -> DataFrame:
    e = experience_from_text("description_raw")
    return postings.select("job_id", e.experience_min.alias("experience_min"),
                           e.experience_max.alias("experience_max"))


def experience_from_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Experience range read from each posting's snippet; NULL when unknown."""
    return experience_from_text_of(Tables(spark, folder).postings)


def experience_from_label_of(postings: DataFrame) -> DataFrame:
    e = experience_from_label("experience_raw")
    return (postings.filter(F.col("source") == "naukri")
            .select("job_id", e.experience_min.alias("experience_min"),
                    e.experience_max.alias("experience_max")))


def experience_from_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Experience range from listing-card labels, defaulting to zero to three years."""
    return experience_from_label_of(Tables(spark, folder).postings)


def salary_from_label_of(postings: DataFrame) -> DataFrame:
    s = salary_from_label("salary_raw")
    return (postings.filter(F.col("source") == "naukri")
            .select("job_id", s.salary_min.alias("salary_min"), s.salary_max.alias("salary_max"),
                    s.valid.alias("valid")))


def salary_from_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Salary range from the first two numbers of listing-card salary labels."""
    return salary_from_label_of(Tables(spark, folder).postings)


def work_modes_of(postings: DataFrame) -> DataFrame:
    return postings.select("job_id", work_mode("title", "description_raw").alias("work_mode"))


def work_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Work mode of each posting from its title and snippet."""
    return work_modes_of(Tables(spark, folder).postings)


WORK_MODES_SQL = """
SELECT job_id,
  CASE WHEN contains(lower(title || ' ' || coalesce(description_raw, '')), 'remote')
         OR contains(lower(title || ' ' || coalesce(description_raw, '')), 'work from home')
       THEN 'remote'
       WHEN contains(lower(title || ' ' || coalesce(description_raw, '')), 'hybrid') THEN 'hybrid'
       ELSE 'onsite' END AS work_mode
FROM postings
"""


def has_full_text():
    full = F.col("description_full")
    return full.isNotNull() & (full != "")


def best_text():
    """A posting's full description when non-empty, else its snippet, else empty text."""
    return F.when(has_full_text(), F.col("description_full")).otherwise(F.coalesce(F.col("description_raw"), F.lit("")))


def best_description_of(postings: DataFrame) -> DataFrame:
    kind = F.when(has_full_text(), F.lit("full")).otherwise(F.lit("snippet"))
    return postings.select("job_id", best_text().alias("text"), kind.alias("kind"))


def best_description(spark: SparkSession, folder: str) -> DataFrame:
    """Text each posting is re-tagged from: full description when non-empty, else the snippet."""
    return best_description_of(Tables(spark, folder).postings)


BEST_DESCRIPTION_SQL = """
SELECT job_id,
  CASE WHEN description_full IS NOT NULL AND description_full <> '' THEN description_full
       ELSE coalesce(description_raw, '') END AS text,
  CASE WHEN description_full IS NOT NULL AND description_full <> '' THEN 'full'
       ELSE 'snippet' END AS kind
FROM postings
"""


def skill_tags_of(postings: DataFrame, taxonomy) -> DataFrame:
    return postings.select("job_id", skills_in("description_raw", taxonomy).alias("skills"))


def skill_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Skills of the taxonomy found in each posting's snippet, in dictionary order."""
    t = Tables(spark, folder)
    return skill_tags_of(t.postings, load_taxonomy(t.skill_rules))


def skill_counts_of(postings: DataFrame, taxonomy) -> DataFrame:
    return postings.select(
        "job_id", F.size(skills_in("description_raw", taxonomy)).cast("int").alias("skill_count"))


def skill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct taxonomy skills in each posting's snippet."""
    t = Tables(spark, folder)
    return skill_counts_of(t.postings, load_taxonomy(t.skill_rules))


def posting_ids_of(postings: DataFrame) -> DataFrame:
    expected = posting_id("title", "company", "url")
    return (postings.select("job_id", expected.alias("expected_id"))
            .filter(F.col("expected_id").isNull() | (F.col("expected_id") != F.col("job_id"))))


def posting_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored postings whose id differs from the id recomputed from title, company and url."""
    return posting_ids_of(Tables(spark, folder).postings)


# ---------------------------------------------------------------- quality rules


def vague_postings_of(postings: DataFrame) -> DataFrame:
    scored = postings.select("job_id", q.snippet_words("description_raw").alias("word_count"),
                             q.stock_phrases("description_raw").alias("phrases"))
    return scored.filter(q.is_vague(F.col("word_count"), F.col("phrases")))


def vague_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose snippet is too short, or short and full of stock phrases."""
    return vague_postings_of(Tables(spark, folder).postings)


def agency_postings_of(postings: DataFrame) -> DataFrame:
    return postings.filter(q.is_agency("company")).select("job_id", "company")


def agency_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose company name looks like a recruitment agency."""
    return agency_postings_of(Tables(spark, folder).postings)


AGENCY_POSTINGS_SQL = "SELECT job_id, company FROM postings WHERE " + " OR ".join(
    f"contains(lower(company), '{m}')" for m in q.AGENCY_MARKERS)


def templated_titles_of(postings: DataFrame) -> DataFrame:
    return postings.filter(q.is_templated("title")).select("job_id", "title")


def templated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose title starts with a bulk-listing template."""
    return templated_titles_of(Tables(spark, folder).postings)


def stale_postings_of(postings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    posted = parse_posted_date("date_posted")
    out = postings.select("job_id", posted.alias("posted"),
                          F.datediff(F.lit(as_of).cast("date"), posted).alias("age_days"))
    return out.filter(F.col("age_days") > q.STALE_DAYS)


def stale_postings(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Postings posted more than 60 days before the as-of date."""
    return stale_postings_of(Tables(spark, folder).postings, as_of)


def repeat_posters_of(postings: DataFrame, min_postings: int = q.REPEAT_MIN_POSTINGS) -> DataFrame:
    keyed = postings.select("company", q.title_key("title").alias("title_key"))
    per = keyed.groupBy("company", "title_key").agg(F.count("*").alias("postings"))
    return per.filter(F.col("postings") >= min_postings)


def repeat_posters(spark: SparkSession, folder: str) -> DataFrame:
    """(company, title) pairs posted at least eight times over all stored rows."""
    return repeat_posters_of(Tables(spark, folder).postings)




def quality_flags(postings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every posting with its recomputed flag in `data_quality_flag`; other columns unchanged.

    Precedence: likely_spam (repeat poster, agency or template), then vague, then stale, then
    clean. The repeat-poster companies are a grouped (hence small) set joined back null-safely
    on company.
    """
    repeaters = (repeat_posters_of(postings).select(F.col("company").alias("_rp_company"))
                 .distinct().withColumn("_repeat", F.lit(True)))
    joined = postings.join(repeaters, postings["company"].eqNullSafe(repeaters["_rp_company"]),
                           "left")
    words = q.snippet_words("description_raw")
    phrases = q.stock_phrases("description_raw")
    age = q.age_days("date_posted", as_of)
    spam = (F.coalesce(F.col("_repeat"), F.lit(False)) | q.is_agency("company")
            | q.is_templated("title"))
    flag = (F.when(spam, F.lit("likely_spam"))
            .when(q.is_vague(words, phrases), F.lit("vague"))
            .when(F.coalesce(age > q.STALE_DAYS, F.lit(False)), F.lit("stale"))
            .otherwise(F.lit("clean")))
    cols = [flag.alias(c) if c == "data_quality_flag" else F.col(c) for c in postings.columns]
    return joined.select(*cols)


def validate_postings_of(postings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality_flags(postings.select("job_id", "company", "title", "description_raw",
                                         "date_posted", "data_quality_flag"), as_of).select(
        "job_id", "data_quality_flag")


def validate_postings(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recomputed quality flag of every stored posting."""
    return validate_postings_of(Tables(spark, folder).postings, as_of)


def quality_summary_of(postings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    flags = validate_postings_of(postings, as_of)
    per = flags.groupBy(F.col("data_quality_flag").alias("flag")).agg(
        F.count("*").alias("postings"))
    total = postings.agg(F.count("*").alias("_all"))
    repeaters = repeat_posters_of(postings).agg(
        F.count_distinct(F.coalesce(F.col("company"), F.lit("\u0000null"))).alias(
            "repeat_posters"))
    # Null companies form one group of their own; a sentinel keeps them countable.
    out = per.crossJoin(F.broadcast(total)).crossJoin(F.broadcast(repeaters))
    return out.select("flag", "postings", share("postings", "_all").alias("share"),
                      "repeat_posters")


def quality_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows per recomputed quality flag and the number of repeat-poster companies."""
    return quality_summary_of(Tables(spark, folder).postings, as_of)


def contaminated_full_text_of(postings: DataFrame) -> DataFrame:
    return postings.filter(
        ascii_lower("description_full").contains("back to last search")).select("job_id")


def contaminated_full_text(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose full text still carries aggregator navigation text."""
    return contaminated_full_text_of(Tables(spark, folder).postings)


CONTAMINATED_FULL_TEXT_SQL = """
SELECT job_id FROM postings WHERE contains(translate(description_full,
  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'back to last search')
"""


def fetch_queue_of(postings: DataFrame) -> DataFrame:
    full, url = F.col("description_full"), F.col("url")
    return (postings.filter(is_clean() & (full.isNull() | (full == ""))
                            & url.isNotNull() & (url != ""))
            .select("job_id", "title", "company", "url"))


def fetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings lacking a full description that have a url to fetch."""
    return fetch_queue_of(Tables(spark, folder).postings)


FETCH_QUEUE_SQL = """
SELECT job_id, title, company, url FROM postings
WHERE data_quality_flag = 'clean' AND (description_full IS NULL OR description_full = '')
  AND url IS NOT NULL AND url <> ''
"""


def recompute_roles_of(postings: DataFrame) -> DataFrame:
    return postings.select("job_id", role_category("title").alias("title_normalized"))


def recompute_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every stored posting recomputed from its title by the current rule."""
    return recompute_roles_of(Tables(spark, folder).postings)


# ---------------------------------------------------------------- table-wide summaries


def role_spread_of(postings: DataFrame) -> DataFrame:
    clean = postings.filter(is_clean())
    per = clean.groupBy(F.col("title_normalized").alias("role")).agg(
        F.count("*").alias("postings"))
    total = clean.agg(F.count("*").alias("_clean"))
    out = per.crossJoin(F.broadcast(total))
    excluded = F.coalesce(F.col("role") == F.lit("Not Analyst Role"), F.lit(False))
    return out.select("role", "postings", share("postings", "_clean").alias("share"),
                      excluded.alias("excluded"))


def role_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per stored role over all clean rows, marking the excluded non-analyst role."""
    return role_spread_of(Tables(spark, folder).postings)


ROLE_SPREAD_SQL = """
SELECT title_normalized AS role, count(*)::BIGINT AS postings,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM postings WHERE data_quality_flag = 'clean') AS share,
       coalesce(title_normalized = 'Not Analyst Role', false) AS excluded
FROM postings WHERE data_quality_flag = 'clean' GROUP BY 1
"""


def dataset_funnel_of(postings: DataFrame) -> DataFrame:
    role = F.col("title_normalized")
    clean = is_clean()
    cohort = clean & role.isNotNull() & (role != F.lit("Not Analyst Role"))
    agg = postings.agg(F.count("*").alias("all_rows"), F.count_if(clean).alias("clean_rows"),
                       F.count_if(cohort).alias("cohort_rows"))
    return agg.select("all_rows", "clean_rows", share("clean_rows", "all_rows").alias("clean_share"),
                      "cohort_rows", share("cohort_rows", "clean_rows").alias("cohort_share"))


def dataset_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """All rows, clean rows and cohort rows with their shares."""
    return dataset_funnel_of(Tables(spark, folder).postings)


DATASET_FUNNEL_SQL = """
SELECT count(*)::BIGINT AS all_rows, count_if(data_quality_flag = 'clean')::BIGINT AS clean_rows,
  CASE WHEN count(*) <> 0 THEN 100.0::DOUBLE * count_if(data_quality_flag = 'clean') / count(*) END AS clean_share,
  count_if(data_quality_flag = 'clean' AND title_normalized IS NOT NULL AND title_normalized <> 'Not Analyst Role')::BIGINT AS cohort_rows,
  CASE WHEN count_if(data_quality_flag = 'clean') <> 0 THEN 100.0::DOUBLE *
    count_if(data_quality_flag = 'clean' AND title_normalized IS NOT NULL AND title_normalized <> 'Not Analyst Role')
    / count_if(data_quality_flag = 'clean') END AS cohort_share
FROM postings
"""


def field_coverage_of(postings: DataFrame) -> DataFrame:
    from ..operators.cohort import analyst_cohort
    c = analyst_cohort(postings)
    mode = F.col("work_mode")
    agg = c.agg(F.count("*").alias("_n"),
                F.count_if(F.col("salary_min").isNotNull()).alias("salary"),
                F.count_if(F.col("experience_min").isNotNull()).alias("experience"),
                F.count_if(mode == "remote").alias("remote"),
                F.count_if(mode == "hybrid").alias("hybrid"),
                F.count_if(mode == "onsite").alias("onsite"))
    long = agg.select("_n", F.expr(
        "stack(5, 'salary', salary, 'experience', experience, 'remote', remote, "
        "'hybrid', hybrid, 'onsite', onsite) AS (measure, postings)"))
    return long.select("measure", F.col("postings").cast("bigint"),
                       F.coalesce(share("postings", "_n"), F.lit(0.0)).alias("share"))


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort share with a salary, an experience range and each work mode."""
    return field_coverage_of(Tables(spark, folder).postings)


def skill_coverage_of(postings: DataFrame, posting_tags: DataFrame) -> DataFrame:
    from ..operators.cohort import analyst_cohort, cohort_size, tag_counts
    c = analyst_cohort(postings)
    counts = tag_counts(c, posting_tags).agg(F.count("*").alias("tagged"),
                                             F.avg("skill_count").alias("mean_skills"))
    out = counts.crossJoin(F.broadcast(cohort_size(c)))
    untagged = F.col("cohort") - F.col("tagged")
    return out.select("cohort", "tagged", untagged.alias("untagged"),
                      share("tagged", "cohort").alias("tagged_share"),
                      share(untagged, F.col("cohort")).alias("untagged_share"),
                      F.col("mean_skills").cast("double"))


def skill_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged and untagged cohort postings, shares, and mean skills per tagged posting."""
    t = Tables(spark, folder)
    return skill_coverage_of(t.postings, t.posting_tags)


def repost_groups_of(postings: DataFrame) -> DataFrame:
    keyed = postings.filter(F.col("company").isNotNull()).select(
        q.title_key("title").alias("title_key"), F.lower(ustrip("company")).alias("company_key"),
        F.when(ustrip("url") != "", ustrip("url")).alias("url_key"), "source", "date_scraped")
    per = keyed.groupBy("title_key", "company_key").agg(
        F.count("*").alias("postings"), F.count_distinct("url_key").alias("urls"),
        F.count_distinct("source").alias("sources"),
        F.min("date_scraped").alias("first_scraped"), F.max("date_scraped").alias("last_scraped"))
    return per.filter(F.col("postings") >= 2)


def repost_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Titles a company posted more than once, with the urls and sources they span."""
    return repost_groups_of(Tables(spark, folder).postings)


def company_repost_rate_of(postings: DataFrame) -> DataFrame:
    """Rows and repeats per company and month; the first posting of a title is its original.

    Originals are counted from one row per title, so no company's rows have to meet in a task.
    """
    dated = postings.select("company", q.title_key("title").alias("title_key"),
                            parse_posted_date("date_posted").alias("posted")).filter("posted IS NOT NULL")
    month = F.trunc("posted", "month").alias("month")
    rows = dated.groupBy("company", month).agg(F.count("*").alias("postings")).withColumn("originals", F.lit(0))
    firsts = (dated.groupBy("company", "title_key").agg(F.min("posted").alias("posted"))
              .groupBy("company", month).agg(F.count("*").alias("originals")).withColumn("postings", F.lit(0)))
    both = rows.unionByName(firsts).groupBy("company", "month").agg(
        F.sum("postings").alias("postings"), (F.sum("postings") - F.sum("originals")).alias("repeats"))
    return both.select("*", share("repeats", "postings").alias("share"))


def company_repost_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a company's monthly postings that repeat a title, to tell bulk reposters apart."""
    return company_repost_rate_of(Tables(spark, folder).postings)


def run_log_check_of(run_log: DataFrame) -> DataFrame:
    cnt = ["total_found", "new_added", "duplicates", "errors"]
    bad = F.lit(False)
    for c in cnt:
        bad = bad | F.col(c).isNull()
    bad = bad | (F.col("total_found") != F.col("new_added") + F.col("duplicates") + F.col("errors"))
    return run_log.groupBy("source").agg(
        F.count("*").alias("runs"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cnt],
        F.count_if(F.coalesce(bad, F.lit(True))).alias("inconsistent_runs"),
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"))


def run_log_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source run totals from the ingest log, counting runs whose counts do not add up."""
    return run_log_check_of(Tables(spark, folder).run_log)


RUN_LOG_CHECK_SQL = """
SELECT source, count(*)::BIGINT AS runs, coalesce(sum(total_found), 0)::BIGINT AS total_found,
  coalesce(sum(new_added), 0)::BIGINT AS new_added, coalesce(sum(duplicates), 0)::BIGINT AS duplicates,
  coalesce(sum(errors), 0)::BIGINT AS errors,
  count_if(total_found IS NULL OR new_added IS NULL OR duplicates IS NULL OR errors IS NULL
           OR total_found <> new_added + duplicates + errors)::BIGINT AS inconsistent_runs,
  min(run_date) AS first_run, max(run_date) AS last_run
FROM run_log GROUP BY source
"""


# ---------------------------------------------------------------- SQL statements of results
# DuckDB dialect. RE2's \s is ASCII-only, so white space is spelled out as the class Python's
# str.isspace() accepts.
_SQL_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]"
_SQL_WORD = r"[^\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+"


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_contains_any(x: str, words) -> str:
    return "(" + " OR ".join(f"contains({x}, '{w}')" for w in words) + ")"


SKILL_TAGS_SQL = r"""
WITH r AS (
  SELECT skill, position,
         CASE WHEN whole_word THEN '(^|[^\p{L}\p{N}_])(' || pattern || ')($|[^\p{L}\p{N}_])'
              ELSE pattern END AS rx
  FROM skill_rules),
hits AS (
  SELECT DISTINCT p.job_id, r.skill, r.position
  FROM postings p, r WHERE regexp_matches(lower(coalesce(p.description_raw, '')), r.rx))
SELECT p.job_id,
       coalesce(list(h.skill ORDER BY h.position) FILTER (WHERE h.skill IS NOT NULL),
                []::VARCHAR[]) AS skills
FROM postings p LEFT JOIN hits h USING (job_id) GROUP BY p.job_id
"""

SKILL_COUNTS_SQL = r"""
WITH r AS (
  SELECT skill,
         CASE WHEN whole_word THEN '(^|[^\p{L}\p{N}_])(' || pattern || ')($|[^\p{L}\p{N}_])'
              ELSE pattern END AS rx
  FROM skill_rules),
hits AS (
  SELECT DISTINCT p.job_id, r.skill
  FROM postings p, r WHERE regexp_matches(lower(coalesce(p.description_raw, '')), r.rx))
SELECT p.job_id, count(h.skill)::INT AS skill_count
FROM postings p LEFT JOIN hits h USING (job_id) GROUP BY p.job_id
"""

def sql_role(t: str) -> str:
    """SQL CASE for the eight-way role of an already-lowered title column `t`."""
    return f"""CASE
  WHEN {t} IS NULL THEN NULL
  WHEN {_sql_contains_any(t, ['engineer', 'developer', 'scientist', 'architect', 'writer'])}
       AND NOT {_sql_contains_any(t, ['analyst', 'analytics'])} THEN 'Not Analyst Role'
  WHEN contains({t}, 'manager') AND NOT contains({t}, 'analy') THEN 'Not Analyst Role'
  WHEN contains({t}, 'mis') THEN 'MIS Analyst'
  WHEN contains({t}, 'business analyst') THEN 'Business Analyst'
  WHEN contains({t}, 'operations') OR contains({t}, 'ops') THEN 'Operations Analyst'
  WHEN contains({t}, 'reporting') THEN 'Reporting Analyst'
  WHEN contains({t}, 'data analyst') THEN 'Data Analyst'
  WHEN {_sql_contains_any(t, ['analyst', 'analytics'])} THEN 'Data/Analytics Analyst'
  ELSE 'Other Analyst' END"""


ROLE_CATEGORIES_SQL = f"""
SELECT job_id, {sql_role('t')} AS role
FROM (SELECT job_id, lower(title) AS t FROM postings)
"""

_SQL_PHRASES = " + ".join(f"contains(d, '{p}')::INT" for p in q.STOCK_PHRASES)

VAGUE_POSTINGS_SQL = f"""
SELECT job_id, wc::INT AS word_count, ph::INT AS phrases FROM (
  SELECT job_id, len(regexp_extract_all(coalesce(description_raw, ''), '{_SQL_WORD}')) AS wc,
         {_SQL_PHRASES} AS ph
  FROM (SELECT job_id, description_raw, lower(coalesce(description_raw, '')) AS d FROM postings))
WHERE wc < 40 OR (wc < 80 AND ph >= 2)
"""

_SQL_POSTED = ("CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
               "THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END")

STALE_POSTINGS_SQL = f"""
SELECT job_id, posted, (DATE '2024-03-31' - posted)::INT AS age_days
FROM (SELECT job_id, {_SQL_POSTED} AS posted FROM postings)
WHERE DATE '2024-03-31' - posted > 60
"""

POSTING_IDS_SQL = f"""
SELECT job_id, expected_id FROM (
  SELECT job_id, md5({_sql_strip('lower(title)')} || {_sql_strip('lower(company)')}
                     || {_sql_strip('url')}) AS expected_id
  FROM postings)
WHERE expected_id IS NULL OR expected_id <> job_id
"""

REPEAT_POSTERS_SQL = f"""
SELECT company, lower({_sql_strip('title')}) AS title_key, count(*)::BIGINT AS postings
FROM postings GROUP BY 1, 2 HAVING count(*) >= 8
"""

_SQL_TEMPLATES = ("^(require{w}+an?{w}+|urgent{w}+requirement|urgently{w}+hiring|hiring{w}+for{w}+)"
                  .format(w=_SQL_WS))

VALIDATE_POSTINGS_SQL = f"""
WITH rp AS (SELECT DISTINCT company FROM ({REPEAT_POSTERS_SQL})),
s AS (
  SELECT p.job_id,
    EXISTS (SELECT 1 FROM rp WHERE rp.company IS NOT DISTINCT FROM p.company)
      OR coalesce({_sql_contains_any('lower(p.company)', q.AGENCY_MARKERS)}, false)
      OR coalesce(regexp_matches({_sql_strip('lower(p.title)')}, '{_SQL_TEMPLATES}'), false) AS spam,
    len(regexp_extract_all(coalesce(p.description_raw, ''), '{_SQL_WORD}')) AS wc,
    (SELECT {_SQL_PHRASES} FROM (SELECT lower(coalesce(p.description_raw, '')) AS d)) AS ph,
    DATE '2024-03-31' - (SELECT {_SQL_POSTED} FROM (SELECT p.date_posted AS date_posted)) AS age
  FROM postings p)
SELECT job_id, CASE WHEN spam THEN 'likely_spam'
                    WHEN wc < 40 OR (wc < 80 AND ph >= 2) THEN 'vague'
                    WHEN coalesce(age > 60, false) THEN 'stale'
                    ELSE 'clean' END AS data_quality_flag
FROM s
"""

_SQL_COHORT = ("data_quality_flag = 'clean' AND title_normalized IS NOT NULL "
               "AND title_normalized <> 'Not Analyst Role'")

COMPANY_NAME_AUDIT_SQL = f"""
SELECT company, count(*)::BIGINT AS postings,
       CASE WHEN company IS NULL THEN NULL ELSE company <> {_sql_strip('company')} END AS outer_space
FROM postings WHERE {_SQL_COHORT} GROUP BY company
"""

FIELD_COVERAGE_SQL = f"""
WITH c AS (SELECT * FROM postings WHERE {_SQL_COHORT}),
m AS (
  SELECT 'salary' AS measure, count_if(salary_min IS NOT NULL) AS n FROM c UNION ALL
  SELECT 'experience', count_if(experience_min IS NOT NULL) FROM c UNION ALL
  SELECT 'remote', count_if(work_mode = 'remote') FROM c UNION ALL
  SELECT 'hybrid', count_if(work_mode = 'hybrid') FROM c UNION ALL
  SELECT 'onsite', count_if(work_mode = 'onsite') FROM c)
SELECT measure, n::BIGINT AS postings,
       coalesce(100.0::DOUBLE * n / nullif((SELECT count(*) FROM c), 0), 0.0) AS share
FROM m
"""

SKILL_COVERAGE_SQL = f"""
WITH c AS (SELECT * FROM postings WHERE {_SQL_COHORT}),
k AS (SELECT t.job_id, count(DISTINCT t.skill) AS n FROM posting_tags t JOIN c USING (job_id)
      GROUP BY t.job_id),
a AS (SELECT (SELECT count(*) FROM c) AS cohort, (SELECT count(*) FROM k) AS tagged,
             (SELECT avg(n) FROM k) AS mean_skills)
SELECT cohort::BIGINT AS cohort, tagged::BIGINT AS tagged, (cohort - tagged)::BIGINT AS untagged,
       CASE WHEN cohort <> 0 THEN 100.0::DOUBLE * tagged / cohort END AS tagged_share,
       CASE WHEN cohort <> 0 THEN 100.0::DOUBLE * (cohort - tagged) / cohort END AS untagged_share,
       mean_skills::DOUBLE AS mean_skills
FROM a
"""

QUALITY_SUMMARY_SQL = f"""
SELECT data_quality_flag AS flag, count(*)::BIGINT AS postings,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM postings) AS share,
       (SELECT count(*) FROM (SELECT DISTINCT company FROM ({REPEAT_POSTERS_SQL})))::BIGINT
         AS repeat_posters
FROM ({VALIDATE_POSTINGS_SQL}) GROUP BY 1
"""

REPOST_GROUPS_SQL = f"""
SELECT title_key, company_key, count(*)::BIGINT AS postings,
       count(DISTINCT CASE WHEN u <> '' THEN u END)::BIGINT AS urls,
       count(DISTINCT source)::BIGINT AS sources,
       min(date_scraped) AS first_scraped, max(date_scraped) AS last_scraped
FROM (SELECT lower({_sql_strip('title')}) AS title_key, lower({_sql_strip('company')}) AS company_key,
             {_sql_strip('url')} AS u, source, date_scraped
      FROM postings WHERE company IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 2
"""

TEMPLATED_TITLES_SQL = f"""
SELECT job_id, title FROM postings
WHERE regexp_matches({_sql_strip('lower(title)')}, '{_SQL_TEMPLATES}')
"""

LISTING_ROLE_CATEGORIES_SQL = """
SELECT job_id, CASE
  WHEN t IS NULL THEN NULL
  WHEN contains(t, 'mis') THEN 'MIS Analyst'
  WHEN contains(t, 'business analyst') THEN 'Business Analyst'
  WHEN contains(t, 'operations') OR contains(t, 'ops') THEN 'Operations Analyst'
  WHEN contains(t, 'reporting') THEN 'Reporting Analyst'
  WHEN contains(t, 'data analyst') THEN 'Data Analyst'
  ELSE 'Other Analyst' END AS role
FROM (SELECT job_id, lower(title) AS t FROM postings)
"""

RECOMPUTE_ROLES_SQL = f"SELECT job_id, role AS title_normalized FROM ({ROLE_CATEGORIES_SQL})"

_R1 = f"([0-9]+){_SQL_WS}*[-–to]+{_SQL_WS}*([0-9]+){_SQL_WS}*year"
_R2 = f"([0-9]+){_SQL_WS}*\\+{_SQL_WS}*year"
_R3 = f"minimum{_SQL_WS}*([0-9]+){_SQL_WS}*year"

def sql_experience(t: str) -> tuple[str, str]:
    """SQL expressions (min, max) of years read from an already-lowered text column `t`."""
    fresh = _sql_contains_any(t, ['fresher', 'fresh graduate', 'entry level'])
    a1 = f"TRY_CAST(regexp_extract({t}, '{_R1}', 1) AS INTEGER)"
    b1 = f"TRY_CAST(regexp_extract({t}, '{_R1}', 2) AS INTEGER)"
    a2 = f"TRY_CAST(regexp_extract({t}, '{_R2}', 1) AS INTEGER)"
    a3 = f"TRY_CAST(regexp_extract({t}, '{_R3}', 1) AS INTEGER)"
    head = f"CASE WHEN {t} IS NULL OR {t} = '' THEN NULL WHEN {fresh} THEN 0"
    lo = (f"{head} WHEN regexp_matches({t}, '{_R1}') THEN CASE WHEN {b1} IS NOT NULL THEN {a1} END"
          f" WHEN regexp_matches({t}, '{_R2}') THEN CASE WHEN {a2} <= 2147483645 THEN {a2} END"
          f" WHEN regexp_matches({t}, '{_R3}') THEN {a3} END::INT")
    hi = (f"{head} WHEN regexp_matches({t}, '{_R1}') THEN CASE WHEN {a1} IS NOT NULL THEN {b1} END"
          f" WHEN regexp_matches({t}, '{_R2}') THEN CASE WHEN {a2} <= 2147483645 THEN {a2} + 2 END"
          f" WHEN regexp_matches({t}, '{_R3}') THEN {a3} END::INT")
    return lo, hi


_EXP_LO, _EXP_HI = sql_experience("t")

EXPERIENCE_FROM_TEXT_SQL = f"""
SELECT job_id, {_EXP_LO} AS experience_min, {_EXP_HI} AS experience_max
FROM (SELECT job_id, lower(description_raw) AS t FROM postings)
"""

SALARY_FROM_LABEL_SQL = r"""
WITH x AS (
  SELECT job_id, salary_raw AS l,
         regexp_extract_all(replace(salary_raw, ',', ''), '[0-9.]+') AS tok
  FROM postings WHERE source = 'naukri'),
y AS (
  SELECT job_id,
    l IS NULL OR l = '' OR contains(lower(l), 'not disclosed') AS undisclosed,
    len(tok) AS n, TRY_CAST(tok[1] AS DOUBLE) AS a,
    TRY_CAST(CASE WHEN len(tok) >= 2 THEN tok[2] ELSE tok[1] END AS DOUBLE) AS b
  FROM x)
SELECT job_id,
  CASE WHEN undisclosed OR n = 0 OR a IS NULL OR b IS NULL THEN NULL ELSE a END AS salary_min,
  CASE WHEN undisclosed OR n = 0 OR a IS NULL OR b IS NULL THEN NULL ELSE b END AS salary_max,
  CASE WHEN undisclosed THEN true ELSE NOT (n >= 1 AND (a IS NULL OR b IS NULL)) END AS valid
FROM y
"""

_L_RANGE = f"([0-9]+){_SQL_WS}*[-–to]+{_SQL_WS}*([0-9]+)"

EXPERIENCE_FROM_LABEL_SQL = f"""
WITH x AS (
  SELECT job_id, {_sql_strip('lower(experience_raw)')} AS t FROM postings WHERE source = 'naukri'),
y AS (
  SELECT job_id, t, regexp_matches(t, '{_L_RANGE}') AS mr,
    TRY_CAST(regexp_extract(t, '{_L_RANGE}', 1) AS INTEGER) AS r1,
    TRY_CAST(regexp_extract(t, '{_L_RANGE}', 2) AS INTEGER) AS r2,
    regexp_matches(t, '[0-9]+') AS mf, TRY_CAST(regexp_extract(t, '[0-9]+', 0) AS INTEGER) AS f1
  FROM x)
SELECT job_id,
  CASE WHEN t IS NULL OR t = '' THEN 0 WHEN contains(t, 'fresher') OR contains(t, '0 year') THEN 0
       WHEN mr THEN CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN r1 ELSE 0 END
       WHEN mf THEN coalesce(f1, 0) ELSE 0 END::INT AS experience_min,
  CASE WHEN t IS NULL OR t = '' THEN 3 WHEN contains(t, 'fresher') OR contains(t, '0 year') THEN 0
       WHEN mr THEN CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN r2 ELSE 3 END
       WHEN mf THEN coalesce(f1, 3) ELSE 3 END::INT AS experience_max
FROM y
"""

COMPANY_REPOST_RATE_SQL = f"""
SELECT company, date_trunc('month', posted)::DATE AS month, count(*)::BIGINT AS postings,
       count_if(k > 1)::BIGINT AS repeats, 100.0::DOUBLE * count_if(k > 1) / count(*) AS share
FROM (SELECT company, posted, row_number() OVER (PARTITION BY company, title_key ORDER BY posted) AS k
      FROM (SELECT company, lower({_sql_strip('title')}) AS title_key, {_SQL_POSTED} AS posted FROM postings)
      WHERE posted IS NOT NULL)
GROUP BY ALL
"""
