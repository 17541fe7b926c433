"""Search-API pages: JSON bodies flattened to one row per result.

Bodies are parsed into Spark's VARIANT type, which keeps an explicit JSON null apart from a
missing key (the collector's defaults depend on that difference), and `posexplode` turns each
page's `results` array into rows. Parsing and defaulting are JVM expressions over the page
partitions; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import (experience_from_text, lpa_from_annual, posting_id, role_category,
                               salary_label, work_mode)
from ..tables import Tables

DEFAULT_AS_OF = "2024-03-31"
DEFAULT_COMPANY = "Unknown"
DEFAULT_LOCATION = "Bangalore"

FLAT_COLUMNS = ["page_id", "position", "status", "title", "company", "location", "description",
                "url", "date_posted", "salary_min_annual", "salary_max_annual"]


def _node(v: Column, path: str) -> Column:
    """The VARIANT at `path`: SQL NULL when the key is missing, a variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def _is_json_null(node: Column) -> Column:
    return node.isNotNull() & F.is_variant_null(node)


def _text(node: Column) -> Column:
    return F.try_variant_get(node, "$", "string")


def _number(node: Column) -> Column:
    """A number, or text that reads as one; NULL for true and false."""
    return F.when(F.schema_of_variant(node) != "BOOLEAN", F.try_variant_get(node, "$", "double"))


def flatten_pages(pages: DataFrame, as_of: str | Column = DEFAULT_AS_OF, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each page's `results` array, with defaults and a status.

    `as_of` is a date, or a date expression over the page's columns. Keeps `fetched_at` for arrival
    ordering, and the page columns named in `carry`. Pages whose body is not a JSON object holding a
    results array yield no rows (see `page_rejects`).
    """
    body = F.try_parse_json(F.col("body"))
    results = F.try_variant_get(body, "$.results", "array<variant>")
    exploded = pages.select("page_id", "fetched_at", *carry,
                            F.posexplode(results).alias("position", "r"))
    r = F.col("r")
    title = F.try_variant_get(r, "$.title", "string")
    company = _node(r, "$.company")
    company_name_node = _node(company, "$.display_name")
    company_name = _text(company_name_node)
    location = _node(r, "$.location")
    location_name_node = _node(location, "$.display_name")
    created = _node(r, "$.created")
    created_text = _text(created)
    description = _node(r, "$.description")
    url = _node(r, "$.redirect_url")

    rejected = (title.isNull() | (title == "")
                | _is_json_null(company) | _is_json_null(location) | _is_json_null(created)
                | (company_name_node.isNotNull() & (company_name.isNull() | (company_name == ""))))
    ok = ~rejected

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    company_out = F.when(company.isNull() | company_name_node.isNull(),
                         F.lit(DEFAULT_COMPANY)).otherwise(company_name)
    location_out = F.when(location.isNull() | location_name_node.isNull(),
                          F.lit(DEFAULT_LOCATION)).otherwise(_text(location_name_node))
    posted = F.when(created.isNull() | (created_text == ""),
                    F.date_format(F.lit(as_of).cast("date"), "yyyy-MM-dd")).otherwise(
        F.substring(created_text, 1, 10))
    return exploded.select(
        "page_id", "fetched_at", *carry, F.col("position").cast("int").alias("position"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        keep(title).alias("title"),
        keep(company_out).alias("company"),
        keep(location_out).alias("location"),
        keep(F.when(description.isNull(), F.lit("")).otherwise(_text(description)))
        .alias("description"),
        keep(F.when(url.isNull(), F.lit("")).otherwise(_text(url))).alias("url"),
        keep(posted).alias("date_posted"),
        keep(_number(_node(r, "$.salary_min"))).alias("salary_min_annual"),
        keep(_number(_node(r, "$.salary_max"))).alias("salary_max_annual"),
    )


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages that yield no result rows, with the reason."""
    body = F.try_parse_json(F.col("body"))
    results = F.try_variant_get(body, "$.results", "array<variant>")
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("HTTP "), F.col("status").cast("string")))
              .when(body.isNull(), F.lit("unparsable body"))
              .when(results.isNull(), F.lit("no results array"))
              .when(F.size(results) == 0, F.lit("empty results")))
    return (pages.select("page_id", "keyword", "page", "fetched_at", "status",
                         reason.alias("reason"))
            .filter(F.col("reason").isNotNull()
                    & ((F.col("status") != 200) | (results.isNull()) | (F.size(results) == 0))))


def flatten_search_pages_of(pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return flatten_pages(pages, as_of).select(*FLAT_COLUMNS)


def flatten_search_pages(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Landed search-API pages flattened to one row per result, with status ok or rejected."""
    return flatten_search_pages_of(Tables(spark, folder).search_pages, as_of)


def search_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed search-API pages that give no rows, with the reason."""
    return page_rejects(Tables(spark, folder).search_pages)


def salary_from_annual_of(pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    flat = flatten_pages(pages, as_of).filter(F.col("status") == "ok")
    lo = lpa_from_annual("salary_min_annual")
    hi = lpa_from_annual("salary_max_annual")
    return flat.select("page_id", "position", lo.alias("salary_min"), hi.alias("salary_max"),
                       salary_label(lo, hi).alias("salary_raw"))


def salary_from_annual(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Landed annual INR salaries as lakh per annum, with the display label."""
    return salary_from_annual_of(Tables(spark, folder).search_pages, as_of)


def arrivals(pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Accepted results with a url and their posting id, in arrival order columns.

    A NULL url cannot be hashed; such results count as errors and are left out here.
    """
    flat = flatten_pages(pages, as_of).filter((F.col("status") == "ok") & F.col("url").isNotNull())
    return flat.withColumn("job_id", posting_id("title", "company", "url"))


def first_arrivals(results: DataFrame) -> DataFrame:
    """The first arrival of every job_id by (fetched_at, page_id, position), with its count.

    A min over a struct of the ordering keys and the payload: a combinable aggregate, so a
    posting delivered millions of times costs one partial row per partition, not a sort of its
    group.
    """
    payload = [c for c in results.columns if c not in ("job_id", "fetched_at", "page_id", "position")]
    first = F.min(F.struct("fetched_at", "page_id", "position", *payload)).alias("_first")
    grouped = results.groupBy("job_id").agg(first, F.count("*").alias("arrivals"))
    return grouped.select("job_id", "_first.*", "arrivals")


def dedupe_search_results_of(pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    firsts = first_arrivals(arrivals(pages, as_of).select(
        "job_id", "fetched_at", "page_id", "position", "title", "company", "url"))
    return firsts.select("job_id", "page_id", "position", "title", "company", "url", "arrivals")


def dedupe_search_results(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per posting id of a batch of landed results: its first arrival and count."""
    return dedupe_search_results_of(Tables(spark, folder).search_pages, as_of)


def api_postings(results: DataFrame, as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Derived posting columns for accepted API results (one row per input row)."""
    exp = experience_from_text("description")
    lo = lpa_from_annual("salary_min_annual")
    hi = lpa_from_annual("salary_max_annual")
    return results.select(
        "job_id", "title", role_category("title").alias("title_normalized"), "company",
        "location", work_mode("title", "description").alias("work_mode"),
        exp.experience_min.alias("experience_min"), exp.experience_max.alias("experience_max"),
        lo.alias("salary_min"), hi.alias("salary_max"), salary_label(lo, hi).alias("salary_raw"),
        F.col("description").alias("description_raw"), "url", "date_posted",
        F.lit(as_of).cast("date").alias("date_scraped"), F.lit("adzuna").alias("source"))


# SQL statement of flatten_search_pages (DuckDB): json_type is NULL for a missing key and
# 'NULL' for an explicit JSON null, the same distinction the VARIANT reader makes.
FLATTEN_SEARCH_PAGES_SQL = """
WITH p AS (
  SELECT page_id, body FROM search_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'),
r AS (
  SELECT page_id, i::INT AS position, json_extract(body, '$.results[' || i || ']') AS x
  FROM p, LATERAL range(json_array_length(body, '$.results')::BIGINT) AS t(i)),
f AS (
  SELECT page_id, position,
    json_extract_string(x, '$.title') AS title,
    json_type(x, '$.company') AS ct, json_type(x, '$.company.display_name') AS cnt,
    json_extract_string(x, '$.company.display_name') AS cn,
    json_type(x, '$.location') AS lt, json_type(x, '$.location.display_name') AS lnt,
    json_extract_string(x, '$.location.display_name') AS ln,
    json_type(x, '$.created') AS crt, json_extract_string(x, '$.created') AS cr,
    json_type(x, '$.description') AS dt, json_extract_string(x, '$.description') AS d,
    json_type(x, '$.redirect_url') AS ut, json_extract_string(x, '$.redirect_url') AS u,
    TRY_CAST(json_extract_string(x, '$.salary_min') AS DOUBLE) AS smin,
    TRY_CAST(json_extract_string(x, '$.salary_max') AS DOUBLE) AS smax
  FROM r),
g AS (
  SELECT *, (title IS NULL OR title = '' OR ct IS NOT DISTINCT FROM 'NULL'
             OR lt IS NOT DISTINCT FROM 'NULL' OR crt IS NOT DISTINCT FROM 'NULL'
             OR (cnt IS NOT NULL AND (cnt = 'NULL' OR cn IS NOT DISTINCT FROM ''))) AS rejected
  FROM f)
SELECT page_id, position, CASE WHEN rejected THEN 'rejected' ELSE 'ok' END AS status,
  CASE WHEN NOT rejected THEN title END AS title,
  CASE WHEN NOT rejected THEN CASE WHEN ct IS NULL OR cnt IS NULL THEN 'Unknown' ELSE cn END END
    AS company,
  CASE WHEN NOT rejected THEN CASE WHEN lt IS NULL OR lnt IS NULL THEN 'Bangalore' ELSE ln END END
    AS location,
  CASE WHEN NOT rejected THEN CASE WHEN dt IS NULL THEN '' ELSE d END END AS description,
  CASE WHEN NOT rejected THEN CASE WHEN ut IS NULL THEN '' ELSE u END END AS url,
  CASE WHEN NOT rejected THEN CASE WHEN crt IS NULL OR cr IS NOT DISTINCT FROM '' THEN '2024-03-31'
                                   ELSE substr(cr, 1, 10) END END AS date_posted,
  CASE WHEN NOT rejected THEN smin END AS salary_min_annual,
  CASE WHEN NOT rejected THEN smax END AS salary_max_annual
FROM g
"""

_SQL_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]"


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


DEDUPE_SEARCH_RESULTS_SQL = f"""
WITH f AS ({FLATTEN_SEARCH_PAGES_SQL}),
a AS (
  SELECT f.page_id, f.position, f.title, f.company, f.url, s.fetched_at,
         md5({_sql_strip('lower(f.title)')} || {_sql_strip('lower(f.company)')}
             || {_sql_strip('f.url')}) AS job_id
  FROM f JOIN search_pages s USING (page_id)
  WHERE f.status = 'ok' AND f.url IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, page_id, position) AS k,
         count(*) OVER (PARTITION BY job_id) AS arrivals
  FROM a)
SELECT job_id, page_id, position, title, company, url, arrivals::BIGINT AS arrivals
FROM r WHERE k = 1
"""

SALARY_FROM_ANNUAL_SQL = f"""
SELECT page_id, position, lo AS salary_min, hi AS salary_max,
  CASE WHEN lo IS NULL OR lo = 0 THEN 'Not Disclosed'
       ELSE lo::VARCHAR || '-' || coalesce(hi::VARCHAR, 'None') || ' LPA' END AS salary_raw
FROM (SELECT page_id, position,
             floor(salary_min_annual / 1000.0 + 0.5) / 100.0 AS lo,
             floor(salary_max_annual / 1000.0 + 0.5) / 100.0 AS hi
      FROM ({FLATTEN_SEARCH_PAGES_SQL}) WHERE status = 'ok')
"""
