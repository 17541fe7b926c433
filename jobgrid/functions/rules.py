"""Field derivation rules: role, work mode, experience, salary, posting id, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ascii_lower, col, contains_any, ustrip

NOT_ANALYST = "Not Analyst Role"

# Title words that mark a non-analyst role unless the title also carries an analyst signal.
NON_ANALYST_WORDS = ["engineer", "developer", "scientist", "architect", "writer"]
ANALYST_SIGNAL = ["analyst", "analytics"]

# Ordered role rules shared by both collectors: (substrings, role label).
CORE_ROLE_RULES = [
    (["mis"], "MIS Analyst"),
    (["business analyst"], "Business Analyst"),
    (["operations", "ops"], "Operations Analyst"),
    (["reporting"], "Reporting Analyst"),
    (["data analyst"], "Data Analyst"),
]

# Titles that signal an entry-level role, matched after lowering ASCII letters.
ENTRY_LEVEL_WORDS = ["trainee", "junior", "fresher", "graduate", "entry level", "associate"]


def role_category(title) -> Column:
    """Eight-way role label from the lowered title; the first matching rule wins."""
    t = F.lower(col(title))
    signal = contains_any(t, ANALYST_SIGNAL)
    expr = F.when(contains_any(t, NON_ANALYST_WORDS) & ~signal, F.lit(NOT_ANALYST))
    expr = expr.when(t.contains("manager") & ~t.contains("analy"), F.lit(NOT_ANALYST))
    for words, label in CORE_ROLE_RULES:
        expr = expr.when(contains_any(t, words), F.lit(label))
    expr = expr.when(signal, F.lit("Data/Analytics Analyst")).otherwise(F.lit("Other Analyst"))
    return F.when(t.isNotNull(), expr)


def listing_role_category(title) -> Column:
    """The listing collector's shorter rule list: no exclusions, no analytics fallback."""
    t = F.lower(col(title))
    expr = None
    for words, label in CORE_ROLE_RULES:
        cond = contains_any(t, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(t.isNotNull(), expr.otherwise(F.lit("Other Analyst")))


def is_entry_level(title) -> Column:
    return F.coalesce(contains_any(ascii_lower(col(title)), ENTRY_LEVEL_WORDS), F.lit(False))


def work_mode(title, description, home_phrases=("remote", "work from home")) -> Column:
    """remote, else hybrid, else onsite, from the lowered title and description."""
    text = F.lower(F.concat(F.coalesce(col(title), F.lit("")), F.lit(" "),
                            F.coalesce(col(description), F.lit(""))))
    return (F.when(contains_any(text, list(home_phrases)), F.lit("remote"))
            .when(text.contains("hybrid"), F.lit("hybrid"))
            .otherwise(F.lit("onsite")))


def listing_work_mode(title, description) -> Column:
    """The listing collector only recognises 'remote' and 'hybrid'."""
    return work_mode(title, description, home_phrases=("remote",))


_RANGE_YEARS = r"(?U)([0-9]+)\s*[-–to]+\s*([0-9]+)\s*year"
_PLUS_YEARS = r"(?U)([0-9]+)\s*\+\s*year"
_MIN_YEARS = r"(?U)minimum\s*([0-9]+)\s*year"
_RANGE = r"(?U)([0-9]+)\s*[-–to]+\s*([0-9]+)"
_FIRST_INT = r"([0-9]+)"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def experience_from_text(text) -> Column:
    """Struct(min, max) of years read from a description; NULLs when unknown.

    Order: empty -> NULLs; fresher / fresh graduate / entry level -> (0, 0); 'a-b year' ->
    (a, b); 'n+ year' -> (n, n + 2); 'minimum n year' -> (n, n). Overflow gives NULLs.
    """
    t = F.lower(col(text))
    r1 = _int(F.regexp_extract(t, _RANGE_YEARS, 1))
    r2 = _int(F.regexp_extract(t, _RANGE_YEARS, 2))
    p1 = _int(F.regexp_extract(t, _PLUS_YEARS, 1))
    m1 = _int(F.regexp_extract(t, _MIN_YEARS, 1))
    null_int = F.lit(None).cast("int")
    lo = (F.when(t.isNull() | (t == ""), null_int)
          .when(contains_any(t, ["fresher", "fresh graduate", "entry level"]), F.lit(0))
          .when(t.rlike(_RANGE_YEARS), F.when(r2.isNotNull(), r1))
          .when(t.rlike(_PLUS_YEARS), F.when(p1.isNotNull() & (p1 <= 2147483645), p1))
          .when(t.rlike(_MIN_YEARS), m1))
    hi = (F.when(t.isNull() | (t == ""), null_int)
          .when(contains_any(t, ["fresher", "fresh graduate", "entry level"]), F.lit(0))
          .when(t.rlike(_RANGE_YEARS), F.when(r1.isNotNull(), r2))
          .when(t.rlike(_PLUS_YEARS), F.when(p1 <= 2147483645, p1 + 2))
          .when(t.rlike(_MIN_YEARS), m1))
    return F.struct(lo.cast("int").alias("experience_min"), hi.cast("int").alias("experience_max"))


def experience_from_label(label) -> Column:
    """Struct(min, max) of years from a listing card label; (0, 3) when unknown."""
    t = ustrip(F.lower(col(label)))
    r1 = _int(F.regexp_extract(t, _RANGE, 1))
    r2 = _int(F.regexp_extract(t, _RANGE, 2))
    f1 = _int(F.regexp_extract(t, _FIRST_INT, 1))
    both = r1.isNotNull() & r2.isNotNull()
    lo = (F.when(t.isNull() | (t == ""), F.lit(0))
          .when(contains_any(t, ["fresher", "0 year"]), F.lit(0))
          .when(t.rlike(_RANGE), F.when(both, r1).otherwise(F.lit(0)))
          .when(t.rlike(_FIRST_INT), F.coalesce(f1, F.lit(0)))
          .otherwise(F.lit(0)))
    hi = (F.when(t.isNull() | (t == ""), F.lit(3))
          .when(contains_any(t, ["fresher", "0 year"]), F.lit(0))
          .when(t.rlike(_RANGE), F.when(both, r2).otherwise(F.lit(3)))
          .when(t.rlike(_FIRST_INT), F.when(f1.isNotNull(), f1).otherwise(F.lit(3)))
          .otherwise(F.lit(3)))
    return F.struct(lo.cast("int").alias("experience_min"), hi.cast("int").alias("experience_max"))


def lpa_from_annual(annual) -> Column:
    """Annual INR to lakh per annum, rounded half up to two decimals."""
    a = col(annual).cast("double")
    return F.floor(a / 1000.0 + 0.5).cast("double") / 100.0


def _short_decimal(x: Column) -> Column:
    """Shortest round-trip decimal text of a two-decimal value, with one digit after the point."""
    plain = x.cast("string")
    wide = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,2)").cast("string"), "0$", ""),
                            r"\.$", ".0")
    return F.when(F.abs(x) < 1e7, plain).otherwise(wide)


def salary_label(lpa_min, lpa_max) -> Column:
    """'<min>-<max> LPA', a NULL maximum printed as None; 'Not Disclosed' without a minimum."""
    lo, hi = col(lpa_min), col(lpa_max)
    return F.when(lo.isNull() | (lo == 0), F.lit("Not Disclosed")).otherwise(
        F.concat(_short_decimal(lo), F.lit("-"),
                 F.coalesce(_short_decimal(hi), F.lit("None")), F.lit(" LPA")))


def salary_from_label(label) -> Column:
    """Struct(min, max, valid) from the first two numbers of a salary label, no unit change."""
    raw = col(label)
    undisclosed = raw.isNull() | (raw == "") | F.lower(raw).contains("not disclosed")
    tokens = F.regexp_extract_all(F.regexp_replace(raw, ",", ""), F.lit(r"([0-9.]+)"), 1)
    n = F.size(tokens)
    first = F.get(tokens, 0)
    second = F.when(n >= 2, F.get(tokens, 1)).otherwise(first)
    lo, hi = first.try_cast("double"), second.try_cast("double")
    bad = (n >= 1) & (lo.isNull() | hi.isNull())
    null_d = F.lit(None).cast("double")
    return F.struct(
        F.when(undisclosed | bad | (n == 0), null_d).otherwise(lo).alias("salary_min"),
        F.when(undisclosed | bad | (n == 0), null_d).otherwise(hi).alias("salary_max"),
        F.when(undisclosed, F.lit(True)).otherwise(~bad).alias("valid"),
    )


def posting_id(title, company, url) -> Column:
    """MD5 hex of stripped lowered title + stripped lowered company + stripped url.

    `concat` (not `concat_ws`) so that a NULL part gives a NULL id.
    """
    return F.md5(F.concat(ustrip(F.lower(col(title))), ustrip(F.lower(col(company))),
                          ustrip(col(url))))


_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_posted_date(text) -> Column:
    """A `yyyy-M-d` date when the whole text is one real calendar date, else NULL."""
    t = col(text)
    return F.when(t.rlike(_DATE_SHAPE), F.try_to_date(t, "yyyy-M-d"))
