"""Terms that analyst postings use and no skill pattern covers: candidates for the taxonomy.

Terms of one to three words are counted in cohort postings and in other clean postings. Only terms
that reach the wanted share of the cohort, a list no longer than a posting's terms divided by that
share, are then tested against the patterns, each once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import NOT_ANALYST
from ..functions.taxonomy import load_taxonomy, skills_in
from ..functions.text import WORD, share
from ..operators.cohort import is_clean
from ..session import checkpoint_dir
from ..tables import Tables
from .postings import best_text

_EDGES = r"^[^\p{L}\p{M}\p{Nd}+#]+|[^\p{L}\p{M}\p{Nd}+#]+$"


def bare_words(text: Column) -> Column:
    """The lowered words of a text without outer punctuation; a word of nothing else is left empty."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0), lambda w: F.regexp_replace(w, _EDGES, ""))


def terms_of(words: Column, most: int = 3) -> Column:
    """The distinct terms: up to `most` words in a row, none of them empty.

    Words are read by their place: a slice would copy all words of the text for each term.
    """
    def runs(n: int) -> Column:
        def run(first: Column, i: Column) -> Column:
            parts = [F.nullif(w, F.lit("")) for w in (first, *[F.get(words, i + k) for k in range(1, n)])]
            return reduce(lambda a, b: F.concat(a, F.lit(" "), b), parts)

        return F.transform(words, run)

    return F.array_compact(F.array_distinct(F.concat(*[runs(n) for n in range(1, most + 1)])))


def untracked_terms_of(postings: DataFrame, skill_rules: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Terms in at least `min_share` percent of cohort postings that no skill pattern matches."""
    role = F.col("title_normalized")
    clean = postings.filter(is_clean() & role.isNotNull()).select((role != NOT_ANALYST).alias("analyst"), best_text().alias("text"))
    words = clean.select("analyst", bare_words(F.col("text")).alias("words"))
    found = words.select("analyst", F.explode(terms_of(F.col("words"))).alias("term"))
    counts = found.groupBy("term").agg(F.count_if("analyst").alias("postings"), F.count_if(~F.col("analyst")).alias("others"))
    sizes = F.broadcast(clean.agg(F.count_if("analyst").alias("_cohort"), F.count_if(~F.col("analyst")).alias("_others")))
    common = (counts.crossJoin(sizes).filter(F.col("postings") * 100 >= F.col("_cohort") * F.lit(min_share))
              .filter(F.col("postings") > 0))
    # Written first: Spark would else move the test below the count and try the patterns on every term of every text.
    checkpoint_dir(postings.sparkSession)
    common = common.checkpoint()
    untracked = common.filter(F.size(skills_in("term", load_taxonomy(skill_rules))) == 0)
    return untracked.select("term", "postings", share("postings", "_cohort").alias("share"), share("others", "_others").alias("other_share"))


def untracked_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Common terms of analyst postings that the folder's taxonomy lacks, set against other postings."""
    t = Tables(spark, folder)
    return untracked_terms_of(t.postings, t.skill_rules)
