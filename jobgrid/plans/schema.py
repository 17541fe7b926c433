"""One postings table from files written before and after its schema grew.

Postings first had no `description_full`; full-text recovery added it. Files of both ages are read in
one go, by column name, and written as one table with every current column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..tables import conform_postings, read_files


def upgrade_postings(spark: SparkSession, paths: list[str], out: str) -> DataFrame:
    """Write the postings in `paths`, files or folders of any age, as one table at `out`, which must be new.

    A column that a file lacks is null for its rows; all other values stay as they are, also columns
    that this library doesn't know. So upgrading the result again changes nothing.
    """
    conform_postings(read_files(spark, paths)).write.parquet(out)
    return spark.read.parquet(out)
