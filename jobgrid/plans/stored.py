"""The stored tables: plain Parquet tables under one folder, partitioned by the run that wrote the rows.

Every writing job is a run. It writes its rows to partitions of its own and, when all are complete,
adds one row to the table `runs`. Readers keep the partitions of the runs listed there, so a run that
stopped shows nothing in any table and is simply started again. A run may restate a table whole
(validation does, since Parquet has no UPDATE): readers then leave out the partitions before it. A run
can also take the place of an earlier one, for example when a day is ingested again.

Nothing is ever overwritten or removed: a reader keeps what it began with while others write, and
partitions that no reader uses any more can be dropped like any old partition. Runs that restate
tables must not overlap other runs; whoever schedules the jobs sees to that.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..tables import POSTING_TAGS, POSTINGS, RUN_LOG, Tables, conform_postings

RUNS = "runs"
TAKEN_PAGES = "taken_pages"
REJECTS = "rejects"
STREAMED = "streamed_postings"  # where each posting from a stream arrived first
_RUNS_SCHEMA = "run bigint, job string, restated array<string>, replaces bigint"
_COLUMNS = {POSTINGS: "job_id string", POSTING_TAGS: "tag_id bigint, job_id string, skill string",
            RUN_LOG: "run_id bigint, run_date date, source string, keyword string, total_found bigint, "
                     "new_added bigint, duplicates bigint, errors bigint, notes string",
            TAKEN_PAGES: "source string, page_id bigint",
            REJECTS: "source string, page_id bigint, position int, reason string",
            STREAMED: "job_id string, fetched_at timestamp_ntz, page_id bigint, position int"}


class Run:
    """One run's partitions; they show once the run is finished."""

    def __init__(self, store: "StoredTables", job: str, replaces: int | None):
        self.store, self.job, self.replaces = store, job, replaces
        self.number, self.restated = time.time_ns() // 1000, []

    def write(self, table: str, rows: DataFrame, restate: bool = False, observe: Observation | None = None) -> DataFrame:
        """Write the run's rows of a table, or all its rows if the run restates it; returns them.

        `observe` gets the number of `rows`, counted as they are written.

        Postings are sorted within files by flag and role, so that scans for the cohort skip row groups.
        """
        if table == POSTINGS:
            rows = conform_postings(rows).sortWithinPartitions("data_quality_flag", "title_normalized", "job_id")
        if observe is not None:
            rows = rows.observe(observe, F.count(F.lit(1)).alias("rows"))
        path = f"{self.store.root}/{table}/run={self.number}"
        rows.write.parquet(path)
        self.restated += [table] * restate
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def finish(self) -> int:
        """Show all that the run wrote, at once."""
        row = [(self.number, self.job, self.restated, self.replaces)]
        self.store.spark.createDataFrame(row, _RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.store.root}/{RUNS}")
        return self.number


class StoredTables:
    """Tables under `root`, a folder in any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, root: str, folder: str | None = None) -> "StoredTables":
        """New stored tables, filled from those of a data folder or empty but for their columns."""
        store = cls(spark, root)
        run = store.start("import" if folder else "create")
        tables = {name: spark.createDataFrame([], columns) for name, columns in _COLUMNS.items()}
        if folder:
            t = Tables(spark, folder)
            tables |= {POSTINGS: t.postings, POSTING_TAGS: t.posting_tags, RUN_LOG: t.run_log}
        for name, rows in tables.items():
            run.write(name, rows)
        run.finish()
        return store

    def start(self, job: str, replaces: int | None = None) -> Run:
        """Begin a run of `job`; its rows take the place of those of the run `replaces`, if given."""
        return Run(self, job, replaces)

    def runs(self) -> DataFrame:
        """The finished runs: one short row each."""
        return self.spark.read.schema(_RUNS_SCHEMA).parquet(f"{self.root}/{RUNS}")

    def read(self, table: str, job: str | None = None) -> DataFrame:
        """The current rows of a table, or the rows that the runs of one job added to it."""
        done = self.runs().collect()
        replaced = {r.replaces for r in done}
        first = 0 if job else max((r.run for r in done if table in r.restated), default=0)
        shown = [r.run for r in done if r.run >= first and r.run not in replaced and job in (None, r.job)]
        return self.spark.read.parquet(f"{self.root}/{table}").filter(F.col("run").isin(shown)).drop("run")
