"""Streaming ingest and live counts over landed pages.

Sources are file streams over landing folders: new Parquet files are new micro-batches. A batch
reads its own rows only. What earlier batches brought is kept as keyed state: the place of each
posting's first arrival so far. A batch appends to a changes table the postings that are new or
turn out to have arrived earlier, so any order of files leads to the result of one batch job.

A restart may append the rows of one batch again. Readers of a changes table take each posting's
earliest arrival (or each count's highest value), which repeated rows don't alter.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from .._ship import ship_by_value
from ..functions.taxonomy import load_taxonomy, skills_in
from ..operators.ids import next_id, unique_ids
from ..plans.ingest import NEW_POSTING_COLUMNS, stored_posting_rows, tags_for
from ..plans.stored import STREAMED, StoredTables
from ..session import saved, scratch_path
from ..sources import search_pages as sp
from ..sources.detail_pages import gate_texts, page_texts
from ..tables import Tables, read_table, table_path

ship_by_value()

DEFAULT_AS_OF = sp.DEFAULT_AS_OF
PLACE = "fetched_at timestamp_ntz, page_id bigint, position int"
ARRIVAL = (f"{PLACE}, title string, company string, location string, description string, url string, "
           "date_posted string, salary_min_annual double, salary_max_annual double")
_ARRIVAL_NAMES = [column.split()[0] for column in ARRIVAL.split(", ")]
CHANGES = f"job_id string, {ARRIVAL}, is_new boolean, batch_id bigint"
_CURATED = ["description_full", "data_quality_flag", "is_active"]  # columns that later jobs fill
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_stream(spark: SparkSession, landing: str, pattern: str, schema=None,
                   max_files: int | None = None) -> DataFrame:
    """File stream of the Parquet files under `landing` whose names match `pattern`."""
    schema = schema or spark.read.option("pathGlobFilter", pattern).parquet(landing).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stream over one table of a data folder, be it one Parquet file or a folder of them."""
    schema = read_table(spark, folder, table).schema
    # A pattern matches files and folders alike; a plain path to one file is refused by streams.
    return spark.readStream.schema(schema).parquet(f"{table_path(folder, table)[:-1]}[t]")


def _start(changes: DataFrame, mode: str, table: str, columns: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append each micro-batch of `changes` to the Parquet table at `table`, in few files."""
    spark = changes.sparkSession
    # A stream that brings nothing still leaves a table to read.
    spark.createDataFrame([], columns).write.mode("append").parquet(table)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance").write.mode("append").parquet(table)

    writer = changes.writeStream.outputMode(mode).foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # A query takes the state store that the session names when it starts.
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


# ---------------------------------------------------------------- first arrivals


class _FirstArrivals(StatefulProcessor):
    """Per posting, pass on an arrival that lies before all earlier ones and remember its place."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", PLACE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        best = min(rows, key=lambda r: (r.fetched_at, r.page_id, r.position))
        place = (best.fetched_at, best.page_id, best.position)
        is_new = not self.first.exists()
        if is_new or place < tuple(self.first.get()):
            self.first.update(place)
            yield Row(**best.asDict(), is_new=is_new)

    def close(self) -> None:
        pass


def start_search_ingest_stream(pages: DataFrame, changes: str, checkpoint: str, as_of: str = DEFAULT_AS_OF,
                               available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest of a stream of search pages (see `landing_stream`).

    First arrivals go to the changes table at the path `changes`; several streams may share it.
    """
    ok = sp.arrivals(pages, as_of).select("job_id", *_ARRIVAL_NAMES)
    found = ok.groupBy("job_id").transformWithState(_FirstArrivals(), f"job_id string, {ARRIVAL}, is_new boolean",
                                                    "Update", "None")
    return _start(found, "update", changes, CHANGES, checkpoint, available_now)


def first_arrivals_in(spark: SparkSession, changes: str) -> DataFrame:
    """The earliest arrival of every posting in a changes table."""
    return sp.first_arrivals(spark.read.schema(CHANGES).parquet(changes).drop("is_new", "batch_id")).drop("arrivals")


def streamed_postings(spark: SparkSession, changes: str, stored: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Postings of the streaming ingest so far whose ids are not among `stored`, with derived columns."""
    new = first_arrivals_in(spark, changes).join(stored.select("job_id"), "job_id", "left_anti")
    return sp.api_postings(new, as_of).select(*NEW_POSTING_COLUMNS)


def batch_counts(spark: SparkSession, changes: str, stored: DataFrame) -> DataFrame:
    """(batch_id, new_added): postings that each micro-batch brought first and `stored` lacks."""
    first = (spark.read.schema(CHANGES).parquet(changes).filter("is_new").groupBy("job_id")
             .agg(F.min("batch_id").alias("batch_id")))
    return first.join(stored.select("job_id"), "job_id", "left_anti").groupBy("batch_id").agg(
        F.count("*").alias("new_added"))


def append_streamed(store: StoredTables, changes: str, taxonomy, as_of: str = DEFAULT_AS_OF) -> int:
    """Bring the stored postings and tags up to date with a stream, as one run; returns its number.

    Run it as often as wanted. New postings and their tags are appended once. A posting that came
    from a stream, and has since turned out to have arrived earlier, takes the values and tags of
    that arrival; its flag, full text and activity stay. Other stored postings never change.
    """
    run, spark = store.start("append streamed postings"), store.spark
    postings, tags, streamed = store.read("postings"), store.read("posting_tags"), store.read(STREAMED)
    others = postings.join(streamed, "job_id", "left_anti")
    was = streamed.select("job_id", F.struct("fetched_at", "page_id", "position").alias("was"))
    is_earlier = F.col("was").isNull() | (F.struct("fetched_at", "page_id", "position") < F.col("was"))
    # Postings to store: new ones, and those with an earlier arrival than the stored one.
    fresh = saved(first_arrivals_in(spark, changes).join(others, "job_id", "left_anti").join(was, "job_id", "left")
                  .filter(is_earlier), "streamed")
    moved = fresh.filter("was IS NOT NULL").select("job_id")
    rows = stored_posting_rows(sp.api_postings(fresh, as_of).select(*NEW_POSTING_COLUMNS), "adzuna")
    numbered = unique_ids(tags_for(rows, "description_raw", taxonomy), ["job_id", "pos"],
                          next_id(tags, "tag_id"), "tag_id").select("tag_id", "job_id", "skill")
    restate = not moved.isEmpty()
    if restate:
        old = postings.join(moved, "job_id", "left_semi").select("job_id", F.struct(*_CURATED).alias("_old"))
        rows = (rows.join(old, "job_id", "left")
                .withColumns({c: F.coalesce(f"_old.{c}", c) for c in _CURATED}).drop("_old")
                .unionByName(postings.join(moved, "job_id", "left_anti")))
        numbered = numbered.unionByName(tags.join(moved, "job_id", "left_anti"))
    run.write("postings", rows, restate)
    run.write("posting_tags", numbered, restate)
    places = fresh.select("job_id", "fetched_at", "page_id", "position")
    run.write(STREAMED, streamed.join(moved, "job_id", "left_anti").unionByName(places), restate=True)
    run.write("stream_batches", batch_counts(spark, changes, others), restate=True)
    return run.finish()


def _run_to_end(spark: SparkSession, folder: str, as_of: str) -> str:
    """Stream the folder's search pages to the end; returns the path of the changes table."""
    changes = scratch_path(spark, "stream-changes")
    pages = _table_stream(spark, folder, "search_pages")
    start_search_ingest_stream(pages, changes, scratch_path(spark, "stream-ckpt"), as_of).awaitTermination()
    return changes


def stream_ingest_search_pages(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Streaming ingest of the folder's search pages, run to completion; the new postings.

    They and their tags are also appended to new stored tables that start from the folder.
    """
    store = StoredTables.create(spark, scratch_path(spark, "stored"), folder)
    changes, t = _run_to_end(spark, folder, as_of), Tables(spark, folder)
    append_streamed(store, changes, load_taxonomy(t.skill_rules), as_of)
    return streamed_postings(spark, changes, t.postings, as_of)


# ---------------------------------------------------------------- live skill counts


def live_skill_counts(firsts: DataFrame, taxonomy) -> DataFrame:
    """Postings per skill, tagged from the description of each posting's first arrival."""
    tags = (firsts.select("job_id", skills_in("description", taxonomy).alias("skills"))
            .select("job_id", F.explode_outer("skills").alias("skill")).filter(F.col("skill").isNotNull()))
    return tags.groupBy("skill").agg(F.count("*").alias("postings"))


def stream_top_skills(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct landed postings per skill, from a stream of search pages run to completion."""
    firsts = first_arrivals_in(spark, _run_to_end(spark, folder, as_of))
    return live_skill_counts(firsts, load_taxonomy(Tables(spark, folder).skill_rules))


# ---------------------------------------------------------------- fetch outcomes


def start_fetch_outcome_stream(detail: DataFrame, counts: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Running outcome counts of a stream of detail responses, appended to the table at `counts`."""
    gated = gate_texts(page_texts(detail))
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reason"))
    running = gated.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("fetches"))
    return _start(running, "update", counts, "outcome string, fetches bigint, batch_id bigint", checkpoint, available_now)


def outcome_shares(counts: DataFrame) -> DataFrame:
    """Current fetches per outcome with their share; a running count only grows, so the highest is current."""
    now = counts.groupBy("outcome").agg(F.max("fetches").alias("fetches"))
    return (now.crossJoin(F.broadcast(now.agg(F.sum("fetches").alias("_all"))))
            .select("outcome", "fetches", (F.lit(100.0) * F.col("fetches") / F.col("_all")).alias("share")))


def stream_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch outcome counts from a stream of detail responses run to completion."""
    counts = scratch_path(spark, "stream-counts")
    start_fetch_outcome_stream(_table_stream(spark, folder, "detail_pages"), counts,
                               scratch_path(spark, "stream-ckpt")).awaitTermination()
    return outcome_shares(spark.read.parquet(counts))


# ---------------------------------------------------------------- daily postings


def start_daily_postings_stream(pages: DataFrame, arrivals: str, checkpoint: str, as_of: str = DEFAULT_AS_OF,
                                lateness: str = "7 days", available_now: bool = True) -> StreamingQuery:
    """Append the timely arrivals of a stream of search pages to the table at `arrivals`.

    A page is late when it was fetched more than `lateness` before the latest page of an earlier
    micro-batch; its results are dropped. How old a posting is plays no part.
    """
    timely = (sp.arrivals(pages, as_of).withColumn("arrived_at", F.col("fetched_at").cast("timestamp"))
              .withWatermark("arrived_at", lateness).dropDuplicatesWithinWatermark(["page_id", "position"]))
    rows = timely.selectExpr("job_id", *_ARRIVAL_NAMES, "cast(null AS boolean) AS is_new")
    return _start(rows, "append", arrivals, CHANGES, checkpoint, available_now)


def daily_postings(firsts: DataFrame) -> DataFrame:
    """Distinct postings per posting day so far, open days included."""
    return (firsts.select(F.try_to_date("date_posted", "yyyy-MM-dd").alias("day")).filter(F.col("day").isNotNull())
            .groupBy("day").agg(F.count("*").alias("postings")))


def stream_daily_postings(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Postings per posting day from a stream of search pages run to completion."""
    arrivals = scratch_path(spark, "stream-arrivals")
    start_daily_postings_stream(_table_stream(spark, folder, "search_pages"), arrivals,
                                scratch_path(spark, "stream-ckpt"), as_of).awaitTermination()
    return daily_postings(first_arrivals_in(spark, arrivals))
