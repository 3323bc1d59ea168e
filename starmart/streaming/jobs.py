"""The streaming jobs of the crime feed.

Each ``*_stream`` function runs its query until the feed currently available
is consumed (``availableNow``), can be called again after new files arrive
or after a crash, and returns its result table.  ``out_dir`` holds the
job's tables and ``checkpoint_dir`` its progress and state.  A batch takes
``files_per_batch`` new files of the feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from starmart.functions import parse_timestamp
from starmart.plans.quality.checks import crime_rule_violations
from starmart.plans.records.current import CURRENT, merge_into_store
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.versions import TableStore
from starmart.streaming.feed import crime_stream, read_batches, run_to_end, write_batch


def ingest_stream(
    spark: SparkSession, feed_dir: str, stations: DataFrame, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Type every arriving row; clean rows to ``typed``, rule breakers to ``quarantine``.

    Returns one row per input row: crime_id, occurred_at, updated_at,
    ingested_at and whether it was quarantined.
    """
    typed_path, quarantine_path = os.path.join(out_dir, "typed"), os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = crime_rule_violations(batch, stations).withColumns(
            {
                "occurred_at": parse_timestamp("occurred_text").cast("timestamp"),
                "updated_at": parse_timestamp("updated_text").cast("timestamp"),
            }
        ).persist()
        write_batch(checked.where(F.size("reasons") == 0).drop("reasons"), typed_path, batch_id)
        write_batch(checked.where(F.size("reasons") > 0), quarantine_path, batch_id)
        checked.unpersist()

    run_to_end(crime_stream(spark, feed_dir, files_per_batch).writeStream.foreachBatch(handle), checkpoint_dir)
    cols = ["crime_id", "occurred_at", "updated_at", "ingested_at"]
    parts = []
    for path, flag in ((typed_path, False), (quarantine_path, True)):
        df = read_batches(spark, path)
        if df is not None:
            parts.append(df.select(*cols, F.lit(flag).alias("quarantined")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Upsert each micro-batch into the current-records table keyed by crime_id.

    The table is stored in parts under ``out_dir``, and a batch rewrites only
    those that hold its records.  Older versions never replace newer ones, so a
    batch that is replayed after a stop changes nothing more.
    """
    store = TableStore(spark, os.path.join(out_dir, "current"))
    writer = crime_stream(spark, feed_dir, files_per_batch).writeStream.foreachBatch(lambda batch, batch_id: merge_into_store(store, batch) and None)
    run_to_end(writer, checkpoint_dir)
    return store.tables()[CURRENT]


def dedupe_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Each record version (crime_id, updated_text) once, with first arrival and copies.

    New versions are emitted to ``versions`` the first time they are seen;
    per-batch arrival counts go to ``arrivals``.  The result folds the
    arrivals of all batches per version.
    """
    versions_path, arrivals_path = os.path.join(out_dir, "versions"), os.path.join(out_dir, "arrivals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy("crime_id", "updated_text").agg(
            F.min("ingested_at").alias("first_ingested_at"), F.count("*").alias("copies")
        ).persist()
        seen = read_batches(spark, versions_path, before=batch_id)
        new = agg if seen is None else agg.join(seen.select("crime_id", "updated_text"), ["crime_id", "updated_text"], "left_anti")
        write_batch(new.select("crime_id", "updated_text", "first_ingested_at"), versions_path, batch_id)
        write_batch(agg, arrivals_path, batch_id)
        agg.unpersist()

    run_to_end(crime_stream(spark, feed_dir, files_per_batch).writeStream.foreachBatch(handle), checkpoint_dir)
    return (
        read_batches(spark, arrivals_path)
        .groupBy("crime_id", "updated_text")
        .agg(F.min("first_ingested_at").alias("first_ingested_at"), F.sum("copies").cast("bigint").alias("copies"))
    )


def hourly_counts_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Distinct records per (hour window, district), late rows included.

    ``dropDuplicates`` keeps the (window, district, crime_id) keys already
    counted in the checkpointed state store, so each micro-batch passes on
    only keys never seen before; their counts are added per window.
    """
    deltas = os.path.join(out_dir, "deltas")
    occurred = parse_timestamp("occurred_text")
    keys = (
        crime_stream(spark, feed_dir, files_per_batch)
        .where(occurred.isNotNull())
        .select(
            F.window(occurred.cast("timestamp"), "1 hour").start.alias("window_start"),
            "district",
            "crime_id",
        )
        .dropDuplicates(["window_start", "district", "crime_id"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("window_start", "district").agg(F.count("*").alias("reports")), deltas, batch_id)

    run_to_end(keys.writeStream.outputMode("append").foreachBatch(handle), checkpoint_dir)
    return read_batches(spark, deltas).groupBy("window_start", "district").agg(F.sum("reports").cast("bigint").alias("reports"))


def newest_before(per_arrival: DataFrame) -> DataFrame:
    """Add `_before` to rows of (ingested_at, _max): the greatest `_max` of strictly earlier arrivals.

    Each arrival time comes once.  One task orders the hours; the arrivals of each hour are ordered apart.
    """
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    timed = per_arrival.withColumn("_hour", F.floor(F.unix_seconds("ingested_at") / 3600))
    hours = timed.groupBy("_hour").agg(F.max("_max").alias("_newest"))
    hours = hours.select("_hour", F.max("_newest").over(earlier(Window.orderBy("_hour"))).alias("_hours_before"))
    within = F.max("_max").over(earlier(Window.partitionBy("_hour").orderBy("ingested_at")))
    joined = timed.withColumn("_within", within).join(hours, "_hour")
    return joined.select("ingested_at", "_max", F.greatest("_within", "_hours_before").alias("_before"))


def late_reports_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, days: int = 30, files_per_batch: int = 1
) -> DataFrame:
    """Rows arriving more than ``days`` behind the newest event seen before them.

    ``seen`` for a row is the greatest occurrence among rows with an earlier
    arrival time: the maximum carried from earlier batches (stored per batch)
    combined with a running maximum over the batch's distinct arrival times.
    """
    late_path, seen_path = os.path.join(out_dir, "late"), os.path.join(out_dir, "seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("crime_id", "updated_text", "ingested_at", parse_timestamp("occurred_text").alias("occ")).where(
            F.col("occ").isNotNull()
        ).persist()
        # Earlier batches leave their newest events with their times of arrival, because a batch
        # boundary may part rows of one arrival time, and only strictly earlier arrivals count.
        per_arrival = rows.groupBy("ingested_at").agg(F.max("occ").alias("_max"))
        prior = read_batches(spark, seen_path, before=batch_id)
        if prior is not None:
            per_arrival = per_arrival.unionByName(prior.select("ingested_at", F.col("seen").alias("_max")))
            per_arrival = per_arrival.groupBy("ingested_at").agg(F.max("_max").alias("_max"))
        seen = rows.join(newest_before(per_arrival).select("ingested_at", "_before"), "ingested_at")
        late = seen.where(F.col("_before").isNotNull() & (F.col("occ") < F.col("_before") - F.expr(f"INTERVAL {days} DAYS")))
        write_batch(
            late.select(
                "crime_id",
                "updated_text",
                "ingested_at",
                (F.timestamp_diff("SECOND", F.col("occ"), F.col("_before")) / 60.0).alias("lateness_minutes"),
            ),
            late_path,
            batch_id,
        )
        # Two rows are enough for later batches: the newest event before the last arrival, and at it.
        last = per_arrival.agg(F.max("ingested_at").alias("_end"))
        newest = (
            per_arrival.crossJoin(F.broadcast(last))
            .withColumn("_last", F.col("ingested_at") == F.col("_end"))
            .groupBy("_last")
            .agg(F.max("ingested_at").alias("ingested_at"), F.max("_max").alias("seen"))
            .drop("_last")
        )
        write_batch(newest, seen_path, batch_id)
        rows.unpersist()

    run_to_end(crime_stream(spark, feed_dir, files_per_batch).writeStream.foreachBatch(handle), checkpoint_dir)
    late = read_batches(spark, late_path)
    return late.drop("batch_id") if late is not None else spark.createDataFrame(
        [], "crime_id bigint, updated_text string, ingested_at timestamp, lateness_minutes double"
    )


#: Per feed: the id of its records, when a row arrived, and what the case's row calls their number and first arrival.
CASE_FEEDS = {
    "crimes": ("crime_id", "ingested_at", "reports", "reported_at"),
    "arrests": ("arrest_id", "arrived_at", "arrests", "first_arrest_at"),
    "victims": ("victim_id", "arrived_at", "victims", "first_victim_at"),
}


def case_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per case with all that has arrived so far; may be read while the streams run."""
    cases = None
    for name, (record_id, _, number, first) in CASE_FEEDS.items():
        seen = read_batches(spark, os.path.join(out_dir, name), f"case_number string, {record_id} bigint, first timestamp, batch_id bigint")
        if seen is None:
            seen = spark.createDataFrame([], f"case_number string, {record_id} bigint, first timestamp")
        counts = seen.groupBy("case_number").agg(F.count_distinct(record_id).alias(number), F.min("first").alias(first))
        cases = counts if cases is None else cases.join(counts, "case_number", "full")
    numbers = [number for _, _, number, _ in CASE_FEEDS.values()]
    return cases.select(
        "case_number",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers],
        *[first for _, _, _, first in CASE_FEEDS.values()],
    )


def case_status_stream(
    spark: SparkSession, feed_dirs: dict[str, str], out_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Follow crime, arrest and victim rows as they arrive, and keep each case's numbers up to date.

    ``feed_dirs`` names the folder of each feed in ``CASE_FEEDS``.  Every feed is
    a stream of its own with its own checkpoint, so none waits for another.  A
    batch leaves each record of a case once, with its first arrival; counting
    distinct records over all batches makes copies, replays and batch
    boundaries harmless.
    """
    for name, (record_id, arrival, _, _) in CASE_FEEDS.items():
        schema = SOURCE_SCHEMAS[name]
        if arrival not in schema.fieldNames():
            schema = StructType([*schema.fields, StructField(arrival, TimestampType())])
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dirs[name])

        def handle(batch: DataFrame, batch_id: int, name=name, record_id=record_id, arrival=arrival) -> None:
            known = batch.where(F.col("case_number").isNotNull())
            write_batch(known.groupBy("case_number", record_id).agg(F.min(arrival).alias("first")), os.path.join(out_dir, name), batch_id)

        run_to_end(rows.writeStream.foreachBatch(handle), os.path.join(checkpoint_dir, name))
    return case_status(spark, out_dir)


_EVENTS = "block_address string, crime_id bigint, hour bigint"
_ALERTS = "block_address string, window_start timestamp, window_end timestamp, reports bigint"


def hot_windows(events: DataFrame, threshold: int, hours: int = 24) -> DataFrame:
    """Windows of so many hours, one from every hour on, with ``threshold`` or more different records of a block.

    ``events`` has (block_address, crime_id, hour), the hour in seconds.  A record
    enters a block's count with the first window that holds it and leaves it after
    the last, so no row is copied to each of its windows.  A record with several
    times counts once in a window that holds more than one of them.
    """
    length = 3600
    times = Window.partitionBy("block_address", "crime_id").orderBy("hour")
    first = F.greatest(F.col("hour") - (hours - 1) * length, F.lag("hour").over(times) + length)
    entered = events.select("block_address", "crime_id", "hour").distinct().withColumn("first", first)
    changes = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("n")), F.struct((F.col("hour") + length).alias("at"), F.lit(-1).alias("n")))
    steps = entered.select("block_address", F.inline(changes)).groupBy("block_address", "at").agg(F.sum("n").alias("n"))
    along = Window.partitionBy("block_address").orderBy("at")
    counts = steps.select("block_address", "at", F.lead("at").over(along).alias("next"), F.sum("n").over(along).alias("reports"))
    starts = F.explode(F.sequence("at", F.col("next") - length, F.lit(length).cast("bigint")))
    hot = counts.where(F.col("reports") >= threshold).select("block_address", starts.alias("start"), "reports")
    start, end = (F.timestamp_seconds(F.col("start") + x).alias(n) for n, x in (("window_start", 0), ("window_end", hours * length)))
    return hot.select("block_address", start, end, "reports")


def hot_block_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, threshold: int = 10, files_per_batch: int = 1
) -> DataFrame:
    """Alerts for blocks with ``threshold`` or more records in a sliding 24-hour window.

    Windows are 24 hours long and start every hour.  Each batch leaves its
    records' blocks and hours in ``events``, and counts anew only around these
    hours.  A (block, window) is alerted once, in the batch where its count first
    reaches the threshold.  The result has the final counts.
    """
    events_path, alerts_path = os.path.join(out_dir, "events"), os.path.join(out_dir, "alerts")
    hour = F.unix_seconds(F.date_trunc("hour", parse_timestamp("occurred_text").cast("timestamp")))
    day = F.floor(F.col("hour") / 86400)

    def stored(path: str, schema: str, before: int | None = None) -> DataFrame:
        found = read_batches(spark, path, f"{schema}, batch_id bigint", before)
        return spark.createDataFrame([], schema) if found is None else found.drop("batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.select("block_address", "crime_id", hour.alias("hour")).where("hour IS NOT NULL AND block_address IS NOT NULL")
        write_batch(events.distinct(), events_path, batch_id)
        seen = stored(events_path, _EVENTS, batch_id + 1).withColumn("day", day)
        new = read_batches(spark, events_path, f"{_EVENTS}, batch_id bigint").where(F.col("batch_id") == batch_id)
        around = new.select("block_address", F.explode(F.sequence(day - 1, day + 1)).alias("day")).distinct()
        hot = hot_windows(seen.join(around, ["block_address", "day"], "left_semi"), threshold)
        known = stored(alerts_path, _ALERTS, batch_id).select("block_address", "window_start")
        write_batch(hot.join(known, ["block_address", "window_start"], "left_anti"), alerts_path, batch_id)

    run_to_end(crime_stream(spark, feed_dir, files_per_batch).writeStream.foreachBatch(handle), checkpoint_dir)
    alerts = stored(alerts_path, _ALERTS).select("block_address", "window_start")
    return hot_windows(stored(events_path, _EVENTS), threshold).join(alerts, ["block_address", "window_start"], "left_semi").select(
        "block_address", "window_start", "window_end", "reports"
    )
