"""Streaming jobs: exactly-once ingestion, live counts and planning sessions.

Every query keeps its progress and state in a checkpoint folder (put it on
shared storage, for example below ``spark.checkpoint.dir``), so a stopped or
failed query restarts where it left off without losing or repeating rows.
State lives in the configured state store (RocksDB by default in
``wayfarer.session``), which spills to local disk and snapshots to the
checkpoint, so large key sets do not have to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.dates import hour_start, month_label, wall_time_instant, wall_time_literal
from wayfarer.operators.sequences import previous_row, running_max
from wayfarer.plans.activity import SESSION_GAP_SECONDS
from wayfarer.sources.tables import table_path


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (optionally only those
    whose name matches ``glob``), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream one table of ``base``, stored as one file or as a folder of files.

    A file can only be streamed through a pattern, so the last letter of the
    path is written as one that matches itself.
    """
    path = table_path(base, name)
    return parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    return query


# Ingestion -------------------------------------------------------------------

def ingest_unique(stream: DataFrame, key: str, target: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append rows to the Parquet table ``target``, dropping any row whose
    ``key`` was already written, however long ago.

    The seen keys are streaming state (no watermark, so nothing is ever
    forgotten); the file sink commits each micro-batch exactly once.
    """
    writer = (stream.dropDuplicates([key]).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


# Live aggregates through a change log ------------------------------------------

def start_changelog(updates: DataFrame, changelog: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode, writing each micro-batch's
    changed groups to ``changelog/batch_id=N``.

    A replayed micro-batch overwrites its own folder, so the log is
    exactly-once; ``latest_values`` reads the current result from it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changelog.rstrip('/')}/batch_id={batch_id}")

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_values(spark: SparkSession, changelog: str, keys) -> DataFrame:
    """The newest value of every group in a change log."""
    log = spark.read.parquet(changelog)
    values = [c for c in log.columns if c not in set(keys) | {"batch_id"}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in values])


def hourly_stop_counts(route_details: DataFrame) -> DataFrame:
    """Distinct stops per hour of creation and destination, late rows included.

    Replays are dropped by id first.  Nothing is ever forgotten, so a row
    arriving however late still updates its hour and a replay however late is
    still dropped; state grows with the ids and hours seen.
    """
    return (route_details.dropDuplicates(["id"])
            .groupBy(hour_start("created_at").alias("window_start"), "destination_id")
            .agg(F.count(F.lit(1)).alias("stops")))


def monthly_sign_ups(users: DataFrame) -> DataFrame:
    """Sign-ups per calendar month, however late a user row arrives."""
    c = F.col("created_at")
    return (users.where(c.isNotNull())
            .groupBy(F.year(c).alias("tahun"), F.month(c).alias("month_no"))
            .agg(F.count(F.lit(1)).alias("new_users")))


def with_month_label(df: DataFrame) -> DataFrame:
    return df.select("tahun", "month_no",
                     month_label(F.make_date("tahun", "month_no", F.lit(1))).alias("bulan"),
                     "new_users")


# Copies of changing tables --------------------------------------------------------

def newest_rows(changes: DataFrame, key: str, version: str) -> DataFrame:
    """The entry with the highest ``version`` of each ``key`` in a stream of changes.

    Entries may come late, repeated and in any order.  The newest entry of a
    deleted row is kept as well, so that no older one brings the row back.
    """
    values = [c for c in changes.columns if c != key]
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*values), version).alias("__newest"))
    return newest.select(key, *[F.col("__newest")[c].alias(c) for c in values])


def current_rows(spark: SparkSession, changelog: str, key: str, deleted: str = "deleted") -> DataFrame:
    """The rows that exist by a change log of ``newest_rows``, without the
    ``deleted`` flag."""
    return latest_values(spark, changelog, [key]).where(~F.col(deleted)).drop(deleted)


# Sessions -------------------------------------------------------------------------

SESSION_LOG = ("user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, routes bigint, "
               "change int, batch_id bigint, state string")
SESSION = ["user_id", "session_start", "session_end", "routes"]


def merge_sessions(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join a user's sessions that lie at most ``gap_seconds`` apart; a single
    route is a session that starts and ends at its own time."""
    order, hour = ["session_start", "session_end"], hour_start("session_start")
    # A struct equals another one with the same null, so routes without a user stay together.
    rows = running_max(parts.withColumn("__user", F.struct("user_id")), "__user", order, hour, "session_end", "__reach")
    rows = previous_row(rows, "__user", order, hour, ["__reach"], "__before")
    gap = (F.unix_micros(wall_time_instant(F.col("session_start")))
           - F.unix_micros(wall_time_instant(F.col("__before")["__reach"])))
    rows = rows.withColumn("__first", F.when(
        F.col("__before").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), F.col("session_start")))
    return (running_max(rows, "__user", order, hour, "__first", "__start")
            .groupBy("user_id", "__start")
            .agg(F.max("session_end").alias("session_end"), F.sum("routes").alias("routes"))
            .select("user_id", F.col("__start").alias("session_start"), "session_end", "routes"))


def start_session_log(routes: DataFrame, log: str, checkpoint: str, gap_seconds: int = SESSION_GAP_SECONDS,
                      available_now: bool = True) -> StreamingQuery:
    """Write each planning session to ``log`` once it has closed.

    A session closes when the newest ``created_at`` seen lies more than one gap
    after its end.  Each micro-batch stores the sessions still open as the next
    one's state, and what changed among the closed ones: a row with ``change``
    1 adds a session and one with -1 takes it back.  The latter happens only
    when a late route joins or merges closed sessions.

    A micro-batch reads the open sessions and those closed ones that lie within
    a gap of its routes, which file statistics find, so its work does not grow
    with the log.  A replayed micro-batch overwrites its own folder and reads
    only earlier ones, so no route counts twice.
    """
    log, gap = log.rstrip("/"), F.make_dt_interval(secs=F.lit(gap_seconds))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("created_at").isNotNull())
               .groupBy(F.col("user_id").cast("long").alias("user_id"), F.col("created_at").alias("session_start"))
               .agg(F.count(F.lit(1)).alias("routes"))
               .withColumn("session_end", F.col("session_start")).select(SESSION).persist())
        parts = new
        if batch_id:
            parts = new.unionByName(open_sessions(batch.sparkSession, log, batch_id - 1))
        first, last = new.agg(F.min("session_start"), F.max("session_start")).first()
        newest = parts.agg(F.max("session_end")).first()[0]
        still_open = F.col("session_end") >= wall_time_literal(newest) - gap if newest else F.lit(True)
        touched = None
        if batch_id and first is not None:
            users = new.select(F.col("user_id").alias("__touched")).distinct()
            touched = (closed_sessions(batch.sparkSession, log, batch_id)
                       .where((F.col("session_end") >= wall_time_literal(first) - gap)
                              & (F.col("session_start") <= wall_time_literal(last) + gap))
                       .join(users, F.col("user_id").eqNullSafe(F.col("__touched")), "left_semi"))
            parts = parts.unionByName(touched)
        changes = (merge_sessions(parts, gap_seconds)
                   .withColumns({"change": F.lit(1), "state": F.when(still_open, "open").otherwise("closed")}))
        if touched is not None:
            changes = changes.unionByName(touched.withColumns({"change": F.lit(-1), "state": F.lit("closed")}))
        # Closed sessions that stay as they were cancel out.
        changes = changes.groupBy(*SESSION, "state").agg(F.sum("change").cast("int").alias("change")).where("change <> 0")
        changes.write.mode("overwrite").partitionBy("state").parquet(f"{log}/batch_id={batch_id}")
        new.unpersist()

    writer = routes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def open_sessions(spark: SparkSession, log: str, batch_id: int | None = None) -> DataFrame:
    """The sessions still open after a micro-batch, the last one unless told.

    Once a stream has ended for good, these have closed as well.
    """
    rows = spark.read.schema(SESSION_LOG).parquet(log).where(F.col("state") == "open")
    if batch_id is None:
        # The session with the newest route is always open, so every batch has one.
        batch_id = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(batch_id)).select(SESSION)


def closed_sessions(spark: SparkSession, log: str, before_batch: int | None = None) -> DataFrame:
    """The sessions that have closed, each as the latest routes leave it."""
    rows = spark.read.schema(SESSION_LOG).parquet(log).where(F.col("state") == "closed")
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    return rows.groupBy(*SESSION).agg(F.sum("change").alias("__times")).where("__times > 0").select(SESSION)


ROUTE_DETAILS_UNIQUE_SQL = "SELECT DISTINCT * FROM route_details"

HOURLY_STOP_COUNTS_SQL = """
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS window_start, destination_id,
       CAST(count(DISTINCT id) AS BIGINT) AS stops
FROM route_details GROUP BY 1, 2
"""
