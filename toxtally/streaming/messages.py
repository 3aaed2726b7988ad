"""The message feed as a Structured Streaming source, and per-delivery jobs.

Messages land as Parquet files in a folder; the stream reads them with a
declared schema and a bounded number of files per trigger.  Stateless stages
(intake, track filter) are plain DataFrame filters on the stream.

De-duplication and quarantine must remember every message id ever
delivered, however far apart two deliveries arrive, and that memory is
Spark's checkpointed streaming state (RocksDB on a cluster), so each
micro-batch costs work for its own ids only, never a scan of the history:

* de-duplication remembers each id with its arrival times, all on the JVM;
* the quarantine needs a decision per delivery, so a stateful processor keeps
  a map of seen ids, grouped by hash bucket so that one Python call serves
  many ids.

Outputs are written per batch id and overwritten on replay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from toxtally.functions.text import is_blank_text
from toxtally.operators.tokens import message_intake
from toxtally.sources import serving

MESSAGE_SCHEMA = "msg_id bigint, created_at timestamp, received_at timestamp, lang string, text string"
MESSAGE_COLUMNS = ("msg_id", "created_at", "received_at", "lang", "text")

# Input of one micro-batch: some minutes of work for a cluster of hundreds of cores.
BATCH_BYTES = 64 << 30

# Quarantine reasons, in the order they are tested.
NO_TEXT = "no_text"
NO_LANG = "no_lang"
REPEAT = "repeat"


def read_message_stream(
    spark: SparkSession,
    source_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the messages of ``source_dir`` in arrival (file) order.

    ``glob`` names files, or folders that hold files, as a large table does.
    A micro-batch takes about :data:`BATCH_BYTES`, or so many files if given.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}").select(*MESSAGE_COLUMNS)


def run_to_parquet(stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Append a stream to a Parquet folder; waits when ``available_now``."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    query = writer.trigger(availableNow=True).start(sink_dir) if available_now else writer.start(sink_dir)
    if available_now:
        query.awaitTermination()
    return query


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool = True,
    output_mode: str = "append",
):
    """Run ``handler(batch_df, batch_id)`` for every micro-batch of ``stream``."""
    writer = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode(output_mode)
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = serving._hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={int(batch_id)}")


CLASSIFIED_SCHEMA = MESSAGE_SCHEMA + ", reason string"
# Message ids are spread over this many state groups; each group keeps a map
# from id to a seen flag in the state store.  The groups are the state's keys,
# so the number is fixed for the life of a checkpoint.
SEEN_BUCKETS = 1024


class RepeatMarker(StatefulProcessor):
    """Marks deliveries of messages that arrived earlier, and exact copies.

    Grouped by a hash bucket of the id, so one Python call handles many ids.
    The map state holds, for each id ever delivered, its first arrival and the
    hashes of the rows that arrived then; each id of a batch costs one look-up
    and at most one update, never a scan of the history.  Nothing expires, so a
    repeat is caught however far apart its deliveries arrive.  Different rows
    that arrived together first are no repeats of each other.  A reason found
    before (no text, no language) takes precedence.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "msg_id long", "arrival long, rows array<long>")

    def handleInputRows(self, key, rows, timerValues):
        import pandas as pd

        pdf = pd.concat(list(rows), ignore_index=True)
        first = pdf.groupby("msg_id")["arrival"].transform("min")
        repeat = (pdf["arrival"] > first) | pdf.duplicated(["msg_id", "arrival", "row_hash"])
        own = {}
        for mid, arrival, row in pdf.loc[~repeat, ["msg_id", "arrival", "row_hash"]].itertuples(index=False, name=None):
            own.setdefault(mid, (arrival, []))[1].append(row)
        known = {mid: self.seen.getValue((mid,)) for mid in own if self.seen.containsKey((mid,))}
        for mid, (arrival, hashes) in own.items():
            before = known.get(mid)
            if before is None or arrival < before[0]:
                self.seen.updateValue((mid,), (arrival, hashes))
            elif arrival == before[0] and set(hashes) - set(before[1]):
                self.seen.updateValue((mid,), (arrival, sorted({*before[1], *hashes})))
        if known:
            for i in pdf.index[pdf["msg_id"].isin(list(known)) & ~repeat]:
                arrival, hashes = known[pdf.at[i, "msg_id"]]
                at = pdf.at[i, "arrival"]
                repeat[i] = at > arrival or (at == arrival and pdf.at[i, "row_hash"] in hashes)
        pdf["reason"] = pdf["reason"].where(pdf["reason"].notna(), repeat.map({True: REPEAT, False: None}))
        yield pdf.drop(columns=["bucket", "arrival", "row_hash"])

    def close(self) -> None:
        pass


def classify_deliveries(stream: DataFrame, buckets: int = SEEN_BUCKETS) -> DataFrame:
    """Give every delivery at most one reason: no text, no language, repeat.

    The first two are plain column expressions; the repeat test remembers
    message ids across micro-batches in Spark's keyed streaming state.
    """
    stateless = F.when(is_blank_text("text"), F.lit(NO_TEXT)).when(F.col("lang").isNull(), F.lit(NO_LANG))
    return (
        stream.withColumn("reason", stateless)
        .withColumn("arrival", F.unix_micros("received_at"))
        .withColumn("row_hash", F.xxhash64(*MESSAGE_COLUMNS))
        .withColumn("bucket", F.pmod(F.xxhash64("msg_id"), F.lit(buckets)))
        .groupBy("bucket")
        .transformWithStateInPandas(
            statefulProcessor=RepeatMarker(),
            outputStructType=CLASSIFIED_SCHEMA,
            outputMode="Append",
            timeMode="None",
        )
    )


def read_earliest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated table: the earliest delivery written for each id."""
    rows = read_batches(spark, out_dir, MESSAGE_SCHEMA)
    return rows.groupBy("msg_id").agg(
        F.min_by(F.struct(*MESSAGE_COLUMNS[1:]), "received_at").alias("r")
    ).select("msg_id", "r.*")


def quarantine_batch(passed_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler splitting classified rows in two tables.

    Rows with a reason go to ``quarantine_dir`` as (msg_id, received_at,
    reason); the others are passed on to ``passed_dir`` unchanged.  Both are
    written per batch id, so a replayed batch overwrites its own output.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(
            batch.where(F.col("reason").isNotNull()).select("msg_id", "received_at", "reason"),
            quarantine_dir,
            batch_id,
        )
        _write_batch(batch.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS), passed_dir, batch_id)
        batch.unpersist()

    return handle


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything the per-batch handlers wrote under ``root``."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def message_intake_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stream of deliveries that carry text."""
    return message_intake(read_message_stream(spark, source_dir, glob, max_files_per_trigger))


def run_dedup(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """De-duplicate the feed into ``out_dir``; returns the de-duplicated table.

    The stream drops deliveries that repeat a message and its arrival time;
    its state holds those two, never the text.  Reading keeps the earliest row
    per message.
    """
    require_rocksdb_state(spark)
    stream = read_message_stream(spark, source_dir, glob, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_dir, batch_id)

    run_batches(stream.dropDuplicates(["msg_id", "received_at"]), upsert, checkpoint_dir)
    return read_earliest(spark, out_dir)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def require_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store, which keyed map state needs.

    Set on the session when another provider is configured; it applies to
    queries started afterwards and is recorded in their checkpoints.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_quarantine(
    spark: SparkSession, source_dir: str, passed_dir: str, quarantine_dir: str, checkpoint_dir: str,
    glob: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate the feed; returns the quarantine table (msg_id, received_at, reason)."""
    require_rocksdb_state(spark)
    stream = read_message_stream(spark, source_dir, glob, max_files_per_trigger)
    run_batches(classify_deliveries(stream), quarantine_batch(passed_dir, quarantine_dir), checkpoint_dir)
    return read_batches(spark, quarantine_dir, "msg_id bigint, received_at timestamp, reason string").select(
        "msg_id", "received_at", "reason"
    )


# Per hour of writing time: deliveries, when the watermark (one hour behind)
# closed the hour, and how many deliveries came later.
LATE_MESSAGES_SQL = """
WITH hours AS (SELECT DISTINCT date_trunc('hour', created_at) AS h FROM messages),
closed AS (
    SELECT h, min(received_at) AS closed_at
    FROM hours LEFT JOIN messages ON created_at >= h + INTERVAL 2 HOUR GROUP BY h
)
SELECT h AS window_start, count(*) AS num_deliveries,
       count(*) FILTER (WHERE received_at > closed_at) AS num_late, closed_at
FROM messages JOIN closed ON date_trunc('hour', created_at) = h
GROUP BY h, closed_at
"""


def _hour(seconds: Column) -> Column:
    """The start of the UTC hour that a time in epoch seconds falls in."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def late_message_report(deliveries: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Per hour of writing time, the deliveries that came after the watermark closed it.

    The watermark trails the latest writing time received by ``delay_seconds``.
    An hour closes with the first arrival written late enough, so closing times
    are a running minimum over one row per hour of the feed; the deliveries
    themselves are only counted.
    """
    written = F.unix_seconds("created_at")
    times = deliveries.select("received_at", _hour(written).alias("window_start"), written.alias("written"))
    hours = times.select("window_start", F.lit(None).cast("timestamp").alias("first_arrival"))
    # An arrival closes every hour before the hour that the watermark has then reached.
    closing = times.select(_hour(F.col("written") - delay_seconds).alias("window_start"), F.col("received_at"))
    firsts = hours.unionByName(closing.withColumnRenamed("received_at", "first_arrival"))
    later = Window.orderBy(F.desc("window_start")).rowsBetween(Window.unboundedPreceding, -1)
    closed = (
        firsts.groupBy("window_start")
        .agg(F.min("first_arrival").alias("first_arrival"))
        .select("window_start", F.min("first_arrival").over(later).alias("closed_at"))
    )
    # Equal arrival times are counted together before the join, which keeps a busy hour small.
    counts = times.groupBy("window_start", "received_at").agg(F.count("*").alias("n"))
    return (
        counts.join(closed, "window_start")
        .groupBy("window_start")
        .agg(
            F.sum("n").alias("num_deliveries"),
            F.sum(F.when(F.col("received_at") > F.col("closed_at"), F.col("n")).otherwise(0)).alias("num_late"),
            F.first("closed_at").alias("closed_at"),
        )
    )
