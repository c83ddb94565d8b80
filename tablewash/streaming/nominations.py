"""Acting nomination counts kept current while nomination lines arrive.

The stream is a folder that receives files of lines (Parquet with a ``line``
column, or plain text).  Each line is parsed exactly as the batch job does;
acting lines are counted per name in Spark's state store, and every
micro-batch appends the counts that changed, tagged with its batch id.
The current count of a name is the one from its latest batch; the log is
partitioned by batch id, and ``compact_counts`` writes snapshots so reads
skip the batches a snapshot already covers.  A batch
replayed after a restart has the same id and the same input files (both are
in the checkpoint), so it appends the same rows again, which cannot change
any name's latest count: the stored counts neither lose nor double-count
lines, and nothing is ever deleted.  Malformed lines go to a
file sink, which is exactly-once by its own log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.awards import acting_counts, parse_award_lines
from . import use_state_store


def read_line_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of ``line`` rows from the files arriving in ``source_dir``.

    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(source_dir).withColumnRenamed("value", "line")
    return reader.schema("line string").format(fmt).load(source_dir)


def start_acting_counts(spark: SparkSession, source_dir: str, counts_dir: str, malformed_dir: str,
                        checkpoint_dir: str, fmt: str = "parquet",
                        trigger: dict | None = None, state_store: str | None = "rocksdb") -> list[StreamingQuery]:
    """Start the two streaming queries (counts and quarantine); returns both.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to process what has arrived and stop).
    """
    use_state_store(spark, state_store)
    parsed, malformed = parse_award_lines(read_line_stream(spark, source_dir, fmt))
    counts = acting_counts(parsed)

    def store_changes(changed: DataFrame, batch_id: int) -> None:
        tagged = changed.withColumn("batch", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy("batch").parquet(counts_dir)

    trigger = trigger or {"processingTime": "10 seconds"}
    counting = (counts.writeStream.outputMode("update").foreachBatch(store_changes)
                .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/counts")
                .trigger(**trigger).start())
    quarantine = (malformed.writeStream.format("parquet").outputMode("append")
                  .option("path", malformed_dir)
                  .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/malformed")
                  .trigger(**trigger).start())
    return [counting, quarantine]


def _latest_snapshot(spark: SparkSession, snapshot_dir: str | None) -> tuple[DataFrame | None, int]:
    if not snapshot_dir:
        return None, -1
    try:
        snapshots = spark.read.parquet(snapshot_dir)
    except Exception:
        # No snapshot written yet.
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    latest = snapshots.filter(F.col("upto") == upto).select("name", "count", F.col("upto").alias("batch"))
    return latest, upto


def current_counts(spark: SparkSession, counts_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The latest stored count of every name: ``name, count``.

    With ``snapshot_dir``, the newest compacted snapshot is combined with the
    change-log partitions written after it, so older batches are not read.
    """
    snapshot, upto = _latest_snapshot(spark, snapshot_dir)
    changes = spark.read.parquet(counts_dir).filter(F.col("batch") > upto).select("name", "count", "batch")
    if snapshot is not None:
        changes = snapshot.unionByName(changes)
    return changes.groupBy("name").agg(F.max_by("count", "batch").alias("count"))


def compact_counts(spark: SparkSession, counts_dir: str, snapshot_dir: str) -> DataFrame:
    """Write the current counts as a snapshot ``snapshot_dir/upto=<batch>``.

    Later reads start from the newest snapshot; the change log itself is
    left in place (nothing is deleted).  Safe to run while the stream runs:
    the snapshot covers batches up to the newest one stored when it starts.
    """
    upto = spark.read.parquet(counts_dir).agg(F.max("batch")).first()[0]
    if upto is None:
        raise ValueError("no counts stored yet")
    snapshot, previous = _latest_snapshot(spark, snapshot_dir)
    changes = (spark.read.parquet(counts_dir)
               .filter((F.col("batch") > previous) & (F.col("batch") <= upto))
               .select("name", "count", "batch"))
    if snapshot is not None:
        changes = snapshot.unionByName(changes)
    latest = changes.groupBy("name").agg(F.max_by("count", "batch").alias("count"))
    latest.write.mode("errorifexists").parquet(f"{snapshot_dir.rstrip('/')}/upto={upto}")
    return spark.read.parquet(snapshot_dir).filter(F.col("upto") == upto).select("name", "count")
