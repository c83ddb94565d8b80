"""Enrolments staged and repaired continuously as enrolment rows arrive.

Rows with a NULL sid or cno are dropped; each (sid, cno, grade) combination
is kept only the first time it is seen, across all micro-batches (Spark's
streaming deduplication state); course keys missing from the staged courses
are cut before their first ``-`` by a stream-static join with the distinct
staged keys.  The result is appended to a Parquet table through the file
sink, which commits each batch exactly once, so a restart neither loses nor
repeats rows.

The deduplication state holds every distinct combination ever seen, so the
job runs on the RocksDB state store by default, which keeps that state on
local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.integrity import repair_foreign_key
from . import use_state_store

ENROLMENT_SCHEMA = "sid string, fname string, lname string, dob string, cno string, grade string"


def repaired_takes_stream(enrolments: DataFrame, staged_class: DataFrame) -> DataFrame:
    staged = (enrolments.filter(F.col("sid").isNotNull() & F.col("cno").isNotNull())
              .select("sid", "cno", "grade").dropDuplicates(["sid", "cno", "grade"]))
    return repair_foreign_key(staged, staged_class, "cno")


def start_takes_repair(spark: SparkSession, source_dir: str, staged_class: DataFrame, table_path: str,
                       checkpoint_dir: str, fmt: str = "parquet", trigger: dict | None = None,
                       max_files_per_trigger: int = 1000, state_store: str | None = "rocksdb") -> StreamingQuery:
    """Start appending repaired enrolments from ``source_dir`` to ``table_path``.

    ``max_files_per_trigger`` bounds each micro-batch, and with it the rows
    any one deduplication task receives in a batch (repeated copies of one
    row all hash to the same state partition).
    """
    use_state_store(spark, state_store)
    rows = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
            .schema(ENROLMENT_SCHEMA).format(fmt).load(source_dir))
    trigger = trigger or {"processingTime": "10 seconds"}
    return (repaired_takes_stream(rows, staged_class).writeStream.format("parquet").outputMode("append")
            .option("path", table_path).option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger).start())
