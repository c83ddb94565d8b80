"""Streaming jobs over made-up arrivals: restarts neither lose nor repeat rows."""

from pyspark.sql import functions as F

from tablewash.plans.awards import acting_counts, parse_award_lines
from tablewash.plans.college import clean_takes, stage_class, stage_takes_temp
from tablewash.session import work_dir
from tablewash.streaming.nominations import compact_counts, current_counts, start_acting_counts
from tablewash.streaming.takes import ENROLMENT_SCHEMA, start_takes_repair

# Made-up nomination lines, including malformed and repeated ones.
LINES = [
    "year\tcategory\twinner\tentity",
    "1990\tACTOR\tTrue\tAl Roe\r",
    "1990\tACTRESS\tFalse\tBea Lin",
    "1990\tACTOR OR ACTRESS\tFalse\tAl Roe",
    "1991\tDIRECTING\tTrue\tCy Dunn",
    "1991\tACTOR\t\t",
    "",
    "1991\tACTRESS\tTrue\tBea Lin",
    "1991\tACTRESS\tTrue\tBea Lin",
    "1992 ACTOR True Al Roe",
]


def run_until_done(queries):
    for q in queries:
        q.awaitTermination()
        q.stop()


def test_acting_counts_stream_survives_restarts(spark):
    base = work_dir(spark, "stream-test")
    source, counts, malformed, checkpoint = (f"{base}/{p}" for p in ("src", "counts", "bad", "ckpt"))
    snapshots = f"{base}/snapshots"
    for i, part in enumerate((LINES[:4], LINES[4:7], LINES[7:])):
        spark.createDataFrame([(line,) for line in part], "line string").write.mode("append").parquet(source)
        run_until_done(start_acting_counts(spark, source, counts, malformed, checkpoint, trigger={"availableNow": True}))
        if i == 1:
            compact_counts(spark, counts, snapshots)
    run_until_done(start_acting_counts(spark, source, counts, malformed, checkpoint, trigger={"availableNow": True}))
    everything = spark.createDataFrame([(line,) for line in LINES], "line string")
    parsed, bad = parse_award_lines(everything)
    expected = sorted(map(tuple, acting_counts(parsed).collect()), key=repr)
    assert sorted(map(tuple, current_counts(spark, counts).collect()), key=repr) == expected
    assert sorted(map(tuple, current_counts(spark, counts, snapshots).collect()), key=repr) == expected
    assert sorted(map(tuple, compact_counts(spark, counts, snapshots).collect()), key=repr) == expected
    assert sorted(r.line for r in spark.read.parquet(malformed).collect()) == sorted(r.line for r in bad.collect())


def test_takes_stream_deduplicates_across_batches(spark):
    base = work_dir(spark, "takes-stream-test")
    source, table, checkpoint = (f"{base}/{p}" for p in ("src", "Takes", "ckpt"))
    # Made-up enrolments; the same combination arrives in two batches.
    batches = [
        [("S1", "A", "B", "1/2/2000", "CS1-1", "A"), ("S1", "A", "B", "1/2/2000", "CS1-1", "A"),
         ("S2", "C", "D", None, "CS2", None), (None, "E", "F", None, "CS1", "B")],
        [("S1", "A", "B", "1/2/2000", "CS1-1", "A"), ("S3", "G", "H", None, "XX9-1", "C"),
         ("S2", "C", "D", None, "CS2", None), ("S4", "I", "J", None, None, "A")],
    ]
    raw_class = spark.createDataFrame([("T1", "Ann Lee", "CS", "CS1", "Intro", "3"), ("T1", "Ann Lee", "CS", "CS2", "Next", "3")],
                                      "tid string, instructor string, dept string, cno string, cname string, credits string")
    staged = stage_class(raw_class)
    for batch in batches:
        spark.createDataFrame(batch, ENROLMENT_SCHEMA).write.mode("append").parquet(source)
        q = start_takes_repair(spark, source, staged, table, checkpoint, trigger={"availableNow": True})
        q.awaitTermination()
        q.stop()
    everything = spark.createDataFrame([r for b in batches for r in b], ENROLMENT_SCHEMA)
    expected = sorted(map(tuple, clean_takes(stage_takes_temp(everything), staged).collect()), key=repr)
    assert sorted(map(tuple, spark.read.parquet(table).collect()), key=repr) == expected
    assert spark.read.parquet(table).filter(F.col("cno") == "CS1").count() == 1


def test_takes_stream_does_not_gather_the_courses_on_the_driver(spark):
    base = work_dir(spark, "takes-plan-test")
    staged = spark.createDataFrame([("CS1", "Intro", 3)], "cno string, cname string, credits bigint")
    spark.createDataFrame([("S1", "A", "B", None, "CS1-1", "A")], ENROLMENT_SCHEMA).write.parquet(f"{base}/src")  # made up
    q = start_takes_repair(spark, f"{base}/src", staged, f"{base}/Takes", f"{base}/ckpt", trigger={"availableNow": True})
    run_until_done([q])
    plan = q._jsq.explainInternal(False)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [tuple(r) for r in spark.read.parquet(f"{base}/Takes").collect()] == [("S1", "CS1", "A")]
