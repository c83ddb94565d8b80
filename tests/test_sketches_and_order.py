"""Jobs without a single exact answer, checked against brute force in Python."""

import math
import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tablewash.operators import approx_distinct_by_key, frequent_items
from tablewash.plans.awards import frequent_acting_nominees, late_lines, late_award_lines_job
from tablewash.plans.college import approx_students_per_course
from tablewash.plans.fast_food import approx_salary_quantiles


def _acting_counts(nominations: pd.DataFrame) -> tuple[Counter, int]:
    cat = nominations["category"].fillna("")
    acting = nominations[cat.str.contains("ACTOR") | cat.str.contains("ACTRESS")]
    return Counter(acting["entity"].dropna()), len(acting)


def test_frequent_nominees_bounds(spark, sf001, odd):
    for folder in (sf001, odd):
        pdf = pd.read_parquet(os.path.join(folder, "nominations.parquet"))
        counts, n = _acting_counts(pdf)
        got = {r.entity: r.approx_nominations for r in
               frequent_acting_nominees(spark.read.parquet(os.path.join(folder, "nominations.parquet"))).collect()}
        for entity, c in counts.items():
            if c >= 0.001 * n:
                assert entity in got
            if c < 0.0009 * n:
                assert entity not in got
        for entity, approx in got.items():
            assert counts[entity] - 0.0001 * n <= approx <= counts[entity]


def test_frequent_items_with_a_hot_item_and_few_counters(spark):
    # Made-up stream: one item holds a third of the values, the rest are spread thin.
    values = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "item string").repartition(16)
    capacity = 50
    got = {r.item: r.approx_count for r in frequent_items(df, "item", capacity).collect()}
    true = Counter(values)
    bound = len(values) / (capacity + 1)
    assert true["hot"] - bound <= got["hot"] <= true["hot"]
    for item, approx in got.items():
        assert true[item] - bound <= approx <= true[item]
    for item, c in true.items():
        if c > bound:
            assert item in got


def test_approx_students_per_course_within_five_percent(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "enrolments.parquet"))
    exact = pdf.dropna(subset=["sid", "cno"]).groupby("cno")["sid"].nunique()
    got = {r.cno: r.approx_students for r in
           approx_students_per_course(spark.read.parquet(os.path.join(sf001, "enrolments.parquet"))).collect()}
    assert set(got) == set(exact.index)
    for cno, d in exact.items():
        assert abs(got[cno] - d) <= math.ceil(0.05 * d)


def test_distinct_counts_of_many_small_groups(spark):
    # Made-up keys: an empty text is a value, NULL is none.
    rows = [(f"k{n % 500}", f"v{n % 1500}") for n in range(4000)] + [("k0", ""), ("k1", None), ("none", None)]
    counted = approx_distinct_by_key(spark.createDataFrame(rows, "key string, value string"), ["key"], "value", out="n")
    expected = {f"k{n}": 3 + (n == 0) for n in range(500)} | {"none": 0}
    assert {r.key: r.n for r in counted.collect()} == expected
    # A plain hash aggregate would reserve the full size of a sketch for each key of a task.
    assert " HashAggregate" not in counted._jdf.queryExecution().executedPlan().toString()


def test_salary_quantile_positions(spark, odd):
    pdf = pd.read_parquet(os.path.join(odd, "employees.parquet")).dropna(subset=["employed_at", "salary"])
    got = {r.employed_at: (r.p50, r.p90) for r in
           approx_salary_quantiles(spark.read.parquet(os.path.join(odd, "employees.parquet"))).collect()}
    assert set(got) == set(pdf["employed_at"].unique())
    for key, group in pdf.groupby("employed_at"):
        ordered = sorted(group["salary"].tolist())
        n = len(ordered)
        tolerance = max(1, 0.01 * n)
        for q, value in zip((0.5, 0.9), got[key]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= tolerance


def _late_by_scan(lines: list[str]) -> list[tuple[int, str, int, int]]:
    out, latest = [], None
    for number, line in enumerate(lines, start=1):
        parts = line.strip().split("\t")
        if len(parts) < 4:
            continue
        try:
            year = int(parts[0])
        except ValueError:
            continue
        if latest is not None and year < latest:
            out.append((number, line, year, latest))
        latest = year if latest is None else max(latest, year)
    return out


def test_late_lines_match_a_sequential_scan(spark, odd):
    path = os.path.join(odd, "award_lines.parquet")
    lines = pd.read_parquet(path)["line"].tolist()
    expected = _late_by_scan(lines)
    got = sorted(tuple(r) for r in late_award_lines_job(spark, odd).collect())
    assert got == expected
    positioned = spark.read.parquet(path).select(
        "line", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"))
    small_chunks = sorted(tuple(r) for r in late_lines(positioned, chunk_rows=97).collect())
    assert small_chunks == expected


def test_salary_outliers_match_exact_quartiles_on_small_groups(spark, odd):
    from tablewash.plans.fast_food import salary_outliers

    path = os.path.join(odd, "employees.parquet")
    pdf = pd.read_parquet(path).dropna(subset=["employed_at", "salary"])
    expected = Counter()
    for key, group in pdf.groupby("employed_at"):
        ordered = sorted(group["salary"].tolist())
        n = len(ordered)
        if n < 4:
            continue
        q1, q3 = ordered[math.ceil(0.25 * n) - 1], ordered[math.ceil(0.75 * n) - 1]
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        for row in group.itertuples():
            if row.salary < lo or row.salary > hi:
                expected[(int(key), row.fname, row.lname, int(row.salary), q1, q3)] += 1
    got = Counter(tuple(r) for r in salary_outliers(spark.read.parquet(path)).collect())
    assert got == expected
