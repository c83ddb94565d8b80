"""Tables, text files, snapshots, datasets and views round-trip what they store."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tablewash.session import unique_name, work_dir
from tablewash.sources import (
    append_or_create, backup_tables, conform, create_dataset, create_table_as, create_view, read_json_lines,
    reset_dataset, run_folder, snapshot, write_lines, write_table,
)
from tablewash.plans.college import rebuild_college, register_raw_college


@pytest.fixture()
def dataset(spark):
    name = unique_name("test")
    create_dataset(spark, name, location=work_dir(spark, name))
    return name


def test_conform_rejects_misspelt_columns(spark):
    df = spark.createDataFrame([(1, "x")], "restaurant_id bigint, food string")
    with pytest.raises(ValueError, match="restaurant_id"):
        conform(df, "id bigint, food string")
    assert conform(df.withColumnRenamed("restaurant_id", "id"), "food string, id bigint").columns == ["food", "id"]


def test_write_table_replaces_rows_and_casts(spark, dataset):
    name = f"{dataset}.t"
    write_table(spark.createDataFrame([("1",), ("2",)], "n string"), name, "n bigint")
    stored = write_table(spark.createDataFrame([("3",)], "n string"), name, "n bigint")
    assert [r.n for r in stored.collect()] == [3]
    assert stored.dtypes == [("n", "bigint")]


def test_create_table_as_fails_when_present(spark, dataset):
    create_table_as(spark.range(3), f"{dataset}.t")
    with pytest.raises(Exception):
        create_table_as(spark.range(3), f"{dataset}.t")


def test_create_or_append(spark, dataset):
    count = spark.createDataFrame([(7,)], "count bigint")
    assert append_or_create(count, f"{dataset}.log", "count bigint").count() == 1
    assert append_or_create(count, f"{dataset}.log", "count bigint").count() == 2


def test_view_is_evaluated_on_each_read(spark, dataset):
    # Made-up nominations for the test.
    rows = spark.createDataFrame([(2000, "ACTRESS", True, "Ann Roe")], "year bigint, category string, winner boolean, entity string")
    write_table(rows, f"{dataset}.awards")
    view = create_view(spark, f"{dataset}.counts",
                       f"SELECT entity, count(*) AS n FROM {dataset}.awards GROUP BY entity ORDER BY n DESC")
    assert view.collect()[0].n == 1
    append_or_create(rows, f"{dataset}.awards")
    assert spark.table(f"{dataset}.counts").collect()[0].n == 2


def test_text_round_trip_keeps_decimals_and_nulls(spark):
    df = spark.createDataFrame([(1, "1.500000000"), (None, "2.000000001"), (3, None)], "k bigint, v string") \
        .select("k", F.col("v").cast("decimal(38,9)").alias("v"))
    path = work_dir(spark, "text-round-trip")
    write_lines(df, path)
    back = read_json_lines(spark, path, "k bigint, v decimal(38,9)")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_snapshot_stores_and_continues(spark):
    run = run_folder(work_dir(spark, "snapshots"))
    assert re.search(r"/\d{4}_\d{2}_\d{2}_\d{2}_\d{2}_\d{2}$", run)
    stored = snapshot(spark.range(5), run, "numbers")
    assert stored.count() == 5
    assert os.path.isdir(os.path.join(run.removeprefix("file:"), "numbers"))


def test_backup_copies_and_refuses_to_overwrite(spark, dataset):
    write_table(spark.range(4), f"{dataset}.a")
    target = unique_name("bkp")
    copies = backup_tables(spark, dataset, target, ["a"], work_dir(spark, target))
    assert copies["a"].count() == 4
    with pytest.raises(Exception):
        backup_tables(spark, dataset, target, ["a"])


def test_reset_dataset_empties_it(spark, dataset):
    write_table(spark.range(2), f"{dataset}.x")
    reset_dataset(spark, dataset, work_dir(spark, dataset))
    assert spark.catalog.listTables(dataset) == []


def test_rebuild_college_is_repeatable_and_refuses_raw(spark, sf001):
    raw = register_raw_college(spark, sf001)
    with pytest.raises(ValueError):
        rebuild_college(spark, raw, raw)
    out = unique_name("college")
    location = work_dir(spark, out)
    first = {r.table_name: r.row_count for r in rebuild_college(spark, raw, out, location).collect()}
    tables = {t: sorted(map(tuple, spark.table(f"{out}.{t}").collect()), key=repr) for t in first}
    second = {r.table_name: r.row_count for r in rebuild_college(spark, raw, out, location).collect()}
    assert first == second
    for t in first:
        assert sorted(map(tuple, spark.table(f"{out}.{t}").collect()), key=repr) == tables[t]


def test_staged_tables_are_stored_in_key_order(spark, sf001):
    import pandas as pd

    from tablewash.plans import college

    for job, col in [(college.stage_teacher_temp_job, "tid"), (college.stage_class_job, "cno"),
                     (college.stage_teaches_job, "tid"), (college.stage_takes_temp_job, "sid")]:
        table = job(spark, sf001)
        files = sorted(f for f in table.inputFiles() if f.endswith(".parquet"))
        stored = pd.concat([pd.read_parquet(f.removeprefix("file:")) for f in files], ignore_index=True)
        keys = stored[col].tolist()
        assert len(keys) == table.count()
        assert keys == sorted(keys), col


def test_nomination_view_is_largest_first(spark, sf001):
    from tablewash.plans import awards

    counts = [r.nomination_count for r in awards.nomination_view_job(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_insert_select_appends_to_named_columns(spark, dataset):
    from tablewash.sources import insert_select

    write_table(spark.createDataFrame([(1,)], "count bigint"), f"{dataset}.log")
    stored = insert_select(spark.createDataFrame([(5,)], "n bigint"), f"{dataset}.log", ["count"])
    assert sorted(r["count"] for r in stored.collect()) == [1, 5]


def test_read_delimited_modes(spark):
    from tablewash.sources import read_delimited

    folder = work_dir(spark, "delimited")
    # Made-up lines, one of them malformed on purpose.
    spark.createDataFrame([("a\tb",), ("c",)], "value string").write.text(folder)
    quarantine = work_dir(spark, "quarantine")
    good = read_delimited(spark, folder, ["x", "y"], quarantine_path=quarantine)
    assert [tuple(r) for r in good.collect()] == [("a", "b")]
    assert [tuple(r) for r in spark.read.parquet(quarantine).collect()] == [("c", 1)]
    assert read_delimited(spark, folder, ["x", "y"], on_error="skip").count() == 1
    with pytest.raises(Exception, match="malformed line"):
        read_delimited(spark, folder, ["x", "y"], on_error="raise").collect()


def test_datasets_made_elsewhere_are_never_dropped(spark):
    from tablewash.sources import drop_dataset

    name = unique_name("elsewhere")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_dir(spark, name)}'")
    with pytest.raises(PermissionError):
        reset_dataset(spark, name)
    with pytest.raises(PermissionError):
        drop_dataset(spark, name)
    assert spark.catalog.databaseExists(name)


def test_rebuild_publishes_views_and_keeps_earlier_builds(spark, sf001):
    raw = register_raw_college(spark, sf001)
    out = unique_name("college")
    rebuild_college(spark, raw, out, work_dir(spark, out))
    first_builds = {d.name for d in spark.catalog.listDatabases() if d.name.startswith(f"{out}_build")}
    rebuild_college(spark, raw, out, work_dir(spark, out))
    builds = {d.name for d in spark.catalog.listDatabases() if d.name.startswith(f"{out}_build")}
    assert first_builds < builds and len(builds) == 2
    assert {t.name.lower() for t in spark.catalog.listTables(out)} == {
        "student_temp", "teacher_temp", "class", "teaches", "takes_temp", "student", "teacher", "takes"}
