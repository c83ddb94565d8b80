"""The fast-food dataset: restaurants and staff as linked tables, with food numbers that last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.integrity import flag_exists, lookup_join
from ..operators.order import number_rows
from ..session import stored
from ..sources.catalog import create_dataset, register_file_table
from ..sources.tables import append_or_create, write_table
from ._datasets import fresh_dataset
from .fast_food import menu_items, MENU_ITEMS_CTE

FOOD_NUMBER_SCHEMA = "food_id bigint, food string"
SERVES_SCHEMA = "id bigint, food_id bigint"


def number_foods(items: DataFrame, table: str) -> DataFrame:
    """Add the foods of ``items`` that ``table`` lacks, numbered onwards from its largest number in code-point order.

    Known foods keep their numbers, also those no longer on any menu. The new
    foods are appended in one write, so a load that stopped later can be repeated.
    """
    spark, foods, last = items.sparkSession, items.select("food").distinct(), 0
    if spark.catalog.tableExists(table):
        known = spark.table(table)
        last = known.agg(F.coalesce(F.max("food_id"), F.lit(0))).first()[0]
        foods = foods.join(known, "food", "left_anti")
    return append_or_create(number_rows(foods, ["food"], "food_id", after=last), table, FOOD_NUMBER_SCHEMA)


def build_fast_food_dataset(spark: SparkSession, raw_dataset: str, out_dataset: str) -> DataFrame:
    """Load the raw tables ``restaurants`` and ``employees`` into five linked tables of ``out_dataset``.

    ``Restaurant`` has every restaurant, ``Food`` a number for each menu item,
    ``Serves`` the items of each menu, and ``Employee`` the staff of known
    restaurants; all other staff are set aside in ``Employee_Reject``. A later load
    replaces the rows of all tables but ``Food``, to which it adds new items.

    Returns each restaurant with its sorted ``food_ids`` and number of ``employees``.
    """
    if out_dataset.lower() == raw_dataset.lower():
        raise ValueError("the output dataset must differ from the raw dataset")
    restaurants, employees = spark.table(f"{raw_dataset}.restaurants"), spark.table(f"{raw_dataset}.employees")
    create_dataset(spark, out_dataset, if_not_exists=True)
    table = lambda name: f"{out_dataset}.{name}"

    stored_restaurants = write_table(restaurants.select("id", "name", "city"), table("Restaurant"))
    items = stored(menu_items(restaurants), "menu-items")
    foods = number_foods(items, table("Food"))
    serves = write_table(lookup_join(items, foods, "food", "food").select("id", "food_id"), table("Serves"), SERVES_SCHEMA)
    checked = stored(flag_exists(employees, stored_restaurants, "employed_at", "_known", parent_on="id"), "checked-staff")
    staff = write_table(checked.filter("_known").drop("_known"), table("Employee"))
    write_table(checked.filter("NOT _known").drop("_known"), table("Employee_Reject"))

    menus = serves.groupBy("id").agg(F.array_sort(F.collect_list("food_id")).alias("food_ids"))
    counts = staff.groupBy(F.col("employed_at").alias("id")).agg(F.count(F.lit(1)).alias("employees"))
    return stored_restaurants.join(menus, "id", "left").join(counts, "id", "left").select(
        "id", "name", "city", F.coalesce("food_ids", F.array().cast("array<bigint>")).alias("food_ids"),
        F.coalesce("employees", F.lit(0)).alias("employees"))


def build_fast_food_dataset_job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Load the files of ``data_dir`` into ``dataset``, or into a new one."""
    raw = fresh_dataset(spark, "fast_food_raw")
    for name in ("restaurants", "employees"):
        register_file_table(spark, f"{raw}.{name}", f"{data_dir.rstrip('/')}/{name}.parquet")
    return build_fast_food_dataset(spark, raw, dataset or fresh_dataset(spark, "fast_food"))


# Expected-result SQL (DuckDB) over tables named ``restaurants`` and ``employees``.
FAST_FOOD_DATASET_SQL = f"""
WITH {MENU_ITEMS_CTE},
foods AS (SELECT food, row_number() OVER (ORDER BY food) AS food_id FROM (SELECT DISTINCT food FROM items)),
menus AS (SELECT id, list(food_id ORDER BY food_id) AS food_ids FROM items JOIN foods ON items.food = foods.food GROUP BY id),
staff AS (SELECT employed_at, count(*) AS employees FROM employees GROUP BY employed_at)
SELECT r.id, name, city, coalesce(food_ids, []) AS food_ids, coalesce(employees, 0) AS employees
FROM restaurants r LEFT JOIN menus ON r.id = menus.id LEFT JOIN staff ON r.id = employed_at"""
