"""Fast-food jobs: menus exploded into items, payroll per employer and city.

Inputs:

* ``restaurants`` -- ``id`` (unique, never NULL), ``name``, ``city`` and
  ``serves``, a comma-separated menu with padded, empty and repeated items;
* ``employees`` -- ``employed_at`` (a restaurant id, sometimes unknown or
  NULL), ``salary``, ``fname``, ``lname``.  One restaurant employs a large
  share of all staff, so every employee-side aggregate combines partially
  before its shuffle, and joins with restaurants happen after employees are
  reduced to one row per employer.

A *menu item* is a part of ``serves`` split on every comma, with outer white
space removed and empty parts dropped; ``restaurant_foods`` alone keeps the
parts exactly as split.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_fields, strip
from ..operators.aggregate import mean_by_key, top_n_per_group
from ..operators.integrity import find_orphans, lookup_join
from ..operators.reshape import explode_delimited, explode_items
from ..operators.similarity import similar_sets
from ..operators.sketches import approx_quantiles_by_key
from ..session import work_dir
from ..sources.tables import read_table_file, write_table
from ..sources.text import read_json_lines, write_lines
from ._datasets import fresh_dataset

FOOD_SCHEMA = "id bigint, food string"
MEAN_SALARY_SCHEMA = "employed_at bigint, mystery_field decimal(38,9)"


def restaurant_foods(restaurants: DataFrame) -> DataFrame:
    """One row per listed item, exactly as split (untrimmed, empty items kept)."""
    return explode_delimited(restaurants.select("id", "serves"), "serves", ",", "food", ["id"])


def menu_items(restaurants: DataFrame) -> DataFrame:
    """Distinct (id, food) menu items: trimmed, non-empty, listed at least once."""
    return explode_items(restaurants.select("id", "serves"), "serves", ",", "food", ["id"]).distinct()


def menu_size_per_restaurant(restaurants: DataFrame) -> DataFrame:
    """Per restaurant: listed parts and distinct real items, computed per row (no shuffle)."""
    parts = split_fields("serves", ",")
    items = F.filter(F.transform(parts, lambda p: strip(p)), lambda p: p != "")
    return restaurants.select(
        "id",
        F.when(F.col("serves").isNull(), F.lit(0)).otherwise(F.size(parts)).cast("bigint").alias("listed"),
        F.when(F.col("serves").isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(items)))
        .cast("bigint").alias("distinct_items"),
    )


def restaurants_per_food(restaurants: DataFrame) -> DataFrame:
    return menu_items(restaurants).groupBy("food").agg(F.count(F.lit(1)).alias("restaurants"))


def repeated_menu_items(restaurants: DataFrame) -> DataFrame:
    """``id, food, listed``: menu items a restaurant lists more than once
    (after trimming; empty items ignored), with how often."""
    items = explode_items(restaurants.select("id", "serves"), "serves", ",", "food", ["id"])
    counts = items.groupBy("id", "food").agg(F.count(F.lit(1)).alias("listed"))
    return counts.filter(F.col("listed") >= 2)


def similar_menus(restaurants: DataFrame, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """``id_a, id_b, shared, similarity``: pairs of restaurants with nearly the same menu items.

    Every pair is a row, so a menu that many restaurants share gives many.
    """
    items = F.filter(F.transform(split_fields("serves", ","), lambda part: strip(part)), lambda part: part != "")
    return similar_sets(restaurants.select("id", items.alias("items")), "id", "items", least)


def payroll_per_employer(employees: DataFrame) -> DataFrame:
    """Per employed_at (NULL is one group): headcount, paid staff, total, min, max."""
    return employees.groupBy("employed_at").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("salary").alias("paid"),
        F.sum("salary").alias("total_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def orphan_employees(employees: DataFrame, restaurants: DataFrame) -> DataFrame:
    return find_orphans(employees, restaurants, "employed_at", "id")


def top_paid_per_restaurant(employees: DataFrame, n: int = 3) -> DataFrame:
    rows = employees.filter(F.col("employed_at").isNotNull() & F.col("salary").isNotNull())
    ranked = top_n_per_group(rows, ["employed_at"], "salary", n)
    return ranked.select("employed_at", "fname", "lname", "salary", "rank")


def city_payroll(employees: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city: restaurants with staff, headcount and mean salary.

    Employees are first reduced to one row per employer (partial aggregation
    absorbs the hot restaurant), then joined to restaurants on their unique
    id, then rolled up per city; the mean is an exact sum over an exact
    count.
    """
    per_employer = employees.filter(F.col("employed_at").isNotNull()).groupBy("employed_at").agg(
        F.count(F.lit(1)).alias("headcount"), F.sum("salary").alias("total"), F.count("salary").alias("paid"))
    joined = per_employer.join(restaurants.select("id", "city"), F.col("employed_at") == F.col("id"))
    paid = F.sum("paid")
    return joined.groupBy("city").agg(
        F.count("id").alias("restaurants"),
        F.sum("headcount").alias("headcount"),
        F.when(paid > 0, F.sum("total").cast("double") / paid.cast("double")).alias("mean_salary"),
    )


def staff_per_food(employees: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per menu item: restaurants serving it and employee rows working there.

    Staff are counted per employer first; the small per-employer counts are
    then joined to the distinct (restaurant, item) pairs.
    """
    staff = (employees.filter(F.col("employed_at").isNotNull()).groupBy("employed_at")
             .agg(F.count(F.lit(1)).alias("staff")))
    items = menu_items(restaurants)
    joined = lookup_join(items, staff, "id", "employed_at", "left")
    return joined.groupBy("food").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.coalesce(F.sum("staff"), F.lit(0)).cast("bigint").alias("staff"),
    )


def approx_salary_quantiles(employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = employees.filter(F.col("employed_at").isNotNull() & F.col("salary").isNotNull())
    return approx_quantiles_by_key(rows, ["employed_at"], "salary", [0.5, 0.9], ["p50", "p90"], accuracy)


def salary_outliers(employees: DataFrame, fence: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Employee records whose salary lies outside their employer's Tukey fences.

    Per employer, ``q1`` and ``q3`` are approximate quartiles (Greenwald-Khanna, rank error at most
    n / ``accuracy``; exact for smaller groups); a record is an outlier when
    its salary is below ``q1 - fence * (q3 - q1)`` or above
    ``q3 + fence * (q3 - q1)``.  The quartiles are one small row per
    employer, stored and joined back to the records, so adaptive execution
    can split the hot employer.
    """
    paid = employees.filter(F.col("employed_at").isNotNull() & F.col("salary").isNotNull())
    quartiles = (paid.groupBy("employed_at")
                 .agg(F.percentile_approx("salary", [0.25, 0.75], accuracy).alias("_q"))
                 .select("employed_at", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    spread = F.col("q3") - F.col("q1")
    joined = lookup_join(paid, quartiles.withColumnRenamed("employed_at", "_employer"), "employed_at", "_employer")
    outside = (F.col("salary") < F.col("q1") - F.lit(fence) * spread) | \
              (F.col("salary") > F.col("q3") + F.lit(fence) * spread)
    return joined.filter(outside).select("employed_at", "fname", "lname", "salary", "q1", "q3")


def duplicate_employee_records(employees: DataFrame) -> DataFrame:
    counts = employees.groupBy("employed_at", "salary", "fname", "lname").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") >= 2)


def mean_salary(employees: DataFrame) -> DataFrame:
    """Exact mean salary per employer as ``DECIMAL(38,9)`` (NULL salaries skipped)."""
    return mean_by_key(employees, ["employed_at"], "salary", "mystery_field")


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables
# ---------------------------------------------------------------------------

def _restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "restaurants")


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "employees")


def restaurant_foods_job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Menus exploded into the child table ``TableServe``."""
    dataset = dataset or fresh_dataset(spark, "fast_food")
    return write_table(restaurant_foods(_restaurants(spark, data_dir)), f"{dataset}.TableServe", FOOD_SCHEMA)


def mean_salary_job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Mean salary per employer, stored as ``MysteryTable``."""
    dataset = dataset or fresh_dataset(spark, "fast_food")
    return write_table(mean_salary(_employees(spark, data_dir)), f"{dataset}.MysteryTable", MEAN_SALARY_SCHEMA)


def mean_salary_text_round_trip_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the mean salaries as JSON text lines into a fresh folder and read them back."""
    out_dir = out_dir or work_dir(spark, "mean-salary-text")
    write_lines(mean_salary(_employees(spark, data_dir)), out_dir)
    return read_json_lines(spark, out_dir, MEAN_SALARY_SCHEMA)


def _on_employees(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_employees(spark, data_dir))
    return job


def _on_both(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_employees(spark, data_dir), _restaurants(spark, data_dir))
    return job


def _on_restaurants(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_restaurants(spark, data_dir))
    return job


menu_size_per_restaurant_job = _on_restaurants(menu_size_per_restaurant)
restaurants_per_food_job = _on_restaurants(restaurants_per_food)
repeated_menu_items_job = _on_restaurants(repeated_menu_items)
similar_menus_job = _on_restaurants(similar_menus)
payroll_per_employer_job = _on_employees(payroll_per_employer)
top_paid_per_restaurant_job = _on_employees(top_paid_per_restaurant)
approx_salary_quantiles_job = _on_employees(approx_salary_quantiles)
duplicate_employee_records_job = _on_employees(duplicate_employee_records)
salary_outliers_job = _on_employees(salary_outliers)
orphan_employees_job = _on_both(orphan_employees)
city_payroll_job = _on_both(city_payroll)
staff_per_food_job = _on_both(staff_per_food)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over tables named ``restaurants`` and ``employees``.
# ---------------------------------------------------------------------------

def _strip_sql(expr: str) -> str:
    from ..functions.text import WHITESPACE_CLASS as ws
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


MENU_ITEMS_CTE = f"""
items AS (
  SELECT DISTINCT id, {_strip_sql('part')} AS food
  FROM (SELECT id, unnest(string_split(serves, ',')) AS part FROM restaurants WHERE serves IS NOT NULL)
  WHERE {_strip_sql('part')} <> '')"""

RESTAURANT_FOODS_SQL = """
SELECT id, unnest(string_split(serves, ',')) AS food FROM restaurants WHERE serves IS NOT NULL"""

# Mean to nine decimals, halves away from zero, in exact integer arithmetic.
MEAN_SALARY_SQL = """
SELECT employed_at,
       CASE WHEN count(salary) = 0 THEN NULL ELSE
         CAST(sign(sum(salary)) * ((2 * abs(CAST(sum(salary) AS HUGEINT)) * 1000000000 + count(salary))
                                   // (2 * count(salary))) AS DECIMAL(38, 0))
         * CAST(0.000000001 AS DECIMAL(10, 9)) END AS mystery_field
FROM employees GROUP BY employed_at"""

MENU_SIZE_PER_RESTAURANT_SQL = f"""
SELECT id,
       CAST(CASE WHEN serves IS NULL THEN 0 ELSE len(string_split(serves, ',')) END AS BIGINT) AS listed,
       CAST(CASE WHEN serves IS NULL THEN 0 ELSE len(list_distinct(list_filter(
            list_transform(string_split(serves, ','), lambda p: {_strip_sql('p')}), lambda p: p <> ''))) END
            AS BIGINT) AS distinct_items
FROM restaurants"""

RESTAURANTS_PER_FOOD_SQL = f"""
WITH {MENU_ITEMS_CTE}
SELECT food, count(*) AS restaurants FROM items GROUP BY food"""

PAYROLL_PER_EMPLOYER_SQL = """
SELECT employed_at, count(*) AS headcount, count(salary) AS paid, CAST(sum(salary) AS BIGINT) AS total_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM employees GROUP BY employed_at"""

ORPHAN_EMPLOYEES_SQL = """
SELECT * FROM employees WHERE employed_at IS NOT NULL AND employed_at NOT IN (SELECT id FROM restaurants)"""

TOP_PAID_PER_RESTAURANT_SQL = """
SELECT employed_at, fname, lname, salary, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY employed_at ORDER BY salary DESC) AS INTEGER) AS rank
  FROM employees WHERE employed_at IS NOT NULL AND salary IS NOT NULL)
WHERE rank <= 3"""

CITY_PAYROLL_SQL = """
SELECT r.city, count(DISTINCT r.id) AS restaurants, count(*) AS headcount,
       CASE WHEN count(e.salary) > 0
            THEN CAST(sum(e.salary) AS DOUBLE) / CAST(count(e.salary) AS DOUBLE) END AS mean_salary
FROM employees AS e JOIN restaurants AS r ON e.employed_at = r.id GROUP BY r.city"""

STAFF_PER_FOOD_SQL = f"""
WITH {MENU_ITEMS_CTE}
SELECT i.food, count(*) AS restaurants, CAST(coalesce(sum(s.staff), 0) AS BIGINT) AS staff
FROM items AS i
LEFT JOIN (SELECT employed_at, count(*) AS staff FROM employees GROUP BY employed_at) AS s ON i.id = s.employed_at
GROUP BY i.food"""

DUPLICATE_EMPLOYEE_RECORDS_SQL = """
SELECT employed_at, salary, fname, lname, count(*) AS copies
FROM employees GROUP BY employed_at, salary, fname, lname HAVING count(*) >= 2"""

SIMILAR_MENUS_SQL = f"""
WITH {MENU_ITEMS_CTE},
sizes AS (SELECT id, count(*) AS n FROM items GROUP BY id),
common AS (SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared
           FROM items a JOIN items b ON a.food = b.food AND a.id < b.id GROUP BY a.id, b.id)
SELECT id_a, id_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM common JOIN sizes a ON a.id = id_a JOIN sizes b ON b.id = id_b WHERE 5 * shared >= 4 * (a.n + b.n - shared)"""

REPEATED_MENU_ITEMS_SQL = f"""
SELECT id, food, count(*) AS listed FROM (
  SELECT id, {_strip_sql('part')} AS food
  FROM (SELECT id, unnest(string_split(serves, ',')) AS part FROM restaurants WHERE serves IS NOT NULL))
WHERE food <> '' GROUP BY id, food HAVING count(*) >= 2"""
