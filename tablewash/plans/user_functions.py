"""Jobs written as user functions in Python, each equal to a built-in job.

They show the four extension points of :mod:`tablewash.operators.custom` on
real tables: a row function that emits zero or more rows, a per-key
aggregate with partial states, a row function given a small side table, and
a row function that emits to named outputs.  The built-in versions in
:mod:`tablewash.plans.awards`, :mod:`tablewash.plans.college` and
:mod:`tablewash.plans.fast_food` stay faster; these exist for logic that
expressions cannot state.
"""

from __future__ import annotations

from decimal import Decimal, localcontext, ROUND_HALF_UP
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.custom import combine_per_key, flat_map, map_with_side_input, multi_output
from ..sources.tables import read_table_file
from .awards import ROLE_SUBSTRINGS
from .college import stage_class, stage_takes_temp


def acting_pair(record):
    """Row function: ``(entity, 1)`` for an acting nomination, nothing otherwise."""
    category = record.get("category")
    if category is not None and any(s in category for s in ROLE_SUBSTRINGS.values()):
        yield {"name": record.get("entity"), "one": 1}


def role_outputs(record):
    """Row function: send the entity to each role output whose substring the category holds."""
    category = record.get("category")
    if category is None:
        return
    for role, sub in ROLE_SUBSTRINGS.items():
        if sub in category:
            yield role, {"entity": record.get("entity")}


def salary_partial(values: pd.Series):
    """Partial state of a mean: (exact integer sum, count) of the non-NULL values."""
    present = values.dropna()
    return int(sum(int(v) for v in present)), int(len(present))


def salary_merge(states):
    return sum(s for s, _ in states), sum(n for _, n in states)


def salary_finish(state):
    """The mean to nine decimals, halves away from zero; NULL for no values."""
    total, n = state
    if n == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return (Decimal(total) / Decimal(n)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)


def repair_batch(batch: pd.DataFrame, known: frozenset) -> pd.DataFrame:
    """Vectorised key repair: known keys stay, others are cut before the first ``-``."""
    cno = batch["cno"]
    found = cno.isin(known)
    cut = cno.str.split("-", n=1).str[0]
    return batch.assign(cno=np.where(found, cno, cut))[["sid", "cno", "grade"]]


def acting_pairs_by_row_function(nominations: DataFrame) -> DataFrame:
    return flat_map(nominations, acting_pair, "name string, one bigint")


def mean_salary_by_group_function(employees: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField("employed_at", T.LongType()),
                           T.StructField("mystery_field", T.DecimalType(38, 9))])
    return combine_per_key(employees, ["employed_at"], "salary", salary_partial, salary_merge, salary_finish, schema)


def repair_with_side_input(takes_temp: DataFrame, staged_class: DataFrame) -> DataFrame:
    """Repair keys with a user function that is given the staged courses listed for its batch."""
    return map_with_side_input(takes_temp, staged_class, "cno", "cno", repair_batch, "sid string, cno string, grade string")


def roles_by_multi_output(nominations: DataFrame) -> dict[str, DataFrame]:
    return multi_output(nominations, role_outputs, list(ROLE_SUBSTRINGS), "entity string")


def acting_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return acting_pairs_by_row_function(read_table_file(spark, data_dir, "nominations"))


def mean_salary_by_group_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_salary_by_group_function(read_table_file(spark, data_dir, "employees"))


def side_input_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    enrolments = read_table_file(spark, data_dir, "enrolments")
    raw_class = read_table_file(spark, data_dir, "class_offerings")
    return repair_with_side_input(stage_takes_temp(enrolments), stage_class(raw_class))


def multi_output_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs = roles_by_multi_output(read_table_file(spark, data_dir, "nominations"))
    frames = [df.select(F.lit(name).alias("output"), "entity") for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, frames)


# Expected-result SQL (DuckDB): what the user functions must return.
ACTING_PAIRS_SQL = """
SELECT entity AS name, CAST(1 AS BIGINT) AS one FROM nominations
WHERE contains(category, 'ACTOR') OR contains(category, 'ACTRESS')"""

ROLE_ENTITY_OUTPUTS_SQL = """
SELECT 'actor' AS output, entity FROM nominations WHERE contains(category, 'ACTOR')
UNION ALL
SELECT 'actress' AS output, entity FROM nominations WHERE contains(category, 'ACTRESS')"""
