"""The awards dataset: the nominations file as a typed table with its counts, and its comparison with other sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip, WHITESPACE_CLASS
from ..functions.unicode import canonical_text, nfc
from ..operators.compare import differing_copies
from ..operators.integrity import lookup_join
from ..session import stored, work_dir
from ..sources.catalog import create_dataset
from ..sources.tables import read_table_file, run_folder, write_table
from ..sources.text import split_lines
from ._datasets import fresh_dataset
from .awards import (
    acting_counts,
    AWARD_FIELDS,
    AWARD_LINES_CTE,
    COUNT_SCHEMA,
    define_nomination_view,
    ROLE_COUNT_SCHEMA,
    single_role_counts,
    SPELLED_ENTITY_SQL,
    title_sql,
)

AWARD_SCHEMA = "year bigint, category string, winner boolean, entity string"
MERGED_SCHEMA = ("year bigint, category string, entity string, winner boolean, disputed boolean, "
                 "file_copies bigint, table_copies bigint")


def typed_award_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)``: lines with four fields and a whole year as typed rows, and all other lines unchanged.

    ``winner`` is true for the text ``True``, false for ``False`` and else NULL;
    category and entity stay as written.
    """
    part = lambda name: F.get(F.col("_parts"), AWARD_FIELDS.index(name))
    year = F.when(part("year").rlike(r"^[0-9]+\z"), part("year").try_cast("bigint"))
    split = split_lines(lines.select("line")).withColumn(
        "_year", F.when(F.size("_parts") >= len(AWARD_FIELDS), year))
    winner = F.when(part("winner") == "True", True).when(part("winner") == "False", False)
    records = split.filter(F.col("_year").isNotNull()).select(
        F.col("_year").alias("year"), part("category").alias("category"), winner.alias("winner"), part("entity").alias("entity"))
    return records, split.filter(F.col("_year").isNull()).select("line")


def build_awards_dataset(spark: SparkSession, lines: DataFrame, dataset: str, rejects_dir: str) -> DataFrame:
    """Load nomination lines into ``dataset`` and build the count tables and the view from them.

    Writes ``Academy_Award`` and, from its stored rows, ``Nomination_Count``,
    ``Actor_Nominations`` and ``Actress_Nominations``, each replacing the rows of
    an earlier run, and defines the view ``oscar_nominations``.  Rejected lines
    are kept in a folder of ``rejects_dir`` named by the time of the run.
    Returns ``table_name, row_count, nominations``.
    """
    create_dataset(spark, dataset, if_not_exists=True)
    records, rejected = typed_award_lines(lines)
    rejected.write.parquet(f"{run_folder(rejects_dir)}/rejected_lines")
    awards = write_table(records, f"{dataset}.Academy_Award", AWARD_SCHEMA)
    define_nomination_view(spark, dataset)
    counts = {
        "Nomination_Count": write_table(acting_counts(awards), f"{dataset}.Nomination_Count", COUNT_SCHEMA),
        "Actor_Nominations": write_table(single_role_counts(awards, "actor"), f"{dataset}.Actor_Nominations", ROLE_COUNT_SCHEMA),
        "Actress_Nominations": write_table(single_role_counts(awards, "actress"), f"{dataset}.Actress_Nominations", ROLE_COUNT_SCHEMA),
    }
    rows = F.count(F.lit(1))
    report = [awards.agg(F.lit("Academy_Award").alias("table_name"), rows.alias("row_count"), rows.alias("nominations"))]
    report += [table.agg(F.lit(name).alias("table_name"), rows.alias("row_count"),
                         F.coalesce(F.sum(table.columns[1]), F.lit(0)).alias("nominations")) for name, table in counts.items()]
    return reduce(DataFrame.unionByName, report)


def reconcile_award_sources(lines: DataFrame, nominations: DataFrame) -> DataFrame:
    """Records that the nominations file and the table hold unequally often, with ``file_copies`` and ``table_copies``."""
    return differing_copies(typed_award_lines(lines)[0], nominations.select(*AWARD_FIELDS), "file_copies", "table_copies")


def merge_award_sources(lines: DataFrame, nominations: DataFrame, table: str, incomplete_dir: str) -> DataFrame:
    """Store every nomination of the file and the table once as ``table``, replacing its rows, and return it.

    A nomination is a year, a category and a nominee, whatever the nominee's
    spelling. ``entity`` is the spelling used most often in both sources, and the
    last in code-point order if several are. ``winner`` is what all rows that know
    it say, or NULL; ``disputed`` tells whether they differ. ``file_copies`` and
    ``table_copies`` count the rows of each source.

    Rows without a year, category or entity are kept unchanged in
    ``file_rows`` and ``table_rows`` of a folder of ``incomplete_dir`` named by
    the time of the run.
    """
    filled = lambda name: F.coalesce(strip(name) != "", F.lit(False))
    complete = F.col("year").isNotNull() & filled("category") & filled("entity")
    sources = {"file": typed_award_lines(lines)[0], "table": nominations}
    folder = run_folder(incomplete_dir)
    for name, rows in sources.items():
        rows.filter(~complete).write.parquet(f"{folder}/{name}_rows")
    copies = lambda name: F.sum((F.col("_source") == name).cast("bigint")).alias(f"{name}_copies")
    rows = reduce(DataFrame.union, [
        rows.filter(complete).select(*AWARD_FIELDS, F.lit(name).alias("_source")) for name, rows in sources.items()])
    winners = [F.min("winner").alias("_least"), F.max("winner").alias("_most")]
    counted = stored(rows.groupBy("year", "category", "entity").agg(*winners, copies("file"), copies("table")), "award-copies")

    texts = counted.groupBy("entity").agg(F.sum(F.col("file_copies") + F.col("table_copies")).alias("_rows"))
    texts = stored(texts.select("entity", "_rows", canonical_text("entity").alias("_name"), strip(nfc("entity")).alias("_spelling")), "spellings")
    spellings = texts.groupBy("_name", "_spelling").agg(F.sum("_rows").alias("_rows"))
    preferred = spellings.groupBy("_name").agg(F.max(F.struct("_rows", "_spelling"))["_spelling"].alias("_preferred"))
    named = lookup_join(texts.select("entity", "_name"), preferred, "_name", "_name").select("entity", "_preferred")

    merged = lookup_join(counted, named, "entity", "entity").groupBy("year", "category", F.col("_preferred").alias("entity")).agg(
        F.min("_least").alias("_least"), F.max("_most").alias("_most"), F.sum("file_copies").alias("file_copies"),
        F.sum("table_copies").alias("table_copies"))
    disputed = F.coalesce(F.col("_least") != F.col("_most"), F.lit(False))
    return write_table(merged.select("year", "category", "entity", F.when(~disputed, F.col("_most")).alias("winner"),
                                     disputed.alias("disputed"), "file_copies", "table_copies"), table, MERGED_SCHEMA)


def build_awards_dataset_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                             rejects_dir: str | None = None) -> DataFrame:
    """Build the awards dataset under the name ``dataset``, or under a new one."""
    return build_awards_dataset(spark, read_table_file(spark, data_dir, "award_lines"),
                                dataset or fresh_dataset(spark, "awards"), rejects_dir or work_dir(spark, "award-rejects"))


def reconcile_award_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_award_sources(read_table_file(spark, data_dir, "award_lines"), read_table_file(spark, data_dir, "nominations"))


def merge_award_sources_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                            incomplete_dir: str | None = None) -> DataFrame:
    """Merge both sources into the table ``Merged_Award`` of ``dataset``, or of a new one."""
    return merge_award_sources(read_table_file(spark, data_dir, "award_lines"), read_table_file(spark, data_dir, "nominations"),
                               f"{dataset or fresh_dataset(spark, 'awards')}.Merged_Award",
                               incomplete_dir or work_dir(spark, "incomplete-awards"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over tables named ``award_lines`` and ``nominations``.
# ---------------------------------------------------------------------------

_AWARDS_CTE = f"""WITH {AWARD_LINES_CTE},
awards AS (
  SELECT try_cast(year AS BIGINT) AS year, category,
         CASE winner WHEN 'True' THEN true WHEN 'False' THEN false END AS winner, entity
  FROM parsed WHERE regexp_full_match(year, '[0-9]+') AND try_cast(year AS BIGINT) IS NOT NULL)"""


def _role_sql(role: str) -> str:
    return f"SELECT {title_sql('entity')} AS name, count(*) AS n FROM awards WHERE contains(category, '{role}') GROUP BY name"


AWARDS_DATASET_SQL = f"""{_AWARDS_CTE}
SELECT 'Academy_Award' AS table_name, count(*) AS row_count, count(*) AS nominations FROM awards
UNION ALL SELECT 'Nomination_Count', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT entity, count(*) AS n FROM awards WHERE contains(category, 'ACTOR') OR contains(category, 'ACTRESS') GROUP BY entity)
UNION ALL SELECT 'Actor_Nominations', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM ({_role_sql('ACTOR')})
UNION ALL SELECT 'Actress_Nominations', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM ({_role_sql('ACTRESS')})"""

AWARD_SOURCE_DIFFERENCES_SQL = f"""{_AWARDS_CTE}
SELECT year, category, winner, entity, CAST(sum(f) AS BIGINT) AS file_copies, CAST(sum(t) AS BIGINT) AS table_copies FROM (
  SELECT *, 1 AS f, 0 AS t FROM awards UNION ALL SELECT year, category, winner, entity, 0, 1 FROM nominations)
GROUP BY year, category, winner, entity HAVING sum(f) <> sum(t)"""


_FILLED = " AND ".join(f"regexp_replace({column}, '{WHITESPACE_CLASS}', '', 'g') <> ''" for column in ("category", "entity"))

MERGED_AWARDS_SQL = f"""{_AWARDS_CTE},
complete AS (
  SELECT *, {SPELLED_ENTITY_SQL} AS spelling FROM (
    SELECT year, category, winner, entity, 1 AS f, 0 AS t FROM awards
    UNION ALL SELECT year, category, winner, entity, 0, 1 FROM nominations)
  WHERE year IS NOT NULL AND {_FILLED}),
preferred AS (
  SELECT lower(spelling) AS name, spelling FROM complete GROUP BY spelling
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling DESC) = 1)
SELECT year, category, p.spelling AS entity, CASE WHEN min(winner) = max(winner) THEN max(winner) END AS winner,
       coalesce(min(winner) <> max(winner), false) AS disputed,
       CAST(sum(f) AS BIGINT) AS file_copies, CAST(sum(t) AS BIGINT) AS table_copies
FROM complete c JOIN preferred p ON lower(c.spelling) = p.name GROUP BY year, category, p.spelling"""
