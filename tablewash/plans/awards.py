"""Award-nomination jobs: counts per nominee, role routing, views and checks.

Two inputs describe the same records:

* ``award_lines`` -- the raw tab-separated nominations file, one row per
  line (``year<TAB>category<TAB>winner<TAB>entity``), dirty as exported;
* ``nominations`` -- the same kind of record as a typed table
  (``year BIGINT, category STRING, winner BOOLEAN, entity STRING``).

A nomination is *acting* when its category contains ``ACTOR`` or
``ACTRESS`` (case-sensitive); the two roles are tested independently, so
``ACTOR OR ACTRESS`` belongs to both.  Names are never folded unless a job
says so.

Each job is a function of DataFrames; the ``*_job(spark, data_dir)``
functions at the end read the tables from a folder of Parquet files, write
what the job stores, and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import contains_any, title_case, WHITESPACE_CLASS
from ..functions.unicode import canonical_text
from ..operators.aggregate import group_values, top_n_per_group
from ..operators.reshape import key_by
from ..operators.routing import tag_rows
from ..operators.sketches import heavy_hitters
from ..session import stored, work_dir
from ..sources.catalog import create_view, register_file_table
from ..sources.tables import read_table_file, run_folder, snapshot, write_table
from ..sources.text import parse_delimited, read_json_lines, split_lines, write_lines
from ._datasets import fresh_dataset

# Field names of a nominations line, in file order.
AWARD_FIELDS = ["year", "category", "winner", "entity"]

# Category substrings that mark a role; a category may contain both.
ROLE_SUBSTRINGS = {"actor": "ACTOR", "actress": "ACTRESS"}

# The seven categories of the nomination-count view, matched exactly.
VIEW_CATEGORIES = [
    "ACTOR IN A LEADING ROLE",
    "ACTOR IN A SUPPORTING ROLE",
    "ACTRESS",
    "ACTRESS IN A LEADING ROLE",
    "ACTRESS IN A SUPPORTING ROLE",
    "DIRECTING (Comedy Picture)",
    "DIRECTING (Dramatic Picture)",
]

COUNT_SCHEMA = "name string, count bigint"
ROLE_COUNT_SCHEMA = "name string, nominations bigint"


def is_acting(category: Column | str = "category") -> Column:
    """True when the category mentions an actor or an actress (NULL is not acting)."""
    return contains_any(category, ROLE_SUBSTRINGS.values())


def role_conditions(category: str = "category") -> dict[str, Column]:
    return {role: contains_any(category, [sub]) for role, sub in ROLE_SUBSTRINGS.items()}


# ---------------------------------------------------------------------------
# Parsing the raw file
# ---------------------------------------------------------------------------

def parse_award_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(parsed, malformed)``: four text fields per well-formed line, and the
    lines with fewer than four fields together with their field count."""
    return parse_delimited(lines, AWARD_FIELDS, "\t", line_col)


def malformed_award_lines(lines: DataFrame) -> DataFrame:
    """Lines that give fewer than four fields: ``line, fields``."""
    return parse_award_lines(lines)[1]


# ---------------------------------------------------------------------------
# Acting counts
# ---------------------------------------------------------------------------

def acting_rows(rows: DataFrame) -> DataFrame:
    """Rows whose category mentions an actor or actress, each row once."""
    return rows.filter(is_acting("category"))


def acting_counts(rows: DataFrame) -> DataFrame:
    """``name, count``: acting rows per entity text as given (NULL is one name)."""
    return (acting_rows(rows).groupBy(F.col("entity").alias("name"))
            .agg(F.count(F.lit(1)).alias("count")))


def tagged_role_rows(rows: DataFrame) -> DataFrame:
    """Each row once per role whose test it meets, with a ``role`` column."""
    return tag_rows(rows, role_conditions(), "role")


def _retitle(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Re-key per-text counts by title case and add them up.

    Counting per raw text first (a partial aggregate) means title case, an
    interpreted expression, runs once per distinct text, not once per line.
    """
    titled = counts.withColumn("name", title_case("name"))
    return titled.groupBy(*keys).agg(F.sum("nominations").alias("nominations"))


def role_counts(parsed: DataFrame, title: bool = False) -> DataFrame:
    """``role, name, nominations`` in one pass over the rows.

    With ``title`` the entity is title-cased, which merges spellings that
    differ only in letter case.
    """
    tagged = tag_rows(parsed.select(F.col("entity").alias("name"), "category"), role_conditions(), "role")
    counts = tagged.groupBy("role", "name").agg(F.count(F.lit(1)).alias("nominations"))
    return _retitle(counts, ["role", "name"]) if title else counts


def single_role_counts(parsed: DataFrame, role: str, title: bool = True) -> DataFrame:
    """``name, nominations`` for one role only."""
    rows = parsed.filter(contains_any("category", [ROLE_SUBSTRINGS[role]]))
    counts = rows.groupBy(F.col("entity").alias("name")).agg(F.count(F.lit(1)).alias("nominations"))
    return _retitle(counts, ["name"]) if title else counts


# ---------------------------------------------------------------------------
# Reports over the nominations table
# ---------------------------------------------------------------------------

def nominations_per_year_category(nominations: DataFrame) -> DataFrame:
    return nominations.groupBy("year", "category").agg(
        F.count(F.lit(1)).alias("nominations"),
        F.count_if(F.coalesce(F.col("winner"), F.lit(False))).alias("wins"),
    )


def entity_nomination_record(nominations: DataFrame) -> DataFrame:
    """Per entity: nominations, wins, first and last year, distinct categories.

    Aggregated in two levels -- (entity, category), then entity -- so the
    distinct category count needs no separate distinct shuffle.
    """
    per_category = (nominations.filter(F.col("entity").isNotNull())
                    .groupBy("entity", "category").agg(
                        F.count(F.lit(1)).alias("n"),
                        F.count_if(F.coalesce(F.col("winner"), F.lit(False))).alias("w"),
                        F.min("year").alias("y0"), F.max("year").alias("y1")))
    return per_category.groupBy("entity").agg(
        F.sum("n").alias("nominations"),
        F.sum("w").alias("wins"),
        F.min("y0").alias("first_year"),
        F.max("y1").alias("last_year"),
        F.count("category").alias("categories"),
    )


def top_nominees_per_category(nominations: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most nominated entities per category, ties at the cut kept."""
    counts = (nominations.filter(F.col("category").isNotNull() & F.col("entity").isNotNull())
              .groupBy("category", "entity").agg(F.count(F.lit(1)).alias("nominations")))
    return top_n_per_group(stored(counts, "nominee-counts"), ["category"], "nominations", n)


def entity_spelling_variants(nominations: DataFrame) -> DataFrame:
    """Entity texts that differ only in case, outer spaces or Unicode composition.

    Rows are first reduced to one row per distinct text (with its row count),
    so the Python step (NFC, trim, Unicode lower case) runs once per
    spelling, not once per nomination.
    """
    texts = (nominations.filter(F.col("entity").isNotNull())
             .groupBy("entity").agg(F.count(F.lit(1)).alias("n")))
    canon = texts.withColumn("canonical", canonical_text("entity"))
    grouped = canon.groupBy("canonical").agg(
        F.array_sort(F.collect_list("entity")).alias("variants"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").alias("nominations"),
    )
    return grouped.filter(F.col("n_variants") >= 2)


def acting_nominations_per_year(nominations: DataFrame) -> DataFrame:
    """Per (year, role): rows and distinct non-NULL entities (two-level aggregate)."""
    tagged = tag_rows(nominations.select("year", "category", "entity"), role_conditions(), "role")
    per_entity = tagged.groupBy("year", "role", "entity").agg(F.count(F.lit(1)).alias("n"))
    return per_entity.groupBy("year", "role").agg(
        F.sum("n").alias("nominations"), F.count("entity").alias("distinct_entities"))


def winner_count_anomalies(nominations: DataFrame) -> DataFrame:
    """(year, category) groups without exactly one winner; repeated rows count once."""
    distinct = nominations.filter(F.col("category").isNotNull()).distinct()
    counts = distinct.groupBy("year", "category").agg(
        F.count_if(F.coalesce(F.col("winner"), F.lit(False))).alias("winners"),
        F.count_if(F.col("winner").isNull()).alias("unknown"),
    )
    return counts.filter(F.col("winners") != 1)


def multi_winners(nominations: DataFrame) -> DataFrame:
    """Acting entities with two or more distinct winning rows, and their years."""
    wins = (nominations.filter(is_acting("category") & F.col("winner")
                               & F.col("entity").isNotNull()).distinct())
    grouped = wins.groupBy("entity").agg(
        F.count(F.lit(1)).alias("wins"),
        F.transform(F.array_sort(F.collect_list(F.struct("year"))), lambda s: s["year"]).alias("years"),
    )
    return grouped.filter(F.col("wins") >= 2)


def entities_in_both_roles(nominations: DataFrame) -> DataFrame:
    roles = role_conditions()
    counts = nominations.filter(F.col("entity").isNotNull()).groupBy("entity").agg(
        F.count_if(roles["actor"]).alias("actor_rows"),
        F.count_if(roles["actress"]).alias("actress_rows"),
    )
    return counts.filter((F.col("actor_rows") > 0) & (F.col("actress_rows") > 0))


def entity_nomination_groups(nominations: DataFrame) -> DataFrame:
    """Every nomination of each entity as one sorted list of (year, category, winner)."""
    grouped = group_values(nominations, ["entity"], ["year", "category", "winner"], "nominations", "n")
    return grouped.select("entity", "nominations", F.col("n").cast("bigint").alias("n"))


def nomination_totals(nominations: DataFrame) -> DataFrame:
    """One row: all rows, acting rows and winning rows."""
    return nominations.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(is_acting("category")).alias("acting_rows"),
        F.count_if(F.coalesce(F.col("winner"), F.lit(False))).alias("winners"),
    )


def category_counts(nominations: DataFrame) -> DataFrame:
    per_entity = nominations.groupBy("category", "entity").agg(F.count(F.lit(1)).alias("n"))
    return per_entity.groupBy("category").agg(F.sum("n").alias("rows"), F.count("entity").alias("entities"))


def title_cased_entities(nominations: DataFrame) -> DataFrame:
    distinct = nominations.select("entity").filter(F.col("entity").isNotNull()).distinct()
    return distinct.select("entity", title_case("entity").alias("title"))


def category_year_gaps(nominations: DataFrame) -> DataFrame:
    """``category, first_missing, last_missing``: ranges of years between two
    nominated years of a category in which it has none, a sign of a missing
    section of an export.

    Each distinct year is compared with the category's next one, so a wildly
    mistyped year gives one long range.
    """
    present = (nominations.filter(F.col("category").isNotNull() & F.col("year").isNotNull())
               .select("category", "year").distinct())
    following = F.lead("year").over(Window.partitionBy("category").orderBy("year"))
    return (present.withColumn("_next", following).filter(F.col("_next") - 1 > F.col("year"))
            .select("category", (F.col("year") + 1).alias("first_missing"), (F.col("_next") - 1).alias("last_missing")))


def nominee_category_switches(nominations: DataFrame) -> DataFrame:
    """``entity, previous_year, year, from_side, to_side``: each time a
    nominee's nominations move between acting and other categories.

    A nominee's year is on the ``acting`` side when all its nominations that
    year are in acting categories, ``other`` when none are, and ``both`` when
    they are mixed; a switch is a year whose side differs from the nominee's
    previous nominated year.  Rows with no entity, year or category are left
    out.  Rows are first reduced to one per (entity, year) with a partial
    aggregate, so the per-nominee window holds at most one row per year even
    for a nominee with a large share of all rows.
    """
    per_year = (nominations
                .filter(F.col("entity").isNotNull() & F.col("year").isNotNull()
                        & F.col("category").isNotNull())
                .groupBy("entity", "year")
                .agg(F.bool_and(is_acting("category")).alias("all_acting"),
                     F.bool_or(is_acting("category")).alias("any_acting")))
    side = (F.when(F.col("all_acting"), "acting")
            .when(F.col("any_acting"), "both").otherwise("other"))
    by_year = Window.partitionBy("entity").orderBy("year")
    sided = per_year.select("entity", "year", side.alias("to_side"))
    lagged = sided.select("entity",
                          F.lag("year").over(by_year).alias("previous_year"),
                          "year",
                          F.lag("to_side").over(by_year).alias("from_side"),
                          "to_side")
    return lagged.filter(F.col("from_side").isNotNull() & (F.col("from_side") != F.col("to_side")))


def frequent_acting_nominees(nominations: DataFrame, support: float = 0.001,
                             error: float = 0.0001) -> DataFrame:
    """Acting entities holding at least ``support`` of the acting rows.

    One Misra-Gries pass (see :func:`tablewash.operators.heavy_hitters`):
    counts are never over-estimated and lose at most ``error`` times the
    number of acting rows; nothing below ``support - error`` is returned.
    """
    acting = acting_rows(nominations).select("entity")
    found = heavy_hitters(acting, "entity", support, error, "approx_nominations")
    return found.select("entity", F.col("approx_nominations").cast("bigint"))


def duplicate_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct line texts occurring at least twice, with their number of copies."""
    counts = lines.groupBy(line_col).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") >= 2)


# Lines per chunk when looking for late lines.  A chunk is the unit of the
# per-row running maximum; the chunk summary (one row per chunk) is the
# only part computed in a single task.
LATE_LINE_CHUNK = 1 << 20


def late_lines(positioned: DataFrame, chunk_rows: int = LATE_LINE_CHUNK) -> DataFrame:
    """Lines whose year is earlier than a year seen before them in file order.

    ``positioned`` holds ``line``, ``file`` (file path) and ``row_index``
    (position in the file).  Only well-formed lines with an integer year
    take part.  Returns ``line_number`` (1-based over the files in path
    order), ``line``, ``year`` and ``latest_earlier_year``, the largest year
    on any earlier line.

    The running maximum is computed in two levels so no task sees the whole
    file: a per-chunk summary (small, one row per chunk, with the file's line
    offset folded in) gives the maximum year before each chunk, and a window
    within each chunk gives the maximum before each line of it.  The only
    join of line rows is on (file, chunk), so no key holds more than
    ``chunk_rows`` lines.
    """
    split = split_lines(positioned.select("line", "file", "row_index"))
    well_formed = F.size("_parts") >= len(AWARD_FIELDS)
    lines = split.select(
        "line", "file", "row_index",
        F.when(well_formed, F.get(F.col("_parts"), 0).try_cast("bigint")).alias("year"),
        (F.col("row_index") / F.lit(chunk_rows)).cast("bigint").alias("chunk"))
    # Small tables: one row per chunk, then one per file.
    chunks = lines.groupBy("file", "chunk").agg(F.max("year").alias("chunk_max"),
                                               F.max("row_index").alias("last_index"))
    files = chunks.groupBy("file").agg((F.max("last_index") + 1).alias("n_lines"))
    offsets = files.select("file", F.coalesce(F.sum("n_lines").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    chunk_info = chunks.join(offsets, "file").select(
        "file", "chunk", "offset",
        F.max("chunk_max").over(Window.orderBy("file", "chunk")
                                .rowsBetween(Window.unboundedPreceding, -1)).alias("max_before_chunk"))
    # The large side: a running maximum within each chunk (bounded by chunk_rows).
    within = Window.partitionBy("file", "chunk").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    running = lines.filter(F.col("year").isNotNull()).withColumn("max_in_chunk", F.max("year").over(within))
    joined = running.join(chunk_info, ["file", "chunk"])
    latest = F.greatest(F.col("max_in_chunk"), F.col("max_before_chunk"))
    return (joined.withColumn("latest_earlier_year", latest)
            .filter(F.col("year") < F.col("latest_earlier_year"))
            .select((F.col("offset") + F.col("row_index") + 1).alias("line_number"),
                    "line", "year", "latest_earlier_year"))


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables
# ---------------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "award_lines")


def _nominations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "nominations")


def _set_aside(malformed: DataFrame, out_dir: str) -> None:
    malformed.write.mode("errorifexists").parquet(f"{out_dir}/malformed")


def acting_counts_from_file_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Acting nominations per name from the raw file, written as text lines.

    Malformed lines are stored under ``out_dir/malformed``; the counts are
    written as JSON lines under ``out_dir/counts`` and the stored lines are
    read back as the result.
    """
    out_dir = out_dir or work_dir(spark, "acting-counts-from-file")
    parsed, malformed = parse_award_lines(_lines(spark, data_dir))
    _set_aside(malformed, out_dir)
    write_lines(acting_counts(parsed), f"{out_dir}/counts")
    return read_json_lines(spark, f"{out_dir}/counts", COUNT_SCHEMA)


def parsed_award_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed four-field rows; malformed lines are stored aside under ``out_dir``."""
    out_dir = out_dir or work_dir(spark, "parsed-award-lines")
    parsed, malformed = parse_award_lines(_lines(spark, data_dir))
    _set_aside(malformed, out_dir)
    return parsed


def malformed_award_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_award_lines(_lines(spark, data_dir))


def acting_counts_table_job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Acting counts per entity from the table, stored as ``Nomination_Count``."""
    dataset = dataset or fresh_dataset(spark, "oscars")
    counts = acting_counts(_nominations(spark, data_dir))
    return write_table(counts, f"{dataset}.Nomination_Count", COUNT_SCHEMA)


def acting_counts_with_snapshots_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                                     dump_dir: str | None = None) -> DataFrame:
    """Acting counts with every intermediate stage dumped under one run folder.

    Stages: the rows read, the acting ``(entity, 1)`` pairs, the pairs laid
    out grouped by entity, and the counts.  Each later stage continues from
    the stored copy of the one before, so the dumps are exactly what was
    counted.  The grouped layout is a range partitioning on (entity, row
    id): each group is contiguous yet a huge group spans several files.
    """
    dataset = dataset or fresh_dataset(spark, "oscars")
    run_dir = run_folder(dump_dir or work_dir(spark, "nomination-stages"))
    rows = snapshot(_nominations(spark, data_dir), run_dir, "rows_read")
    pairs = snapshot(key_by(acting_rows(rows), "entity", value_name="one")
                     .withColumnRenamed("entity", "name"), run_dir, "acting_pairs")
    grouped = (pairs.withColumn("_seq", F.monotonically_increasing_id())
               .repartitionByRange("name", "_seq").sortWithinPartitions("name", "_seq").drop("_seq"))
    grouped = snapshot(grouped, run_dir, "grouped_pairs")
    counts = snapshot(grouped.groupBy("name").agg(F.count(F.lit(1)).alias("count")), run_dir, "counts")
    return write_table(counts, f"{dataset}.Nomination_Count", COUNT_SCHEMA)


def _single_role_job(spark: SparkSession, data_dir: str, role: str, table: str, dataset: str | None,
                     out_dir: str | None) -> DataFrame:
    dataset = dataset or fresh_dataset(spark, "oscars")
    out_dir = out_dir or work_dir(spark, f"{role}-nominations")
    parsed, malformed = parse_award_lines(_lines(spark, data_dir))
    _set_aside(malformed, out_dir)
    return write_table(single_role_counts(parsed, role, title=True), f"{dataset}.{table}", ROLE_COUNT_SCHEMA)


def actor_nominations_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Actor nominations per title-cased name, stored as ``Actor_Nominations``."""
    return _single_role_job(spark, data_dir, "actor", "Actor_Nominations", dataset, out_dir)


def actress_nominations_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Actress nominations per title-cased name, stored as ``Actress_Nominations``."""
    return _single_role_job(spark, data_dir, "actress", "Actress_Nominations", dataset, out_dir)


def role_counts_as_given_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Actor and actress counts with names as written, one pass, two tables.

    The roles are counted together in one aggregation; the small result is
    checkpointed so the two table writes do not recount the file.
    """
    dataset = dataset or fresh_dataset(spark, "oscars")
    out_dir = out_dir or work_dir(spark, "role-nominations")
    parsed, malformed = parse_award_lines(_lines(spark, data_dir))
    _set_aside(malformed, out_dir)
    counts = role_counts(parsed, title=False).checkpoint(eager=True)
    actor = write_table(counts.filter(F.col("role") == "actor").drop("role"),
                        f"{dataset}.Actor_Nominations", ROLE_COUNT_SCHEMA)
    actress = write_table(counts.filter(F.col("role") == "actress").drop("role"),
                          f"{dataset}.Actress_Nominations", ROLE_COUNT_SCHEMA)
    return (actor.select(F.lit("actor").alias("role"), "name", "nominations")
            .unionByName(actress.select(F.lit("actress").alias("role"), "name", "nominations")))


def define_nomination_view(spark: SparkSession, dataset: str) -> DataFrame:
    """The view ``oscar_nominations`` over the table ``Academy_Award`` of ``dataset``."""
    categories = ", ".join("'" + c.replace("'", "''") + "'" for c in VIEW_CATEGORIES)
    return create_view(spark, f"{dataset}.oscar_nominations", f"""
        SELECT entity, count(*) AS nomination_count
        FROM {dataset}.Academy_Award
        WHERE category IN ({categories})
        GROUP BY entity
        ORDER BY nomination_count DESC""")


def nomination_view_job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Names the nominations files as a table and defines the count view over it."""
    dataset = dataset or fresh_dataset(spark, "oscars")
    register_file_table(spark, f"{dataset}.Academy_Award", f"{data_dir.rstrip('/')}/nominations.parquet")
    return define_nomination_view(spark, dataset)


def late_award_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = spark.read.parquet(f"{data_dir.rstrip('/')}/award_lines.parquet").select(
        "line", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"))
    return late_lines(lines)


def duplicate_award_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_lines(_lines(spark, data_dir))


def _on_nominations(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_nominations(spark, data_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"``{fn.__name__}`` over the ``nominations`` table in ``data_dir``."
    return job


nominations_per_year_category_job = _on_nominations(nominations_per_year_category)
entity_nomination_record_job = _on_nominations(entity_nomination_record)
top_nominees_per_category_job = _on_nominations(top_nominees_per_category)
entity_spelling_variants_job = _on_nominations(entity_spelling_variants)
acting_nominations_per_year_job = _on_nominations(acting_nominations_per_year)
winner_count_anomalies_job = _on_nominations(winner_count_anomalies)
multi_winners_job = _on_nominations(multi_winners)
frequent_acting_nominees_job = _on_nominations(frequent_acting_nominees)
entities_in_both_roles_job = _on_nominations(entities_in_both_roles)
entity_nomination_groups_job = _on_nominations(entity_nomination_groups)
nomination_totals_job = _on_nominations(nomination_totals)
category_counts_job = _on_nominations(category_counts)
title_cased_entities_job = _on_nominations(title_cased_entities)
category_year_gaps_job = _on_nominations(category_year_gaps)
nominee_category_switches_job = _on_nominations(nominee_category_switches)
acting_rows_job = _on_nominations(acting_rows)
tagged_role_rows_job = _on_nominations(tagged_role_rows)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns, over tables named
# ``award_lines`` and ``nominations``.  Tests compare the jobs with these.
# ---------------------------------------------------------------------------

_WS = WHITESPACE_CLASS
_IS_ACTING = "(contains(category, 'ACTOR') OR contains(category, 'ACTRESS'))"
SPELLED_ENTITY_SQL = f"regexp_replace(nfc_normalize(entity), '^{_WS}+|{_WS}+$', '', 'g')"
CANONICAL_ENTITY_SQL = f"lower({SPELLED_ENTITY_SQL})"


def title_sql(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda r: upper(r[1]) || lower(r[2:])), '')")


AWARD_LINES_CTE = f"""
split AS (
  SELECT line, string_split(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), chr(9)) AS parts
  FROM award_lines),
parsed AS (
  SELECT parts[1] AS year, parts[2] AS category, parts[3] AS winner, parts[4] AS entity
  FROM split WHERE len(parts) >= 4)"""

ACTING_COUNTS_FROM_LINES_SQL = f"""
WITH {AWARD_LINES_CTE}
SELECT entity AS name, count(*) AS count FROM parsed WHERE {_IS_ACTING} GROUP BY entity"""

PARSED_AWARD_LINES_SQL = f"WITH {AWARD_LINES_CTE} SELECT year, category, winner, entity FROM parsed"

MALFORMED_AWARD_LINES_SQL = f"""
WITH {AWARD_LINES_CTE}
SELECT line, CAST(len(parts) AS INTEGER) AS fields FROM split WHERE len(parts) < 4"""

ACTING_COUNTS_FROM_TABLE_SQL = f"""
SELECT entity AS name, count(*) AS count FROM nominations WHERE {_IS_ACTING} GROUP BY entity"""

ACTOR_COUNTS_TITLE_CASED_SQL = f"""
WITH {AWARD_LINES_CTE}
SELECT {title_sql('entity')} AS name, count(*) AS nominations
FROM parsed WHERE contains(category, 'ACTOR') GROUP BY 1"""

ACTRESS_COUNTS_TITLE_CASED_SQL = f"""
WITH {AWARD_LINES_CTE}
SELECT {title_sql('entity')} AS name, count(*) AS nominations
FROM parsed WHERE contains(category, 'ACTRESS') GROUP BY 1"""

ROLE_COUNTS_AS_GIVEN_SQL = f"""
WITH {AWARD_LINES_CTE}
SELECT 'actor' AS role, entity AS name, count(*) AS nominations
FROM parsed WHERE contains(category, 'ACTOR') GROUP BY entity
UNION ALL
SELECT 'actress' AS role, entity AS name, count(*) AS nominations
FROM parsed WHERE contains(category, 'ACTRESS') GROUP BY entity"""

SEVEN_CATEGORY_COUNTS_SQL = """
SELECT entity, count(*) AS nomination_count FROM nominations
WHERE category IN ('ACTOR IN A LEADING ROLE', 'ACTOR IN A SUPPORTING ROLE', 'ACTRESS',
                   'ACTRESS IN A LEADING ROLE', 'ACTRESS IN A SUPPORTING ROLE',
                   'DIRECTING (Comedy Picture)', 'DIRECTING (Dramatic Picture)')
GROUP BY entity ORDER BY nomination_count DESC"""

NOMINATIONS_PER_YEAR_CATEGORY_SQL = """
SELECT year, category, count(*) AS nominations, count(*) FILTER (WHERE winner) AS wins
FROM nominations GROUP BY year, category"""

ENTITY_NOMINATION_RECORD_SQL = """
SELECT entity, count(*) AS nominations, count(*) FILTER (WHERE winner) AS wins,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT category) AS categories
FROM nominations WHERE entity IS NOT NULL GROUP BY entity"""

TOP_NOMINEES_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT category, entity, nominations,
         CAST(rank() OVER (PARTITION BY category ORDER BY nominations DESC) AS INTEGER) AS rank
  FROM (SELECT category, entity, count(*) AS nominations FROM nominations
        WHERE category IS NOT NULL AND entity IS NOT NULL GROUP BY category, entity))
WHERE rank <= 10"""

ENTITY_SPELLING_VARIANTS_SQL = f"""
WITH texts AS (
  SELECT entity, count(*) AS n FROM nominations WHERE entity IS NOT NULL GROUP BY entity),
canon AS (
  SELECT {CANONICAL_ENTITY_SQL} AS canonical, entity, n
  FROM texts)
SELECT canonical, list_sort(list(entity)) AS variants, count(*) AS n_variants,
       CAST(sum(n) AS BIGINT) AS nominations
FROM canon GROUP BY canonical HAVING count(*) >= 2"""

ACTING_NOMINATIONS_PER_YEAR_SQL = """
SELECT year, 'actor' AS role, count(*) AS nominations, count(DISTINCT entity) AS distinct_entities
FROM nominations WHERE contains(category, 'ACTOR') GROUP BY year
UNION ALL
SELECT year, 'actress' AS role, count(*) AS nominations, count(DISTINCT entity) AS distinct_entities
FROM nominations WHERE contains(category, 'ACTRESS') GROUP BY year"""

WINNER_COUNT_ANOMALIES_SQL = """
SELECT year, category, count(*) FILTER (WHERE winner) AS winners,
       count(*) FILTER (WHERE winner IS NULL) AS unknown
FROM (SELECT DISTINCT * FROM nominations WHERE category IS NOT NULL)
GROUP BY year, category HAVING count(*) FILTER (WHERE winner) <> 1"""

MULTI_WINNERS_SQL = f"""
SELECT entity, count(*) AS wins, list(year ORDER BY year NULLS FIRST) AS years
FROM (SELECT DISTINCT * FROM nominations WHERE {_IS_ACTING} AND winner AND entity IS NOT NULL)
GROUP BY entity HAVING count(*) >= 2"""

DUPLICATE_AWARD_LINES_SQL = """
SELECT line, count(*) AS copies FROM award_lines GROUP BY line HAVING count(*) >= 2"""

ENTITIES_IN_BOTH_ROLES_SQL = """
SELECT entity, count(*) FILTER (WHERE contains(category, 'ACTOR')) AS actor_rows,
       count(*) FILTER (WHERE contains(category, 'ACTRESS')) AS actress_rows
FROM nominations WHERE entity IS NOT NULL GROUP BY entity
HAVING count(*) FILTER (WHERE contains(category, 'ACTOR')) > 0
   AND count(*) FILTER (WHERE contains(category, 'ACTRESS')) > 0"""

ENTITY_NOMINATION_GROUPS_SQL = """
SELECT entity,
       list({'year': year, 'category': category, 'winner': winner}
            ORDER BY year NULLS FIRST, category NULLS FIRST, winner NULLS FIRST) AS nominations,
       count(*) AS n
FROM nominations GROUP BY entity"""

NOMINATION_TOTALS_SQL = f"""
SELECT count(*) AS all_rows, count(*) FILTER (WHERE {_IS_ACTING}) AS acting_rows,
       count(*) FILTER (WHERE winner) AS winners
FROM nominations"""

CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS rows, count(DISTINCT entity) AS entities FROM nominations GROUP BY category"""

TITLE_CASED_ENTITIES_SQL = f"""
SELECT entity, {title_sql('entity')} AS title
FROM (SELECT DISTINCT entity FROM nominations WHERE entity IS NOT NULL)"""

ACTING_ROWS_SQL = f"SELECT * FROM nominations WHERE {_IS_ACTING}"

TAGGED_ROLE_ROWS_SQL = """
SELECT *, 'actor' AS role FROM nominations WHERE contains(category, 'ACTOR')
UNION ALL
SELECT *, 'actress' AS role FROM nominations WHERE contains(category, 'ACTRESS')"""

CATEGORY_YEAR_GAPS_SQL = """
WITH present AS (
  SELECT DISTINCT category, year FROM nominations WHERE category IS NOT NULL AND year IS NOT NULL)
SELECT a.category, a.year + 1 AS first_missing, min(b.year) - 1 AS last_missing
FROM present a JOIN present b ON a.category = b.category AND b.year > a.year
GROUP BY a.category, a.year HAVING min(b.year) > a.year + 1"""

NOMINEE_CATEGORY_SWITCHES_SQL = f"""
WITH per_year AS (
  SELECT entity, year, bool_and({_IS_ACTING}) AS all_acting, bool_or({_IS_ACTING}) AS any_acting
  FROM nominations WHERE entity IS NOT NULL AND year IS NOT NULL AND category IS NOT NULL
  GROUP BY entity, year),
sided AS (
  SELECT entity, year,
         CASE WHEN all_acting THEN 'acting' WHEN any_acting THEN 'both' ELSE 'other' END AS side
  FROM per_year),
lagged AS (
  SELECT entity, lag(year) OVER (PARTITION BY entity ORDER BY year) AS previous_year, year,
         lag(side) OVER (PARTITION BY entity ORDER BY year) AS from_side, side AS to_side
  FROM sided)
SELECT entity, previous_year, year, from_side, to_side FROM lagged
WHERE from_side IS NOT NULL AND from_side <> to_side"""
