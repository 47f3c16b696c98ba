"""Jobs that check and load the CSV drops into the stored star.

Dimension drops are merged first (stored rows win, new ids take the name
of their first line); an id that is not an integer fails the whole load
before anything is written.  Fact drops are then decided line by line in
one set computation (see :mod:`cropstar.operators.load`).  All four tables
get new versions, for which only new or changed rows of the facts are
written; inputs stay as they are.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cropstar.operators import load as ld
from cropstar.operators.changes import compare_versions, files_with_keys, rows_in_files
from cropstar.sources.csv import read_csv_by_header
from cropstar.sources.tables import (next_version, read_version, write_counted_version, write_report,
                                     write_version)
from cropstar.star import (DIMENSIONS, FACT_COLUMNS, FACT_CSV_COLUMNS, FACT_KEY, FACT_TABLE,
                           RECORD_COLUMNS, Star, save_star)

FACT_DROP_TABLE = "farm_data_table"


def stored_drops(star: Star) -> dict[str, DataFrame]:
    """The CSV drops that are kept as tables of the star, by table name."""
    return {name: star.table(name) for name in [FACT_DROP_TABLE, *[d.drop_table for d in DIMENSIONS]]}


def merged_dimensions(star: Star, drops: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Next state of the three dimensions; raises before any write on a bad id."""
    ld.check_dimension_drops({d.label: drops[d.drop_table] for d in DIMENSIONS})
    return {d.label: ld.merge_dimension(star.dimension(d), drops[d.drop_table], d) for d in DIMENSIONS}


def write_dimensions(dims: dict[str, DataFrame]) -> dict[str, str]:
    return {d.label: write_version(dims[d.label], d.table, sort_by=[d.key]) for d in DIMENSIONS}


def write_counted_dimensions(dims: dict[str, DataFrame]) -> tuple[dict[str, str], dict[str, int]]:
    paths, counts = {}, {}
    for d in DIMENSIONS:
        paths[d.label], counts[d.label] = write_counted_version(dims[d.label], d.table, sort_by=[d.key])
    return paths, counts


def dimensions_as_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [read_version(spark, paths[d.label]).select(
        F.lit(d.label).alias("dimension"), F.col(d.key).alias("id"), F.col(d.name).alias("name"))
        for d in DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class StarLoad:
    star: str                       # the star after the load, for any job's ``tables_dir``
    dimension_paths: dict[str, str]
    fact_version: str
    added_path: str                 # file_name, line_no and stored values of the added lines
    rejects_path: str
    row_counts: dict[str, int]


def _decided_lines(star: Star, drops: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact drop line with whether the load adds it, or why not.

    The typed lines are stored once, as file checks, the competition for ids
    and the decisions all read them; so are the decisions.
    """
    spark = star.spark
    typed = read_version(spark, write_version(ld.typed_fact_lines(drops), "typed_fact_lines"))
    decided = ld.plan_fact_load(typed, ld.validate_files(typed), dims, star.facts)
    return read_version(spark, write_version(decided.drop("bad_fields"), "fact_load_decisions"))


def load_star(spark: SparkSession, tables_dir: str, drops: dict[str, DataFrame] | None = None) -> StarLoad:
    """Load dimension and fact drops into new versions of a star's tables.

    ``drops`` are by default those that the star keeps as tables.  Of the
    facts only the added rows are written.
    """
    star = Star(spark, tables_dir)
    drops = drops or stored_drops(star)
    dim_paths, counts = write_counted_dimensions(merged_dimensions(star, drops))
    loaded_dims = {d.label: read_version(spark, dim_paths[d.label]) for d in DIMENSIONS}
    decided = _decided_lines(star, drops[FACT_DROP_TABLE], loaded_dims)

    added, n_added = write_counted_version(decided.where("_added").select(
        "file_name", "line_no", *FACT_COLUMNS), FACT_TABLE, sort_by=[FACT_KEY])
    facts = next_version(spark, star.version(FACT_TABLE), FACT_TABLE, added if n_added else None)
    counts[FACT_TABLE] = star.facts.count() + n_added
    rejects = write_version(ld.load_rejects(decided), "fact_load_rejects")
    loaded = save_star(spark, tables_dir, {FACT_TABLE: facts, **{d.table: dim_paths[d.label] for d in DIMENSIONS}})
    result = StarLoad(loaded, dim_paths, facts, added, rejects, counts)
    write_report(spark, "load_star", vars(result))
    return result


def load_star_from_csv_files(spark: SparkSession, tables_dir: str, csv_dir: str) -> StarLoad:
    """Load the CSV files of a folder into a star, binding fields by each file's header.

    The files are named after the drop they belong to, for example
    ``region_table.csv`` and ``farm_data_table_20260105T101500_3f.csv``.  A file
    that lacks a needed header fails the load before a table is written.
    """
    columns = {d.drop_table: [d.drop_name, d.key] for d in DIMENSIONS} | {FACT_DROP_TABLE: FACT_CSV_COLUMNS}
    return load_star(spark, tables_dir, {table: read_csv_by_header(spark, f"{csv_dir}/{table}*.csv", names)
                                         for table, names in columns.items()})


@dataclass
class FactCorrection:
    fact_version: str
    stored_version: str             # the facts before the correction
    lines_path: str                 # every line with its values and, if it was not applied, the reason
    rejects_path: str
    rows_added: int
    rows_changed: int
    withdrawn: tuple[str, ...] = ()  # files taken back since


def _last_lines(lines: DataFrame) -> DataFrame:
    """Each id with the values of its last applied line (``_new``) and that line's file (``_file_name``)."""
    order = F.struct("file_name", "line_no")
    return lines.where("reason is null").groupBy(FACT_KEY).agg(
        F.max_by(F.struct(*RECORD_COLUMNS), order).alias("_new"), F.max(order)["file_name"].alias("_file_name"))


def upsert_fact_files(spark: SparkSession, tables_dir: str) -> FactCorrection:
    """Apply the fact drops as corrections of the stored facts.

    The last line of an id (by file name, then line) replaces the stored row
    or adds a new one.  Lines of files with a failing field, and lines whose
    keys point at no stored dimension row, go to the rejects.  Only stored
    files that hold a corrected id are written anew.
    """
    star = Star(spark, tables_dir)
    typed = read_version(spark, write_version(ld.typed_fact_lines(star.table(FACT_DROP_TABLE)), "typed_fact_lines"))
    lines = typed.join(ld.validate_files(typed).select("file_name", "loadable"), "file_name")
    orphan = F.lit(False)
    for d in DIMENSIONS:
        known = star.dimension(d).select(d.key).distinct().withColumn(f"_has_{d.label}", F.lit(True))
        lines = lines.join(known, d.key, "left")
        orphan = orphan | F.col(f"_has_{d.label}").isNull()
    lines_path = write_version(lines.select(
        "file_name", "line_no", "_id_text", *FACT_COLUMNS,
        F.when(~F.col("loadable"), "bad_file").when(orphan, "orphan").alias("reason")), "fact_corrections")
    decided = read_version(spark, lines_path)
    rejects = write_version(decided.where("reason is not null").select(
        "file_name", "line_no", F.col("_id_text").alias("id"), "reason"), "fact_correction_rejects")

    last = read_version(spark, write_version(_last_lines(decided), "last_corrections", sort_by=[FACT_KEY]))
    stored = star.version(FACT_TABLE)
    files = files_with_keys(spark, stored, last.select(FACT_KEY))
    merged = rows_in_files(spark, stored, files).select(
        FACT_KEY, F.struct(*RECORD_COLUMNS).alias("_old")).join(last, FACT_KEY, "full")
    counts = Observation("fact_corrections")
    new, old = F.col("_new"), F.col("_old")
    merged = merged.observe(counts, F.count_if(old.isNull()).alias("added"), F.count_if(
        old.isNotNull() & new.isNotNull() & ~new.eqNullSafe(old)).alias("changed"))
    written = write_version(merged.select(FACT_KEY, F.coalesce(new, old).alias("_row")).select(FACT_KEY, "_row.*"),
                            FACT_TABLE, sort_by=[FACT_KEY])
    n_added, n_changed = counts.get["added"], counts.get["changed"]
    version = next_version(spark, stored, FACT_TABLE, written, files) if n_added or n_changed else stored
    result = FactCorrection(version, stored, lines_path, rejects, n_added, n_changed)
    write_report(spark, "upsert_fact_files", vars(result))
    return result


@dataclass
class Withdrawal:
    correction: FactCorrection      # what is left of it, for further withdrawals
    rows_restored: int
    rows_removed: int


def withdraw_fact_file(spark: SparkSession, correction: FactCorrection, file_name: str) -> Withdrawal:
    """Take one file of a correction back, as if it had never arrived.

    Ids whose values came from the file get those of the last remaining line,
    else the ones stored before the correction; ids known only from the file
    disappear.  Only stored files that hold such ids are written anew.  A file
    that was not applied, or was withdrawn before, changes nothing.
    """
    lines = read_version(spark, correction.lines_path).where(~F.col("file_name").isin(list(correction.withdrawn)))
    named = lines.where((F.col("file_name") == file_name) & F.col("reason").isNull()).select(FACT_KEY).distinct()
    touched = lines.join(named, FACT_KEY, "left_semi")
    lost = read_version(spark, write_version(
        _last_lines(touched).where(F.col("_file_name") == file_name).select(FACT_KEY), "withdrawn_ids"))
    files = files_with_keys(spark, correction.fact_version, lost)
    if not files:
        return Withdrawal(correction, 0, 0)
    remaining = _last_lines(touched.where(F.col("file_name") != file_name)).join(lost, FACT_KEY, "left_semi")
    before = rows_in_files(spark, correction.stored_version, files_with_keys(
        spark, correction.stored_version, lost)).join(lost, FACT_KEY, "left_semi")
    restored = remaining.select(FACT_KEY, "_new").join(
        before.select(FACT_KEY, F.struct(*RECORD_COLUMNS).alias("_old")), FACT_KEY, "full").select(
        FACT_KEY, F.coalesce("_new", "_old").alias("_row")).select(FACT_KEY, "_row.*")
    restored_path, n_restored = write_counted_version(restored, "restored_facts")
    kept = rows_in_files(spark, correction.fact_version, files).join(lost, FACT_KEY, "left_anti")
    written = write_version(kept.select(*FACT_COLUMNS).unionByName(read_version(spark, restored_path)), FACT_TABLE,
                            sort_by=[FACT_KEY])
    version = next_version(spark, correction.fact_version, FACT_TABLE, written, files)
    result = Withdrawal(replace(correction, fact_version=version, withdrawn=(*correction.withdrawn, file_name)),
                        n_restored, lost.count() - n_restored)
    write_report(spark, "withdraw_fact_file", {"file_name": file_name, **asdict(result)})
    return result


def largest_applied_file(spark: SparkSession, correction: FactCorrection) -> str | None:
    """The loadable file with the most lines, the first by name of equals."""
    sizes = read_version(spark, correction.lines_path).where("reason is null or reason != 'bad_file'") \
        .groupBy("file_name").count()
    largest = sizes.orderBy(F.desc("count"), "file_name").first()
    return largest.file_name if largest else None


def compare_fact_versions(spark: SparkSession, old: str, new: str) -> tuple[str, dict[str, int]]:
    """Write the observations that differ between two versions; returns their folder and counts by change."""
    path = write_version(compare_versions(spark, old, new, FACT_KEY), "fact_changes", sort_by=[FACT_KEY])
    counts = {r["change"]: r["count"] for r in read_version(spark, path).groupBy("change").count().collect()}
    write_report(spark, "compare_fact_versions", {"old": old, "new": new, "changes": path, **counts})
    return path, counts


# ---- jobs --------------------------------------------------------------------

def convert_fact_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.convert_fact_fields(Star(spark, tables_dir).table(FACT_DROP_TABLE))


def validate_fact_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = ld.typed_fact_lines(Star(spark, tables_dir).table(FACT_DROP_TABLE))
    return ld.validate_files(typed)


def duplicate_batch_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return ld.duplicate_ids(star.table(FACT_DROP_TABLE), star.facts)


def load_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the dimension drops; returns ``(dimension, id, name)`` of the new versions."""
    star = Star(spark, tables_dir)
    paths = write_dimensions(merged_dimensions(star, stored_drops(star)))
    write_report(spark, "load_dimensions", {"dimensions": paths})
    return dimensions_as_rows(spark, paths)


def load_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all drops; returns the new version of ``farm_data``."""
    return read_version(spark, load_star(spark, tables_dir).fact_version)


def fact_load_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that loading all drops would not add, with their reason; no table is written."""
    star = Star(spark, tables_dir)
    drops = stored_drops(star)
    return ld.load_rejects(_decided_lines(star, drops[FACT_DROP_TABLE], merged_dimensions(star, drops)))


def upsert_fact_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the fact drops as corrections; returns the new version of ``farm_data``."""
    return read_version(spark, upsert_fact_files(spark, tables_dir).fact_version)


def withdraw_fact_file_job(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Apply the fact drops as corrections, then take one file back (by default the largest).

    Returns the next version of ``farm_data``.
    """
    correction = upsert_fact_files(spark, tables_dir)
    file_name = file_name or largest_applied_file(spark, correction)
    if file_name is None:
        return read_version(spark, correction.fact_version)
    return read_version(spark, withdraw_fact_file(spark, correction, file_name).correction.fact_version)


def compare_fact_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the corrections changed in the facts, once rows with an orphan key are left out."""
    star = Star(spark, tables_dir)
    corrected = read_version(spark, upsert_fact_files(spark, tables_dir).fact_version)
    accepted, _ = ld.split_by_parents(corrected, {d.key: star.dimension(d) for d in DIMENSIONS})
    new = write_version(accepted.select(*FACT_COLUMNS), FACT_TABLE, sort_by=[FACT_KEY])
    path, _ = compare_fact_versions(spark, star.version(FACT_TABLE), new)
    return read_version(spark, path).select(FACT_KEY, "change", "changed_columns")


# ---- the same jobs in DuckDB SQL, used to check the Spark plans --------------

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_INT = "CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {ty}) END"
_DEC = ("CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")
_FLAG = "CASE WHEN lower({t}) = 'true' THEN 1 ELSE 0 END"


def _typed_lines_sql() -> str:
    def trim(c):
        return _TRIM.format(c)
    fields = [
        ("id", _INT.format(t=trim("id"), ty="BIGINT")),
        ("region_id", _INT.format(t=trim("region_id"), ty="INTEGER")),
        ("crop_id", _INT.format(t=trim("crop_id"), ty="INTEGER")),
        ("soil_id", _INT.format(t=trim("soil_id"), ty="INTEGER")),
        ("rainfall", _DEC.format(t=trim("Rainfall_mm"))),
        ("temperature", _DEC.format(t=trim("Temperature_Celsius"))),
        ("fertilizer_used", _FLAG.format(t=trim("Fertilizer_Used"))),
        ("irrigation_used", _FLAG.format(t=trim("Irrigation_Used"))),
        ("weather_condition", "Weather_Condition"),
        ("days_to_harvest", _INT.format(t=trim("Days_to_Harvest"), ty="INTEGER")),
        ("yield", _DEC.format(t=trim("Yield_tons_per_hectare"))),
    ]
    select = ",\n  ".join(f"{expr} AS {name}" for name, expr in fields)
    checked = [("id", "id"), ("region_id", "region_id"), ("crop_id", "crop_id"),
               ("soil_id", "soil_id"), ("Rainfall_mm", "rainfall"),
               ("Temperature_Celsius", "temperature"), ("Days_to_Harvest", "days_to_harvest"),
               ("Yield_tons_per_hectare", "yield")]
    bad = ", ".join(f"CASE WHEN {col} IS NULL THEN '{field}' END" for field, col in checked)
    return (f"typed AS (SELECT file_name, line_no, id AS id_text,\n  {select}\n FROM farm_data_table),\n"
            f"converted AS (SELECT * EXCLUDE (id_text), id_text,\n"
            f"  list_filter([{bad}], lambda x: x IS NOT NULL) AS bad_fields FROM typed)")


_FACT_COLS = ("id, region_id, crop_id, soil_id, rainfall, temperature, fertilizer_used, "
              "irrigation_used, weather_condition, days_to_harvest, yield")

CONVERT_FACT_FIELDS_SQL = f"""
WITH {_typed_lines_sql()}
SELECT file_name, line_no, {_FACT_COLS}, bad_fields FROM converted
"""

VALIDATE_FACT_FILES_SQL = f"""
WITH {_typed_lines_sql()}
SELECT file_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE len(bad_fields) > 0) AS BIGINT) AS bad_rows,
       CAST(sum(len(bad_fields)) AS BIGINT) AS bad_fields,
       sum(len(bad_fields)) = 0 AS loadable
FROM converted GROUP BY file_name
"""

DUPLICATE_BATCH_IDS_SQL = f"""
WITH ids AS (
  SELECT {_INT.format(t=_TRIM.format("id"), ty="BIGINT")} AS id, file_name FROM farm_data_table)
SELECT id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       EXISTS (SELECT 1 FROM farm_data f WHERE f.id = ids.id) AS stored
FROM ids WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


def _dimension_sql(label, table, key, name, drop, drop_name) -> str:
    parsed = _INT.format(t=_TRIM.format(key), ty="INTEGER")
    return f"""
  SELECT '{label}' AS dimension, {key} AS id, {name} AS name FROM {table}
  UNION ALL
  SELECT '{label}', id, name FROM (
    SELECT {parsed} AS id, arg_min({drop_name}, line_no) AS name FROM {drop} GROUP BY 1) d
  WHERE NOT EXISTS (SELECT 1 FROM {table} s WHERE s.{key} = d.id)"""


_NEXT_DIMENSIONS = " UNION ALL ".join([
    _dimension_sql("region", "regions", "region_id", "region_name", "region_table", "Region"),
    _dimension_sql("crop", "crops", "crop_id", "crop_name", "crop_table", "Crop"),
    _dimension_sql("soil", "soils", "soil_id", "soil_type", "soil_table", "Soil_Type"),
])

LOAD_DIMENSIONS_SQL = f"SELECT * FROM ({_NEXT_DIMENSIONS})"

DECIDED_LINES_SQL = f"""
WITH dims AS ({_NEXT_DIMENSIONS}),
{_typed_lines_sql()},
status AS (SELECT file_name, sum(len(bad_fields)) = 0 AS loadable FROM converted GROUP BY file_name),
lines AS (
  SELECT c.*, s.loadable,
    (EXISTS (SELECT 1 FROM dims d WHERE d.dimension = 'region' AND d.id = c.region_id)
     AND EXISTS (SELECT 1 FROM dims d WHERE d.dimension = 'crop' AND d.id = c.crop_id)
     AND EXISTS (SELECT 1 FROM dims d WHERE d.dimension = 'soil' AND d.id = c.soil_id)) AS has_parents
  FROM converted c JOIN status s USING (file_name)),
winners AS (
  SELECT id, file_name AS win_file, line_no AS win_line,
         EXISTS (SELECT 1 FROM farm_data f WHERE f.id = e.id) AS stored
  FROM lines e WHERE loadable AND has_parents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1),
decided AS (
  SELECT l.*, w.stored,
    coalesce(l.loadable AND l.has_parents AND w.win_file = l.file_name
             AND w.win_line = l.line_no AND NOT w.stored, false) AS added
  FROM lines l LEFT JOIN winners w ON l.id = w.id)"""

LOAD_STAR_SQL = f"""
{DECIDED_LINES_SQL}
SELECT {_FACT_COLS} FROM farm_data
UNION ALL
SELECT {_FACT_COLS} FROM decided WHERE added
"""

FACT_LOAD_REJECTS_SQL = f"""
{DECIDED_LINES_SQL}
SELECT file_name, line_no, id_text AS id,
  CASE WHEN NOT loadable THEN 'bad_file' WHEN NOT has_parents THEN 'orphan'
       WHEN stored THEN 'stored_id' ELSE 'repeated_id' END AS reason
FROM decided WHERE NOT added
"""

ADDED_LINES_SQL = f"""
{DECIDED_LINES_SQL}
SELECT file_name, line_no, {_FACT_COLS.replace("weather_condition", "nullif(weather_condition, '') AS weather_condition")}
FROM decided WHERE added
"""


def _upserted_sql(excluded: str = "false") -> str:
    """The corrected facts without the files for which ``excluded`` holds."""
    return f"""
WITH {_typed_lines_sql()},
status AS (SELECT file_name, sum(len(bad_fields)) = 0 AS loadable, count(*) AS n FROM converted GROUP BY file_name),
latest AS (
  SELECT c.* FROM converted c JOIN status s USING (file_name)
  WHERE s.loadable AND NOT coalesce({excluded}, false) AND region_id IN (SELECT region_id FROM regions)
    AND crop_id IN (SELECT crop_id FROM crops) AND soil_id IN (SELECT soil_id FROM soils)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT {_FACT_COLS} FROM latest
UNION ALL
SELECT {_FACT_COLS} FROM farm_data WHERE id NOT IN (SELECT id FROM latest)
"""


UPSERT_FACT_FILES_SQL = _upserted_sql()

WITHDRAW_FACT_FILE_SQL = _upserted_sql(
    "file_name = (SELECT file_name FROM status WHERE loadable ORDER BY n DESC, file_name LIMIT 1)")

COMPARE_FACT_VERSIONS_SQL = f"""
WITH new AS (
  SELECT * FROM ({UPSERT_FACT_FILES_SQL})
  WHERE (region_id IS NULL OR region_id IN (SELECT region_id FROM regions))
    AND (crop_id IS NULL OR crop_id IN (SELECT crop_id FROM crops))
    AND (soil_id IS NULL OR soil_id IN (SELECT soil_id FROM soils))),
compared AS (
  SELECT coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in RECORD_COLUMNS)}],
                lambda c: c IS NOT NULL) AS differing
  FROM farm_data o FULL JOIN new n ON o.id = n.id)
SELECT id, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
FROM compared WHERE change <> 'changed' OR len(differing) > 0
"""
