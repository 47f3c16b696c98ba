"""The ten dashboard questions over the stored star.

Every question that names a dimension groups by the dimension *name*,
names equal ignoring case and accents forming one group, and reports the
binary-smallest member name.  Facts whose key is null or matches no
dimension row drop out, as in an inner join.  Rankings break ties by
name (or by id for whole rows) so that answers are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstar.functions.text import binary, name_key, names_equal
from cropstar.operators.grouping import (key_partials, mean_of_partials,
                                         name_groups, top_k)
from cropstar.star import CROP, REGION, SOIL, Dimension, Star


def mean_yield_by_name(facts: DataFrame, dim_table: DataFrame, dim: Dimension) -> DataFrame:
    """``(name, avg_yield)`` per name group of ``dim`` with joined facts."""
    return name_groups(key_partials(facts, dim.key), dim_table, dim, mean_of_partials())


def rows_by_name(facts: DataFrame, dim_table: DataFrame, dim: Dimension) -> DataFrame:
    """``(name, n)``: joined fact rows per name group."""
    return name_groups(key_partials(facts, dim.key, value=None), dim_table, dim,
                       F.sum("_rows").cast("bigint").alias("n"))


def names_with_any(facts: DataFrame, dim_table: DataFrame, dim: Dimension) -> DataFrame:
    """Name groups of ``dim`` that hold at least one of ``facts``."""
    keys = facts.where(F.col(dim.key).isNotNull()).select(dim.key).distinct()
    return name_groups(keys, dim_table, dim)


def top_region(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """The region group with the highest mean yield: ``(region_name, avg_yield)``."""
    return top_k(mean_yield_by_name(facts, regions, REGION), "avg_yield", REGION.name, 1)


def top_crops(facts: DataFrame, crops: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` crop groups with the highest mean yield, ranked 1..k."""
    means = mean_yield_by_name(facts, crops, CROP)
    return top_k(means, "avg_yield", CROP.name, k, rank_col="rank")


def avg_yield_by_region(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Mean yield of every region group that has facts."""
    return mean_yield_by_name(facts, regions, REGION)


def rainy_crops(facts: DataFrame, crops: DataFrame, label: str = "Rainy") -> DataFrame:
    """Crop groups with an observation whose weather equals ``label``."""
    return names_with_any(facts.where(names_equal("weather_condition", label)), crops, CROP)


def flag_count(facts: DataFrame, flag: str) -> DataFrame:
    """One row ``(n)``: fact rows whose ``flag`` is exactly 1."""
    return facts.agg(F.count_if(F.col(flag) == 1).cast("bigint").alias("n"))


def fertilizer_count(facts: DataFrame) -> DataFrame:
    return flag_count(facts, "fertilizer_used")


def irrigation_count(facts: DataFrame) -> DataFrame:
    return flag_count(facts, "irrigation_used")


def best_soil(facts: DataFrame, soils: DataFrame) -> DataFrame:
    """The soil group with the highest mean yield: ``(soil_type, avg_yield)``."""
    return top_k(mean_yield_by_name(facts, soils, SOIL), "avg_yield", SOIL.name, 1)


def fast_harvest_crops(facts: DataFrame, crops: DataFrame, days: int = 100) -> DataFrame:
    """Crop groups with any single observation harvested in under ``days``."""
    return names_with_any(facts.where(F.col("days_to_harvest") < days), crops, CROP)


def records_per_region(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Joined fact rows per region group; regions without facts are absent."""
    return rows_by_name(facts, regions, REGION)


def highest_yield(facts: DataFrame) -> DataFrame:
    """The whole fact row with the largest non-null yield, smallest id on ties."""
    return (facts.where(F.col("yield").isNotNull())
            .orderBy(F.col("yield").desc(), F.col("id").asc_nulls_last())
            .limit(1))


def yield_by_region_and_crop(facts: DataFrame, regions: DataFrame, crops: DataFrame) -> DataFrame:
    """Mean yield and row count per (region group, crop group) pair with facts.

    Facts are reduced to one row per (region_id, crop_id) before either
    dimension is joined, so the collated regrouping sees only key pairs.
    """
    pairs = (facts.where(F.col("region_id").isNotNull() & F.col("crop_id").isNotNull())
             .groupBy("region_id", "crop_id")
             .agg(F.count(F.lit(1)).alias("_rows"), F.sum("yield").alias("_sum"),
                  F.count("yield").alias("_cnt")))
    joined = (pairs.join(regions.select(REGION.key, REGION.name), REGION.key)
              .join(crops.select(CROP.key, CROP.name), CROP.key))
    return (joined.groupBy(name_key(REGION.name).alias("_r"), name_key(CROP.name).alias("_c"))
            .agg(F.min(binary(REGION.name)).alias(REGION.name),
                 F.min(binary(CROP.name)).alias(CROP.name),
                 mean_of_partials(), F.sum("_rows").cast("bigint").alias("n"))
            .drop("_r", "_c"))


def weather_label_counts(facts: DataFrame) -> DataFrame:
    """Observations per weather label group, labels equal ignoring case and
    accents forming one group (white space significant, null its own group).

    Rows are first counted per exact label (hash aggregation, partial on
    the map side); only the distinct labels are regrouped by collation.
    """
    exact = facts.groupBy("weather_condition").agg(F.count(F.lit(1)).alias("_rows"))
    return (exact.groupBy(name_key("weather_condition").alias("_g"))
            .agg(F.min(binary("weather_condition")).alias("weather_condition"),
                 F.sum("_rows").cast("bigint").alias("n"))
            .drop("_g"))


# ---- jobs over a star folder ------------------------------------------------

def top_region_job(spark, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return top_region(star.facts, star.dimension(REGION))


def top_crops_job(spark, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return top_crops(star.facts, star.dimension(CROP))


def avg_yield_by_region_job(spark, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return avg_yield_by_region(star.facts, star.dimension(REGION))


def rainy_crops_job(spark, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return rainy_crops(star.facts, star.dimension(CROP))


def fertilizer_count_job(spark, tables_dir: str) -> DataFrame:
    return fertilizer_count(Star(spark, tables_dir).facts)


def irrigation_count_job(spark, tables_dir: str) -> DataFrame:
    return irrigation_count(Star(spark, tables_dir).facts)


def best_soil_job(spark, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return best_soil(star.facts, star.dimension(SOIL))


def fast_harvest_crops_job(spark, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return fast_harvest_crops(star.facts, star.dimension(CROP))


def records_per_region_job(spark, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return records_per_region(star.facts, star.dimension(REGION))


def highest_yield_job(spark, tables_dir: str) -> DataFrame:
    return highest_yield(Star(spark, tables_dir).facts)


def weather_label_counts_job(spark, tables_dir: str) -> DataFrame:
    return weather_label_counts(Star(spark, tables_dir).facts)


def yield_by_region_and_crop_job(spark, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return yield_by_region_and_crop(star.facts, star.dimension(REGION), star.dimension(CROP))


# ---- the same questions in DuckDB SQL, used to check the Spark plans --------
# Views: farm_data, regions, crops, soils.  strip_accents(lower(...)) stands
# in for the primary-strength collation; it agrees on case and accent
# variants, which is what the stored names carry.

TOP_REGION_SQL = """
SELECT min(r.region_name) AS region_name, avg(f.yield) AS avg_yield
FROM farm_data f JOIN regions r ON f.region_id = r.region_id
GROUP BY strip_accents(lower(r.region_name))
ORDER BY avg_yield DESC NULLS LAST, region_name
LIMIT 1
"""

TOP_CROPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_yield DESC NULLS LAST, crop_name) AS INTEGER) AS rank,
       crop_name, avg_yield
FROM (SELECT min(c.crop_name) AS crop_name, avg(f.yield) AS avg_yield
      FROM farm_data f JOIN crops c ON f.crop_id = c.crop_id
      GROUP BY strip_accents(lower(c.crop_name)))
QUALIFY rank <= 5
"""

AVG_YIELD_BY_REGION_SQL = """
SELECT min(r.region_name) AS region_name, avg(f.yield) AS avg_yield
FROM farm_data f JOIN regions r ON f.region_id = r.region_id
GROUP BY strip_accents(lower(r.region_name))
"""

RAINY_CROPS_SQL = """
SELECT min(c.crop_name) AS crop_name
FROM farm_data f JOIN crops c ON f.crop_id = c.crop_id
WHERE strip_accents(lower(f.weather_condition)) = 'rainy'
GROUP BY strip_accents(lower(c.crop_name))
"""

FERTILIZER_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM farm_data WHERE fertilizer_used = 1
"""

IRRIGATION_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM farm_data WHERE irrigation_used = 1
"""

BEST_SOIL_SQL = """
SELECT min(s.soil_type) AS soil_type, avg(f.yield) AS avg_yield
FROM farm_data f JOIN soils s ON f.soil_id = s.soil_id
GROUP BY strip_accents(lower(s.soil_type))
ORDER BY avg_yield DESC NULLS LAST, soil_type
LIMIT 1
"""

FAST_HARVEST_CROPS_SQL = """
SELECT min(c.crop_name) AS crop_name
FROM farm_data f JOIN crops c ON f.crop_id = c.crop_id
WHERE f.days_to_harvest < 100
GROUP BY strip_accents(lower(c.crop_name))
"""

RECORDS_PER_REGION_SQL = """
SELECT min(r.region_name) AS region_name, CAST(count(*) AS BIGINT) AS n
FROM farm_data f JOIN regions r ON f.region_id = r.region_id
GROUP BY strip_accents(lower(r.region_name))
"""

HIGHEST_YIELD_SQL = """
SELECT * FROM farm_data WHERE yield IS NOT NULL ORDER BY yield DESC, id LIMIT 1
"""

YIELD_BY_REGION_AND_CROP_SQL = """
SELECT min(r.region_name) AS region_name, min(c.crop_name) AS crop_name,
       avg(f.yield) AS avg_yield, CAST(count(*) AS BIGINT) AS n
FROM farm_data f
JOIN regions r ON f.region_id = r.region_id
JOIN crops c ON f.crop_id = c.crop_id
GROUP BY strip_accents(lower(r.region_name)), strip_accents(lower(c.crop_name))
"""

# At primary strength a no-break space equals a space, so it is folded too.
WEATHER_LABEL_COUNTS_SQL = """
SELECT min(weather_condition) AS weather_condition, CAST(count(*) AS BIGINT) AS n
FROM farm_data GROUP BY strip_accents(lower(replace(weather_condition, chr(160), ' ')))
"""
