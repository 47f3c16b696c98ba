"""All ten dashboard questions from one pass over the fact table.

The questions need per-region, per-crop and per-soil sums and counts, two
global flag counts and the best row.  One aggregation by the key triple
(region_id, crop_id, soil_id) computes partial sums, counts and flags in a
single scan and a single shuffle (partial aggregation on the map side);
its result has at most one row per key combination present, so every
question is then answered by re-aggregating that small table.  The answers
are published together as JSON documents, one per question.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.functions.text import names_equal
from cropstar.operators.grouping import mean_of_partials, name_groups, top_k
from cropstar.session import new_work_dir
from cropstar.star import CROP, REGION, SOIL, Star

QUESTIONS = ["top_region", "top_crops", "avg_yield_by_region", "rainy_crops", "fertilizer_count",
             "irrigation_count", "best_soil", "fast_harvest_crops", "records_per_region",
             "highest_yield"]
KEYS = ["region_id", "crop_id", "soil_id"]


def dashboard_partials(facts: DataFrame, rainy_label: str = "Rainy", fast_days: int = 100) -> DataFrame:
    """Partial aggregates per key triple: rows, yield sum, count and
    maximum, and flag counts."""
    flagged = facts.select(
        *KEYS, "yield",
        names_equal("weather_condition", rainy_label).alias("_is_rainy"),
        (F.col("days_to_harvest") < fast_days).alias("_is_fast"),
        (F.col("fertilizer_used") == 1).alias("_is_fert"),
        (F.col("irrigation_used") == 1).alias("_is_irr"))
    return flagged.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("yield").alias("_sum"),
        F.count("yield").alias("_cnt"),
        F.count_if("_is_rainy").alias("_rainy"),
        F.count_if("_is_fast").alias("_fast"),
        F.count_if("_is_fert").alias("_fert"),
        F.count_if("_is_irr").alias("_irr"),
        F.max("yield").alias("_max"),
    )


def _by(partials: DataFrame, key: str) -> DataFrame:
    return (partials.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"),
                 F.sum("_cnt").alias("_cnt"), F.sum("_rainy").alias("_rainy"),
                 F.sum("_fast").alias("_fast")))


def answers(partials: DataFrame, dims: dict[str, DataFrame], facts: DataFrame) -> dict[str, DataFrame]:
    """The ten answers, derived from the small partials table.

    The best row is fetched from ``facts`` by its yield, the maximum taken
    from the partials: an equality filter on a literal that Parquet uses to
    skip every row group whose yields stay below it.
    """
    by = {"region": _by(partials, "region_id"), "crop": _by(partials, "crop_id"),
          "soil": _by(partials, "soil_id")}
    total = partials.agg(
        F.coalesce(F.sum("_fert"), F.lit(0)).cast("bigint").alias("_fert"),
        F.coalesce(F.sum("_irr"), F.lit(0)).cast("bigint").alias("_irr"),
        F.max("_max").alias("_max"))
    top_yield = total.first()["_max"]
    best = (facts.where(F.col("yield") == F.lit(top_yield)).orderBy(F.col("id").asc_nulls_last())
            .limit(1) if top_yield is not None else facts.limit(0))
    regions, crops, soils = (dims[k].select(d.key, d.name)
                             for k, d in (("region", REGION), ("crop", CROP), ("soil", SOIL)))
    region_means = name_groups(by["region"], regions, REGION, mean_of_partials())
    crop_means = name_groups(by["crop"], crops, CROP, mean_of_partials())
    soil_means = name_groups(by["soil"], soils, SOIL, mean_of_partials())
    return {
        "top_region": top_k(region_means, "avg_yield", REGION.name, 1),
        "top_crops": top_k(crop_means, "avg_yield", CROP.name, 5, rank_col="rank"),
        "avg_yield_by_region": region_means,
        "rainy_crops": name_groups(by["crop"].where(F.col("_rainy") > 0), crops, CROP),
        "fertilizer_count": total.select(F.col("_fert").alias("n")),
        "irrigation_count": total.select(F.col("_irr").alias("n")),
        "best_soil": top_k(soil_means, "avg_yield", SOIL.name, 1),
        "fast_harvest_crops": name_groups(by["crop"].where(F.col("_fast") > 0), crops, CROP),
        "records_per_region": name_groups(by["region"], regions, REGION,
                                          F.sum("_rows").cast("bigint").alias("n")),
        "highest_yield": best,
    }


def snapshot_documents(results: dict[str, DataFrame]) -> DataFrame:
    """``(question, document)``: each answer as one JSON array of row objects."""
    parts = []
    for name in QUESTIONS:
        df = results[name]
        row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        parts.append(df.agg(F.collect_list(row).alias("_rows"))
                     .select(F.lit(name).alias("question"),
                             F.concat(F.lit("["), F.array_join("_rows", ","), F.lit("]"))
                             .alias("document")))
    return reduce(DataFrame.unionByName, parts)


def dashboard_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer all ten questions in one job; publish them as JSON documents."""
    star = Star(spark, tables_dir)
    partials_path = new_work_dir(spark, "snapshots/partials")
    dashboard_partials(star.facts).write.mode("errorifexists").parquet(partials_path)
    partials = spark.read.parquet(partials_path)
    dims = {"region": star.dimension(REGION), "crop": star.dimension(CROP), "soil": star.dimension(SOIL)}
    docs = snapshot_documents(answers(partials, dims, star.facts))
    target = new_work_dir(spark, "snapshots/dashboard")
    docs.coalesce(1).write.mode("errorifexists").json(target)
    return spark.read.schema("question string, document string").json(target)
