"""Estimating yields that observations lack.

A linear model explains the yield by rainfall, temperature, fertilizer,
irrigation, crop and soil.  The observations are dealt into folds by a hash of
their id, and each fold is estimated by a model fitted to the others, so an
observation's own yield never influences its estimate.  The errors over rows
with a yield therefore tell how good the filled-in values are.

Missing and non-finite measures count as the column's mean.  A missing key is a
category of its own, and keys held by less than ``RARE`` of the rows share one.
Without any other finite yield to learn from, the estimate is 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.operators.changes import FILE, files_of, rows_in_files
from cropstar.sources.tables import next_version, read_version, write_report, write_version
from cropstar.star import FACT_KEY, FACT_TABLE, FLAGS, Star

FOLDS = 5
MEASURES, KEYS = ("rainfall", "temperature"), ("crop_id", "soil_id")
#: Share of the rows below which a key is not a category of its own.
RARE = 0.001


def _finite(column: str) -> Column:
    """The value where it is a finite number, else null."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def _inputs(facts: DataFrame) -> DataFrame:
    """``id``, ``yield``, ``fold`` and the vector ``features`` of each observation."""
    means = facts.agg(F.count(F.lit(1)).alias("n"), *[F.avg(_finite(m)).alias(m) for m in MEASURES]).first()
    columns = {m: F.coalesce(_finite(m), F.lit(means[m]), F.lit(0.0)) for m in MEASURES}
    columns |= {flag: F.coalesce(F.col(flag) == 1, F.lit(False)).cast("double") for flag in FLAGS}
    for key in KEYS:
        common = [r[0] for r in facts.where(F.col(key).isNotNull()).groupBy(key).count()
                  .where(F.col("count") >= RARE * means["n"]).collect()]
        columns[key] = F.when(F.col(key).isNull(), "none").when(
            F.col(key).isin(common), F.col(key).cast("string")).otherwise("rare")
    rows = facts.select(FACT_KEY, "yield", F.pmod(F.xxhash64(FACT_KEY), F.lit(FOLDS)).alias("fold"),
                        *[c.alias(name) for name, c in columns.items()])
    if not means["n"]:
        return rows.select(FACT_KEY, "yield", "fold", F.lit(None).alias("features"))
    indexed, coded = ([f"{key}_{suffix}" for key in KEYS] for suffix in ("index", "code"))
    steps = Pipeline(stages=[
        StringIndexer(inputCols=list(KEYS), outputCols=indexed),
        OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=False),
        VectorAssembler(inputCols=[*MEASURES, *FLAGS, *coded], outputCol="features")])
    return steps.fit(rows).transform(rows).select(FACT_KEY, "yield", "fold", "features")


def estimate_yields(facts: DataFrame) -> DataFrame:
    """``(id, yield, estimate)`` for every observation."""
    spark = facts.sparkSession
    rows = read_version(spark, write_version(_inputs(facts), "yield_features"))
    known = rows.where(_finite("yield").isNotNull())
    parts = []
    for fold in range(FOLDS):
        others, own = known.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if others.isEmpty():
            parts.append(own.select(FACT_KEY, "yield", F.lit(0.0).alias("estimate")))
            continue
        # A slight penalty settles the weights of categories that the other folds lack.
        model = LinearRegression(labelCol="yield", predictionCol="estimate", regParam=1e-4).fit(others)
        parts.append(model.transform(own).select(FACT_KEY, "yield", "estimate"))
    return reduce(DataFrame.unionByName, parts)


def estimate_missing_yields(spark: SparkSession, tables_dir: str) -> dict:
    """Estimate all yields and fill the missing ones in the next version of ``farm_data``.

    Only files that hold an observation without a yield are written anew.  The
    report gives the root mean square error over rows with a yield.
    """
    stored = Star(spark, tables_dir).version(FACT_TABLE)
    path = write_version(estimate_yields(read_version(spark, stored)), "yield_estimates", sort_by=[FACT_KEY])
    estimates = read_version(spark, path)
    error = estimates.where(_finite("yield").isNotNull()).agg(
        F.sqrt(F.avg(F.pow(F.col("estimate") - F.col("yield"), 2)))).first()[0]
    facts, files = stored, files_of(read_version(spark, stored, FILE).where(F.col("yield").isNull()))
    if files:
        rows = rows_in_files(spark, stored, files)
        missing = estimates.where(F.col("yield").isNull()).select(FACT_KEY, "estimate")
        filled = rows.join(missing, FACT_KEY, "left").withColumn("yield", F.coalesce("yield", "estimate"))
        facts = next_version(spark, stored, FACT_TABLE, write_version(
            filled.select(*rows.columns), FACT_TABLE, sort_by=[FACT_KEY]), files)
    report = {"estimates": path, FACT_TABLE: facts, "root_mean_square_error": error}
    write_report(spark, "estimate_missing_yields", report)
    return report


def estimate_missing_yields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the yield of every observation and fill the missing ones."""
    return read_version(spark, estimate_missing_yields(spark, tables_dir)["estimates"])
