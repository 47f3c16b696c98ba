"""Yield estimates against a least-squares fit to the same rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from cropstar.plans import estimates as es
from cropstar.sources.tables import read_version
from cropstar.star import FACT_SCHEMA


def _least_squares_error(facts):
    rows = facts[np.isfinite(facts["yield"].astype(float))]
    columns = [np.ones(len(rows))]
    columns += [facts[m].fillna(facts[m].mean())[rows.index] for m in ("rainfall", "temperature")]
    columns += [(rows[f] == 1).astype(float) for f in ("fertilizer_used", "irrigation_used")]
    columns += [(rows[k].fillna(-1) == v).astype(float) for k in ("crop_id", "soil_id") for v in rows[k].fillna(-1).unique()]
    x, y = np.column_stack(columns), rows["yield"].to_numpy(float)
    return math.sqrt(np.mean((x @ np.linalg.lstsq(x, y, rcond=None)[0] - y) ** 2))


def test_estimates_are_nearly_as_good_as_a_fit_to_all_rows(spark, mid_dir):
    stored = spark.read.parquet(f"{mid_dir}/farm_data.parquet")
    report = es.estimate_missing_yields(spark, mid_dir)
    rows = read_version(spark, report["estimates"]).collect()
    assert len(rows) == stored.count() and all(math.isfinite(r.estimate) for r in rows)
    assert report["root_mean_square_error"] <= 1.1 * _least_squares_error(stored.toPandas())
    filled = read_version(spark, report["farm_data"])
    assert filled.where("yield is null").isEmpty() and filled.count() == len(rows)
    assert stored.where("yield is not null").exceptAll(filled).isEmpty()


def test_own_yield_has_no_influence(spark):
    # Made-up observations with missing, orphaned and non-finite values.
    rows = [(i, 1, i % 3 if i % 7 else None, 900 + i, None if i % 5 == 0 else float(i), float("nan") if i == 3 else 20.0,
             i % 2, None, None, None, None if i == 8 else float(i % 4)) for i in range(60)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    changed = facts.withColumn("yield", F.when(F.col("id") == 5, 1000.0).otherwise(F.col("yield")))
    first, second = ({r.id: r.estimate for r in es.estimate_yields(f).collect()} for f in (facts, changed))
    assert math.isclose(first[5], second[5], abs_tol=1e-9) and all(map(math.isfinite, first.values()))
    assert [r.estimate for r in es.estimate_yields(facts.where("id = 5")).collect()] == [0.0]
    assert es.estimate_yields(facts.limit(0)).count() == 0
