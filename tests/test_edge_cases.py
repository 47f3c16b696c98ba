"""Dashboard answers on a small hand-built star with ties, nulls, an orphan
and two regions sharing a name."""

import pytest
from pyspark.sql import functions as F

from cropstar.operators import profile
from cropstar.plans import dashboard as d
from cropstar.plans import facts as fq
from cropstar.star import FACT_SCHEMA


@pytest.fixture(scope="module")
def star(spark):
    regions = spark.createDataFrame(
        [(1, "West"), (2, "North"), (3, "East"), (4, "South"), (5, "West")],
        "region_id int, region_name string")
    crops = spark.createDataFrame(
        [(1, "Cotton"), (2, "Barley"), (3, "Rice"), (4, "Soybean"), (5, "Maize"), (6, "Wheat")],
        "crop_id int, crop_name string")
    soils = spark.createDataFrame(
        [(1, "Silt"), (2, "Chalky"), (3, "Sandy"), (4, "Clay"), (5, "Loam"), (6, "Peaty")],
        "soil_id int, soil_type string")
    # Made-up observations with ties, nulls, an orphan region and a flag of 2.
    rows = [
        (1, 1, 1, 1, 500.0, 20.0, 1, 1, "Rainy", 99, 2.0),
        (2, 1, 2, 2, 600.0, 21.0, 1, 0, "Sunny", 100, 4.0),
        (3, 5, 3, 1, 700.0, 22.0, 0, 0, "rainy", 120, 9.0),
        (4, 2, 4, 3, 800.0, 23.0, 1, 1, "Cloudy", 60, 9.0),
        (5, 2, 5, 3, 300.0, 24.0, 0, 0, "Sunny", 101, 1.0),
        (6, 2, 1, 2, 400.0, 25.0, 2, 0, "Rainy", 80, None),
        (7, 3, 6, 4, 200.0, 26.0, None, 1, None, None, None),
        (8, 99, 5, 5, 100.0, 27.0, 1, 0, "Cloudy", 140, 6.0),
    ]
    facts = spark.createDataFrame(rows, FACT_SCHEMA).repartition(3)
    return facts, regions, crops, soils


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_top_region_tie_broken_by_name(star):
    facts, regions, _, _ = star
    assert _set(d.top_region(facts, regions)) == [("North", 5.0)]


def test_top_crops_null_mean_last(star):
    facts, _, crops, _ = star
    got = [tuple(r) for r in d.top_crops(facts, crops).collect()]
    assert got == [(1, "Rice", 9.0), (2, "Soybean", 9.0), (3, "Barley", 4.0), (4, "Maize", 3.5),
                   (5, "Cotton", 2.0)]


def test_avg_yield_merges_equal_names(star):
    facts, regions, _, _ = star
    assert _set(d.avg_yield_by_region(facts, regions)) == [("East", None), ("North", 5.0), ("West", 5.0)]


def test_rainy_crops_ignore_case(star):
    facts, _, crops, _ = star
    assert _set(d.rainy_crops(facts, crops)) == [("Cotton",), ("Rice",)]


def test_flag_counts(star):
    facts = star[0]
    assert d.fertilizer_count(facts).first().n == 4
    assert d.irrigation_count(facts).first().n == 3
    empty = facts.limit(0)
    assert [tuple(r) for r in d.fertilizer_count(empty).collect()] == [(0,)]


def test_best_soil_counts_orphan_region_rows(star):
    facts, _, _, soils = star
    assert _set(d.best_soil(facts, soils)) == [("Loam", 6.0)]


def test_fast_harvest_excludes_exactly_100(star):
    facts, _, crops, _ = star
    assert _set(d.fast_harvest_crops(facts, crops)) == [("Cotton",), ("Soybean",)]


def test_records_per_region(star):
    facts, regions, _, _ = star
    assert _set(d.records_per_region(facts, regions)) == [("East", 1), ("North", 3), ("West", 3)]


def test_highest_yield_tie_smallest_id(star):
    assert d.highest_yield(star[0]).first().id == 3


def test_empty_fact_table_gives_no_rows(star):
    facts, regions, crops, soils = star
    empty = facts.limit(0)
    for df in [d.top_region(empty, regions), d.top_crops(empty, crops), d.best_soil(empty, soils),
               d.records_per_region(empty, regions), d.highest_yield(empty)]:
        assert df.count() == 0


def test_orphans_and_relationship(star):
    facts, regions, crops, soils = star
    dims = {"region": regions, "crop": crops, "soil": soils}
    assert _set(fq.foreign_key_violations(facts, dims)) == [(8, "region_id", 99)]
    r = profile.profile_relationship("farm_data", facts, "region_id", "regions", regions,
                                     "region_id").first()
    assert (r.orphan_rows, r.childless_parents, r.max_fan_out) == (1, 1, 3)


def test_name_collisions(star):
    _, regions, crops, soils = star
    got = _set(fq.name_collisions({"region": regions, "crop": crops, "soil": soils}))
    assert got == [("region", "West", [1, 5], ["West"])]


def test_denormalize_drops_orphans(star):
    facts, regions, crops, soils = star
    out = fq.denormalize(facts, {"region": regions, "crop": crops, "soil": soils})
    assert sorted(r.id for r in out.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert out.where(F.col("id") == 3).first().region_name == "West"
