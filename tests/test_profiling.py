import duckdb
import pytest

from cropstar.plans import profiling as p
from tests.conftest import data_root


def _pandas(tables_dir, table):
    return duckdb.connect().execute(f"SELECT * FROM '{tables_dir}/{table}.parquet'").df()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_columns_brute_force(spark, scale):
    tables = f"{data_root()}/{scale}"
    got = {(r.table_name, r.column_name): r for r in p.profile_columns_job(spark, tables).collect()}
    for table in ["farm_data", "regions", "crops", "soils"]:
        pdf = _pandas(tables, table)
        for pos, col in enumerate(pdf.columns, start=1):
            r = got[(table, col)]
            assert r.position == pos
            assert r.null_count == int(pdf[col].isna().sum())
            assert r.distinct_count == int(pdf[col].dropna().nunique())
            assert r.valid_key == (r.null_count == 0 and r.distinct_count == len(pdf))
    assert got[("farm_data", "id")].declared_key
    assert not got[("farm_data", "region_id")].declared_key
    assert got[("farm_data", "yield")].data_type == "double"


def test_approx_profile_within_five_percent(spark, mid_dir):
    got = p.approx_profile_columns_job(spark, mid_dir).collect()
    assert len(got) == 11 + 2 + 2 + 2 + 11
    for r in got:
        pdf = _pandas(mid_dir, r.table_name)
        exact = int(pdf[r.column_name].dropna().nunique())
        assert r.row_count == len(pdf)
        assert r.null_count == int(pdf[r.column_name].isna().sum())
        assert abs(r.distinct_estimate - exact) <= 0.05 * exact, (r, exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_relationships_brute_force(spark, scale):
    tables = f"{data_root()}/{scale}"
    facts = _pandas(tables, "farm_data")
    rows = {r.from_column: r for r in p.profile_relationships_job(spark, tables).collect()}
    for col, parent_table in [("region_id", "regions"), ("crop_id", "crops"), ("soil_id", "soils")]:
        parents = _pandas(tables, parent_table)
        keys = set(parents[col].dropna())
        vals = facts[col]
        nonnull = vals.dropna()
        orphan = nonnull[~nonnull.isin(keys)]
        matched = nonnull[nonnull.isin(keys)]
        r = rows[col]
        assert r.child_rows == len(facts)
        assert r.null_keys == int(vals.isna().sum())
        assert r.orphan_rows == len(orphan)
        assert r.orphan_keys == orphan.nunique()
        assert r.childless_parents == int((~parents[col].isin(set(nonnull))).sum())
        fan = int(matched.value_counts().max()) if len(matched) else 0
        assert r.max_fan_out == fan
        assert r.cardinality == ("one-to-many" if fan > 1 else "one-to-one")


def test_profile_entities(spark, odd_dir):
    rows = {r.table_name: r for r in p.profile_entities_job(spark, odd_dir).collect()}
    facts = _pandas(odd_dir, "farm_data")
    fd = rows["farm_data"]
    assert fd.row_count == len(facts)
    counts = facts["id"].dropna().value_counts()
    assert fd.duplicate_keys == int((counts > 1).sum())
    assert [a.name for a in fd.attributes] == list(facts.columns)
    assert [a.nullable for a in fd.attributes] == [bool(facts[c].isna().any()) for c in facts.columns]
    assert fd.primary_keys == ["id"]
    assert [k.column for k in fd.foreign_keys] == ["crop_id", "region_id", "soil_id"]
    assert rows["regions"].foreign_keys == []


def test_approx_profile_odd_columns(spark):
    from cropstar.operators.profile import approx_profile_columns
    # Made-up rows: an all-null column and empty text, which is a value.
    df = spark.createDataFrame([(1, None, ""), (2, None, ""), (2, None, None)],
                               "a int, b string, c string")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_estimate)
           for r in approx_profile_columns("t", df).collect()}
    assert got == {"a": (3, 0, 2), "b": (3, 3, 0), "c": (3, 1, 1)}
    empty = approx_profile_columns("t", df.limit(0)).collect()
    assert all((r.row_count, r.null_count, r.distinct_estimate) == (0, 0, 0) for r in empty)
