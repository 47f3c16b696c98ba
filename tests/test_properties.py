"""Property tests: column expressions against plain-Python statements of the
same rules, and gapless ids against a sort."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cropstar.functions.text import strict_double, strict_int, strict_long, text_flag
from cropstar.operators.ids import dense_ids

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

# Made-up field texts: digits, signs, points, exponents, spaces and letters.
field_text = st.one_of(
    st.none(),
    st.text(alphabet=" \t\xa0+-.eE0123456789aintfTRUErue,", max_size=12),
    st.from_regex(r"\s*[+-]?[0-9]{1,12}(\.[0-9]{0,4})?\s*", fullmatch=True),
)


def py_int(text, lo=-2**31, hi=2**31 - 1):
    if text is None:
        return None
    s = text.strip()
    if not INTEGER.fullmatch(s):
        return None
    v = int(s)
    return v if lo <= v <= hi else None


def py_double(text):
    if text is None:
        return None
    s = text.strip()
    if not DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def py_flag(text):
    return 1 if text is not None and text.strip().lower() == "true" else 0


@settings(max_examples=15, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=40))
def test_conversions_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", strict_int("t").alias("n"), strict_long("t").alias("l"),
                    strict_double("t").alias("d"), text_flag("t").alias("f")).collect()
    for row in got:
        t = texts[row.i]
        assert row.n == py_int(t), (t, row.n)
        assert row.l == py_int(t, -2**63, 2**63 - 1), (t, row.l)
        assert row.d == py_double(t), (t, row.d)
        assert row.f == py_flag(t), (t, row.f)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10**6, max_value=10**6), min_size=1, max_size=300, unique=True),
       st.integers(min_value=1, max_value=7), st.integers(min_value=0, max_value=50))
def test_dense_ids_rank_unique_keys(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = dense_ids(df, ["k"], start=start, partitions=4).collect()
    expected = {k: start + i + 1 for i, k in enumerate(sorted(keys))}
    assert {r.k: r.id for r in got} == expected
