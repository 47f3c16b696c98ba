"""Typing a JSON observation record with built-in expressions.

A feed line is parsed once into a VARIANT; each field's JSON type is read
from the variant so that, for instance, the number ``5`` and the text
``"5"`` can be told apart from ``true`` or ``5.0``.  A line is an object
only when it is one JSON object with nothing but white space around it;
the parser stops after the first value, so trailing text is detected
separately by counting brackets outside string literals.

The work is laid out as successive projections (parse, then extract each
field once, then type it) so that no expensive expression is evaluated
twice per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropstar.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, strip_ws

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
RECORD_FIELDS = {
    "region_id": "int", "crop_id": "int", "soil_id": "int",
    "rainfall": "double", "temperature": "double",
    "fertilizer_used": "flag", "irrigation_used": "flag",
    "weather_condition": "text", "days_to_harvest": "int", "yield": "double",
}

# JSON string literals, replaced by "" before brackets are counted.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _first_close_at_end(bare: Column) -> Column:
    """True when bracket depth first returns to zero at the last character."""
    def step(ch):
        return F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)
    end = F.aggregate(
        F.split(bare, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("i"), F.lit(-1).alias("z")),
        lambda acc, ch: F.struct(
            (acc["d"] + step(ch)).alias("d"),
            (acc["i"] + 1).alias("i"),
            F.when((acc["z"] < 0) & (acc["d"] + step(ch) == 0), acc["i"]).otherwise(acc["z"]).alias("z")),
        lambda acc: acc["z"])
    return end == F.length(bare) - 1


def is_single_object(value: Column, variant: Column) -> Column:
    """True when ``value`` is exactly one JSON object, white space around it allowed.

    Flat objects, the common case, are settled by counting braces; only
    text with nested brackets is scanned character by character.
    """
    bare = F.regexp_replace(F.regexp_replace(value, _STRING_LITERAL, '""'), r"^\s+|\s+$", "")
    flat = (_count(bare, "{") == 1) & (_count(bare, "[") == 0)
    single = F.when(flat, (_count(bare, "}") == 1) & F.endswith(bare, F.lit("}"))) \
        .otherwise(_first_close_at_end(bare))
    return (variant.isNotNull()
            & F.startswith(F.schema_of_variant(variant), F.lit("OBJECT"))
            & F.startswith(bare, F.lit("{"))
            & single)


def extract_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_obj`` and, per record field, its JSON type ``_t_<name>`` and
value as text ``_s_<name>`` (null when absent, ``VOID`` type for null).
    Of a repeated key name the last value counts."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = lines.withColumn("_v", F.try_parse_json(F.col(value_col)))
    with_obj = parsed.withColumn("_obj", F.coalesce(is_single_object(F.col(value_col), F.col("_v")),
                                                    F.lit(False)))
    fields = with_obj.select("*", *[F.variant_get(F.col("_v"), f"$.{k}", "variant").alias(f"_f_{k}")
                                    for k in RECORD_FIELDS])
    typed = fields.select(
        *[c for c in fields.columns if not c.startswith("_f_")],
        *[F.schema_of_variant(F.col(f"_f_{k}")).alias(f"_t_{k}") for k in RECORD_FIELDS],
        *[F.try_variant_get(F.col(f"_f_{k}"), "$", "string").alias(f"_s_{k}") for k in RECORD_FIELDS])
    return typed.drop("_v")


def fitted(name: str, kind: str) -> tuple[Column, Column]:
    """``(value, fits)`` for one extracted field.

    A JSON null fits every field (the value is null).  Integers take a
    JSON integer or a string of an optional sign and digits; flags also
    take true and false; decimals take a JSON number or a string holding
    a finite decimal; text takes a JSON string.
    """
    t = F.col(f"_t_{name}")
    text = F.col(f"_s_{name}")
    is_null = t == F.lit("VOID")
    if kind in ("int", "flag"):
        s = strip_ws(text)
        value = (F.when(t.isin(*INTEGER_TYPES), text.try_cast("int"))
                 .when((t == "STRING") & s.rlike(INTEGER_PATTERN), s.try_cast("int")))
        if kind == "flag":
            value = value.when(t == "BOOLEAN", F.when(text == "true", 1).otherwise(0))
    elif kind == "double":
        s = strip_ws(text)
        numeric = t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | F.startswith(t, F.lit("DECIMAL"))
        raw = (F.when(numeric, text.try_cast("double"))
               .when((t == "STRING") & s.rlike(DECIMAL_PATTERN), s.try_cast("double")))
        value = F.when(~F.isnan(raw) & (F.abs(raw) < F.lit(float("inf"))), raw)
    else:
        value = F.when(t == "STRING", text)
    return value, is_null | value.isNotNull()
