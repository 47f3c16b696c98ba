"""The crop star: table names, stored schemas, keys and relationships.

The stored star has three dimensions (region, crop, soil) and one fact
table, ``farm_data``.  Table files live in one folder as
``<folder>/<table>.parquet``; :func:`read_table` and :class:`Star` load
them.  Jobs that change tables give them new versions, which
:func:`save_star` makes a star of its own.  Operators take DataFrames, so
any other storage works as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cropstar.session import new_work_dir
from cropstar.sources.tables import CATALOG_PREFIX, read_line, read_version, write_line


@dataclass(frozen=True)
class Dimension:
    """A stored dimension: its table, key and name column."""

    label: str          # short name used in reports: region, crop, soil
    table: str          # stored table name
    key: str            # primary key column, also the fact's foreign key
    name: str           # name column
    drop_table: str     # CSV drop of this dimension (name before id)
    drop_name: str      # header of the name field in the drop


REGION = Dimension("region", "regions", "region_id", "region_name", "region_table", "Region")
CROP = Dimension("crop", "crops", "crop_id", "crop_name", "crop_table", "Crop")
SOIL = Dimension("soil", "soils", "soil_id", "soil_type", "soil_table", "Soil_Type")
DIMENSIONS = (REGION, CROP, SOIL)
DIMENSION_BY_LABEL = {d.label: d for d in DIMENSIONS}

FACT_TABLE = "farm_data"
FACT_KEY = "id"

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("crop_id", T.IntegerType()),
    T.StructField("soil_id", T.IntegerType()),
    T.StructField("rainfall", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("fertilizer_used", T.IntegerType()),
    T.StructField("irrigation_used", T.IntegerType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("days_to_harvest", T.IntegerType()),
    T.StructField("yield", T.DoubleType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FLAGS = ("fertilizer_used", "irrigation_used")
# The ten fields of an observation record, i.e. the fact without its id.
RECORD_COLUMNS = FACT_COLUMNS[1:]


def dimension_schema(dim: Dimension) -> T.StructType:
    return T.StructType([T.StructField(dim.key, T.IntegerType()),
                         T.StructField(dim.name, T.StringType())])


# Wide observation columns and the stored fact column each one becomes.
WIDE_MEASURES = {
    "Rainfall_mm": "rainfall",
    "Temperature_Celsius": "temperature",
    "Fertilizer_Used": "fertilizer_used",
    "Irrigation_Used": "irrigation_used",
    "Weather_Condition": "weather_condition",
    "Days_to_Harvest": "days_to_harvest",
    "Yield_tons_per_hectare": "yield",
}
WIDE_CATEGORIES = {"Region": REGION, "Crop": CROP, "Soil_Type": SOIL}

# Fact CSV header names, in the order the fact CSV is written.
FACT_CSV_COLUMNS = ["id", "region_id", "crop_id", "soil_id", *WIDE_MEASURES]
INTEGER_FIELDS = ["id", "region_id", "crop_id", "soil_id", "Days_to_Harvest"]
DECIMAL_FIELDS = ["Rainfall_mm", "Temperature_Celsius", "Yield_tons_per_hectare"]

# Declared foreign keys of the fact: (fact column, dimension).
FOREIGN_KEYS = [(d.key, d) for d in DIMENSIONS]
# Declared primary key of every stored table.
PRIMARY_KEYS = {FACT_TABLE: FACT_KEY, **{d.table: d.key for d in DIMENSIONS}}
STORED_TABLES = [FACT_TABLE, REGION.table, CROP.table, SOIL.table]


#: A star given as names of table versions instead of a folder of tables.
STAR_PREFIX = "star:"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def save_star(spark: SparkSession, tables_dir: str, versions: dict[str, str]) -> str:
    """A star like the one at ``tables_dir``, with some tables in other versions.

    The returned name serves every job as ``tables_dir``.
    """
    while tables_dir.startswith(STAR_PREFIX):
        below = _saved_star(spark, tables_dir)
        tables_dir, versions = below["tables_dir"], {**below["versions"], **versions}
    target = new_work_dir(spark, "stars")
    write_line(spark, target, {"tables_dir": tables_dir, "versions": versions})
    return STAR_PREFIX + target


def _saved_star(spark: SparkSession, name: str) -> dict:
    return read_line(spark, name.removeprefix(STAR_PREFIX))


def table_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The name of the version in which the star at ``tables_dir`` holds a table.

    ``tables_dir`` is a folder of ``<table>.parquet`` data sets, a saved star,
    or ``catalog:<database>`` for the tables registered in Spark's catalog.
    """
    if tables_dir.startswith(STAR_PREFIX):
        star = _saved_star(spark, tables_dir)
        return star["versions"].get(name) or table_version(spark, star["tables_dir"], name)
    if tables_dir.startswith(CATALOG_PREFIX):
        database = tables_dir.removeprefix(CATALOG_PREFIX)
        return CATALOG_PREFIX + (f"{database}.{name}" if database else name)
    return table_path(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of a star."""
    return read_version(spark, table_version(spark, tables_dir, name))


class Star:
    """The tables of one star, read lazily on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._versions: dict[str, str] = {}
        self._cache: dict[str, DataFrame] = {}

    def version(self, name: str) -> str:
        if name not in self._versions:
            self._versions[name] = table_version(self.spark, self.tables_dir, name)
        return self._versions[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_version(self.spark, self.version(name))
        return self._cache[name]

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_TABLE)

    def dimension(self, dim: Dimension) -> DataFrame:
        return self.table(dim.table)
