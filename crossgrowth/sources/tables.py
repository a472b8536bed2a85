"""Reading the report inputs under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossgrowth.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """An input lacks a declared column or has one that cannot be cast."""


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``.

    ``location`` is a folder holding one ``<name>.parquet`` file or folder per
    table.
    """
    return os.path.join(location, f"{name}.parquet") if "://" not in location else f"{location.rstrip('/')}/{name}.parquet"


#: Where the loaders put each feed's accepted rows; other tables are under ``reference``.
LOADED_FEEDS = {"cluster_week_sale": "cluster_sales", "rep_dashboard": "rep_sales"}


def loaded_path(folder: str, name: str) -> str:
    """Path of table ``name`` among the tables that the loaders wrote to ``folder``."""
    base = folder.rstrip("/")
    return f"{base}/{LOADED_FEEDS[name]}/load_status=accepted" if name in LOADED_FEEDS else f"{base}/reference/{name}"


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, cast to their types.

    Column names match case-insensitively, as in the warehouse the report was
    written for.  A missing column raises :class:`SchemaMismatch`; a cast that
    the type system forbids raises at analysis, and a value that cannot be cast
    raises when the data is read (ANSI casting).
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        src = present[field.name.lower()]
        col = F.col(f"`{src.name}`")
        if src.dataType != field.dataType:
            if isinstance(src.dataType, (T.StructType, T.ArrayType, T.MapType, T.BinaryType)):
                raise SchemaMismatch(
                    f"{name}.{field.name}: {src.dataType.simpleString()} cannot be read as "
                    f"{field.dataType.simpleString()}")
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_input(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read one of the ten report inputs from ``location`` under its schema.

    ``name`` is a table name of :data:`crossgrowth.sources.schemas.SCHEMAS`.
    If ``location`` names a catalog table (``catalog:db.table``) it is read
    with ``spark.table``; ``loaded:folder`` reads the tables that the loaders
    wrote to a folder; otherwise ``location`` is a folder of Parquet tables.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown input {name!r}; expected one of {sorted(SCHEMAS)}")
    if location.startswith("catalog:"):
        raw = spark.table(f"{location[len('catalog:'):]}.{name}" if location != "catalog:" else name)
    elif location.startswith("loaded:"):
        raw = spark.read.parquet(loaded_path(location[len("loaded:"):], name))
    else:
        raw = spark.read.parquet(table_path(location, name))
    return conform(raw, SCHEMAS[name], name)


class Inputs:
    """The report's inputs at one location, read lazily and once each."""

    def __init__(self, spark: SparkSession, location: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_input(self.spark, name, self.location)
        return self._frames[name]

    @property
    def cluster_sales(self) -> DataFrame:
        return self["cluster_week_sale"]

    @property
    def rep_sales(self) -> DataFrame:
        return self["rep_dashboard"]

    @property
    def days(self) -> DataFrame:
        return self["fiscal_day"]

    @property
    def weeks(self) -> DataFrame:
        return self["fiscal_week"]

    @property
    def assignment(self) -> DataFrame:
        return self["account_rep"]

    @property
    def territory(self) -> DataFrame:
        return self["territory_map"]

    @property
    def job_class(self) -> DataFrame:
        return self["job_code_class"]

    @property
    def account_cluster(self) -> DataFrame:
        return self["account_cluster_map"]

    @property
    def site(self) -> DataFrame:
        return self["site_detail"]

    @property
    def employee(self) -> DataFrame:
        return self["employee_version"]
