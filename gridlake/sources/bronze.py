"""Loading the five bronze tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridlake import schemas
from gridlake.sources.catalog import read_table


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_bronze_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One bronze table stored as Parquet at <source_dir>/<name>.parquet."""
    return spark.read.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Bronze:
    """The five raw tables of the star schema."""

    fact: DataFrame
    plants: DataFrame
    units: DataFrame
    towns: DataFrame
    manufacturers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            schemas.FACT: self.fact,
            schemas.PLANTS: self.plants,
            schemas.UNITS: self.units,
            schemas.TOWNS: self.towns,
            schemas.MANUFACTURERS: self.manufacturers,
        }


def load_bronze(spark: SparkSession, source_dir: str) -> Bronze:
    """Lazily bind the five bronze tables found in source_dir."""
    def read(name: str) -> DataFrame:
        return read_bronze_table(spark, source_dir, name)

    return Bronze(
        fact=read(schemas.FACT),
        plants=read(schemas.PLANTS),
        units=read(schemas.UNITS),
        towns=read(schemas.TOWNS),
        manufacturers=read(schemas.MANUFACTURERS),
    )


def load_bronze_from_catalog(spark: SparkSession, schema: str) -> Bronze:
    """Bind the five bronze tables published in a catalog schema."""
    def read(name: str) -> DataFrame:
        return read_table(spark, name, schema)

    return Bronze(
        fact=read(schemas.FACT),
        plants=read(schemas.PLANTS),
        units=read(schemas.UNITS),
        towns=read(schemas.TOWNS),
        manufacturers=read(schemas.MANUFACTURERS),
    )
