"""Model parameter storage in a name/value table. Previous fits are kept as table versions."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from buyerlens.sources.tables import create_local_df
from buyerlens.sources.versioned import VersionedTable

_SCHEMA = "name string, value double"


def save_parameters(
    spark: SparkSession, path: str, parameters: Mapping[str, float]
) -> None:
    df = create_local_df(spark, parameters.items(), _SCHEMA).coalesce(1)
    VersionedTable(spark, path, _SCHEMA).replace(df)


def load_parameters(spark: SparkSession, path: str) -> dict[str, float]:
    return dict(VersionedTable.open(spark, path).read().collect())
