"""Writers for plain Parquet outputs. Each run recomputes them, so failed writes are recoverable."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerlens.session import run_concurrently
from buyerlens.sources import files


def overwrite_outputs(
    spark: SparkSession,
    output_dir: str,
    outputs: Mapping[str, DataFrame],
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Concurrently overwrite each output at ``<output_dir>/<name>`` and read the results back."""

    def overwrite_output(name: str) -> DataFrame:
        df, path = outputs[name], f"{output_dir}/{name}"
        df.write.parquet(
            path, mode="overwrite", partitionBy=(partition_by or {}).get(name)
        )
        return spark.read.schema(df.schema).parquet(path).select(df.columns)

    written_outputs = run_concurrently(
        spark, *(partial(overwrite_output, name) for name in outputs)
    )
    return dict(zip(outputs, written_outputs, strict=True))


def overwrite_day_partitions(
    df: DataFrame, path: str, partition_col: str, days: Collection[date]
) -> DataFrame:
    """Overwrite only the partitions for ``days`` and return the full table.

    Spark's dynamic partition overwrite skips days with no incoming rows, so existing partitions
    for those days are explicitly overwritten with empty data.
    """
    spark = df.sparkSession
    existing_partitions = set(files.list_child_names(spark, path))
    reprocessed_days = {
        day for day in days if f"{partition_col}={day}" in existing_partitions
    }
    if reprocessed_days:
        days_with_data = {
            row[partition_col] for row in df.select(partition_col).distinct().collect()
        }
        for day in reprocessed_days - days_with_data:
            df.drop(partition_col).limit(0).write.parquet(
                f"{path}/{partition_col}={day}", mode="overwrite"
            )
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)
