"""Published score outputs: a typed catalog table and a CSV export."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import DecimalType

from buyerlens.functions.numbers import MONEY_TYPE
from buyerlens.sources import files
from buyerlens.sources.schemas import SCORES_SCHEMA, SCORES_TABLE_SCHEMA, column_names

SCORE_COLUMNS = column_names(SCORES_SCHEMA)

# Decimal precision of stored amounts, including cents. Large enough for any computed amount.
MONEY_PRECISION = 28


def cast_to_table_schema(scores: DataFrame) -> DataFrame:
    """Select the nine score columns, casting the ID to string and rounding amounts to cents."""
    return scores.select(SCORE_COLUMNS).withColumns(
        {
            "customer_id": col("customer_id").cast("string"),
            "monetary": col("monetary").cast(MONEY_TYPE),
        }
    )


def ensure_scores_table(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    precision: int = MONEY_PRECISION,
) -> None:
    """Create the scores table if it doesn't exist. The location defaults to the warehouse."""
    columns_ddl = SCORES_TABLE_SCHEMA.format(money_digits=precision)
    statement = (
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet"
    )
    if location is None:
        spark.sql(statement, {"name": name})
    else:
        # The catalog would resolve a relative location against the warehouse directory.
        location = files.make_folder(spark, location)
        spark.sql(
            f"{statement} LOCATION :location", {"name": name, "location": location}
        )


def require_amount_fits(spark: SparkSession, name: str, amount: Decimal) -> None:
    """Raise if ``amount`` overflows the monetary column, so an overwrite doesn't fail midway."""
    column_type = spark.table(name).schema["monetary"].dataType
    if isinstance(column_type, DecimalType):
        if amount >= 10 ** (column_type.precision - column_type.scale) - Fraction(
            1, 200
        ):
            raise ValueError(
                f"{amount} doesn't fit the {column_type.simpleString()} of {name}."
            )


def write_scores_table(scores: DataFrame, name: str) -> None:
    """Overwrite the table's rows, preserving its definition and adding a load timestamp."""
    timestamped_df = cast_to_table_schema(scores).withColumn(
        "created_at", current_timestamp()
    )
    aligned_df = timestamped_df.select(scores.sparkSession.table(name).columns)
    aligned_df.write.insertInto(name, overwrite=True)


def write_scores_csv(scores: DataFrame, path: str) -> None:
    """Overwrite the CSV export folder. Each part file has a header, and amounts are unrounded."""
    # Cast to string, or the CSV writer would format a zero amount as 0E-8.
    formatted_df = scores.withColumn("monetary", col("monetary").cast("string"))
    formatted_df.select(SCORE_COLUMNS).write.csv(path, mode="overwrite", header=True)


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export, failing on a bad header or malformed value instead of yielding nulls."""
    return spark.read.csv(
        path, SCORES_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )
