"""Lookalike scoring: find customers whose buying habits resemble those of tagged customers."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    pmod,
    weekday,
    xxhash64,
)

from buyerlens.functions.numbers import sum_money
from buyerlens.models.linear import LinearModel, fit_logistic
from buyerlens.operators.purchases import (
    clean_shop,
    filter_known_customers,
    purchase_aggregates,
)
from buyerlens.session import run_concurrently
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import Shop


def compute_buying_habits(shop: Shop) -> DataFrame:
    """Return ``buyer_totals`` plus each customer's quantity statistics and weekend order count."""
    shop = clean_shop(shop)
    units = F.abs(col("quantity").cast("bigint"))
    invoices = shop.items.groupBy("invoice_no").agg(
        count("*").alias("num_lines"),
        sum_money("line_total").alias("total"),
        F.sum(units).alias("units"),
        F.max(units).alias("largest_line"),
        count_if(units <= 1).alias("single_lines"),
    )
    habits = (
        shop.orders.join(invoices, "invoice_no")
        .groupBy("customer_id")
        .agg(
            *purchase_aggregates(),
            F.sum("units").alias("units"),
            F.max("largest_line").alias("largest_line"),
            F.sum("single_lines").alias("single_lines"),
            count_if(weekday("invoice_date") >= 5).alias("weekend_orders"),
        )
    )
    return filter_known_customers(habits, shop.customers)


def _feature_columns() -> dict[str, Column]:
    lines = col("num_lines")
    orders = col("num_orders")
    return {
        "log_spend": log1p(greatest("spend", lit(0))),
        "log_orders": log1p(orders),
        "log_lines_per_order": log1p(lines / orders),
        "log_units_per_line": log1p(col("units") / lines),
        "log_largest_line": log1p("largest_line"),
        "single_share": col("single_lines") / lines,
        "weekend_share": col("weekend_orders") / orders,
    }


def lookalike_scores(habits: DataFrame, tagged: DataFrame, folds: int) -> DataFrame:
    """Return ``customer_id, spend, has_tag, score``, where ``score`` is the tag probability.

    Scores are out-of-fold predictions: each fold is scored by a model fitted on the others, so a
    customer's own tag never leaks into their score. Folds are assigned by hashing buying habits,
    so they are independent of customer ids.
    """
    if folds < 2:
        raise ValueError("There must be at least two folds.")
    fold = pmod(xxhash64(*habits.drop("customer_id").columns), folds).cast("int")
    features = _feature_columns()
    buyers = materialize(
        habits.withColumn("fold", fold)
        .join(
            tagged.select("customer_id", lit(True).alias("has_tag")),
            "customer_id",
            "left",
        )
        .fillna({"has_tag": False})
    ).withColumns(features)

    def fit_fold(holdout_fold: int) -> LinearModel:
        train_df = buyers.filter(col("fold") != holdout_fold)
        return fit_logistic(train_df, list(features), col("has_tag"))

    models = run_concurrently(
        buyers.sparkSession, *(partial(fit_fold, i) for i in range(folds))
    )
    score = array(*(model.probability() for model in models))[col("fold")]
    return buyers.select("customer_id", "spend", "has_tag", score.alias("score"))
