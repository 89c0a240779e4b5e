"""Model evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, var_pop

from buyerlens.functions.nulls import not_null
from buyerlens.functions.numbers import safe_divide
from buyerlens.operators.ranking import rank_rows


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""

    def __init__(self, passes: int) -> None:
        super().__init__(
            f"The fit had not converged after {passes} passes; raise max_passes."
        )


def area_under_roc(rows: DataFrame, score: str, outcome: str) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive row outscores a negative one.

    Ties count as half. Returns ``None`` unless both classes are present.
    """
    counts = rows.filter(not_null(score)).groupBy(score)
    counts = counts.agg(
        count_if(outcome).alias("_yes"), count_if(~col(outcome)).alias("_no")
    )
    ranked, _ = rank_rows(counts, [score], {"_no_so_far": "_no"})
    n_pos = col("_yes").cast("decimal(19,0)")
    n_neg = col("_no")
    twice_u_statistic = F.sum(n_pos * (2 * col("_no_so_far") - n_neg))
    return ranked.agg(
        safe_divide(twice_u_statistic, 2 * F.sum(n_pos) * F.sum(n_neg))
    ).first()[0]


def squared_errors(
    rows: DataFrame, actual: Column, **estimates: Column
) -> dict[str, float | None]:
    """Compute the mean squared error of each named estimate and of the best constant baseline."""
    errors = [
        avg((estimate - actual) ** 2).alias(f"{name}_error")
        for name, estimate in estimates.items()
    ]
    return rows.agg(*errors, var_pop(actual).alias("constant_error")).first().asDict()
