"""Campaign uplift: the spend of contacted customers compared with a control group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    inline,
    lit,
    make_dt_interval,
    sqrt,
    struct,
    var_samp,
    when,
)

from buyerlens.functions.numbers import safe_divide, sum_money
from buyerlens.operators.ranking import rank_rows


def spend_after_contacts(
    contacts: DataFrame, invoices: DataFrame, hours: int
) -> DataFrame:
    """Return ``contact_id, outcome``: the customer's spend within ``hours`` after each contact.

    A join would pair each of a customer's contacts with all of their purchases. Instead, purchases
    and window boundaries are sorted together, and the outcome is the difference in cumulative
    spend between the two boundaries. A single customer's rows can span many tasks.
    """
    if hours < 1:
        raise ValueError("The window must last at least an hour.")

    def boundary(time: Column, sign: int) -> Column:
        return struct(time.alias("time"), lit(sign).alias("sign"))

    start = col("contacted_at")
    bounds = array(
        boundary(start, -1), boundary(start + make_dt_interval(hours=lit(hours)), 1)
    )
    boundary_events = contacts.select("customer_id", "contact_id", inline(bounds))
    purchases = invoices.groupBy("customer_id", col("invoice_date").alias("time")).agg(
        sum_money("total").alias("amount")
    )
    # Boundaries sort before purchases with the same timestamp, so the window is [start, end).
    sort_keys = ["customer_id", "time", asc_nulls_last("contact_id")]
    events = boundary_events.unionByName(purchases, allowMissingColumns=True)
    ranked = rank_rows(events, sort_keys, {"spent": "amount"}).rows
    signed_spend = when(col("sign") > 0, col("spent")).otherwise(-col("spent"))
    boundary_totals = ranked.filter(col("sign").isNotNull())
    return boundary_totals.groupBy("contact_id").agg(
        F.sum(signed_spend).alias("outcome")
    )


def uplift_per_segment(outcomes: DataFrame) -> DataFrame:
    """Compare the mean outcomes of the treatment and control groups in each segment.

    Expects one row per contact with ``segment, is_control, cost, outcome``.
    """

    def group_value(column: str, is_control: bool) -> Column:
        return when(col("is_control") == is_control, col(column))

    def mean(value: Column) -> Column:
        return safe_divide(F.sum(value), count(value))

    def variance_of_mean(value: Column) -> Column:
        return safe_divide(var_samp(value), count(value))

    treated = group_value("outcome", False)
    controls = group_value("outcome", True)
    return outcomes.groupBy("segment").agg(
        count(treated).alias("treated"),
        count(controls).alias("controls"),
        mean(treated).alias("treated_mean"),
        mean(controls).alias("control_mean"),
        (mean(treated) - mean(controls)).alias("uplift"),
        sqrt(variance_of_mean(treated) + variance_of_mean(controls)).alias("std_error"),
        mean(group_value("cost", False)).alias("mean_cost"),
    )
