"""Pre-aggregated invoice totals that avoid a full scan of order lines for each batch of orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.functions.numbers import sum_money
from buyerlens.operators.pruning import narrowed_to
from buyerlens.operators.purchases import invoice_totals
from buyerlens.sources.versioned import VersionedTable
from buyerlens.streaming.runner import AVAILABLE_NOW, read_stream, run_stream

_SCHEMA = "invoice_no string, num_lines bigint, total decimal(28,2)"


class InvoiceTotalsStore:
    """Persist ``invoice_totals`` for the lines matching ``counted`` in a stream's ``folder``.

    Each order line file is read only once. Its totals are stored sorted by invoice, so lookups
    for a batch of orders can skip unrelated data regardless of the input layout.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, counted: Column
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._counted = counted
        self._folder = f"{folder}/invoice_sums"
        path = f"{self._folder}/sums"
        self._sums = VersionedTable(spark, path, _SCHEMA, sorted_by=["invoice_no"])

    def of(self, orders: DataFrame) -> DataFrame:
        """Ingest new lines; return ``invoice_no, num_lines, total`` for at least these orders."""

        def append_totals(lines: DataFrame, version: int) -> None:
            self._sums.append(invoice_totals(lines), version)

        lines = read_stream(self._spark, self._data_dir, "order_items", self._folder)
        amounts = lines.filter(self._counted).select("invoice_no", "line_total")
        run_stream(amounts, append_totals, self._folder, AVAILABLE_NOW)
        return (
            narrowed_to(self._sums.read(), orders)
            .groupBy("invoice_no")
            .agg(
                F.sum("num_lines").alias("num_lines"), sum_money("total").alias("total")
            )
        )
