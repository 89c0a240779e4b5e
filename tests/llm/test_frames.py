import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from buyerlens.llm.frames import BATCH_BYTES, BATCH_BYTES_SETTING, map_batches

TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_limit", [None, 2 * BATCH_BYTES])
def test_batch_size_uses_default_limit_unless_session_overrides_it(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
    texts_df = session.range(0, 400, 1, 1).select(
        repeat(lit("a"), TEXT_BYTES).alias("text")
    )
    batch_sizes_df = map_batches(
        texts_df, lambda batch: {"rows": [len(batch)]}, "rows bigint", 1 << 30
    )
    total_rows, max_batch_rows = batch_sizes_df.agg(
        F.sum("rows"), F.max("rows")
    ).first()
    assert total_rows == 400
    assert max_batch_rows * TEXT_BYTES == pytest.approx(
        own_limit or BATCH_BYTES, abs=TEXT_BYTES
    )
