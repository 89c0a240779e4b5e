import pytest
from pyspark.sql.functions import raise_error

from buyerlens.llm.stages import StageCheckpoints
from tests.support import collect_sorted_rows


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "source"
    path.mkdir()
    (path / "a").write_text("one")
    return path


def test_reuses_completed_stages_and_recomputes_failed_stage(spark, source, out):
    checkpoints = StageCheckpoints(spark, out, [str(source)])
    checkpoints.result("first", lambda: spark.range(2))
    checkpoints.result("empty", lambda: spark.range(0))
    with pytest.raises(Exception, match="stopped"):
        checkpoints.result(
            "last", lambda: spark.range(9).filter(raise_error("stopped").isNull())
        )

    checkpoints = StageCheckpoints(spark, out, [str(source)])
    assert collect_sorted_rows(checkpoints.result("first", pytest.fail)) == [(0,), (1,)]
    assert collect_sorted_rows(checkpoints.result("empty", pytest.fail), "id") == []
    assert collect_sorted_rows(checkpoints.result("last", lambda: spark.range(1))) == [
        (0,)
    ]
    assert collect_sorted_rows(checkpoints.result("last", pytest.fail)) == [(0,)]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/last.2")) == [(0,)]


@pytest.mark.parametrize("changed", ["a", "b"])
def test_modified_or_added_input_file_raises(spark, source, out, changed):
    StageCheckpoints(spark, out, [str(source)])
    (source / changed).write_text("other")
    with pytest.raises(ValueError, match="other input files"):
        StageCheckpoints(spark, out, [str(source)])
