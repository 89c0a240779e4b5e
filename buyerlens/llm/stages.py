"""Stage checkpoints that let a long-running job resume after an interruption."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from buyerlens.llm.frames import store
from buyerlens.sources import files
from buyerlens.sources.scratch import scratch_scope

# Both markers are empty files, so neither can be partially written. The inputs marker's name ends
# in a fingerprint of the input files.
_INPUTS_MARKER_PREFIX = "_inputs-"
_SUCCESS_MARKER = "_finished"


class StageCheckpoints:
    """Checkpoints in ``checkpoint_dir`` for stages computed from the files in ``input_paths``.

    Concurrent runs are not supported. Raises ``ValueError`` if the directory was initialized with
    different input paths, file sizes or modification times.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, input_paths: Sequence[str]
    ) -> None:
        self._spark, self._folder = spark, checkpoint_dir
        marker = _INPUTS_MARKER_PREFIX + _fingerprint(spark, input_paths)
        existing_markers = {
            name
            for name in files.list_child_names(spark, checkpoint_dir)
            if name.startswith(_INPUTS_MARKER_PREFIX)
        }
        if existing_markers - {marker}:
            raise ValueError(
                f"{checkpoint_dir} was made from other input files; use a new folder."
            )
        if not existing_markers:
            files.write_text(spark, f"{checkpoint_dir}/{marker}", "")

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Load a stage's completed checkpoint, or compute and save the stage if there is none.

        Partial output from an interrupted run is left in ``name``; the retry writes to ``name.2``.
        """
        for attempt in count(1):
            path = f"{self._folder}/{name}" + (f".{attempt}" if attempt > 1 else "")
            if not files.exists(self._spark, path):
                break
            if files.exists(self._spark, f"{path}/{_SUCCESS_MARKER}"):
                return self._spark.read.parquet(path)
        with scratch_scope(self._spark):
            df = store(compute(), path)
        files.write_text(self._spark, f"{path}/{_SUCCESS_MARKER}", "")
        return df


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all files without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    return files_df.agg(F.hex(coalesce(bit_xor(file_hash), lit(0)))).first()[0]
