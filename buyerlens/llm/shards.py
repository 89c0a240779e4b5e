"""A sharded key-to-vector table of any size, with block-wise lookups and aggregation.

A block is a row with a ``block`` number and its distinct ``keys``. All data exchanged between one
task and one shard is packed into a single row, so Spark doesn't handle a row per key.

Keys below ``FIRST_JOINED_KEY`` ("held" keys) are a small, bounded set used by most blocks, so tasks
keep their vectors in memory. The remaining ("joined") keys are looked up with a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerlens.llm.arrays import compress_ints, inflate, run_start_mask, unpack_lists
from buyerlens.llm.frames import Columns

# A part is a row that packs a subset of one shard's keys with their vectors.
PART_SCHEMA = "shard bigint, keys binary, vectors binary"

# Sets the shard count so that, on average, a shard serves at most this many blocks' worth of keys.
BLOCKS_PER_SHARD = 4

# Average number of blocks a task processes sequentially. It can be up to twice this so that tasks
# run in full waves, or lower if cores would otherwise be idle.
BLOCKS_PER_TASK = 8

FIRST_JOINED_KEY = 1 << 31

# A block, its sorted keys, and the vectors for keys >= ``FIRST_JOINED_KEY``.
BlockLookupResult = tuple[dict, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shards:
    """Shard layout for a table with ``width`` values of ``dtype`` per key, used by ``tasks`` tasks.

    Held keys are stored in the first ``count`` shards, and joined keys in the next ``count``.
    """

    count: int
    tasks: int
    width: int
    dtype: str

    @classmethod
    def serving(cls, blocks: DataFrame, width: int, dtype: str) -> "Shards":
        spark = blocks.sparkSession
        n_blocks = blocks.count()
        n_shards = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            n_blocks // BLOCKS_PER_SHARD,
        )
        cores = spark.sparkContext.defaultParallelism
        return cls(
            n_shards,
            cores * max(1, n_blocks // (cores * BLOCKS_PER_TASK)),
            width,
            dtype,
        )

    def parts(self, keys: np.ndarray, vectors: np.ndarray) -> dict[str, list]:
        """Partition keys and vectors by shard and pack them into ``PART_SCHEMA`` rows."""
        shard_indices, vectors = self._places(keys), np.ascontiguousarray(
            vectors, self.dtype
        )
        return {
            "shard": list(shard_indices),
            "keys": [compress_ints(keys[idx]) for idx in shard_indices.values()],
            "vectors": [
                vectors.take(idx, axis=0).tobytes() for idx in shard_indices.values()
            ],
        }

    def parts_of(self, df: DataFrame) -> DataFrame:
        """Pack a DataFrame of ``key`` and ``vector`` into ``PART_SCHEMA`` rows."""

        def split_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors = np.asarray(batch["vector"].flatten()).reshape(-1, self.width)
                yield pa.record_batch(self.parts(np.asarray(batch["key"]), vectors))

        return df.select("key", "vector").mapInArrow(split_by_shard, PART_SCHEMA)

    def summed(self, parts: DataFrame) -> DataFrame:
        """Sum vectors by key, returning one part per shard with the ``total`` of its vectors."""

        def sum_shard(group: pa.Table) -> pa.Table:
            keys, sums = sum_by_key(_decompress_keys(group), self.vectors(group))
            part = {"shard": group["shard"][:1], "keys": [compress_ints(keys)]}
            return pa.table(
                {**part, "vectors": [sums.tobytes()], "total": [sums.sum(0, float)]}
            )

        return parts.groupBy("shard").applyInArrow(
            sum_shard, f"{PART_SCHEMA}, total array<double>"
        )

    def held(self, table: DataFrame) -> np.ndarray:
        """Collect the vectors of the table's held keys to the driver, sorted by key."""
        parts = (
            table.where(col("shard") < self.count).select("keys", "vectors").toArrow()
        )
        return self._in_order(parts)[1]

    def joined_rows(self, table: DataFrame) -> DataFrame:
        """Return one row of ``key`` and ``vector`` for each joined key in the table."""

        def explode_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                keys = _decompress_keys(batch)
                offsets = np.arange(len(keys) + 1) * self.width
                vectors = pa.ListArray.from_arrays(
                    offsets, self.vectors(batch).ravel().astype(float)
                )
                yield pa.record_batch({"key": keys, "vector": vectors})

        return self._joined(table).mapInArrow(
            explode_parts, "key bigint, vector array<double>"
        )

    def requests(self, blocks: DataFrame) -> DataFrame:
        """Return the joined keys each task needs from each shard, deduplicated across blocks."""
        schema_ddl = "task int, shard bigint, keys binary"
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def build_requests(group: pa.Table) -> pa.Table:
            keys = _decompress_keys(group)
            keys = np.sort(keys[keys >= FIRST_JOINED_KEY])
            keys = keys[run_start_mask(keys)]
            shard_indices = self._places(keys)
            packed_keys = [compress_ints(keys[idx]) for idx in shard_indices.values()]
            tasks = [group["task"][0].as_py()] * len(shard_indices)
            return pa.table(
                {"task": tasks, "shard": list(shard_indices), "keys": packed_keys},
                schema=schema,
            )

        return (
            self._dealt(blocks)
            .select("task", "keys")
            .groupBy("task")
            .applyInArrow(build_requests, schema_ddl)
        )

    def answers(self, requests: DataFrame, table: DataFrame) -> DataFrame:
        """Look up the vectors for each request. The table must contain every requested key."""

        def lookup_vectors(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            keys = inflate(shard["keys"][0].as_py())
            vectors = self.vectors(shard)
            indices = (
                np.searchsorted(keys, inflate(packed))
                for packed in shard_requests["keys"].to_pylist()
            )
            results = pa.array(
                [vectors.take(idx, axis=0).tobytes() for idx in indices], pa.binary()
            )
            return shard_requests.append_column("vectors", results)

        by_shard = requests.groupBy("shard").cogroup(
            self._joined(table).groupBy("shard")
        )
        return by_shard.applyInArrow(lookup_vectors, f"task int, {PART_SCHEMA}")

    def map_blocks(
        self,
        blocks: DataFrame,
        responses: DataFrame,
        func: Callable[[Iterator[BlockLookupResult]], Iterator[Columns]],
        schema_ddl: str,
    ) -> DataFrame:
        """Apply ``func`` to an iterator over each task's blocks, with their keys and vectors."""
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def attach_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[BlockLookupResult]:
            lookup_keys = np.empty(0, np.int64)
            vectors = np.empty((0, self.width), self.dtype)
            rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
            for is_block, group in groupby(rows, lambda row: row["block"][0].is_valid):
                if not is_block:
                    lookup_keys, vectors = self._in_order(pa.Table.from_batches(group))
                    continue
                for (block,) in (row.to_pylist() for row in group):
                    keys = inflate(block["keys"])
                    indices = np.searchsorted(
                        lookup_keys, keys[keys >= FIRST_JOINED_KEY]
                    )
                    yield block, keys, vectors.take(indices, axis=0)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in func(attach_vectors(batches)):
                yield pa.record_batch(columns, schema=schema)

        # Lookup responses have a null block number, so they sort first in each partition.
        df = self._dealt(blocks).unionByName(responses, allowMissingColumns=True)
        df = df.repartitionById(self.tasks, col("task")).sortWithinPartitions("block")
        return df.mapInArrow(map_partition, schema_ddl)

    def vectors(self, parts: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Unpack the vectors in ``parts`` into a 2D array with one vector per row."""
        return unpack_lists(parts["vectors"], self.dtype)[0].reshape(-1, self.width)

    def _joined(self, table: DataFrame) -> DataFrame:
        return table.where(col("shard") >= self.count)

    def _dealt(self, blocks: DataFrame) -> DataFrame:
        return blocks.withColumn("task", pmod(F.hash("block"), lit(self.tasks)))

    def _in_order(self, parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = _decompress_keys(parts)
        order = np.argsort(keys)
        return keys[order], self.vectors(parts).take(order, axis=0)

    def _places(self, keys: np.ndarray) -> dict[int, np.ndarray]:
        shards = keys % self.count + self.count * (keys >= FIRST_JOINED_KEY)
        order = np.argsort(
            shards.astype(np.min_scalar_type(2 * self.count)), kind="stable"
        )
        shards = shards[order]
        starts = np.flatnonzero(run_start_mask(shards))
        return dict(zip(shards[starts].tolist(), np.split(order, starts[1:])))


def sum_by_key(keys: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the vectors for each key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.empty((len(unique_keys), vectors.shape[1]), vectors.dtype)
    for total, column in zip(sums.T, vectors.T):
        total[:] = np.bincount(inverse, column)
    return unique_keys, sums


def _decompress_keys(parts: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.concatenate([inflate(keys) for keys in parts["keys"].to_pylist()])
