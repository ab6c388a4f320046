"""Exact top-k search by integer inner product, using a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to that pivot. Range partitioning on this key splits the
table into equal-sized *shards*, even with skewed pivots or duplicate vectors. Each shard is a sequence of annuli.

Search runs in two phases. Each query first searches its *home* shard, the one covering its own key, and the k-th score
there becomes its pruning threshold (``floor``). It is then routed only to the other shards whose upper bound meets that
threshold. Queries are grouped into blocks, so a task holds one shard and one block. Clustered vectors allow most shards
and annuli to be pruned. Uniformly distributed high-dimensional vectors need a near-full scan, as with any exact index.
"""

import itertools
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from ridelens.llm.annuli import (
    NO_SCORE,
    Outlines,
    Shard,
    distances,
    fit_pivots,
    to_padded_matrix,
    norms,
    row_slices,
)
from ridelens.llm.arrays import Ragged, run_offsets
from ridelens.llm.corpus import materialize_and_cleanup
from ridelens.locations import AnyPath, Location

# Caps the directory size (one row per shard plus one per pivot). Past this limit, shards get larger instead.
MAX_SHARDS = 1 << 20

_QUERY_KEY = ["query_id", "variant"]
_QUERY_COLUMNS = [*_QUERY_KEY, "vector"]
_PIVOT_ASSIGNMENT_SCHEMA = "pivot long, distance double, vec_id long, vector binary"
_ANNULI_SCHEMA = "shard int, pivot long, inner double, outer double, longest double, ids binary, vectors binary"
_ROUTED_QUERY_SCHEMA = (
    "query_id long, variant long, vector array<long>, floor long, shard int"
)
_RESULT_SCHEMA = "query_id long, variant long, vec_id long, score long"


@dataclass(frozen=True)
class IndexConfig:
    """Index sizing parameters. They do not affect search results.

    The pivot count is the square root of the row count, capped at ``pivots``. Pivots are fitted on a sample of
    ``sample_per_pivot`` rows each. An annulus holds up to ``annulus_rows`` vectors. Each shard and each query block
    holds about ``block_components`` vector components.
    """

    pivots: int = 512
    sample_per_pivot: int = 16
    annulus_rows: int = 512
    block_components: int = 1 << 22

    def __post_init__(self) -> None:
        if (
            min(
                self.pivots,
                self.sample_per_pivot,
                self.annulus_rows,
                self.block_components,
            )
            < 1
        ):
            raise ValueError("all sizes must be positive")


def quantise(embedding: Column | str, scale: int = 1024) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class PivotIndex:
    """A materialized ``annuli`` table, with broadcast ``pivots`` and a broadcast ``directory`` of shard statistics."""

    annuli: DataFrame
    pivots: Broadcast
    directory: Broadcast
    component: np.dtype
    layout: IndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, layout: IndexConfig = IndexConfig()
    ) -> "PivotIndex":
        """Build an index from a DataFrame with ``vec_id`` and integer ``vector`` columns.

        Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate rows and ids
        are all indexed. Other columns are ignored, and empty input produces an empty index.
        """
        vectors = _filter_valid_vectors(vectors)
        count, dimensions, dtype = _describe_vectors(vectors)
        pivots = vectors.sparkSession.sparkContext.broadcast(
            _pivots(vectors, count, dimensions, layout)
        )
        annuli = _build_index_shards(
            vectors, count, pivots, dtype, layout, range(MAX_SHARDS)
        )
        return cls(annuli, pivots, _broadcast_directory(annuli), dtype, layout)

    @classmethod
    def load(cls, spark: SparkSession, folder: AnyPath) -> "PivotIndex":
        """Load an index written by ``save``. Vectors are read lazily at search time."""
        metadata_file = Location(spark, folder) / "index.json"
        if not metadata_file.exists():
            raise FileNotFoundError(f"there is no complete index in {folder}")
        metadata = json.loads(metadata_file.read_text())
        annuli = spark.read.schema(_ANNULI_SCHEMA).parquet(f"{folder}/annuli")
        pivots = spark.sparkContext.broadcast(np.array(metadata["pivots"]))
        return cls(
            annuli,
            pivots,
            _broadcast_directory(annuli),
            np.dtype(metadata["component"]),
            IndexConfig(**metadata["layout"]),
        )

    def save(self, folder: AnyPath) -> None:
        """Write the index to a new folder. Metadata is written last, so a partial write cannot be loaded."""
        self.annuli.write.parquet(f"{folder}/annuli")
        metadata = {
            "pivots": self.pivots.value.tolist(),
            "component": self.component.str,
            "layout": asdict(self.layout),
        }
        (Location(self.annuli.sparkSession, folder) / "index.json").write_text(
            json.dumps(metadata)
        )

    def extended(self, vectors: DataFrame) -> "PivotIndex":
        """Return an index with ``vectors`` appended as new shards, reusing the existing pivots.

        Input is handled as in ``build``. Search stays exact, but prunes less if the new vectors are far from all pivots.
        Vectors that exceed the index's dimensions or dtype raise ``ValueError``; ``build`` a new index for them.
        """
        vectors = _filter_valid_vectors(vectors)
        count, dimensions, dtype = _describe_vectors(vectors)
        free_shard_ids = range(
            int(self.directory.value["shard"].to_numpy().max(initial=-1)) + 1,
            MAX_SHARDS,
        )
        if (
            dimensions > self.pivots.value.shape[1]
            or not np.can_cast(dtype, self.component)
            or not free_shard_ids
        ):
            raise ValueError(
                f"the index has no room for vectors with {dimensions} components of type {dtype}"
            )
        annuli = self.annuli.union(
            _build_index_shards(
                vectors, count, self.pivots, self.component, self.layout, free_shard_ids
            )
        )
        return replace(self, annuli=annuli, directory=_broadcast_directory(annuli))

    def search(
        self, queries: DataFrame, k: int = 10, skip_own_id: bool = True
    ) -> DataFrame:
        """Return up to ``k`` top-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries use the same schema and null handling as ``build``. Ties go to the smaller id. ``skip_own_id`` excludes
        rows that share the query's id. Identical queries are deduplicated, and different vectors with the same id are
        ranked separately. A score that overflows 64 bits raises an error.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        unique_queries = materialize_and_cleanup(
            _filter_valid_vectors(queries)
            .select("vec_id", xxhash64("vector"), "vector")
            .toDF(*_QUERY_COLUMNS)
            .distinct()
        )
        num_blocks = max(
            1,
            math.ceil(
                unique_queries.count()
                * self.pivots.value.shape[1]
                / self.layout.block_components
            ),
        )

        home_queries = self._routed(
            unique_queries.withColumn("floor", lit(NO_SCORE)), to_home=True
        )
        home_matches = materialize_and_cleanup(
            self._found(home_queries, num_blocks, k, skip_own_id)
        )
        thresholds = home_matches.groupBy(_QUERY_KEY).agg(
            when(F.count("*") == k, F.min("score")).alias("floor")
        )
        with_thresholds = unique_queries.join(
            thresholds, _QUERY_KEY, "left"
        ).withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        other_matches = self._found(
            self._routed(with_thresholds, to_home=False), num_blocks, k, skip_own_id
        )

        rank = (
            row_number()
            .over(Window.partitionBy(_QUERY_KEY).orderBy(desc("score"), "vec_id"))
            .alias("rank")
        )
        return (
            home_matches.union(other_matches)
            .select("query_id", rank, "vec_id", "score")
            .filter(col("rank") <= k)
        )

    def _routed(self, queries: DataFrame, to_home: bool) -> DataFrame:
        """Route each query to its home ``shard``, or to every other shard whose upper bound meets its threshold."""
        pivots, directory = self.pivots, self.directory

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_stats = Outlines.of(directory.value)
            shard_ids = directory.value["shard"].to_numpy()
            starts = run_offsets(shard_ids)[:-1]
            for batch in batches:
                for row_slice in (
                    row_slices(len(batch), len(shard_ids) + len(pivots.value))
                    if len(shard_ids)
                    else ()
                ):
                    rows = batch[row_slice]
                    vectors = to_padded_matrix(rows["vector"], pivots.value.shape[1])
                    is_target = (
                        shard_ids[shard_stats.homes(vectors, pivots.value), None]
                        == shard_ids[starts]
                    )
                    if not to_home:
                        upper_bounds = np.maximum.reduceat(
                            shard_stats.bounds(vectors, pivots.value), starts, axis=1
                        )
                        is_target = ~is_target & (
                            upper_bounds >= rows["floor"].to_numpy()[:, None]
                        )
                    query_indices, shard_indices = np.nonzero(is_target)
                    yield rows.take(query_indices).append_column(
                        "shard", pa.array(shard_ids[starts][shard_indices])
                    )

        return queries.mapInArrow(route_partition, _ROUTED_QUERY_SCHEMA)

    def _found(
        self, routed_queries: DataFrame, num_blocks: int, k: int, skip_own_id: bool
    ) -> DataFrame:
        """Return the top-k matches per routed query and shard. Shards are replicated to the blocks that need them."""
        pivots = self.pivots
        dtype = self.component
        annulus_rows = self.layout.annulus_rows

        def search_shard(queries: pa.Table, annuli: pa.Table) -> pa.Table:
            shard = Shard(annuli, pivots.value, dtype)
            results = []
            for row_slice in row_slices(len(queries), max(len(annuli), annulus_rows)):
                rows = queries[row_slice]
                vectors = to_padded_matrix(
                    rows["vector"].combine_chunks(), pivots.value.shape[1]
                )
                excluded_ids = rows["query_id"].to_numpy() if skip_own_id else None
                thresholds = rows["floor"].to_numpy()
                top_k = shard.search(vectors, excluded_ids, thresholds, k)
                indices = np.nonzero(
                    (top_k.scores > NO_SCORE) & (top_k.scores >= thresholds[:, None])
                )
                query_keys = {name: rows[name].take(indices[0]) for name in _QUERY_KEY}
                results.append(
                    pa.table(
                        {
                            **query_keys,
                            "vec_id": top_k.ids[indices],
                            "score": top_k.scores[indices],
                        }
                    )
                )
            return pa.concat_tables(results)

        group_key = ["shard", "block"]
        routed_queries = materialize_and_cleanup(
            routed_queries.withColumn(
                "block", pmod(xxhash64(*_QUERY_KEY), lit(num_blocks))
            )
        )
        blocks_by_shard = routed_queries.groupBy("shard").agg(
            collect_set("block").alias("block")
        )
        replicated_annuli = self.annuli.join(blocks_by_shard, "shard").withColumn(
            "block", explode("block")
        )
        return (
            routed_queries.groupBy(group_key)
            .cogroup(replicated_annuli.groupBy(group_key))
            .applyInArrow(search_shard, _RESULT_SCHEMA)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _describe_vectors(vectors: DataFrame) -> tuple[int, int, np.dtype]:
    """Return the vector count, the number of dimensions, and the narrowest dtype that fits all components."""
    aggregates = (
        F.count("*"),
        F.max(size("vector")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    )
    count, dimensions, min_value, max_value = (
        value or 0 for value in vectors.agg(*aggregates).first()
    )
    return count, max(dimensions, 1), np.min_scalar_type(min(min_value, ~max_value))


def _build_index_shards(
    vectors: DataFrame,
    count: int,
    pivots: Broadcast,
    dtype: np.dtype,
    layout: IndexConfig,
    free_shard_ids: range,
) -> DataFrame:
    """Build and materialize the annuli table, numbering shards from the start of ``free_shard_ids``."""
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / layout.annulus_rows),
    )
    num_shards = min(
        max(
            math.ceil(count * pivots.value.shape[1] / layout.block_components),
            parallelism,
            1,
        ),
        len(free_shard_ids),
    )
    annuli = _pack_annuli(
        materialize_and_cleanup(_assign_pivots(vectors, pivots, dtype)),
        num_shards,
        dtype,
        layout.annulus_rows,
    )
    return materialize_and_cleanup(
        annuli.withColumn("shard", col("shard") + free_shard_ids.start)
    )


def _broadcast_directory(annuli: DataFrame) -> Broadcast:
    aggregates = (
        F.min("inner").alias("inner"),
        F.max("outer").alias("outer"),
        F.max("longest").alias("longest"),
    )
    directory = (
        annuli.groupBy("shard", "pivot").agg(*aggregates).toArrow().sort_by("shard")
    )
    return annuli.sparkSession.sparkContext.broadcast(directory)


def _pivots(
    vectors: DataFrame, count: int, dimensions: int, layout: IndexConfig
) -> np.ndarray:
    """Fit pivots on a sample selected by id hash. Pre-filtering avoids collecting a full sample from every task."""
    num_pivots = max(1, min(layout.pivots, math.isqrt(count)))
    sample_size = num_pivots * layout.sample_per_pivot
    id_hash = xxhash64("vec_id")
    sample_df = (
        vectors.filter(id_hash % max(1, count // (2 * sample_size)) == 0)
        .orderBy(id_hash)
        .limit(sample_size)
    )
    sample = to_padded_matrix(
        sample_df.toArrow()["vector"].combine_chunks(), dimensions
    )
    return fit_pivots(sample, num_pivots) if len(sample) else np.zeros((1, dimensions))


def _assign_pivots(vectors: DataFrame, pivots: Broadcast, dtype: np.dtype) -> DataFrame:
    """Add each vector's nearest ``pivot`` and its ``distance``, and pack the vector as binary using ``dtype``."""

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(len(batch), max(pivots.value.shape)):
                matrix = to_padded_matrix(
                    batch["vector"][row_slice], pivots.value.shape[1]
                )
                pivot_distances = distances(matrix, pivots.value)
                yield pa.record_batch(
                    {
                        "pivot": pivot_distances.argmin(axis=1),
                        "distance": pivot_distances.min(axis=1),
                        "vec_id": batch["vec_id"][row_slice],
                        "vector": Ragged.of_matrix(matrix.astype(dtype)).to_binary(),
                    }
                )

    return vectors.mapInArrow(assign_nearest_pivot, _PIVOT_ASSIGNMENT_SCHEMA)


def _pack_annuli(
    assignments: DataFrame, num_shards: int, dtype: np.dtype, annulus_rows: int
) -> DataFrame:
    """Range-partition and sort by pivot and distance, then pack consecutive vectors of a pivot into annulus rows."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pivot_ranges = itertools.pairwise(run_offsets(batch["pivot"].to_numpy()))
            starts = np.concatenate(
                [np.arange(low, high, annulus_rows) for low, high in pivot_ranges]
            )
            offsets = np.append(starts, len(batch))
            distance = batch["distance"].to_numpy()
            matrix = Ragged.of_records(batch["vector"], dtype).values.reshape(
                len(batch), -1
            )
            yield pa.record_batch(
                {
                    "shard": batch["shard"].take(starts),
                    "pivot": batch["pivot"].take(starts),
                    "inner": distance[starts],
                    "outer": distance[offsets[1:] - 1],
                    "longest": np.maximum.reduceat(norms(matrix), starts),
                    "ids": Ragged(batch["vec_id"].to_numpy(), offsets).to_binary(),
                    "vectors": Ragged(
                        matrix.ravel(), offsets * matrix.shape[1]
                    ).to_binary(),
                }
            )

    # Salt the partition key so that heavily duplicated rows can be spread across shards.
    salted = assignments.withColumn(
        "salt", F.hash("_metadata.file_name", "_metadata.row_index")
    )
    sorted_df = salted.repartitionByRange(
        num_shards, "pivot", "distance", "salt"
    ).sortWithinPartitions("pivot", "distance")
    return sorted_df.withColumn("shard", spark_partition_id()).mapInArrow(
        pack_partition, _ANNULI_SCHEMA
    )
