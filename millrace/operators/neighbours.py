"""A persistent index for approximate nearest neighbour search over unit vectors.

Vectors are clustered at two levels: into regions, whose centroids are broadcast to the executors, and within each
region into small cells. A query probes a fixed number of regions and of cells in each, so the number of items it is
compared with is roughly independent of index size. Every item is indexed; identical vectors are deduplicated for search.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.ranking import top_per_group
from millrace.sources.files import path_exists
from millrace.sources.literals import create_dataframe
from millrace.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Together these cap the training sample for the region centroids at 262,144 vectors.
MAX_REGIONS = 2048
SAMPLE_PER_REGION = 128

CELL_ROWS = 16

# Skewed regions are salted so that each task handles about this many items and at most about as many queries.
BLOCK_ROWS = 50_000

# Number of regions probed per query. In the n-th nearest region, 3 * probes / n cells are probed.
NUM_PROBES = 24

_SCORE_DECIMALS = 6
_MATMUL_BATCH_ROWS = 1024


class VectorIndex:
    """A vector index stored in ``folder``. The ``compared`` accumulator counts the query-item pairs scored."""

    def __init__(self, spark: SparkSession, folder: str, block_rows: int = BLOCK_ROWS):
        self.spark = spark
        self.folder = folder
        self.block_rows = block_rows
        self.compared = spark.sparkContext.accumulator(0)

    def exists(self) -> bool:
        """Return whether an index build has completed."""
        return path_exists(self.spark, f"{self.folder}/cells/_SUCCESS")

    def build(self, items_df: DataFrame) -> None:
        """Index all items with a non-null ``vector``, using their other columns as keys.

        The folder must not already contain an index.
        """
        items_df.filter(F.isnotnull("vector")).withColumn(
            "_digest", _digest()
        ).write.parquet(f"{self.folder}/items")
        vectors_df = (
            self._read("items").select("_digest", "vector").dropDuplicates(["_digest"])
        )
        num_vectors = vectors_df.select("_digest").count()
        num_regions = min(MAX_REGIONS, math.isqrt(num_vectors // CELL_ROWS) + 1)
        sample = _to_matrix(
            vectors_df.orderBy("_digest")
            .limit(num_regions * SAMPLE_PER_REGION)
            .toArrow()["vector"]
        )
        centroids, assignments = _spherical_kmeans(sample, num_regions)
        block_counts = (
            np.bincount(assignments)
            * num_vectors
            // max(len(sample) * self.block_rows, 1)
            + 1
        )
        regions = zip(range(num_regions), centroids.tolist(), block_counts.tolist())
        regions = create_dataframe(
            self.spark, regions, "region int, centre array<float>, blocks int"
        )
        regions.coalesce(1).write.parquet(f"{self.folder}/regions")

        def assign_cells(block: pa.Table) -> pa.Table:
            block = block.sort_by("_digest")
            return block.append_column(
                "cell",
                [
                    _spherical_kmeans(
                        _to_matrix(block["vector"]), len(block) // CELL_ROWS + 1
                    )[1]
                ],
            )

        assigned_df = vectors_df.withColumn(
            "region", _find_nearest_regions(self.spark, centroids, 1)[0]
        )
        assigned_df = assigned_df.withColumn("block", _assign_salt(block_counts))
        cells_df = assigned_df.groupBy("region", "block").applyInArrow(
            assign_cells, f"{assigned_df.schema.toDDL()}, cell bigint"
        )
        cells_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(f"{self.folder}/cells")

    def search(
        self, queries_df: DataFrame, k: int, probes: int = NUM_PROBES
    ) -> DataFrame:
        """Return each query's ``k`` most similar items with ``similarity`` (cosine) and ``result_rank``.

        Increasing ``probes`` improves recall. Query columns other than ``vector`` are passed through, and a query
        with no vector or no match yields one row with null results. Items with identical vectors are ranked by key.
        """
        regions = self._read("regions").toArrow().sort_by("region")
        queries_df = materialize(queries_df.withColumn("_digest", _digest()), "queries")
        distinct_queries_df = (
            queries_df.filter(F.isnotnull("vector"))
            .select("_digest", "vector")
            .dropDuplicates(["_digest"])
        )
        nearest_regions = _find_nearest_regions(
            self.spark, _to_matrix(regions["centre"]), probes
        )
        probes_df = distinct_queries_df.select(
            "*", F.posexplode(nearest_regions).alias("nearness", "region")
        )

        shard_counts = np.ones(len(regions), int)
        if queries_df.count() > self.block_rows:
            for region, num_queries in probes_df.groupBy("region").count().collect():
                shard_counts[region] += num_queries // self.block_rows
        probes_df = probes_df.withColumns(
            {
                "block": _explode_salts(regions["blocks"].to_numpy()),
                "shard": _assign_salt(shard_counts),
            }
        )
        cells_df = self._read("cells").withColumn("shard", _explode_salts(shard_counts))
        pair_counter = self.compared

        def search_block(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
            matches, num_pairs = _search_block(query_table, item_table, k, 3 * probes)
            pair_counter.add(num_pairs)
            return matches

        group_keys = ("region", "block", "shard")
        matches = probes_df.groupBy(*group_keys).cogroup(cells_df.groupBy(*group_keys))
        matches = matches.applyInArrow(
            search_block, "_query bigint, _digest bigint, similarity double"
        )
        matches = top_per_group(
            matches, ["_query"], [F.desc("similarity"), "_digest"], k, "result_rank"
        )

        items_df = self._read("items").drop("vector")
        item_keys = items_df.drop("_digest").columns
        candidates_df = top_per_group(
            items_df, ["_digest"], item_keys, k, "_copy"
        ).drop("_copy")
        matches = lookup_join(matches, candidates_df, "_digest", "inner").drop(
            "_digest"
        )
        top_k_df = top_per_group(
            matches, ["_query"], [F.desc("similarity"), *item_keys], k, "result_rank"
        )
        return lookup_join(
            queries_df.withColumnRenamed("_digest", "_query"), top_k_df, "_query"
        ).drop("_query", "vector")

    def _read(self, dataset: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{dataset}")


def _digest() -> Column:
    return F.when(F.isnotnull("vector"), F.xxhash64("vector"))


def _lookup_by_region(counts: np.ndarray) -> Column:
    return F.get(
        F.from_json(F.lit(str(counts.tolist())), "array<int>"), F.col("region")
    )


def _assign_salt(salt_counts: np.ndarray) -> Column:
    return F.pmod(F.hash("_digest"), _lookup_by_region(salt_counts))


def _explode_salts(salt_counts: np.ndarray) -> Column:
    return F.explode(F.sequence(F.lit(0), _lookup_by_region(salt_counts) - 1))


def _find_nearest_regions(
    spark: SparkSession, centroids: np.ndarray, num_regions: int
) -> Column:
    if not len(centroids):
        return F.lit(None).cast("array<int>")
    broadcast_centroids = spark.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def nearest_regions_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for vectors in _split_into_chunks(_to_matrix(batch)):
                yield pa.array(
                    list(
                        np.argsort(-vectors @ broadcast_centroids.value.T)[
                            :, :num_regions
                        ].astype(np.int32)
                    )
                )

    return nearest_regions_udf("vector")


def _search_block(
    query_table: pa.Table, item_table: pa.Table, k: int, max_cells: int
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` items from its nearest cells in one block, and the number of pairs scored."""
    item_table = item_table.sort_by([("cell", "ascending"), ("_digest", "ascending")])
    queries = _to_matrix(query_table["vector"])
    items = _to_matrix(item_table["vector"])
    top_items = np.zeros((len(queries), k), int)
    top_scores = np.full((len(queries), k), -np.inf)
    num_pairs = 0
    if len(queries) and len(items):
        cell_starts = np.unique(item_table["cell"].to_numpy(), return_index=True)[1]
        centroids = _l2_normalize(np.add.reduceat(items, cell_starts))
        nearest_cells = np.vstack(
            [
                np.int32(np.argsort(-chunk @ centroids.T)[:, :max_cells])
                for chunk in _split_into_chunks(queries)
            ]
        )
        probe_limits = max_cells / (query_table["nearness"].to_numpy() + 1)
        query_ids, cell_ranks = np.nonzero(
            np.arange(nearest_cells.shape[1]) < probe_limits[:, None]
        )
        cell_ids = nearest_cells[query_ids, cell_ranks]
        queries_by_cell = np.split(
            query_ids[np.argsort(cell_ids)], np.cumsum(np.bincount(cell_ids))
        )
        for query_rows, item_rows in zip(
            queries_by_cell, np.split(np.arange(len(items)), cell_starts[1:])
        ):
            scores = np.hstack(
                [
                    top_scores[query_rows],
                    (queries[query_rows] @ items[item_rows].T).round(_SCORE_DECIMALS),
                ]
            )
            candidates = np.hstack(
                [top_items[query_rows], np.tile(item_rows, (len(query_rows), 1))]
            )
            top_indices = np.argsort(-scores, kind="stable")[:, :k]
            top_scores[query_rows], top_items[query_rows] = (
                np.take_along_axis(values, top_indices, 1)
                for values in (scores, candidates)
            )
            num_pairs += len(query_rows) * len(item_rows)
    is_match = np.isfinite(top_scores)
    columns = (
        query_table["_digest"].take(np.nonzero(is_match)[0]),
        item_table["_digest"].take(top_items[is_match]),
        top_scores[is_match],
    )
    return pa.table(columns, ["_query", "_digest", "similarity"]), num_pairs


def _spherical_kmeans(
    vectors: np.ndarray, num_clusters: int, num_iterations: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means, initialized with the first ``num_clusters`` vectors.

    Returns the centroids of the non-empty clusters and each vector's cluster assignment.
    """
    centroids, assignments = vectors[:num_clusters], np.zeros(0, int)
    for _ in range(num_iterations if len(vectors) else 0):
        assignments = np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in _split_into_chunks(vectors)
            ]
        )
        nonempty_clusters, assignments = np.unique(assignments, return_inverse=True)
        sums = np.zeros((len(nonempty_clusters), vectors.shape[1]))
        np.add.at(sums, assignments, vectors)
        centroids = _l2_normalize(sums)
    return centroids, assignments


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _split_into_chunks(matrix: np.ndarray) -> list[np.ndarray]:
    return [
        matrix[start : start + _MATMUL_BATCH_ROWS]
        for start in range(0, len(matrix), _MATMUL_BATCH_ROWS)
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
