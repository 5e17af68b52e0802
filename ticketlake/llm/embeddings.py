"""Near-duplicate vector detection using sorted random-projection LSH (Charikar, 2002).

1. Identical vectors are deduplicated, keeping a count of their copies.
2. Each pass sorts the vectors by the sign bits of random projections, and compares every vector
   with a sliding window of neighbours. Vectors with the same leading bits form a *run* (an LSH
   bucket). A run longer than the window is *oversized*, and also gets a tiled all-pairs comparison.
   All pairs within a run are therefore covered, however the vectors are distributed. The verified
   pairs form connected components.
3. A cluster may be larger than any window, so links are then counted exactly within components.
   Vectors within half the threshold angle of their component's centroid are all linked to each
   other and need no comparison. The others are compared with the whole component, tile by tile.

Pairs are never materialised: each task returns only a spanning forest or counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import run_start_mask, label_components
from ticketlake.llm.corpus import hint_shuffle_hash, step
from ticketlake.llm.spans import let, total
from ticketlake.llm.tiles import TILE_KEYS, assign_tiles
from ticketlake.operators.components import connected_components

# Limits executor disk usage: a sort stores one copy of the vectors per pass.
_PASSES_PER_SORT = 3
# A run's tiles are compared in small batches, so they can be larger, which reduces replication.
_BLOCKS_PER_RUN_BLOCK = 8
_ROWS_PER_BATCH = 128

_RUN_KEYS = ["order", "run"]


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the near-duplicate search.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. Each
    is compared with its whole run, and with ``window`` neighbours on either side. The number of
    passes is chosen so that an isolated pair exactly at the threshold is missed with probability at
    most ``miss_rate``, however the other vectors are distributed. ``block_vectors`` sets the tile
    size and does not affect results.
    """

    threshold: float = 0.95
    window: int = 256
    miss_rate: float = 1e-3
    block_vectors: int = 1024

    def signs(self, num_vectors: int) -> float:
        """Return the number of sign bits that splits uniform vectors into quarter-window runs."""
        return math.log2(max(num_vectors / self.window, 1)) + 2

    def passes(self, num_vectors: int) -> int:
        """Return the passes needed for ``miss_rate``, given the chance that a pair shares a run."""
        collision_prob = min(
            (1 - math.acos(self.threshold) / math.pi) ** self.signs(num_vectors), 0.9
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def find_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` into components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` counts
    the other directly linked rows, including exact duplicates. ``component_id`` is the component's
    minimum id, which is the one kept. A row has no links if its id is null, or its vector is null,
    empty, zero or has a null or non-finite element. Vectors of different dimensions are never
    linked. Other columns are ignored.
    """
    input_df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    by_embedding = input_df.filter(is_valid).groupBy("embedding")
    vectors = step(
        by_embedding.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )

    edges = _find_edges(vectors, config)
    members = step(vectors.join(connected_components(edges).toDF("id", "group"), "id"))
    neighbour_counts = step(
        vectors.join(_count_neighbours(members, config), "id", "left")
    )

    component_id = F.coalesce("group", "id")
    valid_df = input_df.filter(is_valid).join(neighbour_counts, "embedding")
    valid_df = valid_df.select(
        "vec_id",
        (F.coalesce("neighbours", "copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
    return valid_df.union(
        input_df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id", F.lit(True))
    )


def drop_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows that ``find_duplicate_vectors`` marks as kept, with all their columns."""
    duplicates = step(
        find_duplicate_vectors(embeddings, config)
        .filter(~F.col("kept"))
        .select("vec_id")
    )
    join_condition = embeddings["vec_id"] == duplicates["vec_id"]
    return embeddings.join(hint_shuffle_hash(duplicates), join_condition, "left_anti")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _find_edges(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Return spanning edges ``(a, b)`` for the pairs verified in any pass."""
    num_vectors = vectors.count()
    pass_ids = range(config.passes(num_vectors))
    prefix_bits = int(config.signs(num_vectors))
    run_sizes = (
        _project_vectors(vectors, pass_ids, prefix_bits, ["id"])
        .groupBy(*_RUN_KEYS)
        .count()
    )
    oversized_runs = run_sizes.filter(F.col("count") > config.window)
    oversized_runs = step(
        oversized_runs.withColumn("group", F.monotonically_increasing_id())
    )
    max_size_by_pass = dict(
        oversized_runs.groupBy(F.shiftright("order", 32)).max("count").collect()
    )

    edge_dfs = []
    for start in pass_ids[::_PASSES_PER_SORT]:
        pass_batch = pass_ids[start : start + _PASSES_PER_SORT]
        projected = _project_vectors(
            vectors, pass_batch, prefix_bits, ["id", "embedding"]
        )
        if max_run_size := max(
            max_size_by_pass.get(pass_id, 0) for pass_id in pass_batch
        ):
            members = projected.join(oversized_runs, _RUN_KEYS).select(
                "id", "embedding", "group"
            )
            edge_dfs.append(_find_run_edges(members, vectors, max_run_size, config))
        edge_dfs.append(
            _find_window_edges(
                projected.join(oversized_runs, _RUN_KEYS, "left"), config
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def _project_vectors(
    vectors: DataFrame, pass_ids: range, prefix_bits: int, columns: list[str]
) -> DataFrame:
    """Compute the random-projection signature of each vector in each pass.

    Returns ``columns``, ``order`` (the pass id and vector dimension), ``signs`` (the signature)
    and ``run`` (its first ``prefix_bits`` bits).
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                unit_vectors = _to_unit_vectors(rows)
                rows = rows.select(columns)
                for pass_id in pass_ids:
                    hyperplanes = np.random.default_rng([pass_id, dim]).standard_normal(
                        (dim, 64)
                    )
                    signatures = (
                        np.packbits(unit_vectors @ hyperplanes > 0)
                        .view(">i8")
                        .astype(np.int64)
                    )
                    order = np.full(len(rows), pass_id << 32 | int(dim))
                    yield rows.append_column("order", order).append_column(
                        "signs", signatures
                    )

    schema = f"{vectors.select(columns).schema.toDDL()}, order long, signs long"
    projected = vectors.select("id", "embedding").mapInArrow(project, schema)
    return projected.withColumn("run", F.shiftright("signs", 64 - prefix_bits))


def _find_run_edges(
    members: DataFrame, vectors: DataFrame, max_run_size: int, config: SearchConfig
) -> DataFrame:
    """Return edges ``(a, b)`` spanning all links in each ``group`` of up to ``max_run_size`` rows."""
    threshold = config.threshold
    block_vectors = _BLOCKS_PER_RUN_BLOCK * config.block_vectors

    def build_spanning_forest(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        unit_vectors = _to_unit_vectors(rows)
        block = rows["block"].to_numpy()
        low_idx, high_idx = (
            np.flatnonzero(block == rows[side][0].as_py()) for side in ("low", "high")
        )
        root = np.arange(len(ids))
        high_vectors = unit_vectors[high_idx].T
        for start in range(0, len(low_idx), _ROWS_PER_BATCH):
            batch_idx = low_idx[start : start + _ROWS_PER_BATCH]
            is_similar = unit_vectors[batch_idx] @ high_vectors >= threshold
            left, right = np.nonzero(
                is_similar & (root[batch_idx, None] != root[high_idx])
            )
            root = label_components(
                len(ids), root[batch_idx[left]], root[high_idx[right]]
            )[root]
        is_non_root = ids[root] != ids
        return pa.table({"a": ids[root][is_non_root], "b": ids[is_non_root]})

    if max_run_size <= block_vectors:
        single_tile = members.withColumns(
            dict.fromkeys(("block", "low", "high"), F.lit(0))
        )
        return step(
            single_tile.groupBy("group").applyInArrow(
                build_spanning_forest, "a long, b long"
            )
        )

    flagged = step(
        _with_settled_flag(members, threshold).select("id", "group", "settled")
    )
    core_members = flagged.filter("settled")
    hubs = step(core_members.groupBy("group").agg(F.min("id").alias("hub")))
    star_edges = core_members.join(hubs, "group").select("hub", "id")
    tile_input = flagged.join(vectors.select("id", "embedding"), "id").withColumn(
        "cost", F.lit(1)
    )
    tiles = assign_tiles(tile_input, "id", block_vectors).groupBy(*TILE_KEYS)
    return step(
        tiles.applyInArrow(build_spanning_forest, "a long, b long").union(star_edges)
    )


def _find_window_edges(projected: DataFrame, config: SearchConfig) -> DataFrame:
    """Return spanning edges ``(a, b)`` for linked neighbours within a sliding window.

    In ``projected``, only rows in oversized runs have a non-null ``group``.
    """
    window = config.window
    threshold = config.threshold
    embedding_type = projected.schema["embedding"].dataType.simpleString()

    def build_spanning_forest(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        order = rows["order"].to_numpy()
        root = np.arange(len(ids))
        bounds = np.append(np.flatnonzero(run_start_mask(order)), len(ids))
        for start, end in zip(bounds, bounds[1:]):
            unit_vectors = _to_unit_vectors(rows[start:end])
            pairs = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
            root[start:end] = start + label_components(end - start, *pairs)
        is_non_root = ids[root] != ids
        return pa.table({"a": ids[root][is_non_root], "b": ids[is_non_root]})

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges, plus the first and last window for comparison across partition boundaries."""

        def build_output(
            edges: pa.Table, rows: pa.Table, boundary_id: int
        ) -> list[pa.RecordBatch]:
            rows = rows.append_column("seam", [np.full(len(rows), boundary_id)])
            return pa.concat_tables(
                [edges, rows], promote_options="default"
            ).to_batches()

        partition_id = TaskContext.get().partitionId()
        rows_seen = 0
        prev_window = []
        for batch in batches:
            for start in range(0, len(batch), window):
                chunk = pa.Table.from_batches([batch.slice(start, window)])
                rows = pa.concat_tables([*prev_window, chunk])
                yield from build_output(
                    build_spanning_forest(rows),
                    chunk[: max(window - rows_seen, 0)],
                    partition_id,
                )
                rows_seen = rows_seen + len(chunk)
                prev_window = [rows[-window:]]
        for rows in prev_window:
            yield from build_output(
                build_spanning_forest(rows[:0]), rows, partition_id + 1
            )

    def find_boundary_edges(rows: pa.Table) -> pa.Table:
        return build_spanning_forest(rows.sort_by("order"))

    vector_schema = f"id long, embedding {embedding_type}, order long"
    sort_keys = (F.col("signs"), F.xxhash64("order", "id"))
    # Only oversized runs may be split: boundary checks cannot span a partition shorter than a window.
    split_keys = (F.when(F.col("group").isNotNull(), key) for key in sort_keys)
    scanned = step(
        projected.repartitionByRange(*_RUN_KEYS, *split_keys)
        .sortWithinPartitions("order", *sort_keys)
        .select("id", "embedding", "order")
        .mapInArrow(scan_partition, f"a long, b long, {vector_schema}, seam long")
    )
    boundaries = scanned.filter(F.col("seam").isNotNull()).groupBy("seam")
    partition_edges = scanned.filter(F.col("seam").isNull()).select("a", "b")
    return partition_edges.union(
        boundaries.applyInArrow(find_boundary_edges, "a long, b long")
    )


def _count_neighbours(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each member's ``id``, ``group`` and number of linked rows, including itself."""
    threshold = config.threshold

    def count_tile_neighbours(rows: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_vectors(rows)
        block = rows["block"].to_numpy()
        is_similar = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        if rows["low"][0] != rows["high"][0]:
            is_similar &= block[:, None] != block
        neighbour_counts = pa.array(
            (is_similar | is_similar.T) @ rows["copies"].to_numpy()
        )
        return rows.select(["id", "group"]).append_column(
            "neighbours", neighbour_counts
        )

    members = step(_with_settled_flag(members, threshold))
    core_sizes = (
        members.filter("settled").groupBy("group").agg(F.sum("copies").alias("core"))
    )
    known_neighbours = F.when(F.col("settled"), F.col("core")).otherwise(
        F.col("copies")
    )
    base_counts = members.join(step(core_sizes), "group", "left").select(
        "id", "group", known_neighbours
    )
    tiles = assign_tiles(
        members.withColumn("cost", F.lit(1)), "id", config.block_vectors
    ).groupBy(*TILE_KEYS)
    counts = tiles.applyInArrow(
        count_tile_neighbours, "id long, group long, neighbours long"
    ).union(base_counts)
    return counts.groupBy("id", "group").agg(F.sum("neighbours").alias("neighbours"))


def _with_settled_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Flag as ``settled`` the members close enough to their group's centroid to be mutually linked."""

    def normalise(vector: Column) -> Column:
        max_abs = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
        return let(divide(vector, max_abs), lambda v: divide(v, F.sqrt(dot(v, v))))

    def divide(vector: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(vector, lambda x: F.try_divide(x, d)))

    def dot(left: Column, right: Column) -> Column:
        return total(F.zip_with(left, right, lambda a, b: a * b))

    by_dimension = members.select(
        "group", F.posexplode(normalise(F.col("embedding")))
    ).groupBy("group", "pos")
    sum_vector = F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    centroids = (
        by_dimension.agg(F.sum("col").alias("sum"))
        .groupBy("group")
        .agg(normalise(sum_vector).alias("centre"))
    )
    # The cosine of half the threshold angle, plus a margin for rounding error.
    is_core = (
        dot(normalise(F.col("embedding")), F.col("centre"))
        > math.sqrt((1 + threshold) / 2) + 1e-9
    )
    members = members.join(step(centroids), "group")
    return members.withColumn("settled", F.coalesce(is_core, F.lit(False))).drop(
        "centre"
    )


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return a matrix of the L2-normalised embeddings, which must all have the same dimension."""
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    matrix = values.astype(np.float64).reshape(len(rows), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
