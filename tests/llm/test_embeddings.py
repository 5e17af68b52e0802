"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import reference_components
from tests.support import collect_tuples
from ticketlake.llm import queries
from ticketlake.llm.embeddings import (
    SearchConfig,
    drop_duplicate_vectors,
    find_duplicate_vectors,
)
from ticketlake.session import configured
from ticketlake.sources.literal import create_literal_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_duplicates(vectors):
    unit_vectors = np.array(vectors, np.float32).astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = reference_components(len(unit_vectors), np.argwhere(adjacency))
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_sample_embeddings_match_brute_force(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.01" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    result_df = queries.near_duplicate_vectors(spark, str(sample_data / "sf0.01"))
    assert sorted(collect_tuples(result_df)) == brute_force_duplicates(
        table["embedding"].to_pylist()
    )


def test_finds_chains_and_clusters_larger_than_window_and_block(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 24))
    angles = np.arange(12)[:, None] * 0.3
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:60] + rng.normal(0, 0.3, (60, 24)),
            base_vectors[60] + rng.normal(0, 0.05, (150, 24)),
            base_vectors[61]
            + rng.normal(size=(150, 24)) * rng.uniform(0, 0.4, (150, 1)),
            base_vectors[[60, 61, 62] * 20],
            3 * base_vectors[:5],
            np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
        ]
    )
    vectors = rng.permutation(vectors).tolist()
    df = create_literal_df(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_tuples(
            find_duplicate_vectors(
                df, SearchConfig(window=16, miss_rate=1e-4, block_vectors=32)
            )
        )
    assert sorted(actual) == brute_force_duplicates(vectors)


@pytest.mark.parametrize("block_vectors", [1024, 48])
def test_finds_duplicate_pairs_in_large_topic_cluster(spark, block_vectors):
    rng = np.random.default_rng(0)

    def rotate_randomly(unit_vectors, cosine):
        orthogonal = rng.normal(size=unit_vectors.shape)
        orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        )
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal

    centroid = np.full((700, 64), 1 / 8)
    topic_vectors = rotate_randomly(centroid, math.sqrt(0.88))
    vector_groups = [
        topic_vectors,
        rotate_randomly(topic_vectors[:300], 0.955),
        rotate_randomly(centroid[:20], 0.99),
    ]
    vectors = rng.permutation(
        np.vstack([*vector_groups, rng.normal(size=(2000, 64))])
    ).tolist()
    df = spark.createDataFrame(enumerate(vectors), EMBEDDING_SCHEMA)
    actual = collect_tuples(
        find_duplicate_vectors(df, SearchConfig(window=4, block_vectors=block_vectors))
    )
    assert sorted(actual) == brute_force_duplicates(vectors)


def test_handles_invalid_vectors_and_mixed_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    vectors = [
        [1.0, 1.0],
        [1e38, 1e38],
        [1.0, 1.0, 0.0],
        [1e-40, 1e-40, 0.0],
        [-1.0, -1.0],
    ]
    rows = [*enumerate(vectors + invalid_vectors), (0, [1.0, 1.0]), (None, [1.0, 1.0])]
    extra_columns = {name: F.lit("x") for name in ("id", "copies", "kept", "group")}
    actual = collect_tuples(
        find_duplicate_vectors(
            create_literal_df(spark, rows, EMBEDDING_SCHEMA).withColumns(extra_columns)
        )
    )
    expected = [(0, 2, 0, True)] * 2 + [
        (1, 2, 0, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]
    expected += [(n, 0, n, True) for n in (*range(4, 17), None)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_deduplication_preserves_schema_and_invalid_rows(spark):
    rows = [
        (1, [1.0, 0.0], "a"),
        (2, [1.0, 0.1], "b"),
        (3, None, "c"),
        (None, [1.0, 0.0], "d"),
    ]
    df = create_literal_df(spark, rows, f"{EMBEDDING_SCHEMA}, kept string")
    deduplicated_df = drop_duplicate_vectors(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(collect_tuples(deduplicated_df, "kept")) == [("a",), ("c",), ("d",)]


def test_pass_count_grows_with_vector_count():
    assert (
        SearchConfig().passes(0)
        < SearchConfig().passes(10**5)
        < SearchConfig().passes(10**10)
        < 200
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            find_duplicate_vectors(create_literal_df(spark, [], EMBEDDING_SCHEMA))
        )
        == []
    )
