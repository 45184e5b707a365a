import math

import numpy as np
import pytest

from moodmill.llm import queries
from moodmill.llm.embedding_dedup import find_near_duplicate_vectors
from moodmill.llm.tables import SCHEMAS, read_table
from tests.llm.support import reference_connected_components, with_clashing_columns
from tests.support import frame


def brute_force_embedding_dedup(rows, threshold):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (i, n, roots[i], roots[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )


def test_query_matches_brute_force(spark, data_dir):
    result_df = queries.embedding_duplicates(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert sorted(result_df.collect()) == brute_force_embedding_dedup(
        read_table(spark, data_dir, "embeddings").collect(), 0.93
    )


@pytest.mark.parametrize(
    ("threshold", "decay", "tile_bytes"),
    [(0.93, 1.0, 4 << 20), (0.93, 0.8, 20_000), (0.5, 0.9, 50_000)],
)
def test_clusters_near_threshold_match_brute_force(spark, threshold, decay, tile_bytes):
    rng = np.random.default_rng(3)
    scales = decay ** np.arange(24)
    centroids = rng.normal(size=(60, 24)) * scales
    cluster_ids = np.where(rng.random(1800) < 0.5, 0, rng.integers(60, size=1800))
    vectors = centroids[cluster_ids] + 0.3 * rng.normal(size=(1800, 24)) * scales
    rotation = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    vectors = (vectors @ rotation * rng.uniform(0.01, 100, (1800, 1))).astype(
        np.float32
    )
    vectors[rng.integers(1800, size=300)] = vectors[5]
    rows = [
        (7 * i - 50, vector, int(i % 10 == 0))
        for i, vector in enumerate(vectors.tolist())
    ]
    result_df = find_near_duplicate_vectors(
        frame(spark, SCHEMAS["embeddings"], rows), threshold, tile_bytes
    )
    assert sorted(result_df.collect()) == brute_force_embedding_dedup(rows, threshold)


def test_threshold_comparison_uses_double_precision(spark):
    def make_vector(cosine):
        return [cosine * 1e200, math.sqrt(1 - cosine**2) * 1e200]

    rows = [
        (0, [1e-200, 0.0], 0),
        (1, make_vector(0.93 + 1e-12), 0),
        (2, [1.0, 0.0], 1),
        (3, make_vector(0.93 - 1e-12), 1),
    ]
    result_df = find_near_duplicate_vectors(
        frame(spark, "vec_id long, embedding array<double>, label int", rows)
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
        (3, 0, 3),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons = [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 2),
    ]
    duplicates = [(31, [1.0, 2.0], 1), (31, [1.0, 2.0], 1), (30, [2.0, 4.1], 1)]
    duplicates += [(41, [1.0, 2.0, 0.0], 1), (40, [1.0, 2.0, 0.1], 1)]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(
            frame(spark, SCHEMAS["embeddings"], rows + singletons + duplicates)
        )
    )
    expected = [(i, 0, i, True) for i, *_ in rows + singletons]
    expected += [
        (31, 2, 30, False),
        (31, 2, 30, False),
        (30, 2, 30, True),
        (41, 1, 40, False),
        (40, 1, 40, True),
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(
        frame(spark, SCHEMAS["embeddings"], [])
    ).isEmpty()
