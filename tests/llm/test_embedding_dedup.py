import math

import numpy as np
import pyarrow as pa
import pytest

from cellpulse.llm import queries
from cellpulse.llm.embedding_dedup import (
    Quantiser,
    learn_rotation,
    near_duplicate_vectors,
)
from tests.llm.corpora import with_conflicting_columns, reference_components, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_near_duplicate_vectors(mean_offset):
    """Generate labelled pairs and one large cluster, with cosine similarities straddling 0.98."""
    rng = np.random.default_rng(6)
    centroids = rng.standard_normal((400, 64)) + mean_offset
    clusters = np.concatenate([np.arange(400), np.arange(400), np.zeros(400, int)])
    vectors = centroids[clusters] + rng.normal(
        0, 0.14 * math.hypot(1, mean_offset), (len(clusters), 64)
    )
    vectors[-40:] = vectors[-41]
    labels = np.where(rng.random(len(clusters)) < 0.9, clusters % 3, 3)
    return vectors.astype(np.float32).astype(float), labels


@pytest.mark.parametrize("lean", [0.0, 1.0])
def test_recall_against_brute_force(spark, many_small_tasks, lean):
    vectors, labels = make_near_duplicate_vectors(lean)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    df = table(
        spark,
        zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )

    result = near_duplicate_vectors(
        df, group_column="label", sample_rows=500, block_rows=100
    )
    result = result.toArrow().sort_by("vec_id")
    link_counts = result["n_links"].to_numpy()
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.999 * adjacency.sum()
    assert link_counts[1:400].sum() >= 0.99 * adjacency[1:400].sum() > 100
    roots = reference_components(range(len(unit_vectors)), zip(*np.nonzero(adjacency)))
    assert np.mean(result["component_id"].to_numpy() == list(roots.values())) >= 0.995


def test_training_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(7)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.2, 2, 16)
    rotation = learn_rotation(points, rng)
    baseline_rotation = np.linalg.qr(points[:16]).Q
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(points @ rotation).sum() > np.abs(points @ baseline_rotation).sum()

    shifted = pa.array((points + 0.4).tolist())
    keys = Quantiser.fit(shifted, 0.98, 16, 1e-3).keys(shifted)
    assert (
        np.abs((keys[:, :, None] >> np.arange(16) & 1).mean(axis=0) - 0.5).max() < 0.06
    )


def test_embedding_dedup_handles_edge_cases(spark):
    base = np.random.default_rng(8).standard_normal(32).tolist()
    rows = [
        (1, base, 0),
        (2, [x * 1e30 for x in base], 0),
        (2, [x * 1e30 for x in base], 0),
        (3, base, 1),
        (4, base, None),
        (5, base, None),
        (6, [*base, 0.0], 0),
        (7, [2 * x for x in (*base, 0.0)], 0),
        (None, base, 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None, *base[1:]],
        [math.nan] * 32,
        [math.inf] * 32,
    ]
    rows += [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    vectors = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "group", "n_links"
    )
    expected = {1: (2, 1), 2: (2, 1), 6: (1, 6), 7: (1, 6)}

    result = near_duplicate_vectors(vectors, group_column="label").collect()
    assert len(result) == len(rows)
    for vec_id, *actual in result:
        n_links, component = expected.get(vec_id, (0, vec_id))
        assert actual == [n_links, component, component == vec_id]
    assert near_duplicate_vectors(vectors.limit(0)).isEmpty()


def test_id_with_multiple_vectors_merges_components(spark):
    a, b, c = np.random.default_rng(9).standard_normal((3, 32)).tolist()
    rows = [(1, a, 0), (2, b, 0), (3, c, 0), (9, a, 0), (9, b, 0)]
    result = (
        near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA))
        .drop("n_links")
        .collect()
    )
    assert sorted(result) == [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        *[(9, 1, False)] * 2,
    ]


def test_query_finds_no_duplicates_among_unrelated_vectors(spark, corpus_dir):
    result = queries.near_duplicate_embeddings(spark, corpus_dir)
    assert result.count() == result.filter("kept AND n_links = 0").count() > 0
