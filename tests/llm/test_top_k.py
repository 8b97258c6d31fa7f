import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cellpulse.llm import queries
from cellpulse.llm.top_k import Segment, quantize, top_k
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns, table

SPARSE_SCHEMA = "id long, terms array<long>, weights array<long>"
DENSE_SCHEMA = "vec_id long, embedding array<float>"


def test_query_matches_reference_sql(spark, tables):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{tables}/sf0.1/embeddings.parquet'"
        )
        expected = conn.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_vectors(spark, str(tables / "sf0.1")), expected)


@pytest.mark.parametrize("weights", [range(1, 4), range(-3, 4), range(-3, 0)])
def test_sparse_search_matches_brute_force(spark, weights):
    rng = random.Random(1)
    corpus = {
        n: {
            term: rng.choice(weights)
            for term in rng.sample(range(12), rng.randrange(7))
        }
        for n in range(6000)
    }
    query_vectors = {
        n: {t: rng.randint(1, 3) for t in rng.sample(range(14), n % 9)}
        for n in range(30)
    }
    expected = []
    for query_id, query in query_vectors.items():
        scores = {
            n: sum(w * doc.get(t, 0) for t, w in query.items())
            for n, doc in corpus.items()
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:7]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]

    def to_df(vectors):
        return table(
            spark,
            [(n, list(v), list(v.values())) for n, v in vectors.items()],
            SPARSE_SCHEMA,
        )

    assert (
        sorted(top_k(to_df(corpus), to_df(query_vectors), 7, block_rows=8).collect())
        == expected
    )


def test_non_essential_terms_are_skipped_once_all_candidates_are_pruned(monkeypatch):
    terms = [[1, 2], [2], [2, 3]]
    weights = [[9, 1], [2], [1, 2]]
    rows = pa.table({"id": [0, 1, 2], "terms": terms, "weights": weights})
    segment, probed_terms = Segment(rows), []
    postings = segment._postings
    monkeypatch.setattr(
        segment, "_postings", lambda term: probed_terms.append(term) or postings(term)
    )
    ids, _ = segment.reaching(np.array([1, 2, 3]), np.array([1, 1, 2]), needed=12)
    assert not len(ids) and probed_terms == [0, 2]


def test_top_k_handles_edge_cases(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, [0.5, 0.0, 7.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [3e38, 1.0]),
        (9, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = with_conflicting_columns(
        quantize(with_conflicting_columns(table(spark, rows, DENSE_SCHEMA), "scaled")),
        "shard",
        "block",
    )
    hits = top_k(vectors, vectors.filter("id = 0"), exclude_self=True)
    assert sorted(hits.collect()) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, 1024 * 512),
        (0, 3, 3, 0),
        (0, 4, 9, -1024 * 1024 - 1024),
    ]
    assert (
        top_k(vectors.limit(0), vectors).isEmpty()
        and top_k(vectors, vectors.limit(0)).isEmpty()
    )
