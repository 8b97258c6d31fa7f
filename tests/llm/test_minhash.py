import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from cellpulse.llm import minhash, queries, shingles
from cellpulse.llm.minhash import MinHashSettings, drop_near_duplicates, near_duplicates
from tests.llm.corpora import (
    with_conflicting_columns,
    replace_random_words,
    reference_components,
    table,
    words,
)


def reference_shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force(rows):
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if (overlap := len(x & y)) and 100 * overlap >= 75 * (len(x) + len(y) - overlap)
    ]
    roots = reference_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), roots[n], roots[n] == n) for n in shingle_sets
    )


def test_query_matches_brute_force(spark, corpus_dir):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = brute_force(zip(*docs.to_pydict().values()))
    assert (
        sorted(queries.near_duplicate_documents(spark, corpus_dir).collect())
        == expected
    )


def test_skewed_buckets_and_transitive_duplicates_match_brute_force(
    spark, many_small_tasks
):
    rng = random.Random(2)
    template = words(rng, 150)
    passage = words(rng, 60)
    chain = [words(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, template, rng.randrange(2, 7)) for _ in range(300)
    ]
    texts += [passage + words(rng, rng.randrange(8, 25)) for _ in range(150)]
    texts += chain + [chain[7]] * 100
    rng.shuffle(texts)
    rows = [(n - 50, " ".join(text)) for n, text in enumerate(texts)]
    settings = MinHashSettings(block_docs=8, block_shingles=20_000)
    assert sorted(
        near_duplicates(table(spark, rows), settings).collect()
    ) == brute_force(rows)


def test_large_cluster_needs_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_confirm = minhash._confirm
    template = words(rng, 200)
    rows = [(n, " ".join(replace_random_words(rng, template, 1))) for n in range(2000)]

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(minhash, "_confirm", confirm_spy)
    assert near_duplicates(table(spark, rows)).filter("kept").count() == 1
    assert sum(pair_counts) < 8 * len(rows)


def test_minhash_dedup_handles_edge_cases(spark):
    rng = random.Random(4)
    at_threshold = words(rng, 12)
    below_threshold = words(rng, 12)
    long_doc = words(rng, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two  words"),
        (5, "two\x0bWORDS\n"),
        (6, "two words"),
        (7, "É"),
        (8, "é"),
        (9, " ".join(at_threshold)),
        (10, " ".join(at_threshold[:10])),
        (11, " ".join(below_threshold)),
        (12, " ".join(below_threshold[:9])),
        (13, " ".join(long_doc)),
        (14, " ".join(long_doc[:100_000] + words(rng, 50_000))),
        (15, " ".join(words(rng, 5_000) + long_doc)),
        (16, "la " * 500),
        (17, "la " * 5),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[4], (None, "two words")]), "kept", "n_shingles"
    )
    result = near_duplicates(docs).collect()
    assert (None, 1, None, True) in result
    rows_with_id = sorted(row for row in result if row.doc_id is not None)
    assert rows_with_id == sorted([*brute_force(rows), (5, 1, 4, False)])
    assert {row.doc_id for row in result if not row.kept} == {5, 10, 15, 17}

    deduped_df = drop_near_duplicates(docs.union(docs.filter("doc_id IN (1, 9)")))
    assert (
        deduped_df.columns == docs.columns and deduped_df.count() == len(rows) - 4 + 1
    )
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_id_with_multiple_texts_merges_components(spark):
    rows = [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (8, "a"),
        (8, "b"),
        (9, "b"),
        (9, "c"),
    ]
    result = near_duplicates(table(spark, rows)).collect()
    assert sorted(result) == [(n, 1, 4 if n == 4 else 1, n in (1, 4)) for n, _ in rows]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abAB é\n\x00\x1c", max_size=60), min_size=1))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(values)
        for values in shingles.hash_shingle_sets(pa.array(texts, pa.string()), 5)
    ]
    reference = [reference_shingles(text) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]


def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 8, 80, 4000):
        sets = list(rng.integers(0, 1 << 64, (300, size), np.uint64))
        full_sketches = shingles.sketches(sets, 240)
        assert (full_sketches != np.iinfo(np.uint64).max).all()
        assert (shingles.sketches(sets[:1], 240) == full_sketches[0]).all()
        if size > 1:
            subset_sketches = shingles.sketches(
                [values[: size * 3 // 4] for values in sets], 240
            )
            similarity = (subset_sketches == full_sketches).mean(axis=1)
            assert abs(similarity.mean() - 0.75) < 0.01
            assert similarity.std() < 1.15 * (0.75 * 0.25 / 240) ** 0.5


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 400), min_size=1), min_size=2, max_size=6))
def test_bitmaps_give_lower_bound_on_symmetric_difference(sets):
    hashed = [shingles.mix64(np.array(list(values), np.uint64)) for values in sets]
    a, b = np.triu_indices(len(sets))
    bounds = shingles.Bitmaps(shingles.parity_bitmaps(hashed)).least_difference(a, b)
    assert all(bound <= len(sets[i] ^ sets[j]) for bound, i, j in zip(bounds, a, b))
