from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellpulse.llm import arrays
from cellpulse.llm.buckets import assign_tiles, tile_pairs
from tests.llm.corpora import reference_components, table


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_spanning_forest_preserves_components_without_cycles(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    in_forest = arrays.spanning_forest(src, dst)
    roots = reference_components({*src, *dst}, edges)
    assert reference_components(roots, zip(src[in_forest], dst[in_forest])) == roots
    assert in_forest.sum() == len(roots) - len(set(roots.values()))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 6))
def test_rebatch_by_group_never_splits_a_group(keys, batch_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    groups = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_group(batches, ["key"])
    ]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


def test_tiles_are_bounded_and_yield_each_cross_label_pair_once(spark):
    labels = {n: 0 if n < 300 else n // 2 for n in range(340)}
    members = [(7, n, labels[n], 1) for n in labels] + [(8, n, 0, 1) for n in range(50)]
    tiles = assign_tiles(
        table(spark, members, "bucket long, id long, label long, weight int"), 20
    )
    tiles = tiles.orderBy("bucket", "tile", "label").toArrow()

    ids = tiles["id"].to_numpy()
    pairs = [
        tuple(sorted(pair))
        for a, b in tile_pairs(tiles)
        for pair in zip(ids[a], ids[b])
    ]
    assert sorted(pairs) == [
        (a, b) for a, b in combinations(labels, 2) if labels[a] != labels[b]
    ]
    assert max(Counter(tiles["tile"].to_pylist()).values()) < 70
    assert Counter(ids)[0] == 2
