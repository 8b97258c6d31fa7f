import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellpulse.llm import arrays, queries, suffix_dedup
from cellpulse.llm.prefix_free import suffix_array
from cellpulse.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import with_conflicting_columns, table, words


def brute_force(rows, length):
    """Yield the expected (id, n_bytes, spans, kept) rows by counting every `length`-byte window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + length] for _, text in rows for i in range(len(text) - length + 1)
    )
    for doc_id, text in rows:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(text), spans, bytes(
            b for b, masked in zip(text, mask) if not masked
        )


def as_multiset(df):
    rows = df.collect()
    return Counter(
        (r[0], r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


PARTS = st.sampled_from(
    [b"a", b"\0", b"ab" * 9, b"the quick brown fox", bytes(range(200, 256))]
)


@settings(deadline=None)
@given(st.lists(st.lists(PARTS, max_size=25).map(b"".join), max_size=6).filter(any))
def test_suffix_array_sorts_all_suffixes(texts):
    data, offsets = arrays.flatten_bytes(pa.array(texts, pa.binary()))
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    order = suffix_array(data, offsets, np.arange(len(data)))
    assert [suffixes[position] for position in order] == sorted(suffixes)


def test_query_matches_brute_force(spark, tables):
    docs = pq.read_table(
        tables / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force(
            zip(*docs.to_pydict().values()), 200
        )
    ]
    result = queries.repeated_passages(spark, str(tables / "sf0.001"))
    assert sorted(result.collect()) == sorted(expected)


@pytest.mark.parametrize("length", [12, 200])
def test_splitting_skewed_keys_preserves_result(spark, many_small_tasks, length):
    rng = random.Random(9)
    passages = [" ".join(words(rng, count)) for count in (3, 28, 33, 60)]

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    rows = [
        (n, make_noise() + rng.choice(passages)[n % 7 :] + make_noise())
        for n in range(300)
    ]
    result = remove_repeats(table(spark, rows), length, shard_bytes=4 * length)
    assert as_multiset(result) == Counter(brute_force(rows, length))


def test_suffix_sort_skips_segments_sharing_only_an_anchor(monkeypatch):
    # The segments are synthetic random bytes.
    rng = random.Random(11)
    anchor = rng.randbytes(33)
    passage = rng.randbytes(210)
    sort_input_sizes = []
    segments = [rng.randbytes(120) + anchor + rng.randbytes(120) for _ in range(50)]
    segments += [b"a" + passage + b"b", b"cc" + passage + b"d"]
    copies = [2] + [1] * 49 + [3, 1]
    shard = {"text_id": range(52), "key": [0] * 52, "bytes": segments, "copies": copies}

    def suffix_array_spy(data, offsets, positions):
        sort_input_sizes.append(len(data))
        return suffix_array(data, offsets, positions)

    monkeypatch.setattr(suffix_dedup, "suffix_array", suffix_array_spy)
    spans = suffix_dedup._shard_spans(pa.record_batch(shard), 200)
    assert sorted(zip(*spans.to_pydict().values())) == [
        (0, 0, 273),
        (50, 0, 212),
        (51, 2, 212),
    ]
    assert sort_input_sizes == [2 * len(passage)]


def test_remove_repeats_handles_edge_cases(spark):
    rng = random.Random(10)
    a, b, c, d, e, f = ("".join(words(rng, 120))[:200] for _ in range(6))
    long_text = " ".join(words(rng, 60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 200),
        (4, "y" * 201),
        (5, f"1{a}2"),
        (6, f"3{a}{b}4"),
        (7, f"5{b}6{c[:199]}7"),
        (8, f"8{c[:199]}9"),
        (9, d[:100]),
        (10, d[100:]),
        (11, d),
        (12, f"é{e}é"),
        (13, f"©{e}è"),
        (14, f),
        (14, f),
        (14, "same id, other text"),
        (None, f"{long_text} {long_text[200_000:200_300]}"),
        (None, "zw" * 50_000),
    ]
    docs = with_conflicting_columns(table(spark, rows), "text_id", "spans", "kept")
    result = as_multiset(remove_repeats(docs))
    assert result == Counter(brute_force(rows, 200))
    assert (3, 200, (), b"x" * 200) in result and (6, 402, ((1, 401),), b"34") in result
    assert (12, 204, ((1, 203),), b"\xc3\xa9") in result
    assert remove_repeats(docs.limit(0)).isEmpty()
