"""Tests for tokenization and topic and sentiment classification. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellpulse.functions.text import tokens
from cellpulse.models import Models, packed
from cellpulse.models.alphabet import spark_alphabet
from cellpulse.operators import classify, features
from cellpulse.operators.group_labels import label_groups, label_windows
from cellpulse.plans import inputs
from tests.comparison import assert_same_rows
from tests.samples import make_df, make_post, make_posts_df, collect_sorted_rows

TEXT_FRAGMENTS = [
    "good",
    "Game",
    "bad",
    "RAIN",
    "the",
    "x",
    " ",
    " ",
    ",",
    "_",
    "\n",
    "😀",
]


def reference_tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_labels_match_hand_computed_values(spark, models):
    expected = {
        " good game": ("sport", 2.0, 1.0, "positive"),
        " bad rain good game": ("sport", 2.0, -0.5, "negative"),
        " good game bad rain good game": ("sport", 4.0, 0.5, "positive"),
        "Rain, RAIN! game": ("weather", 3.0, 0.0, "unknown"),
        "the game": ("sport", 2.0, 0.0, "unknown"),
        "": ("sport", 0.0, 0.0, "unknown"),
        None: ("sport", 0.0, 0.0, "unknown"),
    }
    topics_df = classify.with_topic(make_df(spark, text=list(expected)), models.topics)
    rows = collect_sorted_rows(classify.with_sentiment(topics_df, models.sentiment))
    assert {row[0]: row[1:] for row in rows} == expected


def test_long_text_is_not_truncated(spark, models):
    texts = make_df(spark, text=["game " * 30_000 + "rain " * 40_001 + "good"])
    labelled = classify.with_labels(texts, models)
    assert collect_sorted_rows(labelled, "topic", "sentiment") == [
        ("weather", "positive")
    ]
    counts = [("game", 30_000), ("good", 1), ("rain", 40_001)]
    assert collect_sorted_rows(features.bag_of_words(texts, [])) == counts


@pytest.fixture(scope="module")
def letters(spark):
    return spark_alphabet(spark)


def test_scorer_tokenization_matches_spark(spark, letters):
    rng = random.Random(3)
    alphabet = "aZ9 _-\t\n éÉß½²٣２ЯяΩωİIıǅẞ山カ́‍😀🏽𝐀𐐀"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)]
    texts += ["ΟΔΟΣ ΣΟΦΟΣ, Σ", "İSTANBUL"]
    unicode_samples = [
        f"rain{chr(code)} " for code in range(0x110000) if not 0xD800 <= code < 0xE000
    ]
    texts += [
        "".join(unicode_samples[start : start + 64])
        for start in range(0, len(unicode_samples), 64)
    ]
    texts += ["Σ " + "".join(unicode_samples[:0x20000])]
    tokens_df = make_df(spark, n=range(len(texts)), text=texts).select(
        "n", tokens("text").alias("t")
    )
    flat_tokens, text_indices = packed.split_tokens(pa.array(texts), letters)
    expected = [
        (n, token)
        for n, row_tokens in collect_sorted_rows(tokens_df)
        for token in row_tokens
    ]
    assert list(zip(text_indices, flat_tokens.to_pylist())) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map(" ".join),
            max_size=5,
        )
    )
)
def test_text_list_scores_match_concatenated_text(letters, rows):
    term_weights = {
        "good game": 1.0,
        "bad rain": -2.0,
        "rain good": 0.5,
        "the the": 4.0,
        "x": 8.0,
    }
    topic_weights = pa.table(
        {"label": list("abb"), "term": ["game", "rain", "the"], "weight": [2.0] * 3}
    )
    bigrams = packed.pack_pairs(
        pa.table({"term": list(term_weights), "idf": [1.0] * len(term_weights)}),
        pa.table({"term": list(term_weights), "weight": list(term_weights.values())}),
    )
    batch = pa.array(rows, pa.list_(pa.string()))
    scores = packed.score(
        batch, letters, packed.pack_topics(topic_weights, ["a", "b"], 1000), bigrams
    )
    for texts, score in zip(rows, scores.to_pylist(), strict=True):
        words = [word for text in texts for word in reference_tokens(text)]
        assert score == {
            "evidence": [2 * words.count("game"), 2 * words.count("rain")],
            "margin": sum(
                term_weights.get(" ".join(pair), 0) for pair in pairwise(words)
            ),
            "first_token": words[0] if words else None,
            "last_token": words[-1] if words else None,
        }


def test_large_group_labels_match_concatenated_text(spark, models):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4))) for _ in range(3000)
    ]
    rows = [make_post(i, i % 3, text=text) for i, text in enumerate(texts)]
    rows += [make_post(-1, 1, text="good rain")] * 1500
    rows.sort(key=lambda row: (row["received_at"], row["id"]), reverse=True)
    concatenated = make_df(spark, text=[" ".join(row["text"] for row in rows)])
    expected = classify.with_sentiment(
        classify.with_topic(concatenated, models.topics), models.sentiment
    )

    posts = make_posts_df(spark, rng.sample(rows, len(rows)))
    actual = label_groups(classify.score_texts(posts, *models), ["lat"], models)
    columns = ("topic", "score", "margin", "sentiment")
    assert collect_sorted_rows(actual, *columns) == collect_sorted_rows(
        expected, *columns
    )


def test_busy_cell_threshold_does_not_change_window_labels(spark, data_dir):
    cells = inputs.cells(spark, data_dir)
    models = Models.load(spark, data_dir)
    assert_same_rows(
        label_windows(cells, models, busy_above=4), label_windows(cells, models)
    )


def test_ngrams_of_several_lengths(spark):
    texts = make_df(spark, text=["A b, c", "d", None])
    expected = [
        (1, "a"),
        (1, "a b"),
        (1, "a b c"),
        (1, "d"),
        (2, "b"),
        (2, "b c"),
        (3, "c"),
    ]
    assert collect_sorted_rows(features.ngram_tokens(texts, [], 1, 3)) == expected
    with pytest.raises(ValueError):
        features.ngram_tokens(texts, [], 2, 1)


def test_counts_overlapping_bigrams_per_row(spark):
    bigrams = features.count_bigrams(make_df(spark, text=["ha ha ha ho"] * 2), [])
    assert Counter(collect_sorted_rows(bigrams)) == {("ha ha", 2): 2, ("ha ho", 1): 2}
