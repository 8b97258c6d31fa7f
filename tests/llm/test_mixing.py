import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, create_map, isnull, lit, when

from cellpulse.llm import queries
from cellpulse.llm.mixing import (
    Margin,
    Recipe,
    calibrate_sampling_rates,
    keyword_topic,
    sample_mixture,
    word_count,
)
from tests.llm.corpora import with_conflicting_columns, table

SCHEMA = "doc_id long, source int, lang int, topic int, length long"
TARGETS = {"source": [0.2, 0.5, 0.3], "lang": [0.6, 0.4], "topic": [0.25, 0.75]}
MARGINS = [Margin(name, dict(enumerate(shares))) for name, shares in TARGETS.items()]


@pytest.fixture(scope="module")
def listed():
    """Return document rows with correlated source, language and topic."""
    rng, rows = random.Random(14), []
    for doc_id in range(30_000):
        source = rng.choices(range(3), [6, 3, 2])[0]
        lang = int(rng.random() < 0.2 + 0.25 * source)
        topic = int(rng.random() < 0.7 - 0.3 * lang)
        rows.append((doc_id, source, lang, topic, rng.randrange(99)))
    return rows


def shares(df, column):
    totals = np.array(
        [total for _, total in sorted(df.groupBy(column).sum("length").collect())]
    )
    return totals / totals.sum()


def assert_raking_matches_numpy(spark, rows):
    token_counts = np.zeros((3, 2, 2))
    for _, *cell, length in rows:
        token_counts[tuple(cell)] += length
    fitted = token_counts.copy()
    for _ in range(200):
        for axis, target_shares in enumerate(TARGETS.values()):
            levels = np.moveaxis(fitted, axis, -1)
            levels *= (
                0.2
                * token_counts.sum()
                * np.array(target_shares)
                / levels.sum(axis=(0, 1))
            )
    rates = calibrate_sampling_rates(
        table(spark, rows, SCHEMA), Recipe(MARGINS, "length", 0.2)
    )
    for *cell, _, rate in rates.collect():
        assert rate == pytest.approx(
            (fitted / token_counts)[tuple(key.level for key in cell)], rel=1e-3
        )


def test_sampling_rates_match_numpy_raking(spark, listed):
    assert_raking_matches_numpy(spark, listed)


def test_distributed_calibration_matches_numpy_raking(spark, listed, nothing_is_small):
    assert_raking_matches_numpy(spark, listed)


@pytest.mark.parametrize("budget, max_copies", [(0.4, 1), (1.5, 4)])
def test_sample_matches_target_marginals(spark, listed, budget, max_copies):
    sampled_df = sample_mixture(
        table(spark, listed, SCHEMA), Recipe(MARGINS, "length", budget, max_copies)
    )
    for column, target_shares in TARGETS.items():
        assert shares(sampled_df, column) == pytest.approx(target_shares, abs=0.01)
    tokens = sampled_df.agg(F.sum("length")).first()[0]
    assert tokens == pytest.approx(budget * sum(row[-1] for row in listed), rel=0.02)
    assert (
        sampled_df.groupBy("doc_id").count().agg(F.max("count")).first()[0]
        == max_copies
    )


def test_undersized_level_is_fully_sampled_and_unlisted_level_is_excluded(
    spark, listed
):
    sampled_df = sample_mixture(
        table(spark, listed, SCHEMA), Recipe([Margin("source", {1: 1, 2: 9})], "length")
    )
    counts = dict(sampled_df.groupBy("source").count().collect())
    assert counts.keys() == {1, 2} and counts[2] == sum(row[1] == 2 for row in listed)


@pytest.mark.parametrize("languages", [[], [Margin("lang")]])
def test_shortfall_is_redistributed_to_other_levels(spark, languages):
    # Each source's target is 500 tokens. Source 2 can meet that, but cannot also cover its
    # share of source 3's shortfall.
    token_counts = [2000, 1400, 560, 40]
    rows = [
        (0, source, lang, 0, n // 2)
        for source, n in enumerate(token_counts)
        for lang in (0, 1)
    ]
    recipe = Recipe([Margin("source", exponent=0), *languages], "length")
    allocated_tokens = Counter()
    for cell in calibrate_sampling_rates(table(spark, rows, SCHEMA), recipe).collect():
        allocated_tokens[cell.margin_0.level] += cell.tokens * cell.rate
    assert allocated_tokens == pytest.approx({0: 700, 1: 700, 2: 560, 3: 40})


def test_sample_mixture_handles_edge_cases(spark):
    rows = [
        (1, None, None),
        (2, "", "a"),
        (3, "x y", None),
        (4, "z", "a"),
        (4, "z", "a"),
    ]
    rows += [(None, "word " * 300_000, "a"), (5, " ", "silent")]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string"), "copy"
    )
    recipe = Recipe([Margin("source")], word_count("text"), budget=1)
    sampled_df = sample_mixture(docs, recipe, rate_column="sample_rate")
    assert sampled_df.columns == [*docs.columns, "sample_rate"]
    assert Counter(row[:3] for row in sampled_df.collect()) == Counter(rows[:-1])
    assert sample_mixture(docs.limit(0), recipe).isEmpty()


def test_rows_with_null_ids_are_sampled_independently(spark):
    docs = spark.range(6_000).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id"),
        concat(lit("word"), "id").alias("text"),
        lit("a").alias("source"),
        create_map(lit("any"), lit(b"type")).alias("extra"),
    )
    sampled_df = sample_mixture(
        docs, Recipe([Margin("source")], word_count("text"), budget=0.5)
    )
    assert sampled_df.filter(isnull("doc_id")).count() == pytest.approx(1_000, rel=0.1)


def test_keyword_topics(spark):
    keywords = {"sea": ("wave", "ship"), "sky": ("cloud", "star")}
    texts = [None, "plain", "A SHIP", "star wave", "star cloud wave"]
    topics = table(spark, enumerate(texts)).select(
        keyword_topic("text", keywords, "other")
    )
    assert [topic for topic, in topics.collect()] == [
        "other",
        "other",
        "sea",
        "sea",
        "sky",
    ]


def test_query_samples_about_half_deterministically_without_udfs_or_shuffle(
    spark, corpus_dir
):
    sampled_df = queries.mixed_documents(spark, corpus_dir)
    plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan and "Arrow" not in plan and "hashpartitioning" not in plan
    )
    ids = sorted(row.doc_id for row in sampled_df.collect())
    assert len(set(ids)) == len(ids) == pytest.approx(500, abs=60)
    resampled_df = sample_mixture(
        queries.read(spark, corpus_dir, "documents").repartition(5),
        queries.training_mix(),
    )
    assert sorted(row.doc_id for row in resampled_df.collect()) == ids
