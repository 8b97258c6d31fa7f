"""Corpus mixing to target weights by iterative proportional fitting (Deming and Stephan, 1940).

Token counts are aggregated into cells, one per combination of levels such as source, language and
topic. Raking scales the cell weights to each margin's targets in turn until all are met, which
gives the smallest change to the corpus that meets them. A cell's weight then sets the sampling rate
of its documents. All steps are DataFrame operations, and the documents themselves are only scanned.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from cellpulse.llm.frames import let, uniform
from cellpulse.sources.lookup import LookupTable
from cellpulse.sources.scratch import ScratchScope, materialize

_SWEEPS_PER_TABLE = 5
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Margin:
    """A stratification variable and the target share of tokens for each of its levels.

    If set, `shares` gives the levels' relative weights, and unlisted levels get zero weight.
    Otherwise, a level's weight is its token count raised to `exponent`: 1 preserves the corpus
    distribution, and 0 weights all levels equally. Null is treated as its own level.
    """

    level: Column | str
    shares: Mapping[object, float] | None = None
    exponent: float = 1.0

    def weight(self, level: Column, tokens: Column) -> Column:
        """Return the relative weight of `level`, given its token count."""
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        cases = (
            when(level.eqNullSafe(name), share) for name, share in self.shares.items()
        )
        return coalesce(*cases, lit(0.0))


@dataclass(frozen=True)
class Recipe:
    """Configuration of the target data mixture.

    `tokens` gives a document's length. `budget` is the output size as a fraction of all tokens, and
    no document is sampled more than `max_copies` times. A level that is too small for its target is
    sampled at that cap, and the shortfall is redistributed proportionally across the other levels.
    Raking stops once an iteration reallocates at most `tolerance` of the budget, or after
    `max_sweeps` iterations. If the margins conflict, the last one takes precedence.
    """

    margins: Sequence[Margin]
    tokens: Column | str
    budget: float = 0.5
    max_copies: int = 1
    tolerance: float = 1e-4
    max_sweeps: int = 50

    def __post_init__(self):
        if not self.margins or not 0 < self.budget <= self.max_copies:
            raise ValueError(
                "a recipe needs a margin, and a budget above 0 and up to max_copies"
            )

    def levels(self) -> list[Column]:
        """Return each margin's level column, wrapped in a struct for null-safe joins."""
        levels = (
            col(m.level) if isinstance(m.level, str) else m.level for m in self.margins
        )
        return [
            struct(level.alias("level")).alias(key)
            for level, key in zip(levels, self.keys)
        ]

    @property
    def keys(self) -> list[str]:
        """The names of the columns returned by `levels`."""
        return [f"margin_{index}" for index in range(len(self.margins))]


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"\S+")))


def keyword_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]], other: str
) -> Column:
    """Return the topic with the most `keywords` found in `text`, or `other` if none match.

    Keywords must be lowercase. Ties go to the first topic.
    """

    def select_topic(lower_text: Column) -> Column:
        topic_hits = [(lit(0), other)] + [
            (sum(lower_text.contains(word).cast("int") for word in words), topic)
            for topic, words in keywords.items()
        ]
        ranked = (
            struct(
                hits.alias("hits"),
                lit(-index).alias("place"),
                lit(topic).alias("topic"),
            )
            for index, (hits, topic) in enumerate(topic_hits)
        )
        return array_max(array(*ranked)).topic

    return let(lower(coalesce(text, lit(""))), select_topic)


def sample_mixture(
    docs: DataFrame,
    recipe: Recipe,
    *,
    id_column: str = "doc_id",
    rate_column: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` according to `recipe`, one row per copy, with the rate in `rate_column` if set.

    A document is emitted floor(rate) times, and once more with probability equal to the fractional
    part of its rate. The random value depends only on its id and `seed`, so rows with the same id
    share it. For a null id, the whole row is hashed instead. Null or negative token counts are
    treated as 0; such documents are sampled at their cell's rate, and a level with no tokens is not
    sampled. All other columns are preserved, regardless of name. Empty input gives an empty result.
    """
    rates = LookupTable(
        calibrate_sampling_rates(docs, recipe).select(*recipe.keys, "rate")
    )
    fallback_key = when(
        docs[id_column].isNull(), to_json(struct("*"), {"timeZone": "UTC"})
    )
    random_value = uniform(lit(seed), docs[id_column], fallback_key).alias("luck")
    rows = docs.select(struct("*").alias("row"), random_value, *recipe.levels())
    copies = array_repeat("rate", ceil(col("rate") - col("luck")).cast("int"))
    sampled = rates.join_to(rows, recipe.keys).select(
        "row", explode(copies).alias("rate")
    )
    row = (
        sampled.row.withField(f"`{rate_column}`", sampled.rate)
        if rate_column
        else sampled.row
    )
    return sampled.select(row.alias("row")).select("row.*")


def calibrate_sampling_rates(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the `recipe.keys`, total `tokens` and sampling `rate` for each cell of `docs`."""
    tokens = F.sum(greatest(recipe.tokens, lit(0))).cast("double").alias("tokens")
    rate = least("weight", lit(float(recipe.max_copies)))
    with ScratchScope(docs.sparkSession) as scope:
        cells = materialize(docs.groupBy(*recipe.levels()).agg(tokens), "cells")
        is_small = LookupTable(cells).is_small
        cells, budget = _with_targets(cells, recipe, is_small)
        cells = cells.withColumn("weight", lit(float(recipe.budget)))
        for iteration in range(1, recipe.max_sweeps + 1):
            cells = cells.withColumn("before", rate)
            for key in recipe.keys:
                cells = _with_total(cells, key, rate * col("tokens"), is_small)
                factor = zeroifnull(try_divide(f"target_{key}", "total"))
                cells = cells.withColumn("weight", col("weight") * factor).drop("total")
            if iteration % _SWEEPS_PER_TABLE == 0 or not is_small:
                cells = materialize(cells, "raked-cells")
                delta = cells.agg(
                    F.sum(F.abs(rate - col("before")) * col("tokens"))
                ).first()[0]
                if (delta or 0) <= recipe.tolerance * budget:
                    break
        return scope.keep(
            cells.select(*recipe.keys, "tokens", rate.alias("rate")), "rates"
        )


def _with_targets(
    cells: DataFrame, recipe: Recipe, is_small: bool
) -> tuple[DataFrame, float]:
    """Return `cells` with their level's target token count per margin, and the budget in tokens."""
    tokens = col("tokens")
    limits = [F.sum(tokens) * recipe.budget]
    for key, margin in zip(recipe.keys, recipe.margins):
        cells = _with_total(cells, key, tokens, is_small)
        token_weight = try_divide(margin.weight(col(key).level, col("total")), "total")
        cells = cells.withColumn(f"wish_{key}", token_weight).withColumnRenamed(
            "total", f"stock_{key}"
        )
        limits.append(F.sum(when(col(f"wish_{key}") > 0, tokens)) * recipe.max_copies)
    budget = min(limit or 0.0 for limit in cells.agg(*limits).first())
    for key in recipe.keys:
        rate = _level_rate(cells, f"wish_{key}", budget, recipe.max_copies)
        target = col(f"stock_{key}") * rate
        cells = cells.withColumn(f"target_{key}", target).drop(
            f"wish_{key}", f"stock_{key}"
        )
    return cells, budget


def _level_rate(
    cells: DataFrame, weight_column: str, budget: float, max_copies: int
) -> Column:
    """Scale each level's per-token weight into rates that fill `budget`, capped at `max_copies`.

    Redistributing one capped level's shortfall may push another to the cap, so the scale increases
    until no more levels are capped.
    """
    tokens = col("tokens")
    token_weight = col(weight_column)
    scale = 0.0
    while True:
        is_capped = scale * token_weight >= max_copies
        capped_tokens, uncapped_weight = cells.agg(
            F.sum(when(is_capped, tokens * max_copies).otherwise(0.0)),
            F.sum(when(~is_capped, tokens * token_weight)),
        ).first()
        if not uncapped_weight or capped_tokens + scale * uncapped_weight >= budget * (
            1 - _ROUNDING_TOLERANCE
        ):
            return least(scale * token_weight, lit(float(max_copies)))
        scale = (budget - capped_tokens) / uncapped_weight


def _with_total(cells: DataFrame, key: str, value: Column, is_small: bool) -> DataFrame:
    """Add a `total` column to `cells` with the sum of `value` per level of the margin `key`.

    If `is_small`, the table is coalesced to one partition so raking iterations need no shuffle.
    """
    if is_small:
        return cells.coalesce(1).withColumn(
            "total", F.sum(value).over(Window.partitionBy(key))
        )
    totals = materialize(cells.groupBy(key).agg(F.sum(value).alias("total")), "margin")
    return cells.join(totals, key)
