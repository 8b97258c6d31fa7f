"""Text feature extraction for the models. Rows are processed independently, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
)

from cellpulse.functions.text import STOP_WORDS, tokens
from cellpulse.sources.lookup import LookupTable

_SPANS = [16**power for power in range(6)]


def _element_counts(
    df: DataFrame, keep_cols: Sequence[str], elements: Column
) -> DataFrame:
    """Return `keep_cols` with each distinct array element (`term`) and its per-row count (`tf`).

    Sorting makes duplicates adjacent. The search for an element's first occurrence is limited to
    the smallest of `_SPANS` that covers its run, which keeps the cost linear in the array length.
    """
    span_cases = (
        f"WHEN NOT term <=> get(terms, last - {span}) THEN {span}" for span in _SPANS
    )
    first_in_span = "array_position(slice(terms, last + 2 - span, span), term)"
    return (
        df.select(*keep_cols, sort_array(elements).alias("terms"))
        .selectExpr("*", "posexplode_outer(terms) AS (last, term)")
        .filter("NOT term <=> get(terms, last + 1)")
        .selectExpr("*", f"least(last + 1, CASE {' '.join(span_cases)} END) AS span")
        .selectExpr(
            *keep_cols, "term", f"if(span = 1, 1, span + 1 - {first_in_span}) AS tf"
        )
    )


def word_occurrences(
    df: DataFrame, keep_cols: Sequence[Column | str], once_per_row: bool = False
) -> DataFrame:
    """Return `keep_cols` with one `term` row per token of `text`, excluding stop words."""
    words = array_distinct(tokens("text")) if once_per_row else tokens("text")
    occurrences = df.select(*keep_cols, explode(words).alias("term"))
    return occurrences.filter(~col("term").isin(*STOP_WORDS))


def bag_of_words(
    df: DataFrame,
    keep_cols: Sequence[str],
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return `keep_cols` with each distinct non-stop word (`term`) and its per-row count (`tf`)."""
    return _element_counts(df, keep_cols, tokens(text_col)).filter(
        ~col("term").isin(list(stop_words))
    )


def count_bigrams(
    df: DataFrame, keep_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Return `keep_cols` with each distinct bigram (`term`) and its per-row count (`tf`)."""
    tokenized = df.select(*keep_cols, tokens(text_col).alias("tokens"))
    n_bigrams = "greatest(size(tokens) - 1, 0)"
    bigrams = expr(
        f"arrays_zip(slice(tokens, 1, {n_bigrams}), slice(tokens, 2, {n_bigrams}))"
    )
    counts = _element_counts(tokenized, keep_cols, bigrams)
    return counts.withColumn("term", concat_ws(" ", "term.0", "term.1"))


def ngram_tokens(
    df: DataFrame,
    keep_cols: Sequence[str],
    min_n: int = 2,
    max_n: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Return `keep_cols`, `position` and `term` for each n-gram of `min_n` to `max_n` tokens."""
    if not 1 <= min_n <= max_n:
        raise ValueError("n-gram lengths must satisfy 1 <= min_n <= max_n")
    lengths = explode(sequence(lit(min_n), lit(max_n))) if min_n < max_n else lit(min_n)
    ngram_starts = (
        df.select(*keep_cols, tokens(text_col).alias("tokens"))
        .select("*", lengths.alias("length"))
        .select("*", posexplode_outer("tokens").alias("index", "token"))
        .filter(col("index") + col("length") <= size("tokens"))
    )
    position = col("index") + 1
    term = concat_ws(" ", F.slice("tokens", position, col("length")))
    return ngram_starts.select(
        *keep_cols, position.alias("position"), term.alias("term")
    )


def tfidf_features(
    df: DataFrame, keep_cols: Sequence[str], idf: LookupTable, text_col: str = "text"
) -> DataFrame:
    """Return `keep_cols`, `term`, `tf` and `value` (tf * idf) for each bigram found in `idf`."""
    matched = idf.join_to(count_bigrams(df, keep_cols, text_col), ["term"])
    return matched.select(
        *keep_cols, "term", "tf", (col("tf") * col("idf")).alias("value")
    )
