"""Text helpers for tokenization, terms and n-grams."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

# A token is a maximal run of Unicode letters and numbers in lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Ignored for topic classification, but still used for sentiment.
STOP_WORDS = ("the", "a", "an", "of", "in", "for", "by", "on")

SENTIMENTS = ("positive", "negative", "unknown")


def string_array(values: Iterable[str]) -> Column:
    """Build a constant string array with one JVM call instead of several per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def null_to_empty(text: Column | str) -> Column:
    """Replace null `text` with an empty string."""
    return coalesce(text, lit(""))


def tokens(text: Column | str) -> Column:
    """Tokenize `text` into an ordered array. Null text yields an empty array."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(TOKEN_PATTERN), 0)


def is_valid_ngram(term: Column, n: int) -> Column:
    """Check whether `term` consists of exactly `n` lower-case tokens separated by single spaces."""
    return term.rlike(r"\A" + " ".join([TOKEN_PATTERN] * n) + r"\z") & (
        lower(term) == term
    )


def concat_texts(texts: Column | str) -> Column:
    """Concatenate an array of texts, prefixing each with a space and treating nulls as empty."""
    return when(size(texts) == 0, lit("")).otherwise(
        concat(lit(" "), array_join(texts, " ", ""))
    )


def sentiment_from_margin(margin: Column) -> Column:
    """Map the sign of a classifier margin to a sentiment label."""
    return (
        when(margin > 0, "positive").when(margin < 0, "negative").otherwise("unknown")
    )
