"""Spark's character classes and lowercasing rules, for tokenizing text outside the JVM.

Arrow and the JVM bundle different versions of the Unicode tables. The JVM is probed once for all
characters so that tokenization is identical in both runtimes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all

from cellpulse.functions.text import TOKEN_PATTERN

# All Unicode letters and numbers are in the first four planes. Surrogates are not characters.
_CODE_POINTS = (range(0x21, 0xD800), range(0xE000, 0x40000))
# Capital sigma, whose lowercase form depends on its position in the word.
_SIGMA = "Σ"


class Alphabet(NamedTuple):
    """A token separator regex, plus lowercase overrides where Arrow differs from Spark."""

    separators: str
    lower_case: dict[int, str]

    def spaced_tokens(self, texts: pa.Array) -> pa.Array:
        """Lowercase `texts` and replace token separators with spaces."""
        needs_override = pc.match_substring_regex(
            texts, f"[{_SIGMA}{''.join(map(chr, self.lower_case))}]"
        )
        if needs_override.true_count:
            matched_texts = texts.filter(needs_override).to_pylist()
            lowercased = [
                text.translate(self.lower_case).lower() for text in matched_texts
            ]
            texts = pc.replace_with_mask(
                texts, needs_override, pa.array(lowercased, texts.type)
            )
        return pc.replace_substring_regex(pc.utf8_lower(texts), self.separators, " ")


_alphabet_cache: dict[str, Alphabet] = {}


def spark_alphabet(spark: SparkSession) -> Alphabet:
    """Return the alphabet matching `cellpulse.functions.text.tokens`, cached per application."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _alphabet_cache:
        _alphabet_cache[app_id] = _probe_alphabet(spark)
    return _alphabet_cache[app_id]


def _probe_alphabet(spark: SparkSession) -> Alphabet:
    characters = [chr(code) for codes in _CODE_POINTS for code in codes]
    probe = pa.table(
        {"joined": ["".join(characters)], "spaced": [" ".join(characters)]}
    )
    runs = regexp_extract_all("joined", lit(TOKEN_PATTERN), 0)
    runs, lowercased = (
        spark.createDataFrame(probe).select(runs, F.lower("spaced")).first()
    )

    ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs)
    spark_lowercase = pa.array(lowercased.split(" "))
    mismatch_indices = np.flatnonzero(
        pc.not_equal(spark_lowercase, pc.utf8_lower(pa.array(characters)))
    )
    # An uppercase letter that only Arrow recognizes is a separator in Spark.
    case_pairs = ((characters[i], spark_lowercase[i].as_py()) for i in mismatch_indices)
    overrides = {
        ord(upper): " " if lower == upper else lower for upper, lower in case_pairs
    }
    return Alphabet(f"[^ {ranges}]+", overrides)
