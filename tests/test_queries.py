"""Check that built-in queries with a SQL equivalent match it, including on edge-case posts."""

import pytest

from cellpulse.analytics.activity import area_surges
from cellpulse.plans import (
    inputs,
    places,
    state,
)
from tests.comparison import assert_same_rows, run_sql


def test_batch_surges_match_streaming_reference_sql(spark, data_dir):
    surges = area_surges(inputs.cells(spark, data_dir))
    assert_same_rows(surges, run_sql(places.AREA_SURGES_STREAM_SQL, data_dir))
