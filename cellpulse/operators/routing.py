"""Match posts against subscribers' stored keyword and bounding box filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    col,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from cellpulse.functions.geo import WORLD_BOUNDS, BoundingBox
from cellpulse.functions.text import tokens
from cellpulse.sources.lookup import LookupTable

_TILE_DEGREES = 5
_GLOBAL_TILE = 1_000_000


def _tile_id(row: Column, column: Column) -> Column:
    return row * 1_000 + column


def _tile_index(degrees: Column) -> Column:
    return floor(degrees / _TILE_DEGREES)


def _explode_tile_range(min_col: str, max_col: str, limit: float) -> Column:
    clamped_bounds = (
        greatest(least(bound, lit(limit)), lit(-limit)) for bound in (min_col, max_col)
    )
    return explode(sequence(*map(_tile_index, clamped_bounds)))


class SubscriptionIndex:
    """An index of subscription filters that joins each post only to its candidate matches.

    A post matches a filter if it has one of the `keywords` as a token and lies in the bounding box.
    An empty keyword list matches any text, and `WORLD_BOUNDS` does not require coordinates. Filters
    with keywords are indexed by keyword, and the rest by the map tiles their box intersects.
    """

    def __init__(self, filters: DataFrame):
        filters = filters.withColumn(
            "anywhere", array(*BoundingBox._fields) == lit(list(WORLD_BOUNDS))
        )
        filter_cols = ["filter_id", "anywhere", *BoundingBox._fields]

        keywords_expr = (
            "array_distinct(transform(array_compact(keywords), k -> lower(k))) AS words"
        )
        exploded = filters.selectExpr(*filter_cols, keywords_expr).selectExpr(
            "*", "posexplode(words) AS (i, word)"
        )
        self._by_word = LookupTable(
            exploded.selectExpr(*filter_cols, "word", "slice(words, 1, i) AS earlier")
        )

        without_keywords = filters.filter("keywords IS NULL OR size(keywords) = 0")
        global_filters = without_keywords.filter("anywhere").select(
            *filter_cols, lit(_GLOBAL_TILE).alias("tile")
        )
        bbox_filters = (
            without_keywords.filter("NOT anywhere")
            .withColumn(
                "row", _explode_tile_range("sw_lat", "ne_lat", WORLD_BOUNDS.ne_lat)
            )
            .withColumn(
                "column", _explode_tile_range("sw_lng", "ne_lng", WORLD_BOUNDS.ne_lng)
            )
            .select(*filter_cols, _tile_id(col("row"), col("column")).alias("tile"))
        )
        self._by_tile = LookupTable(bbox_filters.unionByName(global_filters))

    def route(self, posts: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `filter_id` and `keep_cols` once for each matching pair of row and filter.

        Accepts a batch or micro-batch. A row is matched only on the first of a filter's keywords
        that it contains, which deduplicates matches without a shuffle.
        """
        lat, lng = col("lat"), col("lng")
        in_bbox = col("anywhere") | BoundingBox(*map(col, BoundingBox._fields)).holds(
            lat, lng
        )

        tile = explode(
            array(_tile_id(_tile_index(lat), _tile_index(lng)), lit(_GLOBAL_TILE))
        )
        tile_candidates = self._by_tile.join_to(
            posts.withColumn("tile", tile), ["tile"]
        )

        tokenized = posts.withColumn("_words", array_distinct(tokens("text")))
        tokenized = tokenized.withColumn("word", explode_outer("_words"))
        keyword_candidates = self._by_word.join_to(tokenized, ["word"])
        keyword_matches = keyword_candidates.filter(
            in_bbox & ~arrays_overlap("_words", "earlier")
        )
        output_cols = ["filter_id", *keep_cols]
        return (
            tile_candidates.filter(in_bbox)
            .select(output_cols)
            .union(keyword_matches.select(output_cols))
        )
