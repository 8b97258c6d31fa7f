"""Shared CTEs, subqueries and expressions for the DuckDB reference queries."""

STOP_WORDS = "('the', 'a', 'an', 'of', 'in', 'for', 'by', 'on')"

POSTS = """
checked AS (
  SELECT *, coalesce(abs(geo.latitude) <= 90 AND abs(geo.longitude) <= 180, false) AS located
  FROM raw_posts),
posts AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY received_at, id) AS serial, id AS post_id, created_at,
         received_at, text, epoch_us(received_at) - epoch_us(created_at) > 10000000 AS late,
         CASE WHEN located THEN geo.latitude END AS lat,
         CASE WHEN located THEN geo.longitude END AS lng
  FROM checked)"""

GRID = """
gridded AS (
  SELECT *, floor(lat * 10000)::BIGINT AS cell_lat, floor(lng * 10000)::BIGINT AS cell_lng
  FROM posts),
cells AS (SELECT * FROM gridded WHERE lat IS NOT NULL)"""

CELLS = f"{POSTS},{GRID}"


def tokens(text_col: str = "text") -> str:
    """Build an expression that splits `text_col` into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower(coalesce({text_col}, '')), '[\p{{L}}\p{{N}}]+')"


def period(time_col: str, seconds: int) -> str:
    """Build an expression that truncates `time_col` to the start of its epoch-aligned period."""
    return f"make_timestamp(epoch_us({time_col}) // {seconds}000000 * {seconds}000000)"


def words(relation: str) -> str:
    """Build a subquery that explodes `relation` to one `term` per token, excluding stop words."""
    return f"""(
  SELECT * FROM (SELECT * EXCLUDE (text), unnest({tokens()}) AS term FROM {relation})
  WHERE term NOT IN {STOP_WORDS})"""


def pairs(relation: str) -> str:
    """Build a subquery that explodes `relation` to one `position` and `term` per bigram."""
    return f"""(
  SELECT * EXCLUDE (t), unnest(range(1, len(t)))::INTEGER AS position,
         unnest([t[i] || ' ' || t[i + 1] FOR i IN range(1, len(t))]) AS term
  FROM (SELECT * EXCLUDE (text), {tokens()} AS t FROM {relation}))"""


def windowed_subquery(relation: str, time_col: str = "received_at") -> str:
    """Build a subquery that assigns `relation` to five-second sliding windows.

    Each row appears once per window that contains its `time_col`, with that `window_end`.
    """
    return f"""(
  SELECT * EXCLUDE (step),
         make_timestamp((epoch_us({time_col}) // 2000000 + step) * 2000000) AS window_end
  FROM (SELECT *, unnest([1, 2, 3]) AS step FROM {relation})
  WHERE epoch_us(window_end) - 5000000 <= epoch_us({time_col}))"""


def summary_aggregates(order_by: str = "serial DESC") -> str:
    """Build the `n`, `lat`, `lng` and `text` aggregate expressions for a group of posts."""
    return f"""count(*) AS n, avg(lat) AS lat, avg(lng) AS lng,
  string_agg(' ' || coalesce(text, ''), '' ORDER BY {order_by}) AS text"""


WINDOW_SUMMARIES = f"""
summaries AS (
  SELECT window_end, cell_lat, cell_lng, {summary_aggregates()} FROM {windowed_subquery("cells")} GROUP BY ALL)"""

REPLAYED = f"(SELECT *, window_end AS emit_ts FROM {windowed_subquery('cells')})"


def entries_subquery(time_col: str, relation: str = "cells") -> str:
    """Build a subquery with one cell state entry per row of `relation`, emitted at `time_col`."""
    return (
        f"(SELECT *, make_timestamp(epoch_us({time_col})) AS emit_ts FROM {relation})"
    )


def updates(entries_sql: str) -> str:
    """Build the `entries` and `updates` CTEs: a summary per entry via self-join, and tombstones."""

    def build_mean_expr(column: str) -> str:
        newest_first = (
            f"list_prepend(0.0::DOUBLE, list(live.{column} ORDER BY live.turn DESC))"
        )
        return f"list_reduce({newest_first}, lambda total, x: total + x) / count(*) AS {column}"

    return f"""
entries AS MATERIALIZED (
  SELECT *, row_number() OVER in_cell AS turn, lead(emit_ts) OVER in_cell AS next_ts
  FROM {entries_sql}
  WINDOW in_cell AS (
    PARTITION BY cell_lat, cell_lng ORDER BY emit_ts, post_id, received_at, serial)),
reach AS (
  SELECT emit_ts, cell_lat, cell_lng, post_id, turn, unnest(range(oldest, turn + 1)) AS live_turn
  FROM (SELECT *, min(turn) OVER (PARTITION BY cell_lat, cell_lng ORDER BY epoch_us(emit_ts)
                                  RANGE 5999999 PRECEDING) AS oldest FROM entries)),
updates AS (
  SELECT e.emit_ts, e.cell_lat, e.cell_lng, count(*) AS n, e.post_id, {build_mean_expr("lat")}, {build_mean_expr("lng")},
         string_agg(' ' || coalesce(live.text, ''), '' ORDER BY live.turn DESC) AS text
  FROM reach e JOIN entries live
    ON live.cell_lat = e.cell_lat AND live.cell_lng = e.cell_lng AND live.turn = e.live_turn
  GROUP BY e.emit_ts, e.cell_lat, e.cell_lng, e.post_id, e.turn
  UNION ALL
  SELECT emit_ts + INTERVAL 6 SECOND, cell_lat, cell_lng, 0, NULL, 0.0, 0.0, ''
  FROM entries WHERE next_ts IS NULL OR next_ts >= emit_ts + INTERVAL 6 SECOND)"""


def labelled(
    relation: str, cte_name: str = "labelled", weights: str = "topic_weights"
) -> str:
    """Build a CTE that adds the text's `topic`, `score`, `margin` and `sentiment` to `relation`.

    The intermediate CTE `<cte_name>_scores` has every label's score for each `<cte_name>_texts` row.
    """
    texts_sql = f"(SELECT text_id, text FROM {cte_name}_texts)"
    return f"""
{cte_name}_texts AS MATERIALIZED (SELECT row_number() OVER () AS text_id, * FROM {relation}),
{cte_name}_scores AS (
  SELECT text_id, label, sum(weight) AS score
  FROM (SELECT text_id, label, weight FROM {words(texts_sql)} JOIN {weights} USING (term)
        WHERE label IN (SELECT label FROM topic_labels)
        UNION ALL
        SELECT text_id, l.label, l.bias
        FROM (SELECT text_id, unnest((SELECT list(t) FROM topic_labels t)) AS l FROM {texts_sql}))
  GROUP BY ALL),
{cte_name} AS (
  SELECT t.*, topic, score, coalesce(total, 0) AS margin,
         CASE WHEN total > 0 THEN 'positive' WHEN total < 0 THEN 'negative' ELSE 'unknown' END
           AS sentiment
  FROM {cte_name}_texts t
  JOIN (SELECT text_id, first(label ORDER BY score DESC, label) AS topic, max(score) AS score
        FROM {cte_name}_scores GROUP BY ALL) USING (text_id)
  LEFT JOIN (SELECT text_id, sum(idf * weight) AS total
             FROM {pairs(texts_sql)} JOIN term_idf USING (term) JOIN sentiment_weights USING (term)
             GROUP BY ALL) USING (text_id))"""


def format_double(expr: str) -> str:
    """Build SQL that formats a coordinate like a JVM double, in scientific notation below 0.001."""
    abs_str = f"abs({expr})::VARCHAR"
    digits = f"ltrim(replace(split_part({abs_str}, 'e', 1), '.', ''), '0')"
    exponent = f"coalesce(nullif(split_part({abs_str}, 'e', 2), ''), '-4')::INTEGER"
    return f"""(CASE WHEN {expr} = 0 OR abs({expr}) >= 0.001 THEN {expr}::VARCHAR
  ELSE if({expr} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
       || 'E' || {exponent} END)"""


CELL_KEY = "cell_lat || '.0:' || cell_lng || '.0'"
POINT = f"{format_double('lat')} || ':' || {format_double('lng')}"
