"""Sample data and helpers for building test inputs. All posts and texts are synthetic."""

import math
import random
import shutil
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators.posts import assign_located_cells, project_geo

START = datetime(2024, 2, 27, tzinfo=UTC)
TAIPEI = (25.03301, 121.56541)

_TIME = pa.timestamp("us", "UTC")
RAW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "created_at": _TIME,
        "received_at": _TIME,
        "text": pa.string(),
        "geo": pa.struct({"latitude": pa.float64(), "longitude": pa.float64()}),
    }
)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_post(
    post_id: int,
    seconds: float,
    location: tuple[float | None, float | None] | None = TAIPEI,
    text: str | None = "",
    delay: float = 0,
) -> dict:
    """Build a raw post received `seconds` after `START` and created `delay` seconds earlier."""
    geo = location and {"latitude": location[0], "longitude": location[1]}
    timestamps = {"created_at": at(seconds - delay), "received_at": at(seconds)}
    return {"id": post_id, **timestamps, "text": text, "geo": geo}


def in_cell(cell_lat: int, cell_lng: int) -> tuple[float, float]:
    """Return the latitude and longitude of a grid cell's centre."""
    return (cell_lat + 0.5) / 10_000, (cell_lng + 0.5) / 10_000


def make_raw_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), RAW_SCHEMA)


def make_data_dir(
    data_dir: Path, model_dir: str, rows: Iterable[dict], **extra_tables: dict
) -> str:
    """Copy the models to `data_dir` and write raw posts and `extra_tables` (dicts of columns)."""
    shutil.copytree(model_dir, data_dir, dirs_exist_ok=True)
    for name, table in {"raw_posts": make_raw_table(rows), **extra_tables}.items():
        pq.write_table(pa.table(table), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_posts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return project_geo(spark.createDataFrame(make_raw_table(rows)))


def make_cells_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return assign_located_cells(make_posts_df(spark, rows))


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as seconds since `START`."""

    def normalize(value):
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    table = df.select(*(columns or df.columns)).toArrow()
    rows = (tuple(map(normalize, row.values())) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


# Two posts in one cell, one without a location, one at the origin and one just south-west of it.
SHORT_TRACE = (
    make_post(1, 0.5, TAIPEI, "good game"),
    make_post(2, 1.5, (25.03303, 121.56543), "bad rain"),
    make_post(3, 1.7, None, "no geo"),
    make_post(4, 2.5, (0.0, 0.0), "origin"),
    make_post(5, 20, (-0.00005, -0.00005), "south west"),
)

_EDGE_CASE_COORDINATES = (
    None,
    (None, None),
    (None, 3.0),
    (math.nan, 3.0),
    (3.0, math.inf),
    (90.00001, 0.0),
    (0.0, 0.0),
    (-0.0, -0.0),
    (0.0, 0.00007),
    (-0.00005, -0.00005),
    (0.0003, 0.0006),
    (90.0, 180.0),
    (-90.0, -180.0),
    (-0.0000004, 20.0000005),
)
_TEXTS = (
    None,
    "",
    " ",
    "!!!",
    "so",
    "good",
    "not",
    "bad\tRAIN:\nstorm",
    "The GAME, the #goal_so good",
    "café café rainy",
    "very good very good very good",
)
_GAPS = (0, 0, 0, 0.000001, 0.001, 0.5, 1, 1, 2, 4.999999, 5, 5.999999, 6, 6.000001, 30)
_DELAYS = (0, 0, 0, 0.25, 1, 9.999999, 10, 10.000001, 90_000, -1.5, -4_000)


def make_edge_case_posts(count: int = 900, seed: int = 1) -> list[dict]:
    """Generate posts around midnight with ties, duplicates, boundary values and skewed cells."""
    rng = random.Random(seed)
    rows, seconds = [], -900.0
    for i in range(count):
        seconds += rng.choice(_GAPS)
        if rng.random() < 0.2:
            seconds = float(math.ceil(seconds))
        hotspot = (31.4172 + rng.uniform(1e-5, 9e-5), -42.68345)
        nearby = in_cell(rng.randrange(-2, 2), rng.randrange(14, 18))
        location = rng.choice(
            [hotspot, hotspot, nearby, nearby, rng.choice(_EDGE_CASE_COORDINATES)]
        )
        post_id = rng.choice([7, -3, *[rng.randrange(2**62)] * 4]) if i else 1
        rows += [
            make_post(
                post_id, seconds, location, rng.choice(_TEXTS), rng.choice(_DELAYS)
            )
        ]
    unique_rows = list({(row["id"], row["received_at"]): row for row in rows}.values())
    return (
        unique_rows + unique_rows[::9] + [make_post(11, -0.5, hotspot, "so good")] * 25
    )
