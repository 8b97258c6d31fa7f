import pyarrow.parquet as pq
import pytest

from cellpulse import cli
from tests.samples import SHORT_TRACE, make_raw_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def inputs(tmp_path, model_dir) -> list[str]:
    pq.write_table(make_raw_table(SHORT_TRACE), tmp_path / "posts.parquet")
    model_args = [f"--topic-model={model_dir}", f"--sentiment-model={model_dir}"]
    return [f"--source={tmp_path}/posts.parquet", *model_args]


def test_backfill_writes_requested_day_partitions(inputs, tmp_path):
    cli.main(
        ["backfill", *inputs, f"--target={tmp_path}/out", "--first-day=2024-02-27"]
    )
    assert pq.read_table(tmp_path / "out" / "day=2024-02-27").num_rows == 6


def test_missing_model_exits_with_error_message(inputs, tmp_path):
    with pytest.raises(SystemExit, match="neither topic_labels"):
        cli.main(
            [
                "backfill",
                *inputs,
                f"--topic-model={tmp_path}",
                f"--target={tmp_path}/out",
            ]
        )


def test_resolves_query_by_name(data_dir, capsys):
    cli.main(["query", "intake.approx_delay_quantiles", data_dir])
    assert "p99_ms" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "intake.no_such_query", data_dir])
