"""End-to-end CLI tests, from crawling to gold. Services are stubbed with local files, and the API keys are fake."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    count_body,
    make_achievement_body,
    make_catalog_page_body,
    collect_sorted_rows,
)
from trophylake.cli import API_KEYS_ENV_VAR, build_parser, jobs, main


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_pipeline_runs_end_to_end(warehouse, tmp_path, monkeypatch):
    responses = {
        "page-0": make_catalog_page_body({10: "Reef", 20: "Never answered"}),
        "page-1": "{}",
        "players-10-first": count_body(7),
        "achievements-10": make_achievement_body({"A": 10, "B": 30}),
    }
    for name, body in responses.items():
        (tmp_path / name).write_text(body)
    monkeypatch.setenv(API_KEYS_ENV_VAR, "first,second")
    base_url = tmp_path.as_uri()

    def run_cli(command: str) -> None:
        main(
            [
                *command.split(),
                "--warehouse",
                warehouse.root,
                "--schema-prefix",
                warehouse.schema_prefix,
            ]
        )

    run_cli(f"crawl --url {base_url}/page-{{page}} --crawl-ids 1 --pause-seconds 0")
    run_cli(f"ingest_catalog {warehouse.root}")
    run_cli(
        f"fetch --players-url {base_url}/players-{{appid}}-{{key}} --achievements-url {base_url}/achievements-{{appid}}"
    )
    run_cli(f"ingest_player_counts {warehouse.root}")
    run_cli(f"ingest_achievements {warehouse.root} --rows-per-file 1")
    run_cli("compact")
    run_cli(f"build_silver_achievements {warehouse.root} --min-achievements 2")
    run_cli(f"build_gold --output {tmp_path}/summary")

    assert collect_sorted_rows(pq.read_table(tmp_path / "summary")) == [
        (10, "Reef", 2, 20.0, 10.0, 30.0, 7)
    ]
