"""Tests for the CLI and its configuration file."""

from __future__ import annotations

from pathlib import Path

import pytest
from tableferry.cli import JOBS_FAILED, REFUSED, main
from tableferry.config import read_config
from tableferry.errors import InvalidConfig
from tests.workbench import keys, collect_sorted_rows

EXAMPLE = Path(__file__).parents[1] / "examples" / "billing.toml"

CONFIG = """
ledger = "{folder}/ledger"
sources.numbers = {{ path = "{folder}/numbers", schema = "id bigint" }}
targets.all = {{ path = "{folder}/all", schema = "id int" }}
targets.tiny = {{ path = "{folder}/tiny", schema = "id tinyint" }}
rules = [
    {{ source = "numbers", target = "tiny", priority = 2 }},
    {{ source = "numbers", target = "all", key = "id", shards = 2, start_after = false }},
]
"""


def test_cli_plans_runs_and_reports_migration(spark, tmp_path, capsys):
    def run_cli(command: str, *args: str) -> tuple[int, list[str]]:
        exit_code = main([command, str(tmp_path / "config.toml"), *args], spark)
        return exit_code, capsys.readouterr().out.replace("\t", " ").splitlines()

    spark.range(200).write.parquet(str(tmp_path / "numbers"))
    (tmp_path / "config.toml").write_text(CONFIG.format(folder=tmp_path))

    assert run_cli("plan") == (REFUSED, [])
    assert run_cli("create") == (0, [])
    assert run_cli("plan", "all") == (0, ["1 1 all 0 pending 0", "2 1 all 1 pending 0"])
    assert run_cli("copy", "2") == (0, ["2 1 all 1 completed 100"])
    assert run_cli("run") == (0, ["1 1 all 0 completed 100", "2 1 all 1 completed 100"])
    assert run_cli("load", "tiny") == (JOBS_FAILED, ["3 2 tiny 0 failed 0"])
    assert run_cli("copy", "4") == (REFUSED, [])
    assert run_cli("backfill", "all") == run_cli("merge", "all") == (0, [])
    assert run_cli("verify", "tiny") == run_cli("verify", "other") == (REFUSED, [])
    exit_code, lines = run_cli("report", "--stage", "1")
    assert (
        exit_code == 0
        and "|completed|200 " in lines[3]
        and "tiny" not in "".join(lines)
    )


def test_stream_ingests_new_files_using_the_target_rule(spark, tmp_path):
    config_path = tmp_path / "config.toml"
    config_path.write_text(CONFIG.format(folder=tmp_path))
    main(["create", str(config_path)], spark)
    for start_id in (5, 0):
        spark.range(start_id, 8).write.parquet(str(tmp_path / "numbers"), mode="append")
        assert main(["stream", str(config_path), "all", "--skip-repeats"], spark) == 0
    target_df = read_config(spark, config_path).migration.tables.target("all").read()
    assert collect_sorted_rows(target_df) == keys(range(8))


def test_builtin_job_writes_output(spark, sample_tables, tmp_path):
    output_path = str(tmp_path / "summary")
    assert (
        main(["job", "stage_summary", sample_tables, "--output", output_path], spark)
        == 0
    )
    assert spark.read.parquet(output_path).columns == [
        "stage_id",
        "n_jobs",
        "n_targets",
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("rules = [", "config.toml"),
        ("tagrets.new.table = 'new'", "unknown sections"),
        ("rules = [{ source = 'a', target = 'b', parts = 2 }]", "rules: .*parts"),
        ("sources.old = { database = 'remote', table = 't' }", "sources.old: 'remote'"),
        ("databases.remote.url = '${UNSET_FOR_THIS_TEST}'", "UNSET_FOR_THIS_TEST"),
        ("targets.new = { path = 'new', schema = 'id whatever' }", "targets.new"),
    ],
)
def test_invalid_config_error_includes_location(spark, tmp_path, text, complaint):
    (tmp_path / "config.toml").write_text(f"ledger = '{tmp_path}/ledger'\n{text}")
    with pytest.raises(InvalidConfig, match=complaint):
        read_config(spark, tmp_path / "config.toml")
