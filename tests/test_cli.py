"""End-to-end CLI tests, from loading CSV exports to querying results."""

from __future__ import annotations

import inspect
import re
import shlex
from pathlib import Path

import pytest

from kennelworks.catalog import jobs
from kennelworks.cli import main
from tests.comparing import assert_same_rows
from tests.records import intake, outcome, write_tables


@pytest.fixture
def command(warehouse, capsys):
    """Provide a function that runs a CLI command against the warehouse and returns its exit code and output."""

    def run(command_line: str) -> tuple[int, str]:
        exit_code = main([*shlex.split(command_line), "--warehouse", warehouse.root])
        return exit_code, "".join(capsys.readouterr())

    return run


def test_load_build_test_and_query(command, warehouse, tmp_path):
    exports_dir = tmp_path / "exports" / "fixture"
    exports_dir.mkdir(parents=True)
    (exports_dir / "intakes.csv").write_text(
        "animal_id,animal_type,datetime\nA1,Dog,2022-01-30T10:00:00.000\n"
    )
    (exports_dir / "outcomes.csv").write_text(
        "animal_id,outcome_type,datetime\nA1,Adoption,2022-02-16T10:00:00\n"
    )

    exit_code, output = command("build")
    assert exit_code == 2 and "'bronze_intakes' was not found" in output
    exit_code, output = command(f"load --source fixture --csv {exports_dir.parent}")
    assert exit_code == 0 and "bronze_outcomes: 1 records loaded, 0 malformed" in output
    assert command("build --exclude-tag full_data")[0] == 0
    exit_code, output = command("test")
    assert (
        exit_code == 1
        and "FAIL silver_intakes.row_count" in output
        and "2 of 28 data tests failed" in output
    )
    assert "17|" in command("sql 'SELECT length_of_stay FROM animal_stays'")[1]
    assert "2022-02-01" in command("show gold_capacity_trends")[1]
    assert "outcomes" in command("run capacity_series_long")[1]
    assert command("superseded") == (0, "")
    original_location = warehouse.location("animal_stays")
    assert command("compact animal_stays")[1].startswith(
        warehouse.location("animal_stays")
    )
    assert command("superseded") == (0, f"{original_location}\n")


def test_job_accepts_options_and_saves_result(command, warehouse, tmp_path):
    write_tables(
        tmp_path,
        raw_intakes=map(intake, ["A1", "A2"]),
        raw_outcomes=[outcome("A1", 3), outcome("A2", 9)],
    )
    assert (
        command(f"run gold_long_stay_animals --tables {tmp_path} --set threshold=5")[0]
        == 0
    )
    assert (
        command("run long_stay_detail --set animal_types=Dog,Bird --save-as listed")[0]
        == 0
    )
    assert_same_rows(
        warehouse.read("listed").select("position", "animal_id"), [(1, "A2")]
    )
    for setting in ("colour=red", "threshold=long"):
        assert (
            command(f"run gold_long_stay_animals --tables {tmp_path} --set {setting}")[
                0
            ]
            == 2
        )


def test_trained_model_scores_later_intakes(command, tmp_path):
    write_tables(
        tmp_path,
        raw_intakes=[intake("A1"), intake("A2", 601), intake("A3", 600)],
        raw_outcomes=[outcome()],
    )
    score_command = f"score stay_length_model --tables {tmp_path} --since 2023-01-01 --order-by intake_date"
    assert command(score_command)[0] == 2
    assert (
        command(f"run stay_length_model --tables {tmp_path} --set cutoff=2022-06-01")[0]
        == 0
    )
    assert re.findall(r"A\d", command(score_command)[1]) == ["A3", "A2"]


def test_strict_build_fails_on_unparseable_row(command, warehouse, tmp_path):
    write_tables(tmp_path, raw_outcomes=[outcome(age_upon_outcome="two years")])
    exit_code, output = command(f"build --strict --tables {tmp_path}")
    assert (
        exit_code == 1
        and "unreadable age: 'two years'" in output
        and not warehouse.exists("silver_intakes")
    )


@pytest.mark.parametrize("job", ["fixture_sample_export", "fixture_sample_verify"])
def test_failed_sample_check_exits_with_code_1(command, tmp_path, job):
    write_tables(tmp_path, raw_intakes=[intake()])
    exit_code, output = command(f"run {job} --tables {tmp_path}")
    assert exit_code == 1 and "size is 1, not 3000" in output
    assert command(f"run {job} --tables {tmp_path} --set size=1")[0] == 0


def test_sql_cannot_read_skipped_model(command, tmp_path):
    (tmp_path / "export.csv").write_text("animal_id,animal_type\n,Dog\n")
    for dataset in ("intakes", "outcomes"):
        assert (
            "1 records loaded"
            in command(f"load-file {tmp_path / 'export.csv'} --dataset {dataset}")[1]
        )
    assert command("build --exclude-tag full_data")[0] == 1
    exit_code, output = command("sql 'SELECT * FROM gold_adoption_metrics'")
    assert exit_code == 2 and "'gold_adoption_metrics' was not found" in output
    assert "Dog" in command("sql 'SELECT * FROM silver_intakes'")[1]


def test_load_requires_source(command):
    with pytest.raises(SystemExit):
        command("load --csv exports")


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0 and main(["jobs", "adoption_extremes"]) == 0
    output = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert "--set per_group" in output
    for name, job in jobs().items():
        assert (
            name in output and f"`{name}`" in readme and "\n\n" in inspect.getdoc(job)
        ), name
