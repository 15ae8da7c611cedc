"""Every job is exposed through the CLI."""

import json
from pathlib import Path

import pytest

from hirelake import cli
from hirelake.jobs import discover_jobs
from tests.support import write_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "LOCATION" in capsys.readouterr().out


def test_ingests_drop_folder_and_saves_report(tmp_path, output, capsys):
    drop_folder = write_files(
        tmp_path / "drop",
        {"jobs.csv": "1,Clerk", "hired_employees.csv": "1,Ana,2019-08-01,,1"},
    )
    cli.main(
        ["ingest_drop_folders", output, "--folders", drop_folder, "--output", output]
    )
    assert capsys.readouterr().out.count("loaded") == 2

    cli.main(
        [
            "hires_by_quarter",
            output,
            "--year",
            "2019",
            "--save",
            str(tmp_path / "report"),
            "--format",
            "json",
        ]
    )
    report_json = "".join(
        part.read_text() for part in Path(tmp_path, "report").glob("*.json")
    )
    assert json.loads(report_json) == {
        "department": None,
        "job": "Clerk",
        "q1": 0,
        "q2": 0,
        "q3": 1,
        "q4": 0,
    }


def test_ingests_single_files_and_gets_record_by_id(tmp_path, output, capsys):
    folder = write_files(
        tmp_path / "sent 100%", {"jobs.csv": "1,Clerk\n2,Cook\n", "departments.csv": ""}
    )
    for upload_id, (name, outcome) in enumerate(
        {"jobs.csv": "loaded", "departments.csv": "empty_file"}.items()
    ):
        cli.main(
            [
                "ingest_file",
                output,
                "--file",
                f"{folder}/{name}",
                f"--upload-id={upload_id}",
                "--output",
                output,
            ]
        )
        assert outcome in capsys.readouterr().out

    cli.main(["get_by_id", output, "--table", "jobs", "--ids", "2", "3"])
    assert "Cook" in capsys.readouterr().out


def test_dry_run_prints_notice_and_does_not_commit(odd, capsys):
    cli.main(["stream_lookup_misses", odd, "--files-per-batch", "1"])
    assert "trial run" in capsys.readouterr().out
    assert not Path(odd, "commits").exists()


def test_nonexistent_location_exits_with_error(output, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["hires_by_quarter", output])
    assert "there is no folder" in capsys.readouterr().err
