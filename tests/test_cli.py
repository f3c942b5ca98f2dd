"""End-to-end CLI tests, from CSV generation to request scoring."""

import hashlib
import json
import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablegate.cli import main
from tablegate.session import create_local_df
from tablegate.sources.tables import SCHEMAS
from tests.awkward import body, csv_text
from tests.builders import NEW_YEAR, customers, drifted, make_records_with_override

SETTINGS = {"plan": [{"algorithm": "logistic_regression"}], "git_commit": "abc123"}


@pytest.fixture
def tablegate(spark, tmp_path, capsys):
    """Provide a CLI runner that returns the exit code and the parsed JSON lines from stdout."""
    (tmp_path / "settings.json").write_text(json.dumps(SETTINGS))
    common_args = [
        "--workspace",
        tmp_path / "workspace",
        "--settings",
        tmp_path / "settings.json",
    ]

    def run(*args):
        code = main([str(arg) for arg in [*common_args, *args]])
        return code, [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


@pytest.fixture
def csv_file(tmp_path):
    def write(name, records):
        path = tmp_path / f"{name}.csv"
        path.write_text(csv_text(records))
        return path

    return write


def test_exit_codes_distinguish_rejections_from_errors(tablegate, csv_file, tmp_path):
    _, (generated,) = tablegate("generate", "invalid", "--size", 60)
    assert tablegate("validate", Path(urlparse(generated["folder"]).path))[0] == 1
    assert tablegate("ingest", csv_file("short", customers(0, 3)))[0] == 1
    (tmp_path / "empty.csv").touch()
    code, (result,) = tablegate("ingest", tmp_path / "empty.csv")
    assert (code, result["status"], result["error"]) == (2, "error", "no_header")
    assert tablegate("validate", tmp_path / "absent.csv") == (2, [])
    assert tablegate("train") == (2, [])


def test_ingest_detects_all_files_and_content_changes(tablegate, csv_file, tmp_path):
    def run_ingest(source):
        code, rows = tablegate("ingest", source)
        return code, {row["batch_name"]: row["status"] for row in rows}

    def write_with_fixed_mtime(records):
        os.utime(path := csv_file("a", records), (0, 0))
        return path

    csv_file("_bad", make_records_with_override(age=5))
    (tmp_path / "broken.csv").write_text('a,"b')
    write_with_fixed_mtime(customers())
    expected = {"a.csv": "accepted", "_bad.csv": "rejected", "broken.csv": "error"}
    for stem in ("_metadata", "export-2025-01-01T10:00"):
        expected[csv_file(stem, customers()).name] = "accepted"
    (tmp_path / "latin.csv").write_bytes("é".encode("latin-1"))
    assert run_ingest(tmp_path) == (2, {**expected, "latin.csv": "error"})
    assert run_ingest(write_with_fixed_mtime(make_records_with_override(age=5))) == (
        1,
        {"a.csv": "rejected"},
    )

    code, (restored,) = tablegate("ingest", write_with_fixed_mtime(customers()))
    report_dir = Path(urlparse(restored["report_folder"]).path)
    assert {path.name for path in report_dir.iterdir()} == {
        "a.validation.json",
        "a.validation.md",
    }
    assert (
        code == 0
        and json.loads((report_dir / restored["json_report"]).read_text())["is_valid"]
    )
    digest = hashlib.sha256((tmp_path / "a.csv").read_bytes()).hexdigest()
    assert restored["file_sha256"] == digest
    assert tablegate("digest", tmp_path / "a.csv")[1][0]["sha256"] == digest


def test_profile_writes_report_to_specified_directory(tablegate, csv_file, tmp_path):
    report_args = "--reports", tmp_path / "reports"
    code, (result,) = tablegate(
        "profile", path := csv_file("at 10:00", customers()), *report_args
    )
    assert (code, result["report_name"]) == (0, "at 10:00.profile.json")
    profile = json.loads((tmp_path / "reports" / result["report_path"]).read_text())
    assert profile["data_version"] == hashlib.sha256(path.read_bytes()).hexdigest()

    code, (result,) = tablegate(
        "profile",
        csv_file("bad", make_records_with_override(age=5, region="x")),
        *report_args,
    )
    assert (code, result["status"]) == (2, "refused")
    assert result["issue_codes"][:2] == ["invalid_category", "out_of_range"]
    assert len(list((tmp_path / "reports").rglob("*.json"))) == 1


def test_watch_reports_only_new_files(tablegate, csv_file, tmp_path):
    baseline_args = "--baseline", csv_file("baseline", customers(0, 100))
    holdout_args = "--holdout", csv_file("holdout", customers(1000, 100))
    (tmp_path / "in").mkdir()
    csv_file("in/bad", make_records_with_override(age=5))
    code, (result,) = tablegate("watch", tmp_path / "in", *baseline_args, *holdout_args)
    assert (code, result["batch_name"], result["decision"]) == (
        1,
        "bad.csv",
        "rejected",
    )
    assert tablegate("watch", tmp_path / "in", *baseline_args, *holdout_args) == (0, [])


def test_drifted_file_produces_champion_model_that_scores_requests(
    spark, tablegate, csv_file, tmp_path
):
    baseline_args = "--baseline", csv_file("baseline", customers(0, 300))
    holdout_args = "--holdout", csv_file("holdout", customers(1000, 200))
    code, (result,) = tablegate(
        "run", csv_file("new", drifted(300)), *baseline_args, *holdout_args
    )
    assert (code, result["status"], result["promotion_passed"]) == (
        0,
        "registered",
        True,
    )
    assert tablegate("drift", *baseline_args)[1][0]["drift_file"].endswith(
        "/new.drift.json"
    )
    *files, _ = tablegate("export", "--records-per-file", 200)[1]
    assert [file["name"] for file in files] == [
        "training-000000.csv",
        "training-000001.csv",
    ]
    assert tablegate("models") == (0, [])
    assert tablegate("train")[1][0]["action"] == "reused"
    assert tablegate("register")[1][0]["version"] == 1

    assert tablegate("promote", *holdout_args)[0] == 0
    _, (champion,) = tablegate("models")
    assert (champion["version"], champion["git_commit"]) == (1, "abc123")

    requests = [
        (1, NEW_YEAR, "retention", None, body()),
        (2, NEW_YEAR, "retention", None, "{}"),
    ]
    create_local_df(spark, requests, SCHEMAS["scoring_requests"]).write.parquet(
        str(tmp_path / "log")
    )
    code, counts = tablegate("score", tmp_path / "log")
    assert {row["status"]: row["count"] for row in counts} == {
        "scored": 1,
        "refused": 1,
    }


def test_decide_uses_configured_drift_policy(tablegate, csv_file, tmp_path):
    (tmp_path / "settings.json").write_text(
        json.dumps({"drift": {"significant_share": 1.0}})
    )
    baseline_args = "--baseline", csv_file("baseline", customers(0, 100))
    code, (result,) = tablegate("decide", csv_file("new", drifted(100)), *baseline_args)
    assert (code, result["status"]) == (0, "skipped_no_significant_drift")
