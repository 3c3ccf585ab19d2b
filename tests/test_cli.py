from __future__ import annotations

import json

from cohortkeep import cli
from cohortkeep.sources.versions import get_published_path
from tests.results import read_published_csv, read_published_lines


def test_runs_job_and_prints_output_path(spark, awkward_dir, out, capsys):
    cli.main(["collection_submissions", awkward_dir, out, "--status", ""], spark)
    assert capsys.readouterr().out.strip() == get_published_path(spark, out, "")
    statuses = {
        row["submission_status"] for row in read_published_csv(out, "submissions")
    }
    assert "upload completed" in statuses


def test_publishes_result_using_settings_file(spark, awkward_dir, tmp_path, out):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"sexes": {"F": "woman"}}')
    options = [
        "--settings",
        str(settings_path),
        "--result-dir",
        out,
        "--result-format",
        "json",
    ]
    cli.main(["normalize_tissues", awkward_dir, *options], spark)
    rows = list(map(json.loads, read_published_lines(out, "result")))
    assert [(row["sex"], row["race"]) for row in rows] == [("woman", None)] * 3
