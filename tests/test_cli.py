from pathlib import Path

import pandas as pd
import pytest

from marlstone.catalog import get_all_jobs
from marlstone.cli import build_parser, main


def test_runs_job_with_cli_options(spark, tiny_dir, tmp_path):
    main(
        [
            "review_preview",
            "--data-dir",
            tiny_dir,
            "--head",
            "2",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    assert pd.read_parquet(tmp_path / "rows").table_end.value_counts().to_dict() == {
        "tail": 5,
        "head": 2,
    }


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in get_all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result" in capsys.readouterr().out


def test_every_job_is_documented_in_jobs_md():
    jobs_md = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in jobs_md] == []
