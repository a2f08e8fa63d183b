"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from lexlake.cli import main
from lexlake.jobs import collect_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in collect_jobs())


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, root):
    main(
        [
            "single_query_search",
            awkward_dir,
            "--text",
            "whale",
            "--fields",
            "title",
            "--k",
            "2",
            "--result",
            root,
        ]
    )
    hits = spark.read.parquet(root).collect()
    assert len(hits) == 2 and all("whale" in hit.title for hit in hits)
