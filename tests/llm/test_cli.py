"""Tests for the corpus jobs CLI."""

import pytest

from reviewlake.llm import cli, sql
from tests.llm.corpus import assert_equals_sql


def test_run_writes_complete_output(spark, odd_corpus, tmp_path):
    output_path = str(tmp_path / "lines")
    cli.main(["line_dedup", "--tables", odd_corpus, "--output", output_path])
    assert_equals_sql(spark.read.parquet(output_path), odd_corpus, sql.LINE_DEDUP)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ in help_text for name, job in cli.JOBS.items()
    )
