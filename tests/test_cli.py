"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from reviewlake import cli
from reviewlake.models import hosted
from reviewlake.streaming.sql import CARS_CURRENT_UPSERT
from tests.support import assert_matches_sql, settings


def test_all_jobs_are_listed_and_documented_in_readme(capsys):
    cli.main(["list"])
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert listed_jobs == list(cli.discover_jobs())
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_run_writes_lake_table_and_output_directory(spark, odd_dir, tmp_path):
    options = {
        "exports": odd_dir,
        "lake": tmp_path / "lake",
        "namespace": "from_cli",
        "output": tmp_path / "result",
    }
    cli.main(
        [
            "run",
            "cars_current_upsert",
            *(f"--{name}={value}" for name, value in options.items()),
        ]
    )
    assert_matches_sql(
        spark.table("from_cli.cars_current"), odd_dir, CARS_CURRENT_UPSERT
    )
    assert_matches_sql(
        spark.read.parquet(str(options["output"])), odd_dir, CARS_CURRENT_UPSERT
    )


def test_run_job_injects_configured_hosted_models(spark, lake):
    def job(spark, data_dir, adviser=None, embedder="stand-in"):
        return adviser.name, embedder

    # The URL is a placeholder; no request is sent.
    with settings(spark, {"spark.reviewlake.chat.url": "https://models.example"}):
        assert cli.run_job(job, "", lake) == (
            hosted.get_configured_chat_model(spark).name,
            "stand-in",
        )


def test_set_options_are_passed_to_job(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "hits")
    options = [
        "--set=count=1",
        "--set=columns=car_type,car_seats",
        f"--exports={odd_dir}",
        f"--output={output_dir}",
    ]
    cli.main(["run", "search_by_text", *options])
    hits = spark.read.parquet(output_dir)
    assert hits.columns == [
        "request_id",
        "hit_rank",
        "id",
        "car_type",
        "car_seats",
        "score",
    ]
    assert hits.groupBy().max("hit_rank").first()[0] == 1


@pytest.mark.parametrize(
    "arguments",
    [
        "no_such_job",
        "quality_report --conf bare",
        "buyer_lookup --set count=1",
        "rating_from_text --set test_from=May",
    ],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments.split(), "--exports", "."])
