import pathlib

import pytest

from tests.samples import make_df, report
from tests.support import assert_rows
from tradeloom import cli
from tradeloom.operators.export import get_export_folder
from tradeloom.sources import schemas


def test_end_to_end_from_backfill_to_export(spark, tmp_path, folder, capsys):
    template = report("12345678", namespace="urn:mine")
    make_df(spark, [(1, template)], schemas.TEMPLATES).write.parquet(
        f"{folder}/templates"
    )
    requests = [(1, 1, "007"), (2, 1, "008"), (3, 9, "009")]
    make_df(spark, requests, schemas.SEND_REQUESTS).write.parquet(f"{folder}/requests")
    (tmp_path / "vocabulary.json").write_text('{"namespace": "urn:mine"}')

    for command in (
        "backfill --files @/topics --requests @/requests --templates @/templates --set-aside @/bad",
        "ingest --files @/topics --once --table @/raw --progress @/progress",
        "ingest --files @/topics --once --table @/raw --progress @/new-progress",
        "feed @/routed --files @/topics --once --route trades_stream=main --schematize",
        "run trades_newest_first @/routed/main --vocabulary @/vocabulary.json --output @/trades",
        "status @/routed/main",
        "feed @/feed --files @/topics --once --strict --vocabulary @/vocabulary.json",
        "export @/feed @/out",
    ):
        cli.main([arg.replace("@", folder) for arg in command.split()])

    assert capsys.readouterr().out.endswith("Done\n")
    exported_df = get_export_folder(spark, f"{folder}/out").read()
    assert_rows(
        exported_df.select("murex_trade_id", "usi"),
        [("007", "U-007"), ("008", "U-008")],
    )
    assert spark.read.parquet(f"{folder}/raw", recursiveFileLookup=True).count() == 2
    assert spark.read.parquet(f"{folder}/trades").count() == 2
    with pytest.warns(UserWarning, match="2 with root eventActivityReport in urn:mine"):
        cli.main(["run", "trades_newest_first", f"{folder}/feed"])


def test_jobs_are_listed_and_run_by_name(spark, dataset, folder, capsys):
    cli.main(["list"])
    assert "offset_gaps" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "latest_messages",
            dataset("sf0.001").folder,
            "--output",
            f"{folder}/result",
        ]
    )
    assert spark.read.parquet(f"{folder}/result").count() == 100


def test_every_job_is_documented():
    jobs_doc = (pathlib.Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in cli.available_jobs() if f"| `{name}` |" not in jobs_doc
    ] == []
