from tests.llm.corpus import make_documents, write
from tests.support import assert_rows
from tradeloom.llm.__main__ import main


def test_cli_runs_job_by_name(spark, tmp_path):
    folder = write(tmp_path, "documents", make_documents(["All rights reserved."]))
    main(["license_report", folder, f"{folder}/report"])
    assert_rows(
        spark.read.parquet(f"{folder}/report").select("labels"), [("reserved",)]
    )
