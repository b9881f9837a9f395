from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    document,
    edge_case_documents,
    generate_text,
    write,
)
from tradeloom.llm.jobs import read_table
from tradeloom.sources.workspace import stored

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def test_stages_apply_and_preserve_clean_documents(spark, tmp_path):
    item = generate_text("benchmark", 30)
    clean_rows = [
        document(n, generate_text(n, 300, lang), lang, f"site{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    dirty_rows = [
        document(100, clean_rows[0][1]),
        document(101, clean_rows[3][1].upper() + " ka"),
        document(102, f"{generate_text(102, 50)} {item} {generate_text(-102, 50)}"),
        # This is a dummy password.
        document(103, f"{generate_text(103, 50)} password=k7Qw2mZp9x"),
    ]
    write(tmp_path, "benchmark", [(1, item)], ITEM_SCHEMA)
    folder = write(
        tmp_path, "documents", [*clean_rows, *dirty_rows, *edge_case_documents()]
    )

    docs_df = input_df = read_table(spark, folder, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, folder))
        assert output_df.dtypes == input_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids[name], docs_df = {
            row.doc_id for row in dropped_df.collect()
        }, output_df
    assert dropped_ids == {
        "language_id": {9000, 9001, 9002, -(2**62), None},
        "near_dedup": {100, 101, 9005},
        "decontamination": {102},
        "secret_scan": set(),
    }
    [redacted] = docs_df.exceptAll(input_df).collect()
    assert redacted.text.endswith("password=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )

    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.drop("copy").subtract(docs_df).isEmpty()
    assert mixed_df.where("source LIKE 'site%'").count() == 3 * len(clean_rows)


def test_intermediate_stage_files_are_deleted(spark, tmp_path, monkeypatch):
    files = []

    def record_input_file(spark, docs_df, data_dir):
        files.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_input_file)] * 3)
    mixed_df = corpus_pipeline.run(
        spark, write(tmp_path, "documents", [document(1, "ka")])
    )
    assert [file.exists() for file in files] == [
        True,
        False,
        False,
    ] and mixed_df.count() == 1


def test_empty_corpus(spark, tmp_path):
    write(tmp_path, "benchmark", [], ITEM_SCHEMA)
    assert corpus_pipeline.run(spark, write(tmp_path, "documents", [])).collect() == []
