"""Test that each corpus pipeline stage processes the output of the previous stage."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tablegate.sources.scratch import materialize
from tablegate.sources.store import Store
from tablegate.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    documents,
    compute_sentencepiece_digests,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import SimulatedJobFailure, stop


def make_full_documents_df(spark, rows):
    metadata_exprs = (
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    return documents(spark, rows).selectExpr("*", *metadata_exprs)


def test_pipeline_applies_all_stages(spark, empty_data_dir, tmp_path):
    footer = "Please share this page with a friend."
    question = generate_prose(50, 14)
    article = generate_prose(1, 300, words_per_line=300)
    long_text = generate_prose(5, 400)
    rows = [
        (1, f"{article}\n{footer}"),
        (2, f"{generate_prose(2, 80)}\n{footer}"),
        (3, f"Yes. {article}"),
        (4, f"{generate_prose(4, 40)} {question}"),
        (5, f"{long_text} {question}"),
        (0, " | ".join(generate_prose(6, 60).split()) + f"\n{footer}"),
        (7, None),
    ]
    tables = {
        "documents": make_full_documents_df(spark, rows),
        "labels": read_table(spark, empty_data_dir, "labels"),
        "benchmark": documents(spark, [(1, question)]).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path)).drop("ids", "spans_sha256")
    expected = [rows[0], (2, generate_prose(2, 80)), (5, f"{long_text} .")]
    assert_multiset_equal(result_df.collect(), compute_sentencepiece_digests(expected))


def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, data_dir):
    docs_df = add_conflicting_columns(make_full_documents_df(spark, EDGE_CASE_ROWS))
    result_dfs = [
        materialize(stage(spark, docs_df, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [result_df.count() for result_df in result_dfs] == [8, 13, 8, 13, 13]
    for result_df in result_dfs[:-1]:
        assert result_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        assert result_df.where(
            "NOT n_chars <=> length(text) OR source <> 'web'"
        ).isEmpty()


def test_empty_corpus_produces_empty_output(spark, empty_data_dir):
    assert corpus_pipeline.run(spark, empty_data_dir).isEmpty()


def make_drop_document_stage(doc_id):
    return lambda spark, docs_df, data_dir: docs_df.where(f"doc_id <> {doc_id}")


@pytest.fixture
def three_documents(spark, tmp_path):
    for name in corpus_pipeline.INPUT_TABLES:
        df = documents(spark, [(1, "one"), (2, "two"), (3, "three")])
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_deletes_intermediate_output_after_next_stage_is_written(
    spark, three_documents, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def spy_stage(spark, docs_df, data_dir):
        input_paths.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", spy_stage)] * 4)
    assert corpus_pipeline.run(spark, three_documents).count() == 3
    assert exists_by_stage[-1] == [True, False, False, True]


def test_resumes_from_checkpoints_unless_inputs_change(
    spark, store, three_documents, monkeypatch, capsys
):
    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        corpus_pipeline.main([three_documents, store.root])
        return [
            json.loads(line)["documents"]
            for line in capsys.readouterr().out.splitlines()
        ]

    with pytest.raises(SimulatedJobFailure):
        run_pipeline(make_drop_document_stage(1), stop)
    assert (
        run_pipeline(stop, make_drop_document_stage(2))
        == run_pipeline(stop, stop)
        == [2, 1]
    )

    # Use a dummy tokenizer model to simulate a model change.
    Path(three_documents, corpus_pipeline.PIECE_MODEL).write_text("another model")
    monkeypatch.setenv("TOKENIZER_DIR", three_documents)
    assert run_pipeline(stop, make_drop_document_stage(9)) == [2, 2]

    documents(spark, [(4, "four")]).write.parquet(
        f"{three_documents}/documents.parquet", "append"
    )
    assert run_pipeline(make_drop_document_stage(1), make_drop_document_stage(2)) == [
        3,
        2,
    ]
    assert_multiset_equal(
        Store(spark, store.root).read("second").collect(), [(3, "three"), (4, "four")]
    )
