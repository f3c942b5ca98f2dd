"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last return the columns of
``documents`` and drop any others, regardless of name. Nulls in ``doc_id``, ``lang`` and ``source``
pass through, ``n_chars`` is kept in sync with the text, and empty input produces empty output.

``spark-submit corpus_pipeline.py DATA WORKSPACE`` publishes each stage's output to a workspace
and, on restart, resumes after the last completed stage.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.decontamination import decontaminate
from tablegate.llm.jaccard_join import drop_near_duplicates
from tablegate.llm.line_dedup import dedup_lines
from tablegate.llm.pieces import encode_pieces
from tablegate.llm.plans import PIECE_DIGESTS, PIECE_MODEL, line_model
from tablegate.llm.quality import evaluate_quality
from tablegate.llm.word_cache import read_file, resolve_tokenizer_path
from tablegate.session import get_session
from tablegate.sources.scratch import materialize_result, scratch_scope
from tablegate.sources.store import Store
from tablegate.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
INPUT_TABLES = ("documents", "labels", "benchmark")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or mostly boilerplate."""
    quality_df = evaluate_quality(
        docs, line_model(spark, sf_dir), carry=_get_document_columns(docs)
    )
    return quality_df.where("kept").select(*_get_document_columns(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document that contains it. Documents may become empty."""
    return _recompute_n_chars(
        dedup_lines(docs, carry=_get_document_columns(docs)), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Identical rows count as duplicates, as do empty texts.
    """
    return drop_near_duplicates(docs, carry=_get_document_columns(docs))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    checked_df = decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), carry=_get_document_columns(docs)
    )
    return _recompute_n_chars(checked_df.where("NOT contaminated"), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, with digests of the IDs, text and spans."""
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), round_trip=True, digest_spans=True
    )
    return encoded_df.selectExpr("doc_id", *PIECE_DIGESTS, "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing results in shared scratch space.

    Each result is released once the next is written, so at most two are stored at a time.
    """
    return _run_stages(spark, sf_dir, [stage for _, stage in STAGES])


def publish(store: Store, sf_dir: str) -> None:
    """Run the pipeline like ``run``, but save each result to the store under its stage name.

    Stages already in the store are skipped unless an input file has changed. Changing the
    tokenizer model reruns only the last stage.
    """
    spark = store.spark
    input_versions = {
        name: _hash_file_metadata(spark, f"{sf_dir}/{name}.parquet")
        for name in INPUT_TABLES
    }
    store.adopt("corpus_inputs", input_versions, [name for name, _ in STAGES])
    model_version = sha256(
        read_file(spark, resolve_tokenizer_path(PIECE_MODEL))
    ).hexdigest()
    store.adopt("corpus_tokenizer", model_version, [STAGES[-1][0]])
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store:
            with scratch_scope():
                store.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus and print each stage's document count and output directory."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help=f"the folder of the tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument(
        "workspace", help="the folder that holds the result of each stage"
    )
    args = parser.parse_args(argv)
    store = Store(get_session(), args.workspace)
    publish(store, args.data)
    for name, _ in STAGES:
        doc_count, [folder] = store.read(name).count(), store.folders(name)
        print(json.dumps({"stage": name, "documents": doc_count, "folder": folder}))


def _run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[Stage]) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, last_stage = stages
    return materialize_result(
        lambda: last_stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir)
    )


def _hash_file_metadata(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and modification times of a table's files without reading them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def _get_document_columns(docs: DataFrame) -> list[str]:
    return [name for name in DOCUMENT_COLUMNS if name in docs.columns]


def _recompute_n_chars(edited_df: DataFrame, docs: DataFrame) -> DataFrame:
    return edited_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *_get_document_columns(docs)
    )


if __name__ == "__main__":
    main()
