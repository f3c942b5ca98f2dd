"""Predefined jobs over a data directory with ``documents``, ``labels`` and ``benchmark`` tables.

Each job applies one operator to all documents and returns a compact report, usually one row per
document, with digests in place of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.llm import secrets
from tablegate.llm.collocations import mine_collocations
from tablegate.llm.crf import ChainModel
from tablegate.llm.decontamination import decontaminate
from tablegate.llm.jaccard_join import similarity_classes
from tablegate.llm.license_templates import UNKNOWN
from tablegate.llm.license_training import fit_license_model
from tablegate.llm.licenses import scan_licenses
from tablegate.llm.line_dedup import dedup_lines
from tablegate.llm.packing import pack_documents
from tablegate.llm.pieces import encode_pieces
from tablegate.llm.quality import fit_line_model, evaluate_quality
from tablegate.llm.substring_dedup import dedup_substrings
from tablegate.llm.token_files import read_token_files, write_token_files
from tablegate.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from tablegate.llm.toxicity_training import fit_lexicon
from tablegate.llm.word_cache import resolve_tokenizer_path
from tablegate.sources.scratch import create_scratch_folder
from tablegate.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Hold out the labels of a quarter of the documents from training, for evaluation.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 4 <=> 2"

PIECE_DIGESTS = (
    "bigint(size(ids)) AS n_tokens",
    "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
    "spans_sha256",
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; report counts and a digest of the remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; report counts and a digest of the remaining text."""
    return dedup_substrings(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items and whether it is contaminated."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with a count per known format."""
    docs = read_table(spark, data_dir, "documents")
    findings = secrets.scan_secrets(
        docs, secrets.fit_randomness(secrets.labelled_samples(docs))
    )
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    known_secrets_expr = f"filter(secrets, s -> s.kind <> '{secrets.RANDOM}')"
    count_exprs = [
        f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in secrets.KINDS
        if kind != secrets.RANDOM
    ]
    return findings.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans(known_secrets_expr)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the non-holdout labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.where(f"NOT {HOLDOUT_CONDITION}").selectExpr(
        "doc_id", "toxic AS label"
    )
    return score_toxicity(docs, fit_lexicon(docs, train_labels)).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def line_model(spark: SparkSession, data_dir: str) -> ChainModel:
    """Fit the content/boilerplate line classifier on the quality labels in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_line_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, content fraction and filter result."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, line_model(spark, data_dir)).drop("is_content")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's confirmed licence families and the top one by confidence.

    ``family`` is ``unknown`` if none is confirmed.
    """
    docs = read_table(spark, data_dir, "documents")
    confirmed = "filter(notices, n -> n.confirmed)"
    best_match = f"array_max(transform({confirmed}, n -> struct(n.confidence, n.similarity, n.family)))"
    return scan_licenses(docs, fit_license_model(docs)).selectExpr(
        "doc_id",
        f"coalesce({best_match}.family, '{UNKNOWN}') AS family",
        f"{best_match}.confidence AS confidence",
        f"{best_match}.similarity AS similarity",
        "array_join(families, ',') AS families",
        "n_paragraphs",
        "bigint(size(notices)) AS n_notices",
        f"bigint(size({confirmed})) AS n_confirmed",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count and digests of ids, decoded text and spans."""
    docs = read_table(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(docs, model_path, round_trip=True, digest_spans=True)
    return encoded.selectExpr("doc_id", *PIECE_DIGESTS)


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum.

    Without ``output_dir``, the files are temporary and last until the application ends.
    """
    docs = read_table(spark, data_dir, "documents")
    output_dir = output_dir or create_scratch_folder(spark)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir), end_id=0
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and list each segment with its checksum."""
    docs = read_table(spark, data_dir, "documents")
    segments = pack_documents(
        docs, resolve_tokenizer_path(WORD_BPE, tokenizer_dir), end_id=1
    )
    return segments.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )
