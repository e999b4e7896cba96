"""Predefined corpus queries. Each applies one operator to the entire ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tabulant.llm import (
    bpe,
    contamination,
    language,
    licenses,
    likelihood,
    lines,
    quality,
    secrets,
    simhash,
    substrings,
)
from tabulant.llm.documents import text_bytes
from tabulant.llm.vocabulary import ByteLevelVocabulary
from tabulant.sources.tables import read_table

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus.

    ``score`` is the top language's margin, and ``rejected`` flags low-confidence predictions.
    """
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    dictionaries = language.fit_dictionaries(docs.filter(~col("held_out")))
    return language.identify_languages(docs, dictionaries).select(
        "doc_id",
        "held_out",
        col("best_language").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is suitable for training."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, quality.fit_profiles(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in at least ten documents and return per-document removal stats."""
    cleaned = lines.drop_repeated_lines(
        _read_documents(spark, data_dir), min_documents=10
    )
    digest = sha2(text_bytes(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their match locations."""
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_matches")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated substrings of at least 200 bytes and return per-document removal stats."""
    cleaned = substrings.remove_repeated_strings(
        _read_documents(spark, data_dir), min_bytes=200
    )
    original_size = length(text_bytes()).cast("long")
    return cleaned.select(
        "doc_id",
        original_size.alias("n_bytes"),
        (original_size - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans. The counts and digest cover only plaintext secrets."""

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    def count_by_kind(findings: Column, kind: str) -> Column:
        return size(F.filter(findings, lambda secret: secret.kind == kind)).cast("long")

    kinds = ["assign", "access", "hex"]
    plaintext_secrets = F.filter(
        "secrets", lambda s: s.kind.isin(kinds) & (size(s.encodings) == 0)
    )
    return secrets.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_by_kind(plaintext_secrets, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    model = likelihood.PieceModel.from_sentencepiece(
        tokenizer_file(PIECE_FILE, tokenizer_dir)
    )
    return likelihood.score_documents(
        _read_documents(spark, data_dir), model, _in_fold(1, of=5)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all document spans that match an item in the ``benchmark`` table."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return contamination.find_contamination(_read_documents(spark, data_dir), benchmark)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = ByteLevelVocabulary(tokenizer_file(BPE_FILE, tokenizer_dir))
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    encoded = bpe.encode(docs, vocabulary, packed=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path. The directory defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
