"""Pipeline that cleans, deduplicates and tokenizes raw documents into a training corpus.

Each stage reads the full output of the previous stage and writes its own as Parquet to the shared
folder, so an executor failure recomputes at most part of one stage. All stages accept empty input.

Extra columns are passed through regardless of name, and all columns are nullable. Null text is
treated as empty, and text is never truncated. Duplicate rows are kept or dropped together, except
in near-duplicate removal, which keeps only one. The last stage replaces ``text`` and any column
whose name collides with one of its output columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tabulant.llm import bpe, contamination, lines, quality, simhash
from tabulant.llm.documents import WHITESPACE
from tabulant.llm.queries import BPE_FILE, tokenizer_file
from tabulant.llm.vocabulary import ByteLevelVocabulary
from tabulant.sources.tables import read_table, write_table
from tabulant.workspace import new_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or atypical for its language."""
    return quality.filter_by_quality(docs, quality.fit_profiles(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    This preserves one copy of a heavily duplicated document. Rows left blank are dropped, and
    ``n_chars`` is recomputed if present.
    """
    deduped_df = lines.strip_repeated_lines(docs, min_documents=10, keep_first=True)
    deduped_df = deduped_df.filter(col("text").rlike(f"[^{WHITESPACE}]"))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates; texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``; ``round_trips`` flags whether decoding restores it."""
    return bpe.encode_verified(docs, ByteLevelVocabulary(tokenizer_file(BPE_FILE)))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    output_dir = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
