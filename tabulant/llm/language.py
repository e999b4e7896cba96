"""Compression-based language identification.

A text compresses best against a dictionary of text in its own language. Each language has one
Zstandard raw-content dictionary, and the language with the smallest compressed size is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    greatest,
    length,
    lit,
    row_number,
    substring,
    xxhash64,
)

from tabulant.llm.documents import limit_arrow_batches, text_bytes, with_fields
from tabulant.sources.tables import create_local_df

UNDETERMINED = "und"

# Lazy matching with the shortest match length, and tables large enough for a full dictionary.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
    "window_log": 22,
    "hash_log": 18,
    "chain_log": 18,
}
# Compress in chunks, because a long text would otherwise act as its own dictionary.
_CHUNK_BYTES = 2048
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_PREDICTION_SCHEMA = "struct<language: string, best_language: string, margin: double>"


def fit_dictionaries(
    labelled_df: DataFrame,
    rows_per_language: int = 2048,
    excerpt_chars: int = 64,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build one compression dictionary per ``lang`` value, ordered by descending row count.

    Each dictionary contains the middle ``excerpt_chars`` characters of up to ``rows_per_language``
    distinct texts, sampled by hash. Rows with no label or no letters are ignored. More than
    ``max_languages`` labels raise ``ValueError``, so the three parameters bound the model size.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_stats = valid_df.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    lang_stats = lang_stats.orderBy(desc("rows"), "lang").take(max_languages + 1)
    if len(lang_stats) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")

    # Downsample first so that each window partition has only about twice the rows it keeps.
    rates_df = create_local_df(
        labelled_df.sparkSession,
        [(stats.lang, 2.0 * rows_per_language / stats.texts) for stats in lang_stats],
        "lang string, rate double",
    )
    excerpt_start = (
        greatest((length("text") - excerpt_chars) / 2, lit(0)).cast("int") + 1
    )
    candidates_df = valid_df.select(
        "lang",
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
        substring("text", excerpt_start, excerpt_chars).cast("binary").alias("excerpt"),
    )
    sample_df = (
        candidates_df.join(broadcast(rates_df), "lang")
        .filter(col("draw") <= col("rate"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= rows_per_language)
    )
    excerpts = {stats.lang: [] for stats in lang_stats}
    for row in sorted(sample_df.collect(), key=lambda row: row.place):
        excerpts[row.lang].append(row.excerpt.decode(errors="replace"))
    return {
        lang: _normalize_text(" ".join(parts))
        for lang, parts in excerpts.items()
        if parts
    }


def identify_languages(
    docs_df: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``best_language``, ``margin`` and ``language`` columns based only on each row's text.

    ``margin`` is the best dictionary's relative size reduction over the runner-up, from 0 to 1, or
    1 if there is only one dictionary. ``language`` is the best language, or ``und`` if the margin
    is below ``min_margin``. Ties go to the earlier dictionary. If there are no dictionaries, or the
    text is null or has no letters, both language columns are ``und`` and the margin is 0.
    """
    limit_arrow_batches(docs_df.sparkSession)
    dicts_bc = docs_df.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf(_PREDICTION_SCHEMA)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content) for lang, content in dicts_bc.value.items()
        }
        for texts in batches:
            predictions = (
                _best_language(text, compressors) for text in texts.to_pylist()
            )
            yield pa.array(
                {
                    "language": best_lang if margin >= min_margin else UNDETERMINED,
                    "best_language": best_lang,
                    "margin": margin,
                }
                for best_lang, margin in predictions
            )

    return with_fields(docs_df, classify(text_bytes()))


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and collapse runs of ASCII non-letters to single spaces.

    Case, digits and punctuation carry little information about the language.
    """
    return b" ".join([b"", *text.lower().encode().translate(_TO_SPACES).split(), b""])


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        **_COMPRESSION_PARAMS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _best_language(
    text: bytes, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    decoded = text.decode(errors="replace")
    if not compressors or not any(map(str.isalpha, decoded)):
        return UNDETERMINED, 0.0
    data = _normalize_text(decoded)
    chunks = [data[i : i + _CHUNK_BYTES] for i in range(0, len(data), _CHUNK_BYTES)]
    sizes = [
        sum(map(len, map(compressor.compress, chunks)))
        for compressor in compressors.values()
    ]
    min_size, *other_sizes = sorted(sizes)
    return list(compressors)[sizes.index(min_size)], 1 - min_size / min(
        other_sizes, default=np.inf
    )
