"""Compute document likelihood under a unigram subword language model.

A text is modeled as a sequence of space-prefixed words followed by an end-of-sequence (EOS) token.
Its probability is summed over all segmentations into pieces from an existing vocabulary. Pieces
never cross word boundaries, so the sum factorizes over words and the lattice of each distinct word
is evaluated only once.

Scores for the most frequent words are broadcast. The remaining words are scored through a join,
which is then free of hot keys.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from tabulant.llm.documents import limit_arrow_batches, text_bytes
from tabulant.llm.kernels import lattice
from tabulant.llm.kernels.arrays import as_lists, flatten_bytes, coalesce_batches
from tabulant.workspace import materialize

MAX_FREQUENT_WORDS = 500_000

_MAX_FREQUENT_BYTES = 16 * 1024**2
_COUNT_BYTES_PER_MESSAGE = 24 * 1024**2
_SMOOTHING = 0.5
# Total pseudocount assigned to the vocabulary's original scores, which act as the prior.
_PRIOR_PIECES = 10_000
_PRIOR_END = 1e-3
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class PieceModel:
    """A probability distribution over subword pieces and the EOS token, stored as natural logs."""

    trie: lattice.Trie
    scores: np.ndarray
    end_score: float

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> PieceModel:
        """Build a model, giving missing single bytes the minimum weight so any text is encodable."""
        weights = (
            dict.fromkeys((bytes([b]) for b in range(256)), min(weights.values()))
            | weights
        )
        values = np.array(list(weights.values()))
        scores = np.log(values / values.sum() * (1 - _PRIOR_END))
        return cls(lattice.Trie.of(list(weights)), scores, math.log(_PRIOR_END))

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only encode rank, so they
        are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(1.0 + np.argsort(np.argsort(-scores, kind="stable")))
        weights = defaultdict(float)
        for piece, score in zip(model.id_to_piece(ids), scores, strict=True):
            if _WORD_BOUNDARY_MARKER not in piece[1:]:
                weights[piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()] += math.exp(
                    score
                )
        return cls.from_weights(weights)


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column | None = None,
    adaptations: int = 1,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score every row after training on the rows where ``held_out`` is not true.

    Text is split on ASCII whitespace and A-Z is lowercased. EOS counts as a token, so a null or
    empty text has one token. Rows are not deduplicated. The output columns are:

    - ``doc_id``, ``held_out``, ``n_tokens`` and ``n_known`` (tokens seen in training).
    - ``train_tokens``: total number of tokens in the training data.
    - ``base_score``: baseline log10 probability from whole-token training counts with additive
      smoothing of 0.5. It is 0 when there is no training data.
    - ``score``: log10 probability over all segmentations. The vocabulary is fixed, but piece scores
      are re-estimated on the training rows for ``adaptations`` EM iterations. With 0 iterations or
      no training data, the model is used unchanged.

    ``frequent_words`` limits the number of broadcast words and does not affect the results.
    """
    limit_arrow_batches(docs.sparkSession)
    held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        "doc_id", held_out.alias("held_out"), text_bytes().alias("text")
    )

    counts = materialize(_word_counts(texts))
    num_train_docs = texts.filter(~col("held_out")).count()
    num_train_words, vocab_size = counts.agg(
        F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    train_tokens = (num_train_words or 0) + num_train_docs
    denominator = train_tokens + _SMOOTHING * (vocab_size + bool(num_train_docs) + 1)
    adapted_model = model
    for _ in range(adaptations):
        adapted_model = _run_em_step(adapted_model, model, counts, num_train_docs)

    word_scores = materialize(
        counts.select(
            "word",
            "uses",
            (col("trained") > 0).cast("double").alias("n_known"),
            log10((col("trained") + _SMOOTHING) / denominator).alias("base_score"),
            _word_score(adapted_model).alias("score"),
        )
    )
    doc_totals = _sum_over_words(texts, word_scores, frequent_words)
    return doc_totals.select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known").cast("long") + min(num_train_docs, 1)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("base_score") + math.log10((num_train_docs + _SMOOTHING) / denominator)
        ).alias("base_score"),
        (col("score") + adapted_model.end_score / math.log(10)).alias("score"),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of words and the source row index of each word."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = pc.list_flatten(word_lists).view(pa.binary())
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def _add_word_prefix(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pc.binary_replace_slice(words, 0, 0, " "))


def _word_counts(texts: DataFrame) -> DataFrame:
    """Count occurrences of each ``word`` in all rows (``uses``) and training rows (``trained``)."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, rows = _split_words(batch["text"])
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)[rows]
        counts, train_counts = (
            np.bincount(ids, minlength=vocab_size)
            for ids in (word_ids, word_ids[is_train])
        )
        return pa.record_batch(
            {"word": encoded.dictionary, "uses": counts, "trained": train_counts}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partial_counts in coalesce_batches(
            map(count_batch, batches), _COUNT_BYTES_PER_MESSAGE
        ):
            groups = partial_counts.group_by("word", use_threads=False)
            totals = groups.aggregate([("uses", "sum"), ("trained", "sum")])
            yield from totals.select(["word", "uses_sum", "trained_sum"]).to_batches()

    return (
        texts.drop("doc_id")
        .mapInArrow(count_partition, "word binary, uses_sum long, trained_sum long")
        .groupBy("word")
        .agg(F.sum("uses_sum").alias("uses"), F.sum("trained_sum").alias("trained"))
    )


def _run_em_step(
    model: PieceModel, prior: PieceModel, counts: DataFrame, num_train_docs: int
) -> PieceModel:
    """Run one expectation-maximization (EM) step over all training words."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model.scores))
        for batch in batches:
            words = _add_word_prefix(batch["word"])
            train_counts = batch["trained"].to_numpy()
            piece_counts += lattice.expected_counts(
                model.trie, model.scores, *words, train_counts
            )
        (piece_ids,) = piece_counts.nonzero()
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    expected_counts = (
        counts.filter(col("trained") > 0)
        .mapInArrow(compute_expected_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    weights = _PRIOR_PIECES * np.exp(prior.scores)
    for piece_id, count in expected_counts.collect():
        weights[piece_id] += count
    eos_weight = num_train_docs + _PRIOR_PIECES * math.exp(prior.end_score)
    total = weights.sum() + eos_weight
    return replace(
        model, scores=np.log(weights / total), end_score=math.log(eos_weight / total)
    )


def _word_score(model: PieceModel) -> Column:
    @arrow_udf("double")
    def score(words: pa.Array) -> pa.Array:
        log_probs = lattice.log_probabilities(
            model.trie, model.scores, *_add_word_prefix(words)
        )
        return pa.array(log_probs / math.log(10))

    return score("word")


def _most_frequent_words(word_scores: DataFrame, max_words: int) -> pa.Table:
    """Collect words from the top frequency buckets that fit within the word and byte limits."""
    bucket = floor(4 * log2("uses"))
    bucket_sizes = (
        word_scores.groupBy(bucket).agg(F.count("*"), F.sum(length("word"))).collect()
    )
    top_buckets, total_words, total_bytes = [], 0, 0
    for bucket_id, bucket_words, bucket_bytes in sorted(bucket_sizes, reverse=True):
        total_words = total_words + bucket_words
        total_bytes = total_bytes + bucket_bytes
        if total_words <= max_words and total_bytes <= _MAX_FREQUENT_BYTES:
            top_buckets.append(bucket_id)
    return (
        word_scores.filter(bucket.isin(top_buckets))
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _sum_over_words(
    texts: DataFrame, word_scores: DataFrame, frequent_words: int
) -> DataFrame:
    """For each row, compute ``n_words`` and sum the ``word_scores`` metrics over its words."""
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        _most_frequent_words(word_scores, frequent_words)
    )

    def sum_frequent_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_scores = broadcast_scores.value
        for batch in batches:
            words, rows = _split_words(batch["text"])
            indices = (
                pc.index_in(words, frequent_scores["word"]).fill_null(-1).to_numpy()
            )
            is_frequent, num_rows = indices >= 0, batch.num_rows
            values = (
                frequent_scores[name].to_numpy()[indices[is_frequent]]
                for name in _SUM_COLUMNS
            )
            sums = (
                np.bincount(rows[is_frequent], v, num_rows).astype(float)
                for v in values
            )
            rare_words = as_lists(
                words.filter(~is_frequent),
                np.bincount(rows[~is_frequent], minlength=num_rows),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_words": np.bincount(rows, minlength=num_rows),
                    **dict(zip(_SUM_COLUMNS, sums, strict=True)),
                    "rare": rare_words,
                }
            )

    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_words long,"
        " n_known double, base_score double, score double, rare array<binary>"
    )
    partial_sums = materialize(
        texts.mapInArrow(sum_frequent_scores, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("rest"))
    )
    totals = {
        name: col(name) + coalesce(f"rest.{name}", lit(0.0)) for name in _SUM_COLUMNS
    }
    return partial_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
