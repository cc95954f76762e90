"""Score texts with an n-gram model smoothed by deleted interpolation.

At each order, a token's probability interpolates between its relative frequency given the context
and its lower-order probability, with a uniform distribution below the unigrams. The interpolation
weight depends on the context count. Weights are fitted from the lowest order up by
expectation-maximisation, using leave-one-out counts that exclude the training text being evaluated.

The model is as large as the corpus, so it is never collected to the driver or pruned. Each block of
documents sends its distinct n-grams and their training counts to the corresponding shards and
receives the corpus totals. N-grams are shuffled as 64-bit hashes: with 10**12 n-grams, one in
twenty million shares its count with another because of a hash collision.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    dictionary_encode,
    list_lengths,
    list_values,
    lengths_to_row_indices,
    compress_integers,
    pair_codes,
    raw_bytes,
    row_sums,
    unpack,
)
from isotherm.llm.blocks import build_word_blocks
from isotherm.llm.tasks import MIB, as_text, stored, column_type_ddl

BASE_SMOOTHING = 0.1

_START = np.uint64(1)
_END = np.uint64(2)
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_OVERFLOW_COUNT = 255
# Context counts are bucketed in steps of 0.5 on a log2 scale; probability ratios use finer steps.
_BUCKETS = 128
_STEPS_PER_OCTAVE = 32
_MAX_STEP = 64 * _STEPS_PER_OCTAVE


def _document_field(block: pa.Table | pa.RecordBatch, field: str) -> pa.Array:
    return block["docs"][0].values.field(field)


def _token_counts(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return list_values(block["lengths"]) + 1


def _lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(lengths)[:-1]] = fill_value
    return shifted


def _grams(block: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield, for each successive order, the hash of the n-gram ending at each token in a block."""
    lengths = _token_counts(block)
    words = list_values(block["words"]).view(np.uint64)[
        unpack(block["codes"][0].as_py())
    ]
    grams = tokens = np.insert(words, np.cumsum(lengths - 1), _END)
    while True:
        yield grams
        contexts = _lag_within_documents(grams, lengths, _START) * _MIXER
        grams = (contexts ^ contexts >> 32) * _MIXER + tokens


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts and return the totals to each block in request order.

    Nearly all totals fit in one byte in `small`. Those that overflow are stored in full in `large`.
    """
    codes, _ = dictionary_encode(list_values(asked["grams"]))
    totals = np.bincount(codes, list_values(asked["counts"])).astype(np.int64)
    counts = totals[codes]
    sizes = list_lengths(asked["grams"])
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "small": to_binary_array(
                counts.clip(max=_OVERFLOW_COUNT).astype(np.uint8), sizes
            ),
            "large": to_list_array(
                counts[counts >= _OVERFLOW_COUNT],
                row_sums(counts >= _OVERFLOW_COUNT, sizes),
            ),
            "distinct": np.count_nonzero(totals) * (np.arange(len(asked)) == 0),
        }
    )


def _corpus_ngram_counts(blocks_df: DataFrame, order: int, shards: int) -> DataFrame:
    """Return the corpus training counts of each block's n-grams, per shard and sorted by hash."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            grams = next(itertools.islice(_grams(block), order - 1, None))
            is_training = np.repeat(
                _document_field(block, "trains"), _token_counts(block)
            )
            distinct, counts = np.unique(grams, return_counts=True)
            held_out_grams, held_out_counts = np.unique(
                grams[~is_training], return_counts=True
            )
            counts[np.searchsorted(distinct, held_out_grams)] -= held_out_counts
            shard_ids, sizes = np.unique(
                (distinct >> 32) * shards >> 32, return_counts=True
            )
            requests = {
                "block": pa.repeat(block["block"][0], len(shard_ids)),
                "shard": shard_ids.astype(np.int64),
                "grams": to_list_array(distinct.view(np.int64), sizes),
                "counts": to_list_array(counts.astype(np.int32), sizes),
            }
            yield pa.record_batch(requests)

    requests_df = blocks_df.mapInArrow(
        build_requests, "block long, shard long, grams array<long>, counts array<int>"
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        _aggregate_shard_counts,
        "block long, shard long, small binary, large array<long>, distinct long",
    )
    return stored(responses_df).withColumn("order", F.lit(order))


def _align_counts_to_tokens(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Return each token's n-gram count per order, plus leave-one-out counts for the tuning texts."""
    lengths = _token_counts(block)
    is_tuning = np.asarray(_document_field(block, "tunes"))
    tuning_mask = np.repeat(is_tuning, lengths)
    tuning_doc_indices = lengths_to_row_indices(lengths[is_tuning])
    counts, leave_one_out = [], []
    for order, grams in zip(np.unique(answers["order"]), _grams(block)):
        responses = answers.filter(pc.equal(answers["order"], order)).sort_by("shard")
        inverse = np.unique(grams, return_inverse=True)[1]
        totals = raw_bytes(responses["small"].combine_chunks())[0].astype(np.int64)
        totals[totals == _OVERFLOW_COUNT] = list_values(responses["large"])
        totals = totals[inverse]
        doc_gram_codes = pair_codes(tuning_doc_indices, inverse[tuning_mask])
        counts.append(compress_integers(totals))
        leave_one_out.append(
            compress_integers(
                totals[tuning_mask] - np.bincount(doc_gram_codes)[doc_gram_codes]
            )
        )
    doc_columns = {name: block[name] for name in ("docs", "lengths")}
    return pa.table(doc_columns | {"counts": [counts], "deleted": [leave_one_out]})


def _iter_ngram_estimates(
    compressed_counts: pa.ListScalar,
    lengths: np.ndarray,
    total_tokens: int | np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each successive order, every token's relative frequency and context bucket.

    A context's count is that of the lower-order n-gram ending at the previous token. The
    start-of-text count equals the end-of-text count. Bucket 0 holds unseen contexts.
    """
    context_counts = total_tokens
    buckets = np.minimum(total_tokens, 1)
    start_counts = None
    for counts in map(unpack, compressed_counts.as_py()):
        yield counts / np.maximum(context_counts, 1), buckets
        start_counts = (
            counts[lengths_to_offsets(lengths)[1:] - 1]
            if start_counts is None
            else start_counts
        )
        context_counts = _lag_within_documents(counts, lengths, start_counts)
        buckets = np.frexp(np.square(context_counts, dtype=np.float64))[1]


@dataclass(frozen=True)
class Mixture:
    """Interpolation parameters: total and distinct training token counts, and bucket weights per order."""

    tokens: int
    distinct: int
    weights: tuple[np.ndarray, ...] = ()

    def probabilities(
        self, estimates: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        probs = 1 / (self.distinct + 1)
        for weights, (frequencies, buckets) in zip(self.weights, estimates):
            probs = probs + weights[buckets] * (frequencies - probs)
        return probs


def maximise_likelihood(
    buckets: np.ndarray, ratios: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Fit bucket weights by EM from `event_counts` at each ratio of estimate to lower-order probability.

    A pseudocount of 0.5 per component keeps weights away from 0 and 1, and at 0.5 for empty buckets.
    """
    weights = np.full(_BUCKETS, 0.5)
    totals = np.bincount(buckets, event_counts, _BUCKETS)
    while True:
        weighted = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            event_counts * weighted / (weighted + 1 - weights[buckets]),
            _BUCKETS,
        )
        weights, prev_weights = (expected_counts + 0.5) / (totals + 1), weights
        if np.abs(weights - prev_weights).max() < 1e-7:
            return np.where(np.arange(_BUCKETS) > 0, weights, 0.0)


def _fit_next_order(mixture: Mixture, counts_df: DataFrame) -> Mixture:
    """Fit the next order's weights from a fixed-size histogram of all held-out events."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            lengths = _token_counts(block)[np.asarray(_document_field(block, "tunes"))]
            remaining_tokens = mixture.tokens - np.repeat(lengths, lengths)
            estimates = _iter_ngram_estimates(
                block["deleted"][0], lengths, remaining_tokens
            )
            lower_order_probs = mixture.probabilities(estimates)
            frequencies, buckets = next(estimates)
            with np.errstate(divide="ignore"):
                steps = np.rint(
                    _STEPS_PER_OCTAVE * np.log2(frequencies / lower_order_probs)
                )
            steps = steps.clip(-_MAX_STEP, _MAX_STEP).astype(np.int64)
            events = pa.table({"bucket": buckets.astype(np.int64), "step": steps})
            grouped = events.group_by(["bucket", "step"], use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    histogram = (
        counts_df.drop("counts")
        .mapInArrow(build_histograms, "bucket long, step long, count_all long")
        .groupBy("bucket", "step")
        .sum("count_all")
        .toArrow()
        .sort_by([("bucket", "ascending"), ("step", "ascending")])
    )
    buckets, steps, event_counts = map(np.asarray, histogram.columns)
    weights = maximise_likelihood(
        buckets, np.exp2(steps / _STEPS_PER_OCTAVE), event_counts
    )
    return Mixture(mixture.tokens, mixture.distinct, (*mixture.weights, weights))


def _score_block(block: pa.RecordBatch, mixture: Mixture) -> pa.RecordBatch:
    lengths = _token_counts(block)
    unigram_counts = unpack(block["counts"][0][0].as_py())
    smoothed_total = mixture.tokens + BASE_SMOOTHING * (mixture.distinct + 1)
    probs = mixture.probabilities(
        _iter_ngram_estimates(block["counts"][0], lengths, mixture.tokens)
    )
    return pa.record_batch(
        {
            "key": _document_field(block, "key"),
            "held_out": pc.invert(_document_field(block, "trains")),
            "n_tokens": lengths,
            "n_known": row_sums(unigram_counts > 0, lengths),
            "train_tokens": np.full(len(lengths), mixture.tokens),
            "base_score": row_sums(
                np.log10((unigram_counts + BASE_SMOOTHING) / smoothed_total), lengths
            ),
            "score": row_sums(np.log10(probs), lengths),
        }
    )


def score_texts(
    docs: DataFrame,
    is_training: Column,
    key: str = "doc_id",
    text: str = "text",
    order: int = 3,
    tune_one_in: int = 10,
    block_bytes: int = 4 * MIB,
    shard_tokens: int = 2**20,
) -> DataFrame:
    """Count n-grams in the rows where `is_training` is true, then score every row.

    Tokens are the words of the full text, ASCII-lowercased, followed by an end-of-text token. One
    in `tune_one_in` training texts is also used, with leave-one-out counts, to fit the weights.

    Each output row has the `key`, a `held_out` flag, `n_tokens`, the in-vocabulary count `n_known`,
    the corpus total `train_tokens`, the log10 probability `score`, the per-token `perplexity`, and
    a baseline `base_score` from a unigram model with additive smoothing.

    A null or empty text has only the end-of-text token, and a null `is_training` is treated as
    false. Duplicate rows and rows with null keys are all counted and scored, and other columns are
    ignored. With no training rows, every token maps to the unknown token, so both scores are 0.
    Empty input produces empty output.
    """
    if order < 1:
        raise ValueError("order must be positive")
    is_training = F.coalesce(is_training, F.lit(False))
    is_tuning = is_training & (F.xxhash64(as_text(text)) % tune_one_in == 0)
    metadata = F.struct(
        F.col(key).alias("key"), is_training.alias("trains"), is_tuning.alias("tunes")
    )
    blocks_df = build_word_blocks(
        docs,
        metadata,
        as_text(text),
        lambda texts: Words.of_texts(pc.ascii_lower(texts)),
        block_bytes,
    ).withColumn("words", F.transform("words", lambda word: F.xxhash64(word)))

    lengths_df = blocks_df.select(F.inline(F.arrays_zip("docs", "lengths")))
    tokens_by_split = dict(
        lengths_df.groupBy("docs.trains").agg(F.sum(F.col("lengths") + 1)).collect()
    )
    shards = max(1, math.ceil(sum(tokens_by_split.values()) / shard_tokens))
    totals_by_order = [
        _corpus_ngram_counts(blocks_df, n, shards) for n in range(1, order + 1)
    ]
    counts_df = stored(
        blocks_df.groupBy("block")
        .cogroup(
            reduce(lambda a, b: a.unionByName(b), totals_by_order).groupBy("block")
        )
        .applyInArrow(
            _align_counts_to_tokens,
            f"docs {column_type_ddl(blocks_df, 'docs')}, lengths array<long>, "
            "counts array<binary>, deleted array<binary>",
        )
    )

    mixture = Mixture(
        tokens_by_split.get(True, 0),
        totals_by_order[0].agg(F.sum("distinct")).first()[0] or 0,
    )
    for _ in range(order):
        mixture = _fit_next_order(mixture, counts_df)
    scores_df = counts_df.drop("deleted").mapInArrow(
        lambda batches: (
            _score_block(block, mixture) for block in _iter_single_rows(batches)
        ),
        f"key {column_type_ddl(docs, key)}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double",
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scores_df.withColumn("perplexity", perplexity).withColumnRenamed("key", key)
