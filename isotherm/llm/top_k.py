"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are sorted by each dimension. A query scans each sorted list, descending where its own
component is non-negative and ascending otherwise, and scores every candidate it sees. The inner
product of the query with the values at the current depth is an upper bound on the score of any
unseen candidate, so the scan stops as soon as the k-th best score exceeds that threshold.

Candidates and queries are hash-partitioned into blocks by id, so duplicate vectors do not cause
skew. Each query block is searched against each candidate block, and Spark merges the results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import list_lengths, list_values
from isotherm.llm.tasks import stored, column_type_ddl
from isotherm.operators.rows import top_per_key

_INITIAL_DEPTH = 4
_SCORES_PER_BATCH = 2**19
_NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x), or to null if null, non-finite or over 62 bits."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantise_component)


class _TopKBuffer:
    """Running top-k candidates per query, ordered by descending score, then ascending row index."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), _NO_SCORE)
        self.numbers = np.full((num_queries, k), -1)

    def offer(
        self,
        query_indices: np.ndarray,
        candidate_indices: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge a score matrix into the buffer. `candidate_indices` must be in ascending order."""
        k = self.scores.shape[1]
        rows = np.arange(len(query_indices))
        top_scores = [self.scores[query_indices]]
        top_indices = [self.numbers[query_indices]]
        for _ in range(min(k, len(candidate_indices))):
            best_cols = scores.argmax(axis=1)
            top_scores.append(scores[rows, best_cols])
            top_indices.append(candidate_indices[best_cols])
            if (top_scores[-1] < top_scores[0][:, -1]).all():
                break
            scores[rows, best_cols] = _NO_SCORE
        top_scores = np.column_stack(top_scores)
        top_indices = np.column_stack(top_indices)
        order = np.lexsort((top_indices, ~top_scores))[:, :k]
        self.scores[query_indices] = np.take_along_axis(top_scores, order, axis=1)
        self.numbers[query_indices] = np.take_along_axis(top_indices, order, axis=1)


def threshold_search(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top-`k` row indices, their scores and the number of candidates scored.

    All queries advance together, doubling the scan depth each round, so that new candidates can be
    scored with one matrix multiplication. Each query stops at its own threshold.
    """
    count = len(candidates)
    score_bound = int(np.abs(queries).sum(axis=1).max()) * int(np.abs(candidates).max())
    exact_dtype = np.float64 if score_bound < 2**53 else object
    sorted_indices = np.argsort(candidates.T, axis=1)
    sorted_values = np.take_along_axis(candidates.T, sorted_indices, axis=1).astype(
        exact_dtype
    )
    queries = queries.astype(exact_dtype)
    candidates = candidates.astype(exact_dtype)

    top_k = _TopKBuffer(len(queries), min(k, count))
    num_scored = np.zeros(len(queries), np.int64)
    active = np.arange(len(queries))
    unseen = np.ones(count, bool)
    depth = 0
    while len(active) and unseen.any():
        prev_depth = depth
        depth = min(max(2 * depth, _INITIAL_DEPTH), count)
        descending = queries[active] >= 0
        seen = np.zeros(count, bool)
        seen[
            sorted_indices[descending.any(axis=0), count - depth : count - prev_depth]
        ] = True
        seen[sorted_indices[~descending.all(axis=0), prev_depth:depth]] = True
        new_indices = np.flatnonzero(seen & unseen)
        unseen[new_indices] = False
        num_scored[active] += len(new_indices)
        batch_size = max(_SCORES_PER_BATCH // max(len(new_indices), 1), 1)
        new_vectors = candidates[new_indices].T
        for batch in np.split(active, range(batch_size, len(active), batch_size)):
            top_k.offer(
                batch, new_indices, (queries[batch] @ new_vectors).astype(np.int64)
            )
        frontier = np.where(
            descending, sorted_values[:, count - depth], sorted_values[:, depth - 1]
        )
        threshold = (queries[active] * frontier).sum(axis=1)
        # An unseen candidate that ties the k-th score could still win the tie-break on row index.
        active = active[top_k.scores[active, -1] <= threshold]
    return top_k.numbers, top_k.scores, num_scored


def _blocks_to_matrices(*blocks: pa.Table) -> list[np.ndarray]:
    block_lengths = [list_lengths(block["vector"]) for block in blocks]
    width = max(lengths.max(initial=1) for lengths in block_lengths)
    matrices = [np.zeros((len(lengths), width), np.int64) for lengths in block_lengths]
    for matrix, lengths, block in zip(matrices, block_lengths, blocks):
        matrix[np.arange(width) < lengths[:, None]] = list_values(block["vector"])
    return matrices


def _prepare_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    df = vectors.select(
        F.col(key).alias("id"), F.col(vector).cast("array<long>").alias("vector")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(F.col("id").isNotNull() & (squared_norm < 2.0**62))
    return stored(df.groupBy("id").agg(F.min("vector").alias("vector")))


def _group_by_block_pair(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
):
    block_columns = {
        block_col: F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int"),
        other_col: F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
    }
    return df.withColumns(block_columns).groupBy("query_block", "candidate_block")


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    exclude_self: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank`, `key` and `score`.

    Vectors must contain integers (see `quantise`). Ties are broken by the smaller key, and all
    candidates are returned if there are fewer than `k`. With `exclude_self`, a query never matches
    its own key.

    A row is dropped if its key, its vector or any component is null, or if its norm is at least
    2**31, where scores could overflow. Shorter vectors are zero-padded, and duplicate keys keep the
    minimum vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = (
        _prepare_vectors(df, key, vector) for df in (queries, candidates)
    )
    query_blocks, candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("id")
        indices = scores = np.zeros((len(query_table), 0), np.int64)
        if len(query_table) and len(candidate_table):
            indices, scores, _ = threshold_search(
                *_blocks_to_matrices(query_table, candidate_table), k + exclude_self
            )
        return pa.table(
            {
                "query_id": query_table["id"].take(
                    np.arange(len(query_table)).repeat(indices.shape[1])
                ),
                "id": candidate_table["id"].take(indices.ravel()),
                "score": scores.ravel(),
            }
        )

    schema = f"query_id {column_type_ddl(queries, 'id')}, id {column_type_ddl(candidates, 'id')}, score long"
    matches = (
        _group_by_block_pair(
            queries, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .cogroup(
            _group_by_block_pair(
                candidates,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(search_block, schema)
    )
    if exclude_self:
        matches = matches.filter(F.col("query_id") != F.col("id"))
    top_matches = top_per_key(matches, ["query_id"], [F.desc("score"), "id"], k)
    return top_matches.select(
        "query_id", F.col("position").alias("rank"), F.col("id").alias(key), "score"
    )
