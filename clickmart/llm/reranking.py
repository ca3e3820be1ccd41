"""Exact reranking of candidate neighbours inside a task, in bounded memory."""

import numpy as np
import pyarrow as pa

from clickmart.llm.arrays import index_chunks
from clickmart.llm.vectors import as_matrix

_ROWS_PER_BATCH = 1024


class TopKHits:
    """Tracks the running top ``k`` vectors by inner product for each query.

    Queries have ``vec_id``, ``embedding`` and a nullable ``floor``, the score below which
    candidates can be pruned. Self-matches are excluded, and ties go to the smaller id.
    """

    def __init__(self, queries: pa.Table, k: int, dimension: int):
        self._k, self._dimension = k, dimension
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = as_matrix(queries["embedding"], dimension)
        self._floors = queries["floor"].fill_null(-np.inf).to_numpy()
        # Sorted by descending score. Empty slots hold NaN, which sorts last.
        self._scores = np.full((len(queries), k), np.nan)
        self._ids = np.zeros((len(queries), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, vectors: pa.Table | pa.RecordBatch
    ) -> None:
        """Update the top k of the queries at ``query_indices``; ``vectors`` must be new to them."""
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            batch = vectors.slice(start, _ROWS_PER_BATCH)
            ids = batch["vec_id"].to_numpy()
            candidates = as_matrix(batch["embedding"], self._dimension)
            for chunk in index_chunks(len(query_indices), _ROWS_PER_BATCH):
                self._admit(*self._contenders(query_indices[chunk], ids, candidates))

    def table(self) -> pa.Table:
        """Return one row of ``query_id``, ``vec_id`` and ``score`` per hit."""
        filled = np.nonzero(~np.isnan(self._scores))
        columns = [self._query_ids[filled[0]], self._ids[filled], self._scores[filled]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _contenders(
        self, query_indices: np.ndarray, ids: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector id and exact score of each pair that may be in the top k.

        Matrix multiplication rounds differently depending on the operand shapes, so it is only used
        to shortlist pairs, with an error margin. Final scores are summed in component order to keep
        them deterministic.
        """
        k, queries = self._k, self._queries[query_indices]
        not_self = self._query_ids[query_indices, None] != ids
        approx_scores = np.where(not_self, queries @ candidates.T, -np.inf)
        cutoff = np.fmax(self._floors[query_indices], self._scores[query_indices, -1])
        if (
            exceeds_k := np.count_nonzero(approx_scores > cutoff[:, None], axis=1) > k
        ).any():
            cutoff[exceeds_k] = np.partition(approx_scores[exceeds_k], -k, axis=1)[
                :, -k
            ]
        score_bound = np.abs(queries) @ np.abs(candidates).max(axis=0)
        margin = 4 * self._dimension * np.finfo(float).eps * score_bound
        rows, columns = np.nonzero(
            not_self & (approx_scores >= (cutoff - margin)[:, None])
        )
        scores = np.zeros(len(rows))
        for query_values, candidate_values in zip(
            queries.T.copy(), candidates.T.copy(), strict=True
        ):
            scores += query_values[rows] * candidate_values[columns]
        return query_indices[rows], ids[columns], scores

    def _admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected = np.unique(query_indices)
        query_indices = np.concatenate([query_indices, np.repeat(affected, self._k)])
        ids = np.concatenate([ids, self._ids[affected].ravel()])
        scores = np.concatenate([scores, self._scores[affected].ravel()])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected)[:, None]
            + np.arange(self._k)
        ]
        self._ids[affected], self._scores[affected] = ids[top_k], scores[top_k]
