"""Per-task scorers that score queries against one bounded corpus block and keep the top hits.

A block is an Arrow table of ``id`` and ``item``, where an item is a dense vector, a token list or a sparse vector.
"""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of scores a task holds in memory at once.
_MAX_SCORES_IN_MEMORY = 500_000

# Parallel arrays of query indices, item indices and scores.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


class Scorer(ABC):
    """Ranks the items of a block for each query."""

    def __init__(self, block: pa.Table) -> None:
        self.ids = block["id"].to_numpy()

    def best(self, queries: pa.Array, k: int) -> pa.ListArray:
        """Return up to ``k`` structs of ``id`` and ``score`` per query, ordered by descending score, then id.

        Null queries get no hits.
        """
        valid_indices = np.flatnonzero(queries.is_valid())
        chunk_size = max(1, _MAX_SCORES_IN_MEMORY // len(self.ids))
        results = [(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))]
        for start in range(0, len(valid_indices), chunk_size):
            chunk = valid_indices[start : start + chunk_size]
            rows, items, scores = self._shortlist(
                queries.take(chunk), min(k, len(self.ids))
            )
            order = np.lexsort((self.ids[items], -scores, rows))
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            top_k = order[ranks < k]
            results.append((chunk[rows[top_k]], self.ids[items[top_k]], scores[top_k]))
        rows, ids, scores = map(np.concatenate, zip(*results, strict=True))
        offsets = np.searchsorted(rows, np.arange(len(queries) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([ids, scores], ["id", "score"])
        )

    @abstractmethod
    def _shortlist(self, queries: pa.Array, k: int) -> Pairs:
        """Return candidate pairs that contain at least each query's top ``k`` items, including ties."""


class InnerProduct(Scorer):
    """Unnormalized inner product of dense vectors, in double precision."""

    def __init__(self, block: pa.Table) -> None:
        super().__init__(block)
        self.vectors = as_matrix(block["item"].combine_chunks())
        self.longest = np.linalg.norm(self.vectors, axis=1).max()

    def _shortlist(self, queries: pa.Array, k: int) -> Pairs:
        # Matmul can round identical pairs differently, so select candidates within a tolerance and rescore them.
        query_matrix = as_matrix(queries)
        approx_scores = query_matrix @ self.vectors.T
        tolerance = (
            1e-12 * self.longest * np.linalg.norm(query_matrix, axis=1, keepdims=True)
        )
        rows, items = np.nonzero(
            approx_scores >= _kth_highest(approx_scores, k) - tolerance
        )
        terms = (
            left[rows] * right[items]
            for left, right in zip(query_matrix.T, self.vectors.T, strict=True)
        )
        return rows, items, sum(terms)


class WordCosine(Scorer):
    """Bag-of-words cosine similarity. Items that share no words with the query are excluded."""

    def __init__(self, block: pa.Table) -> None:
        super().__init__(block)
        self.vocabulary, term_ids, self.items, self.counts, self.squares = _count_words(
            block["item"].combine_chunks()
        )
        self.starts = np.searchsorted(term_ids, np.arange(len(self.vocabulary) + 2))

    def _shortlist(self, queries: pa.Array, k: int) -> Pairs:
        vocabulary, term_ids, rows, counts, squared_norms = _count_words(queries)
        # Out-of-vocabulary words map to one extra term id, whose posting list is empty.
        term_ids = (
            pc.index_in(vocabulary, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()[term_ids]
        )
        query_terms = (
            rows,
            self.starts[term_ids],
            np.diff(self.starts)[term_ids],
            counts,
        )
        products = _sparse_products(
            *query_terms, self.items, self.counts, (len(queries), len(self.ids))
        )
        cosines = products / np.sqrt(
            np.maximum(np.outer(squared_norms, self.squares), 1)
        )
        rows, items = np.nonzero((cosines >= _kth_highest(cosines, k)) & (products > 0))
        return rows, items, cosines[rows, items]


class SparseProduct(Scorer):
    """Inner product of sparse vectors, stored as lists of ``term`` and ``weight`` structs."""

    def __init__(self, block: pa.Table) -> None:
        super().__init__(block)
        items, terms, weights = _to_coo_arrays(block["item"].combine_chunks())
        order = np.argsort(terms, kind="stable")
        self.items = items[order]
        self.terms = terms[order]
        self.weights = weights[order]

    def _shortlist(self, queries: pa.Array, k: int) -> Pairs:
        rows, terms, weights = _to_coo_arrays(queries)
        starts, stops = (
            np.searchsorted(self.terms, terms, side) for side in ("left", "right")
        )
        query_terms = (rows, starts, stops - starts, weights)
        products = _sparse_products(
            *query_terms, self.items, self.weights, (len(queries), len(self.ids))
        )
        rows, items = np.nonzero(products >= _kth_highest(products, k))
        return rows, items, products[rows, items]


def _to_coo_arrays(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = vectors.flatten().flatten()
    return (
        np.repeat(np.arange(len(vectors)), vectors.value_lengths()),
        terms.to_numpy(),
        weights.to_numpy(),
    )


def _sparse_products(
    query_rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    query_weights: np.ndarray,
    posting_items: np.ndarray,
    posting_weights: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute the query-by-item inner product matrix from each query term's row, posting list range and weight."""
    posting_indices = np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )
    flat_indices = (
        np.repeat(query_rows * shape[1], lengths) + posting_items[posting_indices]
    )
    return np.bincount(
        flat_indices,
        np.repeat(query_weights, lengths) * posting_weights[posting_indices],
        shape[0] * shape[1],
    ).reshape(shape)


def _kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, -k, axis=1)[:, [-k]]


def _count_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, COO arrays (term id, text index, count) sorted by term, and each text's squared norm."""
    encoded = texts.flatten().dictionary_encode()
    text_indices = np.repeat(np.arange(len(texts)), texts.value_lengths())
    pair_keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_indices,
        return_counts=True,
    )
    term_ids, text_indices = np.divmod(pair_keys, len(texts))
    return (
        encoded.dictionary,
        term_ids,
        text_indices,
        counts,
        np.bincount(text_indices, counts**2, len(texts)),
    )
