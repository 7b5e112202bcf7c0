"""An unpruned trigram language model with Katz backoff (Katz, 1987), trained on all n-grams of a corpus.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context count. The leftover
probability mass is distributed over unseen words in proportion to their lower-order probability. Each context's backoff
weight normalizes the distribution to sum to one. The leftover unigram mass is the unknown-word probability.

Counts and weights are partitioned into *shards*, which blocks of documents query with batched lookups (Brants et al.,
2007). Each block deduplicates its keys to limit skew: even the most frequent n-gram sends only one entry per block.
Most trigrams occur once, and one row per trigram would be many times larger than the text, so they are shuffled and
stored as NumPy buffers, a few hundred per row. Trigrams ending in the same bigram are colocated in one shard, so the
bigram count can be aggregated locally.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    to_binary_array,
    distinct_rows,
    from_binary_array,
    is_run_start,
    row_lengths,
)
from tillwatch.llm.staging import StagingArea, materialize, compute_task_count
from tillwatch.llm.vocabulary import (
    BLOCK_BYTES,
    FIRST_WORD,
    MAX_BUCKETS,
    NO_WORD,
    START,
    UNKNOWN,
    Vocabulary,
    WordCounts,
    build_vocabulary,
    apply_per_block,
    tokenize_into_blocks,
)
from tillwatch.sources import files

MAX_DISCOUNTED_COUNT = 5
# Extra discount on every count, so a context with only large counts still gives unseen words nonzero probability.
RESERVED_PROBABILITY_MASS = 1e-4
_TOKENS_PER_SHARD = 1_000_000
_MIN_SHARDS = 64
_ENTRIES_PER_ROW = 256
_TABLES = ("words", "bigrams", "trigrams", "backoffs")
_TRIGRAM_COLUMNS = ["previous", "word", "earlier"]
_CONTEXT_COLUMNS = ["previous", "earlier"]
# Shard value columns, grouped by dtype. All other packed columns hold word ids.
_COUNT_COLUMNS = ("count", "total", "bigram", "trigram")
_FLOAT_COLUMNS = ("freed", "taken", "weight")

# Columns of word ids, ordered as in ``_TRIGRAM_COLUMNS`` or ``_CONTEXT_COLUMNS``.
Keys = Sequence[np.ndarray]


@dataclass(frozen=True)
class KatzParameters:
    """Model parameters sent to every task. ``discounts`` holds the discount coefficients by n-gram order and count."""

    words: WordCounts
    documents: int
    discounts: np.ndarray

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of the given order."""
        return (
            counts
            * self.discounts[order - 1][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
        )

    def as_context(self, ids: np.ndarray) -> np.ndarray:
        """Return how often each id occurs as a one-word context in the training data."""
        return np.where(ids == START, self.documents, self.words.of(ids))

    @property
    def unknown_chance(self) -> float:
        """The probability mass left for unknown words after discounting the unigram counts."""
        return 1 - self.kept(1, self.words.counts) @ self.words.words / max(
            self.words.tokens, 1
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. Its tables and the encoded corpus are stored in the session's shared directory.

    ``bigrams`` has a ``count`` keyed by ``word`` and ``previous``; ``trigrams`` adds ``earlier`` to the key.
    ``backoffs`` has the log10 ``weight`` of each context, with ``earlier`` set to ``NO_WORD`` for one-word contexts.

    Scoring returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words plus one end token),
    ``n_known``, ``train_tokens``, and the text's log10 probability under an add-one smoothed unigram model
    (``base_score``) and under this model (``score``). Null or empty text is scored as just the end token, and long text
    is never truncated. Duplicate rows are kept in both training and scoring, null ids are passed through, and other
    columns are ignored. Empty input returns no rows. A model trained on no text treats every token as unknown, with
    probability one.
    """

    vocabulary: Vocabulary
    trigram_shards: DataFrame
    backoff_shards: DataFrame
    estimates: KatzParameters
    corpus: DataFrame | None = None

    @property
    def trigrams(self) -> DataFrame:
        """Trigram counts, one row per trigram."""
        return _explode_shards(
            self.trigram_shards,
            ["word", "previous", "earlier"],
            "count",
            self.estimates.words,
        )

    @property
    def bigrams(self) -> DataFrame:
        """Bigram counts, one row per bigram."""
        return self.trigrams.groupBy("word", "previous").agg(
            F.sum("count").alias("count")
        )

    @property
    def backoffs(self) -> DataFrame:
        """Backoff weights, one row per context."""
        return _explode_shards(
            self.backoff_shards, _CONTEXT_COLUMNS, "weight", self.estimates.words
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load a saved model. Its tables are read lazily from ``model_dir``."""
        if (metadata := files.read_json(spark, f"{model_dir}/estimates.json")) is None:
            raise FileNotFoundError(f"no model is saved in {model_dir}")
        words, _, trigrams, backoffs = (
            spark.read.parquet(f"{model_dir}/{name}") for name in _TABLES
        )
        counts = WordCounts(*np.array(metadata["words"], np.int64))
        params = KatzParameters(
            counts, metadata["documents"], np.array(metadata["discounts"])
        )
        tables = _pack_entries(
            trigrams, _TRIGRAM_COLUMNS, "count", counts
        ), _pack_entries(backoffs, _CONTEXT_COLUMNS, "weight", counts)
        return cls(Vocabulary(words, counts), *tables, params)

    def save(self, model_dir: str) -> None:
        """Write the model, excluding its corpus, to a new directory."""
        tables = (self.vocabulary.table, self.bigrams, self.trigrams, self.backoffs)
        for name, table in zip(_TABLES, tables, strict=True):
            table.write.parquet(f"{model_dir}/{name}")
        metadata = {
            "words": [column.tolist() for column in astuple(self.estimates.words)],
            "documents": self.estimates.documents,
            "discounts": self.estimates.discounts.tolist(),
        }
        files.write_json(
            self.trigrams.sparkSession, f"{model_dir}/estimates.json", metadata
        )

    def score_corpus(self) -> DataFrame:
        """Score the corpus the model was fitted on, including held-out documents."""
        if self.corpus is None:
            raise ValueError("a loaded model has no corpus; pass documents to score()")
        return _score_corpus(self, self.corpus)

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score new documents, treating them all as held out."""
        with StagingArea(docs.sparkSession, "word-ids") as staging:
            blocks = tokenize_into_blocks(docs, F.lit(True), block_bytes, staging)
            return _score_corpus(self, self.vocabulary.encode(blocks, staging))


def fit_katz(
    docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES
) -> KatzModel:
    """Fit a Katz model on all documents for which ``held_out`` is not true.

    Each block holds about ``block_bytes`` of text. The block size does not affect the fitted model.
    """
    model_staging = StagingArea(docs.sparkSession, "katz-model")
    with StagingArea(docs.sparkSession, "words") as temp_staging:
        blocks = tokenize_into_blocks(docs, held_out, block_bytes, temp_staging)
        vocabulary = build_vocabulary(blocks, model_staging)
        corpus = vocabulary.encode(blocks, model_staging)
    train_df = corpus.filter("NOT held_out")
    trigrams = _count_trigrams(train_df, vocabulary.counts, model_staging)
    params = _estimate_parameters(trigrams, vocabulary.counts, train_df.count())
    return KatzModel(
        vocabulary,
        trigrams,
        _compute_backoff_weights(trigrams, params, model_staging),
        params,
        corpus,
    )


def compute_good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Compute discount coefficients from the number of n-grams with each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    Where irregular counts give a coefficient outside (0, 1), only ``RESERVED_PROBABILITY_MASS`` is discounted.
    """
    histogram = np.array(counts_of_counts, float)
    max_count = MAX_DISCOUNTED_COUNT
    counts = np.arange(1, max_count + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (max_count + 1) * histogram[max_count + 1] / histogram[1]
        ratios = (
            (counts + 1) * histogram[counts + 1] / (counts * histogram[counts])
            - correction
        ) / (1 - correction)
    return np.pad(
        np.where((ratios > 0) & (ratios < 1), ratios, 1), 1, constant_values=1
    ) * (1 - RESERVED_PROBABILITY_MASS)


def _assign_shards(keys: Keys, words: WordCounts) -> np.ndarray:
    """Hash each key to a shard by its first word, salting frequent words with the second word to limit skew."""
    num_shards = max(_MIN_SHARDS, words.tokens // _TOKENS_PER_SHARD)
    run_starts = np.flatnonzero(is_run_start(keys[:1]))
    leading_ids = keys[0][run_starts]
    run_lengths = np.diff(run_starts, append=len(keys[0]))
    # Special token ids have no count, so they get as many salt values as the most frequent word.
    num_salts = 1 + words.of(np.maximum(leading_ids, FIRST_WORD)) * (
        8 * num_shards
    ) // max(words.tokens, 1)
    salted_keys = np.repeat(leading_ids.astype(np.int64) << 24, run_lengths)
    salted_keys += keys[1] % np.repeat(words.as_ids(num_salts), run_lengths)
    hashes = salted_keys.view(np.uint64)
    for factor in (0x9E3779B97F4A7C15, num_shards):
        hashes *= np.uint64(factor)
        hashes >>= np.uint64(32)
    return hashes.astype(np.min_scalar_type(num_shards))


def _pack_by_shard(
    key_cols: Sequence[str], keys: Keys, words: WordCounts, **values: np.ndarray
) -> pa.Table:
    """Pack keys and values into binary arrays, with one ``shard`` per row. ``first`` is the row's entry offset."""
    shard_ids = _assign_shards(keys, words)
    order = np.argsort(shard_ids, kind="stable")
    is_row_start = is_run_start([shard_ids[order]])
    is_row_start[::_ENTRIES_PER_ROW] = True
    offsets = np.flatnonzero(is_row_start)
    lengths = np.diff(offsets, append=len(order))
    columns = dict(zip(key_cols, keys, strict=True)) | values
    packed = {
        name: to_binary_array(
            np.asarray(column[order], _get_column_dtype(name, words)), lengths
        )
        for name, column in columns.items()
    }
    return pa.table(
        {
            "shard": shard_ids[order[offsets]].astype(np.int64),
            "first": offsets,
            **packed,
        }
    )


def _build_shard_schema(*names: str) -> str:
    """Build the DDL schema for the output of :func:`_pack_by_shard`."""
    return ", ".join(
        ["shard bigint, first bigint", *(f"{name} binary" for name in names)]
    )


def _get_column_dtype(name: str, words: WordCounts) -> type[np.number]:
    return (
        np.int64
        if name in _COUNT_COLUMNS
        else np.float64 if name in _FLOAT_COLUMNS else words.id_type
    )


def _unpack_columns(
    rows: pa.Table | pa.RecordBatch, words: WordCounts, *names: str
) -> list[np.ndarray]:
    """Unpack each named binary column into a flat NumPy array, preserving order."""
    return [
        from_binary_array(rows[name], _get_column_dtype(name, words)) for name in names
    ]


def _explode_shards(
    shards_df: DataFrame, key_cols: Sequence[str], value_col: str, words: WordCounts
) -> DataFrame:
    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, values = _unpack_columns(batch, words, *key_cols, value_col)
            yield pa.record_batch(
                [*(key.astype(np.int64) for key in keys), values],
                [*key_cols, value_col],
            )

    fields = [
        f"{name} {'double' if name in _FLOAT_COLUMNS else 'bigint'}"
        for name in (*key_cols, value_col)
    ]
    return shards_df.select(*key_cols, value_col).mapInArrow(
        unpack_batches, ", ".join(fields)
    )


def _pack_entries(
    entries_df: DataFrame, key_cols: Sequence[str], value_col: str, words: WordCounts
) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [words.as_ids(batch[name].to_numpy()) for name in key_cols]
            yield from _pack_by_shard(
                key_cols, keys, words, **{value_col: batch[value_col].to_numpy()}
            ).to_batches()

    return entries_df.mapInArrow(
        pack_batches, _build_shard_schema(*key_cols, value_col)
    )


def _combine_and_store_shards(
    partials_df: DataFrame,
    combine: Callable[[pa.Table], pa.Table],
    schema: str,
    words: WordCounts,
    staging: StagingArea,
) -> DataFrame:
    """Merge each shard's partial aggregates and store the result bucketed by shard to avoid later shuffles."""
    num_buckets = min(
        compute_task_count(
            partials_df.sparkSession, words.tokens, 2 * _TOKENS_PER_SHARD
        ),
        MAX_BUCKETS,
    )
    combined_df = (
        partials_df.repartition(num_buckets, "shard")
        .groupBy("shard")
        .applyInArrow(combine, schema)
    )
    return staging.store_bucketed(combined_df, "shard", num_buckets)


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(indices, values, min_length).astype(values.dtype, copy=False)


def _sum_over_sorted_keys(keys: Keys, values: np.ndarray) -> np.ndarray:
    """Return, for each entry, the sum of all values with the same key. Keys must be sorted."""
    group_ids = np.cumsum(is_run_start(keys))
    return _sum_by_index(group_ids, values)[group_ids]


def _get_doc_lengths(docs: pa.Table, words: WordCounts) -> np.ndarray:
    return row_lengths(docs["tokens"], words.id_type)


def _lag_within_document(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one token within each document, using ``fill_value`` for the first token."""
    lagged = np.roll(values, 1)
    lagged[np.cumsum(lengths) - lengths] = fill_value
    return lagged


def _extract_trigrams(docs: pa.Table, words: WordCounts) -> Keys:
    """Return the trigram ending at each token."""
    (word,), lengths = _unpack_columns(docs, words, "tokens"), _get_doc_lengths(
        docs, words
    )
    previous = _lag_within_document(word, lengths, START)
    return previous, word, _lag_within_document(previous, lengths, START)


def _extract_contexts(docs: pa.Table, words: WordCounts) -> Keys:
    """Return the one-word contexts of all tokens, followed by their two-word contexts."""
    previous, _, earlier = _extract_trigrams(docs, words)
    return np.tile(previous, 2), np.append(np.full_like(earlier, NO_WORD), earlier)


def _count_trigrams(
    train_df: DataFrame, words: WordCounts, staging: StagingArea
) -> DataFrame:
    """Count trigrams per block, then merge the partial counts per shard."""

    def count_block(docs: pa.Table) -> pa.Table:
        keys, inverse = distinct_rows(_extract_trigrams(docs, words))
        return _pack_by_shard(_TRIGRAM_COLUMNS, keys, words, count=np.bincount(inverse))

    def merge_counts(partials: pa.Table) -> pa.Table:
        keys, inverse = distinct_rows(
            _unpack_columns(partials, words, *_TRIGRAM_COLUMNS)
        )
        return _pack_by_shard(
            _TRIGRAM_COLUMNS,
            keys,
            words,
            count=_sum_by_index(inverse, *_unpack_columns(partials, words, "count")),
        )

    schema = _build_shard_schema(*_TRIGRAM_COLUMNS, "count")
    return _combine_and_store_shards(
        train_df.groupBy("block").applyInArrow(count_block, schema),
        merge_counts,
        schema,
        words,
        staging,
    )


def _estimate_parameters(
    trigrams: DataFrame, words: WordCounts, num_docs: int
) -> KatzParameters:
    """Estimate the discounts from a fixed-size count-of-counts histogram for each n-gram order."""
    num_bins = MAX_DISCOUNTED_COUNT + 2

    def compute_histograms(shard: pa.Table) -> pa.Table:
        *bigram_keys, counts = _unpack_columns(
            shard, words, "previous", "word", "count"
        )
        counts_by_order = {
            "bigrams": _sum_by_index(distinct_rows(bigram_keys)[1], counts),
            "trigrams": counts,
        }
        counts_of_counts = {
            name: np.bincount(values[values < num_bins], minlength=num_bins)
            for name, values in counts_by_order.items()
        }
        return pa.table({"count": np.arange(num_bins), **counts_of_counts})

    shards = trigrams.select("shard", "previous", "word", "count").groupBy("shard")
    partials_df = shards.applyInArrow(
        compute_histograms, "count bigint, bigrams bigint, trigrams bigint"
    )
    totals = partials_df.groupBy("count").sum("bigrams", "trigrams").collect()
    histograms = [dict(zip(words.counts.tolist(), words.words.tolist()))]
    histograms += [{row[0]: row[column] for row in totals} for column in (1, 2)]
    discounts = [
        compute_good_turing_discounts(
            [histogram.get(count, 0) for count in range(num_bins)]
        )
        for histogram in histograms
    ]
    return KatzParameters(words, num_docs, np.array(discounts))


def _compute_backoff_weights(
    trigrams: DataFrame, params: KatzParameters, staging: StagingArea
) -> DataFrame:
    """Compute the log10 backoff weight of every one-word and two-word context.

    Each context needs three sums over the words observed after it: their counts (``total``), the count mass removed by
    discounting (``freed``), and their discounted lower-order counts (``taken``).
    """
    words = params.words

    def compute_partial_sums(shard: pa.Table) -> pa.Table:
        previous, word, earlier, counts = _unpack_columns(
            shard, words, *_TRIGRAM_COLUMNS, "count"
        )
        (bigram_previous, bigram_word), inverse = distinct_rows([previous, word])
        bigram_counts = _sum_by_index(inverse, counts)
        bigram_sums = sum_by_context(
            2,
            [bigram_previous, np.full_like(bigram_previous, NO_WORD)],
            bigram_counts,
            words.of(bigram_word),
        )
        return pa.concat_tables(
            [
                bigram_sums,
                sum_by_context(3, [previous, earlier], counts, bigram_counts[inverse]),
            ]
        )

    def sum_by_context(
        order: int, contexts: Keys, counts: np.ndarray, lower_order_counts: np.ndarray
    ) -> pa.Table:
        keys, inverse = distinct_rows(contexts)
        terms = {"total": counts, "freed": counts - params.kept(order, counts)}
        terms["taken"] = params.kept(order - 1, lower_order_counts)
        return _pack_by_shard(
            _CONTEXT_COLUMNS,
            keys,
            words,
            **{name: _sum_by_index(inverse, term) for name, term in terms.items()},
        )

    def compute_weights(partials: pa.Table) -> pa.Table:
        (previous, earlier), inverse = distinct_rows(
            _unpack_columns(partials, words, *_CONTEXT_COLUMNS)
        )
        total, leftover_mass, lower_order_mass = (
            _sum_by_index(inverse, term)
            for term in _unpack_columns(partials, words, "total", "freed", "taken")
        )
        lower_order_total = np.where(
            earlier == NO_WORD, words.tokens, params.as_context(previous)
        )
        weight = np.log10(
            leftover_mass / total / (1 - lower_order_mass / lower_order_total)
        )
        return _pack_by_shard(
            _CONTEXT_COLUMNS, [previous, earlier], words, weight=weight
        )

    schema = _build_shard_schema(*_CONTEXT_COLUMNS, "total", "freed", "taken")
    partials_df = trigrams.groupBy("shard").applyInArrow(compute_partial_sums, schema)
    return _combine_and_store_shards(
        partials_df,
        compute_weights,
        _build_shard_schema(*_CONTEXT_COLUMNS, "weight"),
        words,
        staging,
    )


def _lookup_in_shards(
    docs: DataFrame,
    extract_keys: Callable[[pa.Table, WordCounts], Keys],
    shards_df: DataFrame,
    words: WordCounts,
    **prefix_lengths: int,
) -> DataFrame:
    """Look up each block's distinct keys in their shards, returning one row of values per packed row of keys.

    ``prefix_lengths`` maps each output column to a key prefix length in words. The column holds the sum of the values
    of all shard entries that match the key on that prefix, or 0 if none match.
    """
    _, _, *key_cols, value_col = shards_df.columns

    def build_requests(block: pa.Table) -> pa.Table:
        requests = _pack_by_shard(
            key_cols, distinct_rows(extract_keys(block, words))[0], words
        )
        return requests.append_column(
            "block", pa.repeat(block["block"][0], requests.num_rows)
        )

    def lookup_values(shard: pa.Table, requests: pa.Table) -> pa.Table:
        *shard_keys, values = _unpack_columns(shard, words, *key_cols, value_col)
        all_keys = [
            np.append(*arrays)
            for arrays in zip(
                shard_keys, _unpack_columns(requests, words, *key_cols), strict=True
            )
        ]
        keys, inverse = distinct_rows(all_keys)
        entry_indices, request_indices = np.split(inverse, [len(values)])
        key_totals = _sum_by_index(entry_indices, values, len(keys[0]))
        results = requests.select(["block", "first"])
        lengths = row_lengths(requests[key_cols[0]], words.id_type)
        for name, prefix_length in prefix_lengths.items():
            sums = (
                key_totals
                if prefix_length == len(keys)
                else _sum_over_sorted_keys(keys[:prefix_length], key_totals)
            )
            results = results.append_column(
                name, to_binary_array(sums[request_indices], lengths)
            )
        return results

    requests_df = docs.groupBy("block").applyInArrow(
        build_requests, f"{_build_shard_schema(*key_cols)}, block bigint"
    )
    schema = ", ".join(
        ["block bigint, first bigint", *(f"{name} binary" for name in prefix_lengths)]
    )
    return (
        shards_df.groupBy("shard")
        .cogroup(requests_df.groupBy("shard"))
        .applyInArrow(lookup_values, schema)
    )


def _score_corpus(model: KatzModel, corpus: DataFrame) -> DataFrame:
    """Score the blocks in two sequential halves. Shuffling all keys at once would use as much disk as the model."""
    is_first_half = F.xxhash64("block") < 0
    return _score_blocks(model, corpus.filter(is_first_half)).union(
        _score_blocks(model, corpus.filter(~is_first_half))
    )


def _score_blocks(model: KatzModel, corpus: DataFrame) -> DataFrame:
    """Look up each block's n-gram counts and backoff weights, then score its documents."""
    params = model.estimates
    words = model.estimates.words

    def score_block(docs: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _compute_document_scores(docs, lookup_results, params)

    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    # Materialize the lookup results so the requests' shuffle files are removed before the next shuffle starts.
    with StagingArea(corpus.sparkSession, "katz-answers") as staging:
        counts_df = staging.store(
            _lookup_in_shards(
                corpus,
                _extract_trigrams,
                model.trigram_shards,
                words,
                bigram=2,
                trigram=3,
            )
        )
        # Every n-gram in a training document has been observed, so only held-out documents need backoff weights.
        held_out_df = corpus.filter("held_out")
        weights_df = staging.store(
            _lookup_in_shards(
                held_out_df, _extract_contexts, model.backoff_shards, words, weight=2
            )
        )
        lookup_results_df = counts_df.unionByName(weights_df, allowMissingColumns=True)
        return materialize(
            apply_per_block(corpus, lookup_results_df, score_block, schema),
            "katz-scores",
        )


def _align_lookup_results(
    lookup_results: pa.Table, keys: Keys, words: WordCounts, *names: str
) -> list[np.ndarray]:
    """Align the output of :func:`_lookup_in_shards` with a block's keys by request order, since it carries no keys."""
    distinct_keys, inverse = distinct_rows(keys)
    request_positions = np.empty(len(distinct_keys[0]), np.int64)
    request_positions[
        np.argsort(_assign_shards(distinct_keys, words), kind="stable")
    ] = np.arange(len(request_positions))
    rows = lookup_results.filter(pc.is_valid(lookup_results[names[0]])).sort_by("first")
    return [
        values[request_positions][inverse]
        for values in _unpack_columns(rows, words, *names)
    ]


def _compute_document_scores(
    docs: pa.Table, lookup_results: pa.Table, params: KatzParameters
) -> pa.Table:
    """Score a block's documents by applying the Katz recursion to every token, from unknown words up to trigrams."""
    words = params.words
    trigrams = _extract_trigrams(docs, words)
    lengths = _get_doc_lengths(docs, words)
    word = trigrams[1]
    doc_offsets = np.cumsum(lengths) - lengths
    counts = [
        words.of(word),
        *_align_lookup_results(lookup_results, trigrams, words, "bigram", "trigram"),
    ]
    context_counts = [np.full(len(word), words.tokens)]
    context_counts += [
        _lag_within_document(lower_order_counts, lengths, params.documents)
        for lower_order_counts in counts[:2]
    ]
    (held_out_weights,) = _align_lookup_results(
        lookup_results,
        _extract_contexts(docs.filter(docs["held_out"]), words),
        words,
        "weight",
    )
    backoffs = np.zeros((2, len(word)))
    backoffs[:, np.repeat(docs["held_out"].to_numpy(), lengths)] = np.split(
        held_out_weights, 2
    )
    weights = [np.log10(params.unknown_chance), *backoffs]
    scores = np.zeros(len(word))
    for order, (count, context_count, weight) in enumerate(
        zip(counts, context_counts, weights, strict=True), start=1
    ):
        is_seen = count > 0
        scores += weight
        scores[is_seen] = np.log10(
            params.kept(order, count[is_seen]) / context_count[is_seen]
        )
    base_scores = np.log10((counts[0] + 1) / (words.tokens + words.words.sum() + 1))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(word != UNKNOWN, doc_offsets, dtype=np.int64),
            "train_tokens": np.full(len(doc_offsets), words.tokens),
            "base_score": np.add.reduceat(base_scores, doc_offsets),
            "score": np.add.reduceat(scores, doc_offsets),
        }
    )
