"""Distributed suffix array construction with the DC3 difference-cover algorithm (Kärkkäinen and Sanders, 2003).

Suffixes starting at positions 1 and 2 modulo 3 form the sample. Their leading triples are sorted and assigned
lexicographic names, and the suffixes of the resulting name sequences are ranked recursively. Any two suffixes can then
be compared by at most two symbols and the rank of a sample suffix, which is how non-sample suffixes are merged in.

Both sorts are distributed sample sorts. Splitters break ties by position, so even a triple that makes up a third
of the input is partitioned evenly.

The input has one row per ``sequence``, a small non-negative id that doubles at each recursion level, with its
``symbols``, an array of positive integers. Suffixes do not cross sequence boundaries.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.staging import StagingArea, compute_task_count

SUFFIXES_PER_RANGE = 250_000
_SAMPLES_PER_RANGE = 32
_RANGE_SHIFT = 32
_TRIPLE_COLUMNS = ("symbol_0", "symbol_1", "symbol_2")
_POSITION_COLUMNS = ("sequence", "place")
_COMPARISON_COLUMNS = (
    *_POSITION_COLUMNS,
    *_TRIPLE_COLUMNS,
    "rank_0",
    "rank_1",
    "rank_2",
)
_RANKS_SCHEMA = "sequence bigint, place int, rank bigint"

Suffixes = Mapping[str, np.ndarray]
# Takes reference suffixes and returns a function that counts how many of them sort before each query suffix.
RankerFactory = Callable[[Suffixes], Callable[[Suffixes], np.ndarray]]


def compute_suffix_ranks(
    sequences: DataFrame, depth: int, staging: StagingArea
) -> DataFrame:
    """Return a positive ``rank`` per ``sequence`` and ``place``, ordering suffixes by their first ``depth`` symbols."""

    def rank_partition(suffixes: Suffixes, _: Suffixes) -> Suffixes:
        local_ranks = _make_suffix_ranker(suffixes)(suffixes) + 1
        return _select_positions(suffixes) | {
            "rank": (suffixes["range"] << _RANGE_SHIFT) + local_ranks
        }

    suffixes = _suffixes_with_sample_ranks(
        sequences, depth, staging, _lookahead_symbols(2)
    )
    return _range_partition_and_apply(
        suffixes,
        _count_symbols(sequences),
        _make_suffix_ranker,
        rank_partition,
        _RANKS_SCHEMA,
    )


def compute_adjacent_lcp(
    sequences: DataFrame, depth: int, staging: StagingArea
) -> DataFrame:
    """Compute the longest common prefix (LCP) with both suffix array neighbours, per ``sequence`` and ``place``.

    ``common_below`` and ``common_above`` are the LCP lengths, capped at ``depth``.
    ``extends_below`` and ``extends_above`` indicate whether the preceding symbol also matches. A neighbour in another
    partition is not visible, so it is reported as inconclusive: an LCP of ``depth`` that does not extend to the left.
    """

    def compute_partition_lcp(suffixes: Suffixes, _: Suffixes) -> Suffixes:
        order = np.lexsort(
            (
                suffixes["place"],
                suffixes["sequence"],
                _make_suffix_ranker(suffixes)(suffixes),
            )
        )

        def matches_previous(name: str) -> np.ndarray:
            return suffixes[name][order[1:]] == suffixes[name][order[:-1]]

        lcp = np.logical_and.accumulate(
            [matches_previous(f"symbol_{offset}") for offset in range(depth)]
        ).sum(axis=0)
        lcp = np.pad(lcp, 1, constant_values=depth).astype(np.int32)
        extends_left = np.pad(matches_previous("in_front"), 1)
        rank = np.argsort(order)
        return _select_positions(suffixes) | {
            "common_below": lcp[rank],
            "common_above": lcp[rank + 1],
            "extends_below": extends_left[rank],
            "extends_above": extends_left[rank + 1],
        }

    suffixes = _suffixes_with_sample_ranks(
        sequences,
        depth,
        staging,
        [*_lookahead_symbols(max(depth, 2)), _symbol_at(-1, "in_front")],
    )
    lcp_schema = "common_below int, common_above int, extends_below boolean, extends_above boolean"
    return _range_partition_and_apply(
        suffixes,
        _count_symbols(sequences),
        _make_suffix_ranker,
        compute_partition_lcp,
        f"sequence bigint, place int, {lcp_schema}",
    )


def _suffixes_with_sample_ranks(
    sequences: DataFrame, depth: int, staging: StagingArea, symbols: list[Column]
) -> DataFrame:
    """Return every suffix with the given symbol columns and the ranks of the sample suffixes at offsets 0 to 2."""
    ranks = _rank_triples(sequences)
    if depth > 3:
        # Each sequence reduces to two sequences of lexicographic names, one per sampled residue modulo 3.
        triple_names = ranks.selectExpr(
            "2 * sequence + place % 3 - 1 AS sequence",
            "int(place div 3) AS place",
            "rank",
        )
        ranks = compute_suffix_ranks(
            staging.store(_collect_rank_arrays(triple_names, "symbols")),
            -(-depth // 3),
            staging,
        ).selectExpr(
            "sequence div 2 AS sequence",
            "int(3 * place + 1 + sequence % 2) AS place",
            "rank",
        )
    ranked = staging.store(
        sequences.select("sequence", "symbols").join(
            _collect_rank_arrays(ranks, "ranks"), "sequence", "left"
        )
    )
    return _explode_suffixes(ranked).select(
        *_POSITION_COLUMNS, *symbols, *[_sample_rank_at(offset) for offset in range(3)]
    )


def _rank_triples(sequences: DataFrame) -> DataFrame:
    """Assign a lexicographic ``rank`` to the triple at each sample position. Equal triples share a rank."""

    def rank_partition(triples: Suffixes, splitters: Suffixes) -> Suffixes:
        unique_keys, inverse = np.unique(
            _encode_sort_keys(triples, _TRIPLE_COLUMNS), return_inverse=True
        )
        boundaries = np.sort(_encode_sort_keys(splitters, _TRIPLE_COLUMNS))
        first_range = np.searchsorted(boundaries, unique_keys, "left")
        last_range = np.searchsorted(boundaries, unique_keys, "right")
        # Only a splitter's triple can span ranges. Each of those ranges assigns it the maximum rank of the first.
        local_ranks = np.where(
            first_range == last_range,
            np.arange(1, len(unique_keys) + 1),
            (1 << _RANGE_SHIFT) - 1,
        )
        return _select_positions(triples) | {
            "rank": ((first_range << _RANGE_SHIFT) + local_ranks)[inverse]
        }

    triples = (
        _explode_suffixes(sequences)
        .filter(F.col("place") % 3 != 0)
        .select(*_POSITION_COLUMNS, *_lookahead_symbols(3))
    )
    return _range_partition_and_apply(
        triples,
        2 * _count_symbols(sequences) // 3,
        _make_triple_ranker,
        rank_partition,
        _RANKS_SCHEMA,
    )


def _range_partition_and_apply(
    rows: DataFrame,
    size: int,
    make_ranker: RankerFactory,
    func: Callable[[Suffixes, Suffixes], Suffixes],
    schema: str,
) -> DataFrame:
    """Range-partition approximately ``size`` rows, and call ``func`` with each partition and the splitters."""
    num_ranges = compute_task_count(rows.sparkSession, size, SUFFIXES_PER_RANGE)
    splitters = _sample_splitters(
        rows.select(*[name for name in _COMPARISON_COLUMNS if name in rows.columns]),
        size,
        num_ranges,
        make_ranker,
    )

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_splitters_before = make_ranker(splitters)
        for batch in batches:
            yield batch.append_column(
                "range", pa.array(count_splitters_before(_to_numpy_columns(batch)))
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield pa.record_batch(
                func(
                    _to_numpy_columns(pa.Table.from_batches(partition_batches)),
                    splitters,
                )
            )

    with_range_ids = rows.mapInArrow(
        assign_ranges, f"{rows.schema.toDDL()}, range bigint"
    )
    return with_range_ids.repartitionById(
        len(splitters["place"]) + 1, F.col("range").cast("int")
    ).mapInArrow(process_partition, schema)


def _sample_splitters(
    rows: DataFrame, size: int, num_ranges: int, make_ranker: RankerFactory
) -> Suffixes:
    """Select evenly spaced splitters from a sorted sample. A sample too large for one task is sorted recursively."""

    def select_splitters(sample: Suffixes, _: Suffixes | None = None) -> Suffixes:
        indices = np.argsort(make_ranker(sample)(sample))[
            _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
        ]
        return {name: sample[name][indices] for name in columns}

    columns = rows.columns
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample_df = rows.filter(
        F.xxhash64(F.lit(size), *_POSITION_COLUMNS) % max(1, size // sample_size) == 0
    )
    if sample_size <= SUFFIXES_PER_RANGE or 2 * sample_size > size:
        return select_splitters(_to_numpy_columns(sample_df.toArrow()))
    return _to_numpy_columns(
        _range_partition_and_apply(
            sample_df, sample_size, make_ranker, select_splitters, rows.schema.toDDL()
        ).toArrow()
    )


def _make_triple_ranker(others: Suffixes) -> Callable[[Suffixes], np.ndarray]:
    key_columns = (*_TRIPLE_COLUMNS, *_POSITION_COLUMNS)
    sorted_keys = np.sort(_encode_sort_keys(others, key_columns))
    return lambda triples: np.searchsorted(
        sorted_keys, _encode_sort_keys(triples, key_columns)
    )


def _make_suffix_ranker(others: Suffixes) -> Callable[[Suffixes], np.ndarray]:
    """Build the DC3 merge ranker, which counts the ``others`` before each suffix across all three residue classes."""
    columns_by_residues, sorted_keys = {}, {}
    for residue, other_residue in product(range(3), repeat=2):
        shift = next(
            offset
            for offset in range(3)
            if (residue + offset) % 3 and (other_residue + offset) % 3
        )
        key_columns = columns_by_residues[residue, other_residue] = (
            *_TRIPLE_COLUMNS[:shift],
            f"rank_{shift}",
            *_POSITION_COLUMNS,
        )
        if (other_residue, key_columns) not in sorted_keys:
            sorted_keys[other_residue, key_columns] = np.sort(
                _encode_sort_keys(
                    others, key_columns, others["place"] % 3 == other_residue
                )
            )

    def count_before(suffixes: Suffixes) -> np.ndarray:
        counts = np.zeros(len(suffixes["place"]), np.int64)
        for (residue, other_residue), key_columns in columns_by_residues.items():
            mask = suffixes["place"] % 3 == residue
            counts[mask] += np.searchsorted(
                sorted_keys[other_residue, key_columns],
                _encode_sort_keys(suffixes, key_columns, mask),
            )
        return counts

    return count_before


def _select_positions(suffixes: Suffixes) -> dict[str, np.ndarray]:
    return {name: suffixes[name] for name in _POSITION_COLUMNS}


def _encode_sort_keys(
    suffixes: Suffixes,
    key_columns: tuple[str, ...],
    selection: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Encode the key columns as byte strings that preserve tuple sort order."""
    return (
        np.column_stack([suffixes[name][selection] for name in key_columns])
        .astype(">u8")
        .view(f"S{8 * len(key_columns)}")
        .ravel()
    )


def _to_numpy_columns(rows: pa.Table | pa.RecordBatch) -> Suffixes:
    return {name: rows[name].to_numpy() for name in rows.column_names}


def _explode_suffixes(sequences: DataFrame) -> DataFrame:
    return sequences.select("*", F.posexplode("symbols").alias("place", "symbol"))


def _symbol_at(offset: int, name: str) -> Column:
    return F.coalesce(F.get("symbols", F.col("place") + offset), F.lit(0)).alias(name)


def _lookahead_symbols(count: int) -> list[Column]:
    return [_symbol_at(offset, f"symbol_{offset}") for offset in range(count)]


def _sample_rank_at(offset: int) -> Column:
    position = F.col("place") + offset
    rank = F.when(
        position % 3 != 0, F.get("ranks", position - (position / 3).cast("int") - 1)
    )
    return F.coalesce(rank, F.lit(0)).alias(f"rank_{offset}")


def _collect_rank_arrays(ranks: DataFrame, name: str) -> DataFrame:
    return ranks.groupBy("sequence").agg(
        F.sort_array(F.collect_list(F.struct("place", "rank")))["rank"].alias(name)
    )


def _count_symbols(sequences: DataFrame) -> int:
    return sequences.agg(F.sum(F.size("symbols"))).first()[0] or 0
