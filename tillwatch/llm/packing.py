"""Pack documents into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

Each sequence has three capacity limits: tokens, documents, and attention cost (the sum of its squared piece lengths).
Pieces are processed in descending length order. Each is assigned to the sequence that satisfies all three limits and
minimizes the weighted norm of the residual capacity.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwatch.llm.arrays import rebatch_by_text_bytes, concat_ranges, split_words
from tillwatch.llm.rows import pack_row, unpack_row, text_or_empty
from tillwatch.llm.staging import materialize

PIECES_PER_SHARD = 16_000
_PORTION_BYTES = 4 << 20
_REMEMBERED_WORDS = 1_500_000
_WORD_BATCH_SIZE = 10_000
_TOKENIZER_PROBE_TEXT = " A probe,  with\ttabs\n\nand 12 Lines' ends. "


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence, and the weight of each residual in the best-fit norm.

    ``attention`` is a fraction of the attention cost of a single full-length piece.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents longer than ``max_tokens``.

    Returns ``doc_id``, a zero-based ``piece`` index, the ``start`` offset within the document, ``length``, and ``ids``
    encoded as little-endian uint32. Null or empty text yields one piece containing only ``end_id``. Duplicate rows and
    null ids are processed normally, empty input returns no rows, and other columns are ignored. ``tokenizer_file``
    uses the ``tokenizers`` library format and is read on the driver.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its token cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingTokenizer(
                broadcast.value["definition"]
            )
        for batch in rebatch_by_text_bytes(batches, _PORTION_BYTES):
            token_ids, end_offsets = broadcast.value["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()
            sizes = np.diff(end_offsets, prepend=0) + 1
            counts = -(-sizes // max_tokens)
            doc_idx = np.repeat(np.arange(len(sizes)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * max_tokens, max_tokens)
            byte_offsets = 4 * np.append(0, np.cumsum(lengths)).astype(np.int32)
            buffers = (
                byte_offsets,
                np.insert(token_ids, end_offsets, end_id).astype("<u4"),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_size: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` based on its ``length``, with no gaps between pieces.

    Pieces are randomly partitioned into shards of about ``shard_size`` rows, which have the same length distribution
    and are packed independently. Ties go to the earliest sequence. A piece that exceeds a capacity limit by itself
    gets its own sequence, and a null length is treated as 0. Duplicate rows are each packed, and empty input returns
    no rows. Input columns are preserved unless an output column has the same name.
    """
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    rows = materialize(
        pack_row(
            pieces, tokens=length, draw=F.xxhash64(F.monotonically_increasing_id())
        ),
        "pieces",
    )
    sharded = rows.withColumn(
        "shard", F.pmod("draw", F.lit(max(1, -(-rows.count() // shard_size))))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("tokens", "descending"), ("draw", "ascending")])
        sequences, offsets = pack_best_fit(shard["tokens"].to_numpy(), capacity)
        sequence_ids = (shard["shard"].to_numpy() << 32) + sequences
        return shard.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    schema = sharded.withColumns(
        {name: F.lit(None).cast("bigint") for name in ("sequence_id", "offset")}
    ).schema
    return unpack_row(
        sharded.groupBy("shard").applyInArrow(pack_shard, schema),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per training sequence, with concatenated ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit packing in input order and return each piece's sequence index and offset."""
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2],
        float,
    )
    scale = np.array(capacity.weights) / limits**2
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    num_open = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2], float)
        candidates = np.flatnonzero(residuals[0, :num_open] >= length)
        remaining = residuals[:, candidates] - demand[:, None]
        norms = np.where((remaining >= 0).all(axis=0), scale @ remaining**2, np.inf)
        best_idx = (
            candidates[norms.argmin()]
            if norms.min(initial=np.inf) < np.inf
            else num_open
        )
        sequences[piece_idx], offsets[piece_idx] = (
            best_idx,
            capacity.tokens - residuals[0, best_idx],
        )
        residuals[:, best_idx] -= demand
        num_open = max(num_open, best_idx + 1)
    return sequences, offsets


class _CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace between words."""

    def __init__(self, definition: str):
        # Each task has one core, so extra threads would only add per-thread cache and heap overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = (
            self._tokenize(pa.array([_TOKENIZER_PROBE_TEXT])).values
            == self._tokenize(pa.array(_TOKENIZER_PROBE_TEXT.split())).values
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the end offset of each text."""
        if not self._is_wordwise:
            encoded = self._tokenize(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:].astype(
                np.int64
            )
        words, word_indices, word_counts = split_words(texts)
        encoded = self._ids_of(words).take(word_indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.cumsum(word_counts)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the small batch vocabulary and probe it with the much larger cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        token_ids = pa.concat_arrays(
            [self._ids, self._tokenize(words.take(cache_misses))]
        )
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])[
            :_REMEMBERED_WORDS
        ]
        self._ids = token_ids[:_REMEMBERED_WORDS]
        return token_ids.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            texts[start : start + _WORD_BATCH_SIZE].to_pylist()
            for start in range(0, len(texts), _WORD_BATCH_SIZE)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encoded)],
            pa.list_(pa.uint32()),
        )
