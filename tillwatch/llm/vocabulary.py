"""Encode text as word ids using a distributed vocabulary with no size limit.

Words are ASCII-lowercased and keyed by a 63-bit digest. Ids are assigned by descending frequency, so frequent words get
small ids that compress well. A word's count can also be recovered from its id with a small lookup table, because
N tokens have fewer than sqrt(2N) distinct counts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillwatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    rebatch_by_text_bytes,
    row_lengths,
    split_words,
)
from tillwatch.llm.rows import text_or_empty
from tillwatch.llm.staging import StagingArea, compute_task_count
from tillwatch.operators.ordering import rows_before

# Ids below FIRST_WORD are reserved: out-of-vocabulary words, the start-of-text marker, and padding for short keys.
UNKNOWN, START, NO_WORD, FIRST_WORD = range(4)
BLOCK_BYTES = 5 << 20
MAX_BUCKETS = 100_000
_DOCUMENT_SCHEMA = "block bigint, doc_id bigint, held_out boolean, tokens binary"
_BLOCKS_PER_BUCKET = 3
# Most words have the lowest counts, so words with equal counts are numbered in this many groups to avoid skew.
_NUMBERING_GROUPS = 4096
# Most tokens have an id below this. Their counts use a direct lookup table; only the rest need a binary search.
_COMMON_IDS = 1 << 17


@dataclass(frozen=True)
class WordCounts:
    """Word frequency histogram: the number of ``words`` for each of the ``counts``, in descending count order."""

    counts: np.ndarray
    words: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts @ self.words)

    @property
    def first_ids(self) -> np.ndarray:
        """The smallest id for each count."""
        return FIRST_WORD + np.cumsum(self.words) - self.words

    @property
    def id_type(self) -> type[np.integer]:
        """The id dtype: int32 if every id fits, otherwise int64."""
        return np.int32 if FIRST_WORD + self.words.sum() < 1 << 31 else np.int64

    def as_ids(self, ids: np.ndarray) -> np.ndarray:
        """Cast the ids to :attr:`id_type`."""
        return ids.astype(self.id_type)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the word count for each id, or 0 for reserved ids."""
        counts = np.append(0, self.counts)
        first_ids = self.first_ids
        lookup_table = np.repeat(
            counts,
            np.diff(np.minimum(first_ids, _COMMON_IDS), prepend=0, append=_COMMON_IDS),
        )
        id_counts = lookup_table.take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= _COMMON_IDS)
        id_counts[rare_idx] = counts[np.searchsorted(first_ids, ids[rare_idx], "right")]
        return id_counts


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table from ``digest`` to ``id``, with the corresponding word counts."""

    table: DataFrame
    counts: WordCounts

    def encode(self, blocks: DataFrame, staging: StagingArea) -> DataFrame:
        """Map block-local indices from :func:`tokenize_into_blocks` to ids, looking up each word once per block."""
        counts = self.counts

        def encode_block(docs: pa.Table, id_lookup: pa.Table) -> pa.Table:
            word_indices = from_binary_array(docs["tokens"], np.int32)
            ids = np.full(word_indices.max() + 1, UNKNOWN)
            ids[id_lookup["place"].to_numpy()] = id_lookup["id"].to_numpy()
            tokens = to_binary_array(
                counts.as_ids(ids)[word_indices], row_lengths(docs["tokens"], np.int32)
            )
            return docs.drop_columns("tokens").append_column("tokens", tokens)

        exploded_digests = blocks.select(
            "block", "first", F.posexplode("digests").alias("at", "digest")
        )
        lookup_keys = exploded_digests.select(
            "block", (F.col("first") + F.col("at")).alias("place"), "digest"
        )
        docs = blocks.select("block", "doc_id", "held_out", "tokens")
        with StagingArea(blocks.sparkSession, "found-words") as temp_staging:
            matched_words = temp_staging.store(
                lookup_keys.join(self.table, "digest").drop("digest")
            )
            encoded_docs = apply_per_block(
                docs, matched_words, encode_block, _DOCUMENT_SCHEMA
            )
            return _store_blocks(
                encoded_docs, blocks.select("block").distinct().count(), staging
            )


def tokenize_into_blocks(
    docs: DataFrame, held_out: Column, block_bytes: int, staging: StagingArea
) -> DataFrame:
    """Tokenize each document into a row of ``block``, ``doc_id``, ``held_out`` and ``tokens`` (words plus end token).

    A token is an index into the block's dictionary of distinct words. Each row also stores a slice of that dictionary,
    starting at offset ``first``: the words' ``digests`` and their ``counts`` in the block's training documents.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            rebatch_by_text_bytes(batches, block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            words, word_indices, doc_lengths = split_words(
                pc.ascii_lower(batch["text"])
            )
            # The end token is the empty string, which cannot collide with a real word.
            word_bytes = [*words.cast(pa.binary()).to_numpy(zero_copy_only=False), b""]
            digests = (
                np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)
                >> np.uint64(1)
            ).view(np.int64)
            tokens = np.insert(word_indices, np.cumsum(doc_lengths), len(words))
            is_held_out = batch["held_out"].fill_null(False)
            train_tokens = tokens[
                np.repeat(~is_held_out.to_numpy(zero_copy_only=False), doc_lengths + 1)
            ]
            slice_offsets = (
                np.arange(len(doc_lengths) + 1) * len(digests) // len(doc_lengths)
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(doc_lengths), block_id),
                    "doc_id": batch["doc_id"],
                    "held_out": is_held_out,
                    "tokens": to_binary_array(tokens.astype(np.int32), doc_lengths + 1),
                    "first": slice_offsets[:-1],
                    "digests": to_list_array(digests, np.diff(slice_offsets)),
                    "counts": to_list_array(
                        np.bincount(train_tokens, minlength=len(digests)),
                        np.diff(slice_offsets),
                    ),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        held_out.alias("held_out"),
        text_or_empty().alias("text"),
    )
    schema = (
        f"{_DOCUMENT_SCHEMA}, first bigint, digests array<bigint>, counts array<bigint>"
    )
    return _store_blocks(
        texts.mapInArrow(tokenize, schema), 4 * texts.rdd.getNumPartitions(), staging
    )


def apply_per_block(
    blocks: DataFrame,
    lookup_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the documents and their lookup results by ``block``, and apply ``func`` to each group."""
    grouped_lookups = lookup_df.withColumnRenamed("block", "asker").groupBy("asker")
    return blocks.groupBy("block").cogroup(grouped_lookups).applyInArrow(func, schema)


def build_vocabulary(blocks: DataFrame, staging: StagingArea) -> Vocabulary:
    """Build the vocabulary from the training documents in the output of :func:`tokenize_into_blocks`."""
    with StagingArea(blocks.sparkSession, "word-counts") as temp_staging:
        block_word_counts = blocks.select(
            F.inline(F.arrays_zip("digests", "counts"))
        ).toDF("digest", "count")
        word_counts_df = temp_staging.store(
            block_word_counts.filter("count > 0")
            .groupBy("digest")
            .agg(F.sum("count").alias("count"))
        )
        histogram = (
            word_counts_df.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        counts = WordCounts(*(column.to_numpy() for column in histogram.columns))
        return Vocabulary(
            staging.store(_assign_word_ids(word_counts_df, counts)), counts
        )


def _assign_word_ids(word_counts_df: DataFrame, counts: WordCounts) -> DataFrame:
    """Assign ids by descending count, numbering words with equal counts in separate hash groups."""
    first_ids = word_counts_df.sparkSession.createDataFrame(
        pa.table({"count": counts.counts, "first": counts.first_ids})
    )
    words = word_counts_df.withColumn("group", F.col("digest") % _NUMBERING_GROUPS)
    keys = ["count", "group"]
    group_sizes = (
        words.groupBy(keys)
        .agg(F.count("*").alias("words"))
        .join(F.broadcast(first_ids), "count")
    )
    group_offset = F.coalesce(
        F.sum("words").over(rows_before(["count"], "group")), F.lit(0)
    )
    group_start_ids = group_sizes.select(
        *keys, (F.col("first") + group_offset).alias("start")
    )
    index_in_group = F.row_number().over(Window.partitionBy(keys).orderBy("digest")) - 1
    return words.join(group_start_ids, keys).select(
        "digest", (F.col("start") + index_in_group).alias("id")
    )


def _store_blocks(df: DataFrame, num_blocks: int, staging: StagingArea) -> DataFrame:
    num_buckets = compute_task_count(df.sparkSession, num_blocks, _BLOCKS_PER_BUCKET)
    return staging.store_bucketed(df, "block", min(num_buckets, MAX_BUCKETS))
