"""Near-duplicate detection with SimHash (Charikar, 2002), linking documents by fingerprint Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwatch.llm.gray_index import FINGERPRINTS_PER_BLOCK, find_near_duplicate_edges
from tillwatch.llm.rows import pack_row, unpack_row, text_or_empty
from tillwatch.llm.staging import StagingArea, materialize
from tillwatch.operators.components import find_connected_components
from tillwatch.operators.joins import salted_lookup_join

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest non-null id in the row's connected component, or null if all of its ids are null.
    Only distinct fingerprints are indexed, so exact duplicates cost the same as one document. Null and empty texts
    have fingerprint zero, which is matched like any other, and a bit with tied votes is 0. Texts are never truncated.
    Duplicate rows are all returned. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    fingerprints = docs.select(
        "doc_id",
        _text_hash(),
        simhash(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    with StagingArea(docs.sparkSession, "simhash") as staging:
        return materialize(
            group_fingerprints(
                staging.store(fingerprints), max_distance, staging, block_size
            ),
            "simhash-groups",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per group from :func:`find_near_duplicate_groups`, choosing the smallest id."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    min_id_rows = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_keys = min_id_rows.groupBy("component_id").agg(
        F.min(F.xxhash64("doc_id", "text_hash")).alias("row_hash")
    )
    canonical_keys = canonical_keys.select(
        F.coalesce("component_id", F.lit(0)).alias("id"), "row_hash"
    )
    packed = pack_row(
        docs,
        id=F.coalesce("doc_id", F.lit(0)),
        row_hash=F.xxhash64("doc_id", _text_hash()),
    )
    row_number = F.row_number().over(
        Window.partitionBy("id", "row_hash").orderBy("row_hash")
    )
    return unpack_row(
        packed.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(canonical_keys, ["id", "row_hash"], "left_semi")
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, staging: StagingArea, block_size: int
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``."""
    member_count = F.count("*").alias("members")
    distinct_fingerprints = staging.store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), member_count
        )
    )
    roots = find_connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints, max_distance, staging, block_size
        )
    ).toDF("fingerprint", "root")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    distinct_fingerprints = staging.store(with_roots)
    components = staging.store(
        distinct_fingerprints.groupBy("root").agg(
            F.min("first_id").alias("component_id"), member_count
        )
    )
    component_lookup = salted_lookup_join(
        distinct_fingerprints.withColumnRenamed("members", "copies"),
        components,
        "root",
        "members",
        "fingerprint",
    )
    component_lookup = staging.store(
        component_lookup.select("fingerprint", "component_id", "copies")
    )
    return salted_lookup_join(
        fingerprints, component_lookup, "fingerprint", size="copies", salt_by="doc_id"
    ).drop("copies")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the text, lowercasing ASCII letters first.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = len(words) - shingle_size + 1
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8").view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")
