"""Extract a fixed-length feature vector from each passage of a text, for use as classifier input."""

import string
import zlib

import numpy as np

PASSAGE_WORDS = 64
_WORD_BUCKETS = 32
# Byte histogram bins: these character classes, one bin per punctuation mark, and a final bin for all other bytes.
_BYTE_GROUPS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    "\n",
    " ",
    *string.punctuation,
)
_GROUP_OF_BYTE = np.array(
    [
        [chr(code) in group for group in (*_BYTE_GROUPS, chr(code))].index(True)
        for code in range(256)
    ]
)
_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])
NUM_FEATURES = len(_BYTE_GROUPS) + 1 + _WORD_BUCKETS + 5


def extract_passage_features(text: bytes) -> np.ndarray:
    """Return one row of :data:`NUM_FEATURES` features per passage, each roughly in the range [0, 1].

    The whole text is split evenly into passages of up to :data:`PASSAGE_WORDS` words. Features cover byte and hashed
    word frequencies, repetition within the passage and across the text, and word and passage length. Text with no
    words returns a single row of zeros.
    """
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    if not len(word_hashes):
        return np.zeros((1, NUM_FEATURES), np.float32)
    num_passages = -(-len(word_hashes) // PASSAGE_WORDS)
    passage_ids = np.arange(len(word_hashes)) * num_passages // len(word_hashes)
    word_counts = np.bincount(passage_ids)

    codes = np.frombuffer(text, np.uint8)
    word_starts = np.flatnonzero(np.diff(_IS_SPACE[codes], prepend=True))[::2]
    byte_sizes = np.diff(
        word_starts[np.cumsum(word_counts)[:-1]], prepend=0, append=len(codes)
    )

    def histogram(row_ids: np.ndarray, bins: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            row_ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    def word_fraction(row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, minlength=num_passages) / word_counts

    passage_word_keys = np.sort(passage_ids << 32 | word_hashes)
    trigrams = (
        word_hashes[:-2] * 1_000_003 + word_hashes[1:-1]
    ) * 1_000_003 + word_hashes[2:]
    order = np.argsort(trigrams, kind="stable")
    byte_counts = histogram(
        np.repeat(np.arange(num_passages), byte_sizes),
        _GROUP_OF_BYTE[codes],
        len(_BYTE_GROUPS) + 1,
    )
    features = [
        np.sqrt(byte_counts / byte_sizes[:, None]),
        histogram(passage_ids, word_hashes % _WORD_BUCKETS, _WORD_BUCKETS)
        / word_counts[:, None],
        word_fraction(
            passage_word_keys[1:][passage_word_keys[1:] == passage_word_keys[:-1]] >> 32
        ),
        word_fraction(passage_ids[1:][word_hashes[1:] == word_hashes[:-1]]),
        word_fraction(
            passage_ids[order[1:][trigrams[order[1:]] == trigrams[order[:-1]]]]
        ),
        np.log(byte_sizes / word_counts) / 4,
        word_counts / PASSAGE_WORDS,
    ]
    return np.column_stack(features).astype(np.float32)
