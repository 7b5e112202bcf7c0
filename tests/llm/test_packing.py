"""Tests that sequence packing preserves every token and respects all capacity limits."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    make_doc_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm import packing, queries
from tillwatch.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)


def reference_pieces(
    rows: list[tuple], tokenizer_path: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [
            ids[start : start + max_length] for start in range(0, len(ids), max_length)
        ]
        pieces += [
            (doc_id, i, i * max_length, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
    return pieces


def validate_and_group_sequences(rows: list) -> list[list[int]]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    return list(sequences.values())


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_token_ids_match_tokenizer_output(spark, monkeypatch, tokenizer):
    monkeypatch.setattr(packing, "_PORTION_BYTES", 500)
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 100)
    rng = random.Random(10)
    path = f"{os.environ['TOKENIZER_DIR']}/{tokenizer}"
    tokenizer_edge_cases = [
        "it 's don't 12,5",
        "e ́é ΟΔΟΣ Σ İ",
        "a<|endoftext|>b <|startoftext|>",
        "a " * 63,
        "a " * 64,
    ]
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            *tokenizer_edge_cases,
            generate_text(rng, 20_000),
            *(generate_text(rng, 30) for _ in range(60)),
        ]
    )
    rows += [rows[4], (None, "no id")]
    packed_df = pack_pieces(
        tokenize_and_split(with_conflicting_columns(create_df(spark, rows)), path, 64),
        SequenceCapacity(64),
        shard_size=200,
    )
    expected = reference_pieces(rows, path, 64)
    result = packed_df.collect()
    assert Counter(row[:5] for row in result) == Counter(expected)
    assert max(map(sum, validate_and_group_sequences(result))) <= 64
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in result
    )


def test_respects_capacity_limits_and_packs_edge_case_pieces(spark):
    rng = random.Random(11)
    rows = make_doc_rows(
        [*(rng.choice([1, 2, 30, 45, 60]) for _ in range(500)), None, 0, 90, 500]
    )
    pieces = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, length int")
    )
    capacity = SequenceCapacity(100, 4, attention=0.4)
    result = pack_pieces(pieces, capacity).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    for lengths in validate_and_group_sequences(result):
        within_capacity = (
            sum(lengths) <= 100
            and len(lengths) <= 4
            and sum(length**2 for length in lengths) <= 4000
        )
        assert within_capacity or lengths in ([90], [500])
    assert (
        pack_pieces(pieces.limit(0)).count()
        == queries.pack_documents(create_df(spark, [])).count()
        == 0
    )


def test_capacity_weights_determine_best_fit_sequence():
    lengths = np.array([30, 20, 10, 70, 5])
    assert pack_best_fit(lengths, SequenceCapacity(100, 8, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 0, 0, 1, 1]
    assert pack_best_fit(lengths, SequenceCapacity(100, 8, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 0, 0, 1, 0]


def test_query_achieves_high_packing_efficiency(spark, small_data):
    rows = queries.read_documents(spark, small_data).select("doc_id", "text").collect()
    pieces = reference_pieces(
        rows, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 2048
    )
    result = queries.packed_sequences(spark, small_data).collect()
    assert sorted(row[:5] for row in result) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    sequence_lengths = list(map(sum, validate_and_group_sequences(result)))
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) >= 0.99 * 2048 * len(
        sequence_lengths
    )
