import zlib
from collections import defaultdict
from itertools import accumulate
from math import ceil

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_words,
    deterministic_settings,
)
from wayfare.llm.jobs import pack_for_training, packed_pieces
from wayfare.llm.packing import (
    balance,
    difference,
    pack_documents,
    explode_pieces,
    plan_windows,
)
from wayfare.llm.tokenizing import vocabulary_path

VOCABULARY_PATH = vocabulary_path("byte_bpe_50k.json")


@pytest.mark.parametrize(
    "windows, sums", [(2, [14, 16]), (3, [8, 11, 11]), (1, [30]), (9, [4, 5, 6, 7, 8])]
)
def test_differencing_matches_known_partitions(windows, sums):
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], windows)) == sums


def reference_largest_differencing(sizes, num_windows):
    partitions = [
        (item, [0] * (num_windows - 1) + [size]) for item, size in enumerate(sizes)
    ]
    while len(partitions) > 1:
        (label, left), (_, right), *partitions = sorted(
            partitions, key=lambda p: (p[1][0] - p[1][-1], p[0])
        )
        partitions.append((label, sorted(map(sum, zip(left, reversed(right))))))
    return [load for load in partitions[0][1] if load]


@deterministic_settings
@given(st.lists(st.integers(1, 60), min_size=1, max_size=30), st.integers(2, 9))
def test_heap_based_differencing_matches_reference(sizes, num_windows):
    windows = difference(sizes, num_windows)
    assert sorted(load for load, _ in windows) == reference_largest_differencing(
        sizes, num_windows
    )
    assert all(load == sum(sizes[item] for item in items) for load, items in windows)


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(balance([8, 7, 6, 5, 4], 16, most_windows=9)) == 2
    assert len(balance([8, 7, 6, 5, 4], 15, most_windows=9)) == 3
    assert balance([8, 7, 6, 5, 4], 15, most_windows=2) is None


def test_remainders_are_not_split_when_they_fit():
    windows = plan_windows([16, 4, 7, 3], 10, max_padding=0)
    assert sorted(windows) == [
        [(0, 0, 10)],
        [(0, 10, 6), (1, 0, 4)],
        [(2, 0, 7), (3, 0, 3)],
    ]


@deterministic_settings
@given(
    st.lists(st.integers(1, 200), max_size=40),
    st.integers(1, 64),
    st.sampled_from([0, 0.01, 0.5]),
)
def test_plan_assigns_each_token_once_within_capacity_and_padding_limits(
    doc_lengths, capacity, max_padding
):
    windows = plan_windows(doc_lengths, capacity, max_padding)
    assigned = [
        (doc, start + pos)
        for window in windows
        for doc, start, length in window
        for pos in range(length)
    ]
    assert sorted(assigned) == [
        (doc, pos) for doc, length in enumerate(doc_lengths) for pos in range(length)
    ]
    assert all(
        0 < sum(length for *_, length in window) <= capacity for window in windows
    )
    assert len(windows) <= ceil(sum(doc_lengths) / (capacity * (1 - max_padding)))


def sequence_lengths(pieces):
    """Yield the length of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        yield total


def test_packing_preserves_all_tokens_of_edge_case_docs(spark):
    rows = [
        *EDGE_CASE_DOCS,
        *((100 + i, " ".join(generate_words(i, i))) for i in range(60)),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "'clash' AS ids", "'clash' AS sequence_id"
    )
    pieces = explode_pieces(
        pack_documents(
            docs_df, VOCABULARY_PATH, end_id=0, capacity=128, group_bytes=5000
        )
    ).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    expected = [
        (str(doc_id), pos, id_)
        for doc_id, text in rows
        for pos, id_ in enumerate(tokenizer.encode(text or "").ids + [0])
    ]
    actual = [
        (str(piece.doc_id), pos, id_)
        for piece in pieces
        for pos, id_ in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ]
    assert sorted(actual) == sorted(expected)
    assert max(sequence_lengths(pieces)) == 128


@pytest.mark.parametrize(
    "text, ids", [("a a", [64, 257, *[50_256] * 6]), ("a", [64, 50_256])]
)
def test_sequence_is_padded_with_end_id_unless_length_is_power_of_two(spark, text, ids):
    (sequence,) = pack_documents(
        documents(spark, [(1, text)]), VOCABULARY_PATH, end_id=50_256, capacity=8
    ).collect()
    assert (sequence.n_tokens, np.frombuffer(sequence.ids, "<u4").tolist()) == (
        len(text.split()) + 1,
        ids,
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        explode_pieces(
            pack_documents(documents(spark, []), VOCABULARY_PATH, end_id=0)
        ).collect()
        == []
    )


@pytest.mark.parametrize("partitions", [None, 64])
def test_job_limits_padding_and_matches_reference_ids_regardless_of_partitioning(
    spark, corpus, corpus_texts, partitions
):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    pieces = (
        pack_for_training(docs_df.repartition(partitions))
        if partitions
        else packed_pieces(spark, corpus)
    ).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    ids_by_doc = {
        doc_id: np.array(tokenizer.encode(text).ids + [0], "<u4")
        for doc_id, text in corpus_texts.items()
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    lengths = list(sequence_lengths(pieces))
    assert max(lengths) == 1024 and sum(map(len, ids_by_doc.values())) == sum(
        lengths
    ) > 0.988 * 1024 * len(lengths)
