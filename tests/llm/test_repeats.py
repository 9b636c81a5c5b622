"""Tests for repeated substring removal. All texts are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_words,
    deterministic_settings,
)
from tests.support import collect_sorted_rows, run_concurrently
from wayfare.llm.jobs import documents_without_repeats
from wayfare.llm.repeats import remove_repeats
from wayfare.llm.stretches import split_into_chunks
from wayfare.llm.suffix_sorting import sort_suffixes

WINDOW = 40
CONFLICTING_COLUMNS = ["1 AS owner", "2 AS spans", "3 AS data", "4 AS kept_bytes"]

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 17, b"ab" * 11]),
    min_size=1,
    max_size=60,
)


def brute_force_repeats(texts, window):
    """Yield the byte spans covered by repeated windows and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    starts_per_text = [range(len(text) - window + 1) for text in texts]
    window_counts = Counter(
        hash(text[pos : pos + window])
        for text, starts in zip(texts, starts_per_text)
        for pos in starts
    )
    for text, starts in zip(texts, starts_per_text):
        covered = np.zeros(len(text), bool)
        for pos in starts:
            if window_counts[hash(text[pos : pos + window])] > 1:
                covered[pos : pos + window] = True
        boundaries = np.flatnonzero(
            np.diff(covered, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~covered].tobytes()


@deterministic_settings
@given(repetitive_bytes, st.integers(17, 60), st.integers(1, 50))
def test_suffix_array_and_ties_match_naive_sort(parts, depth, group_size):
    data = b"".join(parts) + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    suffixes, ties = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, np.bincount(starts // group_size), depth
    )
    keys = [(pos // group_size, data[pos : pos + depth]) for pos in suffixes]
    assert sorted(suffixes) == list(starts) and keys == sorted(keys)
    assert ties.tolist() == [
        key == next_key for key, next_key in pairwise([*keys, None])
    ]


@pytest.mark.parametrize("anchor", [8, 13, 38, 40])
def test_each_window_is_in_one_chunk_with_content_defined_anchor(anchor):
    long_text = " ".join(generate_words(0, 4000)).encode()
    texts = [
        long_text,
        b"a" * 9000,
        long_text[:WINDOW],
        long_text[777:],
        b"abc" * 100,
        long_text[5:46],
    ]
    row_indices, columns = split_into_chunks(pa.array(texts), WINDOW, anchor)
    anchor_by_window, windows = {}, []
    for row_idx, chunk in zip(row_indices, pa.table(columns).to_pylist()):
        assert chunk["size"] < 18 * WINDOW
        for pos in range(chunk["start"], chunk["start"] + chunk["size"] - WINDOW + 1):
            windows.append((row_idx, pos))
            assert (
                anchor_by_window.setdefault(
                    texts[row_idx][pos : pos + WINDOW], chunk["anchor"]
                )
                == chunk["anchor"]
            )
    assert windows == [
        (row_idx, pos)
        for row_idx, text in enumerate(texts)
        for pos in range(len(text) - WINDOW + 1)
    ]


def make_edge_case_rows():
    """Build rows with repeats at or just below the window size, within one text, adjacent, or ending mid-character."""
    rng = random.Random(0)

    def random_text(size):
        return "".join(rng.choices("abcdefgh \n", k=size))

    exact, short, other, repeated, passage, split = map(
        random_text, (WINDOW, WINDOW - 1, WINDOW, 50, 70, WINDOW)
    )
    texts = [
        exact,
        f"1{exact}{other}2",
        f"3{other}4{exact}",
        f"5{short}6",
        f"7{short}8",
        f"{repeated}9{repeated}",
    ]
    texts += [random_text(30) + split[:20], split[20:] + random_text(30), f"0{split}0"]
    texts += [
        "z" * WINDOW,
        "y" * (WINDOW + 1),
        "pq" * 20 + "p",
        "rs" * 21,
        f"{passage}\xe9",
        f"{passage}\xe8",
    ]
    texts += [
        random_text(rng.randrange(60))
        + passage[: rng.choice((30, 70))]
        + random_text(30)
        for _ in range(300)
    ]
    original = random_text(300)
    texts += [
        original[:pos] + "X" + original[pos + 1 :] for pos in range(0, 300, 7)
    ] + [random_text(200)] * 3
    texts += ["".join(rng.choices("mn", (12, 1), k=200)) for _ in range(20)]
    return [
        *EDGE_CASE_DOCS,
        (9, repeated),
        *[(8, random_text(90))] * 2,
        (None, other),
        *enumerate(texts, 100),
    ]


@pytest.fixture(scope="module")
def outcomes(spark, corpus):
    edge_case_df = documents(spark, make_edge_case_rows()).selectExpr(
        "*", *CONFLICTING_COLUMNS
    )
    jobs = {
        "roomy buckets": lambda: remove_repeats(edge_case_df, WINDOW),
        "crowded anchors": lambda: remove_repeats(
            edge_case_df, WINDOW, bucket_bytes=1000
        ),
        "empty": lambda: remove_repeats(documents(spark, [])),
        "corpus": lambda: documents_without_repeats(spark, corpus),
    }
    return run_concurrently(lambda name: collect_sorted_rows(jobs[name]()), jobs)


@pytest.mark.parametrize("case", ["roomy buckets", "crowded anchors"])
def test_edge_cases_match_brute_force_and_preserve_input_columns(outcomes, case):
    rows = outcomes[case].result()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    assert [key for key, _ in groupby(row[5:-2] for row in rows)] == [(1, 2, 3)]
    assert [row[-2:] for row in rows] == list(
        brute_force_repeats([row[1] for row in rows], WINDOW)
    )


def test_empty_input_returns_no_rows(outcomes):
    assert outcomes["empty"].result() == []


def test_rejects_window_too_short_for_anchors(spark):
    with pytest.raises(ValueError, match="at least 32"):
        remove_repeats(documents(spark, []), 31)


def test_job_matches_brute_force(outcomes, corpus_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            corpus_texts.items(), brute_force_repeats(corpus_texts.values(), 400)
        )
    ]
    assert outcomes["corpus"].result() == expected and 0 < sum(
        row[3] > 0 for row in expected
    ) < len(expected)
