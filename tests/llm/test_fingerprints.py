import re
from hashlib import sha256
from math import isqrt
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_DOCS, documents, generate_words
from wayfare.llm.fingerprints import (
    LANES,
    compare_versions,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    with_fingerprints,
)

ZERO_FINGERPRINT = "0" * 8 * LANES
VERSIONS_SCHEMA = "doc_id bigint, text string, edited_text string, next_text string"


def compute_fingerprints(spark, *texts):
    return [
        row.fingerprint
        for row in with_fingerprints(
            documents(spark, [(0, text) for text in texts])
        ).collect()
    ]


def test_fingerprint_ignores_paragraph_order_and_blank_lines_but_not_content_or_repeats(
    spark,
):
    original, reordered, *variants = compute_fingerprints(
        spark, "a\nb c", " b c\r\n\na\n", "a\nc b", "a\nb c\na", "a", "a b c"
    )
    assert original == reordered and len({original, *variants}) == 5
    assert compute_fingerprints(spark, None, "", " \n\t") == [ZERO_FINGERPRINT] * 3


def test_fingerprint_updates_incrementally_on_paragraph_insert_and_delete(spark):
    base_fingerprint = fingerprint(F.lit("a\nb\nb"))
    paragraphs = F.lit("b\nc")
    checks = [
        insert_paragraphs(base_fingerprint, paragraphs)
        == fingerprint(F.lit("c\nb\nb\nb\na")),
        delete_paragraphs(base_fingerprint, F.lit("b")) == fingerprint(F.lit("b\na")),
        delete_paragraphs(base_fingerprint, F.lit("b\na\nb")) == ZERO_FINGERPRINT,
        # Lanes at the 32-bit limits wrap around on insert and are restored on delete.
        *(
            delete_paragraphs(
                insert_paragraphs(F.lit(lane * LANES), paragraphs), paragraphs
            )
            == lane * LANES
            for lane in ("7fffffff", "80000000", "ffffffff")
        ),
    ]
    assert tuple(spark.range(1).select(*checks).first()) == (True,) * len(checks)


def test_similarity_approximates_text_overlap(spark):
    def make_text(*seeds):
        return "\n".join(" ".join(generate_words(seed, 30)) for seed in seeds)

    rows = [
        (
            n,
            make_text(*range(n, n + 8)),
            make_text(*range(n + 2, n + 10)),
            make_text(n + 10),
        )
        for n in range(0, 800, 20)
    ]
    comparisons = compare_versions(
        spark.createDataFrame(rows, VERSIONS_SCHEMA)
    ).collect()
    assert mean(row.near_edited for row in comparisons) == pytest.approx(
        6 / 10, abs=0.05
    )
    assert all(0 <= row.near_next < 0.2 < row.near_edited < 1 for row in comparisons)


def test_compares_edge_case_rows_without_python_udfs_or_shuffles(spark, capsys):
    rows = [
        (doc_id, text, text, None)
        for doc_id, text in [*EDGE_CASE_DOCS, (1, "line\n" * 20_000)]
    ]
    versions = spark.createDataFrame(rows, VERSIONS_SCHEMA).selectExpr(
        "*", "1 AS fingerprint", "2 AS n_chars"
    )
    comparisons = compare_versions(versions)
    for row, (doc_id, text, *_) in zip(comparisons.collect(), rows, strict=True):
        assert (row.doc_id, row.n_chars, row.near_edited) == (
            doc_id,
            len(text or ""),
            1,
        )
        assert row.fingerprint == row.edited_fingerprint and row.near_next == (
            row.fingerprint == ZERO_FINGERPRINT
        )
    comparisons.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    assert compare_versions(spark.createDataFrame([], VERSIONS_SCHEMA)).collect() == []


def summed_vectors(text):
    """Compute the reference fingerprint as a weighted sum of paragraph hash vectors.

    Spark's `xxhash64` hashes its arguments in order, seeding each with the previous hash, starting from 42.
    """
    seeds = [xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(LANES)]
    total = np.zeros(LANES, np.int64)
    for paragraph in filter(
        None, (line.strip() for line in (text or "").encode().split(b"\n"))
    ):
        hashes = np.array(
            [xxh64_intdigest(sha256(paragraph).digest(), seed) for seed in seeds],
            np.uint64,
        )
        total += (hashes.view(np.int64) >> 52) * (isqrt(len(paragraph)) | 1)
    return total


def test_corpus_fingerprints_and_similarities_match_numpy_reference(
    spark, corpus_texts
):
    texts = [*corpus_texts.values(), *(text or "" for _, text in EDGE_CASE_DOCS)]
    rows = [
        (i, text, text[: len(text) * 3 // 4], texts[i - 1])
        for i, text in enumerate(texts)
    ]
    for (_, *versions), actual in zip(
        rows,
        sorted(
            compare_versions(spark.createDataFrame(rows, VERSIONS_SCHEMA)).collect()
        ),
    ):
        base_vec, edited_vec, next_vec = map(summed_vectors, versions)
        assert actual[3:5] == tuple(
            vec.astype(">u4").tobytes().hex() for vec in (base_vec, edited_vec)
        )
        for other_vec, similarity in (
            (edited_vec, actual.near_edited),
            (next_vec, actual.near_next),
        ):
            overlap = max(base_vec @ other_vec, 0)
            squared_distance = (base_vec - other_vec) @ (base_vec - other_vec)
            assert similarity == pytest.approx(
                overlap / (overlap + squared_distance) if squared_distance else 1
            )
