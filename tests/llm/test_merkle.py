"""Tests for Merkle manifests and proofs. All documents and modifications are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_DOCS
from tests.support import collect_sorted_rows, run_concurrently
from wayfare.llm.jobs import audit_documents, write_manifest
from wayfare.llm.merkle import (
    audit_copy,
    build_manifest,
    fold_proof,
    open_manifest,
    find_unlisted_rows,
)
from wayfare.storage import MissingInputError

PROOF_COLUMNS = (
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "siblings",
    "folded_root",
    "verified",
)
CONFLICTING_COLUMNS = [
    "1 AS leaf",
    "2 AS tree",
    "3 AS position",
    "4 AS root",
    "5 AS copy",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_reference_tree(nodes):
    """Return the Merkle root and each leaf's proof path as (left siblings, right siblings) per level."""
    paths, width = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            pos = leaf_index // width
            path.append(
                (
                    "".join(nodes[pos - pos % 16 : pos]),
                    "".join(nodes[pos + 1 : pos - pos % 16 + 16]),
                )
            )
        nodes, width = [
            digest("".join(nodes[pos : pos + 16])) for pos in range(0, len(nodes), 16)
        ], width * 16
    return nodes[0], paths


def brute_force_proofs(rows, tamper=lambda row: row):
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_source[row[3] is not None, (row[3] or "").encode()].append(row)
    source_groups = [
        rows_by_source[source_key] for source_key in sorted(rows_by_source)
    ]
    trees = [
        build_reference_tree(list(map(leaf_of, source_rows)))
        for source_rows in source_groups
    ]
    root, top_paths = build_reference_tree([subroot for subroot, _ in trees])
    proofs = []
    for source_rows, (subroot, paths), top_path in zip(source_groups, trees, top_paths):
        for row, path in zip(source_rows, paths):
            node = leaf_of(tamper(row))
            for left, right in path + top_path:
                node = digest(left + node + right)
            siblings = "".join(left + right for left, right in path + top_path)
            proofs.append(
                (row[0], leaf_of(row), subroot, root, siblings, node, node == root)
            )
    return sorted(proofs, key=lambda row: [(value is None, value) for value in row])


def make_multi_source_rows():
    """Build rows with source sizes near powers of 16 and enough sources for a two-level top tree."""
    sizes = {
        None: 17,
        "": 1,
        "a": 16,
        "B": 15,
        "\xe9": 256,
        "～": 257,
        "\U0001f600": 33,
        "hot": 530,
    }
    sizes |= {f"small{i}": i % 3 + 1 for i in range(9)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 7919 % 2003 - 900, f"Text {i}", "en", source, 6)
        for i, source in enumerate(sources)
    ]
    return rows + [
        (doc_id and doc_id + 5000, text, None, "a", None)
        for doc_id, text in EDGE_CASE_DOCS
    ]


def tampered(row):
    return (
        (row[0], f"{row[1]}!", *row[2:]) if row[0] is None or row[0] % 5 == 4 else row
    )


@pytest.fixture(scope="module")
def outcomes(spark, slicing_spark):
    def run_audit(session, rows, levels):
        docs, tampered_docs = (
            session.createDataFrame(data, DOCUMENTS_SCHEMA)
            for data in (rows, list(map(tampered, rows)))
        )
        manifest = build_manifest(
            docs.selectExpr("*", *CONFLICTING_COLUMNS), superblock_levels=levels
        )
        proofs = audit_copy(
            manifest, tampered_docs.selectExpr("*", *CONFLICTING_COLUMNS)
        )
        return collect_sorted_rows(
            proofs, *PROOF_COLUMNS, fold_proof(proofs.leaf) == proofs.root
        )

    cases = {
        "low superblocks": (spark, make_multi_source_rows(), 1),
        "a sliced source": (slicing_spark, make_multi_source_rows(), 2),
        "one superblock each": (spark, make_multi_source_rows(), 3),
        "one row": (spark, [(4, "alone", "en", "a", 5)], 3),
        "no rows": (spark, [], 3),
    }
    return cases, run_concurrently(lambda name: run_audit(*cases[name]), cases)


@pytest.mark.parametrize(
    "case", ["low superblocks", "a sliced source", "one superblock each", "one row"]
)
def test_proofs_match_reference_tree_and_verify_without_manifest(outcomes, case):
    cases, futures = outcomes
    assert futures[case].result() == [
        (*proof, True) for proof in brute_force_proofs(cases[case][1], tampered)
    ]


def test_empty_input_returns_no_proofs(outcomes):
    assert outcomes[1]["no rows"].result() == []


def test_distinguishes_missing_modified_and_added_rows_including_duplicate_ids(spark):
    original_rows = [
        (doc_id, text, "en", "a", 1)
        for doc_id, text in [(1, "kept"), (1, "altered"), (2, "lost"), (3, "")]
    ]
    changed_rows = [
        (1, "ALTERED", "en", "a", 1),
        (3, None, "en", "a", 1),
        (4, "added", "en", "a", 1),
    ]
    manifest = build_manifest(spark.createDataFrame(original_rows, DOCUMENTS_SCHEMA))
    tampered_docs = spark.createDataFrame(
        [original_rows[0], *changed_rows], DOCUMENTS_SCHEMA
    )
    status_by_leaf = {
        row.leaf: (row.verified, row.folded_root is None)
        for row in audit_copy(manifest, tampered_docs).collect()
    }
    assert [status_by_leaf[leaf_of(row)] for row in original_rows] == [
        (True, False),
        (False, False),
        (False, True),
        (False, False),
    ]
    assert collect_sorted_rows(find_unlisted_rows(manifest, tampered_docs)) == [
        (row[0], leaf_of(row)) for row in changed_rows
    ]


def test_jobs_write_manifest_once_and_verify_corpus(spark, corpus, tmp_path):
    manifest_dir = str(tmp_path / "manifest")
    with pytest.raises(MissingInputError):
        open_manifest(spark, manifest_dir)
    expected = brute_force_proofs(
        [
            tuple(row.values())
            for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
        ]
    )
    assert collect_sorted_rows(write_manifest(spark, corpus, manifest_dir)) == [
        (expected[0][3], len(expected))
    ]
    assert (
        collect_sorted_rows(
            audit_documents(spark, corpus, manifest_dir), *PROOF_COLUMNS
        )
        == expected
    )
    with pytest.raises(Exception, match="already exists"):
        write_manifest(spark, corpus, manifest_dir)
