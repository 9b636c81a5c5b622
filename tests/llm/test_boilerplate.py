import re
from collections import defaultdict

from tests.llm.support import documents
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from wayfare.llm.boilerplate import remove_boilerplate
from wayfare.llm.jobs import (
    DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
    documents_without_boilerplate,
)

# (input row, expected text, expected number of removed lines) for min_sites=3.
PAGES = [
    ((1, "footer\nfirst\n\nfooter", None, "a"), "first\n", 2),
    ((2, "second\r\n  footer\r\n\ntwo sites", None, "b"), "second\r\n\ntwo sites", 1),
    ((3, "footer", None, "c"), "", 1),
    ((3, "footer", None, "c"), "", 1),
    (
        (3, "another text\nwith that id\nfooter", None, "c"),
        "another text\nwith that id",
        1,
    ),
    ((None, "footer\ntwo sites\n", None, None), "two sites\n", 1),
    (
        (4, "two sites\n" * 50_000 + "footer", None, "a"),
        "\n".join(["two sites"] * 50_000),
        1,
    ),
    ((5, "two sites\nFooter", None, ""), "two sites\nFooter", 0),
    ((6, None, None, "a"), None, 0),
    ((7, "", None, "b"), "", 0),
]


def test_removes_lines_by_distinct_site_count_not_frequency(spark, capsys):
    column_names = ["line", "text_hash", "line_nos", "site", "doc", "`a.b`"]
    conflicting_cols = [
        f"{value} AS {name}"
        for value, name in enumerate([*column_names, "removed_lines"], 1)
    ]
    cleaned = remove_boilerplate(
        documents(spark, [row for row, *_ in PAGES]).selectExpr("*", *conflicting_cols),
        min_sites=3,
    )
    actual = collect_sorted_rows(
        cleaned, "doc_id", "text", "removed_lines", *column_names
    )
    assert sorted(actual, key=str) == sorted(
        ((row[0], *expected, 1, 2, 3, 4, 5, 6) for row, *expected in PAGES), key=str
    )
    cleaned.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_keep_first_preserves_boilerplate_in_first_document(spark):
    rows = [
        (None, "story", None, "a"),
        (5, "story\nend", None, "b"),
        (9, "story\nend", None, "c"),
    ]
    cleaned = remove_boilerplate(documents(spark, rows), min_sites=2, keep_first=True)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (5, "story\nend"),
        (9, ""),
        (None, ""),
    ]


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [50, *range(390, 411), 1500]
    rows = [
        (site, "\n".join(str(n) for n in site_counts if site < n), None, f"s{site}")
        for site in range(1500)
    ]
    cleaned = remove_boilerplate(documents(spark, rows), min_sites=400, sketch_bits=8)
    assert collect_sorted_rows(cleaned.where("doc_id = 0"), "text") == [
        ("\n".join(str(n) for n in site_counts if n < 400),)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []


def test_job_matches_exact_sql_reference(spark, corpus):
    expected = run_sql(DOCUMENTS_WITHOUT_BOILERPLATE_SQL, corpus)
    assert any(expected["removed_lines"].to_pylist())
    assert_same_rows(documents_without_boilerplate(spark, corpus), expected)


def test_job_matches_python_reference(spark, corpus):
    pages = collect_sorted_rows(
        spark.read.parquet(f"{corpus}/documents.parquet"), "doc_id", "text", "source"
    )
    sites_by_line = defaultdict(set)
    for _, text, source in pages:
        for line in filter(None, map(str.strip, text.split("\n"))):
            sites_by_line[line].add(source)
    expected = []
    for doc_id, text, _ in pages:
        content_lines = [
            line for line in text.split("\n") if len(sites_by_line[line.strip()]) < 8
        ]
        expected.append(
            (
                doc_id,
                "\n".join(content_lines),
                text.count("\n") + 1 - len(content_lines),
            )
        )
    assert collect_sorted_rows(documents_without_boilerplate(spark, corpus)) == expected
