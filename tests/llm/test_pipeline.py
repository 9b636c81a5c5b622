"""Corpus pipeline tests. The documents and card number are synthetic."""

import os
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_words
from tests.support import collect_sorted_rows, run_concurrently
from wayfare.llm.jobs import near_duplicate_groups
from wayfare.llm.tokenizing import vocabulary_path
from wayfare.session import using_settings
from wayfare.storage import materialize

FOOTER = "All rights reserved."
CARD = "4111111111111111"
STORY = " ".join(generate_words("story", 200))
PAGES = {100 + site: " ".join(generate_words(site + 1, 50)) for site in range(9)}
ROWS = [
    *((doc_id, text, f"own{doc_id}") for doc_id, text in EDGE_CASE_DOCS if doc_id != 5),
    (5, dict(EDGE_CASE_DOCS)[5]),
    *(
        (doc_id, f"{text}\n{FOOTER}", "en", f"site{doc_id}")
        for doc_id, text in PAGES.items()
    ),
    (200, STORY, "en", "a"),
    (201, f"{STORY} more", "en", "b"),
    (202, FOOTER, "en", "a"),
    (203, "12345 67890", "en", "a"),
    (204, f"please pay with {CARD} today", "own204", None),
    (205, "Это написано по-русски"),
]
CONFLICTING_COLUMNS = [
    "1 AS score",
    "2 AS removed_lines",
    "3 AS kept",
    "4 AS pii_spans",
    "5 AS ids",
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    def collect_stage_outputs():
        stage_dfs = [documents(spark, ROWS).selectExpr("*", *CONFLICTING_COLUMNS)]
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
        return [(df.dtypes, df.collect()) for df in stage_dfs]

    def run_pipeline(rows):
        data_dir = tmp_path_factory.mktemp("corpus")
        documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
        return corpus_pipeline.run(spark, str(data_dir)).collect()

    def run_single_stage(name):
        edge_case_df = documents(spark, EDGE_CASE_DOCS).selectExpr(
            "*", *CONFLICTING_COLUMNS
        )
        # The documents on disk reuse some input IDs, but all share one text that differs from the input.
        data_dir = tmp_path_factory.mktemp("unrelated")
        documents(spark, [(doc_id, STORY) for doc_id in (5, 9, 11)]).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        return dict(corpus_pipeline.STAGES)[name](
            spark, edge_case_df, str(data_dir)
        ).collect()

    large_data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    jobs = {
        "packed": lambda: collect_sorted_rows(
            corpus_pipeline.run(spark, large_data_dir).select("doc_id").distinct()
        ),
        "stages": collect_stage_outputs,
        "whole": lambda: run_pipeline(ROWS),
        "empty": lambda: run_pipeline([]),
        "groups": lambda: near_duplicate_groups(spark, large_data_dir).collect(),
        **{name: partial(run_single_stage, name) for name, _ in corpus_pipeline.STAGES},
    }
    return run_concurrently(lambda name: jobs[name](), jobs)


def test_each_stage_drops_expected_rows_and_preserves_schema(outcomes):
    *snapshots, _ = outcomes["stages"].result()
    ids = [{row.doc_id for row in rows} for _, rows in snapshots]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {7, 3, -4, 203, 205},
        {202},
        {201},
        set(),
    ]
    for dtypes, rows in snapshots[1:]:
        assert dtypes == snapshots[0][0]
        assert all(
            row.n_chars == len(row.text) and row[5:] == (1, 2, 3, 4, 5) for row in rows
        )


def test_packed_ids_decode_to_cleaned_texts(outcomes):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    ids_by_doc = defaultdict(list)
    for piece in sorted(outcomes["whole"].result(), key=lambda piece: piece.start):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == {row.doc_id: row.text for row in outcomes["stages"].result()[-2][1]}
    assert {doc_id: texts[doc_id] for doc_id in PAGES} == PAGES | {
        100: f"{PAGES[100]}\n{FOOTER}"
    }
    assert (
        texts[200] == STORY
        and texts[204].startswith("please pay with 4")
        and CARD not in texts[204]
    )


def test_pipeline_handles_empty_corpus(outcomes):
    assert outcomes["empty"].result() == []


@pytest.mark.parametrize(
    "stage, dropped",
    [("language_id", [7, 3, -4]), ("line_dedup", []), ("near_dedup", [9]), ("pii", [])],
)
def test_each_stage_handles_edge_case_docs_in_isolation(outcomes, stage, dropped):
    rows = outcomes[stage].result()
    dropped_rows = Counter((doc_id, dict(EDGE_CASE_DOCS)[doc_id]) for doc_id in dropped)
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_DOCS) - dropped_rows
    assert {row[5:] for row in rows} == {(1, 2, 3, 4, 5)}


def test_packing_in_isolation_emits_first_piece_for_each_edge_case_doc(outcomes):
    first_piece_counts = Counter(
        piece.doc_id for piece in outcomes["packing"].result() if piece.start == 0
    )
    assert first_piece_counts == Counter(doc_id for doc_id, _ in EDGE_CASE_DOCS)


def test_line_dedup_does_not_mask_near_duplicates(outcomes):
    packed_ids = {doc_id for (doc_id,) in outcomes["packed"].result()}
    deduplicated_ids = {row.doc_id for row in outcomes["groups"].result() if row.kept}
    assert packed_ids <= deduplicated_ids and len(packed_ids) >= 0.99 * len(
        deduplicated_ids
    )


def test_language_filter_uses_session_config(spark, corpus):
    with using_settings(spark, {corpus_pipeline.LANGUAGES_SETTING: "de, fr"}):
        filtered_df = corpus_pipeline.filter_languages(
            spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus
        )
    assert {
        language
        for language, count in filtered_df.groupBy("lang").count().collect()
        if count > 5
    } == {"de", "fr"}
