from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_DOCS,
    edge_case_texts,
    documents,
    deterministic_settings,
)
from wayfare.llm.jobs import sentencepiece_round_trip
from wayfare.llm.pieces import PieceEncoder, PrefixTable, decode_pieces, encode_pieces
from wayfare.llm.tokenizing import vocabulary_path

MODEL_PATH = vocabulary_path("piece_bpe_32k.model")


@cache
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


@cache
def encoder():
    return PieceEncoder(Path(MODEL_PATH).read_bytes())


def assert_encoding_matches_library(texts):
    assert encoder().encode(
        pa.array(texts, pa.string())
    ).to_pylist() == library().encode(texts)


@deterministic_settings
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_edge_case_text_encoding_matches_sentencepiece(texts):
    assert_encoding_matches_library(texts)


@deterministic_settings
@given(st.lists(st.integers(259, 31_999), min_size=1, max_size=30))
def test_concatenated_pieces_match_sentencepiece_with_and_without_splitting(ids):
    text = "".join(map(library().id_to_piece, ids)).replace("▁", "")
    assert_encoding_matches_library([text])
    assert table().encode(f" {text}x") == library().encode(f"{text}x")


@cache
def table():
    return PrefixTable(library())


def test_full_vocabulary_and_tied_score_runs_match_sentencepiece():
    assert_encoding_matches_library(
        [library().id_to_piece(piece_id) for piece_id in range(len(library()))]
    )
    assert_encoding_matches_library(
        [
            char * count + suffix
            for char in " -a"
            for count in range(70)
            for suffix in ("", "the", "\r")
        ]
    )


def test_edge_case_docs_round_trip_matches_sentencepiece(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS).selectExpr(
        "*", "'clash' AS ids", "7 AS decoded"
    )
    rows = decode_pieces(encode_pieces(docs_df, MODEL_PATH), MODEL_PATH).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_DOCS
    assert [row.ids for row in rows] == [
        library().encode(text or "") for _, text in EDGE_CASE_DOCS
    ]
    assert [row.decoded for row in rows] == [text or "" for _, text in EDGE_CASE_DOCS]
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )


def test_round_trip_plan_has_one_python_eval_node_and_encodes_once(spark, capsys):
    decode_pieces(
        encode_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH
    ).selectExpr("size(ids)", "ids", "decoded").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == plan.count("encode(") == 1


def test_decoding_skips_null_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, *library().encode("the end")],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_pieces(ids_df, MODEL_PATH).collect()] == [
        "",
        "",
        "the end",
    ]


def test_job_id_and_text_digests_match_sentencepiece(spark, corpus, corpus_texts):
    expected = []
    for doc_id, ids in zip(corpus_texts, library().encode(list(corpus_texts.values()))):
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library().decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(map(tuple, sentencepiece_round_trip(spark, corpus).collect()))
        == expected
    )
