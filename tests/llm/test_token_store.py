import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_words,
    deterministic_settings,
)
from wayfare.llm.grammar import Grammar, compress
from wayfare.llm.jobs import stored_token_checksums
from wayfare.llm.token_store import read_token_store, write_token_store
from wayfare.llm.tokenizing import vocabulary_path

VOCABULARY_PATH = vocabulary_path("word_bpe_49k.json")


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40)),
        max_size=8,
    ),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(runs, data):
    ids = np.array(
        [
            70_000,
            *(
                token_id
                for phrase, repeat_count in runs
                for token_id in phrase * repeat_count
            ),
        ]
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()


def test_nested_rules_compress_repeated_sequence():
    ids = np.tile(np.random.default_rng(0).integers(50_000, size=200), 300)
    grammar = compress(ids)
    assert len(grammar.sequence) < len(ids) / 50 and grammar.lengths.max() >= 64
    assert len(np.unique(grammar.rules, axis=0)) == len(grammar.rules)


def test_large_alphabet_uses_four_byte_symbols():
    ids = np.concatenate([np.arange(70_000), np.tile([69_999, 1, 2], 5000)])
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    assert grammar.sequence.itemsize == 4 and len(grammar.rules) > 0
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def read_stored_tokens(spark, path, doc_id_range=None):
    rows = sorted(
        read_token_store(spark, path, doc_id_range).collect(), key=lambda row: row.start
    )
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


def test_store_preserves_rows_and_order_across_shards_and_files(
    slicing_spark, tmp_path
):
    rows = [
        *EDGE_CASE_DOCS,
        *((1000 - seed, " ".join(generate_words(seed, 40))) for seed in range(200)),
    ]
    path = str(tmp_path / "store")
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    docs_df = documents(slicing_spark, rows).selectExpr(
        "*", "'clash' AS start", "'clash' AS part"
    )
    write_token_store(docs_df, path, VOCABULARY_PATH, end_id=2, shard_bytes=3000)

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    assert read_stored_tokens(slicing_spark, path) == expected
    for min_id, max_id in ((-4, 3), (850, 920), (12, 13)):
        expected_in_range = [row for row in expected[1:] if min_id <= row[0] <= max_id]
        assert (
            read_stored_tokens(slicing_spark, path, (min_id, max_id))
            == expected_in_range
        )
    parts = pq.read_table(f"{path}/shards")["part"]
    assert len(parts) > len(parts.unique()) > 1


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), VOCABULARY_PATH, end_id=2)
    assert read_stored_tokens(spark, str(tmp_path)) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, [(1, "a")]), str(tmp_path), VOCABULARY_PATH, end_id=2
        )


def test_job_checksums_match_reference_tokenizer(spark, corpus, corpus_texts):
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    expected = []
    start = 0
    for doc_id, text in corpus_texts.items():
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, stored_token_checksums(spark, corpus).collect())) == expected
    )
