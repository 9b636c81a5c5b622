from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import edge_case_texts, generate_words, deterministic_settings
from wayfare.llm.fragments import FragmentEncoder
from wayfare.llm.tokenizing import load_encoder, vocabulary_path, word_cuts


@cache
def both_encoders(name):
    tokenizer_json = Path(vocabulary_path(name)).read_text(encoding="utf-8")
    return load_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@deterministic_settings
@given(st.lists(st.none() | edge_case_texts, min_size=1, max_size=5))
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = both_encoders(name)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_unsupported_tokenizer_falls_back_to_full_text_without_truncation():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One, two.\nThree four"
    expected = tokenizer.encode(text).ids
    tokenizer.enable_truncation(2)
    assert load_encoder(tokenizer.to_str()).encode(pa.array([text])).to_pylist() == [
        expected
    ]


def test_full_cache_retains_early_fragments_and_encodes_correctly():
    cache_misses = []

    def encode_code_points(fragments):
        cache_misses.extend(fragments)
        return [list(map(ord, fragment)) for fragment in fragments]

    encoder = FragmentEncoder(word_cuts, encode_code_points, cache_bytes=2000)
    for seed in range(5):
        text = " ".join(["common", *generate_words(seed, 100)])
        assert encoder.encode(pa.array(["skipped", text])[1:]).to_pylist() == [
            list(map(ord, text))
        ]
    assert cache_misses.count("common") == 1
