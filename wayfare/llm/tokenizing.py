"""Tokenize documents into runs of token ids, using a vocabulary file from the `tokenizers` library."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wayfare.llm.batches import SLICE_BYTES, cache_per_worker, slice_by_text_bytes
from wayfare.llm.fragments import FragmentEncoder

_SPACE, _NEWLINE = b" \n"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# UTF-8 lead byte of the accented Latin-1 letters, shared by the multiplication (0x97) and division (0xB7) signs.
_LATIN_1_LEAD, _LATIN_1_SIGNS = 0xC3, 0xB7
# Every sequence of three of these must produce the same ids whether encoded whole or in fragments.
_PROBE_PARTS = ("Word", " ", "\n", ".", "-", "'s", "\xe9", "e\u0301", "42", "\xa0")
# The Latin, Greek and Cyrillic blocks.
_COMMON_CODE_POINTS = range(0x530)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Mark where word-based tokenizers always split: at whitespace after a word and at punctuation after a letter."""
    starts_word = np.append(data > _SPACE, False)
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        starts_word[:-1] &= data != lead_byte
    before, after = data[:-1], data[1:]
    follows_word = (before > _SPACE) & (before < 0x80)
    # A two-byte character can only be whitespace if its lead byte is 0xC2.
    follows_word[1:] |= (data[:-2] > _UNICODE_SPACE_LEAD_BYTES[0]) & (data[:-2] < 0xE0)
    follows_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    follows_letter[1:] |= (data[:-2] == _LATIN_1_LEAD) & (
        before[1:] | 0x20 != _LATIN_1_SIGNS
    )
    is_boundary = follows_word & ((after == _SPACE) | (after == _NEWLINE))
    is_boundary[1:] |= is_boundary[:-1] & (before[1:] == _NEWLINE) & starts_word[2:-1]
    return is_boundary | follows_letter & (after > _SPACE) & (after <= ord(".")) & (
        after != ord("'")
    )


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from common letters and the leading space to their normalized, pre-tokenized forms."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    forms = {
        ch: "".join(pre_tokenize(ch))
        for ch in map(chr, _COMMON_CODE_POINTS)
        if ch.isalpha()
    }
    char_map = {
        ch: form
        for ch, form in forms.items()
        if pre_tokenize(f"a{ch}a") == [forms["a"] + form + forms["a"]]
    }
    return str.maketrans(
        {**char_map, " ": "".join(pre_tokenize(" a")).removesuffix(forms["a"])}
    )


def load_encoder(definition: str) -> FragmentEncoder:
    """Load an encoder that matches `Tokenizer.encode(text, add_special_tokens=False)` without padding or truncation.

    Plain words go directly to the tokenizer's model, which is four times as fast as the full pipeline.
    Falls back to encoding whole texts if a probe shows that the tokenizer uses context across words or letters.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    char_map = _build_char_mapping(tokenizer)
    tokenize_word = tokenizer.model.tokenize
    is_plain_word = re.compile(f" ?[a{''.join(map(chr, char_map)).strip()}]+").fullmatch

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return list(map(encode, texts))

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            (
                [token.id for token in tokenize_word(word.translate(char_map))]
                if is_plain_word(word)
                else encode(word)
            )
            for word in words
        ]

    added_token_texts = [
        f"a {tok.content} b.\n{tok.content}\nc"
        for tok in tokenizer.get_added_tokens_decoder().values()
    ]
    probe_texts = [*map("".join, product(_PROBE_PARTS, repeat=3)), *added_token_texts]
    word_encoder = FragmentEncoder(word_cuts, encode_words)
    if word_encoder.encode(pa.array(probe_texts)).to_pylist() == encode_texts(
        probe_texts
    ):
        return word_encoder
    return FragmentEncoder(lambda data: np.zeros(len(data[1:]), bool), encode_texts)


@dataclass(frozen=True)
class TokenRun:
    """Concatenated token ids of consecutive documents; `offsets` holds each document's start, then the total length."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def make_batch_tokenizer(
    spark: SparkSession, tokenizer_path: str, end_id: int, run_bytes: int = SLICE_BYTES
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[TokenRun]]:
    """Return an executor-side function that tokenizes batches of `doc_id` and `text` into `TokenRun`s.

    Each run covers up to about `run_bytes` of text. Every document ends with `end_id`, and null text is
    treated as empty. The tokenizer file only needs to exist on the driver.
    """
    get_encoder = cache_per_worker(
        spark, load_encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenRun]:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], run_bytes):
                encoded = get_encoder().encode(batch["text"][row_slice])
                offsets = encoded.offsets.to_numpy()
                token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
                yield TokenRun(
                    batch["doc_id"][row_slice],
                    token_ids,
                    offsets + np.arange(len(offsets)),
                )

    return tokenize
