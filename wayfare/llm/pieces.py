"""SentencePiece BPE encoding using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's concatenated text returns the same two tokens. Each prefix of a text
therefore has exactly one possible last token. An Aho-Corasick automaton lists the pieces that end at
each position, and the encoder picks the one compatible with the last token of the preceding prefix.
The token ids are then recovered by backtracking through the table.
"""

from collections.abc import Iterator
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wayfare.llm.batches import (
    SLICE_BYTES,
    cache_per_worker,
    slice_by_size,
    slice_by_text_bytes,
)
from wayfare.llm.fragments import FragmentEncoder

# SentencePiece's whitespace marker. It is replaced with a single-byte space in pieces and texts before matching.
_SPACE_MARK = "▁"
_MAX_CACHED_PAIRS = 400_000
_IDS_PER_BATCH = 200_000


class PrefixTable:
    """BPE encoder for normalized text, built from a SentencePiece model."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        }
        self._ids = vocab
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        self._joined_bytes = np.zeros(2**16, bool)
        for piece in {*vocab, *"".join(vocab)}:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        for encoded in map(str.encode, vocab):
            for i in range(1, len(encoded)):
                self._joined_bytes[encoded[i - 1] << 8 | encoded[i]] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: UTF-8 character boundaries whose byte pair occurs in no piece."""
        return ~self._joined_bytes.take(data[:-1].astype(np.uint16) << 8 | data[1:]) & (
            data[1:] >> 6 != 0b10
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids, using byte fallback for out-of-vocabulary characters."""
        last_tokens = [""] * (len(text) + 1)
        pair_cache = self._verdicts
        for end, piece in self._automaton.iter(text):
            if not last_tokens[end + 1]:
                pair = (last_tokens[end + 1 - len(piece)], piece)
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair] = self._compatible(*pair)
                if is_compatible:
                    last_tokens[end + 1] = piece
        reversed_ids, end = [], len(text)
        while end:
            token = last_tokens[end] or text[end - 1]
            if token in self._ids:
                reversed_ids.append(self._ids[token])
            else:
                reversed_ids += [
                    self._model.piece_to_id(f"<0x{byte:02X}>")
                    for byte in reversed(token.encode())
                ]
            end -= len(token)
        return reversed_ids[::-1]

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return a piece's merge history as (next merge score, first symbol, last symbol) for each step."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while not steps or steps[-1][0] > -inf:
                scores = [
                    self._scores.get(symbols[i] + symbols[i + 1], -inf)
                    for i in range(len(symbols) - 1)
                ]
                best_score = max(scores, default=-inf)
                steps.append((best_score, symbols[0], symbols[-1]))
                if best_score > -inf:
                    i = scores.index(best_score)
                    symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[piece] = steps
        return self._histories[piece]

    def _compatible(self, left: str, right: str) -> bool:
        """Check whether BPE produces `right` after `left` (possibly empty) without merging across their boundary.

        Replays both merge histories together. The highest-scoring merge goes first, and ties go to the leftmost.
        """
        right_history = self._history(right)
        if right_history[-1][1] != right or not left:
            return right_history[-1][1] == right
        left_history = self._history(left)
        left_step = 0
        right_step = 0
        while True:
            (left_score, _, left_edge), (right_score, right_edge, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self._scores.get(left_edge + right_edge, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1


class PieceEncoder:
    """Encodes arrays of raw text by applying the model's normalization, then `PrefixTable` to each unseen fragment."""

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        table = PrefixTable(self._model)
        self._fragments = FragmentEncoder(
            table.cuts, lambda fragments: list(map(table.encode, fragments))
        )
        sample_text = (
            self._model.decode(list(range(0, len(self._model), 61))) + "\U0010fffd" * 2
        )
        if self.encode(pa.array([sample_text])).to_pylist() != [
            self._model.encode(sample_text)
        ]:
            raise ValueError(
                "The SentencePiece model must be of the merge type, with byte fallback"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, or an empty list for a null text."""
        normalized = [
            self._model.normalize(text or "").replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return self._fragments.encode(pa.array(normalized, pa.large_string()))


def encode_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "ids"
) -> DataFrame:
    """Tokenize `text_column` and add the token ids as `ids_column`, without BOS or EOS tokens.

    Null and empty texts produce empty arrays, and long texts are not truncated. Merge ties go to the leftmost.
    Rows are processed independently, so duplicates are preserved and empty input gives empty output. An existing
    `ids_column` is overwritten; other columns pass through. The model file is only needed on the driver.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, PieceEncoder, Path(model_path).read_bytes()
    )

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_text_bytes(texts, SLICE_BYTES):
                yield get_encoder().encode(texts[batch_slice])

    return docs.withColumn(ids_column, encode(text_column))


def decode_pieces(
    df: DataFrame,
    model_path: str,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode `ids_column` into `text_column`. Null ids are skipped, and null arrays decode to an empty string.

    An existing `text_column` is overwritten. All rows and other columns are preserved.
    """
    model_bytes = Path(model_path).read_bytes()
    get_model = cache_per_worker(
        df.sparkSession,
        lambda proto: SentencePieceProcessor(model_proto=proto),
        model_bytes,
    )

    # Return the ids along with the text. This UDF is then the only consumer of a column coming
    # directly from `encode_pieces`, so Spark chains both UDFs in one Python worker.
    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(
                batch.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            ):
                rows = [
                    row.values.drop_null().to_numpy().tolist() if row.is_valid else []
                    for row in batch[batch_slice]
                ]
                texts = pa.array(
                    [get_model().decode(row) if row else "" for row in rows],
                    pa.string(),
                )
                yield pa.StructArray.from_arrays(
                    [batch[batch_slice], texts], ["ids", "text"]
                )

    return df.withColumn(ids_column, decode(ids_column)).withColumns(
        {ids_column: F.col(ids_column)["ids"], text_column: F.col(ids_column)["text"]}
    )
