"""Language identification using multinomial naive Bayes over hashed character n-grams.

Letters are lowercased and all other characters are treated as spaces. Training counts the n-grams
of all labelled texts in a single pass. For inference, the log-probability matrix is broadcast and
each task scores its texts as sparse rows of hash bucket indices.

The posterior only compares the trained languages, so it can be near 1 even for text in another language.
The filter therefore also checks a familiarity score: the text's mean log-likelihood per n-gram,
rescaled so that random n-grams score 0 and the language's own training texts score 1.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.batches import sizes_to_offsets, cache_per_worker, slice_by_text_bytes

UNDETERMINED = "und"
# Together with the bucket count, this limits the size of the matrix that is collected and broadcast.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_BLOCK_CHARS = 2**16
_MULTIPLIER = np.uint32(0x9E3779B1)
# N-grams containing only spaces hash to this bucket, which has zero weight.
_BLANK = 0


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with one log-prior and one log-probability column per language, in alphabetical order.

    `familiarities` holds the same columns, rescaled so that a random n-gram scores 0 and the
    language's average n-gram scores 1.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    familiarities: np.ndarray | None


def _letter_codes() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase code point, or 0 for non-letters."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    letters = np.flatnonzero(np.char.isalpha(characters))
    codes = np.zeros(len(characters), np.uint32)
    codes[letters] = np.char.lower(characters[letters]).view("<u4")
    return codes


def _iter_ngram_blocks(
    texts: list[str], codes: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hashed n-grams of the full texts as sparse rows, in blocks of at most `_BLOCK_CHARS` characters.

    Each block is a tuple of the slice of texts it covers, their start offsets in the block, its letter
    codes, and the hash buckets indexed by n-gram length and start position.
    """
    padding = _MAX_NGRAM_LENGTH - 1
    joined = (" " * padding).join(["", *texts, ""])
    offsets = sizes_to_offsets([len(text) + padding for text in texts])
    for start in range(0, offsets[-1], _BLOCK_CHARS):
        letters = codes.take(
            np.frombuffer(
                joined[start : start + _BLOCK_CHARS + padding].encode("utf-32-le"),
                "<u4",
            )
        )
        block_size = len(letters) - padding
        hashes = np.zeros(block_size, np.uint32)
        buckets = np.empty((_MAX_NGRAM_LENGTH, block_size), np.intp)
        for i in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + letters[i : i + block_size] * (2 * i + 1)) * _MULTIPLIER
            buckets[i] = hashes >> (32 - _BUCKET_BITS)
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + block_size),
        )
        yield rows, np.maximum(offsets[rows] - start, 0), letters[:block_size], buckets


def fit_language_model(
    labelled_docs: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full text of every row with non-null `text` and `lang`, without deduplicating rows.

    Raises `ValueError` for more than `MAX_LANGUAGES` distinct labels. With no labels, the model has no languages.
    """
    get_letter_codes = cache_per_worker(labelled_docs.sparkSession, _letter_codes)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        doc_counts = defaultdict(int)
        for chunk in (
            batch[span]
            for batch in batches
            for span in slice_by_text_bytes(batch["text"])
        ):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                chunk["lang"].to_pylist(), chunk["text"].to_pylist(), strict=True
            ):
                texts_by_language[language].append(text)
            _check_language_count(len(ngram_counts.keys() | texts_by_language.keys()))
            for language, texts in texts_by_language.items():
                doc_counts[language] += len(texts)
                for *_, buckets in _iter_ngram_blocks(texts, get_letter_codes()):
                    ngram_counts[language] += np.bincount(
                        buckets.ravel(), minlength=_BUCKETS
                    )
        for language, counts in ngram_counts.items():
            # Store the document count in the otherwise unused blank bucket.
            counts[_BLANK] = doc_counts[language]
            seen = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "count": counts[seen],
                }
            )

    bucket_counts = (
        labelled_docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_ngrams, "lang string, bucket int, count bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .limit(MAX_LANGUAGES * _BUCKETS + 1)
        .toArrow()
    )
    languages = sorted(bucket_counts["lang"].unique().to_pylist())
    _check_language_count(len(languages))
    language_indices = pc.index_in(
        bucket_counts["lang"], value_set=pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((_BUCKETS, len(languages)))
    counts[bucket_counts["bucket"].to_numpy(), language_indices] = bucket_counts[
        "count"
    ].to_numpy()
    log_priors = np.log(counts[_BLANK] / counts[_BLANK].sum())
    counts[_BLANK] = 0
    log_probabilities = np.log(counts + smoothing) - np.log(
        counts.sum(axis=0) + smoothing * _BUCKETS
    )
    centred_log_probs = log_probabilities - log_probabilities.mean(axis=0)
    training_means = (counts * centred_log_probs).sum(axis=0) / np.maximum(
        counts.sum(axis=0), 1
    )
    familiarities = np.divide(
        centred_log_probs,
        training_means,
        out=np.zeros_like(counts),
        where=training_means > 0,
    )
    familiarities[_BLANK] = 0
    # Buckets never seen in training must not favour any language.
    log_probabilities[~counts.any(axis=1)] = 0
    return LanguageModel(
        tuple(languages), log_priors, *np.float32([log_probabilities, familiarities])
    )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")


def _predict(
    texts: list[str], model: LanguageModel, codes: np.ndarray
) -> pa.StructArray:
    logits = np.tile(model.log_priors, (len(texts), 1))
    familiarity_sums = np.zeros_like(logits)
    num_ngrams = np.zeros(len(texts))
    has_letter = np.zeros(len(texts), bool)
    for rows, starts, letters, buckets in _iter_ngram_blocks(texts, codes):
        logits[rows] += _sparse_matmul(model.log_probabilities, buckets, starts)
        has_letter[rows] |= np.maximum.reduceat(letters, starts) > 0
        if model.familiarities is not None:
            familiarity_sums[rows] += _sparse_matmul(
                model.familiarities, buckets, starts
            )
            num_ngrams[rows] += np.add.reduceat(
                (buckets != _BLANK).sum(axis=0, dtype=np.uint8), starts, dtype=np.int64
            )
    label_indices = np.zeros(len(texts), np.intp)
    scores = np.zeros(len(texts))
    familiarity = np.zeros(len(texts))
    if model.languages:
        label_indices = has_letter * (logits.argmax(axis=1) + 1)
        scores = has_letter / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        familiarity = familiarity_sums[
            np.arange(len(texts)), label_indices - 1
        ] / np.maximum(num_ngrams, 1)
    labels = pa.array([UNDETERMINED, *model.languages]).take(label_indices)
    return pa.StructArray.from_arrays(
        [labels, scores, familiarity], ["lang_pred", "score", "familiarity"]
    )


def _sparse_matmul(
    weights: np.ndarray, buckets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Multiply a block's sparse rows by a weight matrix with one column per language."""
    return np.add.reduceat(
        sum(weights.take(indices, axis=0) for indices in buckets),
        starts,
        dtype=np.float64,
    )


def _make_predictor(docs: DataFrame, model: LanguageModel) -> Callable[[str], Column]:
    """Create an Arrow UDF that maps a text column to a struct of (`lang_pred`, `score`, `familiarity`)."""
    get_model_and_codes = cache_per_worker(
        docs.sparkSession,
        lambda *fields: (LanguageModel(*fields), _letter_codes()),
        *vars(model).values(),
    )

    @F.arrow_udf("struct<lang_pred: string, score: double, familiarity: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in slice_by_text_bytes(texts):
                yield _predict(
                    texts[span].fill_null("").to_pylist(), *get_model_and_codes()
                )

    return predict


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    language_column: str = "lang_pred",
    score_column: str = "score",
) -> DataFrame:
    """Add columns for the most likely language of the untruncated `text` and its posterior probability.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Rows are scored independently, so duplicates
    are preserved and empty input gives empty output. Existing columns named `language_column` or
    `score_column` are overwritten; all others pass through.
    """
    prediction = _make_predictor(docs, replace(model, familiarities=None))("text")
    return docs.withColumns(
        {language_column: prediction["lang_pred"], score_column: prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    min_familiarity: float = 0.55,
) -> DataFrame:
    """Return the unmodified rows predicted to be in `languages` that meet the score and familiarity thresholds.

    Unseen scripts have a familiarity near 0, and random letters from a known script stay below 0.5.
    `languages` defaults to all of the model's languages; requesting any other raises `ValueError`.
    A model with no languages cannot score texts, so it only drops those that are null or have no letters.
    """
    target_languages = model.languages if languages is None else languages
    if unknown := set(target_languages) - set(model.languages):
        raise ValueError(f"The model has not learned {sorted(unknown)}")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    pred = _make_predictor(docs, model)("text")
    confident = (pred["score"] > 0) & (pred["score"] >= min_score)
    return docs.where(
        pred["lang_pred"].isin(*target_languages)
        & confident
        & (pred["familiarity"] >= min_familiarity)
    )
