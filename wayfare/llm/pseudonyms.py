"""Format-preserving pseudonymization of personally identifiable information (PII).

A keyed permutation maps each valid PII value to another valid value of the same kind, preserving
length and separators. Equal values get the same pseudonym in every document without a shared lookup
table, distinct values never collide, and the mapping is reversible with the key. It is independent
of separators and case. Dates map consistently only across formats with the same field widths and
order, because `2/9/1999` must remain a date with a one-digit month and day.

The scanner restarts at every word, even inside a candidate, so a false positive cannot hide a valid value.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.batches import slice_by_text_bytes
from wayfare.llm.feistel import FeistelPermutation
from wayfare.llm.personal_formats import (
    PII_PREFILTER_PATTERN,
    REPLACERS,
    PII_PATTERNS,
    card_likelihood_score,
)

# (kind, start, length) of a PII value.
Span = tuple[str, int, int]

_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]
)
_SPANS_SQL_TYPE = "array<struct<kind:string,start:int,length:int>>"

# A value must not be adjacent to an ASCII letter or digit. An underscore, as in `card_4111...`, is a separator.
_WORD_CHAR = re.compile("[A-Za-z0-9]")


def _compile_whole_word(pattern: str) -> re.Pattern:
    return re.compile(
        f"(?<!{_WORD_CHAR.pattern})(?:{pattern})(?!{_WORD_CHAR.pattern})", re.ASCII
    )


_PATTERNS = {
    kind: _compile_whole_word(pattern) for kind, pattern in PII_PATTERNS.items()
}
# These kinds are searched for only when their prefilter matches. All other kinds require a digit.
_PREFILTER_PATTERNS = {
    "email": re.compile("@"),
    "secret": re.compile("[=:_]|AKIA|sk-|(?i:bearer )"),
}
_ANY_NUMBER_PATTERN = _compile_whole_word(
    "|".join(
        pattern
        for kind, pattern in PII_PATTERNS.items()
        if kind not in _PREFILTER_PATTERNS
    )
)


class _IdentityPermutation(FeistelPermutation):
    """No-op permutation that lets a replacer be used for validation only."""

    def fields[Field](
        self, purpose: str, values: Sequence[Field], *_: object
    ) -> list[Field]:
        return list(values)


def _find_match_starts(pattern: re.Pattern, text: str) -> Iterator[int]:
    """Yield the start offset of every match, including overlapping matches."""
    start = -1
    while match := pattern.search(text, start + 1):
        yield (start := match.start())


def _find_valid_spans_at(text: str, start: int, kind: str) -> Iterator[Span]:
    """Yield the valid spans of `kind` whose pattern matches at `start`, longest first."""
    limit = len(text)
    while match := _PATTERNS[kind].match(text, start, limit):
        value_start, end = match.span(match.lastgroup or 0)
        if not _WORD_CHAR.match(text, match.end()) and REPLACERS[kind](
            text[value_start:end], _IdentityPermutation(b"")
        ):
            yield kind, value_start, end - value_start
        # Only numeric patterns can overmatch into the following text, so only they retry with a shorter match.
        limit = start if kind in _PREFILTER_PATTERNS else end - 1


def _find_rejected_card_spans(text: str, valid_spans: list[Span]) -> set[Span]:
    """Return the valid card spans that are rejected in favor of overlapping card spans.

    In a long run of digit groups, any four have a 10% chance of passing the Luhn check. Weighted interval
    scheduling selects the spans that cover the most text, breaking ties by likelihood score, then earliest end.
    """
    cards = sorted(
        (span for span in valid_spans if span[0] == "card"),
        key=lambda span: span[1] + span[2],
    )
    ends = [start + length for _, start, length in cards]
    best = [(0, 0)]
    for _, start, length in cards:
        coverage, score = best[bisect_right(ends, start)]
        best.append(
            max(
                best[-1],
                (coverage + length, score + card_likelihood_score(text, start, length)),
            )
        )
    rejected, remaining = set(cards), len(cards)
    while remaining:
        if best[remaining] == best[remaining - 1]:
            remaining -= 1
        else:
            rejected.remove(selected := cards[remaining - 1])
            remaining = bisect_right(ends, selected[1])
    return rejected


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in text order. A valid span is omitted only if it overlaps one with higher precedence.

    Overlaps are resolved by kind, then by likelihood for cards, then by earliest start, then by greatest
    length. As an exception, a span fully contained in a span of another kind, such as a date inside a
    phone number, is dropped in favor of the enclosing span.
    """
    numeric_kinds = [kind for kind in PII_PATTERNS if kind not in _PREFILTER_PATTERNS]
    searches = [
        (_ANY_NUMBER_PATTERN, numeric_kinds),
        *(
            (_PATTERNS[kind], [kind])
            for kind in _PREFILTER_PATTERNS
            if _PREFILTER_PATTERNS[kind].search(text)
        ),
    ]
    valid_spans = [
        span
        for pattern, kinds in searches
        for start in _find_match_starts(pattern, text)
        for kind in kinds
        for span in _find_valid_spans_at(text, start, kind)
    ]
    precedence = list(PII_PATTERNS).index
    rejected_cards = _find_rejected_card_spans(text, valid_spans)
    span_by_offset = {}
    valid_spans.sort(
        key=lambda span: (
            precedence(span[0]),
            span in rejected_cards,
            span[1],
            -span[2],
        )
    )
    for kind, start, length in valid_spans:
        offsets = range(start, start + length)
        overlaps = {
            span_by_offset[offset] for offset in offsets if offset in span_by_offset
        }
        if all(
            other_start >= start
            and other_start + other_len <= start + length
            and other_len < length
            for _, other_start, other_len in overlaps
        ):
            span_by_offset.update(dict.fromkeys(offsets, (kind, start, length)))
    return sorted(set(span_by_offset.values()), key=lambda span: span[1])


def replace_pii(
    text: str, permutation: FeistelPermutation, spans: Iterable[Span] | None = None
) -> tuple[str, list[Span]]:
    """Permute the values at `spans`, or all detected PII if `spans` is None. Return the new text and the spans."""
    spans = find_pii_spans(text) if spans is None else list(spans)
    parts = []
    prev_end = 0
    for kind, start, length in spans:
        value = text[start : start + length]
        parts += [text[prev_end:start], REPLACERS[kind](value, permutation) or value]
        prev_end = start + length
    return "".join([*parts, text[prev_end:]]), spans


def _replace_in_texts(
    texts: pa.Array, known_spans: pa.Array, permutation: FeistelPermutation
) -> pa.StructArray:
    mask = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(False)
    replaced = [
        replace_pii(
            text, permutation, spans and [tuple(span.values()) for span in spans]
        )
        for text, spans in zip(
            texts.filter(mask).to_pylist(),
            known_spans.filter(mask).to_pylist(),
            strict=True,
        )
    ]
    new_texts = pc.replace_with_mask(
        texts, mask, pa.array([text for text, _ in replaced], texts.type)
    )
    is_candidate = mask.to_numpy(zero_copy_only=False)
    spans = pa.array(
        [[], *(row_spans for _, row_spans in replaced)], pa.list_(_SPAN_ARROW_TYPE)
    ).take(np.cumsum(is_candidate) * is_candidate)
    return pa.StructArray.from_arrays([new_texts, spans], ["text", "spans"])


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    *,
    restore: bool = False,
    spans_column: str = "pii_spans",
) -> DataFrame:
    """Pseudonymize PII in `text` and add `spans_column` with each value's kind, zero-based start and length.

    Detects payment cards, IBANs, social security numbers, phone numbers, IPv4 addresses, numeric dates,
    email addresses and secrets with a known label or prefix. Matches that fail validation are unchanged.
    Pass `restore` with the same key to recover the original values. Restoration is exact if the spans
    column is still present; without it, a pseudonym surrounded by other digits may be parsed differently.

    Null and empty texts are unchanged and have no spans, and long texts are scanned in full. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. An existing
    `spans_column` is overwritten; other columns pass through.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    permutation = FeistelPermutation(key, backwards=restore)

    @F.arrow_udf(f"struct<text: string, spans: {_SPANS_SQL_TYPE}>")
    def replace(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, known_spans in batches:
            for batch_slice in slice_by_text_bytes(texts):
                yield _replace_in_texts(
                    texts[batch_slice], known_spans[batch_slice], permutation
                )

    has_spans = restore and (spans_column, _SPANS_SQL_TYPE) in docs.dtypes
    replaced = replace(
        "text", F.col(spans_column) if has_spans else F.lit(None).cast(_SPANS_SQL_TYPE)
    )
    return docs.withColumns({"text": replaced["text"], spans_column: replaced["spans"]})
