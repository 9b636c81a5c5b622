"""Helpers for building small test corpora. All texts are synthetic."""

import random

from hypothesis import settings
from hypothesis import strategies as st

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

deterministic_settings = settings(
    deadline=None, max_examples=300, derandomize=True, database=None
)

_EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x0b\x00\x1c\x85\xa0 　.,'#1a\xd7\xf7\xe9\xdfİΣ中▁\U0001f600",
    *("  ", "'s", "the", " The", "aaa", "--", "é", "<s>", "<|endoftext|>"),
]
edge_case_texts = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


def generate_words(seed, num_words):
    """Generate `num_words` synthetic words, nearly all distinct."""
    rng = random.Random(seed)
    syllables = ["th", "an", "er", "ion", "re", "st", "ou", "ble", "k", "y"]
    return ["".join(rng.choices(syllables, k=5)) for _ in range(num_words)]


# Covers null, empty, whitespace-only, very long and repeated texts, a null id and a duplicate row.
EDGE_CASE_DOCS = [
    (7, None),
    (3, ""),
    (-4, " \n\t"),
    (11, "One  word, two.\r\nThree\n\nfour 中文 \U0001f600"),
    (5, " ".join(generate_words(0, 30_000))),
    (None, "a text without an id"),
    (9, "the same row twice"),
    (9, "the same row twice"),
    (2**62, "x" * 20_000),
]


def documents(spark, rows):
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
        DOCUMENTS_SCHEMA,
    )
