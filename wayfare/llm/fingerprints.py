"""Homomorphic fingerprints of a text's multiset of paragraphs, as column expressions.

Each paragraph hashes to a wide vector, and a fingerprint is the lane-wise sum of these vectors
modulo 2**32 (based on Bellare and Micciancio, 1997). Paragraph order therefore does not matter, and
a paragraph can be inserted or deleted without reading the rest of the text.

The entries are signed and far smaller than the modulus, so a fingerprint is also a random
projection: the inner product of two estimates how much text they share. A paragraph is a non-blank
line with surrounding whitespace trimmed. Null, empty and blank texts have the zero fingerprint.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 64

_LANE_BITS = 32
_LANE_DIGITS = _LANE_BITS // 4
_ENTRY_BITS = 12
_WHITE_SPACE = " \t\r\x0b\x0c"


def _lane_sums(text: Column) -> Column:
    """Sum the hash vectors of a text's paragraphs.

    Each vector is scaled by roughly the square root of the paragraph's length, so its squared norm is
    proportional to that length. The scale is odd, so no bits are lost modulo a power of two.
    """
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(_WHITE_SPACE)),
    )
    seeds = F.transform(
        F.filter(lines, lambda line: line != ""),
        lambda paragraph: F.struct(
            F.unhex(F.sha2(paragraph, 256)).alias("digest"),
            F.floor(F.sqrt(F.octet_length(paragraph))).bitwiseOR(1).alias("scale"),
        ),
    )

    def add_vector(acc: Column, seed: Column) -> Column:
        return F.transform(
            acc,
            lambda total, lane: total
            + F.shiftright(F.xxhash64(lane, seed.digest), 64 - _ENTRY_BITS)
            * seed.scale,
        )

    return F.aggregate(
        seeds, F.array_repeat(F.lit(0).cast("bigint"), LANES), add_vector
    )


def _lanes_to_hex(lanes: Column) -> Column:
    digits = F.transform(
        lanes,
        lambda lane: F.lpad(
            F.hex(F.pmod(lane, F.lit(2**_LANE_BITS))), _LANE_DIGITS, "0"
        ),
    )
    return F.lower(F.array_join(digits, ""))


def _hex_to_lanes(hex_string: Column) -> Column:
    """Decode a hex fingerprint into signed integer lanes."""
    spare_bits = 64 - _LANE_BITS
    return F.transform(
        F.regexp_extract_all(hex_string, F.lit(f".{{{_LANE_DIGITS}}}"), 0),
        lambda digits: F.shiftright(
            F.shiftleft(F.conv(digits, 16, 10).cast("bigint"), spare_bits), spare_bits
        ),
    )


def _combine_lanes(
    left: Column, right: Column, operation: Callable[[Column, Column], Column]
) -> Column:
    return F.zip_with(_hex_to_lanes(left), _hex_to_lanes(right), operation)


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of a whole text as a lowercase hex string."""
    return _lanes_to_hex(_lane_sums(text))


def insert_paragraphs(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Return `base_fingerprint` updated to include the paragraphs of the given text."""
    return _lanes_to_hex(
        _combine_lanes(
            base_fingerprint, fingerprint(paragraphs), lambda lane, delta: lane + delta
        )
    )


def delete_paragraphs(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Return `base_fingerprint` updated to remove the paragraphs of the given text."""
    return _lanes_to_hex(
        _combine_lanes(
            base_fingerprint, fingerprint(paragraphs), lambda lane, delta: lane - delta
        )
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the length-weighted Jaccard similarity of two texts' paragraphs from their fingerprints.

    The result is 1 for equal fingerprints. For texts with nothing in common, noise is about 0.06 above 0.
    """

    def add_lane(acc: Column, pair: Column) -> Column:
        return F.array(
            acc[0] + pair[0] * pair[1],
            acc[1] + (pair[0] - pair[1]) * (pair[0] - pair[1]),
        )

    def to_similarity(acc: Column) -> Column:
        dot_product = F.greatest(acc[0], F.lit(0.0))
        squared_distance = acc[1]
        return F.when(squared_distance == 0, 1.0).otherwise(
            dot_product / (dot_product + squared_distance)
        )

    pairs = _combine_lanes(
        left, right, lambda x, y: F.array(x.cast("double"), y.cast("double"))
    )
    return F.aggregate(
        pairs, F.lit([0.0, 0.0]).cast("array<double>"), add_lane, to_similarity
    )


def with_fingerprints(docs: DataFrame, output_column: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each row's untruncated `text`; null and empty texts get the zero fingerprint.

    Rows are processed independently, so duplicates are kept and empty input gives empty output.
    An existing `output_column` is replaced; all other columns pass through.
    """
    return docs.withColumn(output_column, fingerprint(F.col("text")))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with that of its edited version and, as a baseline, another document.

    Takes `doc_id`, `text`, `edited_text` and `next_text`; null texts are treated as empty. Returns per row
    `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`, and the similarity scores
    `near_edited` and `near_next`. Other columns are not read.
    """
    base_fingerprint = F.col("fingerprint")
    return (
        with_fingerprints(
            versions.select("doc_id", "text", "edited_text", "next_text").fillna("")
        )
        .withColumn("edited_fingerprint", fingerprint(F.col("edited_text")))
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_chars"),
            F.sha2("edited_text", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            estimate_similarity(base_fingerprint, F.col("edited_fingerprint")).alias(
                "near_edited"
            ),
            estimate_similarity(
                base_fingerprint, fingerprint(F.col("next_text"))
            ).alias("near_next"),
        )
    )
