"""Many-to-one lookup joins that handle skewed join keys.

Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregate on
the join key does not. Small lookup tables are therefore broadcast; otherwise, hot keys are salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import aliased_exprs, derive, aliased_columns
from wayfare.operators import sizing
from wayfare.session import get_shuffle_partitions
from wayfare.storage import materialize

_SAMPLES_PER_SALT = 16
# Keys ranked beyond this limit account for too few rows to need salting.
_MAX_HOT_KEYS = 10_000
# Number of 64-bit words and target number of keys per Bloom filter row.
_FILTER_WORDS, _KEYS_PER_FILTER_ROW = 8, 48


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    stored: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, using an inner, left or left semi join.

    `lookup` is materialized before counting its rows, unless it already is (`stored`) or `df` comes from
    files too small to contain a hot key. `df` may be read twice.
    """
    keys = list(keys)
    if not sizing.may_have_hot_key(df):
        return df.join(lookup, keys, how)
    lookup = lookup if stored else materialize(lookup)
    if (num_keys := lookup.count()) <= sizing.BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), keys, how)
    if how == "left_semi" and df.select(*keys).dtypes == lookup.select(*keys).dtypes:
        df = _bloom_prefilter(df, lookup, keys, num_keys)
    salt_counts = F.broadcast(_estimate_hot_key_salts(df, keys))
    salted = derive(
        df.join(salt_counts, keys, "left"),
        _salt=f"pmod(xxhash64({', '.join(df.columns)}), nvl(_salts, 1))",
    )
    replicated = derive(
        lookup.join(salt_counts, keys, "left"),
        _salt="explode(sequence(0, nvl(_salts, 1) - 1))",
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _bloom_prefilter(
    df: DataFrame, lookup: DataFrame, keys: list[str], num_keys: int
) -> DataFrame:
    """Drop unmatched rows before the shuffle using a broadcast Bloom filter. Some false positives may remain."""
    num_slots = max(min(num_keys // _KEYS_PER_FILTER_ROW, sizing.BROADCAST_ROWS), 1)
    probe_exprs = aliased_exprs(
        _draw=f"xxhash64({', '.join(keys)})",
        _slot=f"shiftrightunsigned(_draw, 32) % {num_slots}",
        _word=f"shiftrightunsigned(_draw, 18) % {_FILTER_WORDS}",
        _bits=" | ".join(
            f"shiftleft(1L, int(shiftright(_draw, {shift}) & 63))"
            for shift in (0, 6, 12)
        ),
    )
    words = ", ".join(
        f"bit_or(IF(_word = {word}, _bits, 0))" for word in range(_FILTER_WORDS)
    )
    bloom = materialize(
        lookup.selectExpr(*probe_exprs)
        .groupBy("_slot")
        .agg(*aliased_columns(_words=f"array({words})"))
    )
    probed = df.selectExpr("*", *probe_exprs).join(F.broadcast(bloom), "_slot")
    return probed.where("(_words[int(_word)] & _bits) = _bits").select(*df.columns)


def _estimate_hot_key_salts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sample `df` to find keys with enough rows for several tasks, and estimate the salt count for each."""
    spark = df.sparkSession
    return materialize(
        df.sample(
            min(_SAMPLES_PER_SALT / sizing.get_min_slice_rows(spark), 1.0), seed=0
        )
        .groupBy(*keys)
        .agg(*aliased_columns(sampled="count(*)"))
        .where(f"sampled >= {2 * _SAMPLES_PER_SALT}")
        .orderBy(F.desc("sampled"))
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            *keys,
            f"least(sampled div {_SAMPLES_PER_SALT}, {4 * get_shuffle_partitions(spark)}) AS _salts",
        )
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Left semi join `df` to `keys` on all columns of `keys`, whose rows must be distinct."""
    return lookup_join(df, keys, keys.columns, "left_semi", stored=stored)
