"""Job inputs: corpus tables from a data directory and the session's pseudonymization key."""

from pyspark.sql import DataFrame, SparkSession

from wayfare.session import ARROW_BATCH_SETTING, DEFAULT_SETTINGS
from wayfare.storage import read_table, require_path

# Spark redacts settings from its logs when their name contains "secret".
PSEUDONYM_KEY_SETTING = "spark.wayfare.pseudonymSecret"


def set_default_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size used by `build_session`, unless the session already sets one.

    Spark reads the setting at execution time, so it must remain set. Only jobs call this; operators
    never modify the session config.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, DEFAULT_SETTINGS[ARROW_BATCH_SETTING])


def load_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Configure the session for long texts and load a table, raising `MissingInputError` if it is missing."""
    set_default_batch_size(spark)
    return read_table(
        spark, require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. There is no default, so an unset key raises `ValueError`."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_SETTING, None)):
        raise ValueError(
            f"Set {PSEUDONYM_KEY_SETTING} to the secret from which pseudonyms are made"
        )
    return key.encode()


def get_key_or_corpus_digest(docs: DataFrame) -> bytes:
    """Return the session's key or, for trial runs without one, a digest of all texts (requires a full scan).

    The digest is never persisted, and recomputing it requires every original text. The resulting
    pseudonyms are stable across runs, but cannot be linked across corpora and change if any document does.
    """
    if docs.sparkSession.conf.get(PSEUDONYM_KEY_SETTING, None):
        return get_pseudonym_key(docs.sparkSession)
    sums = (
        f"sum(CAST(conv(substring(digest, {start}, 16), 16, 10) AS DECIMAL(28)))"
        for start in range(1, 64, 16)
    )
    return str(
        tuple(docs.selectExpr("sha2(text, 256) AS digest").selectExpr(*sums).first())
    ).encode()
