"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve their input columns, regardless of column names. Every stage
processes long texts without truncation and accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.boilerplate import get_original_texts, remove_boilerplate
from wayfare.llm.inputs import (
    set_default_batch_size,
    get_key_or_corpus_digest,
    load_corpus_table,
)
from wayfare.llm.jobs import pack_for_training
from wayfare.llm.language import fit_language_model, filter_by_language
from wayfare.llm.near_duplicates import drop_near_duplicates
from wayfare.llm.pseudonyms import pseudonymize
from wayfare.storage import exists, materialize

# Spark config key for a comma-separated language allowlist. Defaults to all languages in the model.
LANGUAGES_SETTING = "spark.wayfare.languages"


def _temp_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that avoids collisions by being longer than any existing one."""
    return "_" * (max(map(len, docs.columns)) + 1)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and keep texts confidently identified as an allowed language.

    Drops null texts, texts without letters, unknown scripts, gibberish and ties between languages.
    Duplicate rows are kept or dropped together. If there are no labels, only texts without letters are dropped.
    """
    set_default_batch_size(spark)
    allowlist = spark.conf.get(LANGUAGES_SETTING, None)
    return filter_by_language(
        docs,
        fit_language_model(docs),
        allowlist.replace(",", " ").split() if allowlist else None,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and drop documents left blank.

    Null and empty input texts are unchanged. The first document is the one with the lowest id,
    including all rows with that id.
    """
    count_col = _temp_column_name(docs)
    cleaned = remove_boilerplate(docs, keep_first=True, count_column=count_col)
    filtered = cleaned.where((F.col(count_col) == 0) | F.col("text").rlike(r"\S")).drop(
        count_col
    )
    return filtered.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group.

    Matches on both the current text and, if available in the data directory, the original text
    before boilerplate removal. Texts without words and rows with a null id are always kept.
    Among rows with the same id, the one whose text sorts first is kept.
    """
    set_default_batch_size(spark)
    if not exists(spark, f"{sf_dir}/documents.parquet"):
        return drop_near_duplicates(docs)
    return drop_near_duplicates(
        docs, earlier=get_original_texts(docs, load_corpus_table(spark, sf_dir))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length. No rows are dropped, and null texts stay null.

    If the session has no secret configured, the key is derived from the corpus, so reversing
    the pseudonyms requires that corpus.
    """
    set_default_batch_size(spark)
    spans_col = _temp_column_name(docs)
    return pseudonymize(
        docs, get_key_or_corpus_digest(docs), spans_column=spans_col
    ).drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences, returning one row per document chunk.

    Duplicate rows are each packed, and null texts are treated as empty.
    """
    set_default_batch_size(spark)
    return pack_for_training(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = load_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
