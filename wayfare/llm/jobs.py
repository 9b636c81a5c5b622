"""Jobs that run each operator with its production settings on a full table from a data directory.

The directory contains `documents.parquet`, `embeddings.parquet` and `conversations.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.boilerplate import remove_boilerplate
from wayfare.llm.inputs import (
    get_key_or_corpus_digest,
    load_corpus_table,
    get_pseudonym_key,
)
from wayfare.llm.language import fit_language_model, identify_languages
from wayfare.llm.merkle import audit_copy, build_manifest, open_manifest
from wayfare.llm.near_duplicates import find_near_duplicates
from wayfare.llm.neighbours import search
from wayfare.llm.packing import pack_documents, explode_pieces
from wayfare.llm.pieces import decode_pieces, encode_pieces
from wayfare.llm.pseudonyms import pseudonymize
from wayfare.llm.repair import repair_conversations
from wayfare.llm.repeats import remove_repeats
from wayfare.llm.token_store import read_token_store, write_token_store
from wayfare.llm.tokenizing import vocabulary_path
from wayfare.llm.vector_index import build_index
from wayfare.storage import resolve_output_folder


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicates(load_corpus_table(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine, excluding self-matches, for each `vec_id` divisible by 50."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.where("vec_id % 50 = 0"), neighbours=5)


def _with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    return pseudonymize(docs, key).selectExpr(
        "doc_id",
        "text",
        "bigint(size(pii_spans)) AS n_values",
        "to_json(pii_spans) AS pii_spans",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, PII count and PII spans. Requires the pseudonymization key."""
    return _with_pseudonyms(
        load_corpus_table(spark, data_dir), get_pseudonym_key(spark)
    )


def trial_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize like `pseudonymized_documents`, but fall back to a corpus digest if no key is set."""
    docs = load_corpus_table(spark, data_dir)
    return _with_pseudonyms(docs, get_key_or_corpus_digest(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% of rows marked `held_out` from training."""
    docs = load_corpus_table(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 = 2")
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by eight or more sources, and return each document's text and removed line count."""
    return remove_boilerplate(load_corpus_table(spark, data_dir), min_sites=8).select(
        "doc_id", "text", "removed_lines"
    )


# DuckDB SQL equivalent of `documents_without_boilerplate`, using exact counts.
DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, line, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), widespread AS (
    SELECT bare, true AS goes FROM lines WHERE bare <> '' AND source <> ''
    GROUP BY bare HAVING count(DISTINCT source) >= 8
), cleaned AS (
    SELECT doc_id, count(goes) AS removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE goes IS NULL), '') AS text
    FROM lines LEFT JOIN widespread USING (bare) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def stored_token_checksums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store, then read back each one's offset, token count and checksum."""
    store_path = f"{resolve_output_folder(spark, out_dir)}/token_store"
    write_token_store(
        load_corpus_table(spark, data_dir),
        store_path,
        vocabulary_path("word_bpe_49k.json"),
        end_id=2,
    )
    return read_token_store(spark, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens, and return each piece with its ids and checksum."""
    sequences = pack_documents(
        docs, vocabulary_path("byte_bpe_50k.json"), end_id=0, capacity=1024
    )
    return explode_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and the checksum of its token ids."""
    return pack_for_training(load_corpus_table(spark, data_dir)).drop("ids")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    model_path = vocabulary_path("piece_bpe_32k.model")
    return decode_pieces(
        encode_pieces(load_corpus_table(spark, data_dir), model_path), model_path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, and return per-document byte and span counts and a digest of the rest."""
    return remove_repeats(load_corpus_table(spark, data_dir), window=400).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(repeated_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def write_manifest(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """Write a Merkle manifest of the documents to a new directory, and return its root hash and leaf count."""
    manifest = build_manifest(load_corpus_table(spark, data_dir), manifest_dir)
    return manifest.leaves.select(
        F.lit(manifest.root).cast("string").alias("root"), F.count("*").alias("leaves")
    )


def audit_documents(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """Return each document in the manifest with its inclusion proof and whether it is unchanged in `data_dir`."""
    return audit_copy(
        open_manifest(spark, manifest_dir), load_corpus_table(spark, data_dir)
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed conversations with minimum-cost edits, and return the turns of all conversations."""
    return repair_conversations(
        load_corpus_table(spark, data_dir, "conversations")
    ).turns()
