"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Rows with identical shingle sets are collapsed to one representative, regardless of their ids.
2. An inverted index maps each sketch value to a posting list. Near duplicates share many values, so a document
   is indexed only under its rarest few (prefix filtering), which keeps boilerplate from pairing unrelated documents.
3. Posting lists with the same leader document are merged into its neighbourhood. Any two documents
   that share a posting list also share a neighbourhood, so candidate pairs are never materialized.
   A neighbourhood contained in a larger one is dropped.
4. Within each neighbourhood, pairs are filtered on union sketches and verified on full sets (`neighbourhoods`).
   Large neighbourhoods are split into tiles, and only the texts of confirmed links move between tiles (`strays`).
5. Connected components are computed over the resulting links.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import derive, aliased_columns
from wayfare.llm.batches import slice_by_text_bytes
from wayfare.llm.neighbourhoods import TILE_DOCUMENTS, link_neighbourhoods
from wayfare.llm.sketches import SimilarityConfig, sketch_texts
from wayfare.llm.strays import BLOCK_SHINGLES
from wayfare.operators.graph.components import remap_ids, with_components
from wayfare.operators.lookup import lookup_join
from wayfare.operators.sizing import broadcast_if_few_rows
from wayfare.storage import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
    write_table,
)

_ROW_KEY = ["doc_id", "text_hash"]
_SKETCHES_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, sketch array<bigint>, least_overlap int"


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def _sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute and materialize a sketch for every row, assigning each a unique `node` id."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span]
            for batch in batches
            for span in slice_by_text_bytes(batch["text"])
        ):
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in _ROW_KEY},
                    **sketch_texts(rows["text"], similarity),
                }
            )

    return materialize(
        derive(
            _with_row_key(docs).mapInArrow(sketch_batches, _SKETCHES_SCHEMA),
            node="monotonically_increasing_id()",
        )
    )


def _build_inverted_index(sketches: DataFrame) -> DataFrame:
    """Build postings (`value`, `node`, `n_shingles`, `typicality`) in which near duplicates share a value.

    Uses prefix filtering: with values sorted rarest first, the first value two near duplicates share
    is at least `least_overlap` positions from the end. Values found in only one sketch are not indexed.
    """
    postings = sketches.selectExpr("explode(sketch) AS value", "node")
    # Materialize so that Spark can split skewed partitions in the join below.
    shared_values = materialize(
        postings.groupBy("value")
        .agg(*aliased_columns(holders="count(*)"))
        .where("holders > 1")
    )
    return (
        postings.join(shared_values.hint("shuffle_hash"), "value")
        .repartition("node")
        .groupBy("node")
        .agg(
            *aliased_columns(
                by_rarity="sort_array(collect_list(struct(holders, value)))",
                typicality="sum(holders)",
            )
        )
        .join(sketches.select("node", "n_shingles", "least_overlap"), "node")
        .where("size(by_rarity) >= least_overlap")
        .selectExpr(
            "explode(slice(by_rarity.value, 1, size(by_rarity) - least_overlap + 1)) AS value",
            "node",
            "n_shingles",
            "typicality",
        )
    )


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return one row (`leader`, `node`, `n_shingles`) per neighbourhood member.

    A posting list's leader is the document with the highest `typicality`, as it is the most likely to match the others.
    """
    leaders = materialize(
        postings.groupBy("value")
        .agg(
            *aliased_columns(
                leader="max_by(node, struct(typicality, node))", members="count(*)"
            )
        )
        .where("members > 1")
        .drop("members")
    )
    return (
        postings.join(leaders, "value")
        .select("leader", "node", "n_shingles")
        .distinct()
    )


def _drop_nested_neighbourhoods(members: DataFrame) -> DataFrame:
    """Drop neighbourhoods whose members all have the same other one as their largest. Expects materialized input."""
    sizes = materialize(members.groupBy("leader").count())
    largest_by_node = (
        members.join(sizes, "leader")
        .groupBy("node")
        .agg(*aliased_columns(home="max_by(leader, struct(count, leader))"))
    )
    parents = (
        members.join(largest_by_node, "node")
        .groupBy("leader")
        .agg(*aliased_columns(first="min(home)", last="max(home)"))
    )
    return members.join(
        materialize(parents.where("first = last AND first != leader")),
        "leader",
        "left_anti",
    )


def _links(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    **size_options: int,
) -> DataFrame:
    """Write and return links (`src`, `dst`) connecting the ids of all near duplicates. Frees intermediate tables."""
    folder = create_scratch_folder(docs.sparkSession)
    with short_lived_scratch(docs.sparkSession):
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        duplicate_aggs = aliased_columns(
            original="min(doc_id)", speaker="min(node)", copies="count(*)"
        )
        duplicate_sets = materialize(
            valid_sketches.groupBy("set_digest")
            .agg(*duplicate_aggs)
            .where("copies > 1")
            .drop("copies")
        )
        annotated = lookup_join(
            valid_sketches, duplicate_sets, ["set_digest"], "left", stored=True
        )
        representatives = annotated.where("speaker IS NULL OR speaker = node")
        members = materialize(
            _build_neighbourhoods(materialize(_build_inverted_index(representatives)))
        )
        members = materialize(_drop_nested_neighbourhoods(members))
        candidates = materialize(
            sketches.select(*_ROW_KEY, "node", "n_shingles").join(
                members, "node", "left_semi"
            )
        )
        texts = lookup_join(
            _with_row_key(docs), candidates, _ROW_KEY, stored=True
        ).select("node", "n_shingles", "text")
        links = link_neighbourhoods(
            members, materialize(texts.distinct()), similarity, **size_options
        )
        for endpoint_col in links.columns:
            links = remap_ids(links, endpoint_col, candidates.select("node", "doc_id"))
        links = links.union(annotated.select("doc_id", "original")).where("src != dst")
        return write_table(links, f"{folder}/links")


def _assign_component_ids(
    links: DataFrame, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Map each linked `doc_id` to the smallest id in its component, restricting both to `doc_ids` if given."""
    nodes = links.selectExpr("explode(array(src, dst)) AS node").distinct()
    nodes = (
        nodes
        if doc_ids is None
        else nodes.join(doc_ids.selectExpr("doc_id AS node"), "node", "left_semi")
    )
    labelled = materialize(with_components(nodes, links))
    component_ids = materialize(
        labelled.groupBy("component").agg(*aliased_columns(component_id="min(node)"))
    )
    return labelled.join(component_ids, "component").selectExpr(
        "node AS doc_id", "component_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    tile_documents: int = TILE_DOCUMENTS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Label each row with its near-duplicate group, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` is true for rows with that id.

    Full texts of any length are compared, by default on five-word shingles with a Jaccard threshold
    of 0.75. Texts that are null or contain no words never match. Neither do rows with a null id,
    which have no component and are kept. Rows that share an id are treated as one document with the
    links of all its texts, and get the same labels. Other columns are ignored; empty input returns no rows.
    """
    similarity = similarity or SimilarityConfig()
    sketches = _sketches(docs, similarity)
    links = _links(
        docs,
        sketches,
        similarity,
        tile_documents=tile_documents,
        block_shingles=block_shingles,
    )
    return (
        lookup_join(
            sketches.select("doc_id", "n_shingles", "node"),
            _assign_component_ids(links),
            ["doc_id"],
            "left",
        )
        .selectExpr("doc_id", "n_shingles", "nvl(component_id, doc_id) AS component_id")
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest `doc_id` in each near-duplicate group.

    `earlier` holds the texts of these and other ids before a cleaning step. Documents that matched
    before cleaning are also grouped, because cleaning can remove exactly the content they shared.

    All rows with a null id are kept, as is every id whose text has no words. If several rows share a
    kept id, the one whose text sorts first is kept, with ties broken by the row's JSON representation.
    No columns are added, so names cannot collide. Empty input returns no rows.
    """
    similarity = similarity or SimilarityConfig()
    links = _links(docs, _sketches(docs, similarity), similarity)
    if earlier is not None:
        links = links.union(_links(earlier, _sketches(earlier, similarity), similarity))
    id_counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    drop_flags = derive(
        id_counts.join(_assign_component_ids(links, id_counts), "doc_id", "left"),
        goes="doc_id != component_id",
    )
    affected_ids = materialize(
        drop_flags.where("goes OR count > 1").select("doc_id", "goes")
    )
    deduplicated = docs.join(
        broadcast_if_few_rows(affected_ids.select("doc_id"), affected_ids.count()),
        "doc_id",
        "left_anti",
    )
    repeated_ids = affected_ids.where("goes IS NOT TRUE").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(repeated_ids, "doc_id", "left_semi").selectExpr(
            "doc_id", "struct(*) AS row"
        )
        canonical_rows = repeated_rows.groupBy("doc_id").agg(
            *aliased_columns(row="min_by(row, struct(row.text, to_json(row)))")
        )
        deduplicated = deduplicated.union(canonical_rows.select("row.*"))
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))
