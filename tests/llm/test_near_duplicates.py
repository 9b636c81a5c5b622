import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.event_log import logged_work
from tests.llm.support import (
    EDGE_CASE_DOCS,
    edge_case_texts,
    documents,
    generate_words,
    deterministic_settings,
)
from tests.support import collect_sorted_rows, run_concurrently
from wayfare.llm import neighbourhoods, strays
from wayfare.llm.jobs import near_duplicate_groups
from wayfare.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wayfare.llm.neighbourhoods import link_neighbourhoods
from wayfare.llm.sketches import Shingler, SimilarityConfig, ComparisonTile


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicate_groups(texts):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(set)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in {
        pair
        for ids in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(ids), 2)
    }:
        if b not in groups[a] and 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (id_, len(shingle_sets[id_]), min(group), id_ == min(group))
        for id_, group in groups.items()
    )


def make_edge_case_texts():
    """Build edge cases for near-duplicate detection.

    Covers pairs on both sides of the similarity threshold, a transitive chain, tight and loose
    clusters, and texts that share a passage.
    """
    rng, texts = random.Random(0), []
    for size in (4, 8, 40, 128, 160, 400, 4000):
        words, other_words = generate_words(size, size + 4), generate_words(
            size + 1, size + 4
        )
        texts += [
            words,
            words[: 3 * size // 4 + 4],
            other_words,
            other_words[: 3 * size // 4 + 3],
        ]
    chain = generate_words("chain", 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 12)]
    for seed, edit_counts in (("tight", (0, 1, 2)), ("loose", (2, 3, 4, 5))):
        for copy_index in range(70):
            words = generate_words(seed, 150)
            for pos in rng.sample(range(150), rng.choice(edit_counts)):
                words[pos] = f"own{copy_index % 50}"
            texts.append(words)
    texts += [
        generate_words("passage", 60) + generate_words(1000 + i, i % 30 + 5)
        for i in range(60)
    ]
    texts += [["Short", "TEXT"], ["short\x0b", "text\n"], ["short", "text", "too"]]
    texts += [["\xc9"], ["\xe9"], ["a"] * 9, ["a"] * 5]
    rng.shuffle(texts)
    return {3 * i - 50: " ".join(words) for i, words in enumerate(texts)}


# New id -> original id. Duplicates the null, empty and long texts once, and the text with a null id twice.
COPIED_FROM = {1: 7, 2: 3, 6: 5, 4: None, None: None}
EDGE_CASE_ROWS = [
    *EDGE_CASE_DOCS,
    *(
        (doc_id, dict(EDGE_CASE_DOCS)[original])
        for doc_id, original in COPIED_FROM.items()
    ),
]
CONFLICTING_COLUMNS = [
    "1 AS kept",
    "2 AS component_id",
    "3 AS sketch",
    "4 AS leader",
    "5 AS count",
]


@pytest.fixture(scope="module")
def outcomes(spark, corpus):
    edge_case_docs = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "lang", "* EXCEPT (lang)", *CONFLICTING_COLUMNS
    )
    adversarial_docs = documents(spark, make_edge_case_texts().items())
    jobs = {
        "hard in small blocks": lambda: find_near_duplicates(
            adversarial_docs, tile_documents=3, block_shingles=400
        ),
        "hard": lambda: find_near_duplicates(adversarial_docs, tile_documents=8),
        "odd": lambda: find_near_duplicates(edge_case_docs),
        "odd dropped": lambda: drop_near_duplicates(edge_case_docs),
        "empty": lambda: drop_near_duplicates(documents(spark, [])),
        "corpus": lambda: near_duplicate_groups(spark, corpus),
    }
    return run_concurrently(lambda name: collect_sorted_rows(jobs[name]()), jobs)


@deterministic_settings
@given(
    st.lists(
        st.none() | edge_case_texts | st.text("aA b", max_size=30),
        min_size=1,
        max_size=5,
    )
)
def test_hashed_and_exact_shingles_match_reference_sizes_and_overlaps(texts):
    shingler = Shingler(pa.array(["skipped", *texts])[1:], 5)
    expected_sets = list(map(shingle_set, texts))
    for shingle_sets in (shingler.hashed(), shingler.exact()):
        assert list(map(len, shingle_sets)) == list(map(len, expected_sets))
        overlaps = [
            len(np.intersect1d(*pair)) for pair in combinations(shingle_sets, 2)
        ]
        assert overlaps == [len(a & b) for a, b in combinations(expected_sets, 2)]


def test_exact_shingle_ids_do_not_overflow_with_large_vocabulary():
    words = list(map(str, range(2**16 - 1)))
    first, second = Shingler(
        pa.array([" ".join(words), " ".join(["9", *words[1:500]])]), 5
    ).exact()
    assert (len(first), len(second), len(np.intersect1d(first, second))) == (
        2**16 - 5,
        496,
        495,
    )


@pytest.mark.parametrize("union", [4, 100, 128, 132, 172, 256, 1000])
def test_sketches_have_no_false_negatives_at_threshold(union):
    for seed in range(60):
        words = [f"{seed}.{pos}" for pos in range(union + 4)]
        offset = seed % (union // 4 + 1)
        pair = pa.array(
            [
                " ".join(words[offset:]),
                " ".join(words[: len(words) - union // 4 + offset]),
            ]
        )
        assert ComparisonTile(pair, SimilarityConfig()).join_groups(
            np.array([1, 2])
        ).tolist() == [1, 1]


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(percent=20, sketch_size=16)


@pytest.mark.parametrize("case", ["hard", "hard in small blocks"])
def test_adversarial_texts_in_small_tiles_match_brute_force(outcomes, case):
    assert outcomes[case].result() == brute_force_duplicate_groups(
        make_edge_case_texts()
    )


@deterministic_settings
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=9),
    st.sets(st.integers(0, 12)),
)
def test_symmetric_differences_from_any_reference_give_exact_links(
    shingle_sets, reference
):
    deviations = pa.array(
        [list(shingles ^ reference) for shingles in shingle_sets], pa.list_(pa.int64())
    )
    block = strays.InvertedIndexBlock(
        deviations, np.array(list(map(len, shingle_sets))), 75
    )
    for i, shingles in enumerate(shingle_sets):
        expected_links = [
            4 * len(shingles & other) >= 3 * len(shingles | other)
            for other in shingle_sets
        ]
        assert block.linked_to(i).tolist() == expected_links and (
            block.may_link[i] or sum(expected_links) == 1
        )


def spy_on_step(monkeypatch, module, name, look=lambda df: df.count()):
    """Patch `module.name` and return a list that records `look(df)` for each call (the row count by default)."""
    calls, original_fn = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda df, *args: calls.append(look(df)) or original_fn(df, *args)
    )
    return calls


def test_documents_sharing_a_passage_are_compared_across_blocks_only_on_rare_shingles(
    spark, monkeypatch
):
    singletons = [
        generate_words("passage", 104) + generate_words(i, 17) for i in range(60)
    ]
    near_duplicates = [
        generate_words("passage", 104) + generate_words(100 + i // 2, 40) + [str(i)]
        for i in range(20)
    ]
    rows = [
        (node, len(words) - 4, " ".join(words))
        for node, words in enumerate(singletons + near_duplicates)
    ]
    texts = spark.createDataFrame(rows, "node bigint, n_shingles bigint, text string")
    members = texts.selectExpr("0L AS leader", "node", "n_shingles")
    block_inputs = spy_on_step(
        monkeypatch, strays, "_compare_blocks", look=lambda df: df
    )
    links = link_neighbourhoods(
        members, texts, SimilarityConfig(), tile_documents=4, block_shingles=600
    )
    assert {tuple(sorted(link)) for link in links.collect()} == {
        (node, node + 1) for node in range(60, 80, 2)
    }
    cluster_sizes = collect_sorted_rows(block_inputs[1].groupBy("crowd").count())
    assert cluster_sizes and all(
        cluster_id >= 60 and size == 2 for cluster_id, size in cluster_sizes
    )


def test_group_split_across_blocks_preserves_link_to_other_group(spark):
    """In each three-node chain, the first two nodes share a group and only the middle node links to the third."""
    chain = [(2, 1, 0), (1, 1, 10), (9, 0, 20)]
    rows = [
        (
            1000,
            10 * i + node,
            100,
            10 * i + group,
            list(range(200 * i + offset, 200 * i + offset + 100)),
        )
        for i in range(30)
        for node, group, offset in chain
    ]
    schema = "leader bigint, node bigint, n_shingles bigint, group bigint, deviation array<bigint>"
    pairs = strays.find_witness_pairs(
        spark.createDataFrame(rows, schema), 75, block_shingles=4500
    ).collect()
    assert {tuple(sorted(row.pair)) for row in pairs} >= {
        (10 * i + 1, 10 * i + 9) for i in range(30)
    }


def make_templated_pages(count):
    """Generate pages from one template, replacing each of four random words with one of three values."""
    rng, texts = random.Random(0), {}
    for doc_id in range(count):
        words = generate_words("template", 150)
        for pos in rng.sample(range(150), 4):
            words[pos] = rng.choice(["red", "green", "blue"])
        texts[doc_id] = " ".join(words)
    return texts


def components_by_matrix(texts):
    shingle_sets = list(map(shingle_set, texts.values()))
    shingle_ids = {}
    columns = [
        [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles]
        for shingles in shingle_sets
    ]
    incidence = np.zeros((len(shingle_sets), len(shingle_ids)), np.float32)
    for row, indices in zip(incidence, columns):
        row[indices] = 1
    adjacency = 7 * (incidence @ incidence.T) >= 3 * np.add.outer(
        incidence.sum(1), incidence.sum(1)
    )
    labels = np.arange(len(shingle_sets))
    while (
        (min_labels := np.where(adjacency, labels, len(shingle_sets)).min(axis=1))
        < labels
    ).any():
        labels = min_labels[min_labels]
    return list(enumerate(labels.tolist()))


def test_text_replication_and_shuffle_scale_linearly_for_templated_pages(
    spark, monkeypatch, tmp_path
):
    tile_row_counts = spy_on_step(monkeypatch, neighbourhoods, "_compare_tiles")
    replicated_rows = {}
    metrics = {}
    for count in (1500, 3000):
        texts = make_templated_pages(count)
        with logged_work(spark, tmp_path / str(count)) as metrics[count]:
            actual = collect_sorted_rows(
                find_near_duplicates(documents(spark, texts.items())),
                "doc_id",
                "component_id",
            )
        assert actual == components_by_matrix(texts)
        replicated_rows[count] = tile_row_counts.pop() + tile_row_counts.pop()
    assert (
        replicated_rows[3000] <= 2.3 * replicated_rows[1500]
        and metrics[3000].shuffled_bytes <= 2.3 * metrics[1500].shuffled_bytes
    )


def test_identical_rows_are_deduplicated_before_comparison(
    spark, monkeypatch, tmp_path
):
    text = " ".join(generate_words("copied", 100))
    tile_row_counts = spy_on_step(monkeypatch, neighbourhoods, "_compare_tiles")
    docs = documents(spark, [(1, text), (2, f"{text} end")])
    with logged_work(spark, tmp_path / "log") as metrics:
        result = find_near_duplicates(
            docs.selectExpr("explode(array_repeat(doc_id, 10000)) AS doc_id", "text")
        )
    assert collect_sorted_rows(result.groupBy("doc_id", "component_id").count()) == [
        (1, 1, 10_000),
        (2, 1, 10_000),
    ]
    assert tile_row_counts == [2] and metrics.shuffled < 1000


def test_deduplication_merges_groups_from_original_texts_and_breaks_ties_by_text(spark):
    base_text = " ".join(generate_words("story", 100))
    original_docs = documents(
        spark,
        [
            (1, base_text),
            (2, f"{base_text} one"),
            (3, f"{base_text} two"),
            (4, "alone"),
        ],
    )
    docs = documents(
        spark,
        [
            (2, "one"),
            (3, "two"),
            (4, "b", "en"),
            (4, "a", "fr"),
            (4, "a", "de"),
            (5, "TWO"),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs, earlier=original_docs)) == [
        (2, "one", None, None, 3),
        (4, "a", "de", None, 1),
    ]


def test_job_matches_brute_force(outcomes, corpus_texts):
    assert outcomes["corpus"].result() == brute_force_duplicate_groups(corpus_texts)


def test_returns_one_result_per_edge_case_row(outcomes):
    expected_with_ids = brute_force_duplicate_groups(
        {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None}
    )
    assert outcomes["odd"].result() == [
        *sorted([*expected_with_ids, (9, 1, 9, True)]),
        *[(None, 1, None, True)] * 2,
    ]


def test_id_with_duplicate_text_preserves_links_from_its_other_text(spark):
    duplicate_text, other_text = (
        " ".join(generate_words(seed, 100)) for seed in ("copied", "other")
    )
    docs = documents(
        spark,
        [
            (1, duplicate_text),
            (2, duplicate_text),
            (2, other_text),
            (3, f"{other_text} end"),
        ],
    )
    assert collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id"
    ) == [(1, 1), (2, 1), (2, 1), (3, 1)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(outcomes):
    rows = outcomes["odd dropped"].result()
    assert [row[1] for row in rows] == [-4, 1, 2, 3, 4, 5, 7, 9, 11, 2**62, None, None]
    assert {row[5:] for row in rows} == {(1, 2, 3, 4, 5)} and {
        row[1:3] for row in rows
    } <= set(EDGE_CASE_ROWS)
    assert outcomes["empty"].result() == []
