import os
import random
import zlib
from collections import Counter
from math import exp, log
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents
from tests.support import collect_sorted_rows
from wayfare.llm.jobs import document_languages
from wayfare.llm.language import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
    filter_by_language,
)

LABELLED_DOCS = [
    (1, "the weather is with the others", "en"),
    (2, "what they thought of that", "en"),
    (3, "die Stra\xdfe f\xfchrt \xfcber die Br\xfccke", "de"),
    (4, None, "fr"),
    (5, "ein Text ohne Sprache", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, LABELLED_DOCS))


def grams(text):
    padded = (
        "   "
        + "".join(char.lower() if char.isalpha() else " " for char in text)
        + "   "
    )
    ngrams = (
        padded[start : start + length]
        for start in range(len(padded) - 3)
        for length in range(1, 5)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


@pytest.mark.parametrize(
    "text",
    ["b-Ab", "c ba, bc", " " * 65_531 + "ba b" + " " * 65_533 + "bc ab"],
    ids=len,
)
def test_scores_match_exact_ngram_naive_bayes_within_and_across_blocks(spark, text):
    training = {"a": ["ab", "ba b"], "b": ["Bc, ab"]}
    rows = [
        (0, sample, language)
        for language, samples in training.items()
        for sample in samples
    ]
    counts = {
        language: sum(map(grams, samples), Counter())
        for language, samples in training.items()
    }
    log_scores = {
        language: log(len(training[language]))
        + sum(
            frequency
            * log((language_counts[ngram] + 1) / (language_counts.total() + 2**16))
            for ngram, frequency in grams(text).items()
            if any(ngram in vocabulary for vocabulary in counts.values())
        )
        for language, language_counts in counts.items()
    }
    best_lang = max(log_scores, key=log_scores.get)
    fitted_model = fit_language_model(documents(spark, rows), smoothing=1)
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, text)]), fitted_model),
        "lang_pred",
        "score",
    ) == [
        (
            best_lang,
            pytest.approx(
                1
                / sum(
                    exp(score - log_scores[best_lang]) for score in log_scores.values()
                ),
                abs=1e-4,
            ),
        )
    ]


def test_classifies_edge_case_rows_without_truncating_long_texts(spark, model):
    long_text = "the weather " * 10_000 + "\xfcber die Br\xfccke " * 30_000
    lang_by_text = {
        None: "und",
        "": "und",
        "12 ?! \U0001f600": "und",
        "THE OTHERS": "en",
        long_text: "de",
        "中": "en",
    }
    docs = documents(
        spark, [(None, text) for text in [*lang_by_text, *lang_by_text]]
    ).selectExpr("*", "'clash' AS score")
    rows = identify_languages(docs, model).collect()
    assert model.languages == ("de", "en")
    assert [row.lang_pred for row in rows] == [*lang_by_text.values()] * 2
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1 for row in rows
    )


def test_filter_drops_low_confidence_texts_and_preserves_columns(spark, model):
    docs = documents(
        spark, [(1, "the weather"), (2, "123"), (3, None), (4, "中")]
    ).selectExpr("*", "0 AS score")
    assert collect_sorted_rows(filter_by_language(docs, model, min_score=0.9)) == [
        (1, "the weather", None, None, 11, 0)
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_docs = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    assert (
        collect_sorted_rows(
            identify_languages(tied_docs, fit_language_model(tied_docs)),
            "lang_pred",
            "score",
        )
        == [("x", 0.5)] * 2
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs = documents(spark, [(1, "text"), (2, "42")])
    assert (
        collect_sorted_rows(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs, empty_model), "doc_id") == [
        (1,)
    ]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_rejects_too_many_labels(spark):
    with pytest.raises(Exception, match="more than"):
        fit_language_model(
            documents(
                spark, [(label, "a", str(label)) for label in range(MAX_LANGUAGES + 1)]
            )
        )


def test_accuracy_on_held_out_documents(spark, corpus):
    table = pq.read_table(f"{corpus}/documents.parquet")
    labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    rows = document_languages(spark, corpus).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        id_: zlib.crc32(b"%d" % id_) % 4 == 2 for id_ in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_filter_drops_unknown_scripts_and_gibberish_keeps_clean_texts_and_applies_allowlist(
    spark,
):
    docs = spark.read.parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")
    )
    # Synthetic, deliberately mislabelled samples: Russian, Chinese, Greek, and two kinds of gibberish.
    texts = [
        "Это предложение написано по-русски",
        "这是一个用中文写的句子",
        "Αυτό είναι ελληνικά",
    ]
    texts += [
        "asdf jkl qwer uiop zxcv",
        "".join(random.Random(0).choices(ascii_lowercase + " " * 5, k=3000)),
    ]
    noisy_docs = docs.union(documents(spark, [(-1, text, "es") for text in texts]))
    model = fit_language_model(noisy_docs)
    retained_ids = collect_sorted_rows(filter_by_language(noisy_docs, model), "doc_id")
    assert (-1,) not in retained_ids and len(retained_ids) >= 0.99 * docs.count()
    lang_counts = Counter(
        language
        for (language,) in collect_sorted_rows(
            filter_by_language(noisy_docs, model, ["de", "fr"]), "lang"
        )
    )
    assert lang_counts["de"] + lang_counts["fr"] >= 0.99 * max(
        lang_counts.total(), docs.where("lang IN ('de', 'fr')").count()
    )
    with pytest.raises(ValueError, match="ru"):
        filter_by_language(noisy_docs, model, ["de", "ru"])
