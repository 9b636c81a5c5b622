"""PII pseudonymization tests. All numbers, addresses and keys are synthetic or published test values."""

import re
from contextlib import suppress
from datetime import date, datetime
from ipaddress import IPv4Address
from itertools import combinations
from unicodedata import category

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_DOCS, documents, deterministic_settings
from tests.support import collect_sorted_rows
from wayfare.llm.feistel import FeistelPermutation
from wayfare.llm.inputs import PSEUDONYM_KEY_SETTING
from wayfare.llm.jobs import pseudonymized_documents, trial_pseudonyms
from wayfare.llm.pseudonyms import find_pii_spans, pseudonymize, replace_pii
from wayfare.session import using_settings

KEY = b"test key"
FORWARDS = FeistelPermutation(KEY)
BACKWARDS = FeistelPermutation(KEY, backwards=True)

PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "5500 0000 0000 0004",
        "3400-000000-00009",
        "3056 930902 5904",
        "2223003122003222",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "DE89 3704 0044 0532 0130 00",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ],
    "ssn": ["078-05-1120"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+12025550143",
        "(202) 555 0143",
        "+1 (102) 555-0143",
    ],
    "foreign_phone": [
        "+44 20 7946 0958",
        "+7 495 123-45-67",
        "+49 302-555-0143",
        "+33 1 23 45 67 89",
    ],
    "ipv4": ["192.0.2.14", "0.0.0.0"],
    "date": ["2020-02-29", "29.02.2020", "2/9/1999", "25/12/1980", "1999/12/31"],
    "email": [
        *(
            "Jo.Doe+7@mail.example.com",
            "o'neil@example.org",
            "émile.garcía@example.org",
            "jo@a.b.c.d.example.org",
        ),
        *(
            "Иван@example.com",
            "éé@example.com",
            "İßς@пример.рф",
            "用户@example.com",
            "jo_2020-02-29@example.org",
        ),
    ],
}
NON_PII_SAMPLES = [
    *(
        "4111111111111112",
        "a4111111111111111",
        "GB83WEST12345698765432",
        "666-05-1120",
        "102-555-0143",
    ),
    *(
        "256.0.2.14",
        "1.2.3.4.5",
        "01.2.3.4",
        "2021-02-29",
        "1850-01-01",
        "12345",
        "@home",
        "٢٠٢٠",
    ),
]


def shape(value):
    return [
        (category(char), char.isascii()) if char.isalnum() else char for char in value
    ]


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def pseudonym(value, permutation=FORWARDS):
    return replace_pii(value, permutation)[0]


@pytest.mark.parametrize("bound", [1, 2, 3, 10, 257, 1000])
def test_feistel_network_is_invertible_permutation_of_any_domain(bound):
    permuted = [FORWARDS.number("test", value, bound) for value in range(bound)]
    assert (
        sorted(permuted)
        == [BACKWARDS.number("test", value, bound) for value in permuted]
        == list(range(bound))
    )


@pytest.mark.parametrize(
    "kind, value",
    [(kind, value) for kind, values in PII_SAMPLES.items() for value in values],
)
def test_pseudonym_is_format_preserving_valid_and_key_dependent(kind, value):
    text, spans = replace_pii(f"\U0001f600 see {value}.", FORWARDS)
    replacement = text[6:-1]
    assert spans == [(kind, 6, len(value))]
    assert (
        replacement != value
        and shape(replacement) == shape(value)
        and replacement != pseudonym(value, FeistelPermutation(b"other key"))
    )
    assert replace_pii(replacement, BACKWARDS) == (value, [(kind, 0, len(value))])


@pytest.mark.parametrize(
    "context, value",
    [
        ("write to...{}", "jo@example.org"),
        ("--{}", "jo@example.org"),
        ("'{}'", "jo@example.org"),
        ("paid in 2024 {}", "4111 1111 1111 1111"),
        ("{} 2027", "2223 0031 2200 3222"),
        ("{} BANK", "BE68 5390 0754 7034"),
        ("{} 250 EUR", "BE68 5390 0754 7034"),
        ("{}x12", "202-555-0143"),
        ("AB12 {}", "4111 1111 1111 1111"),
        ("order 3456 {}", "4111 1111 1111 1111"),
        ("card_{}_old", "4111111111111111"),
        ("请联系{}谢谢", "jo@example.org"),
        ("{} 12 items", "+49 30 1234567"),
        ("{} 12 items", "+33 1 23 45 67 89"),
    ],
)
def test_surrounding_text_does_not_affect_detection_or_pseudonym(context, value):
    pseudonymized = pseudonym(context.format(value))
    assert value not in pseudonymized and pseudonymized == context.format(
        pseudonym(value)
    )
    assert pseudonym(pseudonymized, BACKWARDS) == context.format(value)


@pytest.mark.parametrize("mailbox", ["иван", "éé", "用户", "e\u0301va", "रामन"])
def test_email_local_part_is_fully_replaced_in_any_script(mailbox):
    pseudonymized, spans = replace_pii(f"{mailbox}@example.com", FORWARDS)
    assert not pseudonymized.startswith(mailbox) and spans == [
        ("email", 0, len(pseudonymized))
    ]


@pytest.mark.parametrize(
    "context, secret",
    [
        ('token = "{}"', "0123456789abcdef" * 2),
        ("DB_PASSWORD={};", "madeUp4TheTest-0000"),
        ("apiKey: {}", "a1" * 100 + "." + "Zz9" * 50),
        ("Bearer {}.", "made-up-for-the-test-1"),
    ],
)
def test_secret_after_keyword_is_permuted_within_its_alphabet(context, secret):
    pseudonymized, ((kind, start, length),) = replace_pii(
        context.format(secret), FORWARDS
    )
    replacement = pseudonymized[start : start + length]
    assert (
        kind == "secret"
        and pseudonymized == context.format(replacement)
        and replacement != secret
        and shape(replacement) == shape(secret)
    )
    assert bool(re.search("[g-z]", replacement)) == bool(re.search("[g-z]", secret))
    assert (
        pseudonym(pseudonymized, BACKWARDS) == context.format(secret)
        and pseudonym(secret) == secret
    )


def is_valid_value(value):
    """Return whether the value is valid PII, using checks independent of the code under test."""
    normalized = re.sub("[ -]", "", value)
    if re.fullmatch(r"[2-6]\d{12,18}|[2-6]\d{3}([ -])\d{4}\1\d{4}\1\d{4}", value):
        return passes_luhn(normalized)
    if re.fullmatch(r"[A-Z]{2}\d\d([A-Z\d]{11,30}|( [A-Z\d]{4}){2,7})", value):
        return (
            int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
            % 97
            == 1
        )
    with suppress(ValueError):
        return bool(IPv4Address(value))
    for date_format in ("%m/%d/%Y", "%d.%m.%Y", *["%Y-%m-%d"] * (len(value) == 10)):
        with suppress(ValueError):
            return (
                " " not in value
                and 1900 <= datetime.strptime(value, date_format).year < 2100
            )
    ssn_pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    phone_pattern = r"[2-9]\d\d[.-][2-9]\d\d[ .-]\d{4}"
    return bool(
        re.fullmatch(
            rf"{ssn_pattern}|{phone_pattern}|\w{{1,64}}@[a-z]+\.[a-z]{{2,9}}", value
        )
    )


FRAGMENTS = [
    *(
        "4111 1111 1111 1111",
        "4111111111111111",
        "5500-0000-0000-0004",
        "BE68 5390 0754 7034",
        "078-05-1120",
    ),
    *(
        "202-555-0143",
        "2020-02-29",
        "2/9/1999",
        "192.0.2.14",
        "иван@example.com",
        "+49 30 1234567",
        "+44 20",
    ),
    *("AB12", "BE68", "1111", "202", "12", "card", "key=", "@", "+1"),
]
fragments = st.sampled_from(FRAGMENTS) | st.integers(2100, 6999).map(str)


@deterministic_settings
@given(
    st.lists(
        st.tuples(fragments, st.sampled_from("   -_/,")).map("".join), max_size=7
    ).map("".join)
)
def test_no_word_aligned_pii_substring_is_missed(text):
    pseudonymized, spans = replace_pii(text, FORWARDS)
    covered = [
        pos for _, start, length in spans for pos in range(start, start + length)
    ]
    assert (
        covered == sorted(set(covered))
        and replace_pii(pseudonymized, BACKWARDS, spans)[0] == text
    )
    assert all(
        old == new or pos in covered
        for pos, (old, new) in enumerate(zip(text, pseudonymized, strict=True))
    )
    boundaries = sorted(
        {boundary for word in re.finditer(r"[^\W_]+", text) for boundary in word.span()}
    )
    for start, end in combinations(boundaries, 2):
        assert not is_valid_value(text[start:end]) or set(covered) & set(
            range(start, end)
        ), text[start:end]


def test_card_is_detected_after_numeric_prefix_or_phone_number():
    for number in range(2000, 7000, 7):
        assert "4111 1111 1111 1111" not in pseudonym(
            f"order {number} 4111 1111 1111 1111"
        )
    assert find_pii_spans("+49 30 1234 4111 1111 1111 1111") == [
        ("foreign_phone", 0, 11),
        ("card", 12, 19),
    ]


@pytest.mark.parametrize(
    "context, numbers",
    [
        ("order {number} {card}", range(2000, 7000)),
        ("Invoice no. {number} {card} was paid", range(2000, 7000)),
        (
            "{number} {card}",
            [*range(2800, 3500), *range(3600, 4000), *range(5600, 6000)],
        ),
        ("card {card} {number}", range(1000, 10_000)),
    ],
)
@pytest.mark.parametrize("card", ["4111 1111 1111 1111", "5555 5555 5555 4444"])
def test_card_pseudonym_is_stable_when_adjacent_number_makes_match_ambiguous(
    context, numbers, card
):
    def count_luhn_matches(number):
        groups = re.findall(r"\d{4}", context.format(number=number, card=card))
        return sum(passes_luhn("".join(groups[start : start + 4])) for start in (0, 1))

    ambiguous = [number for number in numbers if count_luhn_matches(number) == 2]
    assert len(ambiguous) > 100
    for number in ambiguous:
        expected = context.format(number=number, card=pseudonym(card))
        assert pseudonym(context.format(number=number, card=card)) == expected


@pytest.mark.parametrize("count", [2, 3, 2000])
def test_consecutive_cards_are_not_matched_across_boundaries(count):
    # Any four of these digit groups form a valid card number.
    card = "4242 4242 4242 4242"
    assert pseudonym("order " + " ".join([card] * count)) == "order " + " ".join(
        [pseudonym(card)] * count
    )


def test_pseudonyms_pass_independent_validation():
    assert passes_luhn(pseudonym("4111111111111111"))
    iban = pseudonym("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(pseudonym("203.0.113.255")) and date.fromisoformat(
        pseudonym("2020-02-29")
    )


def test_pseudonym_is_consistent_across_formats():
    assert pseudonym("4111 1111 1111 1111").replace(" ", "") == pseudonym(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", pseudonym("+1 (202) 555-0143")) == "1" + pseudonym(
        "202.555.0143"
    ).replace(".", "")
    assert pseudonym("29.02.2020").split(".")[::-1] == pseudonym("2020-02-29T10:30")[
        :10
    ].split("-")
    assert pseudonym("JO@EXAMPLE.COM").lower() == pseudonym("jo@example.com")


@pytest.mark.parametrize(
    "text",
    [
        *NON_PII_SAMPLES,
        pytest.param(f"jo@{('a' * 60 + '.') * 120}org", id="endless domain"),
    ],
)
def test_non_pii_is_unchanged(text):
    assert replace_pii(text, FORWARDS) == (text, [])


@deterministic_settings
@given(
    st.lists(
        st.sampled_from([*sum(PII_SAMPLES.values(), []), *NON_PII_SAMPLES]), max_size=6
    ),
    st.sampled_from([", ", "\n"]),
)
def test_text_with_multiple_values_round_trips(values, separator):
    assert pseudonym(separator.join(values)) == separator.join(map(pseudonym, values))
    assert pseudonym(pseudonym(separator.join(values)), BACKWARDS) == separator.join(
        values
    )


def test_pseudonyms_are_consistent_across_docs_and_edge_case_docs_are_unchanged(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (20, "card 4111111111111111"),
        (21, "1 " * 200_000 + "at the end: 4111111111111111"),
    ]
    pseudonymized_df = pseudonymize(
        documents(spark, rows).selectExpr("*", "'clash' AS pii_spans", "1 AS spans"),
        KEY,
    )
    *edge_case_rows, short_row, long_row = pseudonymized_df.collect()
    assert [
        (row.doc_id, row.text, row.pii_spans, row.spans) for row in edge_case_rows
    ] == [(*row, [], 1) for row in EDGE_CASE_DOCS]
    assert short_row.text[-16:] == long_row.text[-16:] == pseudonym("4111111111111111")
    assert short_row.pii_spans == [("card", 5, 16)]
    assert [
        (row.doc_id, row.text)
        for row in pseudonymize(pseudonymized_df, KEY, restore=True).collect()
    ] == rows
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_job_replaces_all_pii_using_session_key_and_preserves_other_text(
    spark, corpus, corpus_texts
):
    pii_pattern = re.compile(
        r'\S+@\S+\.com|\b[2-6]\d{15}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|(?i:token) = "\w{40}"'
    )
    with using_settings(spark, {PSEUDONYM_KEY_SETTING: KEY.decode()}):
        rows = pseudonymized_documents(spark, corpus).collect()
    assert len(rows) == len(corpus_texts) and any(row.n_values for row in rows)
    for row in rows:
        values = [
            match
            for match in pii_pattern.findall(corpus_texts[row.doc_id])
            if not match.isdigit() or passes_luhn(match)
        ]
        assert row.n_values == len(values) and not any(
            value in row.text for value in values
        )
        assert row.text == pii_pattern.sub(
            lambda value: pseudonym(value[0]), corpus_texts[row.doc_id]
        )


def test_job_requires_key_and_trial_derives_key_from_all_texts(spark, tmp_path):
    for name in ("one", "other"):
        documents(spark, [(1, "4111111111111111"), (2, name)]).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    with pytest.raises(ValueError, match=PSEUDONYM_KEY_SETTING):
        pseudonymized_documents(spark, f"{tmp_path}/one")
    data_dirs = (f"{tmp_path}/{name}" for name in ("one", "one", "other"))
    first_row, rerun_row, other_row = (
        collect_sorted_rows(trial_pseudonyms(spark, data_dir))[0]
        for data_dir in data_dirs
    )
    assert first_row == rerun_row != other_row and passes_luhn(first_row[1])
