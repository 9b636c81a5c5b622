"""Patterns, validation rules and format-preserving pseudonymization for each PII type.

Each type has a replacer that returns a candidate's pseudonym, or None if the candidate fails validation.
"""

import re
from collections.abc import Callable
from datetime import date
from itertools import accumulate, pairwise
from string import ascii_lowercase, digits
from unicodedata import category

from wayfare.llm.feistel import FeistelPermutation

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEX_LETTERS = "abcdef"
# Secrets are permuted in chunks small enough for the Feistel round function.
_SECRET_CHUNK_SIZE = 128
# A non-ASCII letter maps to a letter of the same kind within a block of this many code points.
_ALPHABET_BLOCK = 128
_known_alphabets = {
    char: alphabet for alphabet in (digits, ascii_lowercase) for char in alphabet
}

# Total digits in an international number, for calling codes with a fixed or maximum length.
_PHONE_LENGTHS = {
    10: "45 47 65",
    11: "7 27 31 32 33 34 41 48 61",
    12: "30 44 52 81 90 91",
    13: "55 86",
}

# The number of characters in each country's IBAN (ISO 13616).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
# An IBAN in groups of four ends at its country's length, even if the next word or number looks like another group.
_GROUPED_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z0-9]{{4}}){{{(length - 5) // 4}}} [A-Z0-9]{{{length % 4 or 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)

# Card number prefixes and lengths for the major networks.
_CARD_NETWORKS = {
    "Visa": r"4\d{12}(?:\d{3}){0,2}",
    "Mastercard, Mir": r"(?:5[1-5]|2[2-7])\d{14}",
    "American Express": r"3[47]\d{13}",
    "Diners Club": r"3[0689]\d{12}",
    "Discover, UnionPay, RuPay, JCB": r"(?:6[0245]|35)\d{14,17}",
}
_CARD_NUMBER_PATTERN = re.compile("|".join(_CARD_NETWORKS.values()))
# Labels suggesting that the following number is not the start of a card number.
_NON_PII_NUMBER_PREFIX = re.compile(
    r"(?i)\b(?:order|invoice|item|ticket|room|ref(?:erence)?)(?: no| number)?[ :#.]+\Z"
)
_MAX_LABEL_LENGTH = 24

# Thai, Lao and CJK text can adjoin an email address without spaces, so a name must use only these scripts or none.
_UNSPACED_SCRIPTS = "\u0e00-\u0eff\u2e80-\ud7af"
_UNSPACED_WORD = rf"(?:(?=[{_UNSPACED_SCRIPTS}])(?u:\w)){{1,63}}+"
# Treat combining accents and Indic vowel signs as part of their base letter.
_LETTER = (
    rf"(?u:[^\W_{_UNSPACED_SCRIPTS}]|(?!\w)[\u0300-\u036f\u0900-\u0963\u0966-\u0dff])"
)
_MAILBOX = rf"(?:{_LETTER}|_)(?:{_LETTER}|[_%+'-]|\.(?!\.)){{0,63}}+|{_UNSPACED_WORD}"
_LABEL = rf"(?:{_LETTER}|-){{1,63}}+|{_UNSPACED_WORD}"
_TOP_LABEL = rf"(?:(?!\d){_LETTER}){{2,24}}|{_UNSPACED_WORD}"
_MAX_DOMAIN_LENGTH = 253
# A secret follows an assignment to a credential-like name or a well-known token prefix.
_SECRET_PREFIX = r"""(?i:[a-z]{0,20}(?:key|secret|token|passw(?:or)?d)["']? ?[=:] ?["']?|bearer )|AKIA|gh[pousr]_|sk-"""

# Regex for each PII type, in order of precedence. A group named `value` marks the part to replace.
PII_PATTERNS = {
    "email": rf"(?:{_MAILBOX})@(?:(?:{_LABEL})\.){{1,126}}(?:{_TOP_LABEL})",
    "iban": (
        rf"(?=[A-Z]{{2}}\d\d )(?:{_GROUPED_IBAN})"
        r"|[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    ),
    "card": (
        # If the first of five groups looks like a year, it is not part of the card number.
        r"(?!20\d\d(?: \d{4}){4})"
        r"[2-6](?:\d{12,18}|\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{4,5}|-\d{6}-\d{4,5}))"
    ),
    "secret": rf"(?:{_SECRET_PREFIX})(?P<value>[\w+/-]{{16,4096}}+(?:\.[\w-]{{16,4096}}+){{0,4}}+)",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?P<value>(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4})"
        r"(?:x\d{1,5})?"
    ),
    "ipv4": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "date": r"\d{4}-\d{2}-\d{2}(?:T\d{2})?|\d{4}/\d{2}/\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4}",
    "foreign_phone": r"\+[2-9](?:[ -]?\d){7,14}",
}
# Every PII match also contains a match of this prefilter, which Arrow evaluates much faster.
PII_PREFILTER_PATTERN = r"@|[0-9][ ./-]?[0-9]|(?i:(key|secret|token|passw(or)?d).? ?[=:]|bearer )|AKIA|gh._|sk-"


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_trailing_digits(value: str, new_digits: list[str]) -> str:
    """Replace the last digits of `value` with `new_digits`, preserving separators."""
    digit_iter = iter([*_extract_digits(value)[: -len(new_digits)], *new_digits])
    return re.sub(r"\d", lambda _: next(digit_iter), value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _replace_card(value: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize a Luhn-valid number, keeping its first digit (two if it is a 2) and recomputing the check digit."""
    number = _extract_digits(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    network = number[:2] if number[0] == "2" else number[0]
    account = number[len(network) : -1]
    account = permutation.fields(f"card {network}", account, [digits] * len(account))
    return _replace_trailing_digits(
        value, [*account, _luhn_check_digit(network + "".join(account))]
    )


def card_likelihood_score(text: str, start: int, length: int) -> int:
    """Score how likely a Luhn-valid number is to be a card, weighting a network match above the preceding words."""
    matches_network = bool(
        _CARD_NUMBER_PATTERN.fullmatch(_extract_digits(text[start : start + length]))
    )
    return 2 * matches_network + (
        not _NON_PII_NUMBER_PREFIX.search(
            text, max(start - _MAX_LABEL_LENGTH, 0), start
        )
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00".replace(" ", "")
    )
    return f"{98 - int(number) % 97:02}"


def _replace_iban(value: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize an IBAN that passes the mod-97 check, keeping its country code and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_alphanumerics(f"iban {country}", account, permutation)
    return country + _iban_check_digits(country, account) + account


def _fold_case(char: str) -> str:
    """Lowercase a character if the conversion round-trips; otherwise return it unchanged."""
    lowered = char.lower()
    return lowered if len(lowered) == 1 and lowered.upper() == char else char


def _alphabet_for(folded: str) -> str:
    """Return the replacement alphabet for a case-folded letter or a digit."""

    def get_char_properties(char: str) -> tuple[str, bool, bool]:
        return (
            category(char),
            _fold_case(char) == char,
            char.upper() != char and _fold_case(char.upper()) == char,
        )

    if folded not in _known_alphabets:
        block_start = ord(folded) - ord(folded) % _ALPHABET_BLOCK
        properties = get_char_properties(folded)
        alphabet = "".join(
            char
            for char in map(chr, range(block_start, block_start + _ALPHABET_BLOCK))
            if get_char_properties(char) == properties
        )
        _known_alphabets.update(dict.fromkeys(alphabet, alphabet))
    return _known_alphabets[folded]


def _permute_alphanumerics(
    tweak: str,
    value: str,
    permutation: FeistelPermutation,
    get_alphabet: Callable[[str], str] = _alphabet_for,
    is_valid: Callable[[list[str]], bool] = lambda _: True,
) -> str:
    """Permute letters and digits, preserving character class, script and case. The mapping is case-insensitive."""
    chars = list(value)
    positions = [
        position
        for position, char in enumerate(value)
        if char.isalpha() or char in digits
    ]
    folded = [_fold_case(value[position]) for position in positions]
    for position, old, new in zip(
        positions,
        folded,
        permutation.fields(tweak, folded, list(map(get_alphabet, folded)), is_valid),
    ):
        chars[position] = new if value[position] == old else new.upper()
    return "".join(chars)


def _replace_secret(value: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize a token containing both letters and digits, preserving whether it is hexadecimal."""

    def has_non_hex_letter(chars: str | list[str]) -> bool:
        return any(char.isalpha() and char not in _HEX_LETTERS for char in chars)

    def permute_chunk(chunk: str) -> str:
        if has_non_hex_letter(chunk.lower()):
            return _permute_alphanumerics(
                "secret", chunk, permutation, is_valid=has_non_hex_letter
            )
        return _permute_alphanumerics(
            "secret",
            chunk,
            permutation,
            lambda char: digits if char.isdigit() else _HEX_LETTERS,
        )

    if not (re.search("[A-Za-z]", value) and re.search("[0-9]", value)):
        return None
    return "".join(
        permute_chunk(value[offset : offset + _SECRET_CHUNK_SIZE])
        for offset in range(0, len(value), _SECRET_CHUNK_SIZE)
    )


def _replace_email(value: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize an email address, mapping each domain consistently and preserving the top-level domain."""
    mailbox, domain = value.split("@")
    if len(domain) > _MAX_DOMAIN_LENGTH:
        return None
    name, _, tld = domain.rpartition(".")
    new_name = _permute_alphanumerics("domain", name, permutation)
    # Each domain has its own mailbox permutation. Sorting makes the tweak the same in both directions.
    tweak = f"mailbox {sorted([name.lower(), new_name.lower()])}"
    return f"{_permute_alphanumerics(tweak, mailbox, permutation)}@{new_name}.{tld}"


def _is_valid_ssn(number: str | list[str]) -> bool:
    area, group, serial = (
        int("".join(part)) for part in (number[:3], number[3:5], number[5:])
    )
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _replace_ssn(value: str, permutation: FeistelPermutation) -> str | None:
    number = _extract_digits(value)
    if not _is_valid_ssn(number):
        return None
    return _replace_trailing_digits(
        value, permutation.fields("ssn", number, [digits] * 9, _is_valid_ssn)
    )


def _replace_nanp_phone(value: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize a North American phone number. Valid area and exchange codes do not start with 0 or 1.

    An invalid number is still accepted if it has a plus sign or parentheses, and its pseudonym is also invalid.
    """
    number = _extract_digits(value)[-10:]
    domains = [digits] * 10
    for position in (0, 3):
        domains[position] = digits[:2] if number[position] in digits[:2] else digits[2:]
    if digits[:2] in domains and "+" not in value and "(" not in value:
        return None
    return _replace_trailing_digits(value, permutation.fields("phone", number, domains))


def _replace_international_phone(
    value: str, permutation: FeistelPermutation
) -> str | None:
    """Pseudonymize a non-NANP international phone number, keeping its first two digits.

    Rejects candidates that continue past a space after reaching the country's length. From nine digits
    on, a group much shorter than the previous one is also rejected, as it is probably a count or a date.
    """
    region = _extract_digits(value)[:2]
    number = _extract_digits(value)[2:]
    full_lengths = [
        length
        for length, codes in _PHONE_LENGTHS.items()
        if region.startswith(tuple(codes.split()))
    ]
    group_lengths = [len(_extract_digits(group)) for group in value.split(" ")]
    for digit_count, (current_length, next_length) in zip(
        accumulate(group_lengths), pairwise(group_lengths)
    ):
        if digit_count in full_lengths or (
            digit_count >= 9 and next_length <= current_length - 2
        ):
            return None
    return _replace_trailing_digits(
        value, permutation.fields(f"phone {region}", number, [digits] * len(number))
    )


def _replace_ipv4(value: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    parts = value.split(".")
    octets = list(map(int, parts))
    domains = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if not all(octet in domain for octet, domain in zip(octets, domains, strict=True)):
        return None
    return ".".join(map(str, permutation.fields("ipv4", octets, domains)))


def _parse_date(value: str) -> tuple[int, tuple[str, ...]] | None:
    """Return the ordinal and field order of a valid date in 1900-2099, or None. Ambiguous slash dates are month-first."""
    numbers = re.findall(r"\d+", value)
    if len(numbers[0]) == 4:
        field_order = ("year", "month", "day")
    else:
        field_order = (
            ("month", "day", "year")
            if "/" in value and int(numbers[0]) <= 12
            else ("day", "month", "year")
        )
    try:
        ordinal = date(
            **dict(zip(field_order, map(int, numbers), strict=True))
        ).toordinal()
    except ValueError:
        return None
    return (ordinal, field_order) if ordinal in _DATE_ORDINALS else None


def _replace_date(value: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize a date, preserving its width, parsed field order and any time component."""
    value, *time_suffix = value.partition("T")
    if not (parsed := _parse_date(value)):
        return None
    ordinal, field_order = parsed

    def format_date(new_ordinal: int) -> str:
        fields = (getattr(date.fromordinal(new_ordinal), name) for name in field_order)
        return re.sub(
            r"\d+", lambda match: str(next(fields)).zfill(len(match[0])), value
        )

    def preserves_format(candidate: list[int]) -> bool:
        return len(text := format_date(*candidate)) == len(value) and _parse_date(
            text
        ) == (*candidate, field_order)

    return format_date(
        *permutation.fields("date", [ordinal], [_DATE_ORDINALS], preserves_format)
    ) + "".join(time_suffix)


REPLACERS: dict[str, Callable[[str, FeistelPermutation], str | None]] = {
    "email": _replace_email,
    "iban": _replace_iban,
    "card": _replace_card,
    "secret": _replace_secret,
    "ssn": _replace_ssn,
    "phone": _replace_nanp_phone,
    "ipv4": _replace_ipv4,
    "date": _replace_date,
    "foreign_phone": _replace_international_phone,
}
