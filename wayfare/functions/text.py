"""Strict parsing helpers for comma-separated text that treat quotes and spaces as literal characters."""


def _full_match(text: str, pattern: str) -> str:
    # `$` would also match before a final line terminator; `\z` does not.
    return rf"({text}) RLIKE r'\A(?:{pattern})\z'"


def does_not_match(text: str, pattern: str) -> str:
    """Check whether the text is null or does not fully match the regular expression."""
    return f"(({_full_match(text, pattern)}) IS NOT TRUE)"


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    """Cast the text to `data_type`, returning null if it does not fully match the pattern or the cast fails."""
    return f"IF({_full_match(text, pattern)}, try_cast({text} AS {data_type}), NULL)"


def strip_carriage_return(text: str) -> str:
    """Remove a single trailing carriage return, if present."""
    return (
        rf"IF(endswith({text}, '\r'), substring({text}, 1, length({text}) - 1), {text})"
    )


def strip_trailing_commas(text: str) -> str:
    """Remove trailing empty fields."""
    return f"trim(TRAILING ',' FROM {text})"
