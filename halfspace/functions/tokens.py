"""SQL expressions for tokenizing and parsing, shared by all text formats.

Spark's casts accept values that the formats do not (``nan``, ``1d``, padded text), so every token
is validated against a regex before it is cast.
"""

WHITESPACE = r"[ \t\r]"
TOKEN = r"[^ \t\r]+"

# Possessive quantifiers keep matching linear-time and non-recursive on very long lines.
INTEGER = r"[+-]?+[0-9]++"
NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches ``pattern``."""
    return rf'({text} RLIKE r"\A(?:{pattern})\z")'


def find_all(text: str, pattern: str, group: int = 0) -> str:
    return f'regexp_extract_all({text}, r"{pattern}", {group})'


def tokens(text: str) -> str:
    return find_all(text, TOKEN)


def has_tokens(text: str) -> str:
    return f'coalesce({text} RLIKE r"{TOKEN}", false)'


def to_integer(token: str) -> str:
    """Parse the token as a 32-bit integer, yielding null if it is invalid."""
    return f"IF({matches(token, INTEGER)}, try_cast({token} AS INT), NULL)"


def to_number(token: str) -> str:
    """Parse the token as a finite double, yielding null if it is invalid."""
    value = f"try_cast({token} AS DOUBLE)"
    return f"IF({matches(token, NUMBER)} AND {is_finite(value)}, {value}, NULL)"


def to_numbers(text: str) -> str:
    """Parse a line as an array of doubles, yielding null if it is blank or has a non-decimal token."""
    line_pattern = f"{WHITESPACE}*+{NUMBER}(?:{WHITESPACE}++{NUMBER})*+{WHITESPACE}*+"
    return f"IF({matches(text, line_pattern)}, CAST({tokens(text)} AS ARRAY<DOUBLE>), NULL)"


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. NaN fails because Spark orders it above infinity."""
    return f"(abs({value}) < double('inf'))"


def all_finite(values: str) -> str:
    min_max_finite = (
        f"{is_finite(f'array_min({values})')} AND {is_finite(f'array_max({values})')}"
    )
    return f"(size({values}) = 0 OR {min_max_finite})"
