"""Building blocks of the expected-result SQL (DuckDB dialect) that states what jobs return.

DuckDB refuses to decode invalid UTF-8, while the jobs replace each maximal invalid
subsequence with U+FFFD. ``duck_utf8`` spells that rule out in SQL: the bytes are
written as hex, a regex walks them one token at a time (a complete valid sequence, the
longest prefix of one that is cut short, or any single byte), and every token that is
not a complete sequence becomes EF BF BD.
"""

from __future__ import annotations

_T = "[89AB][0-9A-F]"  # one continuation byte, as hex
# Complete UTF-8 sequences, as hex, per the Unicode table of well-formed byte sequences.
_VALID = "|".join(
    [
        "[0-7][0-9A-F]",
        "C[2-9A-F]" + _T,
        "D[0-9A-F]" + _T,
        "E0[AB][0-9A-F]" + _T,
        "E[1-9ABCEF]" + _T + _T,
        "ED[89][0-9A-F]" + _T,
        "F0(?:9[0-9A-F]|[AB][0-9A-F])" + _T + _T,
        "F[1-3]" + _T + _T + _T,
        "F48[0-9A-F]" + _T + _T,
    ]
)
# Prefixes of those sequences that end early; each is replaced as one unit.
_CUT = "|".join(
    [
        "F0(?:9[0-9A-F]|[AB][0-9A-F])" + _T,
        "F[1-3]" + _T + _T,
        "F48[0-9A-F]" + _T,
        "E0[AB][0-9A-F]",
        "E[1-9ABCEF]" + _T,
        "ED[89][0-9A-F]",
        "F0(?:9[0-9A-F]|[AB][0-9A-F])",
        "F[1-3]" + _T,
        "F48[0-9A-F]",
    ]
)


def duck_utf8(expr: str) -> str:
    """SQL decoding the blob ``expr`` as UTF-8 with U+FFFD for invalid subsequences."""
    marked = f"regexp_replace(hex({expr}), '({_VALID})|({_CUT})|(..)', '\\1<\\2\\3>', 'g')"
    fixed = f"regexp_replace(replace({marked}, '<>', ''), '<[0-9A-F]+>', 'EFBFBD', 'g')"
    return f"decode(unhex({fixed}))"


def duck_java_split(expr: str, sep: str) -> str:
    """SQL for a Java-style split at one character: trailing empty tokens dropped."""
    return (
        f"(case when {expr} = '' then [''] "
        f"when rtrim({expr}, '{sep}') = '' then []::varchar[] "
        f"else string_split(rtrim({expr}, '{sep}'), '{sep}') end)"
    )


def duck_utf16_length(expr: str) -> str:
    """SQL for the length in UTF-16 code units: characters beyond U+FFFF count twice."""
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
