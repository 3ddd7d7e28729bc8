"""Column builders for text: decoding, line ends and the tokenization rules.

All of them are plain Spark SQL expressions, so they run inside whole-stage code
generation and need no Python workers.

The tokenizers follow these rules:

* ``split_dropping_trailing`` is a Java-style ``String.split``: leading and inner empty
  tokens stay, trailing empty tokens go, an empty text gives one empty token and a text
  made only of separators gives none.
* ``tokens_whitespace`` is the same rule with runs of whitespace as the separator.
* ``tokens_glued`` deletes line feeds (gluing the words on both sides), splits at single
  spaces and drops empty tokens.
* ``tokens_normalized`` splits at single spaces, trims control characters and spaces,
  drops empty pieces and lowercases.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace set of Java's \s: space, TAB, LF, VT, FF and CR.
WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
# Characters that would make a one-character split pattern a regex.
_REGEX_META = ".$|()[{^?*+\\"
# Characters a Java trim() removes: every code point up to U+0020.
CONTROL_OR_SPACE_CLASS = r"[\x00-\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_class(chars: str) -> str:
    """A regex character class matching exactly the characters in ``chars``."""
    if not chars:
        raise ValueError("need at least one separator character")
    return "[" + "".join(re.escape(ch).replace("]", r"\]") for ch in chars) + "]"


def _split_pattern(chars: str, runs: bool) -> str:
    """The pattern ``split`` gets: a bare character when possible, which Java splits
    without compiling a regex for every row."""
    if len(chars) == 1 and not runs and chars not in _REGEX_META:
        return chars
    return char_class(chars) + ("+" if runs else "")


def decode_utf8(c: Column | str) -> Column:
    """UTF-8 bytes to text; each maximal invalid subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def encode_utf8(c: Column | str) -> Column:
    """Text to its UTF-8 bytes."""
    return F.encode(_col(c), "UTF-8")


def chomp_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing code points up to U+0020, like Java's trim()."""
    pattern = rf"^{CONTROL_OR_SPACE_CLASS}+|{CONTROL_OR_SPACE_CLASS}+\z"
    return F.regexp_replace(_col(c), pattern, "")


def split_dropping_trailing(c: Column | str, sep_chars: str, runs: bool = False) -> Column:
    """Java-style split at any of the separator characters ``sep_chars``.

    With ``runs`` a whole run of separator characters counts as one separator. Leading
    and inner empty tokens are kept, trailing ones dropped; ``""`` gives ``[""]`` and a
    text of only separators ``[]``. Trailing separators are removed with ``rtrim``.
    """
    text = _col(c)
    stripped = F.rtrim(text, F.lit(sep_chars))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _split_pattern(sep_chars, runs), -1))
    )


def tokens_literal(c: Column | str, sep: str = " ") -> Column:
    """Tokens of a Java ``split`` at one literal separator character."""
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    return split_dropping_trailing(c, sep)


def tokens_whitespace(c: Column | str) -> Column:
    """Tokens split at runs of whitespace; leading whitespace gives one empty token."""
    return split_dropping_trailing(c, WHITESPACE, runs=True)


def tokens_glued(c: Column | str) -> Column:
    """Delete every LF, split at single spaces and drop empty tokens."""
    return F.array_remove(F.split(F.replace(_col(c), F.lit("\n"), F.lit("")), " ", -1), "")


def tokens_nonempty(c: Column | str, sep: str = " ") -> Column:
    """Split at a single separator character and drop empty tokens."""
    return F.array_remove(F.split(_col(c), _split_pattern(sep, False), -1), "")


def tokens_normalized(c: Column | str) -> Column:
    """Split at single spaces, trim control characters, drop empties and lowercase.

    Computed on the whole text rather than token by token: after lowercasing and
    trimming both ends, every run of code points up to U+0020 that holds a space is
    exactly where one token's trimmed end meets the next one's trimmed start, so
    splitting at those runs gives the same tokens without a per-token regex.
    """
    text = trim_control(F.lower(_col(c)))
    return F.array_remove(F.split(text, rf"{CONTROL_OR_SPACE_CLASS}*[ ]{CONTROL_OR_SPACE_CLASS}*", -1), "")


def format_message(c: Column | str, prefix: str = "I'm ", suffix: str = "!") -> Column:
    """Wrap a word in a fixed sentence: prefix + word + suffix."""
    return F.concat(F.lit(prefix), _col(c), F.lit(suffix))
