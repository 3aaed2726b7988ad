"""Column expressions shared by the chemical and message workloads.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's ``str.split()`` sees it: tab to carriage
# return, the four information separators, space, next line, no-break space,
# Ogham space mark, Mongolian vowel separator, the en quad to hair space
# block, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.  Java's ``\s`` misses several of
# these, so the class is spelled out.
WHITESPACE_RUN = (
    r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)

# Characters stripped from both ends of a message token: double quote,
# question mark, greater-than, less-than, comma, single quote, full stop,
# colon, semicolon and closing parenthesis.
TOKEN_STRIP_CHARS = "\"?><,'.:;)"

# Token prefixes that mark hashtags, mentions, retweets and links.
MARKUP_PREFIXES = ("#", "@", "rt", "http")

# Words whose presence makes a message part of the tracked feed.
TRACKED_WORDS = ("a", "the", "i", "you", "u")

# A run of characters that are not Unicode letters, Unicode digits or
# underscore separates the pieces the track filter compares.
_NON_WORD = r"[^\p{L}\p{N}_]"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def leading_words(col: Column | str, depth: int = 1) -> Column:
    """The trimmed value up to, not including, its ``depth``-th space.

    A value with fewer spaces is returned whole; empty stays empty and null
    stays null.  Case and every other character are kept.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    return F.substring_index(trim_spaces(col), " ", depth)


def contains_pattern(col: Column | str, term: str) -> Column:
    """SQL ``LIKE '%term%'`` with the term bound as a value.

    ``%`` and ``_`` in the term stay wildcards, as in a typed search; a
    backslash is doubled so that it matches itself instead of escaping the
    next character.  Quotes need no care because no SQL text is built.
    """
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    return (F.col(col) if isinstance(col, str) else col).like(pattern)


def tracked_message(text: Column | str, words: tuple[str, ...] = TRACKED_WORDS) -> Column:
    """True when a piece of ``text`` equals one of ``words``, ignoring case.

    Pieces are maximal runs of letters, digits and underscore, so ``The`` and
    ``(you)`` match while ``then`` does not.  One anchored regular expression
    tests the whole text in a single pass.
    """
    alternatives = "|".join(words)
    pattern = rf"(?i)(?:^|{_NON_WORD})(?:{alternatives})(?:{_NON_WORD}|$)"
    return (F.col(text) if isinstance(text, str) else text).rlike(pattern)


def split_tokens(text: Column | str) -> Column:
    """Lower-case ``text`` and split it on Unicode whitespace runs (an array)."""
    return F.split(F.lower(F.col(text) if isinstance(text, str) else text), WHITESPACE_RUN)


def is_markup(token: Column) -> Column:
    """True for hashtag, mention, retweet and link tokens (tested before stripping)."""
    cond = token.startswith(MARKUP_PREFIXES[0])
    for prefix in MARKUP_PREFIXES[1:]:
        cond = cond | token.startswith(prefix)
    return cond


def strip_token(token: Column) -> Column:
    """Strip the fixed punctuation set from both ends of a token."""
    return F.btrim(token, F.lit(TOKEN_STRIP_CHARS))


def is_ascii_word(token: Column) -> Column:
    """True for a non-empty token whose characters are all below U+0080."""
    return (F.length(token) > 0) & ~token.rlike(r"[^\x00-\x7F]")


def is_blank_text(text: Column | str) -> Column:
    """True when text is null, empty or made only of Unicode whitespace."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNull() | (F.regexp_replace(c, WHITESPACE_RUN, "") == "")
