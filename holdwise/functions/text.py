"""Text helpers shared by the news and article jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, spelled out so that the same class works in Java and RE2.
SPACE_CLASS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# The same characters as a plain string, for trimming without a regex.
SPACE_CHARS = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                       0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
# A word character: Unicode letter, digit or underscore.
WORD_CLASS = r"[\p{L}\p{N}_]"
NON_WORD_CLASS = r"[^\p{L}\p{N}_]"


def utrim(c: Column) -> Column:
    """Trim Unicode white space from both ends (Spark's one-argument trim only
    removes spaces); a character-set trim, much cheaper than a regex."""
    return F.btrim(c, F.lit(SPACE_CHARS))


def collapse_space(c: Column) -> Column:
    """Turn every run of Unicode white space into one space."""
    return F.regexp_replace(c, rf"{SPACE_CLASS}+", " ")


def strip_tbk(name: Column) -> Column:
    """Company name without the literal 'Tbk.' suffix, trimmed."""
    return utrim(F.replace(name, F.lit("Tbk."), F.lit("")))


def clean_company_name(name: Column) -> Column:
    """Name as the matcher uses it: 'Tbk.' removed, then every whole word 'tbk'.

    A dot after the word stays, so 'X TBK.' gives 'X .'.
    """
    first = strip_tbk(name)
    no_word = F.regexp_replace(first, rf"(?i)(?<!{WORD_CLASS})tbk(?!{WORD_CLASS})", "")
    return utrim(no_word)


def word_tokens(text: Column) -> Column:
    """Array of the maximal word-character runs of a text."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CLASS}+"), 0)


def inner_separators(text: Column) -> Column:
    """Array of the non-word runs that have a word character on both sides."""
    pattern = f"(?<={WORD_CLASS}){NON_WORD_CLASS}+(?={WORD_CLASS})"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def regex_quote(c: Column) -> Column:
    """Escape regular-expression metacharacters of a text column."""
    return F.regexp_replace(c, r"([\\.\^\$\|\?\*\+\(\)\[\]\{\}\-])", r"\\$1")


def tag_to_space(html: Column) -> Column:
    """Every '<' up to the next '>' replaced by a space."""
    return F.regexp_replace(html, r"<[^>]*>", " ")
