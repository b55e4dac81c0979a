"""String expressions shared by the jobs, all JVM-side built-ins.

Titles and articles are mostly Han text with some Latin words, so the
helpers here follow Unicode rather than ASCII rules: ``strip`` removes the
same 29 white-space code points as Python's ``str.strip``, and the word
segmenter treats every Han character as a word of its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points Python's str.strip() treats as white space: tab, LF, VT,
# FF, CR, the four information separators, space, NEL, NBSP, OGHAM SPACE
# MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.  Java regex syntax.
WHITE_SPACE_CLASS = (
    r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A word token: one Han character, or a maximal run of other letters/digits.
WORD_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# The marker that separates article and title in causal-model text.
MARKER = "TL;DR:"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (Python's set)."""
    return F.regexp_replace(
        _col(c), F.lit(f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z"), F.lit("")
    )


def normalize_title(c) -> Column:
    """The scorer's form of a title: stripped, then exactly one newline.

    A null title stays null.
    """
    return F.concat(strip(c), F.lit("\n"))


def is_blank(c) -> Column:
    """True when the text is null or empty after stripping."""
    c = _col(c)
    return c.isNull() | (F.length(strip(c)) == 0)


def word_tokens(c) -> Column:
    """Lower-case, then each Han character and each run of other letters or digits.

    Everything else (punctuation, symbols, white space, emoji) separates
    tokens.  A null text gives null.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def training_text(maintext, title, bos: str, eos: str, marker: str = MARKER) -> Column:
    """``bos + maintext + "\\n" + marker + title + eos`` with no trimming."""
    return F.concat(F.lit(bos), _col(maintext), F.lit("\n" + marker), _col(title), F.lit(eos))


def prompt_text(maintext, bos: str, marker: str = MARKER) -> Column:
    """``bos + maintext + "\\n" + marker``: the causal model's prompt."""
    return F.concat(F.lit(bos), _col(maintext), F.lit("\n" + marker))


def extract_title(generated, maintext, marker: str = MARKER) -> Column:
    """The title inside a causal model's decoded output.

    Text after the first occurrence of ``marker`` (case-sensitive, searched
    from the start, so a marker inside the article wins); without a marker,
    text after the first ``length(maintext)`` code points.  Stripped.
    """
    return extract_title_after(generated, F.length(_col(maintext)), marker)


def extract_title_after(generated, source_length, marker: str = MARKER) -> Column:
    """:func:`extract_title` given the article's length in code points, not its text."""
    g = _col(generated)
    pos = F.instr(g, marker)
    rest = F.lit(2**31 - 1)
    cut = F.when(pos > 0, g.substr(pos + F.lit(len(marker)), rest)).otherwise(
        g.substr(_col(source_length) + F.lit(1), rest)
    )
    return strip(cut)


def count_occurrences(c, needle: str) -> Column:
    """Non-overlapping occurrences of a literal ``needle`` in ``c``."""
    c = _col(c)
    return F.floor(
        (F.length(c) - F.length(F.replace(c, F.lit(needle), F.lit("")))) / F.lit(len(needle))
    ).cast("int")
