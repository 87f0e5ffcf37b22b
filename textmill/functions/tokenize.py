"""Tokenizer expressions.

Both tokenizers are plain Spark column expressions (regex extraction plus
array functions), so they run inside whole-stage code generation and never
leave the JVM.

* Word tokens split a line at runs of characters other than ASCII letters,
  digits, ``_`` and apostrophe, with the quirks of Java's ``String.split``:
  a leading empty token is kept and trailing empty tokens are dropped.
  They feed document frequency, TF-IDF and keyword search.
* Class tokens are maximal runs of Unicode letters, of decimal digits, or of
  one repeated symbol. They feed part-of-speech tagging and token totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a word token: ASCII letters, digits, '_' and apostrophe.
WORD_CHAR = "[A-Za-z0-9_']"
NON_WORD_CHAR = "[^A-Za-z0-9_']"

# White space for class tokens and line kinds: Java white space, Unicode space
# separators (which include the no-break space) and NEL.
WHITE_SPACE = r"\p{javaWhitespace}\p{Zs}\x{85}"

# A class token: a run of letters, a run of decimal digits, or a run of one
# repeated character that is neither letter, digit nor white space.
CLASS_RUN = r"\p{L}+|\p{Nd}+|([^\p{L}\p{Nd}" + WHITE_SPACE + r"])\1*+"

# A character of a URL-export field: anything but ASCII white space.
NON_ASCII_SPACE_CHAR = r"[^ \t\r\n\x0B\f]"
ASCII_SPACE_CHAR = r"[ \t\r\n\x0B\f]"


def split_runs(text: Column, field_class: str, separator_class: str, keep_leading_empty: bool = True) -> Column:
    """Fields of ``text``: maximal runs of characters in the regex class ``field_class``.

    ``separator_class`` is the complementary class.

    With ``keep_leading_empty`` the result follows Java's ``String.split`` on
    the complementary separator: an empty text gives ``[""]``, a text that
    opens with a separator and holds a field gets a leading ``""``, and a text
    of separators only gives ``[]``. The fields are extracted once per text.
    """
    fields = F.regexp_extract_all(text, F.lit(f"{field_class}+"), 0)
    if not keep_leading_empty:
        return fields
    leads = text.rlike(f"\\A(?:\\z|{separator_class}++{field_class})")
    lead = F.when(leads, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.concat(lead, fields)


def word_tokens(line: Column, keep_empty: bool = True) -> Column:
    """Array of word tokens of a line (see module docstring)."""
    return split_runs(line, WORD_CHAR, NON_WORD_CHAR, keep_leading_empty=keep_empty)


def class_tokens(line: Column) -> Column:
    """Array of class tokens of a line, per code point."""
    return F.regexp_extract_all(line, F.lit(CLASS_RUN), 0)


def is_blank(line: Column) -> Column:
    """True when a line is empty or holds only white space."""
    return ~line.rlike(f"[^{WHITE_SPACE}]")


def trim_white_space(line: Column) -> Column:
    """Line without leading and trailing white space."""
    return F.regexp_replace(line, f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\\z", "")
