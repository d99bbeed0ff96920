"""The corpus tokeniser.

Words are the maximal non-empty runs of characters between delimiters. The delimiters are
exactly: semicolon, double quote, apostrophe, period, space, tab, CR, LF, U+2018 (left single
quotation mark) and U+201C (left double quotation mark). Everything else, including commas,
``!``, ``?``, hyphens, digits, the closing curly quotes and no-break spaces, stays inside a
word. Case and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delimiter set, as a Java regular-expression character class.
DELIMITERS = "[;\"'. \\t\\r\\n‘“]+"


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order; empty for blank text, NULL for NULL."""
    return F.array_remove(F.split(text, DELIMITERS), F.lit(""))
