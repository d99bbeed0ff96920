"""JSON-lines parsing expressions.

A landed line is usable only when it is exactly one JSON object: white space may surround
it, but a byte-order mark, text after the object, single quotes, a bare ``NaN``, an array or
a blank line make it malformed. The line is parsed as the first element of an array whose
second element holds a hash of the line. Stray characters become a parse error, and text that
closes the array or adds elements leaves something else than the hash in second and last place.

Leaves read as text come back unquoted with escapes decoded, and any other value as its compact
JSON text. A map keeps a key given twice as two entries, so lookups here take the last one,
which is the value that wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}

# Text the JSON reader produces for a floating point number (it re-renders them).
_RENDERED_FLOAT = r"^-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?\z"
# A JSON number literal as it may be written in the source line.
_NUMBER_TOKEN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def parse_object(line: Column, fields: str) -> Column:
    """The one JSON object in ``line`` with its ``fields`` (a struct's schema), in an array.

    NULL or an array with other elements unless :func:`single_object` finds the object there.
    """
    text = F.concat(F.lit("["), line, F.lit(',{"_end":"'), _end(line), F.lit('"}]'))
    return F.from_json(text, f"array<struct<{fields},_end:string>>", JSON_OPTIONS)


def single_object(doc: Column, line: Column) -> Column:
    """The object of a :func:`parse_object` result, or NULL unless ``line`` is exactly that object."""
    whole = (F.size(doc) == 2) & (F.try_element_at(doc, F.lit(2))["_end"] == _end(line))
    return F.when(whole, F.try_element_at(doc, F.lit(1)))


def _end(line: Column) -> Column:
    return F.hex(F.xxhash64(line))


def last_value(entries: Column, key: str | Column) -> Column:
    """Value of the last entry named ``key``: the one that wins for a repeated key."""
    key_col = F.lit(key) if isinstance(key, str) else key
    matches = F.filter(entries, lambda e: e["key"] == key_col)
    return F.try_element_at(matches, F.lit(-1))["value"]


def has_repeated_key(entries: Column) -> Column:
    """True when some key occurs twice among ``entries``; plain array functions, no lambdas."""
    keys = entries["key"]
    return F.size(F.array_distinct(keys)) < F.size(keys)


def dedupe_entries(entries: Column) -> Column:
    """Entries with each key listed once, keeping the last value given for it.

    Repeated keys are rare, so the pairwise comparison (lambda functions, which Spark
    evaluates without generated code) runs only for entries that have one.
    """
    indexed = F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"), e["value"].alias("value"), i.alias("i")))
    kept = F.filter(
        indexed,
        lambda e: ~F.exists(indexed, lambda o: (o["key"] == e["key"]) & (o["i"] > e["i"])),
    )
    deduped = F.transform(kept, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return F.when(has_repeated_key(entries), deduped).otherwise(entries)


def as_written(value: Column, line: Column, key: str | Column) -> Column:
    """The number text exactly as written in ``line`` for the leaf ``key``.

    The JSON reader re-renders floating point literals (``1.50`` as ``1.5``, ``0.00042`` as
    ``4.2E-4``). When the parsed text is such a rendering, the literal written after the
    last ``"key":`` in the line is used instead, provided it denotes the same number.
    """
    key_text = F.lit(key) if isinstance(key, str) else key
    pattern = F.concat(F.lit('"\\Q'), key_text, F.lit('\\E"\\s*:\\s*(' + _NUMBER_TOKEN + ")"))
    written = F.try_element_at(F.regexp_extract_all(line, pattern, F.lit(1)), F.lit(-1))
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(_RENDERED_FLOAT) & F.coalesce(same, F.lit(False)), written).otherwise(value)
