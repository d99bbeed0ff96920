"""JSON-lines ingest: raw lines to nested records whose known leaves are kept as text.

The record shape follows the sensor export: top-level ``timestamp``, ``latitude``,
``longitude``, ``geohash`` and a ``features`` object holding ``parameter``, ``node_id`` and
``value_hrf`` among other keys. Leaves are kept as text because a reading may send a number
either bare or quoted; typing happens in :mod:`kerbside.operators.readings`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.json_fields import as_written, has_repeated_key, last_value, parse_object, single_object

TOP_LEAVES = ("timestamp", "latitude", "longitude", "geohash")
FEATURE_LEAVES = ("parameter", "node_id", "value_hrf")
# Leaves that stay text in typed readings: a number given there keeps its written form.
_TEXT_LEAVES = ("geohash", "parameter", "node_id")
# Leaves typed as numbers later; their written form matters only for the text output.
_NUMBER_LEAVES = ("timestamp", "latitude", "longitude", "value_hrf")

# The features object with its known keys, or with every key, for listing its entries.
FEATURE_FIELDS = "struct<parameter:string,node_id:string,value_hrf:string>"
ENTRY_FIELDS = "map<string,string>"


def _once(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Project ``fields`` behind a generator so each expression is evaluated once per row.

    Filters above a generator are not pushed below it, so the JSON parse is never copied
    into a later predicate.
    """
    row = F.struct(*[c.alias(n) for n, c in fields.items()])
    return df.select(*keep, F.inline(F.array(row)))


def parse_records(
    lines: DataFrame, line_col: str = "line", keep_entries: bool = False, exact_numbers: bool = False
) -> DataFrame:
    """One record per line, keeping the input columns.

    Adds ``malformed`` (not exactly one JSON object, or ``features`` present with a value
    that is neither an object nor null), ``features_present`` (``features`` is an object),
    the text leaves ``timestamp``, ``latitude``, ``longitude``, ``geohash``, ``parameter``,
    ``node_id`` and ``value_hrf`` (NULL for malformed lines), and with ``keep_entries`` the
    raw ``feature_entries`` array of the features object. With ``exact_numbers`` numeric
    leaves keep the literal text written in the line rather than the parser's rendering.

    Coordinates are doubles, and NULL unless given as numbers; with ``exact_numbers`` they are
    text like the other leaves.

    The known keys are read in one parse, so unknown keys (such as large raw payloads) are
    skipped by the parser rather than copied. Only lines without a ``features`` object are
    parsed once more, to tell a missing or null one from a wrong value.
    """
    cols = lines.columns
    line = F.col(line_col)
    place = "string" if exact_numbers else "double"
    fields = f"timestamp:string,latitude:{place},longitude:{place},geohash:string,features:{ENTRY_FIELDS if keep_entries else FEATURE_FIELDS}"
    doc = _once(lines, cols, {"_doc": parse_object(line, fields)})
    feats = _once(doc, cols, {"_top": single_object(F.col("_doc"), line)}).withColumn("_features", F.col("_top.features"))
    other = F.try_element_at(parse_object(line, "features:string"), F.lit(1))["features"].isNotNull()
    malformed = F.when(F.col("_top").isNull(), True).when(F.col("_features").isNull(), other).otherwise(False)
    feats = _once(feats, cols + ["_top", "_features"], {"_malformed": malformed})
    malformed = F.col("_malformed")
    good = ~malformed
    leaves: dict[str, Column] = {
        "malformed": malformed,
        "features_present": F.when(good, F.col("_features").isNotNull()),
    }
    for name in TOP_LEAVES:
        leaves[name] = F.when(good, F.col(f"_top.{name}"))
    if keep_entries:
        entries = F.map_entries(F.col("_features"))
        repeated = has_repeated_key(entries)
        for name in FEATURE_LEAVES:
            # A plain map lookup unless a key repeats, when the last value given wins.
            value = F.when(repeated, last_value(entries, name)).otherwise(F.col("_features")[name])
            leaves[name] = F.when(good, value)
        leaves["feature_entries"] = F.when(good, entries)
    else:
        for name in FEATURE_LEAVES:
            leaves[name] = F.when(good, F.col(f"_features.{name}"))
    parsed = _once(feats, cols, leaves)
    written = _TEXT_LEAVES + (_NUMBER_LEAVES if exact_numbers else ())
    fixed = [as_written(F.col(n), line, n).alias(n) if n in written else F.col(n) for n in leaves]
    return parsed.select(*cols, *fixed)
