"""Finding credentials in texts, and telling live ones from examples by who else has them."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tables import row_keys, stored

#: Kinds of credential, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "opaque")
#: An assigned value of 8 or more characters; an access key id of 16 or more; a lower-case
#: hexadecimal run of 32 or more; and any other run of 24 or more that mixes letters and digits.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")

FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, hash of the value)`` of every possible credential, by start.

    The first three kinds are found separately and may overlap; an opaque run counts only
    where it overlaps none of them.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    known = sorted((a, b) for a, _, b, _ in found)
    starts, reach = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
    for m in OPAQUE.finditer(text):
        run = m[0]
        if len(set(run)) >= 12 and re.search("[0-9]", run) and re.search("[A-Za-z]", run):
            # How far the spans that start before this run's end go.
            if reach[bisect_left(starts, m.end())] <= m.start():
                found.append((m.start(), 3, m.end(), run))
    return sorted((a, k, b, hashlib.sha256(v.encode("utf-8", "surrogatepass")).hexdigest()) for a, k, b, v in found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [pa.field("start", pa.int32()), pa.field("kind", pa.int32()), pa.field("end", pa.int32()), pa.field("value", pa.string())]
    kind = pa.list_(pa.struct(fields))
    for batch in batches:
        found = [[dict(zip(("start", "kind", "end", "value"), x)) for x in candidates(t or "")] for t in batch["text"].to_pylist()]
        keep = pa.array([bool(x) for x in found], pa.bool_())
        columns = [batch[n] for n in ("key1", "key2", "owner", "repository")] + [pa.array(found, kind)]
        yield pa.RecordBatch.from_arrays(columns, ["key1", "key2", "owner", "repository", "found"]).filter(keep)


def scan_secrets(documents: DataFrame, owner: Column, repository: Column, text: str = "text",
                 example_owners: int = 5, example_repositories: int = 10) -> DataFrame:
    """The columns of ``documents`` with ``secrets``: spans, and whether each looks live.

    ``secrets`` is an array of ``(start, end, kind, owners, repositories, live)`` by start and
    kind, in code points with the end excluded. Each value's hash is counted over the distinct
    owners and repositories of the whole corpus. A value that ``example_owners`` or more owners
    have is a widely copied example, and so is one in ``example_repositories`` or more
    repositories of at least two owners; any other looks live, as one owner may use a credential
    everywhere. Opaque runs, which nothing but their looks makes credentials, are kept only when
    they look live.

    Only hashes of values are shuffled, never the values. Counts are taken in steps (owner and
    repository, owner, value), so a value found in most documents is added up in every task
    first. Null texts, and texts without credentials, have an empty array. A null owner or
    repository counts as one owner or repository. Equal rows get equal results.
    """
    keyed = documents.select(F.struct(*[c for c in documents.columns if c != "secrets"]).alias("row"), *row_keys(*documents.columns))
    found = stored(
        documents.select(*row_keys(*documents.columns), owner.cast("string").alias("owner"),
                         repository.cast("string").alias("repository"), F.col(text).cast("string").alias("text"))
        .mapInArrow(_scan, f"key1 long, key2 long, owner string, repository string, found {FOUND}"), "secrets")
    each = found.select("key1", "key2", "owner", "repository", F.inline("found")).distinct()
    exposure = (
        each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("_"))
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    copied = (F.col("owners") >= example_owners) | ((F.col("owners") > 1) & (F.col("repositories") >= example_repositories))
    span = F.struct("start", F.col("kind").alias("rank"), "end", "owners", "repositories", (~copied).alias("live"))
    secrets = (
        each.join(exposure, "value").where((F.col("kind") < KINDS.index("opaque")) | ~copied)
        .groupBy("key1", "key2").agg(F.array_sort(F.collect_set(span)).alias("secrets"))
    )
    kind = F.array(*map(F.lit, KINDS))
    shown = F.transform("secrets", lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), F.element_at(kind, s["rank"] + 1).alias("kind"), s.owners.alias("owners"),
        s.repositories.alias("repositories"), s.live.alias("live")))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,kind:string,owners:bigint,repositories:bigint,live:boolean>>)")
    return keyed.join(secrets, ["key1", "key2"], "left").select("row.*", F.coalesce(shown, empty).alias("secrets"))


def span_list(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with each credential replaced: ``[SECRET]`` if it looks live, else ``[EXAMPLE]``.

    Overlapping spans are masked together, under the first one's mark.
    """
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        plain = F.concat(done.out, F.substring(text, done.at + 1, s.start - done.at), F.when(s.live, "[SECRET]").otherwise("[EXAMPLE]"))
        return F.struct(F.when(s.start >= done.at, plain).otherwise(done.out).alias("out"), F.greatest(done.at, s.end).alias("at"))

    rest = lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text)))
    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(secrets, start, step, rest))
