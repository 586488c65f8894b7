"""Shared plumbing of the corpus operators: running a function over the texts of a table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Texts are handed to Python functions in groups of about this many characters (a longer text is a group of its own).
GROUP_CHARS = 4_000_000

Span = tuple[str, int, int]


def groups_of_texts(texts: Sequence[str | None], group_chars: int = GROUP_CHARS) -> Iterator[list[str | None]]:
    """Consecutive groups of texts that bound the memory of what a function builds from them."""
    group: list[str | None] = []
    held = 0
    for text in texts:
        n = len(text or "")
        if group and held + n > group_chars:
            yield group
            group, held = [], 0
        group.append(text)
        held += n
    if group:
        yield group


def map_texts(
    docs: DataFrame,
    text: str,
    schema: StructType,
    make: Callable[[], Callable[..., dict[str, Sequence]]],
    keep_text: bool = False,
    key: str | None = None,
) -> DataFrame:
    """Append the columns of schema, computed from the text column, to every row of docs.

    make runs once per task and returns the function that turns a list of texts (and, with key,
    the list of that column's values) into the new columns. Columns of docs that share a name with a new one (without regard to case) are
    replaced. Rows are neither shuffled nor dropped; the text itself goes unless keep_text.
    """
    new = schema.fieldNames()
    replaced = {n.lower() for n in new} | (set() if keep_text else {text.lower()})
    carried = [f for f in docs.schema.fields if f.name.lower() not in replaced]
    out = StructType([*carried, *[StructField(f.name, f.dataType, True) for f in schema.fields]])
    names = [f.name for f in carried]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out)
        apply = make()
        for batch in batches:
            at = 0
            for group in groups_of_texts(batch.column(text).to_pylist()):
                part = batch.slice(at, len(group))
                columns = apply(group, part.column(key).to_pylist()) if key else apply(group)
                at += len(group)
                yield pa.RecordBatch.from_arrays(
                    [part.column(n).cast(arrow.field(n).type) for n in names]
                    + [pa.array(columns[n], type=arrow.field(n).type) for n in new],
                    schema=arrow,
                )

    return docs.mapInArrow(run, out)


def aside(docs: DataFrame, text: str, run: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """run applied to docs as (row, text), row holding all other columns: so none of them can clash with its own.

    run keeps both columns. The result has the columns of docs, in their order.
    """
    others = [c for c in docs.columns if c != text]
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(None).alias("none"))
    result = run(docs.select(row.alias("row"), F.col(text).alias("text")))
    return result.select(*[F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns])


def span_list(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """Spans as kind:start:end, by start and then in the order of kinds, joined with commas."""
    rank = {k: i for i, k in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2])))


def digest(listed: str) -> str:
    return hashlib.sha256(listed.encode()).hexdigest()
