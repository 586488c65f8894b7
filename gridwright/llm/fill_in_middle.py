"""Fill-in-the-middle rewriting of training texts, assembled from sorted pieces.

A text is cut into prefix, middle and suffix, and its sections are written in another order with a
mark before each, so that a model learns to fill the gap. No task builds an output text: sections
leave as pieces of bounded length, keyed by their row and their place in the output, and Spark's
shuffle and sort bring them back in that order. Restoring reads the same stream, tells the sections
by their marks alone, and sorts the pieces once more, by their place in the original.

The draws depend only on the document's key, so reruns agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_CHARS = 4096
#: Percentage of texts that are rewritten, and of those the percentage that begins with the suffix.
REWRITTEN, SUFFIX_FIRST = 90, 20
PREFIX, MIDDLE, SUFFIX = range(3)
MARKS = {PREFIX: "<P>", MIDDLE: "<M>", SUFFIX: "<S>"}
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

PIECES = "row long, key string, form string, place int, piece string"
SECTIONS = "row long, key string, form string, section int, place int, piece string"
TEXTS = "key string, form string, text string"
DIGESTS = "key string, form string, n long, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
#: Section of the record that closes a row and carries the digest of its output.
END = 3


def _streamed(df: DataFrame, make: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """df turned into the records that make yields from df's records, one after another, whatever the batches are."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter(make(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))))
        while some := list(islice(records, 4096)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def cuts(key: str | None, text: str) -> tuple[str, int, int]:
    """The form that a text is written in, and where its middle starts and ends."""
    drawn = hashlib.sha256(f"1:{key or ''}".encode()).digest()
    h = [int.from_bytes(drawn[i:i + 4], "big") for i in range(0, 16, 4)]
    start, end = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in MARKS.values()) or h[2] % 100 >= REWRITTEN:
        return "plain", start, end
    return ("spm" if h[3] % 100 < SUFFIX_FIRST else "psm"), start, end


def _cut(records: Iterator[tuple]) -> Iterator[tuple]:
    for row, key, text in records:
        text = text or ""
        form, start, end = cuts(key, text)
        spans = {PREFIX: (0, start), MIDDLE: (start, end), SUFFIX: (end, len(text))}
        parts = [(MARKS[s], *spans[s]) for s in ORDERS[form]] if form in ORDERS else [("", 0, len(text))]
        place = 0
        for mark, a, b in parts:
            for at in range(a, max(b, a + 1), PIECE_CHARS):
                yield row, key, form, place, mark + text[at:min(at + PIECE_CHARS, b)]
                place, mark = place + 1, ""


def _sections(form: str, pieces: Iterable[str]) -> Iterator[tuple[int, str]]:
    """The output's text without its marks, with the section that each stretch belongs to."""
    if form not in ORDERS:
        yield from ((PREFIX, p) for p in pieces)
        return
    section, coming, held = None, list(ORDERS[form]), ""
    for piece in pieces:
        held += piece
        while coming and (at := held.find(MARKS[coming[0]])) >= 0:
            if at:
                yield section, held[:at]
            section = coming.pop(0)
            held = held[at + len(MARKS[section]):]
        # The end may be the beginning of the next mark.
        sure = len(held) - 2 if coming else len(held)
        if sure > 0:
            yield section, held[:sure]
            held = held[sure:]
    if held:
        yield section, held


def _parse(records: Iterator[tuple]) -> Iterator[tuple]:
    for row, own in groupby(records, key=itemgetter(0)):
        digest, first = hashlib.sha256(), next(own)
        _, key, form, _, _ = first

        def read() -> Iterator[str]:
            for *_, piece in chain([first], own):
                digest.update(piece.encode("utf-8", "surrogatepass"))
                yield piece

        for place, (section, piece) in enumerate(_sections(form, read())):
            yield row, key, form, section, place, piece
        yield row, key, form, END, 0, digest.hexdigest()


def _digest(records: Iterator[tuple]) -> Iterator[tuple]:
    for _, own in groupby(records, key=itemgetter(0)):
        digest, chars = hashlib.sha256(), [0, 0, 0]
        for _, key, form, section, _, piece in own:
            if section < END:
                digest.update(piece.encode("utf-8", "surrogatepass"))
                chars[section] += len(piece)
        cut = form in ORDERS
        yield key, form, sum(chars), chars[PREFIX] if cut else None, chars[MIDDLE] if cut else None, piece, digest.hexdigest()


def _join(records: Iterator[tuple]) -> Iterator[tuple]:
    for _, own in groupby(records, key=itemgetter(0)):
        first = next(own)
        yield first[1], first[2], "".join(piece for *_, piece in chain([first], own))


def output_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rewritten texts as pieces (row, key, form, place, piece), in order within each partition.

    Every row of docs gives at least one piece; a null or empty text gives one empty piece in form
    plain, as do texts that hold a mark already their own text. Repeated and null keys are fine:
    rows are told apart by number, so docs must read the same when read again, as a table does.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return _streamed(rows, _cut, PIECES).repartition("row").sortWithinPartitions("row", "place")


def restored_sections(pieces: DataFrame) -> DataFrame:
    """Original texts as pieces, from output pieces: sorted again where they lie, without a shuffle."""
    return _streamed(pieces, _parse, SECTIONS).sortWithinPartitions("row", "section", "place")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """(key, form, text): the rewritten texts with their pieces joined, as a training run reads them."""
    return _streamed(pieces, _join, TEXTS)


def digests(pieces: DataFrame) -> DataFrame:
    """Per text its form and lengths, with digests of the output and of the text restored from it."""
    return _streamed(restored_sections(pieces), _digest, DIGESTS)


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rewritten, and the proof that it can be restored."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return digests(output_pieces(docs)).select(
        F.col("key").cast("long").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
