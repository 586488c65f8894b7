"""Exact substring de-duplication: bytes under any long string that occurs more than once.

Strings are compared by suffix sorting, spread over shards. Every string of LENGTH bytes belongs to
its sample, the smallest hash of GRAM bytes inside it, so equal strings have equal samples at equal
places. Strings around one sample form a unit. Units that are equal as a whole are settled by their
hashes, and one of them stands for all from then on; units that share only their sample are sorted.

A shard sorts its units by what follows the sample. Spark's sorter is the queue: it spills sorted
runs to disk and merges them, so a shard may exceed memory. From the suffixes at the samples the
order of those that start one byte earlier is induced, with the lengths of their common prefixes,
then of those two bytes earlier, and so on. Suffixes that can no longer share LENGTH bytes leave
the queue. Samples shared by more units than a task may hold are compared string by string instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridwright.llm.shingles import STEP, mixed
from gridwright.session import shared_dir

LENGTH, GRAM = 200, 32
REACH = LENGTH - GRAM
BLOCK_BYTES = 2_000_000
#: Most units that one task sorts at once, and most that may share a sample to be sorted.
MOST_UNITS = 60_000

#: Random odd values that stand for single bytes.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * STEP) | np.uint64(1)

BLOCKS = "block long, keys array<string>, sizes array<int>, data binary"
UNITS = "block long, gram long, unit long, n long"
SUFFIXES = "block long, unit long, gram long, crowded boolean, before binary, after binary"
REPEATS = "block long, unit long, near int, far int"
RESULT = "key string, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"


class Units:
    """The units of a block: first start and number of strings, place and hash of the sample, and an identity."""

    def __init__(self, data: np.ndarray, sizes: list[int]):
        ends = np.cumsum(sizes)
        valid = np.zeros(len(data), bool)
        for end, size in zip(ends.tolist(), sizes):
            valid[end - size:max(end - LENGTH + 1, end - size)] = True
        starts = np.flatnonzero(valid)
        if not len(starts):
            self.first = self.n = self.sample = self.gram = self.unit = np.empty(0, np.int64)
            return
        hashes, width = BYTES[data], 1
        while width < 128:
            if width == GRAM:
                grams = hashes
            hashes = hashes[:-width] * STEP + hashes[width:]
            hashes ^= hashes >> np.uint64(32)
            width *= 2
        # The smallest gram of each string, with its place in the lower half; of equal ones the first counts.
        least, width = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * width <= REACH + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = REACH + 1 - width
        sample = (np.minimum(least[:len(least) - rest], least[rest:])[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begins = np.flatnonzero(np.r_[True, (sample[1:] != sample[:-1]) | (starts[1:] != starts[:-1] + 1)])
        self.first, self.n, self.sample = starts[begins], np.diff(np.r_[begins, len(starts)]), sample[begins]
        self.gram = grams[self.sample].view(np.int64)
        whole = lambda at: mixed(hashes[at] * STEP + hashes[at + LENGTH - 128])
        ends = whole(self.first) * STEP + whole(self.first + self.n - 1)
        self.unit = mixed(ends * STEP + self.n.astype(np.uint64)).view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[dict]:
    made, keys, sizes, parts = TaskContext.get().partitionId() << 32, [], [], []

    def close() -> dict:
        nonlocal made
        made += 1
        return {"block": made, "keys": keys, "sizes": sizes, "data": pa.compress(b"".join(parts), "zstd", asbytes=True)}

    for batch in batches:
        for key, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = (text or "").encode("utf-8", "surrogatepass")
            if parts and sum(sizes) + len(data) > block_bytes:
                yield close()
                keys, sizes, parts = [], [], []
            keys.append(key)
            sizes.append(len(data))
            parts.append(data)
    if parts:
        yield close()


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, list[int], np.ndarray]]:
    """Each block row with its number, text sizes and bytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            sizes = row.column("sizes")[0].as_py()
            data = pa.decompress(row.column("data")[0].as_py(), sum(sizes), "zstd") if sum(sizes) else b""
            yield row, row.column("block")[0].as_py(), sizes, np.frombuffer(data, np.uint8)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, block, sizes, data in _opened(batches):
        units = Units(data, sizes)
        unit, at, n = np.unique(units.unit, return_index=True, return_counts=True)
        yield pa.record_batch({"block": np.full(len(unit), block), "gram": units.gram[at], "unit": unit, "n": n})


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, block, sizes, data in _opened(batches):
        units, wanted, text = Units(data, sizes), row.column("wanted").flatten(), data.tobytes()
        wanted, crowded = (wanted.field(n).to_numpy(zero_copy_only=False) for n in ("unit", "crowded"))
        unit, at = np.unique(units.unit, return_index=True)
        at = at[np.searchsorted(unit, wanted)]
        first, sample, last = (x[at].tolist() for x in (units.first, units.sample, units.first + units.n - 1))
        yield pa.record_batch({
            "block": np.full(len(at), block), "unit": wanted, "gram": units.gram[at], "crowded": crowded,
            "before": pa.array([text[a:s] for a, s in zip(first, sample)], pa.binary()),
            "after": pa.array([text[s:b + LENGTH] for s, b in zip(sample, last)], pa.binary()),
        })


def _matrix(values: pa.Array, width: int, right: bool) -> np.ndarray:
    """Binary values as rows of width bytes, set to one side."""
    return np.array([v.rjust(width) if right else v.ljust(width) for v in values.to_pylist()], f"S{width}").view(np.uint8).reshape(-1, width)


def repeated_strings(gram: np.ndarray, before: pa.Array, after: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(unit, distance) of the strings that other units hold too, distance being that from start to sample.

    Units come sorted by gram and by what follows. The queue holds them in the order of their
    suffixes at the current distance; shared[i] is the length that queue[i] has in common with the
    one ahead of it.
    """
    reach = np.array([len(b) for b in before.to_pylist()])
    length = np.array([len(a) for a in after.to_pylist()])
    text, ahead = _matrix(after, LENGTH, False), _matrix(before, REACH, True)
    differs = np.c_[text[1:] != text[:-1], np.ones(len(text) - 1, bool)]
    shared = np.r_[0, np.minimum(differs.argmax(1), np.minimum(length[1:], length[:-1])) * (gram[1:] == gram[:-1])]
    queue, found = np.arange(len(gram)), []
    for distance in range(REACH + 1):
        best = np.maximum(shared, np.r_[shared[1:], 0])
        repeated = queue[best >= LENGTH]
        found.append((repeated, np.full(len(repeated), distance)))
        # What shares too little now cannot share a whole string at any later distance.
        stays = np.flatnonzero((best >= GRAM + distance) & (reach[queue] > distance))
        if distance == REACH or len(stays) < 2:
            break
        char = ahead[queue[stays], REACH - 1 - distance]
        order = np.argsort(char, kind="stable")
        at, char = stays[order], char[order]
        # The common prefix of two suffixes is the least one between them, and one byte more.
        between = np.c_[at[:-1] + 1, at[1:] + 1].ravel()
        least = np.minimum.reduceat(np.r_[shared, 0], between)[::2]
        shared = np.r_[0, np.where(char[1:] == char[:-1], least + 1, 0)]
        queue = queue[at]
    return np.concatenate([q for q, _ in found]), np.concatenate([d for _, d in found])


def _sorted_out(batches: Iterator[pa.RecordBatch], most_units: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings of a sorted shard, some whole groups of units at a time."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks().to_batches()[0]
        unit, distance = repeated_strings(*(rows.column(n) if n != "gram" else rows.column(n).to_numpy() for n in ("gram", "before", "after")))
        order = np.lexsort((distance, unit))
        unit, distance = unit[order], distance[order]
        begins = np.flatnonzero(np.r_[True, (unit[1:] != unit[:-1]) | (distance[1:] != distance[:-1] + 1)][:len(unit)])
        ends = np.r_[begins[1:], len(unit)][:len(begins)] - 1
        own = unit[begins]
        yield pa.record_batch({
            "block": rows.column("block").take(own), "unit": rows.column("unit").take(own),
            "near": distance[begins].astype(np.int32), "far": distance[ends].astype(np.int32),
        })

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= most_units:
            rows = pa.Table.from_batches(held)
            gram = rows.column("gram").to_numpy()
            whole = int(np.searchsorted(gram, gram[-1]))  # the last group may go on
            if whole:
                yield from settle(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held and sum(b.num_rows for b in held):
        yield from settle(pa.Table.from_batches(held))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row, _, sizes, data in _opened(batches):
        covered = np.zeros(len(data) + 1, np.int32)
        repeats = row.column("repeats").flatten()
        if len(repeats):
            units = Units(data, sizes)
            unit, near, far = (repeats.field(n).to_numpy(zero_copy_only=False) for n in ("unit", "near", "far"))
            order = np.argsort(units.unit, kind="stable")
            known = units.unit[order]
            low, high = np.searchsorted(known, unit), np.searchsorted(known, unit, "right")
            n = high - low
            at = order[np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())]
            last = units.first[at] + units.n[at] - 1
            begin = np.maximum(units.first[at], units.sample[at] - np.repeat(far, n))
            end = np.minimum(last, units.sample[at] - np.repeat(near, n)) + LENGTH
            np.add.at(covered, begin, 1)
            np.add.at(covered, end, -1)
        gone, end = np.cumsum(covered)[:-1] > 0, 0
        for key, size in zip(row.column("keys")[0].as_py(), sizes):
            own, text = gone[end:end + size], data[end:end + size]
            end += size
            edges = np.flatnonzero(np.diff(np.r_[False, own, False])).reshape(-1, 2).tolist()
            yield {"key": key, "n_bytes": size, "spans": [{"start": a, "end": b} for a, b in edges], "kept": (text[~own] if edges else text).tobytes()}


def _mapped(df: DataFrame, make: Callable, schema: str) -> DataFrame:
    """df turned into what make yields, as record batches or as rows."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for made in make(batches):
            if isinstance(made, pa.RecordBatch):
                yield made.cast(arrow)
                continue
            rows.append(made)
            held += sum(len(v) for v in made.values() if isinstance(v, bytes))
            if held > BLOCK_BYTES or len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.mapInArrow(run, schema)


def _strings_in_crowds(suffixes: DataFrame) -> DataFrame:
    """Repeated strings of units whose sample is too common for one task: each string is grouped by itself."""
    far = F.length("before")
    strings = suffixes.select(
        "block", "unit", F.explode(F.sequence(LENGTH - F.length("after"), far)).alias("near"),
        far.alias("far"), F.concat("before", "after").alias("text"))
    strings = strings.select("block", "unit", "near", F.md5(F.expr(f"substring(text, far - near + 1, {LENGTH})")).alias("string"))
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(repeated, "string").select("block", "unit", "near", F.col("near").alias("far"))


def without_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           block_bytes: int = BLOCK_BYTES, most_units: int = MOST_UNITS) -> DataFrame:
    """(key, n_bytes, spans, kept) for every row of docs, key as text.

    spans are the runs of bytes [start, end) under strings of LENGTH bytes that start anywhere else
    in the table too, in the same text or another; kept holds the other bytes. Every copy goes, the
    first included. A null text is an empty one; shorter texts keep everything. Keys may repeat.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/repeated-{uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = stored(_mapped(docs.select(F.col(key).cast("string"), F.col(text)), partial(_blocks, block_bytes=block_bytes), BLOCKS), "blocks")
    units = _mapped(blocks, _counted, UNITS)
    common = units.groupBy("gram").agg(F.sum("n").alias("strings")).where("strings > 1")
    shared = stored(units.join(common, "gram"), "shared")
    same = shared.groupBy("gram", "unit", "strings").agg(F.sum("n").alias("copies"), F.min("block").alias("block"))
    copied = shared.join(same.where("copies > 1").select("gram", "unit"), ["gram", "unit"])
    whole = copied.select("block", "unit", F.lit(0).alias("near"), F.lit(REACH).alias("far"))

    alike = same.where("copies < strings")
    crowds = alike.groupBy("gram").agg((F.count("*") > most_units).alias("crowded"))
    wanted = alike.join(crowds, "gram").groupBy("block").agg(F.collect_list(F.struct("unit", "crowded")).alias("wanted"))
    suffixes = _mapped(blocks.join(wanted, "block"), _suffixes, SUFFIXES)
    shards = suffixes.where("not crowded").select("block", "unit", "gram", "before", "after").repartition("gram").sortWithinPartitions("gram", "after")
    repeats = _mapped(shards, partial(_sorted_out, most_units=most_units), REPEATS).unionByName(whole)
    if not crowds.where("crowded").isEmpty():
        repeats = repeats.unionByName(_strings_in_crowds(suffixes.where("crowded")))
    repeats = repeats.groupBy("block").agg(F.collect_list(F.struct("unit", "near", "far")).alias("repeats"))
    return _mapped(blocks.join(repeats, "block", "left"), _removed, RESULT)


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, with a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeated_bytes(docs).select(
        F.col("key").cast("long").alias("doc_id"), "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
