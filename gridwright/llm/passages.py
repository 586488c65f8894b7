"""Finding passages that repeat across documents, by hashing runs of consecutive sentences.

Every run of at least RUN sentences and LEAST_WORDS words is hashed and matched over the corpus.
The document with the smallest key keeps a repeated run; everywhere else, the sentences under it
are removed, as are later repeats inside one document.

A sentence ends with its line or its full stop, and also at every word that has the smallest
hash of some WINDOW words around it. A passage pasted into other text thus brings its own ends
along, closely enough that any passage of over 50 words holds a whole run, punctuated or not.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from gridwright.llm.shingles import STEP, WordHashes, mixed
from gridwright.llm.texts import map_texts
from gridwright.session import shared_dir

RUN, LEAST_WORDS, WINDOW = 3, 20, 8
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))

RUNS = StructType([
    StructField("n_sentences", IntegerType()),
    StructField("runs", ArrayType(LongType())),  # hash of the run from each sentence on; null: none, or a repeat inside the text
    StructField("gaps", ArrayType(IntegerType())),  # characters from the start of the sentence before to that of the run
    StructField("lengths", ArrayType(IntegerType())),  # characters of the run
    StructField("repeats", ArrayType(IntegerType())),  # runs that repeat an earlier one of the same text
])


class SentenceHashes(WordHashes):
    """Word hashes whose lowest bit says that the word ends with a full stop."""

    def __missing__(self, word: bytes) -> int:
        value = super().__missing__(word)
        self[word] = value = value >> 1 << 1 | (word[-1:] in b".!?")
        return value


def smallest_nearby(h: np.ndarray) -> np.ndarray:
    """Whether each value is the smallest of some WINDOW consecutive ones; of equal ones the last counts."""
    before, after = np.zeros(len(h), np.int8), np.zeros(len(h), np.int8)
    left, right = np.ones(len(h), bool), np.ones(len(h), bool)
    for k in range(1, min(WINDOW, len(h))):
        left[:k], right[-k:] = False, False
        left[k:] &= h[:-k] >= h[k:]
        right[:-k] &= h[k:] > h[:-k]
        before += left
        after += right
    return before + after + 1 >= WINDOW


def sentence_runs(text: str, hashes: SentenceHashes) -> tuple[np.ndarray, ...]:
    """Per sentence: the hash of the run that starts there, its start and end in code points, and whether there is one."""
    data = text.encode("utf-8", "surrogatepass")
    lines = [line.split() for line in data.split(b"\n")]
    words = [w for line in lines for w in line]
    if not words:
        none = np.empty(0, np.int64)
        return none, none, none, none.astype(bool)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    last = (h & np.uint64(1)).astype(bool) | smallest_nearby(h >> np.uint64(1))
    last[np.cumsum([len(line) for line in lines if line]) - 1] = True
    begins = np.flatnonzero(np.r_[True, last[:-1]])
    stops = np.r_[begins[1:], len(words)]
    # The first sentence end that leaves enough sentences and words in the run.
    final = np.maximum(np.arange(len(begins)) + RUN - 1, np.searchsorted(stops, begins + LEAST_WORDS))
    whole = final < len(begins)
    until = stops[np.minimum(final, len(begins) - 1)]
    powers = np.cumprod(np.full(len(words), STEP))
    sums = np.r_[np.uint64(0), np.cumsum(mixed(h) * powers)]
    run = mixed((sums[until] - sums[begins]) * np.cumprod(np.full(len(words), BACK))[begins])
    spans = np.array([m.span() for m in WORD.finditer(text)], np.int64)
    return run.view(np.int64), spans[begins, 0], spans[until - 1, 1], whole


def _runs() -> Callable[[list[str | None]], dict[str, list]]:
    hashes = SentenceHashes()

    def run(texts: list[str | None]) -> dict[str, list]:
        out: dict[str, list] = {n: [] for n in RUNS.fieldNames()}
        for text in texts:
            values, starts, ends, whole = sentence_runs(text or "", hashes)
            first = np.zeros(len(values), bool)
            at = np.flatnonzero(whole)
            first[at[np.unique(values[at], return_index=True)[1]]] = True
            out["n_sentences"].append(len(values))
            out["runs"].append([v if f else None for v, f in zip(values.tolist(), first.tolist())])
            out["gaps"].append(np.diff(starts, prepend=0))
            out["lengths"].append(ends - starts)
            out["repeats"].append(np.flatnonzero(whole & ~first))
        return out

    return run


@F.pandas_udf(ArrayType(ArrayType(IntegerType())))
def _joined(gaps: pd.Series, lengths: pd.Series, runs: pd.Series) -> pd.Series:
    """Character spans under the given runs, overlapping ones joined."""
    def join(gap: np.ndarray, length: np.ndarray, own: np.ndarray) -> list[list[int]]:
        start = np.cumsum(gap)
        end = start + length
        spans: list[list[int]] = []
        for i in sorted(own):
            if spans and start[i] <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], int(end[i]))
            else:
                spans.append([int(start[i]), int(end[i])])
        return spans

    return pd.Series([join(*x) for x in zip(gaps, lengths, runs)], dtype=object)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_sentences, removed_spans, removed_chars) for every row of docs.

    removed_spans are [start, end) in code points. Rows that repeat a key count as one document:
    none loses text to another. Rows without a key come after all others. Null, empty and short
    texts have no runs and keep everything.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    path = f"{shared_dir(docs.sparkSession)}/passages-{uuid4().hex}"
    map_texts(docs, "text", RUNS, _runs).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    order = F.coalesce(F.col("key").cast("long"), F.lit((1 << 63) - 1) - F.col("row"))
    places = rows.select("row", order.alias("order"), F.posexplode("runs").alias("at", "run")).where("run is not null")
    repeated = places.groupBy("run").agg(F.min("order").alias("first"), F.max("order").alias("last")).where("first < last")
    later = (
        places.join(repeated.select("run", "first"), "run").where(F.col("order") > F.col("first"))
        .groupBy("row").agg(F.collect_list("at").alias("later"))
    )
    removed = F.concat("repeats", F.coalesce("later", F.expr("cast(array() as array<int>)")))
    return (
        rows.join(later, "row", "left")
        .select(F.col("key").alias(key), "n_sentences", _joined("gaps", "lengths", removed).alias("removed_spans"))
        .withColumn("removed_chars", F.aggregate("removed_spans", F.lit(0), lambda n, s: n + s[1] - s[0]))
    )


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated passages to remove from every document."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
