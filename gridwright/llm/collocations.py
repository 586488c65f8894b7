"""Collocations: phrases whose words occur together more often than their single counts suggest.

Phrases are mined set by set. The occurrence relation (position, phrase), sorted by position, is
written to the shared folder in blocks of whole documents. Each pass counts the phrases of one
length over the corpus, keeps the frequent ones in the relation (a semi-join), and merges
occurrences at adjacent positions of a piece into candidates that are one word longer. Counts per
block and the frequent phrases of a block travel, so a very common word costs no more than a row
for each block.

Between the first pass and the last, phrases are matched by 64-bit hashes of their words and language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridwright.llm.shingles import STEP, WordHashes, mixed
from gridwright.session import shared_dir

LEAST_COUNT, MOST_WORDS, MOST_PHRASES = 10, 3, 2000
#: A phrase goes if a longer one accounts for this percentage of its occurrences.
ABSORBED_PERCENT = 50
#: Shares that the phrases of a language are ranked in before the final ranking.
SHARES = 200
BLOCK_CHARS = 24_000_000
#: A byte that no UTF-8 text holds stands for the end of a piece, which takes a position of its own.
PIECE_END = b"\xff"
SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", PIECE_END * 10)

#: One block: its distinct words, the word at each position (0: end of a piece) and a bit for each
#: position at which a phrase of the next length may start; found: the frequent phrases it is first to hold.
BLOCK = ("block long, lang string, n_words long, text_size int, words binary, positions int, codes binary, starts binary, "
         "found array<struct<phrase: string, f: long>>")
KEYS = "block long, key long, n long"
PHRASES = "lang string, phrase string, n long"


def _packed(values: np.ndarray) -> bytes:
    """int32 values with their equal-ranking bytes side by side, compressed."""
    return pa.compress(np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


class Words(dict):
    """Numbers of words in the order in which they are met; the end of a piece has 0."""

    def __init__(self) -> None:
        super().__init__({PIECE_END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _block(number: int, lang: str, n_words: int, words: list[bytes], codes: np.ndarray, starts: np.ndarray, found: list[dict]) -> dict:
    text = b" ".join(words)
    return {"block": number, "lang": lang, "n_words": n_words, "text_size": len(text), "words": pa.compress(text, "zstd", asbytes=True),
            "positions": len(codes), "codes": _packed(codes), "starts": np.packbits(starts).tobytes(), "found": found}


def _blocks(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[dict]:
    """Texts as blocks, one language in each."""
    made, held, open_ = TaskContext.get().partitionId() << 32, 0, {}

    def close() -> Iterator[dict]:
        nonlocal made
        for lang, (words, parts) in open_.items():
            codes = np.concatenate(parts)
            made += 1
            pairs = (codes > 0) & np.r_[codes[1:] > 0, False]
            yield _block(made, lang, int(np.count_nonzero(codes)), list(words)[1:], codes, pairs, [])
        open_.clear()

    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            words, parts = open_.setdefault(lang, (Words(), []))
            tokens = (text + "\n").encode("utf-8", "surrogatepass").lower().translate(SEPARATORS).replace(PIECE_END, b" \xff ").split()
            parts.append(np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens)))
            held += len(text)
            if held >= block_chars:
                yield from close()
                held = 0
    yield from close()


class Occurrences:
    """The phrases of one length in a block: their sorted positions and keys."""

    def __init__(self, block: dict, length: int, hashes: WordHashes):
        self.length = length
        self.words = pa.decompress(block["words"], block["text_size"], "zstd", asbytes=True).split(b" ") if block["text_size"] else []
        self.codes = _unpacked(block["codes"], block["positions"])
        if length == 1:
            self.starts = np.flatnonzero(self.codes)
        else:
            self.starts = np.flatnonzero(np.unpackbits(np.frombuffer(block["starts"], np.uint8), count=len(self.codes)))
        word = np.r_[np.uint64(0), np.fromiter(map(hashes.__getitem__, self.words), np.uint64, len(self.words))]
        keys = np.full(len(self.starts), hashes[PIECE_END + block["lang"].encode()], np.uint64)
        for k in range(length):
            keys = mixed(keys * STEP + word[self.codes[self.starts + k]])
        self.keys = keys.view(np.int64)

    def spelled(self, starts: np.ndarray) -> list[str]:
        words = np.array([b"", *self.words], object)[self.codes[starts[:, None] + np.arange(self.length)]]
        return [b" ".join(w).decode("utf-8", "surrogatepass") for w in words]


def _extended(block: dict, length: int, hashes: WordHashes, frequent: np.ndarray, first: pa.StructArray) -> dict:
    """The block with the frequent phrases it is first to hold, and its candidates of one word more."""
    own = Occurrences(block, length, hashes)
    starts = own.starts[np.isin(own.keys, frequent)]
    key, at = np.unique(own.keys, return_index=True)
    named, total = (first.field(n).to_numpy(zero_copy_only=False) for n in ("key", "f"))
    found = [{"phrase": p, "f": f} for p, f in zip(own.spelled(own.starts[at[np.searchsorted(key, named)]]), total.tolist())]
    joined = starts[:-1][starts[1:] == starts[:-1] + 1]  # merge-join with the next position
    live, used = np.zeros(len(own.codes), bool), np.zeros(len(own.words) + 1, bool)
    live[joined] = True
    for k in range(length + 1):
        used[own.codes[joined + k]] = True
    codes = np.where(used, np.cumsum(used), 0)[own.codes]  # words that no candidate holds leave the relation
    words = [w for w, u in zip(own.words, used[1:].tolist()) if u]
    return _block(block["block"], block["lang"], block["n_words"], words, codes, live, found)


def _mapped(df: DataFrame, schema: str, make: Callable) -> DataFrame:
    """df turned into the record batches or dicts that make yields."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in make(batches):
            yield made if isinstance(made, pa.RecordBatch) else pa.RecordBatch.from_pylist([made], schema=arrow)

    return df.mapInArrow(run, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            yield {n: row.column(n)[0].as_py() for n in row.schema.names if n not in ("found", "frequent", "first")}, row


def _counted(batches: Iterator[pa.RecordBatch], length: int, spell: bool) -> Iterator[pa.RecordBatch]:
    """How often a block holds each of its phrases, by key or by text."""
    hashes = WordHashes()
    for block, _ in _rows(batches):
        own = Occurrences(block, length, hashes)
        keys, at, n = np.unique(own.keys, return_index=True, return_counts=True)
        for i in range(0, len(keys), 100_000):
            part = slice(i, i + 100_000)
            if spell:
                texts = own.spelled(own.starts[at[part]])
                yield pa.record_batch({"lang": pa.array([block["lang"]] * len(texts), pa.string()), "phrase": pa.array(texts, pa.string()), "n": n[part]})
            else:
                yield pa.record_batch({"block": np.full(len(keys[part]), block["block"]), "key": keys[part], "n": n[part]})


def _joined(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[dict]:
    hashes = WordHashes()
    for block, row in _rows(batches):
        yield _extended(block, length, hashes, row.column("frequent").flatten().to_numpy(), row.column("first").flatten())


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang",
                  most_words: int = MOST_WORDS, least: int = LEAST_COUNT,
                  block_chars: int = BLOCK_CHARS) -> tuple[DataFrame, DataFrame]:
    """(lang, n_words) for every language, and (lang, length, phrase, f) for phrases found at least that often.

    Null and empty texts hold no words; rows without a language count as `und`. A phrase never
    crosses one of .,;:!? or a line end. Repeated rows count each time.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/phrases-{uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def spelled(length: int) -> DataFrame:
        counted = _mapped(blocks, PHRASES, partial(_counted, length=length, spell=True))
        return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least).select("lang", F.lit(length).alias("length"), "phrase", "f")

    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")), F.coalesce(F.col(text), F.lit("")))
    blocks = first = stored(_mapped(texts, BLOCK, partial(_blocks, block_chars=block_chars)), "1")
    counts = spelled(1)
    for length in range(2, most_words):
        everywhere = Window.partitionBy("key")
        frequent = (
            _mapped(blocks, KEYS, partial(_counted, length=length, spell=False))
            .select("block", "key", F.sum("n").over(everywhere).alias("f"), F.min("block").over(everywhere).alias("earliest"))
            .where(F.col("f") >= least)
            .groupBy("block").agg(F.collect_list("key").alias("frequent"),
                                  F.collect_list(F.when(F.col("earliest") == F.col("block"), F.struct("key", "f"))).alias("first"))
        )
        blocks = stored(_mapped(blocks.join(frequent, "block"), BLOCK, partial(_joined, length=length)), str(length))
        counts = counts.unionByName(blocks.select("lang", F.lit(length).alias("length"), F.inline("found")))
    counts = stored(counts.unionByName(spelled(most_words)), "counts")
    return first.groupBy("lang").agg(F.sum("n_words").alias("n_words")), counts


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", most_words: int = MOST_WORDS,
                 least: int = LEAST_COUNT, most: int = MOST_PHRASES, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The highest-scoring phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    a, l and r count the phrase and its two parts at the cut that binds them least; the score is
    a*a / (l*r) in millionths. Phrases that mostly occur inside a longer one are left out.
    """
    totals, counts = phrase_counts(docs, text, lang, most_words, least, block_chars)
    part = lambda a, n: F.array_join(F.slice("words", a, n), " ")
    long = counts.where("length > 1").withColumn("words", F.split("phrase", " "))
    cut = F.col("cut")
    cuts = long.select("lang", "phrase", F.col("f").alias("a"), "length", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("left"), part(cut + 1, F.col("length") - cut).alias("right"))
    side = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (
        cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
        .withColumn("square", (exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"))
        .withColumn("product", exact("l") * exact("r"))
        .withColumn("score", F.expr("square div product"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    )
    inner = long.where("length > 2").select(
        "lang", "f", "words", "length", F.explode(F.expr("sequence(2, length - 1)")).alias("n"))
    inner = inner.select("lang", "f", "words", "n", F.explode(F.expr("sequence(1, length - n + 1)")).alias("at"))
    inner = inner.groupBy("lang", part(F.col("at"), F.col("n")).alias("phrase")).agg(F.max("f").alias("longer"))
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # The first of each share of a language, then the first of those: no task ranks a whole language.
    share, order = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*best), Window.partitionBy("lang").orderBy(*best)
    return (
        scored.join(inner, ["lang", "phrase"], "left")
        .where(F.expr(f"longer is null or 100 * longer < {ABSORBED_PERCENT} * a"))
        .select("lang", "phrase", "a", "least.l", "least.r", "least.score")
        .withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
    )


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest two- and three-word phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
