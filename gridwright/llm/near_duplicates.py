"""Near-duplicate detection: an inverted join over the coordinates of min-hash signatures.

Texts with equal shingle sets form one class. Each class posts itself under its
(coordinate, value) pairs. Two classes are candidates when at least MATCHES of the COORDINATES
values agree; such a pair must agree within the SIZE - MATCHES + 1 rarest values of either, so
only those are posted (prefix merging) and the frequent values are looked up in the signatures
themselves (skip merging). Candidates are confirmed on their full shingle sets.

The classes under one value are compared around its pivot, the class with the most common
values. Groups are cut into blocks of bounded size, and a block pair returns only the links
that join two parts, never all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gridwright.llm.components import connected_components, stored
from gridwright.llm.shingles import WordHashes, shingle_set, signature
from gridwright.llm.texts import map_texts

#: Signature length, and how many values must agree. A pair at similarity 0.75 fails this with a probability of 5e-5.
COORDINATES = 24
MATCHES = 8
SIMILARITY_PERCENT = 75
#: Most classes of a group that a task compares with as many others.
BLOCK = 1000

SIGNATURES = StructType([
    StructField("n_shingles", LongType()),
    StructField("set_id", StringType()),
    StructField("signature", ArrayType(IntegerType())),
])
SETS = StructType([StructField("set_id", StringType()), StructField("shingles", BinaryType())])


def _set_id(shingles: np.ndarray) -> str | None:
    return hashlib.md5(shingles.tobytes()).hexdigest() if len(shingles) else None


def _sign() -> Callable[[list[str | None]], dict[str, list]]:
    hashes = WordHashes()

    def run(texts: list[str | None]) -> dict[str, list]:
        sets = [shingle_set(x, hashes) for x in texts]
        return {
            "n_shingles": [len(s) for s in sets],
            "set_id": [_set_id(s) for s in sets],
            "signature": [signature(s, COORDINATES) if len(s) else None for s in sets],
        }

    return run


def _sets() -> Callable[[list[str | None]], dict[str, list]]:
    hashes = WordHashes()

    def run(texts: list[str | None]) -> dict[str, list]:
        sets = [shingle_set(x, hashes) for x in texts]
        return {"set_id": [_set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]}

    return run


def _pivot_groups(classes: DataFrame) -> DataFrame:
    """(pivot, set_id, weight): every two classes that agree in MATCHES values share a pivot."""
    posted = classes.select("set_id", F.posexplode("signature").alias("at", "value"))
    shared = posted.groupBy("at", "value").agg(F.count("*").alias("n")).where("n > 1")
    prefix = (
        posted.join(shared, ["at", "value"])
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "at", "value"))).alias("values"), F.sum("n").alias("weight"))
        .where(F.size("values") >= MATCHES)
        # Values of one class only are the rarest; they take their places in the prefix without being posted.
        .select("set_id", "weight", F.explode(F.expr(f"slice(values, 1, size(values) - {MATCHES - 1})")).alias("v"))
        .select("set_id", "weight", "v.at", "v.value")
    )
    prefix = stored(prefix)
    pivots = prefix.groupBy("at", "value").agg(F.max(F.struct("weight", "set_id")).alias("top"), F.count("*").alias("n"))
    return (
        prefix.join(pivots.where("n > 1"), ["at", "value"])
        .select(F.col("top.set_id").alias("pivot"), "set_id", prefix["weight"])
        .distinct()
    )


def _links_of_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links that join the classes of a block pair into components, each confirmed on full sets."""
    block = block.sort_values(["weight", "set_id"], ascending=False, ignore_index=True)
    signatures = np.stack(block["signature"].to_numpy())
    sets = [np.frombuffer(x, np.uint64) for x in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    part = np.arange(len(block))
    links = []
    for i in range(len(block) - 1):
        # The most central class comes first and gathers most of its group; later ones meet other parts only.
        rest = np.arange(i + 1, len(block))
        rest = rest[part[rest] != part[i]]
        small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        rest = rest[100 * small >= SIMILARITY_PERCENT * large]
        rest = rest[(signatures[rest] == signatures[i]).sum(axis=1) >= MATCHES]
        for j in rest:
            if part[j] == part[i]:
                continue
            a, b = (sets[i], sets[j]) if sizes[i] >= sizes[j] else (sets[j], sets[i])
            common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
            if 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common):
                links.append((block["set_id"][i], block["set_id"][j]))
                part[part == part[j]] = part[i]
    return pd.DataFrame(links, columns=["a", "b"])


def _confirmed_links(docs: DataFrame, text: str, classes: DataFrame) -> DataFrame:
    groups = stored(_pivot_groups(classes))
    members = groups.select("set_id").distinct().join(classes, "set_id")
    wanted = members.select(F.col("first.key").alias("k"), F.col("first.text_hash").alias("h"))
    rows = docs.withColumn("text_hash", F.xxhash64(text)).join(
        wanted, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h")), "left_semi")
    sets = map_texts(rows.select(text), text, SETS, _sets).groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    sizes = groups.groupBy("pivot").agg(F.count("*").alias("n")).where("n > 1")
    blocks = (
        groups.join(sizes, "pivot")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("pivot", "set_id", "weight", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    filled = blocks.join(members.select("set_id", "signature"), "set_id").join(sets, "set_id")
    return filled.groupBy("pivot", "i", "j").applyInPandas(_links_of_block, "a string, b string")


def _components(docs: DataFrame) -> DataFrame:
    """docs (key, text) as (key, text_hash, n_shingles, set_id, component_id, chosen).

    chosen is the (nameless, key, text_hash) of the one text that stands for the component, that of
    the smallest key; it is null for texts without words.
    """
    signed = stored(map_texts(docs.withColumn("text_hash", F.xxhash64("text")), "text", SIGNATURES, _sign))
    classes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("key").alias("least"), F.min(F.struct(F.col("key").isNull().alias("nameless"), "key", "text_hash")).alias("first"),
        F.min("signature").alias("signature"))
    classes = stored(classes)
    roots = connected_components(_confirmed_links(docs, "text", classes))
    least = (
        classes.join(roots, classes["set_id"] == roots["node"], "left")
        .select("set_id", "least", "first", F.coalesce("root", "set_id").alias("root"))
    )
    moved = least.join(roots.select(F.col("root")).distinct(), "root", "left_semi")
    smallest = moved.groupBy("root").agg(F.min("least").alias("smallest"), F.min("first").alias("foremost"))
    named = least.join(smallest, "root", "left").select(
        "set_id", F.coalesce("smallest", "least").alias("component_id"), F.coalesce("foremost", "first").alias("chosen"))
    return signed.join(named, "set_id", "left")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of docs.

    component_id is the smallest key among the texts reachable over links, and kept is true for
    rows with that key. Texts without words have no shingles and stand alone. A null key is
    never the smallest one unless its component has no other. Rows that repeat a key and text
    get equal results.
    """
    component = F.when(F.col("set_id").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return (
        _components(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
        .select(F.col("key").alias(key), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with one document of every component, that of the smallest key.

    Keys may be null or repeat, also among different texts. Rows with equal key and text count
    once; texts without words all stay but for such repeats.
    """
    found = _components(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    stays = F.col("chosen").isNull() | (F.col("key").eqNullSafe(F.col("chosen.key")) & (F.col("text_hash") == F.col("chosen.text_hash")))
    # Both the join and the removal of repeats go by these two columns, so whole texts are shuffled once.
    named = [F.xxhash64("key").alias("key_hash"), "text_hash"]
    kept = found.where(stays).select(*named).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")).select("row", *named)
    return rows.join(kept, ["key_hash", "text_hash"], "left_semi").dropDuplicates(["key_hash", "text_hash"]).select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component and verdict of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
