"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a bounded sample of vectors is cut into balanced partitions that keep
neighbours together. A small classifier learns where a vector's neighbours lie. It files every
vector under its likeliest partition and sends a query to the PROBES likeliest ones, where exact
distances rank the candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from gridwright.llm.components import stored

#: The index is fitted on at most this many vectors, chosen by a hash of their ids.
SAMPLE = 4000
PARTITIONS, PROBES, NEIGHBOURS = 24, 16, 10
STEPS, RATE = 300, 0.5
#: Candidates and queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def balanced_partitions(links: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each vector: none holds over 10 % more than its share, and neighbours mostly share one.

    Starts from slices along the main directions of the data. Then each vector moves to the part that most of
    its neighbours are in, the most eager first, while there is room.
    """
    n = len(vectors)
    room = int(np.ceil(1.1 * n / parts))
    rng = np.random.default_rng(0)
    centres = vectors[rng.choice(n, parts, replace=False)]
    part = np.zeros(n, int)
    for round_ in range(2 * rounds):
        if round_ < rounds:
            gain = -((vectors[:, None] - centres[None]) ** 2).sum(axis=2) if n * parts * vectors.shape[1] < 5e7 else (
                2 * vectors @ centres.T - (centres ** 2).sum(axis=1))
        else:
            gain = np.zeros((n, parts))
            np.add.at(gain, (np.repeat(np.arange(n), links.shape[1]), part[links].ravel()), 1.0)
            np.add.at(gain, (links.ravel(), np.repeat(part, links.shape[1])), 1.0)
            gain[np.arange(n), part] += 0.5
        top = np.sort(gain, axis=1)
        held = np.zeros(parts, int)
        for i in np.argsort(top[:, -2] - top[:, -1], kind="stable") if parts > 1 else range(n):
            for p in np.argsort(-gain[i], kind="stable"):
                if held[p] < room:
                    part[i] = p
                    held[p] += 1
                    break
        if round_ < rounds:
            centres = np.array([vectors[part == p].mean(axis=0) if held[p] else centres[p] for p in range(parts)])
    return part


def fit(vectors: np.ndarray, parts: int = PARTITIONS) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Softmax weights over [vector, 1] and the scaling, learned from where each sampled vector's neighbours lie."""
    mean, scale = vectors.mean(axis=0), float(vectors.std()) or 1.0
    x = (vectors - mean) / scale
    parts = max(1, min(parts, len(x) // 20))
    norms = (x ** 2).sum(axis=1)
    near = min(NEIGHBOURS, len(x) - 1)
    links = np.concatenate([
        np.argpartition(norms[None] - 2 * x[i:i + 500] @ x.T, near, axis=1)[:, :near + 1] for i in range(0, len(x), 500)])
    part = balanced_partitions(links, x, parts)
    wanted = np.eye(parts)[part[links]].mean(axis=1)
    inputs = np.c_[x, np.ones(len(x))]
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(STEPS):
        z = inputs @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + inputs.T @ (wanted - p) / len(x)
        weights += RATE * speed
    return weights, mean, part, scale


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero and has only finite components."""
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0) & F.col("id").isNotNull())


def _nearest(neighbours: int):
    def rank(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if queries.empty or rows.empty:
            return none
        ids, x = rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()).astype(float)
        found = []
        for query, vector in zip(queries["id"], queries["vector"]):
            distance = np.sqrt(((x - np.asarray(vector, float)) ** 2).sum(axis=1))
            other = np.flatnonzero(ids != query)
            if len(other) > neighbours:  # everything up to the last place, ties included
                other = other[distance[other] <= np.partition(distance[other], neighbours - 1)[neighbours - 1]]
            best = other[np.lexsort((ids[other], distance[other]))][:neighbours]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": distance[best]}))
        return pd.concat(found, ignore_index=True)

    return rank


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score) for the nearest vectors found of each query, by Euclidean distance.

    Both inputs have (id, vector). A query never finds its own id. Ties go to the smaller id, and
    repeated rows count once. Null, zero and non-finite vectors take no part.
    """
    rows = usable(vectors).dropDuplicates(["id"])
    asked = usable(queries).dropDuplicates(["id"]).select(F.col("id").alias("id"), F.col("vector").alias("vector"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    if len(sample) < 40:
        weights, mean, scale = None, None, 1.0
    else:
        weights, mean, _, scale = fit(np.stack(sample.to_numpy()).astype(float))

    def route(count: int):
        @F.pandas_udf(ArrayType(IntegerType()))
        def likeliest(vector: pd.Series) -> pd.Series:
            if weights is None:
                return pd.Series([[0]] * len(vector))
            x = (np.stack(vector.to_numpy()).astype(float) - mean) / scale
            scores = x @ weights[:-1] + weights[-1]
            return pd.Series(np.argsort(-scores, axis=1, kind="stable")[:, :count].tolist())

        return likeliest

    filed = stored(rows.withColumn("part", route(1)("vector")[0]))
    blocks = filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    filed = filed.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    sent = asked.withColumn("part", F.explode(route(probes)("vector"))).join(blocks, "part")
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["part", "block"]
    found = sent.select(*keys, "id", "vector").groupBy(*keys).cogroup(filed.select(*keys, "id", "vector").groupBy(*keys)).applyInPandas(
        _nearest(neighbours), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 100 = 0"))
