"""Mixing text sources to target weights, with DataFrame functions only.

The words of each source form one stream, packed into blocks of fixed length. The output is a
sequence of shards of equally many slots. How many slots of a shard each source fills is a
multinomial draw, conditioned on the sources' totals so that every source meets its target and no
block is used more than MOST_REPEATS times. A source's n-th slot takes the block at place n of a
pseudorandom permutation of its blocks, with a new permutation for each pass over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwright.llm.components import stored

SPACES = " \t\n\x0b\f\r"
#: Weights of the sources in order of their names, repeating; nameless documents come last.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 1024
#: Documents whose places are summed in one task, and slots that one row unfolds into.
BUCKET_DOCS, RUN_SLOTS = 5000, 10_000
ROUNDS = 8
SEED = 20


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """The place of index in a pseudorandom permutation of 0 .. size - 1 chosen by keys.

    Each round pairs every index with a partner and swaps the two or not, by a hash of the
    larger one; this is a permutation for any size.
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(r, *keys) - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), r, *keys) % 2 == 0, partner).otherwise(x)

    rounds = F.array(*[F.lit(SEED + r) for r in range(ROUNDS)])
    return F.aggregate(rounds, index.cast("long"), swap)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of sizes (source, size): id, source_size, docs, target and the number of blocks and slots.

    Targets share the total by weight. None exceeds MOST_REPEATS times its source; the excess
    goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "id")
    everything = Window.partitionBy()
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
        .withColumn("id", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("id") % len(WEIGHTS) + 1).cast("double"))
        .withColumn("cap", F.lit(float(MOST_REPEATS)) * F.col("source_size"))
    )
    # Where the sources from here on share what the ones before leave, each at its cap: the largest such level holds.
    before = F.sum("cap").over(by_cap) - F.col("cap")
    left = F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight")
    level = F.max("level").over(everything)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    return (
        sources.withColumn("level", (F.sum("source_size").over(everything) - before) / left)
        .withColumn("target", F.least("cap", level * F.col("weight")))
        .withColumn("blocks", blocks)
        .withColumn("slots", F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("first_slot", F.sum("slots").over(by_name) - F.col("slots"))
        .withColumn("all_slots", F.sum("slots").over(everything))
        .select("source", "id", "source_size", "docs", "target", "blocks", "slots", "first_slot", "all_slots")
    )


def mixed_slots(targets: DataFrame) -> DataFrame:
    """The output order: (shard, slot, id, block) for every slot of the mix."""
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = targets.where("slots > 0").withColumn(
        "run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / RUN_SLOTS)))).repartition(tasks, "id", "run")
    last = F.least(F.col("slots"), (F.col("run") + 1) * RUN_SLOTS) - 1
    slots = runs.withColumn("n", F.explode(F.sequence(F.col("run") * RUN_SLOTS, last))).withColumn("pass", F.floor(F.col("n") / F.col("blocks")))
    place = permuted(F.col("first_slot") + F.col("n"), F.col("all_slots"))
    block = permuted(F.col("n") % F.col("blocks"), F.col("blocks"), F.col("id"), F.col("pass"))
    slots = slots.select(place.alias("place"), "id", block.alias("block"))
    return slots.select(F.floor(F.col("place") / SHARD_SLOTS).alias("shard"), (F.col("place") % SHARD_SLOTS).alias("slot"), "id", "block")


def packed(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """sizes (row, doc_id, source, size) with the source's columns and start, the place of the document in its stream."""
    s, t = sizes.alias("s"), targets.alias("t")
    docs = (
        s.join(t, F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.row", "s.doc_id", "s.size", "t.id", "t.source_size", "t.target", "t.docs")
        .withColumn("order", F.xxhash64("doc_id", F.lit(SEED)))
        .withColumn("bucket", F.pmod("order", F.ceil(F.col("docs") / BUCKET_DOCS)))
    )
    within = Window.partitionBy("id", "bucket").orderBy("order", "doc_id", "size", "row")
    docs = docs.withColumn("ahead", F.sum("size").over(within) - F.col("size"))
    buckets = docs.groupBy("id", "bucket").agg(F.sum("size").alias("held"))
    buckets = buckets.withColumn("offset", F.sum("held").over(Window.partitionBy("id").orderBy("bucket")) - F.col("held"))
    return docs.join(buckets, ["id", "bucket"]).withColumn("start", F.col("offset") + F.col("ahead"))


def mix(sizes: DataFrame) -> DataFrame:
    """sizes (row, doc_id, source, size) with source_size, target and taken: the words the mix takes of each document.

    row must be unique. Documents without words are taken 0 times.
    """
    targets = stored(source_targets(sizes))
    uses = mixed_slots(targets).groupBy("id", "block").agg(F.count("*").alias("uses"))
    end = F.col("start") + F.col("size")
    parts = (
        packed(sizes, targets)
        .withColumn("block", F.explode(F.sequence(
            F.floor(F.col("start") / BLOCK_WORDS), F.floor(F.greatest(F.col("start"), end - 1) / BLOCK_WORDS))))
        .withColumn("words", F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS))
    )
    return (
        parts.join(uses, ["id", "block"], "left")
        .groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).cast("long").alias("taken"))
    )


def word_count(text: str) -> Column:
    """Words of a text, as separated by ASCII white space; a null text has none."""
    marks = F.regexp_replace(F.regexp_replace(text, f"[^{SPACES}]+", "x"), f"[{SPACES}]+", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def word_sizes(docs: DataFrame) -> DataFrame:
    """(row, doc_id, source, size) per document."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count("text").alias("size")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents: each occurs as often as its words are taken, rounded by a hash of the document.

    docs needs doc_id, source and text, and keeps all its columns.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("document")))
    chance = F.pmod(F.xxhash64("doc_id", "size", F.lit(SEED)), F.lit(1 << 30)) / (1 << 30)
    copies = mix(rows.select("row", "doc_id", "source", "size")).where("taken > 0").select(
        "row", F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("copies"))
    return (
        rows.join(copies.where("copies > 0"), "row")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("document.*")
    )


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, its source's size and target, and the words that the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(word_sizes(docs)).select("doc_id", "size", "source_size", "target", "taken")
