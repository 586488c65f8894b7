"""Corpus preparation for training: five stages from raw documents to sampled token pieces.

Every stage takes (spark, docs, data_dir), works on all rows that the stage before it kept, and
returns a DataFrame. run writes each result as Parquet in the shared checkpoint folder and reads
it again for the next stage, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwright.llm.disclosure import sanitise
from gridwright.llm.mixing import mixed_documents
from gridwright.llm.near_duplicates import without_near_duplicates
from gridwright.llm.piece_sampling import encode_pieces
from gridwright.llm.repetition import assess_repetition
from gridwright.llm.texts import aside
from gridwright.session import shared_dir


def keep_sound_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return aside(docs, "text", lambda rows: assess_repetition(rows, keep_text=True).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal values and the terms that give them away; n_chars follows the text."""
    masked = sanitise(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn each text into a sampled sequence of pieces, from which it can be decoded."""
    return encode_pieces(docs)


STAGES = [
    ("quality rules", keep_sound_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    target = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
