"""A training corpus from raw documents, in stages that are each written and read again.

Quality rules drop junk, near copies shrink to one document each, long repeated
strings go, sources are mixed to their target weights, and what remains becomes
token ids with the byte span of every piece.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipwise.llm.quality_cascade import judge_quality
from skipwise.llm.queries import piece_model
from skipwise.llm.sentencepiece_codec import decode_pieces, encode_pieces
from skipwise.llm.simhash import keep_one_per_component
from skipwise.llm.source_mixing import mix_sources
from skipwise.llm.suffix_dedup import remove_repeats
from skipwise.session import shared_dir


#: What the operators read of a document; its other columns are set aside while they run.
READ = ("doc_id", "text", "source")


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no operator reads in one struct, so that none can replace them."""
    return docs.select(*READ, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in READ)).alias("_aside"))


def as_before(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from an operator's result, and no others."""
    return result.select(*(c if c in READ else F.col(f"_aside.`{c}`") for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base limits and every quality rule."""
    return as_before(judge_quality(set_aside(docs)).where("kept"), docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-copy group."""
    return as_before(keep_one_per_component(set_aside(docs)), docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings that stand earlier in the corpus; n_chars follows the text.

    A cut may fall inside a character; what is left of that character goes too.
    """
    left = remove_repeats(set_aside(docs)).withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    return as_before(left, docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents replicated to the sources' target weights, in shuffled order."""
    return as_before(mix_sources(set_aside(docs)), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids and spans of every document, and whether decoding gives its text back."""
    model = piece_model()
    coded = decode_pieces(encode_pieces(docs, model), model)
    return coded.withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("text", "decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_near_copy),
    ("repeated strings", cut_repeated_strings),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; each result is a table in the shared folder."""
    work = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
