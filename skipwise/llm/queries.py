"""One query per operator, each over the whole of its table.

Every function takes a session and the folder that holds the tables as
``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipwise.llm.chat_repair import repair_conversations
from skipwise.llm.importance_resampling import resample_to_target
from skipwise.llm.katz_model import katz_scores
from skipwise.llm.language_id import held_out, predict_language, train
from skipwise.llm.packaged_warc import read_packages, write_packages
from skipwise.llm.page_text import extract_main_text
from skipwise.llm.quality_cascade import judge_quality
from skipwise.llm.sentencepiece_codec import decode_pieces, encode_pieces
from skipwise.llm.simhash import simhash_components
from skipwise.llm.source_mixing import mix_sources
from skipwise.llm.suffix_dedup import remove_repeats
from skipwise.llm.token_alignment import align_tokens, with_link_counts
from skipwise.llm.vantage_search import nearest_neighbours
from skipwise.session import shared_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def piece_model(folder: str | None = None) -> bytes:
    """Content of the SentencePiece model in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).drop("text")


def documents_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = simhash_components(spark.read.parquet(f"{folder}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def documents_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's piece ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = piece_model()
    coded = decode_pieces(encode_pieces(docs, model).select("doc_id", "ids"), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents replicated so that small sources weigh more, in shuffled order."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 100-byte strings takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a quarter held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out())
    model = train(docs.where("not held_out"))
    return predict_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embeddings_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def pages_archived(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, after writing all pages to packages in the shared folder and reading them back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    packages = write_packages(pages, f"{shared_dir(spark)}/packages-{uuid.uuid4().hex}")
    digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("digest"))
    return read_packages(packages).select(
        "page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def conversations_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn with its repaired role and its part of the rendered conversation."""
    return repair_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def documents_aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common the linked ids are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_TOKENIZER), encoding="utf-8") as file:
        aligned = align_tokens(docs, file.read(), piece_model())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document and rank of those drawn for their likeness to the benchmark texts."""
    return resample_to_target(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))


def documents_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from the model."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_back = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return katz_scores(docs, ~held_back).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
