"""The text operators applied to the whole tables of a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyhall.llm import alignment, bpe, decontamination, html_text, language, licences, neighbours, pseudonyms, quality, sharding, simhash, warc
from studyhall.llm.shared import read_table
from studyhall.sources.tables import run_folder

SHARDS = 16
HELD_OUT_FOLDS = 5
# Session setting with the secret behind pseudonyms; without it each session draws its own.
SECRET_SETTING = "spark.studyhall.pseudonym.secret"


def tokenizer_file() -> str:
    """The 50,257-token byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pseudonym_secret(spark: SparkSession) -> bytes:
    """The secret set for the session, or a new one that is kept there."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(SECRET_SETTING).encode()[:64]


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents that reviewers labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).drop("html").withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    return quality.quality(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, now and with one more shard."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a web archive in a new run folder and list the records read back."""
    path = run_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_secret(spark))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and round-trip digests of every document."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.alignments(read_table(spark, data_dir, "documents"), tokenizer_file(), pieces)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names."""
    return licences.licence_labels(read_table(spark, data_dir, "documents"))
