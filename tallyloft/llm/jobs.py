"""Runnable jobs: each takes a session and a folder of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages``,
``embeddings``; every job works on all rows of its table and returns a
DataFrame. Labels of rows held out by their key's checksum are never learned.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.llm.alignment import align_tokens
from tallyloft.llm.decontaminate import contained_items
from tallyloft.llm.html_text import main_text_of
from tallyloft.llm.language import LanguageFilter, language_of, learn_languages
from tallyloft.llm.quality import learn_quality, quality_of
from tallyloft.llm.resampling import resample
from tallyloft.llm.sampling import id_checksum
from tallyloft.llm.simhash import near_duplicates
from tallyloft.llm.tokens import read_model, tokens_of
from tallyloft.llm.topk import top_products
from tallyloft.llm.toxicity import ToxicityModel, learn_toxicity, toxicity_of
from tallyloft.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from tallyloft.llm.warc import key_of, page_records, read_archives, write_archives
from tallyloft.session import shared_dir
from tallyloft.sources.tables import TableStore

URL_RULES = [
    UrlRule(ALLOW, "com/"), UrlRule(BLOCK, "example.com/en/"), UrlRule(ALLOW, "www.example.com/en/"),
    UrlRule(BLOCK, "net/es/"), UrlRule(BLOCK, "net/fr/"),
]
TOKEN_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document's checksum puts it into the part that is never learned from."""
    return id_checksum(F.col("doc_id")) % parts == part


def language_model(spark: SparkSession, base_dir: str) -> LanguageFilter:
    return learn_languages(read(spark, base_dir, "documents"), ~held_out(4, 2))


def toxicity_model(spark: SparkSession, base_dir: str) -> ToxicityModel:
    return learn_toxicity(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"), ~held_out(5, 0))


def token_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKEN_MODEL))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item: doc_id, item_id and the share of its shingles found."""
    return contained_items(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    judged = judge_urls(read(spark, base_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "margin")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones."""
    score = toxicity_of(F.col("text"), toxicity_model(spark, base_dir))
    scored = read(spark, base_dir, "documents").select("doc_id", held_out(5, 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(read(spark, base_dir, "documents"), shingle=4, distance=4)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = read(spark, base_dir, "pages").select("page_id", "url", main_text_of(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number of tokens of every text, and digests of its ids and of the text decoded from them."""
    coded = docs.select("doc_id", tokens_of(F.col("text"), model).alias("tokens"))
    ids = F.col("tokens.ids")
    return coded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2(F.col("tokens.decoded"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of every document."""
    return token_digests(read(spark, base_dir, "documents"), token_model(tokenizer_dir))


def aligned_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_level = read_model(os.path.join(folder, BYTE_LEVEL_TOKENIZER)).decode()
    return align_tokens(read(spark, base_dir, "documents"), byte_level, token_model(folder))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document."""
    found = language_of(F.col("text"), language_model(spark, base_dir)).alias("found")
    return read(spark, base_dir, "documents").select("doc_id", held_out(4, 2).alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return top_products(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones."""
    docs = read(spark, base_dir, "documents")
    score = quality_of(F.col("text"), learn_quality(docs, read(spark, base_dir, "labels"), ~held_out(4, 2)))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight and rank of every document when a quarter is drawn by likeness to the benchmark's texts."""
    return resample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"), percent=25)


def archived_pages(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write all pages to archives, by default in a new shared folder, and list the records read back from them."""
    folder = folder or f"{shared_dir(spark)}/archives-{uuid.uuid4().hex[:12]}"
    written = write_archives(page_records(read(spark, base_dir, "pages")), folder)
    records = read_archives(TableStore(spark, folder).stage("list", written))
    return records.select(key_of("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", key_of("refers_to").cast("long").alias("refers_to"))
