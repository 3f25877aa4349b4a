"""Apply the corpus operators to a folder of ``documents``, ``embeddings``, ``pages`` and
``benchmark`` tables. Large outputs such as texts and token IDs are reduced to checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from idcohort.dataset import Dataset
from idcohort.llm.decontamination import flag_contamination
from idcohort.llm.embedding_dedup import embedding_groups
from idcohort.llm.language_id import identify_language, train_language_model
from idcohort.llm.line_dedup import remove_repeated_lines
from idcohort.llm.lm_scoring import score_documents, train_masked_model
from idcohort.llm.packing import pack_pieces
from idcohort.llm.sharding import ShardTree, assign_shards, assign_slots
from idcohort.llm.simhash import simhash_groups
from idcohort.llm.span_dedup import remove_repeated_spans
from idcohort.llm.support.tasks import encode_utf8
from idcohort.llm.tokenizing import tokenize_pieces, tokenizer_file
from idcohort.llm.url_filter import UrlRule, judge_urls

NUM_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicate lines removed, along with the removed line numbers."""
    deduplicated = remove_repeated_lines(_load_texts(spark, folder))
    return deduplicated.withColumn("n_removed_lines", size("removed_lines"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after adding one in a new region."""
    doc_sizes = _load_texts(spark, folder).select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 8).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_slots(assign_shards(doc_sizes, ShardTree.regular(NUM_SHARDS)))
    return sharded.withColumn(
        "grown_shard", ShardTree.regular(NUM_SHARDS + 1).shard_of(col("doc_id"))
    )


def repeated_span_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document span deduplication statistics and a checksum of the remaining bytes."""
    retained_size = length("kept_bytes").cast("long")
    original_size = length(encode_utf8("text")).cast("long")
    return remove_repeated_spans(_load_texts(spark, folder)).select(
        "doc_id",
        original_size.alias("n_bytes"),
        (original_size - retained_size).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents with benchmark contamination and report the matching items."""
    benchmark = Dataset(spark, folder).table("benchmark")
    return flag_contamination(_load_texts(spark, folder), benchmark).drop("text")


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    texts = _load_texts(spark, folder)
    return score_documents(texts, train_masked_model(texts)).drop("text")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    groups = embedding_groups(Dataset(spark, folder).table("embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(_load_texts(spark, folder)).drop("text")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = (
        Dataset(spark, folder)
        .table("documents")
        .withColumn("held_out", fold.eqNullSafe(1))
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the rule and terms behind the decision."""
    pages = Dataset(spark, folder).table("pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece in the packed training sequences."""
    pieces = tokenize_pieces(_load_texts(spark, folder), tokenizer_file(TOKENIZER_FILE))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _load_texts(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("documents").select("doc_id", "text")
