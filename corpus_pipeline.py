"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Stage outputs are checkpointed to Parquet, so executor loss recomputes at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=/shared/checkpoints corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from idcohort import llm
from idcohort.dataset import Dataset
from idcohort.llm.language_id import has_letter
from idcohort.llm.queries import TOKENIZER_FILE
from idcohort.llm.support.frames import checkpoint

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents in unknown languages.

    Documents whose text is null, empty or has no letters are always dropped. Unlabelled documents
    are classified like labelled ones. If there are no labels at all, classification is skipped.
    Duplicate rows are either all kept or all dropped.
    """
    model = llm.train_language_model(docs)
    if not model.languages:
        log.warning(
            "no text has a language label; dropping only those without a letter"
        )
        return docs.filter(has_letter("text"))
    return llm.filter_by_language(docs, model)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents that become blank.

    The first occurrence of a line is kept. Documents with no removed lines, including null and
    empty ones, are unchanged. Rows with the same ID and text get the same result.
    """
    nested = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_unchanged = size("removed_lines") == 0
    cleaned = llm.remove_repeated_lines(nested).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster (nulls last, ties broken by hash).

    Null and empty texts form a single cluster. Duplicate rows always share a cluster.
    """
    return llm.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all copies of documents containing a benchmark item. Null and empty texts are kept."""
    return llm.decontaminate(docs, Dataset(spark, sf_dir).table("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ``ids`` and its position in a sequence of at most 2,048 tokens.

    Every row is packed regardless of its ID. Null or empty text yields only the EOS token.
    """
    chunks = llm.tokenize_pieces(docs, llm.tokenizer_file(TOKENIZER_FILE))
    return llm.pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage processes long texts without truncation and returns empty output for empty input.
    All but the last pass extra columns through unchanged, regardless of their names.
    """
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in PIPELINE_STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    llm.assemble_sequences(run_pipeline(session, arguments.tables)).write.parquet(
        arguments.output
    )
