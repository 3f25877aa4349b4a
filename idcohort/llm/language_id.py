"""Language identification using a byte-level CNN trained on labelled texts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, octet_length, when

from idcohort.llm.byte_cnn import ByteCnn, iter_window_batches
from idcohort.llm.support.frames import (
    unused_column_name,
    deterministic_uniform,
    with_outputs,
)
from idcohort.llm.support.tasks import map_texts, to_text_buffer, encode_utf8
from idcohort.operators.joins import skew_safe_join

UNDETERMINED = "und"

_MIN_WEIGHT = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """The supported ``languages`` and their classifier; empty if there was no labelled data."""

    languages: tuple[str, ...] = ()
    network: ByteCnn | None = None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely ``language`` and its mean window probability (``score``).

        Windows are weighted by byte count and by the spread of their class probabilities, so that
        language-neutral content such as tables or boilerplate does not outweigh the prose.
        """
        data, bounds = to_text_buffer(texts)
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        for batch in (
            iter_window_batches(data, bounds, self.network.reach)
            if self.network
            else ()
        ):
            probabilities = self.network.probabilities(batch.content)
            weights = batch.sizes * (np.ptp(probabilities, axis=1) ** 2 + _MIN_WEIGHT)
            np.add.at(votes[:, 1:], batch.rows, probabilities * weights[:, None])
        languages = pa.array([UNDETERMINED, *self.languages]).take(votes.argmax(axis=1))
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), np.finfo(float).tiny)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])


def train_language_model(
    labelled_docs: DataFrame,
    *,
    sample_rows: int = 6000,
    excerpt_bytes: int = 1024,
    widths: Sequence[int] = (2, 3, 4),
    filters: int = 16,
    steps: int = 400,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a network with ``filters`` filters of each width on a bounded sample of the texts.

    The sample has at most ``sample_rows`` distinct texts, roughly balanced across languages, with
    ``excerpt_bytes`` taken from a random offset in each. Sampling uses only the text and label, so
    the model does not depend on IDs, row order or partitioning. Rows with a null label or no
    letters are ignored. If no valid rows remain, the returned model has no languages.
    """
    sample = _sample_by_language(
        labelled_docs.select(lang_col, text_col), sample_rows, excerpt_bytes, seed
    )
    if not len(sample):
        return LanguageModel()
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteCnn.untrained(len(languages), widths, filters, rng)
    batches = list(
        iter_window_batches(
            *to_text_buffer(sample["excerpt"].combine_chunks()), network.reach
        )
    )
    windows = np.concatenate([batch.content for batch in batches])
    labels = np.concatenate([class_ids[batch.rows] for batch in batches])
    return LanguageModel(tuple(languages), network.trained(windows, labels, steps, rng))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` from 0 to 1, in one pass without a shuffle.

    Predictions depend only on the text and use all of its windows, regardless of length. Ties are
    broken alphabetically. The result is ``und`` with score 0 for texts that are null, empty or have
    no letters, and for all texts if the model has no languages. Other columns pass through,
    duplicate rows get the same result, and empty input returns an empty DataFrame.
    """
    prediction = _predict_language(docs.sparkSession, model, text_col)
    return with_outputs(
        docs,
        prediction,
        lambda pred: {"lang_pred": pred["language"], "score": pred["score"]},
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in one of ``languages`` (default: all supported).

    Rows are returned unchanged. Texts that ``identify_language`` leaves undetermined are always
    dropped. The model only predicts languages it was trained on, so train it on unwanted ones too.
    """
    allowed_languages = [
        name for name in model.languages if languages is None or name in languages
    ]
    name = unused_column_name(docs, "guess")
    predictions = docs.withColumn(
        name, _predict_language(docs.sparkSession, model, text_col)
    )
    is_accepted = col(name)["language"].isin(allowed_languages) & (
        col(name)["score"] >= min_score
    )
    return predictions.filter(is_accepted).drop(name)


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a Unicode letter, or null if the text is null."""
    return col(text_col).rlike(r"\p{L}")


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    valid_text = when(has_letter(text_col), col(text_col))
    return map_texts(
        spark, model.predict, encode_utf8(valid_text), "language string, score double"
    )


def _sample_by_language(
    labelled_docs: DataFrame, max_rows: int, excerpt_bytes: int, seed: int
) -> pa.Table:
    """Draw a stratified sample: rank texts randomly within each language and take the lowest."""
    docs = labelled_docs.toDF("lang", "text").filter(col("lang").isNotNull())
    docs_with_counts = skew_safe_join(docs, docs.groupBy("lang").count(), ["lang"])
    max_offset = greatest(octet_length("text") - excerpt_bytes, lit(0))
    start = (deterministic_uniform(lit(seed + 1), "text") * max_offset).cast("int") + 1
    ranked_excerpts = docs_with_counts.filter(has_letter("text")).select(
        (deterministic_uniform(lit(seed), "text") * col("count")).alias("turn"),
        col("lang").cast("string"),
        encode_utf8("text").substr(start, lit(excerpt_bytes)).alias("excerpt"),
    )
    candidates = ranked_excerpts.filter(col("turn") < max_rows).distinct()
    return candidates.orderBy(*candidates.columns).limit(max_rows).toArrow()
