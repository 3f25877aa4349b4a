"""Text corpus preprocessing for LLM training: filtering, deduplication, scoring, packing, sharding.

Operators take DataFrames and preserve the input columns. This package requires the ``llm`` extra;
nothing else in the library depends on it.
"""

from idcohort.llm.decontamination import decontaminate, flag_contamination
from idcohort.llm.embedding_dedup import embedding_groups
from idcohort.llm.language_id import (
    filter_by_language,
    identify_language,
    train_language_model,
)
from idcohort.llm.line_dedup import remove_repeated_lines
from idcohort.llm.lm_scoring import score_documents, train_masked_model
from idcohort.llm.packing import assemble_sequences, pack_pieces
from idcohort.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    assign_slots,
    write_shards,
)
from idcohort.llm.simhash import drop_near_duplicates, simhash_groups
from idcohort.llm.span_dedup import remove_repeated_spans
from idcohort.llm.tokenizing import tokenize_pieces, tokenizer_file
from idcohort.llm.url_filter import UrlRule, UrlVocabulary, judge_urls

__all__ = [
    "Shard",
    "ShardTree",
    "UrlRule",
    "UrlVocabulary",
    "assemble_sequences",
    "assign_shards",
    "assign_slots",
    "decontaminate",
    "drop_near_duplicates",
    "embedding_groups",
    "filter_by_language",
    "flag_contamination",
    "identify_language",
    "judge_urls",
    "pack_pieces",
    "remove_repeated_lines",
    "remove_repeated_spans",
    "score_documents",
    "simhash_groups",
    "tokenize_pieces",
    "tokenizer_file",
    "train_language_model",
    "train_masked_model",
    "write_shards",
]
