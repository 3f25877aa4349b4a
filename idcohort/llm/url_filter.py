"""URL filtering by host and path rules, with a weighted vocabulary as the fallback."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from idcohort.llm.support.frames import complex_literal, with_outputs
from idcohort.llm.support.tasks import prepare_workers

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULES_SCHEMA = "array<struct<host:string,path:string,verdict:string>>"
_TERM_MATCHES_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms for URL filtering.

    A URL is blocked if it contains any ``strict`` term, or at least two ``soft`` terms whose total
    weight reaches ``soft_limit``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_limit: float = 2.0


# Terms that indicate adult, gambling, drug-selling, link-farm and tracking sites.
DEFAULT_VOCABULARY = UrlVocabulary(
    strict="cialis hentai keygen porn porno viagra warez xxx".split(),
    soft={
        **dict.fromkeys(
            "adult bets betting casino escort jackpot nude pills spam".split(), 1.5
        ),
        **dict.fromkeys(
            "ads bet cams cheap crack loan poker sex slots track".split(), 1.0
        ),
        **dict.fromkeys("bonus buy click farm free hot live win x".split(), 0.5),
    },
)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
    *,
    url_col: str = "url",
) -> DataFrame:
    """Classify each row's URL as ``allow`` or ``block`` in a single pass without a shuffle.

    The longest matching rule takes precedence, and ``block`` wins ties. If no rule matches, the
    vocabulary is used. Terms are matched against the full percent-decoded, lowercased URL and must
    not be adjacent to a letter, so "essex" does not match "sex". Repeated terms count once.

    Adds or replaces ``host``, ``path``, ``rule`` (host and path of the matched rule, or null),
    ``verdict``, ``strict_terms``, ``soft_terms`` and ``soft_weight``. Other columns pass through.

    A URL that is null or lacks ``://`` has an empty host and path. Null and empty URLs are
    allowed, and long URLs are not truncated. Duplicate rows get the same verdict, and empty input
    produces empty output.
    """

    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _TermMatcher(vocabulary)
        for urls in batches:
            yield pa.array(map(matcher.hits, urls.to_pylist()), _TERM_MATCHES_TYPE)

    def build_output_columns(url_info: Column) -> dict[str, Column]:
        host = url_info["host"]
        path = url_info["path"]
        hits = url_info["hits"]
        rule = _find_matching_rule(rules, host, path)
        meets_soft_limit = (size(hits["soft_terms"]) > 1) & (
            hits["soft_weight"] >= vocabulary.soft_limit
        )
        term_verdict = when(
            (size(hits["strict_terms"]) > 0) | meets_soft_limit, "block"
        ).otherwise("allow")
        return {
            "host": host,
            "path": path,
            "rule": concat(rule["host"], rule["path"]),
            "verdict": coalesce(rule["verdict"], term_verdict),
            **{field.name: hits[field.name] for field in _TERM_MATCHES_TYPE},
        }

    prepare_workers(pages.sparkSession)
    url = coalesce(col(url_col), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    url_info = struct(
        host.alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        arrow_udf(match_terms, from_arrow_type(_TERM_MATCHES_TYPE))(
            make_valid_utf8(url)
        ).alias("hits"),
    )
    return with_outputs(pages, url_info, build_output_columns)


def _find_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), host).endswith(concat(lit("."), rule["host"]))
        return in_domain & path.startswith(rule["path"])

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == "allow")
    )
    rule_records = [
        {"host": r.host.lower(), "path": r.path, "verdict": r.verdict}
        for r in sorted_rules
    ]
    return get(F.filter(complex_literal(rule_records, _RULES_SCHEMA), matches_url), 0)


class _TermMatcher:
    """An Aho-Corasick automaton that finds all terms of a vocabulary in one pass over a URL."""

    def __init__(self, vocabulary: UrlVocabulary) -> None:
        self._strict = {term.lower() for term in vocabulary.strict}
        self._soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._soft.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def hits(self, url: str) -> tuple[list[str], list[str], float]:
        """Return the URL's distinct strict terms, distinct soft terms and total soft weight."""
        text = f" {unquote(url).lower()} "
        terms = {
            term
            for end, term in (
                self._automaton.iter(text) if len(self._automaton) else ()
            )
            if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
        }
        soft_terms = sorted(terms - self._strict)
        return (
            sorted(terms & self._strict),
            soft_terms,
            sum(self._soft[term] for term in soft_terms),
        )
