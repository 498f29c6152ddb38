"""Allow or block pages by URL using explicit rules, falling back to host reputation when no rule matches."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal
from clausemill.llm.relational import (
    lookup_join,
    alias_columns,
    stage_narrow,
    unique_column_name,
)
from clausemill.llm.reputation import Reputation

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or set(self.host) & set(ascii_uppercase)
        ):
            raise ValueError(
                f"A rule must {ALLOW} or {BLOCK} a host, written in lower case."
            )

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a rule from a line such as ``block example.com/ads/``."""
        verdict, target = line.split()
        host, slash, path = target.partition("/")
        return cls(verdict, host, slash + path)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``, without normalizing it."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    cautious: bool = False,
) -> DataFrame:
    """Assign each page a ``verdict`` from the longest matching rule, falling back to its host's reputation.

    A host is blocked if its bad-page rate exceeds ``max_bad_rate`` with probability ``confidence``. If ``cautious``
    is set, it is blocked unless the rate is below the limit with that probability. Each distinct host is rated
    once. Pages are shuffled only if there are too many hosts to broadcast, in which case the largest are salted.

    Returns ``pages`` (``page_id``, ``url``) with ``host``, ``path``, ``rule`` (its host and path, or null), ``verdict``
    and the columns of ``Reputation.of_hosts``; these replace columns of the same name. Ties in rule length go to the
    longer host, then to a block rule. A URL that is null or has no ``://`` has an empty host and path, matches no
    rule and is rated as an unknown host. URLs are never truncated, and duplicate rows and null ids are preserved.
    Empty input returns no rows.
    """
    page_col = unique_column_name(pages, "page")
    result_col = unique_column_name(pages, "found")
    url_parts = (extract_host("url").alias("host"), extract_path("url").alias("path"))
    parsed = pages.select(F.struct("*").alias(page_col), "page_id", *url_parts)
    host_ratings = stage_narrow(
        reputation.of_hosts(pages.select(url_parts[0]).distinct(), confidence),
        "host-ratings",
    )

    exceeds_max_bad_rate = (
        F.col("bad_rate_high" if cautious else "bad_rate_low") > max_bad_rate
    )
    enriched = lookup_join(parsed, host_ratings, "host", "page_id").withColumn(
        "fitting", _longest_matching_rule(rules)
    )
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.concat("fitting.host", "fitting.path"),
        "verdict": F.coalesce(
            "fitting.verdict", F.when(exceeds_max_bad_rate, BLOCK).otherwise(ALLOW)
        ),
        **{name: F.col(name) for name in host_ratings.columns},
    }
    unpacked = enriched.select(
        f"{page_col}.*", F.struct(*alias_columns(output_columns)).alias(result_col)
    )
    return unpacked.withColumns(
        {name: F.col(result_col)[name] for name in output_columns}
    ).drop(result_col)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        return host_matches & F.col("path").startswith(rule.path)

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_array = typed_literal(
        list(map(asdict, ranked)),
        "array<struct<verdict: string, host: string, path: string>>",
    )
    return F.get(F.filter(rules_array, matches_url), 0)
