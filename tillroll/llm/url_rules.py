"""URL parsing and manually maintained allow/block rules for hosts and paths."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, translate, when

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow/block rule matching a ``path`` prefix on a lowercase ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_url(url: Column) -> dict[str, Column]:
    """Extract ``host``, ``path`` and ``query``. All are empty if the URL is null or has no ``://``.

    The host is everything from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    """
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
        "query": query,
    }


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
