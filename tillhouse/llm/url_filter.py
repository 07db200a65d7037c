"""Allow or block URLs using a rule trie keyed by reversed host labels and path segments."""

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import arrow_column
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# A rule takes about half a kilobyte in each Python worker.
RULES_PER_TRIE = 500_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SEGMENT = re.compile(r"[^/]*/|[^/]+")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_RULE_MATCH_TYPE = pa.struct(
    [
        ("precedence", pa.list_(pa.int64())),
        ("rule", pa.string()),
        ("verdict", pa.string()),
    ]
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def precedence(self) -> tuple:
        """Sort key that ranks the longest rule highest. Ties go to block rules, then to the longer host."""
        return (
            len(self.host) + len(self.path),
            int(self.verdict == BLOCK),
            len(self.host),
        )


@dataclass(slots=True)
class _Node:
    """A trie node. Host labels end in a dot and path segments in a slash, so ``children`` can hold both edge types.

    ``rules`` is keyed by the part of a rule's path after the last slash, which is usually empty.
    """

    children: dict[str, "_Node"] = field(default_factory=dict)
    rules: dict[str, Rule] = field(default_factory=dict)


class RuleTrie:
    """Finds the highest-precedence matching rule. Lookup time depends on URL length, not on the number of rules."""

    def __init__(self, rules: Iterable[Rule]):
        self._root = _Node()
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK) or not host:
                raise ValueError(
                    f"a rule needs a host and the verdict allow or block, not {(verdict, host, path)}"
                )
            self._add(Rule(verdict, host.translate(_ASCII_LOWER), path or ""))

    def winner(self, host: str, path: str) -> Rule | None:
        return max(
            self._fitting(host, path), key=lambda rule: rule.precedence, default=None
        )

    def _add(self, rule: Rule) -> None:
        dirname, slash, basename = rule.path.rpartition("/")
        node = self._root
        for edge in (
            *_reversed_host_labels(rule.host),
            *_SEGMENT.findall(dirname + slash),
        ):
            node = node.children.setdefault(edge, _Node())
        if basename not in node.rules or rule.verdict == BLOCK:
            node.rules[basename] = rule

    def _fitting(self, host: str, path: str) -> Iterator[Rule]:
        segments = [*_SEGMENT.findall(path), ""]
        host_node = self._root
        for label in _reversed_host_labels(host):
            if (host_node := host_node.children.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                yield from (
                    rule
                    for basename, rule in node.rules.items()
                    if segment.startswith(basename)
                )
                if (
                    not segment.endswith("/")
                    or (node := node.children.get(segment)) is None
                ):
                    break


def _reversed_host_labels(host: str) -> list[str]:
    return [f"{label}." for label in reversed(host.split("."))]


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] | DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = False,
    rules_per_trie: int = RULES_PER_TRIE,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and its ``verdict``, without a shuffle.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; ``bare_hosts``
    also strips the userinfo, port and trailing dot. A null URL, or one without ``://``, has an empty host and path.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Rows are classified independently, so
    duplicates are preserved. Existing columns with the same name as an output column are overwritten.

    ``rules`` may be a DataFrame of (``verdict``, ``host``, ``path``). The trie is broadcast, so rule sets larger than
    ``rules_per_trie`` are split into shards. Each shard is applied in a pass over the distinct URLs, and the best
    matches are joined back to ``pages``.
    """
    spark = pages.sparkSession
    host, path = F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    ), _extract_url_part(2)
    if bare_hosts:
        host = F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    if not isinstance(rules, DataFrame):
        schema = pa.schema([(name, pa.string()) for name in Rule._fields])
        rules = spark.createDataFrame(
            pa.Table.from_pylist([Rule(*rule)._asdict() for rule in rules], schema)
        )
    rules = rules.select(*Rule._fields).distinct()
    n_shards = rules.count() // rules_per_trie + 1

    def build_match_column(shard: int) -> Column:
        shard_rules = rules.filter(
            F.pmod(F.xxhash64(*Rule._fields), F.lit(n_shards)) == shard
        ).collect()
        trie = spark.sparkContext.broadcast(RuleTrie(shard_rules))

        def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            matches = map(trie.value.winner, hosts.to_pylist(), paths.to_pylist())
            return pa.array(
                [
                    rule and (rule.precedence, rule.host + rule.path, rule.verdict)
                    for rule in matches
                ],
                _RULE_MATCH_TYPE,
            )

        return arrow_column(spark, match_urls, _RULE_MATCH_TYPE, host, path)

    def add_result_columns(df: DataFrame, best_match: Column) -> DataFrame:
        verdict = F.coalesce(best_match.verdict, F.lit(default))
        return df.withColumns(
            {"host": host, "path": path, "rule": best_match.rule, "verdict": verdict}
        )

    if n_shards == 1:
        return add_result_columns(pages, build_match_column(0))
    urls = materialize(pages.select("url").distinct())
    match_column = f"winner_{uuid.uuid4().hex}"
    shard_matches = reduce(
        DataFrame.union,
        (
            materialize(urls.withColumn(match_column, build_match_column(shard)))
            for shard in range(n_shards)
        ),
    )
    best_matches = (
        shard_matches.filter(F.isnotnull(match_column))
        .groupBy("url")
        .agg(F.max(match_column).alias(match_column))
    )
    return add_result_columns(
        lookup_join(pages, best_matches, ["url"], "left", spread_by=["*"]),
        F.col(match_column),
    ).drop(match_column)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
