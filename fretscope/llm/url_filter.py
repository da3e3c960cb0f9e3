"""Apply URL allow and block rules using a trie over reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fretscope.operators.joins import skew_safe_join
from fretscope.operators.shaping import expand_struct
from fretscope.scratch import checkpoint, run_checkpointed_stages
from fretscope.shipping import ship_package

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MATCH_TYPE = pa.struct(
    {"length": pa.int32(), "blocks": pa.bool_(), "rule": pa.string()}
)

# Sentinel keys for a host's path subtrie and for the rules ending at a node. No label or segment can collide with them.
_PATHS, _RULES = 0, 1


class RuleMatch(NamedTuple):
    """A matching rule. The match that compares greater takes precedence."""

    length: int
    blocks: bool
    rule: str


class RuleTrie:
    """A trie of nested dictionaries keyed by reversed host labels (com, example, www), then by path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, bool]]):
        self._root: dict = {}
        for host, path, blocks in rules:
            *segments, last_segment = path.split("/")
            node = self._root
            for key in (*reversed(host.split(".")), _PATHS, *segments):
                node = node.setdefault(key, {})
            match = RuleMatch(len(host + path), blocks, host + path)
            rules_by_prefix = node.setdefault(_RULES, {}).setdefault(
                len(last_segment), {}
            )
            rules_by_prefix[last_segment] = max(
                match, rules_by_prefix.get(last_segment, match)
            )

    def matches(self, host: str, path: str) -> Iterator[RuleMatch]:
        """Yield the rules for `host` and its parent domains whose path is a prefix of `path`."""
        host_node, segments = self._root, path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := host_node.get(label)) is None:
                return
            path_node = host_node.get(_PATHS)
            for segment in segments:
                if path_node is None:
                    break
                for length, rules_by_prefix in path_node.get(_RULES, {}).items():
                    if match := rules_by_prefix.get(segment[:length]):
                        yield match
                path_node = path_node.get(segment)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    trie_chars: int = 4_000_000,
) -> DataFrame:
    """Match each `url` against the rules (verdict, host, path) and add `host`, `path`, `rule` and `verdict` columns.

    The host runs from the first :// to the next /, ? or #, with A-Z lowercased; the path continues up to ? or #. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The match with the longest host plus
    path wins, and block wins ties. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without ://, has an empty host and path and matches no rule. A null rule path is treated as
    empty. Rules with no host, or with a verdict other than allow or block, are ignored. Duplicate rows get the same
    verdict, existing columns with the output names are overwritten, and empty input produces empty output.

    Each broadcast trie holds up to about `trie_chars` characters of rules. If one trie is enough, the pages are not
    shuffled. Larger rule sets are applied in multiple passes over the distinct (host, path) pairs, and only the best
    matches are joined back to the pages.
    """
    if default not in ("allow", "block"):
        raise ValueError("the default verdict must be allow or block")
    ship_package(pages.sparkSession.sparkContext)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _lower_ascii(host), "path": path})
    valid_rules = _normalize_rules(rules)

    n_tries = (
        valid_rules.agg(F.sum(F.length(F.concat("host", "path")))).first()[0] or 0
    ) // trie_chars + 1
    if n_tries == 1:
        result_df = parsed_df.withColumn(
            "rule", _best_match(_broadcast_trie(valid_rules))
        )
    else:
        best_matches_df = run_checkpointed_stages(
            parsed_df,
            [_distinct_host_paths, partial(_find_winning_rules, valid_rules, n_tries)],
        )
        keyed_df = parsed_df.select("host", "path", F.struct("*").alias("row"))
        joined_df = skew_safe_join(keyed_df, best_matches_df, ["host", "path"])
        result_df = joined_df.select(
            F.col("row").withField("rule", F.col("rule")).alias("row")
        ).select("row.*")

    is_blocked = F.coalesce("rule.blocks", F.lit(default == "block"))
    return result_df.withColumns(
        {
            "verdict": F.when(is_blocked, "block").otherwise("allow"),
            "rule": F.col("rule.rule"),
        }
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where("host != '' AND verdict IN ('allow', 'block')")
    columns = (
        _lower_ascii(F.col("host")),
        F.coalesce("path", F.lit("")),
        F.col("verdict") == "block",
    )
    return valid_rules.select(*columns).toDF("host", "path", "blocks").distinct()


def _broadcast_trie(rules: DataFrame) -> Broadcast:
    return rules.sparkSession.sparkContext.broadcast(RuleTrie(rules.collect()))


def _distinct_host_paths(pages: DataFrame) -> DataFrame:
    return pages.select("host", "path").distinct()


def _find_winning_rules(rules: DataFrame, n_tries: int, places: DataFrame) -> DataFrame:
    """Return the best rule per matched (host, path). Each pass checkpoints only its matches, then frees its trie."""
    rules, match_dfs = checkpoint(rules), []
    for shard in range(n_tries):
        trie = _broadcast_trie(
            rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(n_tries)) == shard)
        )
        match_dfs.append(
            checkpoint(
                expand_struct(places, F.struct(_best_match(trie).alias("rule"))).dropna(
                    subset="rule"
                )
            )
        )
        trie.destroy()
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("host", "path")
        .agg(F.max("rule").alias("rule"))
    )


def _best_match(trie: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(trie.value.matches(host, path), default=None) for host, path in urls],
            _MATCH_TYPE,
        )

    return best_match("host", "path")
