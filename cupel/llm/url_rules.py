"""URL allow and block rules on host and path, implemented as a sort-merge range join.

A rule's join key is its host with the labels reversed, then its path: `org.example/es/`. A URL gets
a key of the same form for its host and for each parent domain. A rule matches exactly the keys that
have its own key as a prefix. These form a contiguous range in sort order, and the ranges of
different rules are nested or disjoint. A single scan of the sorted keys, with a stack of active
rules, finds each key's longest prefix match. Rules are shuffled like URLs and never broadcast,
so a blocklist can be arbitrarily large.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    instr,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    translate,
    when,
)

from cupel.llm.tasks import Columns, map_blocks, make_temp_column_name
from cupel.operators.skew import HotKeys
from cupel.scratch import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"

# The maximum number of labels in a DNS name.
MAX_LABELS = 127

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the winning `rule` and its `verdict` to every row, based on `url`.

    The host follows the first `://` and is ASCII-lowercased, and the path runs from there to a
    `?` or `#`. Both are empty for a null URL or one without `://`. `rules` has `host`, `path` and
    `verdict`; a path gets a leading slash if it lacks one, and a rule without a host is ignored.
    A rule matches by path prefix on its host and all subdomains. The longest rule wins; ties go to
    the longer host, and then to `block`. If no rule matches, `rule` is null and the verdict is
    `default`.
    """
    url_col = make_temp_column_name()
    match_col = make_temp_column_name()
    host_length = instr("rule", "/")
    matches = _match_longest_rules(pages.select("url"), _normalize_rules(rules))
    best_matches = matches.groupBy("url").agg(
        F.max(struct(length("rule"), host_length, "verdict", "rule"))
    )
    best_matches = checkpoint_to_parquet(
        best_matches.toDF(url_col, match_col), "url-rules"
    )
    annotated_pages = pages.join(
        best_matches, col("url") == col(url_col), "left"
    ).withColumns(
        {
            "host": _extract_host(),
            "path": _path(),
            "rule": col(match_col)["rule"],
            "verdict": coalesce(col(match_col)["verdict"], lit(default)),
        }
    )
    return annotated_pages.drop(url_col, match_col)


def _extract_host() -> Column:
    return _ascii_lower(regexp_extract(coalesce("url", lit("")), _HOST_PATH_PATTERN, 1))


def _path() -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_PATH_PATTERN, 2)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reversed_host_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Normalize rules to `labels`, `path`, `rule` and `verdict`, dropping those without a host."""
    host = _ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), r"\A/?", "/")
    error_message = format_string("a verdict must be allow or block, not %s", "verdict")
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    return rules.filter(col("host") != "").select(
        _reversed_host_labels(host).alias("labels"),
        path.alias("path"),
        concat(host, path).alias("rule"),
        verdict.otherwise(raise_error(error_message)).alias("verdict"),
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `url`, `rule` and `verdict` for the longest match at each domain level of a URL."""
    depths = rules.select(size("labels")).distinct().limit(MAX_LABELS + 1).collect()
    if any(depth > MAX_LABELS for (depth,) in depths):
        raise ValueError(f"a rule's host has more than {MAX_LABELS} labels")
    depth_array = lit([depth for (depth,) in depths]).cast("array<int>")
    keyed_urls = (
        urls.select(
            "url",
            _reversed_host_labels(_extract_host()).alias("labels"),
            _path().alias("path"),
        )
        .withColumn("depth", explode(depth_array))
        .filter(col("depth") <= size("labels"))
        .selectExpr("url", "path", "array_join(slice(labels, 1, depth), '.') AS domain")
    )
    keyed_rules = rules.withColumn("domain", array_join("labels", ".")).drop("labels")

    # Salt hot keys (top-level domains, very large sites) and replicate their rules to avoid skew.
    partition_cols = ["domain"]
    if hot_keys := HotKeys.find(keyed_urls, "domain"):
        keyed_urls = hot_keys.cut(keyed_urls, also_by="url")
        keyed_rules = hot_keys.repeat(keyed_rules)
        partition_cols.append(hot_keys.salt)
    sorted_df = (
        keyed_rules.unionByName(keyed_urls, allowMissingColumns=True)
        .repartition(*partition_cols)
        .select(concat("domain", "path").alias("key"), "url", "rule", "verdict")
        .sortWithinPartitions("key", asc_nulls_last("verdict"))
    )
    return map_blocks(
        sorted_df, _scan_prefix_matches, "url string, rule string, verdict string"
    )


def _scan_prefix_matches(blocks: Iterator[Columns]) -> Iterator[Columns]:
    rule_stack: list[tuple[bytes, str, str]] = []
    for keys, urls, rules, verdicts in blocks:
        row_indices, matches = [], []
        entries = zip(
            keys.cast(pa.binary()).to_pylist(), rules.to_pylist(), verdicts.to_pylist()
        )
        for row_index, (key, rule, verdict) in enumerate(entries):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule is not None:
                # For duplicate keys the last rule wins, and `block` sorts after `allow`.
                if rule_stack and rule_stack[-1][0] == key:
                    rule_stack.pop()
                rule_stack.append((key, rule, verdict))
            elif rule_stack:
                row_indices.append(row_index)
                matches.append(rule_stack[-1][1:])
        if row_indices:
            yield pc.take(urls, row_indices), *zip(*matches)
