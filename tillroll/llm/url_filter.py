"""URL allowlist and blocklist filtering, using hash-prefix matching in the style of Safe Browsing clients.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. These are equi-joined
to the rules on the first four bytes of their SHA-256 digests. Matches are then confirmed against the full digest,
and the rule with the highest precedence is selected. Only built-in Spark functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from tillroll.operators.joins import join_to_aggregate

RULE_SCHEMA = "verdict string, host string, path string"

# Broadcast the rules if their text and digests fit within this size; otherwise use a shuffle join.
MOST_BROADCAST_BYTES = 32 * 2**20

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGEST_BYTES = 32


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules)).cast(
        f"array<struct<{RULE_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def _lowercase_host(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_url_part(group: int) -> Column:
    return coalesce(
        regexp_extract(col("url").cast("string"), _HOST_PATH_PATTERN, group), lit("")
    )


def _digest_columns(host: Column, path: Column, prefix_bytes: int) -> list[Column]:
    digest = unhex(sha2(concat(host, lit("#"), path), 256))
    return [substring(digest, 1, prefix_bytes).alias("prefix"), digest.alias("digest")]


def _hash_url_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int], prefix_bytes: int
) -> DataFrame:
    """Hash each URL's expressions, generating only the label counts and path lengths that occur in the rules."""
    suffixes = array(
        *(substring_index("host", ".", -count) for count in label_counts)
    ).cast("array<string>")
    prefixes = array(*(substring("path", 1, length) for length in path_lengths)).cast(
        "array<string>"
    )
    return (
        urls.withColumn("host_suffix", explode(array_distinct(suffixes)))
        .withColumn("path_prefix", explode(array_distinct(prefixes)))
        .select(
            "host",
            "path",
            *_digest_columns(col("host_suffix"), col("path_prefix"), prefix_bytes),
        )
    )


def apply_url_rules(
    rows: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to rows with a `url` column.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased; the path follows it, up to
    `?` or `#`. A rule (`verdict`, `host`, `path`) matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest rule takes precedence; ties go to `block`, then to the longer host. If no rule
    matches, `default` applies.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Rules without a host or
    verdict are ignored, and a null rule path is treated as empty. All rows are kept, including duplicates, and the
    four added columns overwrite any with the same names. URLs are never truncated. Empty input gives an empty result.
    """
    host = _lowercase_host(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    precedence = struct(
        F.length(rule),
        col("verdict") == "block",
        F.length(host),
        rule.alias("rule"),
        col("verdict"),
    )
    valid_rules = rules.filter("host <> '' AND verdict IS NOT NULL")
    label_counts, path_lengths, total_rule_bytes = valid_rules.agg(
        collect_set(size(split(host, r"\."))),
        collect_set(F.length(path)),
        F.sum(octet_length(rule) + octet_length("verdict") + 2 * _DIGEST_BYTES),
    ).first()
    hashed_rules = valid_rules.select(
        *_digest_columns(host, path, prefix_bytes), precedence.alias("precedence")
    )
    hashed_rules = hashed_rules.withColumnRenamed("digest", "rule_digest")
    if (total_rule_bytes or 0) <= MOST_BROADCAST_BYTES:
        hashed_rules = broadcast(hashed_rules)

    added_cols = ("host", "path", "rule", "verdict")
    parsed = rows.drop(*added_cols).select(
        struct("*").alias("row"),
        _lowercase_host(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    best_matches = (
        _hash_url_expressions(
            parsed.select("host", "path").distinct(),
            label_counts,
            path_lengths,
            prefix_bytes,
        )
        .join(hashed_rules, "prefix")
        .groupBy("host", "path")
        .agg(
            F.max(when(col("digest") == col("rule_digest"), col("precedence"))).alias(
                "winner"
            )
        )
    )
    return join_to_aggregate(parsed, best_matches, ["host", "path"]).select(
        "row.*",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
