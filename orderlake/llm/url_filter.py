"""Allow or block URLs by pattern rules, using only built-in SQL functions.

Each rule is indexed by its literal token that occurs in the fewest URLs. A join on tokens finds
the candidate rules for each URL, and only their regular expressions are evaluated, so the cost
hardly grows with the number of rules.

A rule table has the columns ``rule`` (its name), ``verdict``, ``priority``, ``regex`` and the
``tokens`` that every matching URL must contain. Build one with ``site_rules`` or ``pattern_rules``.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import checkpoint_to_parquet

# Every URL has this token. Rules without a literal token of their own are indexed under it.
_WILDCARD_TOKEN = ""
_ANY_SUBDOMAIN = r"\A(?:[^/?#]*\.)?"


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_tokens(text: Column, token_regex: str = "[a-z0-9]+") -> Column:
    return F.array_distinct(
        F.regexp_extract_all(_ascii_lower(text), F.lit(token_regex), 0)
    )


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract tokens, skipping those next to a ``*``, which could be part of a longer token."""
    return _extract_tokens(pattern, r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])")


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from rows of ``host``, ``path`` and ``verdict``, ignoring rows with a null.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Its
    name is the host plus the path, and its priority is the name's length, so the longest match wins.
    """
    host = _ascii_lower("host")
    name = F.concat(_ascii_lower("host"), "path")
    regex = F.concat(
        F.lit(_ANY_SUBDOMAIN),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex("path"),
    )
    return sites.select(
        name.alias("rule"),
        "verdict",
        F.length(name).alias("priority"),
        regex.alias("regex"),
        F.array_union(
            _extract_tokens(host),
            _extract_complete_tokens(F.concat("path", F.lit("*"))),
        ).alias("tokens"),
    ).dropna()


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from rows of ``pattern`` and ``verdict``, ignoring rows with a null.

    Patterns use Adblock-style syntax and match anywhere after the scheme, ignoring ASCII case.
    ``*`` matches any text, and ``^`` matches a separator after a host, path segment or parameter,
    or the end of the URL. A leading ``||`` anchors to the start of the host or of one of its labels,
    and a trailing ``|`` to the end of the URL. Their priority is 0, below that of all site rules.
    """
    pattern = F.col("pattern")
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.rlike(r"[^|]\|\z")
    body = F.regexp_replace(pattern, r"\A\|\||(?<=[^|])\|\z", "")
    regex = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    for wildcard, replacement in (("^", r"(?:[^\w.%-]|\z)"), ("*", ".*")):
        regex = F.replace(regex, F.lit(wildcard), F.lit(replacement))
    regex_prefix = F.when(host_anchored, "(?is)" + _ANY_SUBDOMAIN).otherwise("(?is)")
    prefix, suffix = (
        F.when(anchored, "").otherwise("*")
        for anchored in (host_anchored, end_anchored)
    )
    return patterns.select(
        pattern.alias("rule"),
        "verdict",
        F.lit(0).alias("priority"),
        F.concat(regex_prefix, regex, F.when(end_anchored, r"\z").otherwise("")).alias(
            "regex"
        ),
        _extract_complete_tokens(F.concat(prefix, body, suffix)).alias("tokens"),
    ).dropna()


def _broadcast_if_small(df: DataFrame, size_bytes: int, max_bytes: int) -> DataFrame:
    return F.broadcast(df) if size_bytes <= max_bytes else df


def _index_by_rarest_token(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each rule by its least frequent token, preferring the longer token on ties."""
    candidates = rules.withColumn("token", F.explode_outer("tokens")).join(
        token_counts, "token", "left"
    )
    sort_key = F.struct(F.coalesce("uses", F.lit(0)), -F.length("token"), "token")
    return candidates.groupBy("rule", "verdict", "priority", "regex").agg(
        F.coalesce(F.min(sort_key)["token"], F.lit(_WILDCARD_TOKEN)).alias("token")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    broadcast_bytes: int = 32 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``priority``, ``verdict`` per page row.

    The highest-priority matching rule applies. Ties are broken by verdict and then by name, both
    ascending, so an ``allow`` overrides a ``block``. Without a match the verdict is ``default``.
    A URL that is null or has no ``://`` has an empty host and path. Rule tables up to
    ``broadcast_bytes`` are broadcast; larger ones use a shuffle join.
    """
    address = F.regexp_extract(F.coalesce(url_col, F.lit("")), r"(?s)://(.*)", 1)
    urls = pages.select(F.col(id_col).alias("page_id"), address.alias("address"))
    token = F.explode(
        F.array_append(_extract_tokens(F.col("address")), _WILDCARD_TOKEN)
    ).alias("token")
    url_tokens = urls.select("address").distinct().select("address", token)

    rules_bytes = (
        rules.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    rule_tokens = rules.select(F.explode("tokens").alias("token")).distinct()
    matched_tokens = url_tokens.join(
        _broadcast_if_small(rule_tokens, rules_bytes, broadcast_bytes),
        "token",
        "left_semi",
    )
    index = _index_by_rarest_token(
        rules, matched_tokens.groupBy("token").agg(F.count("*").alias("uses"))
    )

    host = _ascii_lower(F.regexp_extract("address", r"\A[^/?#]*", 0))
    relative_url = F.regexp_replace("address", r"\A[^/?#]*", "")
    best_rule = F.min(
        F.struct((-F.col("priority")).alias("order"), "verdict", "rule", "priority")
    )
    decisions = (
        url_tokens.join(
            _broadcast_if_small(
                checkpoint_to_parquet(index), rules_bytes, broadcast_bytes
            ),
            "token",
        )
        .filter(F.regexp_like(F.concat(host, relative_url), F.col("regex")))
        .groupBy("address")
        .agg(best_rule.alias("winner"))
    )
    # Checkpoint the decisions so the join gets its own shuffle and Spark can split skewed URLs.
    # They grow with the pages but compress well, so the merge hint prevents an accidental broadcast.
    return urls.join(
        checkpoint_to_parquet(decisions).hint("merge"), "address", "left"
    ).select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(relative_url, r"\A[^?#]*", 0).alias("path"),
        "winner.rule",
        "winner.priority",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
