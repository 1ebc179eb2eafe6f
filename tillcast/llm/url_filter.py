"""URL filtering with allowlist and blocklist rules, and with association rules mined from labelled URLs.

FP-growth finds the sets of URL tokens associated with blocked URLs. Rules with enough support and confidence form an
inverted index from token to rule, and a URL matches a rule if it contains all of the rule's tokens. Everything is a
DataFrame operation. Both kinds of rules are matched once per distinct URL using equi-joins, so matching handles both
skewed URLs and large rule sets.

Patterns are grown from conditional pattern bases (Han et al., "Mining Frequent Patterns without Candidate Generation",
2000), stored as DataFrames. MLlib would enumerate every subset of the tokens that long URLs share, whereas this
implementation stops extending a pattern as soon as it cannot produce another rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from tillcast.operators.frames import join_lookup, union_by_name
from tillcast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for mined rules. ``min_support`` is a fraction of all baskets and ``min_count`` an absolute count.

    A basket is a distinct labelled URL with all its tokens, tokenized the same way as for matching.
    """

    min_confidence: float = 0.8
    min_support: float = 0.001
    min_count: int = 10


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct lowercased words from host, path and query, prefixed by component, such as ``host:casino``."""

    def tokenize(component: str, group: int) -> Column:
        words = regexp_extract_all(
            _lower_ascii(_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame of allowlist and blocklist rules from a short list of ``(verdict, host, path)`` tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(inline(typed))


def mine_block_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine block rules (``tokens``, ``confidence`` and ``support``) from rows of ``url`` and ``blocked``.

    Rows with a null are dropped and duplicate rows count once. URLs are never truncated. A rule whose tokens are a
    superset of another rule's is pruned. The result is empty if there are too few labelled URLs.
    """
    urls = labelled.select("url", "blocked").dropna().distinct()
    baskets = urls.select(
        array().cast("array<string>").alias("pattern"),
        url_tokens(col("url")).alias("rest"),
        col("blocked").cast("long").alias("blocks"),
        (1 - col("blocked").cast("long")).alias("allows"),
    )
    baskets = _with_base_ids(baskets)
    num_baskets = max(baskets.count(), 1)
    support = col("blocks") / num_baskets
    confidence = expr("blocks / (blocks + allows)")
    is_frequent = (col("blocks") >= max(settings.min_count, 1)) & (
        support >= settings.min_support
    )
    rules = union_by_name(
        _grow_rules(baskets, is_frequent, confidence >= settings.min_confidence)
    )
    return materialize(
        rules.select(
            "tokens", confidence.alias("confidence"), support.alias("support")
        ),
        "url-rules",
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each row's URL as allowed or blocked.

    Returns the id, ``url``, ``host``, ``path``, listed ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    A listed rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of the
    URL's. The longest matching rule takes precedence, and block rules win ties. A URL that matches no listed rule is
    blocked if it matches a mined rule, and allowed otherwise. The highest-confidence mined match is always reported,
    with ties going to the rule name that sorts last.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. URLs are never truncated. A listed
    rule without a host or verdict is ignored, and one without a path matches every path. Duplicate rows are preserved,
    empty input returns no rows, and other columns are ignored.
    """
    rows = pages.select(
        col(id_column).alias("id"), col(url_column).cast("string").alias("url")
    )
    rows = rows.withColumn("key", unhex(sha2("url", 256)))
    urls = rows.select("key", "url").dropna().distinct()
    with_matches = join_lookup(
        rows, _match_longest_listed_rule(urls, listed_rules), ["key"]
    )
    if mined_rules is None:
        with_matches = with_matches.withColumn(
            "mined", lit(None).cast("struct<confidence double, rule string>")
        )
    else:
        with_matches = join_lookup(
            with_matches, _match_best_mined_rule(urls, mined_rules), ["key"]
        )
    return with_matches.select(
        col("id").alias(id_column),
        "url",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        "listed.rule",
        coalesce("listed.verdict", when(isnull("mined"), ALLOW).otherwise(BLOCK)).alias(
            "verdict"
        ),
        col("mined.rule").alias("mined_rule"),
        "mined.confidence",
    )


def build_rule_index(mined_rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Build an inverted index that keys each rule by its rarest ``token``, the one with the lowest URL ``count``.

    A match requires all of a rule's tokens, so no match is missed, and common tokens map to few rules.
    """
    postings = mined_rules.select(
        "tokens", "confidence", explode("tokens").alias("token")
    )
    with_counts = postings.join(token_counts, "token", "left").fillna({"count": 0})
    return with_counts.groupBy("tokens", "confidence").agg(
        F.min(struct("count", "token"))["token"].alias("token")
    )


def _grow_rules(
    bases: DataFrame, is_frequent: Column, is_confident: Column
) -> Iterator[DataFrame]:
    """Yield the rules with one token, then two, and so on until no pattern can be extended.

    Each row of ``bases`` holds the ``blocks`` and ``allows`` counts of the URLs that contain a ``pattern`` and its
    candidate extension tokens (``rest``). A pattern is extended unless it is infrequent, is already a rule, or has a
    redundant token.
    """
    frontier = None
    while True:
        items = bases.select(
            "base", "pattern", "blocks", "allows", explode("rest").alias("token")
        )
        patterns = (
            _sum_label_counts(items, "pattern", "token")
            .filter(is_frequent)
            .withColumn("tokens", _extended_pattern())
        )
        patterns = materialize(
            (
                patterns
                if frontier is None
                else _prune_redundant_patterns(patterns, frontier)
            ),
            "url-patterns",
        )
        yield patterns.filter(is_confident)
        frontier = patterns.filter(~is_confident)
        if frontier.isEmpty():
            return
        bases = _conditional_bases(items, frontier)


def _prune_redundant_patterns(patterns: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep a pattern only if removing any one token gives a pattern in ``parents`` that matches more allowed URLs.

    A token that excludes no allowed URL is also redundant in every longer pattern, which has at least the same support
    and confidence without it. Tokens that always co-occur are therefore never combined, and no rule is lost.
    """
    subsets = patterns.withColumn(
        "part",
        explode(transform("tokens", lambda token: array_remove("tokens", token))),
    )
    non_redundant = subsets.join(
        parents.selectExpr("tokens AS part", "allows AS without"), "part"
    ).filter("allows < without")
    return (
        non_redundant.groupBy(*patterns.columns)
        .count()
        .filter("count = size(tokens)")
        .drop("count")
    )


def _conditional_bases(items: DataFrame, frontier: DataFrame) -> DataFrame:
    """Build the conditional pattern bases of ``frontier``. Rare tokens sort first so that more suffixes can merge."""
    ranks = frontier.select("pattern", "token", struct("blocks", "token").alias("rank"))
    ranked = join_lookup(items, ranks, ["pattern", "token"], "inner").groupBy(
        "base", "pattern", "blocks", "allows"
    )
    paths = _sum_label_counts(
        ranked.agg(sort_array(collect_list("rank"))["token"].alias("rest")),
        "pattern",
        "rest",
    )
    extended = paths.select("*", posexplode("rest").alias("place", "token")).filter(
        "place + 1 < size(rest)"
    )
    extended = extended.withColumns(
        {
            "pattern": _extended_pattern(),
            "rest": expr("slice(rest, place + 2, size(rest))"),
        }
    )
    return _with_base_ids(_sum_label_counts(extended, "pattern", "rest"))


def _extended_pattern() -> Column:
    return sort_array(array_append("pattern", col("token")))


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("blocks").alias("blocks"), F.sum("allows").alias("allows")
    )


def _with_base_ids(bases: DataFrame) -> DataFrame:
    """Add a unique ``base`` id to each row, materializing the result so the ids stay stable across reads."""
    return materialize(
        bases.withColumn("base", monotonically_increasing_id()), "baskets"
    )


def _match_longest_listed_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _lower_ascii(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    # Bound the explode: a host suffix with more labels than the deepest listed domain cannot match any rule.
    max_depth = rules.agg(
        coalesce(F.max(size(split("domain", r"\."))), lit(1))
    ).scalar()
    parsed = urls.select(
        "key",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        max_depth.alias("deepest"),
    )
    depths = sequence(lit(1), least("deepest", size(split("host", r"\."))))
    domains = parsed.withColumn("depth", explode(depths))
    domains = domains.selectExpr(
        "key", "path", "substring_index(host, '.', -depth) AS domain"
    )
    matched = domains.join(rules, "domain").filter(
        col("path").startswith(col("prefix"))
    )
    rule = concat("domain", "prefix")
    return matched.groupBy("key").agg(
        F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias("listed")
    )


def _match_best_mined_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's highest-confidence rule, probing the inverted index only with tokens that occur in a rule."""
    tokens = urls.select("key", explode(url_tokens(col("url"))).alias("token"))
    relevant_tokens = tokens.join(
        rules.select(explode("tokens").alias("token")), "token", "left_semi"
    )
    tokens_by_url = materialize(
        relevant_tokens.groupBy("key").agg(collect_list("token").alias("held")),
        "url-tokens",
    )
    probes = tokens_by_url.withColumn("token", explode("held"))
    index = materialize(
        build_rule_index(rules, probes.groupBy("token").count()), "url-index"
    )
    matched = probes.join(index, "token").filter(
        size(array_except("tokens", "held")) == 0
    )
    match = struct("confidence", array_join("tokens", " ").alias("rule"))
    return matched.groupBy("key").agg(F.max(match).alias("mined"))


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
