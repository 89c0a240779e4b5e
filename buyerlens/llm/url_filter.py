"""Allow or block URLs using host and path rules, for rule lists of any size.

Matching every URL against every rule would require a cross join. Instead, each URL is expanded
into the few expressions that could match a rule: a host suffix combined with a path prefix. These
are equi-joined to the rules on a four-byte SHA-256 prefix, and the full digest confirms a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    max_by,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from buyerlens.llm.frames import store, left_join_lookup
from buyerlens.llm.urls import (
    canonical_host,
    canonical_path,
    fold_case,
    url_host,
    url_path,
)
from buyerlens.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

HASH_PREFIX_BYTES = 4


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, canonical: bool = False
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` of each ``url`` to ``pages``.

    Each rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties
    broken by longer host and then block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    With ``canonical``, host and path are matched and returned in canonical form, and rules must
    already be canonical. Otherwise nothing is decoded or stripped, so a port is part of the host.

    A URL that is null or lacks ``://`` has an empty host, which matches no rule, and an empty path
    (``/`` in canonical form). A rule with a null path applies to the entire host. Rules with no
    host or an unknown verdict are ignored. Rows and rules may be duplicated and of any length.
    Existing columns with the output names are replaced, and either input may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, not {default!r}.")
    hashed_rules = _hash_rules(rules)
    # Only host label counts and path lengths that occur in the rules can match. Both sets are
    # small enough to collect because they hold only distinct lengths.
    label_counts, path_lengths = hashed_rules.agg(
        collect_set(F.size(split("rule_host", r"\."))), collect_set(length("rule_path"))
    ).first()

    get_host, get_path = (
        (canonical_host, canonical_path) if canonical else (url_host, url_path)
    )
    parsed = pages.withColumns({"host": get_host("url"), "path": get_path("url")})
    keys = {
        "host": col("host"),
        "stem": substring("path", 1, max(path_lengths, default=0)),
    }
    sites = parsed.select(
        *(value.alias(name) for name, value in keys.items())
    ).distinct()
    expressions = _expand_url_expressions(sites, label_counts, path_lengths)
    matches = lookup_join(expressions, hashed_rules, "hash_prefix").filter(
        "digest = rule_digest"
    )

    rule = concat("rule_host", "rule_path")
    precedence = struct(length(rule), length("rule_host"), col("verdict") == BLOCK)
    best_match = max_by(struct(rule.alias("rule"), "verdict"), precedence)
    verdicts = (
        matches.groupBy(*keys).agg(best_match.alias("winner")).select(*keys, "winner.*")
    )
    evaluated = left_join_lookup(parsed, keys, store(verdicts))
    return evaluated.withColumn("verdict", coalesce("verdict", lit(default)))


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the unmodified rows of ``pages`` whose canonical URL ``evaluate_urls`` allows."""
    wrapped = pages.select("url", struct("*").alias("row"))
    evaluated = evaluate_urls(wrapped, rules, default, canonical=True)
    return evaluated.filter(col("verdict") == ALLOW).select("row.*")


def _digest(host: str, path: str) -> Column:
    # "?" is an unambiguous delimiter because it cannot occur in a URL's host or path.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _with_hash_prefix(rows: DataFrame, digest_col: str) -> DataFrame:
    prefix = conv(F.hex(substring(digest_col, 1, HASH_PREFIX_BYTES)), 16, 10)
    return rows.withColumn("hash_prefix", prefix.cast("bigint"))


def _hash_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        fold_case(col("host")).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
        "verdict",
    )
    hashed = valid_rules.distinct().withColumn(
        "rule_digest", _digest("rule_host", "rule_path")
    )
    return store(_with_hash_prefix(hashed, "rule_digest"))


def _expand_url_expressions(
    sites: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode sites into one ``digest`` per (host suffix, path prefix) pair of the given sizes."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(lit(sizes).cast("array<int>"), lambda size: size <= max_size)

    labels = split("host", r"\.")
    suffixes = transform(
        filter_sizes(label_counts, F.size(labels)),
        lambda n: array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = transform(
        filter_sizes(path_lengths, length("stem")), lambda n: left("stem", n)
    )
    pairs = sites.withColumn("suffix", explode(suffixes))
    pairs = pairs.withColumn("prefix", explode(prefixes))
    digests = pairs.select(*sites.columns, _digest("suffix", "prefix").alias("digest"))
    return _with_hash_prefix(digests, "digest")
