"""URL allowlists and blocklists, matched by an equi-join on hash prefixes.

Each URL is expanded into lookup expressions: every host suffix at a label boundary, combined with
every path prefix. Only label counts and path lengths that occur in the rules are generated. The
join key is a prefix of the SHA-256 digest, matches are verified against the full digest, and the
highest-precedence rule is selected. The cost does not depend on the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    startswith,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
)

from floodgauge.llm.frames import stored, text_or_empty, join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    The host follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    follows the host up to a ``?`` or ``#``. No other decoding or normalization is applied.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest rule takes precedence, then the longest host,
    then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are evaluated in
    full. Rules with no host, or with a verdict other than allow or block, are ignored; a null path
    matches every path, and rules are deduplicated. Each page row produces one output row,
    including duplicates, and either input may be empty. Other columns pass through unless an added
    column has the same name.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 32:
        raise ValueError(
            "default must be allow or block, and prefix_bytes between 1 and 32"
        )
    index = stored(_build_rule_index(rules, prefix_bytes))
    # Safe to collect: for rules totaling n characters, each set has under sqrt(2 * n) + 1 values.
    label_counts, path_lengths = index.agg(
        collect_set("labels"), collect_set("chars")
    ).first()

    parsed_pages = pages.withColumns(
        {
            "host": _ascii_lower(
                regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1)
            ),
            "path": regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2),
        }
    )
    # URLs that share this host suffix and path prefix match the same rules, so evaluate them once.
    join_keys = {
        "suffix": substring_index("host", ".", -max(label_counts, default=0)),
        "prefix": substring("path", 1, max(path_lengths, default=0)),
    }
    url_keys = parsed_pages.select(
        *[key.alias(name) for name, key in join_keys.items()]
    ).distinct()
    verdicts = (
        _expand_lookup_expressions(url_keys, label_counts, path_lengths)
        .withColumn("short_hash", substring("digest", 1, prefix_bytes))
        .join(index, "short_hash")
        .filter(startswith("digest", "rule_digest"))
        .groupBy(*join_keys)
        .agg(F.max("precedence").alias("winner"))
        .select(*join_keys, "winner.rule", "winner.verdict")
    )
    pages_with_verdicts = join_lookup(parsed_pages, join_keys, stored(verdicts))
    return pages_with_verdicts.withColumn("verdict", coalesce("verdict", lit(default)))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    rule = concat("host", "path")
    digest = _host_path_digest(col("host"), col("path"))
    precedence = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return (
        rules.select(
            _ascii_lower(text_or_empty("host")).alias("host"),
            text_or_empty("path").alias("path"),
            col("verdict").cast("string"),
        )
        .filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            substring(digest, 1, prefix_bytes).alias("short_hash"),
            digest.alias("rule_digest"),
            precedence.alias("precedence"),
            _label_count("host").alias("labels"),
            length("path").alias("chars"),
        )
    )


def _expand_lookup_expressions(
    url_keys: DataFrame, label_counts: Sequence[int], path_lengths: Sequence[int]
) -> DataFrame:
    """Return one row, with its digest, per host suffix and path prefix that could match a rule."""

    def explode_up_to(sizes: Sequence[int], limit: Column) -> Column:
        return explode(
            F.filter(lit(sorted(sizes)).cast("array<int>"), lambda n: n <= limit)
        )

    host = expr("substring_index(suffix, '.', -n_labels)")
    path = left("prefix", "n_chars")
    return (
        url_keys.withColumn(
            "n_labels", explode_up_to(label_counts, _label_count("suffix"))
        )
        .withColumn("n_chars", explode_up_to(path_lengths, length("prefix")))
        .select("suffix", "prefix", _host_path_digest(host, path).alias("digest"))
    )


def _host_path_digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of host and path, delimited by ``#``, which neither URL part contains."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _label_count(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
