"""URL allowlist and blocklist filtering using an equi-join on short hash prefixes.

Each URL is expanded into candidate expressions, each a host suffix followed by a path prefix.
Candidates are joined to rules on a SHA-256 prefix, and matches are verified against the full
digest. The rule lists can be as large as the pages table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import DOC_KEY_COLUMNS, Corpus
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import materialize

RULES_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and is lowercased, and the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. ``rules`` must follow ``RULES_SCHEMA``.
    A rule matches its host and all subdomains when its path is a prefix of the URL path. The
    longest rule takes precedence, with ties going to ``block`` and then to the longer host.
    Unmatched pages get the ``default`` verdict. A null rule path matches every path, rules without
    a host are ignored, and an unknown verdict raises ``ValueError``. See ``wardflow.llm`` for
    duplicate rows, null ids and column name conflicts.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}, not {default!r}")
    corpus = Corpus(pages, id_col, url_col)
    normalized_rules = materialize(
        rules.select(
            "verdict",
            _ascii_lower(F.col("host")).alias("host"),
            F.nvl("path", F.lit("")).alias("path"),
        )
        .filter("host <> ''")
        .distinct()
    )
    # Expand only the label counts and path lengths used by rules, so long URLs add no extra rows.
    label_counts, path_lengths, is_valid = normalized_rules.agg(
        F.collect_set(F.size(_split_host_labels(F.col("host")))),
        F.collect_set(F.length("path")),
        F.every(F.col("verdict").isin(*VERDICTS).eqNullSafe(True)),
    ).first()
    if is_valid is False:
        raise ValueError(f"every rule's verdict must be one of {VERDICTS}")

    host, path = parse_host_and_path(corpus.text)
    host_suffix = F.array_join(F.slice("labels", -F.col("n_labels"), "n_labels"), ".")
    candidates = (
        corpus.keyed(labels=_split_host_labels(host), path=path)
        .select(
            "*", _explode_sizes_up_to(label_counts, F.size("labels")).alias("n_labels")
        )
        .select(
            "*", _explode_sizes_up_to(path_lengths, F.length("path")).alias("n_chars")
        )
        .select(
            *DOC_KEY_COLUMNS,
            _hash_host_and_path(host_suffix, F.left("path", "n_chars")).alias("digest"),
        )
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )
    hashed_rules = normalized_rules.select(
        _hash_host_and_path(F.col("host"), F.col("path")).alias("rule_digest"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
    ).withColumn("prefix", F.substring("rule_digest", 1, prefix_bytes))
    best_matches = (
        lookup_join(candidates, hashed_rules, ["prefix"])
        .filter("digest = rule_digest")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.max(F.struct(F.length("rule"), "verdict", "host_length", "rule")).alias(
                "winner"
            )
        )
    )
    return corpus.annotate_from(
        best_matches,
        lambda row: F.struct(
            host.alias("host"),
            path.alias("path"),
            row["winner"]["rule"].alias("rule"),
            F.coalesce(row["winner"]["verdict"], F.lit(default)).alias("verdict"),
        ),
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.nvl(url, F.lit("")), _HOST_AND_PATH_PATTERN, i)
        for i in (1, 2)
    )
    return _ascii_lower(host), path


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split_host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _explode_sizes_up_to(sizes: list[int], max_size: Column) -> Column:
    return F.explode(
        F.filter(F.lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size)
    )


def _hash_host_and_path(host: Column, path: Column) -> Column:
    """Hash host and path with a ``#`` delimiter, which cannot occur in a URL's host."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))
