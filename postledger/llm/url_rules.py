"""Allow or block URLs with hierarchical rules, using only DataFrame functions.

With its labels reversed, a host is a prefix of all its subdomains: ``com.example.`` is a prefix of
``com.example.www.``. One sort-based prefix join finds the rule hosts matching each distinct host,
and a second finds the longest matching rule path for each of those. Rules are sorted together with
the URLs and never broadcast, so the rule table can be as large as the page table.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    element_at,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    startswith,
    struct,
    translate,
    when,
)

from postledger.llm.columns import constant_array, sanitize_text
from postledger.llm.prefix_join import build_prefix_stacks, with_prefix_matches
from postledger.operators.joins import salted_lookup_join
from postledger.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a DataFrame from a small list of ``(host, path, verdict)`` rules."""
    entries = [
        dict(zip(("host", "path", "verdict"), rule, strict=True)) for rule in rules
    ]
    rule_array = constant_array(
        entries, "struct<host: string, path: string, verdict: string>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column | str) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host: Column | str, path: Column | str) -> Column:
    """Build a path key. Hosts have no slashes, so host and path keys never prefix each other."""
    return concat(lit("/"), _host_key(host), lit("/"), path)


def _build_rule_stacks(rules: DataFrame) -> DataFrame:
    """Build the host and path prefix stacks. Values are structs that sort by rule precedence."""
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & col("host").rlike(r"\A[^/]+\z")
    )
    host = _lower_ascii(sanitize_text("host")).alias("host")
    path = sanitize_text("path").alias("path")
    unique_rules = valid_rules.groupBy(host, path).agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )
    hosts = (
        unique_rules.select("host").distinct().withColumn("prefix", _host_key("host"))
    )
    paths = unique_rules.withColumn("prefix", _path_key("host", "path"))
    value = struct(
        length(concat("host", "path")).alias("length"),
        length("host").alias("host_length"),
        "host",
        "path",
        "blocks",
    )
    prefixes = paths.unionByName(hosts, allowMissingColumns=True)
    return build_prefix_stacks(prefixes.select("prefix", value.alias("value")))


def _best_matching_rules(host_paths: DataFrame, stacks: DataFrame) -> DataFrame:
    """Return the highest-precedence rule as ``winner`` for each matched ``host`` and ``path``."""
    is_path = startswith("prefix", lit(b"/"))
    host_matches = with_prefix_matches(
        host_paths.select("host").distinct(), _host_key("host"), stacks.filter(~is_path)
    )
    rule_hosts = host_matches.selectExpr("host", "matches.host AS ruled_hosts")
    probes = salted_lookup_join(host_paths, rule_hosts, ["host"])
    probes = materialize(
        probes.select("host", "path", explode("ruled_hosts").alias("ruled_host"))
    )
    matches = with_prefix_matches(
        probes, _path_key("ruled_host", "path"), stacks.filter(is_path)
    )
    return matches.groupBy("host", "path").agg(
        F.max(element_at("matches", -1)).alias("winner")
    )


def _apply_rules(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    url = sanitize_text("url")
    parsed = pages.select(
        struct("*").alias("row"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    host_paths = materialize(parsed.groupBy("host", "path").count())
    best_rules = _best_matching_rules(host_paths, _build_rule_stacks(rules)).select(
        "host",
        "path",
        concat("winner.host", "winner.path").alias("rule"),
        when(col("winner.blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    evaluated = salted_lookup_join(
        parsed, best_rules, ["host", "path"], "left", counts=host_paths
    )
    return evaluated.fillna({"verdict": default})


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host, then block over allow. If no rule matches, ``rule`` is null and
    the verdict is ``default``. A null rule path is treated as empty; rules with a missing host or
    an unknown verdict are ignored.

    Duplicate rows are preserved, existing columns with the four output names are replaced, and
    either input may be empty.
    """
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return _apply_rules(pages, rules, default).select(
        *passthrough_columns, *_ADDED_COLUMNS
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows that ``evaluate_urls`` allows, with only their original columns."""
    return (
        _apply_rules(pages, rules, default)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )
