"""URL allowlists and blocklists, applied through Bloom filter cascades using only built-in Spark functions.

Each rule is keyed by ``host + path``. A URL's candidate keys combine each suffix of its host with each prefix of
its path. The cascade is built over the candidate keys of the whole corpus, so membership tests are exact,
and the pages need no join or shuffle regardless of host skew.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.bloom_cascade import MAX_BYTES, build_cascades, with_matching_keys
from tillwise.llm.columns import unnest_columns, nest_columns
from tillwise.session import run_concurrently

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def with_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    unlisted: str = ALLOW,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best-matching ``rule``, and its ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule takes precedence, with ties broken by the longer
    host, and a rule listed with both verdicts blocks. A null path matches every path. Rules without a host,
    with an unknown verdict, or with a path that does not start with a slash are ignored.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. An unmatched URL gets
    a null rule and the verdict passed as ``unlisted``. URLs may have any length, duplicate rows get the same verdict,
    and either table may be empty. Existing columns with the output names are replaced and all others are preserved.
    """
    rules = _usable(rules)
    # Only host suffixes and path prefixes with a size that occurs in the rules can match.
    sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    keys = _candidate_rule_keys(
        *(F.lit(sorted(values)).cast("array<int>") for values in sizes)
    )

    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = nest_columns(pages, host=_lower_ascii(host), path=path)
    rule_cascades, block_cascades = run_concurrently(
        pages.sparkSession,
        lambda: build_cascades(
            rules.select("key"), parsed_df.select(F.explode(keys)), max_bytes
        ),
        lambda: build_cascades(
            rules.where(F.col("verdict") == BLOCK).select("key"),
            rules.select("key"),
            max_bytes,
        ),
    )

    ranked = F.transform(
        "fitting", lambda key, index: F.struct(F.length(key), index, key.alias("key"))
    )
    matched_df = with_matching_keys(
        parsed_df, "fitting", keys, rule_cascades
    ).withColumn("rule", F.array_max(ranked)["key"])
    flagged_df = with_matching_keys(
        matched_df, "blocking", F.array("rule"), block_cascades
    )
    verdict = (
        F.when(F.isnull("rule"), unlisted)
        .when(F.size("blocking") > 0, BLOCK)
        .otherwise(ALLOW)
    )
    return unnest_columns(
        flagged_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=verdict,
    )


def _usable(rules: DataFrame) -> DataFrame:
    normalized_df = rules.select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        F.ifnull("path", F.lit("")).alias("path"),
    )
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("host").rlike("^[^/]+$")
        & F.col("path").rlike(r"^(/|\z)")
    )
    return normalized_df.where(is_valid).withColumn("key", F.concat("host", "path"))


def _candidate_rule_keys(label_counts: Column, path_lengths: Column) -> Column:
    """Return the rule keys that could match the row's ``host`` and ``path``, shortest host suffix first."""
    num_labels = F.regexp_count("host", F.lit(r"\.")) + 1
    counts = F.filter(label_counts, lambda count: count <= num_labels)
    lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))

    def build_suffix_keys(count: Column) -> Column:
        suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -count)
        return F.transform(
            lengths,
            lambda length: F.concat(suffix, F.substring("path", F.lit(1), length)),
        )

    return F.flatten(F.transform(counts, build_suffix_keys))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
