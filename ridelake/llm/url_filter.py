"""Classify captured URLs against blocklists and allowlists as of their fetch time.

Each list is a change log with these columns:

``list_name``, ``effect``
    The name of the list, and whether its effect is ``block`` or ``allow``.
``pattern``
    A domain, which also matches its subdomains, or a host and path, which also matches subpaths.
``dated_at``, ``listed``
    When the pattern was added to the list (true) or removed from it (false).

The log is converted to validity intervals. Each URL is expanded into a few candidate patterns, and
an as-of join on pattern and fetch time finds the active entries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    size,
    split,
    transform,
    trunc,
    when,
)

from ridelake.llm.columns import let
from ridelake.operators.skew import SALT_COLUMN, lookup_join, salt_join_sides
from ridelake.runtime.scratch import checkpoint_dataframe

_ENTRY_KEY = ["pattern", "list_name", "effect"]
_CAPTURE_KEY = ["id", "url", "fetched_at"]
# Matches scheme, userinfo, host (group 1), port and path (group 2), up to any query or fragment.
_URL_PATTERN = (
    r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)*+"
    r"(\[[0-9a-f:.]++\]|[^\s/?#:@\[\]]++)(?::[0-9]*+)?+(/[^?#]*+)?+(?:[?#]|\s*+$)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals during which each pattern was on each list.

    ``valid_to`` is null while the pattern is still listed. No-op entries are ignored, as are those
    without a date, a parseable pattern, a known effect or ``listed``. An addition takes precedence
    over a removal with the same timestamp. A null list name is treated as an empty string.
    """
    pattern = concat(_extract_host(col("pattern")), _path(col("pattern")))
    change_log = (
        entries.select(
            pattern.alias("pattern"), "list_name", "effect", "dated_at", "listed"
        )
        .dropna(subset=["pattern", "dated_at", "listed"])
        .fillna({"list_name": ""})
        .filter("effect IN ('block', 'allow')")
        .groupBy(*_ENTRY_KEY, "dated_at")
        .agg(bool_or("listed").alias("listed"))
        .withColumn("month", trunc("dated_at", "month"))
    )
    # Resolve intervals within each month first to limit skew: a hot pattern's history shrinks to
    # at most three entries per month before it is shuffled to a single task.
    month_window = Window.partitionBy(*_ENTRY_KEY, "month").orderBy("dated_at")
    is_within_month = (
        col("listed") & col("valid_to").isNotNull() & col("before").isNotNull()
    )
    changes = _find_state_changes(change_log, month_window).withColumn(
        "opens", is_within_month
    )
    changes = checkpoint_dataframe(
        changes.withColumn("closes", lag("opens", 1, False).over(month_window))
    )
    unresolved = changes.filter("NOT (opens OR closes)").select(*change_log.columns)
    cross_month = _find_state_changes(
        unresolved, Window.partitionBy(*_ENTRY_KEY).orderBy("dated_at")
    ).filter("listed")
    interval_cols = [*_ENTRY_KEY, col("dated_at").alias("valid_from"), "valid_to"]
    return (
        changes.filter("opens")
        .select(*interval_cols)
        .union(cross_month.select(*interval_cols))
    )


def classify_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Return each distinct capture's id, URL and fetch time, ``verdict`` and deciding list entry.

    The verdict is ``blocked``, ``allowed`` or ``unlisted``; ``invalid`` if the URL is null, empty
    or has no host; and ``undated`` if the fetch time is null. Active entries are ranked by longest
    pattern, then allow before block, then list name. Matching ignores case, scheme, userinfo, port,
    query, fragment and a leading ``www.``.
    """
    intervals = checkpoint_dataframe(build_validity_intervals(entries))
    parsed = (
        captures.select(id_col, url_col, time_col)
        .toDF(*_CAPTURE_KEY)
        .withColumns({"host": _extract_host(col("url")), "path": _path(col("url"))})
    )
    rank_expr = "struct(-length(pattern) AS breadth, effect, list_name, pattern, valid_from, valid_to)"
    active_matches = _as_of_join(_match_list_entries(parsed, intervals), intervals)
    verdict_expr = """CASE WHEN NOT valid THEN 'invalid' WHEN fetched_at IS NULL THEN 'undated'
        WHEN entry.effect = 'block' THEN 'blocked' WHEN entry.effect = 'allow' THEN 'allowed'
        ELSE 'unlisted' END"""
    return (
        parsed.selectExpr(*_CAPTURE_KEY, "host IS NOT NULL AS valid")
        .unionByName(
            active_matches.selectExpr(*_CAPTURE_KEY, f"{rank_expr} AS entry"),
            allowMissingColumns=True,
        )
        .groupBy(*_CAPTURE_KEY)
        .agg(bool_or("valid").alias("valid"), F.min("entry").alias("entry"))
        .select(
            col("id").alias(id_col),
            col("url").alias(url_col),
            col("fetched_at").alias(time_col),
            expr(verdict_expr).alias("verdict"),
            *(
                f"entry.{name}"
                for name in ("list_name", "pattern", "valid_from", "valid_to")
            ),
        )
    )


def _find_state_changes(change_log: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep each partition's first entry and those that change ``listed``, adding ``valid_to``."""
    return (
        change_log.withColumn("before", lag("listed").over(window))
        .filter("NOT listed <=> before")
        .withColumn("valid_to", lead("dated_at").over(window))
    )


def _match_list_entries(parsed: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture that has a fetch time to every list entry that ever matches its URL."""
    entry_keys = checkpoint_dataframe(intervals.select(*_ENTRY_KEY).distinct())
    [(max_length,)] = entry_keys.selectExpr(
        "coalesce(max(length(pattern)), 0)"
    ).collect()
    patterns = explode(_candidate_patterns(col("host"), col("path"), max_length)).alias(
        "pattern"
    )
    candidates = parsed.filter("fetched_at IS NOT NULL").select(*_CAPTURE_KEY, patterns)
    return checkpoint_dataframe(
        lookup_join(candidates, entry_keys, ["pattern"], spread_by=_CAPTURE_KEY)
    )


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Keep the matches whose entry's latest interval was still open at the fetch time.

    Captures and intervals are unioned and sorted by time, which avoids a pairwise range join.
    """
    salted_captures, salted_intervals = salt_join_sides(
        matches, intervals, _ENTRY_KEY, spread_by=_CAPTURE_KEY
    )
    running_window = (
        Window.partitionBy(*_ENTRY_KEY, SALT_COLUMN)
        .orderBy(coalesce("valid_from", "fetched_at"), isnull("valid_from"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    interval = expr("if(valid_from IS NOT NULL, struct(valid_from, valid_to), NULL)")
    return (
        salted_captures.unionByName(salted_intervals, allowMissingColumns=True)
        .withColumn("latest", last(interval, ignorenulls=True).over(running_window))
        .select(*_CAPTURE_KEY, *_ENTRY_KEY, "latest.*")
        .filter(
            "fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)"
        )
    )


def _extract_host(url: Column) -> Column:
    host = regexp_replace(
        regexp_extract(lower(url), _URL_PATTERN, 1), r"^www\.(?=.+\.)|\.$", ""
    )
    return nullif(host, lit(""))


def _path(url: Column) -> Column:
    return regexp_replace(
        rtrim(regexp_extract(lower(url), _URL_PATTERN, 2)), r"/(?=/|$)", ""
    )


def _candidate_patterns(host: Column, path: Column, max_length: int) -> Column:
    """Return the host's domain suffixes and the host combined with each path prefix.

    No pattern is longer than ``max_length``, so that also bounds its number of segments. The cap
    prevents quadratic output for a URL with thousands of segments.
    """

    def segment_counts(text: Column, separator: str) -> Column:
        max_segments = least(size(split(text, separator)), lit(max_length + 1))
        return sequence(lit(1), max_segments)

    domains = transform(segment_counts(host, r"\."), lambda n: _parts(host, ".", -n))
    path_depths = F.filter(segment_counts(path, "/"), lambda n: n > 1)
    path_prefixes = let(
        concat(host, path),
        lambda host_path: transform(path_depths, lambda n: _parts(host_path, "/", n)),
    )
    return when(host.isNotNull(), concat(domains, path_prefixes))


def _parts(text: Column, separator: str, count: Column) -> Column:
    return call_function("substring_index", text, lit(separator), count)
