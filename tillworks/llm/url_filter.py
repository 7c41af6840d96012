"""Classify URL captures against blocklists and allowlists as of their fetch time, using only Spark SQL.

Each list entry has a ``pattern``. A host pattern, such as 'example.com', matches that host and its subdomains. A
path pattern, such as 'example.com/ads', matches that path and its subpaths on that exact host. Matching ignores
scheme, userinfo, port, query, fragment, a leading 'www.', host case and empty path segments.

Timestamped entries are converted to validity intervals for a binned range join. Time is binned at several widths,
and each interval is assigned to one or two bins of the smallest width that is at least its length. Each capture is
expanded to its candidate patterns and equi-joined on pattern and bin. A list's intervals for a pattern never
overlap, so a capture joins to at most 17 of them per width, however long or dense the list's history is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    transform,
    unix_micros,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column, evaluate_once, verbatim
from tillworks.functions.times import epoch_micros
from tillworks.operators.joins import skewed_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.scratch import drop_materialized, materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
BLOCKED = "blocked"
ALLOWED = "allowed"
UNLISTED = "unlisted"
INVALID = "invalid"

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = (REMOVE, ALLOW, BLOCK)
BEGINNING, END_OF_TIME = -(2**62), 2**62
# A bin is 2**bits microseconds wide, and each width is 16 times the previous one.
BITS_PER_WIDTH, MAX_BITS = 4, 63

# Optional scheme and userinfo, host (group 1), optional port, path (group 2), and any query or fragment.
URL_REGEX = (
    r"(?s)\A\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#]*@)?)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:@\[\]]++)(?::[0-9]*+)?((?:/[^?#]*+)?)(?:[?#].*|\s*)\z"
)


def _parse_url(url: ColumnOrName) -> Column:
    """Parse a URL into a struct of host ``labels`` and path ``segments``. ``labels`` is empty for invalid URLs."""
    text = coalesce(as_column(url), lit(""))
    host = regexp_replace(
        lower(regexp_extract(text, URL_REGEX, 1)), r"\Awww\.(?=.+\..)", ""
    )
    path = rtrim(regexp_extract(text, URL_REGEX, 2), lit(" \t\r\n"))
    labels = array_remove(split(host, r"\."), "")
    segments = array_remove(split(path, "/"), "")
    return struct(labels.alias("labels"), segments.alias("segments"))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_epoch_micros(df: DataFrame, col_name: str) -> Column:
    """Convert a column to epoch microseconds. Naive timestamps are read as UTC, regardless of session time zone."""
    if df.schema[col_name].dataType.typeName() == "timestamp":
        return unix_micros(verbatim(col_name))
    return epoch_micros(verbatim(col_name).cast("timestamp_ntz"))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build (list_name, pattern, action, valid_from, valid_to) from entries (list_name, pattern, action, listed_at).

    A 'block' or 'allow' is valid from ``listed_at`` until the list's next entry for that pattern, such as a 'remove',
    or until the optional ``expires_at``. Intervals are half-open, in epoch microseconds. A null ``listed_at`` means
    no lower bound. Duplicates have no effect, and entries with an unknown action or no host are ignored.
    """
    expiry = (
        _to_epoch_micros(entries, "expires_at")
        if "expires_at" in entries.columns
        else lit(None)
    )
    parsed = entries.select(
        "list_name",
        evaluate_once(_parse_url("pattern")).alias("address"),
        array_position(lit(list(ACTIONS)), col("action")).cast("int").alias("strength"),
        coalesce(_to_epoch_micros(entries, "listed_at"), lit(BEGINNING)).alias(
            "valid_from"
        ),
        coalesce(expiry, lit(END_OF_TIME)).alias("expiry"),
    )
    valid_entries = parsed.filter((size("address.labels") > 0) & (col("strength") > 0))
    pattern = _build_pattern(col("address.labels"), col("address.segments")).alias(
        "pattern"
    )
    effective_entry = F.max(struct("strength", "expiry")).alias("entry")
    changes = materialize(
        valid_entries.groupBy("list_name", pattern, "valid_from").agg(effective_entry)
    )

    histories = OrderedGroups(changes, ["list_name", "pattern"], "valid_from")
    intervals = histories.scan(
        changes, following={"next_change": col("valid_from")}
    ).select(
        "list_name",
        "pattern",
        element_at(lit(list(ACTIONS)), col("entry.strength")).alias("action"),
        "valid_from",
        least("next_change", "entry.expiry").alias("valid_to"),
    )
    return intervals.filter(
        (col("action") != REMOVE) & (col("valid_from") < col("valid_to"))
    )


def _depth() -> tuple[Column, Column]:
    """Return the host label count and path segment count of ``pattern``."""
    host = substring_index("pattern", "/", 1)
    return size(split(host, r"\.")), size(split("pattern", "/")) - 1


def _candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return (fetch, pattern) for each host suffix and path prefix, up to the maximum depth in ``intervals``."""
    max_labels, max_segments = (
        n or 0 for n in intervals.agg(*map(F.max, _depth())).first()
    )
    labels = col("address.labels")
    segments = col("address.segments")
    hosts = transform(
        F.slice(labels, 1, max_labels),
        lambda _, i: array_join(F.slice(labels, -i - 1, i + 1), "."),
    )
    paths = transform(
        F.slice(segments, 1, max_segments),
        lambda _, i: _build_pattern(labels, F.slice(segments, 1, i + 1)),
    )
    parsed = fetches.withColumn("address", evaluate_once(_parse_url("fetch.url")))
    return parsed.select("fetch", explode(concat(hosts, paths)).alias("pattern"))


def _explode_to_bins(intervals: DataFrame) -> DataFrame:
    """Explode intervals to one row per overlapping bin, adding ``bits`` (log2 bin width) and ``cell`` (bin index)."""
    required_bits = length(F.bin(col("valid_to") - 1 - col("valid_from")))
    bits = least(
        ceil(required_bits / BITS_PER_WIDTH).cast("int") * BITS_PER_WIDTH, lit(MAX_BITS)
    )
    bins = expr(
        "sequence(shiftright(valid_from, bits), shiftright(valid_to - 1, bits))"
    )
    return intervals.withColumn("bits", bits).withColumn("cell", explode(bins))


def _match_rules(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join fetches to active rules. Return (fetch, ruling) with each matched fetch's highest-precedence rule."""
    intervals = materialize(_explode_to_bins(intervals))
    candidates = materialize(_candidate_patterns(fetches, intervals))
    candidates_by_width = skewed_join(
        candidates, intervals.select("pattern", "bits").distinct(), "pattern"
    )
    probes = materialize(
        candidates_by_width.withColumn("cell", expr("shiftright(fetch.at, bits)"))
    )

    is_active = (col("valid_from") <= col("fetch.at")) & (
        col("fetch.at") < col("valid_to")
    )
    matches = skewed_join(probes, intervals, ["pattern", "bits", "cell"]).filter(
        is_active
    )
    n_labels, n_segments = _depth()
    is_block = (col("action") == BLOCK).alias("blocks")
    rule = struct(
        (n_labels + n_segments).alias("depth"), is_block, "list_name", "pattern"
    )
    best_matches = materialize(
        matches.groupBy("fetch").agg(F.max(rule).alias("ruling"))
    )
    drop_materialized(intervals, candidates, probes)
    return best_matches


def classify_captures(
    captures: DataFrame,
    intervals: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``verdict``, ``kept``, and the matched ``list_name`` and ``pattern`` to every row, including duplicates.

    The most specific active rule applies. Ties go to block rules, then to the list name that sorts last. The
    verdict is blocked, allowed, unlisted, or invalid (null or malformed URL), and ``kept`` is true for allowed and
    unlisted captures. Captures with a null timestamp are matched against open-ended intervals only.
    """
    fetch_time = coalesce(_to_epoch_micros(captures, time_col), lit(END_OF_TIME - 1))
    fetch_key = struct(verbatim(url_col).alias("url"), fetch_time.alias("at")).alias(
        "fetch"
    )
    best_matches = _match_rules(captures.select(fetch_key).distinct(), intervals)

    rule = col("ruling")
    verdict = (
        when(size(_parse_url("fetch.url")["labels"]) == 0, INVALID)
        .when(rule.isNull(), UNLISTED)
        .when(rule["blocks"], BLOCKED)
        .otherwise(ALLOWED)
    )
    keyed_captures = captures.drop("verdict", "kept", "list_name", "pattern").select(
        fetch_key, struct("*").alias("row")
    )
    classified = skewed_join(keyed_captures, best_matches, "fetch", "left").select(
        "row.*", verdict.alias("verdict"), "ruling.list_name", "ruling.pattern"
    )
    return classified.withColumn("kept", col("verdict").isin(ALLOWED, UNLISTED))
