"""Mine message templates from log lines and find those that correlate with failed runs.

Lines are first reduced to distinct shapes (messages with digits masked). A token in a shape is a variable if
enough other shapes differ from it only in that token. Masking these tokens iteratively produces templates with
multiple variables. Every step is an aggregation, so shapes are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from tillworks.functions.text import mask_digits
from tillworks.functions.times import epoch_micros, minus_days
from tillworks.operators.joins import skewed_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.plans.logs.lines import log_lines, run_windows
from tillworks.scratch import drop_materialized, materialize

WILDCARD = "<*>"
MIN_VARIANTS = 4
RARE_SHARE = 0.005
NEW_WITHIN_DAYS = 7
MIN_LIFT = 2.0
CONFIDENCE_Z = 1.96
SHAPE_KEY = ["log_level", "shape"]

_HEADER_REGEX = r"\A[^ ]++ ([A-Z]++) [^ ]+: "
_TOKEN_REGEX = r"[\p{L}\p{M}\p{N}_#\x{FFFD}]++|[^\p{L}\p{M}\p{N}_#\x{FFFD}]++"


def mine_templates(chunks: DataFrame, failed_runs: DataFrame) -> DataFrame:
    """Return one row per log level and template, with line and cluster counts.

    ``n_in_failures`` counts the template's lines written while one of ``failed_runs`` was active on their cluster,
    and ``lift`` is that rate divided by the baseline rate over all lines. A template is ``suspicious`` if it is
    rare or new and the lift is at least ``MIN_LIFT`` even at the lower bound of its 95% Wilson interval.
    """
    shape_counts = materialize(_count_shapes(chunks, failed_runs))
    templates = skewed_join(
        shape_counts,
        learn_templates(shape_counts.select(*SHAPE_KEY).distinct()),
        SHAPE_KEY,
    )
    template_stats = templates.groupBy(
        nullif("log_level", lit("")).alias("log_level"), "template"
    ).agg(
        F.sum("n_lines").alias("n_lines"),
        count_distinct("cluster_id").alias("n_clusters"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_in_failures").alias("n_in_failures"),
    )
    return _flag_templates(template_stats, shape_counts)


def _count_shapes(chunks: DataFrame, failed_runs: DataFrame) -> DataFrame:
    """Aggregate counts and first and last timestamps of non-blank lines by log level, shape and cluster."""
    lines = log_lines(chunks).filter(trim("line") != "")
    line_shapes = lines.select(
        "cluster_id",
        "ts",
        regexp_extract("line", _HEADER_REGEX, 1).alias("log_level"),
        mask_digits(regexp_replace("line", _HEADER_REGEX, "")).alias("shape"),
    )
    flagged = skewed_join(
        line_shapes,
        _reads_during_failures(chunks, failed_runs),
        ["cluster_id", "ts"],
        "left",
        sample_from=chunks,
    )
    return flagged.groupBy(*SHAPE_KEY, "cluster_id").agg(
        count("*").alias("n_lines"),
        count("in_failure").alias("n_in_failures"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _reads_during_failures(chunks: DataFrame, failed_runs: DataFrame) -> DataFrame:
    """Return the (cluster_id, ts) of reads made during a failed run, using a running count of active failed runs."""
    reads = chunks.select(
        "cluster_id", epoch_micros("ts").alias("at"), lit(0).alias("step"), "ts"
    )
    deltas = explode(create_map("low", lit(1), col("high") + 1, lit(-1))).alias(
        "at", "step"
    )
    events = reads.unionByName(
        run_windows(failed_runs).select("cluster_id", deltas), allowMissingColumns=True
    )
    net_deltas = events.groupBy("cluster_id", "at").agg(
        F.sum("step").alias("step"), F.max("ts").alias("ts")
    )
    active_counts = OrderedGroups(reads, "cluster_id", "at").scan(
        net_deltas, sums={"n_live": col("step")}
    )
    failure_reads = active_counts.filter(
        col("ts").isNotNull() & (col("n_live") + col("step") > 0)
    )
    return failure_reads.select("cluster_id", "ts", lit(True).alias("in_failure"))


def learn_templates(shapes: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Add the ``template`` of each distinct (log_level, shape).

    A form is a shape with some tokens masked. Each iteration masks more, until no new variables are found.
    """
    tokenized = shapes.withColumn(
        "tokens", regexp_extract_all("shape", lit(_TOKEN_REGEX), 0)
    )
    masked = transform(
        "tokens",
        lambda token, i: when(array_contains("places", i), WILDCARD).otherwise(token),
    )
    prev_materialized = []
    while True:
        forms = materialize(
            tokenized.withColumn("form", xxhash64("log_level", "tokens"))
        )
        variable_positions = materialize(_find_variable_positions(forms, min_variants))
        drop_materialized(*prev_materialized)
        prev_materialized = [forms, variable_positions]
        if variable_positions.isEmpty():
            return forms.select(*SHAPE_KEY, array_join("tokens", "").alias("template"))
        tokenized = skewed_join(forms, variable_positions, "form", "left").select(
            *SHAPE_KEY, masked.alias("tokens")
        )


def _find_variable_positions(forms: DataFrame, min_variants: int) -> DataFrame:
    """Return the unmasked token positions that are variables in each form.

    A position is a variable if at least ``min_variants`` forms match on all other tokens, or if one such form is
    already masked there. A form's hash is the XOR of its (token, position) hashes, so excluding a token is O(1).
    """
    token_hashes = transform("tokens", lambda token, i: xxhash64(token, i))
    form_hash = aggregate(
        token_hashes, xxhash64("log_level"), lambda acc, x: acc.bitwiseXOR(x)
    )
    context_hash = xxhash64(
        col("whole").bitwiseXOR(xxhash64("token", "place")), "place"
    )
    positions = (
        forms.filter(size("tokens") > 1)
        .dropDuplicates(["form"])
        .withColumn("whole", form_hash)
        .select("form", "whole", posexplode("tokens").alias("place", "token"))
        .select(
            "form",
            "place",
            context_hash.alias("context"),
            (col("token") == WILDCARD).alias("is_masked"),
        )
    )
    is_variable = (count("*") >= min_variants) | bool_or("is_masked")
    variable_contexts = (
        positions.groupBy("context").agg(is_variable.alias("varies")).filter("varies")
    )
    variable_positions = skewed_join(
        positions.filter(~col("is_masked")), variable_contexts, "context", "left_semi"
    )
    return variable_positions.groupBy("form").agg(collect_list("place").alias("places"))


def _flag_templates(template_stats: DataFrame, shape_counts: DataFrame) -> DataFrame:
    """Add each template's lift and its rare, new and suspicious flags, using all lines as the baseline."""
    overall = shape_counts.agg(
        struct(
            F.sum("n_lines").alias("n_lines"),
            try_divide(F.sum("n_in_failures"), F.sum("n_lines")).alias("failure_share"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    n_lines = col("n_lines")
    baseline_rate = col("overall.failure_share")
    failure_rate = col("n_in_failures") / n_lines
    is_rare = n_lines < RARE_SHARE * col("overall.n_lines")
    is_new = col("first_ts") > minus_days("overall.last_ts", NEW_WITHIN_DAYS)
    has_significant_lift = (failure_rate > 0) & (
        _wilson_lower_bound(failure_rate, n_lines) >= MIN_LIFT * baseline_rate
    )
    flags = {
        "lift": try_divide(failure_rate, baseline_rate),
        "is_rare": is_rare,
        "is_new": is_new,
        "suspicious": (is_rare | is_new) & has_significant_lift,
    }
    return (
        template_stats.withColumn("overall", overall.scalar())
        .withColumns(flags)
        .drop("overall")
    )


def _wilson_lower_bound(
    proportion: Column, n: Column, z: float = CONFIDENCE_Z
) -> Column:
    """Return the lower bound of the Wilson score interval for a ``proportion`` observed in ``n`` trials."""
    margin = z * sqrt((proportion * (1 - proportion) + z**2 / (4 * n)) / n)
    return (proportion + z**2 / (2 * n) - margin) / (1 + z**2 / n)
