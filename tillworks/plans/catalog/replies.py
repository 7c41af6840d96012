"""Archive raw listing responses in full, so that fields outside the current schema are preserved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    parse_json,
    posexplode,
    regexp_count,
    regexp_replace,
    to_json,
    variant_get,
)

from tillworks.functions import json_values
from tillworks.operators.ordered import sort_with_row_number
from tillworks.plans.catalog.listing import LISTING_ORDER
from tillworks.scratch import materialize
from tillworks.sources.sinks import text_sink


def archive_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write the ``jobs`` elements of the (page_no, body) responses as JSON Lines, in listing order.

    Returns (entry_no, page_no, job_id, entry, n_values), where ``n_values`` counts an entry's strings, numbers
    and booleans at any depth. Responses are deduplicated on ``page_no``. A body with invalid JSON fails the job.
    """
    json_values.allow_duplicate_keys(responses.sparkSession)
    jobs = variant_get(parse_json("body"), "$.jobs", "array<variant>")
    elements = responses.dropDuplicates(["page_no"]).select(
        "page_no", posexplode(jobs).alias("pos", "element")
    )
    job_id = json_values.json_integer(json_values.get_member("element", "$.job_id"))
    entry_json = coalesce(to_json("element"), lit("null"))
    entries = materialize(
        elements.select(
            *LISTING_ORDER, job_id.alias("job_id"), entry_json.alias("entry")
        )
    )
    numbered = sort_with_row_number(entries, LISTING_ORDER, "entry_no")
    text_sink(numbered.select("entry"), path)
    return numbered.select(
        "entry_no",
        "page_no",
        "job_id",
        "entry",
        _count_json_values(col("entry")).alias("n_values"),
    )


def _count_json_values(compact_json: Column) -> Column:
    """Count non-null scalars: empty the strings, strip keys and nulls, then count tokens between brackets and commas."""
    masked_json = regexp_replace(
        regexp_replace(compact_json, r"\\.", ""), '"[^"]*+"', '""'
    )
    return regexp_count(
        regexp_replace(masked_json, '"":|null', ""), lit(r"[^\[\]{},]++")
    ).cast("long")
