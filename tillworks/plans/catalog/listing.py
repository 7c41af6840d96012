"""Build the catalog from stored pages of the job listing, and select jobs from it."""

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from tillworks.functions.columns import ColumnNames, as_list
from tillworks.functions.names import Selectors
from tillworks.functions.text import first_non_empty
from tillworks.operators.keyed import latest_by_key, preview
from tillworks.operators.ordered import sort_with_row_number
from tillworks.operators.selection import select_by_name
from tillworks.plans.catalog.specs import repository_names
from tillworks.scratch import run_in_parallel, materialize
from tillworks.sources import filesystem
from tillworks.sources.folders import read_folder
from tillworks.sources.sinks import json_sink

log = logging.getLogger(__name__)

NAME_COLUMNS = ("settings.name", "name")
LISTING_ORDER = ["page_no", "pos"]
MAPPING = ("name", "job_id")
DEFAULT_PREVIEW_SIZE = 400


def flatten_pages(
    pages: DataFrame, array_col: str = "jobs", page_col: ColumnNames = "page_no"
) -> DataFrame:
    """Explode pages into one row per entry, including nulls, with the page columns, index ``pos`` and entry fields."""
    page_cols = as_list(page_col)
    entries = pages.select(*page_cols, posexplode(array_col).alias("pos", "_entry"))
    return entries.select(*page_cols, col("pos").cast("long"), "_entry.*")


def resolve_name(
    df: DataFrame, name_cols: ColumnNames = NAME_COLUMNS, id_col: str = "job_id"
) -> DataFrame:
    """Set ``name`` to the first non-empty of ``name_cols``; drop rows without one, or whose id is null or 0."""
    resolved = df.withColumn("name", first_non_empty(*as_list(name_cols)))
    return resolved.filter(col("name").isNotNull() & (col(id_col) != 0))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Drop empty pages and deduplicate the rest. Rows with the same ``page_no`` are assumed to be identical."""
    return (
        pages.filter(size("jobs") > 0)
        .select("page_no", "jobs")
        .dropDuplicates(["page_no"])
    )


def usable_entries(pages: DataFrame) -> DataFrame:
    """Return (name, job_id, page_no, pos) for every entry with a name and an id."""
    return resolve_name(flatten_pages(pages)).select(*MAPPING, *LISTING_ORDER)


def listed_ids(pages: DataFrame) -> DataFrame:
    """Return every id in the listing, including those of unnamed and shadowed entries."""
    return pages.select(explode("jobs.job_id").alias("job_id"))


def catalog(pages: DataFrame) -> DataFrame:
    """Return (name, job_id) from the last listed entry for each exact name."""
    return latest_by_key(usable_entries(pages), "name", LISTING_ORDER).select(*MAPPING)


def catalog_with_position(pages: DataFrame) -> DataFrame:
    """Return the catalog with ``first_listed``, the position of each name's first entry, used to order handovers."""
    position = struct(*LISTING_ORDER)
    by_name = usable_entries(pages).groupBy("name")
    return by_name.agg(
        max_by("job_id", position).alias("job_id"),
        F.min(position).alias("first_listed"),
    )


def export_catalog(pages: DataFrame, path: str) -> DataFrame:
    """Write the catalog as a JSON mapping, log its size and return it."""
    jobs = materialize(catalog(pages))
    json_sink(jobs, path, MAPPING)
    log.info("The catalog has %d distinct names", jobs.count())
    return jobs


def snapshot(pages: DataFrame) -> DataFrame:
    """Return every entry in listing order, with its row number, resolved name and a ``usable`` flag."""
    name = first_non_empty(*NAME_COLUMNS).alias("name")
    entries = flatten_pages(deduplicate_pages(pages)).select(
        *LISTING_ORDER, "job_id", name
    )
    is_usable = col("name").isNotNull() & (coalesce("job_id", lit(0)) != 0)
    numbered = sort_with_row_number(entries, LISTING_ORDER, "entry_no")
    return numbered.select(
        *LISTING_ORDER, "entry_no", "job_id", "name", is_usable.alias("usable")
    )


def preview_entries(pages: DataFrame, n: int = DEFAULT_PREVIEW_SIZE) -> DataFrame:
    """Return the first ``n`` entries of the listing, with ``truncated`` set if there are more.

    Only the first ``n + 1`` non-empty pages are needed. For all other pages, only the page number is shuffled.
    """
    page_numbers = pages.filter(size("jobs.job_id") > 0).select("page_no").distinct()
    max_page_no = (
        page_numbers.orderBy("page_no").limit(n + 1).agg(F.max("page_no")).scalar()
    )
    first_pages = deduplicate_pages(pages.filter(col("page_no") <= max_page_no))
    head = preview(flatten_pages(first_pages), LISTING_ORDER, n, "entry_no")
    return head.select(
        "entry_no", "job_id", first_non_empty(*NAME_COLUMNS).alias("name"), "truncated"
    )


def selector_matches(jobs: DataFrame, selectors: Selectors) -> DataFrame:
    """Return each selector's case-insensitive and case-sensitive name matches, in one pass."""
    match_exprs = [
        when(
            predicate,
            struct(lit(label).alias("selector"), lit(ignore_case).alias("ignore_case")),
        )
        for ignore_case in (True, False)
        for label, predicate in replace(selectors, ignore_case=ignore_case)
        .predicates("name")
        .items()
    ]
    return jobs.select(inline(array_compact(array(*match_exprs))), *MAPPING)


@dataclass(frozen=True)
class Selection:
    """The selected (name, job_id) rows, and a preview of the listing."""

    jobs: DataFrame
    preview: DataFrame


def list_and_select(
    pages: DataFrame,
    out_dir: str,
    selectors: Selectors = Selectors(),
    spec_dir: str | None = None,
    repo_only: bool = False,
    write_full_mapping: bool = False,
    write_mapping: bool = False,
    mapping_path: str | None = None,
    n_preview: int = DEFAULT_PREVIEW_SIZE,
) -> Selection:
    """Write the raw ``listing`` and its ``preview`` as JSON, and select catalog jobs by name.

    ``repo_only`` keeps only the jobs with a spec in ``spec_dir``. The handover mapping, which determines what
    runs next, is overwritten with the selection, in listing order, only if ``write_mapping`` is set.
    """
    spark = pages.sparkSession
    if repo_only and spec_dir is None:
        raise ValueError("repo_only needs the folder of the specs")
    allowlist = (
        repository_names(read_folder(spark, spec_dir, missing_ok=True))
        if repo_only
        else None
    )
    all_jobs = materialize(catalog_with_position(pages))

    def select_jobs() -> DataFrame:
        jobs = select_by_name(all_jobs, "name", selectors, allowlist)
        if write_mapping:
            jobs = materialize(jobs)
            json_sink(
                jobs,
                mapping_path or filesystem.join(out_dir, "mapping"),
                MAPPING,
                "first_listed",
            )
        return jobs.select(*MAPPING)

    listing_preview = preview_entries(pages, n_preview)
    exports = [
        partial(
            json_sink,
            flatten_pages(deduplicate_pages(pages)),
            filesystem.join(out_dir, "listing"),
        ),
        partial(json_sink, listing_preview, filesystem.join(out_dir, "preview")),
    ]
    if write_full_mapping:
        full_mapping_path = filesystem.join(out_dir, "full_mapping")
        exports.append(
            partial(json_sink, all_jobs, full_mapping_path, MAPPING, "first_listed")
        )
    selected, *_ = run_in_parallel(spark, select_jobs, *exports)
    return Selection(selected, listing_preview)
