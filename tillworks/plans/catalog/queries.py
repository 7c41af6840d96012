"""Catalog query entry points for a data directory. Queries that write output do so under ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.names import (
    Selectors,
    name_contains,
    name_equals,
    name_in_list,
    name_regex,
)
from tillworks.operators.keyed import preview
from tillworks.operators.selection import select_by_name, semi_join_names
from tillworks.plans.catalog import (
    audits,
    deploy,
    handover,
    links,
    listing,
    mappings,
    specs,
)
from tillworks.scratch import materialize, resolve_output_dir
from tillworks.sources import filesystem
from tillworks.sources.documents import classify_documents, json_docs_scan, mapping_scan
from tillworks.sources.folders import read_packed
from tillworks.sources.sinks import json_sink, table_sink
from tillworks.sources.tables import read_table, read_table_all_columns, table_path

# Selectors for the nightly jobs, and a sample set that exercises each selector type.
NIGHTLY_SELECTORS = Selectors(
    equals="Cierre Diario",
    contains="campaña",
    regex="^(carga|exporta)[ _-].*año",
    in_list=" respaldo nocturno, ,Limpieza Semanal ",
)
TRIAL_SELECTORS = Selectors(
    equals=NIGHTLY_SELECTORS.equals,
    contains="0%",
    regex="año[ _-](fiscal|[0-9]+)",
    in_list=NIGHTLY_SELECTORS.in_list,
)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def _read_spec_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_packed(spark, data_dir, "spec_files")


def _output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return filesystem.join(resolve_output_dir(spark, out_dir), name)


def listed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw listing entry with both of its name fields."""
    entries = listing.flatten_pages(
        listing.deduplicate_pages(_read_pages(spark, data_dir))
    )
    return entries.withColumn("settings_name", entries["settings.name"]).drop(
        "settings"
    )


def usable_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing entries that have both a name and a job ID."""
    return listing.usable_entries(
        listing.deduplicate_pages(_read_pages(spark, data_dir))
    )


def latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog, which maps each name to the job ID of its last listing entry."""
    return listing.catalog(_read_pages(spark, data_dir))


def job_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the catalog and export it as a JSON mapping."""
    return listing.export_catalog(
        _read_pages(spark, data_dir), _output_path(spark, out_dir, "full_mapping")
    )


def exported_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog as a JSON mapping and read it back."""
    path = json_sink(
        latest_entries(spark, data_dir),
        _output_path(spark, out_dir, "full_mapping"),
        listing.MAPPING,
    )
    return mapping_scan(spark, path).select(*listing.MAPPING)


def listing_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all listing entries to JSON in order, with row numbers and resolved names."""
    entries = listing.snapshot(_read_pages(spark, data_dir))
    json_sink(entries, _output_path(spark, out_dir, "snapshot"))
    return entries


def listing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 400 listing entries with a truncation flag."""
    return listing.preview_entries(_read_pages(spark, data_dir))


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 400 catalog jobs, ordered by name, with a truncation flag."""
    return preview(latest_entries(spark, data_dir), "name")


def jobs_named(
    spark: SparkSession, data_dir: str, name: str = NIGHTLY_SELECTORS.equals
) -> DataFrame:
    """Return the catalog jobs whose name equals ``name``, ignoring case."""
    return latest_entries(spark, data_dir).filter(name_equals("name", name))


def jobs_containing(
    spark: SparkSession, data_dir: str, text: str = NIGHTLY_SELECTORS.contains
) -> DataFrame:
    """Return the catalog jobs whose name contains ``text``."""
    return latest_entries(spark, data_dir).filter(name_contains("name", text))


def jobs_matching(
    spark: SparkSession, data_dir: str, pattern: str = NIGHTLY_SELECTORS.regex
) -> DataFrame:
    """Return the catalog jobs whose name contains a match for the regex ``pattern``."""
    return latest_entries(spark, data_dir).filter(name_regex("name", pattern))


def jobs_in_list(
    spark: SparkSession, data_dir: str, names: str = NIGHTLY_SELECTORS.in_list
) -> DataFrame:
    """Return the catalog jobs whose name is in the comma-separated list ``names``."""
    return latest_entries(spark, data_dir).filter(name_in_list("name", names))


def selected_jobs(
    spark: SparkSession, data_dir: str, selectors: Selectors = NIGHTLY_SELECTORS
) -> DataFrame:
    """Return the catalog jobs that match any selector, whether or not they have a spec."""
    return select_by_name(
        materialize(latest_entries(spark, data_dir)), "name", selectors
    )


def name_selector_matches(
    spark: SparkSession, data_dir: str, selectors: Selectors = TRIAL_SELECTORS
) -> DataFrame:
    """Return each selector's case-insensitive and case-sensitive matches in the catalog."""
    return listing.selector_matches(latest_entries(spark, data_dir), selectors)


def repository_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct job names in the repository's specs."""
    return specs.repository_names(_read_spec_files(spark, data_dir))


def repo_managed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog jobs that have a spec in the repository."""
    return semi_join_names(
        latest_entries(spark, data_dir), repository_names(spark, data_dir), "name"
    )


def jobs_to_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog jobs that exactly match a spec name. The next deployment overwrites their settings."""
    names = specs.spec_names(_read_spec_files(spark, data_dir))
    return semi_join_names(
        latest_entries(spark, data_dir), names, "name", ignore_case=False
    )


def list_and_select_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selectors: Selectors = NIGHTLY_SELECTORS,
) -> DataFrame:
    """Select jobs by name among those with a spec, and write the listing and both mappings."""
    return listing.list_and_select(
        read_table_all_columns(spark, data_dir, "listing_pages"),
        resolve_output_dir(spark, out_dir),
        selectors,
        spec_dir=table_path(data_dir, "spec_files"),
        repo_only=True,
        write_full_mapping=True,
        write_mapping=True,
    ).jobs


def named_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parseable spec that has a name, including its full text."""
    return json_docs_scan(spark, table_path(data_dir, "spec_files"), on_corrupt="skip")


def spec_files_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether a deployment would use each spec file and, if not, why."""
    return specs.scan_specs(
        _read_spec_files(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def spec_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per task in the effective specs, with its notebook, paths, cluster and timeout."""
    return specs.extract_tasks(specs.effective_specs(_read_spec_files(spark, data_dir)))


def deployment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a deployment and return the planned action and ID for each job."""
    merged = deploy.merge_specs(
        _read_pages(spark, data_dir),
        classify_documents(_read_spec_files(spark, data_dir)),
    )
    return merged.select("name", "action", "job_id", "file_name")


def planned_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change report that a deployment would write."""
    return deploy.change_report(deployment_plan(spark, data_dir))


def deploy_job_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the specs into the catalog, and write the handover mapping and the change report."""
    output_root = resolve_output_dir(spark, out_dir)
    spec_dir = table_path(data_dir, "spec_files")
    mapping_path = filesystem.join(output_root, "mapping")
    return deploy.deploy(
        _read_pages(spark, data_dir), spec_dir, mapping_path, output_root
    )


def handover_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deployment and listing handover mappings, each in job launch order."""
    return handover.write_handovers(
        _read_pages(spark, data_dir),
        _read_spec_files(spark, data_dir),
        resolve_output_dir(spark, out_dir),
    )


def mapping_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries from all handover mapping files."""
    return mapping_scan(spark, table_path(data_dir, "mapping_files"))


def mapping_files_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the handover mapping files into rows and record the unreadable files."""
    return mappings.load_mappings(
        read_packed(spark, data_dir, "mapping_files"),
        _output_path(spark, out_dir, "unreadable"),
    )


def stale_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every handover mapping entry against the current catalog."""
    return mappings.audit_mappings(
        mapping_entries(spark, data_dir), latest_entries(spark, data_dir)
    )


def mapping_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the job ID history for each job name."""
    return table_sink(
        mappings.history(mapping_entries(spark, data_dir)),
        _output_path(spark, out_dir, "history"),
    )


def shadowed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job IDs superseded in the catalog by a later entry with the same name."""
    return audits.shadowed_jobs(_read_pages(spark, data_dir))


def mistyped_spec_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find specs that would create a new job whose name is a near-duplicate of a listed name."""
    return audits.mistyped_names(
        specs.spec_names(_read_spec_files(spark, data_dir)),
        latest_entries(spark, data_dir),
    )


def unused_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog jobs that have not been launched for 30 days."""
    names = specs.spec_names(_read_spec_files(spark, data_dir))
    launches = read_table(spark, data_dir, "run_launches")
    return audits.unused_jobs(latest_entries(spark, data_dir), names, launches)


def spec_path_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each spec path as external (no writer), unread (no reader), contested (multiple writers) or linked."""
    return audits.path_usage(specs.effective_specs(_read_spec_files(spark, data_dir)))


def output_path_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find specs that share an output path and may overwrite each other's results."""
    return audits.output_conflicts(
        specs.effective_specs(_read_spec_files(spark, data_dir))
    )


def listing_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the listing's pagination chains from page tokens and flag incomplete ones."""
    return links.page_chains(_read_pages(spark, data_dir))


def job_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve job identities across renames and re-creations."""
    return links.identity_groups(
        _read_pages(spark, data_dir), mapping_entries(spark, data_dir)
    )


def job_lineage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spec's depth in the lineage graph, measured from a source job."""
    return links.lineage_depth(specs.effective_specs(_read_spec_files(spark, data_dir)))
