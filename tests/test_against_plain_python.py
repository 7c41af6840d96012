"""Compare queries that have no SQL equivalent against brute-force reference implementations in plain Python."""

import re
import zlib
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import plain
from tests.helpers import assert_same_rows, assert_scalable, run_sql, read_table_rows
from tillworks.plans.catalog import queries as catalog
from tillworks.plans.catalog import sql as catalog_sql
from tillworks.plans.logs import queries as logs
from tillworks.plans.runs import queries as runs
from tillworks.plans.runs import sql as runs_sql
from tillworks.plans.sales import queries as sales
from tillworks.streaming import queries as streams


def read_delivered_customers(data_dir):
    return plain.parse_valid_records(
        read_table_rows(data_dir, "clientes_files"), plain.customer_file
    )


def delivered_sales(data_dir):
    return plain.parse_valid_records(
        read_table_rows(data_dir, "ventas_files"), plain.sales_file
    )


def read_old_and_new_customers(data_dir):
    incoming = {
        key: (name, age)
        for _, _, key, name, age in read_delivered_customers(data_dir)
        if key is not None
    }
    return plain.current_customers(read_table_rows(data_dir, "clientes")), incoming


def parameters(data_dir):
    return {
        file["file_name"]: plain.parse_parameter_file(file["body"])
        for file in read_table_rows(data_dir, "param_files")
    }


def lines(data_dir):
    return plain.log_lines(read_table_rows(data_dir, "log_chunks"))


def loaded_customers(data_dir):
    return [
        (file_name, *fields)
        for file_name, _, *fields in read_delivered_customers(data_dir)
    ]


def delivery_verdicts(data_dir):
    for dataset, parse in (
        ("clientes", plain.customer_file),
        ("ventas", plain.sales_file),
    ):
        for file in read_table_rows(data_dir, f"{dataset}_files"):
            records = parse(file["body"])
            n_bad = (records or []).count(plain.BAD)
            status = (
                "rejected"
                if records is None
                else "empty" if not records else "dirty" if n_bad else "clean"
            )
            yield dataset, file["file_name"], status, len(records or []) - n_bad, n_bad


def report_of_files(data_dir):
    threshold, _ = parameters(data_dir)["base.yaml"]
    customers_by_id = defaultdict(list)
    for _, _, *customer in read_delivered_customers(data_dir):
        customers_by_id[customer[0]].append(customer)
    return [
        (customer_id, product or None, amount, *customer)
        for _, _, customer_id, product, amount in delivered_sales(data_dir)
        if amount is not None and amount >= threshold
        for customer in customers_by_id[customer_id]
    ]


def config_summaries(data_dir):
    join_sql = (
        "SELECT monto FROM ventas JOIN clientes ON cliente_id IS NOT DISTINCT FROM id"
    )
    amounts = [amount for (amount,) in run_sql(data_dir, join_sql).fetchall()]
    for file_name, config in parameters(data_dir).items():
        if config:
            n_qualifying = sum(
                amount is not None and amount >= config[0] for amount in amounts
            )
            yield file_name, True, *config, len(amounts), n_qualifying
        else:
            yield file_name, False, None, None, None, None


def upserted_customers(data_dir):
    existing, incoming = read_old_and_new_customers(data_dir)
    for key, values in (existing | incoming).items():
        yield key, *values, (
            "keep" if key not in incoming else "reset" if key in existing else "create"
        )


def refreshed_rows(data_dir):
    existing, incoming = read_old_and_new_customers(data_dir)
    for sale in read_table_rows(data_dir, "ventas"):
        key = sale["cliente_id"]
        if (
            (sale["monto"] or 0) >= 50
            and key in incoming
            and incoming[key] != existing.get(key)
        ):
            change_type = "updated" if key in existing else "added"
            yield sale["lote"], sale["pos"], key, sale["producto"], sale[
                "monto"
            ], *incoming[key], change_type


def near_names(data_dir):
    job_ids = dict(run_sql(data_dir, catalog_sql.CATALOG).fetchall())
    unmatched_names = {
        name for _, name, _ in run_sql(data_dir, catalog_sql.NAMED_SPECS).fetchall()
    } - job_ids.keys()
    return [
        (spec_name, job_name, job_id, int(spec_name.lower() != job_name.lower()))
        for spec_name in unmatched_names
        for job_name, job_id in job_ids.items()
        if plain.is_within_one_edit(spec_name.lower(), job_name.lower())
    ]


def page_walks(data_dir):
    pages = {
        page["page_no"]: page for page in read_table_rows(data_dir, "listing_pages")
    }
    page_no_by_next_token = {
        pages[page_no]["next_page_token"]: page_no
        for page_no in sorted(pages, reverse=True)
    }

    def trace_to_root(page_no):
        for hops in range(len(pages)):
            if not pages[page_no]["page_token"]:
                return page_no, hops
            if (
                page_no := page_no_by_next_token.get(pages[page_no]["page_token"])
            ) is None:
                break
        return None, None

    last_pages = [
        page_no
        for page_no, page in pages.items()
        if not page["next_page_token"] and not page["has_more"]
    ]
    complete_roots = {trace_to_root(page_no)[0] for page_no in last_pages} - {None}
    return [
        (page_no, *trace_to_root(page_no), trace_to_root(page_no)[0] in complete_roots)
        for page_no in pages
    ]


def identity_groups(data_dir):
    edges_sql = f"""
        SELECT job_id, name FROM ({catalog_sql.USABLE_ENTRIES})
        UNION SELECT job_id, name FROM ({catalog_sql.MAPPING_ENTRIES}) WHERE name <> '' AND job_id <> 0"""
    return plain.groups(run_sql(data_dir, edges_sql).fetchall())


def cluster_groups(data_dir):
    edges_sql = """
        SELECT DISTINCT job_id, nullif(cluster_instance.cluster_id, '')
        FROM run_launches LEFT JOIN run_polls USING (run_id)"""
    return plain.groups(run_sql(data_dir, edges_sql).fetchall())


def spec_lineage(data_dir):
    names = [
        name for _, name, _ in run_sql(data_dir, catalog_sql.EFFECTIVE_SPECS).fetchall()
    ]
    inputs, outputs = ({name: set() for name in names} for _ in range(2))
    paths_sql = f"SELECT name, input_path, output_path FROM ({catalog_sql.SPEC_TASKS})"
    for name, input_path, output_path in run_sql(data_dir, paths_sql).fetchall():
        inputs[name] |= {input_path} - {None, ""}
        outputs[name] |= {output_path} - {None, ""}
    return plain.lineage(inputs, outputs)


def log_manifest(data_dir):
    for log_key, chunks in plain.group_log_chunks(
        read_table_rows(data_dir, "log_chunks")
    ).items():
        data = b"".join(chunk for _, chunk in chunks)
        text = data.decode(errors="replace")
        yield *log_key, len(chunks), len(data), zlib.crc32(data), len(text), text.count(
            "\ufffd"
        )


def numbered_lines(data_dir):
    return [line[:4] for line in lines(data_dir)]


def search_hits(data_dir):
    texts = {
        (cluster, stream, n): text for cluster, stream, n, text, _ in lines(data_dir)
    }
    return [
        (
            cluster,
            stream,
            n,
            text,
            texts.get((cluster, stream, n - 1)),
            texts.get((cluster, stream, n + 1)),
        )
        for (cluster, stream, n), text in texts.items()
        if "valores vacíos" in text.lower() or "no existe" in text.lower()
    ]


def error_signatures(data_dir):
    counts_by_signature = defaultdict(Counter)
    for cluster, _, _, text, _ in lines(data_dir):
        timestamp, level, module, message = [*text.split(" ", 3), None, None, None][:4]
        if (
            message is not None
            and timestamp
            and level in ("WARN", "ERROR")
            and module[1:].endswith(":")
        ):
            counts_by_signature[level, re.sub("[0-9]+", "#", message)][cluster] += 1
    return [
        (*signature, counts.total(), len(counts))
        for signature, counts in counts_by_signature.items()
    ]


def stderr_tails(data_dir):
    stderr = defaultdict(list)
    for cluster, stream, n, text, ts in lines(data_dir):
        if stream == "stderr":
            stderr[cluster].append((n, text, ts))
    failed_runs_sql = (
        f"SELECT run_id, cluster_id, start_ts, end_ts FROM ({runs_sql.FAILED_RUNS})"
    )
    for run_id, cluster, start, end in run_sql(data_dir, failed_runs_sql).fetchall():
        cutoff = end + timedelta(seconds=10)
        yield from [
            (run_id, n, cluster, text)
            for n, text, ts in stderr[cluster]
            if start <= ts <= cutoff
        ][-20:]


def log_slices(data_dir):
    lines_by_log = defaultdict(list)
    for cluster, stream, *line in lines(data_dir):
        lines_by_log[cluster, stream].append(line)
    for run_id, outcome, start, end, _, cluster in run_sql(
        data_dir, runs_sql.RUN_OUTCOMES
    ).fetchall():
        cutoff = (
            end + timedelta(seconds=10)
            if outcome in ("SUCCESS", "FAILED")
            else start + timedelta(hours=2)
        )
        for stream in ("stdout", "stderr") if cluster else ():
            run_lines = [
                (n, text)
                for n, text, ts in lines_by_log[cluster, stream]
                if start <= ts <= cutoff
            ]
            yield run_id, stream, cluster, len(run_lines), *min(
                run_lines, default=(None, None)
            ), *max(run_lines, default=(None, None))


def field_types(data_dir):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    schema = {
        "cliente_id": ["integer"],
        "producto": ["string"],
        "monto": ["integer", "number"],
    }
    files_by_field_type = defaultdict(list)
    for file in read_table_rows(data_dir, "ventas_files"):
        for element in plain.parse_strict_json(file["body"], list) or []:
            for field, value in element.items() if isinstance(element, dict) else ():
                dtype = (
                    "integer"
                    if plain.is_long(value)
                    else type_names.get(type(value), "number")
                )
                files_by_field_type[field, dtype].append(file["file_name"])
    for (field, dtype), file_names in files_by_field_type.items():
        status = (
            "extra"
            if field not in schema
            else "expected" if dtype in ["null", *schema[field]] else "mistyped"
        )
        yield field, dtype, status, len(file_names), len(set(file_names)), min(
            file_names
        ), max(file_names)


REFERENCE_IMPLEMENTATIONS = {
    sales.delivery_schema_drift: field_types,
    sales.customers_csv_load: loaded_customers,
    sales.sales_json_load: delivered_sales,
    sales.delivery_check: delivery_verdicts,
    sales.sales_report_from_files: report_of_files,
    sales.sales_report_per_config: config_summaries,
    sales.customers_upsert: upserted_customers,
    sales.sales_report_refresh: refreshed_rows,
    catalog.mistyped_spec_names: near_names,
    catalog.listing_page_chains: page_walks,
    catalog.job_identity_groups: identity_groups,
    catalog.job_lineage_depth: spec_lineage,
    runs.shared_cluster_groups: cluster_groups,
    logs.log_reassembly: log_manifest,
    logs.log_search: search_hits,
    logs.log_error_signatures: error_signatures,
    logs.failed_run_log_tail: stderr_tails,
    logs.run_log_slices: log_slices,
    streams.follow_logs: numbered_lines,
}


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_python_reference(data_dir, query, result):
    assert_same_rows(result.rows, REFERENCE_IMPLEMENTATIONS[query](data_dir))
    assert_scalable(result.plan)
