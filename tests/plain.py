"""Brute-force Python reference implementations of the parsing and graph logic that SQL cannot express."""

import base64
import csv
import io
import json
import math
import re
from collections import defaultdict

import yaml

MISSING_TOKENS = {"", "NA", "N/A", "NULL", "null", "None", "NaN", "nan"}
BAD = "bad"


def parse_strict_json(text, expected_type):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def is_long(value):
    return type(value) is int and -(2**63) <= value < 2**63


def has_valid_quoting(text):
    state = "start"
    for char in text.replace("\r\n", "\n"):
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char in ",\n":
            state = "start"
        elif char == '"' and state != "bare":
            state = "quoted"
        elif char in '"\r' or state == "closed":
            return False
        else:
            state = "bare"
    return state != "quoted"


def customer_file(body):
    """Parse a customer CSV into tuples, with BAD for each malformed record. Return None if the file is rejected."""
    text = body.removeprefix("\ufeff")
    if not has_valid_quoting(text):
        return None
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    if rows[:1] != [["id", "nombre", "edad"]]:
        return None

    def parse_record(row):
        customer_id, name, age = (
            None if field in MISSING_TOKENS else field for field in [*row, "", ""][:3]
        )
        numeric_fields = [field for field in (customer_id, age) if field is not None]
        if len(row) > 3 or not all(
            re.fullmatch("-?[0-9]+", field) and is_long(int(field))
            for field in numeric_fields
        ):
            return BAD
        return customer_id and int(customer_id), name, age and int(age)

    return [parse_record(row) for row in rows[1:]]


def parse_customer_ids(body):
    """Return the integer IDs, plus None for each missing ID, from any CSV with an `id` column."""
    text = body.removeprefix("\ufeff")
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    if "id" not in header or not has_valid_quoting(text):
        return []
    id_fields = [
        dict(zip(header, row)).get("id", "") for row in rows if len(row) <= len(header)
    ]
    ids = [
        int(match[1])
        for field in id_fields
        if (match := re.fullmatch(r"([-+]?[0-9]+)(\.0*)?", field))
    ]
    return [
        *filter(is_long, ids),
        *(None for field in id_fields if field in MISSING_TOKENS),
    ]


def sales_file(body):
    def parse_record(element):
        if not isinstance(element, dict):
            return BAD
        customer_id, product, amount = (
            element.get(name) for name in ("cliente_id", "producto", "monto")
        )
        is_valid_amount = amount is None or type(amount) in (int, float)
        matches_schema = (
            (customer_id is None or is_long(customer_id))
            and isinstance(product, str | None)
            and is_valid_amount
        )
        return (
            (customer_id, product, None if amount is None else float(amount))
            if matches_schema
            else BAD
        )

    elements = parse_strict_json(body, list)
    return None if elements is None else [parse_record(element) for element in elements]


def parse_parameter_file(body):
    """Parse a YAML parameter file into (threshold, report name). Return None if the file is invalid."""
    try:
        params = {"umbral_monto": 50, "reporte_nombre": "reporte.csv"} | yaml.safe_load(
            body
        )
    except (TypeError, yaml.YAMLError):
        return None
    threshold = params["umbral_monto"]
    report_name = params["reporte_nombre"]
    if (
        type(threshold) in (int, float)
        and math.isfinite(threshold)
        and isinstance(report_name, str)
    ):
        return (
            None
            if re.fullmatch(r"\.{0,2}|.*[/\\].*", report_name)
            else (float(threshold), report_name)
        )
    return None


def parse_valid_records(files, parse_file):
    """Return (file_name, pos, *fields) for each valid record, ordered by file name and position."""
    parsed = sorted(
        (file["file_name"], parse_file(file["body"]) or []) for file in files
    )
    return [
        (name, pos, *record)
        for name, records in parsed
        for pos, record in enumerate(records)
        if record != BAD
    ]


def current_customers(rows):
    def nulls_first_key(row):
        return [
            (row[column] is not None, row[column])
            for column in ("fecha", "nombre", "edad")
        ]

    return {
        row["id"]: (row["nombre"], row["edad"])
        for row in sorted(rows, key=nulls_first_key)
        if row["id"] is not None
    }


def group_log_chunks(chunks):
    """Map each (cluster_id, stream) to its (ts, bytes) chunks, deduplicated and sorted by sequence number."""
    logs = defaultdict(dict)
    for chunk in chunks:
        try:
            data = base64.b64decode(chunk["data"] or "", validate=True)
        except ValueError:
            data = b""
        logs[chunk["cluster_id"], chunk["stream"]][chunk["seq"]] = chunk["ts"], data
    return {
        log_key: [chunks_by_seq[seq] for seq in sorted(chunks_by_seq)]
        for log_key, chunks_by_seq in logs.items()
    }


def log_lines(chunks):
    """Reassemble chunks into (cluster_id, stream, line_no, line, ts) rows, in line order within each log."""
    lines = []
    for log_key, log_chunks in group_log_chunks(chunks).items():
        byte_timestamps = [ts for ts, data in log_chunks for _ in data]
        for line_no, match in enumerate(
            re.finditer(rb"[^\n]*\n|[^\n]+", b"".join(data for _, data in log_chunks)),
            1,
        ):
            lines.append(
                (
                    *log_key,
                    line_no,
                    re.sub(rb"\r?\n", b"", match[0]).decode(errors="replace"),
                    byte_timestamps[match.start()],
                )
            )
    return lines


def groups(links):
    """Compute connected components from (member, link) pairs.

    Return one row per member, describing its component: (member, smallest member, member count, link count).
    """
    neighbours = defaultdict(set)
    for member, link in links:
        neighbours["member", member] |= set() if link is None else {("link", link)}
        neighbours["link", link].add(("member", member))
    rows, visited = [], set()
    for start in [node for node in neighbours if node[0] == "member"]:
        component, frontier = set(), {start} - visited
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        visited |= component
        members = sorted(
            value for node_type, value in component if node_type == "member"
        )
        rows += [
            (member, members[0], len(members), len(component) - len(members))
            for member in members
        ]
    return rows


def lineage(reads, writes):
    """Return (node, direct upstream count, depth, source) rows from the sets of paths each node reads and writes."""
    upstream = {
        node: {
            other for other in reads if other != node and writes[other] & reads[node]
        }
        for node in reads
    }
    nearest_sources = {node: (0, node) for node in reads if not upstream[node]}

    def get_next_frontier():
        visited_parents = {
            node: parents & nearest_sources.keys()
            for node, parents in upstream.items()
            if node not in nearest_sources
        }
        return {
            node: min(nearest_sources[parent] for parent in parents)
            for node, parents in visited_parents.items()
            if parents
        }

    while frontier := get_next_frontier():
        nearest_sources |= {
            node: (depth + 1, source) for node, (depth, source) in frontier.items()
        }
    return [
        (node, len(upstream[node]), *nearest_sources.get(node, (None, None)))
        for node in reads
    ]


def is_within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] in (b[i + 1 :], b[i:]) or a[i:] == b[i + 1 :]
