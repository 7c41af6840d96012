"""Generate a small, adversarial version of every table. All data, including the corrupted text, is synthetic.

Each table is skewed, with about a third of its rows on one hot key, and has values at and around every boundary.
"""

import base64
import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.helpers import create_arrow_table
from tillworks.sources.tables import FILES_SCHEMA, SCHEMAS

# European daylight saving time starts within a few hours after this timestamp.
START = datetime(2025, 3, 30, 0, 30)
NAN = float("nan")
CUSTOMER_IDS = [None, 2**40, -1, *range(1, 16)]
TEXTS = [
    *[
        None,
        "",
        " ",
        "Pelota",
        "pelota",
        " Red ",
        'a,"b"',
        "dos\nlíneas",
        "cr\ronly",
        "c\\",
        "a:b",
    ],
    *["😀", "\uffee", "Ñ" * 300],
]
AMOUNTS = [
    *[None, NAN, 0.0, -0.0, -5.0, 0.0005, 49.99, 50.0, 50.005, 50.01],
    *[99.99, 100.0, 100.01, 111.11, 111.12, 250.0, 1.25e7],
]
NAMES = [
    *[
        "Cierre Diario",
        "CIERRE DIARIO",
        "Cierre Diaro",
        "cierre diario ",
        "Carga_AÑO fiscal",
        "exporta año 9",
    ],
    *["CAMPAÑA 10%", "campana", "Respaldo Nocturno", "Limpieza Semanal"],
    *[" ", "a", "b", "ab", "ba", "😀", "😀x", 'con "comillas"\\', "ñ" * 200],
    *[f"tarea {n}" for n in range(25)],
]

EDGE_CASE_CSV = [
    "",
    "id,nombre,edad",
    '\ufeff\r\n"id","nombre",edad\r\n1,"a\r\nb",3\r\n\r\n2,"NA","4"',
    "id,nombre\n1,a\n",
    "ID,nombre,edad\n1,a,2\n",
    "id,nombre,edad,\n1,a,2\n",
    'id,nombre,edad\n1,"never closed,3\n',
    'id,nombre,edad\n1,stray"quote,3\n',
    'id,nombre,edad\n1,"a"b,3\n',
    'id,nombre,edad\n""\n,,\n,,,\n \n3\n3,x\n3,x,1,\n4,"""",007\n4,c\\,-0\n5,"c\\",5\n5, NA,na\n',
    "id,nombre,edad\n+1,a,1\n 1,a,1\n1.0,a,1\n٣,a,1\n"
    + "".join(f"{n},a,1\n" for n in (2**63 - 1, 2**63, -(2**63))),
    'id,nombre,edad\n"6\n",a,1\n6,"' + 'x""' * 30_000 + '",1\n',
]
EDGE_CASE_SALES_JSON = [
    *["", "[]", " [ ] ", "{}", "null", "[1,]", "[{}] x", "[{}][{}]", "[{}],[5]]"],
    *[
        "[{'monto': 60}]",
        '[{"monto": NaN}]',
        "\ufeff[]",
        '[{"cliente_id": 1, "monto": 60}',
    ],
    '[null, 3, "x", [], {}, [{"monto": 60}], {"Monto": "x"}, {"nota": {"monto": "x"}}]',
    """[{"cliente_id": 1.0}, {"cliente_id": 1e0}, {"cliente_id": "1"}, {"cliente_id": true},
        {"cliente_id": 9223372036854775808}]""",
    """[{"producto": 5}, {"producto": {}}, {"monto": "60"}, {"monto": false}, {"monto": 6e1},
        {"monto": 123456789012345678901}]""",
    """[{"cliente_id": 1, "monto": "x", "monto": 70, "producto": "\\u00f1\\ud83d\\ude00"},
        {"monto": 0.1234567890123456789}]""",
]
EDGE_CASE_JSON_OBJECTS = [
    *[
        "",
        "{}",
        "[]",
        '[{"name": "a"}]',
        '{"name": "a",}',
        '{"name": "a"} x',
        '{"name": "a"}{}',
        "{'name': 'a'}",
    ],
    *[
        '{"name": "a"',
        '{"name": 5}',
        '{"name": null}',
        '{"name": ""}',
        '{"Name": "a"}',
        '{"name": "a", "x": NaN}',
    ],
    '\ufeff\ufeff{"name": "a"}',
    '{"a": 1.0, "b": "2", "ab": true, "ba": 9223372036854775808, "": 9223372036854775807, "😀": {"a": 1}, " ": -4}',
]
PARAMETER_FILES = {
    "base.yaml": "umbral_monto: 0\nreporte_nombre: '_informe [1]: ñ.csv'\n",
    "a/../b.yaml": "umbral_monto: 100\n",
    "same_name.yaml": "umbral_monto: -1.5\notra: 1\n",
    "none_kept.yaml": "umbral_monto: 1.0e+12\n",
    "bool.yaml": "umbral_monto: true\n",
    "nan.yaml": "umbral_monto: .nan\n",
    "inf.yaml": "umbral_monto: .inf\n",
    "quoted.yaml": "umbral_monto: '50'\n",
    "number_name.yaml": "reporte_nombre: 7\n",
    "backslash.yaml": "reporte_nombre: a\\b\n",
    "list.yaml": "- 1\n",
    "broken.yaml": "a: [\n",
}
OUTPUT_BODIES = [
    *[
        None,
        '{"error": "cut 1',
        '{"error": 5}',
        '{"error": "fallo 12 de 3"}',
        '{"error": "fallo 4 de 56"}',
    ],
    *["😀" * 2000, "😀" * 2001],
]
LOG_FRAGMENTS = [
    *[
        "t WARN m: 12 Valores vacíos\n".encode(),
        b"t ERROR a:b: no existe 7: x\r\n",
        b"t WARN m: \n",
    ],
    *[b" WARN m: x\n", b"t WARN  m: x\n", b"t INFO m: ok\n", b"\n", b"\r", b"\r\r\n"],
    *[
        "😀ñ\ufffd\u2028".encode(),
        b"\xf1",
        b"\xf0\x9f",
        b"\x80" * 5,
        b"\xed\xa0\x80",
        b"x" * 90,
    ],
]
EMPTY_OR_INVALID_BASE64 = [None, "", "YQ", "YQ==\n", "Y Q=", "====", "YQ==YQ==", "ñQ="]


class SkewedRandom(random.Random):
    """Random generator for skewed data, where one hot value is overrepresented."""

    def hot(self, hot_value, candidates):
        return hot_value if self.random() < 1 / 3 else self.choice(candidates)

    def with_copies(self, rows):
        """Return the rows in random order, with a fifth of them duplicated and many duplicates of the first row."""
        rows = rows + self.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def folder(self, get_extension, contents):
        return [
            (f"{self.choice('aZñ😀')}{n:03d}{get_extension()}", content)
            for n, content in enumerate(contents)
        ]

    def day(self):
        return self.choice(
            [None, *[START + timedelta(days=n) for n in range(-30, 30, 9)]]
        )

    def job_name(self):
        return self.hot("Cierre Diario", NAMES)

    def job_id(self):
        return self.hot(7, [-3, 2**62, *range(1, 60)])


def generate_sale(rng, pos):
    sale_fields = (
        rng.hot(7, CUSTOMER_IDS),
        rng.hot("Pelota", TEXTS),
        rng.choice(AMOUNTS),
        rng.day(),
    )
    return *sale_fields, rng.hot(30, range(-20, 200, 10)), pos


def generate_customer(rng):
    return (
        rng.hot(3, CUSTOMER_IDS[:-4]),
        rng.choice(TEXTS),
        rng.choice([None, -1, 0, 9, 10, 999]),
        rng.day(),
    )


def generate_customer_file(rng):
    def generate_record():
        customer_id = rng.hot(7, ["NA", *range(5, 22)])
        name = rng.choice(["Ana", "a,b", ""])
        age = rng.choice(["", 9, "x"])
        return f'{customer_id},"{name}",{age}'

    records = [generate_record() for _ in range(8)]
    return rng.choice(["\n", "\r\n"]).join(["id,nombre,edad", *records])


def generate_sales_file(rng):
    def generate_record():
        return {
            "monto": rng.choice(AMOUNTS[2:]),
            "cliente_id": rng.hot(7, CUSTOMER_IDS),
            "producto": rng.choice(TEXTS),
        }

    return json.dumps([generate_record() for _ in range(15)])


def generate_listing_entry(rng):
    job_settings = rng.choice(
        [
            None,
            {"name": None},
            {"name": ""},
            {"name": rng.job_name()},
            {"name": rng.job_name()},
        ]
    )
    job_id = rng.choice([0, None, *[rng.job_id()] * 6])
    name = rng.choice([None, "", rng.job_name()])
    return rng.choice(
        [None, *[{"job_id": job_id, "name": name, "settings": job_settings}] * 9]
    )


def generate_listing_page(rng, page):
    """Generate a job listing page. The first 40 form a pagination chain; the rest have dangling, duplicate or cyclic tokens."""
    token = rng.choice([None, "", "lost", f"t{page + 1}", f"t{page + 2}", "t3", "t3"])
    next_token = rng.choice([None, "", f"t{page + 1}", "t5"])
    if page < 40:
        token = f"t{page}" if page else None
        next_token = f"t{page + 1}"
    jobs = rng.choice(
        [None, [], *[[generate_listing_entry(rng) for _ in range(3)]] * 2]
    )
    return page * 3, token, jobs, next_token, rng.choice([None, True, False])


def generate_spec_file(rng):
    def generate_task(parameters):
        timeout = rng.choice([0, 5, 1.5, "5"])
        return {
            "task_key": "",
            "timeout_seconds": timeout,
            "notebook_task": {"base_parameters": parameters},
        }

    paths = ["", None, 5, *[f"p{n}" for n in range(40)]]
    io_params = [
        {"input_path": rng.hot("p0", paths), "output_path": rng.choice(paths)}
        for _ in range(rng.randrange(3))
    ]
    tasks = [generate_task(parameters) for parameters in io_params]
    tasks = rng.choice(
        [
            *[tasks] * 6,
            [None, 4, {"notebook_task": "x"}, *tasks],
            {"task_key": "x"},
            "[{}]",
        ]
    )
    name = rng.job_name() + rng.choice(["", "", "", "s"])
    spec = {
        "name": name,
        "tasks": tasks,
        "max_concurrent_runs": rng.choice([1, 1, 3, "1", None]),
    }
    return rng.choice(["", "", "\ufeff"]) + json.dumps(
        spec, ensure_ascii=rng.random() < 0.5
    )


def generate_mapping_file(rng):
    entries = [
        f"{json.dumps(rng.job_name())}: {rng.choice(['null', 0, *[rng.job_id()] * 8])}"
        for _ in range(3)
    ]
    return "{" + ",".join(entries) + "}"


def generate_run_start(rng):
    return START + timedelta(
        days=rng.choice([-40, -30, -28, 0, 0]), seconds=rng.choice([0, 10, 600, 3600])
    )


def generate_poll(rng, start_times, seq):
    run_id = rng.hot(7, range(85))
    log_target = rng.choice(
        [
            None,
            {"destination": "", "path": "x//"},
            {"destination": "/", "path": "y"},
            {"path": None},
        ]
    )
    life_cycle_state = rng.choice(
        [
            None,
            "terminated",
            "PENDING",
            "RUNNING",
            "RUNNING",
            "TERMINATED",
            "TERMINATED",
        ]
    )
    result_state = rng.choice(
        [None, "SUCCESS", "SUCCESS", "FAILED", "SUCCESS_WITH_FAILURES"]
    )
    cluster_ids = [f"c{n}" for n in range(1, 9)] + [f"own{run_id}"] * 20
    return (
        run_id,
        seq,
        start_times[run_id]
        + timedelta(seconds=rng.choice([0, 0, 0, 10.25, 600, 3600, 7200, 7200.000001])),
        rng.choice(
            [
                None,
                *[{"life_cycle_state": life_cycle_state, "result_state": result_state}]
                * 9,
            ]
        ),
        rng.choice([None, f"page {seq}"]),
        rng.choice(
            [None, {"cluster_id": ""}, {"cluster_id": rng.hot("c0", cluster_ids)}]
        ),
        rng.choice(
            [
                None,
                {
                    "new_cluster": {
                        "cluster_log_conf": {
                            rng.choice(["dbfs", "s3", "volumes"]): log_target
                        }
                    }
                },
            ]
        ),
    )


def generate_log_chunks(rng, start_times, cluster_id, stream, n_fragments):
    """Generate a log split at random byte offsets, with large gaps in seq and timestamps near run boundaries."""
    data = b"".join(rng.choices(LOG_FRAGMENTS, k=n_fragments))
    seq = -5
    chunks = []
    while data:
        size = rng.choice([1, 1, 2, 7, 60])
        seq = seq + rng.choice([1, 1, 10**12])
        ts = rng.choice(start_times) + timedelta(
            seconds=rng.choice([-0.000001, 0, 10, 20.25, 20.250001, 610])
        )
        if rng.random() < 0.1:
            chunks.append(
                (cluster_id, stream, seq, ts, rng.choice(EMPTY_OR_INVALID_BASE64))
            )
        else:
            chunks.append(
                (cluster_id, stream, seq, ts, base64.b64encode(data[:size]).decode())
            )
            data = data[size:]
    return chunks


def tables(seed=0):
    """Generate the rows for every table, keyed by table name."""
    rng = SkewedRandom(seed)
    sales = [generate_sale(rng, pos) for pos in range(400)]
    sales[0] = (7, "Pelota", 120.0, START, 30, 0)
    customers = [
        (7, "Mostrador", 30, START),
        (None, "Nadie", 20, None),
        *[generate_customer(rng) for _ in range(30)],
    ]
    mappings = rng.folder(
        lambda: ".json",
        [generate_mapping_file(rng) for _ in range(30)] + EDGE_CASE_JSON_OBJECTS,
    )
    start_times = [generate_run_start(rng) for _ in range(90)]
    launches = [
        (
            run_id,
            rng.job_id(),
            rng.job_name(),
            rng.hot(mappings[0][0], [None, *dict(mappings)]),
            start_times[run_id],
        )
        for run_id in range(5, 90)
    ]
    chunks = generate_log_chunks(rng, start_times, "c0", "stderr", 200)
    for n in range(1, 7):
        chunks += generate_log_chunks(
            rng, start_times, f"c{n}", "stdout", 25
        ) + generate_log_chunks(rng, start_times, f"c{n}", "stderr", 25)
    last_page = (
        999,
        None,
        [{"job_id": 8, "name": "😀"}, {"job_id": 9, "name": "CAMPAÑA 10%"}],
        None,
        False,
    )

    def choose_spec_extension():
        return rng.choice([".JSON", ".json.bak", *[".json"] * 20])

    return {
        "ventas": rng.with_copies(sales),
        "clientes": rng.with_copies(customers),
        "ventas_files": rng.folder(
            lambda: ".json",
            [generate_sales_file(rng) for _ in range(6)] + EDGE_CASE_SALES_JSON,
        ),
        "clientes_files": rng.folder(
            lambda: ".csv",
            [generate_customer_file(rng) for _ in range(6)] + EDGE_CASE_CSV,
        ),
        "param_files": list(PARAMETER_FILES.items()),
        "spec_files": rng.folder(
            choose_spec_extension,
            [generate_spec_file(rng) for _ in range(90)] + EDGE_CASE_JSON_OBJECTS,
        ),
        "listing_pages": rng.with_copies(
            [generate_listing_page(rng, n) for n in range(70)] + [last_page]
        ),
        "mapping_files": mappings,
        "run_launches": launches,
        "run_polls": rng.with_copies(
            [generate_poll(rng, start_times, seq) for seq in range(600)]
        ),
        "run_outputs": rng.with_copies(
            [
                (run_id, rng.choice(OUTPUT_BODIES))
                for run_id in rng.sample(range(100), 70)
            ]
        ),
        "log_chunks": rng.with_copies([*chunks, ("silent", "stdout", 0, START, None)]),
    }


def write_part(rows, data_dir, table, part):
    """Atomically add a Parquet file to a table so that a running stream never reads a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_unfinished"
    pq.write_table(
        create_arrow_table(rows, SCHEMAS.get(table, FILES_SCHEMA)), temp_path
    )
    temp_path.rename(table_dir / f"{part}.parquet")


def write_tables(rows_by_table, data_dir, n_parts=3):
    for table, rows in rows_by_table.items():
        for part in range(n_parts):
            write_part(rows[part::n_parts], data_dir, table, part)
    return str(data_dir)
