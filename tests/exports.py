"""Builders for test exports. All people, IDs and malformed text are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from caremart.schemas import (
    EXPORTED_TABLES,
    CDC_TABLES,
    OPERATIONAL_TABLES,
    Field,
    TableSpec,
)


def write_rows(path: Path, spec: TableSpec, rows: list) -> None:
    """Write rows (dicts, or tuples in column order) to Parquet. Missing values are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def write_export(export_dir: Path, files: int = 1, **tables: list) -> str:
    """Write a full export with `files` part files per table. Omitted tables are empty."""
    for spec in EXPORTED_TABLES:
        rows = tables.get(spec.name, [])
        rows_per_file = -(-len(rows) // files)
        for part in range(files):
            path = export_dir / f"{spec.name}.parquet" / f"part-{part}.parquet"
            write_rows(
                path, spec, rows[part * rows_per_file : (part + 1) * rows_per_file]
            )
    return str(export_dir)


def rut_of(number: int) -> str:
    """Return a valid RUT for `number`, finding the modulo 11 check digit by brute force."""
    checksum = sum(
        int(digit) * (2 + i % 6) for i, digit in enumerate(str(number)[::-1])
    )
    (check_digit,) = (
        char for value, char in enumerate("0123456789K") if (checksum + value) % 11 == 0
    )
    return f"{number}-{check_digit}"


def small_clinic(linked: bool = True) -> dict[str, list]:
    """Return a hand-checkable dataset: four doctors and seven patients with one appointment each.

    If `linked` is false, the consultation records have a null patient foreign key.
    """
    doctors = {3: "Irma", 5: "Otto", 8: "Nilda", 9: "Ulises"}
    patients = {
        1: "Abel",
        2: "Berta",
        6: "Ciro",
        7: "Dora",
        10: "Elio",
        11: "Flor",
        12: "Gil",
    }
    specialties = ["Geriatría", "Nutrición", "Urología", "Hematología"]
    return {
        "persona": [
            (
                person_id,
                name,
                "Quilodrán",
                date(1980, 1, person_id),
                f"9000001{person_id:02d}",
            )
            for person_id, name in {**doctors, **patients}.items()
        ],
        "doctores": [
            (n + 1, specialties[n], person_id) for n, person_id in enumerate(doctors)
        ],
        "paciente": [
            (n, rut_of(30_000_000 + n), f"Sendero {n}", n, person_id)
            for n, person_id in enumerate(patients, 1)
        ],
        "ficha_consulta": [
            (n, name, "Quilodrán", f"Remedio {n}", None, None, n if linked else None)
            for n, name in enumerate(patients.values(), 1)
        ],
        "cita": [
            (1, 20240501, "Tos", "Atendida", 1, 1),
            (2, 20240502, "Mareo", "Pendiente", 1, 2),
            (3, 20240503, "Ardor", "Atendida", 3, 3),
            (4, 20240504, "Anemia", "Cancelada", 4, 4),
            (5, 20240415, "Olvidos", "Completada", 1, 5),
            (6, 20240610, "Dieta", "Atendida", 2, 6),
            (7, 20240705, "Control", "Completada", 3, 7),
        ],
        "facturas": [
            (n, amount, 20240500 + n, "pagada", doctor_id)
            for n, (doctor_id, amount) in enumerate(
                [
                    (1, 25000),
                    (1, 30000),
                    (2, 18000),
                    (2, 22000),
                    (3, 45000),
                    (3, 41000),
                    (4, 0),
                ],
                1,
            )
        ],
        "tratamientos": [
            (n, f"Pauta {n}", f"Remedio {n}", doctor_id)
            for n, doctor_id in enumerate([1, 2, 2, 3, 4, 1, 2, 3], 1)
        ],
        "tratamiento_medicamento": [
            (n, f"{n} mg", "al día", treatment_id)
            for n, treatment_id in enumerate([1, 2, 4, 5, 6, 7, 8], 1)
        ],
        "medicamentos": [
            (n, f"Remedio {n}", 20270101, 20240101, n, n) for n in range(1, 8)
        ],
    }


_ROW_COUNTS = {
    "persona": 90,
    "doctores": 12,
    "paciente": 80,
    "ficha_consulta": 150,
    "cita": 600,
}
_ROW_COUNTS |= {
    "facturas": 200,
    "tratamientos": 30,
    "tratamiento_medicamento": 40,
    "medicamentos": 400,
}
_EDGE_CASE_KEYS = [0, -7, 2**32 + 1, 2**45, 2**60 + 1]

_NAMES = [
    "Inés",
    "INES",
    "Ine\u0301s",
    "Muñoz",
    "munoz",
    "Munos",
    "Зоя",
    "𠮷田",
    " Eva\u2003",
]
_EDGE_CASE_NAMES = ["Ana María", "O'Neil", "Eva2", "", " ", "é" * 50, "𠮷" * 51]
_RUTS = [
    rut_of(n) for n in (*range(1_000_000, 1_000_060), *range(45_000_000, 45_000_060))
]
_RUTS += [rut.lower() for rut in _RUTS if rut.endswith("K")]
_EDGE_CASE_RUTS = [
    "\t1000005-k\n",
    "1.000.005-K",
    "1000005K",
    "1000005-3",
    "01000005-K",
    "1-9",
    "",
]
_EDGE_CASE_RUTS += ["１000005-K", "1000005–K"]
_PHONES = ["+56 9 0000-1111", "900001111", "\xa0900002222\x1f", "9" * 20]
_PHONES += [f"9000033{n:02d}" for n in range(20)]
_EDGE_CASE_PHONES = [
    "900000000",
    "56900001111",
    "90000111",
    "9" * 21,
    "9000\t01111",
    "sin",
    "",
]
_TEXTS = ["Tos seca", " TOS SECA\n", "Tós seca", "Mareo", "Olvidos hace 3 días"]
_EDGE_CASE_TEXTS = [
    "",
    "\u3000",
    'a,"b"\r\n\\c\r',
    "🤒" * 100,
    "x" * 250,
    "x" * 251 + " " * 40_000,
]
_STATUSES = ["atendida", "Atendida", "ATENDIDA", "pendiente", "Cancelada", "no_asistio"]
_EDGE_CASE_STATUSES = [
    "Atendida ",
    " PENDIENTE\t",
    "no_asistió",
    "Completada",
    "agendada",
    "",
]
_DATE_KEYS = [
    20231231,
    20240101,
    20240130,
    20240131,
    20240229,
    20240301,
    20240331,
    20240630,
    20240701,
]
_DATE_KEYS += [20241002, 20241101, 20241201, 20241231, 20250101]
_EDGE_CASE_DATE_KEYS = [
    0,
    -1,
    240115,
    9990101,
    20230229,
    20241301,
    20240100,
    99999999,
    2**31 - 1,
    -(2**31),
]
_EDGE_CASE_DATE_KEYS += [10000101, 15821010, 19000101, 99991231]
_DATE_STRINGS = ["2025-01-31", "2025/2/3", "1992-02/29", "1900-01-01", "2100/12/31"]
_EDGE_CASE_DATE_STRINGS = [
    "1899-12-31",
    "2101-01-01",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "20250131",
]
_EDGE_CASE_DATE_STRINGS += [
    "1991-02-29",
    " 2025-01-31",
    "2025-01-31\n",
    "2025-001-31",
    "2025-01-31T00",
    "",
]

# (typical values, edge cases) for each column, keyed by the first word of the column name.
_VALUES_BY_COLUMN = {
    "nombre": (_NAMES, _EDGE_CASE_NAMES),
    "apellido": (_NAMES, _EDGE_CASE_NAMES),
    "rut": (_RUTS, _EDGE_CASE_RUTS),
    "telefono": (_PHONES, _EDGE_CASE_PHONES),
    "especialidad": (
        ["Geriatría", "GERIATRIA", "Nutrición"],
        ["Geriatría ", "", "n" * 91],
    ),
    "estado": (_STATUSES, _EDGE_CASE_STATUSES),
    "monto": ([100, 2500, 40_000], [0, -2500, 2**40]),
    "duracion": ([10, 15, 32], [0, -5, 600]),
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate tables with nulls, duplicates, orphaned and 64-bit keys, and boundary values.

    Foreign keys are skewed: about a third of each column's values reference the same key.
    """
    rng = random.Random(seed)
    keys = {
        name: [*range(1, row_count), *_EDGE_CASE_KEYS]
        for name, row_count in _ROW_COUNTS.items()
    }

    def sample_value(typical: list, edge_cases: list) -> object:
        return rng.choice(rng.choices([typical, edge_cases, [None]], [80, 14, 6])[0])

    def sample_foreign_key(table: str) -> int | None:
        return (
            1
            if rng.random() < 1 / 3
            else sample_value(keys[table], [_ROW_COUNTS[table] + 3, -999])
        )

    def generate_value(field: Field) -> object:
        data_type = field.type.simpleString()
        if field.parent:
            return sample_foreign_key(field.parent)
        if field.is_day_key:
            return sample_value(_DATE_KEYS, _EDGE_CASE_DATE_KEYS)
        if data_type == "date":
            return sample_value(
                [date(2024, 1, 1), date(2024, 1, 30)],
                [date(1900, 1, 1), date(2150, 1, 1)],
            )
        if (field.name, data_type) == ("telefono", "int"):
            return sample_value([900001111, 900002222], [0, -5, 900000000])
        return sample_value(
            *_VALUES_BY_COLUMN.get(field.name.split("_")[0], (_TEXTS, _EDGE_CASE_TEXTS))
        )

    def generate_row(spec: TableSpec, key: int | None) -> dict:
        return {
            spec.key: key,
            **{field.name: generate_value(field) for field in spec.fields[1:]},
        }

    def sample_timestamp() -> datetime:
        """Return a time on or 1 microsecond past a half-hour boundary near a Chilean DST change."""
        half_hours = rng.choice([0, 48, 96, 144]) + rng.randrange(4)
        start = datetime(2024, 9, 6, 23, tzinfo=UTC)
        return start + timedelta(
            minutes=30 * half_hours, microseconds=rng.choice([0, 0, 1])
        )

    def generate_raw_key(key: int | None) -> str | None:
        edge_cases = [f"+{key}", f"{key}.0", "9" * 19, str(2**63 - 1), "１", ""]
        return sample_value([f"{key}", f" {key}\r", f"{'0' * 30}{key}"], edge_cases)

    def sample_sequence_numbers(count: int) -> list[int]:
        return rng.sample([*range(1, 40 * count, 37), *_EDGE_CASE_KEYS], count)

    tables = {
        spec.name: [generate_row(spec, key) for key in keys[spec.name]]
        for spec in OPERATIONAL_TABLES
    }
    tables["raw_patients"] = [
        (
            seq,
            rng.choice([sample_value(_RUTS, _EDGE_CASE_RUTS)] * 2 + ["1000005-k"]),
            sample_value(_NAMES, _EDGE_CASE_NAMES),
            sample_value(_NAMES, _EDGE_CASE_NAMES),
            sample_value(_DATE_STRINGS, _EDGE_CASE_DATE_STRINGS),
            sample_value(_PHONES, _EDGE_CASE_PHONES),
            sample_value(_TEXTS, _EDGE_CASE_TEXTS),
            sample_value(
                [sample_timestamp()], [datetime(1969, 12, 31, 23, 59, tzinfo=UTC)]
            ),
        )
        for seq in sample_sequence_numbers(400)
    ]
    tables["raw_appointments"] = [
        (
            seq,
            generate_raw_key(rng.randrange(570, 700)),
            generate_raw_key(sample_foreign_key("paciente")),
            generate_raw_key(sample_foreign_key("doctores")),
            sample_value(_DATE_STRINGS, _EDGE_CASE_DATE_STRINGS),
            sample_value(_STATUSES, _EDGE_CASE_STATUSES),
            sample_value(_TEXTS, _EDGE_CASE_TEXTS),
            sample_value([sample_timestamp()], [None]),
        )
        for seq in sample_sequence_numbers(400)
    ]

    change_log = []
    for change_id in sample_sequence_numbers(700):
        spec = rng.choice([*CDC_TABLES, *CDC_TABLES[:1] * 4])
        row_count = _ROW_COUNTS[spec.name]
        key = rng.choice(
            [
                sample_foreign_key(spec.name),
                rng.randrange(row_count, row_count + row_count // 4),
            ]
        )
        operation = rng.choice("IIIUUUUDDd")
        change_log.append(
            {
                **({spec.key: key} if operation == "D" else generate_row(spec, key)),
                "cambio_id": change_id,
                "ocurrido_en": sample_timestamp(),
                "tabla": sample_value(
                    [spec.name] * 9, [spec.name, "CITA", "medicamentos"]
                )
                or spec.name,
                "operacion": operation,
            }
        )
    change_log += rng.sample(change_log, 60)
    rng.shuffle(change_log)
    return {**tables, "cambios": change_log}
