from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType

from caremart.operators import constraints
from caremart.operators.conform import conform, find_invalid_values
from caremart.operators.frames import create_dataframe
from caremart.schemas import (
    APPOINTMENTS,
    OPERATIONAL_TABLES,
    OPERATIONAL_FACTS,
    PERSONS,
    Field,
    TableSpec,
)
from tests.compare import sorted_rows

PARENT = TableSpec("parent", (Field("parent_id", LongType()),))
CHILD = TableSpec(
    "child",
    (
        Field("id", LongType()),
        Field("owner", IntegerType(), parent="parent", required=True),
        Field("colour", StringType(), domain=("red", "blue")),
    ),
)


@pytest.fixture
def faulty(spark):
    child_rows = [
        (1, 1, "red"),
        (2, 9, None),
        (3, 9, "Red"),
        (4, None, "blue"),
        (5, 2, "blue"),
    ]
    return {
        "parent": create_dataframe(spark, [(1,), (2,), (2,), (None,)], PARENT.schema),
        "child": create_dataframe(spark, child_rows, CHILD.schema),
    }


def test_counts_and_lists_violations_for_each_constraint_type(faulty):
    results = {}
    for rule, rows_checked, count in constraints.check(
        faulty, constraints.declared([PARENT, CHILD])
    ):
        keys = [row[0] for row in sorted_rows(constraints.violating_rows(faulty, rule))]
        assert len(keys) == count
        results[rule.table.name, rule.kind] = (rows_checked, keys)
    assert results == {
        ("parent", "primary_key"): (4, [None, 2, 2]),
        ("child", "primary_key"): (5, []),
        ("child", "foreign_key"): (5, [2, 3]),
        ("child", "required"): (5, [4]),
        ("child", "domain"): (5, [3]),
    }


def test_enforce_error_names_violated_constraint(faulty):
    constraints.enforce(faulty, [constraints.primary_key(CHILD)])
    with pytest.raises(
        constraints.IntegrityError, match="2 rows break the foreign_key on child"
    ):
        constraints.enforce(faulty, constraints.declared([PARENT, CHILD]))


def test_casts_numbers_to_dates_and_strings_and_reports_invalid_values(spark):
    # Synthetic records with the date of birth and phone number stored as integers.
    schema = "id_persona int, nombre string, fecha_nacimiento int, telefono int"
    people = [(1, "𠮷" * 50, 19800102, 900001111), (2, "n" * 51, 19801332, None)]
    df = create_dataframe(spark, people, schema)
    assert sorted_rows(conform(df, PERSONS)) == [
        (1, "𠮷" * 50, date(1980, 1, 2), "900001111"),
        (2, None, None, None),
    ]
    assert sorted_rows(find_invalid_values(df, PERSONS)) == [
        ("persona", 2, "fecha_nacimiento", "impossible_date", "19801332"),
        ("persona", 2, "nombre", "too_long", "n" * 51),
    ]
    assert find_invalid_values(conform(df, PERSONS), PERSONS).isEmpty()


def test_decimal_overflow_becomes_null(spark):
    df = create_dataframe(
        spark, [(1, 10**8 - 1), (2, 10**8)], "cita_id bigint, costo bigint"
    )
    assert sorted_rows(conform(df, OPERATIONAL_FACTS)) == [
        (1, Decimal(10**8 - 1)),
        (2, None),
    ]
    assert [
        row[1:4] for row in sorted_rows(find_invalid_values(df, OPERATIONAL_FACTS))
    ] == [(2, "costo", "wrong_type")]


def test_find_invalid_values_is_empty_when_no_columns_need_validation(spark):
    assert find_invalid_values(
        create_dataframe(spark, [(1,)], "id_cita bigint"), APPOINTMENTS
    ).isEmpty()


def test_schemas_declare_max_lengths_day_keys_and_foreign_keys():
    def get_constraint(field):
        return "day" if field.is_day_key else field.max_length or field.parent

    assert {
        spec.name: [*filter(None, map(get_constraint, spec.fields))]
        for spec in OPERATIONAL_TABLES
    } == {
        "persona": [50, 50, 20],
        "doctores": [90, "persona"],
        "paciente": [12, 100, "cita", "persona"],
        "ficha_consulta": [20, 30, 100, "day", "paciente"],
        "cita": ["day", 250, 100, "doctores", "ficha_consulta"],
        "facturas": ["day", 200, "doctores"],
        "tratamientos": [250, 80, "doctores"],
        "tratamiento_medicamento": [70, 80, "tratamientos"],
        "medicamentos": [70, "day", "day", "ficha_consulta", "tratamiento_medicamento"],
    }
