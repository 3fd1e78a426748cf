"""Validate primary key, foreign key, not-null and domain constraints."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from caremart.operators.frames import total, union_all
from caremart.operators.joins import absent, existence_flag, lookup
from caremart.schemas import Field, Tables, TableSpec

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
REQUIRED = "required"
DOMAIN = "domain"


class Constraint(NamedTuple):
    kind: str
    table: TableSpec
    field: Field
    parent: TableSpec | None = None


class ConstraintResult(NamedTuple):
    """The number of rows checked and violations found for one constraint."""

    constraint: Constraint
    rows_checked: int
    violations: int

    def __str__(self) -> str:
        kind, table, field, _ = self.constraint
        return f"{self.violations} rows break the {kind} on {table.name}.{field.name}"


class IntegrityError(Exception):
    """Raised when tables about to be published violate their constraints."""

    def __init__(self, results: Sequence[ConstraintResult]):
        super().__init__("; ".join(map(str, results)))
        self.findings = results


def primary_key(spec: TableSpec) -> Constraint:
    return Constraint(PRIMARY_KEY, spec, spec.fields[0])


def declared(specs: Iterable[TableSpec]) -> list[Constraint]:
    """Return all constraints declared by `specs`, which must include every referenced parent."""
    specs_by_name = {spec.name: spec for spec in specs}
    constraints = []
    for spec in specs_by_name.values():
        constraints.append(primary_key(spec))
        for field in spec.fields:
            if field.parent:
                constraints.append(
                    Constraint(FOREIGN_KEY, spec, field, specs_by_name[field.parent])
                )
            if field.required:
                constraints.append(Constraint(REQUIRED, spec, field))
            if field.domain:
                constraints.append(Constraint(DOMAIN, spec, field))
    return constraints


def find_invalid_keys(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Return the null and duplicate values of a key column with their number of `occurrences`."""
    counts_df = df.groupBy(*within, key).agg(count("*").alias("occurrences"))
    return counts_df.filter(col(key).isNull() | (col("occurrences") > 1))


def violating_rows(tables: Tables, constraint: Constraint) -> DataFrame:
    """Return the full rows that violate a constraint."""
    kind, spec, field, parent = constraint
    df, value = tables[spec.name], col(field.name)
    if kind == PRIMARY_KEY:
        flagged_df = lookup(
            df,
            existence_flag(find_invalid_keys(df, field.name), field.name, "_repeated"),
        )
        violations_df = flagged_df.filter(value.isNull() | col("_repeated"))
    elif kind == FOREIGN_KEY:
        parent_keys_df = tables[parent.name].select(col(parent.key).alias(field.name))
        violations_df = lookup(
            df.filter(value.isNotNull()), absent(parent_keys_df, field.name)
        )
    else:
        violations_df = df.filter(_is_invalid_value(constraint))
    return violations_df.select(*df.columns)


def check(tables: Tables, constraints: Sequence[Constraint]) -> list[ConstraintResult]:
    """Count the violations of all constraints in one job, reading each constraint's column once.

    A primary key and its foreign keys are counted per distinct value before the shuffle, so a
    hot key produces one row per task and orphans are detected without a join. For each foreign
    key, `constraints` must therefore include the parent's primary key. Not-null and domain
    constraints are checked without a shuffle.
    """

    def build_result(
        constraint: Constraint, row_count: Column, is_violation: Column
    ) -> Column:
        return struct(
            lit(constraints.index(constraint)).alias("number"),
            total(row_count).alias("checked"),
            total(when(is_violation, row_count)).alias("broken"),
        )

    def check_values(constraint: Constraint) -> DataFrame:
        result = build_result(constraint, lit(1), _is_invalid_value(constraint))
        return tables[constraint.table.name].agg(array(result).alias("findings"))

    def check_keys(pk: Constraint) -> DataFrame:
        key_constraints = [pk, *(fk for fk in constraints if fk.parent == pk.table)]
        key_values_df = union_all(
            tables[key.table.name].selectExpr(
                f"{key.field.name} AS value", f"{i} AS user"
            )
            for i, key in enumerate(key_constraints)
        )
        counts = array(
            *(count_if(col("user") == i) for i in range(len(key_constraints)))
        )
        value, occurrences = col("value"), col("seen")
        is_invalid_pk = value.isNull() | (occurrences[0] > 1)
        is_orphan = value.isNotNull() & (occurrences[0] == 0)
        results = (
            build_result(key, occurrences[i], is_orphan if i else is_invalid_pk)
            for i, key in enumerate(key_constraints)
        )
        value_counts_df = key_values_df.groupBy("value").agg(counts.alias("seen"))
        return value_counts_df.agg(array(*results).alias("findings"))

    results_df = union_all(
        (
            check_keys(constraint)
            if constraint.kind == PRIMARY_KEY
            else check_values(constraint)
        )
        for constraint in constraints
        if constraint.kind != FOREIGN_KEY
    )
    rows = sorted(results_df.select(inline("findings")).collect())
    return [
        ConstraintResult(constraint, *row[1:])
        for constraint, row in zip(constraints, rows, strict=True)
    ]


def enforce(tables: Tables, constraints: Sequence[Constraint]) -> None:
    """Raise `IntegrityError` if the tables violate any of the constraints."""
    if failures := [
        result for result in check(tables, constraints) if result.violations
    ]:
        raise IntegrityError(failures)


def _is_invalid_value(constraint: Constraint) -> Column:
    value = col(constraint.field.name)
    return (
        value.isNull()
        if constraint.kind == REQUIRED
        else ~value.isin(*constraint.field.domain)
    )
