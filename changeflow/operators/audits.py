"""Validate data lake rows against constraints that only the source database enforces."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import has_known_operation, is_delete, is_valid_change
from changeflow.functions.money import is_finite, is_invalid_amount
from changeflow.functions.rows import any_of, explode_structs
from changeflow.functions.text import all_not_null
from changeflow.operators.joins import flag_matches, lookup_join
from changeflow.operators.latest import get_current_rows
from changeflow.schema import Field, SourceTable, union_per_table
from changeflow.session import union_all
from changeflow.storage.scratch import sized


def _finding_struct(field: Field, **details: Column) -> Column:
    return F.struct(
        F.lit(field.name).alias("column_name"),
        *(value.alias(name) for name, value in details.items()),
    )


def _null_finding(**types: str) -> Column:
    """Return a typed null struct that preserves the output schema when a table has nothing to check."""
    fields = ", ".join(
        f"{name}: {data_type}"
        for name, data_type in {"column_name": "string", **types}.items()
    )
    return F.lit(None).cast(f"struct<{fields}>")


def _exceeds_max_length(field: Field) -> Column:
    return F.length(field.name) > field.max_length


def not_null_violations(rows: DataFrame, source: SourceTable) -> DataFrame:
    """Return one row for each null in a required column."""
    null_checks = {
        field: F.isnull(field.name) for field in source.fields if field.required
    }
    findings = [
        F.when(is_null, _finding_struct(field))
        for field, is_null in null_checks.items()
    ]
    return explode_structs(
        rows.filter(any_of(null_checks.values())),
        source.keys,
        findings or [_null_finding()],
    )


def domain_violations(rows: DataFrame, source: SourceTable) -> DataFrame:
    """Return one row for each string that is `too_long` and each amount that is `not_finite` or `out_of_range`."""
    conditions, findings = [], []
    for field in source.fields:
        value = F.col(field.name)
        if field.max_length:
            is_invalid = _exceeds_max_length(field)
            violation = F.lit("too_long")
            length = F.length(value)
        elif field.money:
            violation = F.when(is_finite(value), "out_of_range").otherwise("not_finite")
            is_invalid = is_invalid_amount(value)
            length = F.lit(None).cast("int")
        else:
            continue
        conditions.append(is_invalid)
        findings.append(
            F.when(
                is_invalid,
                _finding_struct(field, violation=violation, text_length=length),
            )
        )
    findings = findings or [_null_finding(violation="string", text_length="int")]
    return explode_structs(rows.filter(any_of(conditions)), source.keys, findings)


def primary_key_violations(rows: DataFrame, source: SourceTable) -> DataFrame:
    """Return null and duplicate keys with their counts of rows, distinct rows (`variants`) and files.

    Invalid keys are identified from the key columns alone; only their rows are compared in full.
    """
    keys = list(source.keys)
    invalid_keys = (
        rows.groupBy(*keys)
        .count()
        .filter((F.col("count") > 1) | ~all_not_null(keys))
        .select(*keys)
    )
    return (
        lookup_join(rows, sized(invalid_keys), keys, "left_semi", match_nulls=True)
        .groupBy(*keys)
        .agg(
            F.when(all_not_null(keys), "duplicate_key")
            .otherwise("null_key")
            .alias("violation"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*source.value_columns)).alias("variants"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def find_unique_violations(rows: DataFrame, source: SourceTable) -> DataFrame:
    """Return the values in unique columns that are shared by two or more distinct keys."""
    key = F.col(source.keys[0]) if len(source.keys) == 1 else F.struct(*source.keys)
    value_structs = [
        F.when(
            F.col(field.name).isNotNull(),
            _finding_struct(field, shared_value=F.col(field.name).cast("string")),
        )
        for field in source.fields
        if field.unique
    ]
    keyed_rows = rows.filter(all_not_null(source.keys)).withColumn("_key", key)
    return (
        explode_structs(
            keyed_rows,
            ["_key"],
            value_structs or [_null_finding(shared_value="string")],
        )
        .groupBy("column_name", "shared_value")
        .agg(
            F.count_distinct("_key").alias("id_count"),
            F.min("_key").alias("first_id"),
            F.max("_key").alias("last_id"),
            F.count("*").alias("row_count"),
        )
        .filter("id_count > 1")
    )


def find_foreign_key_violations(logs: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Return current rows with no current parent. `parent_seen` distinguishes deleted parents from missing ones.

    All foreign keys are checked in a single join on the parent column name and the value cast to a string.
    """
    sources = {source.name: source for source in logs}
    children = [
        source for source in logs if any(field.parent for field in source.fields)
    ]
    parents = sorted(
        {field.parent for source in children for field in source.fields if field.parent}
    )
    current_refs = union_per_table(
        children,
        lambda source: _explode_foreign_keys(
            get_current_rows(logs[source], source.keys), source
        ),
    )
    all_refs = union_per_table(
        children, lambda source: _explode_foreign_keys(logs[source], source)
    )
    parent_keys = union_all(
        _get_parent_key_values(logs[sources[table]], sources[table], column)
        for table, column in parents
    )
    return (
        lookup_join(
            current_refs, parent_keys, ["missing_value", "parent"], like=all_refs
        )
        .filter("is_current IS NOT TRUE")
        .withColumn("parent_seen", F.col("is_current").isNotNull())
        .drop("parent", "is_current")
    )


def _explode_foreign_keys(rows: DataFrame, source: SourceTable) -> DataFrame:
    """Return one row for each non-null foreign key in each input row."""

    def build_reference(field: Field) -> Column:
        value = F.col(field.name)
        reference = _finding_struct(
            field,
            missing_value=value.cast("string"),
            parent=F.lit(".".join(field.parent)),
        )
        return F.when(value.isNotNull(), reference)

    return explode_structs(
        rows,
        source.keys,
        (build_reference(field) for field in source.fields if field.parent),
    )


def _get_parent_key_values(
    changes: DataFrame, source: SourceTable, column: str
) -> DataFrame:
    """Return every historical value of `column` and whether it appears in a current row."""
    historical = changes.filter(is_valid_change(source.keys)).select(
        column, F.lit(False).alias("is_current")
    )
    current = get_current_rows(changes, source.keys).select(
        column, F.lit(True).alias("is_current")
    )
    values = (
        historical.unionByName(current)
        .groupBy(column)
        .agg(F.max("is_current").alias("is_current"))
    )
    return values.select(
        F.lit(f"{source.name}.{column}").alias("parent"),
        F.col(column).cast("string").alias("missing_value"),
        "is_current",
    )


def summarize_constraints(tables: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Return one row per constraint on the stored `tables`, with the number of rows that violate it.

    Every row with a duplicate key or unique value is counted. A foreign key is checked only if its parent is in
    `tables`.
    """
    tables_by_name = {source.name: rows for source, rows in tables.items()}

    def build_result(rule: str, column: str, violations: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            violations.alias("violations"),
        )

    def sum_violations(rule: str, column: str, groups: DataFrame) -> DataFrame:
        return groups.agg(
            build_result(rule, column, F.zeroifnull(F.sum("_rows"))).alias("result")
        ).select("result.*")

    def run_checks(source: SourceTable) -> Iterator[DataFrame]:
        rows = tables[source]
        row_count = F.count("*").alias("_rows")
        if counts := [
            build_result(rule, name, F.count_if(is_invalid))
            for rule, name, is_invalid in _get_row_constraints(source)
        ]:
            yield rows.agg(F.array(*counts).alias("results")).select(
                F.inline("results")
            )
        key_counts = rows.groupBy(*source.keys).agg(row_count)
        yield sum_violations(
            "primary_key",
            ",".join(source.keys),
            key_counts.filter((F.col("_rows") > 1) | ~all_not_null(source.keys)),
        )
        for field in source.fields:
            value_counts = (
                rows.filter(F.isnotnull(field.name))
                .groupBy(F.col(field.name).alias("value"))
                .agg(row_count)
            )
            if field.unique:
                yield sum_violations(
                    "unique", field.name, value_counts.filter("_rows > 1")
                )
            if field.parent and field.parent[0] in tables_by_name:
                parent_keys = (
                    tables_by_name[field.parent[0]]
                    .select(F.col(field.parent[1]).alias("value"))
                    .distinct()
                )
                yield sum_violations(
                    "foreign_key",
                    field.name,
                    value_counts.join(parent_keys, "value", "left_anti"),
                )

    return union_per_table(tables, lambda source: union_all(run_checks(source)))


def _get_row_constraints(source: SourceTable) -> Iterator[tuple[str, str, Column]]:
    """Yield the rule, column name and violation condition of each row-level constraint."""
    for field in source.fields:
        if field.required:
            yield "not_null", field.name, F.isnull(field.name)
        if field.money:
            yield "money", field.name, is_invalid_amount(F.col(field.name))
        if field.max_length:
            yield "max_length", field.name, _exceeds_max_length(field)


def validate_changes(
    changes: DataFrame, source: SourceTable, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `reject_reason`: the first constraint that a change violates, or null.

    `parents` maps a reject reason to the allowed values of a foreign key, in a column named after that key. Deletes
    only need valid metadata. Changes are joined to the unmatched keys, which are far fewer than the parent keys.
    """

    def violates(rule_name: str) -> Column:
        return any_of(
            is_invalid
            for rule, _, is_invalid in _get_row_constraints(source)
            if rule == rule_name
        )

    reason = (
        F.when(~all_not_null(source.keys), "no_id")
        .when(F.col("cdc_timestamp").isNull(), "no_timestamp")
        .when(~F.coalesce(has_known_operation(), F.lit(False)), "bad_operation")
        .when(is_delete(), None)
        .when(violates("not_null"), "missing_value")
        .when(violates("money"), "bad_amount")
        .when(violates("max_length"), "too_long")
    )
    flagged = changes
    for name, parent_keys in parents.items():
        referenced_keys = (
            changes.select(*parent_keys.columns)
            .filter(all_not_null(parent_keys.columns))
            .distinct()
        )
        unmatched_keys = sized(
            referenced_keys.join(
                parent_keys.distinct(), parent_keys.columns, "left_anti"
            )
        )
        flagged = flag_matches(flagged, unmatched_keys, f"_is_{name}")
        reason = reason.when(F.col(f"_is_{name}"), name)
    return flagged.select(*changes.columns, reason.alias("reject_reason"))
