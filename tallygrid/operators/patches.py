"""Row-based partial updates. A patch has a key, an ordering column and one column per field; null means unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.functions.sql import quoted
from tallygrid.operators.documents import OTHER_FIELDS, merge_maps


def last_set(field: str, order: str = "seq") -> Column:
    """Return an aggregate for a field's latest non-null value. Hot keys are partially aggregated before the shuffle."""
    return F.expr(
        f"max_by({quoted(field)}, nvl2({quoted(field)}, {quoted(order)}, NULL))"
    ).alias(field)


def get_rejection_reason(
    patches: DataFrame, fields: Sequence[str], order: str, target_schema: StructType
) -> Column:
    """Return a patch's rejection reason (``no_seq`` or ``wrong_type``), or null if it is valid for ``target_schema``."""
    reason = F.when(F.col(quoted(order)).isNull(), "no_seq")
    for field in patches.select(*map(quoted, fields)).schema:
        if (
            field.name in target_schema.names
            and field.dataType != target_schema[field.name].dataType
        ):
            value = F.col(quoted(field.name))
            reason = reason.when(
                value.isNotNull()
                & value.try_cast(target_schema[field.name].dataType).isNull(),
                "wrong_type",
            )
    return reason


def compact_patches(
    patches: DataFrame, id_col: Column, fields: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return ``(id, patch)`` per key, where ``patch`` is a struct of each field's latest non-null value."""
    return patches.groupBy(id_col).agg(
        F.struct(*(last_set(name, order) for name in fields)).alias("patch")
    )


def apply_compacted_patches(
    records: DataFrame, compacted: DataFrame, id_col: Column
) -> DataFrame:
    """Apply the output of :func:`compact_patches`, adding columns for new fields and preserving existing column types."""
    record = F.col("record")
    patch = F.col("patch")
    record_types = {field.name: field.dataType for field in records.schema}
    target_types = {
        field.name: record_types.get(field.name, field.dataType)
        for field in compacted.schema["patch"].dataType
    }
    output_cols = {name: record[name] for name in record_types}
    if OTHER_FIELDS in record_types:
        # Store new fields in the map instead of adding columns, since unpatched records may already have them there.
        new_fields = [name for name in target_types if name not in record_types]
        entries = F.create_map(
            *(
                expr
                for name in new_fields
                for expr in (F.lit(name), patch[name].cast("string"))
            )
        )
        changes = F.map_filter(
            entries.cast("map<string,string>"), lambda _, value: value.isNotNull()
        )
        output_cols[OTHER_FIELDS] = merge_maps(record[OTHER_FIELDS], changes)
        target_types = {
            name: data_type
            for name, data_type in target_types.items()
            if name in record_types
        }
    for name, data_type in target_types.items():
        output_cols[name] = F.coalesce(
            patch[name].cast(data_type), output_cols.get(name, F.lit(None))
        )
    joined = records.select(id_col, F.struct("*").alias("record")).join(
        compacted, "id", "left"
    )
    return joined.select(*(expr.alias(name) for name, expr in output_cols.items()))
