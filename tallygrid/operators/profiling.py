"""Value frequencies and other per-field statistics for document collections.

Values are compared exactly. Null means the field is missing; the empty string counts as a value.
All fields are profiled in one scan, and counts are partially aggregated before the shuffle, so
frequent values cost no more than rare ones. Entries in the ``OTHER_FIELDS`` map column are treated
as regular fields, so results do not depend on which fields have their own columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import deterministic_uniform
from tallygrid.functions.sql import create_literal_df, literal, quoted
from tallygrid.functions.text import lower_case, normalize_spaces
from tallygrid.operators.documents import (
    OTHER_FIELDS,
    fields_to_map,
    count_rows,
    field_value_sql,
)
from tallygrid.operators.ordering import get_top_n_per_key, get_top_n
from tallygrid.operators.skew import (
    group_by_partition_bucket,
    lookup_join,
    materialize_unless_small,
    repartition_small_input,
)
from tallygrid.session import materialize

VALUE_COUNTS = "field string, val string, count bigint"
NUMBER = r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z"

# 2**15 registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def unpivot_fields(
    documents: DataFrame, fields: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*keep, field, val)`` row per document and field. ``val`` is a string, or null if missing."""
    fields = (
        [name for name in documents.columns if name not in keep]
        if fields is None
        else list(fields)
    )
    if not set(fields) <= set(_get_field_columns(documents)):
        return documents.select(
            *map(quoted, keep),
            F.explode(fields_to_map(documents.columns, fields)).alias("field", "val"),
        )
    dtypes = dict(documents.dtypes)
    string_cols = [
        quoted(name) if dtypes[name] == "string" else F.col(quoted(name)).cast("string")
        for name in fields
    ]
    return documents.unpivot(
        [quoted(name) for name in keep], string_cols, "field", "val"
    )


def _get_field_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != OTHER_FIELDS]


def explode_members(documents: DataFrame, map_col: str = "body") -> DataFrame:
    """Explode schemaless documents stored as maps into one ``(field, val)`` row per member."""
    return documents.selectExpr(f"explode({quoted(map_col)}) AS (field, val)")


def count_values(values: DataFrame, min_count: int = 1) -> DataFrame:
    counts = values.filter("val IS NOT NULL").groupBy(*values.columns).count()
    return counts.filter(f"count >= {min_count}") if min_count > 1 else counts


def value_counts(documents: DataFrame, field: str) -> DataFrame:
    """Return ``(field, val, count)`` for each value of one field, including values that occur only once."""
    return count_values(unpivot_fields(documents, [field]))


def profile(
    documents: DataFrame, fields: Sequence[str] | None = None, min_count: int = 2
) -> DataFrame:
    """Return ``(field, val, count)`` for each field's values that occur at least ``min_count`` times."""
    return count_values(unpivot_fields(documents, fields), min_count)


def get_top_values(counts: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent values across all fields of a profile."""
    return get_top_n(counts, [F.desc("count"), "field", "val"], count)


def top_values_by_field(documents: DataFrame, count: int = 10) -> DataFrame:
    """Return each field's most frequent repeated values, with their share of the documents that have the field."""
    top_values = get_top_n_per_key(
        profile(documents), ["field"], [F.desc("count"), "val"], count
    )
    field_totals = materialize_unless_small(
        unpivot_fields(documents).groupBy("field").agg(F.expr("count(val) AS present"))
    )
    with_totals = lookup_join(top_values, field_totals, ["field"], costly=True)
    return with_totals.selectExpr(
        "field", "position", "val", "count", "count / present AS share"
    )


def _pad_with_all_fields(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add a null placeholder row per field column so summaries list every field, even for an empty collection."""
    placeholders = create_literal_df(
        rows.sparkSession,
        ({"field": name} for name in _get_field_columns(documents)),
        "field string",
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)


def summarize_fields(documents: DataFrame) -> DataFrame:
    """Return each field's completeness, cardinality and maximum length, and whether it is a candidate key."""
    counts = unpivot_fields(documents).groupBy("field", "val").count()
    summary = (
        _pad_with_all_fields(counts, documents)
        .groupBy("field")
        .agg(
            F.expr("sum(nvl2(val, count, 0)) AS present_docs"),
            F.expr("sum(IF(val = '', count, 0)) AS empty_docs"),
            F.expr("count(val) AS distinct_values"),
            F.expr("count_if(val IS NOT NULL AND count = 1) AS single_values"),
            F.expr("bigint(max(length(val))) AS max_length"),
        )
    )
    absent_docs = (count_rows(documents).scalar() - F.col("present_docs")).alias(
        "absent_docs"
    )
    summary = summary.select(
        "field",
        absent_docs,
        "empty_docs",
        "distinct_values",
        "single_values",
        "max_length",
    )
    return summary.selectExpr(
        "*",
        "absent_docs = 0 AND empty_docs = 0 AND single_values = distinct_values AS is_key",
    )


def summarize_numbers(documents: DataFrame) -> DataFrame:
    """Count each field's plain decimal and other non-empty values, and compute the numeric min, max and mean."""
    numeric_value = F.when(
        F.col("val").rlike(NUMBER), F.expr("try_cast(val AS double)")
    )
    values = (
        unpivot_fields(documents)
        .filter("val != ''")
        .withColumn("number", numeric_value)
    )
    return (
        _pad_with_all_fields(values, documents)
        .groupBy("field")
        .agg(
            F.expr("count(number) AS numeric_count"),
            F.expr("count(val) - count(number) AS other_count"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr("avg(number) AS mean_value"),
        )
    )


def profile_segments(documents: DataFrame, segment_field: str) -> DataFrame:
    """Return repeated values per segment, with their ``share`` of the segment and ``lift`` over their overall share."""
    segmented = documents.selectExpr(
        "*", f"{field_value_sql(documents.columns, segment_field)} AS _segment"
    )
    values = unpivot_fields(
        segmented.filter("_segment IS NOT NULL"), keep=["_segment"]
    ).filter(F.col("field") != segment_field)
    counts = materialize(count_values(values))
    segment_totals = materialize_unless_small(
        counts.groupBy("_segment", "field").agg(F.expr("sum(count) AS in_segment"))
    )
    value_totals = (
        counts.groupBy("field", "val")
        .agg(F.expr("sum(count) AS overall"))
        .filter("overall > 1")
    )
    repeated_values = lookup_join(
        counts.filter("count > 1"), segment_totals, ["_segment", "field"]
    )
    field_totals = segment_totals.groupBy("field").agg(
        F.expr("sum(in_segment) AS present")
    )
    joined = lookup_join(
        lookup_join(repeated_values, value_totals, ["field", "val"]),
        field_totals,
        ["field"],
        costly=True,
    )
    return joined.selectExpr(
        f"_segment AS {quoted(segment_field)}",
        "field",
        "val",
        "count",
        "count / in_segment AS share",
        "(count / in_segment) / (overall / present) AS lift",
    )


def _compact_key_sql(value_sql: str) -> str:
    """Return SQL that encodes a value as its raw bytes, or as its SHA-256 hash if it exceeds 32 bytes.

    Hashes are prefixed with one extra byte so they cannot collide with an unhashed value.
    """
    string_sql = f"string({value_sql})"
    return f"IF(octet_length({string_sql}) > 32, concat(X'00', unhex(sha2({string_sql}, 256))), binary({string_sql}))"


def compute_field_dependencies(
    documents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute the functional dependency strength for each ordered pair of fields.

    Strength is the share of documents with both fields in which the first field's value predicts the second's.
    Each unordered pair is counted once and reused for both directions. A value is shuffled for every pair
    that includes its field, so long values are hashed first.
    """
    field_indices = range(len(fields))
    key_exprs = (
        f"{_compact_key_sql(field_value_sql(documents.columns, name))} AS _{n}"
        for n, name in enumerate(fields)
    )
    values = repartition_small_input(documents.selectExpr(*key_exprs))
    pairs_sql = ", ".join(
        f"({a} AS a, {b} AS b, _{a} AS a_val, _{b} AS b_val)"
        for a, b in combinations(field_indices, 2)
    )
    cooccurrences = (
        values.selectExpr(f"inline(array({pairs_sql}))")
        .filter("a_val IS NOT NULL AND b_val IS NOT NULL")
        .groupBy("a", "b", "a_val", "b_val")
        .count()
    )
    value_stats = (
        cooccurrences.selectExpr(
            "stack(2, a, b, a_val, b, a, b_val) AS (source, target, val)", "count"
        )
        .groupBy("source", "target", "val")
        .agg(F.expr("sum(count) AS docs"), F.expr("max(count) AS agreeing"))
    )
    all_pairs = create_literal_df(
        documents.sparkSession,
        (
            {"source": a, "target": b, "docs": 0, "agreeing": 0}
            for a, b in permutations(field_indices, 2)
        ),
        "source int, target int, docs bigint, agreeing bigint",
    )
    totals = (
        value_stats.drop("val")
        .unionByName(all_pairs)
        .groupBy("source", "target")
        .agg(F.expr("sum(docs) AS docs"), F.expr("sum(agreeing) AS agreeing"))
    )
    field_names_sql = literal(fields)
    return totals.selectExpr(
        f"{field_names_sql}[source] AS from_field",
        f"{field_names_sql}[target] AS to_field",
        "docs",
        "agreeing",
        "try_divide(agreeing, docs) AS strength",
    )


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Find values that differ only in case or whitespace, along with their most frequent spelling."""
    normalized = profile(documents, min_count=1).withColumn(
        "tidy", normalize_spaces("val")
    )
    variant_groups = normalized.groupBy("field", lower_case("tidy").alias("folded"))
    return variant_groups.agg(
        F.expr("count(*) AS spellings"),
        F.expr("sum(count) AS docs"),
        F.expr("min(struct(-count, val)).val AS usual"),
    ).filter("spellings > 1")


def summarize_member_usage(writes: DataFrame, known_fields: Sequence[str]) -> DataFrame:
    """Return the write count, null count, first ``seq`` and ``known`` flag for each member name in the ``body`` maps."""
    usage = (
        writes.selectExpr("seq", "explode(body) AS (field, val)")
        .groupBy("field")
        .agg(
            F.expr("count(*) AS writes"),
            F.expr("count_if(val IS NULL) AS null_writes"),
            F.expr("min(seq) AS first_seq"),
        )
    )
    return usage.selectExpr(
        "*", f"array_contains({literal(known_fields)}, field) AS known"
    )


def estimate_cardinalities(documents: DataFrame) -> DataFrame:
    """Return each field's non-null count and a HyperLogLog estimate of its distinct count."""
    estimates = (
        [_estimate_column_cardinalities(documents.drop(OTHER_FIELDS))]
        if _get_field_columns(documents)
        else []
    )
    if OTHER_FIELDS in documents.columns:
        sketches = group_by_partition_bucket(
            explode_members(documents, OTHER_FIELDS).filter("val IS NOT NULL"), "field"
        ).agg(
            F.expr("count(*) AS docs"),
            F.expr(f"hll_sketch_agg(xxhash64(val), {_SKETCH_BITS}) AS sketch"),
        )
        distinct_estimate = F.expr(
            "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"
        )
        estimates.append(
            sketches.groupBy("field").agg(
                F.expr("sum(docs) AS present"), distinct_estimate
            )
        )
    return reduce(DataFrame.union, estimates)


def _estimate_column_cardinalities(documents: DataFrame) -> DataFrame:
    # Hash the values first because the HLL sketch ignores empty strings.
    hashes = documents.selectExpr(
        *(
            f"nvl2({name}, xxhash64({name}), NULL) AS _{n}"
            for n, name in enumerate(map(quoted, documents.columns))
        )
    )
    sketches = group_by_partition_bucket(hashes).agg(
        *(
            F.expr(
                f"(count({name}) AS docs, hll_sketch_agg({name}, {_SKETCH_BITS}) AS sketch) AS {name}"
            )
            for name in hashes.columns
        )
    )
    stats_sql = ", ".join(
        f"({literal(field)}, nvl(sum({name}.docs), 0), hll_sketch_estimate(hll_union_agg({name}.sketch)))"
        for field, name in zip(documents.columns, hashes.columns)
    )
    merged = sketches.agg(F.expr(f"array({stats_sql}) AS figures"))
    return merged.selectExpr("inline(figures) AS (field, present, distinct_estimate)")


def profile_sample(
    documents: DataFrame, key: str, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Profile a random sample and extrapolate the counts. Sampling is deterministic for a given document key and seed."""
    sampled_docs = documents.filter(
        deterministic_uniform(seed, field_value_sql(documents.columns, key))
        < 1 / one_in
    )
    return profile(sampled_docs).selectExpr(
        "field", "val", "count AS sample_count", f"count * {one_in} AS count_estimate"
    )
