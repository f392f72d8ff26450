"""Jobs that profile a collection's fields and write the value counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.operators import bodies, profiling
from tallygrid.operators.documents import get_latest_bodies, parse_writes
from tallygrid.operators.incremental import IncrementalProfile
from tallygrid.operators.matrix import union_with_label
from tallygrid.sources.collection import Collection, Store
from tallygrid.sources.keyed import read_fields
from tallygrid.sources.merged_table import compact_if_needed
from tallygrid.sources.result_sets import ResultSets
from tallygrid.sources.tables import (
    PASSENGER_FIELDS,
    PASSENGER_KEY,
    read_table,
    table_collection,
)


def append_profile(source: Collection, target: Collection) -> DataFrame:
    """Append the counts of repeated values in each field of ``source`` to ``target`` and return its contents."""
    target.append(profiling.profile(read_fields(source)))
    return target.read()


def append_profiles(
    store: Store, names: Iterable[str], target: Collection
) -> DataFrame:
    """Append each collection's profile to ``target``, labeled by collection name, and return its contents."""
    for name in names:
        counts = profiling.profile(
            read_fields(Collection(store.spark, store.inside(name)))
        )
        target.append(counts.select(F.lit(name).alias("collection"), "*"))
        compact_if_needed(target)
    return target.read(f"collection string, {profiling.VALUE_COUNTS}")


def append_value_counts(
    source: Collection, target: Collection, field: str
) -> DataFrame:
    """Append the value counts of one field to ``target`` and return its contents."""
    target.append(profiling.value_counts(read_fields(source), field))
    return target.read()


def apply_profile_batch(
    profile: IncrementalProfile, writes: DataFrame, results: ResultSets, batch_name: str
) -> DataFrame:
    """Apply a batch of writes to a profile and return the changed counts as ``(field, val, old_count, new_count)``.

    Snapshots of the profile before and after the batch are stored as numbered result sets. The change report is
    written next to the first snapshot before any count is updated, so a rerun with the same ``batch_name``
    returns the same report.
    """

    def get_or_create_snapshot(phase: str) -> Collection:
        result_set = results.store.collection(results.claim(f"{phase} {batch_name}"))
        if not result_set.exists():
            result_set.replace(profile.read())
        return result_set

    report = get_or_create_snapshot("before").sibling("changes")
    profile.apply(writes, report=report)
    get_or_create_snapshot("after")
    return report.read().filter("greatest(old_count, new_count) > 1")


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def profile_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts of repeated values in each passenger field to a results collection and read them back."""
    target = Store.scratch(spark).collection("passengers/value-counts")
    return append_profile(table_collection(spark, data_dir, "passengers"), target)


def count_one_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the value counts of ``sex`` to a results collection and read them back."""
    target = Store.scratch(spark).collection("passengers/value-counts")
    return append_value_counts(
        table_collection(spark, data_dir, "passengers"), target, "sex"
    )


def refresh_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full-document writes to the passenger profile and return the changed counts."""
    store = Store.scratch(spark)
    profile = IncrementalProfile(
        store.collection("passengers/value-counts"), PASSENGER_KEY, PASSENGER_FIELDS
    )
    profile.start_from(table_collection(spark, data_dir, "passengers"))
    return apply_profile_batch(
        profile,
        read_table(spark, data_dir, "passenger_writes"),
        ResultSets(store),
        "passenger_writes",
    )


def profile_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repeated values in each JSON field of the schemaless documents in the write log."""
    latest_bodies = get_latest_bodies(
        parse_writes(read_table(spark, data_dir, "passenger_writes"), PASSENGER_KEY),
        PASSENGER_KEY,
    )
    return profiling.count_values(profiling.explode_members(latest_bodies), min_count=2)


def discover_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields in the write log and flag whether each is in the stored collection's schema."""
    writes = read_table(spark, data_dir, "passenger_writes").drop("sent_at").distinct()
    return profiling.summarize_member_usage(
        parse_writes(writes, PASSENGER_KEY), _read_passengers(spark, data_dir).columns
    )


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON schema of the events and the write log: per field, counts by JSON type and a common type."""
    writes = (
        read_table(spark, data_dir, "passenger_writes")
        .select("seq", "body_json")
        .distinct()
    )
    sources = {
        "events": read_table(spark, data_dir, "events").select("props"),
        "passenger_writes": writes.drop("seq"),
    }
    json_bodies = union_with_label(
        "source", {name: df.toDF("body") for name, df in sources.items()}
    )
    return bodies.field_types(json_bodies, by=["source"])


def top_values_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent repeated values of each passenger field, with their relative frequencies."""
    return profiling.top_values_by_field(_read_passengers(spark, data_dir))


def field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each passenger field's completeness, cardinality and length, and flag candidate keys."""
    return profiling.summarize_fields(_read_passengers(spark, data_dir))


def numeric_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which passenger fields contain numeric values, with their range and mean."""
    return profiling.summarize_numbers(_read_passengers(spark, data_dir))


def profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repeated values in each passenger class and compute their lift over the overall frequency."""
    return profiling.profile_segments(_read_passengers(spark, data_dir), "pclass")


def field_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of the functional dependency for each ordered pair of passenger fields."""
    return profiling.compute_field_dependencies(
        _read_passengers(spark, data_dir), PASSENGER_FIELDS
    )


def value_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passenger field values that differ only in case or spacing."""
    return profiling.spelling_variants(_read_passengers(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each passenger field in a single pass, using fixed-size sketches."""
    return profiling.estimate_cardinalities(_read_passengers(spark, data_dir))


def sampled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the passenger profile using a 10% random sample of the documents."""
    return profiling.profile_sample(_read_passengers(spark, data_dir), PASSENGER_KEY)
