"""Jobs that fit a model, store it and use the stored copy."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.sql import create_literal_df
from tallygrid.operators import learning
from tallygrid.operators.factorization import Factors, factorize
from tallygrid.operators.matrix import cells_from_writes
from tallygrid.operators.products import product
from tallygrid.operators.skew import repartition_small_input
from tallygrid.plans.operands import RECT_COLUMNS, read_rect_operands
from tallygrid.session import checkpoint_with_metrics, run_in_parallel
from tallygrid.sources.collection import Collection, Store
from tallygrid.sources.tables import read_table

log = logging.getLogger(__name__)


def _parse_number_sql(field: str) -> str:
    """Build SQL that parses a number, allowing a decimal comma; unparseable values or those outside [0, 1e9] are null."""
    value = f"try_cast(replace({field}, ',', '.') AS double)"
    return f"IF({value} BETWEEN 0 AND 1e9, {value}, NULL)"


_SEX = "CASE WHEN sex RLIKE '(?i)^ *f' THEN 'f' WHEN sex RLIKE '(?i)^ *m' THEN 'm' ELSE '?' END"

# Categorical features derived from the raw passenger fields. A null feature does not contribute to the prediction.
SURVIVAL_FEATURES = {
    "sex_group": _SEX,
    "class_group": f"string({_parse_number_sql('pclass')})",
    "sex_and_class": f"concat({_SEX}, {_parse_number_sql('pclass')})",
    "age_group": f"string(least(floor({_parse_number_sql('age')} / 12), 6))",
    "sex_and_youth": f"concat({_SEX}, {_parse_number_sql('age')} < 13)",
    "fare_group": f"string(floor(log2(1 + {_parse_number_sql('fare')})))",
    "has_deck": "string(trim(deck) != '')",
}


def store_runtime_model(runs: DataFrame, target: Collection) -> None:
    """Fit the runtime model to a run log and overwrite ``target`` with it."""
    target.replace(
        create_literal_df(
            target.spark, [asdict(learning.fit_runtime(runs))], learning.RUNTIME_MODEL
        )
    )


def read_runtime_model(source: Collection) -> learning.RuntimeModel:
    return learning.RuntimeModel(**source.read().first().asDict())


def score_survival(
    passengers: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train a classifier for ``survived``, save it to a new path and score every passenger with the saved model.

    Labelled passengers whose id ends in 0 or 5 form the holdout set. Returns ``(passengerid, role,
    probability)`` and the mean squared error on the holdout set.
    """
    split_expr = """CASE WHEN nvl(survived, '') NOT IN ('0', '1') THEN 'unlabelled'
                   WHEN right(passengerid, 1) IN ('0', '5') THEN 'holdout' ELSE 'train' END"""
    feature_exprs = (f"{sql} AS {name}" for name, sql in SURVIVAL_FEATURES.items())
    features_df = repartition_small_input(passengers, "passengerid").selectExpr(
        "passengerid",
        f"{split_expr} AS role",
        "int(survived = '1') AS label",
        *feature_exprs,
    )
    learning.fit_classifier(
        features_df.filter("role = 'train'"), list(SURVIVAL_FEATURES), "label"
    ).save(model_path)
    scored_df = learning.with_probability(PipelineModel.load(model_path), features_df)
    scored_df, metrics = checkpoint_with_metrics(
        scored_df.select("passengerid", "role", "probability", "label"),
        error="avg(IF(role = 'holdout', pow(probability - label, 2), NULL))",
    )
    log.info("held-out mean squared error: %s", metrics["error"])
    return scored_df.drop("label"), metrics["error"]


def complete_cells(
    train_df: DataFrame, holdout_df: DataFrame, store: Store
) -> tuple[DataFrame, float | None]:
    """Factorize the training cells, store both factors and predict the holdout cells from the stored factors.

    Returns the holdout cells with a ``predicted`` column, and their root mean squared error.
    """
    factors = factorize(train_df)
    row_factors = store.collection("row-factors")
    column_factors = store.collection("column-factors")
    run_in_parallel(
        store.spark,
        lambda: row_factors.replace(factors.rows, mean=factors.mean),
        lambda: column_factors.replace(factors.columns),
    )
    stored_factors = Factors(
        row_factors.read(), column_factors.read(), row_factors.notes["mean"]
    )
    predictions_df, metrics = checkpoint_with_metrics(
        stored_factors.predict(holdout_df), error="sqrt(avg(pow(predicted - val, 2)))"
    )
    log.info("held-out root mean squared error: %s", metrics["error"])
    return predictions_df, metrics["error"]


def fit_runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store and read back a model of how runtime scales with input size and cluster size."""
    target = Store.scratch(spark).collection("runtime-model")
    store_runtime_model(read_table(spark, data_dir, "run_log"), target)
    return target.read()


def predict_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's survival probability with a model trained on the labelled passengers' raw fields."""
    return score_survival(
        read_table(spark, data_dir, "passengers"),
        Store.scratch(spark).path("survival-model"),
    )[0]


def complete_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a tenth of the cells of rectangular matrix A and predict them by factorizing the rest."""
    cells = cells_from_writes(read_table(spark, data_dir, "rect_a_writes"))
    is_holdout = "(row_no % 10 + col_no % 10) % 10 = 0"
    return complete_cells(
        cells.filter(f"NOT {is_holdout}"),
        cells.filter(is_holdout),
        Store.scratch(spark),
    )[0]


def cluster_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the rectangular product's rows to eight clusters by vector direction and store the centroids."""
    clustering = learning.cluster_rows(
        product(*read_rect_operands(spark, data_dir)), RECT_COLUMNS
    )
    centroids = [
        {"cluster_id": cluster_id, "mean": centroid}
        for cluster_id, centroid in clustering.means.items()
    ]
    target = Store.scratch(spark).collection("cluster-means")
    target.replace(
        create_literal_df(spark, centroids, "cluster_id bigint, mean array<double>")
    )
    return clustering.members
