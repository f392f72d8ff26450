"""Models trained on run logs, documents and matrix rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import is_finite
from tallygrid.functions.sql import literal, quoted
from tallygrid.session import cached, checkpoint, checkpoint_with_metrics

RUNTIME_MODEL = "runs bigint, intercept double, size_exponent double, nodes_exponent double, log_rmse double"

# Two predictors are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12
_NUM_HASHED_FEATURES = 2**12


@dataclass(frozen=True)
class RuntimeModel:
    """The power-law model ``elap_sec = exp(intercept) * a_ct ** size_exponent * nodes ** nodes_exponent``.

    The coefficients are ``None`` if the fit is underdetermined.
    """

    runs: int
    intercept: float | None = None
    size_exponent: float | None = None
    nodes_exponent: float | None = None
    log_rmse: float | None = None

    def log_seconds(self) -> Column:
        size_exponent = literal(self.size_exponent)
        nodes_exponent = literal(self.nodes_exponent)
        return F.expr(
            f"{literal(self.intercept)} + {size_exponent} * ln(a_ct) + {nodes_exponent} * ln(nodes)"
        )

    def predict(self, planned_runs: DataFrame) -> DataFrame:
        """Add ``predicted_sec`` to planned runs with ``a_ct`` and ``nodes``."""
        return planned_runs.withColumn("predicted_sec", F.exp(self.log_seconds()))


def fit_runtime(runs: DataFrame) -> RuntimeModel:
    """Fit a log-log least squares model to the square-matrix runs, using their means and covariances."""
    valid_runs = runs.filter(
        "m IS NULL AND a_ct > 0 AND nodes > 0 AND elap_sec > 0"
    ).filter(is_finite("elap_sec"))
    moments = (
        valid_runs.selectExpr("ln(a_ct) AS s", "ln(nodes) AS k", "ln(elap_sec) AS t")
        .selectExpr(
            "count(*) AS runs",
            *(f"avg({name}) AS mean_{name}" for name in "skt"),
            *(
                f"covar_pop({a}, {b}) AS {a}{b}"
                for a, b in ("ss", "kk", "sk", "st", "kt")
            ),
            "min(s) < max(s) AND min(k) < max(k) AS varied",
        )
        .first()
    )
    determinant = moments.ss * moments.kk - moments.sk**2 if moments.varied else 0.0
    if (
        not moments.varied
        or determinant <= _COLLINEARITY_TOLERANCE * moments.ss * moments.kk
    ):
        return RuntimeModel(moments.runs)
    size_exponent = (moments.st * moments.kk - moments.kt * moments.sk) / determinant
    nodes_exponent = (moments.kt * moments.ss - moments.st * moments.sk) / determinant
    intercept = (
        moments.mean_t
        - size_exponent * moments.mean_s
        - nodes_exponent * moments.mean_k
    )
    residual = RuntimeModel(
        moments.runs, intercept, size_exponent, nodes_exponent
    ).log_seconds() - F.ln("elap_sec")
    return RuntimeModel(
        moments.runs,
        intercept,
        size_exponent,
        nodes_exponent,
        valid_runs.agg(F.sqrt(F.avg(residual * residual))).first()[0],
    )


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression of a 0/1 ``label_col`` on categorical ``feature_cols``.

    Duplicate examples are aggregated into one weighted row before fitting. One featureless example of
    each class is added, which keeps the fit defined when a class is missing or the input is empty.
    """
    spark = examples.sparkSession
    example_counts = examples.groupBy(
        *map(quoted, feature_cols), F.expr(f"double({quoted(label_col)}) AS _label")
    ).count()
    pseudo_examples = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS _label", "1L AS count"
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="_features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="count",
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="",
        maxIter=50,
        tol=1e-3,
    )
    training_data, metrics = checkpoint_with_metrics(
        example_counts.unionByName(pseudo_examples, allowMissingColumns=True),
        examples="sum(count)",
    )
    # The prior on the coefficients is fixed, so regularization weakens as the number of examples grows.
    regression.setRegParam(5 / metrics["examples"])
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def with_probability(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Add the ``probability`` of label 1 under a model from :func:`fit_classifier`, rounded for reproducibility."""
    probability = F.round(vector_to_array(F.col("_probabilities"))[1], 6).alias(
        "probability"
    )
    return model.transform(documents).select(
        *map(quoted, documents.columns), probability
    )


def to_unit_vectors(cells: DataFrame, n_cols: int) -> DataFrame:
    """Return ``(row_no, point)``: the non-empty rows of a narrow matrix as L2-normalized dense arrays."""
    component_cols = [f"x{col_no}" for col_no in range(1, n_cols + 1)]
    dense = cells.groupBy("row_no").agg(
        F.expr("max(abs(double(val))) AS peak"),
        *(
            F.expr(f"sum(IF(col_no = {col_no}, double(val), 0)) AS {name}")
            for col_no, name in enumerate(component_cols, 1)
        ),
    )
    # Scale by the maximum absolute value first so that multiples of a row produce identical doubles.
    scaled = dense.selectExpr(
        "row_no", *(f"{name} / peak AS {name}" for name in component_cols)
    )
    with_norm = scaled.selectExpr(
        "*",
        f"sqrt({' + '.join(f'{name} * {name}' for name in component_cols)}) AS length",
    )
    return with_norm.selectExpr(
        "row_no",
        f"array({', '.join(f'{name} / length' for name in component_cols)}) AS point",
    )


@dataclass(frozen=True)
class Clustering:
    """The cluster assignments ``members(row_no, cluster_id, distance)`` and the centroid of each ``cluster_id``."""

    members: DataFrame
    means: dict[int, list[float]]


def cluster_rows(
    cells: DataFrame, n_cols: int, n_clusters: int = 8, seed: int = 42
) -> Clustering:
    """Cluster the L2-normalized rows of a narrow matrix with k-means. A cluster's id is its lowest ``row_no``."""
    points, metrics = checkpoint_with_metrics(
        to_unit_vectors(cells, n_cols), points="count(*)"
    )
    if not metrics["points"]:
        return Clustering(
            points.selectExpr("row_no", "row_no AS cluster_id", "0D AS distance"), {}
        )
    with cached(
        points.withColumn("features", array_to_vector(F.col("point")))
    ) as vectors:
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        ).fit(vectors)
        assignments = checkpoint(model.transform(vectors).drop("features"))
    centroid_sql = (
        f"array({', '.join(f'avg(point[{axis}])' for axis in range(n_cols))}) AS mean"
    )
    while True:
        aggregates = (
            "min(row_no) AS cluster_id",
            centroid_sql,
            "min(point) AS least",
            "max(point) AS greatest",
        )
        clusters = (
            assignments.groupBy("cluster").agg(*map(F.expr, aggregates)).collect()
        )
        split_candidates = [
            cluster.least for cluster in clusters if cluster.least != cluster.greatest
        ]
        if len(clusters) >= n_clusters or not split_candidates:
            break
        # k-means can leave a cluster empty, so move one point and its duplicates into a new cluster.
        new_cluster = max(cluster.cluster for cluster in clusters) + 1
        assignments = assignments.withColumn(
            "cluster",
            F.expr(
                f"IF(point = {literal(min(split_candidates))}, {new_cluster}, cluster)"
            ),
        )
    when_clauses = " ".join(
        f"WHEN {cluster.cluster} THEN ({literal(cluster.cluster_id)} AS id, {literal(cluster.mean)} AS mean)"
        for cluster in clusters
    )
    squared_distance_sql = " + ".join(
        f"pow(point[{axis}] - own.mean[{axis}], 2)" for axis in range(n_cols)
    )
    members = assignments.selectExpr(
        "*", f"CASE cluster {when_clauses} END AS own"
    ).selectExpr(
        "row_no", "own.id AS cluster_id", f"sqrt({squared_distance_sql}) AS distance"
    )
    return Clustering(
        members, {cluster.cluster_id: cluster.mean for cluster in clusters}
    )
