"""Model fitting and scoring with Spark ML.

Three models are trained: a non-negative ALS recommender on the synthesized
ratings, a random-forest genre classifier and a 2-means audio clusterer on
scaled features.  Scoring applies the fitted models to whole DataFrames.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab import config as C
from tracklab.operators.features import decode_label
from tracklab.operators.top_items import best_items
from tracklab.session import fit_blocks

log = logging.getLogger("tracklab")


# ---------------------------------------------------------------- recommender

def recommender(seed: int = C.SEED, rank: int = C.ALS_RANK, max_iter: int = C.ALS_MAX_ITER,
                reg: float = C.ALS_REG, num_blocks: int = None) -> ALS:
    """Explicit-feedback ALS with non-negative factors; unseen ids give no row."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user_id",
              itemCol="item_id_int", ratingCol="rating", coldStartStrategy="drop",
              nonnegative=True, implicitPrefs=False, seed=seed)
    if num_blocks:
        als = als.setNumBlocks(num_blocks)
    return als


def fit_recommender(ratings: DataFrame, **kw):
    """Fit ALS on ratings; with no ratings the fit is skipped (returns None)."""
    if ratings.isEmpty():
        log.warning("no ratings available; the recommender is not trained")
        return None
    return recommender(num_blocks=fit_blocks(ratings.count()), **kw).fit(ratings)


def top_items(model: ALSModel, users: DataFrame = None, n: int = C.TOP_N) -> DataFrame:
    """(user_id, rank, item_id_int, score) for the n best items of each user.

    With `users` (a DataFrame holding user_id) only those users are scored.
    """
    factors = model.userFactors
    if users is not None:
        factors = factors.join(users.select(F.col("user_id").alias("id")), "id", "left_semi")
    return best_items(factors, model.itemFactors, n).withColumnsRenamed({"id": "user_id", "item": "item_id_int"})


# ----------------------------------------------------------------- classifier

def label_indexer(labels: list) -> StringIndexerModel:
    """Genre indexer over a fixed label list; NULL or unseen labels get len(labels)."""
    return StringIndexerModel.from_labels(labels, inputCol="genre", outputCol="genre_label",
                                          handleInvalid="keep")


def fit_classifier(prepared: DataFrame, labels: list, seed: int = C.SEED,
                   trees: int = C.FOREST_TREES, depth: int = C.FOREST_DEPTH) -> PipelineModel:
    """Index genres, assemble the nine imputed features, fit a random forest."""
    stages = [label_indexer(labels),
              VectorAssembler(inputCols=C.IMPUTED_FEATURES, outputCol="features_rf",
                              handleInvalid="keep"),
              RandomForestClassifier(labelCol="genre_label", featuresCol="features_rf",
                                     numTrees=trees, maxDepth=depth, seed=seed)]
    return Pipeline(stages=stages).fit(prepared)


def classifier_labels(model: PipelineModel) -> list:
    return list(model.stages[0].labels)


def _keep_rows(model: PipelineModel) -> PipelineModel:
    """Let the feature assembler pass every row.

    Inputs reach the models already validated (imputed tracks, or requests
    whose invalid features were replaced), so no row needs dropping, and a
    not-null filter would only be pushed below the request parsing and
    repeat it.
    """
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            stage.setHandleInvalid("keep")
    return model


def predict_genres(model: PipelineModel, df: DataFrame, labels: list = None,
                   out: str = "predicted_genre") -> DataFrame:
    """Add the predicted genre label for rows with the nine imputed features."""
    labels = classifier_labels(model) if labels is None else labels
    scored = _keep_rows(model).transform(df)
    return scored.withColumn(out, decode_label("prediction", labels, C.UNKNOWN_GENRE)).drop(
        "features_rf", "rawPrediction", "probability", "prediction", "genre_label")


def feature_importance(model: PipelineModel) -> list:
    return list(model.stages[-1].featureImportances.toArray())


# ------------------------------------------------------------------ clusterer

def fit_clusterer(prepared: DataFrame, k: int = C.KMEANS_K, seed: int = C.SEED,
                  max_iter: int = C.KMEANS_MAX_ITER, tol: float = C.KMEANS_TOL) -> PipelineModel:
    """Assemble, divide by the sample deviation (no centring), fit k-means."""
    stages = [VectorAssembler(inputCols=C.IMPUTED_FEATURES, outputCol="features_km",
                              handleInvalid="keep"),
              StandardScaler(inputCol="features_km", outputCol="scaled_km",
                             withMean=False, withStd=True),
              KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="scaled_km",
                     predictionCol="raw_cluster")]
    return Pipeline(stages=stages).fit(prepared)


def cluster_centres(model: PipelineModel) -> list:
    """Centres in our numbering: by descending energy coordinate."""
    raw = [list(map(float, c)) for c in model.stages[-1].clusterCenters()]
    return [raw[i] for i in cluster_order(model)]


def cluster_order(model: PipelineModel) -> list:
    """Raw k-means ids sorted so that cluster 0 has the highest energy."""
    raw = model.stages[-1].clusterCenters()
    energy = C.FEATURES.index("energy")
    return sorted(range(len(raw)), key=lambda i: (-float(raw[i][energy]), i))


def assign_clusters(model: PipelineModel, df: DataFrame, out: str = "cluster_id",
                    keep_scaled: bool = False) -> DataFrame:
    """Add the cluster id (cluster 0 = most energetic) for each row; ties go to the smaller id."""
    scored = _keep_rows(model).transform(df).withColumn("scaled", vector_to_array("scaled_km"))
    # The nearest centre in our numbering; of equally near ones the first.
    far = F.array(*[sum((F.get("scaled", i) - x) ** 2 for i, x in enumerate(centre)) for centre in cluster_centres(model)])
    scored = scored.withColumn(out, (F.array_position(far, F.array_min(far)) - 1).cast("int"))
    return scored.drop("features_km", "scaled_km", "raw_cluster", *([] if keep_scaled else ["scaled"]))


def describe_clusters(scored: DataFrame, descriptions: DataFrame, col: str = "cluster_id",
                      k: int = C.KMEANS_K) -> DataFrame:
    """Attach each cluster's description; ids without one get a fixed text.

    Descriptions are keyed by cluster id, so after keeping ids 0..k-1 the
    table has at most k rows and is broadcast.
    """
    d = (descriptions.where(F.col("cluster_id").between(0, k - 1))
         .select(F.col("cluster_id").alias("__cid"), F.col("description").alias("__desc")))
    joined = scored.join(F.broadcast(d), scored[col] == d["__cid"], "left")
    return joined.withColumn("description", F.when(F.col(col).isNotNull(),
                                                   F.coalesce("__desc", F.lit(C.UNKNOWN_CLUSTER)))
                             ).drop("__cid", "__desc")
