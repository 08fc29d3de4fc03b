"""Answers to service requests, computed for whole tables of requests.

One plan scores all requests of a table (or micro-batch) together: feature
requests go through the saved pipelines in one pass; liked-song requests
are looked up in a table of every trained user's recommendations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab import config as C
from tracklab.operators import models as M
from tracklab.operators import requests as ops
from tracklab.session import join_small, materialize

# Largest per-user recommendation table broadcast to the request side.
RECS_BROADCAST_ROWS = 200_000
FEATURE_INPUTS = {f: f"{f}_imputed" for f in C.FEATURES}


def _model_inputs(parsed: DataFrame) -> DataFrame:
    """Features under the model's input names; invalid rows get zeros so
    every row passes through the pipeline and is nulled afterwards."""
    return parsed.withColumns({v: F.coalesce(F.col(k), F.lit(0.0)) for k, v in FEATURE_INPUTS.items()})


def genre_answers(classifier, labels: list, parsed: DataFrame) -> DataFrame:
    """(request_id, predicted_genre, status) for parsed feature requests."""
    scored = M.predict_genres(classifier, _model_inputs(parsed), labels)
    return scored.select("request_id", F.when(F.col("status") == F.lit(C.OK), F.col("predicted_genre"))
                         .alias("predicted_genre"), "status")


def cluster_answers(clusterer, parsed: DataFrame, descriptions: DataFrame,
                    k: int = C.KMEANS_K) -> DataFrame:
    """(request_id, cluster_id, description, status) for parsed feature requests."""
    scored = M.assign_clusters(clusterer, _model_inputs(parsed))
    scored = scored.withColumn("cluster_id", F.when(F.col("status") == F.lit(C.OK), F.col("cluster_id")))
    return M.describe_clusters(scored, descriptions, k=k).select(
        "request_id", "cluster_id", "description", "status")


def known_user_status(seeded: DataFrame, users: DataFrame) -> DataFrame:
    """Turn 'ok' into 'no_recommendations' when the seed user was not trained.

    `users` holds pseudo-user ids, at most the number of buckets, so it is
    broadcast after a size check.  Rows that are not 'ok' keep their status.
    """
    flagged = join_small(seeded, users.select("user_id").distinct().withColumn("__trained", F.lit(True)),
                         "user_id", "left")
    untrained = (F.col("status") == F.lit(C.OK)) & F.col("__trained").isNull()
    return flagged.withColumn("status", F.when(untrained, F.lit(C.NO_RECOMMENDATIONS))
                              .otherwise(F.col("status"))).drop("__trained")


def recommendation_table(top: DataFrame, catalog: DataFrame) -> DataFrame:
    """Best items (user_id, rank, item_id_int, score) with their distinct catalog details.

    Only catalog rows of recommended items are de-duplicated, not the catalog.
    """
    wanted = (join_small(catalog, top.select("item_id_int").distinct(), "item_id_int", "left_semi")
              .select("item_id_int", "track_id", "track_name", "artist_name", "genre").distinct())
    return join_small(top, wanted, "item_id_int", max_rows=RECS_BROADCAST_ROWS)


def recommendation_answers(recommendations: DataFrame, validated: DataFrame) -> DataFrame:
    """Rows (request_id, status, rank, score, track_id, track_name, artist_name, genre).

    `recommendations` is a `recommendation_table` of all trained users; answers
    are looked up there.  Every request gets its status; 'ok' requests get one
    row per rank and distinct catalog details of the recommended item.  Statuses
    and seed users are written once, so the request bodies are parsed once
    however many branches read them.
    """
    ok_rows = F.col("status") == F.lit(C.OK)
    seeds = ops.seed_users(validated).select("request_id", "user_id")
    base = validated.select("request_id", "status").join(seeds, "request_id", "left")
    base = materialize(known_user_status(base, recommendations.where("rank = 1")), "liked-request-status")
    ok = base.where(ok_rows)
    details = join_small(recommendations, ok.select("user_id").distinct(), "user_id", "left_semi")
    answered = join_small(ok, details, "user_id", max_rows=RECS_BROADCAST_ROWS).select(
        "request_id", "status", "rank", "score", "track_id", "track_name", "artist_name", "genre")
    return answered.unionByName(base.where(~ok_rows).select("request_id", "status"), allowMissingColumns=True)


def _null(name: str, dtype: str) -> F.Column:
    return F.lit(None).cast(dtype).alias(name)


def response_json(endpoint_col: str = "endpoint") -> F.Column:
    """JSON response of an answer row (see `answers`)."""
    opts = {"ignoreNullFields": "false"}
    ok = F.col("status") == F.lit(C.OK)
    return (F.when(~ok, F.to_json(F.struct(F.col("status").alias("error")), opts))
            .when(F.col(endpoint_col) == F.lit(C.PREDICT_GENRE),
                  F.to_json(F.struct("predicted_genre"), opts))
            .when(F.col(endpoint_col) == F.lit(C.CLUSTER_SONG),
                  F.to_json(F.struct("cluster_id", "description"), opts))
            .otherwise(F.to_json(F.struct(F.col("recommendations")), opts)))


def answers(models, requests: DataFrame, descriptions: DataFrame) -> DataFrame:
    """(request_id, endpoint, status, response) for distinct requests of any endpoint.

    Each request's work is done once; a bad request only changes its own
    status.  Recommendation rows of a request (ten ranks, bounded) are
    gathered into its response in rank order.
    """
    reqs = ops.distinct_requests(requests)
    feats = ops.parse_features(ops.scored_requests(requests.where(F.col("endpoint").isin(*C.FEATURE_ENDPOINTS))))
    genre = genre_answers(models.classifier, models.labels,
                          feats.where(F.col("endpoint") == F.lit(C.PREDICT_GENRE)))
    cluster = cluster_answers(models.clusterer, feats.where(F.col("endpoint") == F.lit(C.CLUSTER_SONG)),
                              descriptions)
    liked = ops.validate_liked(reqs.where(F.col("endpoint") == F.lit(C.RECOMMEND)))
    rec_rows = recommendation_answers(models.recommendations(), liked)
    item = F.struct("track_id", "track_name", "artist_name", "genre", "rank", "score")
    recs = rec_rows.groupBy("request_id").agg(
        F.first("status").alias("status"),
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("__r"), F.col("track_id").alias("__t"),
                                             item.alias("item")))).alias("__items"))
    recs = recs.select("request_id", F.lit(C.RECOMMEND).alias("endpoint"), "status",
                       F.transform("__items", lambda x: x["item"]).alias("recommendations"))
    genre = genre.select("request_id", F.lit(C.PREDICT_GENRE).alias("endpoint"), "status",
                         "predicted_genre", _null("cluster_id", "int"), _null("description", "string"))
    cluster = cluster.select("request_id", F.lit(C.CLUSTER_SONG).alias("endpoint"), "status",
                             _null("predicted_genre", "string"), "cluster_id", "description")
    other = reqs.where(~F.col("endpoint").isin(C.RECOMMEND, *C.FEATURE_ENDPOINTS)).select(
        "request_id", "endpoint", F.lit(C.UNSUPPORTED_ENDPOINT).alias("status"))
    item_type = recs.schema["recommendations"].dataType
    feature_rows = genre.unionByName(cluster).withColumn("recommendations", F.lit(None).cast(item_type))
    rec_rows = recs.select("request_id", "endpoint", "status", _null("predicted_genre", "string"),
                           _null("cluster_id", "int"), _null("description", "string"), "recommendations")
    other = other.select("request_id", "endpoint", "status", _null("predicted_genre", "string"),
                         _null("cluster_id", "int"), _null("description", "string"),
                         F.lit(None).cast(item_type).alias("recommendations"))
    allrows = feature_rows.unionByName(rec_rows).unionByName(other)
    return allrows.select("request_id", "endpoint", "status", response_json().alias("response"))
