"""The training job and the queries that inspect or check its models.

Training prepares all tracks once (cleaned, imputed, written as a table so
every fit reads the same rows without recomputing them), synthesizes the
ratings, fits the recommender, the genre classifier and the clusterer, and
saves them with the label list and imputation means next to the catalog.
A trained set is complete once its `_COMPLETE` marker exists; scoring jobs
load it and fail clearly when any part is missing.
"""

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab import config as C
from tracklab.operators import catalog as cat
from tracklab.operators import features as feat
from tracklab.operators import models as M
from tracklab.operators import ratings as rt
from tracklab.operators import scoring as sc
from tracklab.operators.tracks import clean_popularity, feature_means, impute_features
from tracklab.operators.tracks import type_tracks
from tracklab.functions.parsing import is_missing
from tracklab.sources.csv_files import read_batches
from tracklab.plans.topic import batch_rows_typed, ingest_topic
from tracklab.plans.tracks import load_means, save_means, typed_tracks
from tracklab.session import (ensure_checkpoint_dir, latest_version, next_version, path_exists, run_dir,
                              spread, work_dir, write_text)
from tracklab.sources.catalog import read_catalog, write_catalog
from tracklab.sources.tables import CLUSTER_DESCRIPTIONS, TRACK_ROWS, read_table, table_path
from tracklab.streaming.ingest import latest_outputs

log = logging.getLogger("tracklab")
COMPLETE = "_COMPLETE"
# Written in place of the recommender when there were no ratings to fit it on.
NO_RECOMMENDER = "_NO_RECOMMENDER"
# What the classifier and the clusterer read of a track, and the key that tracks are dealt by.
FIT_COLUMNS = ["id", "genre", *C.IMPUTED_FEATURES]

# Model sets already trained or opened in this application, by folder, so
# scoring jobs reuse models held in memory instead of reading them again.
_OPEN = {}


def _key(spark: SparkSession, path: str):
    return spark.sparkContext.applicationId, path


class TrainedModels:
    """A saved set of models and the tables scoring reads.

    Models are read from storage on first use, so a job that needs one model
    does not pay for loading the others.
    """

    def __init__(self, spark: SparkSession, path: str, recommender=None, classifier=None,
                 clusterer=None, labels=None, means=None, loaded: bool = False):
        self.spark = spark
        self.path = path
        self._models = {}
        # True when the models were fitted in this application, not read back.
        self.fitted_here = loaded
        if loaded:
            self._models = {"recommender": recommender, "classifier": classifier, "clusterer": clusterer}
        self._labels = labels
        self._means = means

    def _get(self, name, loader):
        if name not in self._models:
            self._models[name] = loader()
        return self._models[name]

    @property
    def recommender(self):
        p = f"{self.path}/recommender"
        return self._get("recommender", lambda: ALSModel.load(p) if path_exists(self.spark, p) else None)

    @property
    def classifier(self):
        return self._get("classifier", lambda: PipelineModel.load(f"{self.path}/classifier"))

    @property
    def clusterer(self):
        return self._get("clusterer", lambda: PipelineModel.load(f"{self.path}/clusterer"))

    @property
    def labels(self) -> list:
        if self._labels is None:
            self._labels = [r["genre"] for r in
                            self.spark.read.parquet(f"{self.path}/labels").orderBy("genre_index").collect()]
        return self._labels

    @property
    def means(self) -> dict:
        if self._means is None:
            self._means = load_means(self.spark, f"{self.path}/means")
        return self._means

    def load_all(self) -> "TrainedModels":
        """Read every model and the label list now, failing if any is unreadable."""
        for name in ("recommender", "classifier", "clusterer", "labels", "means"):
            getattr(self, name)
        return self

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, f"{self.path}/catalog")

    def _kept(self, name: str, build) -> DataFrame:
        """The table `name` beside the models, written by `build` on first use."""
        def opened():
            base = f"{self.path}/{name}"
            path = latest_version(self.spark, base, "_SUCCESS")
            if path is None:
                path = next_version(self.spark, base)
                build().write.parquet(path)
            return self.spark.read.parquet(path)

        return self._get(name, opened)

    def top_items(self) -> DataFrame:
        """Best items of every trained user, scored once per model set; no rows without ratings."""
        return self._kept("top-items", lambda: M.top_items(self.recommender) if self.recommender is not None else
                          self.spark.createDataFrame([], "user_id int, rank int, item_id_int int, score float"))

    def recommendations(self) -> DataFrame:
        """`top_items` with catalog details, as requests are answered from."""
        return self._kept("recommendations", lambda: sc.recommendation_table(self.top_items(), self.catalog()))

    def ratings(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/ratings")

    def prepared(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/prepared")


def prepare_and_persist(spark: SparkSession, typed: DataFrame, out: str):
    """Clean and impute once; write prepared tracks and ratings as tables.

    Returns what the models are fitted on, without the columns that they don't read.
    """
    clean = clean_popularity(typed)
    means = feature_means(clean)
    impute_features(clean, means).write.parquet(f"{out}/prepared")
    save_means(spark, means, f"{out}/means")
    prepared = spark.read.parquet(f"{out}/prepared")
    rt.synthesize_ratings(prepared).write.parquet(f"{out}/ratings")
    return spread(prepared.select(*FIT_COLUMNS), "id"), spread(spark.read.parquet(f"{out}/ratings"), "item_id_int"), means


def row_counts(source: DataFrame, prepared: DataFrame, ratings: DataFrame) -> dict:
    """Counts at each stage, as the training log reports them."""
    r = ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                    F.count_distinct("user_id").alias("n_users"),
                    F.count_distinct("item_id_int").alias("n_items")).first()
    n_clean, n_left_out = prepared.agg(F.count(F.lit(1)), F.count_if(feat.incomplete())).first()
    return {"n_source": source.count(), "n_clean": n_clean, "n_left_out": n_left_out, "n_ratings": r["n_ratings"],
            "n_users": r["n_users"], "n_items": r["n_items"], "n_catalog": n_clean}


def train(spark: SparkSession, typed: DataFrame, out: str, source: DataFrame = None) -> TrainedModels:
    """Train all three models on typed tracks and save everything under `out`.

    `out` must be a new folder; a newer training run writes a newer folder.
    """
    ensure_checkpoint_dir(spark)
    _OPEN.pop(_key(spark, out), None)
    prepared, ratings, means = prepare_and_persist(spark, typed, out)
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    ratings = ratings.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = row_counts(source if source is not None else typed, prepared, ratings)
        log.info("training row counts: %s", counts)
        labels = feat.label_list(feat.genre_counts(prepared))
        spark.createDataFrame(list(enumerate(labels)), "genre_index INT, genre STRING") \
            .coalesce(1).write.parquet(f"{out}/labels")

        def fit_recommender():
            model = M.fit_recommender(ratings)
            if model is None:
                write_text(spark, f"{out}/{NO_RECOMMENDER}", "no ratings\n")
            else:
                model.write().save(f"{out}/recommender")
            return model

        def fit_classifier():
            model = M.fit_classifier(prepared, labels)
            model.write().save(f"{out}/classifier")
            return model

        def fit_clusterer():
            model = M.fit_clusterer(prepared)
            model.write().save(f"{out}/clusterer")
            return model

        # The fits are independent Spark jobs over the same persisted inputs;
        # submitting them together lets one fit's driver-side work overlap
        # another's executor work.
        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [pool.submit(f) for f in (fit_recommender, fit_classifier, fit_clusterer)]
            als, rf, km = [j.result() for j in jobs]
        write_catalog(cat.build_catalog(spark.read.parquet(f"{out}/prepared")), f"{out}/catalog")
    finally:
        prepared.unpersist()
        ratings.unpersist()
    write_text(spark, f"{out}/{COMPLETE}", "complete\n")
    trained = TrainedModels(spark, out, als, rf, km, labels, means, loaded=True)
    _OPEN[_key(spark, out)] = trained
    return trained


def load(spark: SparkSession, path: str) -> TrainedModels:
    """Open a saved set; raise FileNotFoundError naming what is missing."""
    for part in (COMPLETE, "classifier", "clusterer", "labels", "catalog", "means", "ratings"):
        if not path_exists(spark, f"{path}/{part}"):
            raise FileNotFoundError(f"trained models at {path} lack {part!r}; run the training job")
    if not path_exists(spark, f"{path}/recommender") and not path_exists(spark, f"{path}/{NO_RECOMMENDER}"):
        raise FileNotFoundError(f"trained models at {path} lack 'recommender'; run the training job")
    return TrainedModels(spark, path)


def train_from_batches(spark: SparkSession, batches_path: str, out: str) -> TrainedModels:
    """Train on the headed CSV batch folders that ingest writes, pooled.

    The folders are read with the fixed track schema (never inferred),
    quoted fields may span lines, and every batch number is included.
    """
    rows = read_batches(spark, batches_path)
    return train(spark, type_tracks(rows), out, source=rows)


def _models_base(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the model sets for a source table: keyed by its path, size and time.

    Each training run writes a new version folder under it; scoring uses the
    newest complete one.
    """
    src = table_path(tables_dir, TRACK_ROWS)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(src)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    stamp = f"{fs.makeQualified(p).toString()}|{summary.getLength()}|{fs.getFileStatus(p).getModificationTime()}"
    return f"{work_dir(spark)}/tracklab/models/{hashlib.sha1(stamp.encode()).hexdigest()[:16]}"


def models_for(spark: SparkSession, tables_dir: str) -> TrainedModels:
    """Models trained on the tables in `tables_dir`: the newest saved set, or trained if there is none.

    Raises FileNotFoundError if a finished set has lost a part.
    """
    base = _models_base(spark, tables_dir)
    path = latest_version(spark, base, COMPLETE)
    if path is not None:
        held = _OPEN.get(_key(spark, path))
        if held is not None:
            return held
        _OPEN[_key(spark, path)] = load(spark, path)
        return _OPEN[_key(spark, path)]
    return train(spark, typed_tracks(spark, tables_dir), next_version(spark, base))


# ------------------------------------------------------------------ queries

def train_track_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save all models as the newest set; return the catalog written."""
    path = next_version(spark, _models_base(spark, tables_dir))
    return train(spark, typed_tracks(spark, tables_dir), path).catalog()


def train_ingested_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic, then train on the batch files of the newest finished run; return the catalog."""
    root = ingest_topic(spark, tables_dir).root
    return train_from_batches(spark, latest_outputs(spark, root).batches, run_dir(spark, "ingested-models")).catalog()


def fit_track_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted recommender as data: each user's and item's latent factors."""
    als = models_for(spark, tables_dir).recommender
    if als is None:
        return spark.createDataFrame([], "side string, id int, features array<float>")
    users = als.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = als.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def fit_genre_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted forest, one row per tree: size, depth and weight."""
    m = models_for(spark, tables_dir)
    forest = m.classifier.stages[-1]
    rows = [(i, t.numNodes, t.depth, float(w))
            for i, (t, w) in enumerate(zip(forest.trees, forest.treeWeights))]
    return spark.createDataFrame(rows, "tree INT, num_nodes INT, depth INT, weight DOUBLE").withColumn(
        "num_classes", F.lit(forest.numClasses))


def genre_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine features ranked by their importance in the genre forest."""
    imp = M.feature_importance(models_for(spark, tables_dir).classifier)
    ranked = sorted(zip(C.FEATURES, imp), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)],
                                 "rank INT, feature STRING, importance DOUBLE")


def fit_audio_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two audio clusters: size and centre (scaled), cluster 0 most energetic."""
    m = models_for(spark, tables_dir)
    assigned = M.assign_clusters(m.clusterer, m.prepared())
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_tracks"))
    centres = spark.createDataFrame([(i, c) for i, c in enumerate(M.cluster_centres(m.clusterer))],
                                    "cluster_id INT, centre ARRAY<DOUBLE>")
    # k centre rows: a fixed, tiny side.
    return sizes.join(F.broadcast(centres), "cluster_id").select("cluster_id", "n_tracks", "centre")


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str, ks=range(2, 9)) -> DataFrame:
    """Within-cluster cost of k-means on scaled features for k = 2..8."""
    m = models_for(spark, tables_dir)
    prepared = m.prepared().select(*FIT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)

    def cost(k):
        summary = M.fit_clusterer(prepared, k=k).stages[-1].summary
        return k, float(summary.trainingCost), int(summary.numIter)

    try:
        # Independent fits over one persisted input, submitted together.
        with ThreadPoolExecutor(max_workers=4) as pool:
            rows = list(pool.map(cost, ks))
    finally:
        prepared.unpersist()
    return spark.createDataFrame(rows, "k INT, cost DOUBLE, iterations INT")


def top_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best items of every trained user, in one blocked pass over all users."""
    return models_for(spark, tables_dir).top_items()


def score_catalog_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted genre of every catalog row."""
    m = models_for(spark, tables_dir)
    return M.predict_genres(m.classifier, m.catalog(), m.labels).select(
        "track_id", "genre", "predicted_genre")


def cluster_catalog_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio cluster and its description for every catalog row."""
    m = models_for(spark, tables_dir)
    scored = M.assign_clusters(m.clusterer, m.catalog())
    described = M.describe_clusters(scored, read_table(spark, tables_dir, CLUSTER_DESCRIPTIONS))
    return described.select("track_id", "cluster_id", "description")


def predicted(recommender, ratings: DataFrame) -> DataFrame:
    """Ratings with the recommender's prediction, null where there is no recommender."""
    if recommender is None:
        return ratings.withColumn("prediction", F.lit(None).cast("float"))
    return recommender.transform(ratings)


def recommender_training_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training RMSE of the recommender against the ratings' deviation."""
    m = models_for(spark, tables_dir)
    pred = predicted(m.recommender, m.ratings())
    err = pred.agg(F.count(F.lit(1)).alias("n_ratings"),
                   F.stddev_samp("rating").alias("rating_sd"),
                   F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"),
                   F.min("prediction").cast("double").alias("min_prediction"))
    return err


def holdout_predictions(spark: SparkSession, tables_dir: str):
    """(training row count, predictions for held-out tracks with a genre).

    Tracks with id mod 5 = 0 are held out; labels are indexed and the forest
    fitted on the rest, with the training settings.
    """
    m = models_for(spark, tables_dir)
    prepared = m.prepared()
    test_flag = (F.col("id") % 5) == 0
    train_rows = prepared.where(~test_flag).select(*FIT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = feat.label_list(feat.genre_counts(train_rows))
        model = M.fit_classifier(train_rows, labels)
        n_train = train_rows.count()
    finally:
        train_rows.unpersist()
    test = M.predict_genres(model, prepared.where(test_flag & F.col("genre").isNotNull()), labels)
    return n_train, test


def genre_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the genre forest against the majority-genre guess."""
    n_train, test = holdout_predictions(spark, tables_dir)
    per_genre = test.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_genre") == F.col("genre")).alias("hits"))
    overall = per_genre.agg(F.sum("n").alias("n_test"), F.sum("hits").alias("n_hit"),
                            F.max("n").alias("n_top"))
    return (overall
            .select(F.lit(n_train).cast("long").alias("n_train"), "n_test",
                    (F.col("n_hit") / F.col("n_test")).alias("accuracy"),
                    (F.col("n_top") / F.col("n_test")).alias("baseline_accuracy")))


def genre_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per true genre on held-out tracks: share predicted right and the most common mistake.

    One row per genre: n_test, accuracy, and the wrong label predicted most
    often with its count (ties go to the smaller label; NULL when none).
    """
    _, test = holdout_predictions(spark, tables_dir)
    pairs = test.groupBy("genre", "predicted_genre").agg(F.count(F.lit(1)).alias("n"))
    wrong = F.when(F.col("predicted_genre") != F.col("genre"),
                   F.struct((-F.col("n")).alias("neg_n"), F.col("predicted_genre").alias("label")))
    per = pairs.groupBy("genre").agg(
        F.sum("n").alias("n_test"),
        F.sum(F.when(F.col("predicted_genre") == F.col("genre"), F.col("n")).otherwise(0)).alias("n_hit"),
        F.min(wrong).alias("__worst"))
    return per.select("genre", "n_test", (F.col("n_hit") / F.col("n_test")).alias("accuracy"),
                      F.col("__worst.label").alias("top_confusion"),
                      (-F.col("__worst.neg_n")).alias("top_confusion_tracks"))


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh and reloaded models must score every input identically.

    The fresh copy is the newest model set if it was fitted in this
    application (its models are still in memory); otherwise a set is trained
    now.  The other copy is always read back from storage.
    """
    latest = latest_version(spark, _models_base(spark, tables_dir), COMPLETE)
    fresh = _OPEN.get(_key(spark, latest)) if latest else None
    if fresh is None or not fresh.fitted_here:
        fresh = train(spark, typed_tracks(spark, tables_dir), run_dir(spark, "round-trip-models"))
    loaded = load(spark, fresh.path)
    catalog = fresh.catalog()

    genres = M.predict_genres(fresh.classifier, catalog, fresh.labels, out="p_fresh")
    genres = M.predict_genres(loaded.classifier, genres, loaded.labels, out="p_loaded")
    clusters = M.assign_clusters(fresh.clusterer, catalog, out="c_fresh")
    clusters = M.assign_clusters(loaded.clusterer, clusters, out="c_loaded")
    ratings = fresh.ratings()
    scored = predicted(fresh.recommender, ratings).withColumnRenamed("prediction", "s_fresh")
    scored = predicted(loaded.recommender, scored).withColumnRenamed("prediction", "s_loaded")

    def same(a, b):
        return F.coalesce(a == b, a.isNull() & b.isNull())

    close = same(F.col("s_fresh"), F.col("s_loaded")) | (
        F.abs(F.col("s_fresh") - F.col("s_loaded")) <= 1e-6 * F.greatest(F.abs("s_fresh"), F.abs("s_loaded")))
    parts = [
        genres.agg(F.lit("classifier").alias("model"), F.count(F.lit(1)).alias("n_scored"),
                   F.count_if(same(F.col("p_fresh"), F.col("p_loaded"))).alias("n_equal")),
        clusters.agg(F.lit("clusterer").alias("model"), F.count(F.lit(1)).alias("n_scored"),
                     F.count_if(same(F.col("c_fresh"), F.col("c_loaded"))).alias("n_equal")),
        scored.agg(F.lit("recommender").alias("model"), F.count(F.lit(1)).alias("n_scored"),
                   F.count_if(close).alias("n_equal")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def batch_means(typed_batches: DataFrame) -> DataFrame:
    """Per batch and feature: cleaned rows and the mean used to fill the feature.

    One grouped aggregation over all batches; a batch without any usable
    value (or with an infinite one) for a feature is an error naming both.
    """
    clean = clean_popularity(typed_batches)
    aggs = [F.count(F.lit(1)).alias("n_clean")]
    for c in C.FEATURES:
        usable = F.when(~is_missing(c), F.col(c))
        aggs += [F.avg(usable).alias(f"{c}__mean"), F.count(usable).alias(f"{c}__n"),
                 F.count_if(F.abs(usable) == F.lit(float("inf"))).alias(f"{c}__inf")]
    # A batch without any clean row must show up too, with nothing usable.
    counts = ["n_clean", *[f"{c}__{n}" for c in C.FEATURES for n in ("n", "inf")]]
    per = typed_batches.select("batch_no").distinct() \
        .join(clean.groupBy("batch_no").agg(*aggs), "batch_no", "left").fillna(0, counts)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__n").alias("n_usable"), F.col(f"{c}__inf").alias("n_inf"))
            for c in C.FEATURES]
    return per.select("batch_no", "n_clean", F.explode(F.array(*rows)).alias("r")).select(
        "batch_no", "r.feature", "n_clean", "r.mean", "r.n_usable", "r.n_inf")


def train_per_batch(spark: SparkSession, typed_batches: DataFrame, out: str) -> DataFrame:
    """Train one set of models and one catalog per batch number under `out`.

    Returns (batch_no, feature, n_clean, mean).  The number of batches is
    bounded by the ingest cap, so batches are trained one after another,
    each fit being a distributed job over that batch's rows.
    """
    means = batch_means(typed_batches).persist(StorageLevel.MEMORY_AND_DISK)
    stats = means.collect()
    for r in stats:
        if r["n_usable"] == 0:
            raise ValueError(f"batch {r['batch_no']}: feature {r['feature']!r} has no usable value")
        if r["n_inf"] > 0:
            raise ValueError(f"batch {r['batch_no']}: feature {r['feature']!r} has infinite values")
    for b in sorted({r["batch_no"] for r in stats}):
        train(spark, typed_batches.where(F.col("batch_no") == F.lit(b)).drop("batch_no"),
              f"{out}/batch_no={b}")
    result = means.select("batch_no", "feature", "n_clean", "mean")
    return result


def train_models_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models trained separately on each ingested batch; the fill means used."""
    typed = batch_rows_typed(spark, tables_dir)
    path = run_dir(spark, "per-batch-models")
    typed.write.parquet(f"{path}/batches")
    return train_per_batch(spark, spark.read.parquet(f"{path}/batches"), path)


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely the recommender spreads its top-ten lists over the items.

    One row: trained users and items, distinct items appearing in any user's
    top ten, their share of all items, and the share of all those slots taken
    by the single most recommended item (a sign of popularity collapse).
    """
    m = models_for(spark, tables_dir)
    top = m.top_items()
    per_item = top.groupBy("item_id_int").agg(F.count(F.lit(1)).alias("slots"))
    items = m.ratings().select("item_id_int").distinct()
    n_users = m.ratings().select("user_id").distinct().count()
    joined = items.join(per_item, "item_id_int", "left").agg(
        F.count(F.lit(1)).alias("n_items"), F.count("slots").alias("n_recommended_items"),
        F.sum("slots").alias("n_slots"), F.max("slots").alias("top_slots"))
    return joined.select(F.lit(n_users).cast("long").alias("n_users"), "n_items", "n_recommended_items",
                         (F.col("n_recommended_items") / F.col("n_items")).alias("coverage"),
                         (F.col("top_slots") / F.col("n_slots")).alias("top_item_share"))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per audio cluster: size, description, mean imputed features and top genre.

    Checks that the descriptions fit: the energetic cluster should be loud
    and fast, the calm one acoustic.
    """
    m = models_for(spark, tables_dir)
    assigned = M.assign_clusters(m.clusterer, m.prepared())
    means = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        *[F.avg(c).alias(f"mean_{f}") for f, c in zip(C.FEATURES, C.IMPUTED_FEATURES)])
    genres = (assigned.where(F.col("genre").isNotNull())
              .groupBy("cluster_id", "genre").agg(F.count(F.lit(1)).alias("n")))
    # Most common genre per cluster; ties go to the smaller label.
    top = genres.groupBy("cluster_id").agg(
        F.min_by("genre", F.struct(-F.col("n"), F.col("genre"))).alias("top_genre"),
        F.max("n").alias("top_genre_tracks"))
    described = M.describe_clusters(means, read_table(spark, tables_dir, CLUSTER_DESCRIPTIONS))
    # One row per cluster on both sides (k rows).
    return (described.join(F.broadcast(top), "cluster_id", "left")
            .select("cluster_id", "description", "n_tracks", "top_genre", "top_genre_tracks",
                    *[f"mean_{f}" for f in C.FEATURES]))
