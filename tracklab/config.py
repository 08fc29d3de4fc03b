"""Names and constants shared by every module.

The constants below are the defaults of the workload: column names and order
of a track record, the nine audio features the models use, batch size and
cap of ingest, the pseudo-user bucket count and the model settings.
"""

# The 20 columns of a source track record, in file order.
SOURCE_COLUMNS = [
    "id", "artist_name", "track_name", "track_id", "popularity", "year", "genre",
    "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "duration_ms", "time_signature",
]

# The nine audio features, in the order every feature vector uses.
FEATURES = [
    "danceability", "energy", "loudness", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
]
IMPUTED_FEATURES = [f"{c}_imputed" for c in FEATURES]

# Typed track schema: which source columns are integers and which are doubles.
INT_COLUMNS = ["id", "key", "mode", "duration_ms", "time_signature"]
DOUBLE_COLUMNS = list(FEATURES)
STRING_COLUMNS = [c for c in SOURCE_COLUMNS if c not in INT_COLUMNS and c not in DOUBLE_COLUMNS]

# Ingest: accepted records per batch and the number of batches written.
BATCH_SIZE = 386588
MAX_BATCHES = 3

# Ratings: pseudo-user buckets, popularity divisor, noise amplitude and key.
USER_BUCKETS = 100000
RATING_SCALE = 20.0
RATING_JITTER = 0.5
NOISE_KEY = 42

# Model settings.
ALS_RANK = 10
ALS_MAX_ITER = 10
ALS_REG = 0.1
FOREST_TREES = 50
FOREST_DEPTH = 5
KMEANS_K = 2
KMEANS_MAX_ITER = 20
KMEANS_TOL = 1e-4
SEED = 42
TOP_N = 10

# Answers for labels and clusters that have no entry.
UNKNOWN_GENRE = "unknown_genre_label"
UNKNOWN_CLUSTER = "Unknown_Cluster_ID"

# Request statuses.
OK = "ok"
INVALID_REQUEST = "invalid_request"
NO_LIKED_SONGS = "no_liked_songs"
NO_RECOMMENDATIONS = "no_recommendations"
UNSUPPORTED_ENDPOINT = "unsupported_endpoint"

# Service endpoints.
RECOMMEND = "/recommend"
PREDICT_GENRE = "/predict-genre"
CLUSTER_SONG = "/cluster-song"
FEATURE_ENDPOINTS = [PREDICT_GENRE, CLUSTER_SONG]
