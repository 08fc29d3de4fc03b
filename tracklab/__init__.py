"""tracklab: a Spark-native music-track analytics and modelling library.

The library ingests track records from a CSV dump or a message topic, sets
malformed records aside, cuts accepted records into fixed-size batches,
cleans and imputes audio features, trains a recommender, a genre classifier
and a clusterer with Spark ML, and scores whole tables or streams of service
requests against them.  Every operator is a function over DataFrames.
"""

__all__ = ["config"]
