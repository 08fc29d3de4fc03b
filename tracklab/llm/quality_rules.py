"""Quality scores by a sparse rule ensemble over text statistics.

Shallow trees fitted on labelled documents propose rules: each node's path from
the root is a conjunction of bounds on statistics.  A logistic regression with
an absolute-value penalty weighs the rules and drops most of them.  What is left
compiles into one Spark column expression.
"""

import math
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.llm.text import documents
from tracklab.session import materialize
from tracklab.sources.tables import read_table

# Labelled rows that a fit uses at most, those with the smallest hash of doc_id.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 12, 3
PENALTY = 0.003
GOOD = 0.3

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "|!&$%#*@^~<>{}[]=+_/\\"
STATISTICS = ["log_words", "word_length", "distinct_words", "distinct_lines", "words_per_line",
              "capitals", "digits", "symbols", "stops", "bars", "marks"]


class Rule(NamedTuple):
    """Bounds that must all hold: (statistic, whether it lies above, threshold)."""
    bounds: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        held = F.lit(True)
        for name, above, threshold in self.bounds:
            held &= (F.col(name) > threshold) if above else (F.col(name) <= threshold)
        return held.cast("double")


class RuleModel(NamedTuple):
    """Weighted rules; the score is the logistic function of their sum."""
    intercept: float
    weights: dict[Rule, float]

    def column(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += rule.column() * weight
        return 1 / (1 + F.exp(-total))


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """STATISTICS of every text beside the columns in `keep`; null texts count as empty.

    They only read the text itself.  An empty text has 0 everywhere.
    """
    text, words, lines = F.col("_text"), F.col("_words"), F.col("_lines")
    share = lambda chars: (F.length(text) - F.length(F.translate(text, chars, ""))) / F.greatest(F.length(text), F.lit(1))
    n = F.greatest(F.size(words), F.lit(1))
    parts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text")) \
        .withColumn("_words", F.filter(F.split("_text", "[ \t\n\x0b\f\r]+"), lambda w: w != "")) \
        .withColumn("_lines", F.split("_text", "\n"))
    return parts.select(
        *keep, F.log1p(F.size(words)).alias("log_words"), (F.length(text) / n).alias("word_length"),
        (F.size(F.array_distinct(words)) / n).alias("distinct_words"),
        (F.size(F.array_distinct(lines)) / F.size(lines)).alias("distinct_lines"),
        (F.size(words) / F.size(lines)).alias("words_per_line"),
        share(LETTERS).alias("capitals"), share("0123456789").alias("digits"), share(SYMBOLS).alias("symbols"),
        share(".,;:?").alias("stops"), share("|").alias("bars"), share("!").alias("marks"))


def tree_rules(tree) -> set[Rule]:
    """A rule for each node below the root of a fitted tree."""
    rules, open_nodes = set(), [(tree._call_java("rootNode"), ())]
    while open_nodes:
        node, bounds = open_nodes.pop()
        if bounds:
            rules.add(Rule(bounds))
        if node.subtreeDepth() > 0:
            split = node.split()
            name, threshold = STATISTICS[split.featureIndex()], float(split.threshold())
            open_nodes += [(node.leftChild(), (*bounds, (name, False, threshold))),
                           (node.rightChild(), (*bounds, (name, True, threshold)))]
    return rules


def fit_rules(sample: DataFrame, label: str = "quality") -> RuleModel:
    """The rule ensemble for rows of STATISTICS with a 0/1 label.

    Without rows of both labels, the score is the mean label, or one half.
    """
    sample = materialize(sample.select(*STATISTICS, F.col(label).cast("double").alias("label")), "quality-sample").coalesce(4)
    mean = sample.agg(F.avg("label")).first()[0]
    if mean is None or mean in (0.0, 1.0):
        mean = 0.5 if mean is None else min(max(mean, 0.001), 0.999)
        return RuleModel(math.log(mean / (1 - mean)), {})
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample)
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, maxBins=64, stepSize=0.3, seed=1).fit(vectors)
    rules = sorted(set().union(*[tree_rules(t) for t in trees.trees]))
    held = materialize(sample.select("label", F.array(*[r.column() for r in rules]).alias("held")), "quality-rules") \
        .select("label", array_to_vector("held").alias("features")).coalesce(1)
    # One task for the bounded sample: sums of several are added as they end, so the last digits would vary.
    model = LogisticRegression(labelCol="label", regParam=PENALTY, elasticNetParam=1.0, standardization=False,
                               maxIter=60).fit(held)
    return RuleModel(float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients) if w})


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """The rule ensemble for `docs`, learnt from at most `sample_rows` rows of `labels`.

    `labels` has doc_id and quality (0 or 1).  Held-out documents teach nothing.
    """
    learn = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").where(~held_out()) \
        .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    # The sample's size is bounded, so the texts need no shuffle.
    known = docs.select("doc_id", "text").join(F.broadcast(learn), "doc_id")
    return fit_rules(text_statistics(known, ["quality"]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out and score (0 to 1, higher: label 1 likelier) of every text; see `fit_quality`."""
    stats = text_statistics(docs, ["doc_id"])
    return stats.select("doc_id", held_out().alias("held_out"), fit_quality(docs, labels).column().alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = GOOD) -> DataFrame:
    """The rows of `docs` whose quality score is `least` or more."""
    stats = text_statistics(docs.select(F.struct("*").alias("row"), "text", F.monotonically_increasing_id().alias("nth")), ["row", "nth"])
    # A row number in the condition keeps the filter above the statistics, which it would else repeat for every rule.
    return stats.where((fit_quality(docs, labels).column() >= least) & (F.col("nth") >= 0)).select("row.*")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    scored = score_quality(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
