"""Mixing documents to target shares of sources, languages and topics.

Iterative proportional fitting scales the token counts of (source, language,
topic) cells in turn until each column's totals meet their targets.  The scaled
count of a cell against its own gives how often its documents stand in the
mixture: those of large cells at most once, those of small cells several times
where their tokens don't suffice.  Cells, targets and totals stay in Spark tables.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.llm.text import documents
from tracklab.session import materialize

PARTS = ("source", "lang", "topic")
# Shares are the tokens' shares to this power: below 1, small sources gain.
POWER = 0.7
# Tokens of the mixture, repeats included, against those of all documents.
MIXED_SHARE = 0.8
PASSES, TOLERANCE = 12, 0.001

# Words that tell a document's topic; the first topic with a match counts.
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|rights reserved",
    "technical": r"(?i)https?://|www\.|token\s*=|api[_ ]key|[{}<>]{2}",
    "contact": r"\S@\S+\.\w|\+\d+ \(\d+\)",
}


def topic(text: Column) -> Column:
    return reduce(lambda rest, t: F.when(text.rlike(t[1]), t[0]).otherwise(rest), reversed(TOPICS.items()), F.lit("general"))


def with_tokens(docs: DataFrame) -> DataFrame:
    """`docs` in a struct `row`, with its parts and number of words; null parts are the part ''."""
    own = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct("*").alias("row"), "doc_id", own("source").alias("source"), own("lang").alias("lang"), topic(text).alias("topic"),
                       F.size(F.filter(F.split(text, "[ \t\n\x0b\f\r]+"), lambda w: w != "")).cast("long").alias("n_tokens"))


def tempered_targets(cells: DataFrame, part: str, power: float) -> DataFrame:
    """(part, target): shares of the tokens to a power, scaled to a sum of 1."""
    sums = cells.groupBy(part).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("p"))
    return sums.select(part, (F.col("p") / F.lit(sums.agg(F.sum("p")).first()[0] or 1.0)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], passes: int = PASSES, tolerance: float = TOLERANCE) -> DataFrame:
    """`cells` with `raked`: token counts scaled so that each part's shares meet its targets.

    `targets` has a table (part, target) for each part; a value without a target
    gets none.  Stops once a pass changes no total by more than `tolerance` of
    itself.  Targets that contradict each other end in a compromise after
    `passes` passes.
    """
    for part, table in targets.items():
        cells = cells.join(table.withColumnRenamed("target", f"{part}_target"), part, "left").fillna(0.0, [f"{part}_target"])
    size = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = materialize(cells.withColumn("raked", F.col("tokens").cast("double")), "cells")
    for _ in range(passes):
        scaled = cells.withColumn("off", F.lit(0.0))
        for part in targets:
            now = F.sum("raked").over(Window.partitionBy(part))
            factor = F.when(now > 0, F.col(f"{part}_target") * size / now).otherwise(F.lit(0.0))
            scaled = scaled.withColumn("factor", factor).withColumn("raked", F.col("raked") * F.col("factor")) \
                .withColumn("off", F.greatest("off", F.when(F.col("raked") > 0, F.abs(F.col("factor") - 1)).otherwise(F.lit(0.0))))
        scaled = materialize(scaled.drop("factor"), "cells")
        cells = scaled.drop("off")
        if (scaled.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return cells


def mix_sources(docs: DataFrame, share: float = MIXED_SHARE, power: float = POWER, seed: int = 0) -> DataFrame:
    """Each document with the number of its copies in a mixture.

    Takes doc_id, text, source and lang; tokens are words parted by ASCII white
    space.  Returns row (all columns of `docs`), doc_id, source, lang, topic,
    n_tokens, weight (the expected number of copies), copies (`weight` rounded up
    or down by a draw), chance (to have a copy at all) and kept (whether it has).
    The copies' tokens are expected to have shares of each source, language and
    topic that are its own shares to `power`, scaled to a sum of 1, and to make up
    `share` of all.  The draw depends on doc_id and `seed` only.  Texts without
    words weigh nothing and stay once.
    """
    tokens = with_tokens(docs)
    cells = materialize(tokens.groupBy(*PARTS).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "cells")
    raked = rake(cells, {part: tempered_targets(cells, part, power) for part in PARTS})
    weights = raked.select(*PARTS, (F.col("raked") / F.col("tokens") * share).alias("weight"))
    draw = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))) / float(1 << 52)
    weight = F.when(F.col("n_tokens") == 0, F.lit(1.0)).otherwise(F.coalesce("weight", F.lit(1.0)))
    whole = F.floor("weight")
    return tokens.join(weights, list(PARTS), "left").withColumn("weight", weight) \
        .withColumn("copies", (whole + (draw < F.col("weight") - whole).cast("int")).cast("int")) \
        .withColumn("chance", F.least(F.lit(1.0), "weight")).withColumn("kept", F.col("copies") > 0)


def mixture(docs: DataFrame) -> DataFrame:
    """The rows of `docs` as often as they stand in a balanced mixture."""
    return mix_sources(docs).where("kept").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of copies in a balanced mixture."""
    return mix_sources(documents(spark, tables_dir)).drop("row")
