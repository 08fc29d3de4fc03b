"""Order-independent document fingerprints: sums of wide vectors hashed from paragraphs.

A text's fingerprint is the sum, modulo powers of two, of the vectors of its
paragraphs.  So equal sets of paragraphs give equal fingerprints in any order,
and a paragraph is added or taken away by adding or subtracting its vector.

The first LANES numbers of a vector are hashes of the whole paragraph; they tell
texts apart.  The rest count set bits over the hashes of the paragraph's phrases
(cut after certain word endings, so that cuts move with the text).  These counts
change little when few phrases do, and give the likeness of two texts.
Everything runs as Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.llm.text import documents

LANES = 5
LANE_BITS = 48
LANE_MASK = (1 << LANE_BITS) - 1
# Phrases end before a space that follows one of these letters or a comma or full stop, and at line breaks.
PHRASE_END = r"(?<=[dens,.]) |\n"
# Bit counts are kept in pairs, each modulo 2**32: those of bits i and i + 32 of the phrase hashes.
PAIRS = 32
PAIR_MASK = (1 << 32) + 1
HALF = (1 << 32) - 1
COUNTS = [f"c{i}" for i in range(PAIRS)]


def paragraph_lanes(text: Column) -> Column:
    """The summed paragraph hashes of a text in hex, for telling texts apart."""
    paragraphs = F.split(text, "\n")
    # The seed comes first, so that each lane hashes the text on its own and not another lane's hash.
    lane = lambda seed: F.aggregate(paragraphs, F.lit(0).cast("long"), lambda total, p: (
        total + F.xxhash64(F.lit(seed), p).bitwiseAND(F.lit(LANE_MASK))).bitwiseAND(F.lit(LANE_MASK)))
    return F.concat(*[F.lpad(F.hex(lane(seed)), LANE_BITS // 4, "0") for seed in range(LANES)])


def phrase_counts(h: Column) -> list[Column]:
    """Sums over phrase hashes `h`, a pair of bit counts each."""
    return [F.sum(F.shiftright(h, i).bitwiseAND(F.lit(PAIR_MASK))).alias(c) for i, c in enumerate(COUNTS)]


def likeness(a: str, b: str) -> Column:
    """Cosine of two fingerprints' centred bit counts, at least 0: about the share of equal phrases.

    `a` and `b` name structs with the counts and their number of phrases `n`.
    """
    def centred(x: str) -> list[Column]:
        n = F.col(f"{x}.n")
        parts = [part for c in COUNTS for part in (F.col(f"{x}.{c}").bitwiseAND(F.lit(HALF)),
                                                   F.shiftrightunsigned(f"{x}.{c}", 32))]
        return [(2 * p - n).cast("double") for p in parts]

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = F.array(*centred(a)), F.array(*centred(b))
    size = F.sqrt(dot(x, x) * dot(y, y))
    cosine = F.when(size > 0, dot(x, y) / size).otherwise(F.lit(0.0))
    same = F.col(f"{a}.lanes") == F.col(f"{b}.lanes")
    return F.when(same, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), cosine)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(part, guest, doc_id, text, next): each text with that of the next doc_id, the last with the first.

    Rows are split into ranges of doc_id with about as many rows each.  Each
    range also gets, as a guest, the first row of the following range, so no
    window spans the table.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)
    cuts = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<long>")
    part = F.size(F.filter(cuts, lambda c: c < F.col("doc_id")))
    docs = docs.withColumn("part", part)
    # One row per range, at most `parts` of them.
    firsts = [r.doc_id for r in docs.groupBy("part").agg(F.min("doc_id").alias("doc_id")).sort("part").collect()]
    owners = dict(zip(firsts, [firsts[-1], *firsts[:-1]])) if firsts else {}
    guests = docs.where(F.col("doc_id").isin(firsts))
    if owners:
        host = F.create_map(*[F.lit(x) for pair in owners.items() for x in pair])
        guests = guests.withColumn("part", F.size(F.filter(cuts, lambda c: c < host[F.col("doc_id")])))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    order = Window.partitionBy("part").orderBy("guest", "doc_id")
    return rows.withColumn("next", F.lead("text").over(order))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it.

    The edited text has its last quarter (rounded down, in code points) replaced
    by as many code points from the start of the next document, or by all of a
    shorter one.  Takes doc_id (long, unique) and text; null texts count as
    empty, rows without a doc_id are left out.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness of the text to its edited form and to the next document, 0 to 1).
    """
    quarter = F.floor(F.length("text") / 4).cast("int")
    texts = with_next_text(docs).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter),
        F.substring(F.coalesce("next", F.lit("")), F.lit(1), quarter)))
    forms = texts.select("part", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"), F.inline(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("form")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("form"))))).where("NOT (guest AND is_edited)")
    hashes = F.transform(F.split("form", PHRASE_END), lambda p: F.xxhash64(p))
    keys = ["part", "guest", "doc_id", "n_chars", "is_edited", "sha", "lanes"]
    # Hash before exploding, or each phrase's row would hash its whole text again.
    hashed = forms.select(*keys[:5], F.when(F.col("is_edited"), F.sha2("form", 256)).alias("sha"),
                          paragraph_lanes(F.col("form")).alias("lanes"), hashes.alias("hashes"))
    phrases = hashed.select(*keys, F.explode("hashes").alias("h"))
    sums = phrases.groupBy(*keys).agg(F.count("*").alias("n"), *phrase_counts(F.col("h")))
    vector = F.struct("lanes", "n", *COUNTS)
    order = Window.partitionBy("part").orderBy("guest", "doc_id", "is_edited")
    # In this order a text is followed by its edited form, and that by the next text.
    ahead = sums.select(*keys[:6], vector.alias("own"), F.lead("sha").over(order).alias("edited_sha256"),
                        F.lead(vector).over(order).alias("edited"), F.lead(vector, 2).over(order).alias("next"))
    text_of = lambda v: F.concat_ws("-", f"{v}.lanes", *[F.hex(f"{v}.{c}") for c in COUNTS])
    return ahead.where("NOT guest AND NOT is_edited").select(
        "doc_id", "n_chars", "edited_sha256", text_of("own").alias("fingerprint"),
        text_of("edited").alias("edited_fingerprint"), likeness("own", "edited").alias("near_edited"),
        likeness("own", "next").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited form, and their likeness."""
    return fingerprint_edits(documents(spark, tables_dir))
