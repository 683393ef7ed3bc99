"""Mixing sources to target weights by exact word budgets.

Each source has a budget of words.  Its documents stand in a random but repeatable
order, by a hash of their id and text; a distributed prefix sum over that order says how
many words come before each document, and the source is cut exactly where its budget
ends.  A budget beyond the source's size repeats it: whole passes first, then the start
of the order once more.

The order is split into ranges of the hash, which is uniform.  Prefix sums run inside a
range, and a second, tiny sum over range totals joins them, so a source with most of the
rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strandline.session import stage_table

ROWS_PER_RANGE = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: F.Column) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: ``share`` of all words, dealt by weight, at most ``max_epochs`` passes.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in code point
    order, null last, take the weights in turn.  What a full source cannot take goes to the
    others by weight until none is above its limit; that is the level L at which
    sum(min(limit, L * weight)) is the whole, found from sources sorted by limit / weight.
    """
    everyone = W.orderBy(F.col("source").asc_nulls_last())
    rising = W.orderBy("ratio", F.col("source").asc_nulls_last())
    every = W.partitionBy()
    turn = F.pmod(F.row_number().over(everyone) - 1, F.lit(len(weights))) + 1
    limit = F.col("source_size") * F.lit(float(max_epochs))
    return (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
            .withColumn("ratio", limit / F.col("weight"))
            .withColumn("full", F.coalesce(F.sum(limit).over(rising.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(rising.rowsBetween(W.currentRow, W.unboundedFollowing)))
            .withColumn("whole", F.sum("source_size").over(every) * F.lit(float(share)))
            .withColumn("level", (F.col("whole") - F.col("full")) / F.col("open"))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(every))
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: list[float], share: float = 1.0, max_epochs: float = 2.0) -> DataFrame:
    """Every row's ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes of it.

    ``docs`` has doc_id, source, size and ``hash``, which orders a source's rows.  All rows
    come back; ``taken`` counts repeats, so it is between 0 and ``max_epochs`` sizes
    (rounded up to whole passes).  At most one row per source is taken in part.  Equal rows
    keep their own places.  Rows without words take none.  ``position`` is the number of
    words before the row in its source.
    """
    ranges = F.greatest(F.lit(1), F.ceil(F.col("rows") / ROWS_PER_RANGE)).cast("long")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, max_epochs)
    plan = targets.alias("t").join(sizes.select("source", ranges.alias("ranges")).alias("s"),
                                   F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "ranges")
    plan = stage_table(plan, "mix-targets")
    # 31 bits of the hash, cut into equal ranges.
    place = F.shiftrightunsigned("hash", 33)
    dealt = (docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
             .select("d.*", "source_size", "target", F.shiftright(place * F.col("ranges"), 31).alias("range")))
    totals = dealt.groupBy("source", "range").agg(F.sum("size").alias("total"))
    before = totals.select(
        "source", "range", (F.sum("total").over(W.partitionBy("source").orderBy("range")) - F.col("total")).alias("before"))
    order = W.partitionBy("source", "range").orderBy(place, "hash", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    placed = (dealt.withColumn("inside", F.coalesce(F.sum("size").over(order), F.lit(0))).alias("d")
              .join(before.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.range") == F.col("b.range")))
              .select("d.*", (F.col("inside") + F.col("before")).alias("position")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = budget - epochs * F.col("source_size")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("position")))
    return (placed.withColumn("epochs", epochs)
            .withColumn("taken", epochs * F.col("size") + partly)
            .withColumn("copies", epochs + (2 * partly >= F.greatest(F.col("size"), F.lit(1))).cast("long"))
            .drop("range", "inside", "epochs"))


def describe(docs: DataFrame) -> DataFrame:
    """The short row that stands for a document while budgets are worked out."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("hash"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.0, max_epochs: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as the mix takes them.

    Texts stay whole: the one document per source that a budget cuts through is in if at
    least half of it is.  Repeated rows share one place in the order and one verdict.
    Every column is kept.
    """
    rows = describe(docs).groupBy("doc_id", "source", "hash").agg(F.sum("size").alias("size"))
    copies = mix(rows, weights, share, max_epochs).where("copies > 0").select(F.struct("doc_id", "hash", "copies").alias("taken"))
    # All columns of a document travel in one, so that none can clash with the mix's own.
    whole = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("taken.doc_id")) & (F.xxhash64("doc.doc_id", "doc.text") == F.col("taken.hash"))
    return (whole.join(copies, same)
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("taken.copies").cast("int")))).select("doc.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a training mix takes of every document: weights 5, 2, 1 in turn, 150 % of all words."""
    docs = stage_table(describe(spark.read.parquet(f"{root}/documents.parquet")), "mix-sizes")
    return mix(docs, [5.0, 2.0, 1.0], share=1.5).select("doc_id", "source", "size", "source_size", "target", "taken")
