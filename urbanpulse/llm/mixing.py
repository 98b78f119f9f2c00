"""A training mix that gives each source its share of the words.

Every source gets a target by its weight, at most a few times its own size.  Whole
passes over the source come first; what is left of the target is drawn by weighted
sampling without replacement (Efraimidis and Spirakis): each document draws an
exponential key, slower the better its quality, and those with the smallest keys
are taken until their words reach the target.

The keys are sorted only where the target is met: sums over ranges of keys find
that range.  A document then compares its key with its source's last one, so the
texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.llm.common import saved, whole_text
from urbanpulse.operators.ordering import with_position

#: Ranges that a source's keys are summed over.
RANGES = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_column: str = "text") -> Column:
    return F.regexp_count(whole_text(text_column), F.lit(WORD)).cast("long")


def text_quality(text_column: str = "text") -> Column:
    """From 0.1 to 1: the share of letters, marks and single spaces between them in the text."""
    text = whole_text(text_column)
    other = F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+ ?", ""))
    return F.greatest(F.lit(0.1), 1 - other / F.greatest(F.length(text), F.lit(1)))


def draw(quality: Column, seed: int, *identity: Column) -> Column:
    """An exponential key: the same for the same row and seed, on average 1 / quality."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / quality


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (with size and weight) plus ``target``: ``share`` of all sizes, dealt out by weight.

    No target exceeds ``most`` times its source's size; the excess goes to the
    other sources by weight until none is above.  ``sources`` must be stored.
    """
    limit = F.col("source_size") * F.lit(float(most))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not row[2]:
            break
        higher = ((row[0] or 0) * share - (row[1] or 0)) / row[2]
        if higher <= level:
            break
        level = higher
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit) if row[2] else limit)


def mixed(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 0,
          id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
          quality: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` as struct ``doc``: size, source_size, target and ``copies``, its times in the mix.

    Sources in order of their names, null last, have ``weights``, which repeat.
    ``share`` is the mix's size by that of all texts, and no source is taken more
    than ``most`` times.  ``quality`` (above 0) is a document's chance to come before
    others of its source; by default it follows from the text's letters.  The last
    document of a source is the one that brings it nearest to its target.  A null
    text has no words; repeated rows are taken together; a rerun gives the same mix.
    """
    quality = text_quality(text_column) if quality is None else quality
    identity = F.col(id_column), F.col(text_column)
    place = F.struct(draw(quality, seed, *identity).alias("key"), F.xxhash64(F.lit(seed + 1), *identity).alias("tie"))
    doc = docs.select(F.struct("*").alias("doc"), F.col(source_column).alias("source"),
                      word_count(text_column).alias("size"), place.alias("place"))
    # Keys lie between 0 and infinity; these ranges hold about as many documents each.
    part = F.floor((1 - F.exp(-F.col("place.key"))) * RANGES)
    rows = saved(doc.select("source", "size", "place", part.alias("part")), "mix-keys")
    sizes = saved(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    number = with_position(sizes, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") - 1).cast("int") % len(weights) + 1)
    targets = source_targets(saved(number.withColumn("weight", weight), "mix-weights"), share, most)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = saved(targets.select("source", "source_size", "target", passes.alias("passes"),
                                   (F.col("target") - passes * F.col("source_size")).alias("rest")), "mix-targets")

    def with_source(df: DataFrame, other: DataFrame) -> DataFrame:
        """Null is a source like any other."""
        other = other.withColumnRenamed("source", "_source")
        return df.join(other, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    # The range in which the sum of sizes passes the rest, then the last whole document before it does.
    order = Window.partitionBy("source").orderBy("part")
    parts = (rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
             .withColumn("until", F.sum("words").over(order)))
    met = (with_source(parts, targets.select("source", "rest")).where("rest > 0 and until > rest").groupBy("source")
           .agg(F.min("part").alias("met"), F.min_by(F.col("until") - F.col("words"), "part").alias("before")))
    within = with_source(rows, with_source(targets.select("source", "rest"), met)).where("part = met")
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    last = (within.withColumn("until", reached).where("until <= rest").groupBy("source")
            .agg(F.max("place").alias("last"), F.max("until").alias("until")))
    cuts = saved(with_source(with_source(targets, met), last)
                 .withColumn("gap", F.col("rest") - F.coalesce("until", "before")).drop("before", "until"), "mix-cuts")

    # Of the documents not drawn, one whose size is nearest to the gap may fill it.
    taken = (F.col("part") < F.col("met")) | F.coalesce((F.col("part") == F.col("met")) & (F.col("place") <= F.col("last")), F.lit(False))
    off = F.abs(F.col("size") - F.col("gap"))
    filler = (with_source(rows, cuts).where(~taken & (off < F.col("gap"))).groupBy("source")
              .agg(F.min_by("place", F.struct(off, "place")).alias("filler")))
    cuts = saved(with_source(cuts, filler), "mix-fillers")
    drawn = F.coalesce((taken | F.coalesce(F.col("place") == F.col("filler"), F.lit(False))), F.lit(False))
    return (with_source(doc.withColumn("part", part), cuts)
            .select("doc", "size", "source_size", "target", (F.col("passes") + drawn.cast("long")).alias("copies")))


def repeated_by_mix(mix: DataFrame) -> DataFrame:
    """The documents of :func:`mixed` as training rows: each as often as the mix takes it, with its pass from 0."""
    return (mix.where("copies > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)))
            .select("doc.*", "pass"))
