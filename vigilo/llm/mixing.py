"""Mix sources to target weights along a low-discrepancy schedule.

Every source's documents are laid end to end in a shuffled but repeatable order and cut into
blocks of equally many words. The schedule is a row of slots: the golden-ratio sequence gives each
slot a point in [0, 1), and the source whose share of the cumulative weights covers that point
fills the slot. So after any number of slots, each source has had its share almost exactly. The
n-th slot of a source takes its n-th block, starting over after the last. All steps are
DataFrame operations, and no step needs all rows of a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.tables import materialize, quote

BLOCK = 1024
MOST_PASSES = 3
GOLDEN = 0.6180339887498949
#: Rows are numbered inside groups of about this size, and the groups one level up.
GROUP = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed, carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """``source, source_size, target, low, high`` of sized rows ``source, size``; one row per source.

    Sources by code point, null last, weigh 1, 2, 3, 1, ... and share the total. No target exceeds
    ``most_passes`` times its source; what is above goes to the others by weight. ``low`` and
    ``high`` bound the source's part of [0, 1).
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    weighed = sizes.withColumn("weight", F.pmod(F.row_number().over(order) - 1, F.lit(3)) + 1)
    # The sources that reach their limit first have the smallest limit for their weight. Each row
    # gets the words per weight that the sources from it on would share if all before it stood at
    # their limit. This grows as long as sources belong at their limit, so its maximum is the answer.
    limit = F.col("source_size") * most_passes
    by_limit = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward))
    targets = levels.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("level").over(whole)))
    share = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.sum("target").over(whole)
    return targets.withColumn("high", share).withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0))).select("source", "source_size", "target", "low", "high")


def laid_out(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The non-empty rows with ``start``, the words of their source before them in shuffled order.

    Rows are summed in groups, and only the groups' sums are added up along a source.
    """
    held = sized.where("size > 0")
    groups = max(held.count() // GROUP, 1)
    dealt = held.withColumn("group", F.pmod("place", F.lit(groups)))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("source", "group").agg(F.sum("size").alias("in_group"))
    sums = sums.withColumn("earlier", F.coalesce(F.sum("in_group").over(before), F.lit(0)))
    sums = sums.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "target")
    inside = Window.partitionBy("source", "group").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.alias("p").join(sums.alias("s"), F.expr("p.source <=> s.source AND p.group = s.group"))
    return joined.select("p.doc_id", "p.place", "p.source", "p.size", (F.col("earlier") + F.col("ahead")).alias("start"), "source_size", "target")


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``source, rank, slot``: which source fills each slot, and how many slots it had before.

    A source gets exactly the slots that its target needs. The sequence may give it a few more,
    which are dropped, or a few less, which follow at the end of the schedule.
    """
    slots = int(targets.agg(F.coalesce(F.ceil(F.sum("target") / block), F.lit(0))).first()[0])
    ends = targets.where("high > low").select("source", "low", "high", F.ceil(F.round("target") / block).alias("needed"))
    # Sources are looked up by cell of [0, 1), so the join has a key and each slot meets few sources.
    cells = ends.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * GROUP), F.floor(F.col("high") * GROUP))))
    drawn = targets.sparkSession.range(slots).withColumn("point", F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0)))
    drawn = drawn.withColumn("cell", F.floor(F.col("point") * GROUP)).join(cells, "cell").where("point >= low AND point < high")
    drawn = drawn.withColumn("stretch", F.floor(F.col("id") / GROUP))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = drawn.groupBy("source", "stretch").agg(F.count("*").alias("n"))
    sums = sums.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy("source", "stretch").orderBy("id")) - 1
    ranked = drawn.withColumn("inside", inside).alias("d").join(sums.alias("s"), F.expr("d.source <=> s.source AND d.stretch = s.stretch"))
    ranked = ranked.select("d.source", (F.col("earlier") + F.col("inside")).alias("rank"), F.col("id").alias("slot"), "needed").where("rank < needed").drop("needed")
    had = sums.groupBy("source").agg(F.sum("n").alias("had"))
    short = ends.alias("e").join(had.alias("h"), F.expr("e.source <=> h.source"), "left").select("e.source", "needed", F.coalesce("had", F.lit(0)).alias("had")).where("had < needed")
    late = short.select("source", F.explode(F.sequence("had", F.col("needed") - 1)).alias("rank"))
    return ranked.unionByName(late.select("source", "rank", (F.col("rank") + slots).alias("slot")))


def place() -> Column:
    """Where a document lies in its source's shuffled order; also tells apart documents that share a doc_id."""
    return F.xxhash64("doc_id", "source", F.xxhash64("text"))


def mix(docs: DataFrame, block: int = BLOCK, most_passes: int = MOST_PASSES) -> tuple[DataFrame, DataFrame]:
    """The sized rows of ``docs`` (``doc_id, source, text``), and the mixture.

    The mixture has ``slot, doc_id, place, source, pass, first, words``: at this slot, ``words`` words of the
    document from its word ``first`` on, for the ``pass``-th time. Each source gives its target to the word.
    Null and empty texts have no words and aren't taken. Null is a source like others. Rows that
    repeat are documents of their own; ``place`` tells apart documents with one doc_id.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place().alias("place")))
    targets = materialize(source_targets(sized, most_passes))
    laid = laid_out(sized, targets).withColumn("all", F.round("target").cast("long"))
    passes = F.floor((F.col("all") - F.col("start") - 1) / F.col("source_size"))
    turns = laid.where("start < all").withColumn("pass", F.explode(F.sequence(F.lit(0), passes)))
    turns = turns.withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
    turns = turns.withColumn("end", F.least(F.col("start") + F.col("size"), "all"))
    ranks = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))
    pieces = turns.withColumn("rank", F.explode(ranks))
    begin, end = F.greatest("start", F.col("rank") * block), F.least("end", (F.col("rank") + 1) * block)
    pieces = pieces.withColumn("first", begin - F.col("start")).withColumn("words", end - begin)
    mixture = pieces.alias("p").join(schedule(targets, block).alias("s"), F.expr("p.source <=> s.source AND p.rank = s.rank"))
    totals = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select("d.*", "source_size", "target")
    return totals, mixture.select("slot", "doc_id", "place", "p.source", "pass", "first", "words")


def taken_words(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, first_slot``: what the mixture takes of each document, repeats counted.

    ``first_slot`` is the place in the schedule where the document is read first, null if it never is.

    Rows of ``docs`` that repeat in full share what the mixture takes of them in equal parts.
    """
    totals, mixture = mix(docs)
    same = ["doc_id", "place"]
    taken = mixture.groupBy(same).agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    rows = totals.groupBy(*same, "source", "size", "source_size", "target").agg(F.count("*").alias("rows"))
    joined = rows.alias("r").join(taken.alias("t"), F.expr("r.doc_id <=> t.doc_id AND r.place = t.place"), "left")
    each = joined.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    share = F.floor((F.coalesce("taken", F.lit(0)) + F.col("row") - 1) / F.col("rows"))
    return each.select("r.doc_id", "size", "source_size", "target", share.alias("taken"), "first_slot")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mixture reads them: a row for each pass that begins the document, in the schedule's order, all columns kept.

    Documents of sources above their target may be missing, those of sources below may repeat.
    """
    _, mixture = mix(docs)
    begun = mixture.where("first = 0").groupBy("doc_id", "place").agg(F.collect_list("slot").alias("slots"))
    rows = docs.select("doc_id", place().alias("place"), F.struct(*map(quote, docs.columns)).alias("row"))
    met = rows.alias("d").join(begun.alias("b"), F.expr("d.doc_id <=> b.doc_id AND d.place = b.place"))
    once = met.select("d.*", "slots").dropDuplicates(["doc_id", "place"])
    return once.select("row", F.explode("slots").alias("slot")).orderBy("slot").select("row.*")
