"""Mix sources to target weights: exact word targets, drawn in blocks and dealt to output shards.

1. Every source gets a word target by weight; no target exceeds ``REPEATS``
   times the source's size, and what is cut off goes to the others by weight.
2. A hash permutes the documents of a source and cuts them into blocks. A
   target takes whole passes over all blocks, then the first blocks of one more
   pass, then part of one last block, so it is met to the word.
3. The drawn blocks are dealt to shards by a splitting tree: each node halves
   its number of slots and draws, source by source, how many blocks go left
   (a multivariate hypergeometric draw by inversion). Every shard so gets an
   honest random mix while all source totals stay exact.

All steps are joins, aggregates and column expressions. Tables of sources,
blocks and shards stay small: a source has at most about ``MOST_BLOCKS``
blocks, however large it is. Draws come from hashes, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmflow.llm.tables import settled

WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2
BLOCK_WORDS = 20_000
MOST_BLOCKS = 10_000
LEVELS = 5


def n_words(text: Column) -> Column:
    """Number of words between white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """``source``, its number by code point (null last), ``source_size`` and ``target`` words."""
    # These windows see one row per source.
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("number", number).withColumn("weight", weight).withColumn("most", F.col("source_size") * repeats)
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    filled = ranked.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    shared = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(whole)
    target = F.least(F.col("most").cast("double"), F.coalesce(shared * F.col("weight"), F.col("most").cast("double")))
    return filled.select("source", "number", "source_size", target.alias("target"))


def _log_factorial(x: str) -> str:
    """SQL for ln(x!) by Stirling's series at x + 8."""
    small = " * ".join(f"({x} + {k}D)" for k in range(1, 8))
    z = f"({x} + 8D)"
    return f"(({z} - 0.5D) * ln({z}) - {z} + 0.9189385332046727D + 1D / (12D * {z}) - 1D / (360D * pow({z}, 3)) - ln({small}))"


def _drawn(population: str, marked: str, draws: str, chance: str) -> str:
    """SQL for a hypergeometric draw by inversion: how many of ``draws`` are marked."""
    mean = f"({draws} * {marked} / greatest({population}, 1D))"
    spread = f"(10D * sqrt({mean} + 1D) + 10D)"
    low = f"cast(greatest(0D, {draws} + {marked} - {population}, floor({mean} - {spread})) as long)"
    high = f"cast(least({draws}, {marked}, ceil({mean} + {spread})) as long)"
    f = _log_factorial
    chance_of = (
        f"exp({f(marked)} - {f('k')} - {f(f'({marked} - k)')} + {f(f'({population} - {marked})')} - {f(f'({draws} - k)')}"
        f" - {f(f'({population} - {marked} - {draws} + k)')} - {f(population)} + {f(draws)} + {f(f'({population} - {draws})')})"
    )
    return (
        f"aggregate(sequence({low}, {high}), named_struct('sum', 0D, 'at', {low}),"
        f" (s, k) -> if(s.sum >= {chance}, s, named_struct('sum', s.sum + {chance_of}, 'at', k)), s -> s.at)"
    )


def deal_blocks(quotas: DataFrame, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """Deal ``blocks`` of every source ``number`` to 2^levels shards: ``number``, ``shard``, ``dealt``."""
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("number", F.col("blocks").cast("double").alias("q")))).alias("own"))
    nodes = nodes.select(F.lit(0).cast("long").alias("node"), "own")
    chance = f"(pmod(xxhash64({seed}, level, node, o.number), 9007199254740992L) / 9007199254740992D)"
    draw = _drawn("a.population", "o.q", "a.draws", chance)
    for level in range(levels):
        total = F.expr("aggregate(own, 0D, (t, o) -> t + o.q)")
        split = F.expr(
            f"""aggregate(own, named_struct('population', total, 'draws', floor(total / 2) * 1D, 'left', cast(array() as array<double>)),
                (a, o) -> transform(array({draw}), d -> named_struct('population', a.population - o.q, 'draws', a.draws - d, 'left',
                array_append(a.left, d * 1D)))[0], a -> a.left)"""
        )
        nodes = nodes.withColumn("total", total).withColumn("level", F.lit(level)).withColumn("left", split)
        sides = "array(named_struct('node', 2 * node, 'own', {}), named_struct('node', 2 * node + 1, 'own', {}))"
        one = "zip_with(own, left, (o, d) -> named_struct('number', o.number, 'q', {}))"
        nodes = nodes.select(F.expr("inline(" + sides.format(one.format("d"), one.format("o.q - d")) + ")"))
    return nodes.select(F.col("node").alias("shard"), F.inline("own")).select("number", "shard", F.col("q").cast("long").alias("dealt"))


def _told_apart(id_col: str, text_col: str) -> Column:
    """A hash of the text for rows without an id, else null, which hashes skip."""
    return F.when(F.col(id_col).isNull(), F.xxhash64(text_col))


def plan_mixture(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[int] = WEIGHTS,
    share: float = SHARE, repeats: int = REPEATS, levels: int = LEVELS, seed: int = 0, keep: Sequence[str] = (),
) -> DataFrame:
    """What the mix takes of every row: ``size``, ``source_size``, ``target``, ``taken`` (words) and ``draws`` (shard and words of each).

    A null source is a source of its own, listed last. Rows without words are
    never drawn. A document is drawn at most ``repeats`` times; at most one per
    source is taken in part. Null and repeated ids are planned row by row; rows
    without an id are told apart by their text. ``keep`` names columns of ``docs``
    to hand on.
    """
    told = _told_apart(id_col, text_col).alias("told")
    sizes = docs.select(F.col(id_col).alias("id"), told, F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"), *keep)
    sizes = settled(sizes, "sizes")
    targets = settled(source_targets(sizes, weights, share, repeats), "targets")
    blocks = F.least(F.lit(MOST_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS) + 1)
    order = F.xxhash64("id", "told", "size", F.lit(seed))
    dealt = sizes.join(F.broadcast(targets) if targets.count() <= MOST_BLOCKS else targets, sizes["source"].eqNullSafe(targets["source"]))
    dealt = dealt.drop(targets["source"]).withColumn("block", F.pmod(order, blocks))

    by_source = Window.partitionBy("number")
    held = dealt.where("size > 0").groupBy("number", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(by_source.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.col("upto") - F.col("words") + F.col("pass") * F.col("source_size")
    drawn = (
        held.withColumn("upto", upto)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("room", F.least(F.col("words"), F.round("target").cast("long") - start))
        .where("room > 0")
        .withColumn("nth", F.row_number().over(by_source.orderBy(F.xxhash64("pass", "block", F.lit(seed)), "pass", "block")))
    )
    drawn = settled(drawn.select("number", "block", "pass", "words", "room", "nth"), "drawn_blocks")
    shards = deal_blocks(drawn.groupBy("number").agg(F.count("*").alias("blocks")), levels, seed).where("dealt > 0")
    places = shards.withColumn("last", F.sum("dealt").over(by_source.orderBy("shard"))).select(
        "number", "shard", F.explode(F.expr("sequence(int(last - dealt + 1), int(last))")).alias("nth")
    )
    placed = drawn.join(places, ["number", "nth"])
    draws = placed.groupBy("number", "block").agg(
        F.array_sort(F.collect_list(F.struct("pass", "shard", "room"))).alias("block_draws"), F.max(F.col("room") < F.col("words")).alias("cut")
    )
    joined = dealt.join(draws, ["number", "block"], "left")
    inside = Window.partitionBy("number", "block").orderBy(order, "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = joined.where("not coalesce(cut, false)").withColumn("before", F.lit(0).cast("long"))
    part = joined.where("cut").withColumn("before", F.sum("size").over(inside) - F.col("size"))
    each = "transform(block_draws, d -> named_struct('shard', d.shard, 'words', if(cut, greatest(0L, least(size, d.room - before)), size)))"
    taken = F.expr(f"if(size > 0, filter(coalesce({each}, array()), d -> d.words > 0), array())")
    out = whole.unionByName(part).withColumn("draws", taken)
    total = F.expr("aggregate(draws, 0L, (t, d) -> t + d.words)")
    return out.select(F.col("id").alias(id_col), "size", "source_size", "target", total.alias("taken"), "draws", *keep)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: the drawn rows of ``docs``, once per draw, with their ``shard``, shuffled within shards.

    A document taken in part keeps its first words, joined by single blanks.
    Every row is drawn on its own, also with a null or repeated id: the rows are
    written with a number first, by which their draws find them again.
    Options are those of :func:`plan_mixture`.
    """
    kept = docs.drop("shard")
    numbered = settled(kept.withColumn("_row", F.monotonically_increasing_id()), "numbered_rows")
    plan = plan_mixture(numbered, id_col, text_col, source_col, **options, keep=["_row"])
    plan = plan.select("_row", F.col("size").alias("_size"), F.col("draws").alias("_draws")).where("size(_draws) > 0")
    rows = numbered.join(plan, "_row").withColumn("_told", _told_apart(id_col, text_col)).withColumn("_draw", F.explode("_draws"))
    words = F.split(F.trim(F.regexp_replace(text_col, r"[ \t-\r]+", " ")), " ")
    text = F.when(F.col("_draw.words") < F.col("_size"), F.array_join(F.slice(words, F.lit(1), F.col("_draw.words").cast("int")), " ")).otherwise(F.col(text_col))
    mixed = rows.withColumn(text_col, text).withColumn("shard", F.col("_draw.shard"))
    order = F.xxhash64(id_col, "_told", "_draw.shard", F.lit(1))
    return mixed.withColumn("_order", order).sortWithinPartitions("shard", "_order").select(*kept.columns, "shard")
