"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph is hashed to a vector of ``LANES`` small odd numbers around 0,
and a document's fingerprint is the sum of its paragraphs' vectors modulo
2^32. The order of paragraphs does not matter, and a paragraph can be added to
or taken from a stored fingerprint without reading the document again. As the
vectors of different paragraphs are independent, the cosine of two
fingerprints estimates the share of paragraphs that two documents have in
common, with an error of about 1 / sqrt(``LANES``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 64
MODULUS = 1 << 32


def _wrapped(x: Column) -> Column:
    """``x`` modulo 2^32, as a number around 0."""
    return F.pmod(x + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text's non-blank lines (array of ``LANES`` numbers; all 0 for an empty or null text)."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.trim(p) != "")
    digests = F.transform(lines, lambda p: F.sha2(p, 256))

    def lane(i: Column) -> Column:
        def digit(digest: Column) -> Column:
            code = F.ascii(F.substring(digest, i, F.lit(1)))
            return (code - F.when(code > 57, 87).otherwise(48)) * 2 - 15

        return F.aggregate(digests, F.lit(0).cast("long"), lambda total, digest: total + digit(digest), _wrapped)

    return F.transform(F.sequence(F.lit(1), F.lit(LANES)), lane)


def combined(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both ``a`` and ``b``."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x + y))


def without(a: Column, b: Column) -> Column:
    """Fingerprint ``a`` after taking out the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x - y))


def likeness(a: Column, b: Column) -> Column:
    """Estimated likeness of two fingerprints, 0 to 1; exactly 1 for equal ones."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda t, v: t + v)
    size = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / size)))


def as_string(a: Column) -> Column:
    """Hexadecimal form of a fingerprint, eight digits a lane."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(F.pmod(x, F.lit(MODULUS))), 8, "0")), "")


def with_next(docs: DataFrame, id_col: str, columns: list[str], added: dict[str, Column]) -> DataFrame:
    """``docs`` with the columns ``added`` and with ``next``: the ``columns`` of the row that follows by descending id; after the last comes the first.

    Rows are dealt to id ranges of about equal size, each sorted on its own, so
    no task sees all rows. Only the last row of a range looks up its follower,
    the row with the highest id of the next range. Rows with a null id have no
    follower.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []
    literal = F.array(*(F.lit(c) for c in sorted(set(cuts))))
    part = F.when(F.col(id_col).isNull(), -1).otherwise(F.size(F.filter(literal, lambda c: c < F.col(id_col))))
    placed = docs.withColumns(added).withColumn("_range", part)
    heads = docs.select(id_col).withColumn("_range", part).where("_range >= 0").groupBy("_range").agg(F.max(id_col).alias("head"))
    # One row per range from here on: each range is followed by the one below it, the lowest by the highest.
    order = Window.orderBy(F.desc("_range"))
    below = F.coalesce(F.lead("head").over(order), F.first("head").over(order))
    follows = heads.select("_range", below.alias("head"))
    bodies = docs.join(F.broadcast(follows.select("head").distinct()), F.col(id_col) == F.col("head")).dropDuplicates(["head"])
    bodies = bodies.withColumns(added)
    edge = follows.join(bodies.select("head", F.struct(*columns).alias("_edge")), "head").select("_range", "_edge")
    inside = F.lead(F.struct(*columns)).over(Window.partitionBy("_range").orderBy(F.desc(id_col), *columns[:1]))
    joined = placed.withColumn("_inside", F.when(F.col("_range") >= 0, inside)).join(edge, "_range", "left")
    return joined.withColumn("next", F.coalesce("_inside", "_edge")).drop("_range", "_inside", "_edge")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts before and after an edit that overwrites their second half.

    The last half of a text (rounded down, in code points) is replaced by as
    many code points from the start of the following text, by descending id.
    ``near_edited`` and ``near_next`` say how alike the fingerprint is to that
    of the edited and of the following text. Null texts count as empty; for a
    null id no text follows. Rows that repeat an id follow each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    start = F.substring("text", F.lit(1), n - half)
    edited = F.concat(start, F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), half))
    out = with_next(own, "id", ["text", "print"], {"print": fingerprint(F.col("text"))}).select("id", "print", F.col("next.print").alias("after"), n.cast("long").alias("n_chars"), edited.alias("edited"))
    out = out.withColumn("sha", F.sha2("edited", 256)).withColumn("changed", fingerprint(F.col("edited")))
    return out.select(
        F.col("id").alias(id_col),
        "n_chars",
        F.col("sha").alias("edited_sha256"),
        as_string(F.col("print")).alias("fingerprint"),
        as_string(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("changed")).alias("near_edited"),
        F.when(F.col("after").isNull(), 0.0).otherwise(likeness(F.col("print"), F.col("after"))).alias("near_next"),
    )
