"""Uniform shuffle of a corpus into shards of exact sizes.

How many rows each source partition sends to each shard is drawn first, from
the multivariate hypergeometric law that a uniform shuffle of all rows would
follow.  With that matrix known, each partition permutes its own rows, hands
consecutive runs of them to the shards in one exchange, and the shards permute
what they received.  The result is a uniform shuffle whose shard sizes are
exact, and no single task ever sorts or holds the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import other_columns, stored, whole_row

#: Partitions are drawn in groups of this many, groups of groups above them.
FAN_OUT = 32


def _hypergeometric(pool: Column, marked: Column, draws: Column, u: Column) -> Column:
    """How many of ``draws`` rows out of ``pool`` hit its ``marked`` ones.

    Inverts the distribution function at ``u``.  The probabilities follow from
    one another by a ratio, so only their sum is needed to scale them; values
    more than twelve standard deviations off are beyond double precision.
    """
    rest = pool - marked
    mean = draws * marked / F.greatest(pool, F.lit(1))
    spread = F.sqrt(mean * (rest / F.greatest(pool, F.lit(1)))
                    * ((pool - draws) / F.greatest(pool - 1, F.lit(1)))) * 12 + 40
    low = F.greatest(F.lit(0), draws - rest, F.floor(mean - spread)).cast("bigint")
    high = F.least(draws, marked, F.ceil(mean + spread)).cast("bigint")
    bounds = F.array(F.struct(low.alias("low"), high.alias("high"), pool.alias("pool"),
                              marked.alias("marked"), draws.alias("draws"), u.alias("u")))

    def drawn(b: Column) -> Column:
        def following(weight: Column, x: Column) -> Column:
            return (weight * ((b["marked"] - x).cast("double") * (b["draws"] - x))
                    / ((x + 1).cast("double") * (b["pool"] - b["marked"] - b["draws"] + x + 1)))

        values = F.sequence(b["low"], b["high"])
        # The last weight is never used; its ratio may divide by zero.
        total = F.aggregate(
            values, F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum")),
            lambda a, x: F.struct(F.when(x < b["high"], following(a["weight"], x)).otherwise(0.0).alias("weight"),
                                  (a["sum"] + a["weight"]).alias("sum")),
            lambda a: a["sum"])
        return F.aggregate(
            values, F.struct(F.lit(1.0).alias("weight"), (b["u"] * total).alias("left"), b["low"].alias("x")),
            lambda a, x: F.struct(F.when(x < b["high"], following(a["weight"], x)).otherwise(0.0).alias("weight"),
                                  (a["left"] - a["weight"]).alias("left"),
                                  F.when(a["left"] > 0, x).otherwise(a["x"]).alias("x")),
            lambda a: a["x"])

    return F.element_at(F.transform(bounds, drawn), 1)


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that the parts decide."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2 ** 53))


def _draw_group(left: Column, members: Column, seed: int) -> Column:
    """Split what each shard takes from a group (``left``) among its members."""
    def one(acc: Column, member: Column) -> Column:
        counts = F.aggregate(
            acc["left"],
            F.struct(member["n"].alias("draws"), F.aggregate(acc["left"], F.lit(0).cast("bigint"), lambda a, m: a + m).alias("pool"),
                     F.expr("CAST(array() AS array<bigint>)").alias("counts")),
            lambda a, m: F.element_at(F.transform(
                F.array(_hypergeometric(a["pool"], m, a["draws"],
                                        _uniform(F.lit(seed), member["part"], F.size(a["counts"])))),
                lambda x: F.struct((a["draws"] - x).alias("draws"), (a["pool"] - m).alias("pool"),
                                   F.concat(a["counts"], F.array(x)).alias("counts"))), 1),
            lambda a: a["counts"])
        return F.element_at(F.transform(F.array(counts), lambda c: F.struct(
            F.zip_with(acc["left"], c, lambda m, x: m - x).alias("left"),
            F.concat(acc["rows"], F.array(F.struct(member["part"].alias("part"), c.alias("counts")))).alias("rows"))), 1)

    none = F.expr("CAST(array() AS array<struct<part:bigint,counts:array<bigint>>>)")
    return F.aggregate(members, F.struct(left.alias("left"), none.alias("rows")), one, lambda a: a["rows"])


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Rows that each partition sends to each shard: (part, counts).

    ``sizes`` holds (part, n).  Row sums are those sizes, column sums differ by
    at most one, and the matrix has the distribution a uniform shuffle gives it.
    Partitions are drawn through a tree, level by level, so that the draw runs
    in parallel however many partitions there are.
    """
    rows, last = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("part"), F.lit(0))).first()
    quota = F.array(*[F.lit(rows // shards + (s < rows % shards)).cast("bigint") for s in range(shards)])
    levels = max(1, math.ceil(math.log(last + 1, FAN_OUT) - 1e-9))
    nodes = None
    for level in range(levels):
        width = FAN_OUT ** (levels - 1 - level)
        groups = (sizes.groupBy(F.expr(f"part div {width}").alias("part")).agg(F.sum("n").alias("n"))
                  .groupBy(F.expr(f"part div {FAN_OUT}").alias("node"))
                  .agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("members")))
        held = (groups.withColumn("counts", quota) if nodes is None
                else groups.join(nodes.withColumnRenamed("part", "node"), "node"))
        nodes = held.select(F.explode(_draw_group(F.col("counts"), F.col("members"), seed + level)).alias("m")).select("m.*")
    return nodes


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 29,
                        block_rows: int = 100_000) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot`` there.

    Shard sizes differ by at most one row; slots run from 0 without gaps, and
    every order of all rows is equally likely.  Rows are told apart by their
    place, not by their values, so nulls, repeated rows and large groups of
    copies change nothing.  Input columns named shard or slot are replaced.
    ``block_rows`` bounds, on average, the rows that one task permutes at the end.
    """
    # Positions come from a random order, which must not be drawn twice: the
    # permuted rows are stored before anything is counted or sent.
    permuted = stored(
        docs.select(whole_row(docs).alias("row"), F.rand(seed).alias("first"), F.rand(seed + 1).alias("place"))
        .sortWithinPartitions("first")
        .select("row", "place", F.monotonically_increasing_id().alias("at"))
        .select("row", "place", F.shiftright("at", 33).alias("part"),
                F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("at")), "permuted")
    sizes = stored(permuted.groupBy("part").agg(F.count(F.lit(1)).alias("n")), "partition-sizes")
    # Where the run of each shard ends within the partition.
    ends = F.aggregate("counts", F.expr("CAST(array() AS array<bigint>)"), lambda a, x: F.concat(
        a, F.array(x + F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0)))))
    matrix = stored(communication_matrix(sizes, shards, seed)
                    .select("part", F.when(F.size("counts") > 0, ends).alias("ends")), "communication-matrix")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    blocks = max(1, math.ceil(total / shards / block_rows))
    dealt = permuted.join(matrix, "part").select(
        "row", "place", F.size(F.filter("ends", lambda end: end <= F.col("at"))).alias("shard"),
        F.floor(F.col("place") * blocks).cast("int").alias("block"))
    # Blocks of the final order: their sizes give each one its first slot.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
                    .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "slot-starts")
    placed = dealt.withColumn("nth", F.row_number().over(Window.partitionBy("shard", "block").orderBy("place")))
    kept = [F.col("row")[name].alias(name) for name in other_columns(docs, "shard", "slot")]
    return (placed.join(starts, ["shard", "block"])
            .select(*kept, F.col("shard"), (F.col("start") + F.col("nth") - 1).alias("slot")))
