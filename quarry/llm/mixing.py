"""Mixing sources to target weights with hierarchical budgets.

Documents are leaves of a tree, by default domain, language and source.  A
token budget flows down the tree by weight.  Where a subtree has too little
text even when repeated, its siblings take the shortage first; only what they
cannot take either goes to the relatives of an ancestor.  Each leaf then gives
whole passes over its documents and a prefix of one more, in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import column, other_columns, stored, text_or_empty

#: Hash ranges per leaf for finding where the last pass ends.
RANGE_BITS = 16


def estimated_tokens(text_col: str = "text") -> Column:
    """About four UTF-8 bytes a token; no text counts as none."""
    return F.ceil(F.octet_length(text_or_empty(text_col)) / 4).cast("bigint")


def _path(levels: Sequence[str]) -> Column:
    """One string for a place in the tree; null is a name of its own."""
    return F.concat(*[F.concat(F.lit("/"), F.coalesce(F.concat(F.lit("="), F.regexp_replace(column(x).cast("string"), "/", "//")), F.lit("-")))
                      for x in levels])


def _share_out(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weight; nobody gets more than they can hold.

    A child is full once the common level (budget for each unit of weight)
    reaches capacity / weight.  In that order, running sums tell which children
    fill up and what level the others end at.
    """
    level = F.col("capacity") / F.col("weight")
    family = Window.partitionBy("parent")
    upto = family.orderBy("level", "path").rowsBetween(Window.unboundedPreceding, 0)
    full = F.col("held") + F.col("level") * (F.sum("weight").over(family) - F.col("heavy")) <= F.col("budget")
    return (children.withColumn("level", level)
            .withColumn("held", F.sum("capacity").over(upto)).withColumn("heavy", F.sum("weight").over(upto))
            .withColumn("full", full)
            .withColumn("rest", F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(family))
            .withColumn("open", F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(family))
            .select("path", F.when(F.col("full"), F.col("capacity"))
                    .otherwise(F.least("capacity", F.col("weight") * F.greatest("rest", F.lit(0.0)) / F.when(F.col("open") > 0, F.col("open")).otherwise(1)))
                    .alias("budget")))


def _least_budget(tree: Sequence[DataFrame], min_epochs: int) -> DataFrame:
    """The least budget whose shares give each leaf ``min_epochs`` passes: (parent, least), one row.

    From the leaves up: the child that needs most for its weight sets the common
    level, at which its siblings get their weight's worth or all they can hold.
    """
    needs = tree[-1].select("path", (F.col("tokens") * float(min_epochs)).alias("least"))
    for nodes in reversed(tree):
        level = F.max(F.coalesce("least", F.lit(0.0)) / F.col("weight")).over(Window.partitionBy("parent"))
        needs = (nodes.join(needs, "path", "left").withColumn("level", level)
                 .groupBy(F.col("parent").alias("path")).agg(F.sum(F.least("capacity", F.col("level") * F.col("weight"))).alias("least")))
    return needs.withColumnRenamed("path", "parent")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float | None, weights: Mapping[tuple, float],
                 flatten: float, min_epochs: int, max_epochs: int) -> DataFrame:
    """Tokens that each leaf is to give: (path, tokens, budget).

    ``leaves`` holds the level columns and ``tokens``.  The tables here have a
    row for each node of the tree, not for each document.
    """
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0))) if budget is None else F.lit(float(budget))
    named = {("/" + "/".join("-" if x is None else "=" + str(x).replace("/", "//") for x in path)): float(w)
             for path, w in weights.items()}
    table = F.create_map(*[F.lit(x) for pair in named.items() for x in pair]) if named else None
    # What is left out has no tokens to give, so relatives make up for it.
    left_out = [path for path, weight in named.items() if weight <= 0]
    for depth in range(1, len(levels) + 1) if left_out else ():
        leaves = leaves.where(~_path(levels[:depth]).isin(left_out))
    tree = []
    for depth in range(1, len(levels) + 1):
        path = _path(levels[:depth])
        nodes = (leaves.groupBy((_path(levels[:depth - 1]) if depth > 1 else F.lit("")).alias("parent"), path.alias("path"))
                 .agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
                 .withColumn("capacity", F.col("tokens") * float(max_epochs)))
        natural = F.pow(F.col("tokens").cast("double"), F.lit(float(flatten)))
        nodes = nodes.withColumn("weight", natural if table is None else F.coalesce(F.try_element_at(table, F.col("path")), natural))
        tree.append(nodes)
    above = None
    for depth, nodes in enumerate(tree, 1):
        if above is not None:
            nodes = nodes.join(above.withColumnRenamed("path", "parent"), "parent")
        elif min_epochs > 0:
            least = stored(_least_budget(tree, min_epochs), "least-budget")
            nodes = nodes.join(least, "parent").withColumn("budget", F.greatest(total.cast("double"), "least"))
        else:
            nodes = nodes.withColumn("budget", total.cast("double"))
        above = stored(_share_out(nodes), f"budgets-{depth}")
    return (leaves.select(_path(levels).alias("path"), "tokens").join(above, "path"))


def mix_sources(docs: DataFrame, levels: Sequence[str] = ("domain", "lang", "source"),
                weights: Mapping[tuple, float] | None = None, budget: float | None = None, flatten: float = 0.7,
                min_epochs: int = 0, max_epochs: int = 4, seed: int = 11, id_col: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, with an ``epoch`` from 0.

    ``weights`` maps paths such as ``("web",)`` or ``("web", "en")`` to the
    weight among siblings; others weigh their own tokens to the power
    ``flatten`` (1 keeps the natural shares, 0 makes siblings equal), and a
    weight of 0 leaves a subtree out.  ``budget`` is in tokens, by default all
    that those taking part have.  No leaf repeats more than ``max_epochs`` times; if all
    together can't reach the budget, everything comes that often.  Every leaf
    gives at least ``min_epochs`` passes: the budget rises until each one's share
    covers them, so that the others repeat and the weights still hold.

    A leaf's prefix ends before the document that would pass its budget.  Null
    level values form a node of their own.  Documents without text cost nothing
    and are taken if their place in the seeded order is; leaves without any
    text give nothing.  Rows that share an id stay or go together.
    """
    count = estimated_tokens() if tokens is None else tokens
    slim = stored(docs.select(*[column(x) for x in levels], column(id_col).alias("_id"), count.alias("tokens"))
                  .withColumn("path", _path(levels)), "document-tokens")
    leaves = slim.groupBy(*[column(x) for x in levels]).agg(F.sum("tokens").alias("tokens"))
    # Whole passes, and what is left for one more. The sum of shares may be a
    # hair below a whole number of passes.
    plan = stored(leaf_budgets(leaves, levels, budget, weights or {}, flatten, min_epochs, max_epochs)
                  .withColumn("passes", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                  .select("path", F.greatest("passes", F.lit(min_epochs)).alias("passes"),
                          F.when(F.col("passes") >= min_epochs, F.col("budget") - F.col("passes") * F.col("tokens"))
                          .otherwise(0.0).alias("rest")), "leaf-plan")

    def place(id_column: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("passes"), id_column), 1)

    # Sum tokens by hash range first; documents are only ordered within the
    # one range of each leaf in which its budget runs out.
    ranged = (slim.join(plan.where("rest > 0"), "path").withColumn("place", place(F.col("_id")))
              .withColumn("range", F.shiftright("place", 63 - RANGE_BITS)))
    so_far = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    # A row for each leaf: the range in which its budget runs out.
    last = stored(ranged.groupBy("path", "range").agg(F.sum("tokens").alias("n"))
            .withColumn("upto", F.sum("n").over(so_far)).join(plan, "path")
            .where("upto > rest AND upto - n <= rest").select("path", "range", (F.col("upto") - F.col("n")).alias("before")), "leaf-ranges")
    within = Window.partitionBy("path").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = (ranged.join(last, ["path", "range"]).withColumn("upto", F.col("before") + F.sum("tokens").over(within))
            .groupBy("path").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("place"),
                                 F.min("range").alias("range"))
            .select("path", F.coalesce("place", F.shiftleft(F.col("range"), 63 - RANGE_BITS) - 1).alias("end")))
    cuts = stored(plan.join(ends, "path", "left").select("path", "passes", F.coalesce("end", F.lit(-1)).alias("end")), "leaf-cuts")

    kept = other_columns(docs, "epoch")
    return (docs.select(F.struct(*[column(x) for x in kept]).alias("row"), column(id_col).alias("_id"), _path(levels).alias("path"))
            .join(cuts, "path")
            .withColumn("times", F.col("passes") + (place(F.col("_id")) <= F.col("end")).cast("int")).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(0), F.col("times").cast("int") - 1)).alias("epoch"))
            .select("row.*", "epoch"))
