"""Mixing sources to target weights by hierarchical budgeting.

Documents form a tree, such as domain, language, source. A token budget is divided from
the top down by the weights of each node's children. A child that has too little text
takes all it has, and what it leaves goes to its siblings; only when a whole family is
short do the siblings of its parent get the rest. A leaf then gives whole epochs of its
text and a prefix of one more, in an order shuffled by a seed.

Only sums by node and by slices of the shuffled order are compared; the texts are read
once more to pick the documents and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.rows import key_columns, without
from tablescope.sources.workspace import written

LEVELS = ("domain", "lang", "source")
SEPARATOR = "\x1f"
# The shuffled order of a leaf is summed in 2 ** 12 slices of equal width.
ORDER_BITS, SLICE_BITS = 63, 51


def about_tokens() -> Column:
    """A document's tokens, taken as a quarter of its bytes and one for its end."""
    return F.coalesce(F.octet_length("text") / 4, F.lit(0)).cast("long") + 1


def _weight(path: Column, weights: Mapping[tuple[str, ...], float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for key, weight in weights.items() for x in (SEPARATOR.join(key), float(weight))])
    return F.coalesce(F.try_element_at(table, path), F.lit(1.0))


def _divide(nodes: DataFrame) -> DataFrame:
    """Divide each ``parent``'s ``of_parent`` among its nodes by ``weight``, none above its ``capacity``."""
    family = Window.partitionBy("parent")
    scarcest = family.orderBy(F.col("capacity") / F.col("weight"), "path").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumns({
        "taken": F.coalesce(F.sum("capacity").over(scarcest), F.lit(0.0)),
        "weight_left": F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(scarcest), F.lit(0.0)),
    })
    short = F.col("capacity") * F.col("weight_left") <= F.col("weight") * (F.col("of_parent") - F.col("taken"))
    nodes = nodes.withColumn("short", short)
    left = F.col("of_parent") - F.coalesce(F.sum(F.when(F.col("short"), F.col("capacity"))).over(family), F.lit(0.0))
    share = left * F.col("weight") / F.sum(F.when(~F.col("short"), F.col("weight"))).over(family)
    return nodes.withColumn("budget", F.when(F.col("short"), F.col("capacity")).otherwise(F.least("capacity", share)))


def budgets(leaves: DataFrame, total: float, weights: Mapping[tuple[str, ...], float], depth: int) -> DataFrame:
    """``leaf, budget`` in tokens for leaves given as ``path`` (an array of ``depth`` names) and ``capacity``."""
    def upto(d: int) -> Column:
        return F.array_join(F.slice("path", 1, d), SEPARATOR)

    for d in range(1, depth + 1):  # a node of weight 0 gets nothing, nor does anything below it
        leaves = leaves.where(_weight(upto(d), weights) > 0)
    given = None
    for d in range(1, depth + 1):
        nodes = leaves.groupBy(upto(d - 1).alias("parent"), upto(d).alias("path")).agg(F.sum("capacity").cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(F.col("path"), weights))
        nodes = nodes.withColumn("of_parent", F.lit(float(total))) if given is None else nodes.join(given, "parent")
        given = _divide(nodes).select(F.col("path").alias("parent"), F.col("budget").alias("of_parent"))
    return given.select(F.col("parent").alias("leaf"), F.col("of_parent").alias("budget"))


def mix(docs: DataFrame, weights: Mapping[tuple[str, ...], float] | None = None, share: float = 1.0, max_epochs: int = 1, levels: Sequence[str] = LEVELS,
        seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """``docs`` chosen to the target weights, with ``epoch`` (from 0); a document comes once in each epoch that takes it.

    ``weights`` gives nodes by their path from the top, such as ``("web", "en")``; those not
    named weigh 1, and 0 leaves a node out. The budget is ``share`` of all tokens in
    ``docs``. No leaf is read more than ``max_epochs`` times, so less than the budget comes
    when there is too little text. A level that ``docs`` lacks, and a null in one, is a
    node with an empty name. The prefix ends with the document that reaches the budget, so a
    leaf with a budget is never empty; rows that repeat both id and text are taken together.
    ``tokens`` counts a document's tokens, by default from its bytes. An own column
    ``epoch`` is replaced.
    """
    docs = without(docs, "epoch")
    have = {c.lower() for c in docs.columns}
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")) if c.lower() in have else F.lit("") for c in levels]
    leaf = F.array_join(F.array(*names), SEPARATOR)
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns()), 64 - ORDER_BITS)
    rows = docs.select(F.array(*names).alias("path"), leaf.alias("leaf"), order.alias("place"), (about_tokens() if tokens is None else tokens).alias("tokens"))
    rows = written(rows, "mixture-rows").withColumn("slice", F.shiftright("place", SLICE_BITS))

    slices = written(rows.groupBy("path", "leaf", "slice").agg(F.sum("tokens").alias("tokens")), "mixture-slices")
    total = slices.agg(F.sum("tokens")).first()[0] or 0
    leaves = slices.groupBy("path", "leaf").agg(F.sum("tokens").alias("available"))
    given = budgets(leaves.select("path", (F.col("available") * max_epochs).alias("capacity")), share * total, weights or {}, len(levels))
    given = leaves.join(given, "leaf").withColumn("epochs", F.floor(F.col("budget") / F.col("available") + 1e-9))
    rest = F.col("budget") - F.col("epochs") * F.col("available")
    # What rounding leaves of a budget of whole epochs must not take a document.
    given = written(given.select("leaf", "epochs", F.when(rest > 1e-9 * F.col("budget"), rest).otherwise(0.0).alias("rest")), "mixture-budgets")

    # The slice in which the prefix ends, and the first place in it that reaches the budget.
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = slices.select("leaf", "slice", "tokens", before.alias("before")).join(given, "leaf").where("before < rest and before + tokens >= rest")
    inside = rows.select("leaf", "slice", "place", "tokens").join(last.select("leaf", "slice", "before", "rest"), ["leaf", "slice"])
    so_far = F.sum("tokens").over(Window.partitionBy("leaf", "slice").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ends = inside.withColumn("so_far", F.col("before") + so_far).where("so_far >= rest").groupBy("leaf").agg(F.min("place").alias("last_place"))
    chosen = written(given.join(ends, "leaf", "left").select("leaf", "epochs", F.coalesce("last_place", F.lit(-1)).alias("last_place")), "mixture-chosen")

    copies = (F.col("chosen.epochs") + (order <= F.col("chosen.last_place")).cast("int")).cast("int")
    taken = docs.alias("docs").join(chosen.alias("chosen"), leaf == F.col("chosen.leaf")).where(copies > 0)
    return taken.select("docs.*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("epoch"))
