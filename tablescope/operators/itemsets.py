"""Frequent itemsets and association rules over baskets of categorical values.

Mining is MLlib's parallel FP-growth: item counts are one distributed pass,
then each frequent item's conditional transactions are shuffled to one of
``num_partitions`` groups and mined there. Only the list of frequent single
items (at most ``1 / min_support`` times the basket size) reaches the driver.
An itemset is frequent when at least ``ceil(min_support * n)`` baskets hold it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ITEMSET_COLUMNS = "items array<string>, size int, freq bigint"
# Up to so many frequent items are named in a filter of the baskets.
ITEMS_TO_NAME = 10_000


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)


def sort_items(items: Column) -> Column:
    """Items ascending by code point, a NULL item last."""
    return F.array_sort(items)


def tie_key(items: Column) -> Column:
    """Ordering key for sorted itemsets: element by element, NULL after any value, shorter prefix first."""
    return F.transform(items, lambda x: F.struct(x.isNull().alias("n"), x.alias("v")))


def support_count(n: int, min_support: float) -> int:
    """``ceil(min_support * n)`` computed on the decimal value of ``min_support`` (0.05 * 60 is 3, not 4)."""
    share = Fraction(repr(min_support))
    return max(1, math.ceil(share * n))


def _fit(baskets: DataFrame, items_col: str, need: int, n: int, min_confidence: float, num_partitions: int) -> FPGrowthModel:
    """FP-growth for the sets that at least ``need`` of the ``n`` baskets hold.

    MLlib goes over the baskets several times and would keep them as objects, many times
    the size of the table. A set is no more frequent than its rarest item, so rare items are dropped
    first, and what is left is cached in Spark's compact form. Baskets left empty still count.
    """
    item = F.explode(items_col).alias("item")
    frequent = baskets.select(item).groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= need)
    common = [r["item"] for r in frequent.select("item").limit(ITEMS_TO_NAME + 1).collect()]
    if len(common) <= ITEMS_TO_NAME:
        named, missing = [i for i in common if i is not None], None in common
        baskets = baskets.select(F.filter(items_col, lambda i: F.when(i.isNull(), F.lit(missing)).otherwise(i.isin(named))).alias(items_col))
    baskets = baskets.persist()
    try:
        # Half a basket below the threshold, so that MLlib's ``ceil(minSupport * n)`` in floating point agrees with it.
        return FPGrowth(itemsCol=items_col, minSupport=(need - 0.5) / n if n else 1.0, minConfidence=min_confidence, numPartitions=num_partitions).fit(baskets)
    finally:
        baskets.unpersist()


def fit_fpgrowth(baskets: DataFrame, items_col: str = "items", min_support: float = 0.05,
                 min_confidence: float = 0.3, num_partitions: int | None = None,
                 n_baskets: int | None = None) -> FPGrowthModel:
    """Fit FP-growth on a column of baskets (arrays of distinct items).

    A set is frequent when exactly ``ceil(min_support * n)`` baskets or more hold it.
    """
    items = baskets.select(items_col)
    n = items.count() if n_baskets is None else n_baskets
    return _fit(items, items_col, support_count(n, min_support), n, min_confidence, _num_partitions(baskets, num_partitions))


def itemsets_of(model: FPGrowthModel) -> DataFrame:
    """Frequent itemsets of a fitted model with sorted ``items``, ``size`` and ``freq``."""
    return model.freqItemsets.select(
        sort_items(F.col("items")).alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
    )


def frequent_itemsets(baskets: DataFrame, items_col: str = "items", min_support: float = 0.05,
                      num_partitions: int | None = None, n_baskets: int | None = None) -> DataFrame:
    """Every itemset held by at least ``ceil(min_support * n)`` of the ``n`` baskets."""
    return itemsets_of(fit_fpgrowth(baskets, items_col, min_support, num_partitions=num_partitions, n_baskets=n_baskets))


def top_itemsets(itemsets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent itemsets with ``rank``; ties go to the smaller sorted item list."""
    top = itemsets.orderBy(F.col("freq").desc(), tie_key(F.col("items")).asc()).limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(F.col("freq").desc(), tie_key(F.col("items")).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "items", "freq")


def association_rules(baskets: DataFrame, items_col: str = "items", min_support: float = 0.05,
                      min_confidence: float = 0.3, num_partitions: int | None = None) -> DataFrame:
    """Rules A => b with a single consequent, confidence at least ``min_confidence``.

    ``support`` is freq(A and b) / n and ``lift`` is confidence / (freq(b) / n).
    """
    model = fit_fpgrowth(baskets, items_col, min_support, min_confidence, num_partitions)
    return model.associationRules.select(
        sort_items(F.col("antecedent")).alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("support").cast("double").alias("support"),
        F.col("lift").cast("double").alias("lift"),
    )


def frequent_itemsets_by_group(baskets: DataFrame, group_col: str, items_col: str = "items",
                               min_support: float = 0.05, num_partitions: int | None = None) -> DataFrame:
    """Frequent itemsets mined separately within each group, each at its own ``ceil(min_support * n_group)``.

    Items are tagged with their basket's group, so one FP-growth fit mines many
    groups at once and never mixes them. A shared fit must run at its smallest
    group's threshold, which would let a large group's rare subsets explode,
    so groups are put in size classes whose thresholds lie within a factor of
    two (``floor(log2(threshold))``), one fit per class, and each group's sets
    are then cut at its own threshold. The number of fits grows with the log
    of the largest group, not with the number of groups; only the per-class
    totals reach the driver.
    """
    # The decimal value of min_support, so thresholds agree with support_count.
    share = F.lit(repr(min_support)).cast("decimal(38,18)")
    group = F.col(group_col).cast("string")
    sized = baskets.select(group.alias("_g"), F.col(items_col).alias("_items"))
    need = F.greatest(F.lit(1), F.ceil(share * F.col("_n")).cast("bigint"))
    groups = (sized.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_need", need)
              .withColumn("_class", F.floor(F.log2(F.col("_need"))).cast("int")))
    classes = groups.groupBy("_class").agg(F.min("_need").alias("need"), F.sum("_n").alias("n")).collect()

    # A tag keeps the group and the item, NULL for either, and reads back losslessly.
    def tag(x: Column) -> Column:
        return F.to_json(F.struct(F.col("_g").alias("g"), x.alias("i")))

    keyed = groups.select(F.col("_g").alias("_k"), "_class", "_need")
    tagged = (sized.join(keyed, sized["_g"].eqNullSafe(keyed["_k"]))
              .select("_g", "_class", F.transform("_items", tag).alias("items")))
    parts = []
    for row in classes:
        sub = tagged.where(F.col("_class") == row["_class"]).select("items")
        parts.append(_fit(sub, "items", row["need"], row["n"], 0.8, _num_partitions(baskets, num_partitions)).freqItemsets)
    if not parts:
        return baskets.sparkSession.createDataFrame([], f"{group_col} string, {ITEMSET_COLUMNS}")
    found = reduce(DataFrame.unionByName, parts)
    decoded = found.select(
        F.from_json(F.col("items")[0], "g string").getField("g").alias("_g"),
        F.transform("items", lambda x: F.from_json(x, "i string").getField("i")).alias("items"),
        F.col("freq").cast("bigint").alias("freq"),
    )
    kept = decoded.join(keyed, decoded["_g"].eqNullSafe(keyed["_k"]))
    return kept.where(F.col("freq") >= F.col("_need")).select(
        F.col("_g").alias(group_col),
        sort_items(F.col("items")).alias("items"),
        F.size("items").cast("int").alias("size"),
        "freq",
    )


def association_rules_by_group(baskets: DataFrame, group_col: str, min_support: float = 0.05, min_confidence: float = 0.3) -> DataFrame:
    """Rules with one consequent within each group, from the itemsets frequent at the group's own support."""
    found = frequent_itemsets_by_group(baskets, group_col, min_support=min_support)
    sizes = baskets.groupBy(F.col(group_col).cast("string").alias(group_col)).agg(F.count("*").alias("n"))
    rules = found.where("size > 1").select(group_col, "items", "freq", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    before = found.select(group_col, F.col("items").alias("antecedent"), F.col("freq").alias("n_before"))
    after = found.where("size = 1").select(group_col, F.col("items")[0].alias("consequent"), F.col("freq").alias("n_after"))
    rules = rules.join(before, [group_col, "antecedent"]).join(after, [group_col, "consequent"]).join(sizes, group_col)
    confidence = F.col("freq") / F.col("n_before")
    return rules.select(group_col, "antecedent", "consequent", confidence.alias("confidence"), (F.col("freq") / F.col("n")).alias("support"),
                        (confidence / (F.col("n_after") / F.col("n"))).alias("lift")).where(F.col("confidence") >= min_confidence)


def predict_missing(baskets: DataFrame, key: str, columns: Sequence[str], rules: DataFrame) -> DataFrame:
    """For each row and column without a value, the one that the best applicable rule gives.

    ``baskets`` has ``key`` and ``items`` written ``column=value``; ``rules`` are those of
    :func:`association_rules`. A rule applies if the row holds its whole antecedent. The
    highest confidence wins, then the highest support, then the smaller value.
    """
    question = F.substring_index("consequent", "=", 1)
    rules = rules.select("antecedent", F.element_at("antecedent", 1).alias("item"), question.alias("question"), "confidence", "support",
                         F.substr("consequent", F.length(question) + 2).alias("value"))
    answered = F.transform("items", lambda i: F.substring_index(i, "=", 1))
    open_rows = baskets.select(key, "items", F.array_except(F.array(*map(F.lit, columns)), answered).alias("missing")).where(F.size("missing") > 0)
    held = open_rows.select("*", F.explode("items").alias("item")).join(rules, "item")
    held = held.where(F.array_contains("missing", F.col("question")) & (F.size(F.array_except("antecedent", "items")) == 0))
    best = held.groupBy(key, "question").agg(F.min(F.struct((-F.col("confidence")).alias("c"), (-F.col("support")).alias("s"), "value")).alias("b"))
    return best.select(key, "question", F.col("b.value").alias("predicted"), (-F.col("b.c")).alias("confidence"), (-F.col("b.s")).alias("support"))
