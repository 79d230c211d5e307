"""Which analyses a table supports, and the whole-table analysis report.

Applicability needs only the schema plus a bounded count: whether a table has
at least ``k`` complete rows is answered by ``limit(k)`` over the filtered
rows, so no table is ever counted in full for it.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import clustering, itemsets, prepare, profiling, regression, timeseries
from tablescope.operators.schema import CATEGORICAL, NUMERIC, TEMPORAL, columns_by_role
from tablescope.sources.readers import load_data
from tablescope.sources.workspace import new_output_dir, written

JOBS = ("regression", "kmeans", "fpgrowth", "timeseries_aggregation")
CHOICE_COLUMNS = "analysis string, reason string, columns_used array<string>, rows_used bigint"


def _reasons(roles: dict[str, list[str]], complete: F.Column, k: int) -> list[tuple[str, F.Column]]:
    """First failing check of each job as a column expression over the bounded complete-row count."""
    n_num = len(roles[NUMERIC])
    few_numeric = F.lit("too_few_numeric_columns")
    none = F.lit(None).cast("string")
    reg = few_numeric if n_num < 2 else F.when(complete < 2, F.lit("too_few_rows")).otherwise(none)
    km = few_numeric if n_num < 2 else F.when(complete < k, F.lit("too_few_rows")).otherwise(none)
    fp = none if roles[CATEGORICAL] else F.lit("no_categorical_column")
    ts = none if roles[TEMPORAL] and roles[NUMERIC] else F.lit("no_time_or_value_column")
    return list(zip(JOBS, (reg, km, fp, ts)))


def job_applicability(df: DataFrame, k: int = 3, table_name: str = "table") -> DataFrame:
    """One row per analysis: ``applies`` and the first failing ``reason`` code (NULL when it applies).

    Complete rows have no NULL or NaN in any numeric column. The count stops
    at ``max(2, k)`` rows, which is all the checks need.
    """
    roles = columns_by_role(df)
    bound = max(2, k)
    cond = prepare.complete_condition(df, roles[NUMERIC])
    counted = df.where(cond).select(F.lit(1).alias("_one")).limit(bound).agg(F.count(F.lit(1)).alias("_complete"))
    rows = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(job).alias("job"), reason.isNull().alias("applies"),
                 reason.alias("reason"))
        for job, reason in _reasons(roles, F.col("_complete"), k)
    ]
    return counted.select(F.inline(F.array(*rows)))


def job_applicability_of_tables(tables: dict[str, DataFrame], k: int = 3) -> DataFrame:
    """Applicability rows of several tables, tagged with ``table_name``."""
    parts = [job_applicability(df, k, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def analysis_choices(df: DataFrame, k: int = 3) -> DataFrame:
    """What each analysis works on: its columns in order and the number of rows it uses, from one scan.

    Regression and k-means take all numeric columns (the last is the regression's label)
    and time aggregation the first temporal and the first numeric one, on the rows where
    these are present and finite; itemsets take all categorical columns of all rows. An
    analysis that is skipped has a ``reason`` instead.
    """
    roles = columns_by_role(df)
    timed = roles[TEMPORAL][:1] + roles[NUMERIC][:1]
    counted = df.agg(
        F.count(F.lit(1)).alias("all"), F.count_if(prepare.complete_condition(df, roles[NUMERIC])).alias("complete"),
        F.count_if(prepare.complete_condition(df, roles[NUMERIC], finite=True)).alias("finite"),
        F.count_if(prepare.complete_condition(df, timed, finite=True)).alias("timed"),
    )
    used = ((roles[NUMERIC], "finite"), (roles[NUMERIC], "finite"), (roles[CATEGORICAL], "all"), (timed, "timed"))
    rows = [
        F.struct(F.lit(job).alias("analysis"), reason.alias("reason"),
                 F.when(reason.isNull(), F.array(*map(F.lit, columns)).cast("array<string>")).alias("columns_used"),
                 F.when(reason.isNull(), F.col(n)).alias("rows_used"))
        for (job, reason), (columns, n) in zip(_reasons(roles, F.col("complete"), k), used)
    ]
    return counted.select(F.inline(F.array(*rows)))


def _payload(df: DataFrame, ordered: bool = False) -> str:
    """A small, bounded result as a JSON array of its rows (NULL fields kept, NaN quoted), by its first columns if ``ordered``."""
    rows = F.collect_list(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    row = df.agg(F.to_json(F.sort_array(rows) if ordered else rows, {"ignoreNullFields": "false"}).alias("j")).first()
    return row["j"] if row and row["j"] is not None else "[]"


def _skipped(reason: str) -> str:
    return json.dumps({"skipped": reason})


def _section(name: str, reason: str | None, run) -> tuple[str, str]:
    return (name, _skipped(reason)) if reason is not None else (name, run())


def analyze_table(df: DataFrame, k: int = 3, seed: int = 42, min_support: float = 0.05,
                  top_n: int = 20, max_days: int = 50, start: float | None = None,
                  parallel: int = 5) -> list[tuple[str, str]]:
    """Profile a table and run every analysis it supports.

    Returns ``(section, payload)`` pairs; each payload is JSON. ``analyses`` names
    the columns and rows each analysis used, or why it was skipped. The input is
    not cached: each analysis reads only the columns it needs (Parquet prunes
    the rest), and the iterative fits cache their own narrow feature rows,
    so a table is never held whole in executor memory. The analyses are
    independent, so up to ``parallel`` of them are submitted at once from
    driver threads and Spark schedules their tasks side by side; iterative
    fits with many small stages then leave no executor idle. Every section is
    bounded in size: one row per column, per term, per cluster, the top
    itemsets, the first days and the months.
    """
    start = time.perf_counter() if start is None else start
    roles = columns_by_role(df)
    choices = [r.asDict() for r in analysis_choices(df, k).collect()]
    checks = {c["analysis"]: c["reason"] for c in choices}

    def run_regression() -> str:
        fit = regression.fit_regression(df)
        metrics = regression.regression_metrics(df, fit=fit).withColumn("label_column", F.lit(fit.label_column))
        return _payload(regression.regression_fit(df, fit=fit).join(metrics, "label_column"))

    def run_itemsets() -> str:
        baskets = prepare.build_transactions(df, roles[CATEGORICAL])
        return _payload(itemsets.top_itemsets(itemsets.frequent_itemsets(baskets, min_support=min_support), top_n))

    def run_kmeans() -> str:
        clusters = _payload(clustering.cluster_profile(clustering.fit_kmeans(df, None, k, seed)), ordered=True)
        return json.dumps({"k": k, "clusters": json.loads(clusters)})

    def run_timeseries() -> str:
        finite = prepare.drop_incomplete(df, roles[TEMPORAL][:1] + roles[NUMERIC][:1], finite=True)
        return _payload(timeseries.timeseries_auto(finite, max_days=max_days), ordered=True)

    tasks = [
        ("analyses", None, lambda: json.dumps(choices)),
        ("profile", None, lambda: _payload(profiling.profile_table(df), ordered=True)),
        ("regression", checks["regression"], run_regression),
        ("kmeans", checks["kmeans"], run_kmeans),
        ("fpgrowth", checks["fpgrowth"], run_itemsets),
        ("timeseries_aggregation", checks["timeseries_aggregation"], run_timeseries),
    ]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        out = list(pool.map(lambda t: _section(*t), tasks))
    out.append(("execution_time_seconds", json.dumps(round(time.perf_counter() - start, 3))))
    return out


def analyze_file(spark: SparkSession, path: str, declared_format: str, target: str | None = None, k: int = 3, seed: int = 42,
                 **options) -> dict:
    """Load a file by its declared format, run the whole analysis and write the report as one JSON object.

    The file is parsed once and stored as Parquet, which every analysis then reads.
    Returns the report, which is also written under ``target`` (a new folder of the
    shared one by default, named in the report as ``report_path``). ``options`` go to the reader.
    """
    start = time.perf_counter()
    df = written(load_data(spark, path, declared_format, **options), "uploaded-file")
    target = target or new_output_dir(spark, "file-report")
    report = {"path": path, "format": declared_format, "report_path": target}
    report |= {section: json.loads(payload) for section, payload in analyze_table(df, k, seed, start=start)}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.text(target)
    return report


def analyze_files(spark: SparkSession, files: dict[str, str], **options) -> DataFrame:
    """Analyse one file per declared format (``files`` maps format to path); returns what each analysis used."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        reports = list(pool.map(lambda f: analyze_file(spark, f[1], f[0], **options), files.items()))
    rows = [(r["format"], c["analysis"], c["reason"], c["columns_used"], c["rows_used"]) for r in reports for c in r["analyses"]]
    return spark.createDataFrame(rows, f"format string, {CHOICE_COLUMNS}")
