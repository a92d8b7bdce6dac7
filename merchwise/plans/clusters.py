"""Styles grouped by the shape of their weekly sales: basics, fads and seasonal styles.

Two measures describe a style's whole series.  ``seasonality`` is how closely
its units gather around one time of the year: each week's units point to its
day on a circle of 365 days, and the length of their mean is 0 for steady
sales and 1 for sales in one week of every year.  ``span`` is the share of the
table's weeks between the first and the last week with sales.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwise.plans.weekly import style_weeks
from merchwise.session import shared_dir
from merchwise.sources.tables import Tables

# Where each shape lies: (seasonality, span).
SHAPES = {"basic": (0.0, 1.0), "fad": (1.0, 0.0), "seasonal": (1.0, 1.0)}
FEATURES = ["seasonality", "span"]


def sales_curves(tables: Tables) -> DataFrame:
    """Per brand style with sales: launch week, total units and both measures."""
    weeks = style_weeks(tables).filter(F.col("style_cd").isNotNull()).select(
        "brd_cd", "style_cd", "end_dt", F.coalesce("sale_qty", F.lit(0)).alias("units")
    )
    sold = F.greatest("units", F.lit(0))
    angle = F.dayofyear("end_dt") * (2 * math.pi / 365.25)
    on_sale = F.when(F.col("units") > 0, F.col("end_dt"))
    curves = weeks.groupBy("brd_cd", "style_cd").agg(
        F.min(on_sale).alias("launch_dt"),
        F.max(on_sale).alias("last_dt"),
        F.sum("units").alias("total_units"),
        F.sum(sold).alias("_sold"),
        F.sum(sold * F.cos(angle)).alias("_x"),
        F.sum(sold * F.sin(angle)).alias("_y"),
    )
    first, last = F.min("launch_dt").alias("_first"), F.max("last_dt").alias("_last")
    whole = curves.agg(first, last)
    return (
        curves.filter("launch_dt IS NOT NULL")
        .join(F.broadcast(whole))
        .select(
            "brd_cd",
            "style_cd",
            "launch_dt",
            "last_dt",
            "total_units",
            (F.hypot("_x", "_y") / F.col("_sold")).alias("seasonality"),
            F.coalesce(
                F.datediff("last_dt", "launch_dt") / F.nullif(F.datediff("_last", "_first"), F.lit(0)),
                F.lit(0.0),
            ).alias("span"),
        )
    )


def sales_curve_clusters(tables: Tables, k: int = 3, seed: int = 11) -> DataFrame:
    """Every brand style that ever sold with its cluster and that cluster's shape.

    All weeks count.  A cluster is named after the shape that its centre is
    closest to, so with a larger ``k`` several clusters may share a name.
    """
    shared_dir(tables.weekly_sales.sparkSession)
    curves = sales_curves(tables).checkpoint()
    points = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(curves)
    if not curves.take(1):
        return curves.withColumns({"cluster": F.lit(0).cast("long"), "shape": F.lit("")})
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(points)
    names = [min(SHAPES, key=lambda s: math.dist(SHAPES[s], c)) for c in model.clusterCenters()]
    shape = F.element_at(F.array(*map(F.lit, names)), F.col("cluster") + 1)
    return (
        model.transform(points)
        .withColumn("shape", shape)
        .withColumn("cluster", F.col("cluster").cast("long"))
        .drop("_features")
    )
