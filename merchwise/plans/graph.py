"""Connected groups of manufacturers linked through the styles they make."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwise.operators.components import connected_components
from merchwise.session import shared_dir


def manufacturer_style_components(orders: DataFrame) -> DataFrame:
    """Group manufacturers connected by shared styles on purchase orders.

    Manufacturers and styles are the nodes of one graph and every distinct
    order pair is a link.  Node names carry a prefix that sorts manufacturers
    before styles, so the smallest node of a component is its smallest
    manufacturer name, which names the group.
    """
    shared_dir(orders.sparkSession)
    named = orders.filter(F.col("mfac_compy_nm").isNotNull())
    edges = (
        named.filter(F.col("style_cd").isNotNull())
        .select(F.col("mfac_compy_nm").alias("m"), F.col("style_cd").alias("s"))
        .distinct()
        .checkpoint()
    )
    groups = connected_components(
        edges.select(F.concat(F.lit("m"), "m").alias("a"), F.concat(F.lit("s"), "s").alias("b")),
        "a",
        "b",
    )
    members = groups.filter(F.col("node").startswith("m")).select(
        F.expr("substring(node, 2)").alias("m"), F.expr("substring(component, 2)").alias("label")
    )
    labels = (
        named.select(F.col("mfac_compy_nm").alias("m"))
        .distinct()
        .join(members, "m", "left")
        .select("m", F.coalesce("label", "m").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    styles = (
        edges.join(labels, "m")
        .groupBy("label")
        .agg(F.count_distinct("s").cast("long").alias("group_styles"))
    )
    return (
        labels.join(sizes, "label")
        .join(styles, "label", "left")
        .select(
            F.col("m").alias("mfac_compy_nm"),
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce(F.col("group_styles"), F.lit(0).cast("long")).alias("group_styles"),
        )
    )
