"""Quick estimates over the fact: sketches, sampling and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwise.functions.arith import net, rdiv
from merchwise.operators.aggregates import NET_PAIRS
from merchwise.plans.weekly import fact_rows
from merchwise.session import shared_dir
from merchwise.sources.tables import Tables

QUARTILES = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_styles(tables: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products and styles sold per brand week.

    Uses DataSketches HLL sketches: small sets are kept as exact coupon
    lists, large ones as 2^lg_config_k registers (relative standard error
    about 1.04 / 2^(lg_config_k/2), 0.8% at 14), so estimates stay well
    within 5% at any size and are never 0 for a non-empty group.  Sketches
    merge per task before the shuffle, so a hot brand week costs no more
    than a cold one.
    """
    master = tables.products.select("prdt_cd", "style_cd").filter(F.col("prdt_cd").isNotNull())
    rows = fact_rows(tables.weekly_sales).select("brd_cd", "end_dt", "prdt_cd").join(
        master, "prdt_cd", "left"
    )

    def estimate(column: str):
        # Sketches skip empty text, which is a value here, so every value gets a prefix.
        sketch = F.hll_sketch_agg(F.concat(F.lit("="), column), lg_config_k)
        return F.hll_sketch_estimate(sketch).cast("long")

    return rows.groupBy("brd_cd", "end_dt").agg(
        estimate("prdt_cd").alias("products_est"), estimate("style_cd").alias("styles_est")
    )


def approx_asp_quantiles(
    sales: DataFrame, probabilities=QUARTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of unit selling prices per brand.

    The rank error of ``percentile_approx`` is at most ``1 / accuracy`` of
    the brand's values (0.01% by default).
    """
    prices = sales.filter(
        F.col("brd_cd").isNotNull()
        & F.col("sale_nml_sale_amt_cns").isNotNull()
        & (F.col("sale_nml_qty_cns") > 0)
    ).select(
        "brd_cd",
        (F.col("sale_nml_sale_amt_cns").cast("double") / F.col("sale_nml_qty_cns").cast("double")).alias(
            "price"
        ),
    )
    probs = list(probabilities)
    agg = prices.groupBy("brd_cd").agg(
        F.percentile_approx("price", probs, accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_values").alias("value"))
    return agg.select("brd_cd", F.explode(pairs).alias("_q")).select(
        "brd_cd", F.col("_q.p").alias("p"), F.col("_q.value").alias("value")
    )


def heavy_hitter_styles(tables: Tables, phi: float = 0.001) -> DataFrame:
    """Styles taking at least ``phi`` of all net units.

    Units are summed per style with map-side combining and the per-style
    sums (one row per style) are checkpointed; the total and the filter
    both read them, so the fact is read once.  The counts
    are exact, which meets any error bound ``eps``.
    """
    sales = tables.weekly_sales.select("prdt_cd", *NET_PAIRS["sale_qty"])
    master = tables.products.select("prdt_cd", "style_cd").filter(F.col("prdt_cd").isNotNull())
    shared_dir(tables.weekly_sales.sparkSession)
    units = (
        sales.join(master, "prdt_cd")
        .filter(F.col("style_cd").isNotNull())
        .groupBy("style_cd")
        .agg(F.sum(net(*NET_PAIRS["sale_qty"])).alias("qty_est"))
        .checkpoint()
    )
    total = units.agg(F.sum("qty_est")).scalar()
    return units.filter(F.col("qty_est") >= total * F.lit(phi)).select("style_cd", "qty_est")


def sampled_discount_estimate(
    sales: DataFrame, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Each brand week's discount rate estimated from a Bernoulli sample of fact rows.

    A ratio estimate: the sampled net amount against the sampled list-price
    amount.  ``sampled_rows`` tells how much the estimate rests on.
    """
    sample = fact_rows(sales).sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.groupBy("brd_cd", "end_dt").agg(
        F.count(F.lit(1)).cast("long").alias("sampled_rows"),
        F.sum(net(*NET_PAIRS["sale_amt"])).alias("sale_amt"),
        F.sum(net(*NET_PAIRS["sale_tag"])).alias("sale_tag"),
    )
    return agg.select(
        "brd_cd",
        "end_dt",
        "sampled_rows",
        F.lit(fraction).alias("fraction"),
        F.when(F.col("sale_tag") == 0, F.lit(0).cast("long"))
        .otherwise(rdiv(F.lit(100).cast("decimal(38,0)") * (F.col("sale_tag").cast("decimal(38,0)") - F.col("sale_amt")), "sale_tag"))
        .alias("discount_est"),
    )
