"""Declared schemas of the input tables and the best-seller report.

Inputs are checked on load: a missing column or a column of another type
(a fractional measure, for example) fails the job before anything is
computed or written.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _struct(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}

# Measures of the weekly fact, in stored order: flows come as normal/return
# pairs (returns negative), then stock levels and to-date totals.
SALES_MEASURES = (
    "sale_nml_sale_amt_cns", "sale_ret_sale_amt_cns",
    "sale_nml_tag_amt_cns", "sale_ret_tag_amt_cns",
    "sale_nml_qty_cns", "sale_ret_qty_cns",
    "sale_nml_qty_rtl", "sale_ret_qty_rtl",
    "sale_nml_qty_notax", "sale_ret_qty_notax",
    "sale_nml_qty_rf", "sale_ret_qty_rf",
    "wh_stock_qty", "stock_qty",
    "ac_stor_qty_kor",
    "ac_sale_nml_qty_cns", "ac_sale_ret_qty_cns",
)

WEEKLY_SALES = _struct(
    "prdt_cd string, brd_cd string, end_dt date, "
    + ", ".join(f"{m} long" for m in SALES_MEASURES)
    + ", sesn string, load_ts timestamp"
)

PRODUCTS = _struct(
    "prdt_cd string, style_cd string, part_cd string, parent_prdt_kind_nm string, "
    "prdt_nm string, tag_price long, sub_cat_nm string, domain1_nm string, "
    "sesn_sub_nm string, item string, adult_kids_nm string, sex_nm string, "
    "upd_ts timestamp"
)

STYLE_IMAGES = _struct("style_cd string, resize_url string, default_yn boolean")

PURCHASE_ORDERS = _struct(
    "po_no long, style_cd string, mfac_compy_nm string, indc_dt_req date, "
    "po_cntry string, apv_dt date, ord_qty long"
)

TABLE_SCHEMAS = {
    "weekly_sales": WEEKLY_SALES,
    "products": PRODUCTS,
    "style_images": STYLE_IMAGES,
    "purchase_orders": PURCHASE_ORDERS,
}

# The brand x style x week roll-up (the stored sales mart).
STYLE_WEEK = _struct(
    "brd_cd string, style_cd string, end_dt date, repr_cd string, "
    "parent_prdt_kind_nm string, prdt_nm string, tag_price long, sale_amt long, "
    "sale_tag long, sale_qty long, sale_qty_rtl long, sale_qty_notax long, "
    "sale_qty_rfdome long, sale_qty_dutyrfdome long, wh_stock_qty long, stock_qty long, "
    "ac_stor_qty_kor long, ac_sale_qty_cns long"
)

# The 26 columns of the best-seller report, in order.
REPORT = _struct(
    "ranking long, rank_growth string, rank_check long, ranking_2wks long, "
    "prdt_cd string, repr_cd string, prdt_nm string, tag_price string, "
    "image_name string, sale_amt_kor_ttl long, discount long, asp long, "
    "sales12 string, sale_qty_kor_ttl long, sale_qty_kor_retail long, "
    "sale_qty_kor_duty long, sale_qty_kor_rfwholesale long, "
    "sale_qty_kor_dutyrfwholesale long, wh_stock_qty_kor long, stock_qty_kor long, "
    "sale_qty_4wk_avg long, ac_sale_qty_cns long, ac_stor_qty_kor long, woi long, "
    "sale_rate long, mfac_compy_nm_list string"
)

REPORT_COLUMNS = tuple(f.name for f in REPORT.fields)

# The stored best-seller snapshot: the report keyed by report week and brand.
SNAPSHOT = T.StructType(
    [T.StructField("as_of", T.DateType()), T.StructField("brd_cd", T.StringType())]
    + list(REPORT.fields)
)


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        # Parquet files written with or without a time zone both hold instants.
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return actual == declared


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema`` and return the declared columns in order.

    Only the schema is inspected, so the check costs no Spark job.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif not _same_type(actual[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    cols = []
    for f in schema.fields:
        c = df[f.name]
        if actual[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
