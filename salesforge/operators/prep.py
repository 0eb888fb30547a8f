"""Sales rows, enrichment with the product master, and calendar parts.

Every report starts from *sales rows*: feed rows whose market and product
code are present, with ``month`` the first day of the sales month.  Codes are
compared exactly as stored; repeated rows all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.functions.columns import month_floor, nan_text

ENRICHED_COLUMNS = [
    "market",
    "product_code",
    "date",
    "month",
    "quantity",
    "year",
    "month_of_year",
    "quarter",
    "year_month",
    "day_of_week",
    "week_of_year",
    "business_line_code",
    "sector",
    "business_line",
    "category",
    "structure",
    "brand",
    "factory",
]

MASTER_ATTRIBUTES = [
    "business_line_code",
    "sector",
    "business_line",
    "category",
    "structure_code",
    "brand",
    "factory",
]


def sales_rows(feed: DataFrame) -> DataFrame:
    """Feed rows with both keys present, plus their sales ``month``."""
    return (
        feed.where(F.col("market").isNotNull() & F.col("product_code").isNotNull())
        .select("market", "product_code", "date", month_floor("date").alias("month"), "quantity")
    )


def calendar_parts(df: DataFrame, month_col: str = "month", date_col: str = "date") -> DataFrame:
    """Year, month, quarter and label from the month; weekday and ISO week from the date."""
    m = F.col(month_col)
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(m),
            "month_of_year": F.month(m),
            "quarter": F.quarter(m),
            "year_month": F.date_format(m, "yyyy-MM"),
            "day_of_week": F.weekday(d),
            "week_of_year": F.weekofyear(d),
        }
    )


def master_attributes(master: DataFrame) -> DataFrame:
    """Master columns used by reports."""
    return master.select("product_code", *MASTER_ATTRIBUTES)


def enrich_sales(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Left join of master attributes onto sales rows, plus calendar parts.

    A code listed twice in the master matches twice; an unmatched code keeps
    null attributes.  The master is a dimension table: adaptive execution
    broadcasts it when its measured size allows and shuffles otherwise.
    """
    joined = sales.join(master_attributes(master), "product_code", "left")
    # ``structure`` is built after the join so an unmatched code reads nan_nan.
    joined = joined.withColumn(
        "structure", F.concat(nan_text("category"), F.lit("_"), nan_text("structure_code"))
    )
    return calendar_parts(joined).select(*ENRICHED_COLUMNS)


def enriched_from_feed(feed: DataFrame, master: DataFrame) -> DataFrame:
    return enrich_sales(sales_rows(feed), master)
