"""Company directory helpers: filter ranges, display formatting and search filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papyra.sources.tables import Tables


def field_bounds(companies: DataFrame) -> DataFrame:
    """Smallest and largest founding time and capital (nulls ignored)."""
    return companies.agg(F.min("founded").alias("founded_min"), F.max("founded").alias("founded_max"),
                         F.min("capital").cast("bigint").alias("capital_min"),
                         F.max("capital").cast("bigint").alias("capital_max"))


def filter_hits(companies: DataFrame, year_from=None, year_to=None, capital_from=None,
                capital_to=None, locations: str | None = None) -> DataFrame:
    """Inclusive founding-year and capital ranges, and address prefixes; absent ones impose nothing.

    A null value fails the condition on it.  ``locations`` is a comma-separated prefix list.
    """
    cond = F.lit(True)
    year = F.year("founded")
    if year_from is not None:
        cond = cond & (year >= year_from)
    if year_to is not None:
        cond = cond & (year <= year_to)
    if capital_from is not None:
        cond = cond & (F.col("capital") >= capital_from)
    if capital_to is not None:
        cond = cond & (F.col("capital") <= capital_to)
    if locations is not None:
        prefixes = [p.strip() for p in locations.split(",") if p.strip()]
        if prefixes:
            any_prefix = F.lit(False)
            for p in prefixes:
                any_prefix = any_prefix | F.startswith(F.col("address"), F.lit(p))
            cond = cond & any_prefix
    out = companies.where(F.coalesce(cond, F.lit(False)))
    return out.select("company_id", "name", "founded", "capital", "address")


def format_hits(companies: DataFrame) -> DataFrame:
    """Capital as ``NT$1,234,568``, the first listed category, the founding date."""
    cat = F.col("category_all")
    first = F.when(F.instr(cat, ",") > 0, F.trim(F.substring_index(cat, ",", 1))).otherwise(cat)
    return companies.select(
        "company_id", "name",
        F.when(F.col("capital").isNotNull(),
               F.concat(F.lit("NT$"), F.format_number(F.col("capital"), 0))).alias("capital_text"),
        first.alias("first_category"), F.to_date("founded").alias("founded_date"))


# ---- jobs over a table folder -------------------------------------------------------------

def company_field_bounds_job(spark, root: str) -> DataFrame:
    return field_bounds(Tables(spark, root).companies)


def filter_company_hits_job(spark, root: str) -> DataFrame:
    return filter_hits(Tables(spark, root).companies)


def format_company_hits_job(spark, root: str) -> DataFrame:
    return format_hits(Tables(spark, root).companies)


# ---- reference SQL (DuckDB) over the same tables, used by the tests -------------------------

COMPANY_FIELD_BOUNDS_SQL = """
SELECT min(founded) AS founded_min, max(founded) AS founded_max,
       min(capital)::BIGINT AS capital_min, max(capital)::BIGINT AS capital_max FROM companies
"""

FILTER_COMPANY_HITS_SQL = """
SELECT company_id, name, founded, capital, address FROM companies
"""

FORMAT_COMPANY_HITS_SQL = """
SELECT company_id, name, CASE WHEN capital IS NOT NULL THEN 'NT$' || format('{:,}', capital) END AS capital_text,
       CASE WHEN strpos(category_all, ',') > 0 THEN trim(split_part(category_all, ',', 1), ' ')
            ELSE category_all END AS first_category,
       founded::DATE AS founded_date FROM companies
"""
