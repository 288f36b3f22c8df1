"""Fair PBR from a least-squares regression of log PBR on ROE, per market and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, ln, regr_intercept, regr_slope

from panelsmith.functions.ratios import as_fraction
from panelsmith.operators.cells import pivot_annual_ratios
from panelsmith.scratch import materialize
from panelsmith.vocabulary import COMPANY_YEAR_KEY, MARKET_YEAR_KEY

MIN_COMPANIES = 3


def fit_fair_pbr(company_cells: DataFrame) -> DataFrame:
    """Return each company with the coefficients for its market and year, and its fitted PBR.

    Companies with a non-positive PBR or an absolute ROE above 100% are excluded, because those
    values indicate nearly depleted equity.
    """
    ratios = pivot_annual_ratios(company_cells, COMPANY_YEAR_KEY, ["roe", "pbr"])
    ratios = ratios.withColumn("roe", as_fraction("roe"))
    companies = materialize(ratios.where((col("pbr") > 0) & col("roe").between(-1, 1)))
    fits = companies.groupBy(*MARKET_YEAR_KEY).agg(
        count("*").alias("n_companies"),
        regr_slope(ln("pbr"), "roe").alias("slope"),
        regr_intercept(ln("pbr"), "roe").alias("intercept"),
        ((count("*") >= MIN_COMPANIES) & (F.min("roe") < F.max("roe"))).alias(
            "is_determined"
        ),
    )
    valid_fits = materialize(fits.where("is_determined").drop("is_determined"))
    fitted_pbr = exp(col("intercept") + col("slope") * col("roe"))
    return companies.join(valid_fits, MARKET_YEAR_KEY).withColumn(
        "fitted_pbr", fitted_pbr
    )
