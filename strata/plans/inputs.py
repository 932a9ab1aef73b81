"""Loading the input tables of a data folder and deriving the layers from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.bands import BandRule, load_band_rules
from strata.layout import CLINICAL_LAYOUT, Layout
from strata.plans.refine import bronze_to_silver, silver_to_gold
from strata.sources.tables import read_source


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bronze records of a data folder."""
    return read_source(spark, data_dir, "pe_bronze")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scorings: one row per scoring of a record by a model run."""
    return read_source(spark, data_dir, "pe_scores")


def band_rules(spark: SparkSession, data_dir: str) -> dict[str, list[BandRule]]:
    """The band rule table, collected into ordered rules per measure."""
    return load_band_rules(read_source(spark, data_dir, "band_rules"))


def silver(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Silver rows derived from the folder's bronze records."""
    return bronze_to_silver(bronze(spark, data_dir), layout)


def gold(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT, columns: list[str] | None = None) -> DataFrame:
    """Gold rows derived from the folder's bronze records, statistics fitted on all of them.

    With ``columns``, only the statistics that these columns need are fitted.
    """
    return silver_to_gold(silver(spark, data_dir, layout), band_rules(spark, data_dir), layout, columns=columns)
