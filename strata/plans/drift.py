"""Whether the data still fit the model: monthly drift of features, and leaks between the splits."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT, Layout
from strata.operators.split import TEST, TRAIN, split_label
from strata.operators.versions import SOURCE_KEY
from strata.plans import inputs
from strata.plans.loads import _split_sql
from strata.plans.refine import GOLD_CTES, KEY, bronze_to_silver, carried, carrying, silver_to_gold
from strata.session import stable

log = logging.getLogger(__name__)


def utc_month(time: Column) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")), "month")


def monthly_distances(rows: DataFrame, columns: list[str], month: str = "month") -> DataFrame:
    """Distance of each month's values from those of all earlier months, per numeric column.

    The distance is half the summed difference of the values' shares, which is
    one minus the share that both groups have in common; null is a value. Rows
    are reduced to counts per month and value first, and the shares are compared
    as whole numbers, so the result is exact.
    """
    values = rows.select(month, F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("place", "value"))
    counts = stable(values.groupBy(month, "place", "value").agg(F.count(F.lit(1)).alias("n")))
    before = Window.orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.where("place = 0").groupBy(month).agg(F.sum("n").alias("records"))
    totals = totals.withColumn("earlier_records", F.sum("records").over(before)).where("earlier_records IS NOT NULL")

    whole = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(18,0)")
    same = Window.partitionBy("place", "value").orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    joined = counts.withColumn("earlier", F.sum("n").over(same)).join(totals, month)
    common = F.least(whole(F.col("n")) * whole(F.col("earlier_records")), whole(F.col("earlier")) * whole(F.col("records")))
    shared = joined.groupBy(month, "place", "records", "earlier_records").agg(F.sum(common).alias("common"))
    total = whole(F.col("records")) * whole(F.col("earlier_records"))
    return shared.select(
        month,
        F.get(F.array(*map(F.lit, columns)), F.col("place")).alias("column_name"),
        "records",
        "earlier_records",
        ((total - F.col("common")).cast("double") / total.cast("double")).alias("distance"),
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """How far each month's gold records differ from all earlier ones, column by column."""
    dated = carrying(inputs.bronze(spark, data_dir), month=utc_month(F.col("loaded_at")))
    gold = silver_to_gold(bronze_to_silver(dated, layout), inputs.band_rules(spark, data_dir), layout)
    # Written out first: cleaning and comparison in one plan take Spark long to compile.
    return monthly_distances(carried(stable(gold)), layout.names)


def train_twins(rows: DataFrame, same: list[str], name: str) -> DataFrame:
    """Test rows that agree with train rows in the columns ``same`` (null equals null), and with how many."""
    marked = rows.select(KEY, F.struct(*same).alias("same"), split_label(F.col(KEY)).alias("split"))
    train = marked.where(F.col("split") == TRAIN).groupBy("same").agg(F.count(F.lit(1)).alias(name))
    return marked.where(F.col("split") == TEST).join(train, "same").select(KEY, name)


def split_leakage_report(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Test records with a twin in the train split, by source row or by features.

    Such records were in effect seen in training and flatter the hold-out
    metrics. Their share of the test split is logged.
    """
    bronze = inputs.bronze(spark, data_dir)
    by_source = train_twins(bronze, SOURCE_KEY, "source_twins")
    # Written out first: cleaning and comparison in one plan take Spark long to compile.
    by_features = train_twins(stable(inputs.gold(spark, data_dir, layout)), layout.feature_columns, "feature_twins")
    none = F.lit(0).cast("bigint")
    twins = by_source.join(by_features, KEY, "full").select(KEY, *[F.coalesce(c, none).alias(c) for c in ("source_twins", "feature_twins")])
    found = stable(twins)
    tested = bronze.where(split_label(F.col(KEY)) == TEST).count()
    log.info("%.1f%% of %d test rows have a twin in the train split", 100 * found.count() / max(tested, 1), tested)
    return found


# Reference SQL (DuckDB dialect) for the reports above.
_NAMES = ", ".join(CLINICAL_LAYOUT.names)
_DOUBLES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CLINICAL_LAYOUT.names)
FEATURE_DRIFT_BY_MONTH_SQL = f"""WITH {GOLD_CTES},
loaded AS (SELECT record_id, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS month FROM pe_bronze),
dated AS (SELECT month, {_DOUBLES} FROM gold JOIN loaded USING (record_id)),
long AS MATERIALIZED (SELECT month, column_name, v FROM dated UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_NAMES}))),
pairs AS MATERIALIZED (
  SELECT m.month, l.column_name, l.v, count(*) FILTER (WHERE l.month = m.month) AS own, count(*) FILTER (WHERE l.month < m.month) AS past
  FROM (SELECT DISTINCT month FROM loaded) m JOIN long l ON l.month <= m.month GROUP BY ALL
),
sums AS (SELECT month, column_name, CAST(sum(own) AS BIGINT) AS records, CAST(sum(past) AS BIGINT) AS earlier_records FROM pairs GROUP BY ALL)
SELECT month, column_name, records, earlier_records, sum(abs(own / records - past / earlier_records)) / 2 AS distance
FROM pairs JOIN sums USING (month, column_name) WHERE earlier_records > 0 GROUP BY ALL"""

_EQUAL = " AND ".join(f"t.{c} IS NOT DISTINCT FROM k.{c}" for c in CLINICAL_LAYOUT.feature_columns)
_FEATURES = ", ".join(CLINICAL_LAYOUT.feature_columns)
SPLIT_LEAKAGE_REPORT_SQL = f"""WITH {GOLD_CTES},
loads AS (SELECT record_id, source_file, source_row, {_split_sql('record_id', 0.8, 0.2)} AS split FROM pe_bronze),
features AS MATERIALIZED (SELECT *, {_split_sql('record_id', 0.8, 0.2)} AS split FROM gold),
by_source AS (
  SELECT t.record_id, k.n FROM loads t
  JOIN (SELECT source_file, source_row, count(*) AS n FROM loads WHERE split = 'train' GROUP BY ALL) k USING (source_file, source_row)
  WHERE t.split = 'test'
),
by_features AS (
  SELECT t.record_id, k.n FROM features t
  JOIN (SELECT {_FEATURES}, count(*) AS n FROM features WHERE split = 'train' GROUP BY ALL) k ON {_EQUAL}
  WHERE t.split = 'test'
)
SELECT record_id, CAST(coalesce(s.n, 0) AS BIGINT) AS source_twins, CAST(coalesce(f.n, 0) AS BIGINT) AS feature_twins
FROM by_source s FULL JOIN by_features f USING (record_id)"""
