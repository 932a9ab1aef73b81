"""As-of joins: each row gets the version of its key that was current at its time.

Rows and versions are put in order of key and time together and dealt to tasks in
ranges, so a key with very many rows is shared by several tasks. Within a range the
latest version so far is carried along; what it was at the start of a range comes from
the ranges before, one row for each key that crosses a boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.running import bounded_broadcast
from strata.session import stable


def as_of_join(rows: DataFrame, versions: DataFrame, key: list[str], at: str, since: str, version_id: str, name: str) -> DataFrame:
    """Add to each row, as ``name``, the ``version_id`` of its key's latest version at or before time ``at``.

    Of versions with equal ``since`` the highest id counts. The result is null for rows
    with a null key or time and for those older than all versions of their key. All
    rows are kept, repeated ones too.
    """
    none = "CAST(NULL AS {})".format
    version = F.struct(F.col(since), F.col(version_id))
    row = F.struct(*rows.columns)
    told = versions.dropna(subset=[*key, since]).select(*key, F.col(since).alias("_at"), F.lit(0).alias("_asks"), version.alias("_version"))
    asked = rows.select(*key, F.col(at).alias("_at"), F.lit(1).alias("_asks"), row.alias("_row"))
    told = told.withColumn("_row", F.expr(none(asked.schema["_row"].dataType.simpleString())))
    asked = asked.withColumn("_version", F.expr(none(told.schema["_version"].dataType.simpleString())))

    order = [F.col(c).asc_nulls_first() for c in ("_at", "_asks")]
    ranged = told.unionByName(asked).repartitionByRange(*key, *order, F.xxhash64("_row", "_version"))
    # The number of a range must not change if the input is computed again.
    ranged = stable(ranged.withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*key, "_range").agg(F.max("_version").alias("_version"))
    carried = carried.withColumn("_carried", F.max("_version").over(earlier)).where("_carried IS NOT NULL").drop("_version")
    so_far = Window.partitionBy(*key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumn("_current", F.max("_version").over(so_far)).where("_asks = 1")
    found = found.join(bounded_broadcast(carried), [*key, "_range"], "left")
    return found.select("_row.*", F.coalesce("_current", "_carried")[version_id].alias(name))
