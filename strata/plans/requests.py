"""Validation of job trigger requests.

Redelivered copies of a request collapse to one (earliest receipt; ties to the
smallest body, NULL first). Bodies are parsed with Spark's VARIANT JSON
functions, which keep each value's JSON type, so "a string" and "a number"
can be told apart without leaving the JVM. A refused request records why:
``bad_json`` (a required body is not a JSON object), ``missing_field`` or
``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_source

RAW_TO_BRONZE = "/raw-to-bronze"
SPLIT = "/split-ml-data"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(value: Column) -> Column:
    """JSON type of a value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null), ...; NULL if absent."""
    return F.schema_of_variant(value)


def _present(value: Column) -> Column:
    return _kind(value).isNotNull() & (_kind(value) != "VOID")


def _is_number(kind: Column) -> Column:
    return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL(")


def _is_integer(kind: Column) -> Column:
    return (kind == "BIGINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")


def _size(value: Column) -> Column:
    """A size given as a JSON number or a string holding a decimal number, as double."""
    kind = _kind(value)
    text = F.try_variant_get(value, "$", "string")
    as_number = F.when(_is_number(kind), F.try_variant_get(value, "$", "double"))
    as_text = F.when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    return F.coalesce(as_number, as_text)


def latest_delivery(requests: DataFrame) -> DataFrame:
    """One row per request id: earliest receipt, ties to the smallest body (NULL first)."""
    order = F.struct(F.col("received_at"), F.col("body").isNotNull(), F.col("body"))
    row = F.struct("received_at", "route", "body")
    return requests.groupBy("request_id").agg(F.min_by(row, order).alias("r")).select("request_id", "r.*")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validity, refusal reason and parsed parameters of each request."""
    req = latest_delivery(requests)
    v = F.try_parse_json(F.col("body"))
    is_object = F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))
    route = F.col("route")

    file_name, sheet_name = _field(v, "file_name"), _field(v, "sheet_name")
    fn_text = F.try_variant_get(file_name, "$", "string")
    fn_ok = (_kind(file_name) == "STRING") & ~fn_text.contains("/") & ~fn_text.contains("\\")
    sn_kind = _kind(sheet_name)
    sn_int = F.try_variant_get(sheet_name, "$", "decimal(38,0)")
    sn_ok = (sn_kind == "STRING") | (_is_integer(sn_kind) & (sn_int >= 0))
    sn_text = F.when(sn_kind == "STRING", F.try_variant_get(sheet_name, "$", "string")).otherwise(sn_int.cast("string"))

    train, test = _field(v, "train_size"), _field(v, "test_size")
    train_v, test_v = _size(train), _size(test)
    sizes_ok = (train_v > 0) & (test_v > 0)

    needs_body = route.isin(RAW_TO_BRONZE, SPLIT)
    body_ok = ~needs_body | is_object
    missing = (
        F.when(route == RAW_TO_BRONZE, ~_present(file_name) | ~_present(sheet_name))
        .when(route == SPLIT, ~_present(train) | ~_present(test))
        .otherwise(F.lit(False))
    )
    bad_value = (
        F.when(route == RAW_TO_BRONZE, ~(fn_ok & sn_ok))
        .when(route == SPLIT, ~F.coalesce(sizes_ok, F.lit(False)))
        .otherwise(F.lit(False))
    )
    reason = F.when(~body_ok, F.lit("bad_json")).when(missing, F.lit("missing_field")).when(F.coalesce(bad_value, F.lit(True)), F.lit("bad_value"))
    out = req.select("request_id", "received_at", "route", "body", reason.alias("reason"), fn_text.alias("_fn"), sn_text.alias("_sn"), train_v.alias("_tr"), test_v.alias("_te"))
    valid = F.col("reason").isNull()
    return out.select(
        "request_id",
        "received_at",
        "route",
        valid.alias("valid"),
        "reason",
        F.when(valid & (route == RAW_TO_BRONZE), F.col("_fn")).alias("file_name"),
        F.when(valid & (route == RAW_TO_BRONZE), F.col("_sn")).alias("sheet_name"),
        F.when(valid & (route == SPLIT), F.col("_tr")).alias("train_size"),
        F.when(valid & (route == SPLIT), F.col("_te")).alias("test_size"),
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, refusal reason and parsed parameters of every trigger request."""
    return validate_requests(read_source(spark, data_dir, "trigger_requests"))


# Reference SQL (DuckDB dialect) for the validation above.
REQUEST_VALIDATION_SQL = r"""
WITH req AS (
  SELECT request_id, received_at, route, body FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, body NULLS FIRST) AS rn FROM trigger_requests
  ) WHERE rn = 1
),
j AS (SELECT *, TRY_CAST(body AS JSON) AS js FROM req),
t AS (
  SELECT *, json_type(js) AS kind,
    json_type(js, '$.file_name') AS fn_t, json_extract_string(js, '$.file_name') AS fn,
    json_type(js, '$.sheet_name') AS sn_t, json_extract_string(js, '$.sheet_name') AS sn,
    json_type(js, '$.train_size') AS tr_t, json_extract_string(js, '$.train_size') AS tr,
    json_type(js, '$.test_size') AS te_t, json_extract_string(js, '$.test_size') AS te
  FROM j
),
v AS (
  SELECT *,
    CASE WHEN tr_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(tr AS DOUBLE)
         WHEN tr_t = 'VARCHAR' AND regexp_full_match(tr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(tr AS DOUBLE) END AS trv,
    CASE WHEN te_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(te AS DOUBLE)
         WHEN te_t = 'VARCHAR' AND regexp_full_match(te, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(te AS DOUBLE) END AS tev
  FROM t
),
r AS (
  SELECT *,
    CASE
      WHEN route IN ('/raw-to-bronze', '/split-ml-data') AND coalesce(kind, '') <> 'OBJECT' THEN 'bad_json'
      WHEN route = '/raw-to-bronze' AND (coalesce(fn_t, 'NULL') = 'NULL' OR coalesce(sn_t, 'NULL') = 'NULL') THEN 'missing_field'
      WHEN route = '/split-ml-data' AND (coalesce(tr_t, 'NULL') = 'NULL' OR coalesce(te_t, 'NULL') = 'NULL') THEN 'missing_field'
      WHEN route = '/raw-to-bronze' AND NOT (fn_t = 'VARCHAR' AND NOT contains(fn, '/') AND NOT contains(fn, '\') AND sn_t IN ('VARCHAR', 'UBIGINT')) THEN 'bad_value'
      WHEN route = '/split-ml-data' AND NOT coalesce(trv > 0 AND tev > 0, false) THEN 'bad_value'
    END AS reason
  FROM v
)
SELECT request_id, received_at, route, reason IS NULL AS valid, reason,
  CASE WHEN reason IS NULL AND route = '/raw-to-bronze' THEN fn END AS file_name,
  CASE WHEN reason IS NULL AND route = '/raw-to-bronze' THEN sn END AS sheet_name,
  CASE WHEN reason IS NULL AND route = '/split-ml-data' THEN trv END AS train_size,
  CASE WHEN reason IS NULL AND route = '/split-ml-data' THEN tev END AS test_size
FROM r
"""
