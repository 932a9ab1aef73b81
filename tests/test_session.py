"""Session settings that hold only while wide rows are written."""

from __future__ import annotations

import pytest

from strata.session import JIT_METHOD_LIMIT, compiled

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_wide_stages_are_compiled_whatever_the_session_says(spark):
    before = spark.conf.get(LIMIT)
    try:
        for own, within in ((65535, JIT_METHOD_LIMIT), (500, 500)):
            spark.conf.set(LIMIT, own)
            with pytest.raises(ValueError), compiled(spark):
                assert int(spark.conf.get(LIMIT)) == within
                raise ValueError
            assert int(spark.conf.get(LIMIT)) == own
    finally:
        spark.conf.set(LIMIT, before)
