"""Whole rows are shuffled before they are grouped, since few of them repeat."""

from __future__ import annotations

import pytest

from playmart import schemas
from playmart.operators import quality


def _empty_rows(spark, schema, n):
    return spark.createDataFrame([(None,) * len(schema.fields)] * n, schema)


def test_copies_are_counted_also_where_all_columns_are_null(spark):
    assert [r["copies"] for r in quality.dedupe_event_log(_empty_rows(spark, schemas.EVENT_LOG, 3)).collect()] == [3]
