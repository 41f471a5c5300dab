"""Dimension merges, the lateness report, and the JSON value rules on made-up files."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from compare import assert_same_rows
from inputs import DATA_ROOT, duck_for

from playmart.operators import listening
from playmart.plans import dimension_jobs
from playmart.plans.warehouse import Warehouse
from playmart.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_user_dim_latest(spark, folder):
    d = os.path.join(DATA_ROOT, folder)
    got = dimension_jobs.upsert_user_dim_latest(spark, d)
    assert_same_rows(got, duck_for(d), listening.LATEST_USER_ATTRIBUTES_SQL)


def _write(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
