"""Plan shape: scans read only the columns a job needs, and batch jobs run no Python per row."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from eventkiln.plans import access, behavior, clicks, orders


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job, want",
    [
        (clicks.distinct_ad_clicks, {"line"}),
        (access.first_access_requests, {"seq", "line"}),
        (behavior.visitor_bitmap_offsets, {"line"}),
        (orders.local_day_order_totals, {"line"}),
    ],
)
def test_scan_reads_only_needed_columns(spark, data_root, job, want):
    plan = _formatted(job(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
    assert schemas
    for s in schemas:
        assert {f.split(":")[0] for f in s.split(",")} == want


@pytest.mark.parametrize("job", [access.hot_pages, clicks.ad_click_province_counts, behavior.hourly_uv_bitmap])
def test_no_python_in_batch_jobs(spark, data_root, job):
    plan = _formatted(job(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "InPandas" not in plan
