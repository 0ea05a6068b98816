"""Days are UTC days, whatever the session's time zone."""

from __future__ import annotations

import os

import pytest

from docshelf.plans import profiles, routing, stats
from tests.compare import spark_rows


@pytest.mark.parametrize("job", [profiles.daily_artist_metrics, routing.daily_collection_sizes, stats.approx_body_size_quantiles])
def test_days_do_not_depend_on_the_session(spark, data_dir, job):
    tables, rows = os.path.join(data_dir, "sf0.001"), []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows.append(spark_rows(job(spark, tables)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0] == rows[1]
