"""Ingest looks at the columns of every file, each time it runs."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from clickcart import jobs
from clickcart.sources.ingest import ingest_table
from clickcart.sources.store import versions


@pytest.mark.parametrize("broken", [lambda t: t.drop_columns(["pageview_url"]), lambda t: t.rename_columns(["id", *t.column_names[1:]])])
def test_a_later_file_with_other_columns_fails_the_load(spark, sf_small, scratch_dir, broken):
    folder = os.path.join(scratch_dir, "website_pageviews.parquet")
    os.makedirs(folder)
    shutil.copy(os.path.join(sf_small, "website_pageviews.parquet"), os.path.join(folder, "part-0.parquet"))
    out = os.path.join(scratch_dir, "out")
    loaded = ingest_table(spark, scratch_dir, "website_pageviews", out)
    assert loaded.count() > 0
    rows = pq.read_table(os.path.join(folder, "part-0.parquet"))
    pq.write_table(broken(rows), os.path.join(folder, "part-1.parquet"))
    with pytest.raises(Exception, match="website_pageviews"):
        ingest_table(spark, scratch_dir, "website_pageviews", out)
    assert versions(spark, f"{out}/website_pageviews") == [1]


def test_written_reports_replace_earlier_ones(spark, sf_small):
    first = jobs.session_orders(spark, sf_small)
    second = jobs.session_orders(spark, sf_small)
    assert first.count() == second.count() == second.select("website_session_id").distinct().count()
    assert len({os.path.dirname(f) for f in second.inputFiles()}) == 1
