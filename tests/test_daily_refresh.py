"""The daily cycle run again and again over one output folder."""

import datetime as dt
import os

import pytest

from lotdesk.feeds import ALBION
from lotdesk.plans import listings
from lotdesk.sources import sinks, tables

AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The sample tables as links in a folder of their own, so that tests can land more."""
    folder = tmp_path_factory.mktemp("landed")
    for name in os.listdir(sf001):
        if name.partition(".")[0] in (tables.LANDED_FILES, ALBION.table):
            spark.read.parquet(f"{sf001}/{name}").write.parquet(f"{folder}/{name}")
        else:
            os.symlink(f"{sf001}/{name}", f"{folder}/{name}")
    return str(folder)


def runs_of(spark, root):
    return {r[0] for r in spark.read.parquet(f"{root}/raw").select("run").distinct().collect()}


def test_bad_dates_are_counted_while_the_table_is_written(spark, sf001, scratch):
    from lotdesk.operators import conform

    observed, counts = conform.count_bad_dates(listings.combined(spark, sf001, AS_OF))
    sinks.write_combined(observed, scratch, AS_OF)
    audit = {(r.source, r.rows, r.bad_dates) for r in listings.audit_dates(spark, sf001, AS_OF).collect()}
    assert {c for c in conform.observed_bad_dates(counts) if c[1]} == audit
