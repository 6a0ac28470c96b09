"""Physical-plan checks: the combine step is narrow, pushed down and free of Python."""

import re

from lotdesk.plans import listings


def formatted(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_combine_is_scans_and_projections_only(spark, sf001, capsys):
    plan = formatted(listings.combined(spark, sf001), capsys)
    assert "Exchange" not in plan
    assert not re.search(r"Python|ArrowEval|MapInArrow|BatchEvalPython", plan)
    assert len(re.findall(r"PushedFilters: \[[^\n]*file_path", plan)) == 4


def test_combine_reads_only_the_columns_it_needs(spark, sf001, capsys):
    plan = formatted(listings.combined(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 4
    read = ",".join(schemas)
    for unused in ("asset_on_auction", "type_of_sale", "submission_start_date", "drt_name", "file_modified"):
        assert unused not in read


def test_due_this_week_has_no_single_partition_window_over_rows(spark, sf001, capsys):
    plan = formatted(listings.bank_e_due_this_week(spark, sf001), capsys)
    # The only window ranks per-partition counts; the rows are numbered by offsets.
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
