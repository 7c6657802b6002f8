"""Reports over the stored daily tables give what they give over the deliveries."""

import pytest

from weblogs.plans import joint_reports, visits_reports
from weblogs.plans.common import Inputs, StoredTables, base_table
from weblogs.plans.loads import ingest


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    paths = {log: str(tmp_path_factory.mktemp("tables") / log) for log in ("hits", "visits")}
    for log, path in paths.items():
        ingest(spark, Inputs(spark, small_dir), log, path, None, None)
    return StoredTables(spark, paths)


@pytest.mark.parametrize("report", [
    visits_reports.daily_visit_summary, visits_reports.landing_page_report,
    joint_reports.visit_hit_consistency,
])
def test_same_report(spark, small_dir, stored, report):
    got, expected = (sorted(map(str, report(spark, source).collect())) for source in (stored, small_dir))
    assert got == expected and got


def test_reads_only_the_columns_asked_for(stored):
    rows = base_table(stored, "visits", ["bounce"])
    assert rows.columns == ["visitID", "date", "bounce"]
    assert "ReadSchema: struct<visitID:string,bounce:bigint>" in rows._jdf.queryExecution().executedPlan().toString()


def test_quoted_lists_need_the_deliveries(spark, stored):
    with pytest.raises(ValueError, match="purchaseID"):
        visits_reports.visits_base(spark, stored, ["purchaseID"], quoted=["purchaseID"])
