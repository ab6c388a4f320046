"""Check that import ledger metrics are computed from daily counts, using synthetic CSV data."""

from datetime import date

from ridelens.plans.csv_import import import_csv, read_ledger
from tests.builders import values
from tests.effort import written_plans


def test_records_are_aggregated_before_collecting_dates(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    records = "".join(
        f"{day},00:00:07,3\n" for day in ("2026-03-02", "", "2026-03-01", "2026-03-02")
    )
    (tmp_path / "csv/a.csv").write_text(f"DATE,EVENT_TIME,EVENT_TYPE\n{records}")
    with written_plans() as plans:
        import_csv(spark, tmp_path / "csv", tmp_path / "store")
    ledger = values(read_ledger(spark, tmp_path / "store"), "records", "pings", "dates")
    assert ledger == [(4, 3, [date(2026, 3, 1), date(2026, 3, 2)])]
    (plan,) = (plan for plan in plans if "partial_collect_" in plan)
    assert " HashAggregate" in plan.partition("partial_collect_")[2]
