"""Jobs with another calendar, grouping, slicers and roles than their usual ones."""

from __future__ import annotations

import json
import os

import pytest

from salesmart import jobs, run
from salesmart.plans import loading
from salesmart.plans.star import Star
from tests.builders import agent, product, sale, write_tables


@pytest.fixture(scope="module")
def exports(spark) -> str:
    """Made-up sales of four agents in two years."""
    sales = [
        sale("S1", "2024-03-05", 100, agent="A1", zone="Centro"), sale("S2", "2025-03-06", 150, agent="A1", zone="Centro"),
        sale("S3", "2025-04-07", 50, agent="A2", zone="Centro", customer="C2"), sale("S4", "2025-04-08", 200, agent="A3", zone="Sur"),
        sale("S5", "2025-04-09", 999, agent="A3", zone="Sur", status="Anulada"),
        sale("S6", "2025-05-09", 40, agent="A2", zone="Centro", product="P2"), sale("S7", "2025-05-10", 7, agent=None, zone=None),
    ]
    return write_tables(
        spark, sales, products=[product("P1"), product("P2", category="Equipos")],
        agents=[agent("A1", target="50.00"), agent("A2", target="10.00"), agent("A3", "Sur", "0.00"), agent("A4", "Sur", "5.00")])


def test_a_later_calendar(spark, exports):
    assert [r.year_month for r in jobs.monthly_growth(spark, exports).collect()] == ["2024-03"]
    later = jobs.monthly_growth(spark, exports, end="2025-12-31").collect()
    assert [(r.year_month, float(r.revenue)) for r in later] == [("2024-03", 100), ("2025-03", 150), ("2025-04", 250), ("2025-05", 47)]
    rows = {r.year: r for r in jobs.exec_by_year(spark, exports, start="2024-01-01", end="2025-12-31").collect()}
    assert set(rows) == {2024, 2025} and rows[2025].yoy_ratio == pytest.approx(3.47)


def test_the_published_star_keeps_its_calendar(spark, exports, tmp_path):
    loading.load(Star.from_raw(spark, exports, "2024-01-01", "2025-06-30"), str(tmp_path / "star"))
    star = loading.published_star(spark, str(tmp_path / "star"), exports)
    assert (star.calendar_start, star.calendar_end) == ("2024-01-01", "2025-06-30") and star.calendar.count() == 366 + 181


def test_agents_by_chosen_measures_and_levels(spark, exports):
    found = jobs.measure_evaluation(
        spark, exports, end="2025-12-31", measures=["revenue", "unique_customers", "monthly_target", "target_attainment", "agent_rank"],
        levels={"agent": ["zone", "agent_name"], "zone": ["zone"]}, filters={"year": 2025}, known=["agents"])
    rows = {(r.level, r.zone, r.agent_name): (r.revenue and float(r.revenue), r.unique_customers, r.monthly_target, r.target_attainment,
                                             r.agent_rank) for r in found.collect()}
    # Attainment is the mean over the year's twelve months against the target; a target of zero has none.
    assert rows == {
        ("agent", "Centro", "Agente A1"): (150, 1, 50, pytest.approx(150 / 12 / 50), 1),
        ("agent", "Centro", "Agente A2"): (90, 2, 10, pytest.approx(90 / 12 / 10), 2),
        ("agent", "Sur", "Agente A3"): (200, 1, 0, None, 1),
        ("agent", "Sur", "Agente A4"): (None, None, 5, None, 2),
        ("zone", "Centro", None): (240, 2, 30, pytest.approx(240 / 12 / 30), None),
        ("zone", "Sur", None): (200, 1, 2.5, pytest.approx(200 / 12 / 2.5), None),
    }


def test_slicers_and_roles_from_the_command_line(spark, exports, tmp_path):
    options = {"measures": ["revenue"], "levels": {"month": ["year_month"], "total": []}, "roles": ["Centro"],
               "filters": {"year_month": {"low": "2025-03", "high": "2025-05"}, "category": ["Insumos"]}}
    output = os.path.join(tmp_path, "report")
    run.main(["measure_evaluation", exports, output, "--end", "2025-12-31", "--options", json.dumps(options)])
    rows = {(r.level, r.year_month): float(r.revenue) for r in spark.read.parquet(output).collect()}
    assert rows == {("month", "2025-03"): 150, ("month", "2025-04"): 50, ("total", None): 200}
    for wrong in ("no_such_job", "on_exports", "Star"):
        with pytest.raises(SystemExit):
            run.main([wrong, exports, output])
