"""Test the command-line interface and rules file loading."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_by_key, make_order_line, write_tables
from tillmart import Band, Campaign, Rules
from tillmart.cli import build_parser, run
from tillmart.jobs import JOBS
from tillmart.rules import load_rules
from tillmart.sources import PublishedTable

RULES_TOML = """
excluded_distributors = ["OUTLET"]
merged_tiers = { VIP3 = "VIP4" }
campaigns = [{ name = "CNY", first_day = 2024-12-26, last_day = 2025-02-12 }]
price_bands = [{ label = "low", start = 0.01, stop = 500 }, { label = "high", start = 500 }]
"""


@pytest.fixture
def rules_file(tmp_path) -> str:
    (tmp_path / "rules.toml").write_text(RULES_TOML)
    return str(tmp_path / "rules.toml")


def test_rules_file_overrides_only_specified_fields(rules_file):
    assert load_rules(rules_file) == Rules(
        excluded_distributors=("OUTLET",),
        merged_tiers=(("VIP3", "VIP4"),),
        campaigns=(Campaign("CNY", date(2024, 12, 26), date(2025, 2, 12)),),
        price_bands=(Band("low", Decimal("0.01"), 500), Band("high", 500)),
    )


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("adult = 16", "adult"),
        ('core_lines = "CITY"', "must be a list"),
        (
            'campaigns = [{ name = "X", first_day = 2025-02-01, last_day = 2025-01-01 }]',
            "ends before it starts",
        ),
    ],
)
def test_rejects_invalid_rules_file(tmp_path, text, fault):
    (tmp_path / "rules.toml").write_text(text)
    with pytest.raises(ValueError, match=fault):
        load_rules(str(tmp_path / "rules.toml"))


@pytest.mark.parametrize("name", JOBS)
def test_help_shows_job_description(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize("job", ["load_stamp", "full_refresh"])
def test_job_publishes_to_target_exactly_once(spark, tmp_path, rules_file, job):
    rows = [
        make_order_line(1, 1, 1, "2025-01-01", distributor="LBR"),
        make_order_line(2, 1, 1, "2025-01-01", distributor="OUTLET"),
    ]
    source = write_tables(tmp_path / "source", order_lines=rows)
    target = str(tmp_path / "target")
    argv = [
        job,
        "--source",
        source,
        "--target",
        target,
        "--rules",
        rules_file,
        "--run-time",
        "2026-01-02T03:04",
    ]
    run(spark, build_parser().parse_args(argv))
    table = PublishedTable(spark, target)
    assert collect_by_key(table.read(), "order_id", "campaign", "batch_date") == {
        1: ("CNY", "20260102")
    }
    assert table.current().number == 1
