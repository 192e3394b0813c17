"""Tests for timesheet ingestion, pay periods and workforce summaries."""

from dataclasses import replace
from datetime import datetime

from tallybarn.plans import timekeeping, workforce
from tallybarn.settings import DEFAULT_SETTINGS
from tallybarn.sources.warehouse import Warehouse
from tallybarn.workforce.labour import HOURS, roll_up_summaries
from tests.support import (
    assert_matches_sql,
    day,
    write_landed_file,
    landing,
    page,
    make_posting,
    collect_sorted_rows,
    rule,
    sheet,
    write_minimal_sources,
    make_timesheet,
)

PAY_PERIODS = sheet(
    "pay_periods",
    ["Cycle", "PP", "START", "END"],
    ["2024", "1", "2024-01-01", "2024-01-14"],
    ["2024", "22", "2024-10-21", "2024-11-03"],
    ["2024", "23", "2024-11-03", "2024-11-17"],
)


def test_latest_pull_overwrites_its_weeks_regardless_of_arrival_order(spark, tmp_path):
    pulls = [
        [
            make_timesheet("a", "2025-03-10", "2025-02-17"),
            make_timesheet("deleted", "2025-03-10", "2025-03-03"),
        ],
        [
            make_timesheet("b", "2025-03-17", "2025-03-04", duration=1),
            make_timesheet("b", "2025-03-17", "2025-03-04", duration=1800, page_id=2),
            make_timesheet("stray", "2025-03-17", "2025-02-23"),
            make_timesheet("today", "2025-03-17", "2025-03-17"),
        ],
        [
            make_timesheet("outdated", "2025-03-03", "2025-02-18"),
            make_timesheet("c", "2025-03-03", "2025-02-10", duration=None),
        ],
    ]
    source = landing(tmp_path)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for pull in pulls:
        write_landed_file(tmp_path, "timesheet_pulls", pull)
        timesheets_df = timekeeping.time_ingest_run(spark, source, warehouse.root)
        assert_matches_sql(timesheets_df, "time_ingest_run", source)
    assert collect_sorted_rows(timesheets_df, "timesheet_id", "hours") == [
        ("HRa", 1.0),
        ("HRb", 0.5),
        ("HRc", None),
    ]
    assert collect_sorted_rows(
        warehouse.read("findings/stray_timesheets"), "timesheet_id"
    ) == [("stray",), ("today",)]
    assert sorted(
        timekeeping.time_ingest_run(spark, source, warehouse.root).inputFiles()
    ) == sorted(timesheets_df.inputFiles())


def test_scheduled_ingest_runs_only_on_configured_weekdays(spark, tmp_path):
    source = landing(
        tmp_path, timesheet_pulls=[make_timesheet("a", "2025-03-10", "2025-03-03")]
    )

    def ingest_and_count(as_of):
        settings = replace(DEFAULT_SETTINGS, as_of=day(as_of))
        return timekeeping.time_ingest_run(
            spark, source, str(tmp_path / "out"), settings, force=False
        ).count()

    tuesday = "2025-03-11"
    wednesday = "2025-03-12"
    thursday = "2025-03-13"
    assert [
        ingest_and_count(tuesday),
        ingest_and_count(wednesday),
        ingest_and_count(thursday),
    ] == [0, 1, 1]


def test_revisions_count_edits_and_flag_deletions(spark, tmp_path):
    durations = {"2025-03-10": 60, "2025-03-17": None, "2025-03-24": 60}
    pulls = [
        make_timesheet("edited", pull_date, "2025-03-03", duration=seconds)
        for pull_date, seconds in durations.items()
    ]
    pulls += [
        make_timesheet("same", pull_date, "2025-03-03") for pull_date in durations
    ]
    pulls += [make_timesheet("deleted", "2025-03-10", "2025-03-04")]
    revisions_df = timekeeping.timesheet_revisions(
        spark, landing(tmp_path, timesheet_pulls=pulls)
    )
    assert collect_sorted_rows(revisions_df, "timesheet_id", "edits", "is_deleted") == [
        ("HRdeleted", 0, True),
        ("HRedited", 2, False),
    ]


def test_overlaps_include_overnight_and_multi_year_shifts_but_not_adjacent_shifts(
    spark, tmp_path
):
    def make_shift(timesheet_id, start, end, **overrides):
        times = {"start_time": f"{start}:00:00-07:00", "end_time": f"{end}:00:00+01:00"}
        return make_timesheet(
            timesheet_id, "2025-03-17", start[:10], **times, **overrides
        )

    shifts = [
        make_shift("night", "2025-03-02T22", "2025-03-03T06"),
        make_shift("early", "2025-03-03T05", "2025-03-03T09"),
        make_shift("touching", "2025-03-03T09", "2025-03-03T10"),
        make_shift("backwards", "2025-03-03T08", "2025-03-03T07"),
        make_shift("forgotten", "2025-02-25T08", "2999-01-01T00", user_id="2"),
        make_shift("inside", "2025-03-14T08", "2025-03-14T10", user_id="2"),
    ]
    overlaps_df = timekeeping.timesheet_overlaps(
        spark, landing(tmp_path, timesheet_pulls=shifts)
    )
    assert collect_sorted_rows(
        overlaps_df, "first_id", "second_id", "overlap_start", "overlap_seconds"
    ) == [
        ("HRearly", "HRnight", datetime(2025, 3, 3, 5), 3600),
        ("HRforgotten", "HRinside", datetime(2025, 3, 14, 8), 7200),
    ]


def keyed(entity, pull_date, *records):
    return page(
        entity,
        pull_date,
        {str(index): record for index, record in enumerate(records)},
        "HighRange",
    )


def test_user_upsert_retains_existing_users_and_ignores_stale_records(spark, tmp_path):
    pages = [
        keyed(
            "users",
            "2025-02-01",
            {"id": 1, "first_name": "Old"},
            {"id": 2, "first_name": "Stays", "group_id": 0},
        ),
        keyed(
            "users",
            "2025-03-01",
            {"id": 1, "first_name": "New", "last_name": ""},
            {"first_name": "No id"},
        ),
        keyed("users", "2025-01-01", {"id": 1, "first_name": "Stale", "group_id": 5}),
    ]
    for user_page in pages:
        write_landed_file(tmp_path, "entity_pages", [user_page])
        users_df = timekeeping.time_users_upsert(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert collect_sorted_rows(users_df, "user_id", "group_id", "full_name") == [
        ("HR1", None, "New "),
        ("HR2", "HR0", None),
    ]


def test_groups_use_latest_pull_and_last_matching_location_rule(spark, tmp_path):
    pages = [
        keyed("groups", "2025-01-01", {"id": 9, "name": "Gone", "active": True}),
        keyed(
            "groups",
            "2025-02-01",
            {
                "id": 1,
                "name": "Field office",
                "active": True,
                "manager_ids": ["7", "7"],
            },
        ),
        keyed(
            "groups",
            "2025-02-01",
            {"id": 2, "active": True},
            {"id": 3, "name": "Closed later", "active": True},
        ),
        keyed(
            "groups", "2025-02-01", {"id": 3, "name": "Closed later", "active": False}
        ),
    ]
    rules = [
        rule("group_location", "contains", "field", "Fields"),
        rule("group_location", "contains", "OFFICE", "East", tenant="HighRange"),
        rule("ranch_parent", "equals", "East", "Parent"),
    ]
    source = landing(tmp_path, entity_pages=pages, business_rules=rules)
    groups_df = timekeeping.time_groups_replace(spark, source)
    assert collect_sorted_rows(groups_df, "group_id", "managers") == [
        ("HR1", "HR7,HR7"),
        ("HR2", "NA"),
    ]
    locations_df = timekeeping.group_locations(spark, source)
    assert collect_sorted_rows(locations_df, "location_detail", "location_name") == [
        (None, None),
        ("East", "Parent"),
    ]


def test_payroll_is_assigned_to_pay_period_by_shifted_date(spark, tmp_path):
    def make_wage_posting(txn_date, location_name="North", **overrides):
        return make_posting(
            txn_date, "Twages", 1000, location_name=location_name, **overrides
        )

    postings = [
        *map(
            make_wage_posting,
            [
                "2021-12-24",
                "2024-01-06",
                "2024-01-19",
                "2024-01-20",
                "2024-10-30",
                "2024-11-08",
            ],
        ),
        make_wage_posting("2024-01-26", "Slow"),
        make_wage_posting("2024-01-10", memo="Year-end ACCRUAL"),
        make_posting("2024-01-10", "Tgoods", 1),
    ]
    rules = [
        rule("pay_shift", "equals", "Slow", "12"),
        rule("payroll_override", "equals", "Slow", "Office", set_field="location_name"),
    ]
    units = sheet("units", ["Location", "Unit"], ["North", "1000"], ["Idle", "5"])
    source = write_minimal_sources(
        tmp_path, rules, ledger_postings=postings, input_sheets=PAY_PERIODS + units
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    payroll_df = workforce.payroll_cost(spark, source, warehouse.root)
    assert collect_sorted_rows(
        payroll_df, "txn_date", "location_name", "pp_name", "fiscal_year"
    ) == [
        (day("2024-01-06"), "North", "24-PP01", 2024),
        (day("2024-01-19"), "North", "24-PP01", 2024),
        (day("2024-01-20"), "North", None, 2024),
        (day("2024-01-26"), "Office", "24-PP01", 2024),
        (day("2024-10-30"), "North", "24-PP22", 2025),
        (day("2024-11-08"), "North", "24-PP22", 2025),
    ]
    assert collect_sorted_rows(
        warehouse.read("findings/overlapping_pay_periods"), "day"
    ) == [(day("2024-11-03"),)]
    assert collect_sorted_rows(
        warehouse.read("payroll_summary").select("summary_level").distinct()
    ) == [(1,), (2,), (3,)]

    summary_df = workforce.payroll_period_summary(spark, source, warehouse.root)
    assert collect_sorted_rows(
        summary_df.filter("pp_name = '24-PP01'"), "location_name", "cost_per_unit"
    ) == [
        ("North", 52.0),
        ("Office", None),
    ]
    assert collect_sorted_rows(warehouse.read("findings/payroll_unit_gaps")) == [
        ("payroll_not_units", "Office"),
        ("units_not_payroll", "Idle"),
    ]


def test_labour_hours_retains_timesheets_of_unmatched_users(spark, tmp_path):
    source = landing(
        tmp_path,
        timesheet_pulls=[
            make_timesheet(user_id, "2024-01-15", "2024-01-08", user_id=user_id)
            for user_id in "123"
        ],
        entity_pages=[
            keyed(
                "users",
                "2024-01-15",
                {"id": 1, "group_id": 7},
                {"id": 2, "group_id": 7},
            ),
            keyed("users", "2024-01-15", {"id": 1, "group_id": 7}),
            keyed(
                "groups", "2024-01-15", {"id": 7, "name": "Floaters", "active": True}
            ),
        ],
        business_rules=[
            rule("user_location", "equals", "HR2", "Missing"),
            rule("pillar", "any", "", "Missing"),
        ],
        input_sheets=PAY_PERIODS,
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    hours_df = workforce.labour_hours(spark, source, warehouse.root)
    assert collect_sorted_rows(
        hours_df, "user_id", "group_name", "location_name", "pillar", "pp_name"
    ) == [
        ("HR1", "Floaters", None, "Unclassified", "24-PP01"),
        ("HR2", "Floaters", "Missing", "Unclassified", "24-PP01"),
        ("HR3", None, None, "Unclassified", "24-PP01"),
    ]
    assert collect_sorted_rows(warehouse.read("findings/unmapped_groups")) == [
        ("HighRange", "Floaters", 1, 2.0)
    ]
    assert warehouse.read("findings/multiplied_timesheets").isEmpty()


def test_pillar_rate_is_mean_of_location_means(spark):
    summary_df = spark.sql(
        """SELECT *, 'Grain' AS pillar, 2025 AS fiscal_year, 1D AS total_hours
        FROM VALUES ('A', 'p1', 10D), ('A', 'p2', 30D), ('B', 'p1', 50D), ('C', 'p1', NULL)
            AS t (location_name, pp_name, hours_per_unit)"""
    )
    pillars_df = roll_up_summaries({HOURS: summary_df}).filter("summary_level = 3")
    assert collect_sorted_rows(pillars_df, "amount_per_unit", "period_count") == [
        (35.0, 4)
    ]
