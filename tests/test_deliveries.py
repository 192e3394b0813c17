"""Tests for parsing and ingesting grain-load CSV exports."""

import csv
import io
import random
from datetime import datetime

from tallybarn.plans import deliveries
from tallybarn.sources.files import read_export_lines
from tallybarn.sources.sheets import parse_csv_lines
from tallybarn.sources.warehouse import Warehouse
from tests.support import day, export, landing, money, collect_sorted_rows


def test_csv_round_trip_preserves_values(spark):
    rng = random.Random(2)
    rows = [
        ["".join(rng.choices('ab ,"é\\#', k=rng.randrange(6))) for _ in range(4)]
        for _ in range(300)
    ]
    rows.append(['"' * 20_000, "", "", ","])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["w", "x, y", "", "z"], *rows])
    lines_df = parse_csv_lines(
        spark.createDataFrame([(buffer.getvalue(),)], "body string"), keep_spaces=True
    )
    assert collect_sorted_rows(lines_df, "line_no", "cells") == list(
        enumerate(rows, start=1)
    )
    assert lines_df.first().header == ["w", "x, y", "", "z"]


def test_columns_are_mapped_by_header_and_invalid_values_become_null(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "America/Vancouver"})
    csv_text = (
        "date,load_id,amount,notes\r\n"
        '3/9/2025 2:30 am,1, 5.5, "said ""wet"", twice "\r\n'
        "\r\n"
        "03/07/2025 12:05 AM,n/a,lots,\r\n"
        "2/30/2025 1:00 pm,3"
    )
    exports = [
        export("a.csv", "2025-03-31T23:59", csv_text),
        export("a.csv", "2025-03-31T23:59", csv_text),
        export(
            "b.csv", "2025-04-01T00:00", "load_id,extra,date\n4,x,3/7/2025 13:05 pm\n"
        ),
        export("header only.csv", "2025-04-01T00:00", "date,load_id"),
    ]
    output = Warehouse(spark, str(tmp_path / "out"))
    loads_df = deliveries.delivery_loads_ingest(
        spark, landing(tmp_path, load_exports=exports), output.root
    )
    assert collect_sorted_rows(
        loads_df,
        "file_name",
        "line_no",
        "load_id",
        "load_time",
        "amount",
        "notes",
        "snapshot_month",
    ) == [
        (
            "a.csv",
            1,
            1,
            datetime(2025, 3, 9, 2, 30),
            money("5.5"),
            'said "wet", twice ',
            day("2025-03-01"),
        ),
        ("a.csv", 2, None, datetime(2025, 3, 7, 0, 5), None, None, day("2025-03-01")),
        ("a.csv", 3, 3, None, None, None, day("2025-03-01")),
        ("b.csv", 1, 4, None, None, None, day("2025-04-01")),
    ]
    assert collect_sorted_rows(output.read("log/delivery_files")) == [
        ("a.csv", 2, 3),
        ("b.csv", 1, 1),
        ("header only.csv", 1, 0),
    ]


def test_totals_deduplicate_loads_by_latest_export(spark, tmp_path):
    header = "load_id,crop,amount,moisture\n"
    exports = [
        export(
            "z.csv",
            "2025-01-01T00:00",
            header + "1,Oats,999,50\n2,Oats,30,20\n,Oats,7,1",
        ),
        export(
            "a.csv",
            "2025-01-02T00:00",
            header + "1,Rye,5,5\n1,Oats,10,12\n3,Oats,-4,99\n4,Oats,1,",
        ),
    ]
    totals_df = deliveries.delivery_totals(
        spark, landing(tmp_path, load_exports=exports)
    )
    assert collect_sorted_rows(
        totals_df, "crop", "loads", "amount", "mean_moisture"
    ) == [("Oats", 4, 37, 18.0)]


def test_split_export_line_numbers_match_whole_file_read(spark, tmp_path, configure):
    lines = "".join(
        f'{n},"Oats, lot {n}"' + ("\r\n", "\n\n", "\n\r\n")[n % 3] for n in range(400)
    )
    contents_by_name = {
        "long.csv": f"\ufeffload_id,crop\r\n{lines}400,{'x' * 3000}\n401,Rye",
        "headless.csv": "\nload_id\n1\n",
        "header only.csv": "load_id,crop",
    }
    for landed_at, batch in (
        (1000, contents_by_name),
        (2000, {"long.csv": "load_id\n9\n"}),
    ):
        (folder := tmp_path / "raw" / "load_exports" / f"landed_at={landed_at}").mkdir(
            parents=True
        )
        for name, body in batch.items():
            (folder / name).write_bytes(body.encode())
    whole_file_source = landing(
        tmp_path,
        load_exports=[
            export(name, "1970-01-01", body) for name, body in contents_by_name.items()
        ],
    )
    expected = collect_sorted_rows(
        deliveries.delivery_loads_ingest(spark, whole_file_source)
    )

    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert (
        read_export_lines(spark, str(tmp_path / "raw"))
        .select("split_start")
        .distinct()
        .count()
        > 8
    )
    assert (
        len(expected) == 404
        and collect_sorted_rows(
            deliveries.delivery_loads_ingest(spark, str(tmp_path / "raw"))
        )
        == expected
    )
