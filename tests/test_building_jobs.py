"""Tests for loading building files and maintaining the tables derived from them."""

import gzip
from pathlib import Path

import pytest

from tests.rows import make_building, create_df, collect_sorted_tuples
from zonepulse.jobs.buildings import (
    ZoneTotals,
    load_buildings,
    read_zone,
    write_buildings_by_zone,
)
from zonepulse.sources.batch_tables import BatchLog
from zonepulse.sources.building_files import read_buildings, restore_files
from zonepulse.sources.tables import create_zone_table

HEADER = "latitude,longitude,area_in_meters,confidence"
IN_Z1 = "-33.425,-70.61"


def deliver(input_dir: Path, file_name: str, *lines: str) -> str:
    input_dir.mkdir(exist_ok=True)
    content = "\n".join(lines).encode()
    (input_dir / file_name).write_bytes(
        gzip.compress(content) if file_name.endswith(".gz") else content
    )
    return str(input_dir)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    deliver(tmp_path, "a b+c.csv.gz", HEADER, "1,2,3,0.4", "", HEADER, "5,6")
    deliver(
        tmp_path,
        "d.csv",
        "confidence,outline,longitude,latitude",
        '0.5,"(1, 2), (3, ""4"")",7,8',
    )
    assert collect_sorted_tuples(read_buildings(spark, str(tmp_path))) == [
        ("a b+c.csv.gz", 1, 2, 3, 0.4),
        ("a b+c.csv.gz", 5, 6, None, None),
        ("d.csv", 8, 7, None, 0.5),
    ]


def test_parses_decimal_numbers_and_nulls_other_values(spark, tmp_path):
    valid_areas = {
        '"1.5"': 1.5,
        " 2 ": 2,
        ' "3" ': 3,
        "-4e2": -400,
        "+.5": 0.5,
        "6.": 6,
    }
    expected_areas = valid_areas | dict.fromkeys(
        ("", "NaN", "Infinity", "1d", "0x1", '"1,5"', "1 2")
    )
    deliver(
        tmp_path,
        "a.csv",
        HEADER,
        *(f"{n},0,{text},1" for n, text in enumerate(expected_areas)),
    )
    actual = collect_sorted_tuples(
        read_buildings(spark, str(tmp_path)), "latitude", "area_in_meters"
    )
    assert [area for _, area in actual] == list(expected_areas.values())


def test_restore_splits_long_file_into_parts_with_headers(spark, tmp_path):
    lines = ["longitude,latitude", *(f"0,{n}" for n in range(7))]
    rows = [
        {"file_name": "long.csv.gz", "line_no": n, "line_text": text}
        for n, text in enumerate(lines, start=1)
    ]
    restore_files(
        create_df(spark, "building_lines", reversed(rows)),
        f"{tmp_path}/files",
        lines_per_part=3,
    )
    assert len(list(tmp_path.rglob("part-*.gz"))) == 3
    restored_df = read_buildings(spark, f"{tmp_path}/files")
    assert collect_sorted_tuples(restored_df, "file_name", "latitude") == [
        ("long.csv.gz", n) for n in range(7)
    ]


def test_load_overwrites_previous_load(spark, tmp_path):
    first_dir = deliver(
        tmp_path / "first",
        "a.csv.gz",
        HEADER,
        f"{IN_Z1},10,0.5",
        f"{IN_Z1},10,0.5",
        "0,0,20,0.5",
    )
    second_dir = deliver(tmp_path / "second", "b.csv.gz", HEADER, f"{IN_Z1},30,")
    target = f"{tmp_path}/table"
    assert collect_sorted_tuples(
        load_buildings(spark, first_dir, create_zone_table(spark), target),
        "area_in_meters",
    ) == [(10,), (10,)]
    assert collect_sorted_tuples(
        load_buildings(spark, second_dir, create_zone_table(spark), target),
        "area_in_meters",
    ) == [(30,)]


def test_read_zone_filters_by_zone_and_confidence_threshold(spark, tmp_path):
    buildings = [
        make_building(-33.435, -70.635, 1, confidence)
        for confidence in (0.2, 0.7, None)
    ]
    write_buildings_by_zone(create_df(spark, "buildings", buildings), str(tmp_path))
    assert collect_sorted_tuples(
        read_zone(spark, str(tmp_path), "Z4", 0.7), "zone_id", "confidence"
    ) == [("Z4", 0.7)]


def test_merge_is_idempotent_after_redelivery_and_partial_failure(
    spark, tmp_path, monkeypatch
):
    totals = ZoneTotals(
        create_zone_table(spark), f"{tmp_path}/totals", thresholds=[0.0]
    )
    totals.start_from(
        create_df(spark, "buildings", [make_building(-33.425, -70.61, 1, 0.5)])
    )
    totals.merge(deliver(tmp_path / "files", "a.csv.gz", HEADER, f"{IN_Z1},10,0.5"))

    input_dir = deliver(tmp_path / "files", "b.csv.gz", HEADER, f"{IN_Z1},100,0.5")
    original_append = BatchLog.append

    def fail_on_totals(log, df, batch_id):
        if log.path.endswith("/totals/totals"):
            raise OSError("stopped")
        return original_append(log, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchLog, "append", fail_on_totals)
        totals.merge(input_dir)
    totals.merge(input_dir)
    totals.merge(input_dir)

    assert collect_sorted_tuples(
        totals.read().filter("zone_id = 'Z1'"), "n", "n_added", "total_area"
    ) == [(3, 2, 111)]
    assert collect_sorted_tuples(totals.merged_files()) == [
        ("a.csv.gz",),
        ("b.csv.gz",),
    ]
