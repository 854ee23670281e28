"""Build a small test dataset with added edge-case rows. All added rows are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from diurnal.queries.tables import SCHEMAS

MAX_VALUE_TEXT = "99999999.9999"
# HIGH_ID sorts first by code point, whereas ASTRAL_ID sorts first by UTF-16 code unit.
ASTRAL_ID, HIGH_ID = "\U0001f326", "\uff21"


def make_line(
    station="007001", time="20060115_7", temp=41.5, dew=30.2, wind=6.1
) -> str:
    return f"{station} 0 {time} {temp} {dew} 0 0 0 0 0 0 0 {wind}"


def make_profile_text(*values: object) -> str:
    """Return a pipe-delimited profile of 12 values, cycling through `values` if fewer are given."""
    return "|".join(str(values[i % len(values)]) for i in range(12))


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in SCHEMAS}
    rows = {
        name: [tuple(row.values()) for row in table.to_pylist()]
        for name, table in tables.items()
    }
    rows["obs_lines"] += [
        (10**9 + i, f"odd {i % 3}.txt", text) for i, text in enumerate(_make_lines())
    ]
    rows["obs_lines"].append((-5, "only junk.txt", "junk"))
    rows["obs_feed"] += _make_messages()
    rows["section_records"] += _make_section_records()
    rows["profile_records"] = _make_profile_records(rows["profile_records"])
    rows["report_records"] += _make_report_records()
    rows["centroid_files"] = _make_centroid_files(rows["centroid_files"])
    rows["comfort_criteria"].append(
        (-1, "wild", Decimal(500), Decimal(MAX_VALUE_TEXT), None, None, None, None)
    )
    rows["comfort_criteria"].append(
        (-2, "one point", *[Decimal(x) for x in (70, 70, 50, 50, 5, 5)])
    )
    rows["embeddings"] += _make_embeddings()
    for name, table in tables.items():
        random.Random(name).shuffle(rows[name])
        row_dicts = [
            dict(zip(table.column_names, row, strict=True)) for row in rows[name]
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, table.schema),
            target_dir / f"{name}.parquet",
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )


def _make_lines() -> list[str]:
    hours = ["24", "-1", "+7", "007", "2147483647", "2147483648", "7.0", "", "7_x", "٧"]
    dates = [
        "20160230",
        "00000101",
        "15821010",
        "20160229",
        "abcd03",
        "20161",
        "201613",
        "2016011",
    ]
    dates.append(f"{ASTRAL_ID * 4}04")
    values = ["+.5", "5.", ".", "1e3", "1e", "-0.00005", "0.00004"]
    values += ["9999.90", "999.9", "99999999.99995", "1\t", "1\u2028"]
    lines = [make_line(time=f"20160115_{hour}") for hour in hours] + [
        make_line(time=f"{date}_7") for date in dates
    ]
    lines += [make_line("values", "20170301_7", temp=value) for value in values]
    lines += [
        make_line(wind=9999.9),
        make_line(wind=-1),
        make_line() + "   ",
        make_line()[:-3],
        make_line().replace(" ", "    "),
    ]
    for station in ("", "a\tb", "a_b", ASTRAL_ID, HIGH_ID, "all-year", "winter"):
        months = {"all-year": range(1, 13), "winter": (11, 12, 1, 2, 6)}.get(
            station, (5,)
        )
        days = [
            f"{year}{month:02d}10" for year in range(2015, 2020) for month in months
        ]
        lines += [
            make_line(station, f"{day}_{hour}", 70, 50, 5)
            for day in days
            for hour in (0, 6, 12, 18)
        ]
    for station, temp in (
        ("huge", MAX_VALUE_TEXT),
        ("minus-huge", f"-{MAX_VALUE_TEXT}"),
        ("exponent", "1.25E7"),
        ("tiny", "-5e-4"),
    ):
        lines += [
            make_line(station, f"2018070{day}_{hour}", temp, temp, 999.9)
            for day in (1, 2)
            for hour in (0, 6, 12, 19)
        ]
    return lines + [make_line("busy", "20190704_12", 60, 60, 12)] * 300


def _make_messages() -> list[tuple]:
    start = datetime(2021, 1, 31, 15)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    timings = [
        ("spell", start, hour),
        ("spell", start + 6 * hour, hour),
        ("spell", start + 9 * hour, hour),
        ("spell", start + 3 * hour, 4000 * hour),
        ("spell", start + 12 * hour + microsecond, hour),
        ("just in time", start, 48 * hour),
        ("just late", start, 48 * hour + microsecond),
        ("wrong clock", start + 3000 * hour, -7000 * hour),
        ("", start, hour),
        (None, start, hour),
    ]
    mild = (Decimal(70), Decimal(50), Decimal(5))
    cold = (Decimal(-3), None, Decimal("999.9"))
    messages = [
        (i, station, event_time, event_time + delay, *mild)
        for i, (station, event_time, delay) in enumerate(timings)
    ]
    messages += [
        (100, "withdrawn", start, start, *mild),
        (101, "withdrawn", start, start + 3500 * hour, *cold),
        (103, "same arrival", start, start, *mild),
        (102, "same arrival", start, start, *cold),
        (104, "no time", None, start, *mild),
        (105, "no values", start, start, None, Decimal("9999.9"), None),
    ]
    return messages + messages[:4] * 20


def _make_section_records() -> list[tuple[str, str]]:
    keys = [
        "x_01_S1",
        "x_13_S1",
        "x_1_S5",
        "x,y_1_S1",
        "x_1_S1_",
        "x_1_S1\u2028",
        " x_1_S1",
        f"{ASTRAL_ID}_12_S4",
    ]
    texts = ["1|2", "1|2|3|", "1|2|1e8", "1|2|3\t", ""]
    texts += [
        "5.0E-4|-1.25E7|+.5",
        f"{MAX_VALUE_TEXT}|0.001|10000000",
        "-0|100|0.00005",
    ]
    return [(key, "1|2|3") for key in keys] + [
        (f"odd{i}_2_S2", text) for i, text in enumerate(texts)
    ]


def _make_profile_records(records: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Give November one distinct profile and December two; add duplicates to March, ties to April and outliers to May."""
    records = [
        (key, text) for key, text in records if not key.startswith(("11_", "12_"))
    ]
    stations = sorted(
        {key.partition("_")[2] for key, _ in records if key.startswith("1_")}
    )
    records += [(f"11_{station}", make_profile_text(40, 30, 5)) for station in stations]
    records += [
        (f"12_{station}", make_profile_text(20 + i % 2, 10, 5))
        for i, station in enumerate(stations)
    ]
    records += [(f"3_copy{i}", make_profile_text(50, 40, 8)) for i in range(25)]
    records += [
        (f"3_{station}", make_profile_text(50, 40, 9))
        for station in (ASTRAL_ID, HIGH_ID, "A", "a")
    ]
    records += [
        (f"4_chain{i}", make_profile_text(200 + 1.5 * i, *[0] * 11)) for i in range(30)
    ]
    records += [
        (f"4_tie{i}", make_profile_text(*[2 * (j == i) for j in range(12)]))
        for i in range(13)
    ]
    outliers = [MAX_VALUE_TEXT, "99999999.9998", f"-{MAX_VALUE_TEXT}", "5e7", "-40000"]
    records += [
        (f"5_wild{i}", make_profile_text(value)) for i, value in enumerate(outliers)
    ]
    records += [
        (key, make_profile_text(1)) for key in ("01_x", "0_x", "1_x_y", "1", "")
    ]
    texts = [
        "null|null|null|null",
        "null|null|null|1|2|3",
        "1|null|2|3|null|null",
        "null|null|null|1|2|1e9",
    ]
    texts += [
        make_profile_text("1e8"),
        make_profile_text(1) + "|",
        make_profile_text("5.0E-4"),
        "",
        "NULL|1|2|3|4|5|6|7|8|9",
    ]
    return records + [(f"6_odd{i}", text) for i, text in enumerate(texts)]


def _make_report_records() -> list[tuple]:
    centroid = make_profile_text(50, 40, 8)
    keys = ["3_2147483648_1", "3_1_2147483648", "03_1_1", "3_1_0", "3_1", ""]
    texts = [
        centroid,
        f"{centroid}_a_b",
        f"{centroid}_a\tb",
        f"{centroid}|1_a",
        "_a",
        "",
        f"{centroid}_a,b",
    ]
    records = [(key, f"{centroid}_a") for key in keys] + [
        ("3_1_1", text) for text in texts
    ]
    records += [
        ("3_1_6", f"{centroid}_copy1,copy2,copy1,{ASTRAL_ID},,A"),
        ("3_1_1", f"{centroid}_copy3"),
        ("3_2147483647_3", f"{centroid}_A,a,copy3"),
        ("4_1_1", f"{centroid}_"),
        ("5_1_2", f"{make_profile_text(MAX_VALUE_TEXT)}_wild1,wild2"),
        ("5_2_2", f"{make_profile_text('99999999.9997')}_wild0,wild3"),
    ]
    return [(10**9 + i, -1, *record) for i, record in enumerate(records)]


def _make_centroid_files(
    files: list[tuple[str, str | None]],
) -> list[tuple[str, str | None]]:
    """Reduce July to one centroid, extend May to five, and add files with invalid names."""
    invalid_names = ["5_2147483648", "05_1", "5_0", "5_+4", "5_04", "5"]
    extra_files = [
        ("5_2147483647", make_profile_text(MAX_VALUE_TEXT)),
        ("5_9", make_profile_text("99999999.9997")),
    ]
    retained_files = [
        (name, text) for name, text in files if name not in ("7_1", "7_3")
    ]
    return (
        retained_files
        + extra_files
        + [(name, make_profile_text(1)) for name in invalid_names]
    )


def _make_embeddings() -> list[tuple]:
    first_components = [
        float("nan"),
        float("inf"),
        None,
        1e7,
        9999999.0,
        -9999999.0,
        0.03125,
        -0.03125,
        0.00005,
        0.00015,
    ]
    vectors = [[component] + [0.5] * 63 for component in first_components] + [
        [0.5] * 63,
        [0.5] * 65,
        [],
        None,
    ]
    edge_case_rows = [(10**6 + i, vector, -1) for i, vector in enumerate(vectors)]
    return [*edge_case_rows, (-1, [0.5] * 64, None), (-2, [0.5] * 64, 77)]
