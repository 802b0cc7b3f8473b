"""Builders for a small edge-case dataset. All values are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from formtrace.schema import AXES, CHANNELS, FORCES, INPUT_SCHEMAS, ROBOTS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIDNIGHT_MS = 1_741_046_400_000
NAN, INF = math.nan, math.inf
INTERVALS_MS = [1, 100, 250, 337, 500, 613, 1000] * 4 + [2000, 5000, 5001]

# These two IDs collide when cast to double.
LONG_RUN, TWIN_RUN = 2**63 - 1, 2**63 - 2
BEFORE_1970, ONE_ROBOT, SHARED_CLOCK, CONSTANT, SINGLE, BLANK, SPARSE, NEW_RUN = (
    -7,
    *range(11, 18),
)


def ms_to_datetime(ms: float) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def make_reading(run_id, robot, field: str, ms: int, value) -> tuple:
    """Build a valid raw row, stripping trailing zeros from fractional seconds as the loggers do."""
    time = (
        ms_to_datetime(ms).strftime("%Y-%m-%dT%H:%M:%S.%f").rstrip("0").rstrip(".")
        + "Z"
    )
    return (
        time,
        value,
        field,
        robot,
        run_id,
        "encoder" if field in AXES else "load_cell",
    )


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's declared schema."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_folder(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table in INPUT_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def _generate_value(rng: random.Random, field: str, robot: int, elapsed_s: float):
    if rng.random() < 0.07:
        return rng.choice([None, None, NAN, INF, -INF])
    if rng.random() < 0.02:
        return rng.uniform(-9000, 9000)
    if field in AXES:
        angle = elapsed_s / 3
        position = {
            "x": 60 * math.cos(angle),
            "y": 60 * math.sin(angle),
            "z": -elapsed_s / 9,
        }
        return (5 if 8 < elapsed_s < 13 else position[field]) + rng.gauss(0, 0.05)
    force = 800 + 150 * math.sin(elapsed_s) if elapsed_s % 30 < 22 else 200
    return (force if robot == 1 else -0.8 * force) + rng.gauss(0, 25)


def _generate_session(
    rng, run_id: int, start: int, duration_s: int, robots=ROBOTS, every=None
) -> list[tuple]:
    rows = []
    for robot in robots:
        for fields in (AXES, FORCES):
            ms = start if every else start + rng.randrange(3000)
            while ms < start + duration_s * 1000:
                elapsed_s = (ms - start) / 1000
                rows += [
                    make_reading(
                        run_id, robot, f, ms, _generate_value(rng, f, robot, elapsed_s)
                    )
                    for f in fields
                ]
                ms += every or rng.choice(INTERVALS_MS)
    return rows


def _make_format_variant(row: tuple) -> tuple:
    time, value, field, robot, run_id, sensor = row
    local_time = datetime.fromisoformat(time).astimezone(
        timezone(timedelta(hours=5, minutes=30))
    )
    formatted_time = local_time.isoformat(timespec="milliseconds").replace(
        "+", "999999+"
    )
    return (
        formatted_time,
        value,
        f" {field.upper()}\r\n",
        robot,
        run_id,
        f"\t{sensor.title()}",
    )


def _make_invalid_rows() -> list[tuple]:
    """Build deliberately malformed sensor readings."""
    time, *_ = make_reading(LONG_RUN, 1, "x", MIDNIGHT_MS, 1.0)
    times = [
        None,
        "",
        "junk",
        "2025-03-04",
        "2025-02-30T00:00:00Z",
        "2025-03-04T24:00:00Z",
    ]
    times += ["2025-03-04T00:00:60Z", "2025-03-04 00:00:00Z", "2025-03-04T00:00:00.Z"]
    times += [time[:-1], time.lower(), f"{time}\n", f" {time}", f"{time[:-1]}+0100"]
    rows = [(invalid, 1.0, "x", 1, LONG_RUN, "encoder") for invalid in times]
    fields = [None, "", "ｘ", "x\xa0", "temp", "fx"]
    rows += [(time, 2.0, invalid, 1, LONG_RUN, "encoder") for invalid in fields]
    rows += [
        (time, 3.0, "x", invalid, LONG_RUN, "encoder")
        for invalid in (None, 0, -1, 3, 10)
    ]
    rows += [
        (time, 4.0, "x", 1, 99, invalid)
        for invalid in (None, "", "encöder", "load_cell")
    ]
    return rows + [(time, 5.0, "x", 1, None, "encoder"), (None,) * 6, (None,) * 6]


def sensor_readings() -> list[tuple]:
    rng = random.Random(7)
    rows = []
    for offset_ms in (-70_000, 15_000, 3_600_000):
        rows += _generate_session(rng, LONG_RUN, MIDNIGHT_MS + offset_ms, 68)
    rows += _generate_session(rng, TWIN_RUN, MIDNIGHT_MS, 30)
    rows += _generate_session(rng, BEFORE_1970, -20_000, 40)
    rows += [
        row
        for row in _generate_session(rng, ONE_ROBOT, MIDNIGHT_MS, 30, robots=[1])
        if row[2] != "z"
    ]
    rows += _generate_session(rng, SHARED_CLOCK, MIDNIGHT_MS - 500_000, 40, every=500)
    for run_id in range(20, 27):
        rows += _generate_session(
            rng, run_id, MIDNIGHT_MS + run_id * 100_000, 20, robots=[1], every=700
        )
    for step in range(20):
        rows += [
            make_reading(
                CONSTANT, robot, field, MIDNIGHT_MS + step * 1000, 0.1 * (robot - 1)
            )
            for robot in ROBOTS
            for field in AXES + FORCES
        ]
    rows += [make_reading(SINGLE, 2, "fz", MIDNIGHT_MS + 1, 3.0)]
    rows += [
        make_reading(BLANK, 1, "x", MIDNIGHT_MS + ms, x)
        for ms, x in enumerate([None, NAN, INF])
    ]
    for step, ms in enumerate([0, 15_000, 30_001, 10**6, 10**7, 10**9, 10**11]):
        point = {axis: rng.random() if step % 3 else None for axis in AXES}
        rows += [
            make_reading(SPARSE, 1, axis, MIDNIGHT_MS + ms, value)
            for axis, value in point.items()
        ]
    rows += rng.sample(rows, 80) + [
        _make_format_variant(row) for row in rng.sample(rows, 80)
    ]
    rows += [
        (time, rng.gauss(0, 50), *rest)
        for time, _, *rest in rng.sample(rows[:2000], 40)
    ]
    rows += _make_invalid_rows() * 2
    rng.shuffle(rows)
    return rows


def late_readings() -> list[tuple]:
    rng = random.Random(8)
    existing_rows = [
        row for row in sensor_readings() if row[4] in (LONG_RUN, BEFORE_1970, BLANK)
    ]
    rows = (
        rng.sample(existing_rows, 20)
        + _make_invalid_rows()
        + _generate_session(rng, NEW_RUN, MIDNIGHT_MS + 9 * 10**7, 6)
    )
    for time, _, *rest in rng.sample(existing_rows, 40):
        rows += [
            (time, value, *rest) for value in (rng.gauss(0, 99), rng.gauss(0, 99), NAN)
        ]
    rows += [make_reading(ONE_ROBOT, 1, "z", MIDNIGHT_MS + 12_345, -1.0)]
    rows += [make_reading(SINGLE, 2, "fz", MIDNIGHT_MS + 1, 3.0)]
    ids = rng.sample(range(10_000), len(rows))
    arrival_times = [ms_to_datetime(MIDNIGHT_MS + ms) for ms in (0.5, 0.9, 10**8)]
    late_rows = [(i, rng.choice(arrival_times), *row) for i, row in zip(ids, rows)]
    late_rows += rng.sample(late_rows, 30)
    rng.shuffle(late_rows)
    return late_rows


def forming_runs() -> list[tuple]:
    return [
        (LONG_RUN, 1, 1, "steel", 1.0, False),
        (TWIN_RUN, 1, 1, " STEEL ", 1.0, True),
        (BEFORE_1970, 2, None, "steel", NAN, None),
        (ONE_ROBOT, None, 2, None, None, True),
        (SHARED_CLOCK, 3, 2, "copper", 2.0, False),
        (CONSTANT, 4, 3, "copper", INF, True),
        (404, 1, 1, "steel", 1.0, False),
        *(
            (run_id, 1 + run_id % 3, 1, "Steel", 1.0, run_id % 2 == 0)
            for run_id in range(20, 26)
        ),
    ]


def lookup_requests() -> list[tuple]:
    start = MIDNIGHT_MS - 500_000
    narrow_spans = [(0, 1000), (0.001, 999.999), (500, 500), (900, 100), (0.2, 0.8)]
    spans = [(SHARED_CLOCK, *span) for span in narrow_spans]
    spans += [(LONG_RUN, None, None)] * 2 + [
        (LONG_RUN, 499_000, None),
        (LONG_RUN, None, 440_000),
    ]
    spans += [
        (run_id, 510_000.7, 10**9)
        for run_id in (LONG_RUN, ONE_ROBOT, SPARSE, BLANK, SINGLE, 404)
    ]
    spans += [
        (BEFORE_1970, -start - 5000.5, -start + 3000),
        (LONG_RUN, -(10**9), -(10**8)),
    ]

    def to_timestamp(offset_ms: float | None) -> datetime | None:
        return (
            None
            if offset_ms is None
            else ms_to_datetime(start) + timedelta(milliseconds=offset_ms)
        )

    return [
        (i, run_id, *map(to_timestamp, span)) for i, (run_id, *span) in enumerate(spans)
    ]


def planned_paths() -> list[tuple]:
    points = [
        (1, layer, 60 * math.cos(k), 60 * math.sin(k), -2.0 * min(layer, 2))
        for layer in (1, 2, 3)
        for k in (0, 1, 2, 2, 3, 4, 5)
    ]
    points[3:3] = [(1, 1, NAN, 0.0, -1.5), (1, 1, 0.0, 0.0, INF)]
    points += [(2, 1, 5.0, 5.0, 5.0), (3, 1, 0.0, 0.0, NAN)]
    return [(i, *point) for i, point in enumerate(points)][::-1]


def sensor_channels() -> list[tuple]:
    limits = {"fx_1": (NAN, 900.0), "fy_1": (-100.0, NAN), "z_1": (-INF, INF)}
    channel_names = [name for name in CHANNELS if name != "x_2"] + ["x_3"]
    return [
        (c, "N" if "f" in c else "mm", *limits.get(c, (-999.0, 999.0)))
        for c in channel_names
    ]


def logger_files() -> list[tuple]:
    """Build deliberately malformed CSV logger uploads."""
    header = "time,value,field,robot_id,run_uuid,sensor_type"
    values = [
        "1",
        "-1.5e3",
        "+.5",
        "2.",
        "ERR",
        "nan",
        "inf",
        "1,5",
        "",
        "1d",
        "0x1",
        "1\t",
        "١",
    ]
    run_ids = [
        "-3",
        "007",
        "+1",
        "1.0",
        "1.2e+18",
        "9223372036854775807",
        "9223372036854775808",
        "",
    ]
    contents = [
        "\n".join(
            [header, *(f"t,{v}, X ,1,2,encoder" for v in values), "", header, "t,1,x"]
        ),
        " Run_Uuid ,extra,TIME,value,field,robot_id,sensor_type,\r\n"
        + "".join(f"{run_id},,,1,,2,e,\r\n" for run_id in run_ids),
        f"{header},note,NOTE,é\nt,1,x,1,2,e,a,b,c\n\n",
        f"{header},value\nt,1,x,1,2,e,1\n",
        "logged_at,value,field\nt,1,x\n",
        header,
        f"\n{header}",
        "",
        None,
    ]
    return [(i, EPOCH, content) for i, content in enumerate(contents + contents[:1])]


def write_edge_case_folder(data_dir: Path) -> str:
    """Write all seven edge-case tables to `data_dir` and return its path."""
    builders = [
        sensor_readings,
        late_readings,
        forming_runs,
        lookup_requests,
        planned_paths,
    ]
    builders += [sensor_channels, logger_files]
    return write_folder(data_dir, **{build.__name__: build() for build in builders})
