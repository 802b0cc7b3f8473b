"""Run, time-range and point-in-time queries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from formtrace.functions import DAY_MS, aggregate, derive, floor_to, stack
from formtrace.operators.fill import GapFiller
from formtrace.operators.joins import lookup_join, salt_skewed_keys
from formtrace.operators.readings import TICK_KEY, pivot_sensor_axes
from formtrace.schema import AXES, CHANNEL_PARTS, CHANNELS, FORCES, RUN_KEY
from formtrace.sources.scratch import materialize
from formtrace.sources.tables import Table

# Bin size for the range join of requests to stored rows; bounds the non-matching comparisons.
_SLOT_MS = 60_000
# Requests per salt value. A bin's rows are replicated once for each salt value.
_REQUESTS_PER_SALT = 32
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MILLISECOND = timedelta(milliseconds=1)


def fetch_run(
    table: Table,
    run_uuid: int,
    from_time: datetime | None = None,
    to_time: datetime | None = None,
) -> DataFrame:
    """Read one run from a table, optionally within inclusive, timezone-aware time bounds."""
    df = table.read_run(run_uuid)
    if from_time is not None:
        df = df.filter(df.ts >= -((_EPOCH - from_time) // _MILLISECOND))
    if to_time is not None:
        df = df.filter(df.ts <= (to_time - _EPOCH) // _MILLISECOND)
    return df


def serve_lookup_requests(table: Table, requests: DataFrame) -> DataFrame:
    """Join each ``request_id`` to its run's stored rows from ``from_time`` to ``to_time``.

    Joining on the run alone would compare every request for a long run with all of its rows.
    Instead, each requested range is clipped to the run's time range on each day, then split into
    short bins. Skewed bins are salted to spread their requests over many tasks.
    """
    df = table.read_near(requests)
    daily_ranges = aggregate(
        df, [*RUN_KEY, floor_to("ts", DAY_MS)], first="min(ts)", last="max(ts)"
    )
    clipped_ranges = derive(
        lookup_join(
            requests,
            materialize(daily_ranges.select(*RUN_KEY, "first", "last")),
            RUN_KEY,
        ),
        first="greatest(first, unix_millis(from_time + INTERVAL 999 MICROSECONDS))",
        last="least(last, unix_millis(to_time))",
    ).filter("first <= last")
    request_bins = clipped_ranges.selectExpr(
        "request_id",
        "run_uuid",
        "first",
        "last",
        f"explode(sequence({floor_to('first', _SLOT_MS)}, last, {_SLOT_MS}L)) AS slot",
    )
    join_keys = ["run_uuid", "slot"]
    salted_sides = salt_skewed_keys(
        materialize(request_bins),
        derive(df, slot=floor_to("ts", _SLOT_MS)),
        join_keys,
        _REQUESTS_PER_SALT,
    )
    # This join has a high fan-out, so Spark must not size its partitions by the small input.
    num_partitions = int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    salted_requests, salted_rows = (
        side.repartition(num_partitions, *join_keys, "_salt") for side in salted_sides
    )
    joined = salted_rows.join(
        salted_requests.hint("shuffle_hash"), [*join_keys, "_salt"]
    )
    return joined.filter("ts BETWEEN first AND last").selectExpr(
        "request_id", *df.columns
    )


def interpolate_at_request_times(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Interpolate every channel at each request's ``from_time`` from the run's observations.

    The requested timestamps are added to each sensor's series as null rows and then gap-filled.
    """
    keys = ["run_uuid", "ts"]
    request_times = requests.selectExpr(
        "request_id", "run_uuid", "unix_millis(from_time) AS ts"
    )
    timestamps = materialize(request_times.select(*keys).dropna().distinct())
    runs = materialize(timestamps.select(*RUN_KEY).distinct())
    channels = (
        {"robot_id": f"{r}L", "field": f"'{field}'"}
        for field, r in CHANNEL_PARTS.values()
    )
    run_readings = lookup_join(readings, runs, RUN_KEY, "left_semi")
    series = run_readings.unionByName(
        stack(timestamps, keys, channels), allowMissingColumns=True
    )
    observations = derive(
        pivot_sensor_axes(series), **{axis: f"nanvl({axis}, NULL)" for axis in AXES}
    )
    filled = GapFiller.uniform("linear", AXES, TICK_KEY)(observations)
    channel_exprs = {
        name: f"max({field[-1]}) FILTER (WHERE robot_id = {robot} AND is_force = {field in FORCES})"
        for name, (field, robot) in CHANNEL_PARTS.items()
    }
    interpolated = materialize(
        aggregate(filled.join(timestamps, keys, "left_semi"), keys, **channel_exprs)
    )
    return lookup_join(request_times, interpolated, keys, "left").select(
        "request_id", *keys, *CHANNELS
    )
