"""SCD Type 2 audit history: every version of each reading with its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, derive, finite
from formtrace.operators.ranks import with_rank
from formtrace.operators.readings import get_observations, valid_readings
from formtrace.operators.series import with_running_aggregates, with_neighbours
from formtrace.schema import CHANNEL_KEY, READING_KEY
from formtrace.sources.files import Location
from formtrace.sources.lanes import (
    LANE_COLUMN,
    copartition_with,
    repartition_by_lane,
    get_lane_keys,
)
from formtrace.sources.layouts import by_run
from formtrace.sources.scratch import materialize
from formtrace.sources.tables import Table

HISTORY_TABLE = "load_cell_reading_history"


class ReadingHistory:
    """The reading version history table under ``root``."""

    def __init__(self, root: Location):
        self.table = Table(root, HISTORY_TABLE, by_run(root.spark, "ts", "version"))

    def write(self, raw: DataFrame, late_arrivals: DataFrame) -> "ReadingHistory":
        """Create or replace the table from the raw rows and all late-arriving rows."""
        observations = get_observations(repartition_by_lane(valid_readings(raw)))
        self.table.overwrite(
            build_version_history(observations, valid_readings(late_arrivals))
        )
        return self

    def as_known_at(self, as_of: datetime, run_uuid: int | None = None) -> DataFrame:
        """Return the values as of a timezone-aware timestamp, optionally for a single run."""
        df = self.table.read() if run_uuid is None else self.table.read_run(run_uuid)
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
        return df.filter(has_started & not_expired).select(*READING_KEY, "value")


def build_version_history(
    observations: DataFrame, late_arrivals: DataFrame
) -> DataFrame:
    """Return one row per ``version`` of each reading, valid over ``[valid_from, valid_to)``.

    The original observation has a null ``valid_from``. Each late value that differs from the
    previous one starts a new version; ties on ``received_at`` keep the highest ``arrival_id``.
    """
    updates = aggregate(
        late_arrivals.filter(finite("value")),
        [*READING_KEY, "received_at AS valid_from"],
        last="max(struct(arrival_id, value))",
    )
    updates = materialize(updates.select(*READING_KEY, "valid_from", "last.*"))
    updated_keys = derive(updates.select(*READING_KEY).distinct(), amended="true")
    join_keys = [*READING_KEY, *get_lane_keys(observations)]
    observations = materialize(
        observations.join(
            copartition_with(updated_keys, observations), join_keys, "left"
        )
    )
    amended = observations.filter("amended").drop("amended", LANE_COLUMN)
    changes = _filter_value_changes(
        updates.unionByName(amended, allowMissingColumns=True)
    )
    unchanged = observations.filter("amended IS NULL").selectExpr(
        *join_keys, "1 AS version", "value"
    )
    return changes.unionByName(unchanged, allowMissingColumns=True)


def _filter_value_changes(records: DataFrame) -> DataFrame:
    """Keep the records that change a reading's value, and add ``version`` and ``valid_to``.

    Each reading's records are processed as a chunked series with their rank as ``ts``, so a
    reading can have any number of them.
    """
    ranked = with_rank(records, READING_KEY, ["valid_from"])
    series = ranked.withColumnRenamed("ts", "measured").withColumnRenamed("rank", "ts")
    keys = [*CHANNEL_KEY, "measured"]
    lagged = with_neighbours(series, keys, ["value"], before=1)
    changes = materialize(lagged.filter("NOT value <=> previous_value"))
    versioned = with_running_aggregates(changes, keys, sums={"version": "1"})
    return with_neighbours(versioned, keys, ["valid_from"], after=1).selectExpr(
        *CHANNEL_KEY,
        "measured AS ts",
        "CAST(version AS INT) AS version",
        "value",
        "arrival_id",
        "valid_from",
        "next_valid_from AS valid_to",
    )
