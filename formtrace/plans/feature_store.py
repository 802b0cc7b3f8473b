"""An extensible feature store that supports lookups by run."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from formtrace.operators.motion import motion_features, with_magnitudes
from formtrace.sources.files import Location
from formtrace.sources.lanes import (
    LANE_COLUMN,
    copartition_with,
    repartition_by_lane,
    get_lane_keys,
)
from formtrace.sources.layouts import by_run
from formtrace.sources.tables import IncompleteTableError, Table

FEATURE_TABLE = "load_cell_features"
_PRIMARY_KEY = ["run_uuid", "ts"]


class FeatureStore:
    """The feature table under ``root`` and its extensions.

    An extension is a narrow table with the same keys and layout. Adding one reads only the columns
    that it needs and rewrites nothing, so readers of existing columns are unaffected.
    """

    def __init__(self, root: Location):
        self._root = root
        self.base = self._table(FEATURE_TABLE)

    def _table(self, name: str) -> Table:
        return Table(self._root, name, by_run(self._root.spark, "ts"))

    def _extension(self, name: str) -> Table:
        return self._table(f"{FEATURE_TABLE}_{name}")

    def store(self, wide: DataFrame) -> "FeatureStore":
        """Write the channels, their derivatives and the magnitudes of an aligned wide table."""
        self.base.overwrite(with_magnitudes(motion_features(wide)))
        return self

    def extend(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Write ``transform(features)``, which returns ``run_uuid``, ``ts`` and the new columns."""
        df = transform(repartition_by_lane(self.base.read()))
        self._extension(name).overwrite(df, built_from=self.base.version())

    def read(self, *extensions: str, run_uuid: int | None = None) -> DataFrame:
        """Read the base features joined with the named extensions, optionally for a single run."""

        def read_table(table: Table) -> DataFrame:
            return table.read() if run_uuid is None else table.read_run(run_uuid)

        df = read_table(self.base)
        if extensions and run_uuid is None:
            df = repartition_by_lane(df)
        for table in map(self._extension, extensions):
            df = df.join(
                copartition_with(read_table(table), df),
                [*_PRIMARY_KEY, *get_lane_keys(df)],
                "left",
            )
            if not table.is_built_from(self.base.version()):
                raise IncompleteTableError(
                    f"{table.name} was computed from earlier features"
                )
        return df.drop(LANE_COLUMN)
