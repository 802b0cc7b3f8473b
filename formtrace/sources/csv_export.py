"""CSV export of the wide table, laid out so that runs can be located and read without Spark.

Each run is stored in the partition ``id_ending=<n>``, where n is the last digits of its id as a
number. Read in file name order, a partition's rows are sorted by run and then by time.
"""

import math

from pyspark.sql import DataFrame

from formtrace import settings
from formtrace.functions import derive, iso_time
from formtrace.schema import CHANNELS
from formtrace.sources.files import Location
from formtrace.sources.lanes import get_lane_count, get_lane_keys
from formtrace.sources.parquet import writing

EXPORT_FOLDER = "features_csv"
# Keep each file within spreadsheet row limits.
_LINES_PER_FILE = 1_000_000
_CSV_SCHEMA = ", ".join(
    ["run_uuid BIGINT", "time STRING", *(f"{name} DOUBLE" for name in CHANNELS)]
)


def _note_file(root: Location) -> Location:
    return root / f"{EXPORT_FOLDER}.json"


def export_csv(wide: DataFrame, root: Location) -> None:
    """Create or overwrite the CSV export under ``root``."""
    export_dir = root / EXPORT_FOLDER
    if export_dir.exists() and not _note_file(root).exists():
        raise FileExistsError(f"{export_dir.uri} is not an export of this library")
    suffix_digits = max(1, round(math.log10(settings.run_buckets(root.spark))))
    _note_file(root).write_json({"id_ending_digits": suffix_digits})
    sort_columns = ["id_ending", "run_uuid", "ts"]
    num_partitions_arg = [get_lane_count(wide)] if get_lane_keys(wide) else []
    writer = (
        derive(wide, id_ending=f"abs(run_uuid % {10**suffix_digits})")
        .repartitionByRange(*num_partitions_arg, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr("id_ending", "run_uuid", f"{iso_time('ts')} AS time", *CHANNELS)
        .write.mode("overwrite")
        .options(
            header=True,
            maxRecordsPerFile=_LINES_PER_FILE,
            partitionOverwriteMode="static",
        )
        .partitionBy("id_ending")
    )
    with writing(wide.sparkSession):
        writer.csv(export_dir.uri)


def read_csv(root: Location, run_uuid: int | None = None) -> DataFrame:
    """Read the export under ``root``, or one run of it. Fails on a bad header or malformed row."""
    df = root.spark.read.schema(f"{_CSV_SCHEMA}, id_ending BIGINT").csv(
        (root / EXPORT_FOLDER).uri, header=True, enforceSchema=False, mode="FAILFAST"
    )
    if run_uuid is not None:
        id_suffix = (
            abs(run_uuid) % 10 ** _note_file(root).read_json()["id_ending_digits"]
        )
        df = df.filter((df.id_ending == id_suffix) & (df.run_uuid == run_uuid))
    return df.drop("id_ending")
