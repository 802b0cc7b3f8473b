"""Readers that validate Parquet inputs against their declared schemas."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from formtrace.schema import INPUT_SCHEMAS
from formtrace.sources.files import Location

# By default, the streaming file source skips files over a week older than the newest one.
_MAX_FILE_AGE = "36500d"
# Per-type sentinels that mark a column missing from a file. No sensor or logger produces them.
_MISSING_COLUMN_SENTINELS = {
    "string": "'(formtrace: no such column)'",
    "double": "-4.9406564584123E-310D",
    "bigint": "-9223372036854770123L",
    "timestamp": "TIMESTAMP '1601-02-03 04:05:06.070809Z'",
}
_FILE_COLUMN = "_file"
_SCHEMA_ERROR_PREFIX = "Unexpected schema in"


class SchemaError(ValueError):
    """Raised when an input does not have the declared columns and types."""


def enforce_schema(
    df: DataFrame, schema: StructType, source_name: str = "the input"
) -> DataFrame:
    """Validate the schema and select only the declared columns, with lower-case names.

    Types are never cast: a run id that arrives as a double has already lost precision.
    """
    names = [name.lower() for name in df.columns]
    actual_types = {
        name: field.dataType for name, field in zip(names, df.schema.fields)
    }
    errors = [
        f"several columns are named {name}"
        for name, n in Counter(names).items()
        if n > 1
    ]
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{_SCHEMA_ERROR_PREFIX} {source_name}: {'; '.join(errors)}")
    return df.toDF(*names).selectExpr(*schema.names)


def read_with_schema_check(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet file or directory with the declared schema; raise SchemaError on mismatch."""
    enforce_schema(spark.read.parquet(path), schema, path)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_landing_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_with_schema_check``, for a directory whose files may have different schemas.

    Types are validated eagerly from the Parquet footers. To avoid an extra scan, a missing column
    fails the job that reads the rows; run that job under ``schema_errors``.
    """
    _validate_footers(spark, [path], schema)
    df = spark.read.schema(_with_sentinel_defaults(schema)).parquet(path)
    return _with_missing_column_check(df, schema).drop(_FILE_COLUMN)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet landing directory, or a single file, as a stream.

    Each micro-batch must be passed through ``validate_batch``.
    """
    source = Location(spark, path)
    reader = spark.readStream.schema(_with_sentinel_defaults(schema))
    reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    pattern = f"{source.uri[:-1]}[{source.uri[-1]}]" if source.is_file() else source.uri
    return _with_missing_column_check(reader.parquet(pattern), schema)


def validate_batch(batch: DataFrame, schema: StructType) -> DataFrame:
    """Return a ``read_stream`` micro-batch's rows; raise SchemaError if a file fails validation."""
    with schema_errors():
        files = [file for (file,) in batch.select(_FILE_COLUMN).distinct().collect()]
    if files:
        _validate_footers(
            batch.sparkSession, [_escape_glob(unquote(file)) for file in files], schema
        )
    return batch.drop(_FILE_COLUMN)


@contextmanager
def schema_errors() -> Iterator[None]:
    """Re-raise Spark failures caused by missing columns or conflicting types as SchemaError."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        if missing := re.search(rf"{_SCHEMA_ERROR_PREFIX} .* is missing", str(exc)):
            raise SchemaError(missing[0]) from exc
        if conflict := re.search(r'incompatible data types "\w+" and "\w+"', str(exc)):
            raise SchemaError(
                f"{_SCHEMA_ERROR_PREFIX} some files: a column has {conflict[0]}"
            ) from exc
        raise


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _validate_footers(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> None:
    with schema_errors():
        merged = spark.read.option("mergeSchema", True).parquet(*paths)
    enforce_schema(
        merged, schema, paths[0] if len(paths) == 1 else f"{len(paths)} new files"
    )


def _with_sentinel_defaults(schema: StructType) -> StructType:
    """Add defaults so that Spark reads a column missing from a file as a sentinel, not null."""
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": _get_sentinel(f)}
            )
            for f in schema
        ]
    )


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _with_missing_column_check(df: DataFrame, schema: StructType) -> DataFrame:
    error_clauses = " ".join(
        f"WHEN {field.name} = {_get_sentinel(field)} THEN raise_error("
        f"concat('{_SCHEMA_ERROR_PREFIX} ', {_FILE_COLUMN}, ': column {field.name} is missing'))"
        for field in schema
    )
    with_path = df.selectExpr(*schema.names, f"_metadata.file_path AS {_FILE_COLUMN}")
    columns_without_metadata = (
        with_path[name].alias(name, metadata={}) for name in with_path.columns
    )
    return with_path.filter(f"CASE {error_clauses} ELSE true END").select(
        *columns_without_metadata
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata (not contents) to detect files added, removed or rewritten in ``path``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count} files, digest {digest}"


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` and validate its schema."""
    return read_with_schema_check(
        spark, input_path(data_dir, table), INPUT_SCHEMAS[table]
    )
