"""File-based sources and lossless CSV extracts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import UnknownTable
from tableferry.operators.frames import (
    get_case_sensitive_session,
    create_snapshot_reader,
)
from tableferry.paths import SharedPath, generate_unique_name
from tableferry.sources.base import Source

# RFC 4180 CSV. An unquoted empty field is null and a quoted empty field is an empty string.
_DELIMITED_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class FileSource(Source):
    """A file or directory in any format that Spark can read."""

    path: object
    format: str = "parquet"
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def files_id(self) -> str | None:
        if self.snapshot:
            return None
        return repr((str(self.path), self.format, self.schema, self.options))

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            return self._open(spark, create_snapshot_reader(spark))
        except AnalysisException as error:
            if error.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
        return self._open(
            spark, create_snapshot_reader(get_case_sensitive_session(spark))
        )

    def stream(
        self, spark: SparkSession, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive in the directory. Requires an explicit schema."""
        reader = spark.readStream
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._open(spark, reader)

    def _open(self, spark: SparkSession, reader) -> DataFrame:
        if not SharedPath(spark, self.path).exists():
            raise UnknownTable(f"source {self.path} does not exist")
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.format(self.format).options(**self.options).load(str(self.path))


def delimited_source(path: object, schema: StructType | str, **settings) -> FileSource:
    """Create a source for CSV with headers. A mismatched header or bad record fails the load."""
    options = {
        **_DELIMITED_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # The default is the NUL character, which would be dropped from strings containing quotes.
        "charToEscapeQuoteEscaping": '"',
        # Spark reads even a quoted null marker as null, so use a sentinel that no value can match.
        "nullValue": generate_unique_name("null"),
    }
    return FileSource(path, "csv", schema, options, **settings)


def write_delimited(
    df: DataFrame, path: object, rows_per_file: int = 1_000_000
) -> None:
    """Write a CSV extract that round-trips losslessly through :func:`delimited_source`.

    Multiline CSV files are not splittable across tasks, so files are kept small.
    """
    writer = df.write.options(**_DELIMITED_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(str(path))
