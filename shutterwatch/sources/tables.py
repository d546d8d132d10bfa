"""Input table readers and a store for named CSV and Parquet tables."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shutterwatch.functions.expressions import named
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.sources import filesystem

FORMATS = ("csv", "parquet")

# RFC 4180 quoting, preserving surrounding whitespace, line breaks and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files cannot be split across tasks, so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 1_000_000
_SCHEMA_FILE = "_schema.json"


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name``, a Parquet file or directory under ``data_dir``."""
    return filesystem.child_path(str(data_dir), f"{name}.parquet")


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any input is missing, listing all missing paths in the error."""
    missing = [path for path in paths if not filesystem.exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing inputs: {', '.join(missing)}")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables after checking that all of them exist."""
    paths = [get_input_path(data_dir, name) for name in names]
    require_inputs(spark, *paths)
    return [spark.read.parquet(path) for path in paths]


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single input table."""
    return read_inputs(spark, data_dir, name)[0]


def infer_format(name: str) -> str:
    """Infer the storage format from the extension of ``name``."""
    extension = name.rstrip("/").rpartition(".")[2].lower()
    if extension not in FORMATS:
        raise ValueError(
            f"Unknown table format in {name!r}; use one of: {', '.join(FORMATS)}"
        )
    return extension


@dataclass(frozen=True)
class TableStore:
    """Read and write tables under ``root`` by name, such as ``panel.parquet`` or ``leaderboard.csv``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the table's directory path."""
        return filesystem.child_path(self.root, name)

    def names(self) -> list[str]:
        """Return the sorted names of all fully written tables."""
        return [
            path.split("/")[-2]
            for path in filesystem.glob_paths(
                self.spark, f"{self.root}/*/{_SCHEMA_FILE}"
            )
        ]

    def _reads_from(self, frame: DataFrame, path: str) -> bool:
        if not filesystem.exists(self.spark, path):
            return False
        prefix = filesystem.get_absolute_path(self.spark, path) + "/"
        return any(
            unquote(urlparse(uri).path).startswith(prefix) for uri in frame.inputFiles()
        )

    def _writer(
        self,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str,
    ) -> DataFrameWriter:
        writer = (
            frame.write.format(infer_format(name))
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
        )
        if infer_format(name) == "csv":
            writer = writer.options(
                **_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
            )
        return writer.partitionBy(*partition_by)

    def save(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite the table and return a DataFrame that reads the saved files."""
        path = self.path(name)
        if self._reads_from(frame, path):
            frame = materialize(frame)
        self._writer(name, frame, partition_by, "static").save(path)
        filesystem.write_note(
            self.spark, f"{path}/{_SCHEMA_FILE}", frame.schema.jsonValue()
        )
        return self.load(name)

    def replace_partitions(
        self, name: str, frame: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the table partitions present in ``frame`` (dynamic partition overwrite)."""
        self._writer(name, frame, partition_by, "dynamic").save(self.path(name))

    def partitions(self, name: str) -> list[str]:
        """List the table's top-level partition directories, such as ``month=202401``."""
        return [
            path.rpartition("/")[2]
            for path in filesystem.glob_paths(self.spark, f"{self.path(name)}/*=*")
        ]

    def load(
        self, name: str, partitions: Sequence[str] | None = None
    ) -> DataFrame | None:
        """Load the table or selected :meth:`partitions` with the saved schema; return None if missing or incomplete."""
        file_format = infer_format(name)
        path = self.path(name)
        if not filesystem.exists(self.spark, f"{path}/{_SCHEMA_FILE}"):
            return None
        schema = StructType.fromJson(
            filesystem.read_json(self.spark, f"{path}/{_SCHEMA_FILE}")
        )
        reader = self.spark.read.format(file_format).schema(schema)
        if file_format == "csv":
            # Nulls are written as empty fields and empty strings as "". The reader only distinguishes
            # them if nullValue is a sentinel that never appears in the data.
            reader = reader.options(
                **_CSV_OPTIONS,
                multiLine=True,
                nullValue=uuid.uuid4().hex,
                mode="FAILFAST",
            )
        paths = (
            [path]
            if partitions is None
            else [f"{path}/{partition}" for partition in partitions]
        )
        df = reader.option("basePath", path).load(paths)
        return (
            df
            if df.columns == schema.names
            else df.select([named(name) for name in schema.names])
        )

    def report(
        self, name: str, summary_df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Write a summary to ``<name>.csv`` sorted by ``order_by``, and return it without recomputing it."""
        summary_df = materialize(summary_df)
        summary_df = summary_df.orderBy(*order_by) if order_by else summary_df
        self.save(f"{name}.csv", summary_df)
        return summary_df
