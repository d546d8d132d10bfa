"""Parse CSV files with varying encodings, columns and column order.

Files are loaded into one DataFrame of lines ``(line_id, file_id, line_text)``, where each file's lowest
``line_id`` is its header. Each line is parsed within its partition against its own file's header, so one
very large file parallelises as well as many small ones.
"""

from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shutterwatch.functions.delimited import (
    FIELD_TYPES,
    IntegerParser,
    as_declared,
    decode_line,
    missing_as_null,
    narrowest_type,
    split_fields,
)
from shutterwatch.functions.expressions import array_of, named
from shutterwatch.functions.numbers import parse_whole_number
from shutterwatch.operators.joins import Lookup
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.sources.charsets import (
    UTF_8,
    Charset,
    describe_files,
    transcoded_lines,
)


def _read_line_content(
    spark: SparkSession, path: str, charset: Charset
) -> tuple[DataFrame, str]:
    """Return a DataFrame of lines and the encoding of its ``content`` column (UTF-8 or Latin-1)."""
    if not charset.is_native:
        files_df = describe_files(spark, path).withColumn(
            "file_charset", lit(charset.name)
        )
        content = regexp_replace(col("content").cast("string"), r"\r\z", "")
        return (
            transcoded_lines(files_df, "path", "file_name", "delivered_at").withColumn(
                "content", content
            ),
            UTF_8,
        )
    metadata = col("_metadata")
    lines_df = spark.read.text(path).select(
        metadata["file_path"].alias("path"),
        metadata["file_name"].alias("file_name"),
        metadata["file_modification_time"].alias("delivered_at"),
        metadata["file_block_start"].alias("offset"),
        col("value").cast("binary").alias("content"),
    )
    for passthrough_charset in (UTF_8, "iso-8859-1"):
        if charset == Charset.named(passthrough_charset):
            return lines_df, passthrough_charset
    return lines_df.withColumn("content", charset.decode(col("content"))), UTF_8


def read_lines(spark: SparkSession, path: str, charset: str = UTF_8) -> DataFrame:
    """Read the files at ``path`` into a deliveries DataFrame with one row per line.

    UTF-8 and Latin-1 lines keep their raw bytes. Any other ``charset`` is transcoded to UTF-8, with null bytes for
    lines that fail to decode. ``line_id`` is unique, and the header has the lowest value in each file. A rewritten
    file is treated as a new delivery.
    """
    lines_df, stored_charset = _read_line_content(spark, path, Charset.named(charset))
    # Splits are not read in file order, so offset the IDs in each file's first split to make them sort first.
    line_id = monotonically_increasing_id() - when(
        col("offset") == 0, 1 << 62
    ).otherwise(0)
    deliveries_df = lines_df.select(
        xxhash64("path", "delivered_at").alias("file_id"),
        "file_name",
        "delivered_at",
        lit(stored_charset).alias("file_charset"),
        col("content").cast("binary").alias("line_bytes"),
        line_id.alias("line_id"),
    )
    return materialize(deliveries_df)


def decode_lines(deliveries_df: DataFrame) -> DataFrame:
    """Decode ``line_bytes`` using ``file_charset`` into ``line_text``, which is null if decoding fails."""
    return deliveries_df.withColumn(
        "line_text", decode_line(col("line_bytes"), col("file_charset"))
    )


def normalize_header(header: Column) -> Column:
    """Lowercase ASCII letters and strip a leading byte order mark or the ``?`` that replaced it."""
    # Census column names are ASCII, and ``lower`` would make each JVM build a full Unicode case mapping table.
    return translate(
        regexp_replace(header, r"\A[\x{FEFF}?]", ""), ascii_uppercase, ascii_lowercase
    )


class CsvFiles:
    """Parse a DataFrame of CSV lines and validate them against each file's header.

    ``columns`` maps header names to types. A file missing any ``required`` column is rejected
    entirely. ``prepare_header`` preprocesses the header line before it is split into column names.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        columns: Mapping[str, str] | None = None,
        required: Sequence[str] = (),
        prepare_header: Callable[[Column], Column] = lambda header: header,
    ):
        self._lines = lines_df
        self._columns = dict(columns or {})
        header_ids = Lookup(
            lines_df.groupBy("file_id").agg(F.min("line_id").alias("line_id")),
            ["file_id", "line_id"],
        )
        names = col("names")
        declared_names = array_of(self._columns)
        required_names = array_of(required)
        headers_df = (
            header_ids.attach(lines_df, "line_id", "inner")
            .select(
                "file_id",
                col("line_id").alias("header_id"),
                col("file_name").alias("header_file"),
                split_fields(prepare_header(col("line_text"))).alias("names"),
            )
            .withColumns(
                {
                    "positions": transform(
                        declared_names,
                        lambda name: array_position(names, name).cast("int") - 1,
                    ),
                    "missing": coalesce(
                        array_except(required_names, names), required_names
                    ),
                }
            )
        )
        self._headers = Lookup(headers_df, ["file_id"])

    def _below_headers(self) -> DataFrame:
        is_data = (col("line_id") != col("header_id")) & ~col("line_text").eqNullSafe(
            ""
        )
        return self._headers.attach(self._lines, "line_id", "inner").where(is_data)

    def _data_lines(self) -> DataFrame:
        """Return non-empty data lines with their ``fields`` and rejection ``reason``, if any."""
        text = col("line_text")
        fields = col("fields")
        names = col("names")
        reason = (
            when(names.isNull(), "unreadable_header")
            .when(size("missing") > 0, "missing_columns")
            .when(text.isNull(), "undecodable")
            .when(fields.isNull(), "broken_quoting")
            .when(size(fields) != size(names), "field_count")
        )
        # The generator blocks predicate pushdown, so filters on the fields do not re-evaluate the split.
        split_df = self._below_headers().withColumn(
            "fields", explode_outer(array(split_fields(text)))
        )
        return split_df.withColumn("reason", reason)

    def _verdicts(self) -> DataFrame:
        return self._headers.table.select(
            "file_id",
            col("header_file").alias("file_name"),
            array_join("missing", ", ").alias("missing_columns"),
            (size("missing") == 0).alias("is_accepted"),
        )

    def header_check(self) -> DataFrame:
        """Return each file's missing required columns, acceptance flag and data line count."""
        counts_df = (
            self._below_headers().groupBy("file_id").agg(count("*").alias("data_lines"))
        )
        return (
            self._verdicts()
            .join(counts_df, "file_id", "left")
            .fillna(0, ["data_lines"])
        )

    def refused(self) -> DataFrame:
        """Return the rejected files and the required columns missing from each."""
        return self._verdicts().where("NOT is_accepted").drop("is_accepted")

    def rejects(self) -> DataFrame:
        """Return the raw rejected lines with their rejection ``reason``."""
        return (
            self._data_lines()
            .where(col("reason").isNotNull())
            .select(*self._lines.columns, "reason")
        )

    def records(self, parse_int: IntegerParser = parse_whole_number) -> DataFrame:
        """Parse valid lines into ``line_id``, ``file_id`` and the declared columns (null if missing or malformed)."""
        return (
            self.parsed(parse_int)
            .where("NOT is_rejected")
            .drop("is_rejected", "reject")
        )

    def parsed(self, parse_int: IntegerParser = parse_whole_number) -> DataFrame:
        """Return records and rejects in one pass. If ``is_rejected``, ``reject`` holds the :meth:`rejects` row."""
        is_rejected = col("reason").isNotNull()

        def parse_columns(dtype: str, indices: list[int]) -> Column:
            raw_values = transform(
                array_of(indices, "int"), lambda i: get("fields", col("positions")[i])
            )
            values = transform(
                raw_values, lambda text: as_declared(text, dtype, parse_int)
            )
            return when(~is_rejected, values).alias(dtype)

        # Use one loop per type. Per-column expressions would generate a method too large for the JVM to optimise.
        indices_by_type: dict[str, list[int]] = {}
        columns = []
        for i, (name, dtype) in enumerate(self._columns.items()):
            indices = indices_by_type.setdefault(dtype, [])
            columns.append(named(dtype)[len(indices)].alias(name))
            indices.append(i)
        parsed_df = self._data_lines().select(
            "line_id",
            "file_id",
            when(is_rejected, struct(*self._lines.columns, "reason")).alias("reject"),
            is_rejected.alias("is_rejected"),
            *(
                parse_columns(dtype, indices)
                for dtype, indices in indices_by_type.items()
            ),
        )
        return parsed_df.select("line_id", "file_id", *columns, "reject", "is_rejected")

    def column_types(self) -> DataFrame:
        """Infer the narrowest type for each column in each file, with non-null and null counts."""
        stats_df = (
            self._data_lines()
            .where(col("reason").isNull())
            .select("file_id", posexplode("fields").alias("at", "field"))
            .groupBy("file_id", "at")
            .agg(
                narrowest_type(col("field")).alias("kind"),
                count(missing_as_null(col("field"))).alias("values"),
                count("*").alias("lines"),
            )
        )
        columns_df = self._headers.table.select(
            "file_id", posexplode("names").alias("at", "column_name")
        )
        return columns_df.join(stats_df, ["file_id", "at"], "left").select(
            "file_id",
            (col("at") + 1).alias("column_pos"),
            "column_name",
            coalesce("kind", lit("double")).alias("inferred_type"),
            coalesce("values", lit(0)).alias("value_count"),
            coalesce(col("lines") - col("values"), lit(0)).alias("null_count"),
        )

    def common_types(self) -> DataFrame:
        """Return each column's widest inferred type across files, with counts of files and distinct types."""
        has_values = col("value_count") > 0
        type_rank = when(
            has_values, array_position(array_of(FIELD_TYPES), col("inferred_type"))
        )
        return (
            self.column_types()
            .groupBy("column_name")
            .agg(
                F.min("column_pos").alias("first_pos"),
                coalesce(max_by("inferred_type", type_rank), lit("double")).alias(
                    "common_type"
                ),
                count_distinct("file_id").alias("files"),
                size(collect_set(when(has_values, col("inferred_type")))).alias(
                    "types_seen"
                ),
            )
        )
