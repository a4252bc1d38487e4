"""Read CSV into string columns, from many small files or very large ones, each with its own header."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kennelworks.operators.frames import aggregate
from kennelworks.operators.joins import lookup_join
from kennelworks.session import using_settings
from kennelworks.storage import materialize

# Strings that represent a missing value in exports. These match the null values that pandas recognizes.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A quote is special only at the start of a field. Possessive quantifiers keep matching linear.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_END = r"\r?\n|\z"
_FILLED_LINE_START = rf"(?<![^\n])(?![ \t]*+(?:{_LINE_END}))"
_LINE_WITHOUT_QUOTES = rf'[^"\r\n]++(?={_LINE_END})'
_RECORD = rf"{_FILLED_LINE_START}(?:{_LINE_WITHOUT_QUOTES}|{_FIELD}(?:,{_FIELD})*+)"
_RECORD_WITH_OPEN_QUOTE = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'

# Columns retained for a malformed record, i.e. one with more fields than its header.
MALFORMED_COLUMNS = ("record_number", "record")

# Maximum size of a file read into a single row. Parsing it takes several times as much memory.
WHOLE_FILE_BYTES = 64 * 1024**2

_CSV_OPTIONS = {"header": True, "escape": '"'}

_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _replace_null_tokens(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return rows.withColumns(
        {
            name: F.expr(f"IF(`{name}` IN ({tokens}), NULL, `{name}`)")
            for name in columns
        }
    )


def _split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _header_layout(header: Column, columns: Sequence[str]) -> list[Column]:
    """Return a header array's field count (``width``) and the zero-based indexes of ``columns`` (``places``)."""
    positions = (F.array_position(header, name).cast("int") - 1 for name in columns)
    return [F.size(header).alias("width"), F.array(*positions).alias("places")]


def _parse_records(
    records: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str]
) -> DataFrame:
    fields_df = records.select("*", _split_fields(F.col("record")).alias("fields"))
    value_exprs = (
        f"get(fields, places[{index}]) AS `{name}`"
        for index, name in enumerate(columns)
    )
    malformed_exprs = (
        f"IF(size(fields) > width, {name}, NULL) AS {name}"
        for name in MALFORMED_COLUMNS
    )
    return _replace_null_tokens(
        fields_df.selectExpr(*passthrough_columns, *value_exprs, *malformed_exprs),
        columns,
    )


def parse_files(
    files_df: DataFrame,
    columns: Sequence[str],
    passthrough_columns: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Parse each file's ``csv_text`` into one row per record, mapped to ``columns`` by that file's header.

    Missing fields and null tokens become null, unknown columns are ignored, whitespace is preserved,
    and blank lines are skipped. A record with more fields than its header is malformed; the raw
    ``record`` and its ``record_number`` are populated only in that case. Spark's CSV reader is not
    suitable here because it expects the same header in every file.
    """
    text = F.ltrim("csv_text", F.lit(_BYTE_ORDER_MARK))
    lines_df = files_df.select(
        *passthrough_columns,
        F.regexp_extract_all(text, F.lit(_RECORD), 0).alias("lines"),
    )
    with_header_df = lines_df.withColumn(
        "header", _split_fields(F.get("lines", 0))
    ).select("*", *_header_layout(F.col("header"), columns))
    # With an inner explode, Spark would split each file a second time just to filter out empty ones.
    records_df = with_header_df.select(
        *passthrough_columns,
        "width",
        "places",
        F.posexplode_outer("lines").alias("record_number", "record"),
    )
    return _parse_records(
        records_df.where("record_number > 0"), columns, passthrough_columns
    )


def read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each CSV file into a single row with ``file_id`` (its path) and ``csv_text``.

    Suitable for any number of moderately sized exports. Use ``parsing_large_files`` for gigabyte-scale files.
    """
    files_df = spark.read.text(paths, wholetext=True)
    return files_df.select(
        F.col("_metadata.file_path").alias("file_id"), F.col("value").alias("csv_text")
    )


def can_read_whole_files(spark: SparkSession, paths: list[str]) -> bool:
    """Return whether every file is small enough for `read_whole_files`. Only file sizes are read."""
    file_sizes_df = spark.read.format("binaryFile").load(paths).select("length")
    return file_sizes_df.where(F.col("length") > WHOLE_FILE_BYTES).isEmpty()


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Rebalance a DataFrame with one CSV file per row, so the partition count reflects the data size.

    Such a table has few rows, so a Parquet file often has one row group that a single task would have to parse.
    """
    return files_df.hint("rebalance", "file_id")


@contextmanager
def parsing_large_files(
    spark: SparkSession, paths: list[str], columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Parse files of any size like `parse_files`, splitting them across tasks. ``record_number`` is always null.

    An input split may start inside a quoted field, which can only be detected from the number of quotes
    before it. The first pass counts the quotes in each split, and the second uses those counts to identify
    continuation lines. An unbalanced quote in the middle of an unquoted field fails the read.

    A multiline record yields one row per line, with only ``file_id`` and ``piece`` populated. Write all rows
    in one pass, then use `assemble_multiline_records` to rebuild those records without rereading the files.

    Spark sizes splits by the currently available cores, and both passes must see the same splits even if
    executors are added or removed. The split count is pinned inside the block, so write the records before
    exiting it.
    """
    min_partitions = spark.conf.get(_SPLITS_SETTING) or str(
        spark.sparkContext.defaultParallelism
    )
    with using_settings(spark, {_SPLITS_SETTING: min_partitions}):
        yield _parse_splits(spark, paths, columns)


def _parse_splits(
    spark: SparkSession, paths: list[str], columns: Sequence[str]
) -> DataFrame:
    lines_df = spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS toggles""",
    )
    is_non_blank = F.col("line").rlike(f"[^ \t\r{_BYTE_ORDER_MARK}]")
    splits_df = lines_df.groupBy("file_id", "split").agg(
        F.sum("toggles").alias("toggles"),
        F.min_by("line", F.when(is_non_blank, F.col("place"))).alias("first_line"),
    )
    # This window holds only one row per split.
    file_window = Window.partitionBy("file_id").orderBy("split")
    splits_df = splits_df.withColumns(
        {
            "before": F.sum("toggles").over(file_window) - F.col("toggles"),
            "header": F.first("first_line", ignorenulls=True).over(file_window),
            "has_header": F.count("first_line").over(file_window) == 1,
        }
    )
    header = _split_fields(F.trim("header", F.lit(_BYTE_ORDER_MARK + "\r")))
    splits_df = materialize(
        splits_df.select(
            "file_id", "split", "before", "has_header", *_header_layout(header, columns)
        )
    )

    # Map each input partition to its own shuffle partition. Hash partitioning would send several splits to one task.
    with_header_df = lookup_join(
        lines_df.withColumn("task", F.spark_partition_id()),
        splits_df,
        ["file_id", "split"],
    )
    repartitioned_df = with_header_df.repartitionById(
        max(lines_df.rdd.getNumPartitions(), 1), "task"
    )
    split_window = (
        Window.partitionBy("task", "file_id", "split")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_df = repartitioned_df.withColumns(
        {
            "before": F.col("before")
            + F.sum("toggles").over(split_window)
            - F.col("toggles"),
            "is_record": is_non_blank
            & ~(
                F.col("has_header") & (F.count_if(is_non_blank).over(split_window) == 1)
            ),
        }
    )
    is_single_line = F.expr("before % 2 = 0 AND toggles = 0")
    quote_error = F.raise_error(
        F.concat(F.lit("A quote stands inside an unquoted field: "), F.col("line"))
    )
    validated_line = F.when(
        (F.col("before") % 2 == 1) | F.col("line").rlike(_RECORD_WITH_OPEN_QUOTE),
        F.col("line"),
    )
    fragment = F.struct(
        "width",
        "places",
        "before",
        "split",
        "place",
        validated_line.otherwise(quote_error).alias("line"),
    )
    data_lines_df = annotated_df.where(
        ~is_single_line | F.col("is_record")
    ).withColumns(
        {
            "line": F.when(is_single_line, F.col("line")),
            "piece": F.when(~is_single_line, fragment),
        }
    )
    return _parse_lines(data_lines_df, columns, ["file_id", "piece"])


def assemble_multiline_records(
    fragments_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Reassemble and parse multiline records from the `parsing_large_files` rows with a non-null ``piece``."""
    assembled_df = aggregate(
        fragments_df.select("file_id", "piece.*"),
        ["file_id", "width", "places", F.expr("before DIV 2 AS note")],
        line=r"array_join(sort_array(collect_list(struct(split, place, line))).line, '\n')",
    )
    return _parse_lines(assembled_df, columns, ["file_id"])


def _parse_lines(
    lines_df: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str]
) -> DataFrame:
    records_df = lines_df.selectExpr(
        "*",
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record",
        "int(NULL) AS record_number",
    )
    return _parse_records(records_df, columns, passthrough_columns)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, so that every string round-trips exactly through ``read_written_csv``."""
    writer = rows.write.options(**_CSV_OPTIONS, lineSep="\n")
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_written_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``write_csv`` output as string columns, failing on a header mismatch or a malformed record."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=text_schema(columns),
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Use a sentinel that never appears in exports, so a quoted empty string is not read as null.
        nullValue="\x00null\x00",
    )
