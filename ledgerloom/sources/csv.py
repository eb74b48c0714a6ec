"""Read payroll extract CSV files with a fixed all-text schema, bound by header name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schema import CSV_HEADERS, PAYLOAD_COLUMNS, RECEIVED_AT, SRC_FILE, SRC_LINE

# One field of a line that starts with a comma: quoted (a doubled quote is part of it) or plain.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'


def files_by_header(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The files grouped by their first line, so that each group shares its column order."""
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.file_block_start").alias("block"),
                                          F.monotonically_increasing_id().alias("at"))
    # Ids rise within a block, so the smallest one of a file's first block is its header line.
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return [sorted(r.files) for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()]


def read_extract_csv(
    spark: SparkSession,
    paths,
    headers: dict[str, str] = CSV_HEADERS,
    mode: str = "PERMISSIVE",
    multi_line: bool = False,
) -> DataFrame:
    """Read headered, quoted extract files as text, one row per data line.

    Every cell stays a string exactly as written (no trimming, no type inference). Each file is bound
    by its own header, so the column order may differ between files and a column that a file lacks
    reads as null. ``src_file`` is the file name. ``mode`` is passed to the CSV reader (``FAILFAST``
    rejects short or long lines instead of padding them). ``multi_line`` allows line breaks inside
    quoted fields, at the price of one task per file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode)
    )
    return reduce(DataFrame.unionByName,
                  [_bind(reader.csv(files), headers) for files in files_by_header(spark, paths)])


def _bind(raw: DataFrame, headers: dict[str, str]) -> DataFrame:
    cols = [F.element_at(F.split(F.input_file_name(), "/"), -1).alias(SRC_FILE)]
    for header, name in headers.items():
        found = next((c for c in (header, name) if c in raw.columns), None)
        cols.append((F.lit(None).cast("string") if found is None else F.col(f"`{found}`")).alias(name))
    return raw.select(*cols).select(SRC_FILE, *PAYLOAD_COLUMNS)


def _fields(line: Column) -> Column:
    """The unquoted fields of one CSV line."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(found, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def rows_of_csv_texts(files: DataFrame, headers: dict[str, str] = CSV_HEADERS) -> DataFrame:
    """One text row per data line of CSV files held whole in a table (src_file, received_at, content).

    Each file is bound by its own first line: columns may stand in any order, one that the file lacks
    and fields missing at the end of a line read as null, other columns are left out. ``src_line`` is
    the line number in the file with the header as line 1; empty lines count but give no row. Lines
    may end in a line feed or in carriage return and line feed; no field may hold a line break.
    """
    header = _fields(F.regexp_extract("content", r"^([^\r\n]*)", 1))
    places = [F.array_position("header", h).cast("int").alias(f"at_{name}") for h, name in headers.items()]
    lines = (
        files.select(SRC_FILE, RECEIVED_AT, "content", header.alias("header"))
        .select(SRC_FILE, RECEIVED_AT, "content", *places)
        .select(SRC_FILE, RECEIVED_AT, *[f"at_{name}" for name in headers.values()],
                F.posexplode(F.split("content", "\r?\n")).alias("line_index", "line"))
        .where("line_index > 0 AND line <> ''")
    )
    parsed = lines.withColumn("fields", _fields(F.col("line")))
    cells = [F.get("fields", F.col(f"at_{name}") - 1).alias(name) for name in headers.values()]
    return parsed.select(SRC_FILE, (F.col("line_index") + 1).cast("long").alias(SRC_LINE), RECEIVED_AT, *cells)
