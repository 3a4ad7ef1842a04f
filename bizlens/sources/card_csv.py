"""Card transactions delivered as CSV files.

The files have a header row whose first field is blank (the exporting tool
writes an unnamed row index there). Columns are matched by header name, the
blank one becoming ``row_id``, and parsed straight into the declared types;
no type is inferred. Empty fields become NULL and text is not trimmed. Quotes
inside a quoted field are doubled, and such a field may hold line breaks.

Readers take ``multi_line``. While it is true, a quoted field may hold a line
break. A pass over the lines finds the files with such fields; each of them is
read by a single task, and all others are split among tasks. Where exports have
no line breaks inside fields, set it to false to save that pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.sources.schemas import CARD_TXNS

CSV_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}
#: Column of lines whose number of fields differs from the header's.
BROKEN = "_broken_line"


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header; only the first line is read."""
    return spark.read.options(header="true", inferSchema="false", escape='"').csv(path).columns


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``path``, grouped by their column names. Several headers are read at a time."""
    found: dict[tuple[str, ...], list[str]] = {}
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(lambda file: header_names(spark, file), files)):
            found.setdefault(tuple(names), []).append(file)
    return found


def files_with_line_breaks(spark: SparkSession, path: str) -> set[str]:
    """The CSV files below ``path`` in which a record may go on after the end of a line.

    A line that ends inside a quoted field has an odd number of quotes. So may a
    line with a stray quote, and such a file counts as well, as does one with
    carriage returns inside its lines.
    """
    lines = spark.read.text(path, lineSep="\n")

    def number(character: str) -> Column:
        return F.octet_length("value") - F.octet_length(F.replace("value", F.lit(character), F.lit("")))

    inside = number("\r") > F.col("value").endswith("\r").cast("int")
    within = lines.where((number('"') % 2 == 1) | inside)
    return {row.file for row in within.select(F.input_file_name().alias("file")).distinct().collect()}


def _named(header, blank_header: str) -> list[str]:
    """Column names with ``blank_header`` for a column without one, which Spark names by its place."""
    return [blank_header if name in ("", f"_c{place}") else name for place, name in enumerate(header)]


def _by_own_header(spark: SparkSession, path: str, schema: T.StructType, blank_header: str, options: dict,
                   multi_line: bool) -> DataFrame:
    """The declared columns of all files, each read in the order of its own header."""
    declared = {f.name: f for f in schema.fields}
    unsplit = files_with_line_breaks(spark, path) if multi_line else set()
    tables = []
    for header, files in files_by_header(spark, path).items():
        names = _named(header, blank_header)
        missing = set(declared) - set(names) - {BROKEN}
        if missing:
            raise ValueError(f"CSV header lacks declared columns: {sorted(missing)}")
        names += [BROKEN] if BROKEN in declared else []
        in_file_order = T.StructType([declared.get(n, T.StructField(n, T.StringType(), True)) for n in names])
        for whole in (False, True):
            if part := [file for file in files if (file in unsplit) == whole]:
                df = spark.read.options(**options, multiLine=str(whole)).schema(in_file_order).csv(part)
                tables.append(df.select(*[f.name for f in schema.fields]))
    return reduce(DataFrame.union, tables)


def read_card_csv(spark: SparkSession, path: str, schema: T.StructType = CARD_TXNS,
                  blank_header: str = "row_id", multi_line: bool = True) -> DataFrame:
    """Read CSV files with the declared schema, columns matched by each file's own header."""
    return _by_own_header(spark, path, schema, blank_header, CSV_OPTIONS, multi_line)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, null_value: str = "",
             sampling_ratio: float = 1.0, blank_header: str = "row_id", multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header, with a declared schema or, without one, inferred types.

    Columns go by name, so files may have them in different orders. Inference reads
    the data once more before the real scan (``sampling_ratio`` limits that pass); a
    declared schema avoids it and is what the jobs use. A first column without a
    name is called ``blank_header``.
    """
    options = {"header": "true", "nullValue": null_value, "mode": "FAILFAST", "escape": '"'}
    if schema is not None:
        declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return _by_own_header(spark, path, declared, blank_header, options, multi_line)
    unsplit = files_with_line_breaks(spark, path) if multi_line else set()
    tables = []
    for header, files in files_by_header(spark, path).items():
        # Types are inferred from all files of a header together, so these are read alike.
        whole = not unsplit.isdisjoint(files)
        inferring = spark.read.options(**options, multiLine=str(whole), inferSchema="true", samplingRatio=str(sampling_ratio))
        tables.append(inferring.csv(files).toDF(*_named(header, blank_header)))
    return reduce(DataFrame.unionByName, tables)


def _typed(name: str, kind: T.DataType) -> Column:
    """The value of a text field in its declared type; NULL if it does not fit."""
    text = F.col(name)
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return F.try_to_timestamp(text, F.lit(CSV_OPTIONS["dateFormat"])).cast(kind)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.try_to_timestamp(text, F.lit(CSV_OPTIONS["timestampFormat"])).cast(kind)
    if isinstance(kind, T.IntegralType):
        return text.try_cast(kind)
    # A fraction may not carry the type suffix that programming languages allow (1.5d); whole numbers never take one.
    return F.when(~text.rlike("[0-9.][dDfF]$"), text.try_cast(kind))


def ingest_dirty_card_csv(spark: SparkSession, path: str, target: str, missing: tuple[str, ...] = ("", "NA"),
                          multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Load exports with unreadable fields: the typed rows, and the faulty lines as received.

    A field equal to one of ``missing`` is NULL in every column. A line with any
    other field that does not fit its type, or with more or fewer fields than the
    header, is set aside with all its fields as text; in the latter case
    ``_broken_line`` holds the whole line. The files are parsed once: both tables are
    partitions of the new folder ``target``.
    """
    names = [f.name for f in CARD_TXNS.fields]
    text = T.StructType([T.StructField(name, T.StringType(), True) for name in [*names, BROKEN]])
    options = {"header": "true", "mode": "PERMISSIVE", "escape": '"', "columnNameOfCorruptRecord": BROKEN}
    lines = _by_own_header(spark, path, text, "row_id", options, multi_line).withColumn("received", F.struct(*names, BROKEN))
    held = lines.select("received", BROKEN, *[F.when(~F.col(name).isin(*missing), F.col(name)).alias(name) for name in names])
    typed = [_typed(f.name, f.dataType).alias(f"typed_{f.name}") for f in CARD_TXNS.fields]
    unfit = [F.col(name).isNotNull() & F.col(f"typed_{name}").isNull() for name in names]
    faulty = reduce(Column.__or__, unfit, F.col(BROKEN).isNotNull())
    rows = held.select("*", *typed).select(
        F.when(faulty, F.col("received")).alias("received"), *[F.col(f"typed_{name}").alias(name) for name in names], faulty.alias("faulty"))
    rows.write.mode("errorifexists").partitionBy("faulty").parquet(target)
    stored = spark.read.schema(rows.schema).parquet(target)
    return stored.where("NOT faulty").select(*names), stored.where("faulty").select("received.*")


def ingest_card_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Read the CSV files and write them as the typed Parquet table ``target`` (a new folder)."""
    rows = read_card_csv(spark, path)
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)
