"""File sources and sinks with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

REPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_list(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                  header: bool = True) -> DataFrame:
    """A watchlist or desired-state list from delimited text, with a declared schema."""
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("encoding", "UTF-8").option("mode", "PERMISSIVE").csv(path))


def write_csv_report(df: DataFrame, path: str, sep: str = ";") -> None:
    """A delimited UTF-8 report folder: header line, every field quoted, quotes doubled,
    timestamps as ``yyyy-MM-dd HH:mm:ss`` (UTC)."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep).option("quoteAll", True)
     .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", REPORT_TIMESTAMP_FORMAT).csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";") -> DataFrame:
    """Read back a report written by :func:`write_csv_report`."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", REPORT_TIMESTAMP_FORMAT).csv(path))


def write_json_records(df: DataFrame, path: str, log_type_column: str = "log_type") -> None:
    """JSON lines, one folder per log type (``<path>/log_type=<name>/``)."""
    (df.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .partitionBy(log_type_column).json(path))


def read_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


NEXT_PAGE = "@odata.nextLink"


def read_json_pages(spark: SparkSession, path: str, record_schema: StructType, page_name: str = r"([^/]+)$") -> DataFrame:
    """Records of a saved paged API response. Each page is a JSON document with its records in ``value`` and, but
    for the last page, the name of the next one in ``@odata.nextLink``.

    The pages are read in parallel rather than one after the other: the links are only used to check that
    every linked page is there and that they form a single chain, else ``ValueError`` is raised.
    ``page_name`` takes a page's name from its path."""
    page = StructType([StructField("value", ArrayType(record_schema)), StructField(NEXT_PAGE, StringType())])
    pages = spark.read.schema(page).option("multiLine", True).option("timestampFormat", JSON_TIMESTAMP_FORMAT).option(
        "recursiveFileLookup", True).json(path)
    links = pages.select(F.regexp_extract("_metadata.file_path", page_name, 1).alias("page"), F.col(f"`{NEXT_PAGE}`").alias("next"))
    linked = links.select(F.regexp_extract("next", page_name, 1).alias("page"), F.lit(1).alias("linked")).filter("page != ''")
    ends = links.select("page", F.lit(1).alias("saved")).join(linked, "page", "full_outer").agg(
        F.min(F.when(F.col("saved").isNull(), F.col("page"))).alias("missing"), F.count(F.when(F.col("linked").isNull(), 1)).alias("firsts"),
        F.count("*").alias("pages")).first()
    if ends.missing is not None:
        raise ValueError(f"page {ends.missing} is linked but was not saved")
    if ends.pages and ends.firsts != 1:
        raise ValueError(f"the pages form {ends.firsts} chains instead of one")
    return pages.select(F.inline("value"))


def read_xml_records(spark: SparkSession, path: str, row_tag: str, schema: StructType | None = None) -> DataFrame:
    """One row per ``row_tag`` element of saved XML documents; namespace prefixes stay in field
    names and values keep their surrounding spaces."""
    reader = spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# A log entry: its time to the hundredth of a second, the process, and the text.
LOG_ENTRY = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2}) +([^ ]+) +(.*)$"


def log_entries(lines: DataFrame, column: str) -> DataFrame:
    """``lines`` that begin a log entry, with ``log_time``, ``process`` and ``text`` taken from ``column``.

    Lines of any other form continue an earlier entry and are left out, as are impossible times."""
    part = [F.regexp_extract(column, LOG_ENTRY, i) for i in (1, 2, 3)]
    return lines.withColumns({
        "log_time": F.try_to_timestamp(part[0], F.lit("yyyy-MM-dd HH:mm:ss.SS")), "process": part[1],
        "text": F.rtrim(part[2])}).filter(F.col("log_time").isNotNull())


def read_rotated_logs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Entries of current and archived text logs: (log_time, process, text, file)."""
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_name").alias("file"))
    return log_entries(lines, "value").select("log_time", "process", "text", "file")


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Recursive file listing (path, directory, name, extension, length, modified) without reading contents."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .option("pathGlobFilter", glob).load(root).select("path", "length", "modificationTime"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return listing.select(
        "path", F.regexp_extract("path", r"^(.*)/[^/]+$", 1).alias("directory"), name.alias("name"),
        F.lower(F.regexp_extract(name, r"\.([^.]+)$", 1)).alias("extension"),
        "length", F.col("modificationTime").alias("modified"))


def read_sql_source(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """A query result from a database over JDBC; with a numeric partition column the read
    is split into ``partitions`` range queries running in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
