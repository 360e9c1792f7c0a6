"""Importer log files as tables of ``(path, modified_at, content)``.

Logs come either from the landed ``import_logs`` table or straight from a
folder via Spark's ``binaryFile`` source; both give the same three columns, so
every log job works on either.  Decoding is per file: UTF-8 when the whole
file is valid UTF-8, else Latin-1, which never fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.logs import decode_text, file_name, folder, text_encoding


#: The fixed layout of Spark's ``binaryFile`` source; a stream must declare it.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def read_log_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file under ``path`` (recursively) as ``(path, modified_at, content)``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(F.col("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                     F.col("content"))


def stream_log_folder(spark: SparkSession, path: str, glob: str = "*.txt",
                      files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` as a stream of ``(path, modified_at, content)``, oldest first."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    df = reader.load(path)
    return df.select(F.col("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                     F.col("content"))


def list_log_files(logs: DataFrame, suffix: str = ".txt", tag: str = "", skip_prefix: str = "~") -> DataFrame:
    """Files selected by name: ends with ``suffix``, contains ``tag``, does not start with ``skip_prefix``.

    All tests are case-sensitive on the raw file name (text after the last
    ``/``).  Contents are only measured, never decoded.
    """
    name = file_name("path")
    cond = name.endswith(suffix) & name.contains(tag)
    if skip_prefix:
        cond = cond & ~name.startswith(skip_prefix)
    return logs.where(cond).select(
        "path", name.alias("file_name"), "modified_at",
        F.octet_length("content").cast("bigint").alias("size"))


def decode_log_files(logs: DataFrame) -> DataFrame:
    """One row per ``.txt`` file that is not a ``~`` lock file, with its decoded text.

    ``n_lines`` counts newline characters, plus one when the text is non-empty
    and does not end with a newline.
    """
    name = file_name("path")
    txt = logs.where(F.col("path").endswith(".txt") & ~name.startswith("~"))
    text = decode_text("content")
    n_newlines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    n_lines = n_newlines + F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)
    return txt.select(
        "path", folder("path").alias("folder"), name.alias("file_name"),
        text_encoding("content").alias("encoding"), text.alias("text"),
        n_lines.cast("int").alias("n_lines"))


def split_lines(text) -> "F.Column":
    """Text -> array of lines split at newline; nothing after a final newline is a line."""
    parts = F.split(text, "\n", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def read_log_lines(logs: DataFrame) -> DataFrame:
    """One row per line of each ``.txt`` file, dropping only lines that are not valid UTF-8.

    Lines are cut on the raw bytes: the content is viewed as Latin-1, which
    maps every byte to one character, so splitting at newline finds exact byte
    boundaries; each line is turned back into its own bytes and decoded as
    UTF-8 only if those bytes are valid.  One undecodable line does not cost
    the rest of its file.  A trailing carriage return is removed; ``line_no``
    is the 1-based position among all lines of the file.
    """
    txt = logs.where(F.col("path").endswith(".txt"))
    as_bytes = F.decode(F.col("content"), "ISO-8859-1")
    lines = txt.select("path", F.posexplode(split_lines(as_bytes)).alias("pos", "byte_line"))
    raw = F.encode(F.col("byte_line"), "ISO-8859-1").cast("string")
    return lines.where(F.is_valid_utf8(raw)).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(raw, r"\r\z", "").alias("line"))
