"""JSON Lines in and out.

Requests arrive as raw text lines, one JSON object per line.  Parsing uses
Spark's variant type (``try_parse_json``), so a bad line yields null rather
than failing the job, and each line is classified in the JVM:

    blank             empty after stripping white space
    malformed         not one JSON object
    missing_id        key ``id`` absent or null
    missing_maintext  key ``maintext`` absent, null or not a string

Valid lines become ``(id, maintext)`` requests.  ``id`` is the JSON string
or the decimal text of a JSON number, so ``7`` and ``"7"`` are one id;
``\\uXXXX`` escapes decode to the same text as literal characters.

Predictions are written as JSON Lines with keys ``title`` then ``id``,
one directory per run, ordered by write position, and read back with the
order recovered from file path, split offset and row position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import strip
from tidings.operators.ranking import global_rank
from tidings.session import work_partitions

LINE_COLUMNS = ["line_id", "file_name", "line_no"]


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status`` ('valid' or the first rejection reason), ``id`` and ``maintext``.

    The strip, the parse and the field lookups are staged as separate
    projections: each is referenced by several rejection tests, and tests
    inside ``when`` branches are not shared by subexpression elimination,
    so one projection would strip and parse every line several times.

    The parser stops after the first JSON value and ignores what follows it.
    Each line is therefore parsed as one field of an object that has another
    field behind it, a checksum of the line: text after the line's own object
    breaks or hides that, or adds a third field.
    """
    cols = lines.columns
    staged = lines.select("*", strip(F.col(line)).alias("_text"))
    staged = staged.select("*", F.crc32(F.col("_text").cast("binary")).alias("_sum"))
    staged = staged.select("*", F.try_parse_json(F.concat(F.lit('{"line":'), "_text", F.lit(',"sum":'), "_sum", F.lit("}"))).alias("_v"))
    staged = staged.select(
        "*",
        F.try_variant_get("_v", "$.line.id", "string").alias("_id"),
        ((F.size(F.try_variant_get("_v", "$", "map<string,variant>")) == 2) & (F.try_variant_get("_v", "$.sum", "long") == F.col("_sum"))).alias("_alone"),
        F.try_variant_get("_v", "$.line.maintext", "variant").alias("_mtv"),
    )
    staged = staged.select(
        "*",
        F.schema_of_variant("_mtv").alias("_mt_type"),
        F.try_variant_get("_mtv", "$", "string").alias("_mt"),
    )
    text = F.col("_text")
    is_object = text.startswith("{") & text.endswith("}")
    status = (
        F.when(F.col(line).isNull() | (F.length(text) == 0), "blank")
        .when(~F.coalesce("_alone", F.lit(False)) | ~is_object, "malformed")
        .when(F.col("_id").isNull(), "missing_id")
        .when(F.col("_mt").isNull() | (F.col("_mt_type") != "STRING"), "missing_maintext")
        .otherwise("valid")
    )
    staged = staged.select(*cols, "_id", "_mt", status.alias("status"))
    valid = F.col("status") == "valid"
    # A filter on ``status`` would otherwise be pushed below these
    # projections with the strip and parse inlined into it, once per test.
    # Columns produced by a one-row generator stay above it, so the
    # classification runs once per line whatever the caller filters on.
    out = F.struct(
        F.col("status").alias("status"),
        F.when(valid, F.col("_id")).alias("id"),
        F.when(valid, F.col("_mt")).alias("maintext"),
    )
    return staged.select(*cols, F.inline(F.array(out)))


def read_requests(lines: DataFrame) -> DataFrame:
    """Valid request lines: line_id, file_name, line_no, id, maintext.

    Repeated ids stay separate rows; maintext is not trimmed.
    """
    c = classify_lines(lines)
    return c.where(F.col("status") == "valid").select(*LINE_COLUMNS, "id", "maintext")


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first reason that applies."""
    c = classify_lines(lines)
    return c.where(F.col("status") != "valid").select(*LINE_COLUMNS, F.col("status").alias("reason"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``inference_lines`` rows: line_id, file_name, line_no, line.

    ``line_id`` follows (file path, position in file); ``line_no`` is the
    1-based line within its file.  Position comes from the scan itself
    (file, split offset, row order within the split), so no single task
    ever sees the whole input.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # One bucket per file split: the offset tables grow with the input, so
    # the broadcast is left to adaptive execution's size check.
    ranked = global_rank(raw, ["_mono"], F.struct("_path", "_block"), rank_col="line_id", broadcast_offsets=False)
    in_file = global_rank(
        ranked.drop("_n"), ["_mono"], F.col("_block"), ["_path"], rank_col="_line0", broadcast_offsets=False
    )
    return in_file.select(
        F.col("line_id").cast("long"), "file_name", (F.col("_line0") + 1).cast("long").alias("line_no"), "line"
    )


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Articles from JSON Lines files: line_id, file_name, line_no, id, title, maintext.

    Fields that a line lacks are null; a line that is no JSON object has only nulls."""
    fields = F.from_json("line", "id string, title string, maintext string")
    lines = read_text_lines(spark, path).select(*LINE_COLUMNS, fields.alias("fields"))
    return lines.select(*LINE_COLUMNS, "fields.id", "fields.title", "fields.maintext")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file below ``path``: line_id, file_name, line_no, line.

    A file may also be a folder of part files, as Spark writes it; its name is
    then the folder's, without a leading ``file_name=``.  Lines end at line
    feeds only.  ``line_id`` is unique; ``line_no`` gives the order in a file."""
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.url_decode("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    name = F.regexp_extract("_path", r"([^/]+?)(/part-\d+[^/]*)?$", 1)
    named = raw.withColumn("file_name", F.regexp_replace(name, "^file_name=", ""))
    written = F.struct(part_number(F.col("_path")).alias("part"), "_path", "_block")
    ranked = global_rank(named, ["line_id"], written, ["file_name"], rank_col="_place", broadcast_offsets=False)
    return ranked.select("line_id", "file_name", (F.col("_place") + 1).cast("long").alias("line_no"), "line")


def write_text_files(df: DataFrame, path: str, order: str, line: str = "line", name: str = "file_name") -> None:
    """Write text lines in ``order``, one folder of part files per ``name``, replacing what was at ``path``."""
    laid_out = df.repartitionByRange(work_partitions(df.sparkSession), name, order).sortWithinPartitions(name, order)
    laid_out.select(F.col(name).alias("file_name"), line).write.mode("overwrite").partitionBy("file_name").text(path)


def write_jsonl(
    df: DataFrame,
    path: str,
    order: str,
    partition_col: str | None = None,
    ascii_only: bool = False,
    columns: tuple[str, ...] = ("title", "id"),
    partitions: int | None = None,
    replace_all: bool = False,
) -> None:
    """Write ``columns`` as JSON Lines in ``order``, replacing earlier output.

    With ``partition_col`` each value gets its own directory and only the
    directories written are replaced (dynamic partition overwrite), or with
    ``replace_all`` everything at ``path``.  Rows
    are range-partitioned on (partition_col, order), so one large group is
    spread over several ordered part files instead of one task.  Nulls are
    written as JSON null; ``ascii_only`` escapes non-ASCII as ``\\uXXXX``.
    """
    keys = [c for c in (partition_col, order) if c]
    n = partitions or work_partitions(df.sparkSession)
    laid_out = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    out = laid_out.select(*([partition_col] if partition_col else []), *columns)
    writer = (
        out.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("writeNonAsciiCharacterAsCodePoint", "true" if ascii_only else "false")
    )
    if partition_col:
        writer = writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic").partitionBy(partition_col)
    writer.json(path)


def read_jsonl_ordered(
    spark: SparkSession, path: str, schema: str, partition_col: str | None = None
) -> DataFrame:
    """Read JSON Lines written by :func:`write_jsonl` with their 1-based ``line_no``.

    Part files are numbered in write order, so (part number, split offset, row
    position) is the write order; ``line_no`` counts within ``partition_col``.
    The number has five digits or more and is compared as a number.
    """
    raw = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    raw = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    parts = [partition_col] if partition_col else []
    written = F.struct(part_number(F.col("_path")).alias("part"), "_path", "_block")
    ranked = global_rank(raw, ["_mono"], written, parts, rank_col="_pos", broadcast_offsets=False)
    return ranked.withColumn("line_no", (F.col("_pos") + 1).cast("long")).drop("_path", "_block", "_mono", "_pos", "_n")


def part_number(path: Column) -> Column:
    """The number of a part file written by Spark, from its path; null for other files."""
    return F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).try_cast("long")


def escaped(c: Column) -> Column:
    """True when a text has no character outside ASCII."""
    return ~c.rlike("[^\\x00-\\x7F]")
