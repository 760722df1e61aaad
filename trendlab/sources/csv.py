"""CSV folders: reading with a header and writing for other tools.

Folders from elsewhere are read by the names in each file's header, with types inferred
from the values; folders with one known layout take a declared schema.  Writing produces a folder of part files, each with a
header row; dates are written as ``yyyy-MM-dd`` and nulls as empty fields, so
doubles, dates and nulls read back unchanged with the same schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlab.session import stored
from trendlab.sources.price_files import load_lines

DATE_FORMAT = "yyyy-MM-dd"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a folder of text files: file_id, file_path, line_no and line.

    ``file_id`` is a hash of the path; ``line_no`` is 1 for a file's first line with text and 2 for all others, as
    large files are split over tasks that do not know how many lines came before.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    firsts = lines.where("start = 0 and trim(line) <> ''").groupBy("file_path").agg(F.min("place").alias("first"))
    return lines.join(firsts, "file_path").select(
        F.xxhash64("file_path").alias("file_id"), "file_path", F.when(F.col("place") == F.col("first"), 1).otherwise(2).alias("line_no"), "line")


# Each pair of a plain and a wider type; the wider one is taken as soon as one value needs it.
INFERRED_TYPES = (("bigint", "double"), ("date", "timestamp"))
_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true", "columnNameOfCorruptRecord": "line"}


def _typed(text: Column, kind: str) -> Column:
    """``text`` as ``kind``, or null where that would lose a part of it."""
    whole = {"double": ~text.rlike(r"[0-9.][dDfF]$|^[+-]?[0-9]{16,}$"), "date": text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"),
             "timestamp": text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}")}
    return F.when(whole.get(kind, F.lit(True)), text.try_cast(kind))


def _fields(width: int) -> str:
    """``width`` text fields, and the whole ``line`` where it has another number of them."""
    return ", ".join([*(f"f{i} string" for i in range(width)), "line string"])


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, names) from the first line of every file; a column without a name is ``_c`` and its place."""
    firsts = read_lines(spark, path).where("line_no = 1")
    width = firsts.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 0
    found = F.from_csv(F.col("line"), F.lit(_fields(width)), _FORMAT)
    fields = F.array(*(found[f"f{i}"] for i in range(width))).cast("array<string>")
    last = F.array_max(F.transform(fields, lambda name, i: F.when(name.isNotNull(), i + 1)))
    names = F.transform(fields, lambda name, i: F.coalesce(name, F.concat(F.lit("_c"), i.cast("string"))))
    return firsts.select("file_path", F.slice(names, 1, last).alias("names"))


def read_csv_by_name(spark: SparkSession, path: str, unread: str = "unread", multi_line: bool = False) -> DataFrame:
    """Read a folder of CSV files with headers, whatever the order of columns in each file.

    Values go to the column that their own file's header names.  A column takes the first pair of
    ``INFERRED_TYPES`` that reads over half of its values (neither empty nor ``null``), so a few bad
    lines do not decide it, and of the pair the type that keeps all these values whole.

    No line is left out, and the column ``unread`` keeps the text of what has no place in the typed columns, as a JSON object:
    by column name the values that its type cannot read, and as ``line`` a line with more or fewer fields than its
    header, whose values are filled in from the left.  ``source_file`` names the file.

    Large files are split over tasks.  For files with line breaks inside quotes set ``multi_line``; one task then reads each file.
    """
    heads = stored(_headers(spark, path), "csv-headers")
    widths = [r[0] for r in heads.select(F.size("names")).distinct().collect()]
    names = [r[0] for r in heads.select(F.explode("names")).distinct().orderBy("col").collect()]
    reader = spark.read.options(**_FORMAT).options(header=True, recursiveFileLookup=True, multiLine=multi_line)
    rows = spark.createDataFrame([], "row map<string,string>, line string, source_file string")
    for width in filter(None, widths):
        lines = reader.schema(_fields(width)).csv(path).select("*", F.col("_metadata.file_path").alias("file_path"))
        # blank lines; a parsed field takes part, as Spark refuses to read the unparsed lines alone
        lines = lines.where("line is null or trim(concat(line, coalesce(f0, ''))) <> ''")
        named = F.map_from_arrays("names", F.array(*(f"f{i}" for i in range(width))))
        rows = rows.union(lines.join(heads.where(F.size("names") == width), "file_path").select(named, "line", "file_path"))
    value = {name: F.when(~F.lower(F.col("row")[name]).isin("", "null"), F.col("row")[name]) for name in names}
    counts = [F.count(value[name]).alias(f"{i}") for i, name in enumerate(names)]
    for i, name in enumerate(names):
        for plain, wide in INFERRED_TYPES:
            counts += [F.count(_typed(value[name], plain)).alias(f"{i}_{plain}"),
                       F.count_if(_typed(value[name], plain).isNotNull() | _typed(value[name], wide).isNotNull()).alias(f"{i}_{wide}")]
    found = rows.where("line is null").agg(*counts).first() if names else {}
    kinds = [next((plain if found[f"{i}_{plain}"] == found[f"{i}_{wide}"] else wide for plain, wide in INFERRED_TYPES
                   if 2 * found[f"{i}_{wide}"] > found[f"{i}"]), "string") for i in range(len(names))]
    typed = {name: _typed(value[name], kind) for name, kind in zip(names, kinds)}
    left = F.to_json(F.struct(*(F.when(typed[name].isNull(), value[name]).alias(name) for name in names), "line"), {"ignoreNullFields": "true"})
    return rows.select(*(column.alias(name) for name, column in typed.items()), F.nullif(left, F.lit("{}")).alias(unread), "source_file")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files that all have the columns of ``schema``, in its order.

    A file whose header says otherwise is an error, never a silent swap.
    """
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("dateFormat", DATE_FORMAT).csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header row.

    ``mode="overwrite"`` replaces what the folder held; the default refuses to
    touch an existing folder.
    """
    (df.write.mode(mode).option("header", True).option("dateFormat", DATE_FORMAT)
     .option("nullValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_price_folder(spark: SparkSession, path: str) -> DataFrame:
    """Load a folder of per-ticker price files (``<symbol>.csv``) as one keyed table.

    See :func:`trendlab.sources.price_files.load_lines` for what counts as a valid line.
    """
    return load_lines(read_lines(spark, path))
