"""Reading result files of earlier runs from a path.

Files are named ``<TICKER>_MC_<Side>_Result.csv``, as ``sinks.files.write_results``
names them; folders ``file=<that name>/part-*`` of a partitioned writer are read too.  Other files below the path are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optionframe.operators import results

FILE_COLUMNS = ["file_name", "ticker", "option_type", "date", "variation", "price", "strike"]

_PART_FOLDER = r"(^|/)file=([^/]+)/part-[^/]*$"


def _unescape(path: Column) -> Column:
    """Percent escapes decoded; a plus sign stays one."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_result_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` (the path below ``path``, or a single file's name) and ``line`` of every file below ``path``.

    Files are split among tasks, so lines carry no numbers.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    status = store.getFileStatus(root)
    base = status.getPath().getParent() if status.isFile() else status.getPath()
    below = len(base.toUri().getPath().rstrip("/")) + 2
    full = F.regexp_replace(_unescape(F.col("_metadata.file_path")), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    name = F.substring(full, below, 1 << 30)
    # A folder's value is escaped once more by the writer.
    name = F.when(name.rlike(_PART_FOLDER), _unescape(F.regexp_replace(name, _PART_FOLDER, "$1$2"))).otherwise(name)
    return (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
            .select(name.alias("file_name"), F.col("value").alias("line")))


def load_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of all result files below a path, also registered as the views ``callOption`` and ``PutOption``.

    A line with fewer than four fields fails the load when the rows are read.
    """
    lines = read_result_lines(spark, path).withColumn("line_no", F.lit(None).cast("long"))
    loaded = results.result_load(lines).select(*FILE_COLUMNS)
    results.register_result_views(loaded)
    return loaded
