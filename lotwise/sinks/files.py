"""File listing and marker file helpers for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match `pattern`."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    # Concatenate the paths in the JVM, because a Py4J round trip costs far more than listing a path.
    return (
        sorted(
            spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        )
        if paths
        else []
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return one row per input file of `df`, with its URI in the `path` column."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).toList()
    paths = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths.toDF(), spark).toDF("path")


def get_total_bytes(spark: SparkSession, folders: list[str]) -> int:
    """Return the total size in bytes of all files in `folders`."""
    resolved_paths = (_resolve_hadoop_path(spark, folder) for folder in folders)
    return sum(
        file_system.getContentSummary(path).getLength()
        for file_system, path in resolved_paths
    )


def touch(spark: SparkSession, marker_path: str) -> None:
    """Create an empty file."""
    file_system, path = _resolve_hadoop_path(spark, marker_path)
    file_system.create(path).close()


def list_folders_with_marker(
    spark: SparkSession, pattern: str, marker: str = SUCCESS_MARKER
) -> list[str]:
    """Return the sorted folders that match `pattern` and contain the marker file."""
    return [path.rpartition("/")[0] for path in glob(spark, f"{pattern}/{marker}")]


def next_folder_number(spark: SparkSession, parent: str) -> int:
    """Return the highest numeric folder prefix in `parent` plus one, counting uncommitted folders too."""
    names = (path.rpartition("/")[2] for path in glob(spark, f"{parent}/[0-9]*"))
    return max((int(name.partition("-")[0]) for name in names), default=0) + 1


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates `_SUCCESS` as its last step, regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
