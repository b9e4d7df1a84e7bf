"""Read and write the feature matrix as a CSV directory for exchange with other tools."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.functions.columns import before

# Maps matrix column names to CSV header names.
CSV_HEADER = {
    "fh": "FH",
    "fc": "FC",
    "dm": "DM",
    "sensoravg": "SensorAVG",
    "label": "label",
}


def write_matrix_csv(matrix: DataFrame, folder: str, row_ids: bool = False) -> None:
    """Overwrite ``folder`` with the features and label, optionally preceded by ``row_id``."""
    csv_columns = [F.col(column).alias(header) for column, header in CSV_HEADER.items()]
    df = (
        matrix.select("row_id", *csv_columns)
        if row_ids
        else matrix.select(*csv_columns)
    )
    df.write.csv(folder, mode="overwrite", header=True)


def read_matrix_csv(
    spark: SparkSession, folder: str, row_ids: bool = False
) -> DataFrame:
    """Read the features and label as strings. A header mismatch fails instead of being misread.

    Without ``row_ids``, each row's ID is a hash of its feature strings and their occurrence number.
    The ID is independent of the label and of how the files are split into input partitions.
    """
    schema = ", ".join(f"{header} string" for header in CSV_HEADER.values())
    reader = spark.read.options(header=True, enforceSchema=False)
    if row_ids:
        return reader.csv(folder, f"row_id bigint, {schema}").toDF(
            "row_id", *CSV_HEADER
        )
    df = reader.csv(folder, schema).select(
        *(F.col(header).alias(column) for column, header in CSV_HEADER.items()),
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "position"
        ),
    )
    return _add_row_ids(df)


def _add_row_ids(df: DataFrame) -> DataFrame:
    """Add row IDs, numbering duplicate features per file so no window partition exceeds a file."""
    features_json = F.to_json(
        F.struct(*(column for column in CSV_HEADER if column != "label"))
    )
    df = df.withColumn("features", F.xxhash64(features_json))
    group_keys = ["features", "file"]
    prior_files_window = before(Window.partitionBy("features").orderBy("file"))
    offsets = (
        df.groupBy(group_keys)
        .count()
        .withColumn("earlier", F.sum("count").over(prior_files_window))
    )
    occurrence_in_file = F.row_number().over(
        Window.partitionBy(group_keys).orderBy("position")
    )
    row_id = F.xxhash64("features", F.zeroifnull("earlier") + occurrence_in_file)
    return df.join(offsets, group_keys).select(row_id.alias("row_id"), *CSV_HEADER)
