"""Parse a feature matrix stored as text, without aircraft or day keys, for use in training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import FEATURES
from hangarcast.functions.classes import class_index
from hangarcast.functions.columns import with_pushdown_barrier
from hangarcast.functions.parsing import readable_number


def parse_text_matrix(text_matrix: DataFrame) -> DataFrame:
    """Parse the features and ``label_index``, marking a row ``usable`` if none of them is null.

    Cycles and minutes are truncated toward zero and must fit 32 bits. Other columns pass through.
    """
    fh, fc, dm, sensoravg = (readable_number(F.col(feature)) for feature in FEATURES)
    parsed_cols = {
        "fh": fh,
        "fc": fc.try_cast("int"),
        "dm": dm.try_cast("int"),
        "sensoravg": sensoravg,
        "label_index": class_index(F.col("label")),
    }
    passthrough_cols = [
        column for column in text_matrix.columns if column not in (*FEATURES, "label")
    ]
    is_usable = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in parsed_cols))
    return text_matrix.select(
        *passthrough_cols, with_pushdown_barrier(**parsed_cols)
    ).withColumn("usable", is_usable)


def get_usable_rows(text_matrix: DataFrame) -> DataFrame:
    """Return the parsed rows that are valid for training or evaluation."""
    return parse_text_matrix(text_matrix).filter("usable").drop("usable")


def unusable_rows(text_matrix: DataFrame) -> DataFrame:
    """Return the rows that fail parsing, with their original text so they can be corrected."""
    with_original = text_matrix.withColumn("original", F.struct(*text_matrix.columns))
    return parse_text_matrix(with_original).filter("NOT usable").select("original.*")


def with_feature_list(parsed_matrix: DataFrame) -> DataFrame:
    """Add a ``features`` array of the four values in vector order, or null for unusable rows."""
    feature_array = F.array(*FEATURES).cast("array<double>")
    return parsed_matrix.withColumn("features", F.when(F.col("usable"), feature_array))
