"""Storage layouts for updatable tables: partitioned by month and clustered by day."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarcast.functions.columns import month_of
from hangarcast.functions.file_names import month_from_file_name


def layout_by_day() -> dict[str, Column]:
    """Return ``partition`` and ``cluster`` expressions derived from ``timeid``."""
    return {"partition": month_of("timeid"), "cluster": F.col("timeid")}


def layout_by_file_name_day() -> dict[str, Column]:
    """Return ``partition`` and ``cluster`` expressions derived from the date in ``file_name``."""
    return {
        "partition": month_from_file_name(),
        "cluster": F.substring("file_name", 1, len("ddMMyy")),
    }
