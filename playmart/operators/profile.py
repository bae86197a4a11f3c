"""Exact statistics for every column of a table, computed in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null, distinct and most-frequent-value counts.

    String columns also get `empty_count` and `max_bytes`. The table is unpivoted to (column, value)
    rows and partially aggregated before the shuffle, so a skewed value costs one row per task.
    """
    dtypes = dict(df.dtypes)
    # One value column per type preserves native types, which is cheaper than casting to string.
    value_cols = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(sorted({"string", *dtypes.values()}))
    }

    def build_cell_expr(col_index: int, name: str) -> str:
        values = (
            f"CAST({f'`{name}`' if sql_type == dtypes[name] else 'NULL'} AS {sql_type}) AS {alias}"
            for sql_type, alias in value_cols.items()
        )
        return f"struct({col_index} AS place, isnull(`{name}`) AS missing, {', '.join(values)})"

    cell_exprs = ", ".join(build_cell_expr(i, name) for i, name in enumerate(dtypes))
    string_value = col(value_cols["string"])
    statistics = (
        df.selectExpr(f"inline(array({cell_exprs}))")
        .groupBy("place", "missing", *value_cols.values())
        .agg(count("*").alias("copies"))
        .groupBy("place")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(copies) FILTER (WHERE missing)").alias("null_count"),
            expr("count_if(NOT missing)").alias("distinct_count"),
            expr("max(copies) FILTER (WHERE NOT missing)").alias("top_count"),
            F.sum(when(string_value == "", col("copies"))).alias("empty_count"),
            F.max(octet_length(string_value)).alias("max_bytes"),
        )
    )
    # Left join from the column list so that an empty table still yields rows with zero counts.
    columns = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(dtypes))).alias("place", "column_name")
    )
    is_string = col("column_name").isin(
        [name for name in dtypes if dtypes[name] == "string"]
    )
    count_cols = ("row_count", "null_count", "distinct_count", "top_count")
    return columns.join(statistics, "place", "left").select(
        "column_name",
        *(zeroifnull(name).alias(name) for name in count_cols),
        when(is_string, zeroifnull("empty_count")).alias("empty_count"),
        "max_bytes",
    )
