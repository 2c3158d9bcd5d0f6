"""Helpers for creating, collecting and inspecting small DataFrames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerfold.session import settings

# Disable partition coalescing and automatic broadcast joins to mimic execution on large tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}


def create_df(spark, schema, *rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_tuples(df, *exprs):
    """Collect rows as tuples of Python values, in the order Spark returns them. Timestamps are in UTC."""
    table = (df.selectExpr(*exprs) if exprs else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def physical_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def scan_metrics(df, metric_name):
    """Run the query and return the given Spark metric for each Parquet scan."""

    def iter_leaves(plan):
        leaves = plan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            yield from (
                iter_leaves(leaf.plan())
                if leaf.nodeName().endswith("QueryStage")
                else [leaf]
            )

    df.collect()
    final_leaves = iter_leaves(df._jdf.queryExecution().executedPlan().executedPlan())
    return [
        leaf.metrics().apply(metric_name).value()
        for leaf in final_leaves
        if leaf.nodeName().startswith("Scan parquet")
    ]


def evaluate(spark, expression, dtype, values):
    """Evaluate a SQL expression for each of ``values``, bound to column ``x``."""
    return [
        value
        for (value,) in collect_tuples(
            create_df(spark, f"x {dtype}", *((value,) for value in values)), expression
        )
    ]
