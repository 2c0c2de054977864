"""Helpers for comparing job output with reference SQL and reading query plan metrics."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tideway.sources.tables import SCHEMAS, get_table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles may differ by ``tolerance``."""
    actual = actual_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=tolerance,
            )
        else:
            matches = actual_col.to_numpy() == expected_col.to_numpy()
        mismatches = np.flatnonzero(
            ~(
                matches
                | (actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy())
            )
        )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first "
            f"{actual.slice(mismatches[0], 1).to_pylist()} instead of {expected.slice(mismatches[0], 1).to_pylist()}"
        )


def _sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the final plan's nodes whose names start with ``node_prefix``."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    total, nodes = 0, [execution.executedPlan()]
    for node in nodes:
        name, children = node.nodeName(), node.children()
        nodes += map(children.apply, range(children.size()))
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name.startswith(node_prefix):
            total += node.metrics().apply(metric).value()
    return total


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows its Parquet scans read after data skipping."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")
