"""Helpers for inspecting the shuffles in a physical plan."""

from pyspark.sql import DataFrame


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    shuffled_columns = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.initialPlan())
        if node.nodeName() == "Exchange":
            shuffled_columns.append(set(node.schema().fieldNames()))
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return shuffled_columns
