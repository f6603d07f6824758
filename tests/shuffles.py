"""Read shuffle metrics from a DataFrame's physical plan."""

from pyspark.sql import DataFrame

from matinee.session import override_settings


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the DataFrame and sum a metric over the Exchange nodes in its physical plan."""
    with override_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    total = 0
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        children = node.children()
        nodes += map(children.apply, range(children.size()))
    return total
