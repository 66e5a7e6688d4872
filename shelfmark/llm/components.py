"""Distributed connected components using iterative hooking and shortcutting (pointer jumping)."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shelfmark.operators.joins import salted_join
from shelfmark.sources.files import scratch_folder
from shelfmark.sources.workspace import materialize


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to shared scratch storage and reads it back.

    The files last until the context exits. Unlike a checkpoint, a written table gives the optimizer
    accurate size statistics, which keeps join strategies sound and stops size estimates from
    blowing up across iterations.
    """
    with scratch_folder(spark) as scratch_dir:

        def write_and_reload(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield write_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in ``edges`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``parent``, with ``parent < node``. In each iteration, a node
    keeps only the edge to its smallest parent, shortcuts it to that parent's own smallest parent, and moves
    its other edges to its smallest parent. Path lengths therefore halve, and the edge count never grows.
    """
    with scratch_tables(edges.sparkSession) as write_and_reload:
        edges = write_and_reload(edges)
        while True:
            min_parents = write_and_reload(
                edges.groupBy("node").agg(F.min("parent").alias("lowest"))
            )
            edges = write_and_reload(
                _relink_to_lowest(edges.select("node", "parent"), min_parents)
            )
            if edges.filter("moved").isEmpty():
                return materialize(edges.select("node", col("parent").alias("root")))


def _relink_to_lowest(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    grandparents = min_parents.select(
        col("node").alias("parent"), col("lowest").alias("above")
    )
    joined = salted_join(edges, grandparents, "parent", spread_by="node").join(
        min_parents, "node"
    )
    is_min_parent = col("parent") == col("lowest")
    endpoints = when(is_min_parent, col("node")).otherwise(col("lowest")), coalesce(
        "above", "parent"
    )
    has_changed = ~is_min_parent | col("above").isNotNull()
    return (
        joined.select(
            greatest(*endpoints).alias("node"),
            least(*endpoints).alias("parent"),
            has_changed.alias("moved"),
        )
        .filter("node <> parent")
        .groupBy("node", "parent")
        .agg(F.max("moved").alias("moved"))
    )
