"""Learn per-host URL path templates that predict bad pages.

URLs are normalised to shapes by replacing numbers, identifiers and rare segments with wildcards. Each
host's shapes form a prefix tree. Sibling branches whose labels do not differ significantly are merged
(as in Carrasco and Oncina, 1994), pooling their label counts, and each leaf becomes a template.

Trees can be arbitrarily large. Large nodes are split level by level in Spark, with one row per branch,
while subtrees that fit in one task are built locally. Both use the same merge rule and give the same result.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.llm.groups import with_group_aggregates
from shelfmark.operators.joins import salted_join
from shelfmark.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WILDCARD = "*"

_HEX_ID_PATTERN = r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![A-Za-z])"
_SHAPES_PER_TASK = 20_000
_ROWS_PER_BATCH = 10_000
_MAX_LISTED_SEGMENTS = 20

# A branch's (labelled, bad) page counts, keyed by path suffix. The None key holds the branch totals.
_LabelCounts = dict[Hashable, tuple[int, int]]


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for generalising paths and merging branches.

    A segment stays literal if at least ``min_urls`` URLs of its host have it at that depth, regardless of host size.
    Branches merge unless their bad-page rates differ by more than ``merge_z`` standard errors. A
    template's purity is its bad-page rate after adding ``smoothing`` pseudo-counts at the host's rate.
    """

    min_urls: int = 2
    merge_z: float = 2.0
    smoothing: float = 2.0


class _PathShape(NamedTuple):
    segments: tuple[str, ...]
    labelled: int
    bad: int


def mask_path_variables(path: Column) -> Column:
    """Replace long hexadecimal identifiers with ``<id>`` and numbers with ``<n>``."""
    return regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "<id>"), "[0-9]+", "<n>"
    )


def learn_templates(
    urls: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``template``, ``labelled`` and ``purity`` for each ``host`` and path ``outline`` in ``urls``.

    ``urls.is_bad`` is the label, or null if unknown. A host without labels has purity 0. A template
    lists merged segments, as in ``{de,en}``, or uses a wildcard if there are too many. Sibling wildcards
    that cover different segments are disambiguated as ``*``, ``*2`` and so on.
    """
    count_exprs = (
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    outline_shapes = materialize(
        _with_path_shapes(urls.groupBy("host", "outline").agg(*count_exprs), settings)
    )
    leaves = _build_leaf_templates(
        materialize(
            outline_shapes.groupBy("host", "shape").agg(*_label_count_aggregates())
        ),
        settings,
    )

    leaf_key = struct("host", "shape").alias("leaf")
    purity = (col("bad") + settings.smoothing * col("host_share")) / (
        col("labelled") + settings.smoothing
    )
    templates = materialize(
        leaves.select(leaf_key, "template", "labelled", purity.alias("purity"))
    )
    return salted_join(
        outline_shapes.select(leaf_key, "host", "outline"),
        templates,
        "leaf",
        spread_by="outline",
    ).drop("leaf")


def _with_path_shapes(outlines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add ``shape``, the outline with rare segments replaced by wildcards.

    Exploded segments carry a surrogate key instead of the outline text, so shuffle size is linear in path length.
    """
    keyed_outlines = materialize(
        outlines.withColumn("number", monotonically_increasing_id())
    )
    exploded_segments = posexplode(split("outline", "/")).alias("depth", "segment")
    segments = keyed_outlines.select("number", "host", "urls", exploded_segments)
    segment_support = with_group_aggregates(
        segments, ["host", "depth", "segment"], "number", {"support": (F.sum, "urls")}
    )
    is_literal = (col("support") >= settings.min_urls) | (col("segment") == "")
    masked_segment = struct(
        "depth", when(is_literal, col("segment")).otherwise(WILDCARD).alias("segment")
    )
    shape = array_join(sort_array(collect_list(masked_segment)).segment, "/")
    return (
        segment_support.groupBy("number")
        .agg(shape.alias("shape"))
        .join(keyed_outlines, "number")
    )


def _build_leaf_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each shape's ``template``, the template's ``labelled`` and ``bad`` counts, and ``host_share``.

    ``host_share`` is the host's bad-page rate. During traversal, ``node`` is a shape's current tree node,
    ``size`` is the number of shapes in that node, and ``prefix`` is the node's template prefix.
    """
    aggregates = {
        "size": (F.sum, lit(1)),
        "node_labelled": (F.sum, "labelled"),
        "node_bad": (F.sum, "bad"),
    }
    roots = shapes.withColumns(
        {
            "node": col("host"),
            "prefix": array().cast("array<string>"),
            "ends": lit(False),
        }
    )
    host_bad_rate = col("node_bad") / (col("node_labelled") + settings.smoothing)
    level = with_group_aggregates(roots, ["node"], "shape", aggregates).withColumn(
        "host_share", host_bad_rate
    )
    leaf_columns = (
        "host",
        "host_share",
        "shape",
        array_join("prefix", "/"),
        "node_labelled",
        "node_bad",
    )
    fits_in_task = col("size") <= _SHAPES_PER_TASK
    leaf_dfs = []
    while True:
        level = materialize(level)
        small_nodes = level.where(~col("ends") & fits_in_task)
        large_nodes = level.where(~col("ends") & ~fits_in_task)
        leaf_dfs += [
            _build_subtree_leaves(small_nodes, settings.merge_z),
            level.where("ends").select(*leaf_columns),
        ]
        if large_nodes.isEmpty():
            return reduce(lambda left, right: left.union(right), leaf_dfs)
        children = materialize(
            _descend_one_level(large_nodes.drop(*aggregates), settings.merge_z)
        )
        level = with_group_aggregates(children, ["node", "ends"], "shape", aggregates)


def _descend_one_level(shapes: DataFrame, merge_z: float) -> DataFrame:
    """Assign each shape to its merged child node, and set ``ends`` if the shape terminates there.

    Only counts are streamed through the z-test: branch totals, and counts for suffixes that could
    distinguish two branches because they occur in several branches and have both labels.
    """
    segments = split("shape", "/")
    depth = size("prefix")
    branch_shapes = shapes.withColumn("segment", get(segments, depth))
    suffix = F.slice(segments, depth + 2, size(segments)).alias("rest")
    suffix_counts = (
        branch_shapes.where("labelled > 0")
        .groupBy("node", "segment", suffix)
        .agg(*_label_count_aggregates())
    )
    aggregates = {
        "branches": (F.sum, lit(1)),
        "all_labelled": (F.sum, "labelled"),
        "all_bad": (F.sum, "bad"),
    }
    suffix_totals = with_group_aggregates(
        suffix_counts, ["node", "rest"], "segment", aggregates
    )
    informative_suffixes = suffix_totals.where(
        "branches > 1 AND all_bad > 0 AND all_bad < all_labelled"
    ).drop(*aggregates)
    label_counts = (
        branch_shapes.groupBy("node", "segment")
        .agg(*_label_count_aggregates())
        .unionByName(informative_suffixes, allowMissingColumns=True)
    )
    bad_rate = coalesce(try_divide(F.sum("bad"), F.sum("labelled")), lit(-1.0)).alias(
        "share"
    )
    branch_stats = label_counts.join(
        branch_shapes.groupBy("node", "segment").agg(bad_rate), ["node", "segment"]
    )

    def collect_label_counts(rows: Iterator[dict]) -> _LabelCounts:
        return {
            None if row["rest"] is None else tuple(row["rest"]): (
                row["labelled"],
                row["bad"],
            )
            for row in rows
        }

    def merge_branches(node: str, rows: Iterator[dict]) -> Iterator[tuple]:
        branches = (
            (segment, collect_label_counts(branch_rows))
            for segment, branch_rows in groupby(rows, itemgetter("segment"))
        )
        return (
            (node, *branch)
            for branch in _name_merged_branches(
                _merge_similar_branches(branches, merge_z)
            )
        )

    children = _stream_by_node(
        branch_stats,
        ["share", "segment"],
        merge_branches,
        "node string, segment string, child long, name string",
    )
    child_columns = {
        "node": concat_ws("/", "node", "child"),
        "prefix": array_append("prefix", col("name")),
        "ends": size(segments) == depth + 1,
    }
    return (
        branch_shapes.join(materialize(children), ["node", "segment"])
        .withColumns(child_columns)
        .select(*shapes.columns)
    )


def _build_subtree_leaves(shapes: DataFrame, merge_z: float) -> DataFrame:
    """Build each node's entire subtree in a single task and return its leaves."""

    def build_subtree(_: str, rows: Iterator[dict]) -> Iterator[tuple]:
        first_row = next(rows)
        node_shapes = [
            _PathShape(tuple(row["shape"].split("/")), row["labelled"], row["bad"])
            for row in chain([first_row], rows)
        ]
        return (
            (first_row["host"], first_row["host_share"], *leaf)
            for leaf in _walk_subtree(first_row["prefix"], node_shapes, merge_z)
        )

    schema = "host string, host_share double, shape string, template string, labelled long, bad long"
    return _stream_by_node(shapes, [], build_subtree, schema)


def _stream_by_node(
    df: DataFrame,
    sort_columns: Sequence[str],
    func: Callable[[str, Iterator[dict]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each node's sorted rows through ``func``. Unlike a grouped map, this does not buffer the whole group."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        node_groups = groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("node"),
        )
        results = chain.from_iterable(func(node, rows) for node, rows in node_groups)
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows, strict=True))), schema=arrow_schema
            )

    return (
        df.repartition("node")
        .sortWithinPartitions("node", *sort_columns)
        .mapInArrow(process_partition, schema)
    )


def _walk_subtree(
    prefix: Sequence[str], shapes: list[_PathShape], merge_z: float
) -> Iterator[tuple[str, str, int, int]]:
    """Traverse a subtree, merging similar siblings, and yield each shape with its template and label counts."""
    stack = [(prefix, shapes)]
    while stack:
        template, node_shapes = stack.pop()
        depth = len(template)
        branches, children = defaultdict(list), defaultdict(list)
        for shape in node_shapes:
            branches[
                shape.segments[depth] if depth < len(shape.segments) else None
            ].append(shape)
        terminal_shapes = branches.pop(None, [])
        labelled, bad = _sum_label_counts(terminal_shapes)
        yield from (
            ("/".join(shape.segments), "/".join(template), labelled, bad)
            for shape in terminal_shapes
        )
        sorted_branches = sorted(
            branches.items(), key=lambda branch: (_bad_page_rate(branch[1]), branch[0])
        )
        branch_counts = (
            (segment, _count_labels_by_segment(branch_shapes, depth))
            for segment, branch_shapes in sorted_branches
        )
        for segment, child_id, name in _name_merged_branches(
            _merge_similar_branches(branch_counts, merge_z)
        ):
            children[child_id, name].extend(branches[segment])
        stack.extend(
            ((*template, name), child_shapes)
            for (_, name), child_shapes in children.items()
        )


def _merge_similar_branches(
    branches: Iterable[tuple[str, _LabelCounts]], merge_z: float
) -> Iterator[tuple[int, str]]:
    """Merge similar adjacent branches, which must be sorted by bad-page rate, and yield each one's child id and segment.

    Each branch is tested against the current child's pooled counts, both in total and on every shared suffix.
    Unlabelled branches sort first and are never merged.
    """
    child_id, pooled_counts = 0, {None: (0, 0)}
    for segment, label_counts in branches:
        if not pooled_counts[None][0] or any(
            _proportions_differ(pooled_counts.get(suffix, (0, 0)), counts, merge_z)
            for suffix, counts in label_counts.items()
        ):
            child_id, pooled_counts = child_id + 1, {}
        for suffix, (labelled, bad) in label_counts.items():
            pooled_labelled, pooled_bad = pooled_counts.get(suffix, (0, 0))
            pooled_counts[suffix] = pooled_labelled + labelled, pooled_bad + bad
        yield child_id, segment


def _name_merged_branches(
    merged_branches: Iterator[tuple[int, str]],
) -> Iterator[tuple[str, int, str]]:
    """Yield each segment with its child id and the name used for that child in templates."""
    wildcards = chain([WILDCARD], (f"{WILDCARD}{index}" for index in count(2)))
    for child_id, members in groupby(merged_branches, itemgetter(0)):
        segments = map(itemgetter(1), members)
        head = list(islice(segments, _MAX_LISTED_SEGMENTS + 1))
        if len(head) > _MAX_LISTED_SEGMENTS or head == [WILDCARD]:
            name = next(wildcards)
        else:
            name = head[0] if len(head) == 1 else f"{{{','.join(sorted(head))}}}"
        yield from ((segment, child_id, name) for segment in chain(head, segments))


def _proportions_differ(
    left: tuple[int, int], right: tuple[int, int], merge_z: float
) -> bool:
    """Apply the two-proportion z-test."""
    (left_labelled, left_bad), (right_labelled, right_bad) = left, right
    if not left_labelled or not right_labelled:
        return False
    pooled_rate = (left_bad + right_bad) / (left_labelled + right_labelled)
    variance = (
        pooled_rate * (1 - pooled_rate) * (1 / left_labelled + 1 / right_labelled)
    )
    return (
        left_bad / left_labelled - right_bad / right_labelled
    ) ** 2 > merge_z**2 * variance


def _count_labels_by_segment(shapes: list[_PathShape], depth: int) -> _LabelCounts:
    label_counts = {None: _sum_label_counts(shapes)}
    for shape in shapes:
        labelled, bad = label_counts.get(suffix := shape.segments[depth + 1 :], (0, 0))
        label_counts[suffix] = labelled + shape.labelled, bad + shape.bad
    return label_counts


def _bad_page_rate(shapes: list[_PathShape]) -> float:
    labelled, bad = _sum_label_counts(shapes)
    return bad / labelled if labelled else -1.0


def _sum_label_counts(shapes: list[_PathShape]) -> tuple[int, int]:
    return sum(shape.labelled for shape in shapes), sum(shape.bad for shape in shapes)


def _label_count_aggregates() -> tuple[Column, Column]:
    return F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
