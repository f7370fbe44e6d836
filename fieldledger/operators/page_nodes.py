"""Reconstruct and query an HTML page's element tree in Spark, using the depths of its flattened rows.

A node's subtree ends at the next node of equal or lower depth. Moving from one node to the next emits a close event
for each depth exited, so sorting all events by depth puts each node's close event right after its open event. This
takes one sort regardless of nesting depth. All work is done on per-page arrays, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.html_rows import ATTRIBUTES, parse_html_rows
from fieldledger.functions.values import Value

NodePredicate = Callable[[Column], Column]


def _build_tag_events(row: Column, position: Column) -> Column:
    """Build the open event for an entry of the `_rows` column, and the close events before the next entry."""

    def build_event(depth: Column, is_close: bool) -> Column:
        return F.struct(
            depth.alias("depth"),
            position.alias("position"),
            F.lit(is_close).alias("closes"),
        )

    next_depth = F.ifnull(F.get("_rows", position + 1).depth, F.lit(0))
    close_events = F.transform(
        F.sequence(next_depth, row.depth), lambda depth: build_event(depth, True)
    )
    open_event = F.array(build_event(row.depth, False))
    return F.when(
        next_depth <= row.depth, F.concat(open_event, close_events)
    ).otherwise(open_event)


def _compute_node_span(edge: Column, place: Column) -> Column:
    """Return the node's start and end positions for an open event at index `place` of the `_edges` column."""
    end = F.get("_edges", place + 1).position + 1
    return F.when(
        ~edge.closes, F.struct(edge.position.alias("position"), end.alias("end"))
    )


def with_html_nodes(pages_df: DataFrame, html: Value) -> DataFrame:
    """Add `nodes`: the page's element and text nodes in document order, root first. Null HTML is an empty page.

    An element has a `tag` and attributes, and its descendants lie strictly between its `position` and `end`.
    """

    def build_node(row: Column, span: Column) -> Column:
        fields = (row[name].alias(name) for name in ("tag", "text", *ATTRIBUTES))
        return F.struct(span.position.alias("position"), span.end.alias("end"), *fields)

    return (
        pages_df.withColumn("_rows", F.sort_array(parse_html_rows(html)))
        .withColumn(
            "_edges", F.sort_array(F.flatten(F.transform("_rows", _build_tag_events)))
        )
        .withColumn(
            "nodes",
            F.zip_with(
                "_rows",
                F.sort_array(
                    F.array_compact(F.transform("_edges", _compute_node_span))
                ),
                build_node,
            ),
        )
        .drop("_rows", "_edges")
    )


def _get_subtree(element: Column) -> Column:
    # Avoid `slice`, which would copy all of the page's nodes first.
    return F.transform(
        F.sequence(element.position, element.end - 1),
        lambda position: F.get("nodes", position),
    )


def find_descendants(element: Column, predicate: NodePredicate) -> Column:
    """Return the descendants of an element of the `nodes` column that satisfy `predicate`, in document order."""
    return F.filter(
        _get_subtree(element), lambda node, place: (place > 0) & predicate(node)
    )


def find_descendants_of_any(containers: Column, predicate: NodePredicate) -> Column:
    """Like `find_descendants` for several elements, which may be nested. The result is deduplicated."""
    positions = F.flatten(
        F.transform(
            containers,
            lambda container: find_descendants(container, predicate).position,
        )
    )
    return F.transform(
        F.sort_array(F.array_distinct(positions)),
        lambda position: F.get("nodes", position),
    )


def extract_text(element: Column) -> Column:
    """Concatenate all text inside an element of the `nodes` column. Returns null for a null element."""
    return F.array_join(_get_subtree(element).text, "")
