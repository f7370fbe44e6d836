"""Extract the structure of captured web pages to explore a service's features before it has an API client."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.html_rows import HEADING_TAGS
from fieldledger.functions.values import empty_if_null
from fieldledger.operators.page_nodes import (
    find_descendants,
    find_descendants_of_any,
    extract_text,
    with_html_nodes,
)
from fieldledger.sinks.run import Run
from fieldledger.sources.responses import filter_by_endpoints
from fieldledger.sources.tables import read_table_repartitioned

_WHITESPACE = " \t\n\f\r"


def _extract_trimmed_text(element: Column) -> Column:
    return F.btrim(extract_text(element), F.lit(_WHITESPACE))


def _extract_single_line_text(element: Column) -> Column:
    return F.regexp_replace(_extract_trimmed_text(element), f"[{_WHITESPACE}]+", " ")


def _has_class(element: Column, *class_names: str) -> Column:
    return element["class"].rlike(
        f"(?<![^{_WHITESPACE}])(?:{'|'.join(class_names)})(?![^{_WHITESPACE}])"
    )


def page_outline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the title, navigation links and headings of every page."""
    pages = with_html_nodes(read_table_repartitioned(spark, input_dir, "pages"), "html")
    nav_nodes = F.filter(
        "nodes",
        lambda node: node.tag.isin("nav", "header") | (node.role == "navigation"),
    )
    outlines = pages.withColumns(
        {
            "title": F.get(F.filter("nodes", lambda node: node.tag == "title"), 0),
            "links": find_descendants_of_any(
                nav_nodes,
                lambda node: (node.tag == "a") & (_extract_trimmed_text(node) != ""),
            ),
            "headings": F.filter("nodes", lambda node: node.tag.isin(*HEADING_TAGS)),
        }
    )
    return outlines.select(
        "page_id",
        empty_if_null(_extract_single_line_text(F.col("title"))).alias("title"),
        F.transform("links", _extract_single_line_text).alias("nav_texts"),
        F.col("links.href").alias("nav_hrefs"),
        F.transform("headings", _extract_single_line_text).alias("headings"),
        F.transform(
            "headings", lambda heading: heading.tag.substr(2, 1).cast("int")
        ).alias("heading_levels"),
    )


def _extract_controls() -> Column:
    """Build a map from control type ('form', 'button', 'table', 'panel') to the page's controls in document order."""

    def is_submit(node: Column) -> Column:
        return node.tag.isin("button", "input") & (F.lower(node["type"]) == "submit")

    def is_button(node: Column) -> Column:
        has_button_class = _has_class(node, "button") | (
            (node.tag == "a") & _has_class(node, "btn")
        )
        return (
            (node.tag == "button")
            | (node.role == "button")
            | is_submit(node)
            | has_button_class
        )

    def is_panel(node: Column) -> Column:
        return (
            (node.tag == "section")
            | (node.role == "region")
            | _has_class(node, "panel", "card", "box")
        )

    def build_control(
        label: Column | None = None,
        parts: Column | None = None,
        row_count: Column | None = None,
    ) -> Column:
        return F.struct(
            F.lit(label).cast("string").alias("label"),
            F.lit(parts).cast("array<string>").alias("parts"),
            F.lit(row_count).cast("int").alias("row_count"),
        )

    def extract_form(form: Column) -> Column:
        fields = find_descendants(
            form,
            lambda node: node.tag.isin("input", "select", "textarea") | is_submit(node),
        )
        return build_control(
            form.action, F.transform(fields, lambda field: empty_if_null(field["name"]))
        )

    def extract_table(table: Column) -> Column:
        rows = find_descendants_of_any(
            find_descendants(table, lambda node: node.tag == "tbody"),
            lambda node: node.tag == "tr",
        )
        return build_control(
            None,
            F.transform(
                find_descendants(table, lambda node: node.tag == "th"),
                _extract_trimmed_text,
            ),
            F.size(rows),
        )

    def is_title(node: Column) -> Column:
        return node.tag.isin("h1", "h2", "h3", "h4") | _has_class(
            node, "title", "header"
        )

    control_types = {
        "form": (lambda node: node.tag == "form", extract_form),
        "button": (
            is_button,
            lambda button: build_control(_extract_trimmed_text(button)),
        ),
        "table": (lambda node: node.tag == "table", extract_table),
        "panel": (
            is_panel,
            lambda panel: build_control(
                _extract_trimmed_text(F.get(find_descendants(panel, is_title), 0))
            ),
        ),
    }
    control_arrays = [
        F.transform(F.filter("nodes", predicate), extractor)
        for predicate, extractor in control_types.values()
    ]
    return F.map_filter(
        F.map_from_arrays(F.lit(list(control_types)), F.array(*control_arrays)),
        lambda _, controls: F.size(controls) > 0,
    )


def page_controls_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the forms, buttons, tables and panels on each captured page, and write the page structures as JSON."""
    with Run(spark, input_dir, output_dir).step("page-controls") as step:
        pages = filter_by_endpoints(step.run.table("api_responses"), "web_page").filter(
            F.isnotnull("body")
        )
        structures = with_html_nodes(pages, "body").select(
            "row_id", _extract_controls().alias("controls")
        )
        write_result = step.replace(
            "page_structures", structures, file_format="json"
        ).result()
        step.report(pages=write_result.count, folder=write_result.path)
    return (
        write_result.rows.select(
            "row_id", F.explode("controls").alias("kind", "of_kind")
        )
        .select("row_id", "kind", F.posexplode("of_kind").alias("position", "control"))
        .select("row_id", "kind", (F.col("position") + 1).alias("seq"), "control.*")
    )
