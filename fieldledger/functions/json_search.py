"""Recursive search over JSON documents with an unknown schema.

Spark's JSON paths do not support recursive descent, so each document is flattened into an array of nodes. A search
filters the nodes and looks up their parents or children by index, which requires no shuffle. Every search returns an
array of matches per document, or null if the input is not valid JSON.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.json_text import flatten_json
from fieldledger.functions.values import Value, false_if_null, alias_columns

# Maps each board section list of items pending invoicing to the kind of ID it contains.
PENDING_INVOICE_LISTS = {
    "works_order_ids": "works_order",
    "customer_invoice_ids": "customer_invoice",
}
PENDING_INVOICE_PATH = ("sections", "to_invoice", "params")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` via a one-element array, so `value` is evaluated once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _integer_value(node: Column) -> Column:
    return F.when(
        (node.type == "number") & node.value.rlike(r"\A-?[0-9]+\z"),
        node.value.try_cast("bigint"),
    )


def _string_value(node: Column) -> Column:
    return F.when(node.type == "string", node.value)


def _extract_array_integers(
    nodes: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Extract the integer elements of arrays matching `predicate`, as structs of array `key` and element `id`."""

    def extract_ids(array: Column) -> Column:
        ids = F.array_compact(
            F.transform(
                F.slice(nodes, array["first"] + 1, array["size"]), _integer_value
            )
        )
        return F.transform(
            ids, lambda number: F.struct(array.key.alias("key"), number.alias("id"))
        )

    return F.flatten(
        F.transform(
            F.filter(nodes, lambda node: (node.type == "array") & predicate(node)),
            extract_ids,
        )
    )


def extract_integers_by_key(body: Value, key: str) -> Column:
    """Extract the integer elements of every array under `key`, including duplicates."""
    return _evaluate_once(
        flatten_json(body),
        lambda nodes: _extract_array_integers(nodes, lambda array: array.key == key)[
            "id"
        ],
    )


def extract_labels_by_keys(body: Value, keys: Sequence[str]) -> Column:
    """Extract every non-empty string under any of `keys` as a (field, label) struct."""
    labels = F.filter(
        flatten_json(body),
        lambda node: node.key.isin(*keys) & (_string_value(node) != ""),
    )
    return F.transform(
        labels,
        lambda node: F.struct(node.key.alias("field"), node.value.alias("label")),
    )


def extract_ids_to_invoice(body: Value) -> Column:
    """Extract the (kind, id) pairs listed under `sections.to_invoice.params` at any depth."""
    kind_by_key = F.create_map(
        *(F.lit(text) for pair in PENDING_INVOICE_LISTS.items() for text in pair)
    )

    def extract_pending_ids(nodes: Column) -> Column:
        def is_pending_list(node: Column) -> Column:
            is_match = node.key.isin(*PENDING_INVOICE_LISTS)
            for key in reversed(PENDING_INVOICE_PATH):
                node = F.get(nodes, node.parent)
                is_match &= node.key == key
            return is_match

        pending_ids = _extract_array_integers(nodes, is_pending_list)
        return F.transform(
            pending_ids,
            lambda item: F.struct(
                kind_by_key[item.key].alias("kind"), item.id.alias("id")
            ),
        )

    return _evaluate_once(flatten_json(body), extract_pending_ids)


def _is_invoice_reference(node: Column) -> Column:
    is_zero = (node.type == "number") & node.value.rlike(r"\A-?0(\.0+)?([eE]|\z)")
    is_false = (node.type == "boolean") & (node.value == "false")
    is_falsy = (node.type == "null") | is_zero | is_false | (_string_value(node) == "")
    return node.key.isin("invoice_id", "invoice_number") & ~false_if_null(is_falsy)


def extract_invoice_references(body: Value) -> Column:
    """Extract the direct fields of each object referencing an invoice. Amounts stay strings to preserve precision."""

    def build_reference(children: Column) -> Column:
        def get_child(key: str) -> Column:
            return F.get(F.filter(children, lambda node: node.key == key), 0)

        fields = {
            "invoice_id": _evaluate_once(get_child("invoice_id"), _integer_value),
            "invoice_number": _evaluate_once(
                get_child("invoice_number"), _string_value
            ),
            "job_id": _evaluate_once(get_child("job_id"), _integer_value),
            "amount": _evaluate_once(
                get_child("amount"),
                lambda node: F.when(node.type == "number", node.value),
            ),
        }
        return F.struct(*alias_columns(fields))

    def find_references(nodes: Column) -> Column:
        parents = F.transform(
            F.array_distinct(F.filter(nodes, _is_invoice_reference).parent),
            lambda index: F.get(nodes, index),
        )
        return F.transform(
            parents,
            lambda node: _evaluate_once(
                F.slice(nodes, node["first"] + 1, node["size"]), build_reference
            ),
        )

    return _evaluate_once(flatten_json(body), find_references)


def extract_typed_paths(body: Value) -> Column:
    """Extract the distinct (path, json_type) pairs of a JSON object. Only an array's first element is inspected."""

    def is_traversable(node: Column) -> Column:
        return node.place.isNull() | ((node.place == 0) & (node.type == "object"))

    def collect_paths(nodes: Column) -> Column:
        def prepend_segment(acc: Column, _: Column) -> Column:
            node = F.get(nodes, acc.at)
            segment = F.when(
                is_traversable(node),
                F.ifnull(F.concat(F.lit("."), node.key), F.lit("[0]")),
            )
            return F.struct(
                node.parent.alias("at"), F.concat(segment, acc.path).alias("path")
            )

        def build_typed_path(node: Column, index: Column) -> Column:
            initial = F.struct(index.alias("at"), F.lit("").alias("path"))
            path = F.aggregate(
                F.sequence(F.lit(1), node.depth), initial, prepend_segment
            ).path
            return F.when(
                node.key.isNotNull() & is_traversable(F.get(nodes, node.parent)),
                F.concat(node.type, path),
            )

        # Deduplicate as strings: array_distinct hashes strings but compares structs pairwise.
        pairs = F.transform(
            F.array_distinct(F.array_compact(F.transform(nodes, build_typed_path))),
            _parse_typed_path,
        )
        return F.when(F.get(nodes, 0).type == "object", pairs)

    return _evaluate_once(flatten_json(body), collect_paths)


def _parse_typed_path(typed_path: Column) -> Column:
    parts = F.split(typed_path, r"\.", 2)
    return F.struct(F.get(parts, 1).alias("path"), F.get(parts, 0).alias("json_type"))
