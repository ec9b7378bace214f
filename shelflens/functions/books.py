"""Column expressions for book prices, categories and links."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = " > "


def known_price(price: Column) -> Column:
    """Return the price if it is a finite positive number, otherwise null."""
    numeric_price = price.try_cast("double")
    return F.when((numeric_price > 0) & (numeric_price < math.inf), numeric_price)


def to_single_precision(price: Column) -> Column:
    """Round the price to a 32-bit float and cast it back to double, for use in correlations."""
    return price.try_cast("float").cast("double")


def best_rank(sales_rank: Column | str) -> Column:
    """Return the minimum sales rank across all stores."""
    return F.array_min(F.map_values(sales_rank))


def _leaf_category(path: Column) -> Column:
    return F.try_element_at(path, F.lit(-1))


def genres(categories: Column | str) -> Column:
    """Return the distinct non-null leaf categories of the category paths."""
    return F.array_distinct(F.array_compact(F.transform(categories, _leaf_category)))


def main_genre(categories: Column | str) -> Column:
    """Return the leaf category of the first category path."""
    return _leaf_category(F.get(categories, 0))


def in_category(categories: Column | str, category: str) -> Column:
    """Check whether any category path contains ``category``."""
    return F.exists(categories, lambda path: F.array_contains(path, category))


def category_nodes(categories: Column | str) -> Column:
    """Return the distinct ``(node_path, depth)`` of every path prefix, truncating each path at its first null."""

    def get_prefixes(path: Column) -> Column:
        prefixes = F.transform(path, lambda _, index: F.slice(path, 1, index + 1))
        return F.filter(
            prefixes, lambda prefix: F.forall(prefix, lambda name: name.isNotNull())
        )

    def build_node(prefix: Column) -> Column:
        return F.struct(
            F.array_join(prefix, PATH_SEPARATOR).alias("node_path"),
            F.size(prefix).alias("depth"),
        )

    return F.array_distinct(
        F.transform(
            F.flatten(F.transform(F.array_compact(categories), get_prefixes)),
            build_node,
        )
    )


def link_lists(related: Column, link_types: Sequence[str]) -> Column:
    """Convert the ``link_types`` fields of ``related`` to an array of ``(link_type, targets)`` structs."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("link_type"), related[name].alias("targets"))
            for name in link_types
        ]
    )


def object_id(created_at: Column, sequence_number: Column) -> Column:
    """Build a 24-digit hex document id from the creation time in seconds and a sequence number that makes it unique."""
    seconds = F.pmod(F.coalesce(F.unix_seconds(created_at), F.lit(0)), F.lit(2**32))
    return F.format_string("%08x%016x", seconds, sequence_number)
