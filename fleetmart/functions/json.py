"""Reading values out of JSON text columns without a fixed schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_json_lenient(text) -> Column:
    """Parse JSON text into a variant; malformed or NULL text gives NULL."""
    return F.try_parse_json(_c(text))


def json_text(text, path: str = "$") -> Column:
    """A JSON value at ``path`` as unquoted text.

    Keys are case-sensitive. A missing key, a JSON ``null`` or malformed
    text gives NULL.
    """
    return F.try_variant_get(parse_json_lenient(text), path, "string")


def json_array_field(text, field: str) -> Column:
    """From JSON text holding an array of objects, the array of one field.

    Elements that are not objects, or lack the field, give NULL elements.
    Text that is not a JSON array gives NULL.
    """
    items = F.try_variant_get(parse_json_lenient(text), "$", "array<variant>")
    return F.transform(items, lambda e: F.try_variant_get(e, f"$.{field}", "string"))


def json_objects(text, fields: dict[str, str]) -> Column:
    """From JSON text holding an array, its objects as structs of typed ``fields``.

    Fields that are missing or don't fit their type are NULL. Elements that are
    not objects are left out; text that is not a JSON array gives NULL.
    """
    items = F.try_variant_get(parse_json_lenient(text), "$", "array<variant>")
    objects = F.filter(items, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return F.transform(
        objects, lambda e: F.struct(*[F.try_variant_get(e, f"$.{f}", t).alias(f) for f, t in fields.items()])
    )
