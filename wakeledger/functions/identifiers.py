"""Column expressions for the names and name-based UUIDs of processes and flows."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_replace,
    substring,
    translate,
    trim,
)

TRANSPORT_PREFIX = "Transport, "


def name_uuid(first: Column | str, *rest: Column | str) -> Column:
    """Return the RFC 4122 version 3 UUID (OID namespace) of the given columns joined by ``/``.

    Values are trimmed and lowercased first, so the ID is unaffected by case or surrounding spaces.
    Returns an empty string if any value is null.
    """
    path_parts = [lower(trim(first))]
    for part in rest:
        path_parts += [lit("/"), lower(trim(part))]
    digest = md5(
        concat(lit(uuid.NAMESPACE_OID.bytes), concat(*path_parts).cast("binary"))
    )
    variant = translate(
        substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
    )
    return concat_ws(
        "-",
        substring(digest, 1, 8),
        substring(digest, 9, 4),
        concat(lit("3"), substring(digest, 14, 3)),
        concat(variant, substring(digest, 18, 3)),
        substring(digest, 21, 12),
    )


def process_name() -> Column:
    """Build the process name for a scenario. The name does not include the subtype."""
    return concat(
        lit(TRANSPORT_PREFIX),
        lower("ship_type"),
        lit("; "),
        lower("fuel"),
        lit(" powered; "),
        "origin",
        lit(" to "),
        "destination",
    )


def reference_flow_name(name: Column | str) -> Column:
    """Truncate a process name at its last semicolon, keeping the service and dropping the route."""
    return regexp_replace(name, r";[^;]*+\z", "")
