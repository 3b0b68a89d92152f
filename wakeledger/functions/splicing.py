"""Patch references in a JSON process document, leaving all other characters unchanged."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")


def _parse_members(text: str, start: int) -> list[tuple[object, int, int]]:
    """Parse the JSON array or object at offset ``start`` into (value, start, end) tuples.

    For an object, keys and values alternate.
    """
    decoder = json.JSONDecoder(parse_int=str)
    members = []
    pos = start + 1
    while text[(pos := _SEPARATOR_PATTERN.match(text, pos).end())] not in "]}":
        value, end = decoder.raw_decode(text, pos)
        members.append((value, pos, end))
        pos = end
    return members


def _fields(text: str, start: int) -> dict[str, tuple[int, int]]:
    members = _parse_members(text, start)
    return {key[0]: value[1:] for key, value in zip(members[::2], members[1::2])}


def _compute_edit(text: str, start: int, repair: dict) -> tuple[int, int, str]:
    """Return the (start, end, replacement) edit that repairs the exchange at offset ``start``."""
    fields = _fields(text, start)
    if repair["repair"] == "flow":
        return *_fields(text, fields["flow"][0])["@id"], json.dumps(repair["new_id"])
    provider = {"@type": "Process", "@id": repair["new_id"], "name": repair["new_name"]}
    ref = json.dumps(
        {key: value for key, value in provider.items() if value is not None}
    )
    if "defaultProvider" in fields:
        return *fields["defaultProvider"], ref
    return start + 1, start + 1, f'"defaultProvider": {ref}, '


def _apply_repairs(text: str, repairs: list[dict]) -> str:
    exchanges = _parse_members(text, _fields(text, text.index("{"))["exchanges"][0])
    applicable = (repair for repair in repairs if repair["new_id"] is not None)
    edits = sorted(
        _compute_edit(text, exchanges[repair["place"]][1], repair)
        for repair in applicable
    )
    parts, pos = [], 0
    for start, end, replacement in edits:
        parts += [text[pos:start], replacement]
        pos = end
    return "".join(parts) + text[pos:]


def patch_references(doc_json: str, repairs: str) -> Column:
    """Apply a list of repairs to a JSON document.

    Each repair gives the 0-based index of an exchange (``place``) and a ``new_id``. If its
    ``repair`` field is ``flow``, only the flow id is replaced. Otherwise the default provider is
    set to ``new_id`` and ``new_name``.
    """

    def splice(texts: pa.Array, repair_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_apply_repairs, texts.to_pylist(), repair_lists.to_pylist()),
            pa.string(),
        )

    return arrow_udf(splice, "string")(doc_json, repairs)
