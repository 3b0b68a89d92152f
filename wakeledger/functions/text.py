"""String helpers for factor labels, ship types and vessel names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    translate,
    trim,
    when,
)

from wakeledger.vocabulary import ECA, NON_ECA


def zone_tag(label: Column) -> Column:
    """Extract the zone from a factor label like ``SO2 ECA``; empty if it applies to both zones."""
    return (
        when(label.contains(f" {ECA}"), ECA)
        .when(label.contains(NON_ECA), NON_ECA)
        .otherwise("")
    )


def strip_zone_tag(label: Column) -> Column:
    """Remove the zone tag from a factor label, leaving the pollutant name."""
    return trim(regexp_replace(label, f"{NON_ECA}|{ECA}", ""))


def context_path(zone: Column | str, leg: Column | str) -> Column:
    """Build the emission context in the ``<zone>/<leg>`` format used by the crosswalk."""
    return concat(zone, lit("/"), leg)


def below_top_category(category: Column) -> Column:
    """Drop the first segment of a category path. Returns null if it has only one segment."""
    return when(category.contains("/"), substr(category, instr(category, "/") + 1))


def slug(text: Column | str) -> Column:
    """An ASCII key for a name: ``Barge, Seagoing`` becomes ``barge_seagoing``."""
    return lower(regexp_replace(translate(text, ",", ""), "[^A-Za-z0-9]", "_"))


def title_case(text: Column | str) -> Column:
    """Capitalize each run of letters. ``initcap`` alone only splits words on spaces."""
    parts = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = transform(
        parts, lambda part: when(part.rlike(r"\A\p{L}"), initcap(part)).otherwise(part)
    )
    return array_join(capitalized, "")


def strip_trailing_space(text: Column | str) -> Column:
    """Remove all trailing Unicode whitespace, including line breaks."""
    return regexp_replace(text, r"(?U)\s+\z", "")


def plain_form(text: Column | str) -> Column:
    """Normalize to lowercase letters and digits so matches ignore case, spaces and punctuation."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]", "")


def normalize_cas_number(code: Column | str) -> Column:
    """Strip dashes and leading zeros from a CAS number. Returns null for any other code."""
    digits = regexp_extract(translate(code, "-", ""), r"\A0*([1-9]\d{4,})\z", 1)
    return when(digits != "", digits)
