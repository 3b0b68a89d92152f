"""Lookups for the units and flow properties that exist in the target database before an import."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wakeledger.functions.units import FlowProperty, Properties
from wakeledger.operators.ranking import top_k_per_group
from wakeledger.operators.scaling import join_small_lookup


def build_unit_lookup(units: DataFrame) -> DataFrame:
    """Build a lookup keyed by ``unit`` name or synonym, preferring names, then the lowest id."""
    aliases = units.selectExpr(
        "*", "explode(array(name) || nvl(synonyms, array())) AS unit"
    )
    order_by = [col("unit") != col("name"), "unit_id"]
    return top_k_per_group(
        aliases.dropna(subset="unit"), ["unit"], order_by, 1, "choice"
    ).selectExpr(
        "unit",
        "unit_id",
        "name AS unit_name",
        "factor AS unit_factor",
        "property_id",
        "property_name",
    )


def get_flow_properties(
    unit_lookup: DataFrame, required_units: DataFrame
) -> Properties:
    """Return the flow property of each required unit that exists in the target database."""
    matched_rows = join_small_lookup(
        required_units.distinct(), unit_lookup, ["unit"]
    ).collect()
    return {
        row.unit: FlowProperty(row.property_id, row.property_name)
        for row in matched_rows
    }


def with_unit_refs(df: DataFrame, unit_lookup: DataFrame) -> DataFrame:
    """Resolve each row's ``unit`` and add the ``unit_ref`` and ``flow_property`` references.

    An unmatched unit is referenced by name only and has a null flow property.
    """
    unit_sql = (
        "named_struct('@type', 'Unit', '@id', unit_id, 'name', nvl(unit_name, unit))"
    )
    property_sql = "named_struct('@type', 'FlowProperty', '@id', property_id, 'name', property_name)"
    return join_small_lookup(df, unit_lookup, ["unit"], "left").select(
        *df.columns,
        expr(f"if(unit IS NULL, NULL, {unit_sql}) AS unit_ref"),
        expr(f"if(unit_id IS NULL, NULL, {property_sql}) AS flow_property"),
    )
