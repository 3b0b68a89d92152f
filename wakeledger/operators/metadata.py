"""Process attributes and the documentation templates rendered from them."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, create_map, lit, replace

from wakeledger.functions.numbers import format_decimal
from wakeledger.functions.text import slug, strip_trailing_space, title_case
from wakeledger.operators.scaling import join_small_lookup
from wakeledger.settings import Settings
from wakeledger.vocabulary import SCENARIO_KEY


class TextTemplates(NamedTuple):
    """Text and review template bodies keyed by field name, plus the ship descriptions."""

    text: dict[str, str | None]
    review: dict[str, str | None]
    ship_descriptions: DataFrame


def collect_document_fields(df: DataFrame) -> list[Row]:
    """Collect template rows to build the query plan. Each becomes a field of every document."""
    return sorted(df.collect(), key=lambda row: row.field_name)


def load_text_templates(templates: DataFrame) -> TextTemplates:
    """Load the text templates. Ship descriptions are right-trimmed for embedding in other texts."""
    groups = {"text": {}, "review": {}}
    for row in collect_document_fields(
        templates.filter(col("field_group").isin(*groups))
    ):
        groups[row.field_group][row.field_name] = row.body
    descriptions = templates.filter("field_group = 'ship_description'").select(
        col("field_name").alias("ship_slug"),
        strip_trailing_space("body").alias("ship_description"),
    )
    return TextTemplates(**groups, ship_descriptions=descriptions)


def with_exchange_counts(scenarios: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``n_exchanges``, the number of exchange rows that each scenario will have."""
    counts = rates.filter("is_reference").selectExpr("fuel", "n_slots AS n_exchanges")
    return join_small_lookup(scenarios, counts, ["fuel"], "left").fillna(
        {"n_exchanges": 1}
    )


def constant_attribute_exprs(over: str = "") -> list[str]:
    """Build SQL returning each attribute if constant across a process's scenarios, else null.

    The expressions are aggregates or, given an ``OVER`` clause, window functions. Vessel attributes
    are considered only for known vessels, in scenarios with exchanges besides the reference row.
    """
    attribute_exprs = {name: name for name in ("process_name", *SCENARIO_KEY)}
    for name in ("capacity_t", "utilization"):
        attribute_exprs[name] = f"if(known_vessel AND n_exchanges > 1, {name}, NULL)"
    return [
        f"if(min({expr}) {over} = max({expr}) {over}, min({expr}) {over}, NULL) AS {name}"
        for name, expr in attribute_exprs.items()
    ]


def _text_map(entries: Mapping[str, Column | str | None]) -> Column:
    map_args = (lit(item) for entry in entries.items() for item in entry)
    return create_map(*map_args).cast("map<string, string>")


def get_token_values(settings: Settings) -> dict[str, Column | str]:
    """Map each template token to a process attribute column or a constant string.

    Tokens are replaced in this order. The ship description comes first because it may contain
    nested tokens.
    """
    sailing = settings.sailing
    return {
        "[SHIP DESCRIPTION]": col("ship_description"),
        "[SHIP_TYPE]": title_case("ship_type"),
        "[FUEL]": col("fuel"),
        "[PORT]": col("origin"),
        "[DESTINATION]": col("destination"),
        "[Capacity (metric tons)]": format_decimal("capacity_t"),
        "[Subtype]": col("subtype"),
        "[Utilization]": format_decimal("utilization * 100"),
        "[ANCH_TIME]": f"{sailing.anchorage_share * 100:.12g}",
        "[ORIGIN_MANEUV_SPEED]": f"{sailing.origin_maneuver_speed:.12g}",
        "[DEST_MANEUV_SPEED]": f"{sailing.dest_maneuver_speed:.12g}",
        "[SM_COASTAL]": f"{sailing.coastal_margin:.12g}",
        "[SM_OPEN]": f"{sailing.open_sea_margin:.12g}",
        "[YEAR]": str(settings.publishing.year),
    }


def render_template(
    text: Column | str | None, values: Mapping[str, Column | str]
) -> Column | str | None:
    """Replace tokens in order. A string stays a string until a Column is substituted into it."""
    for token, value in values.items():
        if isinstance(text, Column) or (text and token in text):
            if isinstance(text, str) and isinstance(value, str):
                text = text.replace(token, value)
            else:
                text = replace(lit(text), lit(token), lit(value))
    return text


def with_rendered_texts(
    attributes: DataFrame, templates: TextTemplates, settings: Settings
) -> DataFrame:
    """Add ``texts``, a map from field name to rendered template body.

    Tokens with a null value are left in place for ``unresolved_tokens`` to detect.
    """
    values = get_token_values(settings)
    token_columns = {}
    for index, (token, value) in enumerate(values.items()):
        if isinstance(value, Column):
            token_columns[f"token_{index}"] = coalesce(value, lit(token))
            values[token] = col(f"token_{index}")
    texts = _text_map(
        {name: render_template(body, values) for name, body in templates.text.items()}
    )
    keyed_df = attributes.withColumn("ship_slug", slug("ship_type"))
    joined_df = join_small_lookup(
        keyed_df, templates.ship_descriptions, ["ship_slug"], "left"
    )
    return joined_df.withColumns(token_columns).select(
        *attributes.columns, texts.alias("texts")
    )
