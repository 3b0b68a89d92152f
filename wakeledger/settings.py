"""User-configurable settings, as frozen dataclasses that can be loaded from a TOML file."""

import tomllib
from dataclasses import dataclass, fields, is_dataclass

# The industry classification for sea freight in life-cycle libraries.
SEA_FREIGHT_CATEGORY = (
    "48-49: Transportation and Warehousing / "
    "4831: Deep Sea, Coastal, and Great Lakes Water Transportation"
)


@dataclass(frozen=True)
class Sailing:
    """Assumptions about how ships are operated. Speeds are in knots.

    The margins account for the extra propulsion power needed in wind and waves. ``anchorage_share``
    is the waiting time before berthing as a fraction of the passage time.
    """

    open_sea_margin: float = 1.15
    coastal_margin: float = 1.1
    anchorage_share: float = 0.065
    anchorage_speed: float = 0.0
    dest_maneuver_speed: float = 3.0
    origin_maneuver_speed: float = 5.5


@dataclass(frozen=True)
class SailingRanges:
    """Lower and upper bounds for each uncertain sailing assumption."""

    open_sea_margin: tuple[float, float] = (1.1, 1.15)
    coastal_margin: tuple[float, float] = (1.1, 1.15)
    anchorage_share: tuple[float, float] = (0.04, 0.09)
    dest_maneuver_speed: tuple[float, float] = (3.0, 8.0)
    origin_maneuver_speed: tuple[float, float] = (3.0, 8.0)


@dataclass(frozen=True)
class Corrections:
    """Corrections to the established method, disabled by default to keep releases comparable.

    count_scenarios_once: deduplicate scenarios so that their amounts are not double-counted.
    apply_low_load: main engines emit more per kWh while maneuvering and at anchor.
    species_inherit_zone: a species of a zone-specific parent, such as a metal in particulate
        matter, is counted only in its parent's zone, instead of once per parent in both zones.
    """

    count_scenarios_once: bool = False
    apply_low_load: bool = False
    species_inherit_zone: bool = False


@dataclass(frozen=True)
class Publishing:
    """Release metadata and output options.

    Quality scores range from 1 (best) to 5 (worst). ``compression`` is the Spark codec name used
    for bulk process document files and large CSV exports; ``none`` writes plain text. If
    ``bridges`` is set, the release also includes the bridge processes, so that every bridge flow
    in it has a producer.
    """

    year: int = 2023
    version: str = "01.00.000"
    location: str = "GLO"
    significant_figures: int = 4
    process_category: str = SEA_FREIGHT_CATEGORY
    flow_context: str = f"Technosphere Flows / {SEA_FREIGHT_CATEGORY}"
    process_scores: tuple[int, ...] = (4, 2)
    flow_scores: tuple[int, ...] = (2, 3, 2, 2, 1)
    compression: str = "gzip"
    bridges: bool = False


@dataclass(frozen=True)
class BridgeTexts:
    """Documentation templates for bridge processes, separate from those of transport processes.

    Supported placeholders: ``[FUEL]``; ``[OUTPUT]`` and ``[OUTPUT_UNIT]`` for the bridge flow;
    ``[INPUT]``, ``[INPUT_UNIT]`` and ``[INPUT_AMOUNT]`` for the library's product; and ``[YEAR]``.
    Placeholders without a value are left unchanged, and empty texts are omitted.
    """

    category: str = "Bridge Processes"
    description: str = "Supplies [OUTPUT], the flow for the fuel [FUEL], from [INPUT]."
    technology_description: str = (
        "One [OUTPUT_UNIT] is taken to be [INPUT_AMOUNT] [INPUT_UNIT] of the library's product."
        " Nothing else is used or emitted."
    )
    intended_application: str = ""
    use_advice: str = (
        "To model another supply of this fuel, change the input of this process only."
    )


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    ``fuel_pollutant`` names the factor that represents fuel consumption rather than an emission.
    ``ch4_weight`` and ``n2o_weight`` convert methane and nitrous oxide to CO2 equivalents.
    """

    sailing: Sailing = Sailing()
    ranges: SailingRanges = SailingRanges()
    corrections: Corrections = Corrections()
    publishing: Publishing = Publishing()
    bridge_texts: BridgeTexts = BridgeTexts()
    fuel_pollutant: str = "BSFC"
    ch4_weight: float = 28.0
    n2o_weight: float = 265.0

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse settings from TOML. Missing keys use defaults; unknown keys raise an error."""
        values = tomllib.loads(text)
        sections = {
            field.name: field.type for field in fields(cls) if is_dataclass(field.type)
        }
        for name, section_cls in sections.items():
            overrides = values.get(name, {})
            values[name] = section_cls(
                **{
                    key: tuple(v) if isinstance(v, list) else v
                    for key, v in overrides.items()
                }
            )
        return cls(**values)


DEFAULTS = Settings()
ALL_CORRECTIONS = tuple(field.name for field in fields(Corrections))
