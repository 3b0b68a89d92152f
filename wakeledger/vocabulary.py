"""Domain constants and key column definitions for the model."""

# Waters inside and outside an emission control area (ECA).
ECA, NON_ECA = ZONES = ("ECA", "nonECA")
TRANSIT, ANCHORAGE, MANEUVERING, PORT = LEGS = (
    "Transit",
    "Anchorage",
    "Maneuvering",
    "Port",
)
MAIN, AUXILIARY, BOILER = ENGINES = ("Main", "Auxiliary", "Boiler")
SERVICE_ENGINES = (AUXILIARY, BOILER)

# A factor is measured directly (primary) or derived as a fraction of another (secondary).
PRIMARY, SECONDARY = "primary", "secondary"

ELEMENTARY_FLOW = "ELEMENTARY_FLOW"
PRODUCT_FLOW = "PRODUCT_FLOW"
TONNE_KM = "t*km"

# Folder names in a life-cycle library, one per document type.
ENTITY_KINDS = ("processes", "flows", "sources", "actors", "dq_systems", "locations")

KM_PER_NAUTICAL_MILE = 1.852
SHORT_TONS_PER_KG = 0.00110231

ROUTE_KEY = ["destination", "origin"]
VESSEL_KEY = ["ship_type", "subtype"]
SCENARIO_KEY = [*ROUTE_KEY, "fuel", *VESSEL_KEY]
ENTITY_KEY = ["kind", "entity_id"]
EXPORT_KEY = [*ENTITY_KEY, "repo", "exported_at"]
