"""Sea-freight emission inventories and life-cycle datasets on Apache Spark."""

from wakeledger.plans.model import Model
from wakeledger.settings import (
    BridgeTexts,
    Corrections,
    Publishing,
    Sailing,
    SailingRanges,
    Settings,
)
from wakeledger.sources.inputs import Inputs
from wakeledger.sources.worksheets import read_worksheets

__all__ = [
    "BridgeTexts",
    "Corrections",
    "Inputs",
    "Model",
    "Publishing",
    "Sailing",
    "SailingRanges",
    "Settings",
    "read_worksheets",
]
