"""Dictionary codes for the ICU tables, used as job defaults."""

from collections.abc import Mapping, Sequence

VitalItems = Mapping[str, Sequence[int]]

# Chart item ids for each vital sign. Temperature has both a Fahrenheit and a Celsius item.
VITAL_ITEMS: VitalItems = {
    "heart_rate": (220045,),
    "map": (220052,),
    "sbp": (220179,),
    "dbp": (220180,),
    "resp_rate": (220210,),
    "spo2": (220277,),
    "temperature": (223761, 223762),
}

# Extended item lists for dense grids. They pool arterial with cuff pressures, and measured rates
# with alarm limits (220046, 220047) and ventilator settings (224688).
POOLED_VITAL_ITEMS: VitalItems = {
    "heart_rate": (220045, 220046, 220047),
    "map": (220052, 220181, 225312),
    "sbp": (220179, 220050),
    "dbp": (220180, 220051),
    "resp_rate": (220210, 224688),
    "spo2": (220277, 220227),
    "temperature": (223761, 223762),
}

FAHRENHEIT_ITEM = 223761
CELSIUS_ITEM = 223762

# Organism code that the laboratory reports for a negative culture.
NO_GROWTH_ORGANISM = 90856

# The organ systems graded by the SOFA score.
ORGANS = ("respiration", "coagulation", "liver", "cardiovascular", "cns", "renal")

BLOOD_SPECIMENS = ("BLOOD CULTURE",)
SYSTEMIC_ROUTES = ("IV", "IM", "PO")

# Default dimension of the input note embeddings. Only streaming input needs it declared up front.
EMBEDDING_SIZE = 16
