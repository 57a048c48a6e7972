"""Clinical code lists for the study, used by operators as arguments or defaults."""

from collections.abc import Mapping, Sequence

ItemMap = Mapping[str, Sequence[int]]
CodeRanges = Sequence[tuple[str, str]]

# The 13 model input features. Matrices, matrix files and saved weights all use this order.
FEATURES = (
    "bicarbonate",
    "bilirubin",
    "sodium",
    "body_temperature",
    "blood_pressure",
    "fio2",
    "pao2",
    "hr",
    "nitrogen",
    "potassium",
    "urine",
    "white_blood",
    "gcs",
)

# Item IDs for each feature in the chart, lab and output event tables.
CHART_ITEMS: ItemMap = {
    "hr": (211, 220045),
    "blood_pressure": (51, 442, 455, 6701, 220179, 220050),
    "body_temperature": (678, 223761, 676, 223762),
    "fio2": (223835, 3420, 3422, 190),
}
LAB_ITEMS: ItemMap = {
    "pao2": (50821, 50816),
    "nitrogen": (51006,),
    "white_blood": (51300, 51301),
    "bicarbonate": (50882,),
    "sodium": (950824, 50983),
    "potassium": (50822, 50971),
    "bilirubin": (50885,),
}
OUTPUT_ITEMS: ItemMap = {
    "urine": (
        40055,
        43175,
        40069,
        40094,
        40715,
        40473,
        40085,
        40057,
        40056,
        40405,
        40428,
        40086,
        40096,
        40651,
        226559,
        226560,
        226561,
        226584,
        226563,
        226564,
        226565,
        226567,
        226557,
        226558,
        227488,
        227489,
    ),
}

# Glasgow Coma Scale: item IDs for the three components, their normal scores, and the verbal
# response values indicating that the patient is intubated and cannot speak.
COMA_ITEMS: ItemMap = {
    "motor": (454, 223901),
    "verbal": (723, 223900),
    "eyes": (184, 220739),
}
COMA_NORMAL_SCORES = {"motor": 6.0, "verbal": 5.0, "eyes": 4.0}
INTUBATION_ENTRIES = {723: "1.0 ET/Trach", 223900: "No Response-ETT"}

# Inclusive ICD-9 code ranges for AIDS, hematologic malignancy and metastatic cancer.
COMORBIDITIES: Mapping[str, CodeRanges] = {
    "aids": (("042", "0449"),),
    "hem": (
        ("20000", "20238"),
        ("20240", "20248"),
        ("20250", "20382"),
        ("20400", "20522"),
        ("20580", "20702"),
        ("20720", "20892"),
        ("2386", "2386"),
        ("2733", "2733"),
    ),
    "mets": (
        ("1960", "1991"),
        ("20970", "20975"),
        ("20979", "20979"),
        ("78951", "78951"),
    ),
}

# Maps each indicator column to its admission class.
ADMISSION_FLAGS = {
    "ad_m": "Medical",
    "ad_u": "UnscheduledSurgical",
    "ad_s": "ScheduledSurgical",
}
