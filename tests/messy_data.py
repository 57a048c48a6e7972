"""Generate a small hospital dataset with frequent nulls, ties, duplicates and boundary values.

All records are synthetic test data, including the deliberately corrupted values and lines.
"""

import csv
import io
import random
from datetime import timedelta
from math import inf, nan, prod

from tests.helpers import START, time_at
from wardflow.models.networks import RECURRENT
from wardflow.presets import CHART_ITEMS, COMA_ITEMS, FEATURES, LAB_ITEMS, OUTPUT_ITEMS

_SUBJECTS = [-3, 0, *range(1, 23), 2**40]
_UNKNOWN_SUBJECT = 999
_TEXTS = [
    *(
        None,
        "",
        " ",
        "0",
        "0.0",
        "-0.0",
        "ERROR",
        "NaN",
        "-5",
        "-5.0",
        "+7.25",
        ".5",
        "<0.1",
    ),
    *(
        "1,200",
        "1e-05",
        "120/80",
        " 88 ",
        "\t42",
        "7\n",
        "３７",
        "9" * 400,
        'said "9", twice',
    ),
    *(
        "a\r\nb 3",
        "back\\",
        "49.9",
        "50",
        "37",
        "98.6",
        "1.0 ET/Trach",
        "No Response-ETT",
    ),
]
_DIAGNOSES = [
    *(
        None,
        "",
        "042",
        " 042",
        "0449",
        "0450",
        "196",
        "1960",
        "199",
        "19910",
        "20238",
        "20239",
    ),
    *(
        "2023899",
        "2386",
        "23860",
        "2733",
        "20979",
        "78951",
        "v08",
        "V08",
        "50882",
        "ü1",
    ),
]
_LOGITS = [
    *(
        None,
        [],
        [1.0],
        [1.0, None],
        [nan, 0.0],
        [inf, None],
        [0.0, 1.0, 2.0],
        [-inf, -inf],
    ),
    *(
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, 1.0],
        [4000.0, -4000.0],
        [-4000.0, 4000.0],
        [0.5, 1.5],
    ),
]


def _item_codes(*item_maps) -> list[int]:
    return [code for items in item_maps for codes in items.values() for code in codes]


def _make_csv_lines(rng: random.Random, path: str, rows: list[dict]) -> list[tuple]:
    columns = rng.sample(list(rows[0]), len(rows[0]))
    lines = []
    for row in [{name: name.upper() for name in columns}, *rows]:
        fields = ["" if row[name] is None else str(row[name]) for name in columns]
        if lines and rng.random() < 0.3:
            corrupt_value = rng.choice(
                ["n/a", " 12 ", "\t1", "1.0", "3" * 12, "2203-02-30 00:00:00"]
            )
            fields[rng.randrange(len(fields))] = corrupt_value
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow(
            " ".join(f.splitlines()) for f in fields
        )
        lines.append(buffer.getvalue().rstrip("\r\n"))
    lines += ["", lines[0], lines[1], lines[2] + ",", "1,2"]
    return [(path, line_no, line) for line_no, line in enumerate(lines, 1)]


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    subject_ids = [*_SUBJECTS, _UNKNOWN_SUBJECT]

    def random_time():
        hours = choice(
            [-7, -6, -1, 0, 1, 2, 3, 8, 14, 47, 48, 49, 96, 102, rng.randrange(48)]
        )
        return (
            None
            if rng.random() < 0.05
            else time_at(hours, seconds=choice([-1, 0, 0, 0, 1]))
        )

    dob_at_min_age = START - timedelta(seconds=round(16 * 365.242 * 86400))
    birth_dates = [
        None,
        dob_at_min_age,
        dob_at_min_age + timedelta(seconds=1),
        START.replace(year=1903),
    ]
    birth_dates += [START.replace(year=year) for year in range(2120, 2180, 5)]
    patients = [
        {
            "subject_id": subject,
            "gender": choice([None, "F", " m"]),
            "dob": choice(birth_dates),
            "dod": random_time(),
            "expire_flag": i % 2,
        }
        for i, subject in enumerate(_SUBJECTS)
    ]
    admission_types = [None, "ELECTIVE", "ELECTIVE", "ELECTIVE ", "URGENT"]
    admissions = [
        (
            hadm_id,
            choice(subject_ids[:12]),
            time_at(choice([0, 0, 5, 900, -900])),
            choice(admission_types),
        )
        for hadm_id in range(40)
    ]
    stays = [
        {
            "icustay_id": stay_id,
            "subject_id": subject,
            "hadm_id": choice([None, *range(45)]),
            "intime": choice([None, time_at(1), time_at(900), *[time_at(0)] * 20]),
            "outtime": choice(
                [
                    None,
                    time_at(-5),
                    time_at(48, seconds=-1),
                    *[time_at(48), time_at(2000)] * 6,
                ]
            ),
        }
        for stay_id, subject in enumerate(
            [*subject_ids, *rng.choices(subject_ids, k=14)]
        )
    ]

    def make_events(count: int, items: list, first_id: int = 0) -> list[dict]:
        return [
            {
                "row_id": first_id + i,
                "subject_id": choice([stay["subject_id"]] * 9 + [choice(subject_ids)]),
                "hadm_id": stay["hadm_id"],
                "icustay_id": choice([stay["icustay_id"]] * 9 + [None]),
                "itemid": choice(items),
                "charttime": random_time(),
                "storetime": random_time(),
                "value": choice([choice(_TEXTS), str(rng.randrange(1, 120))]),
                "valueuom": choice([None, "°C"]),
                "valuenum": choice([None, nan, inf, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0]),
                "error": choice([None, None, 0, 0, 1, 2]),
            }
            for i, stay in enumerate(rng.choices([stays[3]] * 15 + stays[3:], k=count))
        ]

    chart_items = [None, 7, *_item_codes(CHART_ITEMS, COMA_ITEMS, COMA_ITEMS)]
    model_outputs = [
        (
            subject,
            run,
            epoch,
            choice(splits),
            choice([0, 1, 5, 2**20, 2**40]),
            choice(labels),
            logits,
        )
        for run, splits, labels in [
            ("a", ["train", "validation", "test", "Test"], [None, 0, 0, 1, 1, 2]),
            ("A ", ["train", "validation"], [0, 1]),
            ("one class", ["validation", "test"], [1]),
        ]
        for epoch in range(3)
        for subject in range(40)
        for logits in [choice([choice(_LOGITS), [rng.gauss(0, 2), rng.gauss(0, 2)]])]
    ]
    shapes = {
        **RECURRENT.shapes,
        "logistic.weight": (len(FEATURES),),
        "logistic.bias": (1,),
    }
    services = [None, "", "MED", "SURG", "cSurg "]
    return {
        "patients": patients,
        "admissions": admissions,
        "icustays": stays,
        "services": [
            (n, choice(range(5, 50)), random_time(), choice(services))
            for n in range(90)
        ],
        "diagnoses_icd": [
            (
                choice(subject_ids[2:]),
                choice(range(8, 45)),
                choice([None, 1, 2, 10]),
                choice(_DIAGNOSES),
            )
            for _ in range(150)
        ],
        "medications": [
            (
                choice(subject_ids[2:]),
                random_time(),
                choice([None, "", "042", "a", "A", "a "]),
            )
            for _ in range(80)
        ],
        "chartevents": make_events(2500, chart_items),
        # Bilirubin is never measured, so it has no mean for imputation.
        "labevents": make_events(600, [50824, *_item_codes(LAB_ITEMS)[:-1]]),
        "outputevents": make_events(200, [None, 7, *_item_codes(OUTPUT_ITEMS)]),
        "csv_lines": [
            *_make_csv_lines(
                rng, "in/a/CHARTEVENTS.csv", make_events(60, chart_items, first_id=2470)
            ),
            *_make_csv_lines(
                rng,
                "in/b/late-chartevents",
                make_events(60, chart_items, first_id=2480),
            ),
            *_make_csv_lines(
                rng, "in/no header/chartevents.csv", make_events(3, chart_items)
            )[1:],
            *_make_csv_lines(rng, "in/a/PATIENTS.csv", patients),
            *_make_csv_lines(rng, "in/a/icustays.csv", stays),
            *_make_csv_lines(rng, "in/`What?`.csv", patients),
        ],
        "model_outputs": model_outputs + rng.sample(model_outputs, 60),
        "model_weights": [
            (name, shape, [rng.randint(-32, 32) / 256 for _ in range(prod(shape))])
            for name, shape in shapes.items()
        ],
    }
