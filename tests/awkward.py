"""Small test tables with a high density of edge cases. All records and texts are synthetic.

Timestamps lie on a coarse grid, with optional jitter of a microsecond to a second, so that window
boundaries are hit exactly and ties are common. The dates span a daylight saving transition and the
Unix epoch. The data is skewed: one stay and its patient account for about a third of all rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from onsetflow.codes import EMBEDDING_SIZE, ORGANS, POOLED_VITAL_ITEMS
from tests.support import write_tables

_BASE_TIMES = (datetime(2024, 3, 7), datetime(2024, 3, 7), datetime(1969, 12, 29))
_JITTER = [
    timedelta(microseconds=us) for us in (0, 0, 0, 0, 0, 1, -1, 500_000, -1_000_000)
]
_PATIENT_BY_STAY = {stay_id: stay_id // 2 - 2 for stay_id in range(-1, 24)}
_UNKNOWN_STAY, _HOT_STAY = 23, 4

_DRUGS = (
    "Vancomycin",
    " vancomycin ",
    "CÉFÉPIME",
    "céfépime",
    'Pip, "tazo"\r\n4 g',
    "",
)
_ROUTES = ("IV", " iv ", "Po", "IM", "TP", "IV\t", "", None)
_SPECIMENS = ("BLOOD CULTURE", " blood culture", "URINE", "", " ", None)
_ORGANISMS = (
    (80002, "A"),
    (90856, "NEGATIVE"),
    (80002, ""),
    (80002, " "),
    (None, "A"),
    (1, None),
)
_TEXT_PARTS = (
    "FINDINGS: new opacity. 3.5 cm!\tWhy?\r\n. . new opacity.",
    "FINDINGS:",
    "HOSPITAL COURSE  :  fever: high, Œdème étendu \t",
    " IMPRESSION: indented",
    "Impression: lower case",
    "A:B: fever high\r",
    "no new opacity\rNOTE: after a lone return",
    "肺炎 x2y 😀 new opacity ",
    "",
)
_VOCABULARY = ("new", "opacity", "fever", "œdème", "肺炎", "High", " no")
_ID_FORMATS = (
    "{}",
    "{}",
    " {} ",
    "+{}",
    "00{}",
    "{}.0",
    "{}e0",
    "{}\n",
    "\t{}",
    '"{}"',
    "１{}",
)
_BAD_IDS = (
    "",
    None,
    "stay_id",
    "9223372036854775808",
    "-9223372036854775808",
    "1,5",
    "+",
)
_TIME_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    " %Y-%m-%dT%H:%M:%S.%f UTC ",
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M",
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "2023-02-29",
    "2024-02-29 23:59:59.5",
    "0000-01-01",
    "2024-03-10 02:30:00",
    "2024-03-10 24:00:00",
    "2024-03-10 01:00:60",
    "2024-03-10 01:00:00.1234567",
    "2024-03-10 UTC",
    "2024-03-10t01:00:00",
    "see\nthe chart",
)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> Path:
    return write_tables(output_dir, **_EdgeCaseGenerator(seed).tables())


class _EdgeCaseGenerator(random.Random):
    def stay(self) -> int:
        return (
            _HOT_STAY if self.random() < 1 / 3 else self.choice(list(_PATIENT_BY_STAY))
        )

    def time(self, stay_id: int, step_minutes: int) -> datetime:
        """Return a random timestamp in a six-day range, near a multiple of ``step_minutes``."""
        offset = timedelta(
            minutes=step_minutes * self.randrange(6 * 24 * 60 // step_minutes)
        )
        return (
            _BASE_TIMES[_PATIENT_BY_STAY[stay_id] % len(_BASE_TIMES)]
            + offset
            + self.choice(_JITTER)
        )

    def later(self, time: datetime, *hours: int) -> datetime | None:
        return self.maybe(
            time + timedelta(hours=self.choice(hours)) + self.choice(_JITTER)
        )

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random() < null_rate else value

    def repeated(self, records: list[dict]) -> list[dict]:
        records = records + self.choices(records, k=len(records) // 8)
        self.shuffle(records)
        return records

    def tables(self) -> dict[str, list[dict]]:
        def generate(factory, count: int) -> list[dict]:
            return [factory(index, self.stay()) for index in range(count)]

        scores = {
            (r["stay_id"], r["starttime"], r["endtime"]): r
            for r in generate(self.score, 330)
        }
        return {
            "icustays": [
                self.icu_stay(stay_id)
                for stay_id in _PATIENT_BY_STAY
                if stay_id != _UNKNOWN_STAY
            ],
            "antibiotic": self.repeated(generate(self.order, 170)),
            "microbiologyevents": self.repeated(sum(generate(self.specimen, 80), [])),
            "sofa": list(scores.values()),
            "chartevents": self.repeated(sum(generate(self.burst, 1500), [])),
            "cohort": self.repeated(generate(self.onset, 36)),
            "cohort_csv": generate(self.csv_line, 150),
            "notes": generate(self.note, 500),
            "prediction_points": generate(self.point, 500),
            "risk_scores": self.repeated(sum(generate(self.predictions, 260), [])),
            "word_vectors": [
                {"word": word, "vector": [len(word), -1.5, index]}
                for index, word in enumerate(_VOCABULARY)
            ],
            "signal_specs": [
                _make_signal_record("sbp", [220050], [220179, 220179], 0, 300),
                _make_signal_record("map", [220052, 225312], [220181, 225312], 37, 100),
                _make_signal_record("Map", [220052], [], 0, 250),
                _make_signal_record("rate", [], [220045], 0, 300),
                _make_signal_record("none", [], [], 0, 1),
            ],
            "risk_weights": [
                _make_weight_record("heart rate", 220045, 0.6, 80, 10),
                _make_weight_record("Map.`x`", 220052, -0.6, 80, 10),
                _make_weight_record("résp", 220210, 0.3, 18, 4),
                _make_weight_record("unused", 220277, 0.0, 97, 2),
                _make_weight_record("absent", -5, 1.0, 0, 1),
            ],
        }

    def icu_stay(self, stay_id: int) -> dict:
        intime = self.time(stay_id, 720) - timedelta(days=2)
        return {
            "stay_id": stay_id,
            "subject_id": _PATIENT_BY_STAY[stay_id],
            "hadm_id": stay_id // 3,
            "careunit": self.choice(["MICU", "micu", "unknown", "all", None]),
            "intime": intime,
            "outtime": self.later(intime, 24, 96),
        }

    def order(self, _: int, stay_id: int) -> dict:
        start = self.time(stay_id, 720)
        return {
            "subject_id": _PATIENT_BY_STAY[self.choice([stay_id] * 9 + [self.stay()])],
            "hadm_id": self.randrange(2),
            "stay_id": self.maybe(stay_id),
            "antibiotic": self.choice(_DRUGS),
            "route": self.choice(_ROUTES),
            "starttime": self.maybe(start),
            "stoptime": self.later(start, -12, 0, 12, 36),
        }

    def specimen(self, specimen_id: int, stay_id: int) -> list[dict]:
        collected_at = self.time(stay_id, 720)
        base_record = {
            "subject_id": _PATIENT_BY_STAY[stay_id],
            "hadm_id": self.maybe(1),
            "chartdate": datetime.combine(collected_at, datetime.min.time()),
            "charttime": self.maybe(collected_at, 0.3),
            "spec_type_desc": self.choice(_SPECIMENS),
        }
        conflicting_fields = [
            {"subject_id": _PATIENT_BY_STAY[self.stay()]},
            {"chartdate": base_record["chartdate"] + timedelta(days=2, hours=5)},
            {"charttime": self.time(stay_id, 720)},
            {"spec_type_desc": self.choice(_SPECIMENS)},
        ]
        return [
            {
                "micro_specimen_id": specimen_id,
                **base_record,
                **(self.choice(conflicting_fields) if self.random() < 0.25 else {}),
                "org_itemid": code,
                "org_name": name,
                "storetime": self.later(base_record["chartdate"], 12, 48, 96),
            }
            for code, name in self.sample(_ORGANISMS, self.randint(1, 3))
        ]

    def score(self, _: int, stay_id: int) -> dict:
        start = self.time(stay_id, 360)
        subscores = {
            f"{organ}_24hours": self.choice([0] * 8 + [1, 2, None]) for organ in ORGANS
        }
        total = sum(filter(None, subscores.values())) + (self.random() < 0.05)
        return {
            "stay_id": stay_id,
            "starttime": start,
            "endtime": start + timedelta(hours=self.choice([6, 6, 6, 12, 30, 0, -6])),
            "sofa_24hours": self.maybe(total),
            **subscores,
        }

    def burst(self, _: int, stay_id: int) -> list[dict]:
        start = self.time(stay_id, 60)
        items = [item for codes in POOLED_VITAL_ITEMS.values() for item in codes] + [
            910000
        ]
        items = self.sample(items, 3) + [220052, 220210]
        values = (
            0,
            -3,
            25,
            37.1,
            45,
            70,
            77,
            80,
            84,
            90,
            98.6,
            113,
            250,
            300,
            301,
            9999,
        )
        offsets = (0, 0, 0, 0.7, 30, 59.9, 600, 900, 1500, 3000)
        times = [start + timedelta(seconds=self.choice(offsets)) for _ in range(8)]
        return [
            {
                "stay_id": stay_id,
                "charttime": time,
                "itemid": self.choice(items),
                "valuenum": self.maybe(self.choice(values)),
                "storetime": self.later(time, -1, 0, 0, 1, 2, 13, 50),
            }
            for time in times
        ]

    def onset(self, _: int, stay_id: int) -> dict:
        onset = self.time(stay_id, self.choice([60, 60, 7]))
        cohort_stay_id = self.choice([stay_id] * 9 + [99])
        return {"stay_id": self.maybe(cohort_stay_id), "sofa_time": self.maybe(onset)}

    def csv_line(self, line_id: int, stay_id: int) -> dict:
        raw_stay_id = self.choice(_ID_FORMATS).format(stay_id)
        onset = self.time(stay_id, 60).strftime(self.choice(_TIME_FORMATS))
        return {
            "line_id": line_id,
            "stay_id": _BAD_IDS[line_id] if line_id < len(_BAD_IDS) else raw_stay_id,
            "sofa_time": (
                _EDGE_CASE_TIMESTAMPS[line_id // 5 % len(_EDGE_CASE_TIMESTAMPS)]
                if line_id % 5 == 0
                else onset
            ),
        }

    def note(self, note_id: int, stay_id: int) -> dict:
        time = self.time(stay_id, 60)
        saliences = (
            0.0,
            -0.0,
            1.5,
            127.5,
            128.5,
            -127.5,
            -128.5,
            900,
            -900,
            -901,
            1e300,
            -1e300,
        )
        return {
            "note_id": note_id,
            "stay_id": self.maybe(stay_id),
            "note_type": "radiology",
            "charttime": time,
            "storetime": self.later(time, 0, 30),
            "text": "\n".join(self.choices(_TEXT_PARTS, k=self.randrange(5))),
            "embedding": self.maybe([self.gauss(0, 1) for _ in range(EMBEDDING_SIZE)]),
            "salience": self.maybe(self.choice(saliences)),
        }

    def point(self, point_id: int, stay_id: int) -> dict:
        time = self.time(stay_id, 60)
        return {
            "point_id": point_id,
            "subject_id": _PATIENT_BY_STAY[stay_id],
            "stay_id": stay_id,
            "t": time,
        }

    def predictions(self, _: int, stay_id: int) -> list[dict]:
        time = self.time(stay_id, 120)
        labels_by_target = {"onset_4h": (0, 0, 1), "Onset_4h": (0,), "culture": (1,)}
        return [
            {
                "stay_id": stay_id,
                "t": time,
                "target": target,
                "variant": variant,
                "score": self.maybe(
                    self.choice([0, 0.1, 0.3, 0.5, 0.7, 1, self.random() ** 4])
                ),
                "label": self.maybe(self.choice(labels)),
            }
            for target, labels in labels_by_target.items()
            for variant in self.sample(["full", "full", "vitals", "Full"], 3)
        ]


def _make_signal_record(
    name: str,
    arterial_items: list[int],
    cuff_items: list[int],
    min_value: float,
    max_value: float,
) -> dict:
    return {
        "signal_name": name,
        "arterial_items": arterial_items,
        "cuff_items": cuff_items,
        "min_value": min_value,
        "max_value": max_value,
    }


def _make_weight_record(
    vital: str, item_id: int, weight: float, center: float, spread: float
) -> dict:
    return {
        "vital": vital,
        "itemid": item_id,
        "weight": weight,
        "center": center,
        "spread": spread,
    }
