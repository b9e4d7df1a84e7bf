"""Small synthetic data lakes for tests. Malformed fields are intentional."""

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hangarcast.domain import CLASSES, FEATURES
from hangarcast.sources.schemas import LAKE_SCHEMAS

AIRCRAFT = "XY-ABC"
DAY = date(2024, 1, 10)
ARRIVAL_TIME = datetime(2024, 2, 1)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(LAKE_SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_lake(lake_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in (dict.fromkeys(LAKE_SCHEMAS, []) | tables).items():
        write_rows(lake_dir / f"{name}.parquet", name, rows)
    return str(lake_dir)


def file_name(day=DAY, aircraft=AIRCRAFT, flight=1):
    return f"{day:%d%m%y}-AAA-BBB-{flight:04}-{aircraft}.csv"


def usage_row(
    day=DAY, aircraft=AIRCRAFT, hours=1.0, cycles="1", delay="0", loaded_at=ARRIVAL_TIME
):
    cycles, delay = (
        None if text is None else Decimal(text) for text in (cycles, delay)
    )
    return aircraft, day, hours, cycles, delay, 0, loaded_at


def reading_row(name, number, day=DAY, value=60, landed_at=ARRIVAL_TIME):
    return name, number, f"{day} 10:00:00.000", "channel", str(value), landed_at


def flight_rows(values, day=DAY, aircraft=AIRCRAFT, number=1):
    name = file_name(day, aircraft, number)
    return [
        reading_row(name, position, day, value)
        for position, value in enumerate(values, 1)
    ]


def event_row(
    number,
    start,
    aircraft=AIRCRAFT,
    subsystem="3453",
    kind="Delay",
    recorded_at=ARRIVAL_TIME,
):
    return number, aircraft, start, subsystem, kind, recorded_at


def request(
    number,
    date_text=f"{DAY:%d-%m-%y}",
    aircraft=AIRCRAFT,
    model=None,
    asked_at=ARRIVAL_TIME,
):
    return number, aircraft, date_text, model, asked_at


def decision_stump_rows(name="model", threshold=60.0):
    """Return the node rows of a decision stump that predicts Maintenance above a sensor threshold."""
    return [
        (name, 1, "sensoravg", threshold, 10, 10),
        (name, 2, None, None, 1, 9),
        (name, 3, None, None, 9, 1),
    ]


_FLEET = ["XY-ABC", "XY-DEF", "QQ-AAA", "xy-abc", "ALL", "", "ÄÖ-\U0001f6eb�Z"]
_FIRST_DAY = date(2024, 1, 24)
_N_DAYS = 50
_EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "ERR",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "61,2",
        "1f",
        "1d",
        "0x1p3",
    ),
    *("\t5", "5\r", "1_0", "６０", "+", ".", "e5", "1e", "1 2", "--1", "1.2.3"),
    *(
        " 61.5 ",
        "+7",
        "-0",
        "0",
        ".5",
        "5.",
        "6.1E1",
        "-2.9",
        "2147483647.9",
        "2147483648",
    ),
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "n/a",
        "2024-02-30 10:00:00",
        "2024-02-03T10:00:00",
        "2024-02-03 24:00:00",
    ),
    *(
        "2024-02-03 10:00:60",
        "2024-02-03 10:00",
        " 2024-02-03 10:00:00",
        "2024-2-3 10:00:00.000",
    ),
    *(
        "0000-01-01 10:00:00",
        "２０２４-02-03 10:00:00",
        "2023-02-29 00:00:00",
        "2024-02-03",
    ),
    *("2024-02-29 23:59:59+05:00", "2024-03-10 02:30:00junk", "1970-01-01 00:00:00"),
]
_EDGE_CASE_REQUEST_DATES = [
    *(
        None,
        "",
        "31-02-24",
        "1-2-24",
        "05-01-2024",
        " 05-02-24",
        "05-02-24\n",
        "００-01-24",
    ),
    *(
        "05/02/24",
        "00-01-24",
        "29-02-00",
        "01-01-75",
        "01-01-68",
        "01-01-69",
        "01-01-70",
    ),
]
_HEADERS = [
    *["date;series;value"] * 6,
    *("value;date", "SERIES;Date;VALUE;status", "date;value;value;date"),
    *("date;reading", "time;value", " date;value"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables with far more nulls, duplicates, ties and malformed fields than real data."""
    rng = _RandomDataGenerator(seed)
    flights = _generate_edge_case_flights(rng)
    tables = {
        "aircraft_utilization": rng.with_copies(_generate_edge_case_usage(rng)),
        "sensor_readings": [
            (name, line_number, time_text, "channel", value, rng.arrival(day))
            for name, (day, readings) in flights.items()
            if rng.random() < 0.8
            for line_number, (time_text, value) in enumerate(readings, 1)
        ],
        "sensor_files": rng.with_copies(_generate_edge_case_deliveries(rng, flights)),
        "maintenance_events": rng.with_copies(_generate_edge_case_events(rng)),
        "prediction_requests": rng.with_copies(_generate_edge_case_requests(rng)),
        "training_matrix": _generate_edge_case_text_matrix(rng),
        "model_nodes": _generate_edge_case_models(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def generate_degradation_tables(seed: int = 2) -> dict[str, list[tuple]]:
    """Generate noisy fleet data with a learnable signal: sensor values rise until the part fails."""
    rng = _RandomDataGenerator(seed)
    usage = []
    readings = []
    events = []
    requests = []
    text_matrix = []
    for aircraft in (f"WE-AR{letter}" for letter in "ABCDEFGHIJKLMNOPQRSTUVWX"):
        days_to_failure = rng.randrange(40)
        for day in (_FIRST_DAY + timedelta(days=offset) for offset in range(-45, 60)):
            row_id = len(usage)
            hours = rng.mostly(rng.randrange(1, 40) / 4, [None, math.nan], 0.03)
            sensor_value = round(60 + max(0, 12 - days_to_failure) + rng.gauss(0, 2), 2)
            values = [
                rng.mostly(str(sensor_value), _EDGE_CASE_NUMBERS, 0.03)
                for _ in range(2)
            ]
            label = rng.mostly(
                CLASSES[days_to_failure <= 7], [None, "maintenance"], 0.02
            )
            usage.append(
                usage_row(day, aircraft, hours, delay=rng.choice(["0", "2.9", "15"]))
            )
            readings += flight_rows(values, day, aircraft)
            date_text = rng.mostly(f"{day:%d-%m-%y}", _EDGE_CASE_REQUEST_DATES)
            requests.append(request(row_id, date_text, aircraft))
            text_matrix.append((row_id, str(hours), "1", "0", values[0], label))
            if days_to_failure == 0:
                events.append(
                    event_row(row_id, datetime.combine(day, time.max), aircraft)
                )
                days_to_failure = rng.randrange(15, 45)
            days_to_failure -= 1
    return {
        "aircraft_utilization": rng.with_copies(usage),
        "sensor_readings": readings,
        "maintenance_events": rng.with_copies(events),
        "prediction_requests": rng.with_copies(requests),
        "training_matrix": text_matrix,
        "model_nodes": decision_stump_rows(),
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def day(self):
        return _FIRST_DAY + timedelta(days=self.randrange(_N_DAYS))

    def aircraft(self):
        return self.mostly(
            self.choice(_FLEET), [None, "XY-ABC ", "XY-ABC\n", "ZZ-ZZZ"], 0.08
        )

    def arrival(self, day):
        return datetime.combine(
            day + timedelta(days=self.choice([-1, 0, 1, 1, 9, 30])), time.min
        )

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)


def _generate_edge_case_usage(rng):
    return [
        usage_row(
            rng.mostly(day, [None, date(1970, 1, 1)], 0.03),
            rng.aircraft(),
            rng.mostly(
                rng.randrange(12) / 4, [None, math.nan, math.inf, -math.inf, -0.0, -9.0]
            ),
            rng.mostly(str(rng.randrange(3)), [None, "2.9", "-0.5"]),
            rng.mostly(str(rng.randrange(4) * 5), [None, "2.9", "-2.9", "99999999.99"]),
            rng.arrival(day),
        )
        for day in (rng.day() for _ in range(800))
    ]


def _generate_edge_case_flights(rng):
    flights = {}
    for flight_number in range(600):
        day, aircraft = rng.day(), rng.choice(_FLEET)
        name = file_name(day, aircraft, flight_number).removesuffix(
            ".csv" if len(aircraft) < 6 else ""
        )
        bad_dates = ["300224", "0102xx", "０１0224", "010170", f"{rng.day():%d%m%y}"]
        name = rng.mostly(
            name, [name[1:], name[:19], *(prefix + name[6:] for prefix in bad_dates)]
        )
        timestamp = datetime.combine(day, time(rng.choice([1, 12, 23]), 40))
        readings = []
        for _ in range(rng.choice([1, 2, 5, 12])):
            value = rng.mostly(
                rng.choice(["58", "58.0", "60.5", "64", "71.25"]), _EDGE_CASE_NUMBERS
            )
            readings.append(
                (rng.mostly(f"{timestamp}.5", _EDGE_CASE_TIMESTAMPS), value)
            )
            timestamp += timedelta(
                seconds=rng.choice([600, 600, 900, 901, 0, -1, -7200])
            )
        flights[name] = day, readings
    return flights


def _generate_edge_case_deliveries(rng, flights):
    deliveries = {}
    for name, (day, readings) in rng.choices(list(flights.items()), k=450):
        header = rng.choice(_HEADERS)
        rows = [header]
        for time_text, value in readings[: rng.choice([0, 1, 3, 20, 20, 20])]:
            fields = {
                "date": time_text,
                "time": time_text,
                "value": value,
                "reading": value,
            }
            row = ";".join(
                fields.pop(column.lower(), "9") or "" for column in header.split(";")
            )
            rows.append(
                rng.mostly(row, ["", " ", ";", row[:22], row + ";more", row + "\r"])
            )
        newline = rng.choice(["\n", "\r\n"])
        text = (
            rng.choice(["", "", newline])
            + newline.join(rows)
            + rng.choice(["", newline, "\r"])
        )
        deliveries[name, rng.arrival(day)] = rng.mostly(
            text, [None, "", "\r\n\n"], 0.06
        )
    return [(*key, text) for key, text in deliveries.items()]


def _generate_edge_case_events(rng):
    return [
        event_row(
            event_id,
            rng.mostly(
                datetime.combine(day, rng.choice([time.min, time.max])), [None], 0.05
            ),
            rng.choice([rng.aircraft(), rng.aircraft(), AIRCRAFT]),
            rng.mostly("3453", [None, "03453", "3453 ", "7100", "7100"], 0.4),
            rng.mostly(
                rng.choice(["AircraftOnGround", "Delay", "Safety"]),
                [None, "delay", "Revision"],
            ),
            rng.arrival(day),
        )
        for event_id, day in enumerate(rng.day() for _ in range(110))
    ]


def _generate_edge_case_requests(rng):
    models = [
        "model",
        "Model",
        "",
        "deep",
        "lone",
        "tied",
        "broken",
        "rootless",
        "retired",
    ]
    return [
        request(
            request_id,
            rng.mostly(f"{day:%d-%m-%y}", _EDGE_CASE_REQUEST_DATES),
            rng.aircraft(),
            rng.mostly(None, models, 0.6),
            rng.arrival(day),
        )
        for request_id, day in enumerate(rng.day() for _ in range(400))
    ]


def _generate_edge_case_text_matrix(rng):
    rows = []
    for index in range(400):
        sensor_value = rng.randrange(220, 280) / 4
        label = (
            "Maintenance" if sensor_value + rng.gauss(0, 3) > 65 else "NonMaintenance"
        )
        values = (
            rng.randrange(24) / 4,
            rng.randrange(4),
            rng.choice([0, 0, 0, 7, 30]),
            sensor_value,
        )
        texts = (
            rng.mostly(str(value), [*_EDGE_CASE_NUMBERS, "5\n", '"5"'], 0.08)
            for value in values
        )
        label = rng.mostly(label, [None, "maintenance", "Maintenance ", "label"], 0.05)
        rows.append((index * 7 - 50, *texts, label))
    return rows


def _generate_edge_case_models(rng):
    thresholds = {"fh": [1.0, 2.5, 4.0], "fc": [0.0, 1.0, 2.5], "dm": [0.0, 7.0, 20.0]}
    thresholds["sensoravg"] = [57.137, 60.913, 63.171, 66.093]

    def build_tree(name, number, depth):
        counts = rng.choice([(7, 13), (14, 26), (5, 5), (0, 0), (9, 1), (3, 2), (0, 4)])
        if depth == 0 or (number > 3 and rng.random() < 0.2):
            return [(name, number, None, None, *counts)]
        feature = rng.choice(FEATURES)
        descendants = build_tree(name, 2 * number, depth - 1) + build_tree(
            name, 2 * number + 1, depth - 1
        )
        return [
            (name, number, feature, rng.choice(thresholds[feature]), *counts),
            *descendants,
        ]

    return [
        *build_tree("model", 1, 4),
        *build_tree("deep", 1, 7),
        *build_tree("", 1, 2),
        ("lone", 1, "fh", 1.0, 3, 1),
        ("lone", 0, "fh", 1.0, 3, 1),
        ("lone", -1, "fh", 1.0, 3, 1),
        ("tied", 1, "fc", math.inf, 4, 4),
        ("tied", 2, None, None, 2, 2),
        ("tied", 3, None, None, 2, 2),
        ("broken", 1, "dm", 0.0, 8, 9),
        ("broken", 2, "FH", 1.0, 2, 7),
        ("broken", 3, "fh", 1.0, 6, 2),
        ("broken", 4, None, None, 2, 0),
        ("broken", 5, None, None, 0, 7),
        ("broken", 6, None, None, 1, 2),
        ("broken", 2**63 - 1, "fh", 1.0, 1, 2),
        ("rootless", 2, None, None, 1, 0),
    ]
