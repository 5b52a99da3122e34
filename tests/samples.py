"""Small test datasets. All data, including the malformed payloads, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.schemas import MESSAGE_SCHEMA, READING_SCHEMA, STORED_SCHEMA, to_ddl

START = datetime(2026, 9, 15)

LEGACY_READING_SCHEMA = {**READING_SCHEMA, "sensor_id": "bigint"} | dict.fromkeys(
    ("temperature", "humidity"), "decimal(7,2)"
)
LEGACY_AVERAGE_SCHEMA = dict(
    zip(
        ("sensor_id", "window_start", "avg_temp", "avg_humidity", "avg_co2"),
        LEGACY_READING_SCHEMA.values(),
    )
)
LEGACY_ALERT_SCHEMA = {
    "sensor_id": "bigint",
    "timestamp": "timestamp_ntz",
    "error_type": "string",
    "problem_message": "string",
}
TABLE_SCHEMAS = {
    "sensor_raw": MESSAGE_SCHEMA,
    "sensor_cleaned": MESSAGE_SCHEMA,
    "readings": STORED_SCHEMA,
    "logger_rows": dict.fromkeys(
        ("sensor_id", "timestamp", "temperature", "humidity", "remark"), "string"
    ),
    "legacy_readings": LEGACY_READING_SCHEMA,
    "legacy_averages": LEGACY_AVERAGE_SCHEMA,
    "legacy_alerts": LEGACY_ALERT_SCHEMA,
    "sensor_register": dict.fromkeys(("sensor_id", "room_id", "building_id"), "bigint"),
}

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    "ready",
    "{}",
    '[{"sensor_id": 1}]',
    '{"sensor_id": 1, "ti',
]
EDGE_CASE_FIELDS = [
    {"sensor_id": "007"},
    {"sensor_id": " 3 "},
    {"sensor_id": 2.0},
    {"sensor_id": 2**31},
    {"sensor_id": None, "co2": 1},
    {"timestamp": "2026-09-15T02:00:00+02:00"},
    {"timestamp": "2026-09-15T00:00:00.000999"},
    {"timestamp": "2026-02-30T00:00:00"},
    {"timestamp": "2026-09-15T24:00:00"},
    {"timestamp": "2026-09-15 01:02:03.45"},
    {"timestamp": "2026-09-15 01:02:03", "humidity": 101},
    {"timestamp": 1789430400},
    {"timestamp": "1789430400123"},
    {"timestamp": 178943040},
    {"temperature": "NaN"},
    {"temperature": "21F"},
    {"temperature": {"celsius": 21}},
    {"humidity": False, "co2": [500]},
    {"co2": 612.5},
    {"Co2": 500, "note": 'says "hi" \\', "place": "会議室"},
]


def at(**offset):
    return START + timedelta(**offset)


def make_arrow_table(rows, fields):
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(fields)))
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema)


def make_df(spark, rows, fields=READING_SCHEMA):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, fields), to_ddl(fields))


def to_json(
    sensor_id=1, timestamp=START, temperature=21.0, humidity=50.0, co2=500, **extra
):
    fields = (
        dict(zip(READING_SCHEMA, (sensor_id, timestamp, temperature, humidity, co2)))
        | extra
    )
    return json.dumps(fields, default=datetime.isoformat, ensure_ascii=False)


def make_envelopes(payloads, first_id=0, arrivals=None):
    """Build message rows from payloads, with arrival times one second apart by default."""
    ids = range(first_id, first_id + len(payloads))
    arrivals = arrivals or [at(seconds=message_id) for message_id in ids]
    return [
        (
            message_id,
            message_id % 3,
            None if payload is None else payload.encode(),
            arrival_time,
        )
        for message_id, payload, arrival_time in zip(ids, payloads, arrivals)
    ]


def messages(spark, payloads, first_id=0, arrivals=None):
    return make_df(spark, make_envelopes(payloads, first_id, arrivals), MESSAGE_SCHEMA)


def edge_case_readings(seed=5):
    """Generate readings covering threshold and hour boundaries, gaps, duplicates and late data."""
    rng = random.Random(seed)
    rows = []
    for sensor_id in (1, 2, 9, 10):
        event_time, values = at(days=0, hours=sensor_id), [21.0, 50.0, 600]
        for _ in range(260):
            event_time += timedelta(
                seconds=rng.choice([0.001, 899.999, 900, 900, 1800, 3600, 60, 60])
            )
            for i, levels in enumerate(
                (
                    [16.99, 17.0, 23.0, 26.0, 26.004, 29.5],
                    [39.5, 40.0, 44.0, 60.01],
                    [500, 600, 1501],
                )
            ):
                if rng.random() < 0.2:
                    values[i] = rng.choice(levels)
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                delay = timedelta(
                    seconds=rng.choice([-90, 0.25, 0.25, 1, 1, 7200, 100_000])
                )
                measures = [None if rng.random() < 0.15 else value for value in values]
                arrival_time = None if rng.random() < 0.03 else event_time + delay
                rows.append((sensor_id, event_time, *measures, arrival_time))
    burst_times = (at(hours=30, seconds=second) for second in range(1300))
    rows += [(1, ts, 20 + rng.randrange(90) / 10, None, 700, ts) for ts in burst_times]
    rows += [(2, at(hours=5), 27.0, 50.0, 800, at(hours=5))] * 400
    rows += [
        (3, at(hours=hour), 27.0, 50.0, None, at(hours=hour))
        for hour in (0, 1, 2, 3, 4, 23.5, 25)
    ]
    rows += [(4, at(minutes=minute), None, None, None, None) for minute in (0, 30, 90)]
    rows += [(9, datetime(2000, 1, 1, 0, 0, 7), 0.0, 0.0, 350, at(days=2))]
    rng.shuffle(rows)
    return rows


def edge_case_tables():
    rng = random.Random(8)
    readings = edge_case_readings()
    sorted_readings = sorted(
        (row for row in readings[:600] if row[5]), key=lambda row: row[5]
    )
    payloads = [to_json(*row[:5]) for row in sorted_readings]
    raw = (
        payloads
        + MALFORMED_PAYLOADS
        + [to_json(**fields) for fields in EDGE_CASE_FIELDS]
    )
    cleaned = payloads + MALFORMED_PAYLOADS
    cleaned += [
        to_json(sensor_id=None, temperature=30.0),
        to_json(sensor_id=2, timestamp=None, temperature=10.0),
        to_json(sensor_id="bench"),
        to_json(sensor_id=5, co2=612.0, humidity="55", temperature=99.0),
        to_json(sensor_id=5, timestamp=at(seconds=1), temperature="NaN"),
    ]

    def make_topic_rows(texts):
        # Broker timestamps often tie, and message IDs are not in timestamp order.
        rng.shuffle(texts)
        return make_envelopes(
            texts, arrivals=[at(minutes=10 * rng.randrange(60)) for _ in texts]
        )

    def to_decimal(value):
        return None if value is None else round(Decimal(value), 2)

    legacy_readings = [
        (
            sensor_id,
            event_time + timedelta(microseconds=rng.choice([0, 400, 5000])),
            to_decimal(temperature),
            to_decimal(humidity),
            co2,
        )
        for sensor_id, event_time, temperature, humidity, co2, _ in readings[:300]
    ]
    legacy_readings += [(None, START), (7, None), (7, START, Decimal(-127))] + [
        (7, START, Decimal(20))
    ] * 3
    legacy_alerts = [
        (
            rng.choice([1, 2, 3, 8, None]),
            at(minutes=30 * rng.randrange(100)),
            error_type,
            message,
        )
        for error_type, message in [
            ("t", "probe is off"),
            ("H ", ""),
            ("b", None),
            (None, "zu heiß\n"),
        ]
        * 15
    ]
    return {
        "sensor_raw": make_topic_rows(raw),
        "sensor_cleaned": make_topic_rows(cleaned),
        "readings": readings,
        "logger_rows": [
            (" 4 ", "2026-09-15T00:00:00.123456-03:30", "21", "", "two\nlines"),
            ("1.0", "2026-09-15T00:00:00", "21,5", "50%", ""),
            ("4", " 2026-09-15T00:00:00", "NaN"),
            ("4", "2026-09-15T00:00:00Z", "-10", "Infinity"),
            (),
            (),
        ],
        "sensor_register": [
            (1, 5, 1),
            (2, 5, 1),
            (9, 5, 2),
            (3, 6, None),
            (4, None, 1),
            (8, 6, 1),
        ],
        "legacy_readings": legacy_readings,
        "legacy_averages": [(3, at(hours=1), Decimal(20))] * 2
        + [(None, START), (3, None), (8, START)] * 2,
        "legacy_alerts": [
            *legacy_alerts,
            *legacy_alerts[:5],
            (1, None, "t"),
            (3, at(hours=5), "t"),
            (3, at(hours=2), "c"),
        ],
    }


def write_data_folder(folder, tables):
    for name, fields in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), fields), folder / f"{name}.parquet"
        )
    return str(folder)
