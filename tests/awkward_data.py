"""A small dataset of ties, nulls, boundary values and skewed keys. All data, including corrupt text, is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from farehouse.schemas import RECORD
from tests.support import (
    HEADERS,
    to_csv_line,
    to_csv_lines,
    make_fact,
    make_invalid_record,
    make_record,
)

AIRLINES = ["Alpha Air"] * 5 + ["alpha  air ", "A\u00e9ro", "Ae\u0301ro", "Aero"]
AIRLINES += [" ", 'Q"uote, \\Air', "\uff21ir", "\U0001f6eb"]
AIRPORTS = (
    ["VJS"] * 5
    + ["TTH"] * 4
    + ["vjs", "VJS ", "CCC", "DDD", "EEE", "\uff21", "\U00010400"]
)
CLASSES = ["Economy"] * 4 + ["Business", "ECONOMY"]
SEASONS = ["Regular", "Regular", "Eid", "eid", "Winter Holidays", "Eid "]
FARES = [
    "0.01",
    "33.33",
    "99.99",
    "100.00",
    "100.00",
    "100.01",
    "300.00",
    "300.03",
    "1234.56",
    "4999999999.99",
]
BATCHES = [None, "0042", "42", "", "a/b=c", "run_a0", "run_a/kept"] + [
    f"weekly:{week}+00" for week in range(9)
]
FIRST_DEPARTURES = [date(2022, 6, 1), date(2024, 12, 1), date(2025, 10, 1)]
MESSAGES = [
    None,
    "",
    "; ",
    "; Invalid duration",
    "; Invalid duration; Other; Invalid duration",
    "unknown",
    "a;b; c",
]

# Timestamps near UTC day and month boundaries or daylight saving transitions.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 3, 9, 2),
    datetime(2025, 8, 1),
    datetime(2025, 11, 2, 4),
    datetime(2026, 1, 1),
]

NUMERIC_STRINGS = ["1.005", " 7.500 ", "+.5", "5.", "1e1", "1.25E+1", "0.004", "-0"]
NUMERIC_STRINGS += ["1,000", "12 h", "\u0661", "NaN", "9" * 11]
TIMESTAMP_STRINGS = [
    "2025-02-30 00:00:00",
    "2025-03-01T08:00:00",
    " 2025-03-01 08:00:00",
    "2025-03-01",
    "2025-03-01 24:00:00",
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    quarantine = [
        _random_quarantined_row(rng, row_id)
        for row_id in rng.sample(range(1500, 2600), 200)
    ]
    corrections = [
        _random_correction(rng, correction_id, rng.choice(quarantine[:60]))
        for correction_id in range(240)
    ]
    stale_metrics = {
        "avg_total_fare_bdt": Decimal(1),
        "record_count": 1,
        "booking_count": 1,
        "last_updated": _random_timestamp(rng),
    }
    return {
        "fare_csv_lines": _lines(rng),
        "fare_staging": [
            _random_staged_row(rng, row_id)
            for row_id in rng.sample(range(1000, 3000), 900)
        ],
        "fare_facts": (facts := _random_facts(rng)),
        "fare_quarantine": quarantine,
        "fare_corrections": corrections + rng.choices(corrections, k=60),
        "stored_airline_fares": [
            {"airline": "Alpha Air"} | stale_metrics,
            {"airline": "Gone"},
        ],
        "stored_airline_bookings": [
            {"airline": "Alpha Air"},
            {"airline": "Gone"} | stale_metrics,
        ],
        "stored_season_fares": [
            {"seasonality": "Eid", "is_peak_season": True},
            {"seasonality": "Gone", "is_peak_season": True} | stale_metrics,
            {
                "seasonality": "Gone",
                "is_peak_season": False,
                "last_updated": datetime(2999, 1, 1, tzinfo=UTC),
            },
        ],
        "stored_top_routes": [
            {"source_iata": "VJS", "destination_iata": "TTH"},
            {"source_iata": "OLD", "destination_iata": "TTH"},
            {"source_iata": "TTH", "destination_iata": "OLD"} | stale_metrics,
        ],
        "flight_capacity": [
            _random_flight_capacity(rng, capacity_id, rng.choice(facts))
            for capacity_id in range(400)
        ],
        "fare_declined_offers": [
            _random_declined_offer(rng, offer_id, rng.choice(facts))
            for offer_id in range(1500)
        ]
        * 2,
    }


def _random_timestamp(rng):
    offset = timedelta(
        minutes=30 * rng.randint(-6, 6), microseconds=rng.choice([0, 0, -1])
    )
    return (
        None
        if rng.random() < 0.08
        else rng.choice(BOUNDARY_TIMESTAMPS).replace(tzinfo=UTC) + offset
    )


def _random_record(rng):
    departure = rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(
        minutes=30 * rng.randint(-20, 20), seconds=rng.choice([0, 0, 1])
    )
    base_fare = Decimal(rng.choice(FARES))
    tax = Decimal(rng.choice(["0", *FARES]))
    record = make_record(
        airline=rng.choice(AIRLINES),
        source=rng.choice(AIRPORTS),
        source_name=rng.choice(
            [None, " Padded ", 'The "Old", Field', "#1 \u00e9", "back\\"]
        ),
        destination=rng.choice(AIRPORTS),
        departure_date_time=departure,
        arrival_date_time=departure + timedelta(minutes=30 * rng.randint(0, 12)),
        duration_hrs=Decimal(
            rng.choice(["0.01", "2.50", "40.00"] * 6 + ["0.00", "40.01", "-0.50"])
        ),
        cabin=rng.choice(CLASSES),
        booking_source=rng.choice([None, "Online", " "]),
        base_fare_bdt=base_fare * rng.choice([1] * 20 + [0, -1]),
        tax_surcharge_bdt=tax,
        total_fare_bdt=base_fare
        + tax
        + Decimal(rng.choice(["0", "0", "0.01", "-0.01"])),
        seasonality=rng.choice(SEASONS),
        days_before_departure=rng.choice([0, 7, 365] * 8 + [-1, 366]),
    )
    field = rng.choice(RECORD.fields)
    if rng.random() < 0.1:
        record[field.name] = None
    elif rng.random() < 0.15 and field.max_length:
        record[field.name] = rng.choice("x\U0001f6eb") * (
            field.max_length + rng.choice([0, 1, 40_000])
        )
    return record


def _random_staged_row(rng, row_id):
    row_number = rng.choice(
        [None, 0, -3, 2**63 - 1, 5, 5, 5, *(rng.randint(1, 120) for _ in range(20))]
    )
    file_name = rng.choice(
        [None, "known.csv", "known.csv", "Known.csv", "other file.csv"]
    )
    lineage = {
        "ingestion_timestamp": _random_timestamp(rng),
        "file_name": file_name,
        "source_row_number": row_number,
    }
    return {"id": row_id} | _random_record(rng) | lineage


def _random_quarantined_row(rng, row_id):
    message = rng.choice(MESSAGES)
    return _random_staged_row(rng, row_id) | {
        "is_valid": False,
        "validation_message": message,
        "quarantine_timestamp": _random_timestamp(rng),
        "quarantine_reason_summary": message,
        "batch_id": rng.choice([*BATCHES, "only rejects"]),
        "quarantine_notes": rng.choice([None, "", " ", "two\nlines"]),
    }


def _random_correction(rng, correction_id, quarantined_row):
    delay = timedelta(
        hours=rng.choice([0, 5, 336]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    corrected_at = (
        quarantined_row["quarantine_timestamp"]
        and quarantined_row["quarantine_timestamp"] + delay
    )
    row_id = rng.choice([quarantined_row["id"]] * 8 + [None, -1])
    return {
        "correction_id": correction_id,
        "id": row_id,
        "corrected_at": rng.choice([corrected_at] * 9 + [None]),
    } | _random_record(rng)


def _random_facts(rng):
    def make_booking(route):
        season = rng.choice(SEASONS)
        return make_fact(
            0,
            fare=rng.choice([*FARES, *FARES[:-1], "0.00", "-100.01", "-0.02"]),
            route=route,
            day=rng.choice(FIRST_DEPARTURES) + timedelta(days=rng.randint(0, 75)),
            cabin=rng.choice(CLASSES),
            airline=rng.choice([*AIRLINES, ""]),
            seasonality=season,
            is_peak_season=(season == "Eid") != (rng.random() < 0.05),
            days_before_departure=rng.choice([-2, 0, 3, 4, 14, 15, 60, 121, 400]),
        )

    bookings = [
        make_booking((rng.choice(AIRPORTS), rng.choice(AIRPORTS))) for _ in range(900)
    ]
    bookings += [
        make_booking(route)
        for route in [("ISL", "AND"), ("AND", "ISL"), ("EEE", "END"), ("OWN", "OWN")]
    ]
    bookings += [bookings[0]] * 400 + rng.choices(bookings, k=100)
    fact_ids = rng.sample(range(-5, 1600), len(bookings))
    return [
        booking
        | {
            "flight_price_id": fact_id,
            "ingestion_timestamp": _random_timestamp(rng),
            "batch_id": rng.choice(BATCHES),
        }
        for fact_id, booking in zip(fact_ids, bookings, strict=True)
    ]


def _random_flight_capacity(rng, capacity_id, booking):
    return booking | {
        "capacity_id": capacity_id,
        "departure_date": booking["departure_date"]
        + timedelta(days=rng.choice([0, 0, 1, 40])),
        "seats": rng.choice([None, -1, 0, 1, 2, 3, 2**31 - 1]),
        "operating_cost_bdt": rng.choice([None, Decimal(0), *map(Decimal, FARES)]),
    }


def _random_declined_offer(rng, offer_id, booking):
    offer = booking | {
        "offer_id": offer_id,
        "total_fare_bdt": Decimal(rng.choice([*FARES, "0.00", "-1.00"])),
    }
    null_column = rng.choice(
        [None] * 12
        + ["source_iata", "class", "total_fare_bdt", "days_before_departure"]
    )
    return offer | {null_column: None}


def _lines(rng):
    def generate_raw_records(count):
        records = [_random_record(rng) for _ in range(count)]
        for record in records[::3]:
            column = rng.choice(
                [
                    "duration_hrs",
                    "base_fare_bdt",
                    "days_before_departure",
                    "arrival_date_time",
                ]
            )
            record[column] = rng.choice(
                TIMESTAMP_STRINGS if column.endswith("time") else NUMERIC_STRINGS
            )
        return records

    header, valid_line = to_csv_lines([make_record()])
    columns_without_aircraft = [
        name for name in RECORD.columns if name != "aircraft_type"
    ]
    lines_by_file = {
        "big.csv": [
            *to_csv_lines(generate_raw_records(400)),
            "",
            "   ",
            "\t",
            header,
            "\ufeff" + valid_line,
            "short,line",
            valid_line + ",",
        ],
        "known.csv": to_csv_lines(generate_raw_records(5)),
        "reversed (2).csv": [
            "",
            " ",
            *to_csv_lines(generate_raw_records(40), RECORD.columns[::-1]),
        ],
        "marked 100%+[a]:b.csv": [
            "\ufeff" + to_csv_line(f" {name.upper()} " for name in HEADERS),
            valid_line,
            valid_line,
        ],
        "_repeats.csv": [
            header + ',Airline,"Promo, ""Code""",',
            valid_line + ",Second Air,x,",
        ],
        ".narrow.csv.gz": to_csv_lines(generate_raw_records(4), ["airline", "source"]),
        "optional \u00e9.csv": to_csv_lines(
            [make_record(), make_invalid_record()], columns_without_aircraft
        ),
        "fares_2026-02-15.csv": to_csv_lines(
            [make_record(airline="At the limit")] + [make_invalid_record()] * 9
        ),
        "fares_2026-02-14.csv": to_csv_lines(
            [make_record(airline="Over the limit")] + [make_invalid_record()] * 10
        ),
        "header only.csv": [header],
        "blank.csv": ["\ufeff", "  "],
    }
    rows = [
        {"file_name": file_name, "line_no": 1 + 3 * index, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))
