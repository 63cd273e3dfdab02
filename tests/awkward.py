"""Small input tables covering edge cases. All rows, valid or malformed, are synthetic."""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from patronage.operators.ledger import STEP_NAMES
from patronage.sources.schemas import (
    CUSTOMERS,
    EVENTS,
    INBOUND,
    LEDGER,
    LEDGER_WRITES,
    LOADABLE,
    RUN_LOG,
    SOCIAL,
    SOURCES,
    SUPPORT,
    TRANSACTIONS,
    WEB_SESSIONS,
)

# IDs that differ only in case, whitespace or Unicode normalization, or that sort differently in UTF-8 and UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    "7",
    "1e3",
    "\u00e9",
    "e\u0301",
    "\uffee",
    "\U0001f600",
]
EDGE_CASE_LABELS = ["", " web", "WEB", "caf\u00e9", "cafe\u0301", "x" * 4000]
AMOUNTS = [
    "0.00",
    "0.25",
    "-0.25",
    "3.00",
    "-3.00",
    "70.00",
    "100.00",
    "100.00",
    "-249.50",
    "99999999999.99",
]
MALFORMED_VALUES = [
    *[
        None,
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "\u096a",
        "2147483648",
        "10000000000000000",
    ],
    *[
        "2026-02-29",
        "2026-1-9",
        "0000-01-01",
        "2026-01-09T24:00:00",
        "2026-01-09 10:00:00",
        "-0",
        "007",
    ],
]
MESSAGES = [
    None,
    "",
    'a "quoted" \\ path',
    "two\nlines\r\u2028",
    "\u0924\u094d\u0930" * 2000,
]
# Includes times in New York's spring DST gap.
TIMES = [
    time(0),
    time(0, 30),
    time(1, 0, 0, 1),
    time(1, 59),
    time(2, 15),
    time(2, 45),
    time(23, 59, 59),
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.last_day = [date(2025, 12, 31), date(2025, 8, 31), date(2026, 5, 30)][
            seed % 3
        ]
        self.ids = EDGE_CASE_IDS + [f"c{i}" for i in range(60)]
        month_starts = [
            date(year, month, 1)
            for year in (2024, 2025, 2026)
            for month in range(1, 13)
        ]
        days = [
            start + timedelta(offset)
            for start in month_starts[8:]
            for offset in range(-3, 4)
        ]
        days += [
            self.last_day - timedelta(days_ago)
            for days_ago in (0, 7, 8, 30, 31, 45, 46, 89, 90, 91, 180)
        ]
        self.days = [day for day in [*days, date(2025, 3, 9)] if day <= self.last_day]

    def label(self, *typical_labels):
        return self.pick(
            EDGE_CASE_LABELS if self.random.random() < 0.1 else typical_labels
        )

    def customer(self, customer_id):
        signup_dates = [
            date(2024, 9, 1),
            date(2024, 9, 30),
            date(2025, 1, 31),
            date(2025, 5, 15),
        ] * 5
        signup_date = self.pick(
            [
                *signup_dates,
                date(2017, 2, 3),
                self.last_day,
                date(2026, 7, 4),
                self.pick(self.days),
            ]
        )
        labels = (
            self.label("smb", "enterprise"),
            self.label("North"),
            self.label("organic", "partner"),
        )
        return customer_id, signup_date, *labels

    def activity(self, source, key, days):
        # One hot key gets a third of the rows, some rows are orphaned, and the last ten customers have no activity.
        customer_id = (
            "c0"
            if self.random.random() < 1 / 3
            else self.pick([*self.ids[:-10], "C1", "new1", "new2"])
        )
        day = self.pick(days) if self.random.random() < 0.99 else date(2017, 3, 1)
        event_type = self.label("login", "add_to_cart")
        fields_by_source = {
            TRANSACTIONS: (
                day,
                Decimal(self.pick(AMOUNTS)),
                self.label("home"),
                self.label("web", "store"),
            ),
            EVENTS: (event_type, datetime.combine(day, self.pick(TIMES))),
            WEB_SESSIONS: (
                day,
                self.pick([-1, 0, 60, 2**31 - 1]),
                self.pick([0, 3]),
                self.label("mobile"),
            ),
            SOCIAL: (day, self.label("twitter"), self.label("like")),
            SUPPORT: (
                day,
                self.label("chat"),
                self.pick([0, 1, 1, 2]),
                self.pick([None, 0, 1, 5, 6]),
            ),
        }
        return key, customer_id, *fields_by_source[source]

    def inbound(self, record_id):
        table = self.pick(LOADABLE)
        if table is CUSTOMERS:
            row = self.customer(
                self.pick([*self.ids[:20], *[f"new{i}" for i in range(20)]])
            )
        else:
            recent_days = [self.last_day + timedelta(record_id // 150)] * 100
            row = self.activity(
                table, f"k{self.random.randrange(140, 260)}", self.days + recent_days
            )
        values = [
            value.isoformat() if isinstance(value, date) else value for value in row
        ]
        values = [None if value is None else str(value) for value in values]
        target = table.name
        corruption_draw = self.random.random()
        if corruption_draw < 0.2:
            values[self.random.randrange(len(values))] = self.pick(MALFORMED_VALUES)
        elif corruption_draw < 0.23:
            values = self.pick([None, [], values[:-1], [*values, "surplus"]])
        elif corruption_draw < 0.26:
            target = self.pick([None, "", target.upper(), f"{target} ", "rejected"])
        received_at = datetime.combine(
            self.last_day + timedelta(self.pick([-1, 1, 40])), self.pick(TIMES)
        )
        return (
            record_id,
            self.pick([0, record_id // 3, record_id // 3]),
            received_at,
            target,
            values,
        )

    def step(self):
        return f"run_{self.random.randrange(14)}", self.pick(
            [*STEP_NAMES, *STEP_NAMES, "Unification"]
        )

    def moment(self):
        return datetime.combine(
            self.pick([date(2025, 3, 9), date(2025, 11, 2)]), self.pick(TIMES)
        )

    def ledger_row(self, step_key):
        status = self.pick(
            ["COMPLETED"] * 5 + ["completed", "FAILED", "RUNNING", "PENDING"]
        )
        timestamps = [
            self.pick([None, self.moment(), self.moment(), self.moment()])
            for _ in range(2)
        ]
        return (
            *step_key,
            status,
            self.pick([None, 1, 2]),
            *timestamps,
            self.pick(MESSAGES),
        )

    def ledger_write(self, write_id):
        status = self.pick(
            ["RUNNING", "COMPLETED", "COMPLETED", "FAILED", "PENDING", "running"]
        )
        return (
            write_id,
            *self.step(),
            status,
            self.moment(),
            self.pick([None, 1, 2]),
            self.pick(MESSAGES),
        )

    def log_line(self, line_id):
        run_id, step = self.step()
        event_types = [
            "step_started",
            "step_completed",
            "step_completed",
            "step_failed",
            "resume_started",
            "other",
        ]
        event = {
            "timestamp": self.moment().isoformat()
            + self.pick(["+00:00", "Z", "+05:30", "-00:45"]),
            "event_type": self.pick(event_types),
            "run_id": run_id,
            "step": step,
            "row_count": self.pick([None, 1, 2]),
            "error": self.pick(MESSAGES),
        }
        if self.random.random() < 0.5:
            key = self.pick(
                [*event, "reason", "detail", "resume", "steps_to_skip", "unknown"]
            )
            event[key] = self.pick(
                [
                    None,
                    7,
                    1.0,
                    "7",
                    True,
                    "true",
                    [],
                    ["b", "a"],
                    ["a", 1],
                    {"step": "x"},
                ]
            )
        line = json.dumps(event, ensure_ascii=self.pick([True, False]))
        if self.random.random() < 0.15:
            line = self.pick(
                [
                    None,
                    "",
                    "plain text",
                    line[:-1],
                    f"{line} tail",
                    line * 2,
                    f"[{line}]",
                    "null",
                ]
            )
        return line_id, line

    def redeliver(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows


def generate_edge_case_tables(seed):
    generator = _EdgeCaseGenerator(seed)
    tables = {
        source: [
            generator.activity(source, f"k{i}", generator.days) for i in range(160)
        ]
        for source in SOURCES
    }
    return tables | {
        CUSTOMERS: [generator.customer(customer_id) for customer_id in generator.ids],
        INBOUND: generator.redeliver(
            [generator.inbound(record_id) for record_id in range(-20, 500)]
        ),
        LEDGER: [
            generator.ledger_row(step_key)
            for step_key in sorted({generator.step() for _ in range(60)})
        ],
        LEDGER_WRITES: generator.redeliver(
            [generator.ledger_write(write_id) for write_id in range(-5, 130)]
        ),
        RUN_LOG: generator.redeliver(
            [generator.log_line(line_id) for line_id in range(-5, 300)]
        ),
    }
