"""Synthetic staging data sampled from small value pools to produce many ties and edge cases."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.builders import event, line, ms, song, write_staging

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
TITLES = [
    "Dawn",
    "dawn",
    " Dawn ",
    "Da  wn",
    "Da wn",
    "Dusk",
    "Dusk!",
    "Été",
    "Ete",
    "～",
    "🎶",
    "a",
]
NAMES = ["Vela", "VELA", "Vela  Trio", "vela trio", "Öst", "～", "🎶", " "]
PAGES = [
    "Upgrade",
    "Submit Upgrade",
    "Submit Downgrade",
    "Home",
    "nextsong",
    "NextSong ",
]
LOCATIONS = ["Tarn, XA", "A-B, XA-XB", "A, B, XB - XB-", "Tarn", "Tarn, ", "Tarn,xa"]
USER_AGENTS = [
    '"App/1 (Sys; phone; r1) (x; y)"',
    "App (Sys)",
    "App (; pad)",
    ") App ( a ;b(c)",
    "App (",
]
BASE_TIMESTAMPS = [
    "1970-01-01",
    "2024-11-30 23:30",
    "2024-12-01",
    "2024-12-29 23:00",
    "2024-12-31 23:30",
]
BASE_TIMESTAMPS += ["2025-01-02", "2025-01-06 06:00", "2025-01-27", "2025-01-31 23:30"]
OFFSETS_MS = [
    -1500,
    -999,
    -1,
    0,
    0,
    1,
    999,
    100_000,
    200_000,
    1_800_000,
    1_800_001,
    3_600_000,
]

# Deliberately malformed or unusual JSON lines.
EDGE_CASE_LINES = [
    "",
    " \t ",
    "null",
    "17",
    '"text"',
    "plain words",
    "{}",
    '[{"page": "NextSong", "song_id": "SO1"}]',
    '{"page": "NextSong"}{"page": "NextSong"}',
    '{"page": "NextSong"} trailing',
    "{'page': 'NextSong'}",
    '{"page": "NextSong", "song": "cut o',
    '{"page": "NextSong", "ts": "12", "year": "1999"}',
    '{"page": "NextSong", "status": 200.0, "num_songs": 1e3}',
    '{"page": "NextSong", "length": "", "duration": "NaN"}',
    '{"page": "NextSong", "itemInSession": 9223372036854775808, "year": [1]}',
    '  {"userId": 7, "page": "NextSong", "length": 3, "duration": 4, "title": true}  ',
    '{"Page": "x", "mixed": 1, "list": [{"a": "\\""}], "nested": {"b": []}, "void": null}',
    '{"page": "NextSong", "mixed": "1", "song": "a\\/b \\u00fc \\\\", "flag": false}',
]


class _RandomDataGenerator(Random):
    def maybe(self, values: list, *rare_values: object) -> object:
        """Sample from `values`, or occasionally return None or one of `rare_values`."""
        return self.choice([None, *rare_values] if self.random() < 0.12 else values)

    def song(self) -> dict:
        return {
            "song_id": self.maybe([f"SO{number:X}" for number in range(24)], ""),
            "title": self.maybe(TITLES, "", " "),
            "artist_id": self.maybe(
                ["AR1", "AR2", "007", "7", "a/b=c", "Ä %41", *"uvwxyz"], ""
            ),
            "artist_name": self.maybe(
                NAMES + [f"Solo {number}" for number in range(12)], ""
            ),
            "artist_location": self.maybe(["Tarn", "tarn", ""]),
            "artist_latitude": self.maybe([-90.0, -0.5, 10.0, 90.0], 999.0),
            "artist_longitude": self.maybe([-180.0, 9.99], 181.0),
            "duration": self.maybe([100.0, 190.0, 200.0, 210.0]),
            "year": self.maybe([0, 1999, 2000], -5),
            "num_songs": 1,
        }

    def event(self) -> dict:
        base_timestamp = self.choice(BASE_TIMESTAMPS)
        delay = timedelta(days=self.choice([-1, 0, 0, 0, 1, 2, 3, 40]))
        return {
            "artist": self.maybe(NAMES[:5] * 3 + NAMES, ""),
            "auth": "Logged In",
            "firstName": self.maybe(["Ada", "Bo"]),
            "gender": self.maybe(["F", "M"]),
            "itemInSession": self.maybe(list(range(6)), -1, 9),
            "lastName": self.maybe(["Orm", "～", "🎶"]),
            "length": self.maybe([100.0, 195.0, 200.0, 400.0], 0.0, -1.0, 0.5, 86400.9),
            "level": self.maybe(["free", "paid"], "Paid"),
            "location": self.maybe(LOCATIONS, ""),
            "method": "PUT",
            "page": self.maybe(["NextSong"] * 18 + PAGES),
            "registration": self.maybe(
                [float(ms(timestamp)) for timestamp in BASE_TIMESTAMPS[1:5]]
            ),
            "sessionId": self.maybe([20] * 10 + list(range(-20, 12)), 2**40),
            "song": self.maybe(
                ["Dawn"] * 6 + TITLES + ["Dwan", "Étés", "🎶🎶", "Unheard"], ""
            ),
            "status": self.maybe([200, 399, 400, 503]),
            "ts": self.maybe([ms(base_timestamp) + offset for offset in OFFSETS_MS]),
            "userAgent": self.maybe(USER_AGENTS, ""),
            "userId": self.maybe(
                ["7"] * 5 + [str(number) for number in range(12)], "", "07"
            ),
            "file_date": max(
                date.fromisoformat(base_timestamp[:10]), date(2024, 11, 29)
            )
            + delay,
        }

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)


def write_edge_case_staging(staging_dir: Path, seed: int = 1) -> str:
    generator = _RandomDataGenerator(seed)
    song_paths = ["A/B/C/", "A/B/D/", "A/B/", "A/B/C/.backup/", "x y/+/%2F/", "A/B/C/_"]
    log_paths = [
        "log_data/2024/12/2024-12-18-events-00.json",
        "log_data/2024/12/2024-13-45-events-00.json",
        "log_data/2025/01/2025-01-02-events [1].json",
        "log_data/2025/01/2025-01-03-events-00.json.tmp",
        "log_data/2025/01/deep/2025-01-04-events-00.json",
        "log_data/2025/undated.json",
        "log_data/2024-12-20-events-00.json",
        "loose.json",
    ]
    song_lines = (
        generator.with_repeats([line(generator.song()) for _ in range(40)])
        + EDGE_CASE_LINES * 2
    )
    log_lines = (
        generator.with_repeats([line(generator.event()) for _ in range(150)])
        + EDGE_CASE_LINES * 4
    )
    file_dates = [date(2024, 11, 4), date(2024, 12, 2), date(2024, 12, 9)]
    return write_staging(
        staging_dir,
        staging_events=generator.with_repeats([generator.event() for _ in range(700)]),
        staging_songs=generator.with_repeats([generator.song() for _ in range(50)]),
        song_updates=generator.with_repeats(
            [
                generator.song()
                | {"title": title, "file_date": generator.choice(file_dates)}
                for title in generator.choices(["Dawn", "Unheard", "Dwan", None], k=30)
            ]
        ),
        song_files=[
            {
                "path": f"song_data/{generator.choice(song_paths)}TR{index}.json",
                "body": body,
            }
            for index, body in enumerate(song_lines)
        ],
        log_lines=[
            {"path": generator.choice(log_paths), "line_no": line_no, "body": body}
            for line_no, body in enumerate(log_lines, start=1)
        ],
        erasure_requests=[
            {"request_id": request_id, "userId": user_id, "request_date": file_dates[0]}
            for request_id, user_id in enumerate(
                ["7", "7", "3", "4 ", "nobody", "", None]
            )
        ],
    )


def write_extreme_staging(staging_dir: Path) -> str:
    """Write staging data that mixes typical rows with numeric boundary values."""
    int64_limits = (2**63 - 1, -(2**63))
    timestamps = (*int64_limits, -(10**15), ms("2024-12-10") * 1000, ms("2024-12-10"))
    event_records = [
        event(ts=ts, page=page)
        for ts in timestamps
        for page in ("NextSong", *PAGES[:2])
    ]
    event_records += [
        event(sessionId=a, itemInSession=b) for a in int64_limits for b in int64_limits
    ]
    event_records += [
        event(length=value, registration=value) for value in (1e300, -1e300, -0.0)
    ]
    song_records = [
        song(),
        *(
            song(year=year, duration=1e300, artist_latitude=1e300)
            for year in int64_limits
        ),
    ]
    return write_staging(
        staging_dir,
        staging_events=event_records,
        staging_songs=song_records,
        song_files=[
            {"path": f"song_data/A/B/C/{index}.json", "body": line(record)}
            for index, record in enumerate(song_records)
        ],
        log_lines=[
            {
                "path": "log_data/2024/12/a.json",
                "line_no": line_no,
                "body": line(record),
            }
            for line_no, record in enumerate(event_records, start=1)
        ],
    )
