"""Synthetic players, IP addresses and log files for the event job tests."""

import json
from datetime import datetime
from ipaddress import IPv4Address

from tarnmill.sources.inputs import SCHEMAS, local_rows

# One sample IP address for each range in `ip_locations`.
LONDON = "10.0.0.1"
DENVER = "10.1.0.1"
KATHMANDU = "200.0.0.1"
ZONELESS = "10.2.0.1"
OVERLAPPED = "10.1.5.5"
UNLISTED = "99.0.0.1"


def at(timestamp: str | None) -> datetime | None:
    """Parse a timestamp such as `03-01 10:00` as a datetime in 2024."""
    return timestamp and datetime.fromisoformat(f"2024-{timestamp}")


def ip_locations(spark):
    ip_ranges = [
        ("10.0.0.0", "10.0.0.255", "London", "Europe/London"),
        ("10.1.0.0", "10.1.255.255", "Denver", "America/Denver"),
        ("10.1.5.0", "10.1.5.9", "Boulder", "America/Denver"),
        ("10.2.0.0", "10.2.0.9", "Nowhere", "+02:00"),
        ("199.0.0.0", "200.0.0.1", "Kathmandu", "Asia/Kathmandu"),
        ("99.0.0.9", "99.0.0.0", "Inverted", "UTC"),
    ]
    rows = [
        (
            start,
            end,
            int(IPv4Address(start)),
            int(IPv4Address(end)),
            0,
            city,
            None,
            "XX",
            tz,
        )
        for start, end, city, tz in ip_ranges
    ]
    return local_rows(spark, rows, SCHEMAS["ip_locations"])


def make_event(
    login,
    event_time,
    event_type="login",
    address=LONDON,
    loaded="03-20 00:00",
    file="a.json",
):
    return file, 1, at(loaded), at(event_time), event_type, login, address


def game_logs(spark, *events):
    return local_rows(spark, events, SCHEMAS["game_logs"])


def make_log_json(*logins_and_times) -> str:
    return json.dumps(
        [
            {
                "user_login": login,
                "user_event": "login",
                "datetime_iso8601": str(at(event_time)),
                "ip_address": LONDON,
            }
            for login, event_time in logins_and_times
        ]
    )
