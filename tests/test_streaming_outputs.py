"""Alert topic, restarts and streams passed in.  All messages here are made up for the tests."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from plain_decode import decode_ping
from fleetpulse.schemas import ALERT_COLUMNS, MESSAGE, PING_FIELDS
from fleetpulse.sources.messages import decode_pings

START = datetime(2025, 3, 4, tzinfo=timezone.utc)
T0 = 1_741_046_400_000_000


def ping(vehicle, second, lat, **other):
    values = {n: "x" for n, _ in PING_FIELDS} | {"timestamp": T0 + second * 1_000_000, "lat": lat, "lon": -6.2}
    return json.dumps(values | {"congestion": 0, "delay": 0, "at_stop": 0, "vehicle_id": vehicle} | other)


def messages(spark, values, first=0):
    rows = [(first + i, 0, None, x, START + timedelta(seconds=first + i)) for i, x in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def add(spark, folder, values, first=0):
    messages(spark, values, first).coalesce(1).write.mode("append").parquet(str(folder))
    return spark.readStream.schema(MESSAGE).parquet(str(folder))


def topic(spark, work):
    return spark.read.parquet(os.path.join(str(work), "alert_topic")).select("key", "value")


def as_messages(alerts):
    return sorted((x.vehicleId, tuple(x[c] for c in ALERT_COLUMNS)) for x in alerts.collect())


def from_topic(rows):
    return sorted((x.key, tuple(json.loads(x.value)[c] for c in ALERT_COLUMNS)) for x in rows.collect())


@pytest.mark.parametrize("text", ["46.0", "4.50", "1e3", "12345678901234567890123456789012345678901234", "-7"])
def test_numbers_in_text_fields_keep_their_text(spark, text):
    value = ping("VEHICLE", 0, 53.3).replace('"VEHICLE"', text)
    found = decode_pings(messages(spark, [value])).first()
    assert (found.valid, found.vehicle_id) == (True, text)


def test_messages_close_to_the_usual_form(spark):
    usual = ping("7", 60, 53.25)
    number = f'"timestamp": {T0 + 60_000_000}'
    changed = {
        "usual": usual,
        "quoted time": usual.replace(number, f'"timestamp": "{T0}"'),
        "half a quotation mark": usual.replace(number, f'"timestamp": "{T0}'),
        "leading zero": usual.replace("53.25", "053.25"),
        "exponent": usual.replace("53.25", "5.325e1"),
        "quoted number": usual.replace("53.25", '"53.25"'),
        "minus zero": usual.replace('"at_stop": 0', '"at_stop": -0'),
        "fraction": usual.replace('"at_stop": 0', '"at_stop": 0.5'),
        "control character": usual.replace('"7"', '"7\x01"'),
        "escape": usual.replace('"7"', '"\\u0037"'),
        "strange line end": usual + "\u2028",
        "line end": usual + "\n",
        "more behind it": usual + "{}",
        "long time": usual.replace(number, '"timestamp": 99999999999999999999'),
        "other order": json.dumps(dict(reversed(json.loads(usual).items()))),
        "one more field": usual.replace("{", '{"more": 1, ', 1),
    }
    got = {x.value: x for x in decode_pings(messages(spark, list(changed.values()))).collect()}
    for name, value in changed.items():
        reason, fields = decode_ping(value)
        assert got[value].reason == reason, name
        assert reason or all(got[value][f] == v for f, v in fields.items()), name


class State:
    """Stands in for a vehicle's state, with a clock that the test sets."""

    exists, hasTimedOut, get, now, timeout = False, False, None, 0, None

    def getCurrentProcessingTimeMs(self):
        return self.now

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutDuration(self, ms):
        self.timeout = ms
