"""Small, fully synthetic test tables with a known signal for models to learn.

The tables also include edge-case rows, marked by negative ids, and some duplicates.
"""

from datetime import datetime
from math import inf, nan
from random import Random

PERIODS = ("night", "night", "morning", "afternoon")
MEAN_POWER = {"night": 0, "morning": 300, "afternoon": 600}

# The two labels use disjoint vocabularies.
TOPICS = (
    ("rain", "storm", "cloud", "wet", "grey", "cold"),
    ("sun", "warm", "clear", "dry", "bright", "mild"),
)


def make_synthetic_tables():
    rng = Random(11)
    measurements = [_make_measurement(rng, PERIODS[n % 4]) for n in range(600)]
    return {
        "sensor_readings": _make_readings(measurements),
        "sensor_csv_lines": _make_sensor_csv_lines(measurements),
        "impressions": _make_impressions(rng),
        "text_samples": _make_text_samples(rng),
        "feature_vectors": _vectors(rng),
    }


def _make_measurement(rng, period):
    """Generate a measurement where only power predicts the period, with some class overlap."""
    power = rng.gauss(MEAN_POWER[period], 90)
    return rng.gauss(10, 5), power, rng.gauss(500, 50), period, float(rng.randrange(99))


def _make_readings(measurements):
    edge_cases = [(None, 1.0, 1.0, "night", 1.0), (1.0, nan, 1.0, "night", 1.0)]
    edge_cases += [(1.0, 1.0, -inf, "night", 1.0), (1.0, 1.0, 1.0, None, 1.0)]
    indexed = [
        *enumerate(edge_cases, -len(edge_cases)),
        *enumerate(measurements),
        (0, measurements[0]),
    ]
    arrival_time = datetime(2025, 1, 1)
    return [
        (n, 1, None, arrival_time, ("P", "p ", None)[n % 3], *values)
        for n, values in indexed
    ]


def _make_sensor_csv_lines(measurements):
    invalid_lines = ["", "1,2,3", "ERR,2,3,night,4", "NaN,2,3,night,4", "1,2,3,,4"]
    lines = [*invalid_lines, *(",".join(map(str, values)) for values in measurements)]
    return [(1, line_no, line) for line_no, line in enumerate(lines, 1)]


def _make_impressions(rng):
    """Generate impressions where the publisher and the first user feature predict clicks.

    The last user feature is constant.
    """
    impressions = []
    for n in range(600):
        clicked = rng.random() < (0.1, 0.9)[n % 2]
        user_features = [rng.gauss(clicked, 1), rng.random(), 0.1]
        bid = rng.choice([1.0, 2.0, None, nan, inf])
        logged_in = rng.choice([True, None])
        features = (
            "XA",
            n % 24,
            float(n % 3 == 0),
            user_features,
            bid,
            logged_in,
            "01",
            f"site {n % 6}",
        )
        impressions.append((n, *features, None, float(clicked)))
    unlabelled = [
        (-n, *impressions[0][1:-1], label)
        for n, label in enumerate((None, nan, 2.0), 1)
    ]
    return [*unlabelled, *impressions, impressions[0]]


def _make_text_samples(rng):
    edge_cases = [(None, 1.0), ("", 0.0), (" \t", None), ("SUN,  Warm\n", nan)]
    samples = [
        (
            " ".join(rng.choices(TOPICS[n % 2], k=20)),
            None if n % 3 == 0 else float(n % 2),
        )
        for n in range(300)
    ]
    return [
        (n, *sample, "en")
        for n, sample in enumerate([*edge_cases, *samples], -len(edge_cases))
    ]


def _vectors(rng):
    """Generate vectors where the label shifts slot 4, making it the first principal component."""
    edge_cases = [
        (None, 1.0),
        ((12, None, [nan] * 12), 0.0),
        ((2, None, [1.0, 2.0]), 1.0),
    ]
    edge_cases += [((12, [], []), None)]
    samples = []
    for n in range(300):
        entries = [rng.gauss(4 * (slot == 4) * (n % 2), 1) for slot in range(12)]
        fields = (12, None, entries) if n % 3 else (12, [3, 4, 5], entries[3:6])
        samples.append((fields, float(n % 2)))
    return [
        (n, fields and dict(zip(("width", "slots", "vals"), fields)), label)
        for n, (fields, label) in enumerate([*edge_cases, *samples], -len(edge_cases))
    ]
