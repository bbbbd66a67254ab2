"""Small test tables covering edge cases. All rows, including the malformed lines, are synthetic.

To simulate skew, about a third of the rows in each table share one key or duplicate one row.
"""

from datetime import datetime, timedelta
from math import inf, nan
from random import Random

BIG_ID = 2**62
EDGE_CASE_NUMBERS = (None, nan, inf, -inf, 0.0, -0.0, 0.5, -0.5)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = (None, "", " ", "a", "A", "a ", "é", "é", "NaN", "～", "\U0001f324")

SOLAR_HEADER = "station no,epoch ms,temp,solarpower,raw adc count,sky note"


def make_edge_case_tables():
    rng = Random(7)
    texts = _make_text_samples(rng)
    return {
        "sensor_readings": _make_readings(rng),
        "sensor_csv_lines": _split_into_files(_make_sensor_csv_lines(rng), header=[]),
        "solar_csv_lines": _split_into_files(
            _make_solar_csv_lines(rng), header=[SOLAR_HEADER]
        ),
        "text_samples": [(BIG_ID + n, *row) for n, row in enumerate(texts)],
        "documents": [(n, text, lang) for n, (text, _, lang) in enumerate(texts)],
        "stop_words": [
            ("The", "en"),
            ("the", "en"),
            ("the", "en"),
            ("a", "en"),
            ("Über", "de"),
        ],
        "impressions": _make_impressions(rng),
        "feature_vectors": _vectors(rng),
        "points_a": list(enumerate(_make_points(rng, 60), BIG_ID)),
        "points_b": list(enumerate(_make_points(rng, 30), -5)),
        "sets_a": list(enumerate(_sets(rng, 60), BIG_ID)),
        "sets_b": list(enumerate(_sets(rng, 30), -5)),
    }


def _maybe_inject_edge_case(rng, value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else value


def _make_readings(rng):
    start, readings = datetime(2025, 12, 30), []
    for n in range(300):
        station, hour = (1, n) if n < 100 else (BIG_ID + n // 25, n % 25)
        measured_at = start + timedelta(hours=hour)
        period = ("night", "morning", "afternoon", "night")[measured_at.hour // 6]
        power = round(
            rng.uniform(-1, 1) + (0 if period == "night" else 40 * measured_at.hour), 1
        )
        temperature = round(rng.gauss(10, 3) + power / 100)
        readings.append(
            (
                BIG_ID + n,
                station,
                measured_at,
                measured_at + timedelta(minutes=1),
                _maybe_inject_edge_case(rng, rng.choice("PQ"), EDGE_CASE_NAMES),
                _maybe_inject_edge_case(rng, float(temperature), EDGE_CASE_NUMBERS),
                (
                    power
                    if n < 100
                    else _maybe_inject_edge_case(rng, power, EDGE_CASE_NUMBERS)
                ),
                _maybe_inject_edge_case(
                    rng, round(100 + 3 * power + rng.gauss(0, 9)), EDGE_CASE_NUMBERS
                ),
                _maybe_inject_edge_case(
                    rng, period, (None, "NIGHT", "night", "morning")
                ),
                _maybe_inject_edge_case(
                    rng, float(rng.randrange(8192)), EDGE_CASE_NUMBERS
                ),
            )
        )
    edge_cases = [
        # Stations with constant temperature, a single row, an exact two-row fit, and no valid rows.
        *((-n, 2, 0.1, 7.0 * n) for n in range(1, 8)),
        (-8, 3, 4.0, 5.0),
        (-9, 4, 1.37, 12.9),
        (-10, 4, 27.11, 963.3),
        (-11, 5, None, 1.0),
        # Multiple versions of one reading with the same received_at timestamp.
        *((-12, 6, temperature, 2.0) for temperature in (3.0, inf, 8.0, nan, None)),
    ]
    readings += [
        (n, s, None, start, "P", x, y, 1.0, "night", 1.0) for n, s, x, y in edge_cases
    ]
    correction = (
        *readings[3][:3],
        start + timedelta(days=9),
        "P",
        nan,
        *readings[3][6:],
    )
    return [correction, *readings, *[readings[5]] * 150]


def _split_into_files(lines, header):
    files = {1: lines[:5], BIG_ID: lines[5:], 3: []}
    return [
        (file_id, line_no, line)
        for file_id, body in files.items()
        for line_no, line in enumerate([*header, *body], 1)
    ]


def _make_sensor_csv_lines(rng):
    edge_cases = [
        *("", "   ", ",,,,", "1,2,3", "1,2,3,night,4,", "1,2,3,night,4,5,low battery"),
        *(
            " 1.5 ,2e3,-.5,night,+4.",
            '"1",2,3,"late, dark",4',
            '1,2,3,"",4',
            '"",2,3,night,4',
        ),
        *(
            "1,2,3, Night ,4",
            "1,2,3, ,4",
            "NaN,2,3,night,4",
            "nan,2,3,night,4",
            "1, ,3,night,4",
        ),
        *("1.2.3,ERR,3,night,4", "ERR,,3,night,4", "#1,2,3,night,4", "restart " * 900),
        "temperature,solarpower,rawdata,time,pk",
    ]
    regular = [
        f"{rng.gauss(10, 3):.2f},{power},{90 + 3 * power},{'day' if power > 9 else 'night'},{n}"
        for n, power in enumerate(rng.choices(range(30), k=60))
    ]
    return [*edge_cases, *regular, *[regular[0]] * 40]


def _make_solar_csv_lines(rng):
    edge_cases = [
        *(
            "",
            "1,2,3",
            "1,2,3,4,5,",
            ",2,3,4,5,clear",
            '1,2,3,4,5,""',
            "1,2,3,4,5,clear,extra",
        ),
        *(
            "1,2,NaN,4,5,clear",
            "1,2,3,NaN,5,clear",
            "1,2,3,4,NaN,clear",
            "1,2,ERR,4,5,clear",
        ),
        *(
            "1.5,2,-0.5,4e1,5,007",
            '1,2,3,4,5," dew, 5° off "',
            f"1,{BIG_ID + 1},3,4,5,clear",
        ),
    ]
    regular = [
        f"{n % 3},{1_750_000_000_000 + n},{degrees},{20 * degrees + rng.gauss(0, 50):.1f},9,haze"
        for n, degrees in enumerate(round(rng.uniform(-5, 25), 1) for _ in range(40))
    ]
    return [*edge_cases, *regular, *[regular[0]] * 25]


def _make_text_samples(rng):
    edge_cases = [
        *(
            None,
            "",
            " ",
            " \t\n",
            "one",
            "  lead",
            "trail  ",
            "double  space",
            "no break",
        ),
        *("tab\tand\x0bline\r\nbreak", "a,b,c", "ÜBER über Uber", "The THE the a A an"),
        *("光度 ☀ Жар", "snake_case 42 é", "～ \U0001f324", "\U0001f324 ～"),
    ]
    samples = [
        (text, label, lang)
        for text in edge_cases
        for label, lang in ((1.0, "de"), (None, None))
    ]
    for n in range(60):
        words = rng.choices(["the", "a", "sky", "Sky.", ("rain", "sun")[n % 2]], k=8)
        label = (
            _maybe_inject_edge_case(rng, float(n % 2), (nan, 2.0)) if n % 3 else None
        )
        samples.append((" ".join(words), label, rng.choice(["en", "en", "EN", "und"])))
    return [
        *samples,
        *[("the same old story", label, "en") for label in (0.0, None)] * 22,
    ]


def _make_impressions(rng):
    edge_case_arrays = (
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [nan] * 3,
        [inf, 0.0, 1.0],
        [nan] * 8,
    )
    impressions = []
    for n in range(240):
        clicked = float(rng.random() < 0.4)
        signals = [
            1.0,
            clicked,
            clicked,
            rng.choice([0.0, -0.0]),
            float(n),
            n % 2,
            n % 3,
            n % 7,
        ]
        impressions.append(
            (
                BIG_ID + n // 2,
                EDGE_CASE_NAMES[n % len(EDGE_CASE_NAMES)],
                _maybe_inject_edge_case(
                    rng, n % 24, (None, -1, 2**31 - 2, 2**31 - 1, 2**40)
                ),
                _maybe_inject_edge_case(rng, float(n % 2), EDGE_CASE_NUMBERS),
                _maybe_inject_edge_case(
                    rng, [rng.random(), float(n % 3), clicked - n % 5], edge_case_arrays
                ),
                _maybe_inject_edge_case(
                    rng, round(rng.random() + clicked / 2, 1), EDGE_CASE_NUMBERS
                ),
                rng.choice([True, False, None]),
                rng.choice(["1", "01", "", None]),
                rng.choice([*EDGE_CASE_NAMES, f"site {n % 50}", f"site {n}"]),
                _maybe_inject_edge_case(rng, signals, edge_case_arrays),
                _maybe_inject_edge_case(rng, clicked, (None, nan, 2.0, inf)),
            )
        )
    return [*impressions, *[impressions[3]] * 120]


def _vectors(rng):
    vectors = [
        *(
            (None, None, [1.0]),
            (0, None, []),
            (-1, [], []),
            (2, None, None),
            (2, [0], None),
        ),
        *(
            (2, None, [1.0]),
            (2, None, [1.0, nan]),
            (2, None, [None, 1.0]),
            (2, [0], [inf]),
        ),
        *(
            (3, [1, 0], [1.0, 2.0]),
            (3, [1, 1], [1.0, 2.0]),
            (3, [3], [1.0]),
            (3, [-1], [1.0]),
        ),
        *((3, [None], [1.0]), (3, [0, None], [1.0, 2.0]), (3, [0], [1.0, 2.0])),
        *(
            (1, None, [-3.0]),
            (2, [], []),
            (3, [0, 2], [0.0, -0.0]),
            (101, [1, 100], [1e-9, 1e9]),
        ),
    ]
    for n in range(60):
        values = [
            rng.gauss(0, 1),
            0.0,
            0.1,
            1e6 + rng.random(),
            rng.choice([0.0, -0.0]),
        ]
        values += [float(rng.randrange(-1, i)) for i in range(1, 8)]
        indices = [i for i, value in enumerate(values) if value]
        vectors.append(
            (12, indices, [values[i] for i in indices]) if n % 2 else (12, None, values)
        )
    structs = [
        dict(zip(("width", "slots", "vals"), v))
        for v in [*vectors, *[vectors[-1]] * 40]
    ]
    return [
        (n, struct, (0.0, 1.0, None)[n % 3])
        for n, struct in enumerate([None, *structs])
    ]


def _make_points(rng, n_regular):
    origin = [0.0] * 8
    invalid = [
        None,
        [],
        [0.0] * 7,
        [0.0] * 9,
        [None, *origin[1:]],
        [nan, *origin[1:]],
        [inf] * 8,
    ]
    boundary_cases = [[-0.0] * 8, [1.5, *origin[1:]], [1.4999, *origin[1:]], [1e30] * 8]
    regular = [
        [rng.gauss(4 * (n % 3), 0.4) for _ in range(8)] for n in range(n_regular)
    ]
    return [*invalid, *regular, *boundary_cases, *[origin] * (n_regular // 2)]


def _sets(rng, n_regular):
    edge_cases = [
        None,
        [],
        [None],
        [3, None, 1, 3],
        [1],
        [1, 2, 3, 4, 5],
        [1, 2],
        list(range(-200, 200)),
    ]
    clusters = [range(10 * cluster, 10 * cluster + 8) for cluster in range(1, 4)]
    regular = [
        [1, *rng.sample(clusters[n % 3], 5), rng.randrange(999)]
        for n in range(n_regular)
    ]
    return [*edge_cases, *regular, *[[12, 11, 10, 1]] * (n_regular // 2)]
