"""Small edge-case versions of the standard tables. All data, valid or malformed, is synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairscope.sources.tables import SCHEMAS, STORED_DIM, table_path

START_TIME = datetime(2025, 3, 3, 22, tzinfo=timezone.utc)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

SITES = [
    "hot.example",
    *(f"s{i}.example" for i in range(24)),
    *(
        "",
        " hot.example",
        "HOT.example",
        '"quoted".example',
        "tab\t.example",
        "two\nlines.example",
    ),
    *("caf\xe9.example", "cafe\N{COMBINING ACUTE ACCENT}.example", "～", "\U00020bb7"),
]
ADDRESSES = [*(f"192.0.2.{i}" for i in range(40)), "", "-", "2001:db8::1"]
FILE_NAMES = [
    "part-00000",
    "part-10",
    "part-9",
    "part-a b+c%20=d:e",
    "part-\xe9.gz",
    "_hidden",
    "Z",
]

_EDGE_CASE_PAIRS = [
    *(
        "",
        "\t",
        "3\t",
        "\t4",
        " \t4",
        "1\t2\t3",
        "7",
        "1.0\t2",
        " +007\t-0 ",
        "5\t-1",
        "x\t1",
    ),
    *(
        "2147483648\t1",
        "-2147483648\t1",
        "1\t\N{FULLWIDTH DIGIT TWO}",
        "1\t2\x85",
        '"1"\t2',
    ),
]
_EDGE_CASE_NUMBERS = [
    "",
    " 1e-3 ",
    "+.5",
    "5.",
    "1E+2",
    "nan",
    "inf",
    "1d",
    "1e999",
    "0,25",
    "1e",
    "0x1p3",
]
_VALID_SCORE_LINES = [
    *(
        "",
        "\t\t\t",
        'a\t"b\tc"\t1\t0',
        '"a"\t"say ""hi"""\t"2"\t" 1e-2 "',
        '""\tNULL\t\t-.5',
    ),
    *('a\\\tb"c\t +3 \t1.', " a \tb\t-9223372036854775808\t", "a\tb\t\t2", "a\tb\t1\t"),
]
_INVALID_SCORE_LINES = [
    *(
        "ip\tsite\tnum\tdot",
        "a\tb\t1",
        "a\tb\t1\t2\t",
        'a\t"b\t1\t2',
        'a\t"b"c\t1\t2',
        " ",
    ),
    *(
        "a\tb\t9223372036854775808\t1",
        "a\tb\t1\tNaN",
        "a\tb\t \t1",
        "a\tb\t1.0\t1",
        "a\tb\t1\t1f",
    ),
]
_VALID_MEMBERSHIP_LINES = ["", "\t\t", '"open\t1\t2', 'a"b\\\t +1 \t', "NULL\t\t-3"]
_INVALID_MEMBERSHIP_LINES = [
    "site\tnum\tcluster",
    'a\t"1"\t2',
    "a\t1",
    "a\t1\t2\t",
    '"a\tb"\t1\t2',
    "a\t \t2",
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all tables with edge-case rows and skewed keys.

    One site, one file and one duplicated impression each make up about a third of their tables.
    """
    rng = random.Random(7)
    tables = {
        "impressions": _generate_impressions(rng),
        "site_records": _generate_site_records(rng),
        "ip_records": _generate_ip_records(rng),
        "pair_lines": _assign_lines_to_files(rng, _generate_pair_lines(rng)),
        "vector_lines": _assign_lines_to_files(rng, _generate_vector_lines(rng)),
        "score_lines": _generate_deliveries(
            rng, "{}\ts\t{}\t0.5", _VALID_SCORE_LINES, _INVALID_SCORE_LINES
        ),
        "member_lines": _generate_deliveries(
            rng, "s{}\t{}\t4", _VALID_MEMBERSHIP_LINES, _INVALID_MEMBERSHIP_LINES
        ),
        "ip_vectors": zip(
            range(0, 80, 2), ADDRESSES[3:], _generate_vectors(rng, 40), strict=True
        ),
        "site_vectors": _generate_site_vectors(rng),
        "id_pairs": _generate_id_pairs(rng),
        "step_log": _generate_step_log(rng),
        "start_centers": _generate_centers(rng),
        "events": _generate_events(rng),
        "customer": [(key, "c", ["A", "a", None][key % 3]) for key in range(6)],
        "audits": _generate_audits(rng),
    }
    for name, rows in tables.items():
        _write_table(output_dir, name, rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write all tables with no rows, except for the initial cluster centers."""
    for name in SCHEMAS:
        _write_table(
            output_dir,
            name,
            _generate_centers(random.Random(7)) if name == "start_centers" else [],
        )
    return str(output_dir)


def _write_table(output_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    random.Random(1).shuffle(records)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_path(str(output_dir), name)
    )


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_vector(rng: random.Random) -> list[float]:
    cluster = rng.randrange(4)
    return [rng.gauss(1.5 * (pos == cluster), 0.15) for pos in range(STORED_DIM)]


def _generate_vectors(
    rng: random.Random, count: int
) -> list[list[float | None] | None]:
    base = _generate_vector(rng)
    edge_cases = [None, [], base[:5], [*base, 1.0], [0.0] * STORED_DIM, base, base]
    edge_cases += [
        [*base[1:], value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    valid_vectors = [_generate_vector(rng) for _ in range(count - len(edge_cases))]
    return [*valid_vectors[:3], *edge_cases, *valid_vectors[3:]]


def _generate_impressions(rng: random.Random) -> Iterator[tuple]:
    delays = [timedelta(minutes=1)] * 12 + [
        timedelta(hours=h) for h in (5, 24, 25, -30)
    ]
    for imp_id in range(2200):
        ts = START_TIME + timedelta(minutes=rng.randrange(0, 300, 5))
        impression = (
            imp_id,
            None if imp_id % 97 == 96 else ts,
            ts + rng.choice(delays),
            _skewed_choice(rng, [ADDRESSES[4], *ADDRESSES, None]),
            (
                _skewed_choice(rng, [*SITES, None, "uncatalogued.example"])
                if imp_id
                else SITES[0]
            ),
            rng.choice(["top", "side", None]),
            rng.choice([None, 10, 250]),
            "made-up agent",
        )
        yield from [impression] * (1100 if imp_id == 0 else 1 + (imp_id % 50 == 0))


def _generate_site_records(rng: random.Random) -> Iterator[tuple]:
    for site in [*SITES[:-3], None, "unvisited.example", SITES[0], *[SITES[1]] * 15]:
        slot = rng.choice(["top", "side", None])
        category = rng.choice(["news", "", None])
        yield site, slot, category, rng.choice([None, 5]), rng.choice(
            [None, [], ["a", None]]
        )


def _generate_ip_records(rng: random.Random) -> Iterator[tuple]:
    locations = [
        None,
        {"country": None, "town": None},
        {"country": "ZZ", "town": "Nowhere"},
    ]
    for address in [*ADDRESSES[2:], None, ADDRESSES[4]]:
        yield address, "net", rng.choice(["home", None]), rng.choice(locations)


def _generate_site_vectors(rng: random.Random) -> Iterator[tuple]:
    sites = [*SITES[:20], *SITES[23:], "unvisited.example"]
    for i, vector in enumerate(_generate_vectors(rng, len(sites))):
        bias = {1: None, 15: math.nan}.get(i, rng.gauss(0, 0.5))
        yield -1 if i == 16 else i + 3 * (i > 20), sites[i], vector, bias


def _generate_id_pairs(rng: random.Random) -> Iterator[tuple]:
    for i in range(1500):
        input_id = rng.choice([*range(0, 80, 2), 1, -1, None])
        yield i**3 - 50, _skewed_choice(rng, FILE_NAMES), input_id, _skewed_choice(
            rng, [*range(40), -1, None]
        )


def _generate_step_log(rng: random.Random) -> Iterator[tuple]:
    for run_id, worker in [
        (run_id, worker) for run_id in range(3) for worker in range(3 + run_id)
    ]:
        for step in range(3125, 50_001, 3125):
            loss = rng.choice([900.0] * 30 + [None, math.nan, math.inf])
            seconds = rng.choice([4.0 + worker] * 30 + [None, math.nan, 0.0, -40.0])
            ts = START_TIME + timedelta(hours=rng.randrange(9))
            yield from [
                (run_id, worker, step, 3125, loss, seconds, ts)
            ] * _random_copy_count(rng)


def _random_copy_count(rng: random.Random) -> int:
    return rng.choice([1] * 20 + [0, 2, 3])


def _generate_centers(rng: random.Random) -> Iterator[tuple]:
    """Yield a small set of initial centers for each standard value of k.

    Sets with k > 2 also include an outlier, a duplicate and a truncated center.
    """
    for k in (2, 10, 50, 200, 2000):
        centers = [_generate_vector(rng) for _ in range(min(k, 12))]
        edge_cases = [[-9.0] * STORED_DIM, centers[1], centers[0][:3]] if k > 2 else []
        yield from (
            (k, 2 * i, center) for i, center in enumerate([*centers, *edge_cases])
        )


def _generate_events(rng: random.Random) -> Iterator[tuple]:
    for event_id in range(400):
        value = rng.choice([1.25, -3.0, None, math.nan, math.inf])
        yield event_id // 2, _skewed_choice(rng, [*range(8), None]), "click", value


def _generate_audits(rng: random.Random) -> Iterator[tuple]:
    for audit_id in range(150):
        side, names = rng.choice([("input", ADDRESSES), ("label", SITES)])
        side = rng.choice([side] * 9 + [None, "Input"])
        name = rng.choice([*names, None])
        yield from [
            (audit_id, side, name, rng.choice([True, False, None]))
        ] * _random_copy_count(rng)


def _generate_pair_lines(rng: random.Random) -> list[str]:
    valid_lines = (
        f"{rng.randrange(30)}\t{_skewed_choice(rng, range(20))}" for _ in range(1400)
    )
    return [f"{BYTE_ORDER_MARK}1\t2", *valid_lines, *["3\t0"] * 700, *_EDGE_CASE_PAIRS]


def _generate_vector_lines(rng: random.Random) -> list[str]:
    def format_line(site: str, count: str, values: Iterable) -> str:
        return "\t".join([site, count, *map(str, values)])

    sites = [site for site in SITES if site.isprintable()]
    counts = ["1", "7", " +40 ", "0", "-2", "", "n/a", "40"]
    lines = [
        format_line(rng.choice(sites), rng.choice(counts), _generate_vector(rng))
        for _ in range(90)
    ]
    lines += [lines[0]] * 45
    lines += [
        format_line("odd", "1", [text, *_generate_vector(rng)[1:]])
        for text in _EDGE_CASE_NUMBERS
    ]
    zero_vector_line = format_line("zero", "1", ["-0.0"] * STORED_DIM)
    return [
        *lines,
        zero_vector_line,
        "",
        "site",
        "site\t1",
        "site\t1\t0",
        f"{lines[1]}\t",
    ]


def _assign_lines_to_files(
    rng: random.Random, lines: Iterable[str], files=FILE_NAMES
) -> Iterator[tuple]:
    line_counts = Counter()
    for line in lines:
        file_name = _skewed_choice(rng, files)
        line_counts[file_name] += 1
        yield file_name, line_counts[file_name], line


def _generate_deliveries(
    rng: random.Random, template: str, valid_lines: list[str], invalid_lines: list[str]
) -> Iterator[tuple]:
    """Yield rows for deliveries with varying numbers of invalid lines.

    Covers clean deliveries, one per kind of invalid line, and ones at and above ten invalid lines.
    """
    error_cases = [
        [],
        [],
        [],
        *([line] for line in invalid_lines),
        invalid_lines[:1] * 10,
        invalid_lines * 2,
    ]
    for delivery_id, error_lines in enumerate(error_cases, start=-1):
        random_lines = [
            template.format(rng.randrange(4), rng.randrange(3)) for _ in range(6)
        ]
        rows = _assign_lines_to_files(
            rng,
            [*random_lines, *valid_lines, *error_lines],
            [FILE_NAMES[0], *FILE_NAMES[3:5]],
        )
        yield from ((delivery_id, *row) for row in rows)
    yield from (
        (delivery_id, "notes.txt", 1, "not a data file") for delivery_id in (0, 99)
    )
