"""Small versions of all tables. All rows, including malformed ones, are synthetic test data."""

import datetime
import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymeans.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

CORPUS_LINES = [
    "\N{BYTE ORDER MARK}red fish",
    "red fish blue fish",
    "red fish blue fish",
    "one  fish ",
    "",
    "   ",
    " red",
    "tab\tinside no\N{NO-BREAK SPACE}break line\N{LINE SEPARATOR}separator\t",
    "Fish fish, \N{GRINNING FACE} \N{REPLACEMENT CHARACTER} é e\N{COMBINING ACUTE ACCENT}",
    '"quoted, with comma" \\N null',
    "x" * 3000 + " again" * 5000,
]

REVIEW_LINES = [
    "product,user,rating,time",
    "",
    ",,,",
    "p1,u1",
    "p1,u1,",
    "p1,u1,,5",
    "p1;u1;4;5",
    "p1,u1,abc,1",
    'p1,u1,"4.0",1',
    "p1,u1,Infinity,1",
    "p1,u1,1e999,1",
    "p1,u1,nan,1",
    "p1,u1,-NaN,1",
    "p1,u1,4d,1",
    "p1,u1,0x1p2,1",
    "p1,u1,4\t,1",
    "p1,u1,4\N{LINE SEPARATOR}",
    "p1,u1,\N{ARABIC-INDIC DIGIT FOUR},1",
    "p1,u1,.,1",
    "p1,u1,1e,1",
    "p1,u1," + "1" * 20_000 + "x",
    ",,3",
    "p2,u7, NaN ,1",
    "p2,u2, 4.5 ,1710000000",
    "p2,u2,+4.0e0,1710000000,verified",
    "p3,u2,5.,1710000000000",
    "p4,u2,.5,unknown",
    '"p5", u2,1,-5,,',
    "p6,u3,10,0000000007",
]

LABELED_LINES = [
    "x,y,label",
    "",
    "1,2",
    "1,2,3,4",
    "1 2 3",
    ",2,3",
    "1,NaN,3",
    "1,-Infinity,3",
    "1,1e999,3",
    "1,2f,3",
    "1,2,2.0",
    "1,2, 2",
    "1,2,2 ",
    "1,2,-1",
    "1,2,6",
    "1,2,4294967298",
    "1,2,+2",
    "1,2,02",
    "1,2,-0",
    "1,2," + "0" * 30 + "5",
    " 1.5e0 , -2. ,3,,",
]

VECTOR_LINES = [
    "",
    "         ",
    "1 2 3 4 5 6 7 8",
    "1 2 3 4 5 6 7 8 9 10",
    " 2 3 4 5 6 7 8 9",
    "1  3 4 5 6 7 8 9",
    "1,2,3,4,5,6,7,8,9",
    "1\t 2 3 4 5 6 7 8 9",
    "1 2 3 4 5 6 7 NaN 9",
    "1 2 3 4 5 6 7 -1e999 9",
    "1 2 3 4 5 6 7 8x 9",
    "1 2 3 4 5 6 7 8 n/a",
    "+1 2. .3 4e0 5 6 7 8 9   ",
]

# The last two straddle New York's daylight saving time transition, which skips 2:30.
TIMESTAMPS = [
    datetime.datetime(2024, 1, 31, 23, 59, 59, 999_999),
    datetime.datetime(2024, 2, 1),
    datetime.datetime(2024, 2, 8),
    datetime.datetime(2024, 3, 3, 2, 30),
    datetime.datetime(2024, 3, 10, 2, 30),
]
_EDGE_CASE_TIMESTAMPS = [
    *TIMESTAMPS,
    None,
    datetime.datetime(1969, 12, 31, 23, 59, 59, 500_000),
]


def make_invalid_vectors(width: int) -> list:
    """Return vectors that are null, have the wrong width, or contain null or non-finite values."""
    prefix = [1.0] * (width - 1)
    return [
        None,
        [],
        prefix,
        [*prefix, 1.0, 1.0],
        *([*prefix, invalid] for invalid in (None, nan, inf, -inf)),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, NaN, duplicates, singleton and zero-variance clusters, and malformed lines."""
    rng = random.Random(7)

    def sample_vector(center: float, width: int) -> list[float]:
        return [round(rng.gauss(center, 1.0), 3) for _ in range(width)]

    def add_row_ids(rows) -> list[tuple]:
        return [(2**40 + 3 * i, *row) for i, row in enumerate(rows)]

    def make_raw_rows(lines: list[str]) -> list[tuple]:
        return add_row_ids(
            (rng.choice(["a.txt", "A.txt", ""]), line) for line in lines + lines[::3]
        )

    products = ["", " p1", "P1", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}", None]
    products += [f"p{i}" for i in range(20)]
    users = ["", "u1 ", "ü", None, *(f"u{i}" for i in range(25)), *["bulk"] * 15]
    reviews = [
        (rng.choice(products), rng.choice(users), rng.randint(-2, 20) / 2)
        for _ in range(300)
    ]
    reviews += reviews[:20] + [
        ("p1", "u1", None),
        ("p1", "u4", nan),
        ("only", "once", 5.0),
    ]
    reviews += [
        ("p1", "up", inf),
        ("p2", "up", 1.0),
        ("p3", "down", -inf),
        ("p4", "down", 1.0),
    ]

    labeled_points = [
        (sample_vector(100 + 2 * label, 2), label)
        for label in [0] * 260 + [1, 2, 3] * 15
    ]
    labeled_points += labeled_points[:5] + [([118.7, 0.1], 4)] * 7 + [([90.0, 90.0], 5)]
    labeled_points += [([1.0, 1.0], label) for label in (None, -1, 7, 99)]
    labeled_points += [(vector, 1) for vector in make_invalid_vectors(2)]

    vectors = [sample_vector(4 * rng.randint(0, 5), 8) for _ in range(150)]
    embeddings = [
        (sample_vector(label / 4, 64), label)
        for label in [*range(9)] * 5 + [0] * 30 + [9]
    ]
    embeddings += [(sample_vector(0, 64), None), (sample_vector(0, 64), 12)]
    embeddings += [(vector, 1) for vector in make_invalid_vectors(64)]
    texts = ["a b\r\nc\rd\n\ne\n", "\n", "ends with\r", "  \r\r\n", *CORPUS_LINES]
    return {
        **make_empty_tables(),
        "corpus_lines": add_row_ids(
            (
                rng.choice([None, "", "news", "NEWS"]),
                line,
                rng.choice(_EDGE_CASE_TIMESTAMPS),
                rng.choice(TIMESTAMPS),
            )
            for line in CORPUS_LINES * 2
        )
        + [
            (
                -1,
                "wordless",
                " ",
                datetime.datetime(2024, 5, 5),
                datetime.datetime(2024, 5, 5),
            )
        ],
        "documents": add_row_ids(
            [
                *((text, rng.choice(["en", "EN", None])) for text in texts),
                ("", "xx"),
                (None, "yy"),
            ]
        ),
        "product_reviews": [
            (*row, rng.choice(_EDGE_CASE_TIMESTAMPS), rng.choice(TIMESTAMPS))
            for row in reviews
        ],
        "review_lines": make_raw_rows(
            REVIEW_LINES + [f"{p},{u},{r},1709433000" for p, u, r in reviews[:40]]
        ),
        "clustered_points": add_row_ids(
            (*row, rng.choice(TIMESTAMPS)) for row in labeled_points
        ),
        "clustered_lines": make_raw_rows(
            LABELED_LINES
            + [f"{x},{y},{label}" for (x, y), label in labeled_points[:318]]
        ),
        "vector_points": add_row_ids(
            (vector, rng.choice(TIMESTAMPS))
            for vector in vectors + vectors[:9] + make_invalid_vectors(8)
        ),
        "vector_lines": make_raw_rows(
            VECTOR_LINES + [" ".join(map(str, [*v, "tag"])) for v in vectors]
        ),
        "embeddings": add_row_ids(embeddings),
    }


def make_empty_tables() -> dict[str, list[tuple]]:
    """Build tables that are empty except for the initial centres and anchor points.

    The centres for k=10 include two identical centres and one outlier.
    """
    rng = random.Random(11)
    centers = {
        (k, cluster_no): [rng.gauss(20 * cluster_no / k, 1.0) for _ in range(8)]
        for k in range(2, 13)
        for cluster_no in range(k)
    }
    centers[10, 4], centers[10, 9] = centers[10, 2], [1e4] * 8
    anchors = [
        (
            panel,
            [
                rng.gauss(100 + 2 * cluster_no, 1.0),
                rng.gauss(100 + 2 * cluster_no, 1.0),
            ],
            cluster_no,
        )
        for panel in "abcd"
        for cluster_no in [*range(6)] * 2
        if (panel, cluster_no) != ("b", 3)
    ]
    return {
        **{name: [] for name in SCHEMAS},
        "start_centers": [
            (i, *key, center) for i, (key, center) in enumerate(centers.items())
        ],
        "anchor_points": [
            (i, *anchor) for i, anchor in enumerate(anchors + anchors[:1])
        ],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as one Parquet file and return the output directory."""
    for name, rows in tables.items():
        columns = [column.split(" ") for column in SCHEMAS[name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
