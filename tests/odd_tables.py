"""Small synthetic tables covering edge cases: ties, duplicates, cycles and empty values."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlgraph.sources.tables import TABLE_SCHEMAS
from tests.helpers import link, visit

HOSTS = [
    *(
        "a.test",
        "www.a.test",
        "ac.test",
        "x.ac.test",
        "lilac.test",
        "b.co.example",
        "co.example",
        "test",
    ),
    *(
        "s.north.region.test",
        "m.city.region.test",
        "192.0.2.1",
        "[::1]",
        "é.test",
        "\N{GRINNING FACE}.test",
        "ｚ.test",
    ),
]
PATHS = ["", "/1", "/2", "/3", "/4", "?p=1"]
EDGE_CASE_URLS = [
    "",
    "http://",
    "http:///x",
    "mailto:a@ac.test",
    "/relative",
    "http://u@a.test:80/1",
    "ftp://a.test",
]
STATUSES = ["200"] * 12 + [
    "301",
    "301",
    "302",
    "308",
    "404",
    "410",
    "429",
    "503",
    "",
    "4 E",
    "a",
]
TIME_OFFSETS = [0, 1, 2, 1800, 1801, 3600, 3601, 5402]
BASE_TIMESTAMPS = [1609459199, 1656633600, 1672531200]
DESCRIPTIONS = {
    "a": ["", " ", "Home", "HOME", "read\xa0 on", "Été"],
    "area": [""],
    "script": [""],
    "form": ["POST", " post ", "get", "poſt"],
    "link": ["icon"] * 20 + ["canonical", "x Canonical", "noncanonical"],
}


def make_edge_case_markers(seed=0, num_fetches=500):
    rng = random.Random(seed)
    urls = [f"http://{host}{path}" for host in HOSTS for path in PATHS] + EDGE_CASE_URLS
    unvisited = [
        f"http://a.test/cal?d={day}&s={day % 3}{'&' * (day % 2)}" for day in range(30)
    ]
    rows = []
    for _ in range(num_fetches):
        source = rng.choice(urls)
        date = rng.choice(BASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS)
        status = rng.choice(STATUSES)
        page_fields = {
            "origin": rng.choice(["one", "one", "two", "", "a/b=%"]),
            "secure": rng.random() < 0.1,
            "host": rng.choice(
                ["test.a", "Test:443.A", "test.a.www", ":80", "", "test..x", "É.x"]
            ),
        }
        fetch_rows = [
            visit(
                source,
                date,
                status,
                "" if status == "200" else rng.choice(urls + unvisited[:5]),
                **page_fields,
            )
        ]
        fetch_rows += [link(source, "http://a.test", date, **page_fields)] * (
            rng.random() < 0.9
        )
        for tag in rng.choices(["a", "a", "a", *DESCRIPTIONS], k=rng.randrange(4)):
            fetch_rows.append(
                link(
                    source,
                    rng.choice(urls + unvisited),
                    date,
                    tag,
                    rng.choice(DESCRIPTIONS[tag]),
                    **page_fields,
                )
            )
        rows += fetch_rows[rng.random() < 0.1 :] * rng.choice([1, 1, 1, 2, 3])
    rows.append(visit("http://alone.test", BASE_TIMESTAMPS[0], origin="shares nothing"))
    rng.shuffle(rows)
    return rows


def write_tables(data_dir, **tables):
    """Write every table as Parquet with the given rows, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_link_store(data_dir):
    # Deliberately corrupted log lines.
    entry = '{"SourcePage":"p","ErrorType":"Not an URL","Message":"m"}'
    lines = [
        entry,
        entry,
        "",
        " ",
        entry[:-1],
        entry + "x",
        entry + entry,
        f"[{entry}]",
        f"{entry},{entry}",
        entry + "]",
    ]
    lines += [
        '{"ErrorType":1}',
        "{'ErrorType':'x'}",
        '{"ErrorType":"Not an URL","Message":2,"SourcePage":null}',
        "null",
    ]
    return write_tables(
        data_dir,
        stored_markers=make_edge_case_markers(),
        suffix_rules=[
            ("test",),
            ("co.example",),
            ("ac.test",),
            ("*.region.test",),
            ("!city.region.test",),
            ("www.*.test",),
        ],
        start_urls=[
            (" HTTPS://A.test:443/#x", True),
            ("http://a.test/", None),
            ("a.test", True),
            ("http://new.test", False),
        ],
        error_lines=[("a.json.gz", line) for line in lines]
        + [("b", r'{"ErrorType":"Not an URL","Message":"\"\n"}')],
    )
