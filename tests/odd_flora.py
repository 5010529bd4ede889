"""A small plant dataset covering edge cases. All names, codes and corrupted bytes are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# "bar" is listed but has no plants, "jes" has plants but is not listed.
LISTED_STATES = (
    "vel hri gav bar ple mur hul ysk mar fel dor kes pel wex nul daz".split()
)
REGIONS = [
    ["vel", "dor", "kes", "pel", "jes"],
    ["hri", "ysk", "nul", "mur"],
    ["gav", "mar", "fel", "ple", "hul"],
]
UNLISTED_CODES = ["wex", "daz", "VEL", " vel", "", "é", "\U0001f331", "\uff5a"]
EDGE_CASE_NAMES = [
    "",
    " ",
    "Rosa",
    "rosa ",
    'o\'s "weed"',
    "e\u0301rica",
    "érica",
    "\uff5aea",
    "\U0001f331",
    "x" * 1100,
]
START_TIME = datetime(2022, 1, 31, 20, tzinfo=UTC)
STRINGS = pa.list_(pa.string())
INSTANT = pa.timestamp("us", "UTC")


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a directory of several Parquet files so that it is read as multiple partitions."""
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            row_indices = pa.array(range(part, table.num_rows, 3), pa.int64())
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def _to_arrow_table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def sometimes(self, edge_cases: list, default, probability: float = 0.1):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def ids(self, count: int) -> list[int]:
        return [-7, 2**40 + 3, *self.random.sample(range(3 * count), count - 2)]

    def name(self) -> str:
        return self.sometimes(EDGE_CASE_NAMES, f"plant {self.random.randrange(90)}")

    def codes(self) -> list[str]:
        regions = self.random.sample(REGIONS, self.sometimes([2], 1, 0.15))
        codes = [
            code for region in regions for code in region if self.random.random() < 0.75
        ]
        codes += ["hri"] if "ysk" in codes or "hul" in codes else []
        codes += self.sometimes([[code] for code in UNLISTED_CODES] + [codes], [], 0.3)
        return self.random.sample(codes, len(codes))

    def code(self) -> str | None:
        return self.sometimes(
            [None, "a,b", *UNLISTED_CODES],
            self.random.choice(self.random.choice(REGIONS)),
        )

    def states(self) -> list | None:
        return self.sometimes([None, [], [None], [None, *self.codes()]], self.codes())

    def lines(self) -> pa.Table:
        rows = []
        for file_name in ["list-9.data", "list-10.data", "list", "list é.gz", "_list"]:
            offset = 0
            for line_number in range(25):
                default_line = ",".join([self.name(), *self.codes()])
                text = self.sometimes(
                    ["", self.name(), default_line + ",", ",vel"], default_line, 0.2
                )
                text = (
                    "\ufeff" + text if (file_name, line_number) == ("list", 0) else text
                )
                rows.append((file_name, offset, text))
                offset += len(text.encode()) + 1
        self.random.shuffle(rows)
        return _to_arrow_table(
            rows, file_name=pa.string(), byte_offset=pa.int64(), line_text=pa.string()
        )

    def revisions(self, basket_ids: list[int]) -> pa.Table:
        rows = []
        for revision_id in self.ids(70):
            basket_id = self.sometimes(
                [basket_ids[0]], self.random.choice([*basket_ids[:40], 9001, 9002]), 0.3
            )
            revised_at = START_TIME + timedelta(days=self.random.randrange(6))
            received_at = revised_at + timedelta(days=self.random.randrange(40))
            payload = (self.sometimes([None], self.name()), self.states())
            rows.append(
                (
                    revision_id,
                    basket_id,
                    self.random.random() < 0.25,
                    *payload,
                    revised_at,
                    received_at,
                )
            )
        columns = {
            "plant": pa.string(),
            "states": STRINGS,
            "revised_at": INSTANT,
            "received_at": INSTANT,
        }
        return _to_arrow_table(
            rows + rows[:6],
            revision_id=pa.int64(),
            basket_id=pa.int64(),
            withdrawn=pa.bool_(),
            **columns,
        )

    def sightings(self, sites: list[tuple]) -> pa.Table:
        rows = []
        for sighting_id in self.ids(700):
            site_id, _, habitat = self.sometimes(
                [sites[0]], self.random.choice(sites[:-3]), 0.3
            )
            habitat_plant = f"{habitat} plant {self.random.randrange(5)}"
            plant = self.sometimes(
                [None, "two\nlines", "a, b"],
                self.sometimes([self.name()], habitat_plant, 0.4),
                0.04,
            )
            seen_at = START_TIME + timedelta(
                hours=self.random.randrange(12),
                days=self.random.choice([0, 28, 59, 150]),
            )
            delay = timedelta(
                hours=self.random.choice([-2, 1, 30, 720, 2000]),
                microseconds=self.random.randrange(2),
            )
            reported_site_id = self.sometimes([None, 9999], site_id)
            rows.append(
                (
                    sighting_id,
                    plant,
                    self.code(),
                    reported_site_id,
                    self.sometimes([None], seen_at),
                    seen_at + delay,
                )
            )
        columns = {
            "state_code": pa.string(),
            "site_id": pa.int64(),
            "seen_at": INSTANT,
            "received_at": INSTANT,
        }
        return _to_arrow_table(
            rows + rows[:30], sighting_id=pa.int64(), plant=pa.string(), **columns
        )

    def embeddings(self) -> pa.Table:
        invalid_vectors = [
            None,
            [],
            [1.0],
            [1.0, None, 2.0],
            [1.0, float("nan"), 2.0],
            [float("-inf"), 0.0, 0.0],
        ]
        vectors = [[self.random.gauss(i % 4, 1) for _ in range(3)] for i in range(50)]
        vectors += [*invalid_vectors, [0.0, float("inf"), 0.0], *[vectors[0]] * 25]
        return _to_arrow_table(
            list(zip(self.ids(len(vectors)), vectors)),
            vec_id=pa.int64(),
            embedding=pa.list_(pa.float32()),
        )

    def warehouse(self) -> dict[str, pa.Table]:
        def generate_foreign_key(num_keys: int) -> int | None:
            return self.sometimes([None, 999], self.random.randrange(num_keys))

        line_items = [
            (
                self.random.randrange(82),
                generate_foreign_key(30),
                self.random.choice(["R", "R", "r", None]),
            )
            for _ in range(300)
        ]
        parts = [(key, self.sometimes([None], f"Brand#{key % 6}")) for key in range(30)]
        return {
            "lineitem": _to_arrow_table(
                line_items,
                l_orderkey=pa.int64(),
                l_partkey=pa.int64(),
                l_returnflag=pa.string(),
            ),
            "orders": _to_arrow_table(
                [(key, generate_foreign_key(20)) for key in range(80)],
                o_orderkey=pa.int64(),
                o_custkey=pa.int64(),
            ),
            "customer": _to_arrow_table(
                [(key, generate_foreign_key(6)) for key in range(20)],
                c_custkey=pa.int64(),
                c_nationkey=pa.int32(),
            ),
            "nation": _to_arrow_table(
                [(key, f"NATION_{key}") for key in range(6)],
                n_nationkey=pa.int32(),
                n_name=pa.string(),
            ),
            "part": _to_arrow_table(parts, p_partkey=pa.int64(), p_brand=pa.string()),
        }


# Synthetic uploads; the last four are deliberately corrupted or mislabelled.
UPLOADS = [
    ("utf-8", b"a,vel\r\nb,dor,\n\nc\rd,kes"),
    (None, "\ufeff\ufeffé,vel\n\u2028,\x85\n".encode()),
    ("utf-8", "\ufeff".encode()),
    ("utf-8", b""),
    ("utf-8", b"\n"),
    ("utf-8", b"a\r\r\n\n\r"),
    ("latin-1", b"\xef\xbb\xbf\xe9,\x85\x00\xff\r"),
    ("utf-8", b"\xe9,vel\n"),
    ("utf-8", b"\xed\xa0\x80"),
    (None, b"\xc0\xaf"),
    ("UTF-8", b"a,vel\n"),
]


def generate_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all input tables, including nulls, duplicates, ties, hot keys and edge-case strings."""
    generator = _TableGenerator(seed)
    baskets = [
        (key, generator.sometimes([None, "a,b"], generator.name()), generator.states())
        for key in generator.ids(120)
    ]
    habitats = ["marsh", "dune", "heath", None]
    sites = [
        (
            key,
            generator.code(),
            "Dune" if key == -7 else generator.random.choice(habitats),
        )
        for key in generator.ids(48)
    ]
    zones = [
        (code, None, zone) for zone, region in zip("cAb", REGIONS) for code in region
    ]
    zones += [("bar", None, "barren"), ("old", None, "retired"), ("wex", "Wex", None)]
    string_type, int64_type = pa.string(), pa.int64()
    membership_probes = [
        (key, generator.sometimes([None], generator.name()), generator.code())
        for key in generator.ids(80)
    ]
    distance_probes = [
        (key, generator.code(), generator.sometimes(["bar"], generator.code()))
        for key in generator.ids(60)
    ]
    state_list = [(code, 3 * i - 4) for i, code in enumerate(LISTED_STATES)]
    uploads = [(key, *upload) for key, upload in enumerate(UPLOADS)]
    return generator.warehouse() | {
        "plant_lines": generator.lines(),
        "plant_baskets": _to_arrow_table(
            baskets, basket_id=int64_type, plant=string_type, states=STRINGS
        ),
        "basket_revisions": generator.revisions([key for key, _, _ in baskets]),
        "basket_uploads": _to_arrow_table(
            uploads,
            upload_id=int64_type,
            text_encoding=string_type,
            file_bytes=pa.binary(),
        ),
        "sightings": generator.sightings(sites),
        "survey_sites": _to_arrow_table(
            sites, site_id=int64_type, state_code=string_type, habitat=string_type
        ),
        "membership_probes": _to_arrow_table(
            membership_probes,
            probe_id=int64_type,
            plant=string_type,
            state_code=string_type,
        ),
        "distance_probes": _to_arrow_table(
            distance_probes,
            probe_id=int64_type,
            state_a=string_type,
            state_b=string_type,
        ),
        "range_probes": _to_arrow_table(
            [(key, generator.states()) for key in generator.ids(50)],
            probe_id=int64_type,
            states=STRINGS,
        ),
        "state_list": _to_arrow_table(
            state_list, state_code=string_type, list_pos=int64_type
        ),
        "state_names": _to_arrow_table(
            zones, state_code=string_type, state_name=string_type, zone_name=string_type
        ),
        "embeddings": generator.embeddings(),
    }
