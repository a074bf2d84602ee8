"""Random tables sampled from small pools of edge-case values, so that ties, duplicates and nulls are frequent.

All data, including the malformed lines, is synthetic.
"""

import random
from datetime import datetime, time, timedelta

from dockcast.settings import GROUP_LABELS
from tests.builders import at, jan

WAREHOUSES = ["WH0"] * 8 + [
    "WH0  ",
    "WH01",
    "WH1",
    "WH1",
    "WH1 ",
    " WH0",
    "wh0",
    "",
    " ",
    'W"H',
    "W\tH",
    "#W",
    None,
]
OPTIONS = ["std"] * 4 + [
    "eco",
    "next",
    "same",
    "two",
    "odd",
    "STD",
    "rel\u00e9",
    "rele\u0301",
    "",
    None,
]
METHODS = ["ground"] * 3 + ["air", "air ", "bike", None]
CARRIERS = ["C1"] * 3 + ["C2", "c1", "", None]
SORT_CODES = ["S1"] * 5 + [
    "S1 ",
    " S1",
    "",
    None,
    "a,b",
    'say "x"',
    "a\n1,b",
    "cr\r",
    "\\",
    "\uff5e",
    "\U0001f600",
]
SCOPES = [1] * 12 + [2, None]
VALUES = [0.0, -0.0, 0.5, 1.0, 2.5, 3.5, 7.0, 10.0, 45.0, 123.456] * 3
EDGE_CASE_VALUES = [
    None,
    -2.5,
    1e12,
    1e12 + 1,
    1e300,
    float("nan"),
    float("inf"),
    float("-inf"),
]
TITLES = ["run-a"] * 4 + [f"run/{number}" for number in range(10)] + ["", "Run-A"]
CLOCK_TIMES = [
    "00:00",
    "00:30",
    "01:58",
    "01:59:59",
    "14:30",
    "14:30:59.999999",
    "22:00",
    "22:01",
    "23:59:59",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(min_offset: int, max_offset: int):
        return jan(19) + timedelta(days=rng.randint(min_offset, max_offset))

    def maybe_corrupt(value, *edge_cases):
        return choice(edge_cases or [None]) if rng.random() < 0.06 else value

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 8)

    def make_item() -> dict:
        ship_day = choice([random_date(-60, 9), random_date(-12, 4)])
        load_date = ship_day + timedelta(days=choice([0, 0, 0, 1, -1, 6, 7, 20]))
        return dict(
            shipment_id=maybe_corrupt(
                choice([1, 11, 12, 112, rng.randint(0, 99)]), None, -1, 2**63 - 1
            ),
            package_id=maybe_corrupt(choice([1, 2, 3, 11, 12, 23, 123, None]), 0, -1),
            warehouse_id=choice(WAREHOUSES),
            ship_day=maybe_corrupt(ship_day),
            ship_method=maybe_corrupt(choice(METHODS), "unlisted"),
            ship_option=maybe_corrupt(choice(OPTIONS), "unlisted"),
            region_id=maybe_corrupt(choice(SCOPES), 3),
            entity_id=choice(SCOPES),
            loaded_at=datetime.combine(
                load_date, choice([time.min, time(12), time.max])
            ),
        )

    def make_forecast() -> dict:
        target_date = choice([random_date(-40, 12), random_date(-2, 4)])
        return dict(
            region=maybe_corrupt(choice(["R1", "R1", "R2"])),
            org=maybe_corrupt(choice(["O1", "O1", "O2"])),
            forecast_date=maybe_corrupt(
                target_date - timedelta(days=choice([-1, 0, 1, 3, 3, 9]))
            ),
            target_date=maybe_corrupt(target_date),
            warehouse_id=maybe_corrupt(choice(WAREHOUSES), "NEW"),
            flow=maybe_corrupt("out", "direct", None),
            metric_name=maybe_corrupt(
                "shipments", "units", "Shipments", "shipments ", None
            ),
            metric_value=choice(VALUES + EDGE_CASE_VALUES),
        )

    def make_option_group() -> dict:
        return dict(
            ship_option=choice(OPTIONS[3:]),
            region_id=choice(SCOPES),
            entity_id=choice(SCOPES),
            group_type=choice(["outbound"] * 6 + ["Outbound", "inbound", None]),
            group_name=choice(
                [*GROUP_LABELS, *GROUP_LABELS, "standard", "OTHER", None]
            ),
        )

    def make_method_group() -> dict:
        return dict(
            ship_method=choice(METHODS),
            region_id=choice(SCOPES),
            entity_id=choice(SCOPES),
            carrier=choice(CARRIERS),
        )

    def make_routed_volume() -> dict:
        title = maybe_corrupt(choice(TITLES), None, "unlogged")
        scenarios = {"run/1": ["baseline"], "run/2": ["scenario", None]}.get(
            title, ["scenario", "baseline"]
        )
        return dict(
            run_title=title,
            scenario_id=maybe_corrupt(choice(scenarios), None, "Scenario"),
            carrier=choice(CARRIERS),
            sort_code=choice(SORT_CODES),
            cutoff_ts=maybe_corrupt(
                at(f"{random_date(-2, 4)} {choice(CLOCK_TIMES)}"),
                None,
                at("2024-03-31 02:30:15"),
            ),
            nb_packages=choice([None, -9, 0, 1, 1, 2, 5, 5]),
        )

    def make_plan_run(run_id: int) -> dict:
        return dict(
            run_id=run_id,
            run_title=choice([*TITLES[3:], "unrouted"]),
            org=choice(["O1", "O1", "O1", "O2", "O9"]),
            warehouse_id=choice(WAREHOUSES[:-1]),
            entity_id=maybe_corrupt(1, 2),
            run_date=choice([random_date(-1, 0), random_date(-5, 3)]),
            start_date=choice([None, None, random_date(-1, 1)]),
            horizon_days=choice([-1, 0, 1, 3, 3, 3, 14]),
            units_per_package=choice([None, 1.5, 0.5, 1e300, float("nan")]),
        )

    def make_feed_line() -> str | None:
        def make_date_string() -> str:
            formatted = choice(
                ["{0}", "{0}", "{0} 00:00:00", "{0}T", "{0.year}-{0.month}-{0.day}"]
            ).format(random_date(-1, 1))
            edge_cases = [
                "2024-1-8 00:00:00",
                "1/8/24",
                "2023-02-29",
                "0000-01-01",
                "2024-1-8\n",
                "\u0662024-01-08",
                "2024",
            ]
            return maybe_corrupt(
                formatted, *edge_cases, "0001-01-01", "1582-10-10", " 2024-1-8"
            )

        fields = [
            maybe_corrupt("R1", "region", ""),
            "O1",
            make_date_string(),
            make_date_string(),
            choice(WAREHOUSES[:-1]),
            "out",
            "shipments",
        ]
        value = maybe_corrupt(
            str(choice(VALUES)),
            "1.",
            ".5",
            "1e3",
            "NaN",
            "7\n",
            "7\r",
            " 7",
            "9" * 12 + ".9",
            "9" * 13,
        )
        return maybe_corrupt(
            ",".join([*fields, value]),
            None,
            "",
            " ",
            ",,,,,,,",
            ",".join(fields),
            "x," * 2000,
        )

    def make_demand_line() -> str | None:
        fields = [
            maybe_corrupt(choice(WAREHOUSES[:-1]), "warehouse", "warehouse "),
            maybe_corrupt(
                choice([*GROUP_LABELS.values(), "", "None"]),
                "none",
                "standard",
                "PREMIUM-NEXT",
            ),
            maybe_corrupt(str(rng.randint(17, 24)), "32", "0", "", "019", "9", "19 "),
            maybe_corrupt(choice(["1", "01"]), "13", "1-1", "001"),
            maybe_corrupt("2024", "24", "0000", "20245", "2024-1"),
            maybe_corrupt(
                str(rng.randint(0, 50)), "-1", "1.0", "", "007", "9" * 13, "\uff11"
            ),
            maybe_corrupt("5", "5\n", "9" * 12),
        ]
        return maybe_corrupt(
            "\t".join(fields) + maybe_corrupt("", "\r", "\r", "\r\r", "\t"),
            None,
            "",
            "\r",
            " ".join(fields),
        )

    feed_rows = []
    for file_no in range(12):
        file_metadata = dict(
            file_name=f"export-{file_no}.csv",
            received_at=at(f"{random_date(-1, 1)} 08:00"),
        )
        feed_rows += [
            file_metadata | dict(line_no=line_no, line_text=make_feed_line())
            for line_no in range(1, 50)
        ]
    tables = {
        "shipment_items": add_duplicates([make_item() for _ in range(4000)]),
        "forecast": add_duplicates([make_forecast() for _ in range(2500)]),
        "option_groups": add_duplicates([make_option_group() for _ in range(32)]),
        "method_groups": add_duplicates([make_method_group() for _ in range(12)]),
        "routed_volume": add_duplicates([make_routed_volume() for _ in range(2500)]),
        "plan_runs": [make_plan_run(run_id) for run_id in rng.sample(range(1000), 30)],
        "forecast_feed": add_duplicates(feed_rows),
        "manual_demand": [
            dict(
                file_name=f"demand-{file_no}.txt",
                line_no=line_no,
                line_text=make_demand_line(),
            )
            for file_no in range(12)
            for line_no in range(1, 60)
        ],
    }
    run_ids = [None, -1, *(plan_run["run_id"] for plan_run in tables["plan_runs"])]
    routing_results = [
        make_routed_volume()
        | dict(
            run_id=choice(run_ids),
            warehouse_id=choice(WAREHOUSES),
            demand_day=maybe_corrupt(random_date(0, 3)),
        )
        for _ in range(120)
    ]
    warehouse_ids = [*WAREHOUSES[:-1], "NEW", "CLOSED"]
    warehouse_orgs = [
        dict(warehouse_id=warehouse_id, org=choice(["O1", "O2", "O9"]), region="R1")
        for warehouse_id in warehouse_ids
    ]
    return tables | {
        "routing_results": add_duplicates(routing_results),
        "warehouse_orgs": warehouse_orgs,
    }
