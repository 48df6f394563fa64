"""Generators for small test datasets. All rows are synthetic and many are deliberately invalid."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tarn.sources.clicks import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, VIEW_ITEM
from tarn.sources.datasets import DATASETS, dataset_path
from tarn.sources.schemas import CLICK, PERMIT

BASE_TIME = datetime(2022, 3, 1, tzinfo=UTC)
BOROUGHS = ["Manhattan", "Queens", "Brooklyn", "Bronx", "Staten Island"]


def write_datasets(folder: Path, **datasets: Sequence[Mapping | Sequence]) -> str:
    """Write each dataset as Parquet. Rows may be mappings or sequences in schema order."""
    for name, rows in datasets.items():
        schema = DATASETS[name]
        records = [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, dataset_path(folder, name))
    return str(folder)


def time_at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` (2022-03-01 UTC) plus the given offset."""
    return BASE_TIME + timedelta(**offset)


def make_click(
    offset_seconds: int, event: str = VIEW_ITEM, user: str | None = "ann", **overrides
) -> dict:
    timestamp = f"{time_at(seconds=offset_seconds):%Y-%m-%d %H:%M:%S}"
    values = [timestamp, event, user, "shop.example", "/item/1", 5, 50]
    return {**dict(zip(CLICK.names, values)), **overrides}


def make_message(offset: int, value: Mapping | bytes | None) -> tuple:
    payload = json.dumps(value).encode() if isinstance(value, Mapping) else value
    return offset, time_at(days=19, minutes=10 * offset), None, payload


def make_edge_case_datasets(seed: int = 0) -> dict[str, list]:
    """Generate all datasets with frequent nulls, duplicates, ties, boundary values and key skew."""
    rng = random.Random(seed)
    trips = _generate_trips(rng)
    return {
        "click_history": _generate_clicks(rng),
        "click_messages": _generate_messages(rng),
        "taxi_trips": trips,
        "trip_corrections": _generate_corrections(rng, len(trips)),
        "taxi_zones": [
            (1, "Queens", "Hill"),
            (2, "Bronx", None),
            (3, None, "Hill"),
            (4, "", ""),
        ],
        "film_permits": [_generate_permit(rng) for _ in range(60)] * 2,
        "permit_feed": _generate_feed(rng),
        "app_logs": _generate_logs(rng),
        "user_events": _generate_user_events(rng),
        **_generate_commit_log(rng),
        "service_logs": _generate_logs(rng),
        "gateway_clicks": _generate_clicks(rng),
        "user_challenges": _generate_challenges(rng),
    }


def _generate_clicks(rng: random.Random) -> list[dict]:
    invalid_times = [
        None,
        "",
        "2022-02-30 00:00:00",
        "2022-03-01T00:00:00",
        "2022-03-01 00:00:00\n",
    ]
    outlier_times = [
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
        "2071-06-09 05:00:00",
    ]
    rows = []
    for _ in range(500):
        offset_seconds = (
            rng.choice([0, 6, 12]) * 86400
            + rng.randint(-4, 4) * 1800
            + rng.randint(-1, 1)
        )
        row = make_click(
            offset_seconds,
            rng.choice(
                [VIEW_ITEM] * 4 + [ADD_TO_CART] * 2 + [PURCHASE, REMOVE_FROM_CART, None]
            ),
            rng.choice(
                ["guest"] * 5 + ["ann", "Ann", "ann ", "böb", "", None, "\U0001f9e6"]
            ),
            site_id=rng.choice(["a.example"] * 3 + ["b.example", "", None]),
            url=rng.choice(
                ["/item/1"] * 3 + ["/item/01", '/item/2?"\\', "/item/٣", "", None]
            ),
            on_site_seconds=rng.choice([0, 100, 101, -1, 2**31 - 1, None]),
            viewed_percent=rng.choice([0, 55, 100, 101, -(2**31), None]),
        )
        if rng.random() < 0.1:
            row["timestamp"] = rng.choice(invalid_times + outlier_times)
        rows.append(row)
    return rows + rng.choices(rows, k=60)


def _generate_challenges(rng: random.Random) -> list[tuple]:
    users = ["guest", "ann", "Ann", "", "unknown", None]
    outcomes = ["passed", "failed", None]
    return [(i, rng.choice(users), time_at(), rng.choice(outcomes)) for i in range(40)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    malformed = [
        None,
        b"",
        b"{}",
        b"[]",
        b"\xff",
        b'{"url": ',
        b'{"URL": 1}',
        b'{"url": []}',
    ]
    mistyped = [b'{"site_id": 7, "on_site_seconds": "-07", "viewed_percent": 55.7}']
    values = _generate_clicks(rng) + malformed * 2 + mistyped
    rng.shuffle(values)
    return [make_message(offset, value) for offset, value in enumerate(values)]


def _generate_amount(rng: random.Random) -> float | None:
    edge_cases = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -4.0, 8.0, 2.0, 900.0]
    return rng.choice(edge_cases) if rng.random() < 0.25 else rng.randint(1, 80) / 4


def _generate_trips(rng: random.Random) -> list[dict]:
    boundary_dates = [
        "2022-01-01",
        "2022-01-25",
        "2022-02-10",
        "2022-03-05",
        "1970-01-01",
    ]
    rows = []
    for _ in range(300):
        boundary = datetime.fromisoformat(rng.choice(boundary_dates)).replace(
            tzinfo=UTC
        )
        pickup = boundary + timedelta(
            microseconds=rng.choice([-1, 0, 1, 3_600_000_000])
        )
        rows.append(
            {
                "vendorid": rng.choice([1, 1, 2, -3, None]),
                "tpep_pickup_datetime": rng.choice([pickup] * 9 + [None]),
                "tpep_dropoff_datetime": pickup
                + timedelta(seconds=rng.randint(-300, 3000)),
                "trip_distance": rng.choice([_generate_amount(rng), 2.0, 0.5]),
                "ratecodeid": rng.choice([1.0] * 5 + [2.0, None]),
                "store_and_fwd_flag": rng.choice(["N", "", None]),
                "pulocationid": rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
                "dolocationid": rng.choice([1, 2, 99, None]),
                **{
                    name: _generate_amount(rng)
                    for name in ("fare_amount", "tip_amount", "total_amount")
                },
            }
        )
    rows += [rows[0]] * 30 + rng.choices(rows, k=20)
    rows += [{"extra": 0.0}, {"extra": -0.0}, {"extra": math.nan}, {"extra": math.nan}]
    months = [rng.choice(["2021-12", "2022-01", "2022-02", "2022-03"]) for _ in rows]
    valid_times = {
        "tpep_pickup_datetime": time_at(days=70),
        "tpep_dropoff_datetime": time_at(days=70),
    }
    rows, months = rows + [{}, {**valid_times, "fare_amount": 0.0}], months + [
        "2022-04",
        "2022-05",
    ]
    ids = rng.sample(range(len(rows)), len(rows))
    return [
        {**row, "trip_id": i, "file_month": month}
        for row, i, month in zip(rows, ids, months)
    ]


def _generate_corrections(rng: random.Random, n_trips: int) -> list[tuple]:
    operations = ["update"] * 3 + ["delete", "review", "Update"]
    rows = [
        (
            i,
            rng.randint(n_trips - 30, n_trips + 5),
            time_at(days=rng.randint(0, 2)),
            rng.choice(operations),
        )
        + (_generate_amount(rng), rng.choice([None, 1.5]), _generate_amount(rng))
        for i in rng.sample(range(1000), 90)
    ]
    return rows + rows[:15]


def _generate_permit(rng: random.Random) -> dict:
    times = [
        "2021-12-31T23:59:59.999",
        "2022-01-01T00:00:00.000",
        "2022-01-01T00:00:00.001",
    ]
    times += ["2022-03-05T01:00:00.000", "1969-12-31T23:59:59.500"]
    times = times * 3 + [None, "", "2022-02-30T00:00:00.000", "2022-01-01 00:00:00.000"]
    streets = [
        "AVENUE between  LANE and ",
        "A AVENUE between \n LANE and B",
        "avenue",
        None,
    ]
    return {
        **dict.fromkeys(PERMIT.names),
        "borough": rng.choice(BOROUGHS * 2 + ["queens", " Bronx", "", None]),
        "category": rng.choice(["Serial", "Advert", None]),
        "eventid": rng.choice(["007"] * 4 + ["7", "8", "", None]),
        "parkingheld": rng.choice(streets),
        "zipcode_s": rng.choice(["00012, 00012 ,,3", " , ", "", "\t1", None]),
        **{
            name: rng.choice(times)
            for name in ("startdatetime", "enddatetime", "enteredon")
        },
    }


def _generate_feed(rng: random.Random) -> list[tuple]:
    permits = [_generate_permit(rng) for _ in range(8)]
    bodies = [
        json.dumps(rng.choices(permits, k=rng.randint(1, 9)), indent=1)
        for _ in range(20)
    ]
    bodies += [
        None,
        "",
        " [ ] ",
        "[{}]",
        '{"eventid": "1"}',
        '[{"eventid": "2"}, null]',
    ]
    bodies += [
        '[{"eventid": "3"}, 4]',
        '[{"eventid": "5"}] x',
        '[{"eventid": "6"}',
        "[[{}]]",
    ]
    bodies += [
        '[{"eventid": 9, "country": true, "Borough": "Bronx", "other.key": [1], "": {}}]'
    ]
    bodies += [
        '[{"twice": 1, "twice": {"a": 1, "a": 2}, "_corrupt_record": 0, "_origin": 0}]'
    ]
    ids = rng.sample(range(-200, 200), len(bodies))
    return [(i, time_at(hours=rng.randint(0, 5)), body) for i, body in zip(ids, bodies)]


def _generate_logs(rng: random.Random) -> list[tuple]:
    levels = ["error"] * 6 + ["info", "ERROR", "error ", "", None, "fehl/er=ä" * 40]
    messages = ["order 12 late", "order 7 late", "two\nlines ٣", "", None]
    stack_traces = [None, [], ["a", "b"], ["a"], [None, "b"], ["a", None]]
    times = [time_at(hours=hour) for hour in (0, 0, 0, 1, 6, 7, 7, 7, 7, 7)]
    times += [time_at(microseconds=-1), None]
    return [
        tuple(map(rng.choice, (levels, times, messages, stack_traces)))
        for _ in range(200)
    ]


def _generate_user_events(rng: random.Random) -> list[tuple]:
    accounts = rng.sample(range(-20, 100), 30)
    chained_pairs = [
        (f"name{i}", account) for i in range(29) for account in accounts[i : i + 2]
    ]
    random_pairs = [
        (rng.choice(["", None, "Eve", "eve"]), account) for account in range(200, 220)
    ]
    rows = [
        (rng.choice([None, "a", "b"]), name, account)
        + (
            rng.choice(["1.1", "1.10", "10.1", None]),
            rng.choice(["save", "Save", None]),
        )
        for name, account in chained_pairs
        + random_pairs
        + [("name0", None), ("Eve", None)]
    ]
    return rows + rng.choices(rows, k=30)


def _generate_commit_log(rng: random.Random) -> dict[str, list]:
    ids = iter(rng.sample(range(-(10**12), 10**12), 1000))
    commits, entries, ref_updates = [], [], []
    for table, n_commits in (
        ("web.deep", 150),
        ("web.bushy", 40),
        ("web.tiny", 1),
        ("web.unused", 3),
    ):
        commit_ids, expired_id = [], next(ids)
        for i in range(n_commits):
            random_parent = rng.choice(
                [None, expired_id, *commit_ids[:2], *commit_ids[-12:]]
            )
            parent = (
                commit_ids[-1]
                if commit_ids and rng.random() < n_commits / 170
                else random_parent
            )
            summary = rng.choice(
                [None, {}, {"wap.id": None, "writer": "batch"}] + _generate_tags(rng)
            )
            committed_at = time_at(days=rng.choice([i * 27 // n_commits] * 20 + [24]))
            commit_ids.append(next(ids))
            commits.append(
                (commit_ids[-1], table, parent, committed_at, "append", summary)
            )
            entries += _generate_manifest_entries(rng, commit_ids[-1], n_commits)
        for _ in range(0 if table == "web.unused" else 30):
            branch = rng.choice(["main", "main", "Main", "fix", "trial", "old"])
            target = rng.choice([None, expired_id, *rng.choices(commit_ids, k=8)])
            ref_updates.append(
                (table, branch, target, time_at(days=rng.randint(-4, 68) / 2))
            )
        if n_commits > 10:
            ref_updates.append((table, "main", commit_ids[-2], time_at(days=31)))
    entries += _generate_manifest_entries(rng, next(ids), 10)
    numbered_updates = [(i, *update) for i, update in enumerate(ref_updates)]
    log = {
        "table_commits": commits,
        "commit_files": entries,
        "ref_moves": numbered_updates,
    }
    return {**log, "storage_files": _generate_storage_files(rng)}


def _generate_storage_files(rng: random.Random) -> list[tuple]:
    orphan_paths = [
        "lake/web/deep/a",
        "lake/web/deep/",
        "lake/web/deep",
        "lake/web/deeper/a",
        "",
        "/",
    ]
    orphan_paths += [
        "lake/web/tiny/x/_tmp",
        "Lake/web/tiny/a",
        "lake//web/tiny/a",
        "file-1 ",
    ]
    paths = orphan_paths + [f"file-{file_id}" for file_id in range(160) if file_id % 9]
    sizes = [None] * 9 + [100]
    times = [None, time_at(), time_at(days=24), time_at(days=24, microseconds=-1)]
    return [(i, path, rng.choice(sizes), times[i % 4]) for i, path in enumerate(paths)]


def _generate_tags(rng: random.Random) -> list[dict]:
    wap_id, published_wap_id = rng.choices("abcdefgh", k=2)
    return [
        {"wap.id": wap_id},
        {"wap.id": wap_id, "published-wap-id": published_wap_id},
    ]


def _generate_manifest_entries(
    rng: random.Random, commit_id: int, n_paths: int
) -> list[tuple]:
    return [
        (
            commit_id,
            f"file-{file_id}",
            rng.choice(["added"] * 5 + ["deleted"] * 2 + ["existing"]),
        )
        + (rng.choice(["day=1", "day=2", None]), rng.choice([0, 10]))
        + (
            rng.choice([0, 100, 30_000_000, 52_428_800]),
            rng.choice([None, time_at(days=file_id)]),
            None,
        )
        for file_id in rng.sample(range(n_paths + 3), rng.randint(0, 3))
    ]
