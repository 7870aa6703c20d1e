"""Builders for small test inputs. All teams, scores and invalid values are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchform import schemas
from matchform.operators.games import build_games
from matchform.sources.raw import FEED_SCHEMAS
from matchform.sources.scratch import stage

INT_MAX = 2**31 - 1

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEAM_COLUMNS = (
    "team_abbr",
    "team_full_name",
    "team_nick",
    "team_conference",
    "team_div",
)

INPUT_SCHEMAS = {
    "schedules_raw": {"listing_id": "bigint", "game_id": "string", **schemas.SCHEDULE},
    "teams_raw": {"src_order": "bigint", **dict.fromkeys(_TEAM_COLUMNS, "string")},
    **FEED_SCHEMAS,
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        (column, _ARROW_TYPES[dtype]) for column, dtype in INPUT_SCHEMAS[name].items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_inputs(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named input table to simulate a new batch."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{uuid4().hex}.parquet"
        )
    return str(input_dir)


def make_schedule_row(
    season, week, gameday, home, away, score=(None, None), **overrides
) -> dict:
    return {
        "season": season,
        "game_type": "REG",
        "week": None if week is None else str(week),
        "gameday": gameday,
        "home_team": home,
        "away_team": away,
        "home_score": score[0],
        "away_score": score[1],
        **overrides,
    }


def with_listing_ids(listings: Iterable[Mapping]) -> list[dict]:
    return [
        {"listing_id": listing_id, **row}
        for listing_id, row in enumerate(listings, start=1)
    ]


def update(
    update_id: int, updated_at: str, row: Mapping, kind: str = "upsert", **overrides
) -> dict:
    timestamp = datetime.fromisoformat(updated_at)
    metadata = {
        "update_id": update_id,
        "updated_at": timestamp,
        "received_at": timestamp,
    }
    return {**row, **metadata, "change_kind": kind, **overrides}


def make_schedule_file_row(
    file_id: int, csv_text: str | None, received_at: str = "2024-01-01"
) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"file_{file_id}.csv",
        "received_at": datetime.fromisoformat(received_at),
        "csv_text": csv_text,
    }


def build_games_df(spark: SparkSession, listings: Iterable[Mapping]) -> DataFrame:
    return stage(
        build_games(make_input_df(spark, "schedules_raw", with_listing_ids(listings)))
    )


# Six games among three teams, small enough to verify by hand, plus four rows to be filtered out.
THREE_TEAM_SCHEDULE = [
    make_schedule_row(2022, 1, "2022-09-11", "AAA", "BBB", (24, 10)),
    make_schedule_row(2022, 2, "2022-09-18", "CCC", "AAA", (20, 20)),
    make_schedule_row(2022, 3, "2022-09-22", "BBB", "AAA", (27, 13)),
    make_schedule_row(2022, 4, "2022-10-02", "AAA", "CCC", (30, 17)),
    make_schedule_row(2023, 1, "2023-09-10", "BBB", "AAA", (14, 21)),
    make_schedule_row(2023, 2, "2023-09-17", "CCC", "BBB", (9, 6)),
    make_schedule_row(2022, 19, "2023-01-15", "AAA", "BBB", (31, 3), game_type="POST"),
    make_schedule_row(2009, 1, "2009-09-13", "AAA", "BBB", (7, 3)),
    make_schedule_row(2023, 3, "2023-09-24", "AAA", "CCC"),
    make_schedule_row(2023, "TBD", "2023-10-01", "BBB", "CCC", (10, 7)),
]

_TEAMS = [
    "AAA",
    "aaa",
    "AAA ",
    "BBB",
    "CCC",
    "Ünï",
    "Ａ",
    "\U0001f3c8",
    "",
    "D_at_E",
    "E",
]
_SEASONS = [2009, 2019, 2020, 2021, 2021, 2022, 2022, 2023, 2024, 2024]
_DIRTY_VALUES = {
    "season": [None, 2025],
    "game_type": [None, "reg", "POST"],
    "week": [
        None,
        "",
        "TBD",
        "07",
        "7.0",
        " 7 ",
        "7.5",
        "7\n",
        "\t7",
        "-1",
        "123",
        "12345",
        "0",
    ],
    "gameday": [
        None,
        None,
        "TBD",
        "2021-11-31",
        "2021-9-5",
        "2021-09-05\n",
        "2022-09-25",
    ],
    "home_team": [None, "POOL"],
    "away_team": [None],
    "home_score": [None, None, INT_MAX],
    "away_score": [None, -INT_MAX],
    "home_rest": [None, INT_MAX],
    "away_rest": [None, -5],
    "home_moneyline": [None, nan, 0.0, inf],
    "away_moneyline": [None, -inf, -0.0],
    "spread_line": [None, nan, inf, -0.0],
    "total_line": [None, nan],
    "div_game": [None, 2],
    "roof": [None, "Dome ", "missing"],
    "temp": [None, nan],
}


def _random_schedule_row(rng: Random) -> dict:
    """Generate a schedule row with occasional dirty values, skewed towards the team POOL."""
    season = rng.choice(_SEASONS)
    week = rng.randint(1, 7)
    gameday = date(season, 9, 4) + timedelta(
        days=7 * (week - 1) + rng.choice([0, 0, 0, 1, 20])
    )
    away = "POOL" if rng.random() < 0.4 else rng.choice(_TEAMS)
    spread = rng.choice([-10, -7, -3, -0.5, 0, 0.5, 3, 6.5, 7])
    row = make_schedule_row(
        season,
        week,
        gameday.isoformat(),
        rng.choice(_TEAMS),
        away,
        (rng.randint(10, 24) + int(spread), rng.randint(10, 24)),
        home_rest=rng.choice([6, 7, 7]),
        away_rest=rng.choice([7, 7, 14]),
        home_moneyline=rng.choice([-450.0, -110.0, -100.0, 100.0, 150.0, 900.0]),
        away_moneyline=rng.choice([-200.0, -110.0, 120.0, 350.0]),
        spread_line=float(spread),
        total_line=rng.choice([34.0, 35.5]),
        div_game=rng.randint(0, 1),
        roof=rng.choice(["dome", "outdoor"]),
        surface="grass",
        temp=rng.choice([10.0, 32.0, 33.0]),
        # Wind is always null in the training seasons.
        wind=rng.choice([3.0, 15.0]) if season > 2021 else None,
    )
    for column, dirty_values in _DIRTY_VALUES.items():
        if rng.random() < 0.05:
            row[column] = rng.choice(dirty_values)
    return row


def _random_timestamp_near_game(rng: Random, row: Mapping) -> datetime:
    """Generate a timestamp near the game date, in 12-hour steps so that ties are common."""
    try:
        gameday = datetime.fromisoformat(row["gameday"])
    except (TypeError, ValueError):
        gameday = datetime(2024, 10, 1)
    return gameday + timedelta(
        hours=12 * rng.choice([-14, -13, -4, -2, -1, -1, 0, 1, 3])
    )


def _random_update(rng: Random, update_id: int, game: Mapping) -> dict:
    game_key = {
        name: game[name] for name in ("season", "week", "home_team", "away_team")
    }
    changed = {**_random_schedule_row(rng), **game_key}
    unplayed = {
        **changed,
        "gameday": game["gameday"],
        "home_score": None,
        "away_score": None,
    }
    updated_at = _random_timestamp_near_game(rng, game)
    return {
        **rng.choice([game, game, changed, unplayed]),
        "update_id": update_id,
        "updated_at": updated_at,
        "received_at": updated_at + timedelta(hours=rng.choice([0, 1, 12, 100])),
        "change_kind": rng.choice(["upsert"] * 8 + ["delete", "ping", "Upsert"]),
    }


def _random_forecast(rng: Random, forecast_id: int, game: Mapping) -> dict:
    probabilities = {
        "fine": rng.random(),
        "steps": rng.randint(0, 10) / 10,
        "Flat": 0.5,
    }
    model = rng.choice(list(probabilities))
    edge_case_value = rng.choice([None, nan, -1.0, 55.0, 0.0, 1.0])
    return {
        "forecast_id": forecast_id,
        "model": model,
        "issued_at": _random_timestamp_near_game(rng, game),
        "season": game["season"],
        "week": int(game["week"]) if (game["week"] or "").isdigit() else None,
        "home_team": game["home_team"],
        "away_team": game["away_team"],
        "probability": edge_case_value if rng.random() < 0.05 else probabilities[model],
    }


def _random_csv(rng: Random, columns: list[str], rows: list[Mapping]) -> str:
    """Generate CSV text with missing, duplicate and reordered columns and some malformed lines."""
    header = [name for name in columns if rng.random() < 0.95] + rng.sample(columns, 2)
    header += ["Season", "extra"]
    rng.shuffle(header)
    dirty_values = [
        "",
        "NA",
        "24.0",
        "+150",
        "TRUE",
        "FALSE",
        "true",
        " 3",
        "1e3",
        "9" * 400,
        "3\r",
    ]

    def format_field(row: Mapping, name: str) -> str:
        if rng.random() < 0.03:
            return rng.choice(dirty_values)
        return "" if row.get(name) is None else str(row[name])

    lines = [",".join(format_field(row, name) for name in header) for row in rows]
    lines += ["", "\r", " ", "cut,short", lines[0] + ",overlong", lines[0]]
    rng.shuffle(lines)
    text = rng.choice(["\n", "\r\n"]).join([",".join(header), *lines])
    return rng.choice(["", "\n"]) + text + rng.choice(["", "\n", "\r"])


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicated_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def generate_dirty_inputs(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all six inputs, with each data quality issue far more common than in real data."""
    rng = Random(seed)
    # Two different team pairs that produce the same game_id.
    colliding_rows = [
        make_schedule_row(2023, 5, "2023-10-01", "E", "CCC_at_D", (3, 0)),
        make_schedule_row(2023, 5, "2023-10-01", "D_at_E", "CCC", (0, 3)),
    ]
    listings = [_random_schedule_row(rng) for _ in range(900)] + colliding_rows[:1]

    games_to_update = rng.sample(listings, 120) + [
        _random_schedule_row(rng) for _ in range(20)
    ]
    updates = [_random_update(rng, n, rng.choice(games_to_update)) for n in range(400)]
    updates.append(update(400, "2025-01-01", colliding_rows[1]))
    forecasts = [
        _random_forecast(rng, n, rng.choice(listings + games_to_update))
        for n in range(3000)
    ]

    def make_team_row(team_id: int) -> dict:
        attributes = ["team_name", "team_conf", "team_division", *_TEAM_COLUMNS[1:]]
        team_abbr = rng.choice([*_TEAMS[1:], None, "IDLE"])
        keys = {
            "src_order": -team_id,
            "team_abbr": team_abbr,
            "team": "NEW",
            "team_id": team_id,
        }
        return keys | {
            name: rng.choice([None, "North", "North", "Süd"]) for name in attributes
        }

    def make_file_rows(texts: list[str]) -> list[dict]:
        texts = [
            *texts,
            None,
            "",
            "\r\n\n",
            ",".join(schemas.SCHEDULE),
            "team_nick\nOwls",
        ]
        return [
            make_schedule_file_row(n, t, f"2024-01-0{rng.randint(1, 4)}")
            for n, t in enumerate(texts)
        ]

    team_columns = [
        alias for aliases in schemas.TEAM_ALIASES.values() for alias in aliases
    ]
    schedule_csvs = [
        _random_csv(rng, list(schemas.SCHEDULE), rng.sample(games_to_update, 25))
        for _ in range(20)
    ]
    team_csvs = [
        _random_csv(
            rng, rng.sample(team_columns, 5), [make_team_row(n) for n in range(3)]
        )
        for _ in range(12)
    ]
    return {
        "schedules_raw": _with_duplicates(rng, with_listing_ids(listings)),
        "teams_raw": [make_team_row(n) for n in range(30)],
        "schedule_updates": _with_duplicates(rng, updates),
        "forecasts": _with_duplicates(rng, forecasts),
        "schedule_files": make_file_rows(schedule_csvs),
        "team_files": make_file_rows(team_csvs),
    }
