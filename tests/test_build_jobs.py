import logging
from pathlib import Path

import pytest
from matchform.plans import tables, tables_sql
from tests.made_up import THREE_TEAM_SCHEDULE, with_listing_ids, write_inputs

TABLE_SQL = {
    "teams": tables_sql.TEAMS_SQL,
    "games": tables_sql.GAMES_SQL,
    "team_games": tables_sql.TEAM_GAMES_SQL,
    "matchups": tables_sql.MATCHUPS_SQL,
}


@pytest.fixture
def three_teams(tmp_path):
    teams = [{"src_order": 1, "team_abbr": "AAA"}]
    return write_inputs(
        tmp_path / "raw",
        schedules_raw=with_listing_ids(THREE_TEAM_SCHEDULE),
        teams_raw=teams,
    )


def test_run_sql_publishes_catalog_tables_and_leaves_no_temp_views(spark, three_teams):
    session = spark.newSession()
    session.sql("CREATE DATABASE IF NOT EXISTS own")
    session.catalog.setCurrentDatabase("own")
    session.range(1).write.saveAsTable("games")

    result = tables.run_sql(session, three_teams, "SELECT count(*) FROM games")

    assert result.first()[0] == spark.table("own.games").count() == 6
    assert not [
        table.name for table in session.catalog.listTables() if table.isTemporary
    ]
