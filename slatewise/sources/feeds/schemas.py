"""Record schemas for each feed endpoint.

Fields that providers send with inconsistent types are declared as strings, or as variants where the type matters.
"""

_CRICKET_MATCH_SCHEMA = (
    "id string, name string, status string, venue string, date string, dateTimeGMT string, matchType string, "
    "teams array<string>, score array<string>, series_id string, matchStarted boolean, matchEnded boolean"
)
_TEAM_SCHEMA = "id bigint, full_name string, abbreviation string, conference string, division string"
_TEAM_REF_SCHEMA = "struct<id bigint, full_name string>"
_EVENT_SCHEMA = "id string, sport_key string, home_team string, away_team string, commence_time string"

BOX_SCORE_STATS_SCHEMA = (
    "pts int, ast int, reb int, stl int, blk int, turnover int, fg_pct double, fg3_pct double, ft_pct double, "
    "fgm int, fga int, fg3m int, fg3a int, ftm int, fta int, oreb int, dreb int, pf int"
)

RECORD_SCHEMAS = {
    "race": {
        "meetings": (
            "meeting_key bigint, meeting_name string, meeting_official_name string, location string, "
            "country_name string, date_start string, year int"
        ),
        "sessions": "session_key bigint, meeting_key bigint, session_type string, date_start string, year int",
        "drivers": (
            "session_key bigint, driver_number int, broadcast_name string, full_name string, name_acronym string, "
            "team_name string, team_colour string, country_code string"
        ),
        "laps": (
            "session_key bigint, driver_number int, lap_number int, lap_duration string, duration_sector_1 double, "
            "duration_sector_2 double, duration_sector_3 double, is_pit_out_lap boolean"
        ),
        "position": "session_key bigint, driver_number int, date string, position int",
        "pit": "session_key bigint, driver_number int, date string, lap_number int, pit_duration double",
        "stints": (
            "session_key bigint, driver_number int, stint_number int, compound string, lap_start int, lap_end int"
        ),
        "intervals": "session_key bigint, driver_number int, date string, interval double, gap_to_leader variant",
        "weather": (
            "session_key bigint, date string, air_temperature double, track_temperature double, humidity double, "
            "pressure double, rainfall double, wind_speed double, wind_direction double"
        ),
        "race_control": (
            "session_key bigint, driver_number int, date string, category string, flag string, message string"
        ),
    },
    "cricket": {
        "currentMatches": _CRICKET_MATCH_SCHEMA,
        "matches": _CRICKET_MATCH_SCHEMA,
        "series": (
            "id string, name string, startDate string, endDate string, odi int, t20 int, test int, squads int, "
            "matches int"
        ),
        "players": "id string, name string, country string",
    },
    "basketball": {
        "teams": _TEAM_SCHEMA,
        "players": (
            "id bigint, first_name string, last_name string, position string, height string, weight string, "
            "jersey_number string, college string, country string, draft_year int, draft_round int, "
            f"draft_number int, team struct<{_TEAM_SCHEMA}>"
        ),
        "games": (
            "id bigint, date string, season int, status string, period int, time string, postseason boolean, "
            f"home_team {_TEAM_REF_SCHEMA}, home_team_score int, visitor_team {_TEAM_REF_SCHEMA}, visitor_team_score int"
        ),
        "stats": (
            f"player struct<id bigint, first_name string, last_name string>, team {_TEAM_REF_SCHEMA}, game string, "
            f"min string, {BOX_SCORE_STATS_SCHEMA}"
        ),
        "season_averages": "player_id bigint, season int, games_played int, pts double, ast double, reb double",
    },
    "odds": {
        "sports": "key string, title string, active boolean",
        "odds": (
            f"{_EVENT_SCHEMA}, bookmakers array<struct<title string, markets array<struct<key string, "
            "outcomes array<struct<name string, price double, point double>>>>>>"
        ),
        "scores": f"{_EVENT_SCHEMA}, completed boolean, scores array<struct<name string, score string>>",
    },
}

# Feeds that return a top-level JSON array. The others return an object with the records nested under ``data``.
ARRAY_FEEDS = ("race", "odds")
