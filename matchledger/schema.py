"""Schemas and column mappings for the match table and its three source feeds."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The persisted columns of the match table, in storage order.
MATCH_SCHEMA = _build_schema(
    MatchId=BIGINT,
    BetType=BIGINT,
    HomeId=BIGINT,
    AwayId=BIGINT,
    HtHomeScore=BIGINT,
    HtAwayScore=BIGINT,
    FinalHomeScore=BIGINT,
    FinalAwayScore=BIGINT,
    EventDate=STRING,
    KickOffTime=STRING,
    LeagueId=BIGINT,
    SportId=BIGINT,
    FirstOddsId=BIGINT,
    LastOddsId=BIGINT,
    FirstOdds1=DOUBLE,
    LastOdds1=DOUBLE,
    FirstOdds2=DOUBLE,
    LastOdds2=DOUBLE,
    FirstCom1=DOUBLE,
    FirstCom2=DOUBLE,
    FirstComx=DOUBLE,
    LastCom1=DOUBLE,
    LastCom2=DOUBLE,
    LastComx=DOUBLE,
    Winlost_SGD=DOUBLE,
    TurnOver_SGD=DOUBLE,
    ModifiedOn=STRING,
)

BETS = "bets"
ODDS = "odds"
RESULTS = "match_result"
FEEDS = (BETS, ODDS, RESULTS)

# Required columns for each feed's files, named exactly as the exporters write them.
FEED_SCHEMAS = {
    BETS: _build_schema(
        MatchId=BIGINT,
        SportId=BIGINT,
        Status=STRING,
        Actual_Stake=DOUBLE,
        ActualRate=DOUBLE,
        Winlost=DOUBLE,
    ),
    ODDS: _build_schema(
        matchId=BIGINT,
        oddsId=BIGINT,
        betType=BIGINT,
        liveIndicator=BOOLEAN,
        odds1=DOUBLE,
        odds2=DOUBLE,
        com1=DOUBLE,
        comX=DOUBLE,
        com2=DOUBLE,
        modifiedOn=STRING,
    ),
    RESULTS: _build_schema(
        matchId=BIGINT,
        sportId=BIGINT,
        homeId=BIGINT,
        awayId=BIGINT,
        leagueId=BIGINT,
        eventDate=STRING,
        kickOffTime=STRING,
        finalHomeScore=BIGINT,
        finalAwayScore=BIGINT,
        htHomeScore=BIGINT,
        htAwayScore=BIGINT,
        modifiedOn=STRING,
    ),
}

FEED_MATCH_ID = {BETS: "MatchId", ODDS: "matchId", RESULTS: "matchId"}

# Match table column -> source column in the results feed.
RESULT_COLUMN_MAPPING = {
    "HomeId": "homeId",
    "AwayId": "awayId",
    "EventDate": "eventDate",
    "KickOffTime": "kickOffTime",
    "FinalHomeScore": "finalHomeScore",
    "FinalAwayScore": "finalAwayScore",
    "HtHomeScore": "htHomeScore",
    "HtAwayScore": "htAwayScore",
    "LeagueId": "leagueId",
    "SportId": "sportId",
}

# Price column suffix (after "First" or "Last") -> source column in the odds feed.
PRICE_COLUMN_MAPPING = {
    "Odds1": "odds1",
    "Odds2": "odds2",
    "Com1": "com1",
    "Com2": "com2",
    "Comx": "comX",
}

SCORE_COLUMNS = ("HtHomeScore", "HtAwayScore", "FinalHomeScore", "FinalAwayScore")
TOTAL_COLUMNS = ("TurnOver_SGD", "Winlost_SGD")
FIRST_PRICES = tuple(f"First{suffix}" for suffix in PRICE_COLUMN_MAPPING)
LAST_PRICES = tuple(f"Last{suffix}" for suffix in PRICE_COLUMN_MAPPING)
FIRST_COLUMNS = ("FirstOddsId", *FIRST_PRICES)
LAST_COLUMNS = ("LastOddsId", *LAST_PRICES)
ODDS_COLUMNS = tuple(
    name
    for name in MATCH_SCHEMA.names
    if name in ("BetType", *FIRST_COLUMNS, *LAST_COLUMNS, "ModifiedOn")
)
