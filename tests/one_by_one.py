"""Pure-Python reference for the consolidation jobs, processing one file and one match at a time."""

from collections import defaultdict
from collections.abc import Iterable

from matchledger.schema import MATCH_SCHEMA

SPORTS = {1, 2, 5, 8, 9, 10, 15}
MARKETS = {5: ("com1", "comX", "com2"), 11: ("odds1", "odds2")}
TOTALS = ("TurnOver_SGD", "Winlost_SGD")

File = tuple[str, list[dict]]


def get_files_in_sequence(tables: dict[str, list[dict]]) -> list[File]:
    """Return feed files sorted by ``file_seq``, breaking ties in the order results, odds, bets."""
    files = defaultdict(list)
    for rank, feed in enumerate(("match_result", "odds", "bets")):
        for row in tables.get(feed, ()):
            files[row["file_seq"], rank, feed].append(row)
    return [(key[2], files[key]) for key in sorted(files)]


def merge_files(
    existing_rows: list[dict], files: Iterable[File], fill_value: float | None = 0.0
) -> list[tuple]:
    """Merge the files into the match table and return its rows, excluding null match IDs."""
    table = defaultdict(lambda: dict.fromkeys(MATCH_SCHEMA.names))
    for row in existing_rows:
        table[row["MatchId"]].update(row)
    for feed, rows in files:
        if feed == "bets":
            _add_bets(table, rows)
        elif feed == "odds":
            _merge_odds(table, rows, fill_value)
        else:
            _overwrite_results(table, rows)
    table.pop(None, None)
    return [
        tuple((row | {"MatchId": match_id}).values()) for match_id, row in table.items()
    ]


def _group_by_match_in_time_order(rows: Iterable[dict]) -> dict[int, list[dict]]:
    def sort_key(row: dict) -> tuple:
        return row["modifiedOn"] is not None, row["modifiedOn"] or "", row["row_id"]

    groups = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        groups[row["matchId"]].append(row)
    return groups


def _add_bets(table: dict, rows: list[dict]) -> None:
    settled_bets = [
        r
        for r in rows
        if r["SportId"] in SPORTS and r["Status"] in ("WON", "LOSE", "DRAW")
    ]
    for match_id in {*table, *(row["MatchId"] for row in settled_bets)}:
        table[match_id].update({name: table[match_id][name] or 0.0 for name in TOTALS})
    for row in settled_bets:
        stake, rate, payout = (
            row[name] or 0.0 for name in ("Actual_Stake", "ActualRate", "Winlost")
        )
        table[row["MatchId"]]["TurnOver_SGD"] += stake * rate
        table[row["MatchId"]]["Winlost_SGD"] += (stake - payout) * rate


def _overwrite_results(table: dict, rows: list[dict]) -> None:
    for match_id, versions in _group_by_match_in_time_order(
        r for r in rows if r["sportId"] in SPORTS
    ).items():
        for name, value in versions[-1].items():
            if value is not None and name not in ("row_id", "file_seq", "modifiedOn"):
                table[match_id][name[0].upper() + name[1:]] = value


def _merge_odds(table: dict, rows: list[dict], fill_value: float | None) -> None:
    valid_ticks = (
        r
        for r in rows
        if {r[name] for name in MARKETS.get(r["betType"], ())} - {None, 0.01}
    )
    for match_id, ticks in _group_by_match_in_time_order(valid_ticks).items():
        delta = {"BetType": ticks[0]["betType"], "ModifiedOn": ticks[-1]["modifiedOn"]}
        for prefix, is_live, ordered_ticks in (
            ("First", False, ticks),
            ("Last", True, ticks[::-1]),
        ):
            selected_tick = next(
                (tick for tick in ordered_ticks if tick["liveIndicator"] is is_live), {}
            )
            delta[f"{prefix}OddsId"] = selected_tick.get("oddsId")
            for name in MARKETS[5] + MARKETS[11]:
                delta[prefix + name.capitalize()] = (
                    fill_value
                    if selected_tick.get(name) is None
                    else selected_tick[name]
                )

        row = table[match_id]
        existing_ts = table[match_id]["ModifiedOn"]
        incoming_ts = delta["ModifiedOn"]
        for name, value in delta.items():
            if existing_ts is None or incoming_ts is None:
                should_overwrite = existing_ts is not None
            else:
                should_overwrite = (
                    incoming_ts < existing_ts
                    if name.startswith("First")
                    else incoming_ts > existing_ts
                )
            if value is not None and (should_overwrite or row[name] is None):
                row[name] = value
