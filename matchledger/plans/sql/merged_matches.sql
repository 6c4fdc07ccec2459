-- The match table after merging files one at a time. Needs `stored`, `fill`, `wagers` and
-- `results` (the bets and result rows that count) and `files` (feed, file_seq, arrival).
WITH ticks AS (
  SELECT o.* REPLACE (arrival AS file_seq)
  FROM {{valid_odds}} o JOIN files f ON f.feed = 'odds' AND f.file_seq = o.file_seq
), versions AS (
  SELECT r.* REPLACE (arrival AS file_seq)
  FROM results r JOIN files f ON f.feed = 'match_result' AND f.file_seq = r.file_seq
), steps AS (
  SELECT 'stored' AS feed, * FROM stored
  UNION ALL BY NAME SELECT 'odds' AS feed, * FROM {{open_close_of_ticks}}
  UNION ALL BY NAME SELECT 'match_result' AS feed, * EXCLUDE (ModifiedOn) FROM {{latest_of_versions}}
  UNION ALL BY NAME
  SELECT feed, arrival AS file_seq, MatchId, staked AS TurnOver_SGD, gained AS Winlost_SGD
  FROM wagers w JOIN files f ON f.feed = 'bets' AND f.file_seq = w.file_seq
), prices AS (
  SELECT MatchId, unnest(list_reduce(list(quote ORDER BY file_seq NULLS FIRST), lambda a, b: {
      BetType: if(b.ModifiedOn > a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.BetType, a.BetType), coalesce(a.BetType, b.BetType)),
      FirstOddsId: if(b.ModifiedOn < a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.FirstOddsId, a.FirstOddsId), coalesce(a.FirstOddsId, b.FirstOddsId)),
      LastOddsId: if(b.ModifiedOn > a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.LastOddsId, a.LastOddsId), coalesce(a.LastOddsId, b.LastOddsId)),
      FirstOdds1: if(b.ModifiedOn < a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.FirstOdds1, a.FirstOdds1), coalesce(a.FirstOdds1, b.FirstOdds1)),
      LastOdds1: if(b.ModifiedOn > a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.LastOdds1, a.LastOdds1), coalesce(a.LastOdds1, b.LastOdds1)),
      FirstOdds2: if(b.ModifiedOn < a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.FirstOdds2, a.FirstOdds2), coalesce(a.FirstOdds2, b.FirstOdds2)),
      LastOdds2: if(b.ModifiedOn > a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.LastOdds2, a.LastOdds2), coalesce(a.LastOdds2, b.LastOdds2)),
      FirstCom1: if(b.ModifiedOn < a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.FirstCom1, a.FirstCom1), coalesce(a.FirstCom1, b.FirstCom1)),
      FirstCom2: if(b.ModifiedOn < a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.FirstCom2, a.FirstCom2), coalesce(a.FirstCom2, b.FirstCom2)),
      FirstComx: if(b.ModifiedOn < a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.FirstComx, a.FirstComx), coalesce(a.FirstComx, b.FirstComx)),
      LastCom1: if(b.ModifiedOn > a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.LastCom1, a.LastCom1), coalesce(a.LastCom1, b.LastCom1)),
      LastCom2: if(b.ModifiedOn > a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.LastCom2, a.LastCom2), coalesce(a.LastCom2, b.LastCom2)),
      LastComx: if(b.ModifiedOn > a.ModifiedOn OR b.untimed > a.untimed,
        coalesce(b.LastComx, a.LastComx), coalesce(a.LastComx, b.LastComx)),
      ModifiedOn: greatest(a.ModifiedOn, b.ModifiedOn),
      untimed: a.untimed AND b.untimed
    }))
  FROM (
    SELECT MatchId, file_seq, struct_pack(
      BetType, FirstOddsId, LastOddsId, FirstOdds1, LastOdds1, FirstOdds2, LastOdds2, FirstCom1,
      FirstCom2, FirstComx, LastCom1, LastCom2, LastComx, ModifiedOn,
      untimed := ModifiedOn IS NULL) AS quote
    FROM steps WHERE feed IN ('stored', 'odds')
  )
  GROUP BY MatchId
), others AS (
  SELECT MatchId,
    any_value(HomeId ORDER BY file_seq DESC NULLS LAST) AS HomeId,
    any_value(AwayId ORDER BY file_seq DESC NULLS LAST) AS AwayId,
    any_value(HtHomeScore ORDER BY file_seq DESC NULLS LAST) AS HtHomeScore,
    any_value(HtAwayScore ORDER BY file_seq DESC NULLS LAST) AS HtAwayScore,
    any_value(FinalHomeScore ORDER BY file_seq DESC NULLS LAST) AS FinalHomeScore,
    any_value(FinalAwayScore ORDER BY file_seq DESC NULLS LAST) AS FinalAwayScore,
    any_value(EventDate ORDER BY file_seq DESC NULLS LAST) AS EventDate,
    any_value(KickOffTime ORDER BY file_seq DESC NULLS LAST) AS KickOffTime,
    any_value(LeagueId ORDER BY file_seq DESC NULLS LAST) AS LeagueId,
    any_value(SportId ORDER BY file_seq DESC NULLS LAST) AS SportId,
    sum(Winlost_SGD) AS gained,
    sum(TurnOver_SGD) AS staked,
    max(CASE WHEN coalesce(file_seq, last_bets) <= last_bets THEN 0 END) AS zero
  FROM (SELECT *, (SELECT max(arrival) FROM files WHERE feed = 'bets') AS last_bets FROM steps)
  WHERE MatchId IS NOT NULL
  GROUP BY MatchId
)
SELECT MatchId, BetType, HomeId, AwayId, HtHomeScore, HtAwayScore, FinalHomeScore, FinalAwayScore,
  EventDate, KickOffTime, LeagueId, SportId, FirstOddsId, LastOddsId, FirstOdds1, LastOdds1,
  FirstOdds2, LastOdds2, FirstCom1, FirstCom2, FirstComx, LastCom1, LastCom2, LastComx,
  coalesce(gained, zero) AS Winlost_SGD, coalesce(staked, zero) AS TurnOver_SGD, ModifiedOn
FROM others LEFT JOIN prices USING (MatchId)
