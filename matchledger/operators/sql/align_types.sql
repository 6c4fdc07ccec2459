SELECT row_id, matchId AS MatchId, sportId::BIGINT AS SportId, homeId AS HomeId, awayId AS AwayId,
  leagueId AS LeagueId, strftime(eventDate, '%Y-%m-%d') AS EventDate,
  strftime(make_timestamp(epoch_us(kickOffTime)), '%Y-%m-%d %H:%M:%S') AS KickOffTime,
  finalHomeScore::BIGINT AS FinalHomeScore, finalAwayScore::BIGINT AS FinalAwayScore,
  htHomeScore::BIGINT AS HtHomeScore, htAwayScore::BIGINT AS HtAwayScore,
  strftime(make_timestamp(epoch_us(modifiedOn)), '%Y-%m-%d %H:%M:%S') AS ModifiedOn, venue
FROM match_archive
