-- The listed files of the three feeds, with the names they need, have and lack.
SELECT *, list_filter(needed, lambda name: NOT list_contains(names, name)) AS absent
FROM (
  SELECT *, string_split(object_key, '/')[2] AS feed,
    [entry.name FOR entry IN file_columns IF entry.name IS NOT NULL] AS names,
    [entry.dtype FOR entry IN file_columns IF entry.name IS NOT NULL] AS dtypes
  FROM feed_files
) JOIN (
  VALUES
    ('bets', ['MatchId', 'SportId', 'Status', 'Actual_Stake', 'ActualRate', 'Winlost'],
      ['bigint', 'bigint', 'string', 'double', 'double', 'double']),
    ('odds', ['matchId', 'oddsId', 'betType', 'liveIndicator', 'odds1', 'odds2', 'com1', 'comX',
        'com2', 'modifiedOn'],
      ['bigint', 'bigint', 'bigint', 'boolean', 'double', 'double', 'double', 'double', 'double',
        'string']),
    ('match_result', ['matchId', 'sportId', 'homeId', 'awayId', 'leagueId', 'eventDate',
        'kickOffTime', 'finalHomeScore', 'finalAwayScore', 'htHomeScore', 'htAwayScore',
        'modifiedOn'],
      ['bigint', 'bigint', 'bigint', 'bigint', 'bigint', 'string', 'string', 'bigint', 'bigint',
        'bigint', 'bigint', 'string'])
) expected(feed, needed, needed_types) USING (feed)
