SELECT MatchId, Actual_Stake, ActualRate, Winlost, SportId FROM {{counting_bets}}
