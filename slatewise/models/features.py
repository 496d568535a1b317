"""The feature columns of each model."""

PERFORMANCE_FEATURES = (
    "games_played",
    "points_avg",
    "assists_avg",
    "rebounds_avg",
    "steals_avg",
    "blocks_avg",
    "turnovers_avg",
    "fg_pct",
    "salary",
    "consistency_score",
)
RISK_FEATURES = (
    "total_entries",
    "win_rate",
    "avg_entry_fee",
    "total_wagered",
    "total_won",
    "net_profit",
)
MARKET_PRICES = ("opening_line", "closing_line", "opening_odds", "closing_odds")
MARKET_FEATURES = (*MARKET_PRICES, "market_type")
