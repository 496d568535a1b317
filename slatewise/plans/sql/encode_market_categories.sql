WITH cells AS (
    SELECT DISTINCT event_id, unnest(['sport', 'market_type', 'selection']) AS column_name,
        unnest([sport, market_type, selection]) AS value
    FROM market_odds
), measured AS (
    SELECT *, count(DISTINCT value) OVER same_column <= 10 AS has_few, min(value) OVER same_column AS first_value,
        dense_rank() OVER (same_column ORDER BY coalesce(value, 'nan')) - 1 AS place
    FROM cells
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT event_id, column_name, if(has_few, 'onehot', 'label') AS encoding,
    if(has_few AND value > first_value, column_name || '_' || value, NULL) AS indicator,
    if(has_few, NULL, place) AS code
FROM measured
