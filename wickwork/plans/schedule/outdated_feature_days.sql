SELECT features.symbol, features.day,
       CASE WHEN own.day IS NULL THEN 'orphan'
            WHEN own.modified_at > features.modified_at THEN 'raw_changed'
            WHEN earlier.modified_at > features.modified_at THEN 'lookback_changed' END AS reason,
       CASE WHEN own.day IS NOT NULL
            THEN epoch_us(greatest(own.modified_at, earlier.modified_at)) - epoch_us(features.modified_at)
       END AS behind_us
FROM feature_days features
LEFT JOIN raw_days own ON own.symbol = features.symbol AND own.day = features.day
LEFT JOIN raw_days earlier ON earlier.symbol = features.symbol AND earlier.day = features.day - 1
WHERE reason IS NOT NULL
