SELECT * EXCLUDE (amounts),
    [amounts[(len(amounts) * level + 999) // 1000] FOR level IN [500, 750, 950, 980, 990, 999]] AS quantiles
FROM accumulated
