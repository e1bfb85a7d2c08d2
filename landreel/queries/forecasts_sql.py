"""DuckDB reference SQL that gives the expected results of the forecast queries in tests."""

_SCORED_CTE = "scored AS (SELECT * FROM forecasts WHERE score BETWEEN 0 AND 1)"

_PLACEMENT_CTES = f"""{_SCORED_CTE}, verified AS (
    SELECT * FROM scored WHERE change IN (0, 1)
), placed AS (
    SELECT *, sum(change) OVER falling AS tp, sum(1 - change) OVER falling AS fp,
           sum(change) OVER whole AS ones, sum(1 - change) OVER whole AS zeros,
           CASE WHEN change = 1 THEN (zeros - fp + sum(1 - change) OVER tied / 2) / nullif(zeros, 0)
                ELSE (tp - sum(change) OVER tied / 2) / nullif(ones, 0) END AS placement
    FROM verified
    WINDOW whole AS (PARTITION BY model, split), tied AS (PARTITION BY model, split, score),
           falling AS (PARTITION BY model, split ORDER BY score DESC)
)"""

FORECAST_ROC_CURVE = f"""
WITH {_PLACEMENT_CTES}
SELECT model, dense_rank() OVER (PARTITION BY model ORDER BY score DESC) AS point, score AS threshold,
       fp / nullif(zeros, 0) AS fpr, tp / nullif(ones, 0) AS tpr
FROM placed WHERE split = 'test'
UNION
SELECT model, 0, NULL, 0 / nullif(zeros, 0), 0 / nullif(ones, 0) FROM placed WHERE split = 'test'"""

FORECAST_AUC = f"""
WITH {_PLACEMENT_CTES}
SELECT model, split, ones::BIGINT AS n_changed, zeros::BIGINT AS n_unchanged,
       avg(placement) FILTER (change = 1) AS auc
FROM placed GROUP BY model, split, ones, zeros"""

FORECAST_AUC_INTERVAL = f"""
WITH {_PLACEMENT_CTES}
SELECT model, avg(placement) FILTER (change = 1) AS auc,
       sqrt(var_samp(placement) FILTER (change = 1) / ones
            + var_samp(placement) FILTER (change = 0) / zeros) AS std_error,
       greatest(auc - 1.96 * std_error, 0) AS auc_low, least(auc + 1.96 * std_error, 1) AS auc_high
FROM placed WHERE split = 'test' AND ones > 1 AND zeros > 1 GROUP BY model, ones, zeros"""

FORECAST_AVERAGE_PRECISION = f"""
WITH {_PLACEMENT_CTES}
SELECT model, split, avg(change) AS prevalence,
       avg(tp / (tp + fp)) FILTER (change = 1) AS average_precision,
       max(CASE WHEN tp = 0 THEN 0 ELSE 2 / ((tp + fp) / tp + ones / tp) END) FILTER (ones > 0) AS best_f1
FROM placed GROUP BY model, split"""

FORECAST_CUTOFFS = f"""
WITH {_PLACEMENT_CTES}, rules AS (
    SELECT model, unnest(['half', 'prevalence', 'youden']) AS rule,
           unnest([0.5, ones / (ones + zeros), first(score ORDER BY tp * zeros - fp * ones DESC, score DESC)])
               AS cutoff
    FROM placed WHERE split = 'train' AND ones > 0 AND zeros > 0 GROUP BY model, ones, zeros
)
SELECT model, rule, cutoff,
       count(*) FILTER (score >= cutoff AND change = 1) AS tp,
       count(*) FILTER (score >= cutoff AND change = 0) AS fp,
       count(*) FILTER (score < cutoff AND change = 1) AS fn,
       count(*) FILTER (score < cutoff AND change = 0) AS tn
FROM rules LEFT JOIN (SELECT * FROM verified WHERE split = 'test') USING (model)
GROUP BY model, rule, cutoff"""

FORECAST_CALIBRATION = f"""
WITH {_SCORED_CTE}
SELECT model, split, least(floor(10 * score), 9)::INTEGER AS bin, count(*) AS n_rows,
       avg(score) AS mean_score, avg(change) AS change_rate, avg(pow(score - change, 2)) AS brier
FROM scored WHERE change IN (0, 1) GROUP BY model, split, bin"""

FORECAST_HISTOGRAM = f"""
WITH {_SCORED_CTE}
SELECT model, split, bin::INTEGER AS bin, count(*) FILTER (least(floor(20 * score), 19) = bin) AS n_rows,
       20 * n_rows / count(*) AS density
FROM (SELECT *, unnest(range(20)) AS bin FROM scored) GROUP BY model, split, bin"""

FORECAST_DENSITY = f"""
WITH {_SCORED_CTE}, kernels AS (
    SELECT model, split, stddev_samp(score) * pow(count(*), -0.2) AS bandwidth, unnest(range(100)) AS point
    FROM scored GROUP BY model, split HAVING count(DISTINCT score) > 1
), curves AS (
    SELECT model, split, point, bandwidth,
           avg(exp(-pow((point / 99 - score) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
    FROM scored JOIN kernels USING (model, split) GROUP BY model, split, point, bandwidth
)
SELECT model, split, point::INTEGER AS point, point / 99 AS position, bandwidth,
       CASE WHEN density < 1e-9 THEN 0 ELSE density END AS density
FROM curves"""

CHANGE_ALLOCATION = f"""
WITH {_SCORED_CTE}
SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, cell_id) AS rank
FROM (SELECT model, cell_id, max(score) AS score FROM scored GROUP BY model, cell_id)
QUALIFY rank <= ceil(count(*) OVER (PARTITION BY model) / 10)"""
