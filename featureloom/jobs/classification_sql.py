"""DuckDB reference queries for the ROC jobs."""

_SCORED = (
    "SELECT bid, clicked FROM impressions WHERE clicked IN (0, 1) AND isfinite(bid)"
)

# ROC AUC equals the normalized Mann-Whitney U statistic, computed here from the rank sum.
BID_ROC_AUC = f"""
SELECT count(*) FILTER (clicked = 1) AS n_positive, count(*) FILTER (clicked = 0) AS n_negative,
       (sum(mean_rank * clicked) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, rank() OVER (ORDER BY bid) + (count(*) OVER (PARTITION BY bid) - 1) / 2 AS mean_rank
    FROM ({_SCORED})
)"""

BID_ROC_CURVE = f"""
SELECT DISTINCT bid AS threshold,
       (sum(clicked) OVER falling)::BIGINT AS true_positives,
       (sum(1 - clicked) OVER falling)::BIGINT AS false_positives,
       sum(clicked) OVER falling / nullif(sum(clicked) OVER (), 0) AS tpr,
       sum(1 - clicked) OVER falling / nullif(sum(1 - clicked) OVER (), 0) AS fpr
FROM ({_SCORED}) WINDOW falling AS (ORDER BY bid DESC)"""
