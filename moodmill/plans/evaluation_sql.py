"""DuckDB SQL equivalents of the queries in :mod:`moodmill.plans.evaluation`."""

from moodmill.plans.inputs_sql import class_counts, class_name, quality

USABLE_LOGITS = """(
    SELECT *, (list_position(logits, top) - 1)::INTEGER AS prediction, list_sum([exp(x - top) FOR x IN logits]) AS total
    FROM (
        SELECT DISTINCT run_id, epoch, post_id, label, logits::DOUBLE[] AS logits, list_max(logits)::DOUBLE AS top
        FROM eval_logits
        WHERE label BETWEEN 0 AND 5 AND len(logits) = 6 AND len([x FOR x IN logits IF isfinite(x)]) = 6
    )
)"""

FINAL_LOGITS = f"(SELECT * FROM {USABLE_LOGITS} QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))"

EPOCH_METRICS = f"""
SELECT run_id, epoch, n_posts, accuracy, macro_f1, log_loss,
       row_number() OVER (PARTITION BY run_id ORDER BY round(macro_f1, 9) DESC, epoch) = 1 AS is_best
FROM {quality(USABLE_LOGITS, "run_id, epoch")} JOIN (
    SELECT run_id, epoch, avg(ln(total) + top - logits[label + 1]) AS log_loss FROM {USABLE_LOGITS} GROUP BY ALL
) USING (run_id, epoch)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT *, if(predicted = 0, 0, hits / predicted) AS p, if(support = 0, 0, hits / support) AS r,
           2 * hits / (support + predicted) AS f1
    FROM {class_counts(USABLE_LOGITS, "run_id, epoch")}
)
SELECT run_id, epoch, {class_name("class_id")} AS line, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT run_id, epoch, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL
SELECT run_id, epoch, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f1, support),
       sum(support)::BIGINT
FROM classes GROUP BY run_id, epoch
UNION ALL
SELECT run_id, epoch, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
SELECT run_id, epoch, i::INTEGER AS label, j::INTEGER AS prediction, n_posts,
       n_posts / nullif(sum(n_posts) OVER (PARTITION BY run_id, epoch, i), 0) AS label_share
FROM (
    SELECT run_id, epoch, i, j, count(*) FILTER (label = i AND prediction = j) AS n_posts
    FROM {USABLE_LOGITS}, range(6) AS actual(i), range(6) AS predicted(j)
    GROUP BY ALL
)
"""

CONFIDENT_ERRORS = f"""
SELECT run_id, label,
       row_number() OVER (PARTITION BY run_id, label ORDER BY margin DESC, post_id)::INTEGER AS error_rank,
       post_id, prediction, margin, text
FROM (SELECT *, top - logits[label + 1] AS margin FROM {FINAL_LOGITS} WHERE label <> prediction)
LEFT JOIN (SELECT post_id, text FROM raw_posts) USING (post_id)
QUALIFY error_rank <= 20
"""

# Compute AUC with the Mann-Whitney rank-sum formula; tied scores get their average rank.
CLASS_ROC_AUC = f"""
WITH scores AS (
    SELECT run_id, epoch, k::INTEGER AS class_id, label = k AS is_positive,
           round(exp(logits[k + 1] - top) / total, 12) AS score
    FROM {USABLE_LOGITS}, range(6) AS classes(k)
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM scores WINDOW rising AS (PARTITION BY run_id, epoch, class_id ORDER BY score)
)
SELECT run_id, epoch, class_id, count(*) FILTER (is_positive) AS n_positive, count(*) - n_positive AS n_negative,
       (sum(mean_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
           AS auc
FROM ranked
GROUP BY run_id, epoch, class_id
"""

RUN_COMPARISON = f"""
WITH outcomes AS (SELECT run_id, post_id, label = prediction AS hit FROM {FINAL_LOGITS})
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared,
       count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       (only_b_right - only_a_right) / n_shared AS accuracy_gain,
       pow(only_b_right - only_a_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM outcomes AS a JOIN outcomes AS b ON a.post_id = b.post_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""
