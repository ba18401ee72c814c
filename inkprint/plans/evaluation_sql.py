"""DuckDB reference queries for the exact evaluation jobs."""

from inkprint.plans.shared_sql import round_half_up

_VALID_PREDICTIONS = (
    "(SELECT * FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1))"
)

EVALUATE_MODELS = f"""
WITH per_class AS (
    SELECT model, split_name, class,
           count(*) FILTER (label = class AND prediction = class) AS correct,
           count(*) FILTER (label = class) AS labelled,
           count(*) FILTER (prediction = class) AS predicted,
           correct / greatest(predicted, 1) AS p, correct / greatest(labelled, 1) AS r,
           CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f
    FROM {_VALID_PREDICTIONS}, (VALUES (0), (1)) AS classes(class)
    GROUP BY model, split_name, class HAVING labelled + predicted > 0)
SELECT model, split_name, sum(labelled)::BIGINT AS n_records,
       {round_half_up("sum(correct) / n_records", 4)} AS accuracy,
       {round_half_up("avg(f)", 4)} AS f1_macro,
       {round_half_up("avg(p)", 4)} AS precision_macro,
       {round_half_up("avg(r)", 4)} AS recall_macro,
       {round_half_up("sum(f * labelled) / n_records", 4)} AS f1_weighted,
       {round_half_up("sum(p * labelled) / n_records", 4)} AS precision_weighted,
       {round_half_up("sum(r * labelled) / n_records", 4)} AS recall_weighted
FROM per_class GROUP BY model, split_name
"""

ROC_AUC = """
SELECT model, split_name,
       count(*) FILTER (label = 1) AS n_machine, count(*) FILTER (label = 0) AS n_human,
       CASE WHEN n_machine * n_human = 0 THEN 0
            ELSE (sum(mid_rank) FILTER (label = 1) - n_machine * (n_machine + 1) / 2)
                 / (n_machine * n_human) END AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY model, split_name ORDER BY score)
                + (count(*) OVER (PARTITION BY model, split_name, score) - 1) / 2 AS mid_rank
      FROM model_scores WHERE label IN (0, 1) AND NOT isnan(score))
GROUP BY model, split_name
"""

CONFUSION_MATRIX = f"""
SELECT model, split_name, actual,
       count(*) FILTER (label = actual AND prediction = 0) AS predicted_0,
       count(*) FILTER (label = actual AND prediction = 1) AS predicted_1
FROM {_VALID_PREDICTIONS}, (VALUES (0), (1)) AS classes(actual) GROUP BY ALL
"""

SELECT_BEST_MODEL = f"""
WITH evaluated AS ({EVALUATE_MODELS})
SELECT v.model, v.f1_macro AS val_f1_macro, t.f1_macro AS test_f1_macro
FROM evaluated v LEFT JOIN evaluated t ON t.model = v.model AND t.split_name = 'test'
WHERE v.split_name = 'val' ORDER BY v.f1_macro DESC, v.model LIMIT 1
"""

ERROR_SLICES = f"""
SELECT example_id, model,
       CASE label WHEN 0 THEN 'false_positive' ELSE 'false_negative' END AS error_type,
       source_model, generation_method
FROM {_VALID_PREDICTIONS} WHERE split_name = 'test' AND label <> prediction
"""

ERROR_ANALYSIS_REPORT = f"""
SELECT model, dimension, group_value, count(*) AS n_records,
       count(*) FILTER (label < prediction) AS false_positives,
       count(*) FILTER (label > prediction) AS false_negatives,
       avg((label = prediction)::INTEGER) AS accuracy
FROM (SELECT *, 'overall' AS dimension, 'all' AS group_value FROM {_VALID_PREDICTIONS}
      UNION ALL SELECT *, 'source_model', source_model FROM {_VALID_PREDICTIONS}
      UNION ALL SELECT *, 'generation_method', generation_method FROM {_VALID_PREDICTIONS})
WHERE split_name = 'test' GROUP BY ALL
"""

MISSED_MACHINE_TEXTS = f"""
SELECT model, source_model, generation_method, count(*) AS n_machine,
       count(*) FILTER (prediction = 0) AS false_negatives, avg(1 - prediction) AS miss_rate
FROM {_VALID_PREDICTIONS} WHERE split_name = 'test' AND label = 1 GROUP BY ALL
"""

_WALL_TIME = "(epoch_us(max(output_timestamp)) - epoch_us(min(ingest_timestamp))) / 1e6"
ACCURACY = "avg((predicted_label = true_label)::INTEGER) AS accuracy"

STREAM_OUTPUT_METRICS = f"""
SELECT count(*) AS total_records, count(DISTINCT batch_id) AS total_batches,
       {round_half_up("total_records / greatest(total_batches, 1)", 1)} AS avg_batch_size,
       {round_half_up(f"greatest({_WALL_TIME}, 0)", 2)} AS total_time_s,
       {round_half_up("coalesce(total_records / nullif(total_time_s, 0), 0)", 1)} AS throughput_rps
FROM stream_outputs
"""

STREAM_OUTPUT_ACCURACY = f"""
SELECT 'class' AS scope, true_label, count(*) AS n_records, {ACCURACY}
FROM stream_outputs GROUP BY true_label
UNION ALL SELECT 'overall', NULL, count(*), {ACCURACY} FROM stream_outputs
"""

STREAM_BATCH_LATENCY = f"""
SELECT batch_id, count(*) AS n_records, min(ingest_timestamp) AT TIME ZONE 'UTC' AS started_at,
       {_WALL_TIME} AS latency_s,
       CASE WHEN latency_s > 0 THEN n_records / latency_s END AS throughput_rps
FROM stream_outputs GROUP BY batch_id
"""

BATCH_VS_STREAM = """
SELECT 'batch' AS run_kind, min(elapsed_s) FILTER (NOT isnan(elapsed_s)) AS latency_s,
       max(proc_rps) FILTER (NOT isnan(proc_rps)) AS rows_per_s
FROM run_log WHERE run_kind = 'batch'
UNION ALL
SELECT 'stream', 5, avg(proc_rps) FROM run_log WHERE run_kind = 'stream' AND NOT isnan(proc_rps)
"""
