"""DuckDB reference queries for the model registration and promotion jobs."""

from tablegate.plans.evaluation_sql import (
    ELIGIBLE_RUNS,
    TIE_BREAKERS,
    classification_metrics_ctes,
)
from tablegate.plans.inputs_sql import REGISTRY, model_scores_sql

REGISTER_CANDIDATE_RUNS = f"""
WITH {ELIGIBLE_RUNS},
judged AS (
    SELECT *, row_number() OVER (PARTITION BY training_id ORDER BY {TIE_BREAKERS}) = 1 AS is_selected
    FROM competing),
latest AS (SELECT model_name, max(version) AS version FROM model_versions GROUP BY model_name)
SELECT run_id, model_name, algorithm || '-' || data_version[1:8] AS run_name, roc_auc, f1, recall,
    is_selected,
    CASE WHEN is_selected THEN coalesce(version, 0) + row_number() OVER (
        PARTITION BY model_name, is_selected ORDER BY started_at, run_id) END AS model_version,
    CASE WHEN is_selected THEN 'selected_not_promoted' END AS candidate_status
FROM judged LEFT JOIN latest USING (model_name)"""

_CHAMPION_COMPARISON = f"""{REGISTRY},
{classification_metrics_ctes(model_scores_sql("holdout_customers", "loadable"), "model_name, version")},
compared AS (
    SELECT listed.model_name, listed.version, own.roc_auc, own.f1, own.recall,
        champions.version AS champion_version, own.roc_auc - rival.roc_auc AS roc_auc_gain
    FROM model_versions AS listed
    LEFT JOIN measured AS own USING (model_name, version)
    LEFT JOIN champions ON champions.model_name = listed.model_name
    LEFT JOIN measured AS rival
        ON rival.model_name = listed.model_name AND rival.version = champions.version)"""

COMPARE_WITH_CHAMPION = f"""
WITH {_CHAMPION_COMPARISON}
SELECT *, coalesce(roc_auc >= 0.80 AND f1 >= 0.70 AND recall >= 0.65
    AND (champion_version IS NULL OR roc_auc_gain >= 0.005), false) AS passed
FROM compared"""

PROMOTION_GATE_REASONS = f"""
WITH {_CHAMPION_COMPARISON},
figures AS (
    SELECT model_name, version, unnest([1, 2, 3, 6]) AS gate_no,
        unnest(['roc_auc', 'f1', 'recall', 'roc_auc_improvement']) AS metric,
        unnest([roc_auc, f1, recall, roc_auc_gain]) AS actual,
        unnest([0.80, 0.70, 0.65, 0.005])::DOUBLE AS required
    FROM compared)
SELECT model_name, version, gate_no, actual >= required AS passed,
    metric || if(passed, '_passed', '_failed') AS reason, actual, required
FROM figures WHERE actual IS NOT NULL
UNION ALL
SELECT model_name, version, 4, roc_auc IS NOT NULL,
    if(roc_auc IS NULL, 'candidate_artifact_not_loadable', 'candidate_artifact_loadable'),
    NULL, NULL
FROM compared
UNION ALL
SELECT model_name, version, 5, true, 'candidate_api_compatible', NULL, NULL
FROM compared WHERE roc_auc IS NOT NULL
UNION ALL
SELECT model_name, version, 6, champion_version IS NULL,
    if(champion_version IS NULL, 'no_champion_alias_found', 'champion_not_loadable'), NULL, NULL
FROM compared WHERE roc_auc IS NOT NULL AND roc_auc_gain IS NULL"""

PROMOTE_CHAMPION = f"""
WITH RECURSIVE {_CHAMPION_COMPARISON},
queue AS (
    SELECT *,
        row_number() OVER (PARTITION BY model_name ORDER BY requested_at, promotion_id) AS turn
    FROM promotion_requests LEFT JOIN measured USING (model_name, version)),
handled AS (
    SELECT model_name, 0::BIGINT AS turn, NULL::TEXT AS outcome, NULL::BIGINT AS champion_before,
        version AS champion_after
    FROM (SELECT DISTINCT model_name FROM queue) LEFT JOIN champions USING (model_name)
    UNION ALL
    SELECT asked.model_name, asked.turn, CASE
        WHEN asked.roc_auc IS NULL OR handled.champion_after IS NOT NULL AND rival.roc_auc IS NULL
            THEN 'error'
        WHEN asked.roc_auc < 0.80 OR asked.f1 < 0.70 OR asked.recall < 0.65
            OR asked.roc_auc - rival.roc_auc < 0.005 THEN 'promotion_rejected'
        WHEN promote THEN 'promoted_champion' ELSE 'promotion_not_requested' END AS decision,
        handled.champion_after,
        if(decision = 'promoted_champion', asked.version, handled.champion_after)
    FROM handled
    JOIN queue AS asked ON asked.model_name = handled.model_name AND asked.turn = handled.turn + 1
    LEFT JOIN measured AS rival
        ON rival.model_name = handled.model_name AND rival.version = handled.champion_after)
SELECT promotion_id, model_name, version, outcome, champion_before, champion_after
FROM queue JOIN handled USING (model_name, turn)"""

CHAMPION_LOOKUP = f"""
WITH {REGISTRY},
moves AS (
    SELECT model_name, alias, count(*) AS move_count,
        list(version ORDER BY set_at DESC, event_id DESC) AS versions
    FROM (SELECT DISTINCT * FROM alias_events) GROUP BY model_name, alias)
SELECT model_name, alias, version, versions[2] AS previous_version, move_count,
    listed.data_version, listed.git_commit, loadable.intercept IS NOT NULL AS is_loadable
FROM (SELECT *, versions[1] AS version FROM moves)
LEFT JOIN model_versions AS listed USING (model_name, version)
LEFT JOIN loadable USING (model_name, version)"""
