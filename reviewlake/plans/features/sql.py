"""Reference DuckDB SQL implementations of this package's queries."""

from reviewlake.plans.sql import (
    CURRENT_CARS,
    FEATURE_COLUMNS,
    MEAN_SCORE,
    MERGED_FEATURES,
    SILVER,
    CAR_SPECS_TEXT,
    VALID_REVIEWS,
)

_FEATURES = sorted(name.strip() for name in FEATURE_COLUMNS.split(","))
_SPECIFICATIONS = [
    name
    for name in _FEATURES
    if name not in ("car_name", "car_review", "automated_description")
]

_CALLS = """bodies AS (
    SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(reply_json) THEN reply_json END AS body
    FROM model_replies),
calls AS (
    SELECT *, CASE WHEN json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                   THEN nullif(body ->> '$.choices[0].message.content', '') END AS reply
    FROM bodies)"""


def _changed_columns_sql(columns: list[str]) -> str:
    cases = ", ".join(
        f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
        for name in columns
    )
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


def _token_sum_sql(name: str) -> str:
    count = f"CASE WHEN json_type(body, '$.usage.{name}') LIKE '%BIGINT' THEN (body ->> '$.usage.{name}')::BIGINT END"
    return f"ifnull(sum({count}), 0)::BIGINT AS {name}"


# Excludes the description column because its text is model-generated.
PUBLISHED_SPECIFICATIONS = f"""
WITH {SILVER},
newest AS (
    SELECT *, {CAR_SPECS_TEXT} AS specs FROM silver
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY review_at DESC, car_at DESC, car_id DESC) = 1)
SELECT id, car_name, car_msrp::DOUBLE AS car_msrp, car_type, car_color, car_seats, car_fuel_type, car_mpg,
       car_drive_train_type, car_towing_capacity, car_review, specs
FROM newest"""

CAR_LEVEL_FEATURES = f"""
WITH {CURRENT_CARS}, {VALID_REVIEWS},
scores AS (SELECT car_name, count(*) AS reviews, {MEAN_SCORE} AS average_review_score FROM valid_reviews GROUP BY 1),
quoted AS (
    SELECT car_name, array_to_string(list(car_review ORDER BY written_at DESC, car_review)[:10], ', ') AS car_review
    FROM (SELECT car_name, car_review, max(createddate) AS written_at FROM valid_reviews GROUP BY ALL)
    GROUP BY car_name)
SELECT car_name, reviews, average_review_score, {CAR_SPECS_TEXT} AS specs
FROM current_cars JOIN scores USING (car_name) JOIN quoted USING (car_name)"""

DESCRIPTION_REQUESTS = f"""
WITH {SILVER}
SELECT id,
       [struct_pack(role := 'system', content := 'You are an AI assistant'),
        struct_pack(role := 'user', content := concat(
            'Given a car''s specifications, write a short description of the car''s benefits, advantages, ',
            'and the personas that would particularly love this type of car.',
            chr(10), repeat(' ', 8), chr(10), 'Specifications: ', {CAR_SPECS_TEXT}, chr(10)))] AS messages,
       0.1::DOUBLE AS temperature, 256 AS max_tokens, 1 AS n
FROM silver"""

BATCH_INFERENCE = """
SELECT id, CASE WHEN length(car_review) BETWEEN 1 AND 4000 THEN sha256(car_review) END AS reply,
       CASE WHEN car_review = '' THEN 'empty' WHEN length(car_review) > 4000 THEN 'too_long' END AS error_message
FROM car_features"""

DESCRIPTIONS_FROM_REPLIES = f"""
WITH {CURRENT_CARS}, {VALID_REVIEWS}, {_CALLS}
SELECT id, car_name, call_id, concat({CAR_SPECS_TEXT}, chr(10), chr(10), reply) AS automated_description
FROM valid_reviews JOIN current_cars USING (car_name) JOIN calls ON review_id = id AND reply IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY called_at DESC, call_id DESC) = 1"""

INFERENCE_BACKLOG = f"""
WITH {VALID_REVIEWS}, {_CALLS}
SELECT id, count(call_id) AS attempts, max(called_at) AS last_called_at,
       last(http_status ORDER BY called_at, call_id) AS last_http_status
FROM valid_reviews LEFT JOIN calls ON review_id = id
WHERE car_name IN (SELECT name__c FROM cars) GROUP BY id HAVING count(reply) = 0"""

INFERENCE_USAGE_DAILY = f"""
WITH {_CALLS}
SELECT called_at::DATE AS call_date, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls, count(reply) AS good_replies,
       count(reply) FILTER ((body ->> '$.choices[0].finish_reason') = 'length') AS cut_off_replies,
       {_token_sum_sql("prompt_tokens")}, {_token_sum_sql("completion_tokens")}
FROM calls GROUP BY 1"""

FEATURE_TABLE_MERGE = f"WITH {MERGED_FEATURES} FROM merged"

FEATURE_CHANGE_FEED = f"""
WITH states AS (
    SELECT DISTINCT id, commit_version, committed_at,
           CASE WHEN NOT is_delete THEN struct_pack({FEATURE_COLUMNS}) END AS new
    FROM feature_writes
    UNION ALL SELECT id, NULL, NULL, struct_pack({FEATURE_COLUMNS}) FROM car_features),
steps AS (
    SELECT *, lag(new) OVER (PARTITION BY id ORDER BY commit_version NULLS FIRST) AS old FROM states
    QUALIFY commit_version IS NOT NULL AND old IS DISTINCT FROM new)
SELECT id, commit_version, if(old IS NULL, 'insert', 'update_postimage') AS change_type, committed_at, new.*
FROM steps WHERE new IS NOT NULL
UNION ALL
SELECT id, commit_version, if(new IS NULL, 'delete', 'update_preimage'), committed_at, old.*
FROM steps WHERE old IS NOT NULL"""

FEATURE_SNAPSHOT_DIFF = f"""
WITH {MERGED_FEATURES},
compared AS (
    SELECT ifnull(old.id, new.id) AS id, {_changed_columns_sql(_FEATURES)} AS differing,
           CASE WHEN old.id IS NULL THEN 'insert' WHEN new.id IS NULL THEN 'delete' ELSE 'update' END AS change_type
    FROM car_features old FULL JOIN merged new ON old.id = new.id)
SELECT id, change_type, if(change_type = 'update', differing, []) AS changed_columns
FROM compared WHERE change_type != 'update' OR len(differing) > 0"""

FEATURE_LOOKUP = f"""
SELECT lookup_id, l.id, f.id IS NOT NULL AS is_found, {FEATURE_COLUMNS}
FROM feature_lookups l LEFT JOIN car_features f ON l.id = f.id"""

FEATURE_LOOKUP_AS_OF = """
SELECT lookup_id, l.id,
       CASE WHEN is_delete THEN 'deleted' WHEN NOT is_delete THEN 'written'
            WHEN f.id IS NOT NULL THEN 'initial' ELSE 'unknown' END AS status,
       commit_version,
       CASE status WHEN 'written' THEN w.car_name WHEN 'initial' THEN f.car_name END AS car_name,
       CASE status WHEN 'written' THEN w.car_msrp WHEN 'initial' THEN f.car_msrp END AS car_msrp,
       CASE status WHEN 'written' THEN w.automated_description
                   WHEN 'initial' THEN f.automated_description END AS automated_description
FROM feature_lookups l
LEFT JOIN car_features f ON f.id = l.id
LEFT JOIN feature_writes w ON w.id = l.id AND committed_at <= looked_up_at
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY commit_version DESC) = 1"""

STALE_FEATURES = f"""
WITH {CURRENT_CARS},
compared AS (
    SELECT old.id, old.car_name, if(new.car_id IS NULL, 'unlisted', 'changed') AS reason,
           if(new.car_id IS NULL, [], {_changed_columns_sql(_SPECIFICATIONS)}) AS changed_columns, new.car_msrp AS current_msrp
    FROM (SELECT * REPLACE (car_msrp::DECIMAL(38,2) AS car_msrp) FROM car_features) old
    LEFT JOIN current_cars new ON old.car_name = new.car_name)
FROM compared WHERE reason = 'unlisted' OR len(changed_columns) > 0"""

CAR_REVIEW_SUMMARIES = """
WITH RECURSIVE condensed AS (
    SELECT car_name__c AS car_name, count(DISTINCT review__c) AS reviews, 0 AS rounds, 0::BIGINT AS prompts,
           list_sort(list(DISTINCT review__c)) AS texts
    FROM car_reviews WHERE review__c IS NOT NULL AND rating__c IS NOT NULL AND car_name__c IN (SELECT name__c FROM cars)
    GROUP BY car_name__c
    UNION ALL
    SELECT car_name, reviews, rounds + 1, prompts + (len(texts) + 19) // 20,
           list_transform(range(0, len(texts), 20),
                          lambda i: sha256(list_aggregate(texts[i + 1:i + 20], 'string_agg', ', ')))
    FROM condensed WHERE rounds = 0 OR len(texts) > 1)
SELECT car_name, reviews, rounds, prompts, texts[1] AS summary FROM condensed WHERE rounds > 0 AND len(texts) = 1"""
