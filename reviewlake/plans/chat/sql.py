"""DuckDB SQL reference implementations of this package's queries."""

from reviewlake.plans.sql import CURRENT_CARS

EXCHANGES = """turns AS (SELECT DISTINCT * FROM chat_turns),
exchanges AS (
    SELECT *, count(*) FILTER (role = 'user') OVER (PARTITION BY session_id ORDER BY turn) AS exchange,
           count(*) FILTER (role = 'user') OVER (PARTITION BY session_id) AS total
    FROM turns WHERE role IN ('user', 'assistant') QUALIFY exchange > 0)"""

SEARCHES = """entries AS (
    SELECT DISTINCT session_id, turn,
           json_extract(CASE WHEN json_valid(content) THEN content ELSE '{}' END, '$.result.data_array[*]') AS found
    FROM chat_turns WHERE role = 'tool'),
searches AS (
    SELECT session_id, turn,
           CASE WHEN list_bool_and(list_transform(found, lambda e: ifnull(
                         json_array_length(e) = 2 AND json_type(e, '$[0]') = 'VARCHAR'
                         AND json_type(e, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)))
                THEN found ELSE [] END AS hits
    FROM entries),
hits AS (
    SELECT session_id, turn, unnest(hits) ->> '$[0]' AS id, generate_subscripts(hits, 1) AS place FROM searches)"""

CHAT_MEMORY_WINDOW = f"""
WITH {EXCHANGES},
windows AS (
    SELECT session_id, total, min(turn) AS first_turn, list(struct_pack(role, content) ORDER BY turn) AS history
    FROM exchanges WHERE exchange > total - 5 GROUP BY ALL)
SELECT session_id, ifnull(total, 0)::INT AS exchanges, first_turn, ifnull(history, []) AS chat_history
FROM (SELECT DISTINCT session_id FROM turns) LEFT JOIN windows USING (session_id)"""

CHAT_MODEL_INPUTS = f"""
WITH {EXCHANGES}
SELECT session_id, turn,
       [struct_pack(role := 'system', content := ifnull(
            (SELECT arg_max(s.content, s.turn) FROM turns s
             WHERE s.session_id = q.session_id AND s.turn < q.turn AND s.role = 'system' AND s.content IS NOT NULL),
            'You are an AI assistant'))]
       || ifnull((SELECT list(struct_pack(m.role, m.content) ORDER BY m.turn) FROM exchanges m
                  WHERE m.session_id = q.session_id AND m.exchange BETWEEN q.exchange - 5 AND q.exchange - 1), [])
       || [struct_pack(q.role, q.content)] AS messages
FROM exchanges q WHERE role = 'user'"""

SEARCH_RESULT_KEYS = f"""
WITH {SEARCHES}
SELECT session_id, turn, list_transform(hits, lambda e: e ->> '$[0]') AS ids,
       (hits[1] ->> '$[1]')::DOUBLE AS best_score
FROM searches"""

CHAT_TOOL_CONTEXT = f"""
WITH {SEARCHES},
sessions AS (
    SELECT session_id, arg_max(account_id, turn) FILTER (account_id IS NOT NULL) AS account_id
    FROM chat_turns GROUP BY session_id),
last_search AS (
    SELECT session_id, turn AS search_turn, list(struct_pack(id, car_name, car_msrp) ORDER BY place) AS cars
    FROM hits LEFT JOIN car_features USING (id) GROUP BY session_id, turn
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY turn DESC) = 1)
SELECT session_id, account_id, preferences__c AS buyer_preference, previous_buyer__c AS previous_buyer,
       search_turn, ifnull(last_search.cars, []) AS retrieved
FROM sessions LEFT JOIN accounts ON id = account_id LEFT JOIN last_search USING (session_id)"""

CAR_EXPOSURE = f"""
WITH {SEARCHES}, {CURRENT_CARS}
SELECT car_name, count(place) AS hits, count(*) FILTER (place = 1) AS first_hits,
       count(DISTINCT session_id) AS sessions, car_current_inventory AS current_inventory
FROM car_features LEFT JOIN hits USING (id) LEFT JOIN current_cars USING (car_name) GROUP BY ALL"""
