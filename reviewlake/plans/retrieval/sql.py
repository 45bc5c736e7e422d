"""DuckDB reference SQL for this package's queries, using brute-force search."""

from reviewlake.plans.features.sql import PUBLISHED_SPECIFICATIONS
from reviewlake.plans.sql import (
    CURRENT_CARS,
    MERGED_FEATURES,
    rank_by_cosine_similarity,
    select_valid_vectors,
    word_vectors,
)

_TEXT_INDEX = f"text_index AS MATERIALIZED ({word_vectors('car_features', 'automated_description')})"
_TEXT_QUERIES = (
    f"text_queries AS MATERIALIZED ({word_vectors('buyer_requests', 'preference')})"
)
_VECTORS = (
    f"vectors AS MATERIALIZED ({select_valid_vectors('feature_vectors', 'embedding')})"
)
_QUERIES = f"queries AS MATERIALIZED ({select_valid_vectors('buyer_requests', 'query_vector')})"

CANDIDATES = f"{_VECTORS}, candidates AS (FROM vectors JOIN car_features USING (id))"

SUGGESTED = """suggested AS (
    SELECT request_id, list(id ORDER BY hit_rank) AS ids, list(car_name ORDER BY hit_rank) AS car_names,
           first(score ORDER BY hit_rank) AS best_score
    FROM hits JOIN candidates USING (id) WHERE hit_rank <= 2 GROUP BY request_id)"""

VECTOR_INDEX_BUILD = f"WITH {_TEXT_INDEX} SELECT id, car_name, car_msrp, vector AS embedding FROM text_index"

VECTOR_INDEX_SYNC = f"""
WITH {MERGED_FEATURES}
SELECT id, new.car_name, new.car_msrp, vector AS embedding,
       if(old.automated_description = new.automated_description, 'kept', 'embedded') AS origin
FROM ({word_vectors("merged", "automated_description")}) new LEFT JOIN car_features old USING (id)"""

VECTOR_INDEX_AUDIT = f"""
WITH {_VECTORS},
judged AS (
    SELECT ifnull(f.id, v.id) AS id, car_name,
           CASE WHEN f.id IS NULL THEN 'orphan'
                WHEN v.id IS NULL THEN CASE WHEN automated_description != '' THEN 'missing' END
                WHEN ifnull(automated_description, '') = '' THEN 'no_text'
                WHEN u.id IS NULL THEN 'unusable'
                WHEN abs(sqrt(list_dot_product(vector, vector)) - 1) > 0.01 THEN 'not_unit' END AS problem
    FROM car_features f FULL JOIN feature_vectors v ON f.id = v.id LEFT JOIN vectors u ON u.id = v.id)
FROM judged WHERE problem IS NOT NULL"""

CAR_VECTORS = f"""
WITH {CANDIDATES},
means AS (
    SELECT car_name, i, count(*) AS members, avg(vector[i] / sqrt(list_dot_product(vector, vector))) AS mean
    FROM candidates, range(1, 65) positions(i) GROUP BY ALL)
SELECT car_name, members AS vectors, list(mean ORDER BY i) AS embedding, sqrt(sum(mean * mean)) AS coherence
FROM means GROUP BY ALL"""

EMBED_BUYER_PREFERENCES = f"""
SELECT id AS account_id, ifnull(list_sum(vector), 0)::INT AS word_count,
       list_transform(vector, lambda x: x / norm) AS embedding
FROM accounts
LEFT JOIN (SELECT id, vector, sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) AS norm
           FROM ({word_vectors("accounts", "preferences__c")})) USING (id)"""

BUYER_LOOKUP = """
SELECT request_id, count(id) AS match_count, min(id) AS account_id,
       first(preferences__c ORDER BY id) AS buyer_preference, first(previous_buyer__c ORDER BY id) AS previous_buyer
FROM buyer_requests LEFT JOIN accounts USING (firstname, lastname)
WHERE firstname IS NOT NULL AND lastname IS NOT NULL GROUP BY request_id"""

SEARCH_BY_TEXT = f"""
WITH {_TEXT_INDEX}, {_TEXT_QUERIES}
SELECT request_id, hit_rank, id, car_name, car_msrp, automated_description, score
FROM ({rank_by_cosine_similarity("text_queries", "text_index")}) JOIN car_features USING (id) WHERE hit_rank <= 2"""

SEARCH_BY_VECTOR = f"""
WITH {_VECTORS}, {_QUERIES}
SELECT request_id, hit_rank, id, score FROM ({rank_by_cosine_similarity("queries", "vectors")}) WHERE hit_rank <= 5"""

_MEETS_FILTERS = """(q.filters.car_type IS NULL OR d.car_type = q.filters.car_type)
    AND (q.filters.fuel_type IS NULL OR d.car_fuel_type = q.filters.fuel_type)
    AND (q.filters.max_msrp IS NULL OR d.car_msrp <= q.filters.max_msrp)
    AND (q.filters.min_seats IS NULL OR d.car_seats >= q.filters.min_seats)"""

SEARCH_FILTERED = f"""
WITH {CANDIDATES}, {_QUERIES}
SELECT request_id, hit_rank, id, car_name, car_msrp, score
FROM ({rank_by_cosine_similarity("queries", "candidates", _MEETS_FILTERS)}) JOIN car_features USING (id) WHERE hit_rank <= 5"""

SEARCH_DISTINCT_CARS = f"""
WITH {CANDIDATES}, {_QUERIES},
best_of_car AS (
    SELECT request_id, hit_rank AS overall_rank, car_name, id, score
    FROM ({rank_by_cosine_similarity("queries", "candidates")}) JOIN car_features USING (id)
    QUALIFY row_number() OVER (PARTITION BY request_id, car_name ORDER BY hit_rank) = 1)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY overall_rank)::INT AS hit_rank,
       car_name, id, score
FROM best_of_car QUALIFY hit_rank <= 2"""

SEARCH_IN_STOCK = f"""
WITH {CANDIDATES}, {_QUERIES}, {CURRENT_CARS},
stocked AS (
    SELECT id, vector, car_name, c.car_msrp AS current_msrp, car_current_inventory AS current_inventory
    FROM candidates JOIN current_cars c USING (car_name) WHERE car_current_inventory > 0)
SELECT request_id, hit_rank, id, car_name, current_msrp, current_inventory, score
FROM ({rank_by_cosine_similarity("queries", "stocked")}) JOIN stocked USING (id) WHERE hit_rank <= 5"""

SEARCH_HYBRID = f"""
WITH {CANDIDATES}, {_QUERIES}, {_TEXT_INDEX}, {_TEXT_QUERIES},
by_text AS (
    SELECT request_id, id, hit_rank AS text_rank FROM ({rank_by_cosine_similarity("text_queries", "text_index")}) WHERE hit_rank <= 20),
by_vector AS (
    SELECT request_id, id, hit_rank AS vector_rank FROM ({rank_by_cosine_similarity("queries", "candidates")}) WHERE hit_rank <= 20),
fused AS (
    SELECT *, ifnull(1 / (60 + text_rank), 0) + ifnull(1 / (60 + vector_rank), 0) AS fused_score
    FROM by_text FULL JOIN by_vector USING (request_id, id))
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(fused_score, 9) DESC, id)::INT AS hit_rank,
       id, text_rank, vector_rank, fused_score
FROM fused QUALIFY hit_rank <= 5"""

RECOMMENDATION_PROMPTS = f"""
WITH {CANDIDATES}, {_QUERIES}
SELECT request_id, list(id ORDER BY hit_rank) AS ids,
       concat('Given a buyer''s preferences, write a short description of what the best car is for them to purchase:',
              chr(10), repeat(' ', 17), chr(10), repeat(' ', 21), 'Buyer''s Preferences: ', preference,
              chr(10), repeat(' ', 21), 'Car Descriptions: ',
              string_agg(automated_description, chr(10) || chr(10) ORDER BY hit_rank),
              chr(10), repeat(' ', 18)) AS prompt
FROM ({rank_by_cosine_similarity("queries", "candidates", "d.automated_description IS NOT NULL")})
JOIN car_features USING (id) JOIN buyer_requests USING (request_id)
WHERE hit_rank <= 2 AND preference IS NOT NULL GROUP BY request_id, preference"""


def _retrieval_ctes(buyers_sql: str, features_relation: str) -> str:
    """Build a WITH clause whose `retrieved` CTE holds the buyers with their suggestions and status."""
    return f"""
WITH buyers AS ({buyers_sql}),
queries AS MATERIALIZED ({word_vectors("buyers", "preference")}),
candidates AS MATERIALIZED ({word_vectors(features_relation, "automated_description")}),
hits AS ({rank_by_cosine_similarity("queries", "candidates")}),
{SUGGESTED},
retrieved AS (
    SELECT buyers.* EXCLUDE (preference),
           CASE WHEN request_id NOT IN (SELECT request_id FROM queries) THEN 'no_preference'
                WHEN best_score IS NULL THEN 'no_hits' ELSE 'ok' END AS status,
           ifnull(ids, []) AS ids, ifnull(car_names, []) AS car_names, best_score
    FROM buyers LEFT JOIN suggested USING (request_id))"""


_NAMED_BUYERS = f"SELECT request_id, account_id, buyer_preference AS preference FROM ({BUYER_LOOKUP})"
_WALK_INS = (
    "SELECT request_id, preference FROM buyer_requests WHERE preference IS NOT NULL"
)
_PUBLISHED = f"(SELECT id, car_name, specs AS automated_description FROM ({PUBLISHED_SPECIFICATIONS}))"
_SELECT_WITH_ACCOUNT_STATUS = " SELECT * REPLACE (if(account_id IS NULL, 'no_account', status) AS status) FROM retrieved"

# Reference SQL for the three recommendation jobs, excluding the model-generated recommendation text.
KNOWN_BUYER_SUGGESTIONS = (
    _retrieval_ctes(_NAMED_BUYERS, "car_features") + _SELECT_WITH_ACCOUNT_STATUS
)
WALK_IN_SUGGESTIONS = _retrieval_ctes(_WALK_INS, "car_features") + " FROM retrieved"
SUGGESTIONS_FROM_SOURCES = (
    _retrieval_ctes(_NAMED_BUYERS, _PUBLISHED) + _SELECT_WITH_ACCOUNT_STATUS
)
