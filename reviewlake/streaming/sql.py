"""DuckDB SQL batch queries that reproduce the final results of the incremental jobs."""

from reviewlake.plans.chat.sql import EXCHANGES
from reviewlake.plans.medallion.sql import GOLD_CAR_REVIEWS
from reviewlake.plans.retrieval.sql import BUYER_LOOKUP, CANDIDATES, SUGGESTED
from reviewlake.plans.sql import (
    CURRENT_CARS,
    LINEAGE_COLUMNS,
    MEAN_SCORE,
    SILVER,
    VALID_REVIEWS,
    rank_by_cosine_similarity,
    select_valid_vectors,
)

BRONZE_CARS_INGEST = "FROM cars"

BRONZE_REVIEWS_INGEST = "FROM car_reviews"

SILVER_CAR_360 = f"WITH {SILVER} SELECT * EXCLUDE ({LINEAGE_COLUMNS}) FROM silver"

MEDALLION_UPDATE = f"""
WITH {SILVER},
measured(table_name, tier, row_count, ratings, chars) AS (
    SELECT 'cars_raw', 'bronze', count(*), NULL, NULL FROM cars
    UNION ALL SELECT 'car_review_raw', 'bronze', count(*), sum(rating__c)::DECIMAL(20,2), sum(length(review__c))
              FROM car_reviews
    UNION ALL SELECT 'car_360', 'silver', count(*), sum(car_rating)::DECIMAL(20,2), sum(length(car_review))
              FROM silver
    UNION ALL SELECT 'agg_cars', 'gold', count(*), sum(average_review_score)::DECIMAL(20,2),
                     sum(length(concat_reviews))
              FROM ({GOLD_CAR_REVIEWS}))
SELECT table_name, tier, row_count, ifnull(ratings, 0)::DECIMAL(20,2) AS rating_sum,
       ifnull(chars, 0)::BIGINT AS text_chars
FROM measured"""

CARS_CURRENT_UPSERT = "FROM cars QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1"

SILVER_CURRENT_UPSERT = f"""
WITH {CURRENT_CARS}, {VALID_REVIEWS}
SELECT id, current_cars.* EXCLUDE (car_id), car_rating, car_review
FROM valid_reviews JOIN current_cars USING (car_name)"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH {SILVER},
dated AS (SELECT *, date_trunc('quarter', greatest(review_loaded_at, car_loaded_at))::DATE AS paired_in FROM silver),
touched AS (SELECT DISTINCT paired_in AS quarter_start, car_name FROM dated)
SELECT quarter_start, car_name, count(*) AS silver_rows, {MEAN_SCORE} AS average_review_score,
       count(DISTINCT car_review) AS distinct_reviews
FROM touched JOIN dated USING (car_name) WHERE paired_in <= quarter_start GROUP BY quarter_start, car_name"""

STREAM_SILVER_TIME_BOUNDED = f"""
WITH {SILVER}
SELECT id, car_id, car_name, car_msrp, car_rating, car_review, review_loaded_at, car_loaded_at FROM silver
WHERE review_loaded_at BETWEEN car_loaded_at - INTERVAL 7 DAY AND car_loaded_at + INTERVAL 30 DAY"""

STREAM_SILVER_STATIC_CARS = f"""
WITH {CURRENT_CARS},
early AS (
    FROM cars WHERE loaded_at < TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY name__c ORDER BY systemmodstamp DESC, id DESC) = 1)
SELECT r.id, r.systemmodstamp, car_name__c AS car_name, rating__c AS car_rating,
       CASE WHEN early.id IS NOT NULL THEN 'joined' WHEN c.car_id IS NOT NULL THEN 'retried'
            ELSE 'parked' END AS outcome,
       ifnull(early.id, c.car_id) AS car_id, if(early.id IS NULL, c.car_msrp, early.msrp_c__c) AS car_msrp
FROM car_reviews r LEFT JOIN early ON early.name__c = car_name__c LEFT JOIN current_cars c ON c.car_name = car_name__c
WHERE review__c IS NOT NULL AND rating__c IS NOT NULL"""

STREAM_REVIEW_DEDUP = "SELECT DISTINCT * FROM car_reviews"

STREAM_QUALITY_METRICS = """
SELECT loaded_at::DATE AS load_date, count(*) AS input_rows, count(*) - count(name__c) AS no_car,
       count(name__c) FILTER (review__c IS NULL) AS valid_review_failed,
       count(name__c) FILTER (rating__c IS NULL) AS valid_rating_failed,
       count(name__c) FILTER (review__c IS NOT NULL AND rating__c IS NOT NULL) AS passed_rows
FROM car_reviews LEFT JOIN (SELECT DISTINCT name__c FROM cars) ON name__c = car_name__c GROUP BY 1"""

STREAM_GOLD_SCORES = f"""
WITH {VALID_REVIEWS}
SELECT car_name, count(*) AS reviews, {MEAN_SCORE} AS average_review_score
FROM valid_reviews WHERE car_name IN (SELECT name__c FROM cars) GROUP BY car_name"""

STREAM_DAILY_RATINGS = """
SELECT createddate::DATE AS review_date, car_name__c AS car_name, count(*) FILTER (NOT late) AS reviews,
       avg(rating__c) FILTER (NOT late) AS mean_rating, count(*) FILTER (late) AS late_reviews
FROM (SELECT DISTINCT *, loaded_at > createddate + INTERVAL 48 HOUR AS late FROM car_reviews)
WHERE systemmodstamp = createddate AND car_name__c IS NOT NULL AND review__c IS NOT NULL AND rating__c IS NOT NULL
GROUP BY ALL"""

STREAM_RECOMMENDATIONS = f"""
WITH {CANDIDATES},
requests AS MATERIALIZED (
    SELECT request_id, ifnull(typed.vector, stored.vector) AS vector,
           CASE WHEN typed.vector IS NOT NULL THEN 'request' WHEN stored.vector IS NOT NULL THEN 'account'
                ELSE 'none' END AS basis
    FROM buyer_requests
    LEFT JOIN ({select_valid_vectors("buyer_requests", "query_vector")}) typed USING (request_id)
    LEFT JOIN ({BUYER_LOOKUP}) USING (request_id)
    LEFT JOIN ({select_valid_vectors("preference_vectors", "embedding")}) stored ON stored.id = account_id),
hits AS ({rank_by_cosine_similarity("requests", "candidates", "q.vector IS NOT NULL")}),
{SUGGESTED}
SELECT request_id, basis, ifnull(ids, []) AS ids, ifnull(car_names, []) AS car_names, best_score
FROM requests LEFT JOIN suggested USING (request_id)"""

STREAM_CHAT_MEMORY = f"""
WITH {EXCHANGES}
SELECT session_id, max(turn) AS last_turn, arg_max(role, turn) = 'user' AS awaiting_reply,
       list(struct_pack(role, content) ORDER BY turn) AS chat_history
FROM exchanges WHERE exchange > total - 5 GROUP BY session_id"""
