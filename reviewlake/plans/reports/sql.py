"""DuckDB SQL reference implementations of this package's exact queries."""

from reviewlake.plans.sql import CURRENT_CARS, MEAN_SCORE, VALID_REVIEWS

_SCORED_CARS = f"""{CURRENT_CARS}, {VALID_REVIEWS},
scored AS (
    FROM current_cars
    LEFT JOIN (SELECT car_name, count(*) AS reviews, {MEAN_SCORE} AS score FROM valid_reviews GROUP BY car_name)
    USING (car_name))"""

COMPETITOR_COMPARISON = f"""
WITH {_SCORED_CARS}
SELECT car.car_name, car.car_primary_competitor AS competitor, rival.car_name IS NOT NULL AS competitor_listed,
       car.score AS car_score, rival.score AS competitor_score, car.score - rival.score AS score_gap,
       car.car_msrp - rival.car_msrp AS price_gap
FROM scored car LEFT JOIN scored rival ON rival.car_name = car.car_primary_competitor"""

COMPETITOR_GROUPS = f"""
WITH RECURSIVE {CURRENT_CARS},
named AS (
    SELECT car_name AS a, car_primary_competitor AS b FROM current_cars
    WHERE car_primary_competitor IN (SELECT car_name FROM current_cars)),
links AS (SELECT a, b FROM named UNION ALL SELECT b, a FROM named),
reach(car_name, other) AS (
    SELECT car_name, car_name FROM current_cars
    UNION SELECT car_name, b FROM reach JOIN links ON a = other)
SELECT car_name, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY car_name"""

SEGMENT_SCORECARD = f"""
WITH {CURRENT_CARS}, {VALID_REVIEWS},
members AS (
    SELECT grain, CASE WHEN grain != 'all' THEN car_type END AS car_type,
           CASE WHEN grain = 'type_fuel' THEN car_fuel_type END AS fuel_type, car_name, car_current_inventory
    FROM current_cars, unnest(['type_fuel', 'type', 'all']) grains(grain)),
facts AS (
    SELECT *, NULL AS car_rating FROM members
    UNION ALL
    SELECT members.* REPLACE (0 AS car_current_inventory), car_rating FROM members JOIN valid_reviews USING (car_name))
SELECT grain, car_type, fuel_type, count(DISTINCT car_name) AS car_count,
       ifnull(sum(car_current_inventory) FILTER (car_current_inventory > 0), 0)::BIGINT AS units_in_stock,
       count(car_rating) AS reviews, {MEAN_SCORE} AS average_review_score
FROM facts GROUP BY grain, car_type, fuel_type"""

TOP_CARS_BY_TYPE = f"""
WITH {_SCORED_CARS}
SELECT car_type,
       row_number() OVER (PARTITION BY car_type ORDER BY score DESC, reviews DESC, car_name)::INT AS car_rank,
       car_name, reviews, score AS average_review_score
FROM scored WHERE car_current_inventory > 0 AND car_type IS NOT NULL AND reviews >= 5 QUALIFY car_rank <= 5"""

# Exact baselines for the two sketch-based reports.
EXACT_REVIEW_VOLUMES = """
SELECT car_name__c AS car_name, count(*) AS review_rows, count(DISTINCT review__c) AS distinct_texts,
       count(DISTINCT account__c) AS distinct_accounts,
       list(length(review__c)) FILTER (review__c IS NOT NULL) AS lengths
FROM car_reviews WHERE car_name__c IS NOT NULL GROUP BY ALL"""

LAGS = """
SELECT source_table, date_trunc('month', loaded_at)::DATE AS load_month,
       list(floor((epoch_us(loaded_at) - epoch_us(systemmodstamp)) / 1e6)::BIGINT) AS lags
FROM (SELECT 'cars' AS source_table, loaded_at, systemmodstamp FROM cars
      UNION ALL SELECT 'car_reviews', loaded_at, systemmodstamp FROM car_reviews)
GROUP BY ALL"""
