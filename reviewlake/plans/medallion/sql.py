"""DuckDB SQL reference implementations of this package's queries."""

from reviewlake.plans.sql import (
    CURRENT_CARS,
    LINEAGE_COLUMNS,
    MEAN_SCORE,
    CAR_REVIEW_PAIRS,
    SILVER,
    VALID_REVIEWS,
)

_GOLD_COLUMNS = f"""car_name, {MEAN_SCORE} AS average_review_score,
    ifnull(string_agg(DISTINCT car_review, ', ' ORDER BY car_review), '') AS concat_reviews"""

CAR_REVIEW_BATCH_JOIN = (
    f"WITH {CAR_REVIEW_PAIRS} SELECT * EXCLUDE (id, {LINEAGE_COLUMNS}) FROM pairs"
)

GOLD_CAR_REVIEWS = f"WITH {SILVER} SELECT {_GOLD_COLUMNS} FROM silver GROUP BY car_name"

GOLD_FROM_SOURCES = (
    f"WITH {CAR_REVIEW_PAIRS} SELECT {_GOLD_COLUMNS} FROM pairs GROUP BY car_name"
)

GOLD_REVIEW_PAGES = f"""
WITH {SILVER},
placed AS (
    SELECT *, sum(length(car_review) + 2) OVER (PARTITION BY car_name ORDER BY car_review)
              - length(car_review) - 2 AS start
    FROM (SELECT DISTINCT car_name, car_review FROM silver)),
scores AS (SELECT car_name, {MEAN_SCORE} AS average_review_score FROM silver GROUP BY car_name)
SELECT car_name, (start // 8000)::BIGINT AS page, average_review_score,
       string_agg(car_review, ', ' ORDER BY car_review) AS concat_reviews
FROM placed JOIN scores USING (car_name) GROUP BY ALL"""

SILVER_AS_OF_REVIEW = f"""
WITH {VALID_REVIEWS}
SELECT r.id, r.createddate, r.car_name, r.car_rating, c.id AS car_id, c.systemmodstamp AS car_version_at,
       c.msrp_c__c AS car_msrp, c.current_inventory_c__c AS car_current_inventory
FROM valid_reviews r LEFT JOIN cars c ON c.name__c = r.car_name AND c.systemmodstamp <= r.createddate
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY c.systemmodstamp DESC, c.id DESC) = 1"""

CAR_PRICE_HISTORY = """
WITH versions AS (
    SELECT DISTINCT id, systemmodstamp, name__c AS car_name, msrp_c__c AS car_msrp,
           current_inventory_c__c AS car_current_inventory
    FROM cars),
flagged AS (
    SELECT *, row_number() OVER w = 1 OR car_name IS DISTINCT FROM lag(car_name) OVER w
              OR car_msrp IS DISTINCT FROM lag(car_msrp) OVER w
              OR car_current_inventory IS DISTINCT FROM lag(car_current_inventory) OVER w AS starts
    FROM versions WINDOW w AS (PARTITION BY id ORDER BY systemmodstamp)),
periods AS (
    SELECT id, period, car_name, car_msrp, car_current_inventory,
           min(systemmodstamp) AS valid_from, count(*) AS versions
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY systemmodstamp) AS period FROM flagged)
    GROUP BY ALL)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       car_name, car_msrp, car_current_inventory, versions
FROM periods"""

QUALITY_REPORT = f"""
WITH {CAR_REVIEW_PAIRS},
counts AS (
    SELECT 'valid_review' AS constraint_name, count(*) AS checked_rows,
           count(*) FILTER (car_review IS NULL) AS failed_rows FROM pairs
    UNION ALL SELECT 'valid_rating', count(*), count(*) FILTER (car_rating IS NULL) FROM pairs
    UNION ALL SELECT 'all', count(*), count(*) FILTER (car_review IS NULL OR car_rating IS NULL) FROM pairs)
SELECT *, checked_rows - failed_rows AS passed_rows, failed_rows / nullif(checked_rows, 0) AS failed_share
FROM counts"""

SILVER_QUARANTINE = """
SELECT id, systemmodstamp, car_name__c, rating__c, review__c,
       list_filter([CASE WHEN name__c IS NULL THEN 'no_car' END,
                    CASE WHEN review__c IS NULL THEN 'valid_review' END,
                    CASE WHEN rating__c IS NULL THEN 'valid_rating' END], lambda x: x IS NOT NULL) AS reasons
FROM car_reviews LEFT JOIN (SELECT DISTINCT name__c FROM cars) ON name__c = car_name__c
WHERE name__c IS NULL OR review__c IS NULL OR rating__c IS NULL"""

FEATURE_KEY_VIOLATIONS = f"""
WITH {SILVER}
SELECT id, count(*) AS silver_rows, count(DISTINCT review_at) AS review_versions,
       count(DISTINCT car_id) AS car_records, count(DISTINCT (car_id, car_at)) AS car_versions,
       count(*) - count(DISTINCT (review_at, car_id, car_at)) AS repeat_rows
FROM silver GROUP BY id HAVING count(*) > 1"""

ORPHAN_REVIEW_NAMES = r"""
WITH listed AS (
    SELECT DISTINCT name__c, regexp_replace(lower(nfc_normalize(name__c)), '[^\pL\pN]', '', 'g') AS plain
    FROM cars WHERE name__c IS NOT NULL),
orphans AS (
    SELECT car_name__c, regexp_replace(lower(nfc_normalize(car_name__c)), '[^\pL\pN]', '', 'g') AS plain,
           count(DISTINCT id) AS reviews
    FROM car_reviews ANTI JOIN listed ON name__c = car_name__c WHERE car_name__c IS NOT NULL GROUP BY ALL)
SELECT car_name__c, reviews, count(name__c) AS candidates, min(name__c) AS suggested_name
FROM orphans o LEFT JOIN listed l ON o.plain = l.plain AND o.plain != '' GROUP BY ALL"""

UNREVIEWED_CARS = f"""
WITH {SILVER}, {CURRENT_CARS}
SELECT car_name, car_id, car_current_inventory, car_msrp,
       (SELECT count(DISTINCT id) FROM car_reviews WHERE car_name__c = car_name) AS dropped_reviews
FROM current_cars WHERE car_current_inventory > 0 AND car_name NOT IN (SELECT car_name FROM silver)"""

GOLD_RECONCILIATION = f"""
WITH {SILVER}, {VALID_REVIEWS},
gold AS (SELECT car_name, count(*) AS silver_rows, {MEAN_SCORE} AS gold_score FROM silver GROUP BY car_name),
votes AS (SELECT car_name, count(*) AS votes, {MEAN_SCORE} AS valid_score FROM valid_reviews GROUP BY car_name)
SELECT gold.*, ifnull(votes.votes, 0) AS valid_reviews, valid_score, gold_score - valid_score AS drift
FROM gold LEFT JOIN votes USING (car_name)"""
