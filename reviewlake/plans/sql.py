"""Common table expressions for the `sql` modules, which reimplement each exact result in DuckDB SQL.

The reference SQL favours readability over scale: it builds every pair and ranks every row. It shares
no code with the Spark jobs, so the tests can compare the two independent implementations.
"""

CAR_REVIEW_PAIRS = """pairs AS (
    SELECT r.id, c.name__c AS car_name, c.msrp_c__c AS car_msrp, c.current_inventory_c__c AS car_current_inventory,
           c.car_type_c__c AS car_type, c.primary_competitor_c__c AS car_primary_competitor,
           c.color_c__c AS car_color, c.seats_c__c AS car_seats, c.fuel_type_c__c AS car_fuel_type,
           c.mpg_c__c AS car_mpg, c.drive_train_type_c__c AS car_drive_train_type,
           c.towing_capacity_c__c AS car_towing_capacity, r.rating__c AS car_rating, r.review__c AS car_review,
           r.systemmodstamp AS review_at, r.loaded_at AS review_loaded_at,
           c.id AS car_id, c.systemmodstamp AS car_at, c.loaded_at AS car_loaded_at
    FROM cars c JOIN car_reviews r ON c.name__c = r.car_name__c)"""

LINEAGE_COLUMNS = "review_at, review_loaded_at, car_id, car_at, car_loaded_at"

SILVER = f"{CAR_REVIEW_PAIRS}, silver AS (FROM pairs WHERE car_review IS NOT NULL AND car_rating IS NOT NULL)"

CURRENT_CARS = """current_cars AS (
    SELECT id AS car_id, name__c AS car_name, msrp_c__c AS car_msrp, current_inventory_c__c AS car_current_inventory,
           car_type_c__c AS car_type, primary_competitor_c__c AS car_primary_competitor, color_c__c AS car_color,
           seats_c__c AS car_seats, fuel_type_c__c AS car_fuel_type, mpg_c__c AS car_mpg,
           drive_train_type_c__c AS car_drive_train_type, towing_capacity_c__c AS car_towing_capacity
    FROM cars WHERE name__c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name__c ORDER BY systemmodstamp DESC, id DESC) = 1)"""

VALID_REVIEWS = """valid_reviews AS (
    SELECT id, car_name__c AS car_name, rating__c AS car_rating, review__c AS car_review, createddate
    FROM (FROM car_reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)
    WHERE review__c IS NOT NULL AND rating__c IS NOT NULL)"""

FEATURE_COLUMNS = """car_name, car_msrp, car_type, car_color, car_seats, car_fuel_type, car_mpg,
    car_drive_train_type, car_towing_capacity, car_review, automated_description"""

MERGED_FEATURES = f"""merged AS (
    SELECT *, NULL::BIGINT AS last_version FROM car_features WHERE id NOT IN (SELECT id FROM feature_writes)
    UNION ALL
    SELECT id, {FEATURE_COLUMNS}, commit_version
    FROM (FROM feature_writes QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_version DESC) = 1)
    WHERE NOT is_delete)"""

# Mean car_rating, rounded half away from zero to two decimal places using integer arithmetic.
MEAN_SCORE = """CAST(sign(sum(car_rating)) * CAST((CAST(abs(sum(car_rating)) * 200 AS HUGEINT) + count(car_rating))
    // nullif(2 * count(car_rating), 0) AS INTEGER) * 0.01 AS DECIMAL(5,2))"""

CAR_SPECS_TEXT = """concat('Price: ', ifnull(car_msrp::TEXT, 'None'), ', Car Type: ', ifnull(car_type, 'None'),
    ', Color: ', ifnull(car_color, 'None'), ', Number of Seats: ', ifnull(car_seats::TEXT, 'None'),
    ', Fuel Type: ', ifnull(car_fuel_type, 'None'), ', Miles-per-gallon: ', ifnull(car_mpg::TEXT, 'None'),
    ', Drive Train Type: ', ifnull(car_drive_train_type, 'None'),
    ', Towing Capacity: ', ifnull(car_towing_capacity::TEXT, 'None'), ', Reviews: ', car_review)"""


def word_vectors(table: str, text_expr: str) -> str:
    """Select rows of `table` where `text_expr` has words, adding 256 hashed term frequencies as `vector`."""
    return rf"""SELECT * EXCLUDE (buckets),
               list_transform(range(256), lambda b: ifnull(buckets[b], 0)::INTEGER) AS vector
        FROM (SELECT *, list_histogram(list_transform(regexp_extract_all(lower({text_expr}), '[\pL\pN]+'),
                                                      lambda w: ('0x' || left(md5(w), 2))::BIGINT)) AS buckets
              FROM {table})
        WHERE cardinality(buckets) > 0"""


def select_valid_vectors(table: str, column: str) -> str:
    """Select rows of `table` where `column` holds 64 finite values, not all zero, adding them as `vector`."""
    return f"""SELECT *, {column}::DOUBLE[] AS vector FROM {table}
        WHERE len({column}) = 64 AND len(list_filter({column}, lambda x: isfinite(x))) = 64
          AND len(list_filter({column}, lambda x: x != 0)) > 0"""


def rank_by_cosine_similarity(
    queries: str, documents: str, condition: str = "true"
) -> str:
    """Rank `documents` for each row of `queries` by the cosine similarity of their `vector` columns."""
    return f"""SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, id)::INT AS hit_rank
        FROM (SELECT q.request_id, d.id, list_cosine_similarity(q.vector::DOUBLE[], d.vector::DOUBLE[]) AS score
              FROM {queries} q JOIN {documents} d ON {condition})"""
