"""DuckDB reference SQL for this package's queries."""

from reviewlake.plans.chat.sql import SEARCHES
from reviewlake.plans.sql import CURRENT_CARS

_SALES_CTE = (
    "sales AS (SELECT DISTINCT * FROM purchases WHERE is_cancelled IS NOT TRUE)"
)

CHAT_SALES_ATTRIBUTION = f"""
WITH {SEARCHES}, {_SALES_CTE},
owners AS (
    SELECT session_id, arg_max(account_id, turn) FILTER (account_id IS NOT NULL) AS account_id
    FROM chat_turns GROUP BY session_id),
seen AS (
    SELECT purchase_id, session_id, turn, sent_at, place, f.car_name = sales.car_name AS is_bought
    FROM hits JOIN (SELECT DISTINCT session_id, turn, sent_at FROM chat_turns) USING (session_id, turn)
    JOIN owners USING (session_id) JOIN sales USING (account_id) LEFT JOIN car_features f USING (id)
    WHERE sent_at BETWEEN purchased_at - INTERVAL 30 DAYS AND purchased_at),
counted AS (SELECT purchase_id, count(DISTINCT (session_id, turn)) AS messages FROM seen GROUP BY purchase_id),
latest AS (
    FROM seen WHERE is_bought
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY sent_at DESC, session_id DESC, turn DESC, place) = 1)
SELECT purchase_id, car_name, price, ifnull(messages, 0) AS searches, session_id, turn, place::INT AS hit_rank
FROM sales LEFT JOIN counted USING (purchase_id) LEFT JOIN latest USING (purchase_id)"""

ACCESSORY_SUGGESTIONS = f"""
WITH {CURRENT_CARS}, {_SALES_CTE},
held AS (
    SELECT DISTINCT purchase_id, car_name, car_type, accessory
    FROM (SELECT purchase_id, car_name, unnest(accessories) AS accessory FROM sales) JOIN current_cars USING (car_name)
    WHERE accessory != ''),
counted AS (
    SELECT c.car_name, accessory, count(*) FILTER (h.car_name = c.car_name) AS car_sales,
           count(*) FILTER (h.car_type = c.car_type) AS type_sales
    FROM current_cars c JOIN held h ON h.car_name = c.car_name OR h.car_type = c.car_type GROUP BY ALL)
SELECT car_name,
       row_number() OVER (PARTITION BY car_name ORDER BY car_sales DESC, type_sales DESC, accessory)::INT
           AS accessory_rank,
       accessory, car_sales, type_sales
FROM counted QUALIFY accessory_rank <= 3"""
