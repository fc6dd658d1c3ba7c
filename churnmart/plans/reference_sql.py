"""Reference SQL (DuckDB dialect) stating what the main jobs return at the default parameters.

Each ``<JOB>_SQL`` constant runs over the source tables registered as views
under their own names and returns the rows of the job of the same name
(as of 2025-01-01, calendar 2019-01-01..2024-12-31, horizon anchor
2024-12-31). They use plain window functions (NTILE, ROW_NUMBER) and range
joins, so they check the distributed ranking and band lookups
independently. Decimal division is avoided: DuckDB turns it into a double.
"""

AS_OF = "DATE '2025-01-01'"
START = "DATE '2019-01-01'"
END = "DATE '2024-12-31'"

CURRENT = """current_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) AS rn
        FROM sales_orders) WHERE rn = 1)"""

NORMALIZED = CURRENT + """,
norm AS (SELECT sales_order_id, order_date, customer_id, coalesce(sales_person_id, -1) AS sales_person_id,
                sub_total, tax_amt, freight, total_due FROM current_orders)"""

MEASURES = NORMALIZED + f""",
cust AS (SELECT customer_id, max(order_date) AS last_order_date, min(order_date) AS first_order_date,
                sum(total_due) AS total_spent, count(*) AS total_frequency,
                date_diff('day', max(order_date)::DATE, {AS_OF}) AS recency
         FROM norm GROUP BY customer_id),
pairs AS (SELECT customer_id, sales_person_id, count(*) AS sales_person_frequency FROM norm GROUP BY ALL)"""


def _band_ctes(name: str, source: str, col: str, scale: int, recency: bool = False) -> str:
    """CTEs ``<name>_bands(score, lower_limit, upper_limit)`` for one measure."""
    if recency:
        outer = f"""(SELECT date_diff('day', max(order_date)::DATE, {AS_OF}) FROM norm) AS e_first,
                   (SELECT date_diff('day', min(order_date)::DATE, {AS_OF}) + 1 FROM norm) AS e_last"""
    else:
        outer = "mn AS e_first, mx + 1 AS e_last"
    return f""",
{name}_vals AS (SELECT {col} AS v FROM {source}),
{name}_stat AS (SELECT count(*) AS n, min(v) AS mn, max(v) AS mx FROM {name}_vals),
{name}_lo AS (SELECT v AS lo FROM (SELECT v, row_number() OVER (ORDER BY v) AS r FROM {name}_vals)
              WHERE r = (SELECT CAST(ceil(n / 4.0) AS BIGINT) + 1 FROM {name}_stat)),
{name}_lim AS (SELECT n, mn, mx, (SELECT lo FROM {name}_lo) AS lo, {outer} FROM {name}_stat),
{name}_edges AS (
    SELECT k, CASE WHEN k = 0 THEN round(e_first, {scale})
                   WHEN k = 10 THEN round(e_last, {scale})
                   ELSE round(lo + (mx - lo) * k * 0.1, {scale}) END AS e
    FROM {name}_lim, range(0, 11) t(k)),
{name}_bands AS (
    SELECT s.score, lo_e.e AS lower_limit, hi_e.e AS upper_limit
    FROM range(1, 11) s(score)
    JOIN {name}_edges lo_e ON lo_e.k = {"10 - s.score" if recency else "s.score - 1"}
    JOIN {name}_edges hi_e ON hi_e.k = {"11 - s.score" if recency else "s.score"})"""


BANDS = (MEASURES + _band_ctes("freq", "cust", "total_frequency", 2)
         + _band_ctes("rec", "cust", "recency", 2, recency=True)
         + _band_ctes("spend", "cust", "total_spent", 4)
         + _band_ctes("rep", "pairs", "sales_person_frequency", 2))

# Churn score limits of the 10,000-row ratio grid, and their risk levels (fixed by the grid).
CHURN_BANDS = """churn_bands(churn_score, lower_limit, upper_limit, churn_level) AS (VALUES
    (1, 0.000, 0.375, 'Very High'), (2, 0.375, 0.425, 'Very High'), (3, 0.425, 0.475, 'High'),
    (4, 0.475, 0.500, 'High'), (5, 0.500, 0.550, 'Medium'), (6, 0.550, 0.600, 'Medium'),
    (7, 0.600, 0.625, 'Low'), (8, 0.625, 0.675, 'Low'), (9, 0.675, 0.725, 'Very Low'),
    (10, 0.725, 3.000, 'Very Low'))"""

SCORES = BANDS + """,
cust_scores AS (
    SELECT c.*, f.score AS total_frequency_score, r.score AS recency_score, s.score AS total_spent_score
    FROM cust c
    LEFT JOIN freq_bands f ON c.total_frequency >= f.lower_limit AND c.total_frequency < f.upper_limit
    LEFT JOIN rec_bands r ON c.recency >= r.lower_limit AND c.recency < r.upper_limit
    LEFT JOIN spend_bands s ON c.total_spent >= s.lower_limit AND c.total_spent < s.upper_limit),
pair_scores AS (
    SELECT p.*, b.score AS sales_person_frequency_score FROM pairs p
    LEFT JOIN rep_bands b ON p.sales_person_frequency >= b.lower_limit AND p.sales_person_frequency < b.upper_limit),
""" + CHURN_BANDS + """,
scored AS (
    SELECT o.*, c.total_frequency, c.total_frequency_score, c.recency, c.recency_score, c.total_spent,
           c.total_spent_score, p.sales_person_frequency, p.sales_person_frequency_score,
           (c.total_frequency_score + c.recency_score + c.total_spent_score + p.sales_person_frequency_score)
               * 0.025 AS churn_ratio
    FROM norm o JOIN cust_scores c USING (customer_id)
    JOIN pair_scores p ON p.customer_id = o.customer_id AND p.sales_person_id = o.sales_person_id),
leveled AS (
    SELECT s.*, b.churn_score, b.churn_level FROM scored s
    LEFT JOIN churn_bands b ON s.churn_ratio >= b.lower_limit AND s.churn_ratio < b.upper_limit)"""

DIM_CUSTOMER = SCORES + """,
dim_customer AS (
    SELECT c.customer_id, p.first_name, p.middle_name, p.last_name, c.recency AS current_recency,
           c.recency_score AS current_recency_score, c.total_frequency AS current_total_freq,
           c.total_frequency_score AS current_total_freq_score,
           round(c.total_spent, 2) AS current_total_spent, c.total_spent_score AS current_total_spent_score
    FROM cust_scores c JOIN customers k ON k.customer_id = c.customer_id
    JOIN persons p ON p.business_entity_id = k.person_id)"""

FACT_ROWS = DIM_CUSTOMER + f""",
fact_rows AS (
    SELECT date_diff('day', {START}, l.order_date::DATE) + 1 AS date_id, l.*
    FROM leveled l
    WHERE l.customer_id IN (SELECT customer_id FROM dim_customer)
      AND l.order_date::DATE BETWEEN {START} AND {END})"""

READ_SOURCE_SQL = """SELECT sales_order_id, customer_id, sales_person_id, order_date, due_date, ship_date,
       modified_date, total_due FROM sales_orders"""

NORMALIZE_ORDERS_SQL = "WITH " + NORMALIZED + " SELECT * FROM norm"

CUSTOMER_FREQUENCY_SQL = "WITH " + MEASURES + " SELECT customer_id, total_frequency FROM cust"
CUSTOMER_SPEND_SQL = "WITH " + MEASURES + " SELECT customer_id, total_spent FROM cust"
CUSTOMER_RECENCY_SQL = "WITH " + MEASURES + " SELECT customer_id, last_order_date, recency FROM cust"
CUSTOMER_METRICS_SQL = ("WITH " + MEASURES +
                        " SELECT customer_id, last_order_date, total_spent, total_frequency, recency FROM cust")
REP_FREQUENCY_SQL = "WITH " + MEASURES + " SELECT * FROM pairs"
REP_PURCHASE_COUNTS_SQL = "WITH " + CURRENT + """ SELECT customer_id, sales_person_id, count(*) AS purchases
FROM current_orders GROUP BY ALL ORDER BY customer_id, sales_person_id NULLS FIRST"""
LATEST_ACTIVITY_DATE_SQL = """SELECT greatest(max(order_date), max(due_date), max(ship_date), max(modified_date))
AS latest FROM sales_orders"""
EXACT_NTILE_SQL = "WITH " + MEASURES + """ SELECT customer_id, total_spent,
ntile(4) OVER (ORDER BY total_spent, customer_id) AS tile FROM cust"""
UPPER_QUARTILE_LIMITS_SQL = "WITH " + BANDS.replace("WITH ", "") + " SELECT mn, lo, mx FROM freq_lim"
FREQUENCY_BANDS_SQL = "WITH " + BANDS + " SELECT * FROM freq_bands"
RECENCY_BANDS_SQL = "WITH " + BANDS + " SELECT * FROM rec_bands"
SPEND_BANDS_SQL = "WITH " + BANDS + " SELECT * FROM spend_bands"
REP_FREQUENCY_BANDS_SQL = "WITH " + BANDS + " SELECT * FROM rep_bands"
CUSTOMER_SCORES_SQL = "WITH " + SCORES + """ SELECT customer_id, total_frequency, total_frequency_score,
recency, recency_score, total_spent, total_spent_score FROM cust_scores"""
CHURN_RATIO_SQL = "WITH " + SCORES + " SELECT sales_order_id, customer_id, sales_person_id, churn_ratio FROM scored"
CHURN_LEVEL_SQL = "WITH " + SCORES + " SELECT sales_order_id, churn_score, churn_level FROM leveled"
CHURN_SCORE_DISTRIBUTION_SQL = "WITH " + SCORES + """ SELECT churn_score, churn_level, count(*) AS orders,
count(DISTINCT customer_id) AS customers, sum(total_due) AS total_due,
count(*) FILTER (WHERE churn_ratio IS NULL OR churn_ratio <= 0.5) AS flagged
FROM leveled GROUP BY ALL"""
CHURN_SCORE_BANDS_SQL = "WITH " + CHURN_BANDS + " SELECT * FROM churn_bands"
CHURN_RATIO_GRID_SQL = """SELECT row_number() OVER (ORDER BY f, r, s, p) AS churn_ratio_id, f, r, s, p,
CASE WHEN f + r + s + p = 40 THEN 2.000 ELSE (f + r + s + p) * 0.025 END AS churn_ratio
FROM range(1, 11) a(f), range(1, 11) b(r), range(1, 11) c(s), range(1, 11) d(p)"""
DIM_DATE_SQL = f"""SELECT date_diff('day', {START}, d::DATE) + 1 AS date_id, day(d) AS day, month(d) AS month,
year(d) AS year, quarter(d) AS quarter FROM generate_series({START}, {END}, INTERVAL 1 DAY) t(d)"""
DIM_CUSTOMER_SQL = "WITH " + DIM_CUSTOMER + " SELECT * FROM dim_customer"
DIM_SALES_PERSON_SQL = "WITH " + SCORES + """ SELECT p.sales_person_id, coalesce(n.first_name, 'Unknown'),
coalesce(n.middle_name, 'Unknown'), coalesce(n.last_name, 'Unknown'), p.customer_id,
p.sales_person_frequency, p.sales_person_frequency_score
FROM pair_scores p LEFT JOIN persons n ON n.business_entity_id = p.sales_person_id"""
FACT_PREVIEW_SQL = "WITH " + FACT_ROWS + """ SELECT date_id, customer_id, sales_order_id, sales_person_id, total_due,
total_spent, sales_person_frequency, sales_person_frequency_score, total_spent_score, total_frequency,
total_frequency_score, recency, recency_score, churn_ratio, churn_score FROM fact_rows"""
FACT_CUSTOMER_CHURN_SQL = "WITH " + FACT_ROWS + """ SELECT row_number() OVER (ORDER BY date_id, sales_order_id),
date_id, customer_id, sales_order_id, sales_person_id, round(sub_total, 2), round(tax_amt, 2), round(freight, 2),
round(total_due, 2), round(total_spent, 2), sales_person_frequency, sales_person_frequency_score,
CAST(total_spent_score AS DOUBLE), total_frequency, total_frequency_score, recency, recency_score,
round(churn_ratio, 2), churn_score FROM fact_rows"""
ASSIGN_SURROGATE_KEYS_SQL = "WITH " + CURRENT + """ SELECT row_number() OVER (ORDER BY order_date::DATE, sales_order_id)
AS id, sales_order_id FROM current_orders"""

YEARLY = CURRENT + """,
per_year AS (SELECT customer_id, year(order_date) AS year, count(*) AS total_frequency,
                    sum(total_due) AS total_spent FROM current_orders GROUP BY ALL),
freq_summary AS (SELECT year, sum(total_frequency) AS total, sum(total_frequency) // count(*) AS mean,
                        min(total_frequency) AS min, max(total_frequency) AS max FROM per_year GROUP BY year),
spend_summary AS (SELECT year, sum(total_spent) AS total,
                         CAST(CAST(sum(total_spent) * 10000 AS HUGEINT) // count(*) AS DECIMAL(38, 0)) * 0.0001 AS mean,
                         min(total_spent) AS min, max(total_spent) AS max FROM per_year GROUP BY year)"""
YEARLY_CUSTOMER_FREQUENCY_SQL = "WITH " + YEARLY + " SELECT customer_id, year, total_frequency FROM per_year"
YEARLY_CUSTOMER_SPEND_SQL = ("WITH " + YEARLY +
                             " SELECT customer_id, year, total_spent FROM per_year ORDER BY customer_id, year")
YEARLY_FREQUENCY_SUMMARY_SQL = "WITH " + YEARLY + " SELECT * FROM freq_summary"
YEARLY_SPEND_SUMMARY_SQL = "WITH " + YEARLY + " SELECT * FROM spend_summary"
YEARLY_FREQUENCY_QUARTILES_SQL = "WITH " + YEARLY + """,
q AS (SELECT year, ntile(4) OVER (ORDER BY total_frequency, customer_id, year) AS quartile, total_frequency FROM per_year)
SELECT q.year, quartile, min(total_frequency), s.total, s.mean, s.min, s.max
FROM q JOIN freq_summary s USING (year) GROUP BY q.year, quartile, s.total, s.mean, s.min, s.max"""
YEARLY_SPEND_QUARTILES_SQL = "WITH " + YEARLY + """,
q AS (SELECT year, ntile(4) OVER (ORDER BY total_spent, customer_id, year) AS quartile, total_spent FROM per_year)
SELECT q.year, quartile, min(total_spent), s.total, s.mean, s.min, s.max
FROM q JOIN spend_summary s USING (year) GROUP BY q.year, quartile, s.total, s.mean, s.min, s.max"""
LATEST_ORDER_SQL = "WITH " + CURRENT + """ SELECT customer_id, sales_order_id, order_date, total_due FROM (
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, sales_order_id DESC) AS r
FROM current_orders) WHERE r = 1"""
# Window openings for the anchor 2024-12-31: 12, 9, 6 and 3 calendar months back, month ends clamped.
LATEST_ORDER_BY_HORIZON_SQL = "WITH " + CURRENT + """,
best AS (SELECT customer_id, sales_order_id, order_date, total_due FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, sales_order_id DESC) AS r
    FROM current_orders WHERE order_date <= TIMESTAMP '2024-12-31 00:00:00') WHERE r = 1),
people AS (SELECT DISTINCT customer_id FROM current_orders)
SELECT p.customer_id,
  CASE WHEN order_date >= TIMESTAMP '2023-12-31' THEN sales_order_id END,
  CASE WHEN order_date >= TIMESTAMP '2023-12-31' THEN order_date END,
  CASE WHEN order_date >= TIMESTAMP '2024-03-31' THEN order_date END,
  CASE WHEN order_date >= TIMESTAMP '2024-06-30' THEN order_date END,
  CASE WHEN order_date >= TIMESTAMP '2024-09-30' THEN order_date END,
  CASE WHEN order_date >= TIMESTAMP '2023-12-31' THEN total_due END,
  CASE WHEN order_date >= TIMESTAMP '2024-03-31' THEN total_due END,
  CASE WHEN order_date >= TIMESTAMP '2024-06-30' THEN total_due END,
  CASE WHEN order_date >= TIMESTAMP '2024-09-30' THEN total_due END
FROM people p LEFT JOIN best b USING (customer_id)"""
STORE_COUNTS = CURRENT + """,
by_store AS (SELECT o.customer_id, s.business_entity_id AS store_id, year(o.order_date) AS year
             FROM current_orders o LEFT JOIN stores s ON s.sales_person_id = o.sales_person_id)"""
YEARLY_STORE_FREQUENCY_SQL = "WITH " + STORE_COUNTS + """ SELECT customer_id, store_id, year, count(*)
FROM by_store GROUP BY ALL ORDER BY year, store_id DESC NULLS LAST"""
STORE_FREQUENCY_SUMMARY_SQL = "WITH " + STORE_COUNTS + """ SELECT customer_id, store_id, year, count(*), count(*),
count(*), count(*) FROM by_store GROUP BY ALL"""
STORE_SHARE_SQL = "WITH " + STORE_COUNTS + """,
tot AS (SELECT customer_id, count(*) AS n FROM current_orders GROUP BY customer_id),
cnt AS (SELECT customer_id, store_id, count(*) AS c FROM by_store GROUP BY ALL)
SELECT customer_id, store_id, CAST((200 * c + n) // (2 * n) AS DECIMAL(20, 0)) * 0.01 AS share
FROM cnt JOIN tot USING (customer_id)"""
DIM_STORE_SQL = """WITH first_address AS (SELECT business_entity_id, min(address_id) AS address_id
                       FROM entity_addresses GROUP BY ALL)
SELECT s.business_entity_id, s.sales_person_id, s.name, a.address_line1, a.address_line2, a.postal_code,
       p.country_region_code, p.name
FROM stores s LEFT JOIN first_address f USING (business_entity_id)
LEFT JOIN addresses a ON a.address_id = f.address_id
LEFT JOIN state_provinces p ON p.state_province_id = a.state_province_id"""
STORE_PURCHASE_GEOGRAPHY_SQL = "WITH " + CURRENT + """
SELECT o.customer_id, s.business_entity_id, s.name, a.address_line1, a.address_line2, p.country_region_code,
       p.name, p.territory_id, e.address_type_id, t.name, count(*)
FROM current_orders o
LEFT JOIN stores s ON s.sales_person_id = o.sales_person_id
LEFT JOIN entity_addresses e ON e.business_entity_id = s.business_entity_id
LEFT JOIN addresses a ON a.address_id = e.address_id
LEFT JOIN state_provinces p ON p.state_province_id = a.state_province_id
LEFT JOIN address_types t ON t.address_type_id = e.address_type_id
GROUP BY ALL"""
ENRICH_ORDERS_SQL = "WITH " + CURRENT + """,
card AS (SELECT business_entity_id, min(credit_card_id) AS credit_card_id FROM person_cards GROUP BY ALL),
addr AS (SELECT business_entity_id, min(address_id) AS address_id FROM entity_addresses GROUP BY ALL)
SELECT o.sales_order_id, o.customer_id, c.territory_id, card.credit_card_id, addr.address_id
FROM current_orders o LEFT JOIN customers c USING (customer_id)
LEFT JOIN card ON card.business_entity_id = c.person_id
LEFT JOIN addr ON addr.business_entity_id = coalesce(c.store_id, c.person_id)"""
ORDER_VERSION_AUDIT_SQL = """WITH v AS (SELECT DISTINCT sales_order_id, revision_number, total_due, status,
                                         sales_person_id, modified_date FROM sales_orders),
agg AS (SELECT sales_order_id, count(*) AS versions, min(revision_number) AS lo, max(revision_number) AS hi
        FROM v GROUP BY ALL HAVING count(*) >= 2)
SELECT a.sales_order_id, a.versions, a.lo, a.hi, l.total_due - f.total_due,
       f.status IS DISTINCT FROM l.status, f.sales_person_id IS DISTINCT FROM l.sales_person_id, l.modified_date
FROM agg a JOIN v f ON f.sales_order_id = a.sales_order_id AND f.revision_number = a.lo
JOIN v l ON l.sales_order_id = a.sales_order_id AND l.revision_number = a.hi"""
VALIDATE_SOURCES_SQL = """
SELECT 'customers_key_dup', (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'persons_key_dup', (SELECT count(*) FROM (SELECT business_entity_id FROM persons GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'stores_key_dup', (SELECT count(*) FROM (SELECT business_entity_id FROM stores GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'orders_null_customer', (SELECT count(*) FROM sales_orders WHERE customer_id IS NULL)
UNION ALL SELECT 'orders_unknown_customer', (SELECT count(DISTINCT sales_order_id) FROM sales_orders o
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'orders_unknown_rep', (SELECT count(DISTINCT sales_order_id) FROM sales_orders
    WHERE sales_person_id IS NOT NULL AND sales_person_id NOT IN (SELECT business_entity_id FROM sales_people))
UNION ALL SELECT 'customers_unknown_person', (SELECT count(*) FROM customers
    WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT business_entity_id FROM persons))
UNION ALL SELECT 'stores_unknown_rep', (SELECT count(*) FROM stores
    WHERE sales_person_id IS NOT NULL AND sales_person_id NOT IN (SELECT business_entity_id FROM sales_people))"""
TERRITORY_CHURN_SUMMARY_SQL = "WITH " + SCORES + """,
lvl AS (SELECT customer_id, churn_level FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY order_date DESC, sales_order_id DESC) AS r FROM leveled) WHERE r = 1)
SELECT k.territory_id, t.name, l.churn_level, count(*), sum(c.total_spent)
FROM lvl l JOIN cust c USING (customer_id) LEFT JOIN customers k USING (customer_id)
LEFT JOIN territories t ON t.territory_id = k.territory_id GROUP BY ALL"""
REP_CHURN_EXPOSURE_SQL = "WITH " + SCORES + """,
lvl AS (SELECT customer_id, churn_level FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY order_date DESC, sales_order_id DESC) AS r FROM leveled) WHERE r = 1),
per AS (SELECT sales_person_id, count(DISTINCT customer_id) AS customers,
               count(DISTINCT CASE WHEN l.churn_level IN ('Very High', 'High') THEN customer_id END) AS at_risk,
               sum(total_due) AS spend
        FROM norm LEFT JOIN lvl l USING (customer_id) GROUP BY sales_person_id)
SELECT per.sales_person_id, trim(p.first_name || ' ' || p.last_name), customers, at_risk,
       at_risk / customers, spend
FROM per LEFT JOIN persons p ON p.business_entity_id = per.sales_person_id"""


def _year_end(year: int) -> str:
    """Each customer's latest order with its scores, over the orders up to the end of ``year``."""
    after = f"DATE '{year + 1}-01-01'"
    scores = SCORES.replace("FROM current_orders)", f"FROM current_orders WHERE order_date < {after})").replace(AS_OF, after)
    return f"""SELECT * FROM (WITH {scores}
        SELECT customer_id, {year} AS year, churn_ratio, churn_score, churn_level FROM leveled
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, sales_order_id DESC) = 1)"""


HISTORY = CURRENT + """,
history AS MATERIALIZED (""" + " UNION ALL ".join(map(_year_end, range(2019, 2025))) + """),
spent AS (SELECT customer_id, year(order_date) AS year, sum(total_due) AS spend FROM current_orders GROUP BY ALL),
outcomes AS (SELECT h.*, s.spend FROM history h
             LEFT JOIN spent s ON s.customer_id = h.customer_id AND s.year = h.year + 1 WHERE h.year < 2024)"""

CHURN_LEVEL_HISTORY_SQL = "WITH " + HISTORY + " SELECT customer_id, year, churn_score, churn_level FROM history"
CHURN_BACKTEST_SQL = "WITH " + HISTORY + """ SELECT year, churn_ratio, churn_level, count(*), count(*) - count(spend),
    (count(*) - count(spend)) / count(*), coalesce(sum(spend), 0) FROM outcomes GROUP BY ALL"""
REVENUE_AT_RISK_SQL = "WITH " + HISTORY + """,
rates AS (SELECT churn_ratio, (count(*) - count(spend)) / count(*) AS rate FROM outcomes GROUP BY ALL),
losses AS (
    SELECT c.territory_id, coalesce(s.spend, 0) AS spend,
           coalesce(r.rate, (SELECT (count(*) - count(spend)) / count(*) FROM outcomes)) AS rate
    FROM history h LEFT JOIN spent s ON s.customer_id = h.customer_id AND s.year = 2024
    LEFT JOIN rates r ON r.churn_ratio IS NOT DISTINCT FROM h.churn_ratio
    LEFT JOIN customers c ON c.customer_id = h.customer_id WHERE h.year = 2024)
SELECT l.territory_id, any_value(t.name), count(*), sum(l.spend), sum(l.spend::DOUBLE * l.rate),
       sum(l.spend::DOUBLE * l.rate) / nullif(sum(l.spend), 0)::DOUBLE
FROM losses l LEFT JOIN territories t ON t.territory_id = l.territory_id GROUP BY l.territory_id"""
RETENTION_CALL_LIST_SQL = "WITH " + SCORES + """,
latest AS (SELECT * FROM leveled
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, sales_order_id DESC) = 1)
SELECT l.sales_person_id, row_number() OVER (PARTITION BY l.sales_person_id ORDER BY l.total_spent DESC, l.customer_id),
       l.customer_id, p.first_name, p.last_name, s.name, l.churn_level, l.order_date, l.total_spent
FROM latest l LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN persons p ON p.business_entity_id = c.person_id LEFT JOIN stores s ON s.business_entity_id = c.store_id
WHERE l.churn_level IN ('Very High', 'High')"""
COHORT_RETENTION_SQL = "WITH " + CURRENT + """,
dated AS (SELECT *, year(order_date) * 4 + quarter(order_date) - 1 AS q,
                 min(year(order_date) * 4 + quarter(order_date) - 1) OVER (PARTITION BY customer_id) AS c FROM current_orders),
sizes AS (SELECT c, count(DISTINCT customer_id) AS customers FROM dated GROUP BY c)
SELECT c // 4, c % 4 + 1, q - c, customers, count(DISTINCT customer_id), count(DISTINCT customer_id) / customers, sum(total_due)
FROM dated JOIN sizes USING (c) GROUP BY c, q, customers"""
CUSTOMER_ORDER_RHYTHM_SQL = "WITH " + CURRENT + f""",
days AS (SELECT DISTINCT customer_id, order_date::DATE AS d FROM current_orders WHERE order_date < {AS_OF}),
gaps AS (SELECT *, date_diff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d), d) AS gap FROM days)
SELECT customer_id, count(*), median(gap), max(gap), max(d), date_diff('day', max(d), {AS_OF}),
       date_diff('day', max(d), {AS_OF}) / median(gap) FROM gaps GROUP BY customer_id HAVING count(*) >= 2"""
