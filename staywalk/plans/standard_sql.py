"""DuckDB SQL stating what the deterministic standard queries return.

Each constant is a complete query over the input tables registered as views under their names
(``web_sessions``, ``catalog_main``, ``catalog_partner``, ``audience``, ``prior_scores``,
``booster_nodes``), with the same default parameters as :mod:`staywalk.plans.standard`: the run
date is the day after the newest shard, the click window one day and the feature window sixty.
The test suite compares the Spark queries with them.
"""

from __future__ import annotations

from staywalk.config import MODEL_FEATURES, PRODUCT_DIMENSIONS, SEARCH_DIMENSIONS


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


PARAMS_CTE = "params AS (SELECT max(date) + 1 AS r FROM web_sessions)"

CATALOG_ROWS_CTE = """catalog_rows AS (
  SELECT 'main' AS catalog, PropertyCode, Country, Region, snapshot_date FROM catalog_main
  UNION ALL
  SELECT 'partner' AS catalog, PropertyCode, Country, Region, snapshot_date FROM catalog_partner)"""

CATALOG_CTE = """catalog AS (
  SELECT DISTINCT PropertyCode AS product_id, Country AS country FROM catalog_rows
  WHERE snapshot_date = (SELECT r - 1 FROM params)
    AND PropertyCode IS NOT NULL AND Country IS NOT NULL)"""


def _hits_cte(name: str, days: int) -> str:
    return f"""{name} AS (
  SELECT date, clientId, visitId, visitStartTime, UNNEST(hits) AS h FROM web_sessions
  WHERE date BETWEEN (SELECT r - {days} FROM params) AND (SELECT r - 1 FROM params))"""


CLICK_HITS_CTE = _hits_cte("click_hits", 1)
FEATURE_HITS_CTE = _hits_cte("feature_hits", 60)

CLICKS_CTE = """clicks AS (
  SELECT DISTINCT v.client_id, v.hit_sec, v.product_id, c.country
  FROM (SELECT client_id, hit_sec, p.productSKU AS product_id
        FROM (SELECT clientId AS client_id, visitStartTime + (h.time // 1000) AS hit_sec,
                     UNNEST(h.product) AS p
              FROM click_hits WHERE h.eCommerceAction.action_type = '2')) v
  JOIN catalog c ON v.product_id = c.product_id
  WHERE v.client_id IS NOT NULL AND v.product_id IS NOT NULL)"""

DECAYED_CTE = """decayed AS (
  SELECT client_id, hit_sec, product_id, country,
         (anchor - hit_sec) / 86400.0 AS age_days,
         pow(0.94::DOUBLE, (anchor - hit_sec) / 86400.0) AS decay
  FROM clicks, (SELECT max(hit_sec) + 3600 AS anchor FROM clicks))"""

AFFINITY_CTE = """affinity AS (
  SELECT client_id, product_id, country, sum(decay) AS affinity
  FROM decayed GROUP BY client_id, product_id, country)"""

BEST_SCORES_CTE = """best_scores AS (
  SELECT clientId AS client_id, product_id,
         max(prediction) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction)) AS prediction,
         count(*) AS n_rows
  FROM prior_scores GROUP BY clientId, product_id)"""

WEIGHTED_CTE = """weighted AS (
  SELECT a.client_id, a.product_id, a.country, a.affinity,
         coalesce(b.prediction, 0.0) AS prediction,
         floor(round((a.affinity + 0.9 * coalesce(b.prediction, 0.0)) * 1000, 6))::BIGINT AS weight
  FROM affinity a LEFT JOIN best_scores b
    ON a.client_id = b.client_id AND a.product_id = b.product_id)"""

CLIENT_INDEX_CTE = """client_index AS (
  SELECT client_id, dense_rank() OVER (ORDER BY client_id) AS client_idx
  FROM (SELECT DISTINCT client_id FROM affinity))"""

EDGES_CTE = """edges AS (
  SELECT w.*, i.client_idx FROM weighted w JOIN client_index i USING (client_id)
  WHERE w.weight >= 1)"""

CUMULATIVE_CTE = """by_client AS (
  SELECT country, client_id, product_id, weight,
         sum(weight) OVER (PARTITION BY country, client_id ORDER BY product_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS hi
  FROM edges),
by_product AS (
  SELECT country, product_id, client_id, weight,
         sum(weight) OVER (PARTITION BY country, product_id ORDER BY client_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS hi
  FROM edges)"""

NODE_TOTALS_CTE = """node_totals AS (
  SELECT country, 'client' AS side, client_id AS node, sum(weight)::BIGINT AS total, count(*) AS degree
  FROM edges GROUP BY country, client_id
  UNION ALL
  SELECT country, 'product' AS side, product_id AS node, sum(weight)::BIGINT AS total, count(*) AS degree
  FROM edges GROUP BY country, product_id)"""

GRAPH_CTE = """graph AS (
  SELECT g.*, t.total, t.degree FROM (
    SELECT country, 'client' AS side, client_id AS src, product_id AS dst, hi - weight AS lo, hi FROM by_client
    UNION ALL
    SELECT country, 'product' AS side, product_id AS src, client_id AS dst, hi - weight AS lo, hi FROM by_product
  ) g JOIN node_totals t ON g.country = t.country AND g.side = t.side AND g.src = t.node)"""

AFFINITY_CHAIN = [PARAMS_CTE, CATALOG_ROWS_CTE, CATALOG_CTE, CLICK_HITS_CTE, CLICKS_CTE, DECAYED_CTE, AFFINITY_CTE]
EDGE_CHAIN = AFFINITY_CHAIN + [BEST_SCORES_CTE, WEIGHTED_CTE, CLIENT_INDEX_CTE, EDGES_CTE]
GRAPH_CHAIN = EDGE_CHAIN + [CUMULATIVE_CTE, NODE_TOTALS_CTE, GRAPH_CTE]

HOME_CTE = """country_affinity AS (
  SELECT client_id, country, sum(affinity) AS affinity FROM affinity GROUP BY client_id, country),
home AS (
  SELECT client_id, country FROM (
    SELECT client_id, country, row_number() OVER (
      PARTITION BY client_id ORDER BY round(affinity, 9) DESC, country) AS rn
    FROM country_affinity) WHERE rn = 1)"""

WALKERS_CTE = """walkers AS (
  SELECT DISTINCT a.clientId AS client_id, h.country FROM audience a
  JOIN home h ON a.clientId = h.client_id
  WHERE a.clientId IN (SELECT client_id FROM edges)
    AND EXISTS (SELECT 1 FROM edges e WHERE e.client_id = a.clientId AND e.country = h.country))"""


# Catalogs ---------------------------------------------------------------------------------------

SCAN_SNAPSHOT_SQL = _with(PARAMS_CTE, CATALOG_ROWS_CTE) + """
SELECT catalog, PropertyCode, Country, Region FROM catalog_rows
WHERE snapshot_date = (SELECT r - 1 FROM params)"""

UNION_CATALOGS_SQL = _with(PARAMS_CTE, CATALOG_ROWS_CTE, CATALOG_CTE) + "SELECT product_id, country FROM catalog"

# Session flattening -----------------------------------------------------------------------------

FLATTEN_HITS_SQL = _with(PARAMS_CTE, FEATURE_HITS_CTE) + """
SELECT date, clientId AS client_id, visitId AS visit_id, visitStartTime AS visit_start_time,
       h.hitNumber AS hit_number, h.time AS time_ms,
       h.eventInfo.eventCategory AS event_category, h.eventInfo.eventAction AS event_action,
       h.eCommerceAction.action_type AS action_type,
       UNNEST(CASE WHEN len(h.product) > 0 THEN h.product ELSE [NULL] END).productSKU AS product_sku
FROM feature_hits"""

FILTER_ACTION_TYPE_SQL = _with(PARAMS_CTE, FEATURE_HITS_CTE) + """
SELECT * FROM (
  SELECT date, clientId AS client_id, visitId AS visit_id, visitStartTime AS visit_start_time,
         h.hitNumber AS hit_number, h.time AS time_ms, UNNEST(h.product).productSKU AS product_sku
  FROM feature_hits WHERE h.eCommerceAction.action_type = '2')
WHERE product_sku IS NOT NULL"""

FILTER_PAGE_EVENT_SQL = _with(PARAMS_CTE, FEATURE_HITS_CTE) + """
SELECT date, clientId AS client_id, visitId AS visit_id, visitStartTime AS visit_start_time,
       h.hitNumber AS hit_number, h.time AS time_ms
FROM feature_hits
WHERE h.eventInfo.eventCategory = 'product detail' AND h.eventInfo.eventAction = 'page open'"""

HIT_EPOCH_SECONDS_SQL = _with(PARAMS_CTE, FEATURE_HITS_CTE) + """
SELECT DISTINCT clientId AS client_id, visitStartTime AS visit_start_time, h.time AS time_ms,
       visitStartTime + (h.time // 1000) AS hit_sec
FROM feature_hits WHERE h.eCommerceAction.action_type = '2' AND clientId IS NOT NULL"""

DISTINCT_CLICKS_SQL = _with(PARAMS_CTE, FEATURE_HITS_CTE) + """
SELECT DISTINCT client_id, hit_sec, p.productSKU AS product_id FROM (
  SELECT clientId AS client_id, visitStartTime + (h.time // 1000) AS hit_sec, UNNEST(h.product) AS p
  FROM feature_hits WHERE h.eCommerceAction.action_type = '2')
WHERE client_id IS NOT NULL AND p.productSKU IS NOT NULL"""

BOOKINGS_CTE = """bookings AS (
  SELECT DISTINCT client_id, p.productSKU AS product_id, 1 AS booking_flag FROM (
    SELECT clientId AS client_id, UNNEST(h.product) AS p
    FROM feature_hits WHERE h.eCommerceAction.action_type = '6')
  WHERE client_id IS NOT NULL AND p.productSKU IS NOT NULL)"""

DISTINCT_BOOKINGS_SQL = _with(PARAMS_CTE, FEATURE_HITS_CTE, BOOKINGS_CTE) + "SELECT * FROM bookings"


def _pivot_cte(name: str, category: str, mapping: dict) -> str:
    columns = ",\n    ".join(
        f"max(CASE WHEN d.index = {i} THEN d.value END) AS {col}" for i, col in mapping.items()
    )
    return f"""{name} AS (
  SELECT date, client_id, visit_id, visit_start_time, time_ms, hit_number,
    {columns}
  FROM (SELECT date, clientId AS client_id, visitId AS visit_id, visitStartTime AS visit_start_time,
               h.time AS time_ms, h.hitNumber AS hit_number, UNNEST(h.customDimensions) AS d
        FROM feature_hits
        WHERE h.eventInfo.eventCategory = '{category}' AND h.eventInfo.eventAction = 'page open'
          AND clientId IS NOT NULL
        UNION ALL
        SELECT date, clientId, visitId, visitStartTime, h.time, h.hitNumber, NULL
        FROM feature_hits
        WHERE h.eventInfo.eventCategory = '{category}' AND h.eventInfo.eventAction = 'page open'
          AND clientId IS NOT NULL)
  GROUP BY date, client_id, visit_id, visit_start_time, time_ms, hit_number)"""


PRODUCT_PAGES_CTE = _pivot_cte("product_pages", "product detail", PRODUCT_DIMENSIONS)
SEARCH_PAGES_CTE = _pivot_cte("search_pages", "lister", SEARCH_DIMENSIONS)

PIVOT_PRODUCT_DIMENSIONS_SQL = _with(PARAMS_CTE, FEATURE_HITS_CTE, PRODUCT_PAGES_CTE) + "SELECT * FROM product_pages"
PIVOT_SEARCH_DIMENSIONS_SQL = _with(PARAMS_CTE, FEATURE_HITS_CTE, SEARCH_PAGES_CTE) + "SELECT * FROM search_pages"

CLICK_EXTRACTION_SQL = _with(PARAMS_CTE, CATALOG_ROWS_CTE, CATALOG_CTE, CLICK_HITS_CTE, CLICKS_CTE) + "SELECT * FROM clicks"

# Affinity and edges -----------------------------------------------------------------------------

DECAY_ANCHOR_SQL = _with(*AFFINITY_CHAIN[:5]) + "SELECT max(hit_sec) + 3600 AS anchor FROM clicks HAVING count(*) > 0"
RECENCY_DECAY_SQL = _with(*AFFINITY_CHAIN[:6]) + "SELECT * FROM decayed"
DECAYED_AFFINITY_SQL = _with(*AFFINITY_CHAIN) + "SELECT * FROM affinity"
FIRST_PER_KEY_SQL = _with(BEST_SCORES_CTE) + "SELECT * FROM best_scores"
JOIN_PROPENSITY_SQL = _with(*AFFINITY_CHAIN, BEST_SCORES_CTE, WEIGHTED_CTE) + (
    "SELECT client_id, product_id, country, affinity, prediction FROM weighted"
)
BLEND_EDGE_WEIGHT_SQL = _with(*AFFINITY_CHAIN, BEST_SCORES_CTE, WEIGHTED_CTE) + "SELECT * FROM weighted"
DENSE_CLIENT_INDEX_SQL = _with(*AFFINITY_CHAIN, CLIENT_INDEX_CTE) + "SELECT * FROM client_index"
CLIENT_PRODUCT_EDGES_SQL = _with(*EDGE_CHAIN) + "SELECT * FROM edges"
COUNTRY_AFFINITY_SQL = _with(*AFFINITY_CHAIN, HOME_CTE) + "SELECT * FROM country_affinity"
HOME_COUNTRY_SQL = _with(*AFFINITY_CHAIN, HOME_CTE) + "SELECT * FROM home"

# Graph ------------------------------------------------------------------------------------------

CUMULATIVE_CLIENT_WEIGHTS_SQL = _with(*EDGE_CHAIN, CUMULATIVE_CTE) + (
    "SELECT country, client_id, product_id, weight, hi - weight AS lo, hi FROM by_client"
)
CUMULATIVE_PRODUCT_WEIGHTS_SQL = _with(*EDGE_CHAIN, CUMULATIVE_CTE) + (
    "SELECT country, product_id, client_id, weight, hi - weight AS lo, hi FROM by_product"
)
NODE_TOTAL_WEIGHT_SQL = _with(*EDGE_CHAIN, NODE_TOTALS_CTE) + "SELECT * FROM node_totals"
ADJACENCY_LISTS_SQL = _with(*GRAPH_CHAIN) + """
SELECT country, side, src AS node, list({'dst': dst, 'hi': hi} ORDER BY hi) AS neighbours
FROM graph GROUP BY country, side, src"""
DISTINCT_COUNTRIES_SQL = _with(*EDGE_CHAIN) + "SELECT DISTINCT country FROM edges"
BIPARTITE_GRAPH_SQL = _with(*GRAPH_CHAIN) + "SELECT country, side, src, dst, lo, hi, total FROM graph"
WEIGHTED_NEIGHBOR_PICK_SQL = _with(*GRAPH_CHAIN) + """
SELECT d.country, d.side, d.src, d.draw, g.dst FROM (
  SELECT DISTINCT country, side, src, UNNEST([lo, hi - 1, 0, total - 1]) AS draw FROM graph) d
JOIN graph g ON d.country = g.country AND d.side = g.side AND d.src = g.src
 AND g.lo <= d.draw AND d.draw < g.hi"""
COUNTRY_GRAPH_SUMMARY_SQL = _with(*EDGE_CHAIN) + """
SELECT country, count(DISTINCT client_id) AS clients, count(DISTINCT product_id) AS products,
       count(*) AS edges, sum(weight)::BIGINT AS total_weight,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM edges e2 WHERE e2.country = e.country GROUP BY client_id)) AS max_client_degree,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM edges e3 WHERE e3.country = e.country GROUP BY product_id)) AS max_product_degree
FROM edges e GROUP BY country"""
TOP_DEGREE_NODES_SQL = _with(*EDGE_CHAIN, NODE_TOTALS_CTE) + """
SELECT country, side, rank::INTEGER AS rank, node, degree, total FROM (
  SELECT *, row_number() OVER (PARTITION BY country, side ORDER BY degree DESC, total DESC, node) AS rank
  FROM node_totals) WHERE rank <= 10"""

MONTH_EDGE_CHAIN = [_hits_cte("click_hits", 30) if cte is CLICK_HITS_CTE else cte for cte in EDGE_CHAIN]

SIMILAR_PRODUCTS_SQL = _with(*MONTH_EDGE_CHAIN, """shares AS (
  SELECT country, client_id, product_id,
         weight / sum(weight) OVER (PARTITION BY country, product_id) AS to_client,
         weight / sum(weight) OVER (PARTITION BY country, client_id) AS to_product
  FROM edges)""", """pairs AS (
  SELECT p.country, p.product_id, q.product_id AS similar_id, sum(p.to_client * q.to_product) AS similarity
  FROM shares p JOIN shares q ON p.country = q.country AND p.client_id = q.client_id AND p.product_id <> q.product_id
  GROUP BY ALL)""") + """
SELECT country, product_id, similar_id, rank::INT AS rank, similarity FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country, product_id ORDER BY round(similarity, 9) DESC, similar_id) AS rank
  FROM pairs) WHERE rank <= 25"""


# Audience ---------------------------------------------------------------------------------------

FILTER_KNOWN_CLIENTS_SQL = _with(*EDGE_CHAIN) + """
SELECT DISTINCT clientId AS client_id FROM audience WHERE clientId IN (SELECT client_id FROM edges)"""
LOOKUP_CLIENT_INDEX_SQL = _with(*AFFINITY_CHAIN, CLIENT_INDEX_CTE) + """
SELECT a.clientId AS client_id, a.last_date, coalesce(i.client_idx, -1) AS client_idx
FROM audience a LEFT JOIN client_index i ON a.clientId = i.client_id"""
AUDIENCE_PRIORITY_SQL = """
SELECT client_id, last_date,
       row_number() OVER (ORDER BY last_date DESC NULLS LAST, client_id) - 1 AS position
FROM (SELECT clientId AS client_id, max(last_date) AS last_date FROM audience GROUP BY clientId)"""
AUDIENCE_COVERAGE_SQL = _with(*EDGE_CHAIN) + """
SELECT count(*) AS audience_rows, count(DISTINCT clientId) AS audience_clients,
       (SELECT count(DISTINCT clientId) FROM audience WHERE clientId IN (SELECT client_id FROM edges)) AS known_clients,
       count(DISTINCT clientId) - (SELECT count(DISTINCT clientId) FROM audience WHERE clientId IN (SELECT client_id FROM edges)) AS unknown_clients,
       count(*) - count(DISTINCT clientId) AS repeated_rows,
       count(*) FILTER (WHERE last_date IS NULL) AS null_dates
FROM audience"""


# Exact expected visits --------------------------------------------------------------------------


def _expected_visits_sql(walks: int = 300, length: int = 10) -> str:
    steps = [
        """x0 AS (SELECT client_id AS walker, country, client_id AS node, 1.0::DOUBLE AS mass FROM walkers)""",
        """to_product AS (SELECT country, src AS node, dst, (hi - lo)::DOUBLE / total AS p FROM graph WHERE side = 'client')""",
        """to_client AS (SELECT country, src AS node, dst, (hi - lo)::DOUBLE / total AS p FROM graph WHERE side = 'product')""",
    ]
    for s in range(1, length + 1):
        steps.append(
            f"""y{s} AS (SELECT x.walker, x.country, t.dst AS node, sum(x.mass * t.p) AS mass
  FROM x{s - 1} x JOIN to_product t ON x.country = t.country AND x.node = t.node
  GROUP BY x.walker, x.country, t.dst)"""
        )
        if s < length:
            steps.append(
                f"""x{s} AS (SELECT y.walker, y.country, t.dst AS node, sum(y.mass * t.p) AS mass
  FROM y{s} y JOIN to_client t ON y.country = t.country AND y.node = t.node
  GROUP BY y.walker, y.country, t.dst)"""
            )
    union = "\n  UNION ALL ".join(f"SELECT walker, node, mass FROM y{s}" for s in range(1, length + 1))
    steps.append(
        f"""expected AS (
  SELECT walker AS client_id, node AS product_id, sum(mass) * {walks} AS expected
  FROM ({union}) GROUP BY walker, node HAVING sum(mass) > 0)"""
    )
    return _with(*GRAPH_CHAIN, HOME_CTE, WALKERS_CTE, *steps)


EXPECTED_WALK_VISITS_SQL = _expected_visits_sql() + "SELECT * FROM expected"
EXPECTED_TOP_K_SQL = _expected_visits_sql() + """
SELECT client_id, list(product_id ORDER BY rn) AS reco FROM (
  SELECT client_id, product_id,
         row_number() OVER (PARTITION BY client_id ORDER BY round(expected, 9) DESC, product_id) AS rn,
         count(*) OVER (PARTITION BY client_id) AS n
  FROM expected)
WHERE rn <= 25 AND n >= 10 GROUP BY client_id"""

# Propensity -------------------------------------------------------------------------------------

_PRODUCT_FEATURES = ("product_pax", "product_stars", "product_bedrooms", "product_wifi", "product_pool", "product_pets")


def _int_or_zero(col: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({col}) AS INTEGER) END, 0)"
    )


LATEST_VIEWS_CTE = """latest_views AS (
  SELECT client_id, product_id, product_pax, product_stars, product_bedrooms, product_wifi, product_pool, product_pets
  FROM (SELECT *, row_number() OVER (PARTITION BY client_id, product_id
          ORDER BY visit_start_time DESC NULLS LAST, hit_number DESC NULLS LAST, visit_id DESC NULLS LAST,
                   date DESC NULLS LAST, time_ms DESC NULLS LAST) AS rn
        FROM product_pages WHERE product_id IS NOT NULL) WHERE rn = 1)"""

VALID_VIEWS_CTE = "valid_views AS (SELECT * FROM latest_views WHERE product_id <> 'Not Applicable')"

PRODUCT_FEATURES_CTE = "product_features AS (SELECT client_id, product_id, " + ", ".join(
    f"{_int_or_zero(c)} AS {c}" for c in _PRODUCT_FEATURES
) + " FROM valid_views)"

LATEST_SEARCH_CTE = """latest_search AS (
  SELECT client_id, pax, amenities, pets
  FROM (SELECT *, row_number() OVER (PARTITION BY client_id
          ORDER BY visit_start_time DESC NULLS LAST, hit_number DESC NULLS LAST, visit_id DESC NULLS LAST,
                   date DESC NULLS LAST, time_ms DESC NULLS LAST) AS rn
        FROM search_pages) WHERE rn = 1)"""

_SENTINELS = "('None', 'Not Applicable', '', '5 normandie', 'n')"

SENTINELS_CTE = f"""cleaned_search AS (
  SELECT client_id,
         CASE WHEN pax IS NULL OR pax IN {_SENTINELS} THEN '0' ELSE pax END AS pax,
         amenities,
         CASE WHEN pets IS NULL OR pets IN {_SENTINELS} THEN '0' ELSE pets END AS pets
  FROM latest_search)"""

FLAGS_CTE = """flags AS (
  SELECT client_id,
         CASE WHEN contains(amenities, 'wifi') THEN 1 ELSE 0 END AS wifi,
         CASE WHEN contains(amenities, 'pool') THEN 1 ELSE 0 END AS pool
  FROM latest_search)"""

PREFS_CTE = f"""prefs AS (
  SELECT c.client_id, {_int_or_zero('c.pax')} AS pax, {_int_or_zero('c.pets')} AS pets, f.wifi, f.pool
  FROM cleaned_search c JOIN flags f USING (client_id))"""

UNFILLED_CTE = """unfilled AS (
  SELECT pf.client_id, pf.product_id, pf.product_pax, pf.product_stars, pf.product_bedrooms,
         pf.product_wifi, pf.product_pool, pf.product_pets, p.pax, p.pets, p.wifi, p.pool, b.booking_flag
  FROM product_features pf
  LEFT JOIN prefs p ON pf.client_id = p.client_id
  LEFT JOIN bookings b ON pf.client_id = b.client_id AND pf.product_id = b.product_id)"""

LABELLED_CTE = """labelled AS (
  SELECT client_id, product_id, product_pax, product_stars, product_bedrooms, product_wifi,
         product_pool, product_pets, coalesce(pax, 0) AS pax, coalesce(pets, 0) AS pets,
         coalesce(wifi, 0) AS wifi, coalesce(pool, 0) AS pool, coalesce(booking_flag, 0) AS booking_flag
  FROM unfilled)"""

COHORT_CTE = """cohort AS (
  SELECT * FROM labelled WHERE client_id IN (SELECT client_id FROM labelled WHERE booking_flag = 1))"""

PROPENSITY_CHAIN = [
    PARAMS_CTE, FEATURE_HITS_CTE, PRODUCT_PAGES_CTE, SEARCH_PAGES_CTE, BOOKINGS_CTE, LATEST_VIEWS_CTE,
    VALID_VIEWS_CTE, PRODUCT_FEATURES_CTE, LATEST_SEARCH_CTE, SENTINELS_CTE, FLAGS_CTE, PREFS_CTE,
    UNFILLED_CTE, LABELLED_CTE, COHORT_CTE,
]

LATEST_PRODUCT_VIEW_SQL = _with(*PROPENSITY_CHAIN) + "SELECT * FROM latest_views"
FILTER_INVALID_PRODUCT_SQL = _with(*PROPENSITY_CHAIN) + "SELECT * FROM valid_views"
CAST_FEATURES_SQL = _with(*PROPENSITY_CHAIN) + "SELECT * FROM product_features"
LATEST_SEARCH_SQL = _with(*PROPENSITY_CHAIN) + "SELECT * FROM latest_search"
REPLACE_SENTINELS_SQL = _with(*PROPENSITY_CHAIN) + "SELECT * FROM cleaned_search"
AMENITY_FLAGS_SQL = _with(*PROPENSITY_CHAIN) + "SELECT * FROM flags"
JOIN_SEARCH_PREFERENCES_SQL = _with(*PROPENSITY_CHAIN) + """
SELECT client_id, product_id, product_pax, product_stars, product_bedrooms, product_wifi,
       product_pool, product_pets, pax, pets, wifi, pool FROM labelled"""
JOIN_BOOKING_LABEL_SQL = _with(*PROPENSITY_CHAIN) + "SELECT * FROM labelled"
BOOKER_COHORT_SQL = _with(*PROPENSITY_CHAIN) + "SELECT * FROM cohort"
FILL_MISSING_SQL = JOIN_BOOKING_LABEL_SQL
FEATURE_MATRIX_SQL = _with(*PROPENSITY_CHAIN) + (
    "SELECT client_id, product_id, ["
    + ", ".join(f"{c}::INTEGER" for c in MODEL_FEATURES)
    + "] AS features, booking_flag::INTEGER AS booking_flag FROM cohort"
)
NULL_PROFILE_SQL = _with(*PROPENSITY_CHAIN) + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n_rows FROM unfilled"
    for c in ("client_id", "product_id", *MODEL_FEATURES, "booking_flag")
)


def _score_sql(rows_cte: str, *more: str) -> str:
    """One statement: the propensity chain, the model, and each row's descent through every tree."""
    value = "CASE n.feature " + " ".join(f"WHEN '{c}' THEN r.{c}" for c in MODEL_FEATURES) + " END"
    return "WITH RECURSIVE " + ",\n".join([*PROPENSITY_CHAIN, *more]) + f""",
model AS (SELECT DISTINCT * FROM booster_nodes),
descent(client_id, product_id, tree_id, node_id) AS (
  SELECT r.client_id, r.product_id, t.tree_id, 0 FROM {rows_cte} r, (SELECT DISTINCT tree_id FROM model) t
  UNION ALL
  SELECT d.client_id, d.product_id, d.tree_id,
         CASE WHEN v.value IS NULL THEN v.missing_id WHEN v.value < v.split_value THEN v.yes_id ELSE v.no_id END
  FROM descent d
  JOIN (SELECT r.client_id, r.product_id, n.tree_id, n.node_id, n.split_value, n.yes_id, n.no_id, n.missing_id,
               ({value})::DOUBLE AS value
        FROM {rows_cte} r, model n WHERE n.feature IS NOT NULL) v
    ON d.client_id = v.client_id AND d.product_id = v.product_id AND d.tree_id = v.tree_id AND d.node_id = v.node_id),
scored AS (
  SELECT d.client_id, d.product_id, 1.0 / (1.0 + exp(-sum(n.leaf_value ORDER BY d.tree_id))) AS prediction
  FROM descent d JOIN model n ON d.tree_id = n.tree_id AND d.node_id = n.node_id
  WHERE n.feature IS NULL GROUP BY d.client_id, d.product_id)
"""


PROPENSITY_SCORING_SQL = _score_sql("cohort") + "SELECT * FROM scored"
SCORE_PROPENSITY_SQL = _score_sql("labelled") + "SELECT * FROM scored"
SINK_PROPENSITY_CSV_SQL = PROPENSITY_SCORING_SQL
# Searches with equal values stand for one client here.
COLD_START_RECOMMENDATIONS_SQL = _score_sql("wished", *MONTH_EDGE_CHAIN[1:], """cold AS (
  SELECT client_id, concat_ws('|', pax, pets, wifi, pool) AS search, pax, pets, wifi, pool FROM prefs
  WHERE client_id IN (SELECT clientId FROM audience) AND client_id NOT IN (SELECT client_id FROM edges))""",
"""newest AS (
  SELECT product_id, client_id FROM product_pages
  WHERE product_id IN (SELECT product_id FROM catalog)
  QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY visit_start_time DESC NULLS LAST, hit_number DESC NULLS LAST, visit_id DESC NULLS LAST,
             date DESC NULLS LAST, time_ms DESC NULLS LAST, client_id DESC) = 1)""",
"""wished AS (
  SELECT c.search AS client_id, c.pax, c.pets, c.wifi, c.pool, f.* EXCLUDE (client_id)
  FROM (SELECT DISTINCT search, pax, pets, wifi, pool FROM cold) c, product_features f JOIN newest USING (client_id, product_id))""") + """
SELECT c.client_id, s.rank::INT AS rank, s.product_id, s.prediction FROM cold c JOIN (
  SELECT client_id AS search, product_id, prediction, row_number() OVER (
    PARTITION BY client_id ORDER BY round(prediction, 9) DESC, viewers DESC, product_id) AS rank
  FROM scored JOIN (SELECT product_id, count(*) AS viewers FROM latest_views GROUP BY product_id) USING (product_id)) s
USING (search) WHERE s.rank <= 25"""
PROPENSITY_AUC_SQL = _score_sql("labelled") + """,
ranked AS (
  SELECT round(s.prediction, 12) AS prediction, l.booking_flag
  FROM scored s JOIN labelled l USING (client_id, product_id))
SELECT count(*) AS rows, count(*) FILTER (WHERE booking_flag = 1) AS positives,
  CASE WHEN count(*) FILTER (WHERE booking_flag = 1) > 0 AND count(*) FILTER (WHERE booking_flag = 0) > 0 THEN
    (SELECT sum(CASE WHEN p.prediction > q.prediction THEN 1.0 WHEN p.prediction = q.prediction THEN 0.5 ELSE 0 END)
     FROM (SELECT prediction FROM ranked WHERE booking_flag = 1) p, (SELECT prediction FROM ranked WHERE booking_flag = 0) q)
    / (count(*) FILTER (WHERE booking_flag = 1) * count(*) FILTER (WHERE booking_flag = 0)) END AS auc
FROM ranked"""

# Loading and catalog history --------------------------------------------------------------------

SESSION_LOAD_SQL = """
WITH raw AS (
  SELECT *, (clientId IS NULL OR trim(clientId) = '' OR hits IS NULL OR len(hits) = 0
             OR visitStartTime IS NULL) AS bad
  FROM web_sessions),
kept AS (SELECT DISTINCT date, clientId, visitId, visitStartTime, hits FROM raw WHERE NOT bad),
per_kept AS (
  SELECT date, count(*) AS loaded,
         count(*) FILTER (WHERE visitStartTime // 86400 < date - DATE '1970-01-01') AS late
  FROM kept GROUP BY date),
per_raw AS (
  SELECT date, count(*) AS rows_read, count(*) FILTER (WHERE bad) AS quarantined FROM raw GROUP BY date)
SELECT r.date, r.rows_read, coalesce(k.loaded, 0) AS loaded,
       r.rows_read - r.quarantined - coalesce(k.loaded, 0) AS duplicates,
       r.quarantined, coalesce(k.late, 0) AS late
FROM per_raw r LEFT JOIN per_kept k USING (date)"""

CATALOG_HISTORY_MERGE_SQL = """
WITH rows AS (
  SELECT PropertyCode, Country, snapshot_date FROM catalog_main
  UNION ALL SELECT PropertyCode, Country, snapshot_date FROM catalog_partner),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS k
         FROM (SELECT DISTINCT snapshot_date AS day FROM rows)),
listed AS (SELECT DISTINCT PropertyCode AS product_id, Country AS country, snapshot_date AS day
           FROM rows WHERE PropertyCode IS NOT NULL AND Country IS NOT NULL),
runs AS (SELECT l.product_id, l.country, l.day,
                d.k - row_number() OVER (PARTITION BY l.product_id, l.country ORDER BY l.day) AS run
         FROM listed l JOIN days d USING (day))
SELECT product_id, country, min(day) AS valid_from, max(day) AS valid_to
FROM runs GROUP BY product_id, country, run"""

# Streaming results equal batch results over every shard ----------------------------------------

_ALL_HITS_CTE = """all_hits AS (SELECT clientId, visitStartTime, UNNEST(hits) AS h FROM web_sessions)"""
_LATEST_CATALOG_CTE = """latest_catalog AS (
  SELECT DISTINCT PropertyCode AS product_id, Country AS country FROM catalog_rows
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM catalog_rows)
    AND PropertyCode IS NOT NULL AND Country IS NOT NULL)"""
_ALL_CLICKS_CTE = """all_clicks AS (
  SELECT DISTINCT v.client_id, v.hit_sec, v.product_id, c.country
  FROM (SELECT client_id, hit_sec, p.productSKU AS product_id
        FROM (SELECT clientId AS client_id, visitStartTime + (h.time // 1000) AS hit_sec, UNNEST(h.product) AS p
              FROM all_hits WHERE h.eCommerceAction.action_type = '2')) v
  JOIN latest_catalog c ON v.product_id = c.product_id
  WHERE v.client_id IS NOT NULL AND v.product_id IS NOT NULL)"""

STREAM_CLICK_EXTRACTION_SQL = _with(CATALOG_ROWS_CTE, _ALL_HITS_CTE, _LATEST_CATALOG_CTE, _ALL_CLICKS_CTE) + (
    "SELECT * FROM all_clicks"
)
STREAM_DISTINCT_BOOKINGS_SQL = _with(_ALL_HITS_CTE) + """
SELECT client_id, product_id, min(hit_sec) AS first_sec, count(DISTINCT hit_sec) AS n_purchases FROM (
  SELECT clientId AS client_id, visitStartTime + (h.time // 1000) AS hit_sec, UNNEST(h.product).productSKU AS product_id
  FROM all_hits WHERE h.eCommerceAction.action_type = '6')
WHERE client_id IS NOT NULL AND product_id IS NOT NULL GROUP BY client_id, product_id"""
STREAM_DECAYED_AFFINITY_SQL = _with(CATALOG_ROWS_CTE, _ALL_HITS_CTE, _LATEST_CATALOG_CTE, _ALL_CLICKS_CTE) + """
SELECT client_id, product_id, country,
       sum(pow(0.94::DOUBLE, (anchor - hit_sec) / 86400.0)) AS affinity, anchor
FROM all_clicks, (SELECT max(hit_sec) + 3600 AS anchor FROM all_clicks)
GROUP BY client_id, product_id, country, anchor"""

STREAM_RESTART_CUTS_SQL = _with(CATALOG_ROWS_CTE, """all_hits AS (
  SELECT date, clientId, visitStartTime, UNNEST(hits) AS h FROM web_sessions)""", _LATEST_CATALOG_CTE, """events AS (
  SELECT date, code, client_id, hit_sec, p.productSKU AS product_id FROM (
    SELECT date, h.eCommerceAction.action_type AS code, clientId AS client_id,
           visitStartTime + (h.time // 1000) AS hit_sec, UNNEST(h.product) AS p FROM all_hits)
  WHERE client_id IS NOT NULL AND p.productSKU IS NOT NULL)""", """views AS (
  SELECT client_id, hit_sec, product_id, country, min(date) AS date
  FROM events JOIN latest_catalog USING (product_id) WHERE code = '2' GROUP BY ALL)""", """buys AS (
  SELECT client_id, hit_sec, product_id, min(date) AS date FROM events WHERE code = '6' GROUP BY ALL)""", """days AS (
  SELECT DISTINCT date FROM web_sessions)""", """anchors AS (
  SELECT d.date, max(hit_sec) + 3600 AS anchor FROM days d LEFT JOIN views v ON v.date <= d.date GROUP BY d.date)""") + """
SELECT a.date,
       (SELECT count(*) FROM views v WHERE v.date <= a.date) AS clicks,
       (SELECT count(DISTINCT (client_id, product_id)) FROM buys b WHERE b.date <= a.date) AS bookings,
       (SELECT count(*) FROM buys b WHERE b.date <= a.date) AS purchases,
       (SELECT count(DISTINCT (client_id, product_id, country)) FROM views v WHERE v.date <= a.date) AS pairs,
       coalesce((SELECT sum(pow(0.94::DOUBLE, (x.anchor - hit_sec) / 86400.0)) FROM views v JOIN anchors x ON v.date <= x.date
                 WHERE x.date = a.date), 0) AS affinity,
       a.anchor
FROM anchors a"""


_EVENTS_CTE = """events AS (
  SELECT DISTINCT code, client_id, hit_sec, p.productSKU AS product_id FROM (
    SELECT h.eCommerceAction.action_type AS code, clientId AS client_id,
           visitStartTime + (h.time // 1000) AS hit_sec, UNNEST(h.product) AS p
    FROM feature_hits)
  WHERE client_id IS NOT NULL AND p.productSKU IS NOT NULL AND hit_sec IS NOT NULL)"""
BOOKING_PATHS_SQL = _with(PARAMS_CTE, FEATURE_HITS_CTE, _EVENTS_CTE) + """
SELECT b.client_id, b.product_id, b.booked_sec,
       min(v.hit_sec) FILTER (WHERE v.product_id = b.product_id) AS first_view_sec,
       count(*) FILTER (WHERE v.product_id = b.product_id) AS views,
       count(DISTINCT v.product_id) FILTER (WHERE v.product_id <> b.product_id) AS other_products
FROM (SELECT client_id, product_id, min(hit_sec) AS booked_sec FROM events WHERE code = '6' GROUP BY ALL) b
LEFT JOIN (SELECT * FROM events WHERE code = '2') v ON v.client_id = b.client_id AND v.hit_sec < b.booked_sec
GROUP BY b.client_id, b.product_id, b.booked_sec"""

BUILD_AUDIENCE_SQL = _with(PARAMS_CTE) + """
SELECT clientId, strftime(max(date), '%Y-%m-%d') AS last_date FROM web_sessions, params
WHERE date BETWEEN r - 60 AND r - 1 AND clientId IS NOT NULL GROUP BY clientId"""

UNLISTED_PRODUCTS_SQL = _with(PARAMS_CTE, CATALOG_ROWS_CTE, CATALOG_CTE, _hits_cte("click_hits", 30), """lost AS (
  SELECT product_id, count(*) AS clicks, count(DISTINCT client_id) AS clients FROM (
    SELECT DISTINCT client_id, hit_sec, p.productSKU AS product_id FROM (
      SELECT clientId AS client_id, visitStartTime + (h.time // 1000) AS hit_sec, UNNEST(h.product) AS p
      FROM click_hits WHERE h.eCommerceAction.action_type = '2'))
  WHERE client_id IS NOT NULL AND product_id IS NOT NULL AND hit_sec IS NOT NULL
    AND product_id NOT IN (SELECT product_id FROM catalog)
  GROUP BY product_id)""") + """
SELECT product_id, clicks, clients,
       (SELECT min(c.product_id) FROM catalog c WHERE lower(trim(c.product_id)) = lower(trim(l.product_id))) AS listed_as,
       (SELECT max(snapshot_date) FROM catalog_rows c WHERE c.PropertyCode = l.product_id AND Country IS NOT NULL
          AND snapshot_date < (SELECT r - 1 FROM params)) AS last_listed
FROM lost l"""
