"""DuckDB reference queries for the geolocation jobs, run against views named after the input tables."""

PURCHASES = "SELECT * REPLACE (if(isfinite(purchase_value), purchase_value, NULL) AS purchase_value) FROM purchases"


def ip_to_int_sql(ip_expr: str) -> str:
    """Build a SQL expression that converts a dotted IP address to an integer, or null if it is malformed."""
    octet_sum = " + ".join(
        f"coalesce(try_cast(trim(split_part({ip_expr}, '.', {position})) AS BIGINT), 0) * {256 ** (4 - position)}"
        for position in (1, 2, 3, 4)
    )
    return f"CASE WHEN regexp_full_match({ip_expr}, ' *[0-9]{{1,3}} *([.] *[0-9]{{1,3}} *){{0,3}}') THEN {octet_sum} END"


def round_half_even_sql(expr: str, decimals: int) -> str:
    """Build a SQL expression that scales `expr` by 10^decimals, rounds half to even and scales back."""
    return f"(round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals})"


NUMERIC_RANGES = f"""
SELECT range_id, country,
       {ip_to_int_sql("lower_bound_ip_address")} AS lower_int,
       {ip_to_int_sql("upper_bound_ip_address")} AS upper_int
FROM ip_ranges"""


def join_ip_ranges_sql(source_sql: str) -> str:
    """Build a query that adds `ip_number` and the `range_id` and `country` of the first matching IP range."""
    return f"""
WITH numbered AS MATERIALIZED (SELECT *, {ip_to_int_sql("ip_address")} AS ip_number FROM ({source_sql})),
ranges AS MATERIALIZED ({NUMERIC_RANGES}),
winners AS (
    SELECT ip_number, min(range_id) AS range_id
    FROM (SELECT DISTINCT ip_number FROM numbered) JOIN ranges ON ip_number >= lower_int AND ip_number <= upper_int
    GROUP BY ip_number)
SELECT numbered.*, winners.range_id, ranges.country
FROM numbered LEFT JOIN winners USING (ip_number) LEFT JOIN ranges ON ranges.range_id = winners.range_id"""


def geolocate_sql(source_sql: str) -> str:
    """Build a query that adds `ip_integer` and `country` to the rows of `source_sql`."""
    return f"""
SELECT * EXCLUDE (ip_number, range_id, country),
       coalesce(ip_number, 0) AS ip_integer, coalesce(country, 'Unknown') AS country
FROM ({join_ip_ranges_sql(source_sql)})"""


def country_rates_sql(source_sql: str) -> str:
    """Build a query for the labelled row count, fraud count and rounded fraud rate per country."""
    return f"""
SELECT country, count(*) AS total_transactions, count(*) FILTER (class = 1) AS fraud_count,
       {round_half_even_sql("fraud_count / total_transactions", 4)} AS fraud_rate
FROM ({source_sql}) WHERE class IS NOT NULL GROUP BY country"""


GEOLOCATED_PURCHASES = geolocate_sql(PURCHASES)

PURCHASE_COUNTRIES = (
    f"SELECT txn_id, ip_address, ip_integer, country FROM ({GEOLOCATED_PURCHASES})"
)

RANGE_AUDIT = f"""
WITH bounds AS MATERIALIZED ({NUMERIC_RANGES}),
usable AS MATERIALIZED (SELECT * FROM bounds WHERE lower_int <= upper_int),
cuts AS (SELECT lower_int AS cut FROM usable UNION SELECT upper_int + 1 FROM usable),
pieces AS (SELECT cut, lead(cut) OVER (ORDER BY cut) - cut AS width FROM cuts),
owners AS (
    SELECT width, min(range_id) AS range_id
    FROM pieces JOIN usable ON cut >= lower_int AND cut <= upper_int GROUP BY cut, width),
addresses AS (SELECT range_id, sum(width)::BIGINT AS won FROM owners GROUP BY range_id),
placed AS (SELECT range_id, count(*) AS hits FROM ({join_ip_ranges_sql(PURCHASES)}) GROUP BY range_id)
SELECT range_id, lower_int, upper_int,
       CASE WHEN lower_int IS NULL OR upper_int IS NULL THEN 'unreadable'
            WHEN lower_int > upper_int THEN 'reversed'
            WHEN won IS NULL THEN 'hidden'
            WHEN won < upper_int - lower_int + 1 THEN 'partial'
            ELSE 'whole' END AS status,
       coalesce(won, 0) AS addresses_won, coalesce(hits, 0) AS purchases_won
FROM bounds LEFT JOIN addresses USING (range_id) LEFT JOIN placed USING (range_id)"""

COUNTRY_FRAUD_RATES = country_rates_sql(GEOLOCATED_PURCHASES)

TOP_COUNTRIES_BY_VOLUME = f"""
SELECT row_number() OVER (ORDER BY total_transactions DESC, country)::INT AS rank, *
FROM ({COUNTRY_FRAUD_RATES}) QUALIFY rank <= 10"""

HIGH_RISK_COUNTRIES = f"""
SELECT row_number() OVER (ORDER BY fraud_rate DESC, country)::INT AS rank, *
FROM ({COUNTRY_FRAUD_RATES}) WHERE fraud_rate > 0.10"""

COUNTRY_SUMMARY = f"""
WITH totals AS (
    SELECT country, count(class) AS total_transactions, count(*) FILTER (class = 1) AS fraud_count,
           count(purchase_value) AS amounts, count(DISTINCT user_id) AS unique_users,
           {round_half_even_sql("coalesce(sum(purchase_value::DECIMAL(28, 4)), 0)::DOUBLE", 4)} AS spent
    FROM ({GEOLOCATED_PURCHASES}) GROUP BY country)
SELECT country, total_transactions, fraud_count,
       {round_half_even_sql("spent / nullif(amounts, 0)", 4)} AS avg_purchase_value,
       spent AS total_purchase_value, unique_users,
       {round_half_even_sql("fraud_count / nullif(total_transactions, 0)", 4)} AS fraud_rate,
       {round_half_even_sql("spent / nullif(total_transactions, 0)", 2)} AS avg_transaction_value
FROM totals"""

COUNTRY_RISK_RANKING = f"""
WITH rates AS (
    SELECT country, total_transactions, fraud_count, 100 * fraud_count / total_transactions AS fraud_rate
    FROM ({COUNTRY_FRAUD_RATES})),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY fraud_rate DESC, country)::INT AS rank, rank <= 10 AS is_top_ten,
           avg(fraud_rate) OVER () AS mean_country_rate, fraud_rate > mean_country_rate AS is_above_mean
    FROM rates)
SELECT *, count(*) OVER () AS total_countries, count(*) FILTER (is_above_mean) OVER () AS above_mean_countries
FROM ranked"""
