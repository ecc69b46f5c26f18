"""DuckDB SQL equivalents of the city analyses."""

from civitome.schemas import SECTORS
from civitome.sources.sql import NUMERIC_CITIES, exact_sum

_TOTAL_POPULATION = "nullif(sum(pop_gdp), 0)"
_TOTAL_AREA = f"nullif({exact_sum('area')}, 0)"

_MEASURES = {
    "population_rank": "sum(pop_gdp)",
    "area_rank": exact_sum("area"),
    "mcdonalds_rank": f"coalesce(sum(mac), 0) / {_TOTAL_POPULATION}",
    "walmart_rank": f"coalesce(sum(wal_mart), 0) / {_TOTAL_POPULATION}",
    "gdp_rank": f"{exact_sum('gdp')} / {_TOTAL_POPULATION}",
    "post_pop_rank": f"sum(post_offices) / {_TOTAL_POPULATION}",
    "vehicles_rank": f"(sum(cars) + sum(motorcycles)) / {_TOTAL_POPULATION}",
    "post_area_rank": f"sum(post_offices) / {_TOTAL_AREA}",
    "agriculture_rank": f"sum(ibge_planted_area) / {_TOTAL_AREA}",
}
_RANKS = ", ".join(
    f"if({measure} IS NULL, NULL, rank() OVER (ORDER BY {measure} DESC NULLS LAST))::INT AS {name}"
    for name, measure in _MEASURES.items()
)

STATE_SCORECARD = f"SELECT state, {_RANKS} FROM {NUMERIC_CITIES} GROUP BY state"

EXTRA_INDICATORS = f"""
    SELECT state,
        sum(ibge_res_pop_estr) / nullif(sum(ibge_res_pop_bras) + sum(ibge_res_pop_estr), 0) * 100 AS foreign_pct,
        sum(ibge_crop_production) / nullif(sum(ibge_planted_area), 0) * 1000 AS crop_value_per_hectare,
        sum(beds) / {_TOTAL_POPULATION} * 1000 AS beds_1k_inh,
        sum(beds) / nullif(sum(hotels), 0) AS beds_per_hotel
    FROM cities GROUP BY state"""

SETTLEMENT_CUBE = f"""
    SELECT ['state_type', 'state', 'type', 'all'][grouping(state, rural_urban) + 1] AS grain, state, rural_urban,
        count(*) AS city_ct, sum(pop_gdp)::BIGINT AS pop_2016,
        {exact_sum("gdp")} AS gdp_2016, {exact_sum("area")} AS area,
        gdp_2016 / {_TOTAL_POPULATION} * 1000 AS gdp_capita, pop_2016 / {_TOTAL_AREA} AS density
    FROM {NUMERIC_CITIES} GROUP BY CUBE (state, rural_urban) HAVING count(*) > 0"""

_COMPANIES = " UNION ALL ".join(
    f"SELECT state, '{sector}' AS sector, coalesce(sum(comp_{sector}), 0)::BIGINT AS company_ct FROM cities GROUP BY 1"
    for sector in SECTORS
)

LOCATION_QUOTIENTS = f"""
    SELECT *, company_ct / nullif(sum(company_ct) OVER (PARTITION BY state), 0) AS state_share,
        state_share / (nullif(sum(company_ct) OVER (PARTITION BY sector), 0) / nullif(sum(company_ct) OVER (), 0))
            AS location_quotient
    FROM ({_COMPANIES})"""

TOP_CITIES = f"""
    SELECT report, state, (row_number() OVER (PARTITION BY report, state ORDER BY value DESC, row_id))::INT AS position,
        row_id, city, value
    FROM (
        SELECT state, row_id, city, pop_gdp::DOUBLE AS population,
            trunc(gdp / nullif(pop_gdp, 0) * 1000) AS gdp_per_capita,
            trunc(post_offices / nullif(pop_gdp, 0) * 1e8) / 100 AS post_by_population,
            trunc((cars::BIGINT + motorcycles) / nullif(pop_gdp, 0) * 1e5) / 100 AS vehicles
        FROM {NUMERIC_CITIES})
    UNPIVOT (value FOR report IN (population, gdp_per_capita, post_by_population, vehicles))
    QUALIFY position <= 5"""

POPULATION_SHARES = """
    SELECT row_id, state, row_number() OVER ranked AS position,
        pop_gdp / sum(pop_gdp) OVER own AS state_share,
        sum(pop_gdp) OVER ranked / sum(pop_gdp) OVER own AS cumulative_share,
        pop_gdp / sum(pop_gdp) OVER () AS national_share
    FROM cities WHERE pop_gdp > 0
    WINDOW own AS (PARTITION BY state), ranked AS (PARTITION BY state ORDER BY pop_gdp DESC, row_id)"""

GDP_INEQUALITY = """
    WITH usable AS MATERIALIZED (
        SELECT state, pop_gdp::DOUBLE AS w, gdp_capita AS x,
            2 * sum(pop_gdp) OVER (PARTITION BY state ORDER BY gdp_capita) >= sum(pop_gdp) OVER (PARTITION BY state)
                AS reaches_half
        FROM cities WHERE pop_gdp > 0 AND gdp_capita > 0 AND isfinite(gdp_capita)),
    gaps AS (
        SELECT a.state, sum(a.w * b.w * abs(a.x - b.x)) AS gap
        FROM usable a JOIN usable b ON a.state IS NOT DISTINCT FROM b.state GROUP BY a.state)
    SELECT usable.state, count(*) AS city_ct, sum(w * x) / sum(w) AS weighted_mean,
        min(x) FILTER (reaches_half) AS weighted_median, gap / (2 * sum(w) * sum(w) * weighted_mean) AS gini
    FROM usable JOIN gaps ON usable.state IS NOT DISTINCT FROM gaps.state GROUP BY usable.state, gap"""

INDICATOR_CORRELATIONS = """
    WITH indicators AS MATERIALIZED (
        SELECT row_id, indicator, if(isfinite(value), value, NULL) AS value
        FROM (
            SELECT row_id, idhm, gdp_capita, cars / people AS cars, motorcycles / people AS motorcycles,
                post_offices / people AS post_offices, pay_tv / people AS pay_tv,
                fixed_phones / people AS fixed_phones, comp_tot / people AS comp_tot,
                coalesce(mac, 0) / people AS mac, coalesce(wal_mart, 0) / people AS wal_mart
            FROM (SELECT *, if(pop_gdp > 0, pop_gdp, NULL) AS people FROM cities))
        UNPIVOT INCLUDE NULLS (value FOR indicator IN (COLUMNS(* EXCLUDE row_id))))
    SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(a.value + b.value) AS pair_ct,
        if(isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS correlation
    FROM indicators a JOIN indicators b ON a.row_id = b.row_id AND a.indicator < b.indicator
    GROUP BY ALL"""

CITY_POSITIONS = """
    SELECT row_id,
        row_number() OVER (ORDER BY capital DESC NULLS LAST, state NULLS FIRST, city NULLS FIRST, row_id) AS position,
        city, state, capital
    FROM cities"""

NEAREST_RESTAURANTS = """
    WITH located AS (
        SELECT row_id, lat, long, coalesce(mac > 0, false) AS served FROM cities
        WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND (lat <> 0 OR long <> 0))
    SELECT DISTINCT ON (a.row_id) a.row_id, b.row_id AS nearest_row_id,
        if(b.row_id IS NULL, NULL, 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ** 2)))) AS distance_km
    FROM (FROM located WHERE NOT served) a LEFT JOIN (FROM located WHERE served) b ON a.served <> b.served
    ORDER BY a.row_id, distance_km, b.row_id"""
