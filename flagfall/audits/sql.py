"""DuckDB SQL reference implementations of the data quality checks, used by the tests."""

from flagfall.activity.sql import SECTOR_TRIPS
from flagfall.indicators.sql import IN_APRIL_LOOKBACK, IS_REPORTED, TRIP_MINUTES
from flagfall.schemas import CHARGES
from flagfall.shifts.sql import BOTH_FLEETS, FILE_DAY, IS_USABLE, seconds

_BOTH_FEEDS = """(
    SELECT 'fhv' AS source, datetimeid, pickup_datetime, received_date FROM fhv_trips
    UNION ALL
    SELECT 'hv', datetimeid, pickup_datetime, received_date FROM hv_trips
)"""

_CHARGES_SUM = " + ".join(
    f"CASE WHEN isfinite({name}) THEN {name} ELSE 0 END" for name in CHARGES
)

OVERLAPPING_TRIPS = """
    SELECT trip_id, med, pudt, dodt,
        max(dodt) OVER (
            PARTITION BY med ORDER BY pudt, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS busy_until,
        dodt <= busy_until AS nested
    FROM med_trips
    WHERE med IS NOT NULL AND pudt IS NOT NULL AND dodt IS NOT NULL AND trip_time_secs <= 21600
    QUALIFY pudt < busy_until
"""

METER_CONSISTENCY_AUDIT = f"""
    SELECT fleet, vehicle, count(*) AS trips,
        count(*) FILTER (
            pudt IS NULL OR dodt IS NULL OR trip_time_secs IS NULL
        ) AS duration_unknown,
        count(*) FILTER (abs({seconds("pudt", "dodt")} - trip_time_secs) > 60) AS duration_off,
        count(*) FILTER (total_amount IS NULL OR NOT isfinite(total_amount)) AS total_unknown,
        count(*) FILTER (
            isfinite(total_amount) AND abs(total_amount - ({_CHARGES_SUM})) > 0.005
        ) AS total_off
    FROM {BOTH_FLEETS} WHERE vehicle IS NOT NULL GROUP BY ALL
"""

DAILY_FILE_COMPLETENESS = f"""
    WITH trips AS (
        SELECT fleet, file_name, {FILE_DAY} AS file_day, pudt::DATE AS pickup_day FROM {BOTH_FLEETS}
    ), calendar AS (
        SELECT fleet,
            unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY))::DATE AS trip_day
        FROM trips GROUP BY fleet
    ), filed AS (
        SELECT fleet, file_day AS trip_day, count(DISTINCT file_name) AS files, count(*) AS total,
            count(*) FILTER (pickup_day = file_day) AS own
        FROM trips GROUP BY ALL
    ), leaked AS (
        SELECT fleet, pickup_day AS trip_day, count(*) AS elsewhere
        FROM trips WHERE pickup_day IS DISTINCT FROM file_day GROUP BY ALL
    )
    SELECT fleet, trip_day, coalesce(files, 0) AS files, coalesce(total, 0) AS filed_trips,
        coalesce(own, 0) AS own_trips, coalesce(elsewhere, 0) AS filed_elsewhere
    FROM calendar LEFT JOIN filed USING (fleet, trip_day) LEFT JOIN leaked USING (fleet, trip_day)
"""

FORHIRE_FILTER_AUDIT = f"""
    SELECT 'fhv' AS source,
        CASE
            WHEN datetimeid IS NULL THEN 'no_hour_key'
            WHEN NOT {IN_APRIL_LOOKBACK} THEN 'outside_window'
            WHEN tlc_drivers_license_number IS NULL THEN 'no_driver'
            WHEN dispatching_base_num IS NULL THEN 'no_base'
            WHEN NOT EXISTS (FROM bases WHERE lic_no = dispatching_base_num) THEN 'unknown_base'
            WHEN NOT EXISTS (FROM bases WHERE lic_no = dispatching_base_num AND {IS_REPORTED})
                THEN 'excluded_class'
            WHEN {TRIP_MINUTES} IS NULL THEN 'no_duration'
            WHEN {TRIP_MINUTES} >= 360 THEN 'too_long'
            ELSE 'kept'
        END AS outcome,
        count(*) AS trips
    FROM fhv_trips GROUP BY 1, 2
    UNION ALL
    SELECT 'hv',
        CASE
            WHEN datetimeid IS NULL THEN 'no_hour_key'
            WHEN NOT {IN_APRIL_LOOKBACK} THEN 'outside_window'
            WHEN tlc_driver_license_num IS NULL THEN 'no_driver'
            WHEN trip_time IS NULL THEN 'no_duration'
            WHEN trip_time >= 21600 THEN 'too_long'
            ELSE 'kept'
        END,
        count(*)
    FROM hv_trips GROUP BY 1, 2
"""

HOUR_KEY_AUDIT = f"""
    SELECT source, received_date,
        CASE
            WHEN key IS NULL THEN 'no_key'
            WHEN datetimeid < 1000000000 OR datetimeid % 100 > 23
                OR TRY_CAST(concat_ws('-', key[1:4], key[5:6], key[7:8]) AS DATE) IS NULL
                THEN 'invalid_key'
            WHEN expected IS NULL THEN 'no_pickup'
            WHEN key[1:6] <> expected[1:6] THEN 'other_month'
            WHEN key[1:8] <> expected[1:8] THEN 'other_day'
            WHEN key <> expected THEN 'other_hour'
            ELSE 'match'
        END AS verdict,
        count(*) AS trips,
        count(*) / sum(count(*)) OVER (PARTITION BY source, received_date) AS fraction
    FROM (
        SELECT *, datetimeid::TEXT AS key, strftime(pickup_datetime, '%Y%m%d%H') AS expected
        FROM {_BOTH_FEEDS}
    )
    GROUP BY source, received_date, verdict
"""

LOOKBACK_COVERAGE = f"""
    SELECT *,
        sum(trips) OVER (same_month ORDER BY months_late)
            / sum(trips) OVER same_month AS cumulative_fraction,
        months_late > 3 AS missed
    FROM (
        SELECT source, datetimeid // 10000 AS key_month,
            (12 * (year(received_date) - datetimeid // 1000000)
                + month(received_date) - datetimeid // 10000 % 100)::INT AS months_late,
            count(*) AS trips
        FROM {_BOTH_FEEDS} WHERE datetimeid IS NOT NULL GROUP BY ALL
    )
    WINDOW same_month AS (PARTITION BY source, key_month)
"""

BASE_LIST_AUDIT = f"""
    WITH counted AS (
        SELECT base,
            (SELECT count(*) FROM bases WHERE lic_no = base) AS listings,
            (SELECT count(*) FROM bases WHERE lic_no = base AND {IS_REPORTED}) AS reported_listings,
            (SELECT count(*) FROM fhv_trips WHERE dispatching_base_num = base) AS trips
        FROM (SELECT lic_no AS base FROM bases UNION SELECT dispatching_base_num FROM fhv_trips)
        WHERE base IS NOT NULL
    )
    SELECT *, trips * reported_listings AS joined_trips,
        CASE
            WHEN listings = 0 THEN 'unknown'
            WHEN listings > 1 THEN 'repeated'
            WHEN reported_listings = 0 THEN 'excluded'
            WHEN trips = 0 THEN 'unused'
            ELSE 'ok'
        END AS status
    FROM counted
"""

BASE_REPORTING_GAPS = """
    SELECT dispatching_base_num,
        lag(day) OVER (PARTITION BY dispatching_base_num ORDER BY day) + 1 AS first_silent_day,
        day - 1 AS last_silent_day, (day - first_silent_day)::INT AS silent_days
    FROM (SELECT DISTINCT dispatching_base_num, pickup_datetime::DATE AS day FROM fhv_trips)
    WHERE dispatching_base_num IS NOT NULL AND day IS NOT NULL
    QUALIFY silent_days >= 14
"""

IDENTIFIER_AUDIT = f"""
    WITH kinds AS (
        SELECT sector, unnest(['driver', 'vehicle']) AS kind
        FROM (SELECT unnest(['yellow', 'green', 'traditional', 'high_volume']) AS sector)
    ), numbers AS (
        SELECT sector, unnest(['driver', 'vehicle']) AS kind, unnest([driver, vehicle]) AS number
        FROM {SECTOR_TRIPS}
    )
    SELECT sector, kind, count(numbers.kind) FILTER (number IS NULL) AS null_rows,
        count(*) FILTER (regexp_full_match(number, ' *')) AS blank_rows,
        count(*) FILTER (length(number) > 20) AS overlong_rows,
        count(DISTINCT number) AS distinct_exact,
        count(DISTINCT translate(
            rtrim(number, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )) AS distinct_folded
    FROM kinds LEFT JOIN numbers USING (sector, kind) GROUP BY ALL
"""

FREQUENT_DRIVER_IDS = f"""
    SELECT sector, driver, count(*) AS estimated_trips,
        sum(count(*)) OVER (PARTITION BY sector)::BIGINT AS sector_trips
    FROM {SECTOR_TRIPS} WHERE driver IS NOT NULL
    GROUP BY sector, driver
    QUALIFY estimated_trips * 100 >= sector_trips
"""


def _monthly_revenue_sql(predicate: str) -> str:
    return f"""(
        SELECT fleet, metric_month, count(*) AS trips, sum(fare) AS farebox,
            count(*) FILTER (opens AND vehicle IS NOT NULL) AS shifts,
            sum(if(vehicle IS NULL, 0, fare + tip)) AS earnings
        FROM (
            SELECT *, coalesce({seconds("lag(pudt) OVER pair", "dodt")} >= 4 * 3600, true) AS opens
            FROM signed WHERE {predicate}
            WINDOW pair AS (PARTITION BY fleet, metric_month, hack, vehicle ORDER BY pudt, trip_id)
        )
        GROUP BY ALL
    )"""


DUPLICATE_TRIP_IMPACT = f"""
    WITH signed AS (
        SELECT fleet, date_trunc('month', pudt)::DATE AS metric_month, hack, vehicle, pudt, dodt,
            trip_id, if(isfinite(fare), fare, 0) AS fare, if(isfinite(tip), tip, 0) AS tip,
            min(trip_id) OVER (PARTITION BY fleet, hack, vehicle, pudt, dodt, trip_time_secs)
                AS kept_trip_id
        FROM {BOTH_FLEETS} WHERE hack IS NOT NULL AND {IS_USABLE}
    )
    SELECT fleet, metric_month, filed.trips, once.trips AS dedup_trips,
        filed.farebox, once.farebox AS dedup_farebox,
        filed.farebox / nullif(once.farebox, 0) AS farebox_ratio,
        filed.shifts, once.shifts AS dedup_shifts,
        filed.earnings AS shift_earnings, once.earnings AS dedup_shift_earnings,
        filed.earnings / nullif(once.earnings, 0) AS shift_earnings_ratio
    FROM {_monthly_revenue_sql("true")} AS filed
    JOIN {_monthly_revenue_sql("trip_id = kept_trip_id")} AS once USING (fleet, metric_month)
"""
