"""DuckDB SQL reference implementations of the exact activity queries, used by the tests."""

from flagfall.shifts.sql import BOTH_FLEETS, SHIFTS, seconds

SECTOR_TRIPS = f"""(
    SELECT CASE fleet WHEN 'med' THEN 'yellow' ELSE 'green' END AS sector, hack AS driver, vehicle,
        pudt AS pickup_time, trip_time_secs AS trip_seconds, NULL::TEXT AS base,
        NULL::TEXT AS route_id, if(isnan(total_amount), NULL, total_amount) AS total_amount
    FROM {BOTH_FLEETS}
    UNION ALL
    SELECT 'traditional', tlc_drivers_license_number, license_plate, pickup_datetime,
        trunc({seconds("pickup_datetime", "dropoff_datetime")})::BIGINT, dispatching_base_num,
        NULL, NULL
    FROM fhv_trips
    UNION ALL
    SELECT 'high_volume', tlc_driver_license_num, license_plate, pickup_datetime, trip_time, NULL,
        route_id, NULL
    FROM hv_trips
)"""

_TRIPS_WITH_DRIVER = f"""(
    SELECT *, date_trunc('month', pickup_time)::DATE AS month
    FROM {SECTOR_TRIPS} WHERE driver IS NOT NULL AND pickup_time IS NOT NULL
)"""

_APP_TRIPS = """(
    SELECT *, pickup_datetime AS pickup, pickup_datetime + to_seconds(trip_time) AS dropoff
    FROM hv_trips WHERE pickup_datetime IS NOT NULL AND trip_time BETWEEN 0 AND 21599
)"""

DAILY_SECTOR_INDICATORS = f"""
    SELECT *, sum(trips) OVER (
        PARTITION BY sector ORDER BY trip_day RANGE INTERVAL 6 DAYS PRECEDING
    ) / 7 AS week_mean_trips
    FROM (
        SELECT sector, pickup_time::DATE AS trip_day, count(*) AS trips,
            count(DISTINCT driver) AS drivers, count(DISTINCT vehicle) AS vehicles
        FROM {_TRIPS_WITH_DRIVER} GROUP BY ALL
    )
"""

DRIVER_SECTOR_OVERLAP = f"""
    SELECT month AS metric_month, sectors, count(*) AS drivers, sum(trips)::BIGINT AS trips
    FROM (
        SELECT month, driver, string_agg(DISTINCT sector, '+' ORDER BY sector) AS sectors,
            count(*) AS trips
        FROM {_TRIPS_WITH_DRIVER} GROUP BY ALL
    )
    GROUP BY ALL
"""

DRIVER_RETENTION_COHORTS = f"""
    WITH cohorts AS (
        SELECT sector, driver, min(month) AS cohort_month,
            count(*) OVER (PARTITION BY sector, min(month)) AS cohort_size
        FROM {_TRIPS_WITH_DRIVER} GROUP BY sector, driver
    )
    SELECT sector, cohort_month, month AS active_month, count(DISTINCT driver) AS drivers,
        cohort_size, drivers / cohort_size AS retention
    FROM {_TRIPS_WITH_DRIVER} JOIN cohorts USING (sector, driver)
    GROUP BY sector, cohort_month, month, cohort_size
"""

HV_DRIVER_SHIFTS = f"""
    WITH placed AS MATERIALIZED (
        SELECT *, date_trunc('month', pickup)::DATE AS metric_month,
            row_number() OVER (ORDER BY pickup, trip_time, route_id IS NOT NULL) AS place
        FROM {_APP_TRIPS} WHERE tlc_driver_license_num IS NOT NULL AND license_plate IS NOT NULL
    ), marked AS (
        SELECT *, coalesce(dropoff - lag(pickup) OVER (
            PARTITION BY metric_month, tlc_driver_license_num, license_plate ORDER BY place
        ) >= INTERVAL 4 HOURS, true) AS opens
        FROM placed
    )
    SELECT metric_month, tlc_driver_license_num, license_plate, shift_no,
        min(pickup) AS shift_start_time, arg_max(dropoff, place) AS shift_end_time,
        count(*) AS trips, count(route_id) AS shared_trips, sum(trip_time)::BIGINT AS trip_seconds
    FROM (
        SELECT *, sum(opens::INT) OVER (
            PARTITION BY metric_month, tlc_driver_license_num, license_plate ORDER BY place
        )::INT AS shift_no
        FROM marked
    )
    GROUP BY ALL
"""

DRIVEN_VS_CLOCK_HOURS = f"""
    WITH trips AS (
        SELECT *, datetimeid // 10000 AS key_month FROM {_APP_TRIPS}
        WHERE tlc_driver_license_num IS NOT NULL AND datetimeid IS NOT NULL
    ), stretches AS (
        SELECT *, sum(step) OVER career AS aboard,
            {seconds("time", "lead(time) OVER career")} AS length
        FROM (SELECT *, unnest([pickup, dropoff]) AS time, unnest([1, -1]) AS step FROM trips)
        WINDOW career AS (PARTITION BY key_month, tlc_driver_license_num ORDER BY time)
    )
    SELECT key_month, tlc_driver_license_num, count(DISTINCT datetimeid) AS clock_hours,
        sum(trip_time) FILTER (step = 1) / 3600 AS trip_hours,
        sum(CASE WHEN aboard > 0 THEN length ELSE 0 END) / 3600 AS occupied_hours,
        occupied_hours / clock_hours AS occupancy
    FROM stretches GROUP BY key_month, tlc_driver_license_num
"""

SHARED_ROUTE_OCCUPANCY = f"""
    WITH trips AS (
        SELECT route_id, pickup, max(dropoff) AS dropoff
        FROM {_APP_TRIPS} WHERE route_id <> '' AND trip_time > 0 GROUP BY ALL
    )
    SELECT route_id, count(*) FILTER (step = 1) AS trips, min(pickup) AS route_start,
        max(dropoff) AS route_end, max(aboard)::BIGINT AS peak_trips
    FROM (
        SELECT *, sum(step) OVER (PARTITION BY route_id ORDER BY time) AS aboard
        FROM (SELECT *, unnest([pickup, dropoff]) AS time, unnest([1, -1]) AS step FROM trips)
    )
    GROUP BY route_id
"""

PLATE_FORWARD_FILL = """
    WITH trips AS (
        FROM hv_trips WHERE tlc_driver_license_num IS NOT NULL AND pickup_datetime IS NOT NULL
    ), seen AS (
        SELECT tlc_driver_license_num AS driver, pickup_datetime AS plate_seen_at,
            max(license_plate) AS filled_plate
        FROM trips WHERE license_plate IS NOT NULL GROUP BY ALL
    )
    SELECT tlc_driver_license_num, pickup_datetime, filled_plate, plate_seen_at
    FROM (FROM trips WHERE license_plate IS NULL)
    ASOF LEFT JOIN seen ON tlc_driver_license_num = driver AND pickup_datetime >= plate_seen_at
"""

APP_TRIPS_IN_TAXI_SHIFTS = f"""
    SELECT first_trip_id, hack, shift_start_time, shift_end_time, count(*) AS app_trips,
        min(pickup_datetime) AS first_app_pickup
    FROM {SHIFTS} JOIN hv_trips ON tlc_driver_license_num = hack
        AND pickup_datetime BETWEEN shift_start_time AND shift_end_time
    WHERE hack NOT IN ('00000000', '')
    GROUP BY ALL
"""

LEASE_POOLS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT hack, med FROM med_trips
        WHERE hack NOT IN ('00000000', '') AND med NOT IN ('Y0000000X', '')
    ), neighbours AS (
        SELECT DISTINCT one.med, other.med AS next
        FROM links AS one JOIN links AS other USING (hack)
    ), reached AS (
        SELECT med, min(hack) AS hack FROM links GROUP BY med
        UNION
        SELECT next, hack FROM reached JOIN neighbours USING (med)
    ), members AS (
        FROM links JOIN (SELECT med, min(hack) AS pool_id FROM reached GROUP BY med) USING (med)
    )
    SELECT DISTINCT hack, pool_id, count(DISTINCT hack) OVER pool AS pool_drivers,
        count(DISTINCT med) OVER pool AS pool_vehicles
    FROM members WINDOW pool AS (PARTITION BY pool_id)
"""
