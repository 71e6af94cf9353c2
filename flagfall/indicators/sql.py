"""Reference implementations of the indicator queries in DuckDB SQL, used by the tests."""

IS_REPORTED = "lic_class NOT IN ('PR', 'VN', 'GR')"
TRIP_MINUTES = "date_diff('minute', pickup_datetime, dropoff_datetime)"
IN_APRIL_LOOKBACK = "datetimeid // 10000 IN (202401, 202402, 202403, 202404)"

CLASSIFIED_TRIPS = f"""(
    SELECT fhv_trips.*, {TRIP_MINUTES} AS trip_minutes,
        CASE lic_class
            WHEN 'APP' THEN 'FHV - High Volume'
            WHEN 'BK' THEN 'FHV - Black Car'
            WHEN 'LV' THEN 'FHV - Livery'
            WHEN 'LX' THEN 'FHV - Lux Limo'
            ELSE lic_class
        END AS license_class
    FROM fhv_trips JOIN bases ON dispatching_base_num = lic_no
    WHERE tlc_drivers_license_number IS NOT NULL AND trip_minutes < 360 AND {IS_REPORTED}
)"""

COUNTED_TRIPS = f"""(
    SELECT *, datetimeid // 100 AS key_day,
        printf('%04d-%02d', datetimeid // 1000000, datetimeid // 10000 % 100) AS month_year
    FROM (
        SELECT 'fhv' AS source, license_class, datetimeid, tlc_drivers_license_number AS driver,
            license_plate AS vehicle, pickup_datetime AS pickup, trip_minutes * 60 AS seconds,
            NULL::INT AS shared, received_date
        FROM {CLASSIFIED_TRIPS}
        UNION ALL
        SELECT 'hv', 'FHV - High Volume', datetimeid, tlc_driver_license_num, license_plate,
            pickup_datetime, trip_time, (route_id IS NOT NULL)::INT, received_date
        FROM hv_trips WHERE tlc_driver_license_num IS NOT NULL AND trip_time < 21600
    )
    WHERE datetimeid IS NOT NULL
)"""


def ratio_in_tenths_sql(dividend: str, divisor: str) -> str:
    """Build SQL for a ratio rounded half away from zero to one decimal, in integer arithmetic."""
    rounded_tenths = f"(abs({dividend}) * 20 + {divisor}) // nullif(2 * {divisor}, 0)"
    return f"((sign({dividend}) * ({rounded_tenths}))::BIGINT * 0.1)::DECIMAL(10, 1)"


def _count_distinct_pairs_sql(entity: str, period: str) -> str:
    return f"(count(DISTINCT ({entity}, {period})) FILTER ({entity} IS NOT NULL))"


def report_rows_sql(
    trips: str, farebox_cents: str = "NULL", card_share: str = "NULL"
) -> str:
    """Build SQL for ``source`` and the report columns from rows like :data:`COUNTED_TRIPS`."""
    days_in_month = "day(last_day(min(pickup)))"
    vehicle_days = _count_distinct_pairs_sql("vehicle", "key_day")
    driver_days = _count_distinct_pairs_sql("driver", "key_day")
    vehicle_hours = _count_distinct_pairs_sql("vehicle", "datetimeid")
    driver_hours = _count_distinct_pairs_sql("driver", "datetimeid")
    return f"""(
        SELECT source, month_year, license_class,
            (count(*) // {days_in_month})::INT AS trips_per_day,
            ({farebox_cents} // (100 * {days_in_month}))::INT AS farebox_per_day,
            count(DISTINCT driver)::INT AS unique_drivers,
            count(DISTINCT vehicle)::INT AS unique_vehicles,
            ({vehicle_days} // {days_in_month})::INT AS vehicles_per_day,
            {ratio_in_tenths_sql(vehicle_days, "unique_vehicles")} AS avg_days_vehicles_on_road,
            {ratio_in_tenths_sql(vehicle_hours, vehicle_days)} AS avg_hours_per_day_per_vehicle,
            {ratio_in_tenths_sql(driver_days, "unique_drivers")} AS avg_days_drivers_on_road,
            {ratio_in_tenths_sql(driver_hours, driver_days)} AS avg_hours_per_day_per_driver,
            CASE source
                WHEN 'fhv' THEN (sum(seconds) // (60 * count(*)))::DECIMAL(10, 1)
                ELSE {ratio_in_tenths_sql("sum(seconds)", "(60 * count(*))")}
            END AS avg_minutes_per_trip,
            {card_share}::DECIMAL(10, 1) AS percent_of_trips_paid_with_credit_card,
            (sum(shared) // {days_in_month})::INT AS trips_per_day_shared
        FROM {trips}
        GROUP BY source, month_year, license_class
    )"""


def for_hire_indicators_sql(predicate: str) -> str:
    """Apply :func:`report_rows_sql` to the counted for-hire trips that match ``predicate``."""
    return report_rows_sql(
        f"(FROM {COUNTED_TRIPS} WHERE datetimeid >= 1000000000 AND {predicate})"
    )


FHV_MONTHLY_INDICATORS = "SELECT * EXCLUDE (source) FROM " + for_hire_indicators_sql(
    "source = 'fhv'"
)

HV_MONTHLY_INDICATORS = "SELECT * EXCLUDE (source) FROM " + for_hire_indicators_sql(
    "source = 'hv'"
)

FHV_TRIPS_CLASSIFIED = f"""
    SELECT datetimeid, dispatching_base_num, tlc_drivers_license_number, license_plate,
        pickup_datetime, license_class, trip_minutes
    FROM {CLASSIFIED_TRIPS} WHERE datetimeid >= 2024010100 AND datetimeid < 2024050100
"""

INDICATOR_KEY_CONFLICTS = f"""
    SELECT month_year, license_class, source, count(*) AS trips,
        count(DISTINCT driver) AS unique_drivers, count(DISTINCT vehicle) AS unique_vehicles
    FROM {COUNTED_TRIPS}
    WHERE datetimeid // 10000 IN (202312, 202401, 202402, 202403)
    GROUP BY month_year, license_class, source
    QUALIFY count(*) OVER (PARTITION BY month_year, license_class) > 1
"""

INDICATOR_MERGE_PREVIEW = f"""
    WITH fresh AS (
        SELECT *, count(*) OVER (PARTITION BY month_year, license_class) AS feeds
        FROM {for_hire_indicators_sql(IN_APRIL_LOOKBACK)}
    )
    SELECT DISTINCT month_year, license_class,
        CASE
            WHEN feeds > 1 THEN 'conflict'
            WHEN feeds IS NULL THEN 'keep'
            WHEN stored.month_year IS NULL THEN 'insert'
            ELSE 'update'
        END AS action,
        stored.unique_drivers AS old_unique_drivers,
        CASE WHEN feeds = 1 THEN fresh.unique_drivers END AS new_unique_drivers,
        stored.unique_vehicles AS old_unique_vehicles,
        CASE WHEN feeds = 1 THEN fresh.unique_vehicles END AS new_unique_vehicles
    FROM indicator_history AS stored FULL JOIN fresh USING (month_year, license_class)
"""

INDICATOR_LOOKBACK_SHORTFALL = f"""
    SELECT month_year, license_class, source, count(*) AS trips, count(DISTINCT driver) AS drivers,
        count(DISTINCT vehicle) AS vehicles,
        trips - count(*) FILTER (in_time) AS missed_trips,
        drivers - count(DISTINCT driver) FILTER (in_time) AS missed_drivers,
        vehicles - count(DISTINCT vehicle) FILTER (in_time) AS missed_vehicles
    FROM (
        SELECT *, 12 * year(received_date) + month(received_date)
            <= 12 * (datetimeid // 1000000) + datetimeid // 10000 % 100 + 3 AS in_time
        FROM {COUNTED_TRIPS} WHERE datetimeid >= 1000000000
    )
    GROUP BY month_year, license_class, source
"""

INDICATOR_SUBTOTALS = f"""
    SELECT ['month_class', 'month', 'class', 'total'][grouping(month, class) + 1] AS grain,
        coalesce(month, 'ALL') AS month_year, coalesce(class, 'ALL') AS license_class,
        count(*) AS trips, count(DISTINCT driver) AS unique_drivers,
        count(DISTINCT vehicle) AS unique_vehicles, {_count_distinct_pairs_sql("driver", "key_day")} AS driver_days
    FROM (SELECT * RENAME (month_year AS month, license_class AS class) FROM {COUNTED_TRIPS})
    WHERE {IN_APRIL_LOOKBACK}
    GROUP BY CUBE (month, class)
    HAVING trips > 0
"""

INDICATOR_TRENDS = """
    WITH dated AS (
        SELECT *, trips_per_day::DOUBLE AS trips, unique_drivers::DOUBLE AS drivers,
            TRY_CAST(month_year || '-01' AS DATE) AS month
        FROM indicator_history
        WHERE regexp_full_match(month_year, '[0-9]{4}-[0-9]{2}') AND month IS NOT NULL
    )
    SELECT now.month_year, now.license_class, now.trips_per_day, now.unique_drivers,
        (now.trips - m.trips) / nullif(m.trips, 0) AS trips_mom,
        (now.drivers - m.drivers) / nullif(m.drivers, 0) AS drivers_mom,
        (now.trips - y.trips) / nullif(y.trips, 0) AS trips_yoy,
        (now.drivers - y.drivers) / nullif(y.drivers, 0) AS drivers_yoy
    FROM dated AS now
    LEFT JOIN dated AS m
        ON m.license_class = now.license_class AND m.month = now.month - INTERVAL 1 MONTH
    LEFT JOIN dated AS y
        ON y.license_class = now.license_class AND y.month = now.month - INTERVAL 1 YEAR
"""

BASE_MARKET_SHARE = f"""
    SELECT key_month, license_class,
        row_number() OVER (market ORDER BY trips DESC, lic_no)::INT AS place,
        lic_no, trips, drivers, trips / sum(trips) OVER market AS share
    FROM (
        SELECT datetimeid // 10000 AS key_month, license_class, dispatching_base_num AS lic_no,
            count(*) AS trips, count(DISTINCT tlc_drivers_license_number) AS drivers
        FROM {CLASSIFIED_TRIPS} WHERE datetimeid IS NOT NULL GROUP BY ALL
    )
    WINDOW market AS (PARTITION BY key_month, license_class)
    QUALIFY place <= 10
"""

SHARED_TRIP_RATES = f"""
    SELECT key_day, count(*) AS trips, sum(shared)::BIGINT AS shared_trips,
        avg(shared) AS shared_fraction, count(DISTINCT driver) AS drivers,
        count(DISTINCT driver) FILTER (shared = 1) AS sharing_drivers
    FROM {COUNTED_TRIPS} WHERE source = 'hv' GROUP BY key_day
"""
