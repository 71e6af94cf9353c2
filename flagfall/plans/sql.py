"""DuckDB reference queries for the expected output tables of the predefined jobs, used in tests."""

from flagfall.activity.sql import SECTOR_TRIPS
from flagfall.indicators.sql import (
    COUNTED_TRIPS,
    IN_APRIL_LOOKBACK,
    for_hire_indicators_sql,
    report_rows_sql,
    ratio_in_tenths_sql,
)
from flagfall.shifts.sql import (
    BOTH_FLEETS,
    FILE_DAY,
    IS_USABLE,
    SHIFT_METRICS,
    cents_sql,
    shift_table_sql,
)

SHIFT_BACKUP_REPLACE = f"""
    SELECT metric_month, count(*) AS shifts, coalesce(sum(trips_per_shift), 0)::BIGINT AS trips,
        coalesce(sum(fare_per_shift), 0) AS fare
    FROM ({shift_table_sql(where="metric_month = '2024-02-01' OR file_name NOT LIKE '%resend%'")})
    GROUP BY ALL
"""

SHIFT_LOAD_AUDIT = f"""
    SELECT unnest([1, 2, 3]) AS load_no,
        unnest([DATE '2024-01-01', DATE '2024-02-01', DATE '2024-01-01']) AS metric_month,
        unnest(['loaded', 'loaded', if(january > 0, 'refused', 'loaded')]) AS status,
        unnest([january, february, january]) AS records_staged,
        unnest([0, january, january + february]) AS records_before_update,
        unnest([january, january + february, january + february]) AS records_after_update
    FROM (
        SELECT count(*) FILTER (metric_month = '2024-01-01') AS january,
            count(*) FILTER (metric_month = '2024-02-01') AS february
        FROM ({SHIFT_METRICS})
    )
"""

DAILY_TRIP_EXPORT = f"""
    SELECT fleet, pudt::DATE AS trip_day, count(*) AS trips, min(pudt) AS first_pickup,
        max(pudt) AS last_pickup
    FROM {BOTH_FLEETS} WHERE pudt IS NOT NULL GROUP BY ALL
"""

TAXI_TRIP_QUARANTINE = f"""
    SELECT fleet, trip_id, file_name,
        CASE
            WHEN {FILE_DAY} IS NULL THEN 'stray_file'
            WHEN trip_time_secs IS NULL THEN 'no_duration'
            WHEN trip_time_secs > 21600 THEN 'too_long'
            WHEN pudt IS NULL THEN 'no_pickup'
            ELSE 'wrong_month'
        END AS reason
    FROM {BOTH_FLEETS} WHERE ({IS_USABLE}) IS NOT TRUE
"""

DUPLICATE_TAXI_TRIPS = """
    SELECT trip_id, file_name, min(trip_id) OVER trip AS kept_trip_id, count(*) OVER trip AS copies
    FROM med_trips WHERE pudt IS NOT NULL
    WINDOW trip AS (PARTITION BY hack, med, pudt, dodt, trip_time_secs)
    QUALIFY trip_id <> kept_trip_id
"""

ALL_SECTOR_TRIPS = f"SELECT * FROM {SECTOR_TRIPS} WHERE pickup_time IS NOT NULL"

RESUBMISSION_UPSERT = """
    SELECT dispatching_base_num, tlc_drivers_license_number, pickup_datetime, dropoff_datetime,
        license_plate, datetimeid, received_date, count(*) OVER trip AS versions
    FROM fhv_trips
    WHERE dispatching_base_num IS NOT NULL AND tlc_drivers_license_number IS NOT NULL
        AND pickup_datetime IS NOT NULL
    WINDOW trip AS (PARTITION BY dispatching_base_num, tlc_drivers_license_number, pickup_datetime)
    QUALIFY row_number() OVER (
        trip ORDER BY received_date DESC, dropoff_datetime DESC NULLS LAST,
            license_plate DESC NULLS LAST, datetimeid DESC NULLS LAST
    ) = 1
"""


def refreshed_history_sql(lookback_filter: str) -> str:
    """Build the query for the report table after a refresh from trips matching the filter."""
    return f"""
        WITH computed AS {for_hire_indicators_sql(lookback_filter)},
        fresh AS (
            SELECT * EXCLUDE (source) FROM computed
            WHERE (SELECT count(*) = count(DISTINCT (month_year, license_class)) FROM computed)
        )
        SELECT fresh.* REPLACE (
            stored.percent_of_trips_paid_with_credit_card AS percent_of_trips_paid_with_credit_card
        )
        FROM fresh LEFT JOIN indicator_history AS stored USING (month_year, license_class)
        UNION ALL
        SELECT * FROM indicator_history ANTI JOIN fresh USING (month_year, license_class)
    """


INDICATOR_REFRESH = refreshed_history_sql(IN_APRIL_LOOKBACK)


def _weekly_run_sql(run_date: str, first_month: int) -> str:
    lookback_filter = f"datetimeid // 10000 BETWEEN {first_month} AND {first_month + 3}"
    return f"""
        SELECT *, DATE '{run_date}' AS last_run
        FROM {for_hire_indicators_sql(f"received_date <= '{run_date}' AND {lookback_filter}")}
        QUALIFY count(*) OVER () = count(DISTINCT (month_year, license_class)) OVER ()
    """


INDICATOR_WEEKLY_REPLAY = f"""
    SELECT month_year, license_class, last_run, trips_per_day, unique_drivers, unique_vehicles
    FROM (
        {_weekly_run_sql("2024-04-22", 202401)} UNION ALL {_weekly_run_sql("2024-04-29", 202401)}
        UNION ALL {_weekly_run_sql("2024-05-06", 202402)} UNION ALL {_weekly_run_sql("2024-05-13", 202402)}
    )
    QUALIFY last_run = max(last_run) OVER (PARTITION BY month_year, license_class)
"""

INDICATOR_REPORT_EXPORT = """
    SELECT row_number() OVER (ORDER BY month_year, license_class) AS row_no, *
    FROM indicator_history
"""

_COUNTED_TAXI_TRIPS = f"""(
    SELECT fleet AS source, strftime(pudt, '%Y-%m') AS month_year,
        CASE fleet WHEN 'med' THEN 'Yellow' ELSE 'Green' END AS license_class,
        hack AS driver, vehicle, pudt AS pickup, pudt::DATE AS key_day,
        date_trunc('hour', pudt) AS datetimeid, trip_time_secs AS seconds, NULL::INT AS shared,
        {cents_sql("fare")} AS fare_cents, lower(trim(payment_type, ' ')) = 'card' AS by_card
    FROM {BOTH_FLEETS} WHERE hack IS NOT NULL AND {IS_USABLE}
)"""

TAXI_MONTHLY_INDICATORS = "SELECT * EXCLUDE (source) FROM " + report_rows_sql(
    _COUNTED_TAXI_TRIPS,
    farebox_cents="sum(fare_cents)",
    card_share=ratio_in_tenths_sql("100 * count(*) FILTER (by_card)", "count(*)"),
)

INDUSTRY_INDICATOR_REPORT = (
    f"({INDICATOR_REFRESH}) UNION ALL ({TAXI_MONTHLY_INDICATORS})"
)

DRIVER_DAY_ACTIVITY = f"""
    SELECT source, license_class, driver, key_day, count(*) AS trips,
        count(DISTINCT datetimeid)::INT AS active_hours, count(DISTINCT vehicle) AS plates,
        min(pickup) AS first_pickup
    FROM {COUNTED_TRIPS} GROUP BY ALL
"""
