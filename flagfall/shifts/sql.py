"""Reference DuckDB SQL for testing the shift queries, using windows over each key's full data."""

FILE_DAY = r"""
    TRY_CAST(regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet$', 1) AS DATE)
"""

IS_USABLE = f"""
    trip_time_secs <= 21600 AND date_trunc('month', pudt) = date_trunc('month', {FILE_DAY})
"""

BOTH_FLEETS = """(
    SELECT 'med' AS fleet, med AS vehicle, * EXCLUDE (med) FROM med_trips
    UNION ALL
    SELECT 'shl', shl, * EXCLUDE (shl) FROM shl_trips
)"""


def sum_amount_sql(amount: str) -> str:
    """Return SQL that sums an amount, treating null and NaN as 0."""
    return f"sum(CASE WHEN NOT isnan({amount}) THEN {amount} ELSE 0 END)"


def cents_sql(amount: str) -> str:
    """Return SQL that converts an amount to integer cents, or 0 if it is null or non-finite."""
    return f"round(if(isfinite({amount}), {amount}, 0)::DECIMAL(30, 8) * 100)::BIGINT"


def seconds(start: str, end: str) -> str:
    """Return SQL for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def sessionized_trips_sql(
    vehicle_col: str = "med",
    where: str = "true",
    *,
    idle: bool = False,
    period: str = "metric_month",
) -> str:
    """Return SQL for a fleet's usable trips with ``gap`` in seconds, ``opens`` and ``shift_id``."""
    gap = seconds(
        *(("lag(dodt) OVER pair", "pudt") if idle else ("lag(pudt) OVER pair", "dodt"))
    )
    return f"""(
        SELECT *, sum(opens::INT) OVER (
            PARTITION BY {period} ORDER BY hack NULLS LAST, {vehicle_col} NULLS LAST, pudt, trip_id
        )::INT AS shift_id
        FROM (
            SELECT *,
                CASE WHEN hack IS NOT NULL AND {vehicle_col} IS NOT NULL THEN {gap} END AS gap,
                coalesce(gap >= 4 * 3600, true) AS opens
            FROM (
                SELECT *, date_trunc('month', pudt)::DATE AS metric_month
                FROM {vehicle_col}_trips WHERE {IS_USABLE}
            )
            WHERE {where}
            WINDOW pair AS (PARTITION BY {period}, hack, {vehicle_col} ORDER BY pudt, trip_id)
        )
    )"""


_LAST_DROPOFF = "last(dodt ORDER BY pudt, trip_id) FILTER (dodt IS NOT NULL)"


def _hours(seconds_expression: str) -> str:
    return f"round_even({seconds_expression}::DOUBLE / 3600 * 100, 0) / 100"


def shift_table_sql(vehicle_col: str = "med", where: str = "true") -> str:
    """Return SQL that builds a fleet's shift table from the trips matching ``where``."""
    when_identified = f"CASE WHEN hack IS NOT NULL AND {vehicle_col} IS NOT NULL THEN"
    return f"""
        SELECT hack, {vehicle_col}, shift_id,
            min(pudt) AS shift_start_time,
            {when_identified} {_LAST_DROPOFF} END AS shift_end_time,
            {when_identified} count(*)::INT END AS trips_per_shift,
            {_hours(seconds("shift_start_time", "shift_end_time"))} AS total_hours_per_shift,
            {when_identified} {_hours("sum(trip_time_secs)")} END AS trip_hours_per_shift,
            round(total_hours_per_shift - trip_hours_per_shift, 2) AS cruise_hours_per_shift,
            {when_identified} {sum_amount_sql("distance")} END AS distance_per_shift,
            {when_identified} {sum_amount_sql("fare")} END AS fare_per_shift,
            {when_identified} {sum_amount_sql("tip")} END AS tip_per_shift,
            {when_identified} {sum_amount_sql("improvesurch")} END AS surcharge_per_shift,
            {when_identified} {sum_amount_sql("total_amount")} END AS total_amount_per_shift,
            CASE WHEN hour(shift_start_time) < 12 THEN 'AM' ELSE 'PM' END AS shift_type,
            dayname(shift_start_time) AS metric_weekday,
            metric_month
        FROM {sessionized_trips_sql(vehicle_col, where)}
        GROUP BY metric_month, shift_id, hack, {vehicle_col}
    """


def driver_shifts_sql(
    vehicle_col: str = "med", *, idle: bool = False, period: str = "metric_month"
) -> str:
    """Return SQL for a fleet's unrounded shift metrics, excluding null drivers and vehicles."""
    return f"""(
        SELECT hack, {vehicle_col},
            first(trip_id ORDER BY pudt, trip_id) AS first_trip_id,
            min(pudt) AS shift_start_time,
            {_LAST_DROPOFF} AS shift_end_time,
            {seconds("shift_start_time", "shift_end_time")} / 3600 AS hours,
            CASE WHEN hour(shift_start_time) < 12 THEN 'AM' ELSE 'PM' END AS shift_type,
            min(metric_month) AS start_month,
            list(metric_month) AS trip_months,
            count(*) AS trips,
            sum(trip_time_secs) AS trip_seconds,
            sum({cents_sql("trip.fare")} + {cents_sql("tip")}) AS earnings_cents,
            {sum_amount_sql("trip.fare")} AS fare
        FROM {sessionized_trips_sql(vehicle_col, idle=idle, period=period)} AS trip
        WHERE hack IS NOT NULL AND {vehicle_col} IS NOT NULL
        GROUP BY {period}, shift_id, hack, {vehicle_col}
    )"""


SHIFTS = driver_shifts_sql()

IDLE_GAPS = f"""(
    SELECT fleet, {seconds("lag(dodt) OVER pair", "pudt")} AS gap
    FROM {BOTH_FLEETS}
    WHERE hack IS NOT NULL AND vehicle IS NOT NULL AND {IS_USABLE}
    WINDOW pair AS (PARTITION BY fleet, hack, vehicle ORDER BY pudt, trip_id)
    QUALIFY gap IS NOT NULL
)"""

SHIFT_METRICS = shift_table_sql()

_ASSIGNMENT_COLUMNS = """
    hack, med, pudt, dodt, gap / 3600 AS break_from_last,
    CASE WHEN opens THEN 'shift_start' END AS shift_status, shift_id
"""

TRIP_SHIFT_ASSIGNMENT = f"SELECT trip_id, metric_month, {_ASSIGNMENT_COLUMNS} FROM {sessionized_trips_sql()}"

SHIFT_TRIP_PREVIEW = f"""
    SELECT
        row_number() OVER (ORDER BY hack NULLS LAST, med NULLS LAST, pudt, trip_id)::INT AS row_no,
        {_ASSIGNMENT_COLUMNS}
    FROM {sessionized_trips_sql(where="metric_month = '2024-01-01'")}
    QUALIFY row_no <= 50000
"""

TRIPS_WITH_SHIFT_TOTALS = f"""
    SELECT trip_id, opens AS opens_shift, shift_start_time, shift_end_time, trips_per_shift,
        fare_per_shift, total_hours_per_shift, trip_hours_per_shift, cruise_hours_per_shift
    FROM {sessionized_trips_sql()} JOIN ({SHIFT_METRICS}) USING (metric_month, shift_id, hack, med)
"""

IDLE_GAP_SHIFTS = f"""
    SELECT first_trip_id, hack, med, shift_start_time, shift_end_time, trips,
        hours AS total_hours, fare
    FROM {driver_shifts_sql(idle=True)}
"""

CROSS_MONTH_SHIFTS = f"""
    SELECT first_trip_id, hack, med, shift_start_time, shift_end_time,
        len(list_distinct(trip_months))::INT AS months,
        trips,
        len([m FOR m IN trip_months IF m = start_month]) AS trips_in_first_month,
        fare
    FROM {driver_shifts_sql(period="hack")}
    WHERE months > 1
"""

REST_THRESHOLD_SWEEP = f"""
    WITH settings AS (
        SELECT gap_rule, unnest(range(1, 9))::INT AS rest_hours
        FROM (SELECT unnest(['span', 'idle']) AS gap_rule)
    ), gaps AS (
        SELECT date_trunc('month', pudt) AS month, hack, med, pudt, trip_id,
            {seconds("lag(pudt) OVER pair", "dodt")} AS span,
            {seconds("lag(dodt) OVER pair", "pudt")} AS idle
        FROM med_trips
        WHERE hack IS NOT NULL AND med IS NOT NULL AND {IS_USABLE}
        WINDOW pair AS (PARTITION BY date_trunc('month', pudt), hack, med ORDER BY pudt, trip_id)
    ), numbered AS (
        SELECT gap_rule, rest_hours, sum(coalesce(gap >= rest_hours * 3600, true)::INT) OVER (
            PARTITION BY gap_rule, rest_hours ORDER BY month, hack, med, pudt, trip_id
        ) AS shift_no
        FROM (SELECT *, unnest(['span', 'idle']) AS gap_rule, unnest([span, idle]) AS gap FROM gaps)
        JOIN settings USING (gap_rule)
    )
    SELECT gap_rule, rest_hours, count(trips) AS shifts,
        count(*) FILTER (trips = 1) AS single_trip_shifts, avg(trips) AS trips_per_shift
    FROM settings
    LEFT JOIN (SELECT *, count(*) AS trips FROM numbered GROUP BY ALL) USING (gap_rule, rest_hours)
    GROUP BY ALL
"""

BREAK_LENGTH_HISTOGRAM = f"""
    SELECT *, sum(breaks) OVER (PARTITION BY fleet ORDER BY bucket)
        / sum(breaks) OVER (PARTITION BY fleet) AS cumulative_fraction
    FROM (
        SELECT fleet, least(96, greatest(-1, floor(gap / 900)))::INT AS bucket, count(*) AS breaks
        FROM {IDLE_GAPS} GROUP BY ALL
    )
"""

_SURVEY_MEANS = """
    (60 * sum(minutes_to_first_trip) FILTER (minutes_to_first_trip >= 0))
        // count(*) FILTER (minutes_to_first_trip >= 0) AS lead,
    (60 * sum(minutes_to_home) FILTER (minutes_to_home >= 0))
        // count(*) FILTER (minutes_to_home >= 0) AS tail
"""

SURVEY_PADDED_SHIFTS = f"""
    WITH own AS (SELECT hack, {_SURVEY_MEANS} FROM driver_surveys GROUP BY hack),
    everybody AS (SELECT {_SURVEY_MEANS} FROM driver_surveys)
    SELECT first_trip_id, hack, lead_seconds, tail_seconds,
        shift_start_time - to_seconds(lead_seconds) AS padded_start,
        shift_end_time + to_seconds(tail_seconds) AS padded_end
    FROM (
        SELECT *,
            coalesce(own.lead, (SELECT lead FROM everybody), 0)::BIGINT AS lead_seconds,
            coalesce(own.tail, (SELECT tail FROM everybody), 0)::BIGINT AS tail_seconds
        FROM {SHIFTS} LEFT JOIN own USING (hack)
    )
"""

_PROFILE_AGGREGATES = """
    count(*) AS shifts, avg(trips) FILTER (hours > 0) AS mean_trips,
    avg(hours) FILTER (hours > 0) AS mean_hours,
    1 - avg(trip_seconds) FILTER (hours > 0) / (mean_hours * 3600) AS cruise_fraction,
    avg(fare) FILTER (hours > 0) / mean_hours AS fare_per_hour
"""

MONTHLY_SHIFT_SUMMARY = f"""
    SELECT fleet, start_month AS metric_month, count(DISTINCT hack) AS drivers,
        count(DISTINCT med) AS vehicles, {_PROFILE_AGGREGATES}
    FROM (
        SELECT 'med' AS fleet, * FROM {SHIFTS} UNION ALL SELECT 'shl', * FROM {driver_shifts_sql("shl")}
    )
    GROUP BY fleet, start_month
"""

SHIFT_WEEKDAY_PROFILE = f"""
    SELECT coalesce(weekday, 'ALL') AS metric_weekday, coalesce(half, 'ALL') AS shift_type,
        {_PROFILE_AGGREGATES}
    FROM (SELECT *, dayname(shift_start_time) AS weekday, shift_type AS half FROM {SHIFTS})
    WHERE hours > 0
    GROUP BY CUBE (weekday, half)
    HAVING shifts > 0
"""

SHIFT_LENGTH_PERCENTILES = f"""
    SELECT metric_month, shift_type, shifts,
        lengths[(shifts * 10 + 99) // 100] AS p10, lengths[(shifts * 50 + 99) // 100] AS p50,
        lengths[(shifts * 90 + 99) // 100] AS p90, lengths[(shifts * 99 + 99) // 100] AS p99,
        usual_fraction
    FROM (
        SELECT start_month AS metric_month, shift_type, count(*) AS shifts,
            list(hours ORDER BY hours) AS lengths,
            avg((hours BETWEEN 7 AND 12)::INT) AS usual_fraction
        FROM {SHIFTS} WHERE hours IS NOT NULL GROUP BY ALL
    )
"""

DRIVER_MONTHLY_EARNINGS = f"""
    SELECT *, earnings_cents / nullif(shift_hours, 0) AS cents_per_hour,
        rank() OVER (PARTITION BY metric_month ORDER BY earnings_cents DESC) AS earnings_rank
    FROM (
        SELECT start_month AS metric_month, hack, count(*) AS shifts,
            count(DISTINCT med) AS vehicles, sum(greatest(hours, 0)) AS shift_hours,
            sum(earnings_cents)::BIGINT AS earnings_cents
        FROM {SHIFTS} GROUP BY ALL
    )
"""

DRIVER_ROLLING_HOURS = f"""
    WITH days AS (
        SELECT hack, shift_start_time::DATE AS work_day, sum(greatest(hours, 0)) AS day_hours
        FROM {SHIFTS} GROUP BY ALL
    )
    SELECT hack, work_day, day_hours,
        sum(day_hours) OVER (
            PARTITION BY hack ORDER BY work_day RANGE INTERVAL 6 DAYS PRECEDING
        ) AS week_hours,
        row_number() OVER (PARTITION BY hack, streak ORDER BY work_day)::INT AS streak_days
    FROM (
        SELECT *, work_day - row_number() OVER (PARTITION BY hack ORDER BY work_day)::INT AS streak
        FROM days
    )
"""

VEHICLE_HANDOVERS = f"""
    SELECT first_trip_id, med, lag(hack) OVER cab AS from_hack, hack AS to_hack,
        lag(shift_end_time) OVER cab AS left_at, shift_start_time AS taken_at,
        {seconds("left_at", "taken_at")} / 60 AS idle_minutes
    FROM {SHIFTS}
    WINDOW cab AS (PARTITION BY med ORDER BY shift_start_time, first_trip_id)
    QUALIFY from_hack <> to_hack
"""

VEHICLE_DOUBLE_SHIFTING = f"""
    WITH dated AS (SELECT *, shift_start_time::DATE AS day FROM {SHIFTS})
    SELECT start_month AS metric_month, med, count(*) AS shifts, count(DISTINCT hack) AS drivers,
        count(DISTINCT day)::INT AS days_worked,
        count(DISTINCT day) FILTER (is_relieved)::INT AS double_days,
        double_days / days_worked AS double_fraction
    FROM (
        SELECT *, shift_type = 'AM' AND EXISTS (
            FROM dated AS night
            WHERE night.med = dated.med AND night.day = dated.day
                AND night.shift_type = 'PM' AND night.hack <> dated.hack
        ) AS is_relieved
        FROM dated
    )
    GROUP BY start_month, med
"""

HOURLY_SHIFT_SUPPLY = f"""
    WITH spread AS (
        SELECT *, unnest(
            range(date_trunc('hour', shift_start_time), shift_end_time, INTERVAL 1 HOUR)
        ) AS hour_start
        FROM {SHIFTS} WHERE hours > 0
    ), clipped AS (
        SELECT hour_start, med, greatest(shift_start_time, hour_start) AS since,
            least(shift_end_time, hour_start + INTERVAL 1 HOUR) AS until
        FROM spread
    )
    SELECT hour_start, count(*) AS shifts, count(DISTINCT med) AS vehicles,
        sum({seconds("since", "until")}) / 3600 AS shift_hours
    FROM clipped GROUP BY ALL
"""
