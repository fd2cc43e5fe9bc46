"""Reference SQL of the study's exact queries, for checking the Spark jobs.

Each constant is one DuckDB query over the input tables registered as views ``pings``,
``registry``, ``raw_landings`` and ``trips``; it states what the job of the same name returns, with no
regard for how Spark computes it. The shared steps are common table expressions, so every
query reads only the raw inputs. Model fits have no entry: their results are checked
against a dense NumPy computation instead.
"""

from __future__ import annotations

from rebound.config import FLEET, PERMIT_FLAGS, SPECIES_LABELS, TOTAL
from rebound.functions.splines import knot_probabilities

_SPECIES_CASE = (
    "CASE main_species_group "
    + " ".join(f"WHEN '{label}' THEN '{group}'" for label, group in SPECIES_LABELS.items())
    + " ELSE 'finfish' END"
)
_FLAGS = ", ".join(PERMIT_FLAGS)
_TOT = " + ".join(PERMIT_FLAGS)
_SHOCK = TOTAL.shock_yday
_SEASON = f"yday BETWEEN {TOTAL.season[0]} AND {TOTAL.season[1]}"
_LO, _HI = TOTAL.years

# Inputs to the vessel-day table, eligible registry rows, landings and classification.
BASE_CTES = f"""
moving AS (
  SELECT vessel_rnpa, datetime, CAST(timezone('UTC', datetime) AS DATE) AS date, year, speed, hours, received_at
  FROM pings WHERE speed > 0 AND year BETWEEN {_LO} AND {_HI}
),
activity AS (
  SELECT date, vessel_rnpa, SUM(hours) AS hours,
         CAST(dayofyear(date) AS INT) AS yday, CAST(month(date) AS INT) AS month,
         CAST(year(date) AS INT) AS year, CAST((dayofyear(date) - 1) // 7 + 1 AS INT) AS week
  FROM moving GROUP BY date, vessel_rnpa
),
eligible AS (
  SELECT vessel_rnpa, {_FLAGS}, state, vessel_name, vessel_length_m, vessel_gross_tonnage,
         vessel_home_port, engine_power_kw
  FROM registry
  WHERE engine_power_hp IS NOT NULL AND owner_name <> 'INSTITUTO NACIONAL DE PESCA' AND fleet = 'large scale'
),
landings AS (
  SELECT CAST(year AS INT) AS year, vessel_rnpa, species_group,
         COALESCE(SUM(landed_weight), 0) AS landed_weight, COALESCE(SUM(live_weight), 0) AS live_weight,
         COALESCE(SUM(value), 0) AS value
  FROM (SELECT *, {_SPECIES_CASE} AS species_group FROM raw_landings
        WHERE year BETWEEN {_LO} AND {_HI}
          AND vessel_rnpa IN (SELECT vessel_rnpa FROM activity WHERE vessel_rnpa IS NOT NULL))
  GROUP BY year, vessel_rnpa, species_group
),
step1 AS (
  SELECT *, CASE WHEN (sardine = 1 AND tuna = 1) OR (shrimp = 1 AND tuna = 1) THEN 1
                 WHEN NOT ((sardine = 1 AND tuna = 1) OR (shrimp = 1 AND tuna = 1)) THEN others END AS others1
  FROM eligible WHERE vessel_rnpa IN (SELECT vessel_rnpa FROM landings)
),
resolved AS (
  SELECT vessel_rnpa, vessel_name, state, vessel_length_m, vessel_gross_tonnage, vessel_home_port, engine_power_kw,
         finfish,
         CASE WHEN others1 = 1 THEN 0 WHEN NOT (others1 = 1) THEN sardine END AS sardine,
         shark,
         CASE WHEN others1 = 1 THEN 0 WHEN NOT (others1 = 1) THEN shrimp END AS shrimp,
         CASE WHEN others1 = 1 THEN 0 WHEN NOT (others1 = 1) THEN tuna END AS tuna,
         others1 AS others
  FROM step1
),
resolved_tot AS (SELECT *, {_TOT} AS tot FROM resolved),
group_value AS (SELECT vessel_rnpa, species_group, SUM(value) AS value FROM landings GROUP BY vessel_rnpa, species_group),
dominant AS (
  SELECT vessel_rnpa, species_group, value FROM (
    SELECT *, rank() OVER (PARTITION BY vessel_rnpa ORDER BY value DESC) AS r FROM group_value WHERE value IS NOT NULL)
  WHERE r = 1
),
vessels AS (
  SELECT vessel_rnpa, vessel_name, state, vessel_length_m, vessel_gross_tonnage, vessel_home_port, engine_power_kw,
         CASE {" ".join(f"WHEN {f} = 1 THEN '{f}'" for f in PERMIT_FLAGS)} END AS species_group
  FROM resolved_tot WHERE tot = 1 AND ({" OR ".join(f"{f} = 1" for f in PERMIT_FLAGS)})
  UNION ALL
  SELECT r.vessel_rnpa, r.vessel_name, r.state, r.vessel_length_m, r.vessel_gross_tonnage, r.vessel_home_port,
         r.engine_power_kw, d.species_group
  FROM resolved_tot r LEFT JOIN dominant d ON r.vessel_rnpa = d.vessel_rnpa WHERE r.tot > 1
),
joined AS (
  SELECT a.date, a.vessel_rnpa, a.year, a.yday, a.month, a.hours, v.species_group, v.state, v.engine_power_kw,
         v.vessel_home_port
  FROM activity a JOIN vessels v ON a.vessel_rnpa = v.vessel_rnpa
),
ycount AS (SELECT year, COUNT(DISTINCT vessel_rnpa) AS n_vessels FROM joined GROUP BY year)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join([BASE_CTES.strip(), *[c.strip() for c in ctes]])


def _daily_sums_cte(name: str, by: str | None, weighted: bool) -> str:
    g = f"{by}, " if by else ""
    kwh = (
        "COALESCE(SUM(hours * engine_power_kw), 0)"
        if weighted
        else "COALESCE(SUM(hours), 0) * COALESCE(SUM(engine_power_kw), 0)"
    )
    return f"""{name} AS (
  SELECT {g}date, CAST(dayofyear(date) AS INT) AS yday, CAST(year(date) AS INT) AS year,
         CAST(month(date) AS INT) AS month, COALESCE(SUM(hours), 0) AS hours, {kwh} AS kwh
  FROM joined GROUP BY {g}date
)"""


def _daily_effort_sql(by: str | None, weighted: bool) -> str:
    g = f"d.{by}, " if by else ""
    return _with(_daily_sums_cte("d", by, weighted)) + f"""
SELECT {g}d.date, d.yday, d.year, d.month, y.n_vessels, d.hours, d.kwh,
       d.hours / y.n_vessels AS norm_hours, d.kwh / y.n_vessels AS norm_kwh
FROM d JOIN ycount y ON d.year = y.year"""


def _panel_ctes(by: str | None, weighted: bool, fill: float | None) -> list[str]:
    g = f"{by}, " if by else ""
    def arm(m: str, a: str) -> str:
        v = f"MAX(CASE WHEN lockdown = '{a}' THEN {m} END)"
        return v if fill is None else f"COALESCE({v}, {fill})"
    return [
        _daily_sums_cte("d", by, weighted),
        f"""lab AS (
  SELECT {g}yday - {_SHOCK} AS event, CASE WHEN year = {TOTAL.treated_year} THEN 'Yes' ELSE 'No' END AS lockdown, hours, kwh
  FROM d WHERE yday BETWEEN {TOTAL.season[0]} AND {TOTAL.season[1]}
)""",
        f"""tc AS (
  SELECT {g}event, lockdown, AVG(hours) AS hours, STDDEV_SAMP(hours) AS hours_sd,
         AVG(kwh) AS kwh, STDDEV_SAMP(kwh) AS kwh_sd
  FROM lab GROUP BY {g}event, lockdown
)""",
        f"""diff AS (
  SELECT {g}event, 'Difference' AS lockdown, {arm('hours', 'Yes')} - {arm('hours', 'No')} AS hours,
         CAST(NULL AS DOUBLE) AS hours_sd, {arm('kwh', 'Yes')} - {arm('kwh', 'No')} AS kwh, CAST(NULL AS DOUBLE) AS kwh_sd
  FROM tc GROUP BY {g}event
)""",
        f"""panel AS (
  SELECT {g}CAST(event AS INT) AS event, CAST(event + {_SHOCK} AS INT) AS yday, lockdown,
         CASE WHEN event < 0 THEN 'pre' ELSE 'post' END AS prepost,
         CASE WHEN lockdown = 'Difference' THEN 'Diff' ELSE 'TC' END AS grp, hours, hours_sd, kwh, kwh_sd
  FROM (SELECT * FROM tc UNION ALL SELECT * FROM diff)
)""",
    ]


def _panel_sql(by: str | None, weighted: bool, fill: float | None) -> str:
    return _with(*_panel_ctes(by, weighted, fill)) + "\nSELECT * FROM panel"


def _observed_recovery_sql(by: str | None, fill: float | None, after_event: int | None, min_event: int | None) -> str:
    g = f"{by}, " if by else ""
    cond = "kwh >= 0" + (f" AND event > {after_event}" if after_event is not None else "")
    where = "lockdown = 'Difference' AND prepost = 'post' AND kwh IS NOT NULL"
    if min_event is not None:
        where += f" AND event >= {min_event}"
    group = f"GROUP BY {by}" if by else ""
    origin = TOTAL.origin_day
    return _with(*_panel_ctes(by, False, fill)) + f"""
SELECT {g}return_date, duration, missing_effort, missing_effort / CAST(duration AS DOUBLE) AS mean_missing
FROM (
  SELECT {g}CAST(MIN(CASE WHEN {cond} THEN yday END) AS INT) AS return_date,
         CAST(MIN(CASE WHEN {cond} THEN yday END) - {origin} AS INT) AS duration,
         -SUM(kwh) AS missing_effort
  FROM panel WHERE {where} {group}
)"""


def _knots_sql(by: str | None, counts, donut, fill: float | None) -> str:
    g = f"{by}, " if by else ""
    where = f"WHERE NOT (event BETWEEN {donut[0]} AND {donut[1]})" if donut else ""
    ctes = list(_panel_ctes(by, False, fill))
    selects = []
    for k in counts:
        probs = ", ".join(repr(p) for p in knot_probabilities(k))
        ctes.append(
            f"""sides_{k} AS (
  SELECT {g}prepost, list_sort(list(event)) AS xs, COUNT(*) AS n, quantile_cont(event, [{probs}]) AS q
  FROM panel {where} GROUP BY {g}prepost
)"""
        )
        selects.append(
            f"""SELECT {g}prepost, {k} AS knots, list_sort(list_distinct(CASE WHEN n < 100
         THEN list_concat([CAST(xs[least(5, n)] AS DOUBLE)], q[2:{k - 1}], [CAST(xs[greatest(n - 4, 1)] AS DOUBLE)])
         ELSE q END)) AS kv
FROM sides_{k}"""
        )
    union = "\nUNION ALL\n".join(selects)
    return _with(*ctes) + f"""
SELECT {g}prepost, CAST(knots AS INT) AS knots, CAST(i AS INT) AS knot_index, CAST(kv[i] AS DOUBLE) AS knot
FROM ({union}) c, range(1, len(kv) + 1) t(i)"""


DAILY_ACTIVITY_SQL = _with() + "\nSELECT date, vessel_rnpa, hours, yday, month, year, week FROM activity"
MOVING_PINGS_SQL = _with() + "\nSELECT vessel_rnpa, datetime, date, year, speed, hours, received_at FROM moving"
ELIGIBLE_VESSELS_SQL = _with() + "\nSELECT * FROM eligible"
CLEAN_LANDINGS_SQL = _with() + "\nSELECT * FROM landings"
CLASSIFIED_VESSELS_SQL = _with() + "\nSELECT * FROM vessels"
RESOLVED_PERMITS_SQL = _with() + f"\nSELECT vessel_rnpa, {_FLAGS}, CAST(tot AS INT) AS tot FROM resolved_tot"
PERMIT_CLASS_COUNTS_SQL = _with() + """
SELECT permit_class, COUNT(DISTINCT vessel_rnpa) AS n_vessels FROM (
  SELECT vessel_rnpa, CASE WHEN tot IS NULL THEN 'unknown' WHEN tot = 0 THEN 'none'
                           WHEN tot = 1 THEN 'single' ELSE 'multiple' END AS permit_class
  FROM resolved_tot) GROUP BY permit_class"""
PERMIT_COMBINATIONS_SQL = _with(
    f"""combos AS (
  SELECT {_FLAGS}, COUNT(*) AS n, {_TOT} AS tot
  FROM (SELECT DISTINCT vessel_rnpa, {_FLAGS} FROM eligible) GROUP BY ALL
)""",
    f"""ranked AS (
  SELECT *, row_number() OVER (ORDER BY tot DESC NULLS LAST, {", ".join(f + " ASC NULLS LAST" for f in PERMIT_FLAGS)}) AS position
  FROM combos
)""",
) + f"""
SELECT CAST(position AS INT) AS position, CAST(finfish AS VARCHAR) AS finfish,
       {", ".join(f"CAST({f} AS BIGINT) AS {f}" for f in PERMIT_FLAGS[1:])}, CAST(n AS BIGINT) AS n, CAST(tot AS BIGINT) AS tot
FROM ranked
UNION ALL
SELECT CAST(COALESCE(MAX(position), 0) + 1 AS INT), 'Total',
       {", ".join(f"CAST(SUM({f}) AS BIGINT)" for f in PERMIT_FLAGS[1:])}, CAST(SUM(n) AS BIGINT), CAST(SUM(tot) AS BIGINT)
FROM ranked"""
TRACKED_VESSELS_SQL = _with() + """
SELECT CAST(row_number() OVER (ORDER BY vessel_rnpa) AS INT) AS position, vessel_rnpa
FROM (SELECT DISTINCT vessel_rnpa FROM activity WHERE vessel_rnpa IS NOT NULL)"""
SPECIES_LABEL_AUDIT_SQL = f"""
SELECT main_species_group, {_SPECIES_CASE} AS species_group, COUNT(*) AS n_rows, COUNT(DISTINCT vessel_rnpa) AS n_vessels
FROM raw_landings GROUP BY main_species_group"""
VESSEL_GROUP_VALUE_SQL = _with() + "\nSELECT * FROM group_value"
DOMINANT_SPECIES_GROUP_SQL = _with() + "\nSELECT * FROM dominant"
VESSEL_DAY_EFFORT_SQL = _with() + """
SELECT date, vessel_rnpa, year, yday, hours, species_group, state, engine_power_kw,
       hours * engine_power_kw AS kwh_vessel FROM joined"""
JOINED_VESSEL_COUNT_SQL = _with() + "\nSELECT COUNT(DISTINCT vessel_rnpa) AS n_vessels FROM joined"
YEARLY_VESSEL_COUNTS_SQL = _with() + "\nSELECT year, n_vessels FROM ycount"
DAILY_EFFORT_TOTAL_SQL = _daily_effort_sql(None, False)
DAILY_EFFORT_WEIGHTED_SQL = _daily_effort_sql(None, True)
DAILY_EFFORT_FLEET_SQL = _daily_effort_sql("species_group", False)
DAILY_EFFORT_FLEET_WEIGHTED_SQL = _daily_effort_sql("species_group", True)
DAILY_EFFORT_BY_STATE_SQL = _daily_effort_sql("state", False)
MONTHLY_EFFORT_FLEET_SQL = _with(_daily_sums_cte("d", "species_group", False)) + """
SELECT species_group, year, month, SUM(hours) AS hours, SUM(kwh) AS kwh, COUNT(*) AS active_days
FROM d GROUP BY species_group, year, month"""
PANEL_TOTAL_SQL = _panel_sql(None, False, None)
PANEL_TOTAL_WEIGHTED_SQL = _panel_sql(None, True, None)
PANEL_FLEET_SQL = _panel_sql("species_group", False, 0.0)
PANEL_FLEET_WEIGHTED_SQL = _panel_sql("species_group", True, 0.0)
PANEL_BY_STATE_SQL = _panel_sql("state", False, 0.0)
PANEL_BY_VESSEL_SQL = _panel_sql("vessel_rnpa", False, 0.0)
PANEL_WIDE_TOTAL_SQL = _with(*_panel_ctes(None, False, None)) + """
SELECT event, yday, prepost,
       MAX(CASE WHEN lockdown = 'No' THEN hours END) AS hours_No, MAX(CASE WHEN lockdown = 'Yes' THEN hours END) AS hours_Yes,
       MAX(CASE WHEN lockdown = 'No' THEN kwh END) AS kwh_No, MAX(CASE WHEN lockdown = 'Yes' THEN kwh END) AS kwh_Yes
FROM panel WHERE grp = 'TC' GROUP BY event, yday, prepost"""
WEEKLY_VESSEL_HOURS_SQL = _with() + """
SELECT year, week, vessel_rnpa, SUM(hours) AS hours, COUNT(*) AS active_days FROM activity GROUP BY year, week, vessel_rnpa"""
VESSEL_YEAR_ACTIVITY_SQL = _with() + """
SELECT vessel_rnpa, year, COUNT(*) AS active_days, SUM(hours) AS hours, MIN(date) AS first_date, MAX(date) AS last_date
FROM activity WHERE vessel_rnpa IS NOT NULL GROUP BY vessel_rnpa, year"""
ANNUAL_LANDINGS_BY_GROUP_SQL = _with() + """
SELECT year, species_group, COUNT(DISTINCT vessel_rnpa) AS n_vessels, SUM(landed_weight) AS landed_weight,
       SUM(live_weight) AS live_weight, SUM(value) AS value
FROM landings GROUP BY year, species_group"""
VESSEL_YEAR_SUMMARY_SQL = _with(
    f"""act AS (
  SELECT vessel_rnpa, year, COUNT(*) AS active_days, SUM(hours) AS hours FROM activity
  WHERE vessel_rnpa IS NOT NULL AND year BETWEEN {_LO} AND {_HI} GROUP BY vessel_rnpa, year
)""",
    """land AS (SELECT vessel_rnpa, year, SUM(landed_weight) AS landed_weight, SUM(value) AS value FROM landings GROUP BY vessel_rnpa, year)""",
) + """
SELECT COALESCE(a.vessel_rnpa, l.vessel_rnpa) AS vessel_rnpa, COALESCE(a.year, l.year) AS year,
       a.active_days, a.hours, l.landed_weight, l.value
FROM act a FULL OUTER JOIN land l ON a.vessel_rnpa = l.vessel_rnpa AND a.year = l.year"""
PING_QUALITY_REPORT_SQL = """
WITH per_year AS (
  SELECT year, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE speed > 0) AS n_moving,
         COUNT(*) FILTER (WHERE vessel_rnpa IS NULL) AS n_null_key, COUNT(*) FILTER (WHERE speed IS NULL) AS n_null_speed,
         COUNT(*) FILTER (WHERE hours IS NULL) AS n_null_hours, COUNT(*) FILTER (WHERE speed < 0) AS n_negative_speed,
         COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(datetime) > 86400000000) AS n_late,
         COUNT(*) FILTER (WHERE year <> year(timezone('UTC', datetime))) AS n_year_mismatch
  FROM pings GROUP BY year
),
d_all AS (SELECT year, COUNT(*) AS n FROM (SELECT DISTINCT * FROM pings) GROUP BY year),
d_id AS (SELECT year, COUNT(*) AS n FROM (SELECT DISTINCT vessel_rnpa, datetime, year, latitude, longitude, speed, course, hours FROM pings) GROUP BY year)
SELECT p.year, p.n_rows, p.n_moving, p.n_null_key, p.n_null_speed, p.n_null_hours, p.n_negative_speed,
       p.n_rows - a.n AS n_repeat, a.n - i.n AS n_resent, p.n_late, p.n_year_mismatch
FROM per_year p JOIN d_all a ON p.year = a.year JOIN d_id i ON p.year = i.year"""
REGISTRY_CONFLICTS_SQL = """
SELECT vessel_rnpa, n_rows, n_distinct, n_distinct > 1 AS conflicting FROM (
  SELECT r.vessel_rnpa, r.n_rows, d.n_distinct FROM
    (SELECT vessel_rnpa, COUNT(*) AS n_rows FROM registry GROUP BY vessel_rnpa) r
    JOIN (SELECT vessel_rnpa, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM registry) GROUP BY vessel_rnpa) d
    ON r.vessel_rnpa IS NOT DISTINCT FROM d.vessel_rnpa
) WHERE n_rows > 1"""
UNMATCHED_LANDINGS_SQL = _with() + f"""
SELECT l.vessel_rnpa, COUNT(*) AS n_rows, COALESCE(SUM(l.value), 0) AS value,
       bool_or(l.vessel_rnpa IN (SELECT vessel_rnpa FROM registry WHERE vessel_rnpa IS NOT NULL)) AS in_registry
FROM raw_landings l
WHERE l.year BETWEEN {_LO} AND {_HI}
  AND NOT EXISTS (SELECT 1 FROM activity a WHERE a.vessel_rnpa = l.vessel_rnpa)
GROUP BY l.vessel_rnpa"""
UNCLASSIFIED_VESSELS_SQL = _with() + """
SELECT e.vessel_rnpa,
       CASE WHEN e.vessel_rnpa NOT IN (SELECT vessel_rnpa FROM landings) THEN 'no landings'
            WHEN EXISTS (SELECT 1 FROM resolved_tot r WHERE r.vessel_rnpa = e.vessel_rnpa AND r.tot = 0) THEN 'no permit'
            ELSE 'unknown permit' END AS reason
FROM (SELECT DISTINCT vessel_rnpa FROM eligible WHERE vessel_rnpa IS NOT NULL) e
WHERE e.vessel_rnpa IN (SELECT vessel_rnpa FROM activity WHERE vessel_rnpa IS NOT NULL)
  AND e.vessel_rnpa NOT IN (SELECT vessel_rnpa FROM vessels WHERE vessel_rnpa IS NOT NULL)"""
FANOUT_VESSELS_SQL = _with() + """
SELECT v.vessel_rnpa, v.n_rows, v.species_groups, COALESCE(a.n, 0) AS activity_days,
       COALESCE(a.n, 0) * (v.n_rows - 1) AS extra_day_rows
FROM (SELECT vessel_rnpa, COUNT(*) AS n_rows, list_sort(list_distinct(list(species_group))) AS species_groups
      FROM vessels GROUP BY vessel_rnpa HAVING COUNT(*) > 1) v
LEFT JOIN (SELECT vessel_rnpa, COUNT(*) AS n FROM activity GROUP BY vessel_rnpa) a ON v.vessel_rnpa = a.vessel_rnpa"""
LATE_PING_REPORT_SQL = _with() + """
SELECT date, COUNT(*) AS n_reports,
       COUNT(*) FILTER (WHERE epoch_us(received_at) >= (CAST(date - DATE '1970-01-01' AS BIGINT) + 2) * 86400000000) AS n_late,
       MAX((epoch_us(received_at) - epoch_us(datetime)) / 3600000000.0) AS max_delay_hours
FROM moving GROUP BY date"""
RECOVERY_OBSERVED_TOTAL_SQL = _observed_recovery_sql(None, None, TOTAL.return_after_event, None)
RECOVERY_OBSERVED_FLEET_SQL = _observed_recovery_sql("species_group", 0.0, None, FLEET.donut[1] + 1)
RECOVERY_OBSERVED_BY_STATE_SQL = _observed_recovery_sql("state", 0.0, None, FLEET.donut[1] + 1)
RECOVERY_OBSERVED_BY_VESSEL_SQL = _observed_recovery_sql("vessel_rnpa", 0.0, None, FLEET.donut[1] + 1)
RECOVERY_OBSERVED_BY_HOME_PORT_SQL = _observed_recovery_sql("vessel_home_port", 0.0, None, FLEET.donut[1] + 1)
DAILY_EFFORT_BY_HOME_PORT_SQL = _daily_effort_sql("vessel_home_port", False)
VESSEL_YEAR_EFFORT_CHANGE_SQL = _with() + f"""
SELECT vessel_rnpa, control_years, control_mean_hours, shock_hours, active_in_shock_year,
       shock_hours - control_mean_hours AS change_hours,
       CASE WHEN control_mean_hours > 0 THEN shock_hours / control_mean_hours END AS ratio
FROM (
  SELECT vessel_rnpa,
         CAST(COUNT(DISTINCT CASE WHEN year <> {TOTAL.treated_year} THEN year END) AS INT) AS control_years,
         COALESCE(SUM(CASE WHEN year <> {TOTAL.treated_year} AND {_SEASON} THEN COALESCE(hours, 0) END), 0)
           / NULLIF(COUNT(DISTINCT CASE WHEN year <> {TOTAL.treated_year} THEN year END), 0) AS control_mean_hours,
         COALESCE(SUM(CASE WHEN year = {TOTAL.treated_year} AND {_SEASON} THEN COALESCE(hours, 0) END), 0) AS shock_hours,
         BOOL_OR(year = {TOTAL.treated_year}) AS active_in_shock_year
  FROM activity
  WHERE vessel_rnpa IS NOT NULL AND year BETWEEN {TOTAL.years[0]} AND {TOTAL.years[1]}
  GROUP BY vessel_rnpa
)"""
SPLINE_KNOTS_TOTAL_SQL = _knots_sql(None, TOTAL.knot_counts, None, None)
SPLINE_KNOTS_FLEET_SQL = _knots_sql("species_group", FLEET.knot_counts, FLEET.donut, 0.0)


_TRIP_EFFORT = """trip AS (
  SELECT vessel_rnpa, departed_at, MAX(returned_at) AS returned_at FROM trips GROUP BY vessel_rnpa, departed_at
),
sent AS (
  SELECT vessel_rnpa, hours, (SELECT MAX(departed_at) FROM trip t WHERE t.vessel_rnpa = m.vessel_rnpa AND t.departed_at <= m.datetime) AS departed_at,
         datetime
  FROM moving m
),
trip_sums AS (
  SELECT vessel_rnpa, departed_at, COUNT(*) AS n_reports, SUM(hours) AS hours FROM sent JOIN trip USING (vessel_rnpa, departed_at)
  WHERE returned_at IS NULL OR datetime < returned_at GROUP BY vessel_rnpa, departed_at
),
trip_effort AS (
  SELECT vessel_rnpa, departed_at, returned_at, species_group, engine_power_kw, COALESCE(n_reports, 0) AS n_reports,
         COALESCE(hours, 0) AS hours, COALESCE(hours, 0) * engine_power_kw AS kwh
  FROM trip LEFT JOIN trip_sums USING (vessel_rnpa, departed_at)
  LEFT JOIN (SELECT vessel_rnpa, species_group, engine_power_kw FROM vessels) USING (vessel_rnpa)
)"""
TRIP_EFFORT_SQL = _with(_TRIP_EFFORT) + "\nSELECT * FROM trip_effort"
TRIP_LOSS_SPLIT_SQL = _with(
    _TRIP_EFFORT,
    f"""counted AS (
  SELECT species_group, kwh, year(timezone('UTC', departed_at)) = {TOTAL.treated_year} AS shock FROM trip_effort
  WHERE species_group IS NOT NULL AND kwh IS NOT NULL AND year(timezone('UTC', departed_at)) BETWEEN {_LO} AND {_HI}
    AND dayofyear(timezone('UTC', departed_at)) BETWEEN {_SHOCK} AND {TOTAL.season[1]}
),
split AS (
  SELECT species_group, COUNT(*) FILTER (shock) AS trips_shock, (COUNT(*) FILTER (NOT shock)) / 4 AS trips_control,
         AVG(kwh) FILTER (shock) AS kwh_per_trip_shock, AVG(kwh) FILTER (NOT shock) AS kwh_per_trip_control,
         COALESCE(SUM(kwh) FILTER (NOT shock), 0) / 4 - COALESCE(SUM(kwh) FILTER (shock), 0) AS lost_kwh
  FROM counted GROUP BY species_group
)""",
) + """
SELECT *, (trips_control - trips_shock) * kwh_per_trip_control AS lost_fewer_trips,
       CASE WHEN trips_control = 0 THEN NULL WHEN trips_shock = 0 THEN 0
            ELSE trips_shock * (kwh_per_trip_control - kwh_per_trip_shock) END AS lost_per_trip
FROM split"""
EFFORT_CHANGE_MAP_SQL = _with() + f"""
SELECT species_group, lat_cell, lon_cell, COALESCE(SUM(hours) FILTER (shock), 0) AS hours_shock,
       COALESCE(SUM(hours) FILTER (NOT shock), 0) / 4 AS hours_control,
       COALESCE(SUM(hours) FILTER (shock), 0) - COALESCE(SUM(hours) FILTER (NOT shock), 0) / 4 AS hours_change
FROM (SELECT vessel_rnpa, hours, floor(latitude * 2) / 2 AS lat_cell, floor(longitude * 2) / 2 AS lon_cell,
             year(timezone('UTC', datetime)) = {TOTAL.treated_year} AS shock
      FROM pings WHERE speed > 0 AND year BETWEEN {_LO} AND {_HI} AND year(timezone('UTC', datetime)) BETWEEN {_LO} AND {_HI}
        AND dayofyear(timezone('UTC', datetime)) BETWEEN {_SHOCK} AND {TOTAL.season[1]})
JOIN (SELECT DISTINCT vessel_rnpa, species_group FROM vessels) USING (vessel_rnpa)
GROUP BY species_group, lat_cell, lon_cell"""
FLEET_RETURN_CURVE_SQL = _with(
    f"""base AS (
  SELECT DISTINCT species_group, year, vessel_rnpa FROM joined WHERE year BETWEEN {_LO} AND {_HI} AND yday < {_SHOCK}
)""",
    f"""seen AS (SELECT DISTINCT species_group, year, vessel_rnpa, yday - {_SHOCK} AS day FROM joined WHERE yday >= {_SHOCK})""",
) + f"""
SELECT b.species_group, b.year, CAST(event AS INT) AS event, COUNT(DISTINCT b.vessel_rnpa) AS n_base,
       COUNT(DISTINCT s.vessel_rnpa) AS n_returned, COUNT(DISTINCT s.vessel_rnpa) / COUNT(DISTINCT b.vessel_rnpa) AS share
FROM base b CROSS JOIN range(0, {TOTAL.season[1] - _SHOCK + 1}) r(event)
LEFT JOIN seen s ON s.species_group = b.species_group AND s.year = b.year AND s.vessel_rnpa = b.vessel_rnpa AND s.day <= event
GROUP BY ALL"""
LANDINGS_PER_EFFORT_SQL = f"""
WITH summary AS ({VESSEL_YEAR_SUMMARY_SQL}),
classes AS (SELECT DISTINCT vessel_rnpa, species_group FROM ({CLASSIFIED_VESSELS_SQL})),
sums AS (
  SELECT species_group, year, COUNT(DISTINCT vessel_rnpa) AS n_vessels, SUM(hours) AS hours, SUM(landed_weight) AS landed_weight,
         SUM(value) AS value
  FROM summary JOIN classes USING (vessel_rnpa) WHERE hours IS NOT NULL AND landed_weight IS NOT NULL GROUP BY species_group, year
)
SELECT *, landed_weight / NULLIF(hours, 0) AS weight_per_hour, value / NULLIF(hours, 0) AS value_per_hour FROM sums"""
CLEAN_REPORTS_SQL = """
SELECT vessel_rnpa, datetime, year, latitude, longitude, speed, course, hours, MIN(received_at) AS received_at
FROM pings
WHERE vessel_rnpa IS NOT NULL AND speed >= 0 AND NOT isnan(speed) AND hours >= 0 AND NOT isnan(hours)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL"""


REBUILT_TRIPS_SQL = _with(
    _TRIP_EFFORT,
    """reports AS (
  SELECT s.vessel_rnpa, s.datetime, s.hours, t.departed_at IS NOT NULL AND (t.returned_at IS NULL OR s.datetime < t.returned_at) AS logged
  FROM sent s LEFT JOIN trip t ON t.vessel_rnpa = s.vessel_rnpa AND t.departed_at = s.departed_at WHERE s.vessel_rnpa IS NOT NULL
),
gaps AS (
  SELECT *, CASE WHEN datetime - lag(datetime) OVER (PARTITION BY vessel_rnpa ORDER BY datetime) <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS starts
  FROM reports
),
runs AS (SELECT *, SUM(starts) OVER (PARTITION BY vessel_rnpa ORDER BY datetime) AS voyage FROM gaps)""",
) + """
SELECT vessel_rnpa, MIN(datetime) AS started_at, MAX(datetime) AS ended_at, COUNT(*) AS n_reports, COALESCE(SUM(hours), 0) AS hours,
       COUNT(*) FILTER (logged) AS n_logged
FROM runs GROUP BY vessel_rnpa, voyage"""
LANDINGS_MAP_SQL = _with(f"""sent AS (
  SELECT vessel_rnpa, year(timezone('UTC', datetime)) AS year, hours, floor(latitude * 2) / 2 AS lat_cell, floor(longitude * 2) / 2 AS lon_cell,
         SUM(hours) OVER (PARTITION BY vessel_rnpa, year(timezone('UTC', datetime))) AS all_hours
  FROM pings WHERE speed > 0 AND year BETWEEN {_LO} AND {_HI} AND hours > 0 AND NOT isnan(hours) AND NOT isnan(latitude) AND NOT isnan(longitude)
)""") + """
SELECT species_group, l.year, lat_cell, lon_cell, SUM(landed_weight * COALESCE(hours / all_hours, 1)) AS landed_weight,
       SUM(value * COALESCE(hours / all_hours, 1)) AS value, COUNT(DISTINCT l.vessel_rnpa) AS n_vessels
FROM landings l LEFT JOIN sent s ON s.vessel_rnpa = l.vessel_rnpa AND s.year = l.year GROUP BY ALL"""
STUDY_COVERAGE_SQL = _with(f"""judged AS (
  SELECT year, vessel_rnpa, hours, CASE
    WHEN year NOT BETWEEN {_LO} AND {_HI} THEN 'other year'
    WHEN speed IS NULL OR NOT speed > 0 THEN 'not moving'
    WHEN vessel_rnpa IS NULL THEN 'no key'
    WHEN vessel_rnpa NOT IN (SELECT vessel_rnpa FROM registry) THEN 'not registered'
    WHEN vessel_rnpa NOT IN (SELECT vessel_rnpa FROM eligible) THEN 'not eligible'
    WHEN vessel_rnpa NOT IN (SELECT vessel_rnpa FROM landings) THEN 'no landings'
    WHEN vessel_rnpa NOT IN (SELECT vessel_rnpa FROM vessels) THEN 'no group'
    WHEN dayofyear(timezone('UTC', datetime)) > {TOTAL.season[1]} THEN 'out of season'
    ELSE 'used' END AS outcome
  FROM pings
),
classes AS (SELECT vessel_rnpa, COUNT(*) AS n FROM vessels GROUP BY vessel_rnpa)""") + """
SELECT year, outcome, COUNT(*) AS n_reports, COUNT(DISTINCT vessel_rnpa) AS n_vessels, COALESCE(SUM(hours), 0) AS hours,
       COALESCE(SUM(hours * n) FILTER (outcome = 'used'), 0) AS counted_hours
FROM judged LEFT JOIN classes USING (vessel_rnpa) GROUP BY year, outcome"""
FEED_VERSIONS_SQL = f"""
WITH versions AS (SELECT make_date(y, 4, 19) AS version, make_date(y - 1, 4, 19) AS previous FROM range({_LO + 2}, {_HI + 2}) r(y)),
sent AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date, vessel_rnpa, hours, timezone('UTC', received_at) AS received
  FROM pings WHERE speed > 0 AND year BETWEEN {_LO} AND {_HI}
)
SELECT version, date, vessel_rnpa, COUNT(*) FILTER (received < previous) = 0 AS is_new, COUNT(*) FILTER (received >= previous) AS n_added,
       SUM(hours) FILTER (received < previous) AS hours_before, SUM(hours) AS hours_after
FROM versions JOIN sent ON received < version AND date < previous
GROUP BY version, date, vessel_rnpa HAVING COUNT(*) FILTER (received >= previous) > 0"""


def all_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query with an exact SQL statement."""
    return {
        "daily_activity": DAILY_ACTIVITY_SQL,
        # The incremental and streaming forms end with the same rows as their batch forms.
        "daily_activity_merge": DAILY_ACTIVITY_SQL,
        "daily_activity_stream": DAILY_ACTIVITY_SQL,
        "fleet_effort_stream": DAILY_EFFORT_FLEET_SQL,
        "moving_pings": MOVING_PINGS_SQL,
        "clean_reports": CLEAN_REPORTS_SQL,
        "trip_effort": TRIP_EFFORT_SQL,
        "trip_loss_split": TRIP_LOSS_SPLIT_SQL,
        "rebuilt_trips": REBUILT_TRIPS_SQL,
        "landings_map": LANDINGS_MAP_SQL,
        "study_coverage": STUDY_COVERAGE_SQL,
        "feed_versions": FEED_VERSIONS_SQL,
        "effort_change_map": EFFORT_CHANGE_MAP_SQL,
        "fleet_return_curve": FLEET_RETURN_CURVE_SQL,
        "landings_per_effort_fleet": LANDINGS_PER_EFFORT_SQL,
        "eligible_vessels": ELIGIBLE_VESSELS_SQL,
        "clean_landings": CLEAN_LANDINGS_SQL,
        "classify_vessels": CLASSIFIED_VESSELS_SQL,
        "resolved_permits": RESOLVED_PERMITS_SQL,
        "permit_class_counts": PERMIT_CLASS_COUNTS_SQL,
        "permit_combinations": PERMIT_COMBINATIONS_SQL,
        "tracked_vessels": TRACKED_VESSELS_SQL,
        "species_label_audit": SPECIES_LABEL_AUDIT_SQL,
        "vessel_group_value": VESSEL_GROUP_VALUE_SQL,
        "dominant_species_group": DOMINANT_SPECIES_GROUP_SQL,
        "vessel_day_effort": VESSEL_DAY_EFFORT_SQL,
        "joined_vessel_count": JOINED_VESSEL_COUNT_SQL,
        "yearly_vessel_counts": YEARLY_VESSEL_COUNTS_SQL,
        "daily_effort_total": DAILY_EFFORT_TOTAL_SQL,
        "daily_effort_weighted": DAILY_EFFORT_WEIGHTED_SQL,
        "daily_effort_fleet": DAILY_EFFORT_FLEET_SQL,
        "daily_effort_fleet_weighted": DAILY_EFFORT_FLEET_WEIGHTED_SQL,
        "daily_effort_by_state": DAILY_EFFORT_BY_STATE_SQL,
        "daily_effort_by_home_port": DAILY_EFFORT_BY_HOME_PORT_SQL,
        "vessel_year_effort_change": VESSEL_YEAR_EFFORT_CHANGE_SQL,
        "monthly_effort_fleet": MONTHLY_EFFORT_FLEET_SQL,
        "panel_total": PANEL_TOTAL_SQL,
        "panel_total_weighted": PANEL_TOTAL_WEIGHTED_SQL,
        "panel_fleet": PANEL_FLEET_SQL,
        "panel_fleet_weighted": PANEL_FLEET_WEIGHTED_SQL,
        "panel_by_state": PANEL_BY_STATE_SQL,
        "panel_by_vessel": PANEL_BY_VESSEL_SQL,
        "panel_wide_total": PANEL_WIDE_TOTAL_SQL,
        "weekly_vessel_hours": WEEKLY_VESSEL_HOURS_SQL,
        "vessel_year_activity": VESSEL_YEAR_ACTIVITY_SQL,
        "annual_landings_by_group": ANNUAL_LANDINGS_BY_GROUP_SQL,
        "vessel_year_summary": VESSEL_YEAR_SUMMARY_SQL,
        "ping_quality_report": PING_QUALITY_REPORT_SQL,
        "registry_conflicts": REGISTRY_CONFLICTS_SQL,
        "unmatched_landings": UNMATCHED_LANDINGS_SQL,
        "unclassified_vessels": UNCLASSIFIED_VESSELS_SQL,
        "fanout_vessels": FANOUT_VESSELS_SQL,
        "late_ping_report": LATE_PING_REPORT_SQL,
        "recovery_observed_total": RECOVERY_OBSERVED_TOTAL_SQL,
        "recovery_observed_fleet": RECOVERY_OBSERVED_FLEET_SQL,
        "recovery_observed_by_state": RECOVERY_OBSERVED_BY_STATE_SQL,
        "recovery_observed_by_vessel": RECOVERY_OBSERVED_BY_VESSEL_SQL,
        "recovery_observed_by_home_port": RECOVERY_OBSERVED_BY_HOME_PORT_SQL,
        "spline_knots_total": SPLINE_KNOTS_TOTAL_SQL,
        "spline_knots_fleet": SPLINE_KNOTS_FLEET_SQL,
    }
