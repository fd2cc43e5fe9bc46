"""Hand-computed cases of the study's rules, on small tables built here.

All vessel keys, names and values below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rebound.config import FLEET, PERMIT_FLAGS, TOTAL
from rebound.functions.columns import seven_day_week, utc_date
from rebound.functions.splines import basis_expr, knots_expr
from rebound.operators import activity as act
from rebound.operators import effort as eff
from rebound.operators import landings as land
from rebound.operators import models as mdl
from rebound.operators import panel as pnl
from rebound.operators import recovery as rec
from rebound.operators import vessels as ves
from rebound.sources.tables import REGISTRY_SCHEMA, SchemaError, conform

UTC = dt.timezone.utc


def _registry(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(
            vessel_rnpa=f"{i:09d}", vessel_name=f"BOAT {i}", owner_name="OWNER", state="SONORA",
            fleet="large scale", vessel_length_m=20.0, vessel_gross_tonnage=50.0, vessel_home_port="PORT",
            engine_power_hp=400.0, engine_power_kw=300.0, **{f: 0 for f in PERMIT_FLAGS},
        )
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, REGISTRY_SCHEMA)


def _landings(spark, rows):
    schema = "year int, vessel_rnpa string, species_group string, landed_weight double, live_weight double, value double"
    return spark.createDataFrame(
        [(2019, v, g, 1.0, 1.0, float(val)) for v, g, val in rows], schema
    )


def test_classification_cases(spark):
    # Each case: permit flags set, landed value by group -> expected groups.
    cases = [
        ({"shrimp": 1}, [("tuna", 100)], ["shrimp"]),
        ({"tuna": 1, "sardine": 1}, [("tuna", 100)], ["others"]),
        ({"tuna": 1, "others": 1}, [("tuna", 100)], ["others"]),
        ({"sardine": 1, "shrimp": 1}, [("sardine", 10), ("shrimp", 30)], ["shrimp"]),
        ({"finfish": 1, "shark": 1}, [("cephalopods", 50), ("shark", 10)], ["cephalopods"]),
        ({"finfish": 1, "shark": 1}, [("finfish", 20), ("shark", 20)], ["finfish", "shark"]),
        ({}, [("tuna", 100)], []),
        ({"shrimp": 1, "finfish": None}, [("shrimp", 100)], []),
        ({"shrimp": 1}, [], []),
    ]
    registry = _registry(spark, [flags for flags, _, _ in cases])
    landings = _landings(
        spark, [(f"{i:09d}", g, v) for i, (_, values, _) in enumerate(cases) for g, v in values]
    )
    eligible = ves.eligible_vessels(registry)
    got = {}
    for r in ves.classify_vessels(eligible, landings).collect():
        got.setdefault(r.vessel_rnpa, []).append(r.species_group)
    for i, (_, _, expected) in enumerate(cases):
        assert sorted(got.get(f"{i:09d}", [])) == expected, f"case {i}"


def test_resolution_reads_updated_others(spark):
    registry = _registry(spark, [{"tuna": 1, "others": 1, "finfish": 1, "shark": 1}, {"tuna": 1, "shrimp": 1}])
    landings = _landings(spark, [("000000000", "tuna", 1), ("000000001", "tuna", 1)])
    rows = {r.vessel_rnpa: r for r in ves.resolved_permits(ves.eligible_vessels(registry), landings).collect()}
    a, b = rows["000000000"], rows["000000001"]
    assert (a.finfish, a.sardine, a.shark, a.shrimp, a.tuna, a.others, a.tot) == (1, 0, 1, 0, 0, 1, 3)
    assert (b.shrimp, b.tuna, b.others, b.tot) == (0, 0, 1, 1)


def test_eligibility_drops_null_owner_and_null_hp(spark):
    registry = _registry(
        spark,
        [
            {"owner_name": None},
            {"engine_power_hp": None},
            {"owner_name": "INSTITUTO NACIONAL DE PESCA"},
            {"owner_name": "INSTITUTO NACIONAL DE PESCA "},  # trailing space: kept
            {"fleet": "small scale"},
            {},
            {},  # an exact repeat of the row above stays
        ],
    )
    kept = [r.vessel_rnpa for r in ves.eligible_vessels(registry).collect()]
    assert sorted(kept) == ["000000003", "000000005", "000000006"]


def test_species_recoding(spark):
    labels = ["ATUN", "atun", None, "", " CAMARON", "CAZON", "TIBURON", "PULPO", "CALAMAR", "OTRAS", "SARDINA", "MOJARRA"]
    df = spark.createDataFrame([(x,) for x in labels], "main_species_group string")
    got = [r[0] for r in df.select(land.species_group()).collect()]
    assert got == ["tuna", "finfish", "finfish", "finfish", "finfish", "shark", "shark", "cephalopods",
                   "cephalopods", "others", "sardine", "finfish"]


def test_reference_and_weighted_kwh(spark):
    joined = spark.createDataFrame(
        [(dt.date(2019, 5, 1), "a", 2019, 121, 2.0, 100.0), (dt.date(2019, 5, 1), "b", 2019, 121, 3.0, 200.0)],
        "date date, vessel_rnpa string, year int, yday int, hours double, engine_power_kw double",
    )
    ref = eff.daily_effort(joined).collect()[0]
    wtd = eff.daily_effort(joined, config=TOTAL.with_(kwh_mode="weighted")).collect()[0]
    assert (ref.hours, ref.kwh, ref.n_vessels) == (5.0, 1500.0, 2)
    assert (wtd.hours, wtd.kwh) == (5.0, 800.0)


def test_event_labels_and_weeks(spark):
    dates = [dt.date(2020, 3, 23), dt.date(2019, 3, 23), dt.date(2019, 8, 1), dt.date(2020, 8, 1)]
    daily = spark.createDataFrame([(d, 1.0, 1.0) for d in dates], "date date, hours double, kwh double").withColumns(
        {"yday": F.dayofyear("date"), "year": F.year("date")}
    )
    rows = {r.date: r for r in pnl.label_event_time(daily).collect()}
    assert (rows[dates[0]].event, rows[dates[0]].prepost, rows[dates[0]].lockdown) == (0, "post", "Yes")
    assert (rows[dates[1]].event, rows[dates[1]].prepost, rows[dates[1]].lockdown) == (-1, "pre", "No")
    assert dates[2] in rows and dates[3] not in rows
    weeks = spark.createDataFrame([(dt.date(2021, 1, d),) for d in (1, 7, 8)], "d date").select(seven_day_week("d"))
    assert [r[0] for r in weeks.collect()] == [1, 1, 2]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2020, 3, 23, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mazatlan")
        assert df.select(utc_date("t")).collect()[0][0] == dt.date(2020, 3, 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _daily(spark, rows):
    return spark.createDataFrame(rows, "date date, hours double, kwh double").withColumns(
        {"yday": F.dayofyear("date").cast("int"), "year": F.year("date").cast("int")}
    )


def test_arm_statistics_and_difference(spark):
    # Control kwh 10, 20, 30 and one absent year; treated 5. Years align by day number,
    # so the treated (leap) year's day 121 is 30 April.
    rows = [(dt.date(y, 5, 1), v, v) for y, v in ((2018, 10.0), (2019, 20.0), (2021, 30.0))]
    rows.append((dt.date(2020, 4, 30), 5.0, 5.0))
    panel = {r.lockdown: r for r in pnl.panel(_daily(spark, rows)).collect()}
    assert panel["No"].kwh == 20.0 and panel["No"].kwh_sd == 10.0
    assert panel["Yes"].kwh == 5.0 and panel["Yes"].kwh_sd is None
    assert panel["Difference"].kwh == -15.0 and panel["Difference"].kwh_sd is None
    assert panel["Difference"].grp == "Diff" and panel["No"].grp == "TC"


def test_absent_treated_arm(spark):
    rows = [(dt.date(2019, 5, 1), 20.0, 20.0)]
    total = {r.lockdown: r for r in pnl.panel(_daily(spark, rows)).collect()}
    fleet = {r.lockdown: r for r in pnl.panel(_daily(spark, rows), config=FLEET).collect()}
    assert "Yes" not in total and "Yes" not in fleet
    assert total["Difference"].kwh is None
    assert fleet["Difference"].kwh == -20.0


def test_all_null_sums(spark):
    ts = dt.datetime(2019, 5, 1, 12, tzinfo=UTC)
    pings = spark.createDataFrame(
        [("a", ts, 2019, 1.0, None), ("a", ts, 2019, 1.0, None)],
        "vessel_rnpa string, datetime timestamp, year int, speed double, hours double",
    ).withColumns({"received_at": F.col("datetime")})
    assert act.daily_activity(pings).collect()[0].hours is None
    raw = spark.createDataFrame(
        [("a", 2019, "ATUN", None, None, None)],
        "vessel_rnpa string, year int, main_species_group string, landed_weight double, live_weight double, value double",
    )
    activity = spark.createDataFrame([("a",)], "vessel_rnpa string")
    row = land.clean_landings(raw, activity).collect()[0]
    assert (row.landed_weight, row.live_weight, row.value) == (0.0, 0.0, 0.0)


def test_declared_schema_rejects_missing_columns(spark):
    df = spark.createDataFrame([("a",)], "vessel_rnpa string")
    with pytest.raises(SchemaError):
        conform(df, "registry")


def test_spline_basis_example(spark):
    df = spark.createDataFrame([(x,) for x in (-1, 1, 2, 3, 4)], "x int")
    got = [r[0] for r in df.select(basis_expr(F.col("x"), F.array(*[F.lit(v) for v in (0.0, 1.0, 2.0)]))).collect()]
    assert [b[1] for b in got] == pytest.approx([0, 0.25, 1.5, 3, 4.5])
    assert [b[0] for b in got] == [-1, 1, 2, 3, 4]


@pytest.mark.parametrize(
    "events, k, expected",
    [
        (range(-82, 0), 3, [-74, -41.5, -9]),
        (range(-82, 0), 4, [-78, -54, -29, -5]),
        (range(0, 131), 3, [13, 65, 117]),
        (range(0, 131), 4, [6, 45.2, 84.8, 124]),
        (range(-82, -3), 3, [-74.4, -43, -11.6]),
        (range(-82, -3), 4, [-78.2, -55, -31, -7.8]),
        (range(5, 131), 3, [17, 67.5, 118]),
        (range(5, 131), 4, [11, 48.95, 86.05, 124]),
    ],
)
def test_knot_rule(spark, events, k, expected):
    values = sorted([e for e in events for _ in range(3)])
    df = spark.createDataFrame([(values,)], "xs array<int>")
    got = df.select(knots_expr(F.col("xs"), k)).collect()[0][0]
    assert got == pytest.approx(expected)


def test_knot_rule_small_sample(spark):
    values = list(range(1, 21))  # 20 values: outer knots are the 5th smallest and largest
    df = spark.createDataFrame([(values,)], "xs array<int>")
    assert df.select(knots_expr(F.col("xs"), 3)).collect()[0][0] == pytest.approx([5, 10.5, 16])


def test_prediction_band(spark):
    design = spark.createDataFrame(
        [("post", 3, [1.0, 2.0], 0)], "prepost string, knots int, x array<double>, event int"
    )
    model = spark.createDataFrame(
        [("post", 3, [0, 1], [4.0, 3.0], [[1.0, 0.0], [0.0, 2.0]])],
        "prepost string, knots int, kept array<int>, beta array<double>, vcov array<array<double>>",
    )
    row = mdl.predict(design, model).collect()[0]
    assert (row.fit, row.se_fit_hac, row.lwr_hac, row.upr_hac) == (10.0, 3.0, 7.0, 13.0)


def test_aic_comparison_keeps_ties(spark):
    stats = spark.createDataFrame(
        [("post", 3, 100.0), ("post", 4, 102.0), ("post", 5, 100.0), ("post", 6, None)],
        "prepost string, knots int, AIC double",
    )
    cmp = {r.knots: r for r in mdl.compare_models(stats).collect()}
    assert [cmp[k].deltaAIC for k in (3, 4, 5)] == [0.0, -2.0, 0.0]
    assert [cmp[k].AIC_w for k in (3, 4, 5)] == pytest.approx([1.0, 0.367879441, 1.0])
    assert sorted(r.knots for r in mdl.best_models(stats).collect()) == [3, 5]


def _curve(spark, fit_of_event, donut=None):
    rows = []
    for e in range(-82, 131):
        if donut and donut[0] <= e <= donut[1]:
            continue
        rows.append(Row(event=e, yday=e + 83, grp="Diff", lockdown="Difference",
                        prepost="pre" if e < 0 else "post", knots=3, fit=float(fit_of_event(e))))
    return spark.createDataFrame(rows)


@pytest.mark.parametrize(
    "fit, config, expected",
    [
        (lambda e: e - 100, TOTAL, (183, 101, 4585.0, 45.396040)),
        (lambda e: e - 100, FLEET, (183, 101, 4095.0, 40.544554)),
        (lambda e: 1, TOTAL, (91, 9, -131.0, -14.555556)),
        (lambda e: 1, FLEET, (88, 6, -126.0, -21.0)),
        (lambda e: -1, TOTAL, (None, None, 131.0, None)),
        (lambda e: -1, FLEET, (None, None, 126.0, None)),
    ],
)
def test_recovery_presets(spark, fit, config, expected):
    curve = _curve(spark, fit, config.donut)
    row = rec.recovery_from_fit(curve, (), config).collect()[0]
    got = (row.return_date, row.duration, row.missing_effort, row.mean_missing)
    assert got[:3] == expected[:3]
    assert got[3] == (pytest.approx(expected[3]) if expected[3] is not None else None)


def test_deficit_region_presets(spark):
    curve = _curve(spark, lambda e: e - 100)
    metrics = rec.recovery_from_fit(curve, (), TOTAL)
    total = rec.deficit_region(curve, metrics, (), TOTAL).collect()
    assert sorted(r.yday for r in total) == list(range(82, 184))
    never = _curve(spark, lambda e: -1, FLEET.donut).withColumn("species_group", F.lit("tuna"))
    m2 = rec.recovery_from_fit(never, ("species_group",), FLEET)
    fleet = rec.deficit_region(never, m2, ("species_group",), FLEET).collect()
    assert sorted(r.yday for r in fleet) == [d for d in range(82, 214) if not (80 <= d <= 87)]
    assert rec.deficit_region(never.drop("species_group"), rec.recovery_from_fit(never.drop("species_group"), (), TOTAL), (), TOTAL).count() == 0


def test_tracked_vessel_positions(spark):
    keys = [f"{i:09d}" for i in (5, 3, 9, 1, 7)] + [None, "000000003"]
    activity = spark.createDataFrame([(k,) for k in keys], "vessel_rnpa string").repartition(3)
    rows = act.tracked_vessels(activity).orderBy("position").collect()
    assert [(r.position, r.vessel_rnpa) for r in rows] == [
        (1, "000000001"), (2, "000000003"), (3, "000000005"), (4, "000000007"), (5, "000000009")
    ]


def test_vessel_year_effort_change(spark):
    # Made-up vessel-days: (vessel, date, hours). The season runs to day 213 (1 August).
    rows = [
        ("A", "2018-02-01", 10.0), ("A", "2019-02-01", 30.0), ("A", "2020-02-01", 5.0),
        ("A", "2020-02-02", None),
        # B fished 2019 only outside the season: that year counts with zero season hours.
        ("B", "2019-11-01", 8.0), ("B", "2018-03-01", 4.0), ("B", "2020-03-01", 6.0),
        # C never fished in the shock year; D fished only in the shock year.
        ("C", "2021-01-05", 12.0),
        ("D", "2020-01-05", 3.0),
        # Outside the study years or without a key: ignored.
        ("A", "2017-12-30", 100.0), ("A", "2023-01-02", 100.0), (None, "2020-01-05", 7.0),
    ]
    df = spark.createDataFrame(
        [(v, dt.date.fromisoformat(d), h) for v, d, h in rows], "vessel_rnpa string, date date, hours double"
    ).withColumns({"year": F.year("date"), "yday": F.dayofyear("date")})
    got = {r.vessel_rnpa: r for r in eff.vessel_year_effort_change(df, TOTAL).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    a, b, c, d = got["A"], got["B"], got["C"], got["D"]
    assert (a.control_years, a.control_mean_hours, a.shock_hours) == (2, 20.0, 5.0)
    assert a.change_hours == -15.0 and a.ratio == 0.25 and a.active_in_shock_year
    assert (b.control_years, b.control_mean_hours, b.shock_hours, b.ratio) == (2, 2.0, 6.0, 3.0)
    assert (c.control_years, c.shock_hours, c.ratio, c.active_in_shock_year) == (1, 0.0, 0.0, False)
    assert (d.control_years, d.control_mean_hours, d.change_hours, d.ratio) == (0, None, None, None)
