"""Flight operations: runway winds, alternates, airport comparison, forecast
skill against persistence, seasonal weather patterns and delay risk."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.operators.intervals import point_in_interval_join
from aerowx.operators.nearby import EARTH_RADIUS_KM, distance_km
from aerowx.operators.sequences import running_max
from aerowx.plans.sqlbase import with_ctes

CROSSWIND_LIMITS_KT = (10.5, 13.0, 16.0, 20.0)
# Alternates are first sought within one latitude band north and south.
BAND_DEGREES = 5.0
DELAY_MINUTES = 15
PATTERNS = 4


def runway_crosswind(observations: DataFrame, runways: DataFrame) -> DataFrame:
    """Wind components of every observation for each runway end of its station.

    Wind and runway directions are degrees from true north. ``crosswind_kt`` is
    the part across the runway and ``headwind_kt`` the part along it (below 0: a
    tailwind), to one decimal. In calm air both are 0; with no speed or, in wind,
    no direction (variable wind included) or heading, both are NULL.
    """
    ends = runways.select(F.col("icao_id").alias("station_id"), "runway_id", "runway_end", "heading_deg")
    seen = observations.select("station_id", "obs_time", "wind_dir_deg", "wind_speed_kt").join(ends, "station_id")
    speed, angle = F.col("wind_speed_kt"), F.col("wind_dir_deg") - F.col("heading_deg")
    # Taken modulo 180, both ends of a strip get exactly the same crosswind.
    across = speed * F.sin(F.radians(F.pmod(angle, F.lit(180))))
    along = speed * F.cos(F.radians(angle))
    part = lambda wind: F.when(speed == 0, F.lit(0.0)).otherwise(L.round_half_away(wind, 1))
    return seen.select(
        "station_id", "obs_time", "runway_id", "runway_end", "heading_deg", "wind_dir_deg", "wind_speed_kt",
        part(across).alias("crosswind_kt"), part(along).alias("headwind_kt"),
    )


def runway_wind_coverage(crosswinds: DataFrame, limits: tuple[float, ...] = CROSSWIND_LIMITS_KT) -> DataFrame:
    """Share of each station's observations at which at least one runway has a
    crosswind within each limit."""
    best = crosswinds.where("crosswind_kt is not null").groupBy("station_id", "obs_time").agg(F.min("crosswind_kt").alias("best"))
    each = best.select("station_id", "best", F.explode(F.array(*map(F.lit, limits))).alias("limit_kt"))
    found = each.groupBy("station_id", "limit_kt").agg(
        F.count("*").alias("observations"), F.count_if(F.col("best") <= F.col("limit_kt")).alias("covered_observations")
    )
    return found.withColumn("coverage", F.col("covered_observations") / F.col("observations"))


def airport_comparison(hourly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Weather disruption and wind forecast reliability per airport and month,
    ranked among all airports of the month (1: least disrupted)."""
    month = lambda time: F.trunc(F.to_date(time), "month").alias("month")
    low, wind = F.col("is_low_visibility_hour"), F.col("is_high_wind_hour")
    hours = hourly.groupBy("station_id", month("observation_hour")).agg(
        F.count("*").alias("observed_hours"),
        F.count_if(low).alias("low_hours"),
        F.count_if(wind).alias("wind_hours"),
        F.count_if(low | wind).alias("disrupted_hours"),
    )
    accuracy = pairs.groupBy("station_id", month("actual_obs_time")).agg(F.avg("wind_speed_accurate").alias("wind_accuracy_rate"))
    network = Window.partitionBy("month")
    share = lambda name: F.col(name) / F.col("observed_hours")
    return hours.join(accuracy, ["station_id", "month"], "left").select(
        "station_id", "month", "observed_hours",
        share("low_hours").alias("low_category_share"),
        share("wind_hours").alias("high_wind_share"),
        share("disrupted_hours").alias("disrupted_share"),
        "wind_accuracy_rate",
        F.rank().over(network.orderBy(share("disrupted_hours"))).cast("long").alias("disruption_rank"),
        (F.sum("disrupted_hours").over(network) / F.sum("observed_hours").over(network)).alias("network_disrupted_share"),
    )


def forecast_skill(pairs: DataFrame, observations: DataFrame) -> DataFrame:
    """Mean forecast error against that of persistence, the last value observed
    by the issue time, per airport, measure and lead band. Skill is 1 for a
    perfect forecast, 0 if persistence does as well, and below 0 if better."""
    pairs = pairs.where("actual_obs_time > taf_issue_time")
    measures = {"wind": "wind_speed_kt", "visibility": "visibility_miles"}
    issued = pairs.select("station_id", F.col("taf_issue_time").alias("time"), F.lit(True).alias("issued")).distinct()
    seen = observations.select("station_id", F.col("obs_time").alias("time"), F.lit(False).alias("issued"), *measures.values())
    series = seen.unionByName(issued, allowMissingColumns=True).withColumn("place", F.struct("time", "issued"))
    for name, column in measures.items():
        # The newest value has the latest time, so it is carried on as a maximum.
        value = F.when(F.col(column).isNotNull(), F.struct("time", F.col(column).cast("double").alias("value")))
        series = running_max(series, ["station_id"], "place", value, f"last_{name}", F.to_date("time"))
    last = series.where("issued").select(
        "station_id", F.col("time").alias("taf_issue_time"), *[F.col(f"last_{name}.value").alias(f"last_{name}") for name in measures]
    )
    hours = (F.unix_micros("actual_obs_time") - F.unix_micros("taf_issue_time")) / 3_600_000_000
    band = F.when(hours <= 6, "0-6").when(hours <= 12, "6-12").when(hours <= 24, "12-24").otherwise("24+")
    values = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"forecast_{column}").cast("double").alias("forecast"),
            F.col(f"actual_{column}").cast("double").alias("actual"),
            F.col(f"last_{name}").alias("persistence"),
        )
        for name, column in measures.items()
    ]
    each = pairs.join(last, ["station_id", "taf_issue_time"]).select("station_id", band.alias("lead_band"), F.inline(F.array(*values)))
    each = each.where("forecast is not null and actual is not null and persistence is not null")
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("actual")))
    found = each.groupBy("station_id", "measure", "lead_band").agg(
        F.count("*").alias("pairs"), error("forecast").alias("forecast_mae"), error("persistence").alias("persistence_mae")
    )
    return found.withColumn("skill", F.when(F.col("persistence_mae") > 0, 1 - F.col("forecast_mae") / F.col("persistence_mae")))


def nearest_alternates(hourly: DataFrame, airports: DataFrame) -> DataFrame:
    """For each hour of low visibility at a listed airport, the nearest listed
    airport with VFR or MVFR conditions in that hour.

    Airports within a latitude band are compared first. An alternate nearer than
    the band is wide can't be beaten from outside; the few hours without such a
    one are compared with all airports usable at that hour.
    """
    # An airport without a position has no distance, so it can't be chosen.
    places = airports.select(F.col("icao_id").alias("station_id"), "latitude", "longitude").where("latitude is not null and longitude is not null")
    listed = hourly.select("station_id", "observation_hour", "flight_category", "is_low_visibility_hour").join(places, "station_id")
    low = listed.where("is_low_visibility_hour").select("station_id", "observation_hour", "latitude", "longitude")
    usable = listed.where(F.col("flight_category").isin("VFR", "MVFR")).select(
        "observation_hour", F.col("station_id").alias("alternate_id"), F.col("flight_category").alias("alternate_category"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
    )
    band = lambda latitude: F.floor(F.col(latitude) / BAND_DEGREES).cast("int")
    keys = ["station_id", "observation_hour"]

    def nearest(pairs: DataFrame) -> DataFrame:
        distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("distance_km")
        best = F.min(F.struct(distance, "alternate_id", "alternate_category"))
        return pairs.where("station_id <> alternate_id").groupBy(*keys).agg(best.alias("best")).select(*keys, "best.*")

    around = low.withColumn("band", F.explode(F.array(*[band("latitude") + n for n in (-1, 0, 1)])))
    near = nearest(around.join(usable.withColumn("band", band("lat")), ["observation_hour", "band"]))
    near = near.where(F.col("distance_km") < BAND_DEGREES * EARTH_RADIUS_KM * 3.14159 / 180)
    rest = nearest(low.join(near, keys, "left_anti").join(usable, "observation_hour"))
    return low.select(*keys).join(near.unionByName(rest), keys, "left").select(
        *keys, "alternate_id", "distance_km", "alternate_category"
    )


def weather_delay_cost(observations: DataFrame, departures: DataFrame) -> DataFrame:
    """Delay minutes and cancellations of departures in adverse weather, per airport
    and month, beside what the same number of fair-weather departures would have had.

    A departure is judged by the airport's newest observation of the two hours up to
    its schedule: adverse from MVFR down or in high wind, fair in VFR without. Its
    norms are those of the airport's fair departures in the same hour of the day,
    or of all of them where that hour has none.
    """
    seen = observations.select(
        "station_id", "obs_time", F.struct("flt_cat_rank", L.is_high_wind("wind_speed_kt", "wind_gust_kt").alias("windy")).alias("weather")
    )
    hours = lambda n: F.make_dt_interval(hours=F.lit(n))
    asked = departures.select(
        "departure_id", F.col("icao_id").alias("station_id"), (F.col("scheduled_at") - hours(2)).alias("since"),
        F.timestamp_micros(F.unix_micros("scheduled_at") + 1).alias("until"),
    )
    weather = point_in_interval_join(asked, seen, "station_id", "since", "until", "obs_time")
    weather = weather.groupBy("departure_id").agg(F.max_by("weather", "obs_time").alias("weather")).select("departure_id", "weather.*")
    minutes = F.greatest((F.unix_micros("departed_at") - F.unix_micros("scheduled_at")) / 60_000_000, F.lit(0.0))
    flights = departures.join(weather, "departure_id", "left").select(
        "icao_id",
        F.to_date(F.date_trunc("month", "scheduled_at")).alias("month"),
        F.hour("scheduled_at").alias("hour"),
        F.when(F.col("departed_at").isNotNull(), minutes).alias("delay"),
        F.col("departed_at").isNull().cast("int").alias("cancelled"),
        F.coalesce((F.col("flt_cat_rank") >= 2) | F.col("windy"), F.lit(False)).alias("adverse"),
        F.coalesce((F.col("flt_cat_rank") == 1) & ~F.col("windy"), F.lit(False)).alias("fair"),
    )
    norms = lambda keys, name: flights.where("fair").groupBy(*keys).agg(F.avg("delay").alias(f"{name}_delay"), F.avg("cancelled").alias(f"{name}_cancelled"))
    flights = flights.join(norms(["icao_id", "hour"], "hourly"), ["icao_id", "hour"], "left").join(norms(["icao_id"], "usual"), "icao_id", "left")
    left = F.col("adverse") & F.col("delay").isNotNull()
    total = lambda which, value: F.when(F.count_if(which) == 0, 0).otherwise(F.sum(F.when(which, value)))
    norm = lambda what: F.coalesce(f"hourly_{what}", f"usual_{what}")
    return flights.groupBy("icao_id", "month").agg(
        F.count("*").alias("departures"),
        F.count_if("adverse").alias("adverse_departures"),
        total(left, F.col("delay")).cast("double").alias("delay_minutes"),
        total(left, norm("delay")).cast("double").alias("expected_delay_minutes"),
        F.count_if(F.col("adverse") & (F.col("cancelled") == 1)).alias("cancelled"),
        total(F.col("adverse"), norm("cancelled")).cast("double").alias("expected_cancelled"),
    )


SEASON_FEATURES = ("temp_c", "wind_speed_kt", "visibility_miles", "gust_share", "low_visibility_share", "precipitation_share")


def seasonal_station_clusters(observations: DataFrame, patterns: int = PATTERNS, seed: int = 7) -> DataFrame:
    """Group airports by their weather in each season (meteorological, northern).

    The features are seasonal means and shares per airport, scaled to equal
    spread; k-means finds ``patterns`` groups over all airports and seasons at
    once, so a pattern means the same in every season. Patterns are numbered from
    the least to the most low-visibility weather. Airports without any value of a
    feature in a season are left out of it.
    """
    quarter = F.floor(F.pmod(F.month("obs_time"), F.lit(12)) / 3).cast("int")
    season = F.element_at(F.array(*map(F.lit, ("winter", "spring", "summer", "autumn"))), quarter + 1)
    share = lambda flag: F.avg(F.coalesce(flag, F.lit(False)).cast("double"))
    stations = observations.groupBy("station_id", season.alias("season")).agg(
        F.count("*").alias("observations"),
        F.avg("temp_c").alias("temp_c"),
        F.avg("wind_speed_kt").alias("wind_speed_kt"),
        F.avg("visibility_miles").alias("visibility_miles"),
        share(F.col("wind_gust_kt").isNotNull()).alias("gust_share"),
        share(L.is_low_visibility("visibility_miles")).alias("low_visibility_share"),
        share(F.col("wx_string").rlike("RA|SN|DZ|PL|GR")).alias("precipitation_share"),
    )
    stations = stations.na.drop(subset=list(SEASON_FEATURES)).orderBy("station_id", "season")
    if stations.isEmpty():
        return stations.withColumn("pattern", F.lit(0))
    steps = [
        VectorAssembler(inputCols=list(SEASON_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        KMeans(k=patterns, seed=seed, featuresCol="scaled", predictionCol="cluster"),
    ]
    found = Pipeline(stages=steps).fit(stations).transform(stations).drop("raw", "scaled")
    order = found.groupBy("cluster").agg(F.avg("low_visibility_share").alias("low"))
    order = order.select("cluster", F.row_number().over(Window.orderBy("low", "cluster")).alias("pattern"))
    return found.join(F.broadcast(order), "cluster").drop("cluster")


DELAY_FEATURES = ("visibility", "wind", "gust", "ceiling", "low_visibility", "high_wind", "hour_sin", "hour_cos")


def delay_features(hourly: DataFrame) -> DataFrame:
    """An airport hour's weather and time of day as numbers without gaps."""
    filled = lambda column, usual: F.coalesce(F.col(column).cast("double"), F.lit(float(usual)))
    turn = 2 * 3.141592653589793 * F.hour("observation_hour") / 24
    return hourly.select(
        "station_id", "observation_hour",
        F.least(filled("avg_visibility_miles", 10), F.lit(10.0)).alias("visibility"),
        filled("avg_wind_speed_kt", 0).alias("wind"),
        F.greatest(filled("max_wind_gust_kt", 0), filled("avg_wind_speed_kt", 0)).alias("gust"),
        F.least(filled("avg_ceiling_ft", 10000), F.lit(10000.0)).alias("ceiling"),
        F.col("is_low_visibility_hour").cast("double").alias("low_visibility"),
        F.col("is_high_wind_hour").cast("double").alias("high_wind"),
        F.sin(turn).alias("hour_sin"), F.cos(turn).alias("hour_cos"),
    )


def delay_risk(hourly: DataFrame, departures: DataFrame) -> DataFrame:
    """Predicted share of departures that leave ``DELAY_MINUTES`` late or are
    cancelled, for every observed airport hour.

    A logistic regression learns it from the weather in the hour of each past
    departure. Four in five departures are learned from, by their id; the others
    (``is_tested``) are for measuring it. Returns station_id, observation_hour,
    delay_risk, and the departures and delayed ones of the hour that weren't
    learned from. Without both delayed and other departures nothing can be
    learned, and the risk is the share of delayed ones (NULL without any).
    """
    features = delay_features(hourly)
    late = F.unix_seconds("departed_at") - F.unix_seconds("scheduled_at") >= 60 * DELAY_MINUTES
    flights = departures.select(
        F.col("icao_id").alias("station_id"),
        F.date_trunc("hour", "scheduled_at").alias("observation_hour"),
        F.coalesce(late, F.lit(True)).cast("double").alias("delayed"),
        (F.crc32(F.col("departure_id").cast("string").cast("binary")) % 5 == 0).alias("is_tested"),
    )
    hours = ["station_id", "observation_hour"]
    learned = flights.where("not is_tested").join(features, hours)
    low, high, mean = learned.agg(F.min("delayed"), F.max("delayed"), F.avg("delayed")).first()
    if low == high:
        rated = features.withColumn("delay_risk", F.lit(mean).cast("double"))
    else:
        steps = [
            VectorAssembler(inputCols=list(DELAY_FEATURES), outputCol="features"),
            LogisticRegression(labelCol="delayed", regParam=0.001, probabilityCol="chance"),
        ]
        rated = Pipeline(stages=steps).fit(learned).transform(features)
        rated = rated.withColumn("delay_risk", vector_to_array("chance")[1])
    tested = flights.where("is_tested").groupBy(*hours).agg(
        F.count("*").alias("tested_departures"), F.sum("delayed").cast("long").alias("tested_delayed")
    )
    return rated.select(*hours, "delay_risk").join(tested, hours, "left").na.fill(0, ["tested_departures", "tested_delayed"])


# Cross-check statement (DuckDB SQL) of the weather's cost in delays.
WEATHER_DELAY_COST_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT icao_id, CAST(date_trunc('month', scheduled_at) AS DATE) AS month, count(*) AS departures,
       count(*) FILTER (WHERE adverse) AS adverse_departures,
       coalesce(sum(delay) FILTER (WHERE adverse), 0) AS delay_minutes,
       CASE WHEN count(delay) FILTER (WHERE adverse) = 0 THEN 0
            ELSE sum(coalesce(hour_delay, all_delay)) FILTER (WHERE adverse AND delay IS NOT NULL) END AS expected_delay_minutes,
       count(*) FILTER (WHERE adverse AND gone = 1) AS cancelled,
       CASE WHEN count(*) FILTER (WHERE adverse) = 0 THEN 0
            ELSE sum(coalesce(hour_gone, all_gone)) FILTER (WHERE adverse) END AS expected_cancelled
FROM (
  SELECT *, avg(delay) FILTER (WHERE fair) OVER by_hour AS hour_delay, avg(delay) FILTER (WHERE fair) OVER by_airport AS all_delay,
         avg(gone) FILTER (WHERE fair) OVER by_hour AS hour_gone, avg(gone) FILTER (WHERE fair) OVER by_airport AS all_gone
  FROM flights WINDOW by_hour AS (PARTITION BY icao_id, hour(scheduled_at)), by_airport AS (PARTITION BY icao_id)
)
GROUP BY 1, 2
""",
    [
        """flights AS (
  SELECT icao_id, scheduled_at,
         CASE WHEN departed_at IS NOT NULL THEN greatest(epoch_us(departed_at) - epoch_us(scheduled_at), 0) / 60000000.0 END AS delay,
         CAST(departed_at IS NULL AS INTEGER) AS gone,
         coalesce(flt_cat_rank >= 2 OR windy, false) AS adverse, coalesce(flt_cat_rank = 1 AND NOT windy, false) AS fair
  FROM (
    SELECT d.icao_id, timezone('UTC', d.scheduled_at) AS scheduled_at, timezone('UTC', d.departed_at) AS departed_at, o.flt_cat_rank,
           coalesce(o.wind_speed_kt >= 25, false) OR coalesce(o.wind_gust_kt >= 35, false) AS windy
    FROM departures d LEFT JOIN silver_obs o ON o.station_id = d.icao_id
     AND o.obs_time BETWEEN timezone('UTC', d.scheduled_at) - INTERVAL 2 HOUR AND timezone('UTC', d.scheduled_at)
    QUALIFY row_number() OVER (PARTITION BY d.departure_id ORDER BY o.obs_time DESC) = 1
  )
)""",
    ],
)
