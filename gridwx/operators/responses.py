"""How load responds to temperature, holidays and seasons.

All inputs have one row per load area and day, so windows over an area hold its calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwx.functions.stats import exact_mean, pearson

#: Days that a temperature threshold must have on either side.
DAYS_PER_SIDE = 10

LAGS = range(8)

# Holidays on fixed dates (month and day), and by days from Easter Sunday.
FIXED_HOLIDAYS = (
    ("ano_novo", "01-01"),
    ("tiradentes", "04-21"),
    ("trabalho", "05-01"),
    ("independencia", "09-07"),
    ("aparecida", "10-12"),
    ("finados", "11-02"),
    ("republica", "11-15"),
    ("consciencia_negra", "11-20"),
    ("natal", "12-25"),
)
MOVABLE_HOLIDAYS = (("carnaval", -48), ("carnaval", -47), ("sexta_feira_santa", -2), ("corpus_christi", 60))

#: First year of a holiday that is younger than the others.
HOLIDAY_SINCE = {"consciencia_negra": 2024}

SEASONS = ("verao", "outono", "inverno", "primavera")


def easter_sunday(year: Column) -> Column:
    """Date of Easter in the Gregorian calendar: the Sunday after the first full moon from 21 March on."""
    div = lambda a, b: F.floor(a / b)
    century = div(year, 100)
    # age of the moon on 21 March, after the century's leap days and the drift of the lunar cycle
    moon = (19 * (year % 19) + century - div(century, 4) - div(8 * century + 13, 25) + 15) % 30
    # the two latest dates of the full moon count a day earlier, the first of them only late in the lunar cycle
    full = moon - F.when((moon == 29) | ((moon == 28) & (year % 19 > 10)), 1).otherwise(0)
    full_moon = F.date_add(F.make_date(year, F.lit(3), F.lit(21)), full.cast("int"))
    return F.next_day(full_moon, "Sunday")


def holidays_of(day: Column) -> Column:
    """Names of the holidays on a date, an empty array for an ordinary day."""
    since = lambda name: F.year(day) >= HOLIDAY_SINCE.get(name, 0)
    found = [F.when((F.date_format(day, "MM-dd") == date) & since(name), name) for name, date in FIXED_HOLIDAYS]
    from_easter = F.date_diff(day, easter_sunday(F.year(day)))
    found += [F.when(from_easter == days, name) for name, days in MOVABLE_HOLIDAYS]
    return F.array_compact(F.array(*found))


def holiday_effects(daily_load: DataFrame) -> DataFrame:
    """Each holiday's load beside the same weekday's mean load in the four weeks before and after.

    Holidays among those days are left out. A date with two holidays has two rows.
    """
    days = Window.partitionBy("area_carga").orderBy(F.unix_date("data_referencia"))
    ordinary = F.when(F.size("feriados") == 0, F.col("carga_media_mwmed"))
    at = [F.max(ordinary).over(days.rangeBetween(7 * w, 7 * w)) for w in (-4, -3, -2, -1, 1, 2, 3, 4)]
    rows = daily_load.select("area_carga", "data_referencia", "carga_media_mwmed", holidays_of(F.col("data_referencia")).alias("feriados"))
    compared = rows.withColumn("comparable", F.array_compact(F.array(*at))).where(F.size("feriados") > 0)
    mean = F.try_divide(F.aggregate("comparable", F.lit(0.0), lambda s, v: s + v), F.size("comparable"))
    compared = compared.withColumn("carga_comparavel_mwmed", mean)
    return compared.select(
        "area_carga",
        "data_referencia",
        F.explode("feriados").alias("feriado"),
        "carga_media_mwmed",
        F.size("comparable").cast("long").alias("qtd_dias_comparaveis"),
        "carga_comparavel_mwmed",
        F.try_divide(100 * (F.col("carga_media_mwmed") - F.col("carga_comparavel_mwmed")), "carga_comparavel_mwmed").alias("efeito_pct"),
    )


def lagged_temperatures(daily_load: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Each area-day's mean load with its mean temperatures of the same day and the seven days before.

    temperatura_d0_c to temperatura_d7_c; a day without weather is NULL, never replaced.
    """
    later = F.explode(F.array(*map(F.lit, LAGS))).alias("lag")
    moved = daily_weather.select("area_carga", "data_referencia", "temperatura_media_c", later)
    moved = moved.withColumn("data_referencia", F.date_add("data_referencia", F.col("lag")))
    wide = moved.groupBy("area_carga", "data_referencia").agg(
        *[F.max(F.when(F.col("lag") == lag, F.col("temperatura_media_c"))).alias(f"temperatura_d{lag}_c") for lag in LAGS]
    )
    loads = daily_load.select("area_carga", "data_referencia", "carga_media_mwmed", "ano", "mes")
    return loads.join(wide, ["area_carga", "data_referencia"], "left")


def thermal_lag(lagged: DataFrame) -> DataFrame:
    """Per area and lag in days: the correlation of load with the temperature that many days earlier."""
    load = F.col("carga_media_mwmed")
    pairs = lambda heat: F.struct(F.count(F.when(load.isNotNull(), heat)).alias("qtd_dias"), pearson(load, heat).alias("correlacao"))
    areas = lagged.groupBy("area_carga").agg(F.array(*[pairs(F.col(f"temperatura_d{lag}_c")) for lag in LAGS]).alias("lags"))
    rows = areas.select("area_carga", F.posexplode("lags").alias("defasagem_dias", "pair"))
    rows = rows.select("area_carga", "defasagem_dias", "pair.*")
    strength = F.struct(F.abs("correlacao").alias("r"), (-F.col("defasagem_dias")).alias("lag"))
    best = F.max(F.when(F.col("correlacao").isNotNull(), strength)).over(Window.partitionBy("area_carga"))
    return rows.withColumn("mais_forte", F.coalesce(best["lag"] == -F.col("defasagem_dias"), F.lit(False)))


def temperature_response(daily: DataFrame) -> DataFrame:
    """Per area, the temperature above which load rises on weekdays, and by how much per degree.

    Every whole degree with enough days on either side is tried; the one whose bent line
    fits best is taken, the lowest of equal ones.
    """
    areas = daily.groupBy("area_carga").agg(F.count_if(F.weekday("data_referencia") < 5).alias("qtd_dias"))
    heat, load = F.col("temperatura_media_c"), F.col("carga_media_mwmed")
    workdays = daily.where(F.weekday("data_referencia") < 5).select("area_carga", heat, load)
    ordered = workdays.groupBy("area_carga").agg(F.sort_array(F.collect_list(heat)).alias("heats"))
    lowest = F.ceil(F.get("heats", F.lit(DAYS_PER_SIDE - 1)))
    highest = F.ceil(F.try_element_at("heats", F.lit(-DAYS_PER_SIDE))) - 1
    tried = ordered.select("area_carga", F.explode(F.when(lowest <= highest, F.sequence(lowest, highest))).alias("limiar_c"))
    above = F.greatest(heat - F.col("limiar_c"), F.lit(0.0))
    fits = workdays.join(tried, "area_carga").groupBy("area_carga", "limiar_c").agg(
        F.regr_sxy(load, above).alias("sxy"),
        F.regr_sxx(load, above).alias("sxx"),
        F.regr_syy(load, above).alias("syy"),
        F.avg(load).alias("load"),
        F.avg(above).alias("above"),
    )
    slope = F.col("sxy") / F.col("sxx")
    r2 = F.try_divide(slope * F.col("sxy"), "syy")
    fits = fits.select("area_carga", "limiar_c", (F.col("load") - slope * F.col("above")).alias("base"), slope.alias("slope"), r2.alias("r2"))
    # the best fit explains most; shares that differ by rounding alone are equal
    order = F.struct(F.coalesce(-F.round("r2", 12), F.lit(0.0)), "limiar_c")
    best = fits.groupBy("area_carga").agg(F.min_by(F.struct("limiar_c", "base", "slope", "r2"), order).alias("fit"))
    return areas.join(best, "area_carga", "left").select(
        "area_carga",
        F.col("qtd_dias").cast("long").alias("qtd_dias"),
        F.col("fit.limiar_c").cast("int").alias("limiar_c"),
        F.col("fit.base").alias("carga_base_mwmed"),
        F.col("fit.slope").alias("mw_por_grau"),
        F.col("fit.r2").alias("r2"),
    )


def season_comparison(scored: DataFrame) -> DataFrame:
    """Load, temperature and risk per area: by season and year, season, year, and in all.

    A NULL season or year stands for all of them. December opens the next year's summer.
    variacao_carga_pct compares a row's mean load with the year before.
    """
    month = F.month("data_referencia")
    season = F.element_at(F.array(*map(F.lit, SEASONS)), (F.floor(month % 12 / 3) + 1).cast("int"))
    days = scored.withColumn("estacao_ano", season).withColumn("ano_estacao", F.year("data_referencia") + (month == 12).cast("int"))
    area, by = F.col("area_carga"), (F.col("estacao_ano"), F.col("ano_estacao"))
    groups = days.groupingSets([[area, *by], [area, by[0]], [area, by[1]], [area]], area, *by).agg(
        F.count("*").alias("qtd_dias"),
        F.count_if(F.col("nivel_risco") == "ALTO").alias("qtd_dias_alto"),
        exact_mean("risk_score").alias("risk_score_medio"),
        exact_mean("carga_media_mwmed").alias("carga_media_mwmed"),
        F.max("carga_maxima_mwmed").alias("carga_maxima_mwmed"),
        exact_mean("temperatura_media_c").alias("temperatura_media_c"),
    )
    last_year = Window.partitionBy("area_carga", "estacao_ano").orderBy("ano_estacao").rangeBetween(-1, -1)
    before = F.when(F.col("ano_estacao").isNotNull(), F.max("carga_media_mwmed").over(last_year))
    return groups.withColumn("variacao_carga_pct", F.try_divide(100 * (F.col("carga_media_mwmed") - before), before))
