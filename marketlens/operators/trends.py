"""How routes and companies develop: seasons, what drives growth, unusual months, fuel use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import safe_ratio
from marketlens.schema import COMPANY, MAIN_MEASURES, PERIOD, ROUTE

# How far beyond the quartiles, in quartile ranges, a month of a route's history may lie.
USUAL_RANGES = 3


def route_seasonality(product: DataFrame) -> DataFrame:
    """Each calendar month's share of a route's year, beside its share over all complete years.

    A year counts when each of its twelve months has passengers on record; in others a missing
    month would pass for an empty one.
    """
    months = product.where(F.col(PERIOD).isNotNull()).groupBy(ROUTE, "ANO", "MES") \
        .agg(F.sum("PASSAGEIROS_PAGOS").alias("PASSAGEIROS_PAGOS")).where("PASSAGEIROS_PAGOS is not null")
    year, route, month = (Window.partitionBy(ROUTE, *more) for more in (["ANO"], [], ["MES"]))
    passengers = F.sum("PASSAGEIROS_PAGOS")
    # Dealt by route, so that all three windows find their rows together.
    complete = months.repartition(ROUTE).withColumn("_MESES", F.count("*").over(year)).where("_MESES = 12")
    return complete.select(
        ROUTE, "ANO", "MES", "PASSAGEIROS_PAGOS",
        safe_ratio("PASSAGEIROS_PAGOS", passengers.over(year), 100.0).alias("PARTICIPACAO_PCT"),
        safe_ratio(passengers.over(month), passengers.over(route), 100.0).alias("PARTICIPACAO_HISTORICA_PCT"),
        F.count("*").over(month).alias("ANOS_COMPLETOS"))


def _whole_sum(measure: str) -> Column:
    """Sum that is null as soon as one value is missing, since partial sums don't compare."""
    return F.when(F.count(measure) == F.count("*"), F.sum(measure))


def growth_drivers(product: DataFrame) -> DataFrame:
    """Split each route's passenger change over a year into flights, aircraft size and seats filled.

    Passengers are departures × seats per departure × passengers per seat. Each factor's effect is its
    logarithmic growth times the logarithmic mean of both passenger counts, so the three add up to the
    change without a rest. Months without the same month a year before give no row.
    """
    months = product.where(F.col(PERIOD).isNotNull()).groupBy(ROUTE, PERIOD).agg(
        F.struct(_whole_sum("PASSAGEIROS_PAGOS").alias("P"), _whole_sum("ASSENTOS").alias("S"), _whole_sum("DECOLAGENS").alias("D")).alias("ATUAL"))
    year_before = Window.partitionBy(ROUTE).orderBy(F.year(PERIOD) * 12 + F.month(PERIOD)).rangeBetween(-12, -12)
    both = months.withColumn("ANTES", F.first("ATUAL").over(year_before)).where("ANTES is not null")
    p, s, d = (F.col(f"ATUAL.{x}").cast("double") for x in "PSD")
    p0, s0, d0 = (F.col(f"ANTES.{x}").cast("double") for x in "PSD")
    comparable = F.least(*[F.coalesce(x, F.lit(0.0)) for x in (p, s, d, p0, s0, d0)]) > 0
    mean = F.when(p == p0, p).otherwise((p - p0) / F.log1p((p - p0) / p0))
    effects = {"EFEITO_DECOLAGENS": d / d0, "EFEITO_TAMANHO": (s / d) / (s0 / d0), "EFEITO_OCUPACAO": (p / s) / (p0 / s0)}
    return both.select(ROUTE, PERIOD, (F.col("ATUAL.P") - F.col("ANTES.P")).alias("VARIACAO_PASSAGEIROS"),
                       *[F.when(comparable, mean * F.log(growth)).alias(name) for name, growth in effects.items()])


def route_history_outliers(product: DataFrame) -> DataFrame:
    """Months in which a measure of a route lies far outside that route's own history.

    Limits lie three quartile ranges below the first and above the third quartile (nearest rank, halves
    up) of the route's months with a value. Months are listed, never removed.
    """
    months = product.where(F.col(PERIOD).isNotNull()).groupBy(ROUTE, PERIOD).agg(*[F.sum(m).alias(m) for m in MAIN_MEASURES]) \
        .unpivot([ROUTE, PERIOD], MAIN_MEASURES, "MEDIDA", "VALOR").where("VALOR is not null")
    history = Window.partitionBy(ROUTE, "MEDIDA")
    placed = months.withColumns({"_N": F.row_number().over(history.orderBy("VALOR")) - 1, "MESES": F.count("*").over(history)})
    quartiles = {f"_Q{q}": F.max(F.when(F.col("_N") == F.expr(f"({q} * (MESES - 1) + 2) div 4"), F.col("VALOR"))).over(history) for q in (1, 3)}
    reach = USUAL_RANGES * (F.col("_Q3") - F.col("_Q1"))
    return placed.withColumns(quartiles).withColumns({"LIMITE_INFERIOR": F.col("_Q1") - reach, "LIMITE_SUPERIOR": F.col("_Q3") + reach}) \
        .where("VALOR < LIMITE_INFERIOR or VALOR > LIMITE_SUPERIOR") \
        .select(ROUTE, PERIOD, "MEDIDA", "VALOR", "LIMITE_INFERIOR", "LIMITE_SUPERIOR", "MESES")


def company_fuel_efficiency(product: DataFrame) -> DataFrame:
    """Fuel per seat-kilometre of each company and year, against all companies on the same routes.

    ``INDICE`` is 100 for a company that burns what is usual on its routes, and lower for one that
    burns less. Rows without fuel or seat-kilometres on record, or with negative fuel, don't count.
    """
    known = product.where(F.col(PERIOD).isNotNull() & F.col("COMBUSTIVEL_LITROS").isNotNull() & ~F.col("FLAG_COMBUSTIVEL_NEGATIVO") & (F.col("ASK") > 0))
    flown = known.groupBy(ROUTE, "ANO", COMPANY).agg(*[F.sum(c).alias(c) for c in ("COMBUSTIVEL_LITROS", "ASK")])
    route = Window.partitionBy(ROUTE, "ANO")  # one row per company by now
    usual = F.col("ASK") * (F.sum("COMBUSTIVEL_LITROS").over(route) / F.sum("ASK").over(route))
    years = flown.withColumn("LITROS_ESPERADOS", usual).groupBy(COMPANY, "ANO").agg(
        *[F.sum(c).alias(c) for c in ("COMBUSTIVEL_LITROS", "ASK", "LITROS_ESPERADOS")])
    return years.select(COMPANY, "ANO", "COMBUSTIVEL_LITROS", "ASK", safe_ratio("COMBUSTIVEL_LITROS", "ASK", 100.0).alias("LITROS_POR_100_ASK"),
                        "LITROS_ESPERADOS", safe_ratio("COMBUSTIVEL_LITROS", "LITROS_ESPERADOS", 100.0).alias("INDICE"))
