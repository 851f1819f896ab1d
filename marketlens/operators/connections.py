"""Airports as a network: who is cut off when one closes, and which routes share a catchment area."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import count_true
from marketlens.operators.universe import year_coverage
from marketlens.schema import COMPANY, DESTINATION_CODE, ORIGIN_CODE
from marketlens.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
CATCHMENT_KM = 100.0


def last_complete_year(product: DataFrame) -> DataFrame:
    """Product rows of the latest complete year; none if no year is complete."""
    year = year_coverage(product).agg(F.max("ULTIMO_ANO_COMPLETO").alias("Y")).first()["Y"]
    return product.where(F.col("ANO") == F.lit(year).cast("bigint"))


def _spread_least(nodes: DataFrame, links: DataFrame, passed_on: Callable[[Column, Column], Column]) -> DataFrame:
    """Let nodes (``NO``, ``MELHOR``) hand their value to their neighbours until all hold the least on offer.

    ``passed_on`` says what a neighbour gets. A step reaches one link further, so steps grow with the
    links between the farthest nodes, not with the number of nodes.
    """
    while True:
        offers = nodes.join(links, "NO").select(F.col("VIZINHO").alias("NO"), passed_on(F.col("MELHOR"), F.col("VIZINHO")).alias("MELHOR"), F.lit(None).alias("ANTES"))
        held = nodes.select("NO", "MELHOR", F.col("MELHOR").alias("ANTES"))
        found = held.union(offers).groupBy("NO").agg(F.min("MELHOR").alias("MELHOR"), F.min("ANTES").alias("ANTES")).checkpoint()
        nodes = found.drop("ANTES")
        if found.where("MELHOR <> ANTES").isEmpty():
            return nodes


def hub_closure_impact(product: DataFrame) -> DataFrame:
    """For each airport, the airports that lose their connection to the network if it closes.

    Counts the latest complete year. Two airports are linked if passengers fly between them in either
    direction. What stays together is the largest part, among equal ones that with the least code.

    Every network gets a tree of shortest ways from its least code. Without an airport, the tree falls
    into the branches behind it and the rest, and only links from one of those pieces to another can
    still hold them together. The work is thus the links times the few steps to the tree's root,
    instead of one search of the whole network for each airport.
    """
    ensure_checkpoint_dir(product.sparkSession)
    flown = last_complete_year(product).where(F.col(ORIGIN_CODE) != F.col(DESTINATION_CODE)).groupBy(ORIGIN_CODE, DESTINATION_CODE) \
        .agg(F.sum("PASSAGEIROS_PAGOS").alias("P")).where("P > 0").select(ORIGIN_CODE, DESTINATION_CODE)
    links = flown.union(flown.select(DESTINATION_CODE, ORIGIN_CODE)).distinct().toDF("NO", "VIZINHO").checkpoint()
    airports = links.groupBy("NO").agg(F.count("*").alias("LIGACOES"))
    alone = F.struct(F.col("NO").alias("RAIZ"), F.lit(0).alias("PASSOS"), F.array("NO").alias("CAMINHO"))
    ways = _spread_least(airports.select("NO", alone.alias("MELHOR")), links, lambda way, to: F.struct(
        way["RAIZ"].alias("RAIZ"), (way["PASSOS"] + 1).alias("PASSOS"), F.concat(way["CAMINHO"], F.array(to)).alias("CAMINHO"))).select("NO", "MELHOR.*")

    def piece(way: str) -> Column:
        """Where a way ends once an airport is closed: in the branch behind it, or in the rest ('')."""
        closed = F.col("FECHADO")
        return F.when(F.array_contains(way, closed), F.get(way, F.array_position(way, closed).cast("int"))).otherwise("")

    ends = links.where("NO < VIZINHO").join(ways.select("NO", F.col("CAMINHO").alias("A")), "NO") \
        .join(ways.select(F.col("NO").alias("VIZINHO"), F.col("CAMINHO").alias("B")), "VIZINHO")
    across = ends.select("A", "B", F.explode(F.array_except(F.array_union("A", "B"), F.array("NO", "VIZINHO"))).alias("FECHADO")) \
        .select("FECHADO", piece("A").alias("A"), piece("B").alias("B")).where("A <> B").distinct()
    held = across.select(F.struct("FECHADO", F.col("A").alias("PARTE")).alias("NO"), F.struct("FECHADO", F.col("B").alias("PARTE")).alias("VIZINHO"))
    held = held.union(held.select("VIZINHO", "NO")).checkpoint()
    behind = ways.select("NO", "RAIZ", F.posexplode("CAMINHO").alias("N", "FECHADO"), "CAMINHO").where("FECHADO <> NO") \
        .select("FECHADO", F.get("CAMINHO", F.col("N") + 1).alias("PARTE"), F.col("NO").alias("ICAO"), "RAIZ")
    pieces = behind.select("FECHADO", "PARTE").union(ways.select("NO", F.lit(""))).distinct()
    parts = _spread_least(pieces.select(F.struct("FECHADO", "PARTE").alias("NO"), F.col("PARTE").alias("MELHOR")), held, lambda part, _: part)

    # Parts that hang on the closed airport alone; the rest holds the network's least code.
    cut = behind.join(parts.select("NO.*", "MELHOR"), ["FECHADO", "PARTE"]).where("MELHOR <> ''") \
        .groupBy("RAIZ", "FECHADO", "MELHOR").agg(F.array_sort(F.collect_list("ICAO")).alias("ICAOS")) \
        .groupBy("RAIZ", "FECHADO").agg(F.flatten(F.collect_list("ICAOS")).alias("SEPARADOS"),
                                        F.min(F.struct((-F.size("ICAOS")).alias("N"), "ICAOS")).alias("MAIOR"))
    networks = ways.groupBy("RAIZ").agg(F.collect_list("NO").alias("TODOS"))
    rest = F.size("TODOS") - 1 - F.size("SEPARADOS")
    lost = cut.join(networks, "RAIZ").select(F.col("FECHADO").alias("NO"), F.when(rest >= -F.col("MAIOR.N"), F.col("SEPARADOS")).otherwise(
        F.array_except("TODOS", F.concat("MAIOR.ICAOS", F.array("FECHADO")))).alias("PERDIDOS"))
    return airports.join(lost, "NO", "left").select(
        F.col("NO").alias("ICAO"), "LIGACOES", F.array_sort(F.coalesce("PERDIDOS", F.array().cast("array<string>"))).alias("AEROPORTOS_ISOLADOS"))


def nearby_airports(dimension: DataFrame, km: float = CATCHMENT_KM) -> DataFrame:
    """Pairs of airports (``ICAO``, ``VIZINHO``) at most ``km`` apart, each airport with itself included.

    Space is cut into cubes of that edge, and only airports in touching cubes are compared; cubes know
    neither poles nor a date line. An airport without coordinates has no other neighbour.
    """
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    axes = {"X": F.cos(lat) * F.cos(lon), "Y": F.cos(lat) * F.sin(lon), "Z": F.sin(lat)}
    places = dimension.where("LATITUDE is not null and LONGITUDE is not null").select(
        "ICAO", lat.alias("LAT"), lon.alias("LON"), *[F.floor(v * EARTH_RADIUS_KM / km).alias(k) for k, v in axes.items()])
    around = places.select(F.col("ICAO").alias("VIZINHO"), F.col("LAT").alias("LAT2"), F.col("LON").alias("LON2"), *axes)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    half = F.pow(F.sin((F.col("LAT") - F.col("LAT2")) / 2), 2) + F.cos("LAT") * F.cos("LAT2") * F.pow(F.sin((F.col("LON") - F.col("LON2")) / 2), 2)
    near = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))) <= km
    others = places.join(around, list(axes)).where((F.col("ICAO") != F.col("VIZINHO")) & near).select("ICAO", "VIZINHO")
    return dimension.select("ICAO", F.col("ICAO").alias("VIZINHO")).union(others)


def catchment_competition(product: DataFrame, dimension: DataFrame, km: float = CATCHMENT_KM) -> DataFrame:
    """Competition on each route alone, and with all routes between airports near its two ends.

    Counts the latest complete year. Rows are summed by route and company before markets are formed,
    so the traffic of a busy city is small by the time it is repeated for its neighbours.
    """
    pair = [ORIGIN_CODE, DESTINATION_CODE]
    flown = last_complete_year(product).groupBy(*pair, COMPANY).agg(F.sum("PASSAGEIROS_PAGOS").alias("P"))
    routes = flown.select(*pair).distinct()
    near = nearby_airports(dimension, km)
    market = routes.join(near.toDF(ORIGIN_CODE, "DE"), ORIGIN_CODE).join(near.toDF(DESTINATION_CODE, "PARA"), DESTINATION_CODE)
    served = market.join(flown.toDF("DE", "PARA", COMPANY, "P"), ["DE", "PARA"])

    def figures(rows: DataFrame, name: str, *more: Column) -> DataFrame:
        hhi = F.when(F.sum("P") > 0, F.sum(F.pow("P", F.lit(2))) / F.pow(F.sum("P"), F.lit(2)) * 10000)
        return rows.groupBy(*pair).agg(F.sum("P").alias(f"PASSAGEIROS_{name}"), count_true(F.col("P") > 0).alias(f"COMPANHIAS_{name}"), hhi.alias(f"HHI_{name}"), *more)

    together = served.groupBy(*pair, COMPANY).agg(F.sum("P").alias("P"))
    sizes = market.join(routes.toDF("DE", "PARA"), ["DE", "PARA"]).groupBy(*pair).agg(F.count("*").alias("ROTAS_NO_MERCADO"))
    return figures(flown, "ROTA").join(figures(together, "MERCADO"), pair).join(sizes, pair).select(
        *pair, "ROTAS_NO_MERCADO", *[f"{figure}_{name}" for figure in ("PASSAGEIROS", "COMPANHIAS", "HHI") for name in ("ROTA", "MERCADO")])
