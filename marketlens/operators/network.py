"""The route network: who enters and leaves routes, which airports lead, which pairs lack a flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import safe_ratio
from marketlens.operators.universe import year_coverage
from marketlens.schema import COMPANY, DESTINATION_CODE, ORIGIN_CODE, PERIOD, ROUTE

# Connections over one airport that a task works out at most.
CONNECTIONS_PER_TASK = 1_000_000


def unserved_pairs(product: DataFrame, connections_per_task: int = CONNECTIONS_PER_TASK) -> DataFrame:
    """Airport pairs without a flight of their own that one change of plane connects.

    Counts the latest complete year; a leg needs passengers. A connection is as good as the
    passengers of its weaker leg, and each pair names its best one, ties by the code in between.

    A hub joins every airport that flies there with every one that it serves. Its arriving legs are
    therefore dealt over as many tasks as its connections need, and its departing legs, a list no
    longer than the airports, are repeated for each; pairs are counted before they are shuffled.
    """
    year = year_coverage(product).agg(F.max("ULTIMO_ANO_COMPLETO").alias("Y")).first()["Y"]
    legs = product.where(F.col("ANO") == F.lit(year).cast("bigint")).groupBy(ORIGIN_CODE, DESTINATION_CODE) \
        .agg(F.sum("PASSAGEIROS_PAGOS").alias("P")).where("P > 0")
    arriving = legs.select(F.col(ORIGIN_CODE).alias("ORIGEM_ICAO"), F.col(DESTINATION_CODE).alias("VIA"), F.col("P").alias("P1"))
    leaving = legs.select(F.col(ORIGIN_CODE).alias("VIA"), F.col(DESTINATION_CODE).alias("DESTINO_ICAO"), F.col("P").alias("P2"))
    parts = arriving.groupBy("VIA").agg(F.count("*").alias("N")).join(leaving.groupBy("VIA").agg(F.count("*").alias("M")), "VIA") \
        .select("VIA", F.ceil(F.col("N") * F.col("M") / connections_per_task).alias("PARTES"))
    arriving = arriving.join(parts, "VIA").withColumn("PARTE", F.pmod(F.xxhash64("ORIGEM_ICAO"), "PARTES")).drop("PARTES")
    leaving = leaving.join(parts, "VIA").withColumn("PARTE", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("PARTES") - 1))).drop("PARTES")
    weaker = F.least("P1", "P2")
    pairs = arriving.join(leaving, ["VIA", "PARTE"]).where("ORIGEM_ICAO <> DESTINO_ICAO").groupBy("ORIGEM_ICAO", "DESTINO_ICAO") \
        .agg(F.count("*").alias("CONEXOES"), F.min(F.struct((-weaker).alias("P"), "VIA")).alias("MELHOR"))
    flown = legs.select(F.col(ORIGIN_CODE).alias("ORIGEM_ICAO"), F.col(DESTINATION_CODE).alias("DESTINO_ICAO"))
    return pairs.join(flown, ["ORIGEM_ICAO", "DESTINO_ICAO"], "left_anti").select(
        F.lit(year).cast("bigint").alias("ANO"), "ORIGEM_ICAO", "DESTINO_ICAO", "CONEXOES",
        F.col("MELHOR.VIA").alias("MELHOR_CONEXAO"), (-F.col("MELHOR.P")).alias("PASSAGEIROS_TRECHO_MENOR"))


def company_route_entries(product: DataFrame) -> DataFrame:
    """Per company and month, the routes it entered and the routes it left.

    A company enters a route in the first month that it carries passengers there and leaves it
    in the last; pauses don't count. Neither do entries in the first month of the data and exits in
    its last, as what came before or after is unknown.
    """
    dated = product.where(F.col(PERIOD).isNotNull())
    first, last = dated.agg(F.min(PERIOD), F.max(PERIOD)).first()
    served = dated.groupBy(COMPANY, ROUTE, PERIOD).agg(F.sum("PASSAGEIROS_PAGOS").alias("P")).where("P > 0")
    stays = served.groupBy(COMPANY, ROUTE).agg(F.min(PERIOD).alias("DE"), F.max(PERIOD).alias("ATE"))
    events = stays.select(COMPANY, ROUTE, F.explode(F.array(
        F.struct(F.col("DE").alias(PERIOD), F.lit(True).alias("ENTRA")),
        F.struct(F.col("ATE").alias(PERIOD), F.lit(False).alias("ENTRA")))).alias("E")).select(COMPANY, ROUTE, "E.*")
    counts = F.when(F.col("ENTRA"), F.col(PERIOD) > F.lit(first)).otherwise(F.col(PERIOD) < F.lit(last))
    return events.where(counts).groupBy(COMPANY, PERIOD).agg(
        F.array_sort(F.collect_list(F.when(F.col("ENTRA"), F.col(ROUTE)))).alias("ROTAS_INICIADAS"),
        F.array_sort(F.collect_list(F.when(~F.col("ENTRA"), F.col(ROUTE)))).alias("ROTAS_ENCERRADAS"))


def airport_rankings(product: DataFrame) -> DataFrame:
    """Airports of each month by departures and by arrivals, with their share of all departures.

    Equal values share a position; an airport without a value has none.
    """
    roles = product.where(F.col(PERIOD).isNotNull()).select(PERIOD, F.explode(F.array(
        F.struct(F.col(ORIGIN_CODE).alias("ICAO"), F.col("DECOLAGENS").alias("PARTIDAS"), F.lit(None).cast("bigint").alias("CHEGADAS")),
        F.struct(F.col(DESTINATION_CODE).alias("ICAO"), F.lit(None).cast("bigint").alias("PARTIDAS"), F.col("DECOLAGENS").alias("CHEGADAS"))))
        .alias("A")).select(PERIOD, "A.*")
    airports = roles.groupBy(PERIOD, "ICAO").agg(F.sum("PARTIDAS").alias("PARTIDAS"), F.sum("CHEGADAS").alias("CHEGADAS"))
    month = Window.partitionBy(PERIOD)  # one row per airport by now
    ranked = airports.withColumn("_TOTAL", F.sum("PARTIDAS").over(month))
    for kind in ("PARTIDAS", "CHEGADAS"):
        ranked = ranked.withColumns({
            f"PARTICIPACAO_{kind}_PCT": safe_ratio(kind, "_TOTAL", 100.0),
            f"POSICAO_{kind}": F.when(F.col(kind).isNotNull(), F.rank().over(month.orderBy(F.desc_nulls_last(kind)))).cast("bigint")})
    return ranked.where("ICAO is not null").select(
        PERIOD, "ICAO", "PARTIDAS", "CHEGADAS", "PARTICIPACAO_PARTIDAS_PCT", "PARTICIPACAO_CHEGADAS_PCT",
        "POSICAO_PARTIDAS", "POSICAO_CHEGADAS")
