"""What grouping and new editions do to records: merged records, and changes between two extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import record_digest
from marketlens.schema import COMPANY, DIMENSIONS, MAIN_MEASURES, PERIOD, RECORD_NUMBER, ROUTE, SUMMED_MEASURES


def merged_records(prepared: DataFrame) -> DataFrame:
    """Records that grouping merges with others, each traced to its group's first record.

    ``MEDIDAS_REPETIDAS`` tells a record that an earlier one of the group has word for word in its
    measures from one that restates them. Groups are first reduced to their distinct measures, so a
    record repeated a million times is one row there and no task has to hold a group. A digest stands
    for the 20 columns of the key, which would else be shuffled several times.
    """
    key, measures = record_digest(DIMENSIONS).alias("CHAVE"), F.struct(*SUMMED_MEASURES).alias("MEDIDAS")
    records = prepared.select(RECORD_NUMBER, "PASSAGEIROS_PAGOS", key, measures)
    alike = records.groupBy("CHAVE", "MEDIDAS").agg(F.min(RECORD_NUMBER).alias("IGUAL_DESDE"), F.count("*").alias("N"))
    groups = alike.groupBy("CHAVE").agg(F.min("IGUAL_DESDE").alias("PRIMEIRA_LINHA"), F.sum("N").alias("REGISTROS_NO_GRUPO")) \
        .where("REGISTROS_NO_GRUPO > 1")
    return records.join(alike.join(groups, "CHAVE").drop("N"), ["CHAVE", "MEDIDAS"]).select(
        RECORD_NUMBER, "PRIMEIRA_LINHA", "REGISTROS_NO_GRUPO", "PASSAGEIROS_PAGOS",
        (F.col(RECORD_NUMBER) > F.col("IGUAL_DESDE")).alias("MEDIDAS_REPETIDAS"))


def _compared(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of both editions by key, in one pass: which edition has the key, and whether they differ.

    A null in a key is a value of its own; a null sum differs from any number.
    """
    both = old.select(*keys, *MAIN_MEASURES, F.lit(False).alias("NOVA")).unionByName(
        new.select(*keys, *MAIN_MEASURES, F.lit(True).alias("NOVA")))
    now = F.col("NOVA")
    names = {f"{m}_{name}": F.sum(F.when(when, F.col(m))) for m in MAIN_MEASURES for name, when in (("ANTERIOR", ~now), ("ATUAL", now))}
    sums = both.groupBy(*keys).agg(F.bool_or(~now).alias("ANTES"), F.bool_or(now).alias("DEPOIS"), *[v.alias(k) for k, v in names.items()])
    differs = reduce(lambda a, b: a | b, [~F.col(f"{m}_ANTERIOR").eqNullSafe(F.col(f"{m}_ATUAL")) for m in MAIN_MEASURES])
    return sums.withColumn("DIFERE", differs)


def edition_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Route-company months that a new edition of the extract adds, withdraws or restates.

    Both editions are typed records; neither is changed.
    """
    keys = [PERIOD, ROUTE, COMPANY]
    kind = F.when(~F.col("ANTES"), "NOVO").when(~F.col("DEPOIS"), "RETIRADO").when(F.col("DIFERE"), "REVISTO")
    compared = _compared(old, new, keys).withColumn("SITUACAO", kind).where("SITUACAO is not null")
    return compared.select(*keys, "SITUACAO", *[f"{m}_{name}" for m in MAIN_MEASURES for name in ("ANTERIOR", "ATUAL")])


def route_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What a new product changes in the published figures of each route.

    ``MESES_ALTERADOS`` counts the months that only one product has or whose sums differ; rows without
    a readable month are a month of their own.
    """
    months = _compared(old, new, [ROUTE, PERIOD])
    changed = ~F.col("ANTES") | ~F.col("DEPOIS") | F.col("DIFERE")
    routes = months.groupBy(ROUTE).agg(
        F.bool_or("ANTES").alias("ANTES"), F.bool_or("DEPOIS").alias("DEPOIS"), F.count_if(changed).alias("MESES_ALTERADOS"),
        F.sum("PASSAGEIROS_PAGOS_ANTERIOR").alias("PASSAGEIROS_ANTERIOR"), F.sum("PASSAGEIROS_PAGOS_ATUAL").alias("PASSAGEIROS_ATUAL"))
    kind = F.when(~F.col("ANTES"), "NOVA").when(~F.col("DEPOIS"), "RETIRADA").when(F.col("MESES_ALTERADOS") > 0, "REVISTA").otherwise("IGUAL")
    return routes.select(ROUTE, kind.alias("SITUACAO"), "MESES_ALTERADOS", "PASSAGEIROS_ANTERIOR", "PASSAGEIROS_ATUAL")
