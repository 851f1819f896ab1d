"""Company dimension: one name for all spellings under which a company appears."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.schema import PERIOD

REPLACEMENT = "\ufffd"  # stands where decoding lost a character


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFD", name.upper()))


def company_dimension(processed: DataFrame) -> DataFrame:
    """One row per company code and name, with the name and id that unify its spellings.

    Names of one code are the same company if their letters and digits agree, whatever the case, accents
    and punctuation. A name with lost characters joins the one company of its code that it can be;
    if it can be none or several, only names damaged alike are the same. A code that passed to another
    company stays two companies. The most frequent name stands for all, ties by code point.
    """
    pairs = processed.where("EMPRESA_SIGLA is not null and EMPRESA_NOME is not null").groupBy("EMPRESA_SIGLA", "EMPRESA_NOME").agg(
        F.sum("QTD_REGISTROS_FONTE").alias("REGISTROS"), F.min(PERIOD).alias("PRIMEIRO_PERIODO"), F.max(PERIOD).alias("ULTIMO_PERIODO"))
    named = pairs.withColumn("CHAVE", F.regexp_replace(_decomposed("EMPRESA_NOME"), rf"[^\p{{L}}\p{{Nd}}{REPLACEMENT}]", ""))
    keys = named.select("EMPRESA_SIGLA", "CHAVE", F.length("CHAVE").alias("N")).distinct()
    damaged = F.col("CHAVE").contains(REPLACEMENT)
    whole = keys.where(~damaged).withColumnRenamed("CHAVE", "INTEIRA")
    # Keys hold letters and digits only, so "_" is free to stand for any one of them.
    fits = keys.where(damaged).join(whole, ["EMPRESA_SIGLA", "N"]).where(F.like("INTEIRA", F.replace("CHAVE", F.lit(REPLACEMENT), F.lit("_")))) \
        .groupBy("EMPRESA_SIGLA", "CHAVE").agg(F.count("*").alias("N"), F.min("INTEIRA").alias("INTEIRA")).where("N = 1").drop("N")
    company = Window.partitionBy("EMPRESA_SIGLA", "EMPRESA")
    joined = named.join(fits, ["EMPRESA_SIGLA", "CHAVE"], "left").withColumn("EMPRESA", F.coalesce("INTEIRA", "CHAVE")) \
        .withColumn("NOME_UNIFICADO", F.min(F.struct(-F.col("REGISTROS"), "EMPRESA_NOME")).over(company)["EMPRESA_NOME"])
    return joined.select("EMPRESA_SIGLA", "EMPRESA_NOME", F.concat("EMPRESA_SIGLA", F.lit("|"), "NOME_UNIFICADO").alias("EMPRESA_ID_UNIFICADO"),
                         "NOME_UNIFICADO", "REGISTROS", "PRIMEIRO_PERIODO", "ULTIMO_PERIODO")
