"""Laws that must hold on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import ingest_checks as chk
from marketlens.operators import metrics as met
from marketlens.operators import universe as uni
from marketlens.plans.tables import GateError, TrafficTables
from marketlens.schema import ANOMALY_FLAGS, DIMENSIONS, PREPARED_FLAGS


@pytest.fixture(scope="module")
def odd(spark):
    return TrafficTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_grouping_loses_nothing(odd):
    assert all(r.DIFERENCA == 0 for r in chk.reconciliation(odd.prepared, odd.processed).collect())
    assert odd.processed.agg(F.sum("QTD_REGISTROS_FONTE")).first()[0] == odd.raw.count()
    assert uni.grain_duplicates(odd.processed).first().DUPLICADOS == 0


def test_flags_are_never_null(odd):
    cols = PREPARED_FLAGS + ["FLAG_POSSIVEL_OUTLIER"]
    nulls = odd.processed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    assert all(v == 0 for v in nulls)
    pf = odd.product_flagged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ANOMALY_FLAGS]).first()
    assert all(v == 0 for v in pf)


def test_product_rows_follow_the_universe_rules(odd):
    bad = odd.product.where(
        ~((F.col("GRUPO_DE_VOO") == "REGULAR") & (F.col("NATUREZA") == "DOMÉSTICA")
          & (F.col("AEROPORTO_DE_ORIGEM_PAIS") == "BRASIL") & (F.col("AEROPORTO_DE_DESTINO_PAIS") == "BRASIL")
          & (F.col("AEROPORTO_DE_ORIGEM_SIGLA") != F.col("AEROPORTO_DE_DESTINO_SIGLA"))))
    assert bad.count() == 0
    assert odd.product.select(*DIMENSIONS).distinct().count() == odd.product.count()


def test_shares_sum_to_one_hundred_per_route(odd):
    route = odd.product.groupBy("AEROPORTO_DE_ORIGEM_SIGLA", "AEROPORTO_DE_DESTINO_SIGLA").count() \
        .orderBy(F.desc("count"), "AEROPORTO_DE_ORIGEM_SIGLA", "AEROPORTO_DE_DESTINO_SIGLA").first()
    shares = met.market_share(odd.product, met.Slice(origin=route[0], destination=route[1]))
    total = shares.agg(F.sum("MARKET_SHARE_PCT")).first()[0]
    assert total is None or total == pytest.approx(100.0)
    hhi = met.market_hhi(odd.product, met.Slice(origin=route[0], destination=route[1])).first().HHI
    assert hhi is None or 0 < hhi <= 10000.0 + 1e-6


def test_repeated_registry_keys_stop_the_dimension(odd):
    dups = chk.fingerprint(odd.registry_national).first().LINHAS
    assert dups > 0
    try:
        odd.check_registries()
    except GateError:
        return
    assert odd.dimension.groupBy("ICAO").count().where("count > 1").count() == 0
