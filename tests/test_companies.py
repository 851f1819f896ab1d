"""Company dimension: which spellings are one company."""

from __future__ import annotations

import datetime as dt

from marketlens.operators.companies import company_dimension
from marketlens.plans.tables import TrafficTables

LOST = "\ufffd"


def test_spellings_of_one_company(spark):
    day = dt.date(2024, 1, 1)
    # Made up for the test, with characters lost on purpose.
    names = [("AA", "Viação Sul", 5), ("AA", "VIACAO  SUL.", 7), ("AA", f"VIA{LOST}{LOST}O SUL", 2), ("AA", "Norte", 1), ("AA", "Nor-te", 1),
             ("BB", "VIACAO SUL", 1), ("CC", "Ala", 1), ("CC", "Ale", 1), ("CC", f"AL{LOST}", 3), ("CC", f"al {LOST}", 9), ("CC", f"{LOST}{LOST}", 1),
             ("DD", "...", 1), ("DD", "a_b%", 1), ("DD", f"a{LOST}", 1), (None, "X", 4), ("EE", None, 4)]
    rows = [(code, name, n, day if n > 1 else None) for code, name, n in names] + [("AA", "Norte", 1, dt.date(2023, 5, 1))]
    processed = spark.createDataFrame(rows, "EMPRESA_SIGLA string, EMPRESA_NOME string, QTD_REGISTROS_FONTE bigint, PERIODO date")
    found = {(r.EMPRESA_SIGLA, r.EMPRESA_NOME): r for r in company_dimension(processed).collect()}
    unified = {k: r.NOME_UNIFICADO for k, r in found.items()}
    assert unified == {
        ("AA", "Viação Sul"): "VIACAO  SUL.", ("AA", "VIACAO  SUL."): "VIACAO  SUL.", ("AA", f"VIA{LOST}{LOST}O SUL"): "VIACAO  SUL.",
        ("AA", "Norte"): "Norte", ("AA", "Nor-te"): "Norte", ("BB", "VIACAO SUL"): "VIACAO SUL", ("CC", "Ala"): "Ala", ("CC", "Ale"): "Ale",
        ("CC", f"AL{LOST}"): f"al {LOST}", ("CC", f"al {LOST}"): f"al {LOST}", ("CC", f"{LOST}{LOST}"): f"{LOST}{LOST}",
        ("DD", "..."): "...", ("DD", "a_b%"): "a_b%", ("DD", f"a{LOST}"): "a_b%"}
    norte = found["AA", "Norte"]
    assert tuple(norte)[2:] == ("AA|Norte", "Norte", 2, dt.date(2023, 5, 1), dt.date(2023, 5, 1))


def test_no_record_is_lost(spark, sf001):
    processed = TrafficTables(spark, sf001).processed.where("EMPRESA_SIGLA is not null and EMPRESA_NOME is not null")
    found = company_dimension(processed)
    assert found.agg({"REGISTROS": "sum"}).first()[0] == processed.agg({"QTD_REGISTROS_FONTE": "sum"}).first()[0]
    assert found.select("EMPRESA_ID_UNIFICADO").distinct().count() < found.count() == processed.select("EMPRESA_SIGLA", "EMPRESA_NOME").distinct().count()
