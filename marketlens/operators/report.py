"""Route reports, for one route or for all of them at once, and formatted catalogue figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.formatting import (
    format_compact, format_full_number, format_integer, format_month, format_percent, format_period,
)
from marketlens.functions.numbers import any_true, count_true, growth_percent, safe_ratio
from marketlens.functions.text import company_display_name
from marketlens.operators import metrics as met
from marketlens.operators.discovery import label_markets
from marketlens.operators.metrics import DEFAULT_WINDOW_MONTHS, Slice
from marketlens.schema import ANOMALY_FLAGS, COMPANY, DESTINATION_CODE, MAIN_MEASURES, ORIGIN_CODE, PERIOD, ROUTE

PAIR = [ORIGIN_CODE, DESTINATION_CODE]
WINDOW = ["INICIO", "FIM"]


def route_report(product: DataFrame, origin: str, destination: str, start, end,
                 company: str | None = None) -> dict[str, DataFrame]:
    """Every part of the report of one directional route and window, as lazy frames.

    The company filter narrows the summary, series, quality counts and comparison; the
    shares, HHI and operator table always use the whole route as denominator.
    """
    window = Slice(origin, destination, start=start, end=end, company=company)
    whole = window.without_company()
    return {
        "summary": met.basic_metrics(product, window),
        "hhi": met.market_hhi(product, whole),
        "missing": met.missing_values(product, origin, destination, start, end, company),
        "comparison": met.route_report_comparison(product, origin, destination, start, end, company),
        "series": met.series_calendar(product, origin, destination, start, end, company),
        "shares": met.market_share(product, whole),
        "operators": met.operator_table(product, origin, destination, start, end),
        "quality": met.quality_summary(product, window),
    }


def complete_route_report(product: DataFrame, airports: DataFrame, origin: str, destination: str, start, end,
                          company: str | None = None) -> DataFrame:
    """The report of one route as one row: names, window, figures, and its tables as lists.

    ``SERIE`` has the months in order, ``PARTICIPACOES`` and ``COMPANHIAS`` the companies by
    passengers, ``QUALIDADE`` the anomaly counts. The lists hold a route's months and companies,
    so they stay short however large the product is.
    """
    parts = route_report(product, origin, destination, start, end, company)
    route = product.sparkSession.range(1).select(
        F.lit(origin).alias(ORIGIN_CODE), F.lit(destination).alias(DESTINATION_CODE),
        F.lit(met.as_month(start)).alias("INICIO"), F.lit(met.as_month(end)).alias("FIM"))
    out = label_markets(route, airports).withColumn("PERIODO_FMT", format_period("INICIO", "FIM"))
    for name in ("summary", "hhi", "missing"):
        out = out.crossJoin(parts[name])
    out = out.crossJoin(parts["comparison"].select(F.struct("*").alias("COMPARACAO")))
    # Each list is sorted by the fields put first.
    lists = {"SERIE": ("series", [F.col(PERIOD)]), "QUALIDADE": ("quality", [F.col("FLAG")]),
             "PARTICIPACOES": ("shares", [-F.coalesce("PASSAGEIROS_PAGOS", F.lit(-1)), F.col(COMPANY)]),
             "COMPANHIAS": ("operators", [-F.coalesce("PASSAGEIROS_PAGOS", F.lit(-1)), F.col(COMPANY)])}
    for name, (part, order) in lists.items():
        rows = F.array_sort(F.collect_list(F.struct(*[o.alias(f"_{i}") for i, o in enumerate(order)], F.struct("*").alias("R"))))
        out = out.crossJoin(parts[part].agg(rows["R"].alias(name)))
    return out


# --- All routes at once ----------------------------------------------------------------------

def route_periods(product: DataFrame) -> DataFrame:
    """Per directional route, the months in which it has data, in order (``MESES``)."""
    return product.groupBy(*PAIR).agg(F.array_sort(F.collect_set(PERIOD)).alias("MESES"))


def report_rows(product: DataFrame, months: int = DEFAULT_WINDOW_MONTHS) -> DataFrame:
    """Each route's product rows within its default window: its last ``months`` months with data.

    ``INICIO`` and ``FIM`` tell the window. Routes without a readable month have no report.
    """
    first = F.greatest(F.size("MESES") - F.lit(months - 1), F.lit(1))
    windows = route_periods(product).where(F.size("MESES") > 0).select(
        *PAIR, F.element_at("MESES", first).alias("INICIO"), F.element_at("MESES", -1).alias("FIM"))
    return product.join(windows, PAIR).where(F.col(PERIOD).between(F.col("INICIO"), F.col("FIM")))


def route_companies(rows: DataFrame) -> DataFrame:
    """Per route, the companies of its window with their share of the route's passengers."""
    each = rows.groupBy(*PAIR, *WINDOW, COMPANY).agg(
        F.max("EMPRESA_SIGLA").alias("_SIGLA"), F.max("EMPRESA_NOME").alias("_NOME"),
        *[F.sum(m).alias(m) for m in MAIN_MEASURES], F.count("*").alias("REGISTROS"))
    route = F.sum("PASSAGEIROS_PAGOS").over(Window.partitionBy(*PAIR))
    return each.withColumn("_ROTA", route).select(
        *PAIR, *WINDOW, COMPANY, company_display_name("_SIGLA", "_NOME").alias("COMPANHIA"), *MAIN_MEASURES, "REGISTROS",
        F.when(F.col("_ROTA") > 0, F.col("PASSAGEIROS_PAGOS") / F.col("_ROTA") * 100.0).alias("MARKET_SHARE_PCT"),
        safe_ratio("RPK", "ASK", 100.0).alias("LOAD_FACTOR_PCT"))


def route_series(rows: DataFrame) -> DataFrame:
    """Per route, every month of its window; months without data have null values."""
    months = rows.select(*PAIR, *WINDOW).distinct().select(
        *PAIR, F.explode(F.expr("sequence(INICIO, FIM, INTERVAL 1 MONTH)")).alias(PERIOD))
    series = rows.groupBy(*PAIR, PERIOD).agg(
        *[F.sum(m).alias(m) for m in MAIN_MEASURES], *[any_true(f).alias(f) for f in ANOMALY_FLAGS])
    return months.join(series, [*PAIR, PERIOD], "left").withColumns({
        "LOAD_FACTOR_PCT": safe_ratio("RPK", "ASK", 100.0),
        "SOBRA_ASSENTOS": F.col("ASSENTOS") - F.col("PASSAGEIROS_PAGOS")})


def route_quality(rows: DataFrame) -> DataFrame:
    """Per route, how many rows of its window carry each anomaly flag."""
    return rows.groupBy(*PAIR).agg(*[count_true(f).alias(f) for f in ANOMALY_FLAGS]) \
        .unpivot(PAIR, ANOMALY_FLAGS, "FLAG", "OCORRENCIAS")


def route_comparisons(product: DataFrame, windows: DataFrame) -> DataFrame:
    """Per route, passengers of its window's last year against the year before.

    Both years count up to the last month with data, or whole if all twelve are there. The growth
    is null unless both have every one of these months without a missing value, and the window
    covers the months compared.
    """
    year = F.year("FIM")
    months = product.join(windows, PAIR).where(F.col("ANO").between(year - 1, year)) \
        .groupBy(*PAIR, *WINDOW, (F.col("ANO") == year).alias("_ATUAL"), "MES").agg(
            F.sum("PASSAGEIROS_PAGOS").alias("P"), count_true(F.col("PASSAGEIROS_PAGOS").isNull()).alias("N"))
    seen = F.collect_set(F.when(F.col("_ATUAL"), F.col("MES"))).over(Window.partitionBy(*PAIR))
    complete = (F.size("_MESES") == 12) & (F.array_min("_MESES") == 1) & (F.array_max("_MESES") == 12)
    compared = months.withColumn("_MESES", seen).withColumn("_ULTIMO", F.array_max("_MESES")).withColumn("_COMPLETO", complete) \
        .where(F.col("MES").between(1, F.col("_ULTIMO")))
    now = F.col("_ATUAL")
    sums = compared.groupBy(*PAIR, *WINDOW, "_ULTIMO", "_COMPLETO").agg(
        F.sum(F.when(now, F.col("P"))).alias("_P"), F.sum(F.when(~now, F.col("P"))).alias("_Q"),
        F.count_if(now).alias("_N"), F.count_if(~now).alias("_M"), F.sum("N").alias("_NULOS"))
    shown = (F.col("_N") == F.col("_ULTIMO")) & (F.col("_M") == F.col("_ULTIMO")) & (F.col("_NULOS") == 0) \
        & (F.col("INICIO") <= F.make_date(year, F.lit(1), F.lit(1))) & (F.col("_ULTIMO") == F.month("FIM"))
    return sums.select(*PAIR, F.when(F.col("_COMPLETO"), "ANO_COMPLETO").otherwise("YTD").alias("TIPO_COMPARACAO"),
                       F.when(shown, growth_percent("_P", "_Q")).alias("CRESCIMENTO_PCT"))


REPORT_COLUMNS = [
    *PAIR, "ROTA", "LOCAL_ORIGEM", "LOCAL_DESTINO", *WINDOW, "PERIODO_FMT", *MAIN_MEASURES, "PASSAGEIROS_FMT",
    "NUMERO_COMPANHIAS", "REGISTROS", "LOAD_FACTOR_PCT", "PASSAGEIROS_POR_DECOLAGEM", "HHI", "TIPO_COMPARACAO", "CRESCIMENTO_PCT",
]


def all_route_reports(product: DataFrame, companies: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per route: the figures of its window, from the table of :func:`route_companies`.

    Companies are summed first, so a busy route is a few rows by the time routes are grouped.
    """
    share = F.col("MARKET_SHARE_PCT")
    figures = companies.groupBy(*PAIR, *WINDOW).agg(
        *[F.sum(m).alias(m) for m in MAIN_MEASURES], F.count("*").alias("NUMERO_COMPANHIAS"),
        F.sum("REGISTROS").alias("REGISTROS"), F.sum(share * share).alias("HHI"))
    compared = figures.join(route_comparisons(product, figures.select(*PAIR, *WINDOW)), PAIR, "left")
    return label_markets(compared, airports).withColumns({
        "PERIODO_FMT": format_period("INICIO", "FIM"), "PASSAGEIROS_FMT": format_full_number("PASSAGEIROS_PAGOS"),
        "LOAD_FACTOR_PCT": safe_ratio("RPK", "ASK", 100.0),
        "PASSAGEIROS_POR_DECOLAGEM": safe_ratio("PASSAGEIROS_PAGOS", "DECOLAGENS")}).select(*REPORT_COLUMNS)


def format_ptbr(catalogue: DataFrame) -> DataFrame:
    """Catalogue figures in display form: grouped integers, compact magnitudes,
    percentages and month labels ('—' for missing)."""
    return catalogue.select(
        ROUTE,
        format_integer("PASSAGEIROS_PAGOS").alias("PASSAGEIROS_FMT"),
        format_compact("PASSAGEIROS_PAGOS").alias("PASSAGEIROS_COMPACTO"),
        format_percent("LOAD_FACTOR_PCT", 1).alias("LOAD_FACTOR_FMT"),
        format_month("FIM").alias("FIM_FMT"),
    )
